"""Byte-level byte-pair encoding (BPE), with merges vectorized over blocks of the corpus.

A task concatenates the distinct words in its block of documents as linked lists of tokens. An
inverted index maps each mergeable pair to the positions where it occurs. Merges are applied in
rank order, each to all its positions at once, and only the adjacent pairs are reindexed.
A word's tokens depend only on the word, so results are consistent across blocks without a shuffle.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from marketloom.llm.arrays import (
    group_indices,
    offsets,
    concat_ranges,
    slices_by_size,
    values,
)
from marketloom.llm.corpus import temp_column_name, utf8_bytes

# Standard byte-level pre-tokenization: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 12 << 20

# In UTF-8, every whitespace character begins with one of these bytes.
_MAY_START_WHITE_SPACE = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Sentinel for a missing token, and for the rank of a pair that cannot merge.
_NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens whose ranks are also their ids. Two merge if their concatenation is a token."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_ids:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.byte_ids = np.array(byte_ids, np.int32)
        merges = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_RANK)]).T.copy()
        by_id = {rank: token for token, rank in ranks.items()}
        # Unused ids are null. An extra null at the end represents any unknown id.
        self.tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 2)], pa.binary()
        )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one Base64 token and rank per line. Executors do not need the file."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without special tokens.

    Text is encoded in blocks of ``block_bytes``, which affects task memory but never the result.
    A null or empty text has no tokens, and invalid UTF-8 is read as U+FFFD. Among pairs of equal
    rank, the leftmost merges first. All rows and columns are preserved, including duplicates,
    except that an existing ``token_ids`` is replaced. Texts longer than a block are not truncated,
    and empty input produces empty output.
    """
    ids = _apply_block_udf(
        lambda texts: _encode_block(texts, vocabulary), "array<int>", block_bytes
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any column of that name.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_block(id_lists, vocabulary)

    return encoded.withColumn("decoded", arrow_udf(decode_batch, "binary")("token_ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the result of ``encode`` then ``decode``, using one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_block(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, _decode_block(ids, vocabulary)], output_cols
        )

    temp_col = temp_column_name()
    output_cols = ["token_ids", "decoded"]
    result = _apply_block_udf(
        encode_and_decode, "token_ids array<int>, decoded binary", block_bytes
    )
    fields = {field: col(temp_col)[field] for field in output_cols}
    return docs.withColumn(temp_col, result).withColumns(fields).drop(temp_col)


def _apply_block_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, block_bytes: int
) -> Column:
    def encode_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices_by_size(
                values(pc.binary_length(texts)), block_bytes
            ):
                yield function(texts[row_slice])
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or Spark re-evaluates it in every expression using its result.
    return arrow_udf(encode_batch, return_type).asNondeterministic()(utf8_bytes())


def _decode_block(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    unknown_id = len(vocabulary.tokens) - 1
    ids = values(id_lists.flatten().fill_null(unknown_id))
    tokens = vocabulary.tokens.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    bounds = offsets(values(pc.list_value_length(id_lists).fill_null(0))).astype(
        np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, tokens, mask=id_lists.is_null()), b""
    )


def _encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split texts into chunks, words and tokens, processing each distinct chunk and word once."""
    chunk_lists = _split_chunks(texts, cut=vocabulary.pattern == SPLIT_PATTERN)
    chunks = chunk_lists.values.dictionary_encode()
    pretokenize = regex.compile(vocabulary.pattern).findall
    matches = (
        pretokenize(chunk.decode(errors="replace"))
        for chunk in values(chunks.dictionary)
    )
    word_lists = pa.array(matches, pa.list_(pa.binary()), size=len(chunks.dictionary))
    words = word_lists.values.dictionary_encode()
    tokens = _MergeState(values(words.dictionary), vocabulary).run()
    for lists, codes in ((word_lists, words.indices), (chunk_lists, chunks.indices)):
        expanded = tokens.take(codes)
        tokens = pa.ListArray.from_arrays(
            expanded.offsets.take(lists.offsets), expanded.values
        )
    return tokens


def _split_chunks(texts: pa.Array, cut: bool) -> pa.ListArray:
    """Return one chunk per text or, if ``cut``, split at guaranteed ``SPLIT_PATTERN`` boundaries.

    These fall before each space whose next byte cannot start a whitespace character.
    """
    content = pa.py_buffer(b"".join(values(texts)))
    data = np.frombuffer(content, np.uint8)
    text_bounds = offsets(values(pc.binary_length(texts)))
    is_boundary = np.zeros(len(data) + 1, bool)
    if cut:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = ~np.isin(data[spaces + 1], _MAY_START_WHITE_SPACE)
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), content]
    chunks = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.ListArray.from_arrays(
        bounds.searchsorted(text_bounds).astype(np.int32), chunks
    )


class _MergeState:
    """Words as linked lists over their byte positions, with an inverted index of mergeable pairs.

    The index maps each merge rank to the positions of its pairs' left tokens. A sentinel position
    one past the end serves as the neighbour of every word's first and last token.
    """

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.bounds = offsets(lengths)
        starts = self.bounds[:-1]
        sentinel = self.bounds[-1]
        byte_ids = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self.token = np.append(byte_ids, np.int32(_NO_RANK))
        self.previous = np.arange(-1, sentinel, dtype=np.int32)
        self.next = np.arange(1, sentinel + 2, dtype=np.int32)
        self.previous[starts] = self.next[self.bounds - 1] = sentinel

        # An in-vocabulary word becomes a single token, even if merges would not produce it.
        word_ids = np.fromiter(
            (vocabulary.ranks.get(word, _NO_RANK) for word in words), np.int32
        )
        in_vocab = word_ids != _NO_RANK
        self.token[concat_ranges(starts[in_vocab], lengths[in_vocab])] = _NO_RANK
        self.token[starts[in_vocab]] = word_ids[in_vocab]

        self.rank = vocabulary.merge_ranks(self.token, self.token[self.next]).astype(
            np.int32
        )
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._file(np.arange(sentinel, dtype=np.int32))

    def run(self) -> pa.ListArray:
        """Apply all merges and return the tokens of each word."""
        while self.due:
            rank = heapq.heappop(self.due)
            candidates = np.concatenate(self.index.pop(rank))
            # Skip stale entries: pairs invalidated by an adjacent merge remain in the index.
            positions = candidates[self.rank[candidates] == rank]
            if len(positions):
                positions.sort()
                self._merge(positions, rank)
        token_positions = np.flatnonzero(self.token != _NO_RANK)
        bounds = token_positions.searchsorted(self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, self.token[token_positions])

    def _file(self, positions: np.ndarray) -> None:
        positions = positions[self.rank[positions] != _NO_RANK]
        for rank, indices in group_indices(self.rank[positions]):
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[indices])

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        left = self._without_overlaps(positions)
        right = self.next[left]
        after = self.next[right]
        follows_merge = np.append(False, after[:-1] == left[1:])
        token_before = np.where(follows_merge, rank, self.token[self.previous[left]])
        rank_before = self.vocabulary.merge_ranks(token_before, rank)
        rank_after = self.vocabulary.merge_ranks(rank, self.token[after])

        # A merge can create a lower-rank pair, which preempts the remaining merges in its word.
        preempts = np.minimum(rank_before, rank_after) < rank
        if preempts.any():
            word_indices = self.bounds.searchsorted(left, side="right")
            prior_preemptions = np.cumsum(preempts) - preempts
            can_merge = (
                prior_preemptions
                == prior_preemptions[word_indices.searchsorted(word_indices)]
            )
            self._file(positions)
            left, right, after, follows_merge, rank_before, rank_after = (
                array[can_merge]
                for array in (
                    left,
                    right,
                    after,
                    follows_merge,
                    rank_before,
                    rank_after,
                )
            )

        self.token[left], self.next[left], self.previous[after] = rank, after, left
        self.token[right] = self.rank[right] = _NO_RANK
        before = self.previous[left]
        self.rank[left] = rank_after
        self.rank[before] = rank_before
        self._file(np.concatenate([before[~follows_merge], left]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in runs of overlapping pairs such as ``aaaa``."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

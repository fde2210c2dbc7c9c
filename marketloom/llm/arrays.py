"""NumPy and Arrow helpers for vectorized text processing inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class EncodedWords(NamedTuple):
    """The flattened words of a text batch, dictionary-encoded as ``codes`` into ``hashes``."""

    hashes: np.ndarray
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase A-Z and split UTF-8 texts on ASCII whitespace."""
    words, counts = split_on_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, values(encoded.dictionary)), np.uint64
    )
    return EncodedWords(hashes, encoded.indices.to_numpy(), counts)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    flat = parts.flatten().view(pa.binary())
    is_word = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(is_word), np.diff(offsets(is_word)[parts.offsets.to_numpy()])


def values(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the ``offsets`` of the runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of 64-bit ``keys`` and the inverse indices."""
    shift = len(keys).bit_length()
    if int(keys.view(np.uint64).max(initial=0)) >> (63 - shift):
        return np.unique(keys, return_inverse=True)
    # When it fits, pack each index into its key and sort that: several times faster than argsort.
    packed = np.sort((keys << shift) | np.arange(len(keys)))
    sorted_keys = packed >> shift
    is_new = np.ones(len(keys), bool)
    inverse = np.empty_like(keys)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[packed & ((1 << shift) - 1)] = np.cumsum(is_new) - 1
    return sorted_keys[is_new], inverse


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key, in ascending order, with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    bounds = run_offsets(keys[order])
    for key, (start, end) in zip(
        keys[order[bounds[:-1]]].tolist(), pairwise(bounds.tolist())
    ):
        yield key, order[start:end]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices of similar total size, at most ``limit`` plus one row."""
    bounds = offsets(sizes)
    num_slices = int(bounds[-1]) // limit + 1
    slice_ids = bounds[:-1] * num_slices // (bounds[-1] + 1)
    return (slice(*pair) for pair in pairwise(run_offsets(slice_ids).tolist()))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``limit`` bytes or fewer."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def batches_by_size[T](
    items: Iterable[T], get_size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch items like ``slices_by_size``, for streams whose sizes are not known in advance."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + get_size(item)) >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch

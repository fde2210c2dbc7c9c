"""A word n-gram language model with Good-Turing discounts and backoff (Katz, 1987).

Every n-gram in the training texts is counted, without pruning. Each n-gram length has a partitioned
table of counts and backoff weights. Each weight is stored as the two integer sums that define it,
so every distribution sums to one regardless of summation order.

Texts stay in their stored token blocks. Each block looks up its distinct n-grams in the tables, one
length at a time, and then evaluates the backoff recursion for each of its tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketloom.llm.arrays import distinct, group_indices, values
from marketloom.llm.discounts import COUNT_SCALE, Discounts
from marketloom.llm.gram_tables import (
    START,
    NgramPartitioner,
    NgramTable,
    reply_columns,
)
from marketloom.llm.packets import PACKET_SCHEMA, pack, unpack
from marketloom.llm.scratch import stored
from marketloom.llm.token_blocks import BlockNgrams, TokenBlock

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Fraction of a shard that one history may occupy before it is split across more shards.
_HISTORY_SHARE = 1 / 8


@dataclass(frozen=True)
class KatzModel:
    """N-gram tables (``levels``) from unigrams up, with the training token and text counts."""

    levels: tuple[NgramTable, ...]
    tokens: int
    texts: int

    @classmethod
    def fit(cls, blocks: DataFrame, order: int, **options: int) -> KatzModel:
        """Count the n-grams of up to ``order`` tokens in the training blocks from ``tokenize``.

        Counts above the ``reliable_above`` option (default 5) get only the minimum discount. One
        shard is created per ``shard_tokens`` tokens, which controls task memory but never affects
        scores. Duplicate texts are counted each time. With no training texts, every token is
        unknown and has probability 1.
        """
        return _fit(blocks, order, **options)[0]

    @classmethod
    def fit_and_score(
        cls,
        blocks: DataFrame,
        order: int,
        *,
        base_smoothing: float = 0.1,
        **options: int,
    ) -> tuple[KatzModel, DataFrame]:
        """``fit`` and ``score`` the same blocks, at about half the cost of separate calls.

        Training texts never back off, so they can reuse the counts returned during fitting.
        """
        model, train_corpus = _fit(blocks, order, **options)
        holdout_scores = model.score(
            blocks.filter("not training"), base_smoothing=base_smoothing
        )
        return model, stored(model._evaluate(train_corpus, base_smoothing)).union(
            stored(holdout_scores)
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory at ``path``, so that it outlives the scratch files."""
        for level in self.levels:
            level.shards.write.parquet(f"{path}/shards_{level.length}")
            level.spread_sums.write.parquet(f"{path}/spread_sums_{level.length}")
        summary = {
            "tokens": self.tokens,
            "texts": self.texts,
            "dealing": asdict(self.levels[0].dealing),
            "discounts": [level.discounts.amounts for level in self.levels],
            "sizes": [level.size for level in self.levels],
        }
        spark = self.levels[0].shards.sparkSession
        spark.createDataFrame(pa.Table.from_pylist([summary])).write.parquet(
            f"{path}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        summary = spark.read.parquet(f"{path}/summary").first()
        levels = []
        partitioner = NgramPartitioner(**summary.dealing.asDict())
        for length, (amounts, size) in enumerate(
            zip(summary.discounts, summary.sizes), 1
        ):
            shards = spark.read.parquet(f"{path}/shards_{length}")
            sums = spark.read.parquet(f"{path}/spread_sums_{length}")
            levels.append(
                NgramTable(
                    length, partitioner, Discounts(tuple(amounts)), size, shards, sums
                )
            )
        return cls(tuple(levels), summary.tokens, summary.texts)

    def score(self, blocks: DataFrame, *, base_smoothing: float = 0.1) -> DataFrame:
        """Score every text in the blocks from ``tokenize``, whether or not it was used in training.

        Returns one row per text: ``doc_id``, ``n_tokens``, ``n_known``, ``score`` (the log10
        probability of the text, including its end token) and ``base_score`` (the same under a
        unigram model with additive smoothing of ``base_smoothing``).

        Scores are always finite. All unknown words are treated as one event, which receives the
        mass discounted from the unigrams. Empty texts consist of just the end token, and long texts
        are not truncated. Null and duplicate ids are preserved, and empty input gives empty output.
        """
        corpus = _Corpus(blocks, self.levels[0].dealing, self.tokens, self.texts)
        for level in self.levels:
            requests = corpus.map_blocks(
                partial(_Block.requests, length=level.length), PACKET_SCHEMA
            )
            corpus = corpus.knowing(
                stored(level.lookup(requests)), level.length, backoffs=True
            )
        return self._evaluate(corpus, base_smoothing)

    def _evaluate(self, corpus: _Corpus, base_smoothing: float) -> DataFrame:
        discounts = [level.discounts for level in self.levels]
        base_total = self.tokens + base_smoothing * (self.levels[0].size + 1)

        def score_block(block: _Block) -> pa.Table:
            counts = block.known(1)["count"]
            base_log_probs = np.log10((counts + base_smoothing) / base_total)
            probs = _token_probabilities(block, discounts, np.arange(len(block.codes)))
            scores = {
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": block.sum_per_text(np.sign(counts)[block.codes]),
                "base_score": block.sum_per_text(base_log_probs[block.codes]),
                "score": block.sum_per_text(np.log10(probs)),
            }
            return pa.table(scores)

        return corpus.map_blocks(score_block, _SCORES_SCHEMA)


def _token_probabilities(
    block: _Block, discounts: Sequence[Discounts], positions: np.ndarray
) -> np.ndarray:
    """Return token probabilities at ``positions``, backing off from order ``len(discounts)``."""
    length = len(discounts)
    if not length:
        return np.ones(len(positions))
    stats = block.known(length)
    ngram_idx = block.grams(length).at_token[positions]
    count = stats["count"][ngram_idx]
    total = COUNT_SCALE * block.history_counts(length)[ngram_idx]
    probs = discounts[-1].kept(count) / np.maximum(total, 1)
    if (unseen := count == 0).any():
        positions = positions[unseen]
        ngram_idx = ngram_idx[unseen]
        total = total[unseen]
        weight = np.divide(
            stats["freed"][ngram_idx], total, np.ones(len(total)), where=total > 0
        )
        if length > 1:
            suffix_idx = block.grams(length - 1).at_token[positions]
            suffix_total = np.maximum(
                COUNT_SCALE * block.history_counts(length - 1)[suffix_idx], 1
            )
            weight *= suffix_total / (suffix_total - stats["covered"][ngram_idx])
        probs[unseen] = weight * _token_probabilities(block, discounts[:-1], positions)
    return probs


def _fit(
    blocks: DataFrame,
    order: int,
    *,
    reliable_above: int = 5,
    shard_tokens: int = 1 << 20,
) -> tuple[KatzModel, _Corpus]:
    if order < 1 or reliable_above < 2:
        raise ValueError("order must be at least 1, and reliable_above at least 2")
    train_df = blocks.filter("training")
    totals = train_df.agg(F.sum("tokens"), F.sum(F.size("doc_ids"))).first()
    num_tokens, num_texts = (total or 0 for total in totals)
    num_shards = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        num_tokens // shard_tokens + 1,
    )
    partitioner = NgramPartitioner(
        num_shards, int(num_tokens / num_shards * _HISTORY_SHARE) + 1
    )
    corpus = _Corpus(train_df, partitioner, num_tokens, num_texts)
    levels = []
    for length in range(1, order + 1):
        suffix_discounts = levels[-1].discounts if levels else Discounts()
        get_packets = partial(corpus.count_packets, length)
        level, replies = NgramTable.count(
            get_packets, length, partitioner, suffix_discounts, reliable_above
        )
        corpus = corpus.knowing(replies, length, backoffs=False)
        levels.append(level)
    return KatzModel(tuple(levels), num_tokens, num_texts), corpus


@dataclass(frozen=True)
class _Corpus:
    """Token blocks, the model's training totals, and the n-gram table replies received so far."""

    blocks: DataFrame
    dealing: NgramPartitioner
    tokens: int
    texts: int
    replies: DataFrame | None = None

    def knowing(self, replies: DataFrame, length: int, *, backoffs: bool) -> _Corpus:
        tagged_df = replies.withColumns(
            {"length": lit(length), "backoffs": lit(backoffs)}
        )
        return replace(
            self,
            replies=(
                tagged_df if self.replies is None else self.replies.union(tagged_df)
            ),
        )

    def count_packets(self, length: int, shards: range) -> DataFrame:
        return self.map_blocks(
            lambda block: block.counts(length, shards), PACKET_SCHEMA
        )

    def map_blocks(self, func: Callable[[_Block], pa.Table], schema: str) -> DataFrame:
        by_block = self.blocks.groupBy("block")
        load_block = partial(_Block, self.dealing, self.tokens, self.texts)
        if self.replies is None:
            return by_block.applyInArrow(
                lambda row: func(load_block(row, None)), schema
            )
        return by_block.cogroup(self.replies.groupBy("sender")).applyInArrow(
            lambda row, replies: func(load_block(row, replies)), schema
        )


class _Block(TokenBlock):
    """An in-memory token block, with its replies from the n-gram tables."""

    def __init__(
        self,
        dealing: NgramPartitioner,
        tokens: int,
        texts: int,
        row: pa.Table,
        replies: pa.Table | None,
    ) -> None:
        super().__init__(row)
        self._dealing = dealing
        self._tokens = tokens
        self._texts = texts
        self._replies = replies
        self._grams = [self.unigrams()]
        self._known = {}
        self._keys_of = {}
        if replies is not None:
            # Re-encode the vocabulary in word id order so that the block's n-grams are sorted.
            stats_by_code = self.known(1)
            self.words, new_codes = distinct(stats_by_code["word_id"])
            old_codes = np.empty_like(self.words)
            old_codes[new_codes] = np.arange(len(new_codes))
            self._known[1] = {
                name: column[old_codes] for name, column in stats_by_code.items()
            }
            self.codes = new_codes[self.codes]
            self._grams, self._keys_of = [self.unigrams()], {}

    def grams(self, length: int) -> BlockNgrams:
        while len(self._grams) < length:
            self._grams.append(self.extend(self._grams[-1]))
        return self._grams[length - 1]

    def known(self, length: int) -> dict[str, np.ndarray]:
        """Return the n-gram table's reply columns, aligned with ``grams(length)``."""
        if length not in self._known:
            replies = self._replies.filter(pc.equal(self._replies["length"], length))
            names = (
                reply_columns(length)
                + ["freed", "covered"] * replies["backoffs"][0].as_py()
            )
            payloads = values(replies.sort_by("shard")["payload"])
            columns = np.hstack([unpack(payload, len(names)) for payload in payloads])
            columns[:, np.argsort(self._shards(length), kind="stable")] = columns.copy()
            self._known[length] = dict(zip(names, columns))
        return self._known[length]

    def history_counts(self, length: int) -> np.ndarray:
        """Return how often each n-gram's history was followed by a token in the training data."""
        return self._counts_by_history(length)[self.grams(length).histories]

    def counts(self, length: int, shards: range) -> pa.Table:
        """Build the input packets for ``NgramTable.count``."""
        ngram_idx = self.grams(length).at_token
        counts = np.bincount(ngram_idx)
        suffix_counts = np.zeros_like(counts)
        if length > 1:
            suffix_idx = self.grams(length - 1).at_token
            suffix_counts[ngram_idx] = self.known(length - 1)["count"][suffix_idx]
        return self._packets(
            length, shards, counts, suffix_counts, self._spread(length)
        )

    def requests(self, length: int) -> pa.Table:
        return self._packets(length, range(self._dealing.shards))

    def _keys(self, length: int) -> list[np.ndarray]:
        if length == 1:
            return [np.full(len(self.words), START), self.words]
        if length not in self._keys_of:
            ngrams = self.grams(length)
            history = [ids[ngrams.histories] for ids in self._histories(length)]
            self._keys_of[length] = [*history, self.words[ngrams.words]]
        return self._keys_of[length]

    def _histories(self, length: int) -> list[np.ndarray]:
        """Return the word ids of each distinct history."""
        if length == 1:
            return [np.array([START])]
        return [np.append(START, ids) for ids in self._keys(length - 1)[1 - length :]]

    def _counts_by_history(self, length: int) -> np.ndarray:
        if length == 1:
            return np.array([self._tokens])
        return np.append(self._texts, self.known(length - 1)["count"])

    def _spread(self, length: int) -> np.ndarray:
        return self._dealing.spread(self._counts_by_history(length))[
            self.grams(length).histories
        ]

    def _shards(self, length: int) -> np.ndarray:
        ngrams = self.grams(length)
        base_shard = self._dealing.home(self._histories(length))[ngrams.histories]
        return self._dealing.shard(
            base_shard, self._spread(length), self.words[ngrams.words]
        )

    def _packets(
        self, length: int, shards: range, *value_columns: np.ndarray
    ) -> pa.Table:
        columns = (*self._keys(length), *value_columns)
        payloads = {
            shard: pack([column[indices] for column in columns])
            for shard, indices in group_indices(self._shards(length))
            if shard in shards
        }
        schema = pa.schema(
            {"shard": pa.int64(), "sender": pa.int64(), "payload": pa.binary()}
        )
        return pa.table(
            [[*payloads], [self.number] * len(payloads), [*payloads.values()]],
            schema=schema,
        )

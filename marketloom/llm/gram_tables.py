"""Partitioned tables of n-gram counts and backoff weight sums, one per n-gram length.

An n-gram is a row of word ids: its history followed by its last word. N-grams are partitioned by
history, so a single task can both count them and compute the per-history aggregates. To avoid skew
from common words and phrases, a frequent history is split across consecutive shards in proportion
to its count. Spark then merges the partial aggregates of those few histories.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, isnull, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.hashing import splitmix64
from marketloom.llm.arrays import (
    batches_by_size,
    distinct,
    offsets,
    run_offsets,
    values,
)
from marketloom.llm.discounts import Discounts
from marketloom.llm.packets import PACKET_SCHEMA, find_rows, pack, sort_keys, unpack
from marketloom.llm.scratch import stored

# Padding id for history positions before the start of a text. Unknown words have id 0.
START = 1

_SHARD_COUNTS_SCHEMA = """
    shard long, histories binary, words binary, grams_seen array<long>,
    replies array<struct<sender: long, payload: binary>>,
    parts array<struct<history: array<long>, home: long, spread: long, grams_seen: array<long>,
                       covered: long>>"""
_REQUEST_BYTES = 4 << 20

# 2^64 divided by the golden ratio, as a signed 64-bit integer.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15 - (1 << 64)


@dataclass(frozen=True)
class NgramPartitioner:
    """Assigns n-grams to ``shards``. A history gets an extra shard per ``part_tokens`` tokens."""

    shards: int
    part_tokens: int

    def home(self, history: Sequence[np.ndarray]) -> np.ndarray:
        hashed = splitmix64(reduce(lambda acc, ids: acc * _GOLDEN_GAMMA + ids, history))
        return (hashed >> 32).view(np.int64) * self.shards >> 32

    def spread(self, history_counts: np.ndarray) -> np.ndarray:
        return np.minimum(history_counts // self.part_tokens + 1, self.shards)

    def shard(
        self, base_shard: np.ndarray, fanout: np.ndarray, last_word: np.ndarray
    ) -> np.ndarray:
        shard = base_shard + (
            ((last_word * _GOLDEN_GAMMA >> 32) & 0xFFFFFFFF) * fanout >> 32
        )
        shard[shard >= self.shards] -= self.shards
        return shard.astype(np.min_scalar_type(self.shards))


@dataclass(frozen=True)
class NgramTable:
    """A table of ``size`` distinct n-grams of one ``length``, with one ``shards`` row per shard.

    A history's backoff weight is derived from two exact sums over the words observed after it:
    ``freed``, their total discount, and ``covered``, their total discounted count under the
    lower-order history. ``spread_sums`` holds the totals for each split history, replicated to all
    of its shards.

    For unigrams, the history is ``START`` and the word is a hash. The table assigns the word ids.
    """

    length: int
    dealing: NgramPartitioner
    discounts: Discounts
    size: int
    shards: DataFrame
    spread_sums: DataFrame

    @classmethod
    def count(
        cls,
        get_packets: Callable[[range], DataFrame],
        length: int,
        dealing: NgramPartitioner,
        suffix_discounts: Discounts,
        reliable_above: int,
    ) -> tuple[NgramTable, DataFrame]:
        """Build a table by aggregating packets of keys, counts, suffix counts and history fan-outs.

        Also returns a reply to each packet with the total counts and, for unigrams, the word ids.
        ``get_packets`` is called for a subset of shards in each pass. Longer n-grams use more
        passes, which keeps the shuffle files on disk about as large as those for bigrams.
        """
        num_passes = min(max(length - 1, 1), dealing.shards)
        pass_dfs = []
        schema = to_arrow_schema(StructType.fromDDL(_SHARD_COUNTS_SCHEMA))

        def merge_counts(packets: pa.Table) -> pa.Table:
            row = _count_shard(
                length, dealing, suffix_discounts, reliable_above + 2, packets
            )
            return pa.Table.from_pylist([row], schema)

        for pass_idx in range(num_passes):
            shards = range(pass_idx, dealing.shards, num_passes)
            packets_df = get_packets(shards).withColumn(
                "task", expr(f"int(shard div {num_passes})")
            )
            by_shard = packets_df.repartitionById(len(shards), "task").groupBy("task")
            pass_dfs.append(
                stored(by_shard.applyInArrow(merge_counts, _SHARD_COUNTS_SCHEMA))
            )
        counts_df = reduce(DataFrame.union, pass_dfs)
        histogram = (
            counts_df.select(posexplode("grams_seen"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        counts_of_counts = [freq for _, freq in sorted(histogram)] or [0] * (
            reliable_above + 2
        )
        discounts = Discounts.good_turing(counts_of_counts[:-1])
        sums = stored(
            _aggregate_split_histories(
                counts_df.select(inline("parts")), discounts, dealing
            )
        )
        shards = counts_df.select("shard", "histories", "words")
        table = cls(length, dealing, discounts, sum(counts_of_counts), shards, sums)
        return table, counts_df.select("shard", inline("replies"))

    def lookup(self, requests: DataFrame) -> DataFrame:
        """Look up packets of keys, replying as ``count`` does plus ``freed`` and ``covered``.

        Missing entries are returned as zeros. Requests are streamed through each shard in batches,
        so there is no limit on their number.
        """
        load_shard = partial(_Shard, self.length, self.dealing, self.discounts)
        schema = to_arrow_schema(StructType.fromDDL(PACKET_SCHEMA))

        def lookup_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            shard_data = {}
            for (shard_id, is_data), group in groupby(
                rows, lambda r: (r["shard"], not r["payload"])
            ):
                if is_data:
                    shard_data = {shard_id: list(group)}
                    continue
                shard = load_shard(shard_id, shard_data.pop(shard_id, []))
                for request_batch in batches_by_size(
                    group, lambda row: len(row["payload"]), _REQUEST_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(
                        shard.answer(request_batch), schema
                    )

        union_df = self.shards
        for df in (self.spread_sums, requests):
            union_df = union_df.unionByName(df, allowMissingColumns=True)
        partitioned_df = union_df.repartitionById(
            self.dealing.shards, col("shard").cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "shard", isnull("words"), "sender"
        )
        return sorted_df.mapInArrow(lookup_partition, PACKET_SCHEMA)


def reply_columns(length: int) -> list[str]:
    return ["count", "word_id"] if length == 1 else ["count"]


def _count_shard(
    length: int,
    dealing: NgramPartitioner,
    suffix_discounts: Discounts,
    count_cap: int,
    packets: pa.Table,
) -> dict:
    width = max(length, 2)
    shard_id = packets["shard"][0].as_py()
    rows, packet_offsets = _unpack_all(values(packets["payload"]), width + 3)
    ngram_idx = distinct(
        sort_keys(rows[:width], spare_bits=rows.shape[1].bit_length())
    )[1]
    counts = np.bincount(ngram_idx, rows[width]).astype(np.int64)
    unique_idx = np.empty_like(counts)
    unique_idx[ngram_idx] = np.arange(len(ngram_idx))
    rows = rows.take(unique_idx, axis=1)

    bounds = run_offsets(sort_keys(rows[: width - 1]))
    histories = rows[: width - 1, bounds[:-1]]
    fanout = rows[-1, bounds[:-1]]
    covered = np.add.reduceat(suffix_discounts.kept(rows[-2]), bounds[:-1])

    def build_histogram(ngram_counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.minimum(ngram_counts, count_cap), minlength=count_cap + 1
        )[1:]

    split_indices = np.flatnonzero(fanout > 1)
    partial_aggregates = [
        {
            "history": histories[:, i].tolist(),
            "home": base_shard,
            "spread": fanout[i],
            "grams_seen": build_histogram(counts[bounds[i] : bounds[i + 1]]),
            "covered": covered[i],
        }
        for i, base_shard in zip(
            split_indices, dealing.home(histories[:, split_indices])
        )
    ]
    replies = np.split(
        _entries(length, counts, shard_id, dealing)[:, ngram_idx],
        packet_offsets,
        axis=1,
    )
    deltas = np.diff(histories[0], prepend=0)
    return {
        "shard": shard_id,
        "histories": pack([deltas, *histories[1:], np.diff(bounds), covered]),
        "words": pack([rows[width - 1], counts]),
        "grams_seen": build_histogram(counts),
        "replies": list(zip(packets["sender"].to_pylist(), map(pack, replies))),
        "parts": partial_aggregates,
    }


class _Shard:
    """An in-memory shard, built from its ``shards`` row (if any) and its ``spread_sums`` rows."""

    def __init__(
        self,
        length: int,
        dealing: NgramPartitioner,
        discounts: Discounts,
        shard_id: int,
        rows: list[dict],
    ) -> None:
        self._width = max(length, 2)
        histories, (words, counts) = (
            np.empty((n, 0), np.int64) for n in (self._width + 1, 2)
        )
        if rows and rows[0]["words"]:
            shard_row, *rows = rows
            histories = unpack(shard_row["histories"], self._width + 1)
            words, counts = unpack(shard_row["words"], 2)
        histories[0] = np.cumsum(histories[0])
        self._histories, (sizes, covered) = histories[:-2], histories[-2:]
        self._sums = np.stack(
            [np.diff(offsets(discounts.freed(counts))[offsets(sizes)]), covered]
        )
        self._grams = np.stack([np.arange(len(sizes)).repeat(sizes) + 1, words])
        self._entries = _entries(length, counts, shard_id, dealing)
        totals = sorted([*row["history"], row["freed"], row["covered"]] for row in rows)
        self._spread = np.array(totals, np.int64).reshape(-1, self._width + 1).T

    def answer(self, requests: list[dict]) -> list[dict]:
        keys, packet_offsets = _unpack_all(
            [row["payload"] for row in requests], self._width
        )
        history_idx = find_rows(self._histories, keys[:-1])
        ngram_idx = find_rows(self._grams, np.stack([history_idx + 1, keys[-1]]))
        entries = _take_rows_or_zero(self._entries, ngram_idx)
        local_sums = _take_rows_or_zero(self._sums, history_idx)
        global_sums = _take_rows_or_zero(
            self._spread[-2:], find_rows(self._spread[:-2], keys[:-1])
        )
        replies = np.split(
            np.vstack([entries, np.maximum(local_sums, global_sums)]),
            packet_offsets,
            axis=1,
        )
        return [row | {"payload": pack(reply)} for row, reply in zip(requests, replies)]


def _entries(
    length: int, counts: np.ndarray, shard_id: int, dealing: NgramPartitioner
) -> np.ndarray:
    """Build a shard's ``reply_columns``. Frequent words get small ids, which compress well."""
    if length > 1:
        return counts[None]
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return np.stack([counts, ranks * dealing.shards + shard_id + START + 1])


def _aggregate_split_histories(
    partials_df: DataFrame, discounts: Discounts, dealing: NgramPartitioner
) -> DataFrame:
    amounts = discounts.freed(np.arange(len(discounts.amounts)) + 1).tolist()
    freed = sum(col("grams_seen")[i] * amount for i, amount in enumerate(amounts))
    totals_df = partials_df.groupBy("history", "home", "spread").agg(
        F.sum(freed).alias("freed"), F.sum("covered").alias("covered")
    )
    exploded_df = totals_df.selectExpr(
        "explode(sequence(home, home + spread - 1)) as unwrapped", "*"
    )
    return exploded_df.selectExpr(
        f"unwrapped % {dealing.shards} as shard", "history", "freed", "covered"
    )


def _unpack_all(payloads: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packets' concatenated rows and the start offset of each packet after the first."""
    arrays = [unpack(payload, width) for payload in payloads]
    return np.hstack(arrays), offsets([array.shape[1] for array in arrays])[1:-1]


def _take_rows_or_zero(columns: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select rows by index, returning zeros for index -1."""
    return np.pad(columns, [(0, 0), (0, 1)])[:, indices]

"""Reversible deduplication of lines that occur in many documents.

An exact count table tracks the document frequency of every line. Sharded cuckoo filters contain
only the lines whose count has reached the threshold: a line is added when an insert brings it to
the threshold, and removed when a delete drops it below. To clean a text, its lines are first probed
against the filters, and only the few candidates are looked up in the exact table.

A line is normalized by trimming ASCII whitespace and lowercasing A-Z. Its key is 128 bits of the
result's SHA-256, stored in ``high`` and ``low``. Blank lines have no key and are never removed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
)

from marketloom.llm.arrays import group_indices, values
from marketloom.llm.corpus import digest, temp_column_name, utf8_bytes
from marketloom.llm.cuckoo import CuckooFilter, FilterFullError
from marketloom.llm.scratch import shuffle_partitions, stored
from marketloom.sources.files import list_paths

KEY = ["high", "low"]

# Each update writes its deltas for these tables to a new folder. ``settings`` is written last, and
# the update is committed only once that write completes.
_TABLES = {
    "references": "doc_id long, high long, low long, change int",
    "counts": "high long, low long, change long",
    "filters": "shard long, content binary, version int",
    "settings": "min_docs int, shards int",
}


class LineIndex:
    """Incremental index of document lines, stored in ``folder``. Supports one writer at a time.

    Documents are identified by ``doc_id``: rows with the same id, including null, count as one
    document with the union of their lines. Inserts and deletes are therefore idempotent, and an
    interrupted update is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        """Open an existing index initialized by ``create``."""
        self._spark, self.folder = spark, folder
        markers = list_paths(spark, folder, "update-*/settings/_SUCCESS")
        self._updates = [marker.rsplit("/", 2)[0] for marker in markers]
        if not self._updates:
            raise FileNotFoundError(f"There is no line index in {folder}")
        self.min_docs, self.shards = self._read("settings", self._updates[:1]).first()

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, min_docs: int, shards: int | None = None
    ) -> LineIndex:
        """Create an empty index that removes lines found in at least ``min_docs`` documents.

        ``shards`` sets the number of filters and defaults to the number of shuffle partitions.
        """
        if min_docs < 1:
            raise ValueError("min_docs must be at least 1")
        if list_paths(spark, folder, "update-*/settings/_SUCCESS"):
            raise FileExistsError(f"There is already a line index in {folder}")
        _commit(
            spark,
            _new_update_path(folder, 0),
            min_docs,
            shards or shuffle_partitions(spark),
        )
        return cls(spark, folder)

    def insert(self, docs: DataFrame) -> None:
        """Index the lines of ``docs``, which must have ``doc_id`` and ``text`` columns."""
        lines = _explode_keyed_lines(docs, col("doc_id").cast("long"))
        new_references = lines.select(col("owner").alias("doc_id"), *KEY).distinct()
        if len(self._updates) > 1:
            new_references = new_references.subtract(self.references(docs))
        self._apply(new_references, +1)

    def delete(self, docs: DataFrame) -> None:
        """Remove all line references for each ``doc_id`` in ``docs``. ``text`` is not required."""
        self._apply(self.references(docs), -1)

    def compacted(self, folder: str, shards: int | None = None) -> LineIndex:
        """Copy the index to a new folder without its update history, and return the copy."""
        new_index = LineIndex.create(
            self._spark, folder, self.min_docs, shards or self.shards
        )
        new_index._apply(self.references(), +1)
        return new_index

    def references(self, docs: DataFrame | None = None) -> DataFrame:
        """Return the current (``doc_id``, key) pairs, optionally limited to the ids in ``docs``."""
        deltas = self._read("references")
        if docs is not None:
            doc_ids = docs.select(col("doc_id").alias("wanted")).distinct()
            deltas = deltas.join(doc_ids, expr("doc_id <=> wanted"), "semi")
        net_deltas = deltas.groupBy("doc_id", *KEY).agg(F.sum("change").alias("change"))
        return net_deltas.filter("change > 0").drop("change")

    def counts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the exact ``n_docs`` of each referenced key, optionally limited to ``keys``."""
        deltas = self._read("counts")
        if keys is not None:
            deltas = deltas.join(keys.select(KEY), KEY, "semi")
        return (
            deltas.groupBy(KEY)
            .agg(F.sum("change").alias("n_docs"))
            .filter("n_docs > 0")
        )

    def filters(self) -> DataFrame:
        """Return the latest serialized filter (``content``) for each ``shard`` that has one."""
        latest = max_by("content", "version").alias("content")
        return self._read("filters").groupBy("shard").agg(latest)

    def strip(self, docs: DataFrame, *, broadcast_bytes: int = 64 << 20) -> DataFrame:
        """Remove the frequent lines from each ``text``, and add ``n_lines`` and ``n_dropped``.

        The documents need not be in the index. Filters totaling at most ``broadcast_bytes`` are
        broadcast; otherwise they are cogrouped with the keys by shard. The result is the same.

        Lines are split on line feeds. A null or empty text counts as one blank line and is left
        unchanged, and a text with all its lines removed becomes empty. All rows and columns are
        preserved, including duplicates, except that the two added columns overwrite any of the same
        name. Texts and lines may be of any length. Empty input produces empty output.
        """
        lines = _explode_keyed_lines(docs, digest(utf8_bytes())).withColumn(
            "shard", self._shard()
        )
        candidates = stored(self._passing_filters(lines, broadcast_bytes).distinct())
        counts = self.counts(candidates.select(KEY).distinct())
        frequent_keys = stored(counts.filter(col("n_docs") >= self.min_docs))
        confirmed = candidates.join(frequent_keys, KEY, "semi")
        owner_col = temp_column_name()
        dropped_col = temp_column_name()
        removals = (
            confirmed.groupBy("owner")
            .agg(collect_list("line_no"))
            .toDF(owner_col, dropped_col)
        )
        joined = docs.withColumn(owner_col, digest(utf8_bytes())).join(
            stored(removals), owner_col, "left"
        )
        return _drop_lines(joined.drop(owner_col), dropped_col)

    def _apply(self, references: DataFrame, delta: int) -> None:
        version = len(self._updates)
        folder = _new_update_path(self.folder, version)
        references = stored(
            references.withColumn("change", lit(delta)), f"{folder}/references"
        )
        deltas = references.groupBy(KEY).agg(F.sum("change").alias("change"))
        deltas = stored(deltas, f"{folder}/counts")

        old_count = coalesce("n_docs", lit(0))
        crosses_threshold = (old_count >= self.min_docs) != (
            old_count + col("change") >= self.min_docs
        )
        crossing_keys = deltas.join(self.counts(deltas), KEY, "left").filter(
            crosses_threshold
        )
        filter_deltas = crossing_keys.select(
            self._shard().alias("shard"), "low", "change"
        )
        updated = stored(
            self.filters()
            .groupBy("shard")
            .cogroup(filter_deltas.groupBy("shard"))
            .applyInArrow(_update_filter, "shard long, content binary")
        )
        filters = updated.dropna()
        full_shards = updated.filter("content is null")
        if not full_shards.isEmpty():
            filters = filters.union(
                self._rebuilt(full_shards, self._read("counts").union(deltas))
            )
        stored(filters.withColumn("version", lit(version)), f"{folder}/filters")
        _commit(self._spark, folder, self.min_docs, self.shards)
        self._updates.append(folder)

    def _rebuilt(self, shards: DataFrame, deltas: DataFrame) -> DataFrame:
        """Build larger filters for ``shards`` from the keys, as fingerprints cannot be rehashed."""
        shard_deltas = deltas.withColumn("shard", self._shard()).join(
            shards, "shard", "semi"
        )
        counts = shard_deltas.groupBy("shard", *KEY).agg(
            F.sum("change").alias("n_docs")
        )
        frequent_keys = counts.filter(col("n_docs") >= self.min_docs)
        return frequent_keys.groupBy("shard").applyInArrow(
            _build_filter, "shard long, content binary"
        )

    def _passing_filters(self, lines: DataFrame, broadcast_bytes: int) -> DataFrame:
        filters = self.filters()
        if (filters.agg(F.sum(length("content"))).first()[0] or 0) <= broadcast_bytes:
            broadcast_filters = self._spark.sparkContext.broadcast(
                dict(filters.collect())
            )
            return lines.mapInArrow(
                lambda batches: (
                    _apply_cuckoo_filters(batch, broadcast_filters.value)
                    for batch in batches
                ),
                lines.schema,
            )

        def probe_shard(held: pa.Table, keys: pa.Table) -> pa.Table:
            return _apply_cuckoo_filters(
                keys, dict(zip(values(held["shard"]), values(held["content"])))
            )

        keys = lines.select("shard", *KEY).distinct()
        cogrouped = filters.groupBy("shard").cogroup(keys.groupBy("shard"))
        return lines.join(
            stored(cogrouped.applyInArrow(probe_shard, keys.schema)), KEY, "semi"
        )

    def _shard(self) -> Column:
        return pmod("high", lit(self.shards))

    def _read(self, table: str, update_paths: list[str] | None = None) -> DataFrame:
        paths = [f"{update}/{table}" for update in update_paths or self._updates[1:]]
        df = self._spark.read.schema(_TABLES[table]).parquet(*paths)
        return df if paths else df.limit(0)


def _new_update_path(folder: str, version: int) -> str:
    return f"{folder}/update-{version:08d}-{uuid.uuid4().hex}"


def _commit(spark: SparkSession, update: str, min_docs: int, shards: int) -> None:
    settings = spark.sql(f"select {min_docs:d} as min_docs, {shards:d} as shards")
    writer = settings.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(f"{update}/settings")


def _explode_keyed_lines(docs: DataFrame, owner: Column) -> DataFrame:
    """Return one row per non-blank line, with its ``owner``, zero-based ``line_no`` and key."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_counts = []
            line_numbers = []
            digests = bytearray()
            for text in batch["text"]:
                keys = [line.strip() for line in text.as_py().lower().split(b"\n")]
                non_blank_indices = [i for i, key in enumerate(keys) if key]
                digests += b"".join(
                    hashlib.sha256(keys[i]).digest()[:16] for i in non_blank_indices
                )
                line_numbers += non_blank_indices
                line_counts.append(len(non_blank_indices))
            high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            owners = batch["owner"].take(np.repeat(np.arange(len(batch)), line_counts))
            line_no = pa.array(line_numbers, pa.int32())
            yield pa.record_batch(
                {"owner": owners, "line_no": line_no, "high": high, "low": low}
            )

    texts = docs.select(owner.alias("owner"), utf8_bytes().alias("text"))
    return texts.mapInArrow(
        hash_lines, f"owner {texts.dtypes[0][1]}, line_no int, high long, low long"
    )


def _drop_lines(docs: DataFrame, dropped_col: str) -> DataFrame:
    """Remove from ``text`` the lines whose numbers are listed in ``dropped_col``."""
    lines_col = temp_column_name()
    lines = col(lines_col)
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_col)
    cleaned_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    output_columns = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    with_lines = docs.withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
    return with_lines.withColumns(output_columns).drop(lines_col, dropped_col)


def _apply_cuckoo_filters[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, filters: dict[int, bytes]
) -> Rows:
    mask = np.zeros(len(rows), bool)
    keys = values(rows["low"])
    for shard, indices in group_indices(values(rows["shard"])):
        if shard in filters:
            mask[indices] = CuckooFilter(filters[shard]).contains(keys[indices])
    return rows.filter(mask)


def _update_filter(held: pa.Table, moves: pa.Table) -> pa.Table:
    """Apply key inserts and deletes to a shard's filter. ``content`` is null on overflow."""
    if not len(moves):
        return held.slice(0, 0)
    if not len(held):
        return _build_filter(moves)
    cuckoo_filter = CuckooFilter(held["content"][0].as_py())
    keys = values(moves["low"])
    is_insert = values(moves["change"]) > 0
    try:
        cuckoo_filter.remove(keys[~is_insert])
        cuckoo_filter.add(keys[is_insert])
    except FilterFullError:
        return _filter_row(moves, None)
    return _filter_row(moves, bytes(cuckoo_filter))


def _build_filter(keys: pa.Table) -> pa.Table:
    return _filter_row(keys, bytes(CuckooFilter.holding(values(keys["low"]))))


def _filter_row(keys: pa.Table, content: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": keys["shard"][:1], "content": pa.array([content], pa.binary())}
    )

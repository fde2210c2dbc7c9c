"""Partition a corpus into size-balanced shards clustered by metadata, using only the DataFrame API.

Shards are the leaves of a k-d tree. Each node is split along its widest dimension at the
byte-weighted median until it holds a single shard. All nodes on a level are split together. Medians
are exact and use range-partitioned prefix sums, so no node or value has to fit in one task. Planning
uses only a few numbers per document; the text is not shuffled until the shards are written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from marketloom.functions.joins import lookup_join
from marketloom.llm.corpus import digest, temp_column_name, row_digest, utf8_bytes
from marketloom.llm.prefix_sums import with_prefix_sums
from marketloom.llm.scratch import stored

# Key of an indivisible unit: a group of identical texts, or one member of an oversized group.
_UNIT_KEY = ["text_digest", "member"]

# The leading underscore makes Spark skip this folder when reading the shards.
_MANIFEST_PATH = "_manifest/shards"


@dataclass(frozen=True)
class KdSharding:
    """Split a corpus into shards of about ``target_bytes`` each, or a fixed number of ``shards``.

    ``dimensions`` are columns or expressions of any orderable type, sorted nulls first. A
    dimension's width is its range if numeric and its distinct count otherwise, normalized by its
    width over the full corpus. Ties are broken by dimension order.

    Identical texts are co-located in one shard using their minimum coordinates, unless their total
    size exceeds both the largest document and ``tolerance`` times the target. Shard sizes therefore
    deviate from the target by at most roughly the larger of those two values.
    """

    dimensions: Sequence[Column | str]
    target_bytes: int | None = None
    shards: int | None = None
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        size_options = [
            size for size in (self.target_bytes, self.shards) if size is not None
        ]
        if len(size_options) != 1 or size_options[0] < 1 or not self.dimensions:
            raise ValueError(
                "Give dimensions, and a positive target_bytes or number of shards"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

        ``size`` is the UTF-8 byte length of ``text`` plus one for a terminator. ``slot`` is the
        contiguous 0-based row number within a shard, ordered by ``doc_id``. The result does not
        depend on input partitioning.

        Null text is treated as empty. Null and duplicate ids are allowed, and each duplicate row
        gets its own slot. Ties along a dimension are broken by hash. Texts larger than the target
        are not split, which may leave some shards empty. Other columns are ignored. Empty input
        produces empty output.
        """
        return self._place(docs, lit(None).cast("binary")).drop("identity")

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot`` to ``docs`` as in ``plan``, overwriting them if present."""
        join_key = temp_column_name()
        assignments = self._place(docs, row_digest()).selectExpr(
            f"identity as {join_key}", "shard", "slot"
        )
        unique_docs = (
            docs.withColumn(join_key, row_digest())
            .dropDuplicates([join_key])
            .drop("shard", "slot")
        )
        return lookup_join(assignments, unique_docs, join_key).drop(join_key)

    def write(self, docs: DataFrame, folder: str) -> None:
        """Write the result of ``assign`` to a new ``folder``, partitioned by shard, in slot order.

        The manifest (see ``read_manifest``) is written last, so it only exists for complete output.
        """
        point_col = temp_column_name()
        assigned = stored(self.assign(docs.withColumn(point_col, self._point())))
        assigned.drop(point_col).orderBy("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(folder)
        axes = assigned.schema[point_col].dataType.names
        min_values, max_values = (
            struct(*(agg_fn(col(point_col)[axis]).alias(axis) for axis in axes))
            for agg_fn in (F.min, F.max)
        )
        manifest = assigned.groupBy("shard").agg(
            count("*").alias("n_docs"),
            F.sum(length(utf8_bytes()).cast("long") + 1).alias("size"),
            min_values.alias("least"),
            max_values.alias("greatest"),
        )
        manifest.write.parquet(f"{folder}/{_MANIFEST_PATH}")

    def _place(self, docs: DataFrame, row_key: Column) -> DataFrame:
        doc_stats = stored(self._measure(docs, row_key))
        total_size, max_size = (
            size or 1 for size in doc_stats.agg(F.sum("size"), F.max("size")).first()
        )
        num_shards = self.shards or -(-total_size // self.target_bytes)
        doc_stats = _with_member_index(
            doc_stats, max(max_size, int(self.tolerance * total_size / num_shards))
        )

        units = doc_stats.groupBy(_UNIT_KEY).agg(
            F.sum("size").alias("size"), F.min("point").alias("point")
        )
        units = stored(units.withColumns({"shard": lit(0), "leaves": lit(num_shards)}))
        global_widths = units.agg(*_dimension_widths(units)).first()
        for _ in range((num_shards - 1).bit_length()):
            units = stored(_split_nodes(units, global_widths))

        assigned = doc_stats.drop("point").join(
            units.select(*_UNIT_KEY, "shard"), _UNIT_KEY
        )
        sort_cols = ["doc_id", "text_digest", "identity", "row_no"]
        with_slots = with_prefix_sums(assigned, col("shard"), sort_cols, slot=lit(1))
        return with_slots.select(
            "doc_id", "size", "text_crc32", "shard", "slot", "identity"
        )

    def _point(self) -> Column:
        axes = (
            col(axis) if isinstance(axis, str) else axis for axis in self.dimensions
        )
        return struct(*(axis.alias(f"axis_{i}") for i, axis in enumerate(axes)))

    def _measure(self, docs: DataFrame, row_key: Column) -> DataFrame:
        return docs.select(
            "doc_id",
            (length(utf8_bytes()).cast("long") + 1).alias("size"),
            crc32(utf8_bytes()).alias("text_crc32"),
            digest(utf8_bytes()).alias("text_digest"),
            self._point().alias("point"),
            row_key.alias("identity"),
            monotonically_increasing_id().alias("row_no"),
        )


def read_manifest(
    spark: SparkSession,
    folder: str,
    ranges: Mapping[int, tuple[object, object]] | None = None,
) -> DataFrame:
    """Read each written shard's ``n_docs``, ``size``, and ``least`` and ``greatest`` coordinates.

    ``ranges`` maps dimension indices to inclusive (lower, upper) bounds. Shards that cannot contain
    a matching document are pruned. Nulls never match a range.
    """
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST_PATH}")
    for i, (lower, upper) in (ranges or {}).items():
        shard_min, shard_max = (
            col(bound)[f"axis_{i}"] for bound in ("least", "greatest")
        )
        manifest = manifest.filter((shard_min <= upper) & (shard_max >= lower))
    return manifest


def _with_member_index(df: DataFrame, max_group_bytes: int) -> DataFrame:
    """Add ``member``: the row index within duplicate groups over ``max_group_bytes``, else 0."""
    group_sizes = df.groupBy("text_digest").agg(F.sum("size").alias("size"))
    large_groups = stored(
        group_sizes.filter(col("size") > max_group_bytes).select("text_digest")
    )
    # ``row_no`` only breaks ties between otherwise identical rows, so it cannot change the result.
    sort_cols = ["doc_id", "point", "identity", "row_no"]
    large_group_rows = df.join(large_groups, "text_digest", "semi")
    numbered = with_prefix_sums(
        large_group_rows, col("text_digest"), sort_cols, member=lit(1)
    )
    small_group_rows = df.join(large_groups, "text_digest", "anti").withColumn(
        "member", lit(0)
    )
    return stored(numbered).unionByName(small_group_rows)


def _dimension_widths(units: DataFrame) -> list[Column]:
    """Build a width aggregate for each dimension. Numeric ranges ignore non-finite values."""
    widths = []
    for field in units.schema["point"].dataType:
        value = col("point")[field.name]
        if isinstance(field.dataType, NumericType):
            half = value.cast("double") / 2
            finite = when(F.abs(half) < float("inf"), half)
            widths.append(F.max(finite) - F.min(finite))
        else:
            widths.append(count_distinct(struct(value)) - 1)
    return widths


def _split_nodes(units: DataFrame, global_widths: Sequence[float | None]) -> DataFrame:
    """Assign each unit to a child node, identified by its first ``shard`` and number of ``leaves``.

    Each unit goes to the child containing its byte midpoint. With an odd leaf count, the split
    point shifts from the median so that each child's size is proportional to its leaf count.
    """
    relative_widths = (
        coalesce(width / (global_width or 1), lit(0.0))
        for width, global_width in zip(_dimension_widths(units), global_widths)
    )
    nodes = units.groupBy("shard").agg(
        F.sum("size").alias("bytes"), array(*relative_widths).alias("wide")
    )
    widest_axis = array_position("wide", array_max("wide")) - 1
    joined = units.join(
        stored(nodes.select("shard", "bytes", widest_axis.alias("axis"))), "shard"
    )

    axes = enumerate(units.schema["point"].dataType.names)
    sort_cols = [when(col("axis") == i, col("point")[name]) for i, name in axes]
    with_offsets = with_prefix_sums(
        joined, col("shard"), [*sort_cols, *_UNIT_KEY], before=col("size")
    )
    left_leaves = expr("int(leaves div 2)")
    is_left = (col("before") + col("size") / 2) / col("bytes") < left_leaves / col(
        "leaves"
    )
    child_cols = {
        "shard": col("shard") + when(is_left, 0).otherwise(left_leaves),
        "leaves": when(is_left, left_leaves).otherwise(col("leaves") - left_leaves),
    }
    return with_offsets.withColumns(child_cols).select(units.columns)

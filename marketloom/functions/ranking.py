"""Ranks, top-k and running totals, for small reports and arbitrarily large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from marketloom.workspace import materialize

Ordering = Column | str

# monotonically_increasing_id() stores a row's position within its partition in its low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_rank(report: DataFrame, *order: Ordering) -> DataFrame:
    """Add a 1-based ``rank_no`` to an aggregated report. Large tables need ``with_row_number``."""
    return report.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


def global_window_agg(aggregate: Column) -> Column:
    """Compute ``aggregate`` over all rows of an aggregated report, repeating it on each row."""
    return aggregate.over(Window.partitionBy())


def top(df: DataFrame, size: int, *order: Ordering) -> DataFrame:
    """Return the top ``size`` rows of a table of any size, with ``rank_no`` as the first column."""
    return with_rank(df.orderBy(*order).limit(size), *order).select(
        "rank_no", *df.columns
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], size: int, *order: Ordering
) -> DataFrame:
    """Return the top ``size`` rows of each group, with ``rank_no``.

    For sizes up to 1,000 Spark also applies the limit before the shuffle, so a skewed group
    shuffles only ``size`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", row_number).filter(col("rank_no") <= size)


def with_row_number(df: DataFrame, name: str, *order: Ordering) -> DataFrame:
    """Add a 0-based row number to a table of any size. The order is arbitrary unless specified.

    Each partition numbers its own rows and adds the sizes of the preceding partitions. The
    partitions are materialized first, so the numbering is stable across task retries.
    """
    ordered = df.orderBy(*order) if order else df
    local_index = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    offset_df = _with_partition_offsets(ordered.withColumn(name, local_index), lit(1))
    return offset_df.select(*df.columns, (col("_offset") + col(name)).alias(name))


def with_running_total(
    df: DataFrame, name: str, weight_col: str, *order: Ordering
) -> DataFrame:
    """Add a running total of ``weight_col``, excluding the current row, to a table of any size."""
    offset_df = _with_partition_offsets(df.repartitionByRange(*order), col(weight_col))
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_total = col("_offset") + F.sum(weight_col).over(window) - col(weight_col)
    return offset_df.select(*df.columns, preceding_total.alias(name))


def _with_partition_offsets(df: DataFrame, weight: Column) -> DataFrame:
    """Add the partition id, ``_part``, and the total weight of earlier partitions, ``_offset``."""
    materialized = materialize(df.withColumn("_part", spark_partition_id()))
    partition_sizes = materialized.groupBy("_part").agg(F.sum(weight).alias("_size"))
    offset = F.sum("_size").over(Window.orderBy("_part")) - col("_size")
    partition_offsets = partition_sizes.select("_part", offset.alias("_offset"))
    return materialized.join(broadcast(partition_offsets), "_part")

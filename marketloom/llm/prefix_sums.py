"""Compute prefix sums over arbitrarily large groups using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from marketloom.llm.scratch import stored


def with_prefix_sums(
    df: DataFrame, group_key: Column, order: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression, grouped by ``group_key``.

    Groups are range-partitioned, so they need not fit in one partition. Each partition computes
    local prefix sums and adds the totals of the preceding partitions. The partitioned data is
    materialised first so that task retries see the same range boundaries.
    """
    partitioned_df = df.withColumn("_group", group_key).repartitionByRange(
        "_group", *order
    )
    rows = stored(partitioned_df.withColumn("_range", spark_partition_id()))
    keys = ["_group", "_range"]
    preceding_rows = Window.unboundedPreceding, -1
    group_window = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*preceding_rows)
    )
    local_window = (
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(*preceding_rows)
    )

    def sum_over(expr: Column, window: Window) -> Column:
        return coalesce(F.sum(expr).over(window), lit(0))

    partition_offsets = rows.groupBy(*keys).agg(
        *(
            sum_over(F.sum(expr), group_window).alias(f"_{name}")
            for name, expr in exprs.items()
        )
    )
    sum_types = dict(
        rows.agg(*(F.sum(expr).alias(name) for name, expr in exprs.items())).dtypes
    )
    prefix_sums = (
        (col(f"_{name}").cast(sum_types[name]) + sum_over(expr, local_window)).alias(
            name
        )
        for name, expr in exprs.items()
    )
    return rows.join(partition_offsets, keys).select(*df.columns, *prefix_sums)

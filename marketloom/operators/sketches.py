"""Approximate aggregations using bounded-size, mergeable sketches, when exact ones cost too much."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from marketloom.functions.dates import week_start
from marketloom.operators.behavior.sessions import with_clean_query

QUANTILE_METRICS = (
    "search_frequency",
    "avg_session_duration",
    "click_through_rate",
    "conversion_rate",
)
PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^14 HyperLogLog registers take 16 kB and give a standard error of 0.8%.
_LOG_REGISTERS = 14

# Per-partition sketches from a large scan are merged into this many groups before the final merge.
_MERGE_GROUPS = 128


def build_weekly_sketches(
    events: DataFrame, population: str, member_col: str, time_col: str
) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of distinct members for each week."""
    return events.groupBy(
        lit(population).alias("population"), week_start(time_col).alias("week_start")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(member_col), _LOG_REGISTERS).alias("sketch"),
    )


def estimate_rolling_active_members(
    sketches: DataFrame, window_weeks: int = 4
) -> DataFrame:
    """Estimate distinct members per week and trailing ``window_weeks`` weeks from sketches only."""
    return (
        sketches.withColumn("age", explode(lit(list(range(window_weeks)))))
        .groupBy("population", expr("date_add(week_start, 7 * age) as week_start"))
        .agg(
            expr("sum(row_count) filter (where age = 0) as row_count"),
            expr(
                "max(hll_sketch_estimate(sketch)) filter (where age = 0) as active_1w"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"active_{window_weeks}w"
            ),
        )
        .filter("row_count is not null")
    )


def estimate_metric_quantiles(
    metrics: DataFrame,
    metric_cols: Sequence[str] = QUANTILE_METRICS,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate per-user metric quantiles with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [pct / 100 for pct in percentiles]
    return (
        metrics.unpivot([], list(metric_cols), "metric", "value")
        .filter("value is not null")
        .groupBy("metric")
        .agg(
            count("*").alias("user_count"),
            percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
        .withColumn("by_pct", map_from_arrays(lit(list(percentiles)), "estimates"))
        .select("metric", "user_count", explode("by_pct").alias("pct", "estimate"))
        .select("metric", "pct", "user_count", "estimate")
    )


def estimate_frequent_queries(
    sessions: DataFrame, min_share: float = 0.004, max_error: float = 0.0005
) -> DataFrame:
    """Return the cleaned queries estimated to account for at least ``min_share`` of all searches.

    A Misra-Gries sketch bounds each count's error by ``max_error`` times the number of searches.
    Memory usage depends only on ``max_error``, and the query rows are never shuffled.
    """
    num_counters = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    # Spark cannot combine zero sketches; this row guarantees one even when there are no searches.
    placeholder_df = sessions.sparkSession.sql("select string(null) as query")
    return (
        with_clean_query(sessions)
        .select("query")
        .union(placeholder_df)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(query, {num_counters}) as summary"),
            count("query").alias("searches"),
        )
        .agg(
            expr(f"approx_top_k_combine(summary, {num_counters}) as summary"),
            F.sum("searches").alias("total_searches"),
        )
        .selectExpr(
            "total_searches", f"inline(approx_top_k_estimate(summary, {top_k}))"
        )
        .filter(isnotnull("item") & (col("count") >= col("total_searches") * min_share))
        .selectExpr("item as query", "count as estimated_searches", "total_searches")
    )

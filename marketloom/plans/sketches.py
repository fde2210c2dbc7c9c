"""Approximate queries that run in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import sketches
from marketloom.operators.behavior.metrics import user_metrics
from marketloom.operators.behavior.sessions import filter_identified_sessions
from marketloom.sources.files import write_parquet
from marketloom.sources.tables import read_table
from marketloom.workspace import resolve_output_folder


def approx_weekly_active(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``weekly_sketches`` and estimate active stores and users over one and four weeks."""
    orders = read_table(spark, data_dir, "shop_orders")
    sessions = filter_identified_sessions(read_table(spark, data_dir, "user_sessions"))
    store_sketches = sketches.build_weekly_sketches(
        orders, "stores", "store_id", "created_at"
    )
    user_sketches = sketches.build_weekly_sketches(
        sessions, "users", "user_id", "searched_at"
    )
    folder = resolve_output_folder(spark, out_dir, "weekly-active")
    return sketches.estimate_rolling_active_members(
        write_parquet(store_sketches.union(user_sketches), folder, "weekly_sketches")
    )


def approx_behavior_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the per-user behaviour metrics."""
    return sketches.estimate_metric_quantiles(
        user_metrics(read_table(spark, data_dir, "user_sessions"))
    )


def approx_top_queries(
    spark: SparkSession, data_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Return the most frequent search queries with estimated counts."""
    return sketches.estimate_frequent_queries(
        read_table(spark, data_dir, "user_sessions"), min_share
    )

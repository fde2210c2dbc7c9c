"""Search session queries and the user behaviour export job.

Set ``layout_dir`` to the ``out_dir`` of ``session_layout_job`` or ``stream_session_ingest`` to
read only the date partitions within the lookback window.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from marketloom.operators.behavior import features, metrics, reports, sessions
from marketloom.operators.segments.model import SegmentModel
from marketloom.plans.defaults import AS_OF
from marketloom.sources.files import write_csv, write_parquet
from marketloom.sources.session_table import open_sessions
from marketloom.sources.tables import create_table_if_absent, read_shop, read_table
from marketloom.workspace import materialize, resolve_output_folder, run_together


def session_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days_back: int = 30,
    users: list[str] | None = None,
    layout_dir: str | None = None,
) -> DataFrame:
    """Return recent sessions for ``users`` (default: ``segment_labels``), ranked by recency."""
    selected_users = (
        read_table(spark, data_dir, "segment_labels") if users is None else users
    )
    sessions_df = open_sessions(spark, data_dir, layout_dir, as_of, days_back)
    return sessions.session_history(sessions_df, as_of, days_back, selected_users)


def user_behavior_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user search, session duration, click, conversion and price sensitivity metrics."""
    return metrics.user_metrics(_read_sessions(spark, data_dir))


def user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most viewed categories and three peak activity hours."""
    return metrics.user_preferences(_read_sessions(spark, data_dir))


def ml_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build raw and scaled clustering features (metrics, indicators and scores) for each user.

    Uses the segment model's scaler if ``model_dir`` is set; otherwise fits one on the input users.
    """
    scaler = SegmentModel.load(spark, model_dir).profiler.scaler if model_dir else None
    return features.ml_features(
        metrics.user_behavior(_read_sessions(spark, data_dir)), scaler
    )


def user_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cleaned search queries."""
    return sessions.user_queries(_read_sessions(spark, data_dir))


def behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize search frequency, conversion rate and session duration across all users."""
    return reports.behavior_summary(user_behavior_metrics(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top ``size`` categories by the number of users who prefer them."""
    return reports.top_categories(
        metrics.preferred_categories(_read_sessions(spark, data_dir)), size
    )


def user_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per price sensitivity level and per engagement tier."""
    return reports.user_tier_counts(user_behavior_metrics(spark, data_dir))


def search_query_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search volume, click-through rate, conversion rate and revenue per query."""
    return reports.search_query_performance(_read_sessions(spark, data_dir))


def product_clicks_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search clicks with sales to find products that get clicks but do not convert."""
    return reports.product_clicks_vs_sales(
        _read_sessions(spark, data_dir), read_shop(spark, data_dir)
    )


def behavior_extraction_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days_back: int = 60,
    layout_dir: str | None = None,
) -> DataFrame:
    """Export recent sessions, user metrics and features as CSV, and three reports as Parquet.

    If the session table does not exist, an empty one is created and the exports are empty.
    """
    folder = resolve_output_folder(spark, out_dir, "behavior")
    create_table_if_absent(spark, data_dir, "user_sessions")
    sessions_df = open_sessions(spark, data_dir, layout_dir, as_of, days_back)
    recent_sessions = sessions.filter_lookback_window(sessions_df, as_of, days_back)
    exported_metrics, _ = run_together(
        spark,
        partial(_export_user_behavior, recent_sessions, folder),
        partial(write_csv, recent_sessions, folder, "raw_sessions"),
    )
    return exported_metrics


def _export_user_behavior(window: DataFrame, folder: str) -> DataFrame:
    behavior = materialize(metrics.user_behavior(window))
    flattened_metrics = behavior.select(
        "user_id",
        "search_frequency",
        "avg_session_duration",
        array_join("preferred_categories", ",").alias("preferred_categories"),
        "search_query_complexity",
        "click_through_rate",
        "conversion_rate",
        "brand_loyalty_score",
        "price_sensitivity",
        array_join(col("peak_activity_hours").cast("array<string>"), ",").alias(
            "peak_activity_hours"
        ),
    )
    exported_metrics, *_ = run_together(
        window.sparkSession,
        lambda: write_csv(flattened_metrics, folder, "user_metrics"),
        lambda: write_csv(features.ml_features(behavior), folder, "ml_features"),
        lambda: write_parquet(
            reports.behavior_summary(behavior), folder, "behavior_summary"
        ),
        lambda: write_parquet(
            reports.top_categories(behavior), folder, "top_categories"
        ),
        lambda: write_parquet(
            reports.user_tier_counts(behavior), folder, "user_tier_counts"
        ),
    )
    return exported_metrics


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_sessions")

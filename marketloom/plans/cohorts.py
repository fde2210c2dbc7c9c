"""Cohort and retention queries, and the jobs that export them."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import cohorts, retention
from marketloom.operators.sales import REPORTING_START
from marketloom.sources.files import write_csv, write_parquet
from marketloom.sources.layout import open_shop
from marketloom.sources.tables import read_shop, read_table
from marketloom.workspace import materialize, resolve_output_folder, run_together


def store_cohorts(
    spark: SparkSession, data_dir: str, since: date = REPORTING_START
) -> DataFrame:
    """Return every store with its sign-up month, first order date and recent order count."""
    return cohorts.build_store_cohorts(read_shop(spark, data_dir), since)


def active_stores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active stores (those with at least one order) and their orders per country."""
    return cohorts.active_stores_by_country(store_cohorts(spark, data_dir))


def new_stores_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups per month, including only stores with at least one order."""
    return cohorts.new_stores_by_month(store_cohorts(spark, data_dir))


def adoption_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether active stores exceed the adoption threshold and are balanced across countries."""
    return cohorts.adoption_flags(store_cohorts(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active stores ordering in each of weeks 0-12 from their first order."""
    return cohorts.weekly_retention(cohorts.cohort_activity(read_shop(spark, data_dir)))


def cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention rates to one row per weekly store cohort and one column per week."""
    return retention.build_retention_heatmap(
        retention.compute_store_retention(read_shop(spark, data_dir))
    )


def average_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean retention curve across weekly store cohorts."""
    return retention.compute_average_curve(
        retention.compute_store_retention(read_shop(spark, data_dir))
    )


def retention_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean store retention at weeks 0, 1, 2, 4 and 8."""
    return retention.build_retention_funnel(
        retention.compute_store_retention(read_shop(spark, data_dir))
    )


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores by the week of their first order."""
    return retention.cohort_sizes(
        retention.compute_store_retention(read_shop(spark, data_dir))
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GMV and cumulative GMV per store by monthly sign-up cohort and cohort age."""
    return cohorts.compute_cohort_revenue(read_shop(spark, data_dir))


def inactive_stores(
    spark: SparkSession, data_dir: str, idle_weeks: int = 4
) -> DataFrame:
    """Find stores for follow-up: those with no orders ever, or none for ``idle_weeks`` weeks."""
    return cohorts.find_inactive_stores(read_shop(spark, data_dir), idle_weeks)


def user_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of search users for the twelve weeks after their first session."""
    return retention.compute_user_retention(
        read_table(spark, data_dir, "user_sessions")
    )


def cohort_analysis_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = REPORTING_START,
    layout_dir: str | None = None,
) -> DataFrame:
    """Export each store's weekly activity as CSV, and four summary tables as Parquet."""
    folder = resolve_output_folder(spark, out_dir, "cohorts")
    activity = materialize(
        cohorts.cohort_activity(open_shop(spark, data_dir, layout_dir), since)
    )
    summaries = {
        "active_stores_by_country": cohorts.active_stores_by_country(activity),
        "new_stores_by_month": cohorts.new_stores_by_month(activity),
        "weekly_retention": cohorts.weekly_retention(activity),
        "adoption_flags": cohorts.adoption_flags(activity),
    }
    sorted_activity = activity.orderBy("cohort_month", "store_id", "activity_week")
    exported_activity, *_ = run_together(
        spark,
        partial(write_csv, sorted_activity, folder, "cohort_activity"),
        *(partial(write_parquet, df, folder, name) for name, df in summaries.items()),
    )
    return exported_activity


def retention_charts_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = REPORTING_START,
) -> DataFrame:
    """Write the weekly store cohort matrix and the source table for each retention chart."""
    folder = resolve_output_folder(spark, out_dir, "retention")
    matrix = retention.compute_store_retention(read_shop(spark, data_dir), since)
    matrix = write_parquet(matrix, folder, "cohort_matrix")
    charts = {
        "cohort_heatmap": retention.build_retention_heatmap(matrix),
        "average_retention": retention.compute_average_curve(matrix),
        "earliest_cohort_curves": retention.get_earliest_cohort_curves(matrix),
        "cohort_sizes": retention.cohort_sizes(matrix),
        "retention_funnel": retention.build_retention_funnel(matrix),
    }
    run_together(
        spark,
        *(partial(write_parquet, df, folder, name) for name, df in charts.items()),
    )
    return matrix

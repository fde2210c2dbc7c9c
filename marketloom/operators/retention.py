"""Weekly cohort retention for stores and search users, and the derived chart tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    map_from_entries,
    struct,
    when,
)

from marketloom.functions.dates import week_start, weeks_between
from marketloom.functions.ranking import global_window_agg
from marketloom.functions.rules import first_match
from marketloom.operators.behavior.sessions import filter_identified_sessions
from marketloom.operators.cohorts import count_weekly_store_orders
from marketloom.operators.sales import REPORTING_START
from marketloom.sources.tables import Shop

# Week offsets from the first order that define the retention funnel.
FUNNEL_WEEKS = (0, 1, 2, 4, 8)


def with_cohort_week(weekly_activity: DataFrame, member_col: str) -> DataFrame:
    """Add ``cohort_week`` and ``week_number`` to rows keyed by ``member_col`` and ``activity_week``."""
    first_week = F.min("activity_week").over(Window.partitionBy(member_col))
    return weekly_activity.withColumn("cohort_week", first_week).withColumn(
        "week_number", weeks_between("cohort_week", "activity_week")
    )


def build_cohort_matrix(
    weekly_activity: DataFrame, member_col: str, active_count_col: str
) -> DataFrame:
    """Count active members per cohort for every week from week 0 to the last observed week.

    ``weekly_activity`` has one row per ``member_col`` and ``activity_week``. After the first
    aggregation, the data size is bounded by the number of calendar weeks in the input.
    """
    last_observed_week = global_window_agg(F.max("last_week"))
    return (
        with_cohort_week(weekly_activity, member_col)
        .groupBy("cohort_week", "week_number", "activity_week")
        .count()
        .groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week_number", "count"))).alias(
                "counts"
            ),
            F.max("activity_week").alias("last_week"),
        )
        .withColumn("age", weeks_between("cohort_week", last_observed_week))
        .withColumn("week_number", expr("explode(sequence(0, age))"))
        .selectExpr(
            "cohort_week",
            "week_number",
            "counts[0] as cohort_size",
            f"coalesce(counts[week_number], 0) as {active_count_col}",
        )
        .withColumn("retention_rate", col(active_count_col) / col("cohort_size"))
    )


def compute_store_retention(shop: Shop, since: date = REPORTING_START) -> DataFrame:
    """Return the store cohort matrix for first-order weeks that start on or after ``since``."""
    matrix = build_cohort_matrix(
        count_weekly_store_orders(shop), "store_id", "active_stores"
    )
    return matrix.filter(col("cohort_week") >= since)


def compute_user_retention(sessions: DataFrame, last_week: int = 12) -> DataFrame:
    """Return the cohort matrix of search users, grouped by the week of their first session."""
    activity_week = week_start("searched_at").alias("activity_week")
    weekly_activity = (
        filter_identified_sessions(sessions).select("user_id", activity_week).distinct()
    )
    return build_cohort_matrix(weekly_activity, "user_id", "active_users").filter(
        col("week_number") <= last_week
    )


def build_retention_heatmap(matrix: DataFrame, last_week: int = 12) -> DataFrame:
    """Pivot to one row per cohort and one column per week; weeks not yet observed are null."""
    week_cols = (
        expr(f"max(if(week_number = {week}, retention_rate, null)) as week_{week}")
        for week in range(last_week + 1)
    )
    return matrix.groupBy("cohort_week", "cohort_size").agg(*week_cols)


def compute_average_curve(
    matrix: DataFrame, funnel_weeks: Sequence[int] = FUNNEL_WEEKS
) -> DataFrame:
    """Compute the unweighted mean retention rate per week, over the cohorts that have reached it.

    ``funnel_step`` numbers the ``funnel_weeks``, provided that at least two of them are present.
    """
    week = col("week_number")
    step = first_match(
        (week == funnel_week, step_no)
        for step_no, funnel_week in enumerate(funnel_weeks, 1)
    )
    return (
        matrix.groupBy("week_number")
        .agg(count("*").alias("cohorts"), avg("retention_rate").alias("avg_retention"))
        .withColumn("funnel_step", when(global_window_agg(count(step)) >= 2, step))
    )


def build_retention_funnel(matrix: DataFrame) -> DataFrame:
    """Return the funnel weeks from ``compute_average_curve``."""
    steps = compute_average_curve(matrix).filter("funnel_step is not null")
    return steps.select("funnel_step", "week_number", "avg_retention")


def get_earliest_cohort_curves(matrix: DataFrame, num_cohorts: int = 5) -> DataFrame:
    """Return the retention curves of the earliest ``num_cohorts`` cohorts."""
    ranked = matrix.withColumn(
        "cohort_no", dense_rank().over(Window.orderBy("cohort_week"))
    )
    return ranked.filter(col("cohort_no") <= num_cohorts).select(
        "cohort_week", "week_number", "retention_rate"
    )


def cohort_sizes(matrix: DataFrame) -> DataFrame:
    return matrix.filter("week_number = 0").select("cohort_week", "cohort_size")

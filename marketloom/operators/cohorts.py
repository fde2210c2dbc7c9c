"""Store cohorts and their activity.

Only stores with a matching country are included, along with all their orders, even empty ones.
A store is *active* if it has ever had an order. Orders are pre-aggregated by store and period, so
window functions process at most one row per store and calendar week, regardless of order volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    lit,
    months_between,
    stddev_samp,
    when,
)

from marketloom.functions.dates import (
    timestamp_literal,
    month_start,
    week_start,
    weeks_between,
)
from marketloom.functions.ranking import global_window_agg
from marketloom.functions.rounding import exact_ratio
from marketloom.operators.sales import REPORTING_START, with_order_totals
from marketloom.sources.tables import Shop


def count_weekly_store_orders(shop: Shop) -> DataFrame:
    """Return ``orders_count`` per ``store_id`` and ``activity_week`` over the full history."""
    week = week_start("created_at").alias("activity_week")
    weekly_orders = (
        shop.orders().groupBy("store_id", week).agg(count("*").alias("orders_count"))
    )
    return shop.with_store(weekly_orders).select(weekly_orders.columns)


def build_store_cohorts(shop: Shop, since: date = REPORTING_START) -> DataFrame:
    """Return each store's sign-up month, first order date and order count from ``since`` onward.

    The first order date is null for stores with no orders.
    """
    order_stats = (
        shop.orders()
        .groupBy("store_id")
        .agg(
            F.min("created_at").cast("date").alias("first_order_date"),
            count_if(col("created_at") >= timestamp_literal(since)).alias(
                "orders_count"
            ),
        )
    )
    return (
        _get_store_signups(shop)
        .join(order_stats, "store_id", "left")
        .fillna(0, ["orders_count"])
    )


def cohort_activity(shop: Shop, since: date = REPORTING_START) -> DataFrame:
    """Count each store's weekly orders from ``since`` onward, with weeks since its first-ever order.

    A store with no orders in that period gets one row with a null week, count and week number.
    """
    week = when(col("created_at") >= timestamp_literal(since), week_start("created_at"))
    store_window = Window.partitionBy("store_id")
    weekly_orders = (
        shop.orders()
        .groupBy("store_id", week.alias("activity_week"))
        .agg(
            count("*").alias("orders"),
            F.min("created_at").cast("date").alias("first_day"),
        )
        .withColumn("first_order_date", F.min("first_day").over(store_window))
        .withColumn("active_weeks", count("activity_week").over(store_window))
        .filter("activity_week is not null or active_weeks = 0")
        .select(
            "store_id",
            "first_order_date",
            "activity_week",
            expr("if(activity_week is not null, orders, null) as orders_count"),
            weeks_between(week_start("first_order_date"), "activity_week").alias(
                "week_number"
            ),
        )
    )
    return _get_store_signups(shop).join(weekly_orders, "store_id", "left")


def active_stores_by_country(cohorts: DataFrame) -> DataFrame:
    """Count active stores and their orders per country.

    ``cohorts`` is the output of ``build_store_cohorts`` or ``cohort_activity``.
    """
    return (
        _filter_active_stores(cohorts)
        .groupBy("country")
        .agg(
            count_distinct("store_id").alias("active_stores"),
            expr("coalesce(sum(orders_count), 0) as orders_count"),
        )
    )


def new_stores_by_month(cohorts: DataFrame) -> DataFrame:
    """Count active stores per sign-up month.

    ``cohorts`` is the output of ``build_store_cohorts`` or ``cohort_activity``.
    """
    new_stores = count_distinct("store_id").alias("new_stores")
    return _filter_active_stores(cohorts).groupBy("cohort_month").agg(new_stores)


def adoption_flags(
    cohorts: DataFrame, min_stores: int = 30, max_cv: float = 0.5
) -> DataFrame:
    """Flag whether active stores exceed ``min_stores`` and are balanced across countries.

    Balanced means the coefficient of variation of stores per country (sample standard deviation
    divided by mean) is below ``max_cv``.
    """
    is_balanced = col("std_stores") < col("mean_stores") * max_cv
    return (
        active_stores_by_country(cohorts)
        .agg(
            expr("coalesce(sum(active_stores), 0) as active_stores"),
            count("*").alias("active_countries"),
            avg("active_stores").alias("mean_stores"),
            stddev_samp("active_stores").alias("std_stores"),
        )
        .withColumn("good_adoption", col("active_stores") > min_stores)
        .withColumn("balanced_geography", coalesce(is_balanced, lit(False)))
    )


def weekly_retention(activity: DataFrame, max_week: int = 12) -> DataFrame:
    """Compute the share of active stores with orders in each week since their first order.

    The denominator includes stores that are too new to have reached that week.
    """
    # The rollup's grand total counts every active store, so it is the largest count.
    return (
        _filter_active_stores(activity)
        .rollup("week_number")
        .agg(count_distinct("store_id").alias("active_stores"))
        .withColumn("total_stores", global_window_agg(F.max("active_stores")))
        .filter(col("week_number") <= max_week)
        .withColumn("retention_rate", expr("active_stores / total_stores"))
    )


def compute_cohort_revenue(shop: Shop) -> DataFrame:
    """Compute GMV and cumulative GMV for each monthly sign-up cohort by age in months."""
    store_window = Window.partitionBy("store_id")
    cohort_window = Window.partitionBy("cohort_month")
    cohort_age = (
        months_between("month", "cohort_month").cast("int").alias("month_number")
    )
    cumulative_gmv = (
        F.sum("gmv").over(cohort_window.orderBy("month_number")).alias("cumulative_gmv")
    )
    cumulative_per_store = exact_ratio("cumulative_gmv", "cohort_size")
    return (
        with_order_totals(shop.orders(), shop)
        .groupBy("store_id", month_start("created_at").alias("month"))
        .agg(F.sum("total_amount").alias("gmv"), expr("any(line_count > 0) as sold"))
        .withColumn("is_first_month", col("month") == F.min("month").over(store_window))
        .join(_get_store_signups(shop), "store_id")
        .groupBy("cohort_month", cohort_age)
        .agg(
            count_if("is_first_month").alias("starting_stores"),
            count_if("sold").alias("selling_stores"),
            F.sum("gmv").alias("gmv"),
        )
        .withColumn("cohort_size", F.sum("starting_stores").over(cohort_window))
        .filter("selling_stores > 0")
        .select(
            "cohort_month",
            "month_number",
            "cohort_size",
            "selling_stores",
            "gmv",
            cumulative_gmv,
        )
        .withColumn("cumulative_per_store", cumulative_per_store)
    )


def find_inactive_stores(shop: Shop, min_idle_weeks: int = 4) -> DataFrame:
    """Return stores with no orders at all, or none in the last ``min_idle_weeks`` observed weeks."""
    weekly_orders = count_weekly_store_orders(shop)
    # Gaps and islands: subtracting the row number in weeks maps consecutive weeks to the same date.
    row_number = F.row_number().over(
        Window.partitionBy("store_id").orderBy("activity_week")
    )
    order_stats = (
        weekly_orders.withColumn("streak", date_sub("activity_week", row_number * 7))
        .withColumn(
            "streak_length", count("*").over(Window.partitionBy("store_id", "streak"))
        )
        .groupBy("store_id")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            count("*").cast("int").alias("active_weeks"),
            F.max("streak_length").cast("int").alias("longest_streak"),
            F.max("activity_week").alias("last_active_week"),
        )
    )
    last_observed_week = weekly_orders.agg(F.max("activity_week")).scalar()
    count_columns = ("orders_count", "active_weeks", "longest_streak")
    return (
        shop.located_stores()
        .join(order_stats, "store_id", "left")
        .fillna(0, count_columns)
        .select(
            "store_id",
            "country",
            expr("if(orders_count = 0, 'never_ordered', 'lapsed') as status"),
            *count_columns,
            "last_active_week",
            weeks_between("last_active_week", last_observed_week).alias("idle_weeks"),
        )
        .filter((col("orders_count") == 0) | (col("idle_weeks") >= min_idle_weeks))
    )


def _get_store_signups(shop: Shop) -> DataFrame:
    cohort_month = month_start("signed_up_at").alias("cohort_month")
    return shop.located_stores().select(
        "store_id", "store_name", "country", cohort_month
    )


def _filter_active_stores(cohorts: DataFrame) -> DataFrame:
    return cohorts.filter("first_order_date is not null")

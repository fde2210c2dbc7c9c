"""A persistent monthly sales table, refreshed incrementally from order intake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, explode, expr, lit

from marketloom.functions.dates import timestamp_literal, month_start
from marketloom.operators.sales import REPORTING_START, monthly_trends
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.tables import Shop
from marketloom.workspace import materialize

MONTHLY_SALES_SCHEMA = """
    month date, total_orders bigint, distinct_orders bigint, active_stores bigint,
    monthly_revenue decimal(38,2), total_items_sold bigint, avg_order_value decimal(20,2),
    revenue_per_order decimal(20,2), opening_revenue decimal(38,2)"""


class MonthlySalesTable:
    """Stores ``monthly_trends`` and recomputes only the months that change."""

    def __init__(
        self, spark: SparkSession, folder: str, since: date = REPORTING_START
    ) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/monthly_trends", MONTHLY_SALES_SCHEMA, ["month"]
        )
        self.since = since

    def open_with(self, shop: Shop) -> None:
        """Initialize the table with the monthly sales of ``shop`` if it does not exist."""
        trends = monthly_trends(shop, self.since)
        self.table.create_if_absent(
            trends.withColumn("opening_revenue", col("monthly_revenue"))
        )

    def refresh(self, merged_shop: Shop, pending: DataFrame) -> None:
        """Recompute the new and previous months of the ``pending`` orders from ``merged_shop``."""
        timestamps = pending.select(
            explode(array("created_at", "previous_created_at")).alias("at")
        )
        affected_months = materialize(
            timestamps.select(month_start("at").alias("month")).dropna().distinct()
        )
        # Safe to collect: there is at most one row per calendar month.
        months = [row.month for row in affected_months.collect()]
        recomputed = materialize(
            monthly_trends(_filter_to_months(merged_shop, months), self.since)
        )
        opening_revenue = self.table.read().select("month", "opening_revenue")
        empty_months = affected_months.join(recomputed, "month", "left_anti")
        self.table.upsert(
            recomputed.join(opening_revenue, "month", "left"), empty_months
        )

    def read(self) -> DataFrame:
        """Return each month with sales and its revenue change since the table was initialized."""
        revenue_change = expr("monthly_revenue - coalesce(opening_revenue, 0)")
        return (
            self.table.read()
            .withColumn("revenue_change", revenue_change)
            .drop("opening_revenue")
        )


def _filter_to_months(shop: Shop, months: list[date]) -> Shop:
    """Filter ``shop`` to the orders in ``months`` and the lines within their order id ranges.

    The range predicates let scans skip pages, because stored tables are sorted by order id and ids
    mostly increase over time.
    """
    created_at = col("created_at")
    in_months = lit(False)
    for month in months:
        in_months |= (created_at >= timestamp_literal(month)) & (
            created_at < add_months(timestamp_literal(month), 1)
        )
    orders = shop.table("shop_orders").filter(in_months)
    in_id_ranges = lit(False)
    id_ranges = orders.groupBy(month_start(created_at)).agg(F.min("id"), F.max("id"))
    for _, min_id, max_id in id_ranges.collect():
        in_id_ranges |= col("order_id").between(min_id, max_id)
    return shop.replacing(
        shop_orders=orders, order_items=shop.table("order_items").filter(in_id_ranges)
    )

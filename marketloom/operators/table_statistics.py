"""Row distributions for the shop tables. All rows are counted, including orphaned records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from marketloom.functions.dates import month_start
from marketloom.functions.rounding import percentage
from marketloom.sources.tables import Shop


def count_orders_per_month(shop: Shop) -> DataFrame:
    month = month_start("created_at").alias("month")
    return shop.orders().groupBy(month).agg(count("*").alias("orders_count"))


def count_products_per_store(shop: Shop) -> DataFrame:
    return shop.catalog().groupBy("store_id").agg(count("*").alias("products_count"))


def compute_order_type_distribution(shop: Shop) -> DataFrame:
    """Compute the count and percentage of orders per type code, including unknown codes."""
    counts = shop.orders().groupBy("order_type").agg(count("*").alias("orders_count"))
    return counts.withColumn(
        "percentage", percentage("orders_count", "sum(orders_count) over ()")
    )

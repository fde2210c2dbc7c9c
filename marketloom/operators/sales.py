"""Sales reports over the shop tables.

A line's value is its quantity times the product's current price; GMV (gross merchandise value)
is the sum of line values. Monetary values use decimal types throughout. Country and store reports
attribute a line to the store that sells the product; period reports attribute it to the store
that took the order.

Where possible, lines are pre-aggregated before joins to avoid skew from a best-selling product
or a dominant store.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from marketloom.functions.dates import month_label, month_start, week_start
from marketloom.functions.ranking import with_rank, top
from marketloom.functions.rounding import MONEY, exact_ratio, percentage
from marketloom.functions.rules import first_match
from marketloom.sources.tables import Shop

REPORTING_START = date(2024, 1, 1)

# (category, min price, max price). Bands overlap; the first match is used.
PRICE_BANDS = (
    ("Electronics", 50, 1500),
    ("Clothing", 15, 200),
    ("Books", 8, 45),
    ("Home", 25, 800),
    ("Sports", 20, 300),
)


def compute_product_demand(shop: Shop) -> DataFrame:
    """Return the number of order ``lines`` and ``units`` for each ordered product."""
    return (
        shop.lines_by_product()
        .groupBy("product_id")
        .agg(expr("count(*) as lines"), expr("sum(quantity) as units"))
    )


def gmv_by_country(shop: Shop) -> DataFrame:
    """Compute GMV per country and its share of all sales, including those of unknown stores."""
    by_country = (
        shop.with_store(
            compute_product_demand(shop).join(shop.catalog(), "product_id"), "left"
        )
        .withColumn("country_id", expr("if(country is null, null, country_id)"))
        .groupBy("country_id", col("country").alias("country_name"))
        .agg(expr(f"cast(sum(units * unit_price) as {MONEY}) as gmv"))
        # One row per country fits in a single partition, avoiding a shuffle for shares and ranks.
        .coalesce(1)
        .withColumn("percentage", percentage("gmv", "sum(gmv) over ()"))
    )
    return with_rank(
        by_country.filter("country_id is not null"), desc("gmv"), "country_id"
    )


def revenue_by_price_band(
    shop: Shop, bands: Sequence[tuple[str, float, float]] = PRICE_BANDS
) -> DataFrame:
    """Compute revenue per category, inferred from price. ``items_sold`` counts lines, not units."""
    price = col("unit_price")
    category = first_match(
        ((price.between(low, high), name) for name, low, high in bands), "Other"
    )
    by_category = (
        compute_product_demand(shop)
        .join(shop.catalog(), "product_id")
        .groupBy(category.alias("category"))
        .agg(
            expr("sum(units * unit_price)").cast(MONEY).alias("revenue"),
            F.sum("lines").alias("items_sold"),
            exact_ratio("sum(lines * unit_price)", "sum(lines)").alias("avg_price"),
        )
    )
    return with_rank(by_category, desc("revenue"), "category")


def store_performance(shop: Shop) -> DataFrame:
    """Aggregate sales per seller. Items are units; ``avg_order_value`` is the mean line value."""
    return _aggregate_by_seller(
        shop,
        F.sum("quantity").alias("total_items_sold"),
        exact_ratio("sum(line_total)", "count(*)").alias("avg_order_value"),
        count_distinct("product_id").alias("products_count"),
    )


def top_stores(shop: Shop, size: int = 10) -> DataFrame:
    """Return the stores with the highest GMV. Here ``total_items_sold`` counts lines, not units."""
    stores = _aggregate_by_seller(shop, count("*").alias("total_items_sold"))
    return store_leaderboard(stores, size)


def store_leaderboard(stores: DataFrame, size: int = 5) -> DataFrame:
    """Return the ``store_performance`` rows with the highest GMV."""
    output_cols = (
        "store_id",
        "store_name",
        "country",
        "gmv",
        "total_orders",
        "total_items_sold",
    )
    return top(stores.select(*output_cols), size, desc("gmv"), "store_id")


def country_summary(shop: Shop) -> DataFrame:
    """Aggregate GMV, sellers and orders per country. An order may count in several countries."""
    return (
        shop.with_store(_get_sold_lines(shop))
        .groupBy("country_id", col("country").alias("country_name"))
        .agg(
            F.sum("line_total").cast(MONEY).alias("gmv"),
            count_distinct("store_id").alias("stores_count"),
            count_distinct("order_id").alias("orders_count"),
        )
    )


def country_share(countries: DataFrame) -> DataFrame:
    """Compute each ``country_summary`` row's share of total GMV, ranked by descending GMV."""
    share = percentage("gmv", "sum(gmv) over ()").alias("percentage")
    shares = countries.select("country_id", "country_name", "gmv", share)
    return with_rank(shares, desc("gmv"), "country_id")


def weekly_activity(shop: Shop, since: date = REPORTING_START) -> DataFrame:
    """Return weekly stores, orders and GMV. ``total_orders`` counts lines; see ``distinct_orders``."""
    return _aggregate_by_period(
        shop, week_start("created_at").alias("week_start"), since
    ).selectExpr(
        "week_start",
        "active_stores",
        "total_orders",
        "distinct_orders",
        "revenue as weekly_gmv",
    )


def monthly_trends(shop: Shop, since: date = REPORTING_START) -> DataFrame:
    """Aggregate sales per month.

    ``total_orders`` and ``avg_order_value`` are line-level metrics; ``distinct_orders`` and
    ``revenue_per_order`` are their order-level equivalents.
    """
    return _aggregate_by_period(
        shop, month_start("created_at").alias("month"), since
    ).select(
        "month",
        "total_orders",
        "distinct_orders",
        "active_stores",
        col("revenue").alias("monthly_revenue"),
        "total_items_sold",
        exact_ratio("revenue", "total_orders").alias("avg_order_value"),
        exact_ratio("revenue", "distinct_orders").alias("revenue_per_order"),
    )


def recent_months(monthly_sales: DataFrame, size: int = 6) -> DataFrame:
    """Return the latest rows of ``monthly_trends``, newest first."""
    return top(monthly_sales, size, desc("month")).select(
        "rank_no",
        month_label("month").alias("month_str"),
        "total_orders",
        "monthly_revenue",
        "avg_order_value",
    )


def with_order_totals(orders: DataFrame, shop: Shop) -> DataFrame:
    """Add ``line_count``, ``total_items`` and ``total_amount``, all 0 for an empty order."""
    total_cols = ("line_count", "total_items", "total_amount")
    totals = shop.priced_lines().groupBy("order_id").agg(*_line_aggregates())
    return orders.join(totals, "order_id", "left").fillna(0, total_cols)


def order_totals(shop: Shop) -> DataFrame:
    """Return the line count and total amount of every order."""
    return with_order_totals(shop.orders().select("order_id", "store_id"), shop).drop(
        "total_items"
    )


def _get_sold_lines(shop: Shop) -> DataFrame:
    """Return the priced lines of existing orders, with the seller as ``store_id``."""
    lines = shop.order_lines(shop.orders().select("order_id"))
    return lines.withColumnRenamed("seller_id", "store_id")


def _aggregate_by_seller(shop: Shop, *measures: Column) -> DataFrame:
    sales = (
        _get_sold_lines(shop)
        .groupBy("store_id")
        .agg(
            F.sum("line_total").cast(MONEY).alias("gmv"),
            count_distinct("order_id").alias("total_orders"),
            *measures,
        )
    )
    return shop.with_store(sales).select(
        "store_id", "store_name", "country", *sales.columns[1:]
    )


def _line_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        F.sum("quantity").alias("total_items"),
        F.sum("line_total").cast(MONEY).alias("total_amount"),
    ]


def _aggregate_by_period(shop: Shop, period: Column, since: date) -> DataFrame:
    return (
        shop.order_sums(
            shop.orders_since(since).drop("order_type"), *_line_aggregates()
        )
        .groupBy(period)
        .agg(
            count_distinct("store_id").alias("active_stores"),
            F.sum("line_count").alias("total_orders"),
            count("*").alias("distinct_orders"),
            F.sum("total_items").alias("total_items_sold"),
            F.sum("total_amount").alias("revenue"),
        )
    )

"""Building one nested, searchable document per order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_format,
    expr,
    hour,
    inline,
    sort_array,
    struct,
)

from marketloom.functions.dates import (
    timestamp_literal,
    month_label,
    truncate_to_second,
)
from marketloom.functions.rounding import MONEY
from marketloom.functions.rules import first_match
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.schemas import ORDER_DOCUMENT_SCHEMA, conform_to_schema
from marketloom.sources.tables import Shop

# Order type codes and their labels. Any other code is labelled "Unknown".
ORDER_TYPES = {1: "Standard", 2: "Express", 3: "Premium"}

ITEM_FIELDS = ("product_id", "product_slug", "quantity", "unit_price", "line_total")


def order_documents(shop: Shop, synced_at: datetime) -> DataFrame:
    """Build a document for every order with a store, a country and a line for a known product.

    If a query does not select ``items``, the optimizer prunes that aggregation.
    """
    documents = _assemble_documents(
        shop, shop.orders().withColumn("synced_at", timestamp_literal(synced_at))
    )
    return conform_to_schema(documents, ORDER_DOCUMENT_SCHEMA)


def build_full_documents(
    shop: Shop, synced_at: datetime, in_ranges: bool = False
) -> DataFrame:
    """Like ``order_documents``, but with a single shuffle, for jobs that need all columns.

    Flat order and line rows are shuffled together, then nested within each partition. They are
    hash-partitioned by order id for joins, or range-partitioned for table writes if ``in_ranges``.
    """
    header = struct("store_id", "store_name", "country", "order_type", "created_at")
    headers = shop.with_store(shop.orders()).select("order_id", header.alias("header"))
    lines = shop.priced_lines().select("order_id", struct(*ITEM_FIELDS).alias("item"))
    rows = headers.unionByName(lines, allowMissingColumns=True).filter(
        "order_id is not null"
    )
    rows = (
        rows.repartitionByRange("order_id")
        if in_ranges
        else rows.repartition("order_id")
    )
    orders = rows.groupBy("order_id").agg(
        collect_list("header").alias("headers"),
        F.sum("item.line_total").cast(MONEY).alias("total_amount"),
        F.sum("item.quantity").alias("total_items"),
        sort_array(collect_list("item")).alias("items"),
    )
    sync_timestamp = timestamp_literal(synced_at).alias("synced_at")
    documents = orders.filter("size(items) > 0").select(
        "*", inline("headers"), sync_timestamp
    )
    return conform_to_schema(with_search_fields(documents), ORDER_DOCUMENT_SCHEMA)


def build_documents_for_orders(shop: Shop, target_orders: DataFrame) -> DataFrame:
    """Build the documents for ``target_orders``, reading only the source rows they need.

    ``target_orders`` has one row per ``order_id``, with its ``synced_at``. Other columns are kept.
    """
    filtered_shop = shop.only_orders(KeyBatch(target_orders, "order_id"))
    return _assemble_documents(
        filtered_shop, filtered_shop.orders().join(target_orders, "order_id")
    )


def with_items(summaries: DataFrame, shop: Shop) -> DataFrame:
    """Add the nested ``items`` to a table with one row per ``order_id``."""
    lines = shop.priced(shop.lines().join(summaries, "order_id"))
    return lines.groupBy(*summaries.columns).agg(_collect_items())


def with_search_fields(orders: DataFrame) -> DataFrame:
    """Truncate ``created_at`` to seconds and add the type label and the calendar facets."""
    labels = ((col("order_type") == code, label) for code, label in ORDER_TYPES.items())
    return orders.withColumns(
        {
            "order_type_label": first_match(labels, "Unknown"),
            "created_at": truncate_to_second("created_at"),
            "day_of_week": date_format("created_at", "EEEE"),
            "hour_of_day": hour("created_at"),
            "month": month_label("created_at"),
        }
    )


def aggregate_product_sales_from_documents(documents: DataFrame) -> DataFrame:
    """Aggregate revenue, units and order count by country and product from the nested items."""
    return (
        documents.select("country", inline("items"))
        .groupBy("country", "product_id")
        .agg(
            F.max("product_slug").alias("product_slug"),
            F.sum("line_total").cast(MONEY).alias("revenue"),
            F.sum("quantity").alias("units"),
            count("*").alias("orders_count"),
        )
    )


def aggregate_product_sales(shop: Shop) -> DataFrame:
    """Like ``aggregate_product_sales_from_documents``, but directly from the flat shop tables."""
    revenue = expr("units * unit_price").cast(MONEY).alias("revenue")
    return (
        shop.with_store(shop.orders())
        .join(shop.lines(), "order_id")
        .groupBy("country", "product_id")
        .agg(F.sum("quantity").alias("units"), count("*").alias("orders_count"))
        .join(shop.catalog(), "product_id")
        .select(
            "country", "product_id", "product_slug", revenue, "units", "orders_count"
        )
    )


def _collect_items() -> Column:
    return sort_array(collect_list(struct(*ITEM_FIELDS))).alias("items")


def _assemble_documents(shop: Shop, orders: DataFrame) -> DataFrame:
    line_aggregates = (
        shop.priced_lines()
        .groupBy("order_id")
        .agg(
            F.sum("line_total").cast(MONEY).alias("total_amount"),
            F.sum("quantity").alias("total_items"),
            _collect_items(),
        )
    )
    # The store is joined to the narrow order rows, so the nested items are shuffled only once.
    headers = shop.with_store(orders).drop("country_id", "signed_up_at")
    return with_search_fields(headers.join(line_aggregates, "order_id"))

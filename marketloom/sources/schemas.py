"""Spark DDL schemas for the input tables and for the documents that jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHOP_TABLES = ("countries", "stores", "products", "shop_orders", "order_items")

INPUT_TABLES = {
    "countries": "id bigint, country_name string, created_at timestamp",
    "stores": "id bigint, slug string, created_at timestamp, country_id bigint",
    "products": "id bigint, slug string, price decimal(10,2), store_id bigint",
    "shop_orders": "id bigint, order_type int, created_at timestamp, store_id bigint",
    "order_items": "id bigint, order_id bigint, product_id bigint, quantity int",
    "order_requests": "request_id bigint, order_id bigint, created_at timestamp, body string",
    "order_calls": "call_id bigint, order_id bigint, call_kind string, called_at timestamp",
    "order_searches": """
        search_id bigint, country string, order_type_label string,
        min_amount decimal(10,2), max_amount decimal(10,2), max_hits int""",
    "user_sessions": """
        session_id string, user_id string, search_query string,
        clicked_product_ids array<string>, viewed_categories array<string>,
        searched_at timestamp, session_duration int, conversion_event boolean,
        purchase_amount double, device_type string,
        search_filters_used array<struct<facet: string, choice: string>>,
        page_views int, time_on_page int""",
    "segment_labels": "line_no bigint, user_id string, segment_id bigint, segment_name string",
    "word_vectors": "word string, weights array<float>",
    "topic_vectors": "topic string, weights array<float>",
}

ORDER_DOCUMENT_SCHEMA = """
    order_id bigint, store_id bigint, store_name string, country string,
    order_type int, order_type_label string, created_at timestamp,
    total_amount decimal(38,2), total_items bigint,
    items array<struct<product_id: bigint, product_slug: string, quantity: int,
                       unit_price: decimal(10,2), line_total: decimal(20,2)>>,
    synced_at timestamp, day_of_week string, hour_of_day int, month string"""

USER_DOCUMENT_SCHEMA = """
    user_id string, segment_id bigint, segment_name string,
    confidence_score double, created_at timestamp,
    segment_features struct<avg_engagement: double, avg_conversion: double,
                            preferred_category: string, price_sensitivity: string>"""


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``. A missing column raises an error."""
    target_schema = StructType.fromDDL(schema)
    return df.selectExpr(*target_schema.names).to(target_schema)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    fields = StructType.fromDDL(schema)
    nulls = (
        f"cast(null as {field.dataType.simpleString()}) as {field.name}"
        for field in fields
    )
    return spark.range(1).selectExpr(*nulls).limit(0)

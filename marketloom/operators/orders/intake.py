"""Validating and pricing raw order requests.

A request body looks like ``{"store_id": 7, "type": 2, "items": [{"product_id": 31,
"quantity": 1}]}``. Bodies are parsed as Spark variants, which preserve each value's JSON type, so
``7``, ``7.0`` and ``"7"`` can be distinguished without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    desc,
    expr,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from marketloom.functions.ranking import top_per_group
from marketloom.functions.rounding import MONEY
from marketloom.functions.rules import first_match
from marketloom.operators.orders.documents import ITEM_FIELDS, with_search_fields
from marketloom.session import configure
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.tables import LINE_TOTAL, Shop
from marketloom.workspace import materialize, run_together

DEFAULT_ORDER_TYPE = 1

BODY_SCHEMA = "struct<store_id: variant, type: variant, items: variant>"
ITEMS_SCHEMA = "array<struct<product_id: variant, quantity: variant>>"

# Rejection reasons and their conditions, in evaluation order: request-level rules first, then
# item-level rules for each item.
REQUEST_RULES = {
    "malformed_body": "malformed_request or malformed_item",
    "missing_store_id": "store_id is null",
    "missing_items": "not has_items",
    "unknown_store": "country is null",
}
ITEM_RULES = {
    "missing_item_field": "product_id is null or quantity_type is null",
    "unknown_product": "unit_price is null",
    "bad_quantity": "quantity is null",
    "repeated_product": "item_position = first_repeat",
}
REJECTION_REASONS = (*REQUEST_RULES, *ITEM_RULES)

# The fields of a validated request that downstream processing needs.
VALIDATED_REQUEST_SCHEMA = """
    request_id bigint, order_id bigint, created_at timestamp, store_id bigint, store_name string,
    country string, order_type int, total_amount decimal(38,2), total_items bigint,
    lines array<struct<product_id: bigint, product_slug: string, quantity: int,
                       unit_price: decimal(10,2), line_total: decimal(20,2), item_position: int>>,
    accepted boolean, reason string, item_position int"""

_REQUEST_COLUMNS = ("request_id", "order_id", "created_at", "deliveries")


def validate_requests(requests: DataFrame, shop: Shop) -> DataFrame:
    """Return one row per distinct request, accepted or rejected as a whole.

    ``reason`` is the first failure, null if ``accepted``, and ``item_position`` identifies the
    failing item. ``deliveries`` counts how often the request was received. The store's fields, the
    ``lines`` at catalogue prices and their totals are meaningful for accepted requests only.
    """
    return _apply_validation_rules(
        _parse_items(shop.with_store(_parse_bodies(requests), "left")), shop
    )


def validate_batch(requests: DataFrame, shop: Shop) -> DataFrame:
    """Like ``validate_requests``, but reading only the stores and products the batch references."""
    items = materialize(_parse_items(_parse_bodies(requests)))
    stores, products = run_together(
        requests.sparkSession,
        lambda: shop.rows_with("stores", KeyBatch(items, "store_id")),
        lambda: shop.rows_with("products", KeyBatch(items, "product_id")),
    )
    filtered_shop = shop.replacing(stores=stores, products=products)
    return _apply_validation_rules(
        filtered_shop.with_store(items, "left"), filtered_shop
    )


def verdicts(validated: DataFrame) -> DataFrame:
    return validated.select(
        "request_id", "order_id", "accepted", "reason", "item_position"
    )


def get_priced_request_lines(validated: DataFrame) -> DataFrame:
    """Return one row per item of every accepted request, with the request's total."""
    return (
        validated.filter("accepted")
        .selectExpr(
            "request_id", "order_id", "total_amount as request_total", "inline(lines)"
        )
        .select(
            "request_id", "item_position", "order_id", *ITEM_FIELDS, "request_total"
        )
    )


def get_latest_accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the accepted request with the highest ``request_id`` for each order."""
    accepted = validated.filter("accepted")
    return top_per_group(accepted, ["order_id"], 1, desc("request_id")).drop("rank_no")


def build_request_documents(accepted: DataFrame) -> DataFrame:
    """Add the order document columns to accepted requests, with ``synced_at`` set to now."""
    items = transform("lines", lambda line: line.dropFields("item_position"))
    documents = accepted.withColumns({"items": items, "synced_at": current_timestamp()})
    return with_search_fields(documents)


def _apply_validation_rules(parsed_items: DataFrame, shop: Shop) -> DataFrame:
    items = parsed_items.join(shop.catalog(), ["product_id", "store_id"], "left")
    items = items.withColumn("line_total", expr(LINE_TOTAL))
    line = when(col("line_total").isNotNull(), struct(*ITEM_FIELDS, "item_position"))
    validated = items.groupBy(
        *_REQUEST_COLUMNS, "store_id", "store_name", "country", "order_type"
    ).agg(
        F.min(_failure_rank()).alias("failure"),
        sort_array(collect_list(line)).alias("lines"),
        expr("coalesce(sum(line_total), 0)").cast(MONEY).alias("total_amount"),
        expr("coalesce(sum(quantity), 0) as total_items"),
    )
    result_columns = {
        "accepted": col("failure").isNull(),
        "reason": get(
            lit(list(REJECTION_REASONS)),
            (col("failure") % len(REJECTION_REASONS)).cast("int"),
        ),
        "item_position": expr(
            f"cast(nullif(failure div {len(REJECTION_REASONS)}, 0) as int)"
        ),
    }
    return validated.withColumns(result_columns).drop("failure")


def _json_type(column: str) -> Column:
    """Return a variant's type, such as BIGINT or STRING; null if it is absent or a JSON null."""
    return expr(f"if(is_variant_null({column}), null, schema_of_variant({column}))")


def _parse_integer(column: str, data_type: str) -> Column:
    """Cast a JSON integer variant to ``data_type``; null on overflow or for any other type."""
    return when(_json_type(column) == "BIGINT", try_variant_get(column, "$", data_type))


def _is_malformed(column: str, parsed_column: str) -> Column:
    return expr(
        f"{column} is not null and not is_variant_null({column}) and {parsed_column} is null"
    )


def _parse_bodies(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse their JSON bodies."""
    configure(requests.sparkSession)
    deduplicated = requests.groupBy("request_id", "order_id", "created_at", "body").agg(
        count("*").alias("deliveries")
    )
    # Spark's parser ignores trailing content after the first JSON value. To detect it, wrap the
    # body in an array with its hash as a sentinel. The hash is the second element only if the body
    # is exactly one value.
    wrapped_body = expr("try_parse_json(concat('[', body, ',', xxhash64(body), ']'))")
    is_single_value = try_variant_get("sealed", "$[1]", "bigint") == xxhash64("body")
    typed_columns = {
        "store_id": _parse_integer("request.store_id", "bigint"),
        "given_type": _parse_integer("request.type", "int"),
        "items": try_variant_get("request.items", "$", ITEMS_SCHEMA),
    }
    is_malformed = (
        col("request").isNull()
        | _is_malformed("request.store_id", "store_id")
        | _is_malformed("request.type", "given_type")
        | _is_malformed("request.items", "items")
    )
    product_ids = expr(
        "transform(items, i -> try_variant_get(i.product_id, '$', 'bigint'))"
    )
    # The first position where an array differs from its deduplicated copy is its first duplicate.
    matches_distinct = expr(
        "zip_with(product_ids, array_distinct(product_ids), (a, b) -> a <=> b)"
    )
    return (
        deduplicated.withColumn("sealed", wrapped_body)
        .withColumn(
            "request",
            when(is_single_value, try_variant_get("sealed", "$[0]", BODY_SCHEMA)),
        )
        .withColumns(typed_columns)
        .withColumn("product_ids", product_ids)
        .select(
            *_REQUEST_COLUMNS,
            "store_id",
            coalesce("given_type", lit(DEFAULT_ORDER_TYPE)).alias("order_type"),
            "items",
            col("items").isNotNull().alias("has_items"),
            is_malformed.alias("malformed_request"),
            array_position(matches_distinct, False).alias("first_repeat"),
        )
    )


def _parse_items(headers: DataFrame) -> DataFrame:
    """Explode and parse items. A request without items keeps one row with a null position."""
    quantity_type = col("quantity_type")
    quantity_text = try_variant_get("item.quantity", "$", "string")
    is_number = quantity_type.isin("BIGINT", "DOUBLE") | quantity_type.startswith(
        "DECIMAL"
    )
    is_integer_string = (quantity_type == "STRING") & quantity_text.rlike(
        r"\A *[+-]?[0-9]+ *\z"
    )
    item_columns = {
        "item_position": col("index") + 1,
        "product_id": _parse_integer("item.product_id", "bigint"),
        "quantity_type": _json_type("item.quantity"),
    }
    is_non_object = expr("index is not null and item is null")
    validation_columns = {
        "quantity": when(
            is_number | is_integer_string, try_variant_get("item.quantity", "$", "int")
        ),
        "malformed_item": is_non_object
        | _is_malformed("item.product_id", "product_id"),
    }
    exploded = headers.select("*", posexplode_outer("items").alias("index", "item"))
    return (
        exploded.withColumns(item_columns)
        .withColumns(validation_columns)
        .drop("items", "item", "index")
    )


def _failure_rank() -> Column:
    """Encode an item row's first failure as a number that sorts by item position, then by rule."""
    request_cases = [
        (expr(condition), index)
        for index, condition in enumerate(REQUEST_RULES.values())
    ]
    item_offset = col("item_position").cast("bigint") * len(REJECTION_REASONS)
    item_cases = [
        (expr(condition), item_offset + index)
        for index, condition in enumerate(ITEM_RULES.values(), len(REQUEST_RULES))
    ]
    return first_match(request_cases + item_cases)

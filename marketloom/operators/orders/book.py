"""Persistent tables maintained by order intake, shared by batch and streaming jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from marketloom.functions.ranking import with_row_number
from marketloom.operators.orders import intake
from marketloom.operators.orders.sync import DocumentTable
from marketloom.operators.sales import with_order_totals
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import INPUT_TABLES, conform_to_schema
from marketloom.sources.stored_shop import ORDER_SCHEMA, StoredShop
from marketloom.sources.tables import Shop
from marketloom.workspace import broadcast_if_small, materialize, run_together

REJECTION_SCHEMA = f"{INPUT_TABLES['order_requests']}, reason string, item_position int"
RECEIPT_SCHEMA = """
    request_id bigint, order_id bigint, total_amount decimal(38,2), total_items bigint,
    created_at timestamp"""


class OrderBook:
    """Stores orders, their lines and documents, and a receipt or rejection for every request.

    The order table determines which requests are still pending and is written last. A retry after
    an interrupted run therefore finds the same pending requests, and all writes are safe to repeat.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.shop = StoredShop(spark, folder)
        self.orders, self.lines = self.shop.orders, self.shop.lines
        self.documents = DocumentTable(spark, folder)
        self.receipts = KeyedTable(
            spark, f"{folder}/receipts", RECEIPT_SCHEMA, ["request_id"]
        )
        self.rejections = KeyedTable(
            spark, f"{folder}/rejections", REJECTION_SCHEMA, ["request_id"]
        )
        self._line_counter = KeyedTable(
            spark, f"{folder}/line_counter", "last bigint", ["last"]
        )

    def open_with(self, shop: Shop, synced_at: datetime) -> None:
        """Initialize the order, line and document tables from ``shop`` if they do not exist."""
        run_together(
            self.spark,
            lambda: self.shop.create_if_absent(shop, "shop_orders", "order_items"),
            lambda: self.documents.sync_if_absent(shop, synced_at),
        )

    def take_in(self, requests: DataFrame, validated: DataFrame) -> None:
        """Record request outcomes and merge accepted ones. ``validated`` should be materialized."""
        run_together(
            self.spark,
            lambda: self.answer(requests, validated),
            lambda: self.apply(self.pending(validated)),
        )

    def answer(self, requests: DataFrame, validated: DataFrame) -> None:
        """Write each request's receipt or quarantine it with its body, unless already recorded."""
        run_together(
            self.spark,
            lambda: self.receipts.insert_new(validated.filter("accepted")),
            lambda: self.rejections.insert_new(_build_rejections(requests, validated)),
        )

    def pending(self, validated: DataFrame) -> DataFrame:
        """Return each order's latest accepted request, if it is newer than the stored version.

        A request matching the stored version is also pending if a sync has since replaced or
        deleted its document. ``previous_created_at`` is the timestamp of the version to replace.
        """
        order_ids = KeyBatch(validated.filter("accepted"), "order_id")
        stored_orders = self.orders.rows_with(order_ids).selectExpr(
            "id as order_id",
            "origin as previous_origin",
            "request_id as previous_request",
            "created_at as previous_created_at",
        )
        document_versions = self.documents.table.rows_with(order_ids).selectExpr(
            "order_id", "request_id as shown"
        )
        origin = "if(previous_origin in ('kept', 'replaced'), 'replaced', 'inserted')"
        return materialize(
            intake.get_latest_accepted_requests(validated)
            .join(stored_orders, "order_id", "left")
            .join(document_versions, "order_id", "left")
            .filter("""previous_request is null or request_id > previous_request
                   or (request_id = previous_request and not shown <=> request_id)""")
            .withColumn("origin", expr(origin))
        )

    def apply(self, pending: DataFrame) -> None:
        """Upsert the ``pending`` orders, with their lines and documents."""
        run_together(
            self.spark,
            lambda: self.replace_lines(pending),
            lambda: self.documents.take_in(intake.build_request_documents(pending)),
        )
        self.replace_orders(pending)

    def replace_lines(self, pending: DataFrame) -> None:
        empty_orders = pending.filter("size(lines) = 0")
        self.lines.upsert(
            self._with_line_ids(_extract_order_lines(pending)), empty_orders
        )

    def replace_orders(self, pending: DataFrame) -> None:
        self.orders.upsert(pending.withColumnRenamed("order_id", "id"))

    def as_shop(self, shop: Shop, pending: DataFrame | None = None) -> Shop:
        """Return ``shop`` with the stored orders and lines, merged with ``pending`` if given."""
        orders = self.orders.read()
        lines = self.lines.read()
        if pending is not None:
            new_orders = conform_to_schema(
                pending.withColumnRenamed("order_id", "id"), ORDER_SCHEMA
            )
            order_ids = broadcast_if_small(pending.select("order_id"))
            orders = orders.join(order_ids.toDF("id"), "id", "left_anti").unionByName(
                new_orders
            )
            unchanged_lines = lines.join(order_ids, "order_id", "left_anti")
            lines = unchanged_lines.unionByName(
                _extract_order_lines(pending), allowMissingColumns=True
            )
        return shop.replacing(shop_orders=orders, order_items=lines)

    def summary(self, shop: Shop) -> DataFrame:
        """Return every stored order with its origin and totals."""
        merged_shop = self.as_shop(shop)
        orders = merged_shop.table("shop_orders").selectExpr(
            "id as order_id",
            "origin",
            "request_id",
            "store_id",
            "order_type",
            "created_at",
        )
        return with_order_totals(orders, merged_shop)

    def _with_line_ids(self, lines: DataFrame) -> DataFrame:
        """Assign line ids from a stored counter. Ids reserved by a failed run are not reused."""
        has_counter = self._line_counter.exists()
        used_ids = (
            self._line_counter.read()
            if has_counter
            else self.lines.read().selectExpr("id as last")
        )
        last_id = used_ids.agg(F.max("last")).first()[0] or 0
        numbered_lines = with_row_number(lines, "id")
        self._line_counter.replace(
            numbered_lines.agg((count("*") + last_id).alias("last"))
        )
        return numbered_lines.withColumn("id", col("id") + last_id + 1)


def _extract_order_lines(pending: DataFrame) -> DataFrame:
    lines = pending.select("order_id", inline("lines"))
    return lines.select("order_id", "product_id", "quantity")


def _build_rejections(requests: DataFrame, validated: DataFrame) -> DataFrame:
    reasons = validated.filter("not accepted").select(
        "request_id", "reason", "item_position"
    )
    return requests.join(broadcast_if_small(reasons), "request_id").distinct()

"""Sync stored order documents with the shop tables, and look up orders from either source."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from marketloom.functions.dates import truncate_to_second
from marketloom.functions.joins import lookup_join
from marketloom.functions.rounding import short_percentage
from marketloom.functions.rules import first_match
from marketloom.operators.orders.documents import (
    build_documents_for_orders,
    build_full_documents,
)
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import ORDER_DOCUMENT_SCHEMA, conform_to_schema
from marketloom.sources.tables import Shop
from marketloom.workspace import broadcast_if_small, materialize

REQUEST_DOCUMENT_SCHEMA = ORDER_DOCUMENT_SCHEMA.replace(
    "order_id bigint,", "order_id bigint, request_id bigint,"
)

# Reasons for a missing order document, mapped to their SQL conditions. The first match is used.
GAP_REASONS = {
    "unknown_store": "store_name is null",
    "unknown_country": "country is null",
    "no_items": "known_lines is null",
    "no_known_product": "known_lines = 0",
}


class DocumentTable:
    """Order document table, keyed by ``order_id`` and written by both sync and intake.

    A document has a ``request_id`` if its last write came from intake.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{ORDER_DOCUMENT_SCHEMA}, last_called_at timestamp, request_id bigint"
        self.table = KeyedTable(
            spark, f"{folder}/order_documents", schema, ["order_id"]
        )

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return conform_to_schema(self.table.read(), ORDER_DOCUMENT_SCHEMA)

    def read_with_requests(self) -> DataFrame:
        return conform_to_schema(self.table.read(), REQUEST_DOCUMENT_SCHEMA)

    def fetch(self, order_ids: KeyBatch) -> DataFrame:
        return conform_to_schema(
            self.table.rows_with(order_ids, wide=True), ORDER_DOCUMENT_SCHEMA
        )

    def rebuild(self, documents: DataFrame, in_ranges: bool = False) -> None:
        """Overwrite all documents. Readers see the previous version until the write completes."""
        self.table.replace(_with_null_sync_metadata(documents), in_ranges)

    def sync(self, shop: Shop, synced_at: datetime) -> None:
        """Run ``rebuild`` from the shop tables, nesting each document in the task that writes it."""
        self.rebuild(
            build_full_documents(shop, synced_at, in_ranges=True), in_ranges=True
        )

    def repair(self, documents: DataFrame, removed: DataFrame) -> None:
        """Upsert materialized ``documents`` and delete the ``removed`` orders."""
        self.table.upsert(
            _with_null_sync_metadata(documents), removed, materialized=True
        )

    def create_if_absent(self, documents: DataFrame) -> None:
        if not self.exists():
            self.rebuild(documents)

    def sync_if_absent(self, shop: Shop, synced_at: datetime) -> None:
        if not self.exists():
            self.sync(shop, synced_at)

    def take_in(self, documents: DataFrame) -> None:
        """Upsert the documents of accepted intake requests."""
        self.table.upsert(
            documents.withColumn("last_called_at", expr("timestamp(null)"))
        )

    def taken_in(self) -> DataFrame:
        """Return the documents last written by intake, with their ``request_id``."""
        return self.read_with_requests().filter("request_id is not null")

    def resync(self, shop: Shop, calls: DataFrame) -> DataFrame:
        """Rebuild the orders referenced by sync calls, and return the ids that yield no document.

        Only a later call overwrites a document, so duplicate and out-of-order calls are safe.
        """
        orders_to_sync = broadcast_if_small(get_orders_to_sync(calls))
        rebuilt = build_documents_for_orders(shop, orders_to_sync).withColumn(
            "last_called_at", col("synced_at")
        )
        rebuilt = materialize(rebuilt)
        updates = self.table.newer(rebuilt, "last_called_at")
        self.table.upsert(updates.withColumn("request_id", expr("bigint(null)")))
        return orders_to_sync.join(rebuilt, "order_id", "left_anti")


def filter_sync_calls(calls: DataFrame) -> DataFrame:
    return calls.filter("call_kind = 'sync'")


def get_orders_to_sync(calls: DataFrame) -> DataFrame:
    """Return each order id in the sync calls, with its latest call time as ``synced_at``."""
    synced_at = truncate_to_second(F.max("called_at")).alias("synced_at")
    return filter_sync_calls(calls).groupBy("order_id").agg(synced_at)


def sync_status(shop: Shop, documents: DataFrame) -> DataFrame:
    """Return the source order count, the document count and the coverage percentage."""
    source_orders = shop.orders().selectExpr("false as is_document")
    counts = source_orders.union(documents.selectExpr("true as is_document")).agg(
        expr("count_if(not is_document) as source_orders"),
        expr("count_if(is_document) as target_documents"),
    )
    return counts.withColumn(
        "coverage_pct", short_percentage("target_documents", "source_orders")
    )


def sync_gaps(shop: Shop, documents: DataFrame) -> DataFrame:
    """Return the orders without a document, each with one of ``GAP_REASONS`` or ``not_synced``."""
    line_counts = (
        shop.lines()
        .join(shop.catalog(), "product_id", "left")
        .groupBy("order_id")
        .agg(count("unit_price").alias("known_lines"))
    )
    missing_orders = (
        shop.orders()
        .join(documents, "order_id", "left_anti")
        .join(line_counts, "order_id", "left")
    )
    rules = ((expr(condition), reason) for reason, condition in GAP_REASONS.items())
    return (
        shop.with_store(missing_orders, "left")
        .withColumn("reason", first_match(rules, "not_synced"))
        .select("order_id", "store_id", "created_at", "reason")
    )


def lookup_orders(
    calls: DataFrame, shop: Shop, fetch: Callable[[KeyBatch], DataFrame]
) -> DataFrame:
    """Resolve each ``get`` call from the documents, falling back to the shop tables.

    ``fetch`` returns the documents for a batch of order ids. The shop tables are read only for ids
    without a document. Orders missing from both are marked ``not_found``.
    """
    header_cols = ("order_type", "created_at", "store_id", "store_name", "country")
    detail_cols = ("total_amount", "total_items", "items")
    requests = materialize(
        calls.filter("call_kind = 'get'").select("call_id", "order_id").distinct()
    )
    documents = materialize(
        fetch(KeyBatch(requests, "order_id")).select(
            "order_id", *header_cols, *detail_cols
        )
    )
    missing_ids = (
        requests.select("order_id").distinct().join(documents, "order_id", "left_anti")
    )
    shop_subset = shop.only_orders(KeyBatch(missing_ids, "order_id"))
    fallback_orders = shop_subset.with_store(
        shop_subset.orders().withColumn("created_at", truncate_to_second("created_at"))
    )
    found_orders = documents.withColumn("source", lit("documents")).unionByName(
        fallback_orders.select("order_id", *header_cols, lit("tables").alias("source")),
        allowMissingColumns=True,
    )
    responses = lookup_join(requests, found_orders, "order_id", "left").fillna(
        "not_found", ["source"]
    )
    return responses.select("call_id", "order_id", "source", *header_cols, *detail_cols)


def _with_null_sync_metadata(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "*", "timestamp(null) last_called_at", "bigint(null) request_id"
    )

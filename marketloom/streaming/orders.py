"""Structured Streaming jobs for order requests and sync calls.

When ``shop_dir`` (the ``out_dir`` of ``shop_store_job``) is set, each micro-batch reads only the
shop rows it references. All streams except ``stream_live_catalog_intake`` assume a static catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from marketloom.functions.dates import truncate_to_second
from marketloom.functions.ranking import top_per_group
from marketloom.operators.orders import intake, search, sync
from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.documents import (
    build_documents_for_orders,
    with_search_fields,
)
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import ORDER_DOCUMENT_SCHEMA, conform_to_schema
from marketloom.sources.stored_shop import read_current_shop
from marketloom.sources.tables import read_shop, stream_table
from marketloom.streaming.live_intake import LiveIntake
from marketloom.streaming.runner import run_stream, await_termination
from marketloom.streaming.sales_summaries import SalesSummaries, get_summary_reader
from marketloom.streaming.totals import RunningTotals
from marketloom.workspace import (
    broadcast_if_small,
    materialize,
    resolve_output_folder,
    run_together,
)

COUNTED_ORDER = """
    order_id bigint, request_id bigint, country string, order_type_label string,
    hour_of_day int, total_amount decimal(38,2)"""
CALLED_DOCUMENT = f"{ORDER_DOCUMENT_SCHEMA}, sync_calls bigint"
UNSYNCED_ID = "order_id bigint, synced_at timestamp, sync_calls bigint"


def stream_order_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    shop_dir: str | None = None,
) -> DataFrame:
    """Validate and price order requests as they arrive, keeping one document per order."""
    shop = read_current_shop(spark, data_dir, shop_dir)
    folder = resolve_output_folder(spark, out_dir, "order-intake")
    repository = OrderBook(spark, folder)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        repository.take_in(batch_df, materialize(intake.validate_batch(batch_df, shop)))

    requests = stream_table(spark, data_dir, "order_requests", files_per_batch)
    run_stream(requests, folder, process_batch, poll_seconds)
    return repository.documents.taken_in()


def stream_live_catalog_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    shop_dir: str | None = None,
) -> DataFrame:
    """Ingest order requests against a changing catalog, pricing each as of its arrival.

    Each request is validated once, so its rejection or pricing is final. Returns all outcomes.
    """
    live_intake = LiveIntake(
        spark, data_dir, resolve_output_folder(spark, out_dir, "live-intake"), shop_dir
    )
    await_termination(live_intake.start(files_per_batch, poll_seconds))
    return live_intake.outcomes()


def stream_order_analytics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    shop_dir: str | None = None,
) -> DataFrame:
    """Maintain running order counts and revenue, overall and by country, order type and hour.

    When an order is corrected, its previous version is retracted from the totals.
    """
    shop = read_current_shop(spark, data_dir, shop_dir)
    folder = resolve_output_folder(spark, out_dir, "order-analytics")
    counted_orders = KeyedTable(
        spark, f"{folder}/counted_orders", COUNTED_ORDER, ["order_id"]
    )
    totals = RunningTotals(
        spark,
        f"{folder}/order_totals",
        keys="facet string, bucket string",
        measures="total_orders bigint, total_revenue decimal(38,2)",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = with_search_fields(
            intake.validate_batch(batch_df, shop).filter("accepted")
        )
        previous = counted_orders.matching(batch_df)
        versions = previous.union(conform_to_schema(accepted, COUNTED_ORDER))
        latest = materialize(
            top_per_group(versions, ["order_id"], 1, desc("request_id"))
        )
        totals.add(
            _build_order_deltas(latest, 1).union(_build_order_deltas(previous, -1)),
            batch_id,
        )
        counted_orders.upsert(latest)

    requests = stream_table(spark, data_dir, "order_requests", files_per_batch)
    run_stream(requests, folder, process_batch, poll_seconds)
    return search.with_average_order_value(totals.read().filter("total_orders > 0"))


def stream_sales_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    summary: str = "store_performance",
) -> DataFrame:
    """Maintain sales aggregates by country, store and month as requests upsert orders.

    The first run persists the shop and computes the initial aggregates. Returns the requested
    ``summary``: country_summary, store_performance or monthly_trends.
    """
    read_summary = get_summary_reader(summary)
    folder = resolve_output_folder(spark, out_dir, "sales-summaries")
    summaries = SalesSummaries(spark, folder)
    summaries.open_with(read_shop(spark, data_dir))
    requests = stream_table(spark, data_dir, "order_requests", files_per_batch)
    run_stream(requests, folder, summaries.take_in, poll_seconds)
    return read_summary(summaries)


def sales_reprice_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shop_dir: str | None = None,
    summary: str = "store_performance",
) -> DataFrame:
    """Incrementally update the ``stream_sales_summaries`` aggregates to match the current catalog.

    Sales are valued at current prices, so a price change also restates past months. Run this while
    the stream in ``out_dir`` is stopped; on restart it validates requests against the new catalog.
    """
    read_summary = get_summary_reader(summary)
    shop = read_current_shop(spark, data_dir, shop_dir)
    summaries = SalesSummaries(
        spark, resolve_output_folder(spark, out_dir, "sales-summaries")
    )
    summaries.open_with(shop)
    summaries.follow(shop)
    return read_summary(summaries)


def stream_intake_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    shop_dir: str | None = None,
) -> DataFrame:
    """Maintain running counts of distinct order requests and deliveries by hour and outcome."""
    shop = read_current_shop(spark, data_dir, shop_dir)
    folder = resolve_output_folder(spark, out_dir, "intake-monitor")
    seen_requests = KeyedTable(
        spark, f"{folder}/seen_requests", "request_id bigint", ["request_id"]
    )
    totals = RunningTotals(
        spark,
        f"{folder}/request_counts",
        keys="hour_start timestamp, outcome string",
        measures="requests bigint, deliveries bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes = materialize(
            intake.validate_batch(batch_df, shop)
            .join(
                seen_requests.matching(batch_df).withColumn("seen", lit(True)),
                "request_id",
                "left",
            )
            .selectExpr(
                "request_id",
                "date_trunc('hour', created_at) as hour_start",
                "coalesce(reason, 'accepted') as outcome",
                "if(seen, 0, 1) as requests",
                "deliveries",
            )
        )
        totals.add(outcomes, batch_id)
        seen_requests.upsert(outcomes.filter("requests = 1"))

    requests = stream_table(spark, data_dir, "order_requests", files_per_batch)
    run_stream(requests, folder, process_batch, poll_seconds)
    return totals.read()


def stream_order_resync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    shop_dir: str | None = None,
) -> DataFrame:
    """Rebuild an order's document on each sync call, recording unmatched IDs in ``unsynced_ids``."""
    shop = read_current_shop(spark, data_dir, shop_dir)
    folder = resolve_output_folder(spark, out_dir, "order-resync")
    documents = KeyedTable(
        spark, f"{folder}/order_documents", CALLED_DOCUMENT, ["order_id"]
    )
    unsynced_ids = KeyedTable(
        spark, f"{folder}/unsynced_ids", UNSYNCED_ID, ["order_id"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        rebuilt = materialize(
            build_documents_for_orders(shop, broadcast_if_small(batch_df))
        )
        run_together(
            spark,
            lambda: documents.upsert(rebuilt),
            lambda: unsynced_ids.upsert(
                batch_df.join(rebuilt, "order_id", "left_anti")
            ),
        )

    orders_to_sync = (
        sync.filter_sync_calls(
            stream_table(spark, data_dir, "order_calls", files_per_batch)
        )
        .dropDuplicates(["call_id"])
        .groupBy("order_id")
        .agg(
            truncate_to_second(F.max("called_at")).alias("synced_at"),
            count("*").alias("sync_calls"),
        )
    )
    run_stream(orders_to_sync, folder, process_batch, poll_seconds)
    return documents.read()


def _build_order_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(
        search.explode_facet_buckets(all=lit("all")),
        lit(sign).alias("total_orders"),
        (col("total_amount") * sign).alias("total_revenue"),
    )

"""Streaming order ingestion that picks up store, product and price changes without a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketloom.operators.orders import intake
from marketloom.operators.orders.book import OrderBook
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.stored_shop import read_current_shop
from marketloom.sources.tables import stream_table
from marketloom.streaming.runner import create_batch_writer, start_stream
from marketloom.workspace import materialize


class LiveIntake:
    """Validates and prices each request against the catalog as of the request's first delivery.

    The catalog is reloaded for every batch from ``shop_dir``, falling back to ``data_dir``. Each
    validation result is persisted with its prices before any downstream write. Duplicate requests
    and batches replayed after a restart reuse the persisted result.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        shop_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.shop_dir = shop_dir
        self.book = OrderBook(spark, folder)
        self.verdicts = KeyedTable(
            spark, f"{folder}/verdicts", intake.VALIDATED_REQUEST_SCHEMA, ["request_id"]
        )

    def start(
        self, files_per_batch: int | None = None, poll_seconds: int | None = None
    ) -> StreamingQuery:
        requests = stream_table(
            self.spark, self.data_dir, "order_requests", files_per_batch
        )
        writer = create_batch_writer(
            requests, lambda batch_df, _: self.take_in(batch_df)
        )
        return start_stream(writer, self.folder, poll_seconds)

    def take_in(self, requests: DataFrame) -> None:
        request_ids = KeyBatch(requests, "request_id")
        new_requests = requests.join(
            self.verdicts.rows_with(request_ids), "request_id", "left_anti"
        )
        catalog = read_current_shop(self.spark, self.data_dir, self.shop_dir)
        self.verdicts.upsert(materialize(intake.validate_batch(new_requests, catalog)))
        self.book.take_in(requests, materialize(self.verdicts.rows_with(request_ids)))

    def outcomes(self) -> DataFrame:
        """Return each request's ``reason`` or amount, flagging each order's current version."""
        current = (
            self.book.orders.read().selectExpr("request_id", "true as won").dropna()
        )
        return (
            self.verdicts.read()
            .join(current, "request_id", "left")
            .selectExpr(
                "request_id",
                "order_id",
                "reason",
                "if(accepted, total_amount, null) as total_amount",
                "won is not null as is_current",
            )
        )

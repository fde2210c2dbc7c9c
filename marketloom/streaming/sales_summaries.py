"""Reporting views backed by aggregates that are updated incrementally as orders and prices change."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from marketloom.functions.dates import month_start
from marketloom.functions.rounding import MONEY, exact_ratio
from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.intake import validate_batch
from marketloom.operators.sales import REPORTING_START
from marketloom.sources.catalog_change import CHANGED_ROW_SCHEMA, CatalogChange
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.stored_shop import CATALOG_KEY
from marketloom.sources.tables import Shop
from marketloom.streaming.totals import RunningTotals
from marketloom.workspace import materialize, run_together, materialize_as_parquet

# Grouping keys per grain. ``seller_id`` is the product's store; ``store_id`` is the order's store.
GRAINS = {
    "products": "product_id bigint, seller_id bigint",
    "sellers": "seller_id bigint",
    "countries": "country_id bigint",
    "store_months": "store_id bigint, month date",
}
MEASURES_SCHEMA = f"orders bigint, line_count bigint, units bigint, amount {MONEY}"

_SALE_COLUMNS = (
    "order_id",
    "store_id",
    "created_at",
    "product_id",
    "seller_id",
    "quantity",
    "line_total",
)
_UPDATE_STEP_SCHEMA = "number bigint, cause string, state string"


class _UpdateStep(NamedTuple):
    """Progress of one update: ``begun``, ``summed``, then ``done`` once its cause is persisted."""

    number: int = -1
    cause: str = ""
    state: str = "done"


class SalesSummaries:
    """A shop persisted in ``folder``, with its sales aggregated at each of the ``GRAINS``.

    A request replaces its entire order, so even distinct order counts can be added and retracted.
    Distinct store and product counts come from the finer-grained rows that still have order lines.
    Views never scan orders or lines, and a batch reads only the orders, products and aggregates
    it references.

    Prices come from the stored catalog, which must only be modified through ``follow``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.book = OrderBook(spark, folder)
        self.sums = {
            grain: RunningTotals(
                spark, f"{folder}/sales_of_{grain}", keys, MEASURES_SCHEMA, by_key=True
            )
            for grain, keys in GRAINS.items()
        }
        self._step = KeyedTable(
            spark, f"{folder}/last_step", _UPDATE_STEP_SCHEMA, ["number"]
        )
        self._staged = KeyedTable(
            spark, f"{folder}/catalog_change", CHANGED_ROW_SCHEMA, CATALOG_KEY
        )

    def open_with(self, shop: Shop) -> None:
        """Persist ``shop`` and initialize its sales aggregates, skipping whatever already exists."""
        self.book.shop.create_if_absent(shop)
        if all(totals.table.exists() for totals in self.sums.values()):
            return
        stored_shop = self._shop()
        sales = materialize_as_parquet(
            _add_month_and_country(
                _get_signed_sales(stored_shop, 1), stored_shop.table("stores")
            )
        )
        initializers = (
            partial(totals.start_from, _aggregate_sales(sales, totals.keys))
            for totals in self.sums.values()
        )
        run_together(self.spark, *initializers)

    def take_in(self, requests: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of order requests. Replaying the last batch is idempotent."""
        self._finish_catalog_change()
        validated = materialize(self._judged(requests))
        pending = self.book.pending(validated)
        writes = partial(self.book.answer, requests, validated), partial(
            self.book.apply, pending
        )
        merge = partial(run_together, self.spark, *writes)
        self._take_step(f"batch {batch_id}", partial(self._changes, pending), merge)

    def follow(self, catalog: Shop) -> None:
        """Sync the stored catalog with ``catalog`` and update the aggregates to match.

        Both catalogs are fully scanned, but only orders containing a product whose price, seller or
        seller's country changed are read. The first such change indexes all order lines by product.
        An interrupted batch must be completed first.
        """
        self._finish_catalog_change()
        self._staged.replace(CatalogChange.between(self._shop(), catalog).rows)
        if not self._staged.read().isEmpty():
            self._take_staged_change()

    def country_summary(self) -> DataFrame:
        """Compute ``operators.sales.country_summary`` from the stored aggregates."""
        shop = self._shop()
        sellers = self._selling("sellers").selectExpr("seller_id as store_id")
        store_counts = (
            sellers.join(shop.stores(), "store_id").groupBy("country_id").count()
        )
        countries = self._selling("countries").join(shop.countries(), "country_id")
        return countries.join(store_counts, "country_id").selectExpr(
            "country_id",
            "country as country_name",
            "amount as gmv",
            "count as stores_count",
            "orders as orders_count",
        )

    def store_performance(self) -> DataFrame:
        """Compute ``operators.sales.store_performance`` from the stored aggregates."""
        product_counts = self._selling("products").groupBy("seller_id").count()
        sellers = self._selling("sellers").join(product_counts, "seller_id")
        return (
            self._shop()
            .with_store(sellers.withColumnRenamed("seller_id", "store_id"))
            .select(
                "store_id",
                "store_name",
                "country",
                col("amount").alias("gmv"),
                col("orders").alias("total_orders"),
                col("units").alias("total_items_sold"),
                exact_ratio("amount", "line_count").alias("avg_order_value"),
                col("count").alias("products_count"),
            )
        )

    def monthly_trends(self) -> DataFrame:
        """Compute ``operators.sales.monthly_trends`` from the stored aggregates."""
        store_months = self._selling("store_months").filter(
            col("month") >= REPORTING_START
        )
        return store_months.groupBy("month").agg(
            F.sum("line_count").alias("total_orders"),
            F.sum("orders").alias("distinct_orders"),
            count("*").alias("active_stores"),
            F.sum("amount").alias("monthly_revenue"),
            F.sum("units").alias("total_items_sold"),
            exact_ratio("sum(amount)", "sum(line_count)").alias("avg_order_value"),
            exact_ratio("sum(amount)", "sum(orders)").alias("revenue_per_order"),
        )

    def _shop(self) -> Shop:
        return self.book.shop.over(Shop.of())

    def _selling(self, grain: str) -> DataFrame:
        return self.sums[grain].read().filter("line_count > 0")

    def _take_step(
        self,
        cause: str,
        compute_deltas: Callable[[], DataFrame],
        write_change: Callable[[], object],
    ) -> None:
        """Apply deltas to the aggregates exactly once across restarts, then call ``write_change``."""
        step = self._last_step()
        if step.cause != cause:
            if step.state != "done":
                raise RuntimeError(
                    f"The stream stopped in {step.cause}; let it finish that first"
                )
            step = self._record(_UpdateStep(step.number + 1, cause, "begun"))
        # Apply deltas first: once writes to the shop begin, the sales to retract are overwritten.
        if step.state == "begun":
            deltas = compute_deltas()
            updates = (
                partial(totals.add, _aggregate_sales(deltas, totals.keys), step.number)
                for totals in self.sums.values()
            )
            run_together(self.spark, *updates)
            self._record(step._replace(state="summed"))
        write_change()
        self._record(step._replace(state="done"))

    def _last_step(self) -> _UpdateStep:
        return _UpdateStep(*(self._step.read().first() or ()))

    def _record(self, step: _UpdateStep) -> _UpdateStep:
        self._step.replace(
            self.spark.sql("select ? number, ? cause, ? state", args=list(step))
        )
        return step

    def _finish_catalog_change(self) -> None:
        step = self._last_step()
        if step.state != "done" and step.cause == self._staged_cause():
            self._take_staged_change()

    def _take_staged_change(self) -> None:
        change = CatalogChange(self._staged.read())
        write_change = partial(change.write_to, self.book.shop)
        self._take_step(
            self._staged_cause(), partial(self._repriced, change), write_change
        )

    def _staged_cause(self) -> str:
        return f"catalogue change {self._staged.last_write()}"

    def _judged(self, requests: DataFrame) -> DataFrame:
        """Validate requests, dropping any that had the opposite outcome under an earlier catalog."""
        request_ids = KeyBatch(requests, "request_id")
        receipts = self.book.receipts
        rejections = self.book.rejections
        conflicts = receipts.rows_with(request_ids).selectExpr(
            "request_id", "false as accepted"
        )
        conflicts = conflicts.union(
            rejections.rows_with(request_ids).selectExpr("request_id", "true")
        )
        return validate_batch(requests, self._shop()).join(
            conflicts, conflicts.columns, "left_anti"
        )

    def _repriced(self, change: CatalogChange) -> DataFrame:
        """Return signed sales for orders affected by ``change``: +1 for new rows, -1 for old."""
        shop = self._shop()
        relocated_stores = change.ids_changed_in(shop, "stores", "country_id").toDF(
            "store_id"
        )
        affected_products = change.ids_changed_in(
            shop, "products", "price", "store_id"
        ).union(
            shop.table("products")
            .join(relocated_stores, "store_id", "left_semi")
            .select("id")
        )
        catalog_keys = materialize(
            affected_products.withColumn("table_name", lit("products"))
        )
        old_shop = shop.only_orders(self.book.shop.orders_naming(catalog_keys, shop))
        new_shop = old_shop.replacing(
            products=change.applied_to("products", old_shop.table("products"))
        )
        sales = materialize(
            _get_signed_sales(old_shop, -1).union(_get_signed_sales(new_shop, 1))
        )
        stores = shop.rows_with("stores", KeyBatch(sales, "seller_id"))
        new_sales = _add_month_and_country(
            sales.filter("sign = 1"), change.applied_to("stores", stores)
        )
        return materialize(
            new_sales.union(_add_month_and_country(sales.filter("sign = -1"), stores))
        )

    def _changes(self, pending: DataFrame) -> DataFrame:
        """Return signed sales: +1 for the ``pending`` orders, -1 for the versions they replace."""
        shop = self._shop()
        old_sales = _get_signed_sales(
            shop.only_orders(KeyBatch(pending, "order_id")), -1
        )
        new_sales = pending.selectExpr(
            "order_id",
            "store_id",
            "created_at",
            "store_id as seller_id",
            "inline(lines)",
        )
        sales = materialize(
            new_sales.selectExpr(*_SALE_COLUMNS, "1 as sign").union(old_sales)
        )
        return materialize(
            _add_month_and_country(
                sales, shop.rows_with("stores", KeyBatch(sales, "seller_id"))
            )
        )


SUMMARIES = {
    "country_summary": SalesSummaries.country_summary,
    "store_performance": SalesSummaries.store_performance,
    "monthly_trends": SalesSummaries.monthly_trends,
}


def get_summary_reader(name: str) -> Callable[[SalesSummaries], DataFrame]:
    if name not in SUMMARIES:
        raise ValueError(f"The summary must be one of {', '.join(SUMMARIES)}")
    return SUMMARIES[name]


def _get_signed_sales(shop: Shop, sign: int) -> DataFrame:
    return shop.order_lines(shop.orders()).select(
        *_SALE_COLUMNS, lit(sign).alias("sign")
    )


def _add_month_and_country(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the order's ``month`` and the seller's ``country_id`` (null if unknown)."""
    enriched = sales.join(
        stores.selectExpr("id as seller_id", "country_id"), "seller_id", "left"
    )
    return enriched.withColumn("month", month_start("created_at"))


def _aggregate_sales(sales: DataFrame, keys: list[str]) -> DataFrame:
    grouped = sales.dropna(subset=keys).groupBy(*keys, "sign")
    return grouped.agg(
        expr("sign * count(distinct order_id) as orders"),
        expr("sign * count(*) as line_count"),
        expr("sign * sum(quantity) as units"),
        expr(f"cast(sum(sign * line_total) as {MONEY}) as amount"),
    )

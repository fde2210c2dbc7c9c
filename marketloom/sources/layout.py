"""Copies of the shop tables, sorted and bucketed for their access patterns.

Sorted Parquet replaces database indexes: each file or page covers a narrow range of the leading
sort column, so a filter on that column skips most of them using min/max statistics. Orders and
order lines are also co-bucketed by order id, so joining them requires no shuffle.
"""

from __future__ import annotations

import hashlib
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, expr

from marketloom.functions.dates import month_label
from marketloom.session import configure
from marketloom.sources.files import qualify_path, write_bucketed, write_parquet
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import INPUT_TABLES, SHOP_TABLES
from marketloom.sources.tables import Shop, read_shop
from marketloom.workspace import run_together

# Each dataset's source table and sort order; a leading minus sorts descending.
LAYOUTS = {
    "orders_by_time": (
        "shop_orders",
        ("month", "created_at", "store_id", "order_type"),
    ),
    "items_by_order": ("order_items", ("order_id", "product_id")),
    "items_by_product": ("order_items", ("product_id", "quantity", "order_id")),
    "products_by_store": ("products", ("store_id", "-price")),
    "products_by_price": ("products", ("price", "store_id")),
}

# The co-bucketed datasets and the order id column of each.
BUCKET_COLUMNS = {"orders_by_time": "id", "items_by_order": "order_id"}
BUCKET_LINES = 4_000_000

# The dataset from which reports read each table.
REPORT_LAYOUTS = {
    "shop_orders": "orders_by_time",
    "order_items": "items_by_order",
    "products": "products_by_store",
}


class BucketedShop(Shop):
    """A shop that reads orders, order lines and products from the output of ``write_layouts``.

    Spark reads bucketing metadata only from its catalog, so the two bucketed datasets are
    registered as external tables named ``layout_...``.
    """

    def __init__(self, spark: SparkSession, shop: Shop, folder: str) -> None:
        super().__init__(self._open)
        self.spark = configure(spark)
        self.folder = folder
        self._others = shop
        settings = _get_settings_table(spark, folder).read().first()
        if not settings:
            raise FileNotFoundError(f"{folder} holds no finished layout of the shop")
        self.buckets = settings.buckets

    def in_months(self, month_filter: Column) -> Shop:
        """Return the shop with order partitions pruned by a predicate on ``month`` (YYYY-MM)."""
        return self.replacing(
            shop_orders=self._monthly_orders.filter(month_filter).drop("month")
        )

    def orders_since(self, since: date) -> DataFrame:
        month = col("month")
        month_filter = (month >= since.isoformat()[:7]) | month.startswith("+")
        return self.in_months(month_filter).orders_since(since)

    def order_lines(self, orders_df: DataFrame) -> DataFrame:
        # Joining products first could shuffle the lines and lose their bucketing by order id.
        return self.priced(orders_df.join(self.lines(), "order_id"))

    def order_sums(self, orders_df: DataFrame, *aggregations: Column) -> DataFrame:
        return self.order_lines(orders_df).groupBy(orders_df.columns).agg(*aggregations)

    def lines_by_product(self) -> DataFrame:
        return self.dataset("items_by_product").select(
            "order_id", "product_id", "quantity"
        )

    def dataset(self, name: str) -> DataFrame:
        """Read one of the ``LAYOUTS`` datasets as stored."""
        table, sort_columns = LAYOUTS[name]
        schema = INPUT_TABLES[table]
        path = qualify_path(self.spark, f"{self.folder}/{name}")
        if name not in BUCKET_COLUMNS:
            return self.spark.read.schema(schema).parquet(path)
        external_table = f"layout_{name}_{self.buckets}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        is_partitioned = "month" in sort_columns
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""create table if not exists {external_table} ({schema}) using parquet
                {"partitioned by (month string)" if is_partitioned else ""}
                clustered by ({BUCKET_COLUMNS[name]}) into {self.buckets} buckets
                location '{location}'"""
        )
        if is_partitioned:
            self.spark.sql(f"repair table {external_table} sync partitions")
        self.spark.catalog.refreshTable(external_table)
        return self.spark.table(external_table)

    @cached_property
    def _monthly_orders(self) -> DataFrame:
        return self.dataset(REPORT_LAYOUTS["shop_orders"])

    def _open(self, name: str) -> DataFrame:
        if name == "shop_orders":
            return self._monthly_orders.drop("month")
        if name in REPORT_LAYOUTS:
            return self.dataset(REPORT_LAYOUTS[name])
        return self._others.table(name)


def write_layouts(
    spark: SparkSession, shop: Shop, folder: str, lines_per_bucket: int = BUCKET_LINES
) -> BucketedShop:
    """Write every dataset in ``LAYOUTS``, with one bucket per ``lines_per_bucket`` order lines.

    The bucket count is cleared first and written last, so a partial layout cannot be opened.
    """
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(
        shop.table("order_items").count() // lines_per_bucket + 1, max_buckets
    )
    settings = _get_settings_table(spark, folder)
    settings.clear()
    run_together(
        spark,
        *(partial(_write_layout, shop, folder, name, buckets) for name in LAYOUTS),
    )
    settings.replace(spark.sql("select ? as buckets", args=[buckets]))
    return BucketedShop(spark, shop, folder)


def read_laid_out(spark: SparkSession, shop: Shop, folder: str, *months: str) -> Shop:
    """Return ``shop`` backed by its layouts, with orders pruned to ``months`` (YYYY-MM) if given."""
    bucketed_shop = BucketedShop(spark, shop, folder)
    return (
        bucketed_shop.in_months(col("month").isin(*months)) if months else bucketed_shop
    )


def open_shop(spark: SparkSession, data_dir: str, layout_dir: str | None) -> Shop:
    """Open the shop in ``data_dir``, reading from its layouts if ``layout_dir`` is given."""
    shop = read_shop(spark, data_dir)
    return read_laid_out(spark, shop, layout_dir) if layout_dir else shop


def get_table_paths(data_dir: str, layout_dir: str | None) -> dict[str, str]:
    """Return the path from which ``open_shop`` reads each table."""
    paths = {table: f"{data_dir}/{table}.parquet" for table in SHOP_TABLES}
    if layout_dir:
        paths |= {
            table: f"{layout_dir}/{dataset}"
            for table, dataset in REPORT_LAYOUTS.items()
        }
    return paths


def describe_layouts(shop: BucketedShop) -> DataFrame:
    """Return row counts and id ranges per dataset and month ('all' for unpartitioned datasets)."""
    dataset_dfs = (
        shop.dataset(name).selectExpr(
            f"'{name}' as dataset",
            "month" if "month" in sort_columns else "'all' as month",
            "id",
        )
        for name, (_, sort_columns) in LAYOUTS.items()
    )
    return (
        reduce(DataFrame.union, dataset_dfs)
        .groupBy("dataset", "month")
        .agg(
            *map(
                expr,
                ("count(*) as row_count", "min(id) as min_id", "max(id) as max_id"),
            )
        )
    )


def _get_settings_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/layout_settings", "buckets int", ["buckets"])


def _write_layout(shop: Shop, folder: str, name: str, buckets: int) -> None:
    table, sort_columns = LAYOUTS[name]
    df, partition_by = shop.table(table), []
    if "month" in sort_columns:
        df = df.withColumn("month", month_label("created_at"))
        partition_by = ["month"]
    # Using the unique id as the last sort key lets range partitions split a skewed product or store.
    sort_order = [*map(_parse_sort_order, sort_columns), asc("id")]
    if name in BUCKET_COLUMNS:
        sort_by = [*sort_columns[len(partition_by) :], "id"]
        write_bucketed(
            df, folder, name, BUCKET_COLUMNS[name], buckets, sort_by, partition_by
        )
    else:
        write_parquet(
            df.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order),
            folder,
            name,
        )


def _parse_sort_order(column: str) -> Column:
    return desc(column[1:]) if column.startswith("-") else asc(column)

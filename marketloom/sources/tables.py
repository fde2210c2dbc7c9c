"""Readers for the input tables: ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from marketloom.functions.dates import timestamp_literal
from marketloom.session import configure
from marketloom.sources.files import glob_literal, list_paths
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.schemas import INPUT_TABLES, empty_table

LINE_TOTAL = "cast(quantity * unit_price as decimal(20,2))"

# A file overwritten at the same path is detected by its length or modification time.
FILE_IDENTITY_COLUMNS = ("path", "length", "modified_at")


class Shop:
    """The five shop tables, loaded lazily, and views over them with consistent join key names.

    Referential integrity is not guaranteed. Inner joins drop orphaned rows.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Build a shop from the given DataFrames, named as in ``SHOP_TABLES``."""
        return cls(tables.__getitem__)

    def replacing(self, **overrides: DataFrame) -> Shop:
        return Shop(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def countries(self) -> DataFrame:
        return self.table("countries").selectExpr(
            "id as country_id", "country_name as country"
        )

    def stores(self) -> DataFrame:
        return self.table("stores").selectExpr(
            "id as store_id",
            "slug as store_name",
            "created_at as signed_up_at",
            "country_id",
        )

    def located_stores(self) -> DataFrame:
        """Return stores with their country name, dropping those with no matching country."""
        return self.stores().join(self.countries(), "country_id")

    def with_store(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``located_stores`` columns to ``df``, joining on ``store_id``.

        The two tables are joined separately because Spark knows the size of each, and can broadcast
        it if small, but does not know the size of their join.
        """
        return df.join(self.stores(), "store_id", how).join(
            self.countries(), "country_id", how
        )

    def catalog(self) -> DataFrame:
        return self.table("products").selectExpr(
            "id as product_id",
            "slug as product_slug",
            "price as unit_price",
            "store_id",
        )

    def orders(self) -> DataFrame:
        columns = ("id as order_id", "order_type", "created_at", "store_id")
        return self.table("shop_orders").selectExpr(*columns)

    def orders_since(self, since: date) -> DataFrame:
        return self.orders().filter(col("created_at") >= timestamp_literal(since))

    def lines(self) -> DataFrame:
        return self.table("order_items").select("order_id", "product_id", "quantity")

    def lines_by_product(self) -> DataFrame:
        """Return ``lines``, from a copy sorted by product if one is available."""
        return self.lines()

    def priced(self, lines: DataFrame) -> DataFrame:
        """Add current prices, dropping unknown products. ``seller_id`` is the product's store."""
        products = self.catalog().withColumnRenamed("store_id", "seller_id")
        return lines.join(products, "product_id").withColumn(
            "line_total", expr(LINE_TOTAL)
        )

    def priced_lines(self) -> DataFrame:
        return self.priced(self.lines())

    def order_lines(self, orders: DataFrame) -> DataFrame:
        """Join ``priced_lines`` to the given ``orders``, keeping the columns of both."""
        return self.priced_lines().join(orders, "order_id")

    def order_sums(self, orders: DataFrame, *aggregates: Column) -> DataFrame:
        """Add aggregates over ``priced_lines`` to ``orders``, dropping orders that have none."""
        return orders.join(
            self.priced_lines().groupBy("order_id").agg(*aggregates), "order_id"
        )

    def rows_with(self, name: str, keys: KeyBatch) -> DataFrame:
        """Filter a table to ``keys``, matching order lines on ``order_id`` and others on ``id``."""
        return keys.restrict(
            self.table(name), "order_id" if name == "order_items" else "id"
        )

    def only_orders(self, order_ids: KeyBatch) -> Shop:
        """Filter orders and lines to ``order_ids``, pruning the catalog too for a small batch."""

        def load_table(name: str) -> DataFrame:
            if name == "stores" and order_ids.is_small:
                return self.rows_with(
                    name, KeyBatch(subset.table("shop_orders"), "store_id")
                )
            if name == "products" and order_ids.is_small:
                return self.rows_with(
                    name, KeyBatch(subset.table("order_items"), "product_id")
                )
            is_keyed_by_order = name in ("shop_orders", "order_items")
            return (
                self.rows_with(name, order_ids)
                if is_keyed_by_order
                else self.table(name)
            )

        subset = Shop(load_table)
        return subset


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return (
        configure(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return ``FILE_IDENTITY_COLUMNS`` for each file of an input table, without opening any."""
    files = (
        configure(spark).read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    )
    return files.select("path", "length", "modificationTime").toDF(
        *FILE_IDENTITY_COLUMNS
    )


def read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read selected ``paths`` from ``list_table_files`` with the table's declared schema."""
    if not paths:
        return empty_table(spark, INPUT_TABLES[name])
    return (
        configure(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(*map(glob_literal, paths))
    )


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(partial(read_table, spark, data_dir))


def create_table_if_absent(spark: SparkSession, data_dir: str, name: str) -> None:
    """Create an empty input table with its declared schema, unless the table already exists."""
    if not list_paths(spark, data_dir, "."):
        raise FileNotFoundError(f"There is no folder {data_dir}")
    if not list_paths(spark, data_dir, f"{name}.parquet"):
        empty_df = empty_table(configure(spark), INPUT_TABLES[name])
        empty_df.write.mode("ignore").parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    if not list_paths(spark, data_dir, f"{name}.parquet"):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    reader = configure(spark).readStream.schema(INPUT_TABLES[name])
    # By default Spark ignores a new file that is more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain file path, but accepts a glob matching a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

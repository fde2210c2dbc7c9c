"""Jobs that load, partition, profile and validate the shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloom.functions.dates import month_label
from marketloom.operators import cascade, integrity, table_statistics
from marketloom.sources import layout, loader
from marketloom.sources.files import write_run, qualify_path
from marketloom.sources.session_table import SessionTable
from marketloom.sources.stored_shop import StoredShop
from marketloom.sources.tables import read_shop, read_table
from marketloom.workspace import resolve_output_folder, run_together


def shop_tables_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_format: str = "csv",
) -> DataFrame:
    """Load the database exports in ``data_dir`` into typed tables, quarantining bad records."""
    folder = resolve_output_folder(spark, out_dir, "shop-tables")
    return loader.load_shop_tables(spark, data_dir, folder, export_format)


def shop_layout_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_lines: int = layout.BUCKET_LINES,
) -> DataFrame:
    """Write sorted copies of orders, order lines and products to enable data skipping.

    Orders and order lines use the same bucketing, with one bucket per ``bucket_lines`` order lines.
    """
    shop = read_shop(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "shop-layout")
    return layout.describe_layouts(
        layout.write_layouts(spark, shop, folder, bucket_lines)
    )


def shop_store_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write keyed shop tables so that order jobs and streams read only the rows they need.

    A rerun replaces the catalogue, and running ingestion streams pick up the change. Existing orders
    and lines are kept, since ingestion may have appended to them. Returns each table's row count.
    """
    shop = read_shop(spark, data_dir)
    stored_shop = StoredShop(
        spark, resolve_output_folder(spark, out_dir, "stored-shop")
    )
    run_together(
        spark,
        lambda: stored_shop.replace_catalog(shop),
        lambda: stored_shop.create_if_absent(shop, "shop_orders", "order_items"),
    )
    counts = (
        table.read().selectExpr(f"'{name}' as table_name", "count(*) as row_count")
        for name, table in stored_shop.tables.items()
    )
    return reduce(DataFrame.union, counts)


def shop_cascade_cleanup_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write shop tables that satisfy referential integrity, and quarantine the rejected rows.

    ``out_dir`` can then be used as the ``data_dir`` of other shop jobs, and includes row counts in
    ``cleanup_summary``. A rerun completes any partial output; different input requires a new folder.
    Returns the cleanup outcome for each row.
    """
    folder = resolve_output_folder(spark, out_dir, "clean-shop")
    if qualify_path(spark, folder) == qualify_path(spark, data_dir):
        raise ValueError(f"The clean tables need another folder than {data_dir}")
    outcomes = cascade.clean_shop(spark, read_shop(spark, data_dir), folder)
    write_run(cascade.cleanup_summary(outcomes), folder, "cleanup_summary")
    return outcomes


def session_layout_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sessions partitioned by day to enable partition pruning on date ranges."""
    table = SessionTable(spark, resolve_output_folder(spark, out_dir, "session-layout"))
    table.replace(read_table(spark, data_dir, "user_sessions"))
    return table.read().groupBy("day").count().withColumnRenamed("count", "row_count")


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate a key constraint, referential integrity or an order business rule."""
    return integrity.find_integrity_violations(read_shop(spark, data_dir))


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month, including empty ones."""
    return table_statistics.count_orders_per_month(read_shop(spark, data_dir))


def products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each store's catalogue."""
    return table_statistics.count_products_per_store(read_shop(spark, data_dir))


def order_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of orders by type."""
    return table_statistics.compute_order_type_distribution(read_shop(spark, data_dir))


def table_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders per month, products per store and the order type distribution in long format."""
    shop = read_shop(spark, data_dir)
    null_percentage = lit(None)
    month_counts = table_statistics.count_orders_per_month(shop).select(
        lit("orders_per_month"), month_label("month"), "orders_count", null_percentage
    )
    store_counts = table_statistics.count_products_per_store(shop).select(
        lit("products_per_store"),
        col("store_id").cast("string"),
        "products_count",
        null_percentage,
    )
    type_counts = table_statistics.compute_order_type_distribution(shop).select(
        lit("order_type_mix"),
        col("order_type").cast("string"),
        "orders_count",
        "percentage",
    )
    return (
        month_counts.union(store_counts)
        .union(type_counts)
        .toDF("statistic", "bucket", "row_count", "percentage")
    )

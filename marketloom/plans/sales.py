"""Sales queries, the standard sales report and the reporting views.

Pass ``layout_dir``, the ``out_dir`` of ``shop_layout_job``, to read that job's sorted tables.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.ranking import with_rank
from marketloom.operators import sales
from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.intake import validate_batch
from marketloom.operators.sales import REPORTING_START
from marketloom.operators.sales_views import (
    VIEWS,
    SavedViews,
    bind_shop_tables,
    build_parquet_table_query,
)
from marketloom.plans.defaults import RUN_TIME
from marketloom.session import configure
from marketloom.sources.files import write_run, qualify_path, write_parquet
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.layout import open_shop, get_table_paths, write_layouts
from marketloom.sources.stored_shop import CATALOG_TABLES
from marketloom.sources.tables import read_shop, read_table
from marketloom.workspace import (
    materialize,
    resolve_output_folder,
    run_together,
    create_sibling_session,
)

VIEW_READING = (
    "view_name string, row_key string, amount decimal(38,2), total_orders bigint"
)

# Maps each view to its (row key expression, amount column, order count column).
_READINGS = {
    "v_gmv_by_country": ("string(country_id)", "gmv", "orders_count"),
    "v_store_performance": ("string(store_id)", "gmv", "total_orders"),
    "v_monthly_trends": (
        "date_format(month, 'yyyy-MM')",
        "monthly_revenue",
        "total_orders",
    ),
}


def gmv_by_country(
    spark: SparkSession, data_dir: str, layout_dir: str | None = None
) -> DataFrame:
    """Compute gross merchandise value (GMV) and share of total sales per country."""
    return sales.gmv_by_country(open_shop(spark, data_dir, layout_dir))


def top_stores(
    spark: SparkSession, data_dir: str, size: int = 10, layout_dir: str | None = None
) -> DataFrame:
    """Return the top stores by GMV."""
    return sales.top_stores(open_shop(spark, data_dir, layout_dir), size)


def weekly_activity(
    spark: SparkSession,
    data_dir: str,
    since: date = REPORTING_START,
    layout_dir: str | None = None,
) -> DataFrame:
    """Compute active stores, order volume and GMV per week."""
    return sales.weekly_activity(open_shop(spark, data_dir, layout_dir), since)


def revenue_by_price_band(
    spark: SparkSession, data_dir: str, layout_dir: str | None = None
) -> DataFrame:
    """Compute revenue per product category, inferring the category from the price."""
    return sales.revenue_by_price_band(open_shop(spark, data_dir, layout_dir))


def monthly_trends(
    spark: SparkSession,
    data_dir: str,
    since: date = REPORTING_START,
    layout_dir: str | None = None,
) -> DataFrame:
    """Compute order count, active stores, units and revenue per month."""
    return sales.monthly_trends(open_shop(spark, data_dir, layout_dir), since)


def country_summary(
    spark: SparkSession, data_dir: str, layout_dir: str | None = None
) -> DataFrame:
    """Compute GMV, number of stores with sales and order count per country."""
    return sales.country_summary(open_shop(spark, data_dir, layout_dir))


def store_performance(
    spark: SparkSession, data_dir: str, layout_dir: str | None = None
) -> DataFrame:
    """Compute GMV, order count, units and products sold for each store with sales."""
    return sales.store_performance(open_shop(spark, data_dir, layout_dir))


def country_share(
    spark: SparkSession, data_dir: str, layout_dir: str | None = None
) -> DataFrame:
    """Compute each country's share of GMV, excluding sales not attributable to a country."""
    return sales.country_share(country_summary(spark, data_dir, layout_dir))


def store_leaderboard(
    spark: SparkSession, data_dir: str, size: int = 5, layout_dir: str | None = None
) -> DataFrame:
    """Return the top stores by GMV, including units sold."""
    return sales.store_leaderboard(store_performance(spark, data_dir, layout_dir), size)


def recent_months(
    spark: SparkSession, data_dir: str, size: int = 6, layout_dir: str | None = None
) -> DataFrame:
    """Return sales for the most recent months, newest first."""
    return sales.recent_months(
        monthly_trends(spark, data_dir, layout_dir=layout_dir), size
    )


def order_totals(
    spark: SparkSession, data_dir: str, layout_dir: str | None = None
) -> DataFrame:
    """Compute the total amount of each order, using 0 for orders with no items."""
    return sales.order_totals(open_shop(spark, data_dir, layout_dir))


def sales_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout_dir: str | None = None,
) -> DataFrame:
    """Write ``sales_report``: all countries, top five stores, price bands and last three months."""
    shop = open_shop(spark, data_dir, layout_dir)
    ranked_months = with_rank(
        sales.recent_months(sales.monthly_trends(shop), 3), "month_str"
    )
    report = _combine_report_sections(
        ["line_count"],
        _build_section(
            "country", sales.gmv_by_country(shop), "country_name", "gmv", "percentage"
        ),
        _build_section(
            "store", sales.top_stores(shop, 5), "store_name", "gmv", "country"
        ),
        _build_section(
            "category",
            sales.revenue_by_price_band(shop),
            "category",
            "revenue",
            "items_sold as line_count",
        ),
        _build_section(
            "month",
            ranked_months,
            "month_str",
            "monthly_revenue",
            "total_orders as line_count",
        ),
    )
    return write_parquet(
        report, resolve_output_folder(spark, out_dir, "sales"), "sales_report"
    )


def shop_optimization_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = REPORTING_START,
    layout_dir: str | None = None,
) -> DataFrame:
    """Write optimized shop table layouts, then write the four ``standard_reports`` from them.

    Pass the ``layout_dir`` of a previous run to write only the reports. Orders join to their line
    items without a shuffle, and the weekly report prunes partitions before the month of ``since``.
    """
    folder = resolve_output_folder(spark, out_dir, "shop-optimization")
    shop = open_shop(spark, data_dir, layout_dir)
    if not layout_dir:
        shop = write_layouts(spark, shop, folder)
    reports = _union_sections(
        _build_section(
            "gmv_by_country",
            sales.gmv_by_country(shop),
            "country_name",
            "gmv",
            "percentage",
        ),
        _build_section(
            "top_stores",
            sales.top_stores(shop),
            "store_name",
            "gmv",
            "total_orders as order_count",
            "total_items_sold as line_count",
        ),
        _build_section(
            "weekly_activity",
            with_rank(sales.weekly_activity(shop, since), "week_start"),
            "string(week_start)",
            "weekly_gmv",
            "distinct_orders as order_count",
            "total_orders as line_count",
            "active_stores",
        ),
        _build_section(
            "revenue_by_price_band",
            sales.revenue_by_price_band(shop),
            "category",
            "revenue",
            "items_sold as line_count",
            "avg_price",
        ),
    )
    return write_run(
        reports.withColumnRenamed("section", "report"), folder, "standard_reports"
    )


def stored_views_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the reporting views over stored shop tables, then merge order requests into the tables.

    Later sessions can register the views with ``SavedViews(spark, out_dir).open()``. Returns view
    snapshots from ``before`` the first merge and ``after`` this one, each read in a new session.
    """
    shop = read_shop(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "stored-views")
    repo = OrderBook(spark, folder)
    views = SavedViews(spark, folder)
    before_table, after_table = (
        KeyedTable(
            spark, f"{folder}/readings_{phase}", VIEW_READING, ["view_name", "row_key"]
        )
        for phase in ("before", "after")
    )
    run_together(
        spark,
        lambda: repo.open_with(shop, RUN_TIME),
        lambda: repo.shop.create_if_absent(shop, *CATALOG_TABLES),
    )
    if not before_table.exists():
        views.save()
        before_table.replace(_read_saved_views(spark, folder))
    requests = read_table(spark, data_dir, "order_requests")
    repo.take_in(requests, materialize(validate_batch(requests, repo.shop.over(shop))))
    after_table.replace(_read_saved_views(spark, folder))
    before_snapshot = before_table.read().selectExpr("'before' as phase", "*")
    return before_snapshot.union(after_table.read().selectExpr("'after'", "*"))


def query_saved_views(
    spark: SparkSession, data_dir: str, query: str = "select * from v_gmv_by_country"
) -> DataFrame:
    """Run SQL over the views that ``stored_views_job`` saved; ``data_dir`` is its ``out_dir``."""
    SavedViews(spark, data_dir).open()
    return spark.sql(query)


def reporting_views_job(
    spark: SparkSession,
    data_dir: str,
    layout_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the reporting views and read country shares, top stores and recent months."""
    publish_views(spark, data_dir, layout_dir, database)
    prefix = f"{database}." if database else ""
    country_sales, store_sales, monthly_sales = (
        spark.table(prefix + name) for name in VIEWS
    )
    return _combine_report_sections(
        ["total_orders", "total_items_sold", "avg_order_value"],
        _build_section(
            "country_share",
            sales.country_share(country_sales),
            "country_name",
            "gmv",
            "percentage",
        ),
        _build_section(
            "store_leaderboard",
            sales.store_leaderboard(store_sales),
            "store_name",
            "gmv",
            "country",
            "total_orders",
            "total_items_sold",
        ),
        _build_section(
            "recent_months",
            sales.recent_months(monthly_sales),
            "month_str",
            "monthly_revenue",
            "total_orders",
            "avg_order_value",
        ),
    )


def publish_views(
    spark: SparkSession,
    data_dir: str,
    layout_dir: str | None = None,
    database: str | None = None,
) -> None:
    """Create or replace the ``VIEWS``, which are not materialized and always reflect current data.

    The views are session-scoped unless ``database`` is given, which persists them in the catalog.
    """
    configure(spark)
    paths = get_table_paths(data_dir, layout_dir)
    table_queries = {
        table: build_parquet_table_query(table, qualify_path(spark, path))
        for table, path in paths.items()
    }
    for name, query in VIEWS.items():
        view_clause = (
            f"view {database}.{name}" if database else f"temporary view {name}"
        )
        spark.sql(
            f"create or replace {view_clause} as {bind_shop_tables(query, table_queries)}"
        )


def _read_saved_views(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot all rows of the saved views in a new session initialized only from ``folder``."""
    session = create_sibling_session(spark)
    SavedViews(session, folder).open()
    view_queries = (
        f"select '{name}' view_name, {key_expr} row_key, {amount_col} amount, {count_col} total_orders from {name}"
        for name, (key_expr, amount_col, count_col) in _READINGS.items()
    )
    return materialize(session.sql(" union all ".join(view_queries)))


def _build_section(
    name: str, df: DataFrame, label_expr: str, amount_expr: str, *extra_exprs: str
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' as section",
        "rank_no",
        f"{label_expr} as label",
        f"{amount_expr} as amount",
        *extra_exprs,
    )


def _union_sections(*sections: DataFrame) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )


def _combine_report_sections(
    extra_columns: list[str], *sections: DataFrame
) -> DataFrame:
    base_columns = ("section", "rank_no", "label", "country", "amount", "percentage")
    return _union_sections(*sections).select(*base_columns, *extra_columns)

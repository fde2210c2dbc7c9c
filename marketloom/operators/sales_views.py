"""Reporting views, defined as SQL over the table files.

A view created from a DataFrame caches its initial file listing. Spark re-resolves a SQL view on
every query, so these views always reflect the current table contents.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from marketloom.functions.rounding import MONEY, exact_ratio_sql
from marketloom.operators.sales import REPORTING_START
from marketloom.session import configure
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import INPUT_TABLES
from marketloom.sources.stored_shop import StoredShop
from marketloom.sources.tables import LINE_TOTAL

_PRICED_LINES = f"""
    select order_id, product_id, quantity, seller_id, {LINE_TOTAL} as line_total
    from order_items
    join (select id as product_id, price as unit_price, store_id as seller_id from products)
    using (product_id)"""

COUNTRY_VIEW = f"""
    select c.id as country_id, country_name, cast(sum(amount) as {MONEY}) as gmv,
           count(distinct seller_id) as stores_count, count(distinct order_id) as orders_count
    from (
        select order_id, seller_id, sum(line_total) as amount
        from priced_lines join shop_orders o on o.id = order_id
        group by order_id, seller_id
    )
    join stores s on s.id = seller_id
    join countries c on c.id = s.country_id
    group by c.id, country_name"""

STORE_VIEW = f"""
    select s.id as store_id, slug as store_name, country_name as country, gmv, total_orders,
           total_items_sold, avg_order_value, products_count
    from (
        select seller_id, cast(sum(line_total) as {MONEY}) as gmv,
               count(distinct order_id) as total_orders, sum(quantity) as total_items_sold,
               {exact_ratio_sql("sum(line_total)", "count(*)")} as avg_order_value,
               count(distinct product_id) as products_count
        from priced_lines join shop_orders o on o.id = order_id
        group by seller_id
    )
    join stores s on s.id = seller_id
    join countries c on c.id = s.country_id"""

MONTH_VIEW = f"""
    select trunc(created_at, 'month') as month, sum(line_count) as total_orders,
           count(*) as distinct_orders, count(distinct store_id) as active_stores,
           sum(amount) as monthly_revenue, sum(units) as total_items_sold,
           {exact_ratio_sql("sum(amount)", "sum(line_count)")} as avg_order_value,
           {exact_ratio_sql("sum(amount)", "count(*)")} as revenue_per_order
    from (
        select order_id, count(*) as line_count, sum(quantity) as units,
               cast(sum(line_total) as {MONEY}) as amount
        from priced_lines
        group by order_id
    )
    join shop_orders o on o.id = order_id
    where created_at >= timestamp '{REPORTING_START}'
    group by trunc(created_at, 'month')"""

VIEWS = {
    "v_gmv_by_country": COUNTRY_VIEW,
    "v_store_performance": STORE_VIEW,
    "v_monthly_trends": MONTH_VIEW,
}

_VIEW_DEFINITION_SCHEMA = "name string, query string"


class SavedViews:
    """View definitions persisted in the same folder as the ``StoredShop`` they query.

    Definitions reference shop tables by name rather than path, so the folder can be moved. Any
    session can open it without a persistent catalog.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.shop = StoredShop(spark, folder)
        self.definitions = KeyedTable(
            spark, f"{folder}/views", _VIEW_DEFINITION_SCHEMA, ["name"]
        )

    def save(self, views: Mapping[str, str] = VIEWS) -> None:
        """Validate and upsert view definitions over the shop tables and ``priced_lines``."""
        table_queries = self._tables()
        for name, query in views.items():
            if not name.isidentifier():
                raise ValueError(f"{name!r} cannot be the name of a view")
            self.spark.sql(bind_shop_tables(query, table_queries))
        definitions = pa.table({"name": list(views), "query": list(views.values())})
        self.definitions.upsert(self.spark.createDataFrame(definitions).coalesce(1))

    def open(self) -> list[str]:
        """Register the saved views as temp views in this session and return their names."""
        if not self.definitions.exists():
            raise FileNotFoundError(f"No views are saved in {self.shop.folder}")
        table_queries = self._tables()
        definitions = sorted(self.definitions.read().collect())
        for name, query in definitions:
            self.spark.sql(
                f"create or replace temp view {name} as {bind_shop_tables(query, table_queries)}"
            )
        return [name for name, _ in definitions]

    def _tables(self) -> dict[str, str]:
        return {name: table.as_sql() for name, table in self.shop.tables.items()}


def bind_shop_tables(query: str, table_queries: Mapping[str, str]) -> str:
    """Wrap a view query (see ``VIEWS``) with CTEs for each shop table and ``priced_lines``."""
    ctes = ", ".join(
        f"{table} as ({table_query})" for table, table_query in table_queries.items()
    )
    return f"with {ctes}, priced_lines as ({_PRICED_LINES}) select * from ({query})"


def build_parquet_table_query(table: str, path: str) -> str:
    """Build a query that reads a shop table from plain Parquet files and casts it to its schema."""
    schema = StructType.fromDDL(INPUT_TABLES[table])
    columns = (
        f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}" for f in schema
    )
    return f"select {', '.join(columns)} from parquet.`{path.replace('`', '``')}`"

"""Read the shop tables directly from the source database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketloom.session import configure
from marketloom.sources.schemas import INPUT_TABLES, conform_to_schema
from marketloom.sources.tables import Shop


def read_shop_database(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    source_tables: Mapping[str, str] | None = None,
    connections: int = 16,
) -> Shop:
    """Return a shop that reads each table in ``connections`` parallel partitions by id range.

    ``source_tables`` maps a table to its name in the database or to an aliased subquery, for when
    names or columns differ from the declared schema. The JDBC driver must be on Spark's classpath.
    """
    properties = dict(properties)

    def read_jdbc_table(name: str) -> DataFrame:
        source = (source_tables or {}).get(name, name)
        bounds_query = (
            f"(select min(id) as lowest, max(id) as highest from {source}) id_range"
        )
        min_id, max_id = (
            configure(spark).read.jdbc(url, bounds_query, properties=properties).first()
        )
        partition_args = ("id", min_id or 0, max_id or 0, connections)
        df = spark.read.jdbc(url, source, *partition_args, properties=properties)
        return conform_to_schema(df, INPUT_TABLES[name])

    return Shop(read_jdbc_table)

"""Materialize intermediate tables in the shared folder so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.files import list_paths
from marketloom.workspace import get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to a new Parquet folder, under the shared folder by default.

    The optimizer sees the table's actual size and only broadcasts it below the session's threshold.
    """
    spark = df.sparkSession
    path = path or f"{get_shared_folder(spark)}/{_new_table_name()}"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins and aggregations on it avoid a shuffle."""
    spark, name = df.sparkSession, _new_table_name()
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = df.write.bucketBy(num_buckets, key).option("compression", "zstd")
    with releasing_shuffles(spark):
        writer.saveAsTable(
            name, format="parquet", path=f"{get_shared_folder(spark)}/{name}"
        )
    table = spark.table(name)
    # The DataFrame retains the paths and bucket spec; dropping an external table keeps its files.
    spark.sql(f"drop table {name}")
    return table


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Return a completed output subfolder, running ``write_fn`` in a new one if none exists."""
    if success_markers := list_paths(spark, folder, "*/_SUCCESS"):
        return success_markers[0].removesuffix("/_SUCCESS")
    path = f"{folder}/{uuid.uuid4().hex}"
    write_fn(path)
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, since a write's shuffle files are never reused."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _new_table_name() -> str:
    return f"table_{uuid.uuid4().hex}"

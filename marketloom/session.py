"""Required and recommended Spark session configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

IN_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

# Required for correct results.
REQUIRED_SETTINGS = {
    # Stored timestamps are UTC, and so are the weeks, months and hours derived from them.
    "spark.sql.session.timeZone": "UTC",
    # Use the last value when an order request has duplicate JSON keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only. Values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions across tasks even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and encoding are costly per byte, so even a small batch should use every idle core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the INT96 default, this type has min/max statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Maximum IN list length for which Parquet skips pages by individual key (default: 10).
    IN_LIST_SETTING: "128",
}

# Only ``build_session`` applies these.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many stages would otherwise evict and recompile their own generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each sort and aggregate zeroes a full memory page up front, by default up to 64 MB.
    # With this page size, a task can still address 32 GB.
    "spark.buffer.pageSize": "4m",
    # No job adds custom classes, so sessions can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to a running session. Table readers call this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "marketloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. Master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )

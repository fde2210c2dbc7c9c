"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import json
import math
import tempfile
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.schemas import INPUT_TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, converting structs to tuples and timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} instead of {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, it shows the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that ``action`` reads from files, according to Spark's event log."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object], unit: str = "Bytes"
) -> int:
    """Return the total shuffle write of ``action``, in ``Bytes`` or ``Records``."""
    shuffle_metrics = (
        task["Shuffle Write Metrics"] for task in collect_task_metrics(spark, action)
    )
    return sum(metrics[f"Shuffle {unit} Written"] for metrics in shuffle_metrics)


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return its per-task metrics from Spark's event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    with tempfile.TemporaryDirectory() as folder:
        log_uri = jvm.java.io.File(folder).toURI()
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        action()
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
        events = map(json.loads, Path(folder, "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, tuple(map(_sort_key, value)))
    return (0, 0) if value is None else (1, value)


def _is_close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (float, Decimal)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b

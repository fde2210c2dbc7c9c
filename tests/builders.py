"""Helpers for building small input tables from inline test data."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import INPUT_TABLES, SHOP_TABLES, conform_to_schema
from marketloom.sources.tables import Shop

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_PRICE = pa.decimal128(10, 2)
_TEXTS = pa.list_(pa.string())
_WEIGHTS = pa.list_(pa.float32())

# Input table schemas as an upstream system would write them, with timezone-naive timestamps.
FILE_TYPES = {
    "countries": dict(id=_ID, country_name=_TEXT, created_at=_TIME),
    "stores": dict(id=_ID, slug=_TEXT, created_at=_TIME, country_id=_ID),
    "products": dict(id=_ID, slug=_TEXT, price=_PRICE, store_id=_ID),
    "shop_orders": dict(id=_ID, order_type=_INT, created_at=_TIME, store_id=_ID),
    "order_items": dict(id=_ID, order_id=_ID, product_id=_ID, quantity=_INT),
    "order_requests": dict(request_id=_ID, order_id=_ID, created_at=_TIME, body=_TEXT),
    "order_calls": dict(call_id=_ID, order_id=_ID, call_kind=_TEXT, called_at=_TIME),
    "order_searches": dict(
        search_id=_ID,
        country=_TEXT,
        order_type_label=_TEXT,
        min_amount=_PRICE,
        max_amount=_PRICE,
        max_hits=_INT,
    ),
    "user_sessions": dict(
        session_id=_TEXT,
        user_id=_TEXT,
        search_query=_TEXT,
        clicked_product_ids=_TEXTS,
        viewed_categories=_TEXTS,
        searched_at=_TIME,
        session_duration=_INT,
        conversion_event=pa.bool_(),
        purchase_amount=pa.float64(),
        device_type=_TEXT,
        search_filters_used=pa.list_(pa.struct([("facet", _TEXT), ("choice", _TEXT)])),
        page_views=_INT,
        time_on_page=_INT,
    ),
    "segment_labels": dict(
        line_no=_ID, user_id=_TEXT, segment_id=_ID, segment_name=_TEXT
    ),
    "word_vectors": dict(word=_TEXT, weights=_WEIGHTS),
    "topic_vectors": dict(topic=_TEXT, weights=_WEIGHTS),
}


def make_arrow_table(name: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. Pass timestamps and prices as strings."""
    column_types = FILE_TYPES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    columns = {}
    for column, data_type in column_types.items():
        input_type = _TEXT if data_type in (_TIME, _PRICE) else data_type
        columns[column] = pa.array(
            [record.get(column) for record in records], input_type
        ).cast(data_type)
    return pa.table(columns)


def table(spark: SparkSession, name: str, rows: Sequence[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_shop(spark: SparkSession, **rows: Sequence[tuple]) -> Shop:
    """Build a shop from the given rows, defaulting to one country with one store."""
    defaults = {
        "countries": [(1, "Avalon", "2023-01-01")],
        "stores": [(1, "s1", "2023-06-15", 1)],
    }
    rows_by_table = {**defaults, **rows}
    return Shop.of(
        **{
            name: table(spark, name, rows_by_table.get(name, []))
            for name in SHOP_TABLES
        }
    )


def override_columns(shop: Shop, name: str, **columns: str) -> Shop:
    """Return ``shop`` with the given columns of one table replaced by SQL expressions."""
    updated = shop.table(name).withColumns(
        {c: F.expr(expr) for c, expr in columns.items()}
    )
    return shop.replacing(**{name: conform_to_schema(updated, INPUT_TABLES[name])})


def make_session(
    user: str | None, timestamp: str | None, query: str | None = None, **columns
) -> dict:
    return {"user_id": user, "searched_at": timestamp, "search_query": query, **columns}


def write_tables(folder: Path, **tables: Sequence[tuple | dict]) -> str:
    """Write a new Parquet part file for each table, so that repeated calls append rows."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"part-{part_index:03d}.parquet"
        )
    return str(folder)


def make_user_ids(count: int) -> list[str]:
    return [f"u{i:05d}" for i in range(count)]


def vectors(
    spark: SparkSession, points: np.ndarray, column: str = "profile"
) -> DataFrame:
    """Build a multi-partition DataFrame with one user per point. User IDs sort in input order."""
    columns = {
        "user_id": make_user_ids(len(points)),
        column: np.asarray(points, float).tolist(),
    }
    schema = f"user_id string, {column} array<double>"
    return spark.createDataFrame(pa.table(columns), schema).repartition(3)


def assignments(spark: SparkSession, segment_ids: Sequence[int]) -> DataFrame:
    columns = {
        "user_id": make_user_ids(len(segment_ids)),
        "segment_id": list(map(int, segment_ids)),
    }
    return spark.createDataFrame(pa.table(columns), "user_id string, segment_id bigint")


def collect_by_user(df: DataFrame, column: str) -> np.ndarray:
    """Collect ``column`` into a NumPy array, ordered by ``user_id``."""
    sorted_table = df.select("user_id", column).toArrow().sort_by("user_id")
    return np.array(sorted_table[column].to_pylist())


@contextmanager
def failing_write(table_name: str):
    """Simulate a crash just before a keyed table is written, and assert that the job fails."""
    original_write = KeyedTable._write

    def write_or_fail(self, rows, kind):
        if self.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped on purpose")
        return original_write(self, rows, kind)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(KeyedTable, "_write", write_or_fail)
        yield

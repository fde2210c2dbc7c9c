"""Small test corpora and helpers for building them. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.llm.corpus import TABLES


def make_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


LONG_TEXT = "\n".join(make_text(seed, 50) for seed in range(6000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É é ß İ 😀\x00\x1c\x85",
    "a\n\nb\n",
    LONG_TEXT,
]


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_dataframe(spark, list(rows), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.withColumns(
        {name: lit(f"mine: {name}") for name in [*column_names.split(), "a.b c"]}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def write_corpus(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_dataframe(spark, rows, TABLES[name]).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                conn.read_parquet(str(path)).create_view(name)
        return conn.sql(statement).to_arrow_table()

"""Helpers for reading the corpus tables and identifying rows by content hash."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
)

from marketloom.session import configure

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Spark's default batch sizes suit rows of a few hundred bytes, not whole documents. Values already
# set on the session take precedence over these.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns listed in ``TABLES``."""
    for key, value in TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def utf8_bytes(text_col: str = "text") -> Column:
    """Return the bytes of a text column, treating null as an empty string."""
    return coalesce(col(text_col).cast("string").cast("binary"), lit(b""))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of ``value``, for use as a join or grouping key."""
    return unhex(sha2(value, 256).substr(1, 32))


def row_digest() -> Column:
    """Return a ``digest`` of all columns in a row, with timestamps at microsecond precision."""
    ts_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": f"{ts_format}XXXXX",
        "timestampNTZFormat": ts_format,
    }
    return digest(to_json(struct("*"), {**json_options, "ignoreNullFields": "false"}))


def is_held_out(key: str, num_folds: int) -> Column:
    """Flag the held-out fold: rows where the key string's CRC-32 is divisible by ``num_folds``.

    Rows with a null key are not held out.
    """
    return coalesce(
        crc32(col(key).cast("string").cast("binary")) % num_folds == 0, lit(False)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def replicate_rows_by_key(
    df: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """For each ``(key, copies)`` in ``copy_counts``, return that many copies of one matching row.

    Rows are deduplicated by key before the shuffle, so heavily duplicated rows do not cause skew.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    positive_counts = copy_counts.toDF(key_col, count_col).filter(col(count_col) > 0)
    matched = (
        df.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .join(positive_counts, key_col)
    )
    return matched.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        key_col, count_col
    )

"""Build and query searchable user documents, enriched with segment statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
)

from marketloom.functions.dates import timestamp_literal
from marketloom.functions.joins import lookup_join
from marketloom.functions.ranking import top_per_group, with_row_number
from marketloom.sources.files import csv_reader
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import (
    INPUT_TABLES,
    USER_DOCUMENT_SCHEMA,
    conform_to_schema,
)


def open_document_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/user_documents", USER_DOCUMENT_SCHEMA, ["user_id"]
    )


def read_assignment_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read assignment CSV files with a header. A header mismatch or malformed row fails the job.

    The leading ``line_no`` column is optional. If it is absent, as in the segmentation's own
    export, it is derived from the file path and row position, which give the same ordering.
    """
    has_line_no = "line_no" in csv_reader(spark).csv(path).columns
    schema = INPUT_TABLES["segment_labels"]
    reader = csv_reader(spark).options(enforceSchema=False, mode="FAILFAST")
    if has_line_no:
        return reader.schema(schema).csv(path)
    position = struct("_metadata.file_path", monotonically_increasing_id())
    lines = reader.schema(schema.removeprefix("line_no bigint, ")).csv(path)
    return lines.withColumn("line_no", position)


def build_user_documents(
    labels: DataFrame, statistics: DataFrame, created_at: datetime
) -> DataFrame:
    """Join ``get_latest_labels`` with ``compute_segment_statistics`` into one document per user.

    Statistics are null for noise users.
    """
    segment_features = statistics.selectExpr(
        "segment_id",
        "confidence_score",
        """struct(avg_engagement_score as avg_engagement, avg_conversion_rate as avg_conversion,
                  coalesce(top_category, 'general') as preferred_category,
                  price_sensitivity) as segment_features""",
    )
    documents = lookup_join(labels, segment_features, "segment_id", "left")
    return conform_to_schema(
        documents.withColumn("created_at", timestamp_literal(created_at)),
        USER_DOCUMENT_SCHEMA,
    )


def get_users_in_segment(
    documents: DataFrame, segment_name: str | None = None, size: int = 10
) -> DataFrame:
    """Return the first ``size`` users by id for ``segment_name``, or for each name if omitted."""
    if segment_name is not None:
        documents = documents.filter(col("segment_name") == segment_name)
    return top_per_group(documents, ["segment_name"], size, "user_id").select(
        "segment_name", "rank_no", "user_id", "segment_id", "confidence_score"
    )


def count_users_by_segment(documents: DataFrame) -> DataFrame:
    """Count users per segment name and overall. Segments with the same name are combined."""
    counts = documents.groupBy("segment_name").agg(count("*").alias("user_count"))
    ranked = with_row_number(counts, "position", desc("user_count"), "segment_name")
    total_users = ranked.agg(F.sum("user_count")).scalar().alias("total_users")
    return ranked.select(
        *counts.columns, total_users, expr("int(position + 1) as rank_no")
    )

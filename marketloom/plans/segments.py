"""Queries and jobs that describe, export and publish the segments in ``segment_labels``.

Set ``documents_dir`` to the ``out_dir`` of ``segment_publish_job`` to query only the published table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from marketloom.operators.behavior.features import build_unscaled_features
from marketloom.operators.behavior.metrics import user_behavior
from marketloom.operators.behavior.sessions import distinct_raw_queries
from marketloom.operators.segments import description, publishing, report
from marketloom.operators.segments.labels import get_latest_labels
from marketloom.plans.defaults import RUN_TIME
from marketloom.sources.files import write_parquet
from marketloom.sources.tables import read_table
from marketloom.workspace import resolve_output_folder


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, mean behaviour, preferred categories and price sensitivity."""
    statistics = _compute_statistics(spark, data_dir, _load_labels(spark, data_dir))
    return statistics.drop("confidence_score")


def segment_top_queries(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the queries searched by the most users in each segment."""
    return description.get_top_queries(
        _load_labels(spark, data_dir), _load_user_queries(spark, data_dir), size
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of users and a confidence score measuring its homogeneity."""
    statistics = _compute_statistics(spark, data_dir, _load_labels(spark, data_dir))
    segments = description.with_shares(
        statistics.select("segment_id", "user_count", "confidence_score")
    )
    return segments.select(
        "segment_id", "user_count", "percentage", "confidence_score", "rank_no"
    )


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a readable name for each segment from its top queries and behaviour."""
    return _build_named_segments(spark, data_dir).select("segment_id", "segment_name")


def segment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled user's current segment and its generated name."""
    return report.with_segment_names(
        _load_labels(spark, data_dir), _build_named_segments(spark, data_dir)
    )


def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three insights per segment."""
    return description.explode_insights(_build_named_segments(spark, data_dir))


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top segment per metric and the spread of engagement and conversion across segments."""
    return report.compare_segments(_build_segments(spark, data_dir))


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketing recommendations based on the segment statistics."""
    return report.build_recommendations(_build_segments(spark, data_dir))


def segment_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, active users, conversions and revenue by segment and week."""
    sessions = read_table(spark, data_dir, "user_sessions")
    return description.compute_weekly_revenue(_load_labels(spark, data_dir), sessions)


def segment_counts(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Count users by published segment name."""
    users = (
        _read_published_documents(spark, documents_dir)
        if documents_dir
        else _load_labels(spark, data_dir)
    )
    return publishing.count_users_by_segment(users)


def users_in_segment(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    size: int = 10,
    documents_dir: str | None = None,
) -> DataFrame:
    """Return up to ``size`` users per published segment name, optionally filtered to ``name``."""
    if documents_dir:
        return publishing.get_users_in_segment(
            _read_published_documents(spark, documents_dir), name, size
        )
    labels = _load_labels(spark, data_dir)
    documents = publishing.build_user_documents(
        labels, _compute_statistics(spark, data_dir, labels), RUN_TIME
    )
    return publishing.get_users_in_segment(documents, name, size)


def segment_report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the segment report as JSON, and assignments and characteristics as CSV."""
    folder = resolve_output_folder(spark, out_dir, "segment-report")
    exports = report.export_segments(
        _load_labels(spark, data_dir), _build_segments(spark, data_dir), folder
    )
    return report.summarize_report(exports.report)


def segment_publish_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    assignments_csv: str | None = None,
    created_at: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the table of user documents from ``assignments_csv`` or from ``segment_labels``.

    Also writes ``publish_status`` with counts of lines read and documents written, for reconciliation.
    """
    folder = resolve_output_folder(spark, out_dir, "user-segments")
    if assignments_csv:
        raw_labels = publishing.read_assignment_lines(spark, assignments_csv)
    else:
        raw_labels = read_table(spark, data_dir, "segment_labels")
    labels = get_latest_labels(raw_labels)
    table = publishing.open_document_table(spark, folder)
    statistics = _compute_statistics(spark, data_dir, labels)
    table.replace(publishing.build_user_documents(labels, statistics, created_at))
    documents = table.read()
    status = raw_labels.agg(count("*").alias("lines_read")).withColumn(
        "documents_written", documents.agg(count("*")).scalar()
    )
    write_parquet(status, folder, "publish_status")
    return documents


def _read_published_documents(spark: SparkSession, documents_dir: str) -> DataFrame:
    table = publishing.open_document_table(spark, documents_dir)
    if not table.exists():
        raise FileNotFoundError(
            f"No user documents have been published in {documents_dir}"
        )
    return table.read()


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_labels(read_table(spark, data_dir, "segment_labels"))


def _load_user_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_raw_queries(read_table(spark, data_dir, "user_sessions"))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_unscaled_features(
        user_behavior(read_table(spark, data_dir, "user_sessions"))
    )


def _compute_statistics(
    spark: SparkSession, data_dir: str, labels: DataFrame
) -> DataFrame:
    return description.compute_segment_statistics(labels, _features(spark, data_dir))


def _build_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return description.with_shares(_build_named_segments(spark, data_dir))


def _build_named_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return description.name_segments(
        _load_labels(spark, data_dir),
        _features(spark, data_dir),
        _load_user_queries(spark, data_dir),
    )

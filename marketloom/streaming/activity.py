"""Streaming jobs that track store activity, user activity and segment sizes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by

from marketloom.functions.dates import timestamp_literal, week_start
from marketloom.operators.behavior.metrics import (
    METRIC_PLACES,
    metric_columns,
    session_aggregates,
)
from marketloom.operators.behavior.sessions import filter_identified_sessions
from marketloom.operators.embeddings.encoders import Encoder
from marketloom.operators.retention import with_cohort_week
from marketloom.operators.sales import REPORTING_START
from marketloom.operators.segments.model import SegmentModel
from marketloom.plans.embeddings import load_default_encoder
from marketloom.plans.scoring import segment_fit_job
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.session_table import SessionTable
from marketloom.sources.tables import read_shop, stream_table
from marketloom.streaming.live_scoring import LiveScores, aggregate_user_activity
from marketloom.streaming.runner import run_stream, start_stream, await_termination
from marketloom.streaming.totals import RunningTotals
from marketloom.workspace import materialize, resolve_output_folder

STORE_WEEK = """
    store_id bigint, activity_week date, orders_count bigint, cohort_week date, week_number int"""
USER_METRICS = f"""
    user_id string, sessions bigint, {", ".join(name + " double" for name in METRIC_PLACES)},
    price_sensitivity string, first_seen timestamp, last_seen timestamp"""
MEMBERSHIP = "user_id string, segment_name string, line_no bigint"


def stream_store_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each store's weekly order counts and weeks since its first order.

    A late-arriving order that predates a store's first order renumbers all of that store's weeks.
    """
    shop = read_shop(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "store-retention")
    key = ["store_id", "activity_week"]
    activity = KeyedTable(spark, f"{folder}/store_activity", STORE_WEEK, key)

    def upsert_batch(counts: DataFrame, _: int) -> None:
        updates = shop.with_store(counts).select(counts.columns)
        existing = activity.matching(updates, "store_id").select(counts.columns)
        merged = updates.unionByName(existing.join(updates, key, "left_anti"))
        activity.upsert(with_cohort_week(merged, "store_id"))

    # Weeks before the reporting period are kept with a count of 0, since they determine the cohort.
    weekly_counts = (
        stream_table(spark, data_dir, "shop_orders", files_per_batch)
        .groupBy("store_id", week_start("created_at").alias("activity_week"))
        .agg(
            count_if(col("created_at") >= timestamp_literal(REPORTING_START)).alias(
                "orders_count"
            )
        )
    )
    run_stream(weekly_counts, folder, upsert_batch, poll_seconds)
    return activity.read().filter("orders_count > 0")


def stream_session_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append incoming sessions, however late, to a day-partitioned table and return daily stats.

    Jobs with a date window read that table when ``out_dir`` is passed as their ``layout_dir``.
    """
    table = SessionTable(spark, resolve_output_folder(spark, out_dir, "sessions"))
    sessions = stream_table(spark, data_dir, "user_sessions", files_per_batch)
    await_termination(
        start_stream(table.appender(sessions), table.folder, poll_seconds)
    )
    return table.describe_days()


def session_compaction_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the small files written by ``stream_session_ingest`` and return daily stats.

    Every micro-batch adds a file to each day partition it touches. This job may run concurrently
    with the stream in ``out_dir``. If there is no table yet, it first ingests available sessions.
    """
    table = SessionTable(spark, resolve_output_folder(spark, out_dir, "sessions"))
    if not table.exists():
        stream_session_ingest(spark, data_dir, table.folder)
    table.compact()
    return table.describe_days()


def stream_user_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each user's behavior metrics as search sessions arrive.

    Each distinct query has its own state store entry, rather than being held in a set per user,
    so the state of a very active user is spread across all partitions.
    """
    folder = resolve_output_folder(spark, out_dir, "user-metrics")
    table = KeyedTable(spark, f"{folder}/user_metrics", USER_METRICS, ["user_id"])
    sessions = filter_identified_sessions(
        stream_table(spark, data_dir, "user_sessions", files_per_batch)
    )
    unique_queries = (
        sessions.selectExpr("user_id", "search_query as new_query").dropna().distinct()
    )
    metrics = (
        sessions.unionByName(unique_queries, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*session_aggregates(), count("new_query").alias("distinct_queries"))
        .select("user_id", *metric_columns(), "first_seen", "last_seen")
    )
    run_stream(metrics, folder, lambda updates, _: table.upsert(updates), poll_seconds)
    return table.read()


def stream_segment_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    model_dir: str | None = None,
    version: int | None = None,
    since: date | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Assign each user to the nearest segment of a saved model as search sessions arrive.

    Uses all sessions, or those from ``since`` onward, with no expiry. Restarting with a different
    model version rescores all users. Without ``model_dir``, the first run fits a model and saves
    it to ``out_dir``.
    """
    folder = resolve_output_folder(spark, out_dir, "live-scores")
    encoder = encoder or load_default_encoder(spark, data_dir)
    if not model_dir and not SegmentModel.versions(spark, folder):
        segment_fit_job(spark, data_dir, folder, encoder=encoder)
    model = SegmentModel.load(spark, model_dir or folder, version)
    scorer = LiveScores(spark, folder, model, encoder)
    scorer.adopt_model()
    sessions = stream_table(spark, data_dir, "user_sessions", files_per_batch)
    filtered = (
        sessions.filter(col("searched_at") >= timestamp_literal(since))
        if since
        else sessions
    )
    run_stream(
        aggregate_user_activity(filtered), folder, scorer.store_batch, poll_seconds
    )
    return scorer.scores.read()


def stream_segment_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain counts of current and former users per segment name as assignments arrive."""
    folder = resolve_output_folder(spark, out_dir, "segment-counts")
    key = ["user_id", "segment_name"]
    memberships = KeyedTable(spark, f"{folder}/memberships", MEMBERSHIP, key)
    totals = RunningTotals(
        spark,
        f"{folder}/segment_counts",
        keys="segment_name string",
        measures="user_count bigint, former_users bigint",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        before = memberships.matching(batch_df, "user_id")
        merged = before.unionByName(batch_df.select(before.columns))
        after = materialize(merged.groupBy(key).agg(F.max("line_no").alias("line_no")))
        totals.add(
            _build_user_count_deltas(after, 1).union(
                _build_user_count_deltas(before, -1)
            ),
            batch_id,
        )
        memberships.upsert(after)

    assignments = stream_table(spark, data_dir, "segment_labels", files_per_batch)
    run_stream(assignments, folder, upsert_batch, poll_seconds)
    return totals.read()


def _build_user_count_deltas(memberships: DataFrame, sign: int) -> DataFrame:
    """Build deltas that count all memberships as former, then move each user's latest to current."""
    latest = memberships.groupBy("user_id").agg(
        max_by("segment_name", "line_no").alias("name")
    )
    former_deltas = memberships.select("segment_name", lit(0), lit(sign))
    current_deltas = latest.select("name", lit(sign), lit(-sign))
    return former_deltas.union(current_deltas).toDF(
        "segment_name", "user_count", "former_users"
    )

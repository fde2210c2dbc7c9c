"""Search session filtering and query cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, expr, length, lower

from marketloom.functions.dates import timestamp_literal
from marketloom.functions.ranking import with_running_total
from marketloom.functions.text import strip_whitespace
from marketloom.workspace import materialize

MIN_QUERY_LENGTH = 3


def filter_identified_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a non-null user ID and timestamp. Per-user metrics use only these."""
    return sessions.filter("user_id is not null and searched_at is not null")


def has_clicks() -> Column:
    return expr("array_size(clicked_product_ids) > 0")


def conversion_revenue() -> Column:
    """Return an aggregate that sums the purchase amounts of converted sessions."""
    return expr(
        "coalesce(sum(if(conversion_event, purchase_amount, null)), 0d) as revenue"
    )


def filter_lookback_window(
    sessions: DataFrame, as_of: date, days_back: int
) -> DataFrame:
    """Keep sessions from ``days_back`` days before ``as_of`` through ``as_of``, both inclusive."""
    start = as_of - timedelta(days=days_back)
    end = as_of + timedelta(days=1)
    searched_at = col("searched_at")
    return sessions.filter(
        (searched_at >= timestamp_literal(start))
        & (searched_at < timestamp_literal(end))
    )


def session_history(
    sessions: DataFrame,
    as_of: date,
    days_back: int = 30,
    users: DataFrame | Sequence[str] = (),
) -> DataFrame:
    """Return recent sessions for ``users``, or for all users if that list or DataFrame is empty.

    ``recency_rank`` orders them newest first; sessions with the same timestamp share a rank.
    """
    history = filter_lookback_window(sessions, as_of, days_back)
    if isinstance(users, DataFrame):
        if not users.isEmpty():
            history = history.join(users, "user_id", "left_semi")
    elif users:
        history = history.filter(col("user_id").isin(*users))
    history = materialize(history)
    timestamp_counts = history.groupBy("searched_at").count()
    ranks = with_running_total(timestamp_counts, "later", "count", desc("searched_at"))
    recency_rank = (col("later") + 1).alias("recency_rank")
    return history.join(ranks, "searched_at").select(*sessions.columns, recency_rank)


def with_clean_query(sessions: DataFrame) -> DataFrame:
    """Add a trimmed, lowercase ``query`` and drop queries shorter than ``MIN_QUERY_LENGTH``."""
    text = strip_whitespace("search_query")
    return sessions.filter(length(text) >= MIN_QUERY_LENGTH).withColumn(
        "query", lower(text)
    )


def distinct_raw_queries(sessions: DataFrame) -> DataFrame:
    """Deduplicate searches by user and raw text, returning ``user_id`` and the cleaned ``query``.

    Embeddings and segment descriptions count these rows, so repeated searches affect neither.
    """
    raw_queries = (
        filter_identified_sessions(sessions)
        .select("user_id", "search_query")
        .distinct()
    )
    return with_clean_query(raw_queries).select("user_id", "query")


def user_queries(sessions: DataFrame) -> DataFrame:
    """Return each user's cleaned queries, with the number of raw variants as ``spellings``."""
    by_user_query = distinct_raw_queries(sessions).groupBy("user_id", "query")
    return by_user_query.agg(count("*").alias("spellings"))

"""Per-user behavior metrics and preferences. Session rows are not deduplicated.

All operators aggregate before shuffling and never collect a user's sessions, so skewed keys, such
as a shared account with a third of all rows, add no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hour,
    lit,
    lower,
)

from marketloom.functions.ranking import top_per_group
from marketloom.functions.rounding import round_binary, round_scaled
from marketloom.functions.rules import first_match
from marketloom.functions.text import contains_any, word_count
from marketloom.operators.behavior.sessions import (
    has_clicks,
    filter_identified_sessions,
)

# Keywords that mark a search as price-driven.
PRICE_WORDS = ("cheap", "discount", "sale", "affordable", "budget")

# Price sensitivity levels and the share of price-driven searches that each must exceed.
SENSITIVITY_THRESHOLDS = {"high": 0.3, "medium": 0.1}
SENSITIVITY_LEVELS = ("high", "medium", "low")

# Decimal places each metric is rounded to. All downstream steps use the rounded values.
METRIC_PLACES = {
    "search_frequency": 2,
    "avg_session_duration": 1,
    "search_query_complexity": 2,
    "click_through_rate": 3,
    "conversion_rate": 3,
    "brand_loyalty_score": 3,
}


def user_metrics(sessions: DataFrame) -> DataFrame:
    """Return one row per user with ``sessions``, the six metrics and ``price_sensitivity``."""
    distinct_queries = count_distinct("search_query").alias("distinct_queries")
    aggregated = (
        filter_identified_sessions(sessions)
        .groupBy("user_id")
        .agg(*session_aggregates(), distinct_queries)
    )
    return aggregated.select("user_id", *metric_columns())


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions the metrics need, except the distinct query count."""
    return [
        count("searched_at").alias("sessions"),
        F.min("searched_at").alias("first_seen"),
        F.max("searched_at").alias("last_seen"),
        avg("session_duration").alias("mean_duration"),
        coalesce(F.sum(word_count("search_query")), lit(0)).alias("words"),
        count_if(has_clicks()).alias("clicks"),
        count_if("conversion_event").alias("conversions"),
        count_if(contains_any(lower("search_query"), PRICE_WORDS)).alias(
            "price_searches"
        ),
    ]


def metric_columns() -> list[Column]:
    """Return the metric expressions over ``session_aggregates`` and ``distinct_queries``.

    Frequency is sessions per 24-hour period between the first and last session, counting any
    started period in full. Loyalty is the share of searches that repeat an earlier query.
    """
    days = "timestampdiff(day, first_seen, last_seen) + 1"
    metric_specs = {
        "search_frequency": (round_binary, f"sessions / ({days})"),
        "avg_session_duration": (round_scaled, "mean_duration"),
        "search_query_complexity": (round_scaled, "words / sessions"),
        "click_through_rate": (round_binary, "clicks / sessions"),
        "conversion_rate": (round_binary, "conversions / sessions"),
        "brand_loyalty_score": (round_binary, "1 - distinct_queries / sessions"),
    }
    price_share = F.expr("price_searches / sessions")
    level_rules = (
        (price_share > threshold, level)
        for level, threshold in SENSITIVITY_THRESHOLDS.items()
    )
    return [
        col("sessions"),
        *(
            round_fn(expr, METRIC_PLACES[name]).alias(name)
            for name, (round_fn, expr) in metric_specs.items()
        ),
        first_match(level_rules, "low").alias("price_sensitivity"),
    ]


def user_preferences(sessions: DataFrame) -> DataFrame:
    """Return each user's top three viewed categories and activity hours, most frequent first."""
    preferences = _join_list_column(
        _peak_hours(sessions), preferred_categories(sessions)
    )
    return preferences.select("user_id", "preferred_categories", "peak_activity_hours")


def user_behavior(sessions: DataFrame) -> DataFrame:
    """Combine ``user_metrics`` and ``user_preferences``. Unselected arrays are not computed."""
    with_categories = _join_list_column(
        user_metrics(sessions), preferred_categories(sessions)
    )
    return _join_list_column(with_categories, _peak_hours(sessions))


def preferred_categories(sessions: DataFrame) -> DataFrame:
    """Return the three most viewed categories for each user with at least one category view."""
    return _most_frequent(
        sessions, explode("viewed_categories"), "preferred_categories"
    )


def top_values_per_user(counts: DataFrame, output_col: str, n: int = 3) -> DataFrame:
    """Collect each user's top ``n`` values by ``count``, breaking ties by ascending ``value``."""
    top_values = top_per_group(counts, ["user_id"], n, desc("count"), "value")
    sorted_values = F.expr("sort_array(collect_list(struct(rank_no, value))).value")
    return top_values.groupBy("user_id").agg(sorted_values.alias(output_col))


def _peak_hours(sessions: DataFrame) -> DataFrame:
    return _most_frequent(sessions, hour("searched_at"), "peak_activity_hours")


def _most_frequent(sessions: DataFrame, value: Column, output_col: str) -> DataFrame:
    values = filter_identified_sessions(sessions).select(
        "user_id", value.alias("value")
    )
    counts = values.filter("value is not null").groupBy("user_id", "value").count()
    return top_values_per_user(counts, output_col)


def _join_list_column(users: DataFrame, lists: DataFrame) -> DataFrame:
    list_col = lists.columns[-1]
    return users.join(lists, "user_id", "left").withColumn(
        list_col, coalesce(list_col, array())
    )

"""Per-segment statistics, and the names and insights derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    count,
    count_if,
    desc,
    expr,
    posexplode,
)

from marketloom.functions.dates import week_start
from marketloom.functions.ranking import top_per_group, with_row_number
from marketloom.functions.rounding import to_fixed_point, short_percentage
from marketloom.functions.rules import all_matches, first_match
from marketloom.operators.behavior.metrics import METRIC_PLACES, SENSITIVITY_LEVELS
from marketloom.operators.behavior.sessions import (
    filter_identified_sessions,
    conversion_revenue,
)
from marketloom.operators.segments.labels import filter_segment_members

# Candidate preferred categories, in tie-break order, and the member share a category must exceed.
SEGMENT_CATEGORIES = ("electronics", "clothing", "home", "sports")
PREFERENCE_THRESHOLD = 0.3

# Segment names and their conditions. The first match is used. ``searches`` is the concatenated
# text of the segment's top queries.
_TECH = "(searches rlike 'tech|gaming' or top_category = 'electronics')"
_FASHION = "(searches rlike 'fashion|designer' or top_category = 'clothing')"
NAMING_RULES = {
    "Tech Enthusiasts": f"{_TECH} and avg_engagement_score > 0.5",
    "Tech Browsers": _TECH,
    "Fashion Buyers": f"{_FASHION} and avg_conversion_rate > 0.15",
    "Fashion Explorers": _FASHION,
    "Budget Hunters": "searches rlike 'cheap|discount' or price_sensitivity = 'high'",
    "Home Improvers": "top_category = 'home'",
    "Active Lifestyle": "top_category = 'sports'",
    "Premium Shoppers": "avg_engagement_score > 0.6 and avg_conversion_rate > 0.12",
    "Casual Browsers": "avg_engagement_score < 0.3",
    "General Shoppers": "true",
}

# Insight codes and their conditions. A segment gets the first three matches.
INSIGHT_RULES = {
    "highly_engaged": "avg_engagement_score > 0.6",
    "limited_engagement": "avg_engagement_score < 0.3",
    "high_conversion": "avg_conversion_rate > 0.15",
    "low_conversion": "avg_conversion_rate < 0.05",
    **{
        f"prefers_{category}": f"top_category = '{category}'"
        for category in SEGMENT_CATEGORIES
    },
    "favor_promotions": "price_sensitivity = 'high'",
    "premium_potential": "price_sensitivity = 'low'",
    "wants_high_end": "searches rlike 'luxury|premium'",
    "hunts_deals": "searches rlike 'sale|discount'",
}
MAX_INSIGHTS = 3

_MEANS = {
    "avg_search_frequency": "search_frequency",
    "avg_session_duration": "avg_session_duration",
    "avg_click_through_rate": "click_through_rate",
    "avg_conversion_rate": "conversion_rate",
    "avg_engagement_score": "engagement_score",
}
_DECIMAL_PLACES = {**METRIC_PLACES, "engagement_score": 4}

CHARACTERISTICS = (
    *_MEANS,
    *(f"{category}_preference" for category in SEGMENT_CATEGORIES),
    "top_category",
    "price_sensitivity",
)


def compute_segment_statistics(
    assignments: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute ``user_count``, the ``CHARACTERISTICS`` and a ``confidence_score`` per segment.

    Confidence decreases from 1 as the variance of engagement, conversion and click rates grows.
    Sums use fixed-point values so that floating-point error cannot affect threshold comparisons
    or ties between segments.
    """
    fixed_point_cols = {
        name: to_fixed_point(f"coalesce({name}, 0)", _DECIMAL_PLACES[name])
        for name in _MEANS.values()
    }
    means = (
        f"double(sum({feature})) / (count(*) * {10 ** _DECIMAL_PLACES[feature]}) as {name}"
        for name, feature in _MEANS.items()
    )
    preferences = {
        name: f"if(avg(prefers_{name}) > {PREFERENCE_THRESHOLD}, avg(prefers_{name}), null)"
        for name in SEGMENT_CATEGORIES
    }
    sensitivity_counts = {
        level: f"sum(price_sensitivity_{level})" for level in SENSITIVITY_LEVELS
    }
    variances = map(
        _variance_sql, ("engagement_score", "conversion_rate", "click_through_rate")
    )
    confidence = f"greatest(1 / (1 + 10 * ({' + '.join(variances)}) / 3), 0.1d)"
    return (
        features.withColumns(fixed_point_cols)
        .join(filter_segment_members(assignments), "user_id")
        .groupBy("segment_id")
        .agg(
            count("*").alias("user_count"),
            *map(expr, means),
            *(
                expr(f"{share} as {name}_preference")
                for name, share in preferences.items()
            ),
            _argmax(preferences).alias("top_category"),
            _argmax(sensitivity_counts).alias("price_sensitivity"),
            expr(f"if(count(*) = 1, 0.5d, {confidence}) as confidence_score"),
        )
    )


def with_shares(segments: DataFrame) -> DataFrame:
    """Add each segment's ``percentage`` of all members and its ``rank_no`` by size.

    Density-based clustering can produce nearly one segment per user, so ranking uses range
    partitioning.
    """
    ranked = with_row_number(segments, "place", desc("user_count"), "segment_id")
    total_users = ranked.agg(F.sum("user_count")).first()[0] or 0
    share = short_percentage("user_count", f"{total_users:d}L").alias("percentage")
    return ranked.select(*segments.columns, share, expr("int(place + 1) as rank_no"))


def get_top_queries(
    assignments: DataFrame, queries: DataFrame, size: int = 5
) -> DataFrame:
    """Return each segment's top queries, counting ``distinct_raw_queries`` rows, not searches."""
    query_counts = (
        queries.join(filter_segment_members(assignments), "user_id")
        .groupBy("segment_id", "query")
        .agg(count("*").alias("mentions"))
    )
    top_queries = top_per_group(
        query_counts, ["segment_id"], size, desc("mentions"), "query"
    )
    return top_queries.select("segment_id", "rank_no", "query", "mentions")


def describe_segments(
    assignments: DataFrame, features: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return each segment's statistics, share, top queries, name and insights."""
    return with_shares(name_segments(assignments, features, queries))


def name_segments(
    assignments: DataFrame, features: DataFrame, queries: DataFrame
) -> DataFrame:
    """Compute the ``describe_segments`` columns that depend only on a segment's own members."""
    sorted_queries = expr(
        "sort_array(collect_list(struct(rank_no, query))).query as queries"
    )
    queries_by_segment = (
        get_top_queries(assignments, queries).groupBy("segment_id").agg(sorted_queries)
    )
    segments = (
        compute_segment_statistics(assignments, features)
        .join(queries_by_segment, "segment_id", "left")
        .withColumn("top_search_queries", coalesce("queries", array()))
        .drop("queries")
    )
    return with_name_and_insights(segments)


def with_name_and_insights(segments: DataFrame) -> DataFrame:
    """Apply ``NAMING_RULES`` and ``INSIGHT_RULES``. Names need not be unique."""
    segment_name = first_match(
        (expr(condition), name) for name, condition in NAMING_RULES.items()
    )
    insights = all_matches(
        (expr(condition), code) for code, condition in INSIGHT_RULES.items()
    )
    return (
        segments.withColumn("searches", array_join("top_search_queries", " "))
        .withColumns(
            {
                "segment_name": segment_name,
                "insights": F.slice(insights, 1, MAX_INSIGHTS),
            }
        )
        .drop("searches")
    )


def explode_insights(segments: DataFrame) -> DataFrame:
    """Explode the ``insights`` from ``name_segments`` into one row per insight."""
    exploded = segments.select(
        "segment_id", posexplode("insights").alias("index", "insight")
    )
    return exploded.selectExpr("segment_id", "index + 1 as rank_no", "insight")


def compute_weekly_revenue(assignments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, active users, conversions and revenue per segment and week.

    Sessions are pre-aggregated per user and week to avoid join skew from highly active users.
    """
    return (
        filter_identified_sessions(sessions)
        .groupBy("user_id", week_start("searched_at").alias("week_start"))
        .agg(
            count("*").alias("n"),
            count_if("conversion_event").alias("converted"),
            conversion_revenue(),
        )
        .join(filter_segment_members(assignments), "user_id")
        .groupBy("segment_id", "week_start")
        .agg(
            F.sum("n").alias("sessions"),
            count("*").alias("active_users"),
            F.sum("converted").alias("conversions"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _variance_sql(feature: str) -> str:
    """Return SQL for the sample variance of a fixed-point feature."""
    numerator = (
        f"count(*) * sum({feature} * {feature}) - sum({feature}) * sum({feature})"
    )
    return f"double({numerator}) / {100 ** _DECIMAL_PLACES[feature]} / count(*) / (count(*) - 1)"


def _argmax(scores: dict[str, str]) -> Column:
    """Return the key whose SQL expression has the highest non-null value, the first on ties."""
    branches = " ".join(f"when {score} then '{name}'" for name, score in scores.items())
    return expr(f"case greatest({', '.join(scores.values())}) {branches} end")

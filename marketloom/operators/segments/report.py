"""Build the segment report from the output of ``describe_segments`` (one row per segment)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    to_json,
    transform,
    when,
)

from marketloom.functions.rules import all_matches
from marketloom.operators.segments.description import (
    CHARACTERISTICS,
    SEGMENT_CATEGORIES,
)
from marketloom.operators.segments.labels import DEFAULT_SEGMENT_NAME
from marketloom.sources.files import write_csv, write_json_document
from marketloom.workspace import run_together, materialize_as_parquet

# Recommend premium products above this conversion rate, and a re-engagement campaign below this
# engagement score.
PREMIUM_CONVERSION_THRESHOLD = 0.15
LOW_ENGAGEMENT_THRESHOLD = 0.3

RECOMMENDATION_MESSAGES = {
    "focus_marketing": "Aim most marketing at this segment, which is the largest.",
    "develop_premium": "Offer premium products to this segment, which converts best.",
    "re_engage": "Run a campaign to win back this segment, which is the least engaged.",
    "run_promotions": "Plan promotions, as some segments are very sensitive to price.",
}


class ClusteringMetrics(NamedTuple):
    """Clustering quality metrics to include in the report."""

    silhouette: float | None
    calinski_harabasz: float | None
    inertia: float | None


class SegmentExports(NamedTuple):
    """DataFrames read back from the exported files, plus the source ``segments``."""

    assignments: DataFrame
    characteristics: DataFrame
    report: DataFrame
    segments: DataFrame


def compare_segments(segments: DataFrame) -> DataFrame:
    """Return one row of top segments and metric spreads, or no rows for fewer than two segments."""
    return (
        segments.agg(_comparison_expr().alias("row"))
        .filter("row is not null")
        .select("row.*")
    )


def build_recommendations(segments: DataFrame) -> DataFrame:
    """Return one row per applicable recommendation in ``RECOMMENDATION_MESSAGES``."""
    return (
        segments.agg(_recommendations_expr().alias("all"))
        .filter("size(all) > 0")
        .select(posexplode("all").alias("index", "one"))
        .selectExpr(
            "one.recommendation",
            "index + 1 as rank_no",
            "one.segment_id",
            "one.segment_name",
            "one.figure",
        )
    )


def build_segment_report(
    segments: DataFrame, metrics: ClusteringMetrics | None = None
) -> DataFrame:
    """Build the report as a single nested row. If there are no segments, only ``error`` is set."""
    segment_struct = struct(
        "segment_id",
        "segment_name",
        "user_count",
        "percentage",
        _round_to_three_decimals(col("confidence_score"))
        .cast("decimal(4,3)")
        .alias("confidence_score"),
        "top_search_queries",
        "insights",
        struct(*CHARACTERISTICS).alias("characteristics"),
    ).alias("entry")
    confidence_sort_key = struct(
        -_round_to_three_decimals(col("confidence_score")), "rank_no"
    )
    recommendations = _recommendations_expr()
    fields = {
        "total_users_segmented": F.sum("user_count"),
        "number_of_segments": count("*"),
        "largest_segment": min_by("segment_name", "rank_no"),
        "most_confident_segment": min_by("segment_name", confidence_sort_key),
        "segments": sort_array(collect_list(struct("rank_no", segment_struct)))[
            "entry"
        ],
        "recommendations": recommendations["recommendation"],
        "recommendation_details": recommendations,
        "segment_comparison": _comparison_expr(),
    }
    if metrics:
        metric_cols = (
            lit(v).cast("double").alias(name) for name, v in metrics._asdict().items()
        )
        fields["segmentation_quality"] = struct(*metric_cols)
    has_segments = count("*") > 0
    return segments.agg(
        *(when(has_segments, value).alias(name) for name, value in fields.items()),
        when(~has_segments, "no_segments").alias("error"),
    )


def summarize_report(report: DataFrame) -> DataFrame:
    """Drop characteristics, comparison and other details from ``build_segment_report`` output."""
    return report.select(
        "total_users_segmented",
        "number_of_segments",
        "largest_segment",
        "most_confident_segment",
        transform("segments", lambda row: row.dropFields("characteristics")).alias(
            "segments"
        ),
        "recommendations",
        "error",
    )


def with_segment_names(assignments: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the generated segment name to each user's assignment."""
    return (
        assignments.select("user_id", "segment_id")
        .join(segments.select("segment_id", "segment_name"), "segment_id", "left")
        .fillna(DEFAULT_SEGMENT_NAME, ["segment_name"])
        .select("user_id", "segment_id", "segment_name")
    )


def export_segments(
    assignments: DataFrame,
    segments: DataFrame,
    folder: str,
    metrics: ClusteringMetrics | None = None,
) -> SegmentExports:
    """Write the assignments and segment characteristics as CSV, and the report as JSON."""
    segments = materialize_as_parquet(segments)
    exported_dfs = run_together(
        segments.sparkSession,
        lambda: write_csv(
            with_segment_names(assignments, segments), folder, "assignments"
        ),
        lambda: write_csv(
            _build_characteristics_export(segments), folder, "characteristics"
        ),
        lambda: write_json_document(
            build_segment_report(segments, metrics), folder, "report"
        ),
    )
    return SegmentExports(*exported_dfs, segments)


def _build_characteristics_export(segments: DataFrame) -> DataFrame:
    preference_cols = (
        col(f"{category}_preference").alias(category) for category in SEGMENT_CATEGORIES
    )
    return segments.select(
        "segment_id",
        "segment_name",
        "user_count",
        "confidence_score",
        array_join("top_search_queries", "; ").alias("representative_queries"),
        *(name for name in CHARACTERISTICS if not name.endswith("_preference")),
        to_json(struct(*preference_cols), {"ignoreNullFields": "true"}).alias(
            "category_preferences"
        ),
    )


def _round_to_three_decimals(value: Column) -> Column:
    """Round half to even, first removing floating-point error that could mask an exact tie."""
    return bround(F.round(value, 12), 3)


def _comparison_expr() -> Column:
    ranking_metrics = {
        "most_engaged_segment": "avg_engagement_score",
        "highest_converting_segment": "avg_conversion_rate",
        "largest_segment": "user_count",
        "most_confident_segment": "confidence_score",
    }
    spread_metrics = {
        "engagement": "avg_engagement_score",
        "conversion": "avg_conversion_rate",
    }
    agg_funcs = {"min": F.min, "max": F.max, "std": stddev_pop}
    top_segment_cols = (
        expr(f"min_by(segment_name, struct(-{metric}, segment_id)) as {alias}")
        for alias, metric in ranking_metrics.items()
    )
    spread_cols = (
        _round_to_three_decimals(agg_func(metric)).alias(f"{prefix}_{suffix}")
        for prefix, metric in spread_metrics.items()
        for suffix, agg_func in agg_funcs.items()
    )
    return when(count("*") >= 2, struct(*top_segment_cols, *spread_cols))


def _recommendations_expr() -> Column:
    """Aggregate the segments into an ordered array of applicable recommendations."""

    def build_recommendation(
        code: str, segment: Column, metric_value: Column
    ) -> Column:
        return struct(
            lit(code).alias("recommendation"),
            segment["segment_id"].alias("segment_id"),
            segment["segment_name"].alias("segment_name"),
            metric_value.cast("double").alias("figure"),
            lit(RECOMMENDATION_MESSAGES[code]).alias("advice"),
        )

    def get_first_segment(sort_key: str) -> Column:
        return expr(
            f"min_by(struct(segment_id, segment_name), struct({sort_key}, rank_no))"
        )

    null_segment = lit(None).cast("struct<segment_id: bigint, segment_name: string>")
    max_conversion = F.max("avg_conversion_rate")
    min_engagement = F.min("avg_engagement_score")
    price_sensitive_count = expr("count_if(price_sensitivity = 'high')")
    focus_marketing = build_recommendation(
        "focus_marketing", get_first_segment("-user_count"), F.max("percentage")
    )
    develop_premium = build_recommendation(
        "develop_premium", get_first_segment("-avg_conversion_rate"), max_conversion
    )
    re_engage = build_recommendation(
        "re_engage", get_first_segment("avg_engagement_score"), min_engagement
    )
    return all_matches(
        [
            (count("*") > 0, focus_marketing),
            (max_conversion > PREMIUM_CONVERSION_THRESHOLD, develop_premium),
            (min_engagement < LOW_ENGAGEMENT_THRESHOLD, re_engage),
            (
                price_sensitive_count > 0,
                build_recommendation(
                    "run_promotions", null_segment, price_sensitive_count
                ),
            ),
        ]
    )

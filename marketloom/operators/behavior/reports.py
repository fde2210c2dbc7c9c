"""Reports on user behavior, search query performance and product clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    rint,
)

from marketloom.functions.ranking import top
from marketloom.functions.rounding import MONEY, exact_ratio, to_fixed_point
from marketloom.operators.behavior.metrics import METRIC_PLACES, SENSITIVITY_LEVELS
from marketloom.operators.behavior.sessions import (
    has_clicks,
    conversion_revenue,
    with_clean_query,
)
from marketloom.operators.sales import compute_product_demand
from marketloom.sources.tables import Shop

# Engagement tiers by click-through and conversion rate. Some users match no tier.
ENGAGEMENT_TIERS = {
    "high": "click_through_rate > 0.5 and conversion_rate > 0.1",
    "medium": """(click_through_rate > 0.2 and click_through_rate <= 0.5)
                 or (conversion_rate > 0.05 and conversion_rate <= 0.1)""",
    "low": "click_through_rate <= 0.2 and conversion_rate <= 0.05",
}


def behavior_summary(metrics: DataFrame) -> DataFrame:
    """Return one row of exact statistics over ``user_metrics``, weighting users equally."""
    metric_names = ("search_frequency", "conversion_rate", "avg_session_duration")
    frequency, conversion, duration = map(_summary_aggregates, metric_names)
    fixed_point_df = metrics.withColumns(
        {name: to_fixed_point(name, METRIC_PLACES[name]) for name in metric_names}
    )
    return fixed_point_df.agg(
        F.count("*").alias("total_users"),
        *(value.alias(f"{name}_frequency") for name, value in frequency.items()),
        *(value.alias(f"{name}_conversion") for name, value in conversion.items()),
        duration["avg"].alias("avg_session_duration"),
    )


def top_categories(preferences: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` preferred categories by user count."""
    categories = preferences.select(
        explode_outer("preferred_categories").alias("category")
    )
    counts = (
        categories.dropna().groupBy("category").agg(F.count("*").alias("user_count"))
    )
    return top(counts, n, desc("user_count"), "category")


def user_tier_counts(metrics: DataFrame) -> DataFrame:
    """Count users per price sensitivity level and per engagement tier, including empty ones."""
    tiers = [
        *(
            ("price_sensitivity", t, f"price_sensitivity = '{t}'")
            for t in SENSITIVITY_LEVELS
        ),
        *(
            ("engagement", tier, condition)
            for tier, condition in ENGAGEMENT_TIERS.items()
        ),
    ]
    tier_structs = (
        expr(
            f"struct('{name}' as dimension, '{tier}' as tier, count_if({rule}) as user_count)"
        )
        for name, tier, rule in tiers
    )
    return metrics.agg(array(*tier_structs).alias("rows")).select(inline("rows"))


def search_query_performance(sessions: DataFrame) -> DataFrame:
    """Compute sessions, users, click-through rate, conversion rate and revenue per cleaned query.

    Sessions without a user ID or timestamp are included.
    """
    return (
        with_clean_query(sessions)
        .groupBy("query")
        .agg(
            F.count("*").alias("sessions"),
            count_distinct("user_id").alias("user_count"),
            (count_if(has_clicks()) / F.count("*")).alias("click_through_rate"),
            (count_if("conversion_event") / F.count("*")).alias("conversion_rate"),
            conversion_revenue(),
        )
    )


def product_clicks_vs_sales(sessions: DataFrame, shop: Shop) -> DataFrame:
    """Join search clicks and sales for every product. Clicks are ``p_<product id>`` tokens."""
    clicks = (
        sessions.select("user_id", explode("clicked_product_ids").alias("token"))
        .filter(col("token").rlike(r"\Ap_(0|-?[1-9][0-9]*)\z"))
        .groupBy(expr("try_cast(substr(token, 3) as bigint) as product_id"))
        .agg(
            F.count("*").alias("clicks"),
            count_distinct("user_id").alias("clicking_users"),
        )
    )
    return (
        shop.catalog()
        .join(clicks, "product_id", "left")
        .join(compute_product_demand(shop), "product_id", "left")
        .fillna(0, ["clicks", "clicking_users", "units"])
        .selectExpr(
            "product_id",
            "store_id",
            "clicks",
            "clicking_users",
            "units as units_sold",
            f"cast(units * unit_price as {MONEY}) as gmv",
        )
    )


def _summary_aggregates(metric: str) -> dict[str, Column]:
    """Return summary aggregates for a fixed-point metric, rounded half to even.

    Spark's exact median keeps a count per distinct value, which is cheap here because rounded
    metrics have low cardinality.
    """
    count = f"count({metric})"
    total = f"sum({metric})"
    sum_sq = f"sum({metric} * {metric})"
    fixed_point_aggs = {
        "avg": exact_ratio(total, count, places=0, half_even=True),
        "min": F.min(metric),
        "max": F.max(metric),
        "median": expr(f"median(bigint({metric}))"),
        "std": expr(
            f"try_divide(sqrt({count} * {sum_sq} - {total} * {total}), {count})"
        ),
    }
    scale = 10 ** METRIC_PLACES[metric]
    return {name: rint(value) / scale for name, value in fixed_point_aggs.items()}

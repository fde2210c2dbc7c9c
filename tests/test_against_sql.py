"""Compare every batch query expressible in SQL against its reference SQL run in DuckDB."""

from functools import partial

import pytest

from marketloom.plans import (
    behavior,
    behavior_sql,
    cohorts,
    cohorts_sql,
    embeddings,
    embeddings_sql,
    orders,
    orders_sql,
    sales,
    sales_sql,
    scoring,
    segments,
    segments_sql,
    upkeep,
    upkeep_sql,
)
from marketloom.workspace import run_together
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

REFERENCE_SQL = {
    upkeep.shop_layout_job: upkeep_sql.LAYOUT_CONTENTS,
    upkeep.shop_store_job: upkeep_sql.SHOP_ROW_COUNTS,
    upkeep.shop_cascade_cleanup_job: upkeep_sql.CASCADE_OUTCOMES,
    upkeep.session_layout_job: upkeep_sql.SESSIONS_PER_DAY,
    upkeep.integrity_violations: upkeep_sql.INTEGRITY_VIOLATIONS,
    upkeep.orders_per_month: upkeep_sql.ORDERS_PER_MONTH,
    upkeep.products_per_store: upkeep_sql.PRODUCTS_PER_STORE,
    upkeep.order_type_mix: upkeep_sql.ORDER_TYPE_MIX,
    upkeep.table_statistics_job: upkeep_sql.TABLE_STATISTICS,
    sales.gmv_by_country: sales_sql.GMV_BY_COUNTRY,
    sales.top_stores: sales_sql.TOP_STORES,
    sales.weekly_activity: sales_sql.WEEKLY_ACTIVITY,
    sales.revenue_by_price_band: sales_sql.REVENUE_BY_PRICE_BAND,
    sales.monthly_trends: sales_sql.MONTHLY_TRENDS,
    sales.country_summary: sales_sql.COUNTRY_SUMMARY,
    sales.store_performance: sales_sql.STORE_PERFORMANCE,
    sales.country_share: sales_sql.COUNTRY_SHARE,
    sales.store_leaderboard: sales_sql.STORE_LEADERBOARD,
    sales.recent_months: sales_sql.RECENT_MONTHS,
    sales.order_totals: sales_sql.ORDER_TOTALS,
    sales.sales_report_job: sales_sql.SALES_REPORT,
    sales.reporting_views_job: sales_sql.VIEW_READS,
    sales.stored_views_job: orders_sql.VIEW_READINGS_AROUND_INTAKE,
    sales.shop_optimization_job: sales_sql.STANDARD_REPORTS,
    cohorts.store_cohorts: cohorts_sql.STORE_COHORTS,
    cohorts.active_stores_by_country: cohorts_sql.ACTIVE_STORES_BY_COUNTRY,
    cohorts.new_stores_by_month: cohorts_sql.NEW_STORES_BY_MONTH,
    cohorts.adoption_flags: cohorts_sql.ADOPTION_FLAGS,
    cohorts.weekly_retention: cohorts_sql.WEEKLY_RETENTION,
    cohorts.cohort_heatmap: cohorts_sql.COHORT_HEATMAP,
    cohorts.average_retention: cohorts_sql.AVERAGE_RETENTION,
    cohorts.retention_funnel: cohorts_sql.RETENTION_FUNNEL,
    cohorts.cohort_sizes: cohorts_sql.COHORT_SIZES,
    cohorts.cohort_revenue: cohorts_sql.COHORT_REVENUE,
    cohorts.inactive_stores: cohorts_sql.INACTIVE_STORES,
    cohorts.user_weekly_retention: cohorts_sql.USER_WEEKLY_RETENTION,
    cohorts.cohort_analysis_job: cohorts_sql.COHORT_ACTIVITY,
    cohorts.retention_charts_job: cohorts_sql.COHORT_MATRIX,
    orders.order_full_sync: orders_sql.ORDER_DOCUMENTS,
    orders.order_resync_upsert: orders_sql.RESYNCED_DOCUMENTS,
    orders.order_intake_job: orders_sql.MERGED_ORDERS,
    orders.monthly_trends_refresh: orders_sql.REFRESHED_MONTHS,
    orders.validate_orders: orders_sql.REQUEST_VALIDATION_RESULTS,
    orders.price_orders: orders_sql.PRICED_REQUEST_LINES,
    orders.sync_status: orders_sql.SYNC_STATUS,
    orders.sync_gaps: orders_sql.SYNC_GAPS,
    orders.lookup_orders: orders_sql.LOOKUP_ORDERS,
    orders.search_orders: orders_sql.SEARCH_ORDERS,
    orders.find_orders: orders_sql.FIND_ORDERS,
    orders.large_express_orders: orders_sql.LARGE_EXPRESS_ORDERS,
    orders.recent_orders: orders_sql.RECENT_ORDERS,
    orders.order_pages: orders_sql.ORDER_PAGES,
    orders.order_kpis: orders_sql.ORDER_KPIS,
    orders.order_facets: orders_sql.ORDER_FACETS,
    orders.top_products_by_country: orders_sql.TOP_PRODUCTS_BY_COUNTRY,
    behavior.session_history: behavior_sql.SESSION_HISTORY,
    behavior.user_behavior_metrics: behavior_sql.USER_BEHAVIOR_METRICS,
    behavior.user_preferences: behavior_sql.USER_PREFERENCES,
    behavior.ml_features: behavior_sql.ML_FEATURES,
    behavior.user_queries: behavior_sql.USER_QUERIES,
    behavior.behavior_summary: behavior_sql.BEHAVIOR_SUMMARY,
    behavior.top_categories: behavior_sql.TOP_CATEGORIES,
    behavior.user_tier_counts: behavior_sql.USER_TIER_COUNTS,
    behavior.search_query_performance: behavior_sql.SEARCH_QUERY_PERFORMANCE,
    behavior.product_clicks_vs_sales: behavior_sql.PRODUCT_CLICKS_VS_SALES,
    behavior.behavior_extraction_job: behavior_sql.EXPORTED_METRICS,
    scoring.feature_drift: behavior_sql.FEATURE_DRIFT,
    embeddings.query_embeddings: embeddings_sql.QUERY_EMBEDDINGS,
    embeddings.user_embeddings: embeddings_sql.USER_EMBEDDINGS,
    embeddings.user_embeddings_refresh: embeddings_sql.REFRESHED_USER_EMBEDDINGS,
    embeddings.topic_affinity: embeddings_sql.TOPIC_AFFINITY,
    embeddings.topic_embeddings: embeddings_sql.TOPIC_EMBEDDINGS,
    segments.segment_profiles: segments_sql.SEGMENT_PROFILES,
    segments.segment_top_queries: segments_sql.SEGMENT_TOP_QUERIES,
    segments.segment_shares: segments_sql.SEGMENT_SHARES,
    segments.segment_names: segments_sql.SEGMENT_NAMES,
    segments.segment_assignments: segments_sql.SEGMENT_ASSIGNMENTS,
    segments.segment_insights: segments_sql.SEGMENT_INSIGHTS,
    segments.segment_comparison: segments_sql.SEGMENT_COMPARISON,
    segments.segment_recommendations: segments_sql.SEGMENT_RECOMMENDATIONS,
    segments.segment_weekly_revenue: segments_sql.SEGMENT_WEEKLY_REVENUE,
    segments.segment_counts: segments_sql.SEGMENT_COUNTS,
    segments.users_in_segment: segments_sql.USERS_IN_SEGMENT,
    segments.segment_report_export: segments_sql.REPORT_OUTLINE,
    segments.segment_publish_job: segments_sql.USER_DOCUMENTS,
}

# Plan nodes that compare all pairs of rows or run Python one row at a time.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def platforms(spark, medium_dir, odd_dir, empty_dir):
    """Pair each dataset with its own Spark session so they can be checked concurrently."""
    return [
        (spark.newSession(), data_dir) for data_dir in (medium_dir, odd_dir, empty_dir)
    ]


def check(query, session, data_dir):
    result = query(session, data_dir)
    plan = get_physical_plan(result)
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    assert_same_rows(result, run_sql(data_dir, REFERENCE_SQL[query]))


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_typical_edge_case_and_empty_tables(
    spark, platforms, query
):
    run_together(spark, *(partial(check, query, *platform) for platform in platforms))

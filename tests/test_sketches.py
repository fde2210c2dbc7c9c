from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from marketloom.operators.sketches import estimate_frequent_queries
from marketloom.plans import behavior_sql, sketches
from tests.comparison import collect_sorted_rows, run_sql

ACTIVITY_SQL = f"""
select 'stores' as population, date_trunc('week', created_at)::date, store_id::text from shop_orders
union all
select 'users', date_trunc('week', searched_at)::date, user_id from {behavior_sql.SESSIONS}"""


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_weekly_active_estimates_are_within_five_percent(spark, data_dir):
    members = defaultdict(list)
    for population, week, member in collect_sorted_rows(
        run_sql(data_dir, ACTIVITY_SQL)
    ):
        members[population, week].append(member)
    estimates = collect_sorted_rows(sketches.approx_weekly_active(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(ids) for key, ids in members.items()
    }
    for population, week, _, *active_counts in estimates:
        weekly_ids = [
            members[population, week - timedelta(weeks=lag)] for lag in range(4)
        ]
        assert active_counts == pytest.approx(
            [len(set(weekly_ids[0])), len(set().union(*weekly_ids))], 0.05, 2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    metrics = run_sql(data_dir, behavior_sql.USER_BEHAVIOR_METRICS)
    estimates = collect_sorted_rows(sketches.approx_behavior_quantiles(spark, data_dir))
    assert len(estimates) == (24 if len(metrics) else 0)
    for metric, pct, user_count, estimate in estimates:
        values = metrics[metric].drop_null().to_numpy()
        assert user_count == len(values) and estimate in values
        assert np.sum(values < estimate) <= (pct / 100 + 0.005) * user_count + 1
        assert np.sum(values <= estimate) >= (pct / 100 - 0.005) * user_count - 1


def assert_heavy_hitters(estimates, counts: Counter):
    total = counts.total()
    assert {row[0] for row in estimates} >= {
        q for q, n in counts.items() if n >= 0.005 * total
    }
    for query, estimate, total_searches in estimates:
        assert total_searches == total and counts[query] >= 0.003 * total
        assert abs(estimate - counts[query]) <= 0.001 * total


def test_frequent_query_estimates_are_within_error_bounds(spark, data_dir):
    exact_rows = collect_sorted_rows(
        run_sql(data_dir, behavior_sql.SEARCH_QUERY_PERFORMANCE)
    )
    counts = Counter({row[0]: row[1] for row in exact_rows})
    assert_heavy_hitters(
        collect_sorted_rows(sketches.approx_top_queries(spark, data_dir)), counts
    )


def test_frequent_queries_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    query_expr = (
        "concat('qué ', if(id % 4 = 0, int(sqrt(id % 1000)), id + 100)) as search_query"
    )
    searches = spark.range(0, 300_000, numPartitions=6).selectExpr(query_expr)
    counts = Counter(searches.toArrow()["search_query"].to_pylist())
    assert_heavy_hitters(
        collect_sorted_rows(estimate_frequent_queries(searches)), counts
    )

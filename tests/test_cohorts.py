import csv
from datetime import date

import pytest

from marketloom.operators import cohorts, retention
from marketloom.plans import cohorts as plans
from marketloom.plans import cohorts_sql
from tests.builders import make_shop
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def shop(spark):
    """Store 1's first order is on a Sunday, store 2 has orders only in 2023 and store 3 has none."""
    order_dates = {
        1: ["2024-01-07", "2024-01-08", "2024-01-09", "2024-01-29"],
        2: ["2023-12-01"],
    }
    orders = [
        (order_date, store_id)
        for store_id, dates in order_dates.items()
        for order_date in dates
    ]
    return make_shop(
        spark,
        stores=[(store_id, f"s{store_id}", "2023-06-15", 1) for store_id in (1, 2, 3)],
        shop_orders=[(order_id, 1, *order) for order_id, order in enumerate(orders)],
    )


def test_activity_uses_calendar_weeks_and_keeps_inactive_stores(shop):
    activity_df = cohorts.cohort_activity(shop)
    actual_df = activity_df.select(
        "store_id", "first_order_date", "week_number", "orders_count"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, date(2024, 1, 7), 0, 1),
        (1, date(2024, 1, 7), 1, 2),
        (1, date(2024, 1, 7), 4, 1),
        (2, date(2023, 12, 1), None, None),
        (3, None, None, None),
    ]
    assert collect_sorted_rows(cohorts.weekly_retention(activity_df)) == [
        (w, 1, 2, 0.5) for w in (0, 1, 4)
    ]


def test_midweek_start_date_counts_partial_week(shop):
    activity_df = cohorts.cohort_activity(shop, since=date(2024, 1, 9)).filter(
        "store_id = 1"
    )
    assert collect_sorted_rows(activity_df.select("week_number", "orders_count")) == [
        (1, 1),
        (4, 1),
    ]


def test_single_country_is_not_flagged_as_geographically_balanced(shop):
    flags_df = cohorts.adoption_flags(cohorts.build_store_cohorts(shop))
    assert collect_sorted_rows(flags_df) == [(2, 1, 2.0, None, False, False)]


def test_heatmap_distinguishes_inactive_from_unobserved_weeks(shop):
    heatmap_df = retention.build_retention_heatmap(
        retention.compute_store_retention(shop), last_week=5
    )
    assert collect_sorted_rows(heatmap_df) == [
        (date(2024, 1, 1), 1, 1.0, 1.0, 0.0, 0.0, 1.0, None)
    ]


def test_average_retention_curve_with_single_week(spark):
    retention_df = retention.compute_store_retention(
        make_shop(spark, shop_orders=[(1, 1, "2024-02-01", 1)])
    )
    assert collect_sorted_rows(retention.compute_average_curve(retention_df)) == [
        (0, 1, 1.0, None)
    ]


def test_cohort_job_exports_sorted_csv_and_summaries(spark, small_dir, tmp_path):
    plans.cohort_analysis_job(spark, small_dir, str(tmp_path), since=date(2024, 6, 1))
    exported_df = plans.cohort_analysis_job(spark, small_dir, str(tmp_path))
    files = sorted((tmp_path / "cohort_activity").glob("*.csv"))
    records = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    keys = [
        (row["cohort_month"], int(row["store_id"]), row["activity_week"])
        for row in records
    ]
    assert keys == sorted(set(keys)) and len(keys) == exported_df.count()
    summaries = ("active_stores_by_country", "new_stores_by_month", "weekly_retention")
    for name in (*summaries, "adoption_flags"):
        expected = run_sql(small_dir, getattr(cohorts_sql, name.upper()))
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)


def test_retention_charts_job_writes_all_tables(spark, medium_dir, tmp_path):
    plans.retention_charts_job(spark, medium_dir, str(tmp_path))
    for name in (
        "cohort_heatmap",
        "average_retention",
        "cohort_sizes",
        "retention_funnel",
    ):
        expected = run_sql(medium_dir, getattr(cohorts_sql, name.upper()))
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)
    curves = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "earliest_cohort_curves"))
    )
    first_weeks = [
        row[0]
        for row in collect_sorted_rows(run_sql(medium_dir, cohorts_sql.COHORT_SIZES))[
            :5
        ]
    ]
    assert sorted({row[0] for row in curves}) == first_weeks

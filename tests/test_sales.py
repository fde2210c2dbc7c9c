from datetime import date
from decimal import Decimal

import pytest

from marketloom.operators import sales
from marketloom.plans import sales as plans
from tests.builders import make_shop, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_TABLES


def test_metrics_distinguish_line_unit_and_order_counts(spark):
    shop = make_shop(
        spark,
        products=[(1, "a", "10.00", 1), (2, "b", "30.00", 1)],
        shop_orders=[(1, 1, "2024-05-05", 1)],
        order_items=[(1, 1, 1, 2), (2, 1, 2, 1)],
    )
    assert collect_sorted_rows(sales.monthly_trends(shop)) == [
        (date(2024, 5, 1), 2, 1, 1, 50, 3, 25, 50)
    ]
    assert collect_sorted_rows(sales.top_stores(shop)) == [
        (1, 1, "s1", "Avalon", 50, 1, 2)
    ]
    assert collect_sorted_rows(sales.store_performance(shop)) == [
        (1, "s1", "Avalon", 50, 1, 3, 25, 2)
    ]
    assert (
        collect_sorted_rows(sales.weekly_activity(shop, since=date(2024, 5, 6))) == []
    )


def test_price_band_boundaries_and_custom_bands(spark):
    prices = ["7.99", "8", "14.99", "15", "49.99", "50", "1500", "1500.01"]
    shop = make_shop(
        spark,
        products=[(i, "p", price, 1) for i, price in enumerate(prices)],
        order_items=[(i, 1, i, 1) for i in range(len(prices))],
    )
    assert collect_sorted_rows(
        sales.revenue_by_price_band(shop).select("category", "avg_price")
    ) == [
        ("Books", Decimal("11.50")),
        ("Clothing", Decimal("32.50")),
        ("Electronics", Decimal("775.00")),
        ("Other", Decimal("754.00")),
    ]
    custom_bands_df = sales.revenue_by_price_band(shop, [("Small", 0, 14.99)])
    assert collect_sorted_rows(custom_bands_df.select("category", "items_sold")) == [
        ("Other", 5),
        ("Small", 3),
    ]


def test_gmv_share_is_null_when_total_is_zero(spark):
    shop = make_shop(
        spark, products=[(1, "a", "5", 1)], order_items=[(1, 1, 1, 2), (2, 2, 1, -2)]
    )
    assert collect_sorted_rows(sales.gmv_by_country(shop)) == [
        (1, "Avalon", 0, None, 1)
    ]


def test_report_overwrites_previous_output_and_preserves_other_files(
    spark, small_dir, odd_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    plans.sales_report_job(spark, small_dir, str(tmp_path))
    report_df = plans.sales_report_job(spark, odd_dir, str(tmp_path))
    assert_same_rows(report_df, plans.sales_report_job(spark, odd_dir))
    assert (tmp_path / "notes.txt").exists()


def test_views_are_queryable_and_reflect_table_updates(spark, tmp_path):
    data_dir = write_tables(tmp_path, **EDGE_CASE_TABLES)
    plans.publish_views(spark, data_dir)
    query = (
        "select total_items_sold from v_store_performance where store_name = 'early'"
    )
    assert collect_sorted_rows(spark.sql(query)) == [(1,)]
    write_tables(tmp_path, order_items=[(99, 13, 30, 6)])
    assert collect_sorted_rows(spark.sql(query)) == [(7,)]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_catalog_views_match_reports_in_new_session(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    spark.sql(f"create database {tables} location '{tmp_path}'")
    plans.publish_views(spark, data_dir, database=tables)
    reports = plans.country_summary, plans.store_performance, plans.monthly_trends
    for view, report in zip(plans.VIEWS, reports):
        actual_df = spark.newSession().table(f"{tables}.{view}")
        expected_df = report(spark, data_dir)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)

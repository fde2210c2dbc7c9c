import re
from datetime import date

import pytest

from marketloom.plans import sales, sales_sql, upkeep
from marketloom.sources.layout import open_shop
from marketloom.sources.tables import read_shop
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    count_scanned_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def layout_dir(spark, medium_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("layout") / "it's here")
    upkeep.shop_layout_job(spark, medium_dir, out_dir, bucket_lines=3000)
    return out_dir


@pytest.mark.parametrize("report", [sales.top_stores, sales.weekly_activity])
def test_bucketed_order_join_avoids_shuffle(
    spark, medium_dir, layout_dir, session_settings, report
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_pattern = r"Exchange hashpartitioning\(order_id#\w+, \d"
    bucketed_df = report(spark, medium_dir, layout_dir=layout_dir)
    unbucketed_df = report(spark, medium_dir)
    assert re.search(shuffle_pattern, get_physical_plan(unbucketed_df))
    assert not re.search(shuffle_pattern, get_physical_plan(bucketed_df))
    assert get_physical_plan(bucketed_df).count("Bucketed: true") == 2
    assert_same_rows(bucketed_df, unbucketed_df)


def test_prunes_month_partitions_before_start_date(spark, medium_dir, layout_dir):
    since = date(2024, 11, 15)
    weekly_df = sales.weekly_activity(spark, medium_dir, since, layout_dir)
    assert re.search(
        r"PartitionFilters: \[\(\(month#\d+ >= 2024-11\)", get_physical_plan(weekly_df)
    )
    assert_same_rows(weekly_df, sales.weekly_activity(spark, medium_dir, since))
    recent_orders_df = open_shop(spark, medium_dir, layout_dir).orders_since(since)
    expected_scanned_rows = (
        read_shop(spark, medium_dir).orders_since(date(2024, 11, 1)).count()
    )
    assert count_scanned_rows(spark, recent_orders_df.toArrow) == expected_scanned_rows


def test_new_session_reads_layout_without_source_fact_tables(
    spark, medium_dir, layout_dir, tmp_path
):
    for name in ("countries", "stores"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_dir}/{name}.parquet")
    for catalog_table in spark.catalog.listTables(pattern="layout_*"):
        spark.sql(f"drop table {catalog_table.name}")
    reports_df = sales.shop_optimization_job(
        spark.newSession(), str(tmp_path), layout_dir=layout_dir
    )
    assert_same_rows(reports_df, run_sql(medium_dir, sales_sql.STANDARD_REPORTS))


def test_incomplete_layout_raises_and_rerun_overwrites_old_rows(
    spark, small_dir, odd_dir, tmp_path
):
    sales.shop_optimization_job(spark, small_dir, str(tmp_path))
    (tmp_path / "order_items.parquet").symlink_to(f"{odd_dir}/order_items.parquet")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        upkeep.shop_layout_job(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no finished layout"):
        sales.top_stores(spark, odd_dir, layout_dir=str(tmp_path))
    reports_df = sales.shop_optimization_job(spark, odd_dir, str(tmp_path))
    assert_same_rows(reports_df, run_sql(odd_dir, sales_sql.STANDARD_REPORTS))

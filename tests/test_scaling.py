"""Tests for query plan properties that affect performance at scale but not query results."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from marketloom.functions import ranking
from marketloom.functions.joins import lookup_join, salted_join
from marketloom.operators import sales as sales_reports
from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.intake import validate_requests
from marketloom.operators.orders.search import run_searches
from marketloom.plans import behavior, orders, sales, segments, upkeep
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.layout import open_shop
from marketloom.sources.loader import read_export
from marketloom.sources.session_table import SessionTable, open_sessions
from marketloom.sources.tables import Shop, read_shop
from marketloom.workspace import materialize, materialize_as_parquet
from tests.builders import table
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
)


@pytest.fixture
def as_if_large(session_settings):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


def executed_plan(frame) -> str:
    frame.collect()
    return get_physical_plan(frame).split("== Initial Plan ==")[0]


def make_skewed_order_lines(spark):
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id",
        "hash(id) as order_id",
        "if(id % 3 = 0, 0, id % 5000) as product_id",
        "1 as quantity",
    )


def test_order_totals_uses_skew_join_for_hot_product(spark, as_if_large):
    products = spark.range(5000).selectExpr(
        "id", "'p' as slug", "id * 0.5 as price", "id store_id"
    )
    shop_orders = spark.range(10).selectExpr(
        "id", "1 order_type", "now() created_at", "1 store_id"
    )
    lines = make_skewed_order_lines(spark)
    shop = Shop.of(products=products, shop_orders=shop_orders, order_items=lines)
    assert "skew=true" in executed_plan(sales_reports.order_totals(shop))


def test_lookup_join_handles_skew_when_lookup_is_grouped_by_join_key(
    spark, as_if_large
):
    lines = make_skewed_order_lines(spark)
    totals = lines.groupBy("product_id").count()
    assert "skew=true" not in executed_plan(lines.join(totals, "product_id"))
    assert "skew=true" in executed_plan(lookup_join(lines, totals, "product_id"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_vector_key_without_aqe(
    spark, session_settings, how
):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    signed_zero = "0d * if(id % 2 = 0, -1, 1)"
    key_expr = f"array(if(id % 3 = 0, {signed_zero}, id % 500)) as key"
    skewed_df = spark.range(6000).selectExpr("id", key_expr)
    lookup = spark.range(400).selectExpr("array(double(id)) as key", "id as found")
    joined = salted_join(
        skewed_df, lookup, "key", how, row_count=6000, spread_by="id", min_shard=50
    )
    assert_same_rows(joined, skewed_df.join(lookup, "key", how))
    partition_sizes = collect_sorted_rows(joined.groupBy(spark_partition_id()).count())
    assert max(size for _, size in partition_sizes) < 1500


def test_materialized_table_is_broadcast_only_below_threshold(spark, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    large_df = spark.range(10**9)
    for row_count, expect_broadcast in [(100, True), (200_000, False)]:
        keys = materialize_as_parquet(
            spark.range(row_count).select(xxhash64("id").alias("id")).distinct()
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(large_df.join(keys, "id"))
        ) == expect_broadcast


def test_small_batch_does_not_shuffle_keyed_table(spark, tmp_path, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    keyed_table.replace(spark.range(200_000))
    keyed_table.upsert(spark.range(5))
    assert "SortMergeJoin" not in get_physical_plan(
        keyed_table.matching(spark.range(3))
    )


def test_intake_scan_size_does_not_scale_with_repository_size(spark, odd_dir, tmp_path):
    shop, scanned_rows = read_shop(spark, odd_dir), []
    body = '{"store_id": 1, "items": [{"product_id": 10, "quantity": 1}]}'
    for size in (50_000, 500_000):
        repository, ids = OrderBook(spark, f"{tmp_path}/{size}"), spark.range(
            size
        ).repartition(4)
        existing_orders = ids.selectExpr(
            "id", "1 order_type", "now() created_at", "1 store_id"
        )
        repository.orders.replace(
            existing_orders.selectExpr("*", "'kept' origin", "0 request_id")
        )
        repository.lines.replace(
            ids.selectExpr("id", "id order_id", "10 product_id", "1 quantity")
        )

        def ingest_batch(start_id):
            rows = [
                (n, 37 * n, "2025-01-01", body) for n in range(start_id, start_id + 10)
            ]
            requests = table(spark, "order_requests", rows)
            repository.take_in(requests, materialize(validate_requests(requests, shop)))

        ingest_batch(1)
        scanned_rows.append(count_scanned_rows(spark, lambda: ingest_batch(11)))
        assert repository.orders.read().filter("origin = 'replaced'").count() == 20
    assert scanned_rows[1] <= 1.5 * scanned_rows[0] < 25_000


def test_lookback_window_prunes_session_partitions(spark, medium_dir, tmp_path):
    daily_stats = upkeep.session_layout_job(spark, medium_dir, str(tmp_path))
    window_total = daily_stats.filter("day between '2024-11-01' and '2024-12-01'").agg(
        F.sum("row_count")
    )
    options = {"as_of": date(2024, 12, 1), "days_back": 30}
    sessions = open_sessions(spark, medium_dir, str(tmp_path), **options)
    assert count_scanned_rows(spark, sessions.toArrow) == window_total.first()[0]
    assert_same_rows(
        behavior.session_history(
            spark, medium_dir, layout_dir=str(tmp_path), **options
        ),
        behavior.session_history(spark, medium_dir, **options),
    )


def test_date_filter_prunes_earlier_orders_in_shop_layout(spark, medium_dir, tmp_path):
    upkeep.shop_layout_job(spark, medium_dir, str(tmp_path))
    recent_orders = (
        open_shop(spark, medium_dir, str(tmp_path))
        .orders()
        .filter("created_at >= '2024-12-01'")
    )
    assert count_scanned_rows(spark, recent_orders.toArrow) == recent_orders.count() > 0
    report = sales.weekly_activity(spark, medium_dir, layout_dir=str(tmp_path))
    assert not any("shop_orders" in path for path in report.inputFiles())
    assert_same_rows(report, sales.weekly_activity(spark, medium_dir))


def test_large_csv_export_is_split_into_multiple_partitions(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "64k"})
    lines = (f"{n},{n // 3},{n % 50},1\r\n" for n in range(30_000))
    header = "id,order_id,product_id,quantity\r\n"
    (tmp_path / "order_items.csv").write_text(header + "".join(lines))
    export = read_export(spark, str(tmp_path), "order_items", "csv")
    assert (
        export.rdd.getNumPartitions() >= 4
        and export.filter("reason is null").count() == 30_000
    )


def test_large_search_does_not_disable_limit_pushdown_for_small_searches(spark):
    documents = spark.range(3000).selectExpr(
        "id as order_id",
        "timestamp_seconds(id * 40) as created_at",
        "'Avalon' as country",
        "'Express' as order_type_label",
        "1.0 as total_amount",
    )
    searches = [(n, None, None, None, None, size) for n, size in enumerate([3, 1001])]
    hits = run_searches(documents, table(spark, "order_searches", searches))
    assert re.search(r"WindowGroupLimit.*, 3, Partial", get_physical_plan(hits))
    expected = [
        (n, rank, 3000 - rank)
        for n, *_, size in searches
        for rank in range(1, size + 1)
    ]
    assert (
        collect_sorted_rows(hits.select("search_id", "rank_no", "order_id")) == expected
    )


def test_gmv_by_country_uses_two_shuffles(spark, small_dir):
    plan = get_physical_plan(sales.gmv_by_country(spark, small_dir))
    assert len(re.findall(r"\bExchange", plan)) == 2


def test_weekly_activity_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, session_settings
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(sales.weekly_activity(spark, small_dir))
    assert "GreaterThanOrEqual(created_at,2024-01-01" in plan
    assert "ReadSchema: struct<id:bigint,price:decimal(10,2)>" in plan


def test_order_facets_does_not_collect_nested_items(spark, small_dir):
    assert "collect_list" not in get_physical_plan(
        orders.order_facets(spark, small_dir)
    )


def test_segment_shares_prunes_unused_behavior_metrics(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ranking, "materialize", spy := Mock(wraps=materialize))
    shares = segments.segment_shares(spark, small_dir)
    plan = "".join(
        map(executed_plan, [shares, *(call.args[0] for call in spy.call_args_list)])
    )
    assert (
        len(re.findall("FileScan.*searched_at", plan)) == 1
        and "search_query" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        behavior.user_preferences,
        segments.segment_top_queries,
        segments.users_in_segment,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(query(spark, small_dir))
    )


def test_user_filter_skips_most_rows_in_day_partition(spark, tmp_path):
    columns = "string(id % 100000) as user_id", "timestamp '2024-12-20' as searched_at"
    SessionTable(spark, str(tmp_path)).replace(
        spark.range(0, 400_000, 1, 1).selectExpr(*columns)
    )
    user_sessions = open_sessions(
        spark, "", str(tmp_path), date(2024, 12, 31), 30
    ).filter("user_id = '5'")
    assert user_sessions.count() == 4
    assert count_scanned_rows(spark, user_sessions.collect) <= 40_000

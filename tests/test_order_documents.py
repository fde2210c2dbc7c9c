from datetime import datetime
from decimal import Decimal

import pytest

from marketloom.operators.orders import search
from marketloom.operators.orders.documents import order_documents
from marketloom.operators.orders.sync import DocumentTable
from marketloom.plans import orders, orders_sql
from marketloom.sources.tables import read_shop
from tests.builders import failing_write, make_shop, table, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES

NEW_YEAR = datetime(2025, 1, 1)


def test_builds_order_document_with_all_fields(spark):
    shop = make_shop(
        spark,
        products=[(5, "mug", "75.25", 1)],
        shop_orders=[(9, 1, "2024-12-01 10:30:00.75", 1)],
        order_items=[(1, 9, 5, 2)],
    )
    total = Decimal("150.50")
    header = (9, 1, "s1", "Avalon", 1, "Standard", datetime(2024, 12, 1, 10, 30))
    item_fields = (total, 2, [(5, "mug", 2, Decimal("75.25"), total)])
    expected = (*header, *item_fields, NEW_YEAR, "Sunday", 10, "2024-12")
    assert collect_sorted_rows(order_documents(shop, NEW_YEAR)) == [expected]


def test_full_sync_overwrites_previous_sync(spark, small_dir, odd_dir, tmp_path):
    orders.order_resync_upsert(spark, small_dir, str(tmp_path))
    synced_df = orders.order_full_sync(spark, odd_dir, str(tmp_path))
    assert_same_rows(synced_df, run_sql(odd_dir, orders_sql.ORDER_DOCUMENTS))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/sync_status")) == [
        (15, 11, Decimal("73.3"))
    ]


def test_resync_handles_out_of_order_call_batches(spark, odd_dir, tmp_path):
    no_calls_dir = write_tables(
        tmp_path / "tables", **{**EDGE_CASE_TABLES, "order_calls": []}
    )
    orders.order_resync_upsert(spark, no_calls_dir, str(tmp_path))
    document_table = DocumentTable(spark, str(tmp_path))
    calls = EDGE_CASE_TABLES["order_calls"]
    for batch in (calls[:1], calls[2:], calls[1:2]):
        document_table.resync(
            read_shop(spark, odd_dir), table(spark, "order_calls", batch)
        )
    assert_same_rows(
        document_table.read(), run_sql(odd_dir, orders_sql.RESYNCED_DOCUMENTS)
    )


def test_failed_resync_preserves_data_and_rerun_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = orders.order_resync_upsert(spark, odd_dir, str(tmp_path))
    with failing_write("order_documents"):
        orders.order_resync_upsert(spark, odd_dir, str(tmp_path))
    assert_same_rows(DocumentTable(spark, str(tmp_path)).read(), first_run_df)
    assert_same_rows(
        orders.order_resync_upsert(spark, odd_dir, str(tmp_path)), first_run_df
    )
    assert [
        row[0]
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unsynced_ids"))
    ] == [13, 777]


@pytest.mark.parametrize(
    ("sync_job", "queries"),
    [
        (orders.order_resync_upsert, ["sync_status", "sync_gaps", "lookup_orders"]),
        (
            orders.order_full_sync,
            ["search_orders", "recent_orders", "top_products_by_country"],
        ),
    ],
)
def test_query_results_match_for_stored_and_derived_documents(
    spark, odd_dir, tmp_path, sync_job, queries
):
    sync_job(spark, odd_dir, str(tmp_path))
    for query in (getattr(orders, name) for name in queries):
        assert_same_rows(query(spark, odd_dir, str(tmp_path)), query(spark, odd_dir))


def test_missing_document_table_raises(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        orders.order_kpis(spark, odd_dir, str(tmp_path))


def test_recent_orders_applies_filter_and_size(spark, odd_dir):
    recent_orders_df = orders.recent_orders(
        spark, odd_dir, where="hour_of_day = 9", size=1
    )
    assert collect_sorted_rows(recent_orders_df.select("rank_no", "order_id")) == [
        (1, 11)
    ]


def test_find_orders_applies_zero_bound_and_ignores_empty_string_filter(spark, odd_dir):
    def collect_hits(**filters):
        hits_df = orders.find_orders(spark, odd_dir, size=1, **filters)
        return collect_sorted_rows(hits_df.select("order_id", "total_matches"))

    assert collect_hits(country="", max_amount=Decimal(0)) == [(9, 2)]
    assert collect_hits(
        country="Avalon", order_type_label="Premium", min_amount=Decimal(-100)
    ) == [(3, 1)]
    assert collect_hits(country="Nowhere") == [(None, 0)]
    count_only_df = orders.find_orders(spark, odd_dir, max_amount=Decimal(0), size=0)
    assert collect_sorted_rows(count_only_df.select("rank_no", "total_matches")) == [
        (0, 2)
    ]


def test_pagination_splits_tied_timestamps_across_pages(spark):
    documents_df = spark.range(25).selectExpr(
        "id as order_id",
        "timestamp_seconds(id div 20) as created_at",
        "0 as total_amount",
    )
    pages_df = search.paginate_orders(documents_df, page_size=10)
    sorted_rows = collect_sorted_rows(
        pages_df.select("page_no", "page_position", "order_id")
    )
    assert [row[2] for row in sorted_rows] == [*range(20, 25), *range(20)]
    assert [row[:2] for row in sorted_rows] == [
        (i // 10 + 1, i % 10 + 1) for i in range(25)
    ]


def test_hour_facet_breaks_ties_numerically(spark):
    documents_df = spark.range(24).selectExpr(
        "'Avalon' as country", "'Express' as order_type_label", "id as hour_of_day"
    )
    hour_facet_df = (
        search.order_facets(documents_df)
        .filter("facet = 'hour'")
        .select("rank_no", "bucket")
    )
    assert collect_sorted_rows(hour_facet_df) == [
        (hour + 1, str(hour)) for hour in range(10)
    ]

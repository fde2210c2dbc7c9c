from datetime import datetime
from decimal import Decimal

from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.sync import DocumentTable
from marketloom.plans import orders, orders_sql
from marketloom.plans.defaults import REPAIR_TIME, RUN_TIME
from marketloom.sources.files import read_last_run
from marketloom.streaming.orders_sql import SERVED_DOCUMENTS
from tests.builders import failing_write, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES

# Reference SQL for each service output, querying the served documents instead of the synced ones.
REFERENCE_SQL = {
    "search_hits": orders_sql.SEARCH_ORDERS.replace(
        orders_sql.ORDER_DOCUMENTS, SERVED_DOCUMENTS
    ),
    "order_kpis": orders_sql.ORDER_KPIS.replace(
        orders_sql.ORDER_DOCUMENTS, SERVED_DOCUMENTS
    ),
    "order_facets": orders_sql.ORDER_FACETS.replace(
        orders_sql.ORDER_DOCUMENTS, SERVED_DOCUMENTS
    ),
    "lookups": orders_sql.after_intake_sql(
        orders_sql.LOOKUP_ORDERS.replace(
            orders_sql.RESYNCED_DOCUMENTS, SERVED_DOCUMENTS
        )
    ),
}


def assert_outputs_match_sql(spark, data_dir, out_dir):
    documents_df = orders.order_service_job(spark, data_dir, str(out_dir))
    assert_same_rows(
        documents_df.drop("synced_at"), run_sql(data_dir, SERVED_DOCUMENTS)
    )
    sync_times_df = (
        documents_df.filter("request_id is null").select("synced_at").distinct()
    )
    assert set(collect_sorted_rows(sync_times_df)) <= {(RUN_TIME,)}
    for name, statement in REFERENCE_SQL.items():
        assert_same_rows(
            read_last_run(spark, out_dir, name), run_sql(data_dir, statement)
        )


def test_service_outputs_include_synced_and_accepted_orders(
    spark, medium_dir, tmp_path
):
    assert_outputs_match_sql(spark, medium_dir, tmp_path)


def test_service_handles_empty_tables(spark, empty_dir, tmp_path):
    assert_outputs_match_sql(spark, empty_dir, tmp_path)


def test_outputs_are_unaffected_by_out_of_order_batches_failure_and_rerun(
    spark, odd_dir, tmp_path
):
    later_requests = [
        request for request in EDGE_CASE_TABLES["order_requests"] if request[0] >= 5
    ]
    first_batch_dir = write_tables(
        tmp_path / "first", **{**EDGE_CASE_TABLES, "order_requests": later_requests}
    )
    orders.order_service_job(spark, first_batch_dir, str(tmp_path))
    with failing_write("orders"):
        orders.order_service_job(spark, odd_dir, str(tmp_path))
    assert_outputs_match_sql(spark, odd_dir, tmp_path)
    rejections_df = OrderBook(spark, str(tmp_path)).rejections.read()
    assert [row[0] for row in collect_sorted_rows(rejections_df)] == [6, *range(8, 16)]


def test_full_sync_drops_ingested_documents_and_next_intake_restores_them(
    spark, odd_dir, tmp_path
):
    out_dir = str(tmp_path)
    orders.order_intake_job(spark, odd_dir, out_dir)
    synced_df = orders.order_full_sync(spark, odd_dir, out_dir)
    assert_same_rows(synced_df, run_sql(odd_dir, orders_sql.ORDER_DOCUMENTS))
    merged_df = orders.order_intake_job(spark, odd_dir, out_dir)
    assert_same_rows(merged_df, run_sql(odd_dir, orders_sql.MERGED_ORDERS))
    restored_df = DocumentTable(spark, out_dir).read_with_requests().drop("synced_at")
    assert_same_rows(restored_df, run_sql(odd_dir, SERVED_DOCUMENTS))

    resynced_df = orders.order_resync_upsert(spark, odd_dir, out_dir).filter(
        "order_id = 2"
    )
    assert collect_sorted_rows(resynced_df.select("total_items", "synced_at")) == [
        (4, datetime(2024, 11, 15, 10))
    ]


def test_reconciliation_repairs_only_mismatched_documents_after_failure(
    spark, odd_dir, tmp_path
):
    changed_tables = {
        "products": [
            (70, "Rug", "0.01", 7) if p[0] == 70 else p
            for p in EDGE_CASE_TABLES["products"]
        ],
        "shop_orders": [(1, 2, "2024-01-01", 1), *EDGE_CASE_TABLES["shop_orders"][2:]],
        "order_items": [*EDGE_CASE_TABLES["order_items"], (99, 13, 10, 3)],
    }
    data_dir = write_tables(
        tmp_path / "later", **{**EDGE_CASE_TABLES, **changed_tables}
    )
    out_dir = str(tmp_path)
    original_rows = collect_sorted_rows(orders.order_full_sync(spark, odd_dir, out_dir))
    with failing_write("order_documents"):
        orders.order_reconciliation_job(spark, data_dir, out_dir)
    assert collect_sorted_rows(DocumentTable(spark, out_dir).read()) == original_rows

    changed_columns = [
        "created_at",
        "day_of_week",
        "hour_of_day",
        "month",
        "order_type",
        "order_type_label",
    ]
    assert collect_sorted_rows(
        orders.order_reconciliation_job(spark, data_dir, out_dir)
    ) == [
        (1, "stale", changed_columns, 30, 30),
        (2, "orphaned", [], Decimal("199.99"), None),
        (11, "stale", ["items"], Decimal("0.01"), Decimal("0.01")),
        (12, "stale", ["items"], Decimal("0.02"), Decimal("0.02")),
        (13, "missing", [], None, 45),
    ]
    repaired_df = DocumentTable(spark, out_dir).read()
    expected = run_sql(data_dir, orders_sql.ORDER_DOCUMENTS).drop_columns("synced_at")
    assert_same_rows(repaired_df.drop("synced_at"), expected)
    for order_id, synced_at in collect_sorted_rows(
        repaired_df.select("order_id", "synced_at")
    ):
        assert synced_at == (REPAIR_TIME if order_id in (1, 11, 12, 13) else RUN_TIME)
    assert orders.order_reconciliation_job(spark, data_dir, out_dir).isEmpty()
    findings_per_run_df = (
        spark.read.parquet(f"{out_dir}/findings").groupBy("run").count()
    )
    assert collect_sorted_rows(findings_per_run_df) == [(1, 5), (2, 5)]


def test_reconciliation_uses_orders_stored_by_intake_as_source_of_truth(
    spark, odd_dir, tmp_path
):
    out_dir = str(tmp_path)
    orders.order_intake_job(spark, odd_dir, out_dir)
    orders.order_full_sync(spark, odd_dir, out_dir)
    catalog = {
        name: EDGE_CASE_TABLES[name] for name in ("countries", "stores", "products")
    }
    findings_df = orders.order_reconciliation_job(
        spark, write_tables(tmp_path, **catalog), out_dir
    )
    assert collect_sorted_rows(findings_df.select("order_id", "finding")) == [
        (2, "orphaned"),
        (100, "missing"),
        (101, "missing"),
        (500, "missing"),
        (2**40, "stale"),
    ]
    expected = run_sql(odd_dir, orders_sql.after_intake_sql(orders_sql.ORDER_DOCUMENTS))
    repaired_df = DocumentTable(spark, out_dir).read()
    assert_same_rows(repaired_df.drop("synced_at"), expected.drop_columns("synced_at"))

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketloom.operators.orders.book import OrderBook
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.tables import read_shop
from marketloom.streaming import activity, activity_sql, orders, orders_sql
from tests.builders import failing_write, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES

# Maps each stream to (source table, last table written per micro-batch, expected result SQL).
STREAMS = {
    orders.stream_order_intake: (
        "order_requests",
        "orders",
        orders_sql.REQUEST_DOCUMENTS,
    ),
    orders.stream_order_analytics: (
        "order_requests",
        "counted_orders",
        orders_sql.ORDER_ANALYTICS,
    ),
    orders.stream_intake_monitor: (
        "order_requests",
        "seen_requests",
        orders_sql.REQUEST_COUNTS,
    ),
    orders.stream_order_resync: (
        "order_calls",
        "unsynced_ids",
        orders_sql.CALLED_DOCUMENTS,
    ),
    activity.stream_store_retention: (
        "shop_orders",
        "store_activity",
        activity_sql.STORE_ACTIVITY,
    ),
    activity.stream_user_metrics: (
        "user_sessions",
        "user_metrics",
        activity_sql.USER_METRICS,
    ),
    activity.stream_segment_counts: (
        "segment_labels",
        "memberships",
        activity_sql.SEGMENT_COUNTS,
    ),
}

parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


def assert_final_result(result, data_dir, stream):
    if stream is orders.stream_order_intake:
        assert result.filter("synced_at is null").isEmpty()
        result = result.drop("synced_at")
    assert_same_rows(result, run_sql(data_dir, STREAMS[stream][2]))


@parametrize_streams
@pytest.mark.parametrize("tables", ["medium_dir", "empty_dir"])
def test_stream_result_matches_batch_result(spark, request, stream, tables):
    data_dir = request.getfixturevalue(tables)
    assert_final_result(stream(spark, data_dir), data_dir, stream)


@parametrize_streams
def test_result_is_unaffected_by_arrival_order_batching_and_crash_recovery(
    spark, tmp_path, stream
):
    source, last_written_table, _ = STREAMS[stream]
    rows = random.Random(5).sample(
        EDGE_CASE_TABLES[source], len(EDGE_CASE_TABLES[source])
    )
    data_dir = write_tables(
        tmp_path / "tables", **{**EDGE_CASE_TABLES, source: rows[0::3]}
    )
    output_dir = str(tmp_path / "out")
    assert_final_result(stream(spark, data_dir, output_dir), data_dir, stream)

    write_tables(data_dir, **{source: rows[1::3]})
    write_tables(data_dir, **{source: rows[2::3]})
    with failing_write(last_written_table):
        stream(spark, data_dir, output_dir, files_per_batch=1)
    assert_final_result(
        stream(spark, data_dir, output_dir, files_per_batch=1), data_dir, stream
    )


def test_order_correction_retracts_previous_version_from_aggregates(spark, tmp_path):
    correction, original = EDGE_CASE_TABLES["order_requests"][:2]
    data_dir = write_tables(
        tmp_path / "tables", **{**EDGE_CASE_TABLES, "order_requests": [original]}
    )
    orders.stream_order_analytics(spark, data_dir, str(tmp_path))
    write_tables(data_dir, order_requests=[correction, original])
    totals = orders.stream_order_analytics(spark, data_dir, str(tmp_path))
    buckets = [
        ("all", "all"),
        ("country", "Avalon"),
        ("hour", "8"),
        ("order_type", "Premium"),
    ]
    assert collect_sorted_rows(totals) == [(*bucket, 1, 150, 150) for bucket in buckets]


def test_order_intake_is_idempotent_on_redelivery(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", **EDGE_CASE_TABLES)
    write_tables(data_dir, order_requests=EDGE_CASE_TABLES["order_requests"])
    documents = orders.stream_order_intake(
        spark, data_dir, str(tmp_path), files_per_batch=1
    )
    repository = OrderBook(spark, str(tmp_path))
    assert [row[0] for row in collect_sorted_rows(repository.rejections.read())] == [
        6,
        *range(8, 16),
    ]
    columns = ("order_id", "request_id", "total_items", "total_amount")
    stored_orders = repository.summary(read_shop(spark, data_dir))
    assert_same_rows(stored_orders.select(*columns), documents.select(*columns))


def test_resync_records_requested_ids_without_a_document(spark, odd_dir, tmp_path):
    orders.stream_order_resync(spark, odd_dir, str(tmp_path))
    unsynced = KeyedTable(
        spark, f"{tmp_path}/unsynced_ids", orders.UNSYNCED_ID, ["order_id"]
    )
    assert [row[0] for row in collect_sorted_rows(unsynced.read())] == [13, 777]


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    label_rows = EDGE_CASE_TABLES["segment_labels"]
    data_dir = write_tables(tmp_path / "tables", segment_labels=label_rows[:4])
    activity.stream_segment_counts(spark, data_dir, str(tmp_path))
    write_tables(data_dir, segment_labels=label_rows[4:])
    os.utime(f"{data_dir}/segment_labels.parquet/part-001.parquet", (1e9, 1e9))
    counts = activity.stream_segment_counts(spark, data_dir, str(tmp_path))
    assert_final_result(counts, data_dir, activity.stream_segment_counts)


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="segment_labels"):
        activity.stream_segment_counts(spark, str(tmp_path))


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    label_rows = EDGE_CASE_TABLES["segment_labels"]
    data_dir = write_tables(tmp_path / "tables", segment_labels=label_rows[:4])
    write_tables(tmp_path / "staging", segment_labels=label_rows[4:])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / "stream_progress" / "commits" / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        args = (spark, data_dir, str(tmp_path))
        future = pool.submit(activity.stream_segment_counts, *args, poll_seconds=1)
        try:
            wait_for_batch(0)
            (staged_file,) = (tmp_path / "staging").rglob("part-*")
            (
                tmp_path / "tables" / "segment_labels.parquet" / "late.parquet"
            ).hardlink_to(staged_file)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_final_result(future.result(), data_dir, activity.stream_segment_counts)

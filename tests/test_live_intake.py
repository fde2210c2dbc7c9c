import pytest

from marketloom.plans import upkeep
from marketloom.streaming import orders, orders_sql
from marketloom.streaming.live_intake import LiveIntake
from tests.builders import failing_write, table, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_tables import make_request_body

OLD_SHOP = {
    "countries": [(1, "Avalon", "2023-01-01")],
    "stores": [(1, "first", "2023-01-01", 1)],
    "products": [(10, "kettle", "10.00", 1), (11, "lamp", "1.00", 1)],
    "shop_orders": [],
    "order_items": [],
}
NEW_SHOP = {
    **OLD_SHOP,
    "stores": [*OLD_SHOP["stores"], (2, "second", "2025-01-02", 1)],
    "products": [(10, "kettle", "12.00", 1), (20, "rug", "7.00", 2)],
}

EARLY_REQUESTS = [
    (1, 100, "2025-01-01", make_request_body(1, (10, 2))),
    (2, 101, "2025-01-01", make_request_body(2, (20, 1))),
    (3, 102, "2025-01-01", make_request_body(1, (11, 1))),
]
LATE_REQUESTS = [
    (4, 102, "2025-01-03", make_request_body(1, (10, 2))),
    (5, 103, "2025-01-03", make_request_body(2, (20, 1))),
    (6, 100, "2025-01-03", make_request_body(1, (11, 1))),
]
EXPECTED_OUTCOMES = [
    (1, 100, None, 20, True),
    (2, 101, "unknown_store", None, False),
    (3, 102, None, 1, False),
    (4, 102, None, 24, True),
    (5, 103, None, 7, True),
    (6, 100, "unknown_product", None, False),
]


def assert_outcomes_unchanged(live_intake):
    assert collect_sorted_rows(live_intake.outcomes()) == EXPECTED_OUTCOMES
    documents_df = live_intake.book.documents.read().select("order_id", "total_amount")
    assert collect_sorted_rows(documents_df) == [(100, 20), (102, 24), (103, 7)]
    assert collect_sorted_rows(live_intake.book.lines.read().drop("id")) == [
        (100, 10, 2),
        (102, 10, 2),
        (103, 20, 1),
    ]
    assert [
        row[0] for row in collect_sorted_rows(live_intake.book.rejections.read())
    ] == [2, 6]


def test_running_stream_picks_up_catalog_changes_without_revalidating_requests(
    spark, tmp_path
):
    shop_dir = f"{tmp_path}/shop"
    data_dir = write_tables(tmp_path, order_requests=EARLY_REQUESTS)
    upkeep.shop_store_job(spark, write_tables(tmp_path / "old", **OLD_SHOP), shop_dir)
    live_intake = LiveIntake(spark, data_dir, f"{tmp_path}/out", shop_dir)
    query = live_intake.start(poll_seconds=0)
    try:
        query.processAllAvailable()
        upkeep.shop_store_job(
            spark, write_tables(tmp_path / "new", **NEW_SHOP), shop_dir
        )
        second_batch_df = table(
            spark, "order_requests", LATE_REQUESTS + EARLY_REQUESTS
        ).coalesce(1)
        second_batch_df.write.mode("append").parquet(
            f"{data_dir}/order_requests.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_outcomes_unchanged(live_intake)


def test_failed_batch_resumes_with_original_prices(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_requests=EARLY_REQUESTS, **OLD_SHOP)
    out_dir = f"{tmp_path}/out"
    with failing_write("order_documents"):
        orders.stream_live_catalog_intake(spark, data_dir, out_dir)
    upkeep.shop_store_job(
        spark, write_tables(tmp_path / "new", **NEW_SHOP), f"{tmp_path}/shop"
    )
    write_tables(tmp_path, order_requests=LATE_REQUESTS)
    orders.stream_live_catalog_intake(
        spark, data_dir, out_dir, shop_dir=f"{tmp_path}/shop"
    )
    assert_outcomes_unchanged(LiveIntake(spark, data_dir, out_dir))


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_stream_outcomes_match_batch_with_static_catalog(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    outcomes_df = orders.stream_live_catalog_intake(spark, data_dir)
    assert_same_rows(outcomes_df, run_sql(data_dir, orders_sql.REQUEST_OUTCOMES))

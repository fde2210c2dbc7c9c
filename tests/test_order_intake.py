from datetime import date
from decimal import Decimal

import pytest

from marketloom.operators.orders import intake
from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.sync import DocumentTable
from marketloom.plans import orders, orders_sql
from marketloom.plans.defaults import RUN_TIME
from marketloom.sources.tables import read_shop
from marketloom.streaming.orders_sql import REQUEST_DOCUMENTS
from tests.builders import failing_write, table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_tables import make_request_body

ACCEPTED = (None, None)
MALFORMED = ("malformed_body", None)

# Synthetic request bodies, many deliberately invalid, mapped to (rejection reason, item position).
EXPECTED_VALIDATION_RESULTS = {
    "": MALFORMED,
    "null": MALFORMED,
    "[]": MALFORMED,
    f"[{make_request_body(1)}]": MALFORMED,
    make_request_body(1) + " x": MALFORMED,
    make_request_body(1) + make_request_body(1): MALFORMED,
    make_request_body(1) + ", 5": MALFORMED,
    make_request_body(1) + ", 5]": MALFORMED,
    "{'store_id': 1, 'items': []}": MALFORMED,
    '{"store_id": 1, "items": [],}': MALFORMED,
    '{"store_id": 01, "items": []}': MALFORMED,
    make_request_body(1, note=float("nan")): MALFORMED,
    make_request_body("1"): MALFORMED,
    make_request_body(1.0): MALFORMED,
    make_request_body(True): MALFORMED,
    make_request_body(2**63): MALFORMED,
    make_request_body(1, type=2**31): MALFORMED,
    make_request_body(1, type="2"): MALFORMED,
    make_request_body(1, items={}): MALFORMED,
    make_request_body(1, items="[]"): MALFORMED,
    make_request_body(1, items=[7]): MALFORMED,
    make_request_body(1, items=[None]): MALFORMED,
    make_request_body(None, (999, 1), ("10", 1)): MALFORMED,
    "{}": ("missing_store_id", None),
    '{"STORE_ID": 1, "items": []}': ("missing_store_id", None),
    '{"store_id": 1, "store_id": null, "items": []}': ("missing_store_id", None),
    '{"store_id": 404}': ("missing_items", None),
    make_request_body(2**63 - 1): ("unknown_store", None),
    make_request_body(4, (None, 1)): ("unknown_store", None),
    make_request_body(1, items=[{}]): ("missing_item_field", 1),
    make_request_body(1, (10, 1), (999, None)): ("missing_item_field", 2),
    make_request_body(1, (20, "two"), (None, 1)): ("unknown_product", 1),
    make_request_body(1, (10, 1), (10, "two")): ("bad_quantity", 2),
    make_request_body(1, (10, 1), (11, 1), (11, 1), (10, 1), (20, 1)): (
        "repeated_product",
        3,
    ),
    f" \n{make_request_body(1, type=None)}\r\n": ACCEPTED,
    make_request_body(
        1, type=-(2**31), note={"deep": [1, {"a": "x" * 70_000}]}
    ): ACCEPTED,
    '{"store_id": "main", "items": 3, "store_id": 1, "items": []}': ACCEPTED,
}

VALID_QUANTITIES = {
    "2.7": 2,
    "-2.7": -2,
    "0.5": 0,
    "1e2": 100,
    "2147483647.9": 2**31 - 1,
    "-2147483648": -(2**31),
    '" +007 "': 7,
    '"-0"': 0,
}
INVALID_QUANTITIES = (
    *(
        "2147483648",
        "1e400",
        "123456789012345678901234567890",
        "true",
        "[1]",
        '{"n": 1}',
    ),
    *('""', '"2.0"', '"1e2"', '"1_0"', '"+ 2"', '"2\\n"', '"\\u0663"', '"2147483648"'),
)


def validate_request_bodies(spark, data_dir, bodies):
    rows = [(i, i, "2025-01-01", body) for i, body in enumerate(bodies)]
    return intake.validate_requests(
        table(spark, "order_requests", rows), read_shop(spark, data_dir)
    )


def test_validation_reports_first_error_per_request(spark, odd_dir):
    results = collect_sorted_rows(
        intake.verdicts(
            validate_request_bodies(spark, odd_dir, EXPECTED_VALIDATION_RESULTS)
        )
    )
    assert (
        dict(zip(EXPECTED_VALIDATION_RESULTS, (row[3:] for row in results)))
        == EXPECTED_VALIDATION_RESULTS
    )


def test_quantities_are_truncated_or_rejected(spark, odd_dir):
    literals = [*VALID_QUANTITIES, *INVALID_QUANTITIES]
    validated_df = validate_request_bodies(
        spark,
        odd_dir,
        [
            make_request_body(1, (10, "?")).replace('"?"', literal)
            for literal in literals
        ],
    )
    results = collect_sorted_rows(
        validated_df.select("request_id", "reason", "total_items")
    )
    actual = {
        literal: reason or quantity
        for literal, (_, reason, quantity) in zip(literals, results)
    }
    assert actual == {
        **VALID_QUANTITIES,
        **dict.fromkeys(INVALID_QUANTITIES, "bad_quantity"),
    }


def test_price_in_request_body_is_ignored(spark, odd_dir):
    items = [
        {"product_id": 11, "quantity": 2, "price": 0.01},
        {"product_id": 10, "quantity": -1},
    ]
    lines_df = intake.get_priced_request_lines(
        validate_request_bodies(spark, odd_dir, [make_request_body(1, items=items)])
    )
    assert collect_sorted_rows(
        lines_df.select("item_position", "line_total", "request_total")
    ) == [
        (1, Decimal("99.98"), Decimal("84.98")),
        (2, Decimal("-15.00"), Decimal("84.98")),
    ]


@pytest.mark.parametrize("stop_at", ["order_documents", "orders", "rejections"])
def test_intake_rerun_completes_all_tables_after_write_failure(
    spark, odd_dir, tmp_path, stop_at
):
    repository = OrderBook(spark, str(tmp_path))
    repository.open_with(read_shop(spark, odd_dir), RUN_TIME)
    with failing_write(stop_at):
        orders.order_intake_job(spark, odd_dir, str(tmp_path))
    merged_df = orders.order_intake_job(spark, odd_dir, str(tmp_path))

    assert_same_rows(merged_df, run_sql(odd_dir, orders_sql.MERGED_ORDERS))
    ingested_df = repository.documents.taken_in().drop("synced_at")
    assert_same_rows(ingested_df, run_sql(odd_dir, REQUEST_DOCUMENTS))
    assert [row[0] for row in collect_sorted_rows(repository.receipts.read())] == [
        1,
        2,
        3,
        4,
        5,
        7,
        16,
    ]
    rejections = collect_sorted_rows(
        repository.rejections.read().select("request_id", "body", "reason")
    )
    assert [row[0] for row in rejections] == [6, *range(8, 16)]
    assert (13, '{"items": []}', "missing_store_id") in rejections
    lines = collect_sorted_rows(repository.lines.read())
    assert len({line[0] for line in lines}) == len(lines) and not any(
        None in line for line in lines
    )


def test_search_includes_synced_and_ingested_orders(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path)
    columns = "order_id", "total_amount"
    expected = dict(
        collect_sorted_rows(
            orders.order_full_sync(spark, odd_dir, out_dir).select(*columns)
        )
    )
    expected |= dict(
        collect_sorted_rows(run_sql(odd_dir, REQUEST_DOCUMENTS).select(columns))
    )
    backing_table = DocumentTable(spark, out_dir).table
    steps = [
        lambda: orders.order_intake_job(spark, odd_dir, out_dir),
        lambda: backing_table._merge(backing_table._live_folders()),
    ]
    for step in steps:
        step()
        hits_df = orders.find_orders(spark, odd_dir, out_dir, size=100)
        assert collect_sorted_rows(hits_df.select(*columns)) == sorted(expected.items())
    kpis = orders.order_kpis(spark, odd_dir, out_dir).first()
    assert kpis[:2] == (len(expected), sum(expected.values()))
    lookups_df = orders.lookup_orders(spark, odd_dir, out_dir).filter(
        "source = 'documents'"
    )
    assert (
        dict(collect_sorted_rows(lookups_df.select(*columns))).items()
        <= expected.items()
    )


@pytest.mark.parametrize("stop_at", ["order_documents", "orders"])
def test_monthly_refresh_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, tmp_path, stop_at
):
    OrderBook(spark, str(tmp_path)).open_with(read_shop(spark, odd_dir), RUN_TIME)
    with failing_write(stop_at):
        orders.monthly_trends_refresh(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        trends_df = orders.monthly_trends_refresh(spark, odd_dir, str(tmp_path))
        assert_same_rows(trends_df, run_sql(odd_dir, orders_sql.REFRESHED_MONTHS))


def test_only_months_that_gain_or_lose_orders_are_rewritten(spark, odd_dir, tmp_path):
    trends_df = orders.monthly_trends_refresh(spark, odd_dir, str(tmp_path))
    changes_df = spark.read.parquet(f"{tmp_path}/monthly_trends/*-changes").select(
        "month"
    )
    assert collect_sorted_rows(changes_df) == [
        (date(2024, 1, 1),),
        (date(2024, 7, 1),),
        (date(2025, 1, 1),),
    ]
    assert trends_df.filter("month = '2024-07-01'").isEmpty()

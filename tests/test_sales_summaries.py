from functools import partial

import pytest

from marketloom.operators import sales
from marketloom.sources.tables import Shop, read_shop
from marketloom.streaming import orders_sql
from marketloom.streaming.orders import sales_reprice_job, stream_sales_summaries
from marketloom.streaming.sales_summaries import SUMMARIES, SalesSummaries
from tests.builders import (
    failing_write,
    make_shop,
    table,
    override_columns,
    write_tables,
)
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
)
from tests.odd_tables import EDGE_CASE_TABLES, make_request_body

REFERENCE_SQL = {
    "country_summary": orders_sql.COUNTRIES_AFTER_INTAKE,
    "store_performance": orders_sql.STORES_AFTER_INTAKE,
    "monthly_trends": orders_sql.MONTHS_AFTER_INTAKE,
}


def assert_matches_full_recompute(spark, data_dir, out_dir):
    for name, read_summary in SUMMARIES.items():
        summary_df = read_summary(SalesSummaries(spark, out_dir))
        assert not any(
            "/orders/" in path or "/lines/" in path for path in summary_df.inputFiles()
        )
        assert_same_rows(summary_df, run_sql(data_dir, REFERENCE_SQL[name]))


@pytest.mark.parametrize("tables", ["medium_dir", "empty_dir"])
def test_incremental_summaries_match_full_recompute(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    stream_sales_summaries(spark, data_dir, str(tmp_path))
    assert_matches_full_recompute(spark, data_dir, str(tmp_path))


def test_summaries_stay_correct_after_late_updates_and_write_failures(spark, tmp_path):
    requests = EDGE_CASE_TABLES["order_requests"]
    out_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "tables", **{**EDGE_CASE_TABLES, "order_requests": requests[0::2]}
    )
    with failing_write("sales_of_sellers"):
        stream_sales_summaries(spark, data_dir, out_dir)

    # One update adds lines to an empty order and changes its month; the other removes a country's only sale.
    add_lines_request = (30, 13, "2025-02-01", make_request_body(2, (20, 1)))
    clear_lines_request = (31, 5, "2025-02-01", make_request_body(3))
    write_tables(data_dir, order_requests=requests[1::2])
    stream_sales_summaries(spark, data_dir, out_dir)
    write_tables(data_dir, order_requests=[add_lines_request, clear_lines_request])
    with failing_write("orders"):
        stream_sales_summaries(spark, data_dir, out_dir)
    country_summary_df = stream_sales_summaries(
        spark, data_dir, out_dir, summary="country_summary"
    )
    assert collect_sorted_rows(country_summary_df.select("country_id")) == [
        (1,),
        (2,),
        (4,),
    ]
    assert_matches_full_recompute(spark, data_dir, out_dir)


def test_incremental_batch_avoids_full_table_scan(spark, tmp_path):
    ids_df = spark.range(200_000)
    created_at_expr = "timestamp '2024-05-05' as created_at"
    price_expr = "cast(2 as decimal(10,2)) as price"
    shop = Shop.of(
        countries=table(spark, "countries", [(1, "Avalon", "2023-01-01")]),
        stores=ids_df.selectExpr(
            "id", "string(id) slug", created_at_expr, "1 country_id"
        ),
        products=ids_df.selectExpr("id", "'p' slug", price_expr, "id store_id"),
        shop_orders=ids_df.selectExpr(
            "id", "1 order_type", created_at_expr, "id store_id"
        ),
        order_items=ids_df.selectExpr(
            "id", "id order_id", "id product_id", "1 quantity"
        ),
    )
    summaries = SalesSummaries(spark, str(tmp_path))
    summaries.open_with(shop)

    def ingest_updates(batch_id):
        ids = range(batch_id, 200_000, 17_000)
        rows = [(i, i, "2025-01-01", make_request_body(i, (i, 3))) for i in ids]
        summaries.take_in(table(spark, "order_requests", rows), batch_id)

    # The first batch also does a one-time lookup of the max line ID, so measure the second.
    ingest_updates(0)
    assert count_scanned_rows(spark, partial(ingest_updates, 1)) < 60_000
    revenue_df = summaries.monthly_trends().select("active_stores", "monthly_revenue")
    assert collect_sorted_rows(revenue_df) == [(24, 144), (199_976, 399_952)]


def assert_summaries_match_shop(summaries, shop):
    for name, read_summary in SUMMARIES.items():
        assert_same_rows(read_summary(summaries), getattr(sales, name)(shop))


def test_summaries_reflect_price_store_and_country_changes(spark, small_dir, tmp_path):
    new_shop = read_shop(spark, small_dir)
    old_shop = override_columns(
        new_shop, "countries", country_name="upper(country_name)"
    )
    old_shop = override_columns(
        old_shop,
        "stores",
        id="if(id % 7 = 0, -id, id)",
        country_id="if(id % 3 = 0, 1, country_id)",
    )
    old_shop = override_columns(
        old_shop,
        "products",
        id="if(id % 11 = 0, -id, id)",
        price="if(id % 5 = 0, 1.23, price)",
        store_id="if(id % 13 = 0, store_id + 1, store_id)",
    )
    summaries = SalesSummaries(spark, str(tmp_path))
    summaries.open_with(old_shop)
    sales_reprice_job(spark, small_dir, str(tmp_path))
    assert_summaries_match_shop(summaries, new_shop)
    summaries.follow(old_shop)
    assert_summaries_match_shop(summaries, old_shop)


def test_batches_and_catalog_changes_apply_exactly_once_despite_failures(
    spark, tmp_path
):
    order_tables = {
        "shop_orders": [(1, 1, "2024-03-01", 1)],
        "order_items": [(1, 1, 1, 1), (2, 1, 2, 1)],
    }
    old_shop = make_shop(
        spark, products=[(1, "pot", "2.00", 1), (2, "pan", "5.00", 1)], **order_tables
    )
    new_shop = make_shop(
        spark, products=[(1, "pot", "3.00", 1), (3, "lid", "7.00", 1)], **order_tables
    )
    rows = [(n, 10 + n, "2025-01-01", make_request_body(1, (n, 10))) for n in (1, 2, 3)]
    requests_df = table(spark, "order_requests", rows)
    summaries = SalesSummaries(spark, str(tmp_path))
    summaries.open_with(old_shop)
    with failing_write("orders"):
        summaries.take_in(requests_df, 0)
    with pytest.raises(RuntimeError, match="stopped in batch 0"):
        summaries.follow(new_shop)
    summaries.take_in(requests_df, 0)
    for failing_table in ("sales_of_sellers", "products"):
        with failing_write(failing_table):
            summaries.follow(new_shop)

    # The three replayed requests keep their original outcomes; only the fourth sees the new product.
    second_batch_df = table(
        spark,
        "order_requests",
        [*rows, (4, 14, "2025-01-02", make_request_body(1, (3, 1)))],
    )
    summaries.take_in(second_batch_df, 1)
    assert collect_sorted_rows(summaries.book.receipts.read().select("request_id")) == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(
        summaries.book.rejections.read().select("request_id")
    ) == [(3,)]
    assert collect_sorted_rows(
        summaries.store_performance().select("gmv", "total_orders")
    ) == [(40, 3)]
    assert_summaries_match_shop(summaries, summaries.book.as_shop(new_shop))


def test_price_change_scans_only_affected_orders(spark, tmp_path):
    ids_df = spark.range(200_000)
    created_at_expr = "timestamp '2024-05-05' as created_at"
    product_id_expr = "if(id % 50000 = 0, 1, 2) as product_id"
    shop = make_shop(
        spark, products=[(1, "pot", "2.00", 1), (2, "pan", "1.00", 1)]
    ).replacing(
        shop_orders=ids_df.selectExpr(
            "id", "1 order_type", created_at_expr, "1 store_id"
        ),
        order_items=ids_df.selectExpr(
            "id", "id order_id", product_id_expr, "1 quantity"
        ),
    )
    summaries = SalesSummaries(spark, str(tmp_path))
    summaries.open_with(shop)
    summaries.book.shop.index_references()
    repriced_shop = override_columns(shop, "products", price="if(id = 1, 11.00, price)")
    assert count_scanned_rows(spark, partial(summaries.follow, repriced_shop)) < 10_000
    assert collect_sorted_rows(summaries.country_summary().select("gmv")) == [
        (200_040,)
    ]


def test_unknown_summary_name_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="monthly_trends"):
        stream_sales_summaries(spark, str(tmp_path), summary="weekly")

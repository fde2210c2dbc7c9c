"""Test that catalog changes sync to documents at a cost proportional to the affected orders."""

import pytest
from pyspark.sql.functions import expr

from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.catalog_sync import CatalogSync
from marketloom.operators.orders.documents import order_documents
from marketloom.operators.orders.intake import validate_batch
from marketloom.operators.orders.sync import DocumentTable
from marketloom.plans import orders, orders_sql
from marketloom.plans.defaults import RUN_TIME
from marketloom.sources import key_batch
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.reverse_index import ReverseIndex
from marketloom.sources.stored_shop import StoredShop, read_current_shop
from marketloom.sources.tables import Shop, read_shop
from marketloom.workspace import materialize
from tests.builders import make_shop, table, override_columns
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
)
from tests.odd_tables import make_request_body

DAY = "2024-03-01"
TABLES = {
    "countries": [(1, "Avalon", DAY), (2, "Lyonesse", DAY)],
    "stores": [(store, f"s{store}", DAY, 1 + (store == 2)) for store in range(1, 8)],
    "products": [(product, "kettle", "2.00", product) for product in range(1, 7)],
    "shop_orders": [(order, 1, DAY, order) for order in range(1, 8)],
    "order_items": [(order, order, order, 1) for order in range(1, 8)],
}


def resync(spark, folder, shop):
    catalog_sync = CatalogSync(StoredShop(spark, str(folder)), shop, RUN_TIME)
    catalog_sync.repair()
    return collect_sorted_rows(
        catalog_sync.findings().select("order_id", "finding", "changed_fields")
    )


def read_documents(spark, folder):
    return DocumentTable(spark, str(folder)).read()


def test_each_change_type_updates_only_affected_documents(spark, tmp_path):
    old_shop = make_shop(spark, **TABLES)
    assert resync(spark, tmp_path, old_shop) == [
        (order, "missing", []) for order in range(1, 7)
    ]
    new_shop = override_columns(
        old_shop, "countries", country_name="if(id = 2, 'Ys', country_name)"
    )
    new_shop = override_columns(
        new_shop, "stores", slug="if(id = 3, 'new', slug)", id="if(id = 4, 9, id)"
    )
    new_shop = override_columns(
        new_shop,
        "products",
        price="if(id = 1, 3.00, price)",
        id="if(id = 5, 7, id)",
        store_id="1L",
    )
    assert resync(spark, tmp_path, new_shop) == [
        (1, "stale", ["items", "total_amount"]),
        (2, "stale", ["country"]),
        (3, "stale", ["store_name"]),
        (4, "orphaned", []),
        (5, "orphaned", []),
        (7, "missing", []),
    ]
    assert_same_rows(
        read_documents(spark, tmp_path), order_documents(new_shop, RUN_TIME)
    )
    files_before = set(tmp_path.rglob("*"))
    assert (
        resync(spark, tmp_path, new_shop) == []
        and set(tmp_path.rglob("*")) == files_before
    )


def test_price_reverted_after_interrupted_sync_is_repaired(
    spark, tmp_path, monkeypatch
):
    old_shop = make_shop(spark, **TABLES)
    original_repair = DocumentTable.repair
    resync(spark, tmp_path, old_shop)

    def repair_then_fail(*args, **kwargs):
        original_repair(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(DocumentTable, "repair", repair_then_fail)
        resync(
            spark,
            tmp_path,
            override_columns(old_shop, "products", price="if(id = 1, 9.00, price)"),
        )
    assert resync(spark, tmp_path, old_shop) == [
        (1, "stale", ["items", "total_amount"])
    ]
    assert_same_rows(
        read_documents(spark, tmp_path), order_documents(old_shop, RUN_TIME)
    )


def test_accepted_order_keeps_prices_until_synced(spark, tmp_path):
    old_shop = make_shop(spark, **TABLES)
    repository = OrderBook(spark, str(tmp_path))
    resync(spark, tmp_path, old_shop)
    requests = table(
        spark,
        "order_requests",
        [(n, n, DAY, make_request_body(1, (1, 5))) for n in (20, 21)],
    )
    repository.take_in(requests, materialize(validate_batch(requests, old_shop)))
    repository.documents.resync(
        repository.shop.over(old_shop),
        table(spark, "order_calls", [(1, 21, "sync", DAY)]),
    )
    findings = resync(
        spark,
        tmp_path,
        override_columns(old_shop, "products", price="if(id = 1, 3.00, price)"),
    )
    assert [row[0] for row in findings] == [1, 21]
    accepted_orders = (
        repository.documents.read()
        .filter("order_id >= 20")
        .select("order_id", "total_amount")
    )
    assert collect_sorted_rows(accepted_orders) == [(20, 10), (21, 15)]


@pytest.mark.parametrize(
    ("tables", "held_keys"), [("small_dir", 3), ("odd_dir", 1000), ("empty_dir", 1000)]
)
def test_incremental_resync_matches_full_sync(
    spark, request, tmp_path, monkeypatch, tables, held_keys
):
    monkeypatch.setattr(key_batch, "HELD_KEYS", held_keys)
    data_dir = request.getfixturevalue(tables)
    old_shop = override_columns(
        read_shop(spark, data_dir), "stores", id="if(id % 5 = 0, -id, id)"
    )
    old_shop = override_columns(
        old_shop, "products", price="if(id % 3 = 0, 1.23, price)"
    )
    resync(spark, tmp_path, old_shop)
    orders.catalog_resync_job(spark, data_dir, str(tmp_path), synced_at=RUN_TIME)
    assert_same_rows(
        read_documents(spark, tmp_path), run_sql(data_dir, orders_sql.ORDER_DOCUMENTS)
    )


def test_rows_scanned_for_price_updates_do_not_scale_with_order_count(spark, tmp_path):
    scanned_rows = []
    created_at_expr = f"timestamp '{DAY}' as created_at"
    catalog_ids = spark.range(100)
    for num_orders in (30_000, 300_000):
        order_ids, folder, stride = (
            spark.range(num_orders),
            f"{tmp_path}/{num_orders}",
            num_orders // 12,
        )
        product_id_expr = (
            f"if(id % {stride} = 0, id div {stride}, 12 + id % 88) as product_id"
        )
        source_shop = Shop.of(
            countries=spark.range(1).selectExpr(
                "id", "'Avalon' as country_name", created_at_expr
            ),
            stores=catalog_ids.selectExpr(
                "id", "string(id) as slug", created_at_expr, "0L as country_id"
            ),
            products=catalog_ids.selectExpr(
                "id", "'kettle' slug", "2.50 price", "id store_id"
            ),
            shop_orders=order_ids.selectExpr(
                "id", "1 as order_type", created_at_expr, "id % 100 as store_id"
            ),
            order_items=order_ids.selectExpr(
                "id", "id as order_id", product_id_expr, "1 as quantity"
            ),
        )
        stored_shop = StoredShop(spark, folder)
        stored_shop.create_if_absent(source_shop)
        DocumentTable(spark, folder).rebuild(
            order_documents(stored_shop.over(source_shop), RUN_TIME)
        )
        assert resync(spark, folder, source_shop) == []
        products = stored_shop.tables["products"]
        products.upsert(
            products.read().filter("id < 12").withColumn("price", expr("3.00"))
        )
        shop, findings = read_current_shop(spark, "no such folder", folder), []
        scanned_rows.append(
            count_scanned_rows(
                spark, lambda: findings.extend(resync(spark, folder, shop))
            )
        )
        assert [row[0] for row in findings] == list(range(0, num_orders, stride))
    assert scanned_rows[1] <= min(1.5 * scanned_rows[0], 30_000)


def test_reverse_index_stays_consistent_across_compactions(spark, tmp_path):
    source_table = KeyedTable(
        spark, f"{tmp_path}/rows", "id long, owner long", ["id"], max_changes=2
    )
    index = ReverseIndex(source_table, "owner", f"{tmp_path}/index")
    owner_keys = KeyBatch(spark.range(1, 2), "id")
    assert index.keys_with(owner_keys).isEmpty()
    source_table.replace(spark.range(1000).selectExpr("id", "nullif(id, 5) as owner"))
    for start_key in (1000, 1003):
        for key in range(start_key, start_key + 3):
            source_table.upsert(
                spark.range(key, key + 1).selectExpr("id", "1L as owner")
            )
        assert collect_sorted_rows(index.keys_with(owner_keys)) == [
            *zip([1, *range(1000, start_key + 3)])
        ]

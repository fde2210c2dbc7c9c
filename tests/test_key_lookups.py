"""Tests that key lookup cost scales with the number of keys, not the table size."""

import random
from datetime import date

import pyarrow as pa
import pytest

from marketloom.operators.orders import sync
from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.intake import validate_batch, validate_requests
from marketloom.plans.defaults import RUN_TIME
from marketloom.session import IN_LIST_SETTING
from marketloom.sources import key_batch
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.stored_shop import read_current_shop
from marketloom.sources.tables import Shop, read_shop, read_table
from marketloom.workspace import materialize
from tests.builders import table
from tests.comparison import assert_same_rows, collect_sorted_rows, count_scanned_rows
from tests.odd_tables import make_request_body

SIZES = (300_000, 3_000_000)
PAGE_ROWS = 256


def make_keys_df(spark, values):
    return spark.createDataFrame(pa.table({"id": values}))


@pytest.fixture(scope="module")
def numbered(spark, tmp_path_factory):
    """Return one table per size, loaded from unsorted rows and then updated by an upsert."""
    tables = {}
    for size in SIZES:
        keyed_table = KeyedTable(
            spark, str(tmp_path_factory.mktemp("ids")), "id long, n int", ["id"]
        )
        keyed_table.replace(
            spark.range(size).selectExpr(f"id * 7919 % {size} as id", "0 as n")
        )
        keyed_table.upsert(spark.range(0, size, size // 50).selectExpr("id", "1 as n"))
        tables[size] = keyed_table
    return tables


@pytest.mark.parametrize("count", [11, 100, 1000])
def test_lookup_scans_about_one_page_per_key_at_any_table_size(spark, numbered, count):
    scanned_counts = []
    for size, keyed_table in numbered.items():
        ids, actual = (
            sorted({0, *random.Random(count).sample(range(size), count - 1)}),
            [],
        )
        keys_df = make_keys_df(spark, ids)
        scanned_counts.append(
            count_scanned_rows(
                spark,
                lambda: actual.extend(
                    collect_sorted_rows(keyed_table.matching(keys_df))
                ),
            )
        )
        assert actual == [(key, int(key % (size // 50) == 0)) for key in ids]
    assert scanned_counts[1] <= min(1.5 * scanned_counts[0], (count + 1) * PAGE_ROWS)


def test_key_filter_is_pushed_down_with_low_in_list_threshold(
    spark, numbered, session_settings
):
    session_settings({IN_LIST_SETTING: "10"})
    keys_df = make_keys_df(spark, random.Random(1).sample(range(SIZES[1]), 95))
    assert (
        count_scanned_rows(spark, numbered[SIZES[1]].matching(keys_df).toArrow)
        <= 96 * PAGE_ROWS
    )


def test_string_key_filter_is_pushed_down(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id string", ["id"])
    keyed_table.replace(
        spark.range(100_000).selectExpr(r"format_string('é\\%05d\'', id) as id")
    )
    keys = [f"é\\{number:05d}'" for number in range(0, 100_000, 5000)]
    matched_df = keyed_table.matching(make_keys_df(spark, keys))
    assert count_scanned_rows(spark, matched_df.toArrow) <= 20 * PAGE_ROWS
    assert collect_sorted_rows(matched_df) == [*zip(keys)]


def test_lookup_prunes_files_without_matching_keys(spark, tmp_path, session_settings):
    session_settings(
        {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    )
    keyed_table = KeyedTable(spark, str(tmp_path), "id string", ["id"])
    keyed_table.replace(
        spark.range(4000).selectExpr("format_string('é%04d', id) as id")
    )
    matched_df = keyed_table.matching(
        make_keys_df(spark, ["é0007", "é3500", "it's absent", None])
    )
    assert collect_sorted_rows(matched_df) == [("é0007",), ("é3500",)]
    assert (len(matched_df.inputFiles()), len(keyed_table.read().inputFiles())) == (
        2,
        40,
    )
    keyed_table.upsert(
        make_keys_df(spark, ["new"]), removed=make_keys_df(spark, ["é0007"])
    )
    assert collect_sorted_rows(keyed_table.matching(make_keys_df(spark, ["new"]))) == [
        ("new",)
    ]
    assert keyed_table.matching(make_keys_df(spark, ["é0007"])).isEmpty()

    shuffled_df = (
        spark.range(4000).selectExpr("format_string('z%04d', id) as id").repartition(40)
    )
    keyed_table.upsert(shuffled_df, removed=make_keys_df(spark, ["é3500"]))
    assert len(keyed_table.matching(make_keys_df(spark, ["z2000"])).inputFiles()) <= 4
    assert keyed_table.read().count() == 7999


@pytest.mark.parametrize(("named", "held"), [(100, 100), (2, 100), (2, 2)])
def test_key_batch_matches_same_rows_across_size_thresholds(
    spark, monkeypatch, named, held
):
    monkeypatch.setattr(key_batch, "NAMED_KEYS", named)
    monkeypatch.setattr(key_batch, "HELD_KEYS", held)
    for values in (
        [-(2**63), -1, 0, 5, 2**63 - 1],
        [date(2024, 1, day) for day in range(1, 6)],
    ):
        batch = KeyBatch(make_keys_df(spark, [*values[::2], None, values[0]]), "id")
        assert collect_sorted_rows(
            batch.restrict(make_keys_df(spark, [*values, None]))
        ) == [*zip(values[::2])]


def test_batch_of_few_oversized_keys_is_treated_as_large(spark):
    long_keys_df = spark.range(20).selectExpr("repeat(string(id + 10), 500000) as id")
    batch = KeyBatch(long_keys_df, "id")
    assert not batch.is_small and batch.restrict(long_keys_df.limit(2)).count() == 2


def test_validation_against_pruned_catalog_matches_full_catalog(spark, small_dir):
    shop = read_shop(spark, small_dir)
    requests_df = read_table(spark, small_dir, "order_requests")
    assert_same_rows(
        validate_batch(requests_df, shop), validate_requests(requests_df, shop)
    )


def test_ingest_resync_and_lookup_scan_few_pages_of_stored_shop(spark, tmp_path):
    ids_df = spark.range(200_000)
    created_at_expr = "timestamp '2024-01-01' as created_at"
    initial_shop = Shop.of(
        countries=spark.range(1).selectExpr(
            "id", "'Avalon' as country_name", created_at_expr
        ),
        stores=ids_df.selectExpr(
            "id", "string(id) as slug", created_at_expr, "0L as country_id"
        ),
        products=ids_df.selectExpr(
            "id", "'kettle' as slug", "2.50 as price", "id as store_id"
        ),
        shop_orders=ids_df.selectExpr(
            "id", "1 as order_type", created_at_expr, "id as store_id"
        ),
        order_items=ids_df.selectExpr(
            "id", "id + 1 order_id", "id product_id", "1 quantity"
        ),
    )
    repository = OrderBook(spark, str(tmp_path))
    repository.shop.create_if_absent(initial_shop)
    shop = read_current_shop(spark, "no such folder", str(tmp_path))
    repository.open_with(shop, RUN_TIME)
    sampled_keys = random.Random(2).sample(range(1, 200_000), 12)

    def ingest_orders(keys):
        rows = [
            (key, key, "2025-01-01", make_request_body(key, (key, 2))) for key in keys
        ]
        requests_df = table(spark, "order_requests", rows)
        repository.take_in(requests_df, materialize(validate_batch(requests_df, shop)))

    def make_calls_df(call_type, keys):
        return table(
            spark, "order_calls", [(key, key, call_type, "2025-01-02") for key in keys]
        )

    def assert_lookup_results():
        get_calls_df = make_calls_df("get", [-1, 0, 1, sampled_keys[0]])
        result_df = sync.lookup_orders(get_calls_df, shop, repository.documents.fetch)
        expected = [
            ("documents", 2.5),
            ("documents", 5),
            ("not_found", None),
            ("tables", None),
        ]
        assert (
            collect_sorted_rows(result_df.select("source", "total_amount")) == expected
        )

    ingest_orders(sampled_keys[:1])
    assert (
        count_scanned_rows(spark, lambda: ingest_orders(sampled_keys[1:]))
        < 5 * 11 * PAGE_ROWS
    )
    sync_call_df = make_calls_df("sync", sampled_keys[:1])
    assert (
        count_scanned_rows(
            spark, lambda: repository.documents.resync(shop, sync_call_df)
        )
        < 10 * PAGE_ROWS
    )
    assert count_scanned_rows(spark, assert_lookup_results) < 10 * PAGE_ROWS


def test_raises_on_missing_stored_shop(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current_shop(spark, odd_dir, str(tmp_path))

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from marketloom.operators import sales
from marketloom.operators.integrity import find_integrity_violations
from marketloom.plans import upkeep
from marketloom.sources import layout
from marketloom.sources.database import read_shop_database
from marketloom.sources.files import TIMESTAMP_FORMAT, write_csv
from marketloom.sources.schemas import SHOP_TABLES
from marketloom.sources.tables import read_shop, read_table
from tests.builders import FILE_TYPES, make_shop
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows


def export_shop_tables(spark, data_dir, export_dir, export_format):
    if export_format == "parquet":
        return data_dir
    for name in SHOP_TABLES:
        df = read_table(spark, data_dir, name)
        if export_format == "csv":
            write_csv(df, export_dir, name)
        else:
            df.write.json(f"{export_dir}/{name}.json", timestampFormat=TIMESTAMP_FORMAT)
    return export_dir


@pytest.fixture
def header_only_exports(tmp_path):
    for name in SHOP_TABLES:
        (tmp_path / f"{name}.csv").write_text(",".join(FILE_TYPES[name]) + "\n")
        (tmp_path / f"{name}.json").write_text("")
    return tmp_path


@pytest.mark.parametrize("export_format", ["csv", "json", "parquet"])
def test_load_round_trips_exported_tables(spark, odd_dir, tmp_path, export_format):
    export_dir = export_shop_tables(
        spark, odd_dir, str(tmp_path / "exports"), export_format
    )
    for _ in range(2):
        summary_df = upkeep.shop_tables_load(
            spark, export_dir, str(tmp_path / "out"), export_format
        )
    assert ("shop_orders", 15, 0, 1, 2**40) in collect_sorted_rows(summary_df)
    for name in SHOP_TABLES:
        loaded_df = read_table(spark, tmp_path / "out", name)
        assert_same_rows(loaded_df, read_table(spark, odd_dir, name))


def test_bad_csv_records_are_quarantined(spark, header_only_exports):
    # Includes deliberately malformed records; the column order differs from the schema.
    lines = [
        "slug,id,price,store_id",
        "ok,1,2.50,404",
        "a,x,1,1",
        ",3,1,1",
        "short,4",
        "b,5,1,1,9",
    ]
    (header_only_exports / "products.csv").write_text("\r\n".join(lines))
    output_dir = header_only_exports / "out"
    summary_rows = collect_sorted_rows(
        upkeep.shop_tables_load(spark, str(header_only_exports), str(output_dir))
    )
    assert {("products", 1, 4, 1, 1), ("stores", 0, 0, None, None)} < set(summary_rows)
    assert collect_sorted_rows(read_table(spark, output_dir, "products")) == [
        (1, "ok", Decimal("2.50"), 404)
    ]
    reasons = pq.read_table(output_dir / "quarantine" / "products")[
        "reason"
    ].to_pylist()
    assert sorted(reasons) == [
        "missing_value",
        "unparsable",
        "unparsable",
        "unparsable",
    ]


def test_bad_json_records_are_quarantined(spark, header_only_exports):
    # Includes deliberately malformed records.
    lines = [
        '{"id": 2}',
        '{"id": 1, "country_name": "", "created_at": "2024-01-01"}',
        '{"id": 3,',
    ]
    (header_only_exports / "countries.json").write_text("\n".join(lines))
    output_dir = header_only_exports / "out"
    summary_rows = collect_sorted_rows(
        upkeep.shop_tables_load(
            spark, str(header_only_exports), str(output_dir), "json"
        )
    )
    assert ("countries", 1, 2, 1, 1) in summary_rows
    assert collect_sorted_rows(read_table(spark, output_dir, "countries")) == [
        (1, "", datetime(2024, 1, 1))
    ]


@pytest.mark.parametrize(
    ("export_format", "content"),
    [("csv", "id,slug\n1,a"), ("json", '{"id": 1, "slug": "a"}')],
)
def test_missing_column_raises_before_writing(
    spark, header_only_exports, export_format, content
):
    (header_only_exports / f"products.{export_format}").write_text(content)
    output_dir = header_only_exports / "out"
    with pytest.raises(
        ValueError, match=r"products lacks the columns \['price', 'store_id'\]"
    ):
        upkeep.shop_tables_load(
            spark, str(header_only_exports), str(output_dir), export_format
        )
    assert not output_dir.exists()


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="countries"):
        upkeep.shop_tables_load(spark, str(tmp_path))


def test_jdbc_reads_are_partitioned_by_id_range(spark, odd_dir, monkeypatch):
    """Stub both JDBC calls for a table: the ID bounds query and the partitioned read."""
    orders_df = read_table(spark, odd_dir, "shop_orders")
    jdbc_calls = []

    def stub_jdbc(_reader, _url, table, *partition_args, properties):
        jdbc_calls.append((table, *partition_args))
        return orders_df.selectExpr(
            *(["1 as extra", "*"] if partition_args else ["min(id)", "max(id)"])
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", stub_jdbc)
    shop = read_shop_database(
        spark, "jdbc:example", {}, {"shop_orders": "orders"}, connections=4
    )
    assert_same_rows(shop.table("shop_orders"), orders_df)
    assert jdbc_calls[-1] == ("orders", "id", 1, 2**40, 4)


def test_layouts_are_sorted_and_complete_after_rerun(spark, small_dir, tmp_path):
    for _ in range(2):
        upkeep.shop_layout_job(spark, small_dir, str(tmp_path))
    for dataset, (source_table, sort_columns) in layout.LAYOUTS.items():
        layout_df = spark.read.parquet(str(tmp_path / dataset)).drop("month")
        assert_same_rows(layout_df, read_table(spark, small_dir, source_table))
        sort_keys = [
            (c.lstrip("-"), "descending" if "-" in c else "ascending")
            for c in sort_columns
        ]
        for file in (tmp_path / dataset).rglob("*.parquet"):
            arrow_table = pq.ParquetFile(file).read()
            assert arrow_table == arrow_table.sort_by(
                [key for key in sort_keys if key[0] != "month"]
            )


def test_single_month_read_uses_partition_pruning(spark, small_dir, tmp_path):
    shop = read_shop(spark, small_dir)
    layout.write_layouts(spark, shop, str(tmp_path))
    november_df = sales.monthly_trends(
        layout.read_laid_out(spark, shop, str(tmp_path), "2024-11")
    )
    assert_same_rows(
        november_df, sales.monthly_trends(shop).filter("month = '2024-11-01'")
    )
    assert "= 2024-11)], PushedFilters" in get_physical_plan(november_df)


def test_duplicate_keys_and_nulls_are_reported(spark):
    shop = make_shop(
        spark,
        countries=[(1, "A", "2023-01-01"), (2, "A", "2023-01-01"), (3, "a", None)],
        stores=[
            (1, "s", "2023-01-01", 1),
            (1, "s", "2023-01-01", 1),
            (2, "t", "2023-01-01", None),
        ],
        products=[(7, "p", "1", 1), (None, "q", "1", 5)],
        shop_orders=[(4, 4, "2024-01-01", 2)],
        order_items=[(1, 4, 7, 1), (2, 4, 7, 1)],
    )
    assert collect_sorted_rows(find_integrity_violations(shop)) == [
        ("countries", 1, "duplicate_name"),
        ("countries", 2, "duplicate_name"),
        ("countries", 3, "null_value"),
        ("order_items", 1, "duplicate_product"),
        ("order_items", 1, "foreign_product"),
        ("order_items", 2, "duplicate_product"),
        ("order_items", 2, "foreign_product"),
        ("products", None, "null_value"),
        ("products", None, "unknown_store"),
        ("shop_orders", 4, "bad_type"),
        ("stores", 1, "duplicate_id"),
        ("stores", 1, "duplicate_slug"),
        ("stores", 2, "null_value"),
    ]

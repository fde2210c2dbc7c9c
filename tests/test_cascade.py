import pytest

from marketloom.plans import upkeep
from marketloom.sources.files import read_last_run
from marketloom.sources.schemas import SHOP_TABLES
from marketloom.sources.tables import read_table
from tests.builders import write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_cleanup_writes_each_row_once_and_restores_referential_integrity(
    spark, odd_dir, tmp_path
):
    partial_df = read_table(spark, odd_dir, "stores").filter("id < 3")
    partial_df.write.parquet(f"{tmp_path}/stores.parquet")
    for _ in range(2):
        outcomes = upkeep.shop_cascade_cleanup_job(spark, odd_dir, str(tmp_path))
    assert collect_sorted_rows(
        outcomes.filter("table_name = 'order_items' and outcome != 'kept'")
    ) == [
        ("order_items", 8, "parent_removed", "shop_orders", 6),
        ("order_items", 9, "parent_removed", "shop_orders", 7),
        ("order_items", 12, "parent_removed", "products", 90),
        ("order_items", 13, "parent_absent", "products", 999),
        ("order_items", 16, "parent_absent", "products", 999),
        ("order_items", 17, "parent_absent", "shop_orders", 500),
    ]
    counts = []
    for table_name in sorted(SHOP_TABLES):
        valid_df = read_table(spark, str(tmp_path), table_name)
        quarantined_df = spark.read.parquet(
            f"{tmp_path}/quarantine/{table_name}"
        ).select(valid_df.columns)
        assert_same_rows(
            valid_df.union(quarantined_df), read_table(spark, odd_dir, table_name)
        )
        counts.append((table_name, valid_df.count(), quarantined_df.count()))
    assert (
        collect_sorted_rows(read_last_run(spark, tmp_path, "cleanup_summary")) == counts
    )
    assert (
        upkeep.integrity_violations(spark, str(tmp_path))
        .filter("rule like 'unknown%'")
        .isEmpty()
    )
    rerun_outcomes = upkeep.shop_cascade_cleanup_job(spark, str(tmp_path))
    assert_same_rows(rerun_outcomes, outcomes.filter("outcome = 'kept'"))


def test_cleanup_does_not_overwrite_source_or_unrelated_tables(
    spark, odd_dir, tmp_path
):
    with pytest.raises(ValueError, match="another folder"):
        upkeep.shop_cascade_cleanup_job(spark, odd_dir, f"file:{odd_dir}/")
    other_dir = write_tables(tmp_path, countries=[(77, "Elsewhere", "2023-01-01")])
    with pytest.raises(FileExistsError):
        upkeep.shop_cascade_cleanup_job(spark, odd_dir, other_dir)
    assert read_table(spark, other_dir, "countries").count() == 1

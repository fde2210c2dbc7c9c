from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from marketloom.sources.keyed_table import KeyedTable
from marketloom.streaming.totals import RunningTotals
from tests.comparison import collect_sorted_rows

SCHEMA = "key int, version int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"values {', '.join(map(str, pairs))} as t(key, version)"
    )


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"], max_changes=2)


def test_new_table_is_empty(stored):
    assert not stored.exists() and collect_sorted_rows(stored.read()) == []


def test_clear_returns_whether_table_existed(stored, rows):
    assert not stored.clear()
    stored.upsert(rows((1, 1)))
    assert stored.clear() and collect_sorted_rows(stored.read()) == []


def test_upsert_replaces_all_rows_with_matching_keys(stored, rows):
    stored.upsert(rows((1, 1), (1, 2), (2, 1)))
    previous_df = stored.read()
    stored.upsert(rows((1, 0), (3, 1), (3, 2)))
    assert collect_sorted_rows(stored.read()) == [(1, 0), (2, 1), (3, 1), (3, 2)]
    assert collect_sorted_rows(previous_df) == [(1, 1), (1, 2), (2, 1)]


def test_skips_stale_and_duplicate_rows(stored, rows):
    stored.create_if_absent(rows((1, 5), (2, 5)))
    stored.create_if_absent(rows((9, 9)))
    assert collect_sorted_rows(
        stored.newer(rows((1, 5), (2, 6), (3, 0)), "version")
    ) == [(2, 6), (3, 0)]
    stored.insert_new(rows((2, 6), (3, 0)))
    assert collect_sorted_rows(stored.read()) == [(1, 5), (2, 5), (3, 0)]


def test_failed_and_uncommitted_writes_leave_table_unchanged(stored, rows):
    stored.replace(rows((1, 1)))
    with pytest.raises(Exception, match="on purpose"):
        stored.replace(
            stored.read().withColumn("key", raise_error("on purpose").cast("int"))
        )
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    uncommitted_writer = rows((1, 7)).write.options(**no_success_marker)
    uncommitted_writer.parquet(f"{stored.path}/000000003-snapshot")
    assert collect_sorted_rows(stored.read()) == [(1, 1)]
    stored.upsert(rows((2, 2)))
    assert collect_sorted_rows(stored.read()) == [(1, 1), (2, 2)]


def test_compacts_changes_into_snapshot_without_deleting_files(stored, rows):
    for version in range(5):
        stored.upsert(rows((0, version), (version + 1, version)))
    assert collect_sorted_rows(stored.read()) == [
        (0, 4),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]
    assert len(stored.obsolete_folders()) == 3
    assert len(list(Path(stored.path).iterdir())) == 6


def test_compacts_small_changes_without_rewriting_large_snapshot(spark, stored, rows):
    stored.replace(spark.range(50_000).selectExpr("int(id) as key", "0 as version"))
    for version in range(1, 7):
        stored.upsert(rows((0, version), (1, version)), removed=rows((version + 1, 0)))
    stored.upsert(rows((3, 9)), removed=rows((1, 0)))
    assert collect_sorted_rows(stored.read().filter("key < 9")) == [
        (0, 6),
        (3, 9),
        (8, 0),
    ]
    assert len(list(Path(stored.path).glob("*-snapshot"))) == 1
    assert (
        len(stored.obsolete_folders()) >= 6
        and "snapshot" not in stored.obsolete_folders()[0]
    )


def test_view_reflects_upserts_deletes_compactions_and_overwrites(spark, stored, rows):
    stored.replace(rows((9, 0)))
    stored.replace(spark.range(50_000).selectExpr("int(id) as key", "0 as version"))
    view_sql = f"select * from ({stored.as_sql()}) where key < 9"
    for version in range(1, 5):
        stored.upsert(rows((0, version), (0, -version)), removed=rows((version, 0)))
        assert collect_sorted_rows(spark.sql(view_sql)) == collect_sorted_rows(
            stored.read().filter("key < 9")
        )
    stored.replace(rows((1, 7)))
    assert collect_sorted_rows(spark.sql(view_sql)) == [(1, 7)]


def test_running_totals_are_idempotent_per_batch(spark, tmp_path, rows):
    totals = RunningTotals(
        spark, str(tmp_path), keys="key int", measures="version bigint"
    )
    totals.add(rows((1, 5), (1, 5), (2, 1)), batch_id=0)
    totals.add(rows((1, -3), (3, 1)), batch_id=1)
    totals.add(rows((1, -3), (3, 1)), batch_id=1)
    assert collect_sorted_rows(totals.read()) == [(1, 7), (2, 1), (3, 1)]

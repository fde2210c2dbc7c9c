from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from marketloom.plans import behavior, behavior_sql, upkeep
from marketloom.sources.session_table import SessionTable, open_sessions
from marketloom.sources.tables import read_table, stream_table
from marketloom.streaming import activity, activity_sql
from marketloom.streaming.runner import start_stream, await_termination
from tests.builders import make_session, write_tables
from tests.comparison import assert_same_rows, count_scanned_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES


def assert_matches_source(spark, data_dir, table_dir, daily_stats):
    assert_same_rows(daily_stats, run_sql(data_dir, activity_sql.SESSION_DAYS))
    stored_sessions = SessionTable(spark, table_dir).read().drop("day")
    assert_same_rows(stored_sessions, read_table(spark, data_dir, "user_sessions"))


def test_late_undated_and_duplicate_rows_are_ingested_exactly_once_after_crash(
    spark, small_dir, tmp_path
):
    data_dir = write_tables(tmp_path, user_sessions=EDGE_CASE_TABLES["user_sessions"])
    table_dir = f"{tmp_path}/out"
    activity.stream_session_ingest(spark, data_dir, table_dir)
    new_sessions = pq.read_table(f"{small_dir}/user_sessions.parquet")
    for part in range(2):
        pq.write_table(
            new_sessions[part::2],
            f"{data_dir}/user_sessions.parquet/more-{part}.parquet",
        )
    write_tables(
        tmp_path,
        user_sessions=[make_session("late", "2019-05-05"), make_session(None, None)]
        * 2,
    )

    failing_stream = stream_table(
        spark, data_dir, "user_sessions", files_per_batch=1
    ).withColumn(
        "page_views",
        expr("if(user_id = 'late', raise_error('on purpose'), page_views)"),
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        await_termination(
            start_stream(
                SessionTable(spark, table_dir).appender(failing_stream), table_dir, None
            )
        )
    # Simulate an orphan file left by a completed task of the failed batch.
    pq.write_table(
        new_sessions,
        f"{table_dir}/sessions_by_day/day=2024-12-01/part-left-behind.parquet",
    )

    for _ in range(2):
        daily_stats = activity.stream_session_ingest(
            spark, data_dir, table_dir, files_per_batch=1
        )
        assert_matches_source(spark, data_dir, table_dir, daily_stats)


def test_lookback_window_prunes_partitions_of_streamed_table(
    spark, medium_dir, tmp_path
):
    table_dir = str(tmp_path)
    daily_stats = activity.stream_session_ingest(spark, medium_dir, table_dir)
    assert_matches_source(spark, medium_dir, table_dir, daily_stats)
    week_total = daily_stats.filter("day between '2024-11-24' and '2024-11-30'").agg(
        F.sum("row_count")
    )
    sessions = open_sessions(spark, "no such folder", table_dir, date(2024, 11, 30), 6)
    assert count_scanned_rows(spark, sessions.toArrow) == week_total.first()[0]
    history = behavior.session_history(spark, medium_dir, layout_dir=table_dir)
    assert_same_rows(history, run_sql(medium_dir, behavior_sql.SESSION_HISTORY))
    metrics = behavior.behavior_extraction_job(spark, medium_dir, layout_dir=table_dir)
    assert_same_rows(metrics, run_sql(medium_dir, behavior_sql.EXPORTED_METRICS))


def test_skewed_day_partition_is_written_by_multiple_tasks(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    timestamp_expr = "timestamp_seconds(if(id % 10 = 0, 86400, 0)) as searched_at"
    sessions = spark.range(0, 40_000, 1, 8).selectExpr(
        "sha(string(id)) as session_id", timestamp_expr
    )
    sessions.write.parquet(f"{tmp_path}/user_sessions.parquet")
    activity.stream_session_ingest(spark, str(tmp_path), str(tmp_path))
    assert len(list(tmp_path.glob("sessions_by_day/day=1970-01-01/*.parquet"))) >= 4


def test_empty_source_produces_empty_table_with_schema(spark, empty_dir, tmp_path):
    daily_stats = activity.stream_session_ingest(spark, empty_dir, str(tmp_path))
    assert_matches_source(spark, empty_dir, str(tmp_path), daily_stats)


def test_batch_and_streaming_writers_do_not_overwrite_each_other(
    spark, odd_dir, tmp_path
):
    jobs = upkeep.session_layout_job, activity.stream_session_ingest
    for first_job, second_job in (jobs, jobs[::-1]):
        first_job(spark, odd_dir, f"{tmp_path}/{first_job.__name__}")
        with pytest.raises(FileExistsError):
            second_job(spark, odd_dir, f"{tmp_path}/{first_job.__name__}")


def test_compaction_writes_one_sorted_file_per_day_and_stream_resumes(
    spark, small_dir, tmp_path
):
    data_dir = write_tables(tmp_path, user_sessions=EDGE_CASE_TABLES["user_sessions"])
    new_sessions = pq.read_table(f"{small_dir}/user_sessions.parquet")
    table_dir = f"{tmp_path}/with space"
    for part in range(2):
        pq.write_table(
            new_sessions[part:200:2],
            f"{data_dir}/user_sessions.parquet/more-{part}.parquet",
        )
    day_count = activity.stream_session_ingest(
        spark, data_dir, table_dir, files_per_batch=1
    ).count()
    table = SessionTable(spark, table_dir)
    initial_file_count = len(table.read().inputFiles())
    daily_stats = activity.session_compaction_job(spark, data_dir, table_dir)
    assert_matches_source(spark, data_dir, table_dir, daily_stats)
    assert (
        len(table.read().inputFiles())
        == day_count
        < initial_file_count
        == len(table.obsolete_files())
    )
    compacted_files = list(tmp_path.glob("*/sessions_merged/run=1/day=*/*.parquet"))
    user_ids_by_file = [
        pq.ParquetFile(path).read()["user_id"].drop_null().to_pylist()
        for path in compacted_files
    ]
    assert len(user_ids_by_file) == day_count and all(
        ids == sorted(ids) for ids in user_ids_by_file
    )

    # Simulate a compaction that aborted before recording which files it replaces.
    aborted_dir = tmp_path / "with space/sessions_merged/run=2/day=2019-05-05"
    aborted_dir.mkdir(parents=True)
    pq.write_table(new_sessions, aborted_dir / "part-left-behind.parquet")
    write_tables(
        tmp_path,
        user_sessions=[make_session("late", "2019-05-05"), make_session(None, None)]
        * 2,
    )
    activity.stream_session_ingest(spark, data_dir, table_dir)
    for uncompacted_count in (2, 0):
        assert_matches_source(spark, data_dir, table_dir, table.describe_days())
        assert (
            count_scanned_rows(
                spark, table.between(date(2019, 5, 1), date(2019, 5, 9)).toArrow
            )
            == 2
        )
        assert table.compact() == uncompacted_count


def test_obsolete_files_can_be_deleted_while_stream_is_running(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_sessions=[make_session("first", "2024-12-01")]
    )
    table = SessionTable(spark, f"{tmp_path}/out")
    appender = table.appender(stream_table(spark, data_dir, "user_sessions"))
    new_sessions = read_table(spark, data_dir, "user_sessions").withColumn(
        "user_id", lit("later")
    )
    query = start_stream(appender, table.folder, poll_seconds=0)
    try:
        query.processAllAvailable()
        new_sessions.write.mode("append").parquet(f"{data_dir}/user_sessions.parquet")
        assert table.compact()
        for path in table.obsolete_files():
            Path(path).unlink()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_source(spark, data_dir, table.folder, table.describe_days())


@pytest.mark.parametrize("rows", [[], [make_session("undated", None)]])
def test_compaction_handles_table_without_dated_rows(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, user_sessions=rows)
    table_dir = f"{tmp_path}/out"
    daily_stats = activity.session_compaction_job(spark, data_dir, table_dir)
    assert_matches_source(spark, data_dir, table_dir, daily_stats)


def test_compaction_rejects_batch_written_table(spark, odd_dir, tmp_path):
    upkeep.session_layout_job(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        activity.session_compaction_job(spark, odd_dir, str(tmp_path))

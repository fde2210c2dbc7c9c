"""Search sessions partitioned by day, so that date range queries can use partition pruning."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from marketloom.session import configure
from marketloom.sources.files import list_paths, get_next_run_path, write_parquet
from marketloom.sources.schemas import INPUT_TABLES
from marketloom.sources.tables import read_table

DATASET = "sessions_by_day"

# Metadata log in which Spark's streaming file sink records the files of committed batches.
_SINK_LOG = "_spark_metadata"

# Each ``compact`` run writes a folder here and commits it with a manifest of the files it replaces.
COMPACTED_DATASET = "sessions_merged"
_REPLACED_FILES_PATH = "_replaced/files"

_STORED_SCHEMA = f"{INPUT_TABLES['user_sessions']}, day date"


class SessionTable:
    """Sessions partitioned by UTC ``day``, which is null for sessions without a timestamp.

    A table is either overwritten in batch or appended to by a single stream. Each write mode
    rejects a table created by the other, because it would delete or hide the existing rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder
        self.path = f"{folder}/{DATASET}"

    def replace(self, sessions: DataFrame) -> None:
        """Overwrite the table. Files are sorted by user, so user lookups skip most data pages."""
        if self._is_streamed():
            raise FileExistsError(f"A stream keeps the sessions in {self.path}")
        write_parquet(_rebalance_and_sort(sessions), self.folder, DATASET, "day")

    def appender(self, sessions: DataFrame) -> DataStreamWriter:
        """Return an exactly-once stream writer that appends to the table, creating it if needed.

        Readers see only the files that Spark's file sink has logged for committed batches. Partial
        output from an interrupted batch is therefore never read, and a replayed batch is skipped.
        """
        if not self._is_streamed() and list_paths(self.spark, self.path, "day=*"):
            raise FileExistsError(
                f"{self.path} was written whole; stream into another folder"
            )
        writer = (
            _rebalance_by_day(sessions).writeStream.format("parquet").partitionBy("day")
        )
        return writer.option("path", self.path)

    def compact(self) -> int:
        """Compact new stream files into a few per day, sorted by user. Return the input file count.

        Each row is rewritten only once, so late data does not force a full partition rewrite. The
        stream and readers may run concurrently, and output from an interrupted run is never read.
        Only one compaction may run at a time.
        """
        if not self._is_streamed():
            raise FileNotFoundError(f"No stream has stored sessions in {self.path}")
        files = self._unmerged_files(self._merged_runs())
        if files:
            run_path = get_next_run_path(self.spark, self.folder, COMPACTED_DATASET)
            _rebalance_and_sort(self._scan(self.path, files)).write.partitionBy(
                "day"
            ).parquet(run_path)
            writer = (
                self.spark.createDataFrame(pa.table({"name": files})).coalesce(1).write
            )
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.parquet(f"{run_path}/{_REPLACED_FILES_PATH}")
        return len(files)

    def obsolete_files(self) -> list[str]:
        """List the stream files replaced by compaction. Later ``read`` calls do not open them."""
        return sorted(
            f"{self.path}/{name}" for name in self._replaced_files(self._merged_runs())
        )

    def exists(self) -> bool:
        return bool(list_paths(self.spark, self.folder, DATASET))

    def read(self) -> DataFrame:
        runs = self._merged_runs()
        if not runs:
            return self.spark.read.schema(_STORED_SCHEMA).parquet(self.path)
        compacted = self._scan(f"{self.folder}/{COMPACTED_DATASET}", runs).drop("run")
        new_files = self._unmerged_files(runs)
        return (
            compacted.unionByName(self._scan(self.path, new_files))
            if new_files
            else compacted
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        return self.read().filter(col("day").between(start_date, end_date)).drop("day")

    def describe_days(self) -> DataFrame:
        """Return the row count, distinct users and time range per day, and for undated rows."""
        day = coalesce(col("day").cast("string"), lit("undated")).alias("day")
        return (
            self.read()
            .groupBy(day)
            .agg(
                count("*").alias("row_count"),
                count_distinct("user_id").alias("user_count"),
                F.min("searched_at").alias("first_at"),
                F.max("searched_at").alias("last_at"),
            )
        )

    def _is_streamed(self) -> bool:
        return bool(list_paths(self.spark, self.path, _SINK_LOG))

    def _merged_runs(self) -> list[str]:
        pattern = f"{COMPACTED_DATASET}/run=*/{_REPLACED_FILES_PATH}/_SUCCESS"
        return [
            marker.split("/")[-4]
            for marker in list_paths(self.spark, self.folder, pattern)
        ]

    def _replaced_files(self, runs: list[str]) -> set[str]:
        """Collect the replaced file names. They use less driver memory than the sink's log does."""
        manifests = [
            f"{self.folder}/{COMPACTED_DATASET}/{run}/{_REPLACED_FILES_PATH}"
            for run in runs
        ]
        if not manifests:
            return set()
        return set(
            self.spark.read.schema("name string")
            .parquet(*manifests)
            .toArrow()[0]
            .to_pylist()
        )

    def _unmerged_files(self, runs: list[str]) -> list[str]:
        """List the committed files not yet compacted, as paths relative to the table root."""
        committed_files = (
            self.spark.read.schema(_STORED_SCHEMA).parquet(self.path).inputFiles()
        )
        relative_paths = {"/".join(path.split("/")[-2:]) for path in committed_files}
        return sorted(relative_paths - self._replaced_files(runs))

    def _scan(self, base_path: str, relative_paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_STORED_SCHEMA).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{path}" for path in relative_paths))


def open_sessions(
    spark: SparkSession,
    data_dir: str,
    layout_dir: str | None,
    as_of: date,
    days_back: int,
) -> DataFrame:
    """Read a date window's partitions from ``layout_dir`` if given, else all input sessions."""
    if not layout_dir:
        return read_table(spark, data_dir, "user_sessions")
    return SessionTable(spark, layout_dir).between(
        as_of - timedelta(days=days_back), as_of
    )


def _rebalance_by_day(sessions: DataFrame) -> DataFrame:
    """Add ``day`` and rebalance on it, so a small day gets one file and a skewed day is split."""
    return sessions.withColumn("day", to_date("searched_at")).hint("rebalance", "day")


def _rebalance_and_sort(sessions: DataFrame) -> DataFrame:
    return _rebalance_by_day(sessions).sortWithinPartitions("day", "user_id")

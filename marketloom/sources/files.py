"""Write job outputs as Parquet, CSV and JSON, and list files on any Hadoop file system.

Writers save a named dataset in the given folder and return the written data. All except
``write_run`` and ``append_missing_rows`` overwrite an existing dataset of that name. Nothing else
in the folder is modified.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# RFC 4180 quoting, with whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(
    frame: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    path = f"{folder}/{name}"
    _get_overwrite_writer(frame).parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_run(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write Parquet to the dataset's next ``run=N`` folder, retaining previous runs as history."""
    spark = frame.sparkSession
    path = get_next_run_path(spark, folder, name)
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_next_run_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the next ``run=N`` path, numbered after all existing runs, even incomplete ones."""
    run_number = (
        max(
            map(_parse_run_number, list_paths(spark, f"{folder}/{name}", "run=*")),
            default=0,
        )
        + 1
    )
    return f"{folder}/{name}/run={run_number}"


def read_last_run(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the output of the latest successful ``write_run``."""
    success_markers = list_paths(spark, f"{folder}/{name}", "run=*/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"No run has written {name} in {folder}")
    return spark.read.parquet(
        f"{folder}/{name}/run={max(map(_parse_run_number, success_markers))}"
    )


def append_missing_rows(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Append the rows missing from the dataset. Raise if it contains rows not in ``frame``."""
    spark = frame.sparkSession
    path = f"{folder}/{name}"
    missing_df = frame
    reader = spark.read.schema(frame.schema)
    if list_paths(spark, folder, name):
        if not reader.parquet(path).exceptAll(frame).isEmpty():
            raise FileExistsError(
                f"{path} holds the rows of other input; use a new folder"
            )
        missing_df = frame.exceptAll(reader.parquet(path))
    missing_df.write.mode("append").parquet(path)
    return reader.parquet(path)


def write_bucketed(
    frame: DataFrame,
    folder: str,
    name: str,
    key: str,
    num_buckets: int,
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write Parquet bucketed by ``key``, with one sorted file per bucket in each partition."""
    spark = frame.sparkSession
    temp_table = f"bucketed_{uuid.uuid4().hex}"
    writer = (
        _get_overwrite_writer(frame.repartition(num_buckets, key))
        .bucketBy(num_buckets, key)
        .sortBy(*sort_by)
    )
    path = qualify_path(spark, f"{folder}/{name}")
    writer.saveAsTable(
        temp_table, "parquet", partitionBy=list(partition_by) or None, path=path
    )
    # Bucketed writes require a catalog table. Dropping an external table keeps its files.
    spark.sql(f"drop table {temp_table}")


def write_csv(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write UTF-8 CSV files with headers. Nested columns are serialized as JSON."""
    json_columns = {
        field.name: to_json(field.name, {"ignoreNullFields": "false"})
        for field in frame.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    }
    flat_df = frame.withColumns(json_columns)
    path = f"{folder}/{name}"
    _get_overwrite_writer(flat_df).options(
        **_CSV_DIALECT, timestampFormat=TIMESTAMP_FORMAT
    ).csv(path)
    return csv_reader(frame.sparkSession).schema(flat_df.schema).csv(path)


def write_json_document(record_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a one-row DataFrame as a single UTF-8 JSON document."""
    path = f"{folder}/{name}"
    _get_overwrite_writer(record_df.coalesce(1)).json(path, ignoreNullFields=False)
    return record_df.sparkSession.read.schema(record_df.schema).json(path)


def csv_reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    """Return a CSV reader that parses empty fields as null, or as empty strings if quoted.

    With ``multi_line``, files are not splittable, so each is parsed by a single task.
    """
    # Spark distinguishes nulls from empty strings only if ``nullValue`` is non-empty.
    return spark.read.options(
        **_CSV_DIALECT, multiLine=multi_line, nullValue=uuid.uuid4().hex
    )


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob ``pattern``."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def count_paths(spark: SparkSession, folder: str, pattern: str) -> int:
    return len(_glob_status(spark, folder, pattern))


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with the file system scheme Spark would use."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _parse_run_number(path: str) -> int:
    return int(path.removesuffix("/_SUCCESS").rsplit("=", 1)[1])


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    file_system, glob = _resolve_hadoop_path(spark, f"{glob_literal(folder)}/{pattern}")
    return file_system.globStatus(glob) or []


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _get_overwrite_writer(frame: DataFrame) -> DataFrameWriter:
    return frame.write.mode("overwrite").option("partitionOverwriteMode", "static")

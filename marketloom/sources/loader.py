"""Load database exports of the shop tables into typed Parquet tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, expr, json_object_keys
from pyspark.sql.types import StringType, StructField, StructType

from marketloom.session import configure
from marketloom.sources.files import csv_reader, list_paths, write_parquet
from marketloom.sources.schemas import INPUT_TABLES, SHOP_TABLES
from marketloom.workspace import materialize, run_together

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def load_shop_tables(
    spark: SparkSession, export_dir: str, out_dir: str, export_format: str = "csv"
) -> DataFrame:
    """Load the five shop tables from CSV, JSON Lines or Parquet exports and return load statistics.

    An export is a file or folder named ``<table>`` or ``<table>.<format>``. A missing table or
    column fails the job before anything is written. Malformed records and records with missing
    values go to ``quarantine/<table>``; foreign keys are not validated. ``out_dir`` can then
    serve as the ``data_dir`` of every other job.
    """
    if export_format not in _READERS:
        raise ValueError(
            f"export_format must be one of {sorted(_READERS)}, not {export_format!r}"
        )
    configure(spark)
    read_tasks = (
        partial(read_export, spark, export_dir, t, export_format) for t in SHOP_TABLES
    )
    exports = run_together(spark, *read_tasks)
    write_tasks = (
        partial(_write_table, df, out_dir, table)
        for table, df in zip(SHOP_TABLES, exports)
    )
    return reduce(DataFrame.union, run_together(spark, *write_tasks))


def read_export(
    spark: SparkSession, export_dir: str, table: str, export_format: str
) -> DataFrame:
    """Read an export, cast it to its schema, and set ``reason`` and ``record`` on invalid rows."""
    paths = list_paths(spark, export_dir, f"{{{table},{table}.{export_format}}}")
    if not paths:
        raise FileNotFoundError(f"No {export_format} export of {table} in {export_dir}")
    schema = StructType.fromDDL(INPUT_TABLES[table])
    raw_df = _READERS[export_format](spark, paths[0], schema)
    missing_columns = [name for name in schema.names if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"The export of {table} lacks the columns {missing_columns}")

    casts = {
        f.name: f"try_cast({f.name} as {f.dataType.simpleString()})" for f in schema
    }
    cast_failed = " or ".join(
        f"({n} is not null and {cast} is null)" for n, cast in casts.items()
    )
    has_nulls = " or ".join(f"{name} is null" for name in casts)
    reason_expr = f"""case when {_CORRUPT_RECORD_COLUMN} is not null or {cast_failed} then 'unparsable'
                      when {has_nulls} then 'missing_value' end"""
    record_expr = (
        f"coalesce({_CORRUPT_RECORD_COLUMN}, to_json(struct({', '.join(casts)})))"
    )
    return raw_df.withColumn("reason", expr(reason_expr)).selectExpr(
        *(f"{cast} as {name}" for name, cast in casts.items()),
        "reason",
        f"if(reason is not null, {record_expr}, null) as record",
    )


def _build_string_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in [*columns, _CORRUPT_RECORD_COLUMN]]
    )


def _read_csv(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read CSV. Only strings can contain newlines, so files without them are read as splittable."""
    header = csv_reader(spark).csv(path).columns
    non_string_columns = {
        field.name for field in declared if field.dataType != StringType()
    }
    reader = csv_reader(spark, multi_line=not non_string_columns.issuperset(header))
    return reader.schema(_build_string_schema(header)).csv(path, enforceSchema=False)


def _read_json(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read JSON Lines. With no header, a column is missing if records exist and none has it."""
    columns = declared.names
    keys_df = (
        spark.read.text(path).select(json_object_keys("value").alias("keys")).dropna()
    )
    first_row = keys_df.first()
    missing_in_first_row = [
        name for name in columns if first_row and name not in first_row.keys
    ]
    missing_columns = [
        name
        for name in missing_in_first_row
        if keys_df.filter(array_contains("keys", name)).isEmpty()
    ]
    return (
        spark.read.schema(_build_string_schema(columns))
        .json(path)
        .drop(*missing_columns)
    )


def _read_parquet(spark: SparkSession, path: str, _: StructType) -> DataFrame:
    return spark.read.parquet(path).withColumn(
        _CORRUPT_RECORD_COLUMN, expr("string(null)")
    )


_READERS = {"csv": _read_csv, "json": _read_json, "parquet": _read_parquet}


def _write_table(export: DataFrame, out_dir: str, table: str) -> DataFrame:
    parsed_df = materialize(export)
    valid_df = parsed_df.filter("reason is null").drop("reason", "record")
    invalid_df = parsed_df.filter("reason is not null").select("reason", "record")
    loaded_df = write_parquet(valid_df, out_dir, f"{table}.parquet").select("id")
    rejected_df = write_parquet(invalid_df, out_dir, f"quarantine/{table}").selectExpr(
        "bigint(null) as id"
    )
    return loaded_df.union(rejected_df).selectExpr(
        f"'{table}' as table_name",
        "count(id) as loaded_rows",
        "count_if(id is null) as rejected_rows",
        "min(id) as min_id",
        "max(id) as max_id",
    )

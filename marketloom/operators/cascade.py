"""Remove orphaned rows from the shop tables, emulating a cascading delete."""

from __future__ import annotations

from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from marketloom.operators.integrity import REFERENCES
from marketloom.sources.files import append_missing_rows
from marketloom.sources.schemas import SHOP_TABLES
from marketloom.sources.tables import Shop
from marketloom.workspace import materialize, run_together

OUTCOME_COLUMNS = ("outcome", "parent_table", "parent_id")

_KEPT_OUTCOME_SQL = (
    "'kept' as outcome, string(null) as parent_table, bigint(null) as parent_id"
)


def clean_shop(spark: SparkSession, shop: Shop, folder: str) -> DataFrame:
    """Write rows with valid foreign keys as shop tables, and the rest to ``quarantine``.

    Parent tables are processed first, and independent tables run concurrently. Returns the
    ``table_name``, ``row_id`` and ``OUTCOME_COLUMNS`` of every row, read back from the output.
    """
    sorter = TopologicalSorter(
        {name: REFERENCES.get(name, {}).values() for name in SHOP_TABLES}
    )
    sorter.prepare()
    outcomes = {}
    while ready := sorter.get_ready():
        writes = (
            partial(_write_cleaned_table, shop.table(name), name, outcomes, folder)
            for name in ready
        )
        outcomes |= zip(ready, run_together(spark, *writes))
        sorter.done(*ready)
    outcome_dfs = (
        df.selectExpr(f"'{name}' as table_name", "id as row_id", *OUTCOME_COLUMNS)
        for name, df in outcomes.items()
    )
    return reduce(DataFrame.union, outcome_dfs)


def check_foreign_keys(
    rows: DataFrame, table: str, parents: dict[str, DataFrame]
) -> DataFrame:
    """Add ``OUTCOME_COLUMNS`` for each row's first foreign key violation, given parent outcomes."""
    joined_df, violations = rows, []
    for name, parent in REFERENCES.get(table, {}).items():
        parent_outcomes = parents[parent].selectExpr(
            f"id as {name}_id", f"outcome = 'kept' as {name}_kept"
        )
        joined_df = joined_df.join(parent_outcomes, f"{name}_id", "left")
        outcome_sql = (
            f"if({name}_kept is null, 'parent_absent', 'parent_removed') as outcome"
        )
        violation_sql = (
            f"struct({outcome_sql}, '{parent}' as parent_table, {name}_id as parent_id)"
        )
        violations.append(expr(f"if({name}_kept, null, {violation_sql})"))
    row_outcome = coalesce(*violations, expr(f"struct({_KEPT_OUTCOME_SQL})"))
    return joined_df.withColumn("verdict", row_outcome).select(
        *rows.columns, "verdict.*"
    )


def cleanup_summary(outcomes: DataFrame) -> DataFrame:
    """Count the kept and removed rows of each shop table, including empty tables."""
    counts = outcomes.groupBy("table_name").agg(
        expr("count_if(outcome = 'kept') as kept_rows"),
        expr("count_if(outcome != 'kept') as removed_rows"),
    )
    table_names = outcomes.sparkSession.range(1).select(explode(lit(list(SHOP_TABLES))))
    return table_names.toDF("table_name").join(counts, "table_name", "left").fillna(0)


def _write_cleaned_table(
    rows: DataFrame, table: str, parents: dict[str, DataFrame], folder: str
) -> DataFrame:
    checked_df = materialize(check_foreign_keys(rows, table, parents))
    is_valid = col("outcome") == "kept"
    valid_df, quarantined_df = run_together(
        rows.sparkSession,
        lambda: append_missing_rows(
            checked_df.filter(is_valid).drop(*OUTCOME_COLUMNS),
            folder,
            f"{table}.parquet",
        ),
        lambda: append_missing_rows(
            checked_df.filter(~is_valid), f"{folder}/quarantine", table
        ),
    )
    valid_outcomes = valid_df.selectExpr(
        "id", f"struct({_KEPT_OUTCOME_SQL}) as verdict"
    ).select("id", "verdict.*")
    return valid_outcomes.union(quarantined_df.select("id", *OUTCOME_COLUMNS))

"""Integrity checks for the shop tables, covering constraints that file storage does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, count, explode, expr, lit, when

from marketloom.functions.joins import lookup_join
from marketloom.operators.orders.documents import ORDER_TYPES
from marketloom.sources.schemas import SHOP_TABLES
from marketloom.sources.tables import Shop
from marketloom.workspace import materialize

# Target number of keys per task when counting duplicates.
TASK_KEYS = 500_000

# Expected number of sampled rows for a hot key that is frequent enough to fill a task.
_SAMPLED_PER_TASK = 20

# Unique constraints as (table, rule, columns), in addition to each table's id.
UNIQUE_KEYS = (
    ("countries", "duplicate_name", ["country_name"]),
    ("stores", "duplicate_slug", ["slug"]),
    ("order_items", "duplicate_product", ["order_id", "product_id"]),
)

# Foreign keys per table: each ``<name>_id`` column references the given parent table.
REFERENCES = {
    "stores": {"country": "countries"},
    "products": {"store": "stores"},
    "shop_orders": {"store": "stores"},
    "order_items": {"order": "shop_orders", "product": "products"},
}

# Additional row-level rules per table, mapped to their violation conditions.
ROW_RULES = {
    "shop_orders": {"bad_type": f"order_type not in {tuple(ORDER_TYPES)}"},
    "order_items": {"foreign_product": "order_store != product_store"},
}


def find_integrity_violations(shop: Shop) -> DataFrame:
    """Return one row per table, row id and violated rule. Valid tables produce no rows."""
    violations = [*_find_row_violations(shop), *_find_duplicate_violations(shop)]
    return reduce(DataFrame.unionByName, violations).distinct()


def _find_row_violations(shop: Shop) -> list[DataFrame]:
    """Find nulls and violations of ``REFERENCES`` and ``ROW_RULES`` in one pass per table."""
    violations = []
    for table in SHOP_TABLES:
        df = shop.table(table)
        conditions = {
            "null_value": " or ".join(f"{column} is null" for column in df.columns)
        }
        for name, parent in REFERENCES.get(table, {}).items():
            df = lookup_join(
                df,
                _get_distinct_parent_keys(shop.table(parent), name),
                f"{name}_id",
                "left",
            )
            conditions[f"unknown_{name}"] = (
                f"{name}_id is not null and has_{name} is null"
            )
        conditions.update(ROW_RULES.get(table, {}))
        violated_rules = array(
            *(when(expr(condition), rule) for rule, condition in conditions.items())
        )
        violations.append(
            df.filter(
                " or ".join(f"({condition})" for condition in conditions.values())
            )
            .select(lit(table), "id", explode(violated_rules))
            .toDF("table_name", "row_id", "rule")
            .filter("rule is not null")
        )
    return violations


def _get_distinct_parent_keys(parent_df: DataFrame, name: str) -> DataFrame:
    """Return deduplicated parent keys, so that duplicate ids do not cause join fan-out."""
    store_columns = (
        [f"store_id as {name}_store"] if "store_id" in parent_df.columns else []
    )
    keys = _deduplicate_keys(
        parent_df.selectExpr(f"id as {name}_id", *store_columns), parent_df.count()
    )
    return keys.drop("is_repeated").withColumn(f"has_{name}", lit(True))


def _find_duplicate_violations(shop: Shop) -> list[DataFrame]:
    """Find unique key violations, aggregating instead of windowing to avoid skew on hot keys."""
    violations = []
    for table, rule, key in (
        *((t, "duplicate_id", ["id"]) for t in SHOP_TABLES),
        *UNIQUE_KEYS,
    ):
        df = shop.table(table).dropna(subset=key)
        duplicate_keys = _deduplicate_keys(
            df.select(key), shop.table(table).count()
        ).filter("is_repeated")
        duplicate_rows = (
            duplicate_keys
            if key == ["id"]
            else df.join(duplicate_keys, key, "left_semi")
        )
        columns = (f"'{table}' as table_name", "id as row_id", f"'{rule}' as rule")
        violations.append(duplicate_rows.selectExpr(*columns))
    return violations


def _deduplicate_keys(keys: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate ``keys`` (at most ``row_count`` rows) and flag duplicates with ``is_repeated``.

    Spark sizes tasks by compressed bytes, and ids compress so well that one task would hold over
    ten million. Partitions are sized by row count instead. Keys that occur more than once in a
    sample are known duplicates and skip the full count, which keeps hot keys out of the shuffle.
    """
    key_columns = keys.columns
    num_partitions = row_count // TASK_KEYS + 1
    is_repeated = (count("*") > 1).alias("is_repeated")
    if num_partitions == 1:
        return keys.groupBy(key_columns).agg(is_repeated)
    sample = keys.sample(_SAMPLED_PER_TASK / TASK_KEYS, seed=0)
    hot_keys = materialize(
        sample.groupBy(key_columns).agg(is_repeated).filter("is_repeated")
    )
    hot_key_lookup = broadcast(
        hot_keys.selectExpr(*(f"{name} as known_{name}" for name in key_columns))
    )
    is_hot_key = expr(" and ".join(f"{name} <=> known_{name}" for name in key_columns))
    remaining_keys = keys.join(hot_key_lookup, is_hot_key, "left_anti").repartition(
        num_partitions, *key_columns
    )
    return remaining_keys.groupBy(key_columns).agg(is_repeated).union(hot_keys)

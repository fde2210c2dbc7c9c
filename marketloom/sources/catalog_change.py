"""Row-level diff between two catalogs, represented as a single table that can be persisted."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from marketloom.sources.schemas import INPUT_TABLES, conform_to_schema
from marketloom.sources.stored_shop import CATALOG_TABLES, StoredShop
from marketloom.sources.tables import Shop

_NEW_ROWS = ", ".join(f"{name} struct<{INPUT_TABLES[name]}>" for name in CATALOG_TABLES)
CHANGED_ROW_SCHEMA = f"table_name string, id bigint, {_NEW_ROWS}"


@dataclass(frozen=True)
class CatalogChange:
    """Changed ``rows``, with new values in a struct named after the table (null for deletes)."""

    rows: DataFrame

    @classmethod
    def between(cls, old: Shop, new: Shop) -> CatalogChange:
        def pack_as_struct(shop: Shop, name: str, alias: str) -> DataFrame:
            df = conform_to_schema(shop.table(name), INPUT_TABLES[name])
            return df.select("id", struct("*").alias(alias))

        table_diffs = (
            pack_as_struct(new, name, name)
            .join(pack_as_struct(old, name, "earlier"), "id", "full")
            .filter(f"not {name} <=> earlier")
            .select(lit(name).alias("table_name"), "id", name)
            for name in CATALOG_TABLES
        )
        return cls(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), table_diffs
            )
        )

    def ids(self, name: str) -> DataFrame:
        return self.rows.filter(col("table_name") == name).select("id")

    def new_rows(self, name: str) -> DataFrame:
        return self.rows.filter(isnotnull(name)).select(f"{name}.*")

    def ids_changed_in(self, old: Shop, name: str, *columns: str) -> DataFrame:
        """Return the ids of rows that were inserted, deleted or updated in any of ``columns``."""
        unchanged_df = self.new_rows(name).join(
            old.table(name), ["id", *columns], "left_semi"
        )
        return self.ids(name).join(unchanged_df, "id", "left_anti")

    def applied_to(self, name: str, target_df: DataFrame) -> DataFrame:
        return target_df.join(self.ids(name), "id", "left_anti").unionByName(
            self.new_rows(name)
        )

    def write_to(self, target: StoredShop) -> None:
        """Apply the changes to the stored catalog. Idempotent, even after an interrupted run."""
        for name in CATALOG_TABLES:
            changes_df = self.rows.filter(col("table_name") == name)
            if not changes_df.isEmpty():
                target.tables[name].upsert(
                    self.new_rows(name), changes_df.filter(isnull(name))
                )

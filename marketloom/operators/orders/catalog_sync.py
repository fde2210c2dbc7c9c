"""Incremental sync of catalogue price and name changes to the affected order documents."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit, struct, to_json

from marketloom.operators.orders.documents import build_full_documents
from marketloom.operators.orders.reconciliation import diff_documents
from marketloom.operators.orders.sync import DocumentTable
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import ORDER_DOCUMENT_SCHEMA, conform_to_schema
from marketloom.sources.stored_shop import CATALOG_KEY, StoredShop
from marketloom.sources.tables import Shop
from marketloom.workspace import materialize

# The columns of each catalogue table that a document depends on.
TRACKED_COLUMNS = {
    "countries": ("country_name",),
    "stores": ("slug", "country_id"),
    "products": ("slug", "price"),
}
CATALOG_SNAPSHOT_SCHEMA = "table_name string, id bigint, shown string"


class CatalogSync:
    """Propagates catalogue changes in ``source`` to the order documents of ``stored_shop``.

    The catalogue is compared with the snapshot from the last repair. Only orders that reference an
    inserted, updated or deleted row are read, so unaffected orders add no cost. The first run in a
    folder has no snapshot and checks every document.

    Documents written by intake keep the names and prices at which their orders were accepted. A
    change that is reverted between two runs is not detected, even if a resync copied it meanwhile.
    """

    def __init__(
        self, stored_shop: StoredShop, source: Shop, synced_at: datetime
    ) -> None:
        spark = stored_shop.spark
        folder = stored_shop.folder
        stored_shop.create_if_absent(source, "shop_orders", "order_items")
        shop = stored_shop.over(source)
        self.documents = DocumentTable(spark, folder)
        self._shown = KeyedTable(
            spark, f"{folder}/shown_catalog", CATALOG_SNAPSHOT_SCHEMA, CATALOG_KEY
        )
        self._changes = materialize(_find_changed_rows(self._shown.read(), shop))
        if self._shown.exists():
            order_ids = stored_shop.orders_naming(self._changes, shop)
            shop = shop.only_orders(order_ids)
            existing = self.documents.table.rows_with(order_ids)
        else:
            stored_shop.index_references()
            existing = self.documents.table.read()
        # Without stored documents there is no join, so the range partitioning is preserved.
        expected = build_full_documents(
            shop, synced_at, in_ranges=not self.documents.exists()
        )
        differences = diff_documents(
            conform_to_schema(existing, ORDER_DOCUMENT_SCHEMA), expected
        )
        intake_documents = existing.filter("request_id is not null")
        self._differences = materialize(
            differences.join(intake_documents, "order_id", "left_anti")
        )

    def findings(self) -> DataFrame:
        """Return the differences from ``diff_documents`` that ``repair`` resolves."""
        return self._differences.drop("expected")

    def repair(self) -> None:
        """Write the affected documents and update the catalogue snapshot.

        Changed rows are invalidated in the snapshot first. After an interrupted run they are still
        detected as changed, even if the catalogue has since reverted to its old values.
        """
        if self._shown.exists():
            if self._changes.isEmpty():
                return
            self._shown.upsert(self._changes.withColumn("shown", expr("string(null)")))
        rebuilt = self._differences.filter("expected is not null").select("expected.*")
        if self.documents.exists():
            self.documents.repair(
                rebuilt, removed=self._differences.filter("expected is null")
            )
        else:
            self.documents.rebuild(rebuilt, in_ranges=True)
        is_deleted = isnull("shown")
        self._shown.upsert(
            self._changes.filter(~is_deleted), removed=self._changes.filter(is_deleted)
        )


def _find_changed_rows(snapshot: DataFrame, shop: Shop) -> DataFrame:
    """Return catalogue rows that differ from ``snapshot``. ``shown`` is null for deleted rows."""
    tables = (
        shop.table(name).select(lit(name), "id", to_json(struct(*columns)))
        for name, columns in TRACKED_COLUMNS.items()
    )
    current = reduce(DataFrame.union, tables).toDF(*snapshot.columns)
    joined = current.join(
        snapshot.withColumnRenamed("shown", "earlier"), list(CATALOG_KEY), "full"
    )
    return joined.filter("(shown = earlier) is not true").drop("earlier")

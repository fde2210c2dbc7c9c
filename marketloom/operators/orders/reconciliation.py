"""Finding and repairing order documents that are out of sync with the shop tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct

from marketloom.functions.rules import all_matches, first_match
from marketloom.operators.orders.documents import build_full_documents
from marketloom.operators.orders.sync import DocumentTable
from marketloom.sources.tables import Shop
from marketloom.workspace import materialize

_DIFF_EXCLUDED_COLUMNS = ("order_id", "synced_at")


class Reconciliation:
    """Compares the ``stored`` documents with those that a full sync of ``shop`` would write.

    Both sides are read once. Only the differences are materialized, each with its rebuilt document,
    so the cost of a repair is proportional to the number of changes.
    """

    def __init__(self, stored: DocumentTable, shop: Shop, synced_at: datetime) -> None:
        self.stored = stored
        expected = build_full_documents(shop, synced_at)
        self._differences = materialize(diff_documents(stored.read(), expected))

    def findings(self) -> DataFrame:
        return self._differences.drop("expected")

    def repair(self) -> None:
        """Upsert and delete documents in a single atomic write."""
        rebuilt = self._differences.filter("expected is not null").select("expected.*")
        self.stored.repair(
            rebuilt, removed=self._differences.filter("expected is null")
        )


def diff_documents(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per order whose document is ``missing``, ``orphaned`` or ``stale``.

    ``changed_fields`` lists the columns that differ in a stale document, and the ``expected``
    column holds the full expected document.
    """
    joined = _as_struct(stored, "stored").join(
        _as_struct(expected, "expected"), "order_id", "full"
    )
    compared_columns = sorted(set(expected.columns) - set(_DIFF_EXCLUDED_COLUMNS))
    mismatches = (
        expr(f"not stored.{name} <=> expected.{name}") for name in compared_columns
    )
    changed_fields = all_matches(zip(mismatches, compared_columns))
    unmatched_cases = [(isnull("stored"), "missing"), (isnull("expected"), "orphaned")]
    return (
        joined.withColumns(
            {
                "finding": first_match(unmatched_cases, "stale"),
                "changed": changed_fields,
            }
        )
        .filter("finding != 'stale' or size(changed) > 0")
        .selectExpr(
            "order_id",
            "finding",
            "if(finding = 'stale', changed, array()) as changed_fields",
            "stored.total_amount as stored_amount",
            "expected.total_amount as expected_amount",
            "expected",
        )
    )


def _as_struct(documents: DataFrame, name: str) -> DataFrame:
    return documents.select("order_id", struct("*").alias(name))

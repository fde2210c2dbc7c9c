"""Persisted running totals, updated incrementally from streaming deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketloom.sources.keyed_table import KeyedTable
from marketloom.workspace import materialize


class RunningTotals:
    """Running sums of ``measures`` grouped by ``keys``, both given as DDL strings.

    Each row records the last batch ID applied to it, so a replayed batch is not double-counted. A
    job that derives its deltas from another stored table must add them *before* updating that
    table, so that a replay produces either the same deltas or none.

    Set ``by_key`` to use key lookups for high-cardinality keys; otherwise each batch scans the
    whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        measures: str,
        by_key: bool = False,
    ) -> None:
        self.keys = StructType.fromDDL(keys).names
        self.by_key = by_key
        self.measures = StructType.fromDDL(measures).names
        self.table = KeyedTable(
            spark, path, f"{keys}, {measures}, last_batch bigint", self.keys
        )

    def start_from(self, initial_totals: DataFrame) -> None:
        """Initialize the table with one row per key, unless it already exists."""
        self.table.create_if_absent(initial_totals.withColumn("last_batch", lit(-1)))

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas`` to the totals. Negative values and duplicate keys are allowed."""
        agg_exprs = (F.sum(name).alias(f"{name}_change") for name in self.measures)
        net_deltas = deltas.groupBy(self.keys).agg(*agg_exprs)
        if self.by_key:
            net_deltas = materialize(net_deltas)
        current_totals = (
            self.table.matching(net_deltas) if self.by_key else self.table.read()
        )
        self.table.upsert(
            net_deltas.join(current_totals, self.keys, "left")
            .filter(f"last_batch is null or last_batch < {batch_id:d}")
            .selectExpr(
                *self.keys,
                *(
                    f"coalesce({name}, 0) + {name}_change as {name}"
                    for name in self.measures
                ),
                f"{batch_id:d} as last_batch",
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("last_batch")

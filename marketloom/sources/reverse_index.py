"""Secondary index for looking up rows of a keyed table by foreign key without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable


class ReverseIndex:
    """Maps ``column`` values to ``source`` table keys, stored as sorted (value, key) pairs.

    Files are range-partitioned on the whole pair, so a skewed value, such as one in a third of all
    rows, is written and read by many tasks. Writers of the source need not maintain the index:
    each lookup first applies any writes that have not been indexed yet.
    """

    def __init__(self, source: KeyedTable, column: str, path: str) -> None:
        source_schema = StructType.fromDDL(source.schema)
        key = [column, *source.key]
        schema = StructType([source_schema[name] for name in key]).toDDL()
        self.source = source
        self._pairs = KeyedTable(source.spark, f"{path}/pairs", schema, key)
        self._seen = KeyedTable(
            source.spark, f"{path}/seen", "last_write int", ["last_write"]
        )

    def keys_with(self, values: KeyBatch) -> DataFrame:
        """Return the source keys indexed under ``values``. Keys may be stale or duplicated."""
        if not values.is_empty:
            self.catch_up()
        return self._pairs.rows_with(values).select(self.source.key)

    def catch_up(self) -> None:
        """Index the source's new writes. An interrupted update is reapplied on the next call."""
        checkpoint = self._seen.read().first()
        last_write = self.source.last_write()
        if checkpoint and checkpoint.last_write == last_write:
            return
        if checkpoint:
            self._pairs.upsert(
                self._pairs_in(self.source.written_after(checkpoint.last_write))
            )
        else:
            self._pairs.replace(self._pairs_in(self.source.read()))
        self._seen.replace(
            self.source.spark.sql("select ? as last_write", args=[last_write])
        )

    def _pairs_in(self, df: DataFrame) -> DataFrame:
        return df.select(self._pairs.key).dropna()

"""Look up a batch of keys in a large table, using predicate pushdown to skip data."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property
from itertools import batched

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, octet_length

from marketloom.functions.sieve import BlockedBloomFilter
from marketloom.session import IN_LIST_SETTING, PREFERRED_SETTINGS, configure

# Maximum number of keys to collect and broadcast, and to push down as IN lists, respectively.
HELD_KEYS = 100_000
NAMED_KEYS = 4096

# Maximum total size in bytes of the string keys collected to the driver.
HELD_BYTES = 16 << 20


class KeyBatch:
    """The distinct keys in the given ``columns`` of ``df``, excluding keys that contain nulls.

    A small batch is pushed down as a Parquet row group and page filter, so a scan of a table sorted
    by the leading key column reads only the parts that contain those keys. A batch that exceeds
    ``HELD_KEYS`` or ``HELD_BYTES`` falls back to a regular join.
    """

    def __init__(self, df: DataFrame, *columns: str) -> None:
        self.spark = configure(df.sparkSession)
        self.columns = list(columns)
        self._keys = df.select(*columns).dropna().distinct()
        self.is_small = self.is_empty = False
        limited_df = self._keys.limit(HELD_KEYS + 1)
        byte_sizes = [
            octet_length(name) for name, dtype in limited_df.dtypes if dtype == "string"
        ]
        if (
            byte_sizes
            and (limited_df.agg(F.sum(sum(byte_sizes))).first()[0] or 0) > HELD_BYTES
        ):
            return
        arrow_keys = limited_df.toArrow()
        self.is_small = len(arrow_keys) <= HELD_KEYS
        self.is_empty = not len(arrow_keys)
        if self.is_small:
            self._keys = broadcast(
                self.spark.createDataFrame(arrow_keys, self._keys.schema)
            )
            self._leading = pc.unique(arrow_keys[0]).sort().to_pylist()

    def restrict(self, df: DataFrame, *columns: str) -> DataFrame:
        """Semi-join ``df`` to the keys. Pass ``columns`` if its key columns have other names."""
        join_keys = list(columns) or self.columns
        filtered_df = df.filter(self.condition(join_keys[0]))
        return filtered_df.join(
            self._keys.toDF(*join_keys), join_keys, "left_semi"
        ).select(df.columns)

    def sift(self, df: DataFrame, *columns: str) -> DataFrame:
        """Like ``restrict``, but large batches use a Bloom filter to shuffle fewer wide rows."""
        join_keys = list(columns) or self.columns
        if not self.is_small:
            casts = (
                col(name).cast(df.schema[name].dataType).alias(name)
                for name in join_keys
            )
            df = BlockedBloomFilter(
                self._keys.toDF(*join_keys).select(*casts)
            ).possible(df)
        return self.restrict(df, *join_keys)

    def condition(self, column: str) -> Column:
        """Build a predicate on the leading key column that never excludes a matching row."""
        if self.is_empty or not self.is_small:
            return lit(not self.is_empty)
        if len(self._leading) > NAMED_KEYS:
            return col(column).between(self._leading[0], self._leading[-1])
        return _build_or_predicate(
            [
                _build_in_predicate(column, keys)
                for keys in batched(self._leading, self._list_size)
            ]
        )

    def any_between(self, lower_bound: object, upper_bound: object) -> bool:
        """Return whether any leading key value is in the inclusive range. Small batches only."""
        index = bisect_left(self._leading, lower_bound)
        return index < len(self._leading) and self._leading[index] <= upper_bound

    @cached_property
    def _list_size(self) -> int:
        """Maximum IN list length. For longer lists, Parquet skips pages only by min/max key."""
        thresholds = (
            self.spark.conf.get(IN_LIST_SETTING),
            PREFERRED_SETTINGS[IN_LIST_SETTING],
        )
        return max(1, min(map(int, thresholds)))


def _build_in_predicate(column: str, keys: Sequence[object]) -> Column:
    """Build an IN predicate, using SQL text for ints and strings to avoid a JVM call per key."""
    if isinstance(keys[0], str):
        literals = (f"string(x'{key.encode().hex()}')" for key in keys)
    elif type(keys[0]) is int:
        literals = (f"{key}L" for key in keys)
    else:
        return col(column).isin(*keys)
    return expr(f"`{column}` in ({', '.join(literals)})")


def _build_or_predicate(conditions: list[Column]) -> Column:
    """Build a balanced OR tree, since both Spark and Parquet traverse it recursively."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return _build_or_predicate(conditions[:middle]) | _build_or_predicate(
        conditions[middle:]
    )

"""A materialized table of user vectors for iterative model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import BinaryType, StructType

from marketloom.functions.joins import salted_join
from marketloom.functions.vectors import to_matrix
from marketloom.workspace import materialize

# Maximum partial results merged by one task or the driver. Above this, use tree aggregation.
_FAN_IN = 32

_PARTIAL_SCHEMA = StructType().add("part", BinaryType())

CombineFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Moments(NamedTuple):
    """The mean vector and the population covariance matrix."""

    mean: np.ndarray
    covariance: np.ndarray


class VectorTable:
    """Wraps a materialized DataFrame with a ``user_id`` and a vector ``column``."""

    def __init__(self, df: DataFrame, column: str = "profile") -> None:
        self.rows, self.column = df, column
        self.spark = df.sparkSession

    @classmethod
    def of(cls, df: DataFrame, column: str = "profile") -> VectorTable:
        """Materialize ``df`` and wrap it."""
        return cls(materialize(df), column)

    @property
    def size(self) -> int:
        return self._shape[0]

    @property
    def width(self) -> int:
        return self._shape[1]

    @cached_property
    def moments(self) -> Moments:
        def compute_gram_matrix(vectors: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([np.ones(len(vectors)), vectors])
            return augmented.T @ augmented

        sums = self.total(compute_gram_matrix)
        means = sums.reshape(math.isqrt(sums.size), -1) / sums[0]
        mean = means[0, 1:]
        return Moments(mean, means[1:, 1:] - np.outer(mean, mean))

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Keep the vectors on the executors for a series of passes. Lost ones are read again."""
        self._vectors.persist()
        try:
            yield
        finally:
            self._vectors.unpersist()

    def total(self, aggregate_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``aggregate_batch`` over all vector batches, in one pass.

        ``aggregate_batch`` must return the same shape for every batch, such as the shape of a
        model's parameters.
        """
        return self.fold(lambda vectors, _: aggregate_batch(vectors), np.add)

    def fold(
        self, aggregate_batch: CombineFunction, combine: CombineFunction
    ) -> np.ndarray:
        """Aggregate like ``total``, merging the flattened partial results with ``combine``.

        ``combine`` must be associative and commutative. ``aggregate_batch`` also receives a hash
        of each user ID, which it can use for deterministic sampling.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (
                aggregate_batch(to_matrix(batch[0]), batch[1].to_numpy())
                for batch in batches
            )
            return _reduce_to_record_batch(
                (partial.astype(np.float64).ravel() for partial in partials), combine
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (
                np.frombuffer(partial.as_py())
                for batch in batches
                for partial in batch[0]
            )
            return _reduce_to_record_batch(partials, combine)

        partials, num_partitions = (
            self._vectors.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA),
            self._partitions,
        )
        while num_partitions > _FAN_IN:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            partials = partials.repartition(num_partitions).mapInArrow(
                merge_partials, _PARTIAL_SCHEMA
            )
        collected_partials = [np.frombuffer(row.part) for row in partials.collect()]
        if not collected_partials:
            raise ValueError(f"Nothing to fit on: no user has any {self.column}")
        return reduce(combine, collected_partials)

    def sample_rows(self, size: int, seed: int) -> DataFrame:
        """Sample about ``size`` rows deterministically by hashing the user ID."""
        if self.size <= size:
            return self.rows
        user_hash = shiftrightunsigned(xxhash64("user_id", lit(seed)), 1)
        return self.rows.filter(user_hash < (size << 63) // self.size)

    def sample(self, size: int, seed: int) -> np.ndarray:
        """Collect the vectors from ``sample_rows`` into a matrix, sorted by user ID."""
        sampled = self.sample_rows(size, seed).select("user_id", self.column).toArrow()
        return to_matrix(sampled.sort_by("user_id")[self.column])

    def some_distinct(self, limit: int) -> np.ndarray:
        """Return the first ``limit`` distinct vectors in sort order, or all if there are fewer."""
        vectors = self.rows.select(self.column).distinct()
        return to_matrix(vectors.orderBy(self.column).limit(limit).toArrow()[0])

    def distinct(self, *keys: str) -> DataFrame:
        """Deduplicate by vector and ``keys``, with the lowest user ID and user count (``weight``)."""
        return self.rows.groupBy(*keys, self.column).agg(
            F.min("user_id").alias("user_id"), count("*").alias("weight")
        )

    def with_results(self, vector_results: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-vector results back to users, salting to handle skew from shared vectors."""
        return salted_join(
            self.rows,
            vector_results,
            self.column,
            how,
            row_count=self.size,
            spread_by="user_id",
        )

    @cached_property
    def _shape(self) -> tuple[int, int]:
        size, width = self.rows.agg(count("*"), F.max(F.size(self.column))).collect()[0]
        return size, width or 0

    @cached_property
    def _vectors(self) -> DataFrame:
        return self.rows.select(self.column, xxhash64("user_id"))

    @cached_property
    def _partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()


def _reduce_to_record_batch(
    partials: Iterator[np.ndarray], combine: CombineFunction
) -> Iterator[pa.RecordBatch]:
    if (first := next(partials, None)) is not None:
        yield pa.record_batch({"part": [reduce(combine, partials, first).tobytes()]})

"""Distance joins over profiles without materializing row pairs.

The profile space is partitioned into cells with bounded row counts. A cell's *residents* (the build
side) are the profiles assigned to it, and its *visitors* (the probe side) are the profiles whose
search radius overlaps it. A task holds one cell's residents in memory as a matrix, streams the
visitors against it, and emits only per-visitor results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketloom.functions.ranking import with_running_total
from marketloom.functions.vectors import (
    DistanceTargets,
    elementwise_agg,
    split_batch,
    to_matrix,
)
from marketloom.operators.clustering.kd_tree import CUTS, NODES, Tree, divide
from marketloom.operators.clustering.vector_table import VectorTable
from marketloom.workspace import materialize, materialize_as_parquet

CELL_SIZE = 2048

# The top-level tree is split until no region holds more than 1 / REGIONS of the profiles.
# With twelve dimensions, this keeps the tree under about 3 MB.
REGIONS = 2048

Batches = Iterator[pa.RecordBatch]
CellFunction = Callable[[pa.RecordBatch, Batches], Batches]

# Skew threshold: a cell with more visitors than this is spread across multiple tasks.
TASK_VISITORS = 65_536

# Approximate maximum number of cells a task splits one oversized cell into, and the number of
# sampled rows per new cell.
_CELLS_PER_CUT = 256
_SAMPLE_PER_CELL = 32


@dataclass(frozen=True)
class KdPartitioner:
    """A two-level k-d tree partitioner. Only the size-bounded ``top`` tree is sent to every task.

    The leaves of ``top`` are *regions*. For small inputs, the regions are the cells. Otherwise each
    region has its own subtree, stored as rows of ``subtrees`` and sent only to that region's tasks.
    A region's cell IDs start at its offset in ``first_cells``.
    """

    top: Tree
    subtrees: DataFrame | None = None
    first_cells: np.ndarray | None = None

    @classmethod
    def covering(
        cls, profiles: VectorTable, cell_size: int = CELL_SIZE
    ) -> KdPartitioner:
        """Build a partitioner with about ``cell_size`` profiles per cell, and at most twice that.

        Cell boundaries do not affect results. Each iteration counts the rows per cell and splits
        oversized cells on the executors. Identical profiles cannot be split, so the caller must
        deduplicate them first.
        """
        spark = profiles.spark
        root_tree = Tree.one_cell(profiles.width)
        if profiles.size <= cell_size:
            return cls(root_tree)
        region_size = max(cell_size, profiles.size // REGIONS)
        sizes = spark.sql("select 0 as cell, ? as size", args=[profiles.size])
        regions, sizes = cls(root_tree)._refined(profiles.rows, sizes, region_size)
        if region_size == cell_size:
            return regions
        region_ids = explode(sequence(lit(0), lit(regions.count - 1))).alias("region")
        roots = spark.createDataFrame(root_tree.to_rows()).select("*", region_ids)
        partitioner = cls(regions.top, roots, np.arange(regions.count + 1))
        return partitioner._refined(profiles.rows, sizes, cell_size)[0]

    @property
    def count(self) -> int:
        return (
            len(self.top.leaves) if self.subtrees is None else int(self.first_cells[-1])
        )

    def region(self) -> Column:
        """Return an expression that maps a row's ``cell`` to its region."""
        offsets = self.first_cells

        @arrow_udf("int")
        def region_of(cell_ids: pa.Array) -> pa.Array:
            return pa.array(offsets.searchsorted(cell_ids, "right") - 1, pa.int32())

        return col("cell") if self.subtrees is None else region_of("cell")

    def settle(self, profiles: DataFrame) -> DataFrame:
        """Assign each profile to the cell that contains it, adding a ``cell`` column."""
        top = self.top

        @arrow_udf("int")
        def find_leaf(vectors: pa.Array) -> pa.Array:
            return top.homes(vectors)

        return self.descend(
            profiles.withColumn("cell", find_leaf("profile")),
            lambda tree, batch: batch.append_column(
                "cell", tree.homes(batch["profile"])
            ),
        )

    def descend(
        self, df: DataFrame, assign_fn: Callable[[Tree, pa.RecordBatch], pa.RecordBatch]
    ) -> DataFrame:
        """Route rows from top-level regions to their final cells.

        The last column of ``df`` must be ``cell``, holding a leaf of ``top``. ``assign_fn``
        receives a region's subtree and a batch without that column, and appends the new ``cell``.
        """
        if self.subtrees is None:
            return df
        offsets = self.first_cells
        columns = df.columns[:-1]

        def assign_cells(nodes: pa.RecordBatch, visitors: Batches) -> Batches:
            tree = Tree.from_rows(nodes, offsets[nodes["cell"][0].as_py()])
            return (assign_fn(tree, batch.select(columns)) for batch in visitors)

        nodes = self.subtrees.withColumnRenamed("region", "cell")
        return cogroup_skewed_cells(
            nodes, df, len(self.top.leaves), assign_cells, df.schema
        )

    def map_subtrees(
        self,
        df: DataFrame,
        map_fn: Callable[[int, Tree, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to each ``region``, its subtree and the rows of ``df`` for its cells."""
        offsets = self.first_cells

        def map_region(nodes: pa.Table, region_rows: pa.Table) -> pa.Table:
            region = nodes["region"][0].as_py()
            result = map_fn(region, Tree.from_rows(nodes, offsets[region]), region_rows)
            return result.append_column(
                "region", pa.repeat(nodes["region"][0], len(result))
            )

        by_region = df.withColumn("region", self.region()).groupBy("region")
        cogrouped = self.subtrees.groupBy("region").cogroup(by_region)
        return materialize(cogrouped.applyInArrow(map_region, f"{schema}, region int"))

    def _refined(
        self, profiles: DataFrame, sizes: DataFrame, size: int
    ) -> tuple[KdPartitioner, DataFrame]:
        """Split cells to about ``size`` rows; return the new partitioner and updated ``sizes``."""
        partitioner = self
        oversized = sizes.filter(col("size") > size)
        while (
            expanded := partitioner._grown(partitioner._cuts(profiles, oversized, size))
        ).count > partitioner.count:
            cell_stats = compute_cell_stats(
                expanded.settle(profiles), expanded, F.count("*").alias("size")
            )
            sizes = materialize_as_parquet(cell_stats)
            partitioner = expanded._fitted(sizes)
            oversized = sizes.filter(col("size") > 2 * size)
            if oversized.isEmpty():
                break
        return partitioner, sizes

    def _cuts(self, profiles: DataFrame, oversized: DataFrame, size: int) -> DataFrame:
        samples_per_cell = min(size, _SAMPLE_PER_CELL)
        fraction_sql = f"least(size / {size}, {_CELLS_PER_CUT}) * {samples_per_cell} / size as share"
        uniform_hash = shiftrightunsigned(xxhash64("user_id"), 11) / 2**53
        assigned = self.settle(profiles.select("profile", uniform_hash.alias("draw")))
        samples = assigned.join(
            oversized.selectExpr("cell", fraction_sql), "cell"
        ).filter("draw < share")
        return samples.groupBy("cell").applyInArrow(
            lambda sample: divide(sample, samples_per_cell), CUTS
        )

    def _grown(self, splits: DataFrame) -> KdPartitioner:
        if self.subtrees is None:
            return KdPartitioner(self.top.grown(splits.toArrow()))
        subtrees = self.map_subtrees(
            splits, lambda _, tree, rows: tree.grown(rows).to_rows(), NODES
        )
        leaf_counts = (
            subtrees.filter("first_child < 0").groupBy("region").count().toArrow()
        )
        return KdPartitioner(
            self.top,
            subtrees,
            np.append(0, np.cumsum(leaf_counts.sort_by("region")["count"])),
        )

    def _fitted(self, cell_stats: DataFrame) -> KdPartitioner:
        if self.subtrees is None:
            return KdPartitioner(self.top.fitted(cell_stats.toArrow()))
        fitted = self.map_subtrees(
            cell_stats, lambda _, tree, rows: tree.fitted(rows).to_rows(), NODES
        )
        return replace(self, subtrees=fitted)


def compute_cell_stats(
    residents: DataFrame, partitioner: KdPartitioner, *figures: Column
) -> DataFrame:
    """Compute the bounding box (``min``, ``max``) and the ``figures`` aggregates per ``cell``."""
    num_dims = partitioner.top.low.shape[1]
    bounds = (
        elementwise_agg(agg + "(profile[{i}])", num_dims).alias(agg)
        for agg in ("min", "max")
    )
    return residents.groupBy("cell").agg(*bounds, *figures)


def cogroup_cells(
    residents: DataFrame,
    visitors: DataFrame,
    num_cells: int,
    cell_fn: CellFunction,
    schema: StructType | str,
    *order: str,
) -> DataFrame:
    """Call ``cell_fn(residents, visitors)`` for each ``cell`` that has rows on both sides.

    Cell IDs are in ``range(num_cells)``. Unlike Spark's cogroup, this holds only the residents in
    memory, so a cell can have any number of visitors. The work is CPU-bound, so the partition count
    is set explicitly rather than left to adaptive query execution, which sizes partitions by bytes.
    Each side is sorted by the columns in ``order``.
    """

    def process_partition(batches: Batches) -> Batches:
        for _, cell_batches in groupby(
            _split_by_cell_and_side(batches), lambda batch: batch["cell"][0]
        ):
            resident_batch = None
            for is_visitor, side_batches in groupby(
                cell_batches, lambda batch: batch["visiting"][0].as_py()
            ):
                if not is_visitor:
                    resident_batch = pa.concat_batches(list(side_batches))
                elif resident_batch is not None:
                    size = len(resident_batch)
                    yield from cell_fn(
                        resident_batch,
                        (
                            chunk
                            for batch in side_batches
                            for chunk in split_batch(batch, size)
                        ),
                    )

    spark = residents.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        num_cells, max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    return (
        residents.withColumn("visiting", lit(0))
        .unionByName(visitors.withColumn("visiting", lit(1)), allowMissingColumns=True)
        .repartitionById(max(num_partitions, 1), "cell")
        .sortWithinPartitions("cell", "visiting", *order)
        .mapInArrow(lambda batches: _merged(process_partition(batches)), schema)
    )


def cogroup_skewed_cells(
    residents: DataFrame,
    visitors: DataFrame,
    num_cells: int,
    cell_fn: CellFunction,
    schema: StructType | str,
    skew_threshold: int = TASK_VISITORS,
) -> DataFrame:
    """Run ``cogroup_cells`` with salting. ``cell_fn`` must process each visitor independently.

    If a cell has more than ``skew_threshold`` visitors, its residents are replicated and its
    visitors are hash-partitioned across the replicas.
    """
    visitors = materialize(visitors)
    counts = visitors.groupBy("cell").count().filter(col("count") > skew_threshold)
    skewed_cells = counts.selectExpr(
        "cell", f"count div {skew_threshold:d} + 1 as copies"
    )
    num_replicas = skewed_cells.agg(F.sum("copies")).first()[0]
    if not num_replicas:
        return cogroup_cells(residents, visitors, num_cells, cell_fn, schema)
    skewed_cells = materialize_as_parquet(
        with_running_total(skewed_cells, "earlier", "copies", "cell")
    )

    def salt_cells(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.join(skewed_cells, "cell", "left").withColumn("copy", salt)
        salted_cell = expr(f"int(coalesce({num_cells:d} + earlier + copy, cell))")
        return salted_df.withColumn("cell", salted_cell).select(df.columns)

    return cogroup_cells(
        salt_cells(residents, expr("explode_outer(sequence(0, copies - 1))")),
        salt_cells(visitors, expr("pmod(xxhash64(profile), copies)")),
        num_cells + num_replicas,
        cell_fn,
        schema,
    )


def make_distance_function(
    residents: pa.RecordBatch,
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that computes the visitors-by-residents matrix of squared distances."""
    targets = DistanceTargets(to_matrix(residents["profile"]))
    return lambda visitors: targets.squared_distances(to_matrix(visitors["profile"]))


def replicate_to_cells(visitors: DataFrame, num_cells: int) -> DataFrame:
    """Replicate each visitor to every ``cell``, for metrics not bounded by a search radius."""
    return visitors.withColumn("cell", explode(sequence(lit(0), lit(num_cells - 1))))


def _merged(batches: Batches, min_rows: int = 8192) -> Batches:
    """Coalesce small batches to amortize the fixed cost of sending each one to the JVM."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _split_by_cell_and_side(batches: Batches) -> Batches:
    """Split sorted batches wherever the cell or the join side changes."""
    for batch in batches:
        group_keys = batch["cell"].to_numpy() * 2 + batch["visiting"].to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(group_keys)) + 1), len(batch)]
        yield from (batch.slice(start, end - start) for start, end in pairwise(bounds))

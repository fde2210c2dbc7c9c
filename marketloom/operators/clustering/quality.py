"""Clustering quality metrics for segment assignments. Noise users are excluded."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    greatest,
    lit,
    stddev_pop,
    struct,
    when,
)

from marketloom.functions.joins import salted_join
from marketloom.functions.ranking import with_row_number
from marketloom.operators.clustering.cells import (
    Batches,
    make_distance_function,
    replicate_to_cells,
    cogroup_cells,
)
from marketloom.operators.clustering.estimates import (
    SILHOUETTE_TOLERANCE,
    SampleStats,
    estimate_means,
)
from marketloom.operators.clustering.vector_table import VectorTable
from marketloom.operators.segments.labels import filter_segment_members

MAX_BLOCK_SIZE = 16_384

# Up to this many segments per block, one matrix product each is the fastest way to sum distances.
_FEW_SEGMENTS = 32

_PARTIAL_DISTANCE_SCHEMA = (
    "user_id string, segment_id bigint, target bigint, distance double"
)


def user_silhouettes(
    profiles: DataFrame, assignments: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Compute the exact Euclidean silhouette (Rousseeuw, 1987) of every segment member.

    This requires all pairwise distances between distinct profiles. They are computed in blocks and
    aggregated immediately in both directions, so no pair is materialized as a row and each pair of
    blocks is compared only once. See ``cluster_quality`` for a linear-time estimate of the mean.
    """
    labeled = VectorTable.of(
        profiles.join(filter_segment_members(assignments), "user_id")
    )
    points, num_blocks = _assign_blocks(labeled, max_block_size)
    # Treat the blocks as a ring and replicate each to the half that follows it. Of two opposite
    # blocks, only the first is replicated to the other.
    max_offset_sql = f"({num_blocks} - if(home < {num_blocks // 2}, 0, 1)) div 2"
    cells = expr(
        f"explode(transform(sequence(home, home + {max_offset_sql}), c -> int(c % {num_blocks})))"
    )
    queries = points.withColumnRenamed("cell", "home").withColumn("cell", cells)
    partials = cogroup_cells(
        points,
        queries,
        num_blocks,
        _partial_mutual_distances,
        _PARTIAL_DISTANCE_SCHEMA,
        "segment_id",
    )
    join_key = struct("segment_id", "profile").alias("point")
    metric_columns = ("own_distance", "other_distance", "silhouette")
    scores = points.join(
        _scores_from_partials(partials), ["user_id", "segment_id"]
    ).select(join_key, *metric_columns)
    users = labeled.rows.select("user_id", "segment_id", join_key)
    user_scores = salted_join(
        users, scores, "point", "inner", row_count=labeled.size, spread_by="user_id"
    )
    return user_scores.select("user_id", "segment_id", *metric_columns)


def cluster_quality(
    profiles: DataFrame,
    assignments: DataFrame,
    tolerance: float = SILHOUETTE_TOLERANCE,
    seed: int = 42,
) -> DataFrame:
    """Return one row with the inertia, Calinski-Harabasz index and mean silhouette.

    The first two are exact. The silhouette is estimated to within ``tolerance`` from a sample of
    users, each scored exactly against all members. A tolerance of 0 scores every user.
    """
    labeled = VectorTable.of(
        profiles.join(filter_segment_members(assignments), "user_id")
    )

    def score_sample(sample_size: int) -> SampleStats:
        scores = _compute_silhouettes(
            labeled, labeled.sample_rows(sample_size, seed), MAX_BLOCK_SIZE
        )
        aggregations = count("*"), avg("silhouette"), stddev_pop("silhouette")
        num_sampled, mean, stddev = scores.agg(*aggregations).first()
        return SampleStats(
            labeled.size if sample_size >= labeled.size else num_sampled,
            [mean],
            stddev or 0.0,
        )

    (silhouette,) = estimate_means(tolerance, labeled.size, score_sample)
    variance_sql = " + ".join(
        ["0d", *(f"var_pop(profile[{i}])" for i in range(labeled.width))]
    )
    calinski_harabasz = expr(
        """if(inertia = 0, 1d, (greatest(total_ss - inertia, 0d) / (segment_count - 1))
                               / (inertia / (user_count - segment_count)))"""
    )
    is_defined = expr("segment_count > 1 and segment_count < user_count")
    return (
        labeled.rows.rollup("segment_id")
        .agg(count("*").alias("users"), expr(f"count(*) * ({variance_sql}) as squares"))
        .selectExpr(
            "coalesce(max(users), 0) as user_count",
            "count(segment_id) as segment_count",
            "coalesce(sum(squares) filter (where segment_id is not null), 0d) as inertia",
            "sum(squares) filter (where segment_id is null) as total_ss",
        )
        .withColumn("calinski_harabasz", when(is_defined, calinski_harabasz))
        .withColumn("silhouette", when(is_defined, lit(silhouette).cast("double")))
        .drop("total_ss")
    )


def _compute_silhouettes(
    labeled: VectorTable, users: DataFrame, max_block_size: int
) -> DataFrame:
    """Score ``users``, a subset of ``labeled``, against all of ``labeled`` block by block."""
    points, num_blocks = _assign_blocks(labeled, max_block_size)
    queries = replicate_to_cells(
        users.select("user_id", "segment_id", "profile"), num_blocks
    )
    return _scores_from_partials(
        cogroup_cells(
            points,
            queries,
            num_blocks,
            _partial_mean_distances,
            _PARTIAL_DISTANCE_SCHEMA,
        )
    )


def _assign_blocks(labeled: VectorTable, max_block_size: int) -> tuple[DataFrame, int]:
    """The distinct profiles of each segment with their block as ``cell``, and how many blocks."""
    points = with_row_number(
        labeled.distinct("segment_id"), "position", "segment_id", "user_id"
    )
    num_points = points.count()
    parallelism = labeled.spark.sparkContext.defaultParallelism
    # Use equal-sized blocks in full task waves so that no core is idle at the end of the stage.
    num_waves = num_points // (parallelism * max_block_size) + 1
    block_size = min(
        max_block_size, max(1024, math.ceil(num_points / (parallelism * num_waves)))
    )
    num_blocks = max(1, math.ceil(num_points / block_size))
    sizes = labeled.rows.groupBy("segment_id").agg(count("*").alias("segment_size"))
    cell_sql = f"int(position div {block_size}) as cell"
    columns = ("user_id", "segment_id", "profile", "weight", "segment_size", cell_sql)
    return points.join(sizes, "segment_id").selectExpr(*columns), num_blocks


def _scores_from_partials(partials: DataFrame) -> DataFrame:
    return (
        partials.groupBy("user_id", "segment_id", "target")
        .agg(F.sum("distance").alias("distance"))
        .groupBy("user_id", "segment_id")
        .agg(
            expr("min(distance) filter (where target = segment_id) as own_distance"),
            expr("min(distance) filter (where target != segment_id) as other_distance"),
        )
        .withColumn("larger", greatest("own_distance", "other_distance"))
        .withColumn("ratio", expr("try_divide(other_distance - own_distance, larger)"))
        .withColumn(
            "silhouette", expr("if(other_distance is null, null, coalesce(ratio, 0d))")
        )
        .drop("larger", "ratio")
    )


class _Block:
    """A block of points, prepared for summing the distances to them by segment."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows = rows = rows.sort_by("segment_id")
        self.measure = make_distance_function(rows)
        self.weights = rows["weight"].to_numpy().astype(float)
        self.targets, self.starts = np.unique(
            rows["segment_id"].to_numpy(), return_index=True
        )
        self.sizes = rows["segment_size"].to_numpy()[self.starts]
        self.partial = np.add.reduceat(self.weights, self.starts) < self.sizes

    def distances(self, visitors: pa.RecordBatch) -> np.ndarray:
        squared_distances = self.measure(visitors)
        return np.sqrt(squared_distances, out=squared_distances)

    def parts(self, visitors: pa.RecordBatch, distances: np.ndarray) -> pa.RecordBatch:
        """Return this block's partial mean distance per query point and ``target`` segment.

        Blocks are ordered by segment, so at most two of a block's segments span other blocks. Of
        the fully contained segments, only the query point's own and the nearest other can affect
        its score, so the rest are dropped.
        """
        is_own_segment = visitors["segment_id"].to_numpy()[:, None] == self.targets
        other_counts = self.sizes - is_own_segment
        means = self._sums(distances) / other_counts.clip(min=1)
        keep_mask = is_own_segment | self.partial
        keep_mask[
            np.arange(len(visitors)), np.where(keep_mask, np.inf, means).argmin(axis=1)
        ] = True
        rows, columns = np.nonzero(keep_mask & (other_counts > 0))
        users = visitors.select(["user_id", "segment_id"]).take(rows)
        return _to_partials_batch(users, self.targets[columns], means[rows, columns])

    def _sums(self, distances: np.ndarray) -> np.ndarray:
        if len(self.targets) > _FEW_SEGMENTS:
            return np.add.reduceat(distances * self.weights, self.starts, axis=1)
        spans = pairwise([*self.starts, len(self.rows)])
        return np.column_stack(
            [distances[:, start:end] @ self.weights[start:end] for start, end in spans]
        )


def _partial_mean_distances(held: pa.RecordBatch, visitors: Batches) -> Batches:
    block = _Block(held)
    return (block.parts(batch, block.distances(batch)) for batch in visitors)


def _partial_mutual_distances(held: pa.RecordBatch, visitors: Batches) -> Batches:
    """Yield partial mean distances for query points (``visitors``) and block points (``held``).

    Only query points from other blocks contribute to the block points' partials. Query points are
    sorted by segment, so each block point needs only one running sum at a time. Of the segments
    seen in full, only the nearest is kept for each block point.
    """
    block = _Block(held)
    segments = block.rows["segment_id"].to_numpy()
    min_distances = np.full(len(held), np.inf)
    nearest = np.zeros(len(held), np.int64)
    target, target_size, num_seen, sums = None, 0, 0, 0.0

    def flush_segment() -> Batches:
        if 0 < num_seen < target_size:
            means = sums / (target_size - (segments == target))
            yield _to_partials_batch(block.rows, np.full(len(held), target), means)
        elif num_seen:
            nearest[sums / target_size < min_distances] = target
            np.minimum(min_distances, sums / target_size, out=min_distances)

    for batch in visitors:
        distances = block.distances(batch)
        yield block.parts(batch, distances)
        is_cross_block = batch["home"].to_numpy() != batch["cell"].to_numpy()
        weights = batch["weight"].to_numpy() * is_cross_block.astype(float)
        batch_segments, starts = np.unique(
            batch["segment_id"].to_numpy(), return_index=True
        )
        for segment, (start, end) in zip(
            batch_segments, pairwise([*starts, len(batch)])
        ):
            if segment != target:
                yield from flush_segment()
                target, target_size, num_seen, sums = (
                    segment,
                    batch["segment_size"][start].as_py(),
                    0,
                    0.0,
                )
            if num_users := weights[start:end].sum():
                num_seen, sums = (
                    num_seen + num_users,
                    sums + weights[start:end] @ distances[start:end],
                )
    yield from flush_segment()
    yield _to_partials_batch(block.rows, nearest, min_distances).filter(
        min_distances < np.inf
    )


def _to_partials_batch(
    users: pa.RecordBatch, targets: np.ndarray, means: np.ndarray
) -> pa.RecordBatch:
    batch = users.select(["user_id", "segment_id"]).append_column(
        "target", pa.array(targets)
    )
    return batch.append_column("distance", pa.array(means))

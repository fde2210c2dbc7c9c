"""Compute segment centres and assign users to the nearest one."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from marketloom.functions.vectors import (
    DistanceTargets,
    elementwise_agg,
    split_batch,
    to_matrix,
)
from marketloom.operators.clustering.cells import (
    Batches,
    replicate_to_cells,
    cogroup_cells,
)
from marketloom.operators.embeddings.profiles import PROFILE_WIDTH
from marketloom.operators.segments.labels import filter_segment_members

# Maximum number of centres to broadcast to every task (about 3 MB).
MAX_BROADCAST_CENTERS = 32_768

_NEAREST_SCHEMA = "user_id string, segment_id bigint, distance double, runner_up double"


def cluster_centers(
    profiles: DataFrame, assignments: DataFrame, width: int = PROFILE_WIDTH
) -> DataFrame:
    """Compute each segment's size, mean profile and within-cluster sum of squares."""
    variance_sql = " + ".join(f"var_pop(profile[{i}])" for i in range(width))
    return (
        profiles.join(filter_segment_members(assignments), "user_id")
        .groupBy("segment_id")
        .agg(
            count("*").alias("user_count"),
            elementwise_agg("avg(profile[{i}])", width).alias("center"),
            expr(f"count(*) * ({variance_sql}) as within_ss"),
        )
    )


def collect_centers(
    centers: DataFrame, limit: int = MAX_BROADCAST_CENTERS
) -> tuple[np.ndarray, np.ndarray] | None:
    """Collect sorted segment ids and their centres, or return None above ``limit`` rows."""
    collected = (
        centers.select("segment_id", "center")
        .limit(limit + 1)
        .toArrow()
        .sort_by("segment_id")
    )
    return (
        (collected[0].to_numpy(), to_matrix(collected[1]))
        if len(collected) <= limit
        else None
    )


def nearest_segments(
    profiles: DataFrame,
    centers: DataFrame,
    broadcast_limit: int = MAX_BROADCAST_CENTERS,
) -> DataFrame:
    """Find each user's nearest centre and the ``margin`` to the second nearest.

    Ties go to the lowest segment id. Up to ``broadcast_limit`` centres are broadcast. Above that,
    the centres are partitioned into blocks and the users are replicated to every block.
    """
    users = profiles.select("user_id", "profile")
    collected = collect_centers(centers, broadcast_limit)
    if collected is None:
        nearest = _nearest_by_blocks(users, centers, broadcast_limit)
    else:
        nearest = users.mapInArrow(
            lambda batches: _find_two_nearest_centers(*collected, batches),
            _NEAREST_SCHEMA,
        )
        nearest = nearest if len(collected[0]) else nearest.limit(0)
    return nearest.withColumn("margin", expr("runner_up - distance")).drop("runner_up")


def classify_unlabeled(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find the nearest segment for each unassigned user. Noise counts as an assignment."""
    unlabeled = profiles.join(assignments, "user_id", "left_anti")
    return nearest_segments(unlabeled, cluster_centers(profiles, assignments))


def segment_migration(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Break down each stored segment, including noise, by its users' current nearest centre."""
    nearest = nearest_segments(profiles, cluster_centers(profiles, assignments))
    share = col("user_count") / F.sum("user_count").over(
        Window.partitionBy("from_segment")
    )
    return (
        assignments.selectExpr("user_id", "segment_id as from_segment")
        .join(nearest.selectExpr("user_id", "segment_id as to_segment"), "user_id")
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("user_count"))
        .withColumn("share", share)
    )


def _find_two_nearest_centers(
    segment_ids: np.ndarray, centers: np.ndarray, batches: Batches
) -> Batches:
    targets = DistanceTargets(centers)
    for batch in (
        chunk
        for input_batch in batches
        for chunk in split_batch(input_batch, len(centers))
    ):
        distances = np.sqrt(targets.squared_distances(to_matrix(batch["profile"])))
        rows = np.arange(len(batch))
        nearest_idx = distances.argmin(axis=1)
        nearest_distances = distances[rows, nearest_idx]
        distances[rows, nearest_idx] = np.inf
        second_distances = distances.min(axis=1)
        yield pa.record_batch(
            {
                "user_id": batch["user_id"],
                "segment_id": segment_ids[nearest_idx],
                "distance": nearest_distances,
                "runner_up": pa.array(
                    second_distances, mask=np.isinf(second_distances)
                ),
            }
        )


def _nearest_by_blocks(
    users: DataFrame, centers: DataFrame, block_size: int
) -> DataFrame:
    def search_block(block_centers: pa.RecordBatch, query_batches: Batches) -> Batches:
        block_centers = block_centers.sort_by("segment_id")
        return _find_two_nearest_centers(
            block_centers["segment_id"].to_numpy(),
            to_matrix(block_centers["center"]),
            query_batches,
        )

    num_blocks = math.ceil(centers.count() / block_size)
    block_id = pmod(F.hash("segment_id"), lit(num_blocks)).alias("cell")
    partitioned_centers = centers.select("segment_id", "center", block_id)
    return (
        cogroup_cells(
            partitioned_centers,
            replicate_to_cells(users, num_blocks),
            num_blocks,
            search_block,
            _NEAREST_SCHEMA,
        )
        .groupBy("user_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(distance, segment_id, runner_up))) as best"
            )
        )
        .selectExpr(
            "user_id",
            "best[0].segment_id as segment_id",
            "best[0].distance as distance",
            "least(best[0].runner_up, get(best, 1).distance) as runner_up",
        )
    )

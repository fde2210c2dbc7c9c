"""Exact DBSCAN (Ester et al., 1996) over user profiles.

Identical profiles are deduplicated into one weighted point. Each cell counts the neighbours of
its query points and connects its own core points into local clusters (*patches*). Only edges
between local clusters, never between individual neighbours, are shuffled and merged into segments.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
)

from marketloom.functions.ranking import with_row_number, with_running_total
from marketloom.functions.vectors import DistanceTargets, split_batch, to_matrix
from marketloom.operators.clustering.cells import (
    CELL_SIZE,
    Batches,
    KdPartitioner,
    cogroup_skewed_cells,
    cogroup_cells,
)
from marketloom.operators.clustering.components import (
    connected_components,
    merge_labels,
)
from marketloom.operators.clustering.kmeans import KMeansSettings, kmeans_segments
from marketloom.operators.clustering.neighbors import nearest_residents
from marketloom.operators.clustering.reach import NeighbourIndex
from marketloom.operators.clustering.vector_table import VectorTable
from marketloom.operators.segments.labels import NOISE_SEGMENT_ID
from marketloom.workspace import materialize

# The radius is itself a distance between two users, so rounding could otherwise exclude that pair.
_RADIUS_TOLERANCE = 1e-9


class Density:
    """Deduplicated ``profiles`` partitioned into cells, with the neighbourhood radius ``eps``.

    By default ``eps`` is the 90th percentile of the users' nearest-neighbour distances.
    """

    def __init__(
        self,
        profiles: VectorTable,
        eps: float | None = None,
        cell_size: int = CELL_SIZE,
    ) -> None:
        if profiles.size < 2:
            raise ValueError("Density clustering needs at least 2 profiles")
        distinct = VectorTable.of(profiles.distinct())
        self.profiles = profiles
        self.cells = KdPartitioner.covering(distinct, cell_size)
        self.points = materialize(self.cells.settle(distinct.rows))
        self.eps = self._nearest_distance_quantile(0.9) if eps is None else float(eps)

    def classify(self, min_samples: int) -> DataFrame:
        """Flag each point as ``core`` if at least ``min_samples`` users are within ``eps``.

        Most core points meet the threshold in their own cell and skip the cross-cell search.
        """
        radius = self.eps + _RADIUS_TOLERANCE

        def count_neighbors(
            cell_points: pa.RecordBatch, query_batches: Batches
        ) -> Batches:
            targets = DistanceTargets(to_matrix(cell_points["profile"]))
            weights = cell_points["weight"].to_numpy()
            for batch in query_batches:
                rows, neighbors, _ = targets.pairs_within(
                    to_matrix(batch["profile"]), radius
                )
                counts = np.bincount(rows, weights[neighbors], len(batch)).astype(float)
                yield pa.record_batch(
                    {"user_id": batch["user_id"], "users": counts}
                ).filter(counts > 0)

        index = NeighbourIndex.among(self.points, self.cells, radius)
        schema = "user_id string, users double"
        local_counts = cogroup_cells(
            self.points, self.points, self.cells.count, count_neighbors, schema
        )
        below_threshold = local_counts.filter(col("users") < min_samples)
        queries = self.points.join(below_threshold, "user_id", "left_semi").select(
            "user_id", "profile"
        )
        queries = materialize(queries)
        core_flags = (
            cogroup_skewed_cells(
                self.points,
                index.visits(queries),
                self.cells.count,
                count_neighbors,
                schema,
            )
            .union(index.clumps(queries).select("user_id", "users"))
            .groupBy("user_id")
            .agg((F.sum("users") >= min_samples).alias("core"))
        )
        classified = self.points.dropna(subset="user_id").join(
            core_flags, "user_id", "left"
        )
        return materialize(classified.fillna(True, "core"))

    def segments(self, classified: DataFrame) -> DataFrame:
        """Assign each user a ``segment_id`` and ``role`` from the output of ``classify``."""
        point_clusters = materialize(self._touched_patches(classified))
        edges = point_clusters.filter("core").selectExpr(
            "patches[0] as a", "explode(patches) as b"
        )
        local_clusters = materialize(
            point_clusters.select("*", posexplode("patches").alias("index", "patch"))
            .groupBy("patch")
            .agg(expr("sum(if(core and index = 0, weight, 0)) as core_users"))
            .join(
                connected_components(edges).toDF("patch", "component"), "patch", "left"
            )
            .withColumn("component", coalesce("component", "patch"))
        )
        components = local_clusters.groupBy("component").agg(
            F.sum("core_users").alias("core_users"), F.min("patch").alias("lowest_user")
        )
        numbered = with_row_number(
            components, "segment_id", desc("core_users"), "lowest_user"
        )
        segment_lookup = local_clusters.join(numbered, "component").select(
            "patch", "segment_id"
        )
        assignments = (
            point_clusters.select("profile", "core", explode("patches").alias("patch"))
            .join(segment_lookup, "patch")
            .groupBy("profile", "core")
            .agg(F.min("segment_id").alias("segment_id"))
        )
        return self.profiles.with_results(assignments, "left").selectExpr(
            "user_id",
            f"coalesce(segment_id, {NOISE_SEGMENT_ID}) as segment_id",
            "case when core then 'core' when not core then 'border' else 'noise' end as role",
        )

    def _nearest_distance_quantile(self, quantile: float) -> float:
        """Compute the exact, linearly interpolated quantile without collecting the distances."""
        neighbors = nearest_residents(
            self.cells, self.points, self.points.filter("weight = 1"), 2
        )
        singletons = neighbors.selectExpr(
            "neighbors[1].distance as distance", "1L as weight"
        )
        duplicates = self.points.filter("weight > 1").selectExpr(
            "0d as distance", "weight"
        )
        distance_counts = (
            singletons.union(duplicates)
            .groupBy("distance")
            .agg(F.sum("weight").alias("users"))
        )
        position = quantile * (self.profiles.size - 1)
        lower, upper = (
            with_running_total(distance_counts, "closer", "users", "distance")
            .filter(
                f"closer <= {math.ceil(position)} and closer + users > {math.floor(position)}"
            )
            .agg(F.min("distance"), F.max("distance"))
            .collect()[0]
        )
        return lower + (upper - lower) * (position % 1)

    def _touched_patches(self, classified: DataFrame) -> DataFrame:
        """Return points that have core neighbours, with their local cluster ids in ``patches``.

        A local cluster is identified by its lowest user id. A clique (clump) of core points is one
        local cluster. An edge between core points only needs to be found once, so core points skip
        cells numbered below their own.
        """
        radius = self.eps + _RADIUS_TOLERANCE
        columns = ["profile", "weight", "core"]

        def find_local_clusters(
            cell_points: pa.RecordBatch, query_batches: Batches
        ) -> Batches:
            cell_points = cell_points.sort_by("user_id")
            targets = DistanceTargets(to_matrix(cell_points["profile"]))
            labels = np.arange(len(cell_points))
            offset = 0
            for batch in split_batch(cell_points, len(cell_points)):
                rows, neighbors, _ = targets.pairs_within(
                    to_matrix(batch["profile"]), radius
                )
                labels = merge_labels(labels, rows + offset, neighbors)
                offset = offset + len(batch)
            # Points in a clique skip their own cell, but its local cluster must still be linked.
            yield cell_points.select(columns)[:1].append_column(
                "patch", cell_points["user_id"][:1]
            )
            for batch in query_batches:
                rows, neighbors, _ = targets.pairs_within(
                    to_matrix(batch["profile"]), radius
                )
                rows, roots = np.divmod(
                    np.unique(rows * len(cell_points) + labels[neighbors]),
                    len(cell_points),
                )
                matched = batch.select(columns).take(rows)
                yield matched.append_column("patch", cell_points["user_id"].take(roots))

        schema = "profile array<double>, weight bigint, core boolean, patch string"
        core_points = classified.filter("core")
        queries = classified.select(columns)
        index = NeighbourIndex.among(core_points, self.cells, radius)
        cell_queries = index.visits(classified.selectExpr(*columns, "cell as home"))
        cell_queries = cell_queries.filter("not core or cell >= home").drop("home")
        return (
            cogroup_skewed_cells(
                core_points, cell_queries, self.cells.count, find_local_clusters, schema
            )
            .union(index.clumps(queries).select(*columns, "lowest_user"))
            .groupBy(columns)
            .agg(sort_array(collect_set("patch")).alias("patches"))
        )


def dbscan_segments(
    profiles: VectorTable,
    min_samples: int = 3,
    eps: float | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Cluster users with DBSCAN, numbering segments by descending core user count.

    Outliers get ``NOISE_SEGMENT_ID``. A border user gets the lowest segment id among their core
    neighbours.
    """
    density = Density(profiles, eps, cell_size)
    return density.segments(density.classify(min_samples)).withColumn(
        "eps", lit(density.eps)
    )


def dbscan_with_fallback(
    profiles: VectorTable,
    fallback_k: int = 5,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """DBSCAN for groups of at least 5% of the users, or k-means if there is no such group."""
    density = Density(profiles)
    min_samples = max(3, profiles.size // 20)
    classified = density.classify(min_samples)
    if classified.filter("core").isEmpty():
        method = "kmeans"
        segments = kmeans_segments(profiles, fallback_k, settings)
    else:
        method = "dbscan"
        segments = density.segments(classified)
    return segments.select(
        "user_id",
        "segment_id",
        lit(method).alias("method"),
        lit(density.eps).alias("eps"),
        lit(min_samples).cast("bigint").alias("min_samples"),
    )

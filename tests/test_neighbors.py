import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from marketloom.operators.clustering.cells import KdPartitioner, cogroup_skewed_cells
from marketloom.operators.clustering.reach import NeighbourIndex
from marketloom.operators.clustering.vector_table import VectorTable
from tests import brute_force
from tests.builders import assignments, collect_by_user, vectors
from tests.comparison import collect_sorted_rows


def compute_knn_distances(points, k):
    return np.sort(brute_force.pairwise_distances(points))[:, :k]


def test_cell_size_and_probes_per_profile_are_bounded(spark):
    profiles = VectorTable.of(
        vectors(spark, brute_force.make_blobs(8000, seed=4, width=3)[0])
    )
    partitioner = KdPartitioner.covering(profiles, cell_size=128)
    partitioned_df = partitioner.settle(profiles.distinct())
    assert np.bincount(collect_by_user(partitioned_df, "cell")).max() <= 2 * 128
    assert partitioner.count >= 60
    assert (
        NeighbourIndex.among(partitioned_df, partitioner, 0.02)
        .visits(profiles.rows)
        .count()
        <= 3 * profiles.size
    )


def test_oversized_cells_are_split_until_within_limit(spark):
    profiles = VectorTable.of(
        vectors(spark, brute_force.make_blobs(40_000, seed=8, width=12)[0])
    )
    partitioner = KdPartitioner.covering(profiles, cell_size=40)
    cell_sizes = np.bincount(collect_by_user(partitioner.settle(profiles.rows), "cell"))
    assert len(cell_sizes) == partitioner.count and cell_sizes.max() <= 2 * 40


def test_cell_count_scales_with_users_while_top_level_tree_stays_bounded(
    spark, few_regions
):
    for num_users in (2000, 20_000):
        profiles = VectorTable.of(
            vectors(spark, brute_force.make_blobs(num_users, seed=8, groups=9)[0])
        )
        partitioner = KdPartitioner.covering(profiles, cell_size=40)
        cell_sizes = np.bincount(
            collect_by_user(partitioner.settle(profiles.rows), "cell")
        )
        assert (
            len(cell_sizes) == partitioner.count >= num_users // 80
            and cell_sizes.max() <= 2 * 40
        )
        assert len(pickle.dumps((partitioner.top, partitioner.first_cells))) < 10_000


def test_probes_of_skewed_cell_are_split_across_tasks(spark):
    def count_group_rows(cell_points, probe_batches):
        yield pa.record_batch(
            {
                "residents": [len(cell_points)],
                "visitors": [sum(map(len, probe_batches))],
            }
        )

    users_df = vectors(spark, brute_force.make_blobs(1000, seed=9, width=12)[0])
    users_df = users_df.withColumn("cell", expr("int(user_id < 'u00050')"))
    counts = collect_sorted_rows(
        cogroup_skewed_cells(
            users_df,
            users_df,
            2,
            count_group_rows,
            "residents long, visitors long",
            100,
        )
    )
    assert counts[0] == (50, 50) and {num_points for num_points, _ in counts[1:]} == {
        950
    }
    assert (
        sum(num_probes for _, num_probes in counts) == 1000
        and max(num_probes for _, num_probes in counts) < 140
    )


def test_near_duplicates_are_matched_in_bulk_without_cell_probes(spark):
    profiles = VectorTable.of(
        vectors(spark, np.random.default_rng(7).normal(0, 1e-4, (4000, 12)))
    )
    partitioner = KdPartitioner.covering(profiles, cell_size=64)
    index = NeighbourIndex.among(
        partitioner.settle(profiles.distinct()), partitioner, radius=0.02
    )
    assert index.visits(profiles.rows).isEmpty()
    bulk_matches_df = (
        index.clumps(profiles.rows).groupBy("users", "lowest_user").count()
    )
    assert collect_sorted_rows(bulk_matches_df) == [(4000, "u00000", 4000)]


def collect_coordinates(layout_df, kind):
    return np.array(
        [row[3:] for row in collect_sorted_rows(layout_df) if row[0] == kind]
    )

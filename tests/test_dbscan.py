import numpy as np
import pyarrow as pa
import pytest

from marketloom.operators.clustering import dbscan
from marketloom.operators.clustering.components import connected_components
from marketloom.operators.clustering.vector_table import VectorTable
from tests import brute_force
from tests.builders import vectors
from tests.comparison import collect_sorted_rows


def assert_matches_brute_force(spark, points, min_samples, eps=None, cell_size=32):
    profiles = VectorTable.of(vectors(spark, points))
    result = collect_sorted_rows(
        dbscan.dbscan_segments(profiles, min_samples, eps, cell_size)
    )
    segments, roles, radius = brute_force.dbscan(points, min_samples, eps)
    assert [row[1:3] for row in result] == list(zip(segments, roles))
    assert [row[3] for row in result] == pytest.approx(
        [radius] * len(points), abs=1e-10
    )
    return segments, roles


@pytest.mark.parametrize(("min_samples", "cell_size"), [(3, 32), (6, 5000)])
def test_segments_roles_and_radius_match_brute_force(spark, min_samples, cell_size):
    points = brute_force.make_edge_case_points(600, seed=1, width=3)
    segments, roles = assert_matches_brute_force(
        spark, points, min_samples, cell_size=cell_size
    )
    assert segments.max() >= 3 and set(roles) == {"core", "border", "noise"}


@pytest.mark.parametrize("min_samples", [3, 130])
def test_near_duplicates_with_points_at_eps_boundary(spark, min_samples):
    rng = np.random.default_rng(5)
    blobs = rng.normal(np.repeat([[0, 0], [0.995, 0], [5, 5]], 120, axis=0), 0.004)
    angles = rng.random(5) * 2 * np.pi
    ring = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.normal(
        1, 0.004, (5, 1)
    )
    points = rng.permutation(
        np.vstack([blobs, ring, ring + 5, rng.random((40, 2)) * 20])
    )
    assert_matches_brute_force(spark, points, min_samples, eps=1.0, cell_size=8)


def test_dense_blobs_across_and_within_subtrees_match_brute_force(spark, few_regions):
    rng = np.random.default_rng(6)
    blobs = rng.normal(np.repeat([[0, 0], [5, 5]], [300, 60], axis=0), 0.004)
    angles = rng.random(8) * 2 * np.pi
    ring = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.normal(
        1, 0.004, (8, 1)
    )
    points = rng.permutation(
        np.vstack([blobs, ring, ring + 5, rng.random((150, 2)) * 20])
    )
    _, roles = assert_matches_brute_force(
        spark, points, min_samples=4, eps=1.0, cell_size=8
    )
    assert set(roles) == {"core", "border", "noise"}


def test_border_point_within_eps_of_part_of_blob_joins_its_segment(spark):
    points = np.concatenate(
        [np.linspace(0, 0.01, 40), np.linspace(0.5, 0.51, 20), [1.3]]
    )[:, None]
    segments, roles = assert_matches_brute_force(
        spark, points, min_samples=30, eps=1.0, cell_size=4
    )
    assert set(segments) == {0} and roles[-1] == "border"


def test_chain_spanning_many_cells_forms_one_segment(spark):
    points = np.random.default_rng(2).permutation(300)[:, None] * [0.1, 0.0]
    segments, _ = assert_matches_brute_force(spark, points, min_samples=3, cell_size=8)
    assert set(segments) == {0}


def test_border_point_between_two_segments_gets_lower_id(spark):
    points = np.array([0.0, 0.1, 0.2, 0.3, 1.3, 2.3, 2.4, 2.5, 2.6, 2.7])[:, None]
    segments, roles = assert_matches_brute_force(
        spark, points, min_samples=4, eps=1.0, cell_size=2
    )
    assert (segments[0], segments[4], roles[4]) == (1, 0, "border")


def test_radius_is_zero_when_most_points_are_duplicates(spark):
    points = np.vstack(
        [np.repeat(np.eye(3) * 0.7, [30, 8, 2], axis=0), [[0.7, 1e-7, 0.0]]]
    )
    segments, _ = assert_matches_brute_force(spark, points, min_samples=3)
    assert list(segments[-4:]) == [1, -1, -1, -1]


def test_raises_on_single_profile(spark):
    with pytest.raises(ValueError, match="at least 2"):
        dbscan.dbscan_segments(VectorTable.of(vectors(spark, np.ones((1, 3)))))


def test_falls_back_to_kmeans_only_without_dense_cluster(spark):
    sparse_points = np.random.default_rng(3).random((600, 3))
    result = collect_sorted_rows(
        dbscan.dbscan_with_fallback(VectorTable.of(vectors(spark, sparse_points)))
    )
    assert {(row[1], row[2], row[4]) for row in result} == {
        (i, "kmeans", 30) for i in range(5)
    }

    dense_points = brute_force.make_edge_case_points(600, seed=4, width=3)
    result = collect_sorted_rows(
        dbscan.dbscan_with_fallback(VectorTable.of(vectors(spark, dense_points)))
    )
    assert {row[2] for row in result} == {"dbscan"}
    assert [row[1] for row in result] == list(brute_force.dbscan(dense_points, 30)[0])


@pytest.mark.parametrize("few_tasks", ["true", "false"])
def test_connected_components_of_path_star_and_pair(spark, session_settings, few_tasks):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": few_tasks})
    path = [(node, node + 1) for node in range(120)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    src, dst = zip(*path, *star, (2000, 2001), (2001, 2000), (3000, 3000))
    edges_df = spark.createDataFrame(pa.table({"a": src, "b": dst}))
    labels = dict(collect_sorted_rows(connected_components(edges_df)))
    assert sorted(labels) == [*range(121), *range(1000, 1100), 2000, 2001]
    assert len({(node // 1000, label) for node, label in labels.items()}) == 3
    assert len(set(labels.values())) == 3

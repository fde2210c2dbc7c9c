import numpy as np
import pytest

from marketloom.operators.clustering import kmeans, selection
from marketloom.operators.clustering.centers import cluster_centers
from marketloom.operators.clustering.kmeans import KMeansSettings
from marketloom.operators.clustering.vector_table import VectorTable
from tests import brute_force
from tests.builders import assignments, collect_by_user, vectors


def make_vector_table(spark, points) -> VectorTable:
    return VectorTable.of(vectors(spark, points))


def test_recovers_true_clusters_and_numbers_them_by_size(spark):
    points, true_labels = brute_force.make_blobs(900, seed=1, groups=5, spread=0.03)
    result_df = kmeans.kmeans_segments(make_vector_table(spark, points), 5)
    labels = collect_by_user(result_df, "segment_id")
    assert len(set(zip(labels, true_labels))) == 5
    assert list(np.bincount(labels)) == sorted(np.bincount(true_labels), reverse=True)
    assigned_centers = brute_force.means(points, labels)[labels]
    assert collect_by_user(result_df, "distance") == pytest.approx(
        np.linalg.norm(points - assigned_centers, axis=1)
    )


def test_overlapping_clusters_converge_on_full_dataset(spark):
    points, _ = brute_force.make_blobs(1500, seed=2, groups=7, spread=0.3)
    labels = collect_by_user(
        kmeans.kmeans_segments(make_vector_table(spark, points), 5), "segment_id"
    )
    nearest_labels = brute_force.distances(
        brute_force.means(points, labels), points
    ).argmin(axis=0)
    assert (nearest_labels == labels).mean() >= 0.99
    assert brute_force.inertia(points, labels) <= 1.15 * brute_force.best_inertia(
        points, 5
    )


@pytest.mark.parametrize("seed", range(3))
def test_finds_small_isolated_cluster_in_large_dataset(spark, seed):
    rng = np.random.default_rng(seed)
    true_labels = np.append(np.arange(199_970) % 4, [4] * 30)
    points = rng.uniform(0, 0.6, (5, 12))[true_labels] + rng.normal(
        0, 0.002, (200_000, 12)
    )
    fit = kmeans.fit_kmeans(
        make_vector_table(spark, points), [5], KMeansSettings(seed=seed)
    )[5]
    assert fit.sizes.min() == 30
    assert fit.inertia == pytest.approx(brute_force.inertia(points, true_labels))


def test_segment_size_ties_are_broken_by_lowest_user_id(spark):
    points = np.array([[9.0], [0.0], [5.0], [5.1], [0.1], [9.1]])
    labels = collect_by_user(
        kmeans.kmeans_segments(make_vector_table(spark, points), 3), "segment_id"
    )
    assert list(labels) == [0, 1, 2, 2, 1, 0]


def test_rare_profiles_form_singleton_segments(spark):
    points = np.zeros((3000, 2))
    points[[5, 1700]] = [[1, 0], [0, 1]]
    labels = collect_by_user(
        kmeans.kmeans_segments(make_vector_table(spark, points), 3), "segment_id"
    )
    assert list(np.bincount(labels)) == [2998, 1, 1]


def test_raises_on_fewer_distinct_profiles_than_segments(spark):
    with pytest.raises(ValueError, match="distinct profiles"):
        kmeans.kmeans_segments(make_vector_table(spark, np.tile(np.eye(4), (5, 1))), 5)


def test_result_is_independent_of_partitioning(spark):
    profiles_df = vectors(spark, brute_force.make_blobs(600, seed=3, spread=0.3)[0])
    single_partition, multi_partition = (
        VectorTable.of(profiles_df.repartition(count)) for count in (1, 40)
    )
    assert single_partition.moments.covariance == pytest.approx(
        multi_partition.moments.covariance
    )
    results = (
        kmeans.kmeans_segments(table, 4)
        for table in (single_partition, multi_partition)
    )
    assert np.array_equal(
        *(collect_by_user(result_df, "segment_id") for result_df in results)
    )


@pytest.mark.parametrize("max_shipped", [100, 2])
def test_warm_start_matches_lloyd_iterations_and_preserves_segment_ids(
    spark, max_shipped
):
    points, true_labels = brute_force.make_blobs(500, seed=4, spread=0.25)
    segment_ids = np.array([3, 7, 2**35])
    stale_labels = (true_labels[:200] + (np.arange(200) % 4 == 0)) % 3
    profiles = make_vector_table(spark, points)
    initial_centers_df = cluster_centers(
        profiles.rows, assignments(spark, segment_ids[stale_labels])
    )
    result_df = kmeans.warm_start(profiles, initial_centers_df, max_shipped=max_shipped)

    final_centers = brute_force.run_lloyd_kmeans(
        points, brute_force.means(points[:200], stale_labels), tolerance=1e-4
    )
    expected = brute_force.distances(final_centers, points)
    assert np.array_equal(
        collect_by_user(result_df, "segment_id"), segment_ids[expected.argmin(axis=0)]
    )
    assert collect_by_user(result_df, "distance") == pytest.approx(expected.min(axis=0))


def test_warm_start_leaves_empty_cluster_center_unchanged(spark):
    initial_centers_df = spark.sql(
        "values (1L, array(0d)), (2L, array(0d)), (3L, array(99d)) as t(segment_id, center)"
    )
    result_df = kmeans.warm_start(
        make_vector_table(spark, np.array([[0.0], [4.0], [5.0]])), initial_centers_df
    )
    assert list(collect_by_user(result_df, "segment_id")) == [2, 1, 1]


def test_warm_start_without_centers_returns_no_rows(spark):
    profiles = make_vector_table(spark, np.eye(12))
    initial_centers_df = cluster_centers(profiles.rows, assignments(spark, [-1, -1]))
    assert kmeans.warm_start(profiles, initial_centers_df).collect() == []


def test_candidate_metrics_are_consistent_with_their_centers(spark):
    points, _ = brute_force.make_blobs(400, seed=5, groups=4, spread=0.05)
    candidates = selection.score_candidates(make_vector_table(spark, points), 2, 6)
    rows = selection.candidate_table(spark, candidates).collect()
    assert [row.k for row in rows if row.chosen] == [4]
    max_ch_index = max(row.calinski_harabasz for row in rows)
    for row in rows:
        labels = brute_force.distances(np.array(row.centers), points).argmin(axis=0)
        assert row.inertia == pytest.approx(brute_force.inertia(points, labels))
        assert row.inertia <= 1.15 * brute_force.best_inertia(points, row.k)
        assert row.calinski_harabasz == pytest.approx(
            brute_force.calinski_harabasz(points, labels)
        )
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(points, labels).mean()
        )
        normalized_ch_index = row.calinski_harabasz / max_ch_index
        assert row.score == pytest.approx(
            0.6 * row.silhouette + 0.4 * normalized_ch_index
        )


def test_k_above_distinct_profile_count_scores_zero(spark):
    points = np.array([[0.1], [0.1], [0.1], [0.7], [0.7], [0.3]])
    candidates = selection.score_candidates(make_vector_table(spark, points))
    rows_by_k = {
        row.k: row for row in selection.candidate_table(spark, candidates).collect()
    }
    assert sorted(rows_by_k) == [2, 3, 4, 5]
    assert (rows_by_k[3].inertia, rows_by_k[3].calinski_harabasz) == (0.0, 1.0)
    assert tuple(rows_by_k[4]) == (4, None, None, None, None, 0.0, False)


@pytest.mark.parametrize(("users", "expected"), [(2, []), (4, [(2, True), (3, False)])])
def test_candidates_for_identical_profiles(spark, users, expected):
    candidates = selection.score_candidates(
        make_vector_table(spark, np.ones((users, 3)))
    )
    rows = selection.candidate_table(spark, candidates).collect()
    assert [(row.k, row.chosen) for row in rows] == expected

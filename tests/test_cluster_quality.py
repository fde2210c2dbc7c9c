import numpy as np
import pytest

from marketloom.operators.clustering import centers, quality
from marketloom.operators.clustering.estimates import SampleStats, estimate_means
from tests import brute_force
from tests.builders import assignments, collect_by_user, vectors
from tests.comparison import collect_sorted_rows


def scores(spark, points, labels, **options):
    return quality.cluster_quality(
        vectors(spark, points), assignments(spark, labels), **options
    )


def test_quality_metrics_for_two_1d_clusters(spark):
    row = scores(spark, [[0], [1], [4], [6], [50]], [0, 0, 1, 1, -1]).first()
    assert tuple(row) == pytest.approx((4, 2, 2.5, 16.2, 0.653734), abs=1e-6)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([-1, -1, -1], (0, 0, 0.0, None, None)),
        ([4, 4, 4], (3, 1, 6.0, None, None)),
        ([0, 1, 2], (3, 3, 0.0, None, None)),
        ([0, 0, 1], (3, 2, 0.0, 1.0, 2 / 3)),
    ],
)
def test_degenerate_segmentations(spark, labels, expected):
    assert tuple(scores(spark, [[1], [1], [4]], labels).first()) == pytest.approx(
        expected
    )


def test_sampled_silhouette_approximates_exact_score(spark):
    points, labels = brute_force.make_blobs(2500, seed=1, spread=0.3)
    row = scores(spark, points, labels, tolerance=0.02).first()
    assert row.silhouette == pytest.approx(
        brute_force.silhouette_scores(points, labels).mean(), abs=0.02
    )
    assert row.inertia == pytest.approx(brute_force.inertia(points, labels))
    assert row.calinski_harabasz == pytest.approx(
        brute_force.calinski_harabasz(points, labels)
    )


@pytest.mark.parametrize("tolerance", [0.02, 0.005, 0.0])
def test_sample_size_grows_with_score_variance(tolerance):
    signs = np.random.default_rng(0).choice([-1.0, 1.0], 3_000_000)
    samples = {}
    for spread in (0.05, 1.0):

        def compute_sample_stats(size):
            sample = samples[spread] = spread * signs[:size]
            return SampleStats(len(sample), [sample.mean()], sample.std())

        (mean,) = estimate_means(tolerance, len(signs), compute_sample_stats)
        assert mean == pytest.approx(spread * signs.mean(), abs=tolerance + 1e-12)
    assert len(samples[1.0]) >= min(10 * len(samples[0.05]), len(signs))


@pytest.mark.parametrize("block_size", [25, 10_000])
def test_exact_silhouettes_with_large_small_and_singleton_segments(spark, block_size):
    points = brute_force.make_edge_case_points(300, seed=2)
    labels = np.concatenate([np.arange(200) % 2, 10 + np.arange(99) // 3, [99]])
    profiles_df = vectors(spark, points)
    result_df = quality.user_silhouettes(
        profiles_df, assignments(spark, labels), block_size
    )
    rows = collect_sorted_rows(result_df)
    assert [row[4] for row in rows] == pytest.approx(
        brute_force.silhouette_scores(points, labels)
    )
    assert rows[0][2] == pytest.approx(
        brute_force.distances(points[:1], points[2:200:2]).mean()
    )
    assert rows[-1][2] is None


def test_silhouette_is_null_for_single_segment(spark):
    result_df = quality.user_silhouettes(
        vectors(spark, [[0], [2], [9]]), assignments(spark, [1, 1])
    )
    assert collect_sorted_rows(result_df) == [
        ("u00000", 1, 2.0, None, None),
        ("u00001", 1, 2.0, None, None),
    ]


def test_centers_exclude_noise_and_users_without_profile(spark):
    points, labels = brute_force.make_blobs(90, seed=3, groups=3)
    centers_df = centers.cluster_centers(
        vectors(spark, points), assignments(spark, [*(labels - 1), 7])
    )
    assert len(rows := collect_sorted_rows(centers_df)) == 2
    for segment_id, size, center, inertia in rows:
        members = points[labels - 1 == segment_id]
        assert size == len(members) and center == pytest.approx(members.mean(axis=0))
        assert inertia == pytest.approx(((members - members.mean(axis=0)) ** 2).sum())


@pytest.mark.parametrize("max_shipped", [3, 100])
def test_nearest_segments_with_and_without_broadcast(spark, max_shipped):
    points, labels = brute_force.make_blobs(200, seed=4, groups=10, spread=0.4)
    profiles_df = vectors(spark, points)
    centers_df = centers.cluster_centers(profiles_df, assignments(spark, labels))
    result_df = centers.nearest_segments(profiles_df, centers_df, max_shipped)
    _, segments, distances, margins = zip(*collect_sorted_rows(result_df))
    expected = brute_force.distances(points, brute_force.means(points, labels))
    assert np.array_equal(segments, expected.argmin(axis=1))
    assert distances == pytest.approx(expected.min(axis=1))
    assert margins == pytest.approx(np.diff(np.sort(expected))[:, 0])


def test_classifies_held_out_users_into_true_segment(spark):
    points, labels = brute_force.make_blobs(400, seed=5, spread=0.15)
    training_df = assignments(spark, [-1, *labels[1:300]])
    predicted = collect_by_user(
        centers.classify_unlabeled(vectors(spark, points), training_df), "segment_id"
    )
    assert len(predicted) == 100 and (predicted == labels[300:]).mean() >= 0.97


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([5, 3], [(3, 0.0)]), ([5, -1], [(5, None)]), ([-1, -1], [])],
    ids=["tie", "one centre", "no centre"],
)
def test_classification_with_few_centers(spark, labels, expected):
    result_df = centers.classify_unlabeled(
        vectors(spark, np.eye(3, 12)), assignments(spark, labels)
    )
    assert collect_sorted_rows(result_df.select("segment_id", "margin")) == expected


def test_segment_migration_includes_noise(spark):
    points = np.outer([0, 1, 10, 11, 12, 9, 0], np.ones(12))
    assignments_df = assignments(spark, [0, 0, 0, 1, 1, -1])
    assert collect_sorted_rows(
        centers.segment_migration(vectors(spark, points), assignments_df)
    ) == [
        (-1, 1, 1, 1.0),
        (0, 0, 2, 2 / 3),
        (0, 1, 1, 1 / 3),
        (1, 1, 2, 1.0),
    ]

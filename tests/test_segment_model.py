from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketloom.operators.behavior.drift import compute_feature_drift
from marketloom.operators.embeddings.encoders import WordVectorEncoder
from marketloom.operators.embeddings.profiles import (
    PROFILE_INDICATORS,
    PROFILE_MEASURES,
)
from marketloom.operators.segments.model import SegmentModel
from marketloom.plans import behavior, behavior_sql, embeddings, embeddings_sql, scoring
from tests import brute_force
from tests.builders import collect_by_user, make_session, table, write_tables
from tests.comparison import collect_sorted_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES


def write_unlabeled_dataset(
    source_dir, output_dir, start="1970-01-01", end="2100-01-01"
) -> str:
    """Write the sessions in [start, end) to a new directory and symlink the word vectors."""
    sessions = pq.read_table(f"{source_dir}/user_sessions.parquet")
    searched_at = pc.field("searched_at").cast("string")
    output_dir.mkdir()
    sessions_in_range = sessions.filter((searched_at >= start) & (searched_at < end))
    pq.write_table(sessions_in_range, output_dir / "user_sessions.parquet")
    (output_dir / "word_vectors.parquet").symlink_to(
        f"{source_dir}/word_vectors.parquet"
    )
    return str(output_dir)


def compute_user_features_with_sql(data_dir):
    """Return features and embeddings indexed by user, with missing durations restored to NaN."""
    statements = behavior_sql.ML_FEATURES, behavior_sql.USER_BEHAVIOR_METRICS
    features, metrics, vectors = (
        run_sql(data_dir, statement).to_pandas().set_index("user_id").sort_index()
        for statement in (*statements, embeddings_sql.USER_EMBEDDINGS)
    )
    missing_duration = metrics["avg_session_duration"].isna()
    features.loc[missing_duration, ["avg_session_duration", "activity_intensity"]] = (
        np.nan
    )
    return features, vectors["embedding"]


def fit_numpy_profiler(features, vectors):
    measures = features[list(PROFILE_MEASURES)]
    points = np.stack(vectors)
    mean = points.mean(axis=0)
    components = np.linalg.svd(points - mean, full_matrices=False)[2][:12].T
    components *= np.sign(components[np.abs(components).argmax(axis=0), range(12)])

    def build_profiles(features, vectors):
        aligned = features.loc[vectors.index]
        scaled = (aligned[list(PROFILE_MEASURES)] - measures.min()) / (
            measures.max() - measures.min()
        )
        behavior_features = np.hstack(
            [scaled.fillna(0), aligned[list(PROFILE_INDICATORS)]]
        )
        return 0.3 * behavior_features + 0.7 * (np.stack(vectors) - mean) @ components

    return build_profiles


def test_scoring_with_saved_model_matches_numpy_reference(spark, medium_dir, tmp_path):
    training_dir = write_unlabeled_dataset(
        medium_dir, tmp_path / "earlier", "2024-10-01", "2024-12-01"
    )
    scoring_dir = write_unlabeled_dataset(
        medium_dir, tmp_path / "later", "2024-11-01", "2025-01-01"
    )
    training_data = compute_user_features_with_sql(training_dir)
    scoring_data = compute_user_features_with_sql(scoring_dir)
    build_profiles = fit_numpy_profiler(*training_data)
    label_columns = (
        pq.read_table(f"{medium_dir}/segment_labels.parquet")
        .sort_by("line_no")
        .to_pydict()
    )
    labels = dict(zip(label_columns["user_id"], label_columns["segment_id"]))
    segments = np.array([labels.get(user, -1) for user in training_data[1].index])
    centers = brute_force.means(
        build_profiles(*training_data)[segments >= 0], segments[segments >= 0]
    )
    distances = brute_force.distances(build_profiles(*scoring_data), centers)

    model_dir = f"{tmp_path}/model"
    scoring.segment_fit_job(spark, medium_dir, model_dir)
    model_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(model_dir).rglob("*")
    }
    data_dir = write_unlabeled_dataset(medium_dir, tmp_path / "unlabelled")
    scores = scoring.segment_scoring_job(
        spark.newSession(), data_dir, data_dir, model_dir
    )
    users, profiles, predictions, distance, is_new = map(
        list, zip(*collect_sorted_rows(scores))
    )
    assert users == list(scoring_data[1].index)
    assert np.array(profiles) == pytest.approx(build_profiles(*scoring_data), abs=1e-8)
    assert (
        predictions
        == np.unique(segments[segments >= 0])[distances.argmin(axis=1)].tolist()
    )
    assert distance == pytest.approx(distances.min(axis=1), abs=1e-8)
    assert is_new == [user not in training_data[1].index for user in users] and any(
        is_new
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(model_dir).rglob("*")
    } == model_mtimes

    drift = spark.read.parquet(f"{data_dir}/segment_drift").collect()
    for row in drift:
        assert row.scored_share == pytest.approx(
            predictions.count(row.segment_id) / len(users)
        )
        assert row.fitted_share == pytest.approx(
            (segments[segments >= 0] == row.segment_id).mean()
        )
    assert sum(row.new_users for row in drift) == sum(is_new)
    rebuilt_profiles = collect_by_user(
        embeddings.user_profiles(spark, scoring_dir, model_dir=model_dir), "profile"
    )
    assert rebuilt_profiles == pytest.approx(np.array(profiles))


@pytest.fixture
def twins_dir(tmp_path):
    """Write two similar users in different segments and a later user with an outlier duration."""
    sessions = [
        make_session(user, "2024-10-05", "yoga", session_duration=10) for user in "ab"
    ]
    sessions.append(make_session("silent", "2024-10-05", None, session_duration=20))
    sessions.append(make_session("late", "2024-12-05", "laptop", session_duration=50))
    sessions.append(make_session("a", "2024-12-05", "yoga"))
    write_tables(tmp_path, segment_labels=[(1, "a", 7, ""), (2, "b", 3, "")])
    word_vectors = [("yoga", [1.0] * 16), ("laptop", [1.0, -1.0] * 8)]
    return write_tables(tmp_path, user_sessions=sessions, word_vectors=word_vectors)


def test_scoring_does_not_clip_features_and_breaks_ties_by_lowest_segment_id(
    spark, twins_dir
):
    scores = scoring.segment_scoring_job(spark, twins_dir, twins_dir)
    assert collect_sorted_rows(scores) == [
        ("a", [0.0] * 12, 3, 0.0, False),
        (
            "late",
            [0, 1.2, 0, 0, 0, 1.2, *[0] * 6],
            3,
            pytest.approx(1.2 * 2**0.5),
            True,
        ),
    ]
    features = behavior.ml_features(spark, twins_dir, model_dir=twins_dir)
    assert collect_by_user(features, "avg_session_duration_normalized").tolist() == [
        0,
        0,
        4,
        1,
    ]
    assert not collect_by_user(
        embeddings.reduce_embeddings(spark, twins_dir, twins_dir), "reduced"
    ).any()
    empty_scores = scoring.segment_scoring_job(
        spark, *[twins_dir] * 3, as_of=date(2020, 1, 1)
    )
    assert empty_scores.isEmpty()


def test_fit_without_centers_raises_and_preserves_previous_model(spark, twins_dir):
    assert scoring.segment_fit_job(spark, twins_dir, twins_dir).count() == 2
    write_tables(twins_dir, segment_labels=[(3, "a", -1, ""), (4, "b", -1, "")])
    with pytest.raises(ValueError, match="needs centres"):
        scoring.segment_fit_job(spark, twins_dir, twins_dir)
    assert SegmentModel.load(spark, twins_dir).centers.count() == 2
    with pytest.raises(FileNotFoundError, match="version 2"):
        SegmentModel.load(spark, twins_dir, version=2)
    mismatched_encoder = WordVectorEncoder(
        table(spark, "word_vectors", EDGE_CASE_TABLES["word_vectors"][:1])
    )
    with pytest.raises(ValueError, match="was fitted with"):
        scoring.segment_scoring_job(
            spark, twins_dir, model_dir=twins_dir, encoder=mismatched_encoder
        )


def test_model_can_be_fitted_without_labels(spark, small_dir, tmp_path):
    centers = scoring.segment_fit_job(
        spark, write_unlabeled_dataset(small_dir, tmp_path / "in"), k=3
    )
    assert collect_sorted_rows(centers.select("segment_id")) == [(0,), (1,), (2,)]


def test_unlabeled_refit_updates_scaling_and_preserves_segment_ids(
    spark, medium_dir, tmp_path
):
    model_dir = f"{tmp_path}/model"
    initial_centers = scoring.segment_fit_job(spark, medium_dir, model_dir, k=4)
    refit_dir = write_unlabeled_dataset(
        medium_dir, tmp_path / "later", "2024-11-01", "2025-01-01"
    )
    assignments = scoring.segment_refit_job(spark, refit_dir, model_dir)
    refit_data = compute_user_features_with_sql(refit_dir)
    profiles = fit_numpy_profiler(*refit_data)(*refit_data)
    assert collect_by_user(assignments, "profile") == pytest.approx(profiles, abs=1e-8)

    previous_labels = labels = collect_by_user(assignments, "previous_segment_id")
    for _ in range(50):
        labels = brute_force.distances(
            profiles, brute_force.means(profiles, labels)
        ).argmin(1)
    assert collect_by_user(assignments, "segment_id").tolist() == labels.tolist()
    assert (labels == previous_labels).mean() > 0.8
    assert SegmentModel.versions(spark, model_dir) == [1, 2]
    assert collect_sorted_rows(
        SegmentModel.load(spark, model_dir, 1).centers
    ) == collect_sorted_rows(initial_centers)


def test_drift_detects_shifts_and_new_nulls_but_ignores_row_count(spark):
    columns = ["same", "shifted", "constant", "lost"]
    baseline = spark.range(100).selectExpr("id", "id", "1", "id").toDF(*columns)
    current = spark.range(200).selectExpr(
        "id % 100", "id % 100 + 25", "0", "double(null)"
    )
    drift = compute_feature_drift(baseline, current.toDF(*columns), columns, bins=2)
    new_bin_psi = 0.995 * np.log(200)
    assert collect_sorted_rows(drift) == [
        ("constant", 1, 0, pytest.approx(new_bin_psi + 0.9975 * np.log(400)), "major"),
        (
            "lost",
            49.5,
            None,
            pytest.approx(new_bin_psi + 2 * 0.4975 * np.log(200)),
            "major",
        ),
        ("same", 49.5, 49.5, 0, "stable"),
        ("shifted", 49.5, 74.5, pytest.approx(0.25 * np.log(3)), "major"),
    ]
    empty_baseline_drift = compute_feature_drift(baseline.limit(0), baseline, ["same"])
    assert collect_sorted_rows(empty_baseline_drift) == [
        ("same", None, 49.5, None, "unknown")
    ]

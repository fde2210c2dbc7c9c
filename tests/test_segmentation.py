import json
from collections import Counter
from datetime import date

import numpy as np
import pytest

from marketloom.plans import segmentation, segments, segments_sql
from marketloom.plans.defaults import RUN_TIME
from tests import brute_force
from tests.builders import make_session, write_tables
from tests.comparison import collect_sorted_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES

PERSONAS = {
    "Tech Browsers": ("gaming laptop", "electronics", 14),
    "Active Lifestyle": ("yoga", "sports", 11),
    "Home Improvers": ("kitchen kettle", "home", 8),
}


def write_segmentation_inputs(data_dir, sessions) -> str:
    vector_tables = {
        name: EDGE_CASE_TABLES[name] for name in ("word_vectors", "topic_vectors")
    }
    return write_tables(data_dir, user_sessions=sessions, **vector_tables)


@pytest.fixture(scope="module")
def persona_dir(tmp_path_factory):
    """Write three tight persona clusters, one user inactive since October and one with no query."""
    sessions = [
        make_session(
            f"{name} {i}",
            "2024-12-01",
            query,
            viewed_categories=[category],
            session_duration=i,
        )
        for name, (query, category, user_count) in PERSONAS.items()
        for i in range(user_count)
    ]
    sessions.append(make_session("gone", "2024-10-31 23:59:59", "yoga"))
    sessions.append(make_session("silent", "2024-12-01", None, session_duration=1000))
    return write_segmentation_inputs(tmp_path_factory.mktemp("personas"), sessions)


def read_report(output_dir):
    (report_path,) = (output_dir / "report").glob("*.json")
    return json.loads(report_path.read_text(encoding="utf-8"))


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (segmentation.user_segmentation_job, {}),
        (segmentation.user_segmentation_job, {"algorithm": "dbscan"}),
        (segmentation.segment_users, {"k": 3}),
    ],
)
def test_personas_are_clustered_into_named_segments(
    spark, persona_dir, tmp_path, job, options
):
    result = job(spark, persona_dir, str(tmp_path), **options).drop("profile")
    actual = {
        (user.rsplit(" ", 1)[0], segment, name)
        for user, segment, name in collect_sorted_rows(result)
    }
    assert actual == {(name, i, name) for i, name in enumerate(PERSONAS)}
    assert read_report(tmp_path)["segmentation_quality"]["silhouette"] > 0.9
    assert spark.read.parquet(f"{tmp_path}/coordinates").count() == 33 + 3


def test_keyword_segment_quality_and_names_match_reference(spark, small_dir, tmp_path):
    output_dir = tmp_path / "out"
    full_history = {"as_of": date(2025, 6, 1), "days_back": 400}
    result = collect_sorted_rows(
        segmentation.segment_users(spark, small_dir, str(output_dir), **full_history)
    )
    users, points, labels, names = map(np.array, zip(*result))
    best_inertia = brute_force.best_inertia(points, len(set(labels)))
    assert brute_force.inertia(points, labels) <= 1.15 * best_inertia
    assert read_report(output_dir)["segmentation_quality"] == pytest.approx(
        {
            "silhouette": brute_force.silhouette_scores(points, labels).mean(),
            "calinski_harabasz": brute_force.calinski_harabasz(points, labels),
            "inertia": brute_force.inertia(points, labels),
        }
    )
    label_rows = [
        (i, user, label, "") for i, (user, label) in enumerate(zip(users, labels))
    ]
    (tmp_path / "user_sessions.parquet").symlink_to(
        f"{small_dir}/user_sessions.parquet"
    )
    expected = run_sql(
        write_tables(tmp_path, segment_labels=label_rows), segments_sql.SEGMENT_NAMES
    )
    assert sorted(set(zip(labels, names))) == collect_sorted_rows(expected)


def test_new_segmentation_is_queryable_after_publishing(spark, persona_dir, tmp_path):
    output_dir = str(tmp_path)
    assignments = segmentation.segment_users(
        spark, persona_dir, output_dir, k=3
    ).collect()
    segments.segment_publish_job(
        spark, persona_dir, output_dir, f"{output_dir}/assignments"
    )
    name_counts = Counter(row.segment_name for row in assignments)
    counts = segments.segment_counts(spark, "no such folder", documents_dir=output_dir)
    assert {row.segment_name: row.user_count for row in counts.collect()} == name_counts
    users = segments.users_in_segment(
        spark, "no such folder", min(name_counts), 3, output_dir
    )
    expected = sorted(
        (row.user_id,) for row in assignments if row.segment_name == min(name_counts)
    )
    assert collect_sorted_rows(users.select("user_id")) == expected[:3]


def test_dbscan_with_noise_has_null_quality_metrics(spark, medium_dir, tmp_path):
    result = segmentation.dbscan_segmentation_job(
        spark, medium_dir, str(tmp_path)
    ).collect()
    clustered_rows = [row for row in result if row.segment_id != -1]
    assert 0 < len(clustered_rows) < len(result)
    assert {row.segment_name for row in result if row.segment_id == -1} == {"Unknown"}
    counts = len(clustered_rows), len({row.segment_id for row in clustered_rows})
    expected_metadata = (
        "dbscan",
        result[0].eps,
        len(result) // 20,
        *counts,
        None,
        None,
        None,
    )
    assert {tuple(row[3:]) for row in result} == {expected_metadata}
    assert set(read_report(tmp_path)["segmentation_quality"].values()) == {None}
    assert (
        spark.read.parquet(f"{tmp_path}/coordinates").count() == len(result) + counts[1]
    )


def test_noise_free_dbscan_reports_inertia_only_on_kmeans_fallback(
    spark, persona_dir, tmp_path
):
    dbscan_result = segmentation.dbscan_segmentation_job(spark, persona_dir).first()
    assert (dbscan_result.method, dbscan_result.inertia) == ("dbscan", None)
    assert dbscan_result.silhouette > 0.9 and dbscan_result.calinski_harabasz > 100
    paired_sessions = [
        make_session(str(i), "2024-12-01", "yoga", session_duration=i // 2)
        for i in range(20)
    ]
    fallback = segmentation.dbscan_segmentation_job(
        spark, write_segmentation_inputs(tmp_path, paired_sessions)
    ).first()
    assert (fallback.method, fallback.number_of_segments) == ("kmeans", 5)
    assert fallback.inertia == pytest.approx(20 * 2 * (0.3 / 9 / 2) ** 2)


def test_serving_job_uses_lookback_window_and_overwrites_previous_metrics(
    spark, odd_dir, tmp_path
):
    def make_user_session(user, searched_at, query, converted):
        return make_session(
            user,
            searched_at,
            query,
            session_duration=len(user),
            conversion_event=converted,
        )

    buyers = [f"b{'x' * i}" for i in range(12)]
    browsers = ["Z", "é", "ab"]
    sessions = [
        make_user_session(user, "2024-12-01", "gaming laptop", True) for user in buyers
    ]
    sessions += [
        make_user_session(user, "2024-12-01", "yoga", False) for user in browsers
    ]
    sessions += [
        make_user_session(user, "2024-10-31", "cheap", user in browsers)
        for user in buyers + browsers
    ]
    output_dir = str(tmp_path)
    segments.segment_publish_job(spark, odd_dir, output_dir)
    documents = segmentation.segment_serving_job(
        spark, write_segmentation_inputs(tmp_path, sessions), output_dir, k=2
    )

    def make_expected_documents(users, segment, name, conversion):
        metrics = (pytest.approx(0.6 * conversion), conversion, "general", "low")
        return [
            (
                user,
                segment,
                name,
                1.0,
                RUN_TIME,
                metrics,
                len(users),
                rank if rank <= 10 else None,
            )
            for rank, user in enumerate(sorted(users), 1)
        ]

    expected = make_expected_documents(buyers, 0, "Tech Enthusiasts", 1)
    expected += make_expected_documents(browsers, 1, "Casual Browsers", 0)
    assert collect_sorted_rows(documents) == sorted(expected)
    counts = segments.segment_counts(spark.newSession(), "no such folder", output_dir)
    assert collect_sorted_rows(counts) == [
        ("Casual Browsers", 3, 15, 2),
        ("Tech Enthusiasts", 12, 15, 1),
    ]


def test_segmentation_requires_three_distinct_profiles(spark, tmp_path):
    sessions = [
        make_session(str(i), "2024-12-01", ["yoga", "laptop"][i % 2]) for i in range(8)
    ]
    with pytest.raises(ValueError, match="3 distinct profiles"):
        segmentation.user_segmentation_job(
            spark, write_segmentation_inputs(tmp_path, sessions)
        )

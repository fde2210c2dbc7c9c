import sys
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marketloom.operators.embeddings import encoders, profiles, topics
from marketloom.operators.embeddings.encoders import ModelEncoder, WordVectorEncoder
from marketloom.plans import behavior, behavior_sql, embeddings, embeddings_sql
from marketloom.sources.tables import read_table
from tests import brute_force
from tests.builders import (
    collect_by_user,
    failing_write,
    make_session,
    vectors,
    write_tables,
)
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
)
from tests.odd_tables import EDGE_CASE_TABLES


def make_encoder(encode, width=2, name="test model") -> ModelEncoder:
    return ModelEncoder(
        name, lambda: SimpleNamespace(encode=encode), width, batch_size=2
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_vocabulary_too_large_to_broadcast_falls_back_to_join(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    encoder = WordVectorEncoder(
        read_table(spark, data_dir, "word_vectors"), max_shipped_bytes=30
    )
    assert encoder.model is None
    expected = run_sql(data_dir, embeddings_sql.QUERY_EMBEDDINGS)
    assert_same_rows(embeddings.query_embeddings(spark, data_dir, encoder), expected)


def test_default_sentence_model_matches_word_vector_embeddings(spark, small_dir):
    expected = run_sql(small_dir, embeddings_sql.QUERY_EMBEDDINGS).drop_columns(
        "known_words"
    )
    assert_same_rows(embeddings.sentence_model_embeddings(spark, small_dir), expected)


def test_encodes_each_query_once_across_runs(spark, odd_dir, tmp_path):
    encoded_count = spark.sparkContext.accumulator(0)

    def encode(texts):
        encoded_count.add(len(texts))
        return [[len(text), 1] for text in texts]

    for _ in range(2):
        encoder = make_encoder(encode)
        users_df = embeddings.user_embeddings_refresh(
            spark, odd_dir, str(tmp_path), encoder, run=1
        )
    stored_df = embeddings.sentence_model_embeddings(
        spark, odd_dir, str(tmp_path), encoder=encoder
    )
    assert encoded_count.value == stored_df.count() == 7
    assert ("ann", "updated", 3, 1, [8.0, 1.0]) in collect_sorted_rows(users_df)


def test_rejects_stored_vectors_from_different_model(spark, odd_dir, tmp_path):
    def encode(texts):
        return [[len(text), 1] for text in texts]

    embeddings.sentence_model_embeddings(
        spark, odd_dir, str(tmp_path), encoder=make_encoder(encode)
    )
    for other_encoder in (
        make_encoder(encode, name="other"),
        make_encoder(encode, width=3),
        None,
    ):
        with pytest.raises(
            ValueError, match="holds vectors of 'test model' with 2 values"
        ):
            embeddings.sentence_model_embeddings(
                spark, odd_dir, str(tmp_path), encoder=other_encoder
            )


def test_refresh_reports_only_changes_since_previous_run(spark, tmp_path):
    data_dir = write_tables(tmp_path, **EDGE_CASE_TABLES)

    def refresh_and_collect_changes():
        users_df = embeddings.user_embeddings_refresh(
            spark, data_dir, f"{tmp_path}/vectors"
        )
        return collect_sorted_rows(
            users_df.where("status != 'unchanged'").select("user_id", "status")
        )

    def append_search(user_id, query):
        dated_df = read_table(spark, data_dir, "user_sessions").dropna(
            subset="searched_at"
        )
        session_df = dated_df.limit(1).withColumns(
            {"user_id": lit(user_id), "search_query": lit(query)}
        )
        session_df.write.mode("append").parquet(f"{data_dir}/user_sessions.parquet")

    assert ("ann", "updated") in refresh_and_collect_changes()
    append_search("zoe", "first words")
    assert refresh_and_collect_changes() == [("zoe", "new")]
    append_search("zoe", "more words")
    assert refresh_and_collect_changes() == [("zoe", "updated")]


@pytest.mark.parametrize(
    ("encode", "message"),
    [
        (lambda texts: 1 / 0, "division by zero"),
        (lambda texts: [[1.0]] * len(texts), "2 finite numbers"),
        (lambda texts: [[1.0, float("nan")]] * len(texts), "2 finite numbers"),
    ],
)
def test_model_error_or_invalid_output_fails_job(spark, odd_dir, encode, message):
    with pytest.raises(Exception, match=message):
        embeddings.query_embeddings(spark, odd_dir, make_encoder(encode)).collect()


def test_loads_named_model_from_optional_dependency(monkeypatch):
    fake_package = SimpleNamespace(SentenceTransformer=lambda name: f"loaded {name}")
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_package)
    assert (
        encoders.build_sentence_transformer_encoder("tiny", 8).load_model()
        == "loaded tiny"
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="on the executors"):
        encoders.build_sentence_transformer_encoder("tiny", 8).load_model()


def test_refresh_resumes_after_failed_write(spark, odd_dir, tmp_path):
    with failing_write("user_vectors"):
        embeddings.user_embeddings_refresh(spark, odd_dir, str(tmp_path))
    users_df = embeddings.user_embeddings_refresh(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        users_df, run_sql(odd_dir, embeddings_sql.REFRESHED_USER_EMBEDDINGS)
    )
    next_run_df = embeddings.user_embeddings_refresh(
        spark, odd_dir, str(tmp_path), run=2
    )
    assert collect_sorted_rows(
        next_run_df.select("status", "fresh_queries").distinct()
    ) == [("unchanged", 0)]
    with pytest.raises(ValueError, match="cannot follow"):
        embeddings.user_embeddings_refresh(spark, odd_dir, str(tmp_path), run=4)


def test_refresh_ingests_only_new_files_exactly_once_despite_failure(
    spark, medium_dir, tmp_path
):
    data_dir = write_tables(tmp_path, user_sessions=[])
    vectors_dir = f"{tmp_path}/vectors"
    (tmp_path / "word_vectors.parquet").symlink_to(f"{medium_dir}/word_vectors.parquet")
    old_file = tmp_path / "user_sessions.parquet" / "old [1].parquet"
    old_file.symlink_to(f"{medium_dir}/user_sessions.parquet")
    existing_user_id = (
        embeddings.user_embeddings_refresh(spark, data_dir, vectors_dir).first().user_id
    )

    def append_searches(*searches):
        sessions = [
            make_session(user_id, "2024-10-01", query) for user_id, query in searches
        ]
        write_tables(tmp_path, user_sessions=sessions)

    append_searches((existing_user_id, "cheap YOGA laptop"), ("newcomer", "laptop"))
    refresh = partial(embeddings.user_embeddings_refresh, spark, data_dir, vectors_dir)
    assert (
        count_scanned_rows(spark, refresh)
        < read_table(spark, data_dir, "user_sessions").count() / 3
    )

    append_searches(
        (existing_user_id, "cheap YOGA laptop"), (existing_user_id, "Cheap yoga laptop")
    )
    with failing_write("store_state"):
        embeddings.user_embeddings_refresh(spark, data_dir, vectors_dir)
    append_searches((existing_user_id, "gaming for less"))
    users_df = embeddings.user_embeddings_refresh(spark, data_dir, vectors_dir)
    expected = run_sql(data_dir, embeddings_sql.USER_EMBEDDINGS)
    assert_same_rows(users_df.select(expected.column_names), expected)


def test_raises_on_missing_topic_vector(spark, odd_dir):
    topic_vectors_df = read_table(spark, odd_dir, "topic_vectors")
    with pytest.raises(ValueError, match="garden"):
        topics.compute_topic_embeddings(
            behavior.user_queries(spark, odd_dir), topic_vectors_df, {"garden": ["hoe"]}
        )


def collect_reduced_embeddings(spark, points):
    return collect_by_user(
        profiles.reduce_embeddings(vectors(spark, points, "embedding")), "reduced"
    )


def test_standardizes_only_large_magnitude_embeddings_before_pca(spark):
    points = brute_force.make_blobs(300, seed=1, width=20)[0] * np.linspace(0.5, 1, 20)
    assert collect_reduced_embeddings(spark, points) == pytest.approx(
        brute_force.project_with_pca(points, 12)
    )
    expected = brute_force.project_with_pca(points / points.std(axis=0), 12)
    with_constant = np.column_stack([points * 50, np.full(300, 0.1)])
    assert collect_reduced_embeddings(spark, with_constant) == pytest.approx(
        expected, abs=1e-8
    )


def test_zero_variance_components_are_zero(spark):
    points = np.random.default_rng(2).random((3, 20))
    result = collect_reduced_embeddings(spark, points)
    assert result[:, :2] == pytest.approx(brute_force.project_with_pca(points, 2))
    assert (
        not result[:, 2:].any()
        and not collect_reduced_embeddings(spark, points[[0, 0, 0]]).any()
    )


def test_low_dimensional_embeddings_are_zero_padded(spark):
    assert collect_reduced_embeddings(spark, [[0.5, -0.25]]).tolist() == [
        [0.5, -0.25, *[0.0] * 10]
    ]


def test_profiles_are_weighted_sum_of_features_and_principal_components(
    spark, medium_dir
):
    user_embeddings = run_sql(medium_dir, embeddings_sql.USER_EMBEDDINGS).sort_by(
        "user_id"
    )
    features = (
        run_sql(medium_dir, behavior_sql.ML_FEATURES).to_pandas().set_index("user_id")
    )
    columns = [f"{name}_normalized" for name in profiles.PROFILE_MEASURES]
    columns += profiles.PROFILE_INDICATORS
    feature_matrix = features.loc[
        user_embeddings["user_id"].to_pylist(), columns
    ].to_numpy()
    pca_scores = brute_force.project_with_pca(
        np.array(user_embeddings["embedding"].to_pylist()), 12
    )
    actual = collect_by_user(embeddings.user_profiles(spark, medium_dir), "profile")
    assert np.abs(actual - (0.3 * feature_matrix + 0.7 * pca_scores)).max() < 1e-9


def test_profiles_require_query_and_match_for_identical_users(spark, odd_dir):
    profiles_by_user = dict(
        collect_sorted_rows(embeddings.user_profiles(spark, odd_dir))
    )
    assert (
        "Ann" not in profiles_by_user
        and profiles_by_user["twin1"] == profiles_by_user["twin2"]
    )


def test_reduction_is_empty_and_profiles_raise_without_users(spark, empty_dir):
    assert embeddings.reduce_embeddings(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="no user"):
        embeddings.user_profiles(spark, empty_dir)

"""Jobs that fit a segment model and use it to score users in later runs.

``model_dir`` is the ``out_dir`` of ``segment_fit_job``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.behavior import drift
from marketloom.operators.behavior.features import (
    SCALED_FEATURES,
    build_unscaled_features,
)
from marketloom.operators.behavior.metrics import user_behavior
from marketloom.operators.behavior.sessions import (
    filter_lookback_window,
    distinct_raw_queries,
)
from marketloom.operators.clustering.centers import cluster_centers
from marketloom.operators.clustering.kmeans import KMeansSettings, kmeans_segments
from marketloom.operators.clustering.vector_table import VectorTable
from marketloom.operators.embeddings.encoders import Encoder
from marketloom.operators.embeddings.profiles import Profiler
from marketloom.operators.embeddings.users import compute_user_embeddings
from marketloom.operators.segments.labels import get_latest_labels
from marketloom.operators.segments.model import SCORED_USER_SCHEMA, SegmentModel
from marketloom.plans.defaults import AS_OF, FIT_AS_OF
from marketloom.plans.embeddings import load_default_encoder
from marketloom.sources.files import write_run
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.session_table import open_sessions
from marketloom.sources.tables import read_table
from marketloom.workspace import materialize, resolve_output_folder


def segment_fit_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = FIT_AS_OF,
    days_back: int = 60,
    k: int | None = None,
    seed: int = 42,
    layout_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Fit and save scaling bounds, principal components and centroids for a lookback window.

    Uses the segments in ``segment_labels``, or runs k-means if ``k`` is given. Each run saves a new
    model version. Returns the saved centroids.
    """
    folder = resolve_output_folder(spark, out_dir, "segment-model")
    encoder = encoder or load_default_encoder(spark, data_dir)
    features, queries = _load_window_inputs(
        spark, data_dir, layout_dir, as_of, days_back
    )
    embeddings = compute_user_embeddings(queries, encoder)
    profiler, profiles_df = Profiler.fit_transform(
        features, embeddings, scaled=SCALED_FEATURES
    )
    profiles = VectorTable.of(profiles_df)
    if k is None:
        assignments = get_latest_labels(read_table(spark, data_dir, "segment_labels"))
    else:
        assignments = kmeans_segments(profiles, k, KMeansSettings(seed=seed))
    centers = cluster_centers(profiles.rows, assignments)
    users = profiles.rows.select("user_id")
    version = SegmentModel(encoder.name, profiler, centers, users).save(folder)
    return SegmentModel.load(spark, folder, version).centers


def segment_scoring_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
    as_of: date = AS_OF,
    days_back: int = 60,
    layout_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Assign recent users to the nearest segment of a saved model, without reading labels.

    Overwrites ``scored_users`` and appends a run to ``segment_drift``. If ``model_dir`` is not set,
    ``segment_fit_job`` first fits a model on its own default window and saves it to ``out_dir``.
    """
    folder = resolve_output_folder(spark, out_dir, "segment-scores")
    encoder = encoder or load_default_encoder(spark, data_dir)
    if not model_dir:
        segment_fit_job(spark, data_dir, folder, layout_dir=layout_dir, encoder=encoder)
    model = SegmentModel.load(spark, model_dir or folder, version)
    features, queries = _load_window_inputs(
        spark, data_dir, layout_dir, as_of, days_back
    )
    table = KeyedTable(spark, f"{folder}/scored_users", SCORED_USER_SCHEMA, ["user_id"])
    table.replace(model.score(features, model.embed(queries, encoder)))
    write_run(model.drift(table.read()), folder, "segment_drift")
    return table.read()


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    fitted_as_of: date = FIT_AS_OF,
    as_of: date = AS_OF,
    days_back: int = 60,
    bins: int = 10,
    layout_dir: str | None = None,
) -> DataFrame:
    """Measure each feature's drift from the training window, to help decide when to refit."""
    baseline, current = (
        _load_window_inputs(spark, data_dir, layout_dir, day, days_back)[0]
        for day in (fitted_as_of, as_of)
    )
    return drift.compute_feature_drift(baseline, current, bins=bins)


def segment_refit_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days_back: int = 60,
    layout_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Refit the model in ``out_dir`` on recent sessions, preserving segment IDs.

    Saves a new version and returns each user's segment under the old and new versions. Labels are
    read only if the folder has no model yet, in which case ``segment_fit_job`` fits the initial one.
    """
    folder = resolve_output_folder(spark, out_dir, "segment-model")
    encoder = encoder or load_default_encoder(spark, data_dir)
    if not SegmentModel.versions(spark, folder):
        segment_fit_job(spark, data_dir, folder, layout_dir=layout_dir, encoder=encoder)
    old_model = SegmentModel.load(spark, folder)
    features, queries = _load_window_inputs(
        spark, data_dir, layout_dir, as_of, days_back
    )
    inputs = materialize(features), materialize(old_model.embed(queries, encoder))
    old_assignments = materialize(
        old_model.score(*inputs).select("user_id", "segment_id")
    )
    new_model = SegmentModel.load(
        spark, folder, old_model.refit(*inputs, old_assignments).save(folder)
    )
    transitions = new_model.score(*inputs).join(
        old_assignments.toDF("user_id", "previous_segment_id"), "user_id"
    )
    return write_run(transitions.drop("is_new"), folder, "refitted_users")


def _load_window_inputs(
    spark: SparkSession,
    data_dir: str,
    layout_dir: str | None,
    as_of: date,
    days_back: int,
) -> tuple[DataFrame, DataFrame]:
    """Return unscaled features and distinct queries for the users in the lookback window."""
    stored_sessions = open_sessions(spark, data_dir, layout_dir, as_of, days_back)
    sessions = filter_lookback_window(stored_sessions, as_of, days_back)
    return build_unscaled_features(user_behavior(sessions)), distinct_raw_queries(
        sessions
    )

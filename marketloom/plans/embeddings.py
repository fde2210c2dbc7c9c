"""Queries and jobs that build embeddings and user profiles from search sessions.

``encoder`` defaults to an encoder backed by the ``word_vectors`` table. Set ``model_dir`` to the
``out_dir`` of ``segment_fit_job`` to reuse that model's scaling and principal components.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.functions.dates import timestamp_literal
from marketloom.operators.behavior.features import build_unscaled_features
from marketloom.operators.behavior.metrics import user_behavior
from marketloom.operators.behavior.sessions import distinct_raw_queries
from marketloom.operators.embeddings import profiles, topics, users
from marketloom.operators.embeddings.encoders import (
    Encoder,
    WordVectorEncoder,
    build_sentence_transformer_encoder,
)
from marketloom.operators.segments.model import SegmentModel
from marketloom.plans.defaults import BACKFILL_TIME
from marketloom.sources.tables import read_files, read_table, list_table_files
from marketloom.workspace import resolve_output_folder


def load_default_encoder(spark: SparkSession, data_dir: str) -> WordVectorEncoder:
    return WordVectorEncoder(read_table(spark, data_dir, "word_vectors"))


def query_embeddings(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Compute an embedding for each distinct cleaned search query."""
    encoder = encoder or load_default_encoder(spark, data_dir)
    return users.compute_query_embeddings(_load_user_queries(spark, data_dir), encoder)


def user_embeddings(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Compute the mean embedding of each user's search queries."""
    encoder = encoder or load_default_encoder(spark, data_dir)
    return users.compute_user_embeddings(_load_user_queries(spark, data_dir), encoder)


def sentence_model_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
    width: int = 768,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Encode new queries with a sentence model and add their embeddings to the vector store.

    Pass an ``encoder`` or a sentence-transformers ``model`` name with embedding dimension
    ``width``. If neither is set, the ``word_vectors`` table is used as a static sentence model.
    An output directory that contains embeddings from a different model is rejected.
    """
    if model and encoder:
        raise ValueError("Give either a model or an encoder, not both")
    if model:
        encoder = build_sentence_transformer_encoder(model, width)
    encoder = encoder or load_default_encoder(spark, data_dir).as_sentence_model()
    store = users.VectorStore(
        spark, resolve_output_folder(spark, out_dir, "vectors"), encoder
    )
    store.encode_new_queries(_load_user_queries(spark, data_dir), store.last_run + 1)
    return store.queries.read().select("query", "embedding")


def user_embeddings_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
    run: int | None = None,
    backfill_before: datetime = BACKFILL_TIME,
) -> DataFrame:
    """Incrementally refresh stored query and user embeddings, reading only new session files.

    Each call starts the next run, unless ``run`` specifies one to replay. If the store is empty,
    run 0 first backfills sessions before ``backfill_before``. An interrupted run is completed
    first, and any files that have arrived since are processed in an additional run.
    """
    encoder = encoder or load_default_encoder(spark, data_dir)
    store = users.VectorStore(
        spark, resolve_output_folder(spark, out_dir, "vectors"), encoder
    )
    if store.last_run < 0:
        sessions = read_table(spark, data_dir, "user_sessions")
        store.refresh(
            sessions.filter(col("searched_at") < timestamp_literal(backfill_before)),
            run=0,
        )
    files = list_table_files(spark, data_dir, "user_sessions")
    while True:
        run_id = store.last_run + 1 if run is None else run
        store.refresh(
            read_files(spark, "user_sessions", store.files_for(run_id, files)), run_id
        )
        if run is not None or store.unread(files).isEmpty():
            return store.users_after(run_id)


def topic_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's affinity for five topics based on keywords in their queries."""
    return topics.compute_topic_affinity(_load_user_queries(spark, data_dir))


def topic_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine topic vectors into user embeddings, as a fallback when there is no text encoder."""
    topic_vectors = read_table(spark, data_dir, "topic_vectors")
    return topics.compute_topic_embeddings(
        _load_user_queries(spark, data_dir), topic_vectors
    )


def reduce_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Project user embeddings onto their first twelve principal components."""
    if not model_dir:
        return profiles.reduce_embeddings(user_embeddings(spark, data_dir))
    model = SegmentModel.load(spark, model_dir)
    embeddings = model.embed(
        _load_user_queries(spark, data_dir), load_default_encoder(spark, data_dir)
    )
    return embeddings.select(
        "user_id", model.profiler.project("embedding").alias("reduced")
    )


def user_profiles(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build each user's 12-dimensional clustering vector from behaviour features and embeddings."""
    features = build_unscaled_features(
        user_behavior(read_table(spark, data_dir, "user_sessions"))
    )
    if not model_dir:
        return profiles.build_user_profiles(
            features, user_embeddings(spark, data_dir, encoder)
        )
    model = SegmentModel.load(spark, model_dir)
    embeddings = model.embed(
        _load_user_queries(spark, data_dir),
        encoder or load_default_encoder(spark, data_dir),
    )
    return model.profiler.transform(features, embeddings)


def _load_user_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_raw_queries(read_table(spark, data_dir, "user_sessions"))

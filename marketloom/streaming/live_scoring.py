"""Incremental user segment scoring with a saved model, processing only new sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, count, explode, lit

from marketloom.operators.behavior.features import build_unscaled_features
from marketloom.operators.behavior.metrics import (
    top_values_per_user,
    metric_columns,
    session_aggregates,
)
from marketloom.operators.behavior.sessions import (
    filter_identified_sessions,
    with_clean_query,
)
from marketloom.operators.embeddings.encoders import Encoder
from marketloom.operators.embeddings.profiles import (
    PROFILE_INDICATORS,
    PROFILE_MEASURES,
)
from marketloom.operators.segments.model import SCORED_USER_SCHEMA, SegmentModel
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.workspace import materialize

USER_FEATURES_SCHEMA = f"""
    user_id string, {", ".join(name + " double" for name in PROFILE_MEASURES)},
    {", ".join(name + " int" for name in PROFILE_INDICATORS)},
    query_count bigint, embedding array<double>, last_batch bigint"""
CATEGORY_VIEWS_SCHEMA = "user_id string, category string, views bigint"
MODEL_METADATA_SCHEMA = "model string, encoder string"

_WEIGHTED_MEAN_EMBEDDING = """zip_with(embedding, new_embedding,
    (old, new) -> (old * query_count + new * new_count) / (query_count + new_count))"""


def aggregate_user_activity(sessions: DataFrame) -> DataFrame:
    """Compute the running aggregates that ``LiveScores`` needs from a stream of sessions.

    Each user has one row of ``session_aggregates``, one per viewed ``category`` and one per
    distinct query (``first_search``). Query rows are never updated. This spreads a very active
    user's state across all partitions and ensures that no batch re-emits an earlier batch's query.
    """
    identified = filter_identified_sessions(sessions)
    views = identified.select(
        "user_id", explode("viewed_categories").alias("category")
    ).dropna()
    queries = (
        identified.selectExpr("user_id", "search_query as new_query")
        .dropna()
        .distinct()
    )
    exploded_queries = queries.selectExpr(
        "*", "explode(array(null, new_query)) as first_search"
    )
    counts = count("new_query").alias("distinct_queries"), count("category").alias(
        "views"
    )
    return (
        identified.unionByName(views, allowMissingColumns=True)
        .unionByName(exploded_queries, allowMissingColumns=True)
        .groupBy("user_id", "category", "first_search")
        .agg(*session_aggregates(), *counts)
    )


class LiveScores:
    """Maintains user features (``traits``) and the ``scores`` of all users with a usable query.

    Features depend on the encoder but not on the model. A new model can therefore rescore all
    users without rereading sessions, while a new encoder requires a separate folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: SegmentModel, encoder: Encoder
    ) -> None:
        self.spark = spark
        self.model = model
        self.encoder = encoder
        self.scores = KeyedTable(
            spark, f"{folder}/live_scores", SCORED_USER_SCHEMA, ["user_id"]
        )
        self.traits = KeyedTable(
            spark, f"{folder}/user_traits", USER_FEATURES_SCHEMA, ["user_id"]
        )
        view_key = ["user_id", "category"]
        self._views = KeyedTable(
            spark, f"{folder}/category_views", CATEGORY_VIEWS_SCHEMA, view_key
        )
        self._used = KeyedTable(
            spark, f"{folder}/model_used", MODEL_METADATA_SCHEMA, ["model"]
        )

    def adopt_model(self) -> None:
        """Rescore all stored users, unless they were already scored with this model."""
        self.model.require(self.encoder)
        metadata = self._used.read().first()
        if metadata and metadata.encoder != self.encoder.name:
            raise ValueError(f"The stored traits were made with {metadata.encoder!r}")
        if not metadata or metadata.model != self.model.path:
            # Clear the model path first, so a crash cannot attribute new scores to the old model.
            self._record("", self.encoder.name)
            if self.traits.exists():
                self.scores.replace(self._scored(self.traits.read()))
            self._record(self.model.path, self.encoder.name)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the updated rows from ``aggregate_user_activity``. Idempotent on batch replay."""
        updates = batch_df.filter("category is null and first_search is null")
        user_ids = KeyBatch(updates, "user_id")
        if user_ids.is_empty:
            return
        self._views.upsert(batch_df.filter("category is not null"))
        vectors = self._vectors(batch_df, user_ids, batch_id)
        features = materialize(
            self._features(updates, user_ids).join(vectors, "user_id", "left")
        )
        self.traits.upsert(features.withColumn("last_batch", lit(batch_id)))
        self.scores.upsert(self._scored(features))

    def _features(self, updates: DataFrame, user_ids: KeyBatch) -> DataFrame:
        views = self._views.rows_with(user_ids).toDF("user_id", "value", "count")
        behavior = updates.select("user_id", *metric_columns()).join(
            top_values_per_user(views, "viewed_most"), "user_id", "left"
        )
        # Peak activity hours are not used in profiles, so they are not computed.
        array_columns = {
            "preferred_categories": coalesce("viewed_most", array()),
            "peak_activity_hours": array(),
        }
        return build_unscaled_features(behavior.withColumns(array_columns))

    def _vectors(
        self, batch_df: DataFrame, user_ids: KeyBatch, batch_id: int
    ) -> DataFrame:
        """Merge the batch's new queries into the stored mean embeddings, unless already applied."""
        queries = batch_df.selectExpr("user_id", "first_search as search_query")
        new_vectors = self.model.embed(
            with_clean_query(queries).select("user_id", "query"), self.encoder
        )
        is_stale = (
            f"new_count is not null and coalesce(last_batch < {batch_id:d}, true)"
        )
        return (
            self.traits.rows_with(user_ids)
            .join(
                new_vectors.toDF("user_id", "new_count", "new_embedding"),
                "user_id",
                "full",
            )
            .selectExpr(
                "user_id",
                f"if({is_stale}, coalesce(query_count, 0) + new_count, query_count) as query_count",
                f"if({is_stale}, coalesce({_WEIGHTED_MEAN_EMBEDDING}, new_embedding), embedding) as embedding",
            )
        )

    def _scored(self, features: DataFrame) -> DataFrame:
        return self.model.score(
            features.drop("embedding"), features.filter("embedding is not null")
        )

    def _record(self, model_path: str, encoder: str) -> None:
        self._used.replace(
            self.spark.sql("select ? model, ? encoder", args=[model_path, encoder])
        )

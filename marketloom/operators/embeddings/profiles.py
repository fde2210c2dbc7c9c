"""Low-dimensional user profiles that combine behavior and interests for clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, rint, zip_with

from marketloom.operators.behavior.features import MinMaxScaler
from marketloom.operators.clustering.pca import Projection, fit_projection
from marketloom.operators.clustering.vector_table import VectorTable
from marketloom.workspace import materialize, run_together

# A profile's behavioral component: the measures scaled to [0, 1], then the binary indicators.
PROFILE_MEASURES = (
    "search_frequency",
    "avg_session_duration",
    "click_through_rate",
    "conversion_rate",
    "engagement_score",
    "activity_intensity",
)
PROFILE_INDICATORS = (
    "prefers_electronics",
    "prefers_clothing",
    "prefers_home",
    "prefers_sports",
    "price_sensitivity_high",
    "price_sensitivity_medium",
)
PROFILE_WIDTH = len(PROFILE_MEASURES) + len(PROFILE_INDICATORS)


def reduce_embeddings(
    embeddings: DataFrame, num_components: int = PROFILE_WIDTH
) -> DataFrame:
    """Fit PCA on all user embeddings and project each onto the top principal components."""
    users = VectorTable.of(embeddings.select("user_id", "embedding"), "embedding")
    if users.rows.isEmpty():
        return users.rows.toDF("user_id", "reduced")
    project = fit_projection(users.moments, num_components)
    return users.rows.select("user_id", project("embedding").alias("reduced"))


@dataclass(frozen=True)
class Profiler:
    """Builds profiles as the weighted element-wise sum of scaled features and a reduced embedding.

    Profiles are rounded to twelve decimal places so that users with identical behavior get equal
    profiles regardless of floating-point summation order.
    """

    scaler: MinMaxScaler
    project: Projection
    behavior_weight: float = 0.3
    embedding_weight: float = 0.7

    @classmethod
    def fit_transform(
        cls,
        features: DataFrame,
        embeddings: DataFrame,
        scaled: Sequence[str] = PROFILE_MEASURES,
        **weights: float,
    ) -> tuple[Profiler, DataFrame]:
        """Fit a profiler on the given users and return it along with their profiles.

        ``features`` is the output of ``build_unscaled_features``. Bounds for the ``scaled`` columns
        are fitted on all users, before dropping those without an embedding. Raises ``ValueError``
        if no users remain.
        """
        behavior = features.select("user_id", *scaled, *PROFILE_INDICATORS)
        vectors = embeddings.select("user_id", "embedding")
        users = materialize(behavior.join(vectors, "user_id", "left"))
        embedded_users = VectorTable(users.filter("embedding is not null"), "embedding")
        scaler, project = run_together(
            users.sparkSession,
            lambda: MinMaxScaler.fit(users, scaled),
            lambda: fit_projection(embedded_users.moments, PROFILE_WIDTH),
        )
        profiler = cls(scaler, project, **weights)
        return profiler, profiler._blend(embedded_users.rows)

    def transform(self, features: DataFrame, embeddings: DataFrame) -> DataFrame:
        """Compute profiles without refitting. Each profile depends only on that user's data."""
        return self._blend(
            features.join(embeddings.select("user_id", "embedding"), "user_id")
        )

    def _blend(self, users: DataFrame) -> DataFrame:
        feature_vector = array(
            *map(self.scaler.scaled, PROFILE_MEASURES), *PROFILE_INDICATORS
        )

        def compute_weighted_sum(feature: Column, component: Column) -> Column:
            return _round_to_twelve_decimals(
                feature * self.behavior_weight + component * self.embedding_weight
            )

        profile = zip_with(
            feature_vector, self.project("embedding"), compute_weighted_sum
        )
        return users.select("user_id", profile.alias("profile"))


def build_user_profiles(
    features: DataFrame, embeddings: DataFrame, **weights: float
) -> DataFrame:
    """Fit a ``Profiler`` on the given users and return their profiles."""
    return Profiler.fit_transform(features, embeddings, **weights)[1]


def _round_to_twelve_decimals(value: Column) -> Column:
    return rint(value * 1e12) / 1e12

"""A fitted segmentation model that can be saved and used to score new data without refitting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from marketloom.operators.behavior.features import MinMaxScaler
from marketloom.operators.clustering.centers import cluster_centers, nearest_segments
from marketloom.operators.clustering.kmeans import warm_start
from marketloom.operators.clustering.pca import Projection
from marketloom.operators.clustering.vector_table import VectorTable
from marketloom.operators.embeddings.encoders import Encoder
from marketloom.operators.embeddings.profiles import Profiler
from marketloom.operators.embeddings.users import compute_user_embeddings
from marketloom.sources.files import list_paths
from marketloom.workspace import materialize, run_together

PARAMETERS_SCHEMA = """
    encoder string, bounds map<string, array<double>>, mean array<double>,
    axes array<array<double>>, behavior_weight double, embedding_weight double"""
SCORED_USER_SCHEMA = """
    user_id string, profile array<double>, segment_id bigint, distance double, is_new boolean"""


@dataclass(frozen=True)
class SegmentModel:
    """A fitted ``profiler``, the cluster ``centers`` and the training ``users``.

    The profiler's parameters are small and are sent to every task. Centers and users remain
    DataFrames because their size is unbounded. ``encoder`` names the text encoder whose embeddings
    the PCA was fitted on. For a loaded model, ``path`` is its version directory.
    """

    encoder: str
    profiler: Profiler
    centers: DataFrame
    users: DataFrame
    path: str | None = None

    def save(self, folder: str) -> int:
        """Save the model as the next version in ``folder`` and return the version number.

        The parameters are written last and commit the version. Earlier versions are retained,
        so scoring can continue during a fit and can be rolled back.
        """
        spark = self.centers.sparkSession
        profiler = self.profiler
        version = (
            max(map(_parse_version, list_paths(spark, folder, "version-*")), default=0)
            + 1
        )
        path = f"{folder}/version-{version}"
        run_together(
            spark,
            lambda: self.centers.write.parquet(f"{path}/centers"),
            lambda: self.users.write.parquet(f"{path}/users"),
        )
        if spark.read.schema(self.centers.schema).parquet(f"{path}/centers").isEmpty():
            raise ValueError(
                "A segment model needs centres, but no profiled user is in a segment"
            )
        parameters = (
            self.encoder,
            profiler.scaler.bounds,
            profiler.project.mean.tolist(),
            profiler.project.axes.tolist(),
            float(profiler.behavior_weight),
            float(profiler.embedding_weight),
        )
        writer = (
            spark.createDataFrame([parameters], PARAMETERS_SCHEMA).repartition(1).write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{path}/parameters")
        return version

    @staticmethod
    def versions(spark: SparkSession, folder: str) -> list[int]:
        """List the committed versions in ``folder``."""
        return sorted(
            map(
                _parse_version,
                list_paths(spark, folder, "version-*/parameters/_SUCCESS"),
            )
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SegmentModel:
        """Load the given ``version`` from ``folder``, defaulting to the latest."""
        committed_versions = cls.versions(spark, folder)
        version = max(committed_versions, default=1) if version is None else version
        if version not in committed_versions:
            raise FileNotFoundError(
                f"{folder} holds no version {version} of a segment model"
            )
        path = f"{folder}/version-{version}"
        parameters = (
            spark.read.schema(PARAMETERS_SCHEMA).parquet(f"{path}/parameters").first()
        )
        profiler = Profiler(
            MinMaxScaler(
                {name: tuple(bounds) for name, bounds in parameters.bounds.items()}
            ),
            Projection(np.array(parameters.mean), np.array(parameters.axes)),
            parameters.behavior_weight,
            parameters.embedding_weight,
        )
        centers, users = (
            spark.read.parquet(f"{path}/{name}") for name in ("centers", "users")
        )
        return cls(parameters.encoder, profiler, centers, users, path)

    def require(self, encoder: Encoder) -> None:
        """Raise ``ValueError`` if the encoder's name or dimension does not match the model's."""
        if (encoder.name, encoder.width) != (
            self.encoder,
            len(self.profiler.project.mean),
        ):
            raise ValueError(
                f"The model was fitted with {self.encoder!r}, not {encoder.name!r}"
            )

    def embed(self, queries: DataFrame, encoder: Encoder) -> DataFrame:
        """``user_embeddings`` by the encoder that the model was fitted with."""
        self.require(encoder)
        return compute_user_embeddings(queries, encoder)

    def score(self, features: DataFrame, embeddings: DataFrame) -> DataFrame:
        """Return each user's ``profile``, nearest segment, distance and ``is_new`` flag.

        Ties between equidistant centers are broken by the lowest segment id.
        """
        profiles = materialize(self.profiler.transform(features, embeddings))
        return (
            profiles.join(nearest_segments(profiles, self.centers), "user_id")
            .join(self.users.withColumn("known", lit(True)), "user_id", "left")
            .selectExpr(
                "user_id",
                "profile",
                "segment_id",
                "distance",
                "known is null as is_new",
            )
        )

    def refit(
        self, features: DataFrame, embeddings: DataFrame, scores: DataFrame
    ) -> SegmentModel:
        """Fit a new model on newer user data, preserving the segment ids in ``scores``.

        Refitting the scaler and PCA invalidates the old centers. K-means is therefore warm-started
        from each segment's centroid in the new feature space, which keeps ids stable. Empty
        segments are dropped.
        """
        profiler, profile_rows = Profiler.fit_transform(
            features,
            embeddings,
            scaled=list(self.profiler.scaler.bounds),
            behavior_weight=self.profiler.behavior_weight,
            embedding_weight=self.profiler.embedding_weight,
        )
        profiles = VectorTable.of(profile_rows)
        assignments = warm_start(profiles, cluster_centers(profiles.rows, scores))
        centers = cluster_centers(profiles.rows, assignments)
        return SegmentModel(
            self.encoder, profiler, centers, profiles.rows.select("user_id")
        )

    def drift(self, scores: DataFrame) -> DataFrame:
        """Compare each segment's user share and radius between the training data and ``scores``.

        The radius is the root mean square distance to the center. Shifting shares or growing radii
        indicate that the model should be refitted.
        """
        scored_stats = scores.groupBy("segment_id").agg(
            count("*").alias("scored_users"),
            count_if("is_new").alias("new_users"),
            expr("sqrt(avg(distance * distance)) as scored_radius"),
        )
        fitted_stats = self.centers.selectExpr(
            "segment_id",
            "user_count fitted_users",
            "sqrt(within_ss / user_count) fitted_radius",
        )
        comparison = fitted_stats.join(scored_stats, "segment_id", "left").fillna(
            0, ["scored_users", "new_users"]
        )
        for prefix, stats in (("fitted", fitted_stats), ("scored", scored_stats)):
            total_users = stats.agg(F.sum(f"{prefix}_users")).scalar()
            comparison = comparison.withColumn(
                f"{prefix}_share", col(f"{prefix}_users") / total_users
            )
        return comparison


def _parse_version(path: str) -> int:
    return int(path.rsplit("/version-", 1)[1].split("/")[0])

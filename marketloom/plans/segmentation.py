"""End-to-end user segmentation, from raw search sessions to named, exported segments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import first, struct

from marketloom.functions.joins import lookup_join
from marketloom.operators.behavior.features import build_unscaled_features
from marketloom.operators.behavior.metrics import user_behavior
from marketloom.operators.behavior.sessions import (
    filter_lookback_window,
    distinct_raw_queries,
)
from marketloom.operators.clustering import dbscan, kmeans, maps, selection
from marketloom.operators.clustering.kmeans import KMeansSettings
from marketloom.operators.clustering.quality import cluster_quality
from marketloom.operators.clustering.vector_table import VectorTable
from marketloom.operators.embeddings.encoders import Encoder
from marketloom.operators.embeddings.profiles import build_user_profiles
from marketloom.operators.embeddings.topics import compute_topic_embeddings
from marketloom.operators.embeddings.users import compute_user_embeddings
from marketloom.operators.segments import publishing
from marketloom.operators.segments.description import describe_segments
from marketloom.operators.segments.labels import NOISE_SEGMENT_ID
from marketloom.operators.segments.report import (
    ClusteringMetrics,
    SegmentExports,
    export_segments,
)
from marketloom.plans.defaults import AS_OF, RUN_TIME
from marketloom.plans.embeddings import load_default_encoder
from marketloom.sources.files import write_parquet
from marketloom.sources.session_table import open_sessions
from marketloom.sources.tables import read_table
from marketloom.workspace import materialize, resolve_output_folder, run_together

ALGORITHMS = ("kmeans", "dbscan")

# These features are the most expensive to compute, and neither profiles nor descriptions use them.
_UNUSED_FEATURES = ("num_peak_hours", "search_query_complexity", "brand_loyalty_score")


@dataclass(frozen=True)
class _SegmentationResult:
    """Outputs of a segmentation run. ``assignments`` may include clustering metadata columns."""

    folder: str
    profiles: DataFrame
    assignments: DataFrame
    exports: SegmentExports


def segment_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
    as_of: date = AS_OF,
    days_back: int = 60,
    seed: int = 42,
    algorithm: str = "kmeans",
    k: int | None = None,
    layout_dir: str | None = None,
) -> DataFrame:
    """Cluster recent users into named segments, using keyword topics if no ``encoder`` is given.

    Writes ``assignments`` and ``characteristics`` as CSV, the ``report`` as JSON, and the segment
    map ``coordinates`` as Parquet. K-means selects the number of segments unless ``k`` is given.
    Returns user profiles joined to their exported assignments.
    """
    sessions = _read_recent_sessions(spark, data_dir, layout_dir, as_of, days_back)
    result = _run_segmentation(sessions, data_dir, out_dir, encoder, algorithm, k, seed)
    return result.profiles.join(result.exports.assignments, "user_id")


def user_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days_back: int = 60,
    seed: int = 42,
    algorithm: str = "kmeans",
    k: int | None = None,
    layout_dir: str | None = None,
) -> DataFrame:
    """Like ``segment_users``, but use the ``word_vectors`` encoder and return exported assignments."""
    sessions = _read_recent_sessions(spark, data_dir, layout_dir, as_of, days_back)
    encoder = load_default_encoder(spark, data_dir)
    return _run_segmentation(
        sessions, data_dir, out_dir, encoder, algorithm, k, seed
    ).exports.assignments


def dbscan_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days_back: int = 60,
    seed: int = 42,
    layout_dir: str | None = None,
) -> DataFrame:
    """Like ``user_segmentation_job``, but use DBSCAN and add its parameters and quality metrics.

    Outliers appear in the assignments and map but do not count as a segment. If any exist, the
    silhouette and Calinski-Harabasz scores are null. Inertia is set only for the k-means fallback.
    """
    sessions = _read_recent_sessions(spark, data_dir, layout_dir, as_of, days_back)
    encoder = load_default_encoder(spark, data_dir)
    result = _run_segmentation(
        sessions, data_dir, out_dir, encoder, "dbscan", None, seed
    )
    params = result.assignments.select(struct("method", "eps", "min_samples")).limit(1)
    metrics = struct(
        "total_users_segmented", "number_of_segments", "segmentation_quality.*"
    )
    run_metadata = {
        "how": params.scalar(),
        "figures": result.exports.report.select(metrics).scalar(),
    }
    assignments = result.exports.assignments
    return assignments.withColumns(run_metadata).select(
        *assignments.columns, "how.*", "figures.*"
    )


def segment_serving_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days_back: int = 60,
    seed: int = 42,
    k: int | None = None,
    layout_dir: str | None = None,
    created_at: datetime = RUN_TIME,
    size: int = 10,
) -> DataFrame:
    """Run ``user_segmentation_job`` and publish its export as one document per user.

    The documents include their segment's metrics for this window and atomically replace all existing
    ones. To query them later, pass ``out_dir`` as ``documents_dir`` to ``users_in_segment`` or
    ``segment_counts``. Returns each document with the results of both queries: the user count for
    its segment name, and its rank if it is among the first ``size`` users with that segment name.
    """
    sessions = _read_recent_sessions(spark, data_dir, layout_dir, as_of, days_back)
    encoder = load_default_encoder(spark, data_dir)
    result = _run_segmentation(sessions, data_dir, out_dir, encoder, "kmeans", k, seed)
    table = publishing.open_document_table(spark, result.folder)
    exports = result.exports
    table.replace(
        publishing.build_user_documents(
            exports.assignments, exports.segments, created_at
        )
    )
    documents = table.read()
    counts = publishing.count_users_by_segment(documents).select(
        "segment_name", "user_count"
    )
    ranks = publishing.get_users_in_segment(documents, size=size).select(
        "user_id", "rank_no"
    )
    enriched = lookup_join(documents, counts, "segment_name").join(
        ranks, "user_id", "left"
    )
    return enriched.select(*documents.columns, "user_count", "rank_no")


def _read_recent_sessions(
    spark: SparkSession,
    data_dir: str,
    layout_dir: str | None,
    as_of: date,
    days_back: int,
) -> DataFrame:
    return filter_lookback_window(
        open_sessions(spark, data_dir, layout_dir, as_of, days_back), as_of, days_back
    )


def _run_segmentation(
    sessions: DataFrame,
    data_dir: str,
    out_dir: str | None,
    encoder: Encoder | None,
    algorithm: str,
    k: int | None,
    seed: int,
) -> _SegmentationResult:
    if algorithm not in ALGORITHMS:
        raise ValueError(f"algorithm must be one of {ALGORITHMS}, not {algorithm!r}")
    if k is not None and k < 2:
        raise ValueError(f"k must be at least 2, not {k}")
    spark = sessions.sparkSession
    folder = resolve_output_folder(spark, out_dir, "segmentation")
    features, queries = run_together(
        spark,
        lambda: materialize(
            build_unscaled_features(user_behavior(sessions)).drop(*_UNUSED_FEATURES)
        ),
        lambda: materialize(distinct_raw_queries(sessions)),
    )
    if encoder:
        embeddings = compute_user_embeddings(queries, encoder)
    else:
        embeddings = compute_topic_embeddings(
            queries, read_table(spark, data_dir, "topic_vectors")
        )
    profiles = VectorTable.of(build_user_profiles(features, embeddings))

    settings = KMeansSettings(seed=seed)
    if algorithm == "kmeans":
        assignments, quality = _cluster_with_kmeans(profiles, k, settings)
    else:
        assignments, quality = _cluster_with_dbscan(profiles, settings)

    exports, _ = run_together(
        spark,
        lambda: export_segments(
            assignments,
            describe_segments(assignments, features, queries),
            folder,
            quality,
        ),
        lambda: write_parquet(
            maps.principal_map(profiles, assignments), folder, "coordinates"
        ),
    )
    return _SegmentationResult(folder, profiles.rows, assignments, exports)


def _cluster_with_kmeans(
    profiles: VectorTable, k: int | None, settings: KMeansSettings
) -> tuple[DataFrame, ClusteringMetrics]:
    min_distinct = max(k or 0, 3)
    if (
        profiles.size <= (k or 0)
        or len(profiles.some_distinct(min_distinct)) < min_distinct
    ):
        raise ValueError(
            f"Too few users to segment: {min_distinct} distinct profiles are the minimum"
        )
    best = selection.best_candidate(
        selection.score_candidates(profiles, k or 2, k or 10, settings)
    )
    assignments = materialize(kmeans.assign_segments(profiles, best.fit))
    return assignments, ClusteringMetrics(
        best.silhouette, best.calinski_harabasz, best.fit.inertia
    )


def _cluster_with_dbscan(
    profiles: VectorTable, settings: KMeansSettings
) -> tuple[DataFrame, ClusteringMetrics]:
    assignments = materialize(dbscan.dbscan_with_fallback(profiles, settings=settings))
    method, min_segment_id = assignments.agg(
        first("method"), F.min("segment_id")
    ).first()
    if min_segment_id == NOISE_SEGMENT_ID:
        # Skip the metrics: excluding outliers would inflate the scores, and noise is not a segment.
        return assignments, ClusteringMetrics(None, None, None)
    scores = cluster_quality(profiles.rows, assignments, seed=settings.seed).first()
    inertia = scores.inertia if method == "kmeans" else None
    return assignments, ClusteringMetrics(
        scores.silhouette, scores.calinski_harabasz, inertia
    )

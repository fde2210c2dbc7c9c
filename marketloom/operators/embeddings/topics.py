"""User embeddings from fixed topic vectors weighted by keyword matches, with no text encoder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, map_from_arrays

from marketloom.functions.vectors import map_vectors, to_matrix, normalize_rows

Lexicon = Mapping[str, Sequence[str]]

# Keywords to match in search queries, by topic.
TOPIC_KEYWORDS = {
    "tech": (
        "laptop",
        "phone",
        "computer",
        "gaming",
        "tech",
        "wireless",
        "bluetooth",
        "smart",
    ),
    "fashion": ("dress", "shoes", "fashion", "clothing", "style", "designer", "luxury"),
    "home": ("furniture", "home", "kitchen", "decor", "appliance", "bedding"),
    "sports": ("fitness", "sports", "gym", "running", "exercise", "yoga"),
    "budget": ("cheap", "discount", "sale", "affordable", "budget", "best price"),
}


def compute_topic_affinity(
    queries: DataFrame, lexicon: Lexicon = TOPIC_KEYWORDS
) -> DataFrame:
    """Return each nonzero user-topic ``score``, with its share of the user's total as ``weight``."""
    scores_by_topic = map_from_arrays(lit(list(lexicon)), "scores")
    return (
        _compute_topic_scores(queries, lexicon)
        .withColumn("total", expr("aggregate(scores, 0L, (sum, score) -> sum + score)"))
        .select("user_id", "total", explode(scores_by_topic).alias("topic", "score"))
        .filter("score > 0")
        .selectExpr("user_id", "topic", "score", "score / total as weight")
    )


def compute_topic_embeddings(
    queries: DataFrame, topic_vectors: DataFrame, lexicon: Lexicon = TOPIC_KEYWORDS
) -> DataFrame:
    """Compute each user's L2-normalized, affinity-weighted sum of topic vectors.

    Users with no keyword matches get a zero vector.
    """
    topics = list(lexicon)
    topic_table = (
        topic_vectors.filter(col("topic").isin(topics))
        .select("topic", "weights")
        .toArrow()
    )
    if sorted(topic_table["topic"].to_pylist()) != sorted(topics):
        raise ValueError(
            f"There must be exactly one vector for each of the topics {topics}"
        )
    basis = to_matrix(
        topic_table["weights"].take(pc.index_in(pa.array(topics), topic_table["topic"]))
    )
    return _compute_topic_scores(queries, lexicon).select(
        "user_id",
        expr("size(array_remove(scores, 0L)) as topic_count"),
        map_vectors("scores", lambda scores: normalize_rows(scores @ basis)).alias(
            "embedding"
        ),
    )


def _compute_topic_scores(queries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count keyword matches per user and topic in the output of ``distinct_raw_queries``.

    Each keyword counts at most once per query.
    """
    query = col("query")
    match_counts = (
        sum(query.contains(word).cast("int") for word in keywords)
        for keywords in lexicon.values()
    )
    return queries.groupBy("user_id").agg(
        array(*map(F.sum, match_counts)).alias("scores")
    )

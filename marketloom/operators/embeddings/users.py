"""Encoder-based query and user embeddings, computed in full or updated incrementally in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from marketloom.functions.joins import lookup_join
from marketloom.functions.vectors import elementwise_agg
from marketloom.operators.behavior.sessions import (
    filter_identified_sessions,
    with_clean_query,
)
from marketloom.operators.embeddings.encoders import Encoder, StoredEncoder
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.tables import FILE_IDENTITY_COLUMNS
from marketloom.workspace import materialize, run_together

QUERY_VECTOR_SCHEMA = "query string, embedding array<double>, encoded_in int"
USER_VECTOR_SCHEMA = """
    user_id string, query_count bigint, embedding array<double>,
    fresh_queries bigint, added_in int, updated_in int"""
STORE_STATE_SCHEMA = "encoder string, width int, last_run int"
SEARCH_SCHEMA = "user_id string, search_query string, added_in int"
PROCESSED_FILE_SCHEMA = "path string, length bigint, modified_at timestamp, read_in int"

_SEARCH_KEY = ["user_id", "search_query"]


def compute_query_embeddings(queries: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute one embedding per distinct ``query`` in the output of ``distinct_raw_queries``."""
    return encoder.encode(queries.select("query").distinct())


def compute_user_embeddings(queries: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute each user's mean query embedding from the output of ``distinct_raw_queries``.

    Queries are partitioned by user before encoding, while they are still short strings, so partial
    aggregation leaves about one vector per user to shuffle. The rebalance hint splits skewed
    partitions caused by users with many queries.
    """
    embedding_sum = elementwise_agg("sum(embedding[{i}])", encoder.width).alias("total")
    return (
        encoder.encode(queries.hint("rebalance", "user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("query_count"), embedding_sum)
        .selectExpr(
            "user_id",
            "query_count",
            "transform(total, x -> x / query_count) as embedding",
        )
    )


class VectorStore:
    """Persists query and user embeddings so that a run's cost scales with its new sessions.

    The store tracks processed files and each user's raw queries. A user's mean embedding and query
    count give a running sum, to which each run adds only the raw queries that are new for that
    user. Each query is encoded only once. Ingested sessions are never retracted.

    A store is tied to the encoder that initialized it; opening it with another raises an error.
    Runs are numbered and idempotent, including when retried after a partial failure.
    """

    def __init__(self, spark: SparkSession, path: str, encoder: Encoder) -> None:
        self.spark, self.encoder = spark, encoder
        self.queries = KeyedTable(
            spark, f"{path}/query_vectors", QUERY_VECTOR_SCHEMA, ["query"]
        )
        self.users = KeyedTable(
            spark, f"{path}/user_vectors", USER_VECTOR_SCHEMA, ["user_id"]
        )
        self.searches = KeyedTable(
            spark, f"{path}/searches", SEARCH_SCHEMA, _SEARCH_KEY
        )
        self.files = KeyedTable(
            spark,
            f"{path}/files_read",
            PROCESSED_FILE_SCHEMA,
            list(FILE_IDENTITY_COLUMNS),
        )
        self._state = KeyedTable(
            spark, f"{path}/store_state", STORE_STATE_SCHEMA, ["encoder"]
        )
        state = self._state.read().first()
        if not state:
            self._finish(run=-1)
        elif (state.encoder, state.width) == (encoder.name, encoder.width):
            self.last_run = state.last_run
        else:
            raise ValueError(
                f"{path} holds vectors of {state.encoder!r} with {state.width} values, not of "
                f"{encoder.name!r} with {encoder.width}; use another folder for these"
            )

    def files_for(self, run: int, current_files: DataFrame) -> list[str]:
        """Return the input paths for ``run``, given the current output of ``list_table_files``.

        The paths are recorded on the run's first attempt so that a retry reads the same files.
        """
        if run > self.last_run + 1:
            raise ValueError(f"Run {run} cannot follow run {self.last_run}")
        run_files = self.files.read().filter(col("read_in") == run)
        if run_files.isEmpty() and run > self.last_run:
            self.files.upsert(
                self.unread(current_files).withColumn("read_in", lit(run))
            )
            run_files = self.files.read().filter(col("read_in") == run)
        return (
            run_files.join(current_files, "path", "left_semi")
            .toArrow()["path"]
            .to_pylist()
        )

    def unread(self, current_files: DataFrame) -> DataFrame:
        return current_files.join(
            self.files.read(), list(FILE_IDENTITY_COLUMNS), "left_anti"
        )

    def encode_new_queries(self, queries: DataFrame, run: int) -> DataFrame:
        """Encode and upsert new queries, then return the stored rows for all of ``queries``."""
        distinct_queries = materialize(queries.select("query").distinct())
        query_keys = KeyBatch(distinct_queries, "query")
        new_queries = distinct_queries.join(
            self.queries.rows_with(query_keys), "query", "left_anti"
        )
        self.queries.upsert(
            self.encoder.encode(new_queries).withColumn("encoded_in", lit(run))
        )
        return self.queries.rows_with(query_keys)

    def refresh(self, sessions: DataFrame, run: int) -> None:
        """Ingest sessions, which may overlap earlier runs, and upsert only users with new searches."""
        if run <= self.last_run:
            return
        searches = materialize(
            with_clean_query(
                filter_identified_sessions(sessions).select(_SEARCH_KEY).distinct()
            )
        )
        existing_searches = self.searches.matching(searches).filter(
            col("added_in") < run
        )
        new_searches = materialize(
            searches.join(existing_searches, _SEARCH_KEY, "left_anti")
        )
        vectors = materialize(self.encode_new_queries(new_searches, run))
        run_together(
            self.spark,
            lambda: self.searches.upsert(new_searches.withColumn("added_in", lit(run))),
            lambda: self.users.upsert(self._users_with(new_searches, vectors, run)),
        )
        self._finish(run)

    def users_after(self, run: int) -> DataFrame:
        """Return all stored users with their status in the latest run: new, updated or unchanged."""
        return self.users.read().selectExpr(
            "user_id",
            f"""case {run:d} when added_in then 'new' when updated_in then 'updated'
                else 'unchanged' end as status""",
            "query_count",
            f"if(updated_in = {run:d}, fresh_queries, 0) as fresh_queries",
            "embedding",
        )

    def _users_with(
        self, new_searches: DataFrame, vectors: DataFrame, run: int
    ) -> DataFrame:
        """Build upsert rows for users in ``new_searches``, skipping any this run already wrote."""
        new_queries = vectors.filter(col("encoded_in") == run).select("query")
        count_expr = count_distinct("query").alias("fresh")
        new_query_counts = (
            lookup_join(new_searches, new_queries, "query")
            .groupBy("user_id")
            .agg(count_expr)
        )
        encoder = StoredEncoder(self.encoder.name, vectors, self.encoder.width)
        user_deltas = compute_user_embeddings(new_searches, encoder).toDF(
            "user_id", "gain", "gain_mean"
        )
        weighted_mean = "(old * query_count + new * gain) / (query_count + gain)"
        return (
            user_deltas.join(new_query_counts, "user_id", "left")
            .join(self.users.matching(new_searches), "user_id", "left")
            .filter(f"updated_in is null or updated_in < {run:d}")
            .selectExpr(
                "user_id",
                "coalesce(query_count, 0) + gain as query_count",
                f"""coalesce(zip_with(embedding, gain_mean, (old, new) -> {weighted_mean}), gain_mean)
                    as embedding""",
                "coalesce(fresh, 0) as fresh_queries",
                f"coalesce(added_in, {run:d}) as added_in",
                f"{run:d} as updated_in",
            )
        )

    def _finish(self, run: int) -> None:
        values = [self.encoder.name, self.encoder.width, run]
        state = self._state.spark.sql(
            "select ? as encoder, ? as width, ? as last_run", args=values
        )
        self._state.replace(state)
        self.last_run = run

"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are both split into blocks, so neither has to fit on one machine. Each task
builds an inverted index over a candidate block, accumulates each query term's weighted postings
into dense score arrays, and selects each query's top k by partial sort. Spark merges the results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from marketloom.functions.ranking import top_per_group
from marketloom.llm.arrays import group_indices, values
from marketloom.llm.scratch import stored

Postings = dict[int, tuple[np.ndarray, np.ndarray]]

# Number of queries scored per batch, chosen so their score arrays fit in the CPU cache.
_LANES = 32

# Cap on the number of tasks. Above it, each task processes multiple tiles.
_MAX_TASKS = 100_000

_TILE_KEY = ("query_block", "candidate_block")
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_row", "query_id", "vec_id", "score"], pa.int64())
)


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Convert (``vec_id``, ``embedding``) rows to sparse vectors with weights ``floor(scale * x)``.

    Drops vectors that are null or contain a null or non-finite component. Weights are clamped to
    the int64 range.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    entries = transform(
        "embedding",
        lambda x, term: struct(
            term.alias("term"), floor(x.cast("double") * scale).alias("w")
        ),
    )
    nonzero_entries = F.filter(entries, lambda entry: entry["w"] != 0).alias("entries")
    vectors = embeddings.filter(is_finite).select("vec_id", nonzero_entries)
    return vectors.selectExpr("vec_id", "entries.term as terms", "entries.w as weights")


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_entries: int = 250_000
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs are sparse vectors: ``vec_id``, distinct integer ``terms`` and one integer per term
    in ``weights``. Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Each block
    holds about ``block_entries`` weights, which controls task memory without affecting the result.

    Ties are broken by smallest id, and candidates with no matching terms score 0. Candidates with
    the query's own id are excluded, as are rows with a null id or array. Duplicate queries and
    candidates are not deduplicated. Scores are clamped to the int64 range. Other columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, num_query_blocks = _assign_blocks(queries, block_entries)
    candidate_df, num_candidate_blocks = _assign_blocks(candidates, block_entries)
    num_tasks = min(num_query_blocks * num_candidate_blocks, _MAX_TASKS)

    def group_by_tile(
        df: DataFrame, block_col: str, other_col: str, num_other_blocks: int
    ) -> GroupedData:
        other_block_ids = explode(
            sequence(lit(0).cast("long"), lit(num_other_blocks - 1))
        )
        tiled = df.withColumnRenamed("block", block_col).withColumn(
            other_col, other_block_ids
        )
        # Tiles are compute-heavy for their size, so Spark must not coalesce these partitions.
        return tiled.repartition(num_tasks, *_TILE_KEY).groupBy(*_TILE_KEY)

    hits = (
        group_by_tile(query_df, "query_block", "candidate_block", num_candidate_blocks)
        .cogroup(
            group_by_tile(
                candidate_df, "candidate_block", "query_block", num_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            ", ".join(f"{name} long" for name in _HITS_SCHEMA.names),
        )
    )
    top_hits = top_per_group(hits, ["query_row"], k, desc("score"), "vec_id")
    return top_hits.selectExpr("query_id", "rank_no as rank", "vec_id", "score")


def _assign_blocks(vectors: DataFrame, block_entries: int) -> tuple[DataFrame, int]:
    with_row_ids = vectors.selectExpr(
        "monotonically_increasing_id() as row",
        "cast(vec_id as long) as vec_id",
        "terms",
        "cast(weights as array<long>) as weights",
    )
    valid_df = stored(with_row_ids.dropna())
    num_entries = valid_df.agg(F.sum(size("terms") + 1)).first()[0] or 0
    num_blocks = num_entries // block_entries + 1
    return valid_df.withColumn("block", pmod(xxhash64("row"), num_blocks)), num_blocks


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    candidate_ids = values(candidates["vec_id"])
    dtype = _overflow_safe_dtype(queries, candidates)
    postings = _build_inverted_index(candidates, dtype)
    hits = []
    for start in range(0, len(queries), _LANES):
        batch = queries.slice(start, _LANES)
        query_ids = values(batch["vec_id"])
        scores = _accumulate_scores(batch, postings, len(candidate_ids), dtype)
        rows, cols = _select_top_k(scores, query_ids[:, None] != candidate_ids, k)
        arrays = (
            values(batch["row"])[rows],
            query_ids[rows],
            candidate_ids[cols],
            scores[rows, cols],
        )
        hits.append(pa.table(list(arrays), schema=_HITS_SCHEMA))
    return pa.concat_tables(hits).combine_chunks()


def _overflow_safe_dtype(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest dtype that can hold any inner product without overflow."""
    bound = float(pc.max(pc.list_value_length(queries["terms"])).as_py() or 1)
    for vectors in (queries, candidates):
        bound *= np.abs(values(pc.list_flatten(vectors["weights"])), dtype=float).max(
            initial=1
        )
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _build_inverted_index(vectors: pa.Table, dtype: type) -> Postings:
    """Map each term to the indices of the rows containing it and its weight in each."""
    terms = vectors["terms"].combine_chunks()
    row_indices = values(pc.list_parent_indices(terms))
    weights = values(pc.list_flatten(vectors["weights"])).astype(dtype)
    return {
        term: (row_indices[idx], weights[idx])
        for term, idx in group_indices(values(terms.flatten()))
    }


def _accumulate_scores(
    queries: pa.Table, postings: Postings, num_candidates: int, dtype: type
) -> np.ndarray:
    """Compute a dense score matrix with one row per query and ``num_candidates`` columns."""
    scores = np.zeros((num_candidates, len(queries)), dtype)
    for term, (query_indices, query_weights) in _build_inverted_index(
        queries, dtype
    ).items():
        if term in postings:
            candidate_indices, candidate_weights = postings[term]
            dense_query_weights = np.zeros(len(queries), dtype)
            dense_query_weights[query_indices] = query_weights
            scores[candidate_indices] += (
                candidate_weights[:, None] * dense_query_weights
            )
    if dtype is object:
        scores = scores.clip(-(2**63), 2**63 - 1)
    return np.ascontiguousarray(scores.T, np.int64)


def _select_top_k(
    scores: np.ndarray, valid_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of each row's top ``k`` valid scores; the lowest column wins ties."""
    kth = max(scores.shape[1] - k, 0)
    masked_scores = np.where(valid_mask, scores, np.iinfo(np.int64).min)
    masked_scores.partition(kth)
    rows, columns = np.nonzero(valid_mask & (scores >= masked_scores[:, kth, None]))
    # Use ``~`` to sort descending, since integer negation can overflow.
    columns = columns[np.lexsort((~scores[rows, columns], rows))]
    within_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[within_k], columns[within_k]

import random

import pytest

from marketloom.llm.corpus import TABLES
from marketloom.llm.search import quantize, top_k_search
from tests.comparison import collect_sorted_rows
from tests.llm.samples import make_dataframe, add_conflicting_columns


def make_sparse_vectors_df(spark, rows):
    vector_rows = [
        (vec_id, list(vector), list(vector.values())) for vec_id, vector in rows
    ]
    vectors = make_dataframe(
        spark, vector_rows, "vec_id long, terms array<int>, weights array<long>"
    )
    return add_conflicting_columns(vectors, "row block score rank query_id")


def brute_force_search(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        hits += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    ("block_entries", "k", "weight"), [(10**6, 7, 3), (150, 7, 3), (400, 500, 10**8)]
)
def test_sparse_search_matches_brute_force(spark, block_entries, k, weight):
    rng = random.Random(3)
    rows = [
        (
            n,
            {
                t * 10**6: rng.randint(-weight, weight)
                for t in rng.sample(range(25), n % 6)
            },
        )
        for n in range(-20, 180)
    ]
    rows += [(200 + n, rows[5][1]) for n in range(40)] + rows[:6]
    queries = rows[::3]
    inputs_with_nulls = (
        make_sparse_vectors_df(spark, [*vectors, (None, {0: 9})])
        for vectors in (queries, rows)
    )
    hits = top_k_search(*inputs_with_nulls, k, block_entries=block_entries)
    assert collect_sorted_rows(hits) == brute_force_search(queries, rows, k)


def test_huge_components_saturate_and_leave_other_scores_exact(spark):
    rows = [(0, [3e38, 1.0]), (1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 0.5])]
    vectors = quantize(
        add_conflicting_columns(
            make_dataframe(spark, rows, TABLES["embeddings"]), "terms entries"
        ),
        64,
    )
    assert collect_sorted_rows(
        top_k_search(vectors.filter("vec_id = 0"), vectors, 5)
    ) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 64 * 32),
        (0, 3, 2, -(2**63)),
    ]


def test_empty_inputs_and_self_matches_return_no_hits(spark):
    single_row_df = make_sparse_vectors_df(spark, [(1, {0: 1})])
    empty_df = make_sparse_vectors_df(spark, [])
    for queries, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_search(queries, candidates, 3).collect() == []

import math

import pytest

from marketloom import cli
from marketloom.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, run_sql, write_corpus

REFERENCE_SQL = {
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.boilerplate_removal: queries_sql.BOILERPLATE_REMOVAL,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """Synthetic corpus with nulls, duplicates, ties and text that mimics WARC headers."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT.upper(), "É", "é", "X"]
    texts += [
        f"own {n}\n{' ' * n}Menu\r\n\nÉ{'x' * (n == 0)}\n \nmenu" for n in range(10)
    ]
    docs = [*enumerate(texts), (3, "x"), (3, "y"), (None, "x"), (None, "alone")]
    vectors = [
        [0.5, -0.01],
        [0.0, 0.0],
        [1.0],
        [0.5, -0.01],
        [-2.0, 3.0, 7.0],
        [3e4, 3e4],
    ]
    vectors += [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0], []]
    bodies = [None, "", "x" * 99, "é" * 50, "\r\n\r\nWARC/1.1\r\n\r\n" * 9, LONG_TEXT]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "http://example.com/é\x85",
    ]
    pages = [(40 - n, urls[n % 4], bodies[n % 6]) for n in range(18)]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[(doc_id, text, None, None, None) for doc_id, text in docs],
        embeddings=[(5 * n - 20, vectors[n % 11]) for n in range(70)] + [(None, [9.0])],
        pages=[
            *pages,
            *pages[-3:],
            *pages[3:5],
            (None, None, "é" * 50),
            (None, None, "z" * 200),
        ],
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    return write_corpus(spark, output_dir, documents=[], embeddings=[], pages=[])


@pytest.mark.parametrize("corpus", ["medium_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_cli_runs_query_and_saves_result(spark, small_dir, tmp_path):
    cli.main(
        ["exact_duplicates", "--data-dir", small_dir, "--save", f"{tmp_path}/out"],
        [queries],
    )
    expected = run_sql(small_dir, queries_sql.EXACT_DUPLICATES)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)

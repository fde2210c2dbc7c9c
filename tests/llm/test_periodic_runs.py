import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import periodic_runs, queries
from marketloom.llm.periodic_runs import PeriodicRunDetector
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.by_definition import (
    collapsed,
    summarize_runs,
    find_periodic_runs,
    words_of,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    read_table_rows,
    add_conflicting_columns,
)

PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 6)), max_size=3).map(
        lambda parts: [word for part, repeats in parts for word in part * repeats][:400]
    ),
)


def scan_runs(detector, *texts):
    words = np.array([word for text in texts for word in text], np.int32)
    batches = detector.scan(words, np.array([len(text) for text in texts], np.int64))
    return [tuple(run) for runs in batches for run in runs.tolist()]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(PERIODIC_SEQUENCES, max_size=3),
    st.integers(0, 9),
    st.integers(2, 5),
    st.integers(1, 999),
)
def test_nested_runs_match_reference(texts, min_words, min_repeats, step_matches):
    expected, offset = [], 0
    for text in texts:
        expected += [
            (start + offset, *rest)
            for start, *rest in find_periodic_runs(text, min_words, min_repeats)
        ]
        offset += len(text)
    detector = PeriodicRunDetector(min_words, min_repeats, step_matches=step_matches)
    for growth in (2, 1024):
        with patch.object(periodic_runs, "_LAG_GROWTH", growth):
            assert sorted(scan_runs(detector, *texts)) == sorted(expected)


def test_scan_yields_runs_incrementally():
    words = np.array([0] * 8 + [1, 2] * 50, np.int32)
    batches = PeriodicRunDetector(step_matches=1).scan(words, np.array([len(words)]))
    assert next(runs for runs in batches if len(runs)).tolist() == [[0, 8, 1]]
    assert np.concatenate(list(batches)).tolist() == [[8, 100, 2]]


def test_long_runs_of_identical_words_avoid_pairwise_comparison():
    actual = scan_runs(PeriodicRunDetector(), ([0] * 249_999 + [1]) * 4)
    inner_runs = [(250_000 * n, 249_999, 1) for n in range(4)]
    assert sorted(actual) == sorted([*inner_runs, (0, 1_000_000, 250_000)])


def test_scan_steps_scale_linearly_for_two_word_vocabulary():
    words = np.random.default_rng(0).integers(0, 2, 100_000, np.int32)
    detector = PeriodicRunDetector(step_matches=100_000)
    short_steps, long_steps = (
        len(list(detector.scan(words[:n], np.array([n])))) for n in (10_000, 100_000)
    )
    assert long_steps <= 12 * short_steps
    assert sorted(scan_runs(detector, words[:10_000])) == sorted(
        find_periodic_runs(words[:10_000])
    )


def test_collapses_overlapping_runs_and_breaks_ties_by_start(spark):
    rng = random.Random(5)
    texts = [
        "a b " * 4 + "b " * 7 + "x " + "c " * 8,
        "A a " * 4,
        "go " * 5,
        "1 2 3 " * 3 + "1 2",
    ]
    texts += [
        " \t".join(rng.choices("ab", [5, 1], k=rng.randrange(300))) for _ in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    for row in PeriodicRunDetector(block_bytes=900).detect(docs).collect():
        runs = find_periodic_runs(words := words_of(row.text))
        assert (list(map(tuple, row.runs)), row.collapsed) == (
            runs,
            collapsed(words, runs),
        )
    summaries = collect_sorted_rows(queries.describe_runs(docs))
    assert summaries == [
        (n, *summarize_runs(words_of(text))) for n, text in enumerate(texts)
    ]
    assert summaries[0][1:6] == (3, 0, 8, 2, 4000)


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS[:-1] * 2]
    docs = add_conflicting_columns(
        documents(spark, rows), "runs collapsed longest start"
    )
    result = PeriodicRunDetector().detect(docs)
    assert result.columns == docs.columns
    expected = [(text, [], " ".join(words_of(text)), "mine: start") for _, text in rows]
    assert [
        (r.text, r.runs, r.collapsed, r.start) for r in result.collect()
    ] == expected
    assert queries.describe_runs(docs).filter(
        "n_runs = 0 and period is null"
    ).count() == len(rows)
    assert queries.describe_runs(documents(spark, [])).isEmpty()


def test_removing_repeats_preserves_whitespace_and_texts_without_runs(spark):
    rng = random.Random(6)
    fragments = ["a ", "é\n", "a\t\x0b"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(50)
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        " Title\n\n" + "buy  now\n" * 5 + "\nThe end.\n",
        *random_texts,
    ]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)), "runs collapsed")
    cleaned = PeriodicRunDetector(block_bytes=900).without_loops(docs)
    assert collect_sorted_rows(cleaned.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )
    cleaned_texts = [row[1] for row in collect_sorted_rows(cleaned)]
    assert cleaned_texts[:7] == [
        *EDGE_CASE_TEXTS[:-1],
        " Title\n\nbuy  now\n\nThe end.\n",
    ]
    for words, retained_words in zip(
        map(words_of, texts), map(words_of, cleaned_texts)
    ):
        assert " ".join(retained_words) == collapsed(words, find_periodic_runs(words))
    long_run_docs = documents(spark, [(1, "so\n" + "on and\n" * 300_000)])
    assert collect_sorted_rows(PeriodicRunDetector().without_loops(long_run_docs)) == [
        (1, "so\non and\n")
    ]
    assert PeriodicRunDetector().without_loops(documents(spark, [])).isEmpty()


def test_detects_long_period_at_end_of_long_text(spark):
    repeat_unit = f"again {make_text(1, 29_999)} "
    (row,) = (
        PeriodicRunDetector()
        .detect(documents(spark, [(1, f"{LONG_TEXT} . {repeat_unit * 4}")]))
        .collect()
    )
    assert (300_001, 120_000, 30_000) in map(tuple, row.runs)
    assert row.collapsed.count("again") == 1


def test_sample_corpus_matches_reference_without_shuffle(spark, small_dir):
    texts = sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    result = queries.repeated_stretches(spark, small_dir)
    assert collect_sorted_rows(result) == [
        (doc_id, *summarize_runs(words_of(text))) for doc_id, text in texts
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("search(") == 1


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError):
        PeriodicRunDetector(min_repeats=1)

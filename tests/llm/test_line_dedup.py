import random
from collections import Counter

import numpy as np
import pytest

from marketloom.llm import line_dedup
from marketloom.llm.cuckoo import CuckooFilter, FilterFullError
from marketloom.llm.line_dedup import LineIndex
from tests.comparison import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, add_conflicting_columns


def find_frequent_keys(texts, min_docs):
    keys_per_doc = (
        {line.strip() for line in text.encode().lower().split(b"\n")} for text in texts
    )
    counts = Counter(key for doc_keys in keys_per_doc for key in doc_keys if key)
    return {key for key, count in counts.items() if count >= min_docs}


def assert_index_state(spark, index, indexed_rows, rows, **options):
    """Assert that the index strips ``rows`` as if it were built from ``indexed_rows`` alone."""
    frequent_keys = find_frequent_keys(
        [text for _, text in indexed_rows], index.min_docs
    )
    expected = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line for line in lines if line.encode().lower().strip() not in frequent_keys
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert (
        collect_sorted_rows(index.strip(documents(spark, rows), **options)) == expected
    )
    assert sum(
        len(CuckooFilter(row.content)) for row in index.filters().collect()
    ) == len(frequent_keys)


def test_cuckoo_filter_contains_added_keys_until_removed():
    keys, absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 60_000))
    cuckoo_filter = CuckooFilter.holding(keys[:30_000])
    cuckoo_filter.add(keys[30_000:])
    restored = CuckooFilter(bytes(cuckoo_filter))
    assert len(restored) > 0.9 * len(bytes(cuckoo_filter)) / 2
    assert (
        restored.contains(keys).all() and restored.contains(absent_keys).mean() < 0.0005
    )
    restored.remove(keys[::2])
    assert (
        restored.contains(keys[1::2]).all()
        and restored.contains(keys[::2]).mean() < 0.0005
    )
    with pytest.raises(KeyError):
        restored.remove(absent_keys[:10])
    with pytest.raises(FilterFullError):
        cuckoo_filter.add(absent_keys[:9000])


def test_keys_with_colliding_fingerprints_are_removed_individually():
    colliding_keys = np.array([5, 5 + 2**40])
    cuckoo_filter = CuckooFilter.holding(colliding_keys)
    cuckoo_filter.remove(colliding_keys[:1])
    assert cuckoo_filter.contains(colliding_keys[1:]).all() and len(cuckoo_filter) == 1


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (
            n,
            "\n".join(
                rng.choice(["line {}", " LINE {}\r", ""]).format(line) for line in lines
            ),
        )
        for n in range(40)
        for lines in [rng.choices(range(12 if n < 10 else 900), k=6 if n < 10 else 120)]
    ]
    index = LineIndex.create(spark, f"{tmp_path}/index", min_docs=3, shards=2)
    index.insert(documents(spark, rows[:10]))
    assert_index_state(spark, index, rows[:10], rows)

    # This batch overlaps the first and adds enough frequent lines to exceed the filters' capacity.
    index.insert(documents(spark, rows[5:]))
    assert_index_state(spark, index, rows, rows, broadcast_bytes=0)

    index = LineIndex(spark, index.folder)
    for _ in range(2):
        index.delete(documents(spark, rows[::2]).select("doc_id"))
    assert_index_state(spark, index, rows[1::2], rows)
    index = index.compacted(f"{tmp_path}/compact", shards=5)
    index.insert(documents(spark, rows[:1]))
    assert_index_state(spark, index, rows[:1] + rows[1::2], rows)


def test_exact_lookup_rejects_filter_false_positives(spark, tmp_path, monkeypatch):
    rows = [(n, f"menu\nown {n}") for n in range(3)]
    index = LineIndex.create(spark, str(tmp_path), min_docs=3)
    index.insert(documents(spark, rows))
    monkeypatch.setattr(LineIndex, "_passing_filters", lambda self, lines, limit: lines)
    assert_index_state(spark, index, rows, rows)


def test_failed_commit_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    rows = [(1, "menu"), (2, "menu")]
    index = LineIndex.create(spark, str(tmp_path), min_docs=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(line_dedup, "_commit", lambda *_: 1 / 0)
        index.insert(documents(spark, rows))
    index = LineIndex(spark, str(tmp_path))
    assert_index_state(spark, index, [], rows)
    index.insert(documents(spark, rows))
    assert_index_state(spark, index, rows, rows)
    with pytest.raises(FileExistsError):
        LineIndex.create(spark, str(tmp_path), min_docs=2)


def test_edge_case_rows_preserve_columns_and_duplicate_ids_count_once(spark, tmp_path):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "x", "menu"]] + [
        (1, "Menu"),
        (1, "Menu"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "owner high low shard n_lines wanted"
    )
    index = LineIndex.create(spark, str(tmp_path), min_docs=2)
    index.insert(docs)
    cleaned = index.strip(docs)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    actual = Counter((row.text, row.owner) for row in cleaned.collect())
    assert actual == Counter(
        (text, "mine: owner") for text in [*EDGE_CASE_TEXTS, "x", "", "", ""]
    )

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import create_map, lit, xxhash64

from marketloom.llm import queries
from marketloom.llm.mixing import mix_sources, plan_mix
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    make_text,
    read_table_rows,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: n % 3 + 1 for n, name in enumerate(names)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


def assert_valid_mix(plan, docs):
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in docs
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        rate = round(target / max(sizes[source], 1), 9)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken in (
                row.size * math.floor(rate),
                row.size * math.ceil(rate),
            )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert abs(sum(row.copies - rate for row in source_rows if row.size)) < 1.001


def test_sample_corpus_meets_targets_without_python_udfs(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir)
    assert [dtype for _, dtype in plan.dtypes[:5]] == [
        *["bigint"] * 3,
        "double",
        "bigint",
    ]
    docs = read_table_rows(medium_dir, "documents", "doc_id", "source", "text")
    assert_valid_mix(plan.collect(), docs)
    assert not any(
        keyword in get_physical_plan(plan) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_mix_with_edge_cases_and_skew_is_independent_of_partitioning(
    spark, session_settings
):
    rows = [(n, "hot", make_text(n, n % 40 + 1)) for n in range(600)]
    rows += [
        (n, ["", "Z", "é", "￿", "😀", None][n % 6], make_text(n, 3 ** (n % 9)))
        for n in range(90)
    ]
    rows += [(None, "odd", text) for text in EDGE_CASE_TEXTS] + [(7, "blank", None)]
    rows += [(1, "again", "the same row")] * 30
    docs = add_conflicting_columns(
        make_dataframe(spark, rows, SCHEMA), "size target copies before name _range"
    )
    plan = plan_mix(docs, (1, 2, 3))
    assert_valid_mix(plan.collect(), rows)
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), (1, 2, 3))
    ) == collect_sorted_rows(plan)


def test_mix_preserves_columns_and_applies_named_weights(spark):
    rows = [
        (n, source, "two words") for source in ("a", "b", "left out") for n in range(20)
    ]
    docs = make_dataframe(spark, rows + [(None, None, "same row")] * 20, SCHEMA)
    docs = add_conflicting_columns(docs, "copies identity").withColumn(
        "tags", create_map(lit(1), "text")
    )
    mixed = mix_sources(docs, {"a": 100, "b": 1, None: 3}, max_repeats=2)
    assert mixed.columns == docs.columns
    source_counts = Counter(
        row.source for row in mixed.collect() if row.copies == "mine: copies"
    )
    assert source_counts == {"a": 40, "b": 10, None: 30}


def test_different_seeds_select_different_samples(spark):
    docs = make_dataframe(spark, [(n, "a", "word") for n in range(100)], SCHEMA)
    first, second = (
        collect_sorted_rows(plan_mix(docs, [1], share=0.5, seed=seed))
        for seed in (1, 2)
    )
    assert (
        first != second
        and sum(row[4] for row in first) == sum(row[4] for row in second) == 50
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(make_dataframe(spark, rows, SCHEMA), (1, 2, 3)).isEmpty()


def test_copy_counts_match_systematic_sampling(spark):
    rows = [(n, "abc"[n % 7 % 3], make_text(n, n % 13)) for n in range(400)]
    docs = make_dataframe(spark, rows, SCHEMA).repartition(5)
    hash_columns = (
        xxhash64(column, lit(7)).alias(column) for column in ("doc_id", "source")
    )
    hashes_by_id = {
        row[0]: row[1:] for row in docs.select("doc_id", *hash_columns).collect()
    }
    sizes, expected = Counter(), {}
    for _, source, text in rows:
        sizes[source] += len(text.split())
    for source, target in compute_redistributed_targets(sizes).items():
        sorted_docs = sorted(
            (len(text.split()), *hashes_by_id[n], n)
            for n, doc_source, text in rows
            if doc_source == source
        )
        prefix_sum = Fraction(sorted_docs[0][2] % 10**9, 10**9)
        for size, *_, doc_id in sorted_docs:
            previous_sum = prefix_sum
            prefix_sum = prefix_sum + Fraction(target / sizes[source]) * (size > 0)
            expected[doc_id] = math.floor(prefix_sum) - math.floor(previous_sum)
    assert (
        dict(plan_mix(docs, (1, 2, 3), seed=7).select("doc_id", "copies").collect())
        == expected
    )


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_preserves_rows_that_differ_by_one_microsecond(spark, kind):
    seen_expr = f"cast(timestamp_micros(id) as {kind}) as seen"
    docs = spark.range(2).selectExpr(
        "1 as doc_id", "'web' as source", "'a b' as text", seen_expr
    )
    assert collect_sorted_rows(mix_sources(docs, [1])) == collect_sorted_rows(docs)

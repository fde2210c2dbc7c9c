import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from marketloom.llm import queries
from marketloom.llm.sharding import KdSharding, read_manifest
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    read_table_rows,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string, score double"


def size_of(row):
    return len((row[1] or "").encode()) + 1


def assign_shards_recursively(rows, num_shards):
    """Map each document ID to a shard using a recursive k-d tree. Assumes distinct texts."""

    def get_axis_spans(node_rows):
        scores = [row[3] for row in node_rows]
        return len({row[2] for row in node_rows}) - 1, max(scores) - min(scores)

    def split_node(node_rows, first_shard, num_leaves):
        if num_leaves == 1 or not node_rows:
            return {row[0]: first_shard for row in node_rows}
        relative_spans = [
            span / root_span
            for span, root_span in zip(get_axis_spans(node_rows), get_axis_spans(rows))
        ]
        axis = 2 + relative_spans.index(max(relative_spans))
        total_bytes = sum(map(size_of, node_rows))
        offset = 0
        left_leaves = num_leaves // 2
        children = ([], [])
        for row in sorted(
            node_rows, key=lambda r: (r[axis], hashlib.sha256(r[1].encode()).digest())
        ):
            children[
                (offset + size_of(row) / 2) / total_bytes >= left_leaves / num_leaves
            ].append(row)
            offset += size_of(row)
        return split_node(children[0], first_shard, left_leaves) | split_node(
            children[1], first_shard + left_leaves, num_leaves - left_leaves
        )

    return split_node(rows, 0, num_shards)


def bytes_per_shard(plan):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous."""
    sizes, slots = Counter(), defaultdict(list)
    for row in plan:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_shard_assignments_match_recursive_kd_tree(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            f"{n} " + "é" * rng.randrange(90),
            rng.choice("aaabcdefg"),
            rng.gauss() // 0.1,
        )
        for n in range(900)
    ]
    target_bytes = sum(map(size_of, rows)) // 7 + 1
    docs = make_dataframe(spark, rows, SCHEMA).repartition(5)
    plan = (
        KdSharding(["source", "score"], target_bytes=target_bytes).plan(docs).collect()
    )
    assert {row.doc_id: row.shard for row in plan} == assign_shards_recursively(rows, 7)
    assert all(
        abs(size - target_bytes) <= 183 for size in bytes_per_shard(plan).values()
    )
    ids_in_slot_order = [
        (row.shard, row.doc_id) for row in sorted(plan, key=lambda r: (r.shard, r.slot))
    ]
    assert ids_in_slot_order == sorted(ids_in_slot_order)


def test_duplicates_are_colocated_unless_they_would_skew_a_shard(spark):
    rows = [(n, f"text {n // 3:04d}", f"source {n % 3}", 1.0) for n in range(3000)]
    rows += [(-1, "same text", "source 0", 1.0)] * 1500
    plan = (
        KdSharding(["source", "score"], shards=8)
        .plan(make_dataframe(spark, rows, SCHEMA))
        .collect()
    )
    sizes = bytes_per_shard(plan)
    shards_by_group = defaultdict(set)
    assert len(sizes) == 8 and all(
        abs(size - 45_000 / 8) <= 30 for size in sizes.values()
    )
    for row in plan:
        shards_by_group[row.doc_id // 3].add(row.shard)
    assert len(shards_by_group.pop(-1)) >= 3 and all(
        len(shards) == 1 for shards in shards_by_group.values()
    )


def test_write_preserves_edge_case_rows_and_input_columns(spark, tmp_path):
    scores = [None, float("inf"), -1.7e308, 1.7e308, 0.0, 0.0, 2.0]
    rows = [
        (None, text, None, score) for text, score in zip(EDGE_CASE_TEXTS, scores)
    ] * 2
    rows += [(1, "one", "a", 1.0), (1, "two", "", 1.0)]
    docs = add_conflicting_columns(
        make_dataframe(spark, rows, SCHEMA), "size point member identity shard slot"
    )
    KdSharding(["score", "source"], shards=2).write(docs, f"{tmp_path}/shards")
    output_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(output_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    shard_slots = collect_sorted_rows(output_df.select("shard", "slot"))
    counts = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in (0, 1) for slot in range(counts[shard])
    ]
    manifest = read_manifest(spark, f"{tmp_path}/shards")
    assert dict(collect_sorted_rows(manifest.select("shard", "n_docs"))) == counts
    assert sum(row.size for row in manifest.collect()) == sum(map(size_of, rows))


def test_manifest_prunes_shards_by_range(spark, tmp_path):
    rows = [(n, f"text {n:03d}", "ab"[n % 2], float(n // 2)) for n in range(400)]
    out_dir = f"{tmp_path}/shards"
    KdSharding(["source", "score"], shards=4).write(
        make_dataframe(spark, rows, SCHEMA), out_dir
    )
    manifest = read_manifest(spark, out_dir, {0: ("b", "b"), 1: (150, 1e9)})
    assert collect_sorted_rows(manifest) == [(3, 100, 900, ("b", 100), ("b", 199))]
    matching_docs = spark.read.parquet(out_dir).filter("source = 'b' and score >= 150")
    assert collect_sorted_rows(matching_docs.groupBy("shard").count()) == [(3, 50)]


def test_plan_handles_empty_and_single_row_inputs(spark):
    sharding = KdSharding(["score"], shards=2)
    assert sharding.plan(make_dataframe(spark, [], SCHEMA)).isEmpty()
    single_row_plan = sharding.plan(
        make_dataframe(spark, [(1, None, None, float("nan"))], SCHEMA)
    )
    assert collect_sorted_rows(single_row_plan.drop("shard")) == [(1, 1, 0, 0)]


def test_documents_are_balanced_across_eight_shards(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    texts = {doc_id: text.encode() for doc_id, text in docs}
    plan = queries.document_shards(spark, medium_dir).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in plan) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = bytes_per_shard(plan)
    max_doc_size = max(row.size for row in plan)
    assert sorted(sizes) == list(range(8))
    assert all(abs(size - sizes.total() / 8) <= max_doc_size for size in sizes.values())
    assert {(row.law, row.grown_shard) for row in plan} == {("bytes", None)}


@pytest.mark.parametrize(
    "sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 10}]
)
def test_requires_exactly_one_positive_size_option(sizes):
    with pytest.raises(ValueError):
        KdSharding(["source"], **sizes)

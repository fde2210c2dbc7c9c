"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, split

from marketloom.llm import queries
from marketloom.llm.corpus import TABLES
from marketloom.llm.outlines import build_outlines
from marketloom.llm.parentheses import BalancedParenthesesTree
from marketloom.llm.prefix_trie import PrefixTrie
from tests.comparison import collect_sorted_rows
from tests.llm.by_definition import group_conversations, sha256, build_trie_rows
from tests.llm.samples import (
    LONG_TEXT,
    make_dataframe,
    read_table_rows,
    add_conflicting_columns,
)


def make_turns_df(spark, rows):
    df = make_dataframe(spark, rows, TABLES["conversations"])
    return add_conflicting_columns(df, "tokens place count step path depth shard spine")


@pytest.mark.parametrize("deepening", [0.3, 0.5, 0.99])
def test_balanced_parentheses_tree_matches_stack_reference(deepening):
    rng = random.Random(3)
    bits = [True]
    stack = [0]
    close_pos = {}
    parent = {}
    while stack:
        if len(bits) < 3000 and (len(stack) == 1 or rng.random() < deepening):
            parent[len(bits)] = stack[-1]
            stack.append(len(bits))
        else:
            close_pos[stack.pop()] = len(bits)
        bits.append(len(bits) in parent)
    tree = BalancedParenthesesTree(np.array(bits))
    assert tree.find_close(tree.nodes).tolist() == [
        close_pos[node] for node in sorted(close_pos)
    ]
    assert tree.enclose(tree.nodes[1:]).tolist() == list(parent.values())
    assert tree.leaf_rank(len(bits) - 1) == sum(
        end == node + 1 for node, end in close_pos.items()
    )


@pytest.mark.parametrize("shard_conversations", [1, 7, 10_000])
def test_trie_matches_reference_for_any_shard_size(
    spark, session_settings, shard_conversations
):
    session_settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(shard_conversations),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng, rows = random.Random(shard_conversations), []
    for conv_id in rng.sample(range(-50, 5000), 240):
        texts = rng.choices(["hi", "né", ""], [6, 2, 1], k=rng.randrange(1, 7))
        texts = ["hi", "né", "hi"] if conv_id % 3 == 0 else texts
        rows += [(conv_id, 10 * pos, "user", text) for pos, text in enumerate(texts)]
    rng.shuffle(rows)
    assert collect_sorted_rows(
        queries.describe_prefixes(make_turns_df(spark, rows))
    ) == build_trie_rows(group_conversations(rows))


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(spark):
    rows = [
        (1, None, None, "b"),
        (1, -4, "ab", "c"),
        (2, 0, "", "b"),
        (2, 1, "a", "bc"),
    ]
    rows += [(3, 0, "user", text) for text in ("é", "z", None, "z")] + [
        (None, 0, "user", "lost")
    ]
    rows += [
        (4, pos, "user", text)
        for pos, text in enumerate(["", "z", "z", "é", LONG_TEXT])
    ]
    rows += [(5, None, "user", LONG_TEXT), (5, None, "tool", "x"), (6, 3, "tool", "x")]
    ids = make_dataframe(spark, [(9,), (0,), (9,), (1,), (None,)], "conv_id long")
    actual = collect_sorted_rows(
        queries.describe_prefixes(make_turns_df(spark, rows), ids)
    )
    assert actual == build_trie_rows(group_conversations(rows) | {0: [], 9: []})
    assert actual[0] == (0, 0, None, 8, 3, 4, 6, sha256("0,9"))


def test_empty_input_has_no_nodes_and_empty_conversation_has_only_root(spark):
    assert queries.describe_prefixes(make_turns_df(spark, [])).isEmpty()
    root_only = queries.describe_prefixes(
        make_turns_df(spark, []), make_dataframe(spark, [(7,)], "conv_id long")
    )
    assert collect_sorted_rows(root_only) == [(7, 0, None, 1, 0, 1, 0, sha256("7"))]


def test_duplicate_conversations_are_distributed_across_shards(spark):
    columns = "id div 2 conv_id", "id % 2 turn", "'user' role", "'a b' text"
    duplicates = spark.range(6000).selectExpr(*columns)
    trie = PrefixTrie.build(
        duplicates, tokens=size(split("text", " ")), shard_turns=300
    )
    assert collect_sorted_rows(
        trie.nodes.select("depth", "n_convs", "n_leaves", "saved_tokens")
    ) == [
        (0, 3000, 1, 4 * 2999),
        (1, 3000, 1, 4 * 2999),
        (2, 3000, 1, 2 * 2999),
    ]
    assert trie.endings.agg(F.max(size("ending"))).first()[0] <= 101
    assert collect_sorted_rows(trie.ending_digests()) == [
        (0, 2, sha256(",".join(map(str, range(3000)))))
    ]


def test_long_conversations_share_common_prefix_nodes(spark):
    text_expr = "if(id = 39999, 'other', 'same') as text"
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", text_expr
    )
    nodes = PrefixTrie.build(turns_df, shard_turns=1000).nodes
    assert nodes.count() == 20_002
    assert collect_sorted_rows(nodes.filter("depth = 0")) == [
        (0, 0, None, 2, 1, 2, 4 * 19_999, 0)
    ]


@pytest.mark.parametrize("piece_turns, shard_turns", [(1, 1000), (3, 10)])
def test_trie_matches_reference_for_any_chunk_size(spark, piece_turns, shard_turns):
    rng, rows = random.Random(piece_turns), []
    for conv_id in rng.sample(range(-50, 5000), 150):
        texts = rng.choices(["hi", "né", None], [12, 1, 1], k=rng.randrange(1, 14))
        rows += [
            (conv_id, pos // 2 or None, "user", text) for pos, text in enumerate(texts)
        ]
    rng.shuffle(rows)
    ids = make_dataframe(spark, [(9000,), rows[0][:1]], "conv_id long")
    sizes = {"piece_turns": piece_turns, "shard_turns": shard_turns}
    result = queries.describe_prefixes(make_turns_df(spark, rows), ids, **sizes)
    assert collect_sorted_rows(result) == build_trie_rows(
        group_conversations(rows) | {9000: []}
    )


def test_skewed_conversation_is_split_into_chunks(spark):
    columns = (
        "if(id % 3 = 0, -1, id div 6) conv_id",
        "id turn",
        "'user' role",
        "'same' text",
    )
    unsplit, chunks = build_outlines(
        spark.range(30_000).selectExpr(*columns), None, lit(1), piece_turns=100
    )
    assert unsplit.count() == 5000
    lengths = collect_sorted_rows(chunks.select("top_depth", size("tokens") - 1))
    assert lengths == [*((depth, 100) for depth in range(0, 10_000, 100)), (10_000, 0)]


def test_sample_conversations_match_reference(spark, medium_dir):
    rows = read_table_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_sorted_rows(
        queries.shared_prefixes(spark, medium_dir)
    ) == build_trie_rows(group_conversations(rows))


@pytest.mark.parametrize("sizes", [{}, {"shard_turns": 7, "piece_turns": 3}])
def test_finds_longest_prefix_shared_with_lower_conv_id(spark, sizes):
    rng = random.Random(8)
    rows = [
        (conv_id, turn, "user", rng.choice(["hi", "hi", "hi", "é", None]))
        for conv_id in range(1, 80)
        for turn in range(rng.randrange(9))
    ]
    conversations = dict.fromkeys(range(80), []) | group_conversations(rows)
    first_id_by_prefix = {}
    expected = []
    saved_tokens = 0
    for conv_id, turns in sorted(conversations.items()):
        first_ids = [
            first_id_by_prefix.setdefault(tuple(turns[: n + 1]), conv_id)
            for n in range(len(turns))
        ]
        earlier_ids = [first_id for first_id in first_ids if first_id != conv_id]
        expected.append(
            (
                conv_id,
                len(turns),
                len(earlier_ids),
                earlier_ids[-1] if earlier_ids else None,
            )
        )
        saved_tokens += sum(len(text.encode()) for _, text in turns[: len(earlier_ids)])
    trie = PrefixTrie.build(
        make_turns_df(spark, rows), spark.range(80).toDF("conv_id"), **sizes
    )
    assert collect_sorted_rows(trie.repeated_openings()) == expected
    assert trie.nodes.filter("depth = 0").first().saved_tokens == saved_tokens


def test_empty_input_returns_no_shared_prefixes(spark):
    assert PrefixTrie.build(make_turns_df(spark, [])).repeated_openings().isEmpty()

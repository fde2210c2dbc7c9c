"""Build a trie of conversation prefixes and measure the tokens saved by prefix sharing.

Conversations are sorted by their turns and split into shards, so a common prefix or a heavily
duplicated conversation is spread across many tasks. Each shard encodes its local trie as balanced
parentheses and uses that encoding to compute subtree metrics. Only nodes on a shard's first and
last paths (its spines) can also appear in other shards. These nodes are merged afterwards.

Very long conversations are split into pieces, so a shard may hold several trees. Each deeper tree
attaches to a leaf of another, and its metrics are added to that node and all of its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from marketloom.llm.arrays import offsets, concat_ranges, slices_by_size, values
from marketloom.llm.corpus import utf8_bytes
from marketloom.llm.outlines import DIGEST_BYTES, PIECE_KEY, build_outlines
from marketloom.llm.parentheses import BalancedParenthesesTree
from marketloom.llm.prefix_sums import with_prefix_sums
from marketloom.llm.scratch import stored

NODE_KEY = ("conv_id", "depth")
METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_DESCENDANT_COLUMNS = ("children_below", "leaves_below", "saved_below")
_PARENT_KEY = ["shard", "parent_spine"]
_SHARD_NODES_SCHEMA = """
    shard long, spine binary, parent_spine binary, conv_id long, depth long, parent_conv_id long,
    tokens long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    is_leaf boolean, ending array<long>"""


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, keyed by ``depth`` and minimum ``conv_id``.

    ``nodes`` contains ``parent_conv_id`` (null at the root), ``n_convs`` (conversations with this
    prefix), ``n_children`` and ``tokens`` (for the prefix's last turn). ``n_leaves`` and
    ``saved_tokens`` (tokens saved by processing each node once) cover the node and its descendants.

    ``endings`` lists the conversations that end at each node as ascending IDs in ``ending``. Very
    long lists are split across multiple rows, ordered by ``shard``.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        *,
        tokens: Column | None = None,
        shard_turns: int = 1 << 18,
        piece_turns: int = 1 << 14,
    ) -> PrefixTrie:
        """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conv_ids`` may list additional conversations, which have no turns and end at the root.
        ``tokens`` computes a turn's size from its role and text (default: UTF-8 bytes of the text).
        ``shard_turns`` limits task size and ``piece_turns`` row size; neither affects the result.

        Turns are sorted by ``turn``, nulls first, with ties broken by role and then text. A null
        role or text is treated as empty, duplicate rows count as separate turns, and rows with a
        null ``conv_id`` are dropped. Texts and conversations may be any length. Other columns are
        ignored. If there are no conversations, the trie is empty and has no root.
        """
        tokens = length(utf8_bytes()) if tokens is None else tokens
        unsplit_df, split_df = build_outlines(turns, conv_ids, tokens, piece_turns)
        pieces = _with_zero_subtree_metrics(unsplit_df)
        if split_df is not None:
            continuations = _with_zero_subtree_metrics(split_df.filter("top_depth > 0"))
            subtree_roots = _build_index(continuations, shard_turns, piece_turns)[
                0
            ].filter("parent_conv_id is null")
            pieces = pieces.unionByName(
                _with_subtree_metrics(split_df, subtree_roots, piece_turns)
            )
        nodes, endings = _build_index(pieces, shard_turns, piece_turns)
        return cls(nodes.filter("depth = 0 or parent_conv_id is not null"), endings)

    def repeated_openings(self) -> DataFrame:
        """Return each conversation's ``n_turns`` and its duplicate prefix length, ``n_repeated``.

        This is the longest prefix shared with a conversation that has a smaller ID. ``shared_with``
        is the smallest such ID, or null if no turn is repeated. A loss mask that skips these turns
        trains on each node exactly once and excludes the root's ``saved_tokens``.
        """
        end_nodes = self.endings.selectExpr(
            "explode(ending) conv_id", "depth n_turns", "conv_id least"
        )
        # A conversation diverges from all smaller IDs at most once, at the first node with its ID.
        divergences = self.nodes.filter("parent_conv_id != conv_id").select(
            *NODE_KEY, "parent_conv_id"
        )
        n_repeated_sql = "coalesce(depth - 1, if(least = conv_id, 0, n_turns))"
        return end_nodes.join(divergences, "conv_id", "left").selectExpr(
            "conv_id",
            "n_turns",
            f"{n_repeated_sql} as n_repeated",
            f"if({n_repeated_sql} > 0, coalesce(parent_conv_id, least), null) as shared_with",
        )

    def ending_digests(self) -> DataFrame:
        """Hash each node's ``endings``, as comma-separated decimal IDs, into ``ends_sha256``.

        SHA-256 cannot be parallelised, so each node's rows are hashed sequentially.
        """

        def hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            by_node = groupby(rows, lambda row: row[:2])
            digests = (
                (*node, _concat_sha256(row[2] for row in node_rows))
                for node, node_rows in by_node
            )
            for digest_batch in batched(digests, 10_000):
                yield pa.record_batch(
                    list(map(list, zip(*digest_batch))), [*NODE_KEY, "ends_sha256"]
                )

        ids = array_join(F.col("ending").cast("array<string>"), ",").cast("binary")
        sorted_df = self.endings.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, "shard"
        )
        schema = "conv_id long, depth long, ends_sha256 string"
        return sorted_df.select(*NODE_KEY, ids.alias("ids")).mapInArrow(
            hash_endings, schema
        )


def _with_zero_subtree_metrics(pieces: DataFrame) -> DataFrame:
    return pieces.withColumns(dict.fromkeys(_DESCENDANT_COLUMNS, F.expr("0L")))


def _with_subtree_metrics(
    pieces: DataFrame, subtree_roots: DataFrame, piece_turns: int
) -> DataFrame:
    """Add each subtree root's metrics to the earlier pieces of its minimum-ID conversation.

    Every ancestor contains that conversation, so each counts the subtree exactly once. The node
    the subtree attaches to is no longer a leaf, so the leaf count is reduced by one.
    """
    subtree_metrics = subtree_roots.selectExpr(
        "conv_id",
        f"depth - {piece_turns:d} as top_depth",
        "n_children as children_below",
        "n_leaves - 1 as leaves",
        "saved_tokens as saved",
    )
    joined_df = pieces.join(stored(subtree_metrics), PIECE_KEY, "left").fillna(0)
    exprs = {"deeper_leaves": F.col("leaves"), "deeper_saved": F.col("saved")}
    return with_prefix_sums(
        joined_df, F.col("conv_id"), [desc("top_depth")], **exprs
    ).selectExpr(
        *pieces.columns,
        "children_below",
        "leaves + deeper_leaves as leaves_below",
        "saved + deeper_saved as saved_below",
    )


def _build_index(
    pieces: DataFrame, shard_turns: int, piece_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and endings of the forest built from ``pieces``. Roots have no parent."""
    sorted_df = pieces.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    numbered_df = sorted_df.withColumn("position", monotonically_increasing_id())

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slices_by_size(
                values(pc.list_value_length(batch["tokens"])), shard_turns
            ):
                yield _index_shard(batch[shard], piece_turns)

    shard_nodes = stored(numbered_df.mapInArrow(index_shards, _SHARD_NODES_SCHEMA))
    local_nodes = shard_nodes.filter("spine is null")
    spine_nodes = shard_nodes.filter("spine is not null")
    merged_nodes = stored(_merge_spines(spine_nodes.drop("ending")))

    # Replicate spine node IDs per shard so that the root does not become a hot join key.
    spine_ids = spine_nodes.select("shard", "spine").join(
        merged_nodes.select("spine", "conv_id"), "spine"
    )
    spine_ids = stored(spine_ids.select("shard", "spine", "conv_id"))
    linked_nodes = (
        local_nodes.filter("parent_spine is not null")
        .select(merged_nodes.columns)
        .union(merged_nodes)
        .join(
            spine_ids.toDF("shard", "parent_spine", "parent_conv_id"),
            _PARENT_KEY,
            "left",
        )
    )
    node_cols = [*NODE_KEY, "parent_conv_id", *METRIC_COLUMNS, "tokens"]
    ending_cols = [*NODE_KEY, "shard", "ending"]
    nodes = (
        local_nodes.filter("parent_spine is null")
        .select(node_cols)
        .union(linked_nodes.select(node_cols))
    )
    rekeyed_nodes = spine_nodes.drop("conv_id").join(spine_ids, ["shard", "spine"])
    endings = local_nodes.select(ending_cols).union(rekeyed_nodes.select(ending_cols))
    return nodes, endings.filter(size("ending") > 0)


def _index_shard(shard: pa.RecordBatch, piece_turns: int) -> pa.RecordBatch:
    """Build nodes in preorder from sorted pieces, with metrics that include attached subtrees."""
    ids = values(shard["conv_id"])
    paths = shard["path"].to_pylist()
    lengths = values(pc.list_value_length(shard["tokens"])).astype(np.int64)
    prefix_lengths = _common_prefix_lengths(paths, lengths)

    # Each piece opens nodes absent from the previous piece and closes those absent from the next.
    opens = lengths - prefix_lengths
    closes = lengths - np.append(prefix_lengths[1:], 0)
    tree = BalancedParenthesesTree(
        np.tile([True, False], len(ids)).repeat(np.ravel([opens, closes], "F"))
    )
    close_positions = tree.find_close(tree.nodes)
    node_idx = tree.rank(tree.nodes)
    subtree_end = tree.rank(close_positions)
    depth = tree.depth(tree.nodes)
    parent_idx = np.zeros_like(node_idx)
    parent_idx[depth > 0] = tree.rank(tree.enclose(tree.nodes[depth > 0]))
    parent = pa.array(parent_idx, mask=depth == 0)
    n_children = np.bincount(parent_idx[depth > 0], minlength=len(node_idx))

    ending_offsets = offsets(np.bincount(np.cumsum(opens) - 1, minlength=len(node_idx)))
    row_ranges = np.column_stack(
        [ending_offsets[node_idx], ending_offsets[subtree_end]]
    )
    n_convs = row_ranges[:, 1] - row_ranges[:, 0]
    min_conv_ids = np.minimum.reduceat(np.append(ids, 0), row_ranges.ravel())[::2]
    tokens = values(shard["tokens"].flatten())[
        concat_ranges(offsets(lengths)[:-1] + prefix_lengths, opens)
    ]
    extra_children, extra_leaves, extra_saved = (
        offsets(values(shard[col]))[ending_offsets] for col in _DESCENDANT_COLUMNS
    )
    cumulative_saved = offsets((n_convs - 1) * tokens) + extra_saved
    local_leaves = tree.leaf_rank(close_positions) - tree.leaf_rank(tree.nodes)
    is_last_piece = lengths <= piece_turns

    spine = np.full(len(node_idx), None)
    spine[row_ranges[:, 0] == 0] = _prefix_digests(paths[0])
    spine[row_ranges[:, 1] == len(ids)] = _prefix_digests(paths[-1])
    spine = pa.array(spine, pa.binary())
    columns = {
        "shard": pa.repeat(shard["position"][0], len(node_idx)),
        "spine": spine,
        "parent_spine": spine.take(parent),
        "conv_id": min_conv_ids,
        "depth": depth + values(shard["top_depth"])[row_ranges[:, 0]],
        "parent_conv_id": pa.array(min_conv_ids).take(parent),
        "tokens": tokens,
        "n_convs": n_convs,
        "n_children": n_children + np.diff(extra_children),
        "n_leaves": local_leaves + extra_leaves[subtree_end] - extra_leaves[node_idx],
        "saved_tokens": cumulative_saved[subtree_end] - cumulative_saved[node_idx],
        "is_leaf": n_children == 0,
        "ending": pa.ListArray.from_arrays(
            offsets(is_last_piece)[ending_offsets], ids[is_last_piece]
        ),
    }
    return pa.record_batch(columns)


def _common_prefix_lengths(paths: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in steps, of each path and its predecessor."""
    steps = np.frombuffer(b"".join(paths), f"V{DIGEST_BYTES}")
    starts = offsets(lengths)[:-1]
    prev_lengths = np.append(0, lengths[:-1])
    aligned_idx = np.arange(len(steps)) - np.repeat(prev_lengths, lengths)
    mismatches = np.append(np.flatnonzero(steps != steps[aligned_idx]), len(steps))
    match_lengths = mismatches[np.searchsorted(mismatches, starts)] - starts
    return np.minimum.reduce([match_lengths, lengths, prev_lengths])


def _prefix_digests(path: bytes) -> np.ndarray:
    """Hash each prefix of a path to get node identifiers that are consistent across shards."""
    hasher = hashlib.sha256()
    digests = np.full(len(path) // DIGEST_BYTES, None)
    for depth in range(len(digests)):
        hasher.update(path[depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES])
        digests[depth] = hasher.digest()[:DIGEST_BYTES]
    return digests


def _merge_spines(spine_nodes: DataFrame) -> DataFrame:
    """Aggregate spine node metrics across shards, counting each node only in its last shard.

    Nodes that continue into a later shard form a single path from the root. In the earlier shard,
    they are excluded from child and leaf counts, and their first conversation also counts as saved.
    """
    last_shards = spine_nodes.groupBy("spine").agg(F.max("shard").alias("last_shard"))
    is_continued = F.col("shard") < F.col("last_shard")
    bottom_up_window = Window.partitionBy("shard", is_continued).orderBy(desc("depth"))

    def sum_continued(expr: Column) -> Column:
        """Sum ``expr`` over the nodes in this subtree that continue into a later shard."""
        return when(
            is_continued, F.sum(expr.cast("long")).over(bottom_up_window)
        ).otherwise(0)

    adjusted_metrics = {
        "n_children": F.col("n_children") - (sum_continued(lit(1)) > 1).cast("long"),
        "n_leaves": F.col("n_leaves") - sum_continued(F.col("is_leaf")),
        "saved_tokens": F.col("saved_tokens") + sum_continued(F.col("tokens")),
    }
    return (
        spine_nodes.join(last_shards, "spine")
        .withColumns(adjusted_metrics)
        .groupBy("spine", "parent_spine", "depth", "tokens")
        .agg(
            F.max("shard").alias("shard"),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS),
        )
    )


def _concat_sha256(chunks: Iterator[bytes]) -> str:
    hasher = hashlib.sha256(next(chunks))
    for chunk in chunks:
        hasher.update(b"," + chunk)
    return hasher.hexdigest()

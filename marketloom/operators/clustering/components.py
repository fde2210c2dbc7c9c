"""Connected components by contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from marketloom.workspace import materialize, materialize_as_parquet

# Approximate number of edges per task, and the number of Arrow batches a task contracts at once.
_MAX_EDGES_PER_TASK = 250_000
_BATCHES_AT_ONCE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, ignoring self-loops.

    Each round merges a node into the node with the lowest hash reachable within any single task.
    This shrinks the graph by at least a constant factor regardless of its shape, so the number of
    rounds is logarithmic. Labels are then propagated back from the last round to the first.
    """
    merge_history = []
    edges = _deduplicate_edges(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while num_edges := edges.count():
        num_partitions = max(parallelism, num_edges // _MAX_EDGES_PER_TASK)
        merges = materialize_as_parquet(
            _contract_edges(edges.coalesce(num_partitions), len(merge_history))
        )
        merge_history.append(merges)
        edges = _deduplicate_edges(_relabel(_relabel(edges, "a", merges), "b", merges))
    labels = merge_history.pop() if merge_history else edges.toDF("node", "component")
    while merge_history:
        labels = _relabel(merge_history.pop(), "component", labels)
    return labels


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs (``a[i]``, ``b[i]``) and label each set with its lowest index."""
    while True:
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
        if not len(a):
            return labels
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.filter("a != b").selectExpr("least(a, b) as a", "greatest(a, b) as b")
    return materialize(pairs.distinct())


def _contract_edges(edges: DataFrame, iteration: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_AT_ONCE):
            columns = pa.concat_batches(batch_group).columns
            endpoints = pa.concat_arrays(columns[:2]).dictionary_encode()
            nodes = endpoints.dictionary
            node_idx = endpoints.indices.to_numpy()
            hashes = np.empty(len(nodes), np.int64)
            hashes[node_idx] = pa.concat_arrays(columns[2:]).to_numpy()
            order = np.argsort(hashes)
            roots = order[
                merge_labels(
                    np.arange(len(nodes)), *np.split(np.argsort(order)[node_idx], 2)
                )
            ]
            output_columns = [nodes.take(order), nodes.take(roots), hashes[roots]]
            yield pa.record_batch(output_columns, ["node", "option", "hash"])

    hashed = edges.withColumns(
        {f"{endpoint}_hash": xxhash64(endpoint, lit(iteration)) for endpoint in "ab"}
    )
    candidates = hashed.mapInArrow(
        contract_partition, hashed.drop("b_hash").toDF("node", "option", "hash").schema
    )
    min_hash_node = F.min(struct("hash", "option"))["option"]
    return candidates.groupBy("node").agg(min_hash_node.alias("component"))


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, coalesce("merged_into", column)).select(df.columns)

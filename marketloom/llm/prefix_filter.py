"""Prune near-duplicate candidates that share only boilerplate, in linear time.

Pages built from one template share most of their shingles, so they collide in the same buckets
without being near-duplicates. Sort each text's shingles from rarest to most common. If the suffixes
starting at two texts' first shared shingle hold fractions p and q of their weights, their
probability Jaccard similarity is at most 1 / (1 / p + 1 / q - 1). This is a weighted positional
prefix filter (Xiao et al., 2008), and it never prunes a pair that meets the threshold.

Similar texts are grouped into blocks, with one posting list row per shingle and block. Template
shingles therefore do not become hot keys, regardless of how many pages use the template.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    flatten,
    inline,
    size,
    transform,
    when,
)

from marketloom.llm.arrays import offsets, run_offsets, split_text_batches, values
from marketloom.llm.probminhash import ShingleBags
from marketloom.llm.scratch import stored
from marketloom.operators.clustering.components import connected_components

_POSTINGS_SCHEMA = "block long, shingle long, postings array<struct<node long, family long, share double>>"
_PREFIXES_SCHEMA = "block long, shingle long, postings array<struct<slack double, node long, family long>>"


def find_candidate_neighbourhoods(
    texts: DataFrame, threshold: float, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Map ``block``, ``node``, ``family`` and ``text`` rows to ``node`` and ``neighbourhood``.

    Nodes from different families whose similarity meets ``threshold`` share a neighbourhood. Nodes
    with no candidate in another family are dropped. Both properties hold regardless of blocking.
    """
    # Two texts can meet the threshold only if the sum of their slacks is within this limit.
    max_slack = 1 / threshold - 1

    def build_inverted_index(block: pa.Table) -> pa.Table:
        batches = split_text_batches(block.to_batches(), block_bytes)
        return pa.concat_tables(
            _build_postings(batch, shingle_words) for batch in batches
        )

    blocks = texts.select("block", "node", "family", "text").groupBy("block")
    shingles = stored(blocks.applyInArrow(build_inverted_index, _POSTINGS_SCHEMA))
    is_cross_family = F.min(array_min("postings.family")) != F.max(
        array_max("postings.family")
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        when(is_cross_family, F.sum(size("postings"))).alias("n")
    )
    shared_by_block = shingles.join(stored(doc_freqs.dropna()), "shingle").groupBy(
        "block"
    )
    prefixes = stored(
        shared_by_block.applyInArrow(
            lambda block: _select_prefix_postings(block, max_slack), _PREFIXES_SCHEMA
        )
    )

    # If a text passes the filter on a shingle, it also passes against the minimum-slack text (hub).
    hubs = stored(
        prefixes.groupBy("shingle").agg(F.min(array_min("postings")).alias("hub"))
    )
    candidates = F.filter(
        "postings", lambda posting: posting["slack"] + col("hub.slack") <= max_slack
    )
    neighbours = flatten(
        collect_set(transform(candidates, lambda posting: posting.dropFields("slack")))
    )
    by_hub = prefixes.join(hubs, "shingle").groupBy(
        "block", col("hub.family").alias("b")
    )
    adjacency_lists = by_hub.agg(array_distinct(neighbours).alias("spokes"))
    edges = stored(
        adjacency_lists.select("b", inline("spokes")).withColumnRenamed("family", "a")
    )
    family_components = connected_components(edges).toDF("a", "neighbourhood")
    return edges.join(family_components, "a").select("node", "neighbourhood").distinct()


def _build_postings(texts: pa.RecordBatch, shingle_words: int) -> pa.Table:
    bags = ShingleBags.of(texts["text"], shingle_words)
    text_idx = np.arange(len(bags)).repeat(np.diff(bags.bounds))
    share = bags.weights / np.bincount(text_idx, bags.weights)[text_idx]
    order = np.argsort(bags.shingles)
    bounds = run_offsets(bags.shingles[order])
    fields = [
        texts["node"].take(text_idx[order]),
        texts["family"].take(text_idx[order]),
        share[order],
    ]
    postings = pa.StructArray.from_arrays(fields, ["node", "family", "share"])
    columns = {
        "block": pa.repeat(texts["block"][0], len(bounds) - 1),
        "shingle": bags.shingles[order[bounds[:-1]]].view(np.int64),
        "postings": pa.ListArray.from_arrays(bounds, postings),
    }
    return pa.table(columns)


def _select_prefix_postings(shared_shingles: pa.Table, max_slack: float) -> pa.Table:
    """Keep postings with slack at most ``max_slack``, ranking shingles by document frequency ``n``.

    Slack is 1 / p - 1, where p is a text's weight fraction in this shingle and all more common ones.
    """
    shared_shingles = shared_shingles.sort_by(
        [("n", "descending"), ("shingle", "ascending")]
    )
    posting_lists = shared_shingles["postings"].combine_chunks()
    node, family, share = map(values, posting_lists.flatten().flatten())
    slack = 1 / pd.Series(share).groupby(node).cumsum().to_numpy() - 1
    in_prefix = slack <= max_slack
    postings = pa.StructArray.from_arrays(
        [slack, node, family], ["slack", "node", "family"]
    )
    bounds = offsets(in_prefix)[values(posting_lists.offsets)]
    prefix_postings = pa.ListArray.from_arrays(bounds, postings.filter(in_prefix))
    rows = shared_shingles.select(["block", "shingle"]).append_column(
        "postings", prefix_postings
    )
    return rows.filter(np.diff(bounds) > 0)

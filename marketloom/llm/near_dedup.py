"""Cluster near-duplicate documents into classes using ProbMinHash LSH and exact verification.

1. Collapse texts with identical weighted shingles into one node, so exact duplicates add no work.
2. Assign nodes to the same bucket when their signatures match on a whole band.
3. Verify each node against one center node from its buckets. This connects near duplicates into a
   component (the ``family`` column) in linear work, regardless of its size.
4. Prune buckets crowded with many components, such as templated pages, by prefix filtering: the
   rarest shingles determine which components can possibly be linked.
5. Exhaustively search only the buckets that still contain multiple components, in tiles of bounded
   size and only across components. Each tile emits just enough links to connect its matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from marketloom.functions.hashing import splitmix64
from marketloom.functions.joins import lookup_join
from marketloom.functions.sieve import BlockedBloomFilter
from marketloom.llm.arrays import group_indices, split_text_batches, values
from marketloom.llm.corpus import digest, replicate_rows_by_key, utf8_bytes
from marketloom.llm.prefix_filter import find_candidate_neighbourhoods
from marketloom.llm.probminhash import ShingleBags
from marketloom.llm.scratch import shuffle_partitions, stored
from marketloom.operators.clustering.components import connected_components

_SKETCH_SCHEMA = (
    "doc_id long, text_key binary, bag binary, bands array<long>, marks binary"
)
_CLASS_COLUMNS = ("doc_id", "class_id", "class_size", "kept")
_LINK_SCHEMA = "a long, b long, similarity double"

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links texts whose shingles have a probability Jaccard similarity of at least ``threshold``.

    Every link is verified exactly. A signature of up to ``slots`` hashes is split into bands so
    that the false negative rate for a pair at the threshold is at most ``max_miss``. The defaults
    give 32 bands of 6, which miss a pair at 0.9 less than once in ten billion.
    ``block_nodes`` and ``block_bytes`` control task size. A bucket with more than ``crowd`` nodes
    outside its largest component may be prefix filtered. None of these three affects the classes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    slots: int = 192
    max_miss: float = 1e-4
    block_nodes: int = 256
    block_bytes: int = 4 << 20
    crowd: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self._miss(1) > self.max_miss:
            raise ValueError(
                f"A threshold of {self.threshold} needs more than {self.slots} slots"
            )

    @cached_property
    def band_slots(self) -> int:
        """The largest band width satisfying ``max_miss``, as wider bands give fewer candidates."""
        widths = range(1, self.slots + 1)
        return max(width for width in widths if self._miss(width) <= self.max_miss)

    @property
    def bands(self) -> int:
        return self.slots // self.band_slots

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for every row.

        A class is a connected component of the link graph. Its id is its smallest ``doc_id``, with
        nulls sorting last. That row is kept; on ties, such as duplicate rows, exactly one is kept.

        Words are split on ASCII whitespace, with A-Z lowercased. Texts shorter than a shingle match
        only if their words are equal, so null and blank texts form one class. Very long texts are
        compared on all their shingles. Other columns are ignored. Empty input produces empty output.
        """
        return self._classified(docs)[0].select(*_CLASS_COLUMNS)

    def classes_and_links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the output of ``classes`` and the verified links that connect each class.

        Rows with identical shingles are represented by their smallest id, reported as ``copy_of``.
        A link contains the ids ``a`` and ``b`` of two representatives and their exact
        ``similarity``. Each row also gets ``n_links``, the degree of its representative. Texts
        already connected through other links are not compared, so they have no direct link.
        """
        members, links = self._classified(docs)
        endpoints = links.select(explode(array("a", "b")).alias("node"))
        with_degree = members.join(
            stored(endpoints.groupBy("node").count()), "node", "left"
        )
        representatives = members.filter("row_no = node").select("node", "copy_of")
        for endpoint in "ab":
            joined = links.join(representatives.toDF(endpoint, "name"), endpoint)
            links = joined.withColumn(endpoint, col("name")).select(links.columns)
        n_links = coalesce("count", lit(0)).alias("n_links")
        return with_degree.select(*_CLASS_COLUMNS, "copy_of", n_links), links

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to the rows that ``classes`` keeps, preserving all columns."""
        representatives = self._classified(docs)[0].filter("kept")
        copy_counts = representatives.select(struct("doc_id", "text_key"), lit(1))
        return replicate_rows_by_key(docs, struct(*_identity_columns()), copy_counts)

    def _classified(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's node and class assignment, and the links between nodes."""
        texts = docs.select(*_identity_columns(), utf8_bytes().alias("text"))
        sketched = texts.mapInArrow(self._sketch, _SKETCH_SCHEMA)
        numbered = stored(sketched.withColumn("row_no", monotonically_increasing_id()))
        id_aggs = F.min("row_no").alias("node"), F.min("doc_id").alias("copy_of")
        nodes = stored(
            numbered.groupBy("bag").agg(*id_aggs, expr("count(*) > 1 as is_copied"))
        )
        sketches = numbered.withColumnRenamed("row_no", "node")
        bucket_entries = _find_candidate_buckets(_deduplicate_sketches(sketches, nodes))
        candidates = stored(bucket_entries.select("node").distinct())
        node_features = _with_texts(
            stored(_filter_by_keys(sketches, candidates)), texts
        )

        central_links = stored(self._central_links(bucket_entries, node_features))
        components = stored(connected_components(central_links))
        bucket_entries = stored(
            _with_component(bucket_entries, "node", components, "family")
        )
        remaining_links = stored(
            self._remaining_links(
                self._pools(bucket_entries, node_features), node_features
            )
        )
        component_links = _with_component(
            _with_component(remaining_links, "a", components, "from"),
            "b",
            components,
            "to",
        )
        merged_components = stored(
            connected_components(component_links.select("from", "to").toDF("a", "b"))
        )

        members = numbered.select("doc_id", "text_key", "row_no", "bag").join(
            nodes, "bag"
        )
        members = _with_component(members, "node", components, "family")
        members = stored(
            _with_component(members, "family", merged_components, "class").drop(
                "bag", "is_copied"
            )
        )
        representative = F.min(struct(isnull("doc_id"), "doc_id", "text_key", "row_no"))
        class_summary = members.groupBy("class").agg(
            representative["doc_id"].alias("class_id"),
            representative["row_no"].alias("head"),
            count("*").alias("class_size"),
        )
        members = lookup_join(members, class_summary, "class").withColumn(
            "kept", expr("row_no = head")
        )
        return members, central_links.union(remaining_links)

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's LSH bucket per band, and one byte per slot to estimate similarity."""
        slots = self.bands * self.band_slots
        for block in split_text_batches(batches, self.block_bytes):
            bags = ShingleBags.of(block["text"], self.shingle_words)
            signatures = splitmix64(
                bags.signatures(slots) ^ splitmix64(np.arange(1, slots + 1))
            )
            buckets = signatures.reshape(-1, self.band_slots).sum(axis=1).view(np.int64)
            list_offsets = np.arange(len(block) + 1, dtype=np.int32) * self.bands
            sketch = {
                "doc_id": block["doc_id"],
                "text_key": block["text_key"],
                "bag": bags.digests(),
                "bands": pa.ListArray.from_arrays(list_offsets, buckets),
                "marks": [row.tobytes() for row in signatures.astype(np.uint8)],
            }
            yield pa.record_batch(sketch)

    def _central_links(
        self, bucket_entries: DataFrame, node_features: DataFrame
    ) -> DataFrame:
        """Return verified links from each node to the center it shares the most buckets with.

        A bucket's center is the node with the highest centrality, the sum of its buckets' sizes.
        """

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in split_text_batches(batches, self.block_bytes // 2):
                texts = pa.concat_arrays(
                    [block["central_text"], block["text"]]
                ).dictionary_encode()
                bags = ShingleBags.of(texts.dictionary, self.shingle_words)
                pairs = values(texts.indices).reshape(2, -1).T
                similarities = np.array([bags.similarity(*pair) for pair in pairs])
                scored_pairs = block.select(["a", "b"]).append_column(
                    "similarity", pa.array(similarities)
                )
                yield scored_pairs.filter(
                    similarities >= self.threshold - _ROUNDING_TOLERANCE
                )

        centrality = bucket_entries.groupBy("node").agg(F.sum("size").alias("company"))
        center = F.max(struct("company", "node"))["node"].alias("centre")
        centers = bucket_entries.join(centrality, "node").groupBy("band").agg(center)
        candidates = lookup_join(bucket_entries, centers, "band").filter(
            "node != centre"
        )
        best_center = F.max(struct("count", "centre"))["centre"]
        pairs = (
            candidates.groupBy("node", "centre")
            .count()
            .groupBy("node")
            .agg(best_center)
            .toDF("b", "a")
        )
        with_node_text = pairs.join(node_features.selectExpr("node as b", "text"), "b")
        with_both_texts = with_node_text.join(
            node_features.selectExpr("node as a", "text as central_text"), "a"
        )
        return with_both_texts.mapInArrow(verify_pairs, _LINK_SCHEMA)

    def _pools(self, bucket_entries: DataFrame, node_features: DataFrame) -> DataFrame:
        """Return the nodes of each candidate ``pool``, with their source bands in ``entered_by``.

        Multi-component buckets with the same minimum node mostly overlap, so they are merged into
        one pool. Crowded buckets are split by prefix filter neighborhood, dropping nodes without
        one. This is skipped, as it gains nothing, if one component dominates the bucket and the
        remaining nodes fit in a block.
        """
        component_stats = bucket_entries.groupBy("band", "family").agg(
            expr("count(*) n"), expr("min(node) low")
        )
        agg_exprs = (
            "sum(n) - max(n) as outsiders",
            "max(n) as largest",
            "min(low) as pool",
        )
        buckets = stored(
            component_stats.groupBy("band")
            .agg(*map(expr, agg_exprs))
            .filter("outsiders > 0")
        )
        crowd_threshold = greatest(
            lit(self.crowd), least("largest", lit(self.block_nodes))
        )
        is_crowded = col("outsiders") > crowd_threshold
        pool_entries = bucket_entries.join(buckets.filter(~is_crowded), "band")
        if not buckets.filter(is_crowded).isEmpty():
            crowded_entries = bucket_entries.join(buckets.filter(is_crowded), "band")
            salt = pmod(xxhash64("node"), ceil(col("size") / self.block_nodes))
            block_key = xxhash64(F.max(struct("size", "band", salt))).alias("block")
            texts = (
                crowded_entries.groupBy("node", "family")
                .agg(block_key)
                .join(node_features, "node")
            )
            filter_args = (
                self.threshold - 2 * _ROUNDING_TOLERANCE,
                self.shingle_words,
                self.block_bytes,
            )
            candidates = crowded_entries.join(
                stored(find_candidate_neighbourhoods(texts, *filter_args)), "node"
            )
            split_entries = candidates.withColumn(
                "pool", xxhash64("pool", "neighbourhood")
            )
            pool_entries = pool_entries.union(
                split_entries.select(pool_entries.columns)
            )
        bands = collect_list("band").alias("entered_by")
        return stored(pool_entries.groupBy("pool", "node", "family").agg(bands))

    def _remaining_links(
        self, members: DataFrame, node_features: DataFrame
    ) -> DataFrame:
        """Find links between components in the same pool.

        A pool's largest component and its remaining nodes are split into separate blocks. Each
        block of remaining nodes is paired with every later block to form a tile, so the largest
        component is never compared with itself.
        """
        with_bytes = members.join(node_features.select("node", "bytes"), "node")
        load = F.sum(
            greatest(lit(1 / self.block_nodes), col("bytes") / self.block_bytes)
        )
        component_loads = with_bytes.groupBy("pool", "family").agg(load.alias("load"))
        largest = F.max(struct("load", "family"))
        pool_stats = component_loads.groupBy("pool").agg(
            count("*").alias("families"),
            largest["family"].alias("main"),
            ceil(largest["load"]).alias("inner"),
            ceil(F.sum("load") - largest["load"]).alias("outer"),
            F.sum("load").alias("load"),
        )
        pools = stored(pool_stats.filter("families > 1"))
        block_pairs = members.join(pools, "pool").selectExpr(
            "*",
            "if(family = main, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"
            " as own",
            "explode(sequence(0, if(family = main, outer, outer + inner) - 1)) as other",
        )
        # Most tiles are tiny, so batch them into bundles of about one block each.
        total_load = pools.agg(F.sum(col("load") * col("outer"))).first()[0] or 0
        num_bundles = max(
            math.ceil(total_load), shuffle_partitions(members.sparkSession)
        )
        tile_id = xxhash64("pool", least("own", "other"), greatest("own", "other"))
        bundle_id = pmod(tile_id, lit(num_bundles)).cast("int").alias("bundle")
        tile_members = block_pairs.filter("own != other").select(
            "node", "family", "entered_by", tile_id.alias("tile"), bundle_id
        )
        partitioned = tile_members.join(node_features, "node").repartitionById(
            num_bundles, "bundle"
        )
        return partitioned.groupBy("bundle").applyInArrow(
            lambda bundle: self._search_bundle(bundle), _LINK_SCHEMA
        )

    def _search_bundle(self, bundle: pa.Table) -> pa.Table:
        bags = ShingleBags.of(bundle["text"].combine_chunks(), self.shingle_words)
        fingerprints = np.frombuffer(
            b"".join(values(bundle["marks"])), np.uint8
        ).reshape(len(bundle), -1)
        bands = values(bundle["bands"].combine_chunks().flatten()).reshape(
            len(bundle), -1
        )
        node_ids = values(bundle["node"])
        pool_bands = values(bundle["entered_by"])
        labels = values(bundle["family"]).copy()
        links = []
        for _, tile in group_indices(values(bundle["tile"])):
            # Sort the largest component first so only the other rows need comparing to earlier ones.
            _, component_ids, sizes = np.unique(
                labels[tile], return_inverse=True, return_counts=True
            )
            tile = tile[np.lexsort([component_ids, -sizes[component_ids]])]
            for position, row in islice(enumerate(tile), sizes.max(), None):
                candidates = tile[:position][labels[tile[:position]] != labels[row]]
                match_counts = (fingerprints[candidates] == fingerprints[row]).sum(
                    axis=1
                )
                candidates = candidates[match_counts >= self._least_agreement()]
                # A pair that shares several buckets is compared only in the first one.
                band_matches = bands[candidates] == bands[row]
                first_match_in_pool = np.isin(bands[row], pool_bands[row])[
                    band_matches.argmax(axis=1)
                ]
                candidates = candidates[band_matches.any(axis=1) & first_match_in_pool]
                if not len(candidates):
                    continue
                for candidate in candidates[
                    bags.ceilings(row, candidates)
                    >= self.threshold - _ROUNDING_TOLERANCE
                ]:
                    similarity = (
                        bags.similarity(row, candidate)
                        if labels[candidate] != labels[row]
                        else 0
                    )
                    if similarity >= self.threshold - _ROUNDING_TOLERANCE:
                        links.append(
                            {
                                "a": node_ids[candidate],
                                "b": node_ids[row],
                                "similarity": similarity,
                            }
                        )
                        labels[labels == labels[row]] = labels[candidate]
        schema = pa.schema(
            {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
        )
        return pa.Table.from_pylist(links, schema)

    def _miss(self, width: int) -> float:
        """Return the false negative rate at the threshold for bands of ``width`` slots."""
        return (1 - self.threshold**width) ** (self.slots // width)

    def _least_agreement(self) -> float:
        """Return the slot match cutoff: five standard deviations below the mean at the threshold."""
        expected = self.threshold * self.bands * self.band_slots
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def _identity_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        digest(utf8_bytes()).alias("text_key"),
    ]


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the materialized ``keys``, using a Bloom filter to reduce shuffle."""
    return BlockedBloomFilter(keys).possible(df).join(keys, keys.columns, "semi")


def _deduplicate_sketches(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one sketch per node. A Bloom filter lets most unique sketches skip the shuffle."""
    duplicated_bags = nodes.filter("is_copied").selectExpr("bag", "node as first")
    bloom_filter = BlockedBloomFilter(duplicated_bags.select("bag"))
    candidates = bloom_filter.possible(sketches).join(duplicated_bags, "bag", "left")
    representatives = candidates.filter("node = coalesce(first, node)").drop("first")
    return bloom_filter.ruled_out(sketches).unionByName(representatives)


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``band``, ``node`` and bucket ``size`` for buckets with more than one node."""
    bucket_entries = sketches.select("node", explode("bands").alias("band"))
    shared_buckets = stored(
        bucket_entries.groupBy("band").agg(count("*").alias("size")).filter("size > 1")
    )
    return stored(
        BlockedBloomFilter(shared_buckets.select("band"))
        .possible(bucket_entries)
        .join(shared_buckets, "band")
    )


def _with_texts(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_texts = BlockedBloomFilter(sketches.select("text_key")).possible(
        texts.select("text_key", "text")
    )
    distinct_texts = candidate_texts.dropDuplicates(["text_key"])
    joined = sketches.join(distinct_texts, "text_key")
    return stored(
        joined.select("node", "bands", "marks", "text", length("text").alias("bytes"))
    )


def _with_component(
    df: DataFrame, key_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of ``key_col`` as ``output_col``. An unlinked key is its own component."""
    joined = df.join(components.toDF(key_col, output_col), key_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, key_col))

"""Exact deduplication using content-defined chunking.

Each text is split at boundaries chosen by a rolling hash and represented by its recipe: the
ordered list of its chunk ids. Chunk contents are deduplicated within each task and shuffled once
to check for id collisions. With collisions ruled out, equal recipes guarantee equal texts, so
later stages shuffle recipes instead of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from marketloom.functions.hashing import splitmix64
from marketloom.functions.joins import salted_join
from marketloom.llm.corpus import utf8_bytes
from marketloom.llm.scratch import stored

# The gear hash shifts left and adds one table entry per byte, giving a 32-byte window.
_GEAR_TABLE = splitmix64(np.arange(1, 257)).astype(np.uint32)


@dataclass(frozen=True)
class Chunker:
    """Splits text into content-defined chunks of ``min_bytes`` to ``max_bytes``.

    Chunks average ``min_bytes + spacing``. A chunk's id is the first ``id_bytes`` of its SHA-256.
    """

    min_bytes: int = 512
    spacing: int = 1536
    max_bytes: int = 16384
    id_bytes: int = 16

    def cut(self, text: bytes) -> list[bytes]:
        if len(text) <= self.min_bytes:
            return [text] if text else []
        hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
        for width in (1, 2, 4, 8, 16):
            hashes[width:] += hashes[:-width] << width
        boundaries = np.append(
            np.flatnonzero(hashes < 2**32 // self.spacing) + 1, len(text)
        )
        chunks, start = [], 0
        while start < len(text):
            min_end = min(start + max(self.min_bytes, 1), len(text))
            end = min(
                int(boundaries[boundaries.searchsorted(min_end)]),
                start + self.max_bytes,
            )
            chunks.append(text[start:end])
            start = end
        return chunks

    def identify(self, chunk: bytes) -> bytes:
        return hashlib.sha256(chunk).digest()[: self.id_bytes]


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group rows whose ``text`` is identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, the ``kept`` flag, ``text_sha256`` (of the lowercased text) and ``recipe``.

    Null text is treated as empty, and all empty texts form one group. Null ids sort lowest. If rows
    tie for the largest id, as duplicate rows do, exactly one is kept. Other columns are ignored,
    very long texts just produce longer recipes, and empty input produces empty output.
    """
    recipes_df = build_chunk_recipes(docs, resolve_id_collisions(docs, chunker))
    df = stored(recipes_df.withColumn("row_no", monotonically_increasing_id()))
    groups_df = df.groupBy("recipe").agg(
        F.max(struct("doc_id", "row_no")).alias("keeper"), count("*").alias("copies")
    )
    duplicates_df = groups_df.filter("copies > 1")
    df = salted_join(
        df, duplicates_df, "recipe", "left", row_count=df.count(), spread_by="row_no"
    )
    return df.selectExpr(
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) as keep_id",
        "coalesce(copies, 1) as group_size",
        "coalesce(keeper.row_no = row_no, true) as kept",
        "text_sha256",
        "recipe",
    )


def resolve_id_collisions(docs: DataFrame, chunker: Chunker) -> Chunker:
    """Return ``chunker`` with its ids widened until no distinct chunks in ``docs`` collide."""
    while True:
        id_counts_df = distinct_chunks(docs, chunker).groupBy("chunk_id").count()
        if id_counts_df.filter("count > 1").isEmpty():
            return chunker
        if chunker.id_bytes >= hashlib.sha256().digest_size:
            raise RuntimeError("Two different chunks have the same SHA-256")
        chunker = replace(chunker, id_bytes=2 * chunker.id_bytes)


def distinct_chunks(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return ``chunk_id`` and ``content`` for each bytewise-distinct chunk of lowercased text."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowercased = (text.as_py().lower() for text in batch["text"])
            chunks = [chunk for text in lowercased for chunk in chunker.cut(text)]
            ids = pa.array(map(chunker.identify, chunks), pa.binary())
            yield pa.record_batch(
                {"chunk_id": ids, "content": pa.array(chunks, pa.binary())}
            )

    texts = docs.select(utf8_bytes().alias("text"))
    return texts.mapInArrow(chunk_batches, "chunk_id binary, content binary").distinct()


def build_chunk_recipes(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return ``doc_id``, ``recipe`` and ``text_sha256`` (the checksum of the lowercased text)."""

    def build_recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes, checksums = [], []
            for text in batch["text"]:
                lowercased = text.as_py().lower()
                recipes.append(
                    [chunker.identify(chunk) for chunk in chunker.cut(lowercased)]
                )
                checksums.append(hashlib.sha256(lowercased).hexdigest())
            columns = {
                "doc_id": batch["doc_id"],
                "recipe": pa.array(recipes, pa.list_(pa.binary())),
                "text_sha256": pa.array(checksums, pa.string()),
            }
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), utf8_bytes().alias("text")
    )
    return texts.mapInArrow(
        build_recipes, "doc_id long, recipe array<binary>, text_sha256 string"
    )

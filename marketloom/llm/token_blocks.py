"""A corpus as stored blocks of word tokens, and the n-grams of such a block."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
)

from marketloom.llm.arrays import (
    distinct,
    offsets,
    split_words,
    split_text_batches,
    values,
)
from marketloom.llm.corpus import utf8_bytes
from marketloom.llm.packets import pack, unpack
from marketloom.llm.scratch import store_bucketed

# The token that ends a text is the empty word, which no text contains.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b"")

_BLOCK_SCHEMA = "training boolean, tokens long, doc_ids array<long>, lengths binary, words binary, codes binary"


def tokenize(
    docs: DataFrame, training: Column | bool = True, *, block_bytes: int = 8 << 20
) -> DataFrame:
    """Split each whole ``text`` into words and an end token, and store them in blocks.

    Words are separated by ASCII white space, with A-Z lower-cased, and are known by a 64-bit hash.
    A null text is empty. ``training`` marks the rows that a model may learn from; null is no.
    ``block_bytes`` of text make a block, which sets the memory of a task but never a result.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flag in (True, False):
                chosen = batch.filter(values(batch["training"]) == flag)
                yield from map(_to_block, split_text_batches([chosen], block_bytes))

    flag = coalesce(lit(training), lit(False)).alias("training")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), utf8_bytes().alias("text"), flag
    )
    blocks = texts.mapInArrow(to_blocks, _BLOCK_SCHEMA)
    numbered = blocks.withColumn("block", monotonically_increasing_id())
    # A bucket is a task of every later step, so their number has to follow the corpus.
    size = texts.agg(F.sum(length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return store_bucketed(numbered, "block", max(cores, size // block_bytes + 1))


def _to_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    hashes, codes, per_text = split_words(rows["text"])
    codes = np.insert(codes, np.cumsum(per_text), len(hashes))
    # Frequent words get small codes, which compress well.
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    block = {
        "training": rows["training"][:1],
        "tokens": [len(codes)],
        "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
        "lengths": [pack([per_text + 1])],
        "words": [
            pack(
                [
                    np.append(hashes, np.uint64(_END_TOKEN_HASH)).view(np.int64)[
                        by_frequency
                    ]
                ]
            )
        ],
        "codes": [pack([np.argsort(by_frequency)[codes]])],
    }
    return pa.record_batch(block)


@dataclass(frozen=True)
class BlockNgrams:
    """The distinct n-grams of one length in a block, and which of them ends at each token.

    A history is 0 at the start of a text, or else 1 more than a place among the shorter n-grams.
    """

    histories: np.ndarray
    words: np.ndarray
    at_token: np.ndarray


class TokenBlock:
    """One row of ``tokenize``, unpacked inside a task."""

    def __init__(self, row: pa.Table) -> None:
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths, self.words, self.codes = (
            unpack(row[name][0].as_py(), 1)[0] for name in ("lengths", "words", "codes")
        )
        self.starts = offsets(self.lengths)[:-1]

    def unigrams(self) -> BlockNgrams:
        words = np.arange(len(self.words))
        return BlockNgrams(np.zeros_like(words), words, self.codes)

    def extend(self, shorter: BlockNgrams) -> BlockNgrams:
        """The n-grams that are one token longer than ``shorter``."""
        history = np.roll(shorter.at_token, 1) + 1
        history[self.starts] = 0
        grams, at_token = distinct(history * len(self.words) + self.codes)
        return BlockNgrams(*np.divmod(grams, len(self.words)), at_token)

    def sum_per_text(self, per_token: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_token, self.starts)

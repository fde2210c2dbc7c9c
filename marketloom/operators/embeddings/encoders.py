"""Encoders that add an ``embedding`` column to a DataFrame with a cleaned ``query`` column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, explode_outer, expr

from marketloom.functions.joins import lookup_join
from marketloom.functions.text import WHITE_SPACE, words
from marketloom.functions.vectors import (
    elementwise_agg,
    to_list_array,
    to_matrix,
    normalize_rows,
)

# Maximum size of a vocabulary (words plus weights) that is sent to the executors.
MAX_BROADCAST_BYTES = 64 << 20


class Encoder(Protocol):
    """Query encoder interface. Encoders with the same ``name`` must produce identical vectors."""

    name: str
    width: int

    def encode(self, queries: DataFrame) -> DataFrame:
        """Add an ``embedding`` of ``width`` doubles to ``queries``, which may contain duplicates."""


class SentenceModel(Protocol):
    def encode(self, sentences: Sequence[str]) -> np.ndarray:
        """Return a matrix with one embedding row per sentence."""


@dataclass(frozen=True)
class WordVectorModel:
    """A sentence model that returns the L2-normalized sum of in-vocabulary word vectors."""

    vocabulary: pa.Array
    weights: np.ndarray

    def encode(self, sentences: Sequence[str]) -> np.ndarray:
        return self.count_and_encode(pa.array(sentences, pa.string()))[1]

    def count_and_encode(self, sentences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the in-vocabulary word count and the embedding of each sentence."""
        dict_encoded = sentences.dictionary_encode()
        tokens = pc.split_pattern_regex(dict_encoded.dictionary, f"[{WHITE_SPACE}]+")
        token_ids = pc.index_in(tokens.flatten(), self.vocabulary)
        sentence_ids = (
            pc.list_parent_indices(tokens).filter(token_ids.is_valid()).to_numpy()
        )
        known_ids = token_ids.drop_null().to_numpy()
        num_distinct = len(tokens)
        sums = [
            np.bincount(sentence_ids, dimension[known_ids], num_distinct)
            for dimension in self.weights.T
        ]
        vectors = normalize_rows(np.reshape(sums, (-1, num_distinct)).T)
        indices = dict_encoded.indices.to_numpy()
        return (
            np.bincount(sentence_ids, minlength=num_distinct)[indices],
            vectors[indices],
        )


class WordVectorEncoder:
    """Encodes queries using a table of ``word`` and ``weights``, and also adds ``known_words``.

    A vocabulary of up to ``max_shipped_bytes`` is sent to the executors for map-side encoding,
    which is cheaper than shuffling a vector for each row. Larger vocabularies fall back to a join.
    """

    def __init__(
        self, word_vectors: DataFrame, max_shipped_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self.word_vectors = word_vectors.select("word", "weights")
        self.model = None
        self.width, size_bytes, checksum = word_vectors.selectExpr(
            "max(size(weights))",
            "sum(octet_length(word) + 8 * size(weights))",
            "hex(bit_xor(xxhash64(word, weights)))",
        ).first()
        if size_bytes is None:
            raise ValueError("The word vector table is empty")
        self.name = f"word vectors {checksum}"
        if size_bytes <= max_shipped_bytes:
            table = self.word_vectors.toArrow()
            self.model = WordVectorModel(
                table["word"].combine_chunks(), to_matrix(table["weights"])
            )

    def encode(self, queries: DataFrame) -> DataFrame:
        return (
            self._encode_in_place(queries)
            if self.model
            else self._encode_by_join(queries)
        )

    def as_sentence_model(self) -> Encoder:
        """Return an equivalent ``ModelEncoder``, or ``self`` if the vocabulary is too large."""
        model = self.model
        return ModelEncoder(self.name, lambda: model, self.width) if model else self

    def _encode_in_place(self, queries: DataFrame) -> DataFrame:
        model = self.model

        @arrow_udf("known_words int, embedding array<double>")
        def encode_batch(texts: pa.Array) -> pa.Array:
            counts, vectors = model.count_and_encode(texts)
            columns = [pa.array(counts, pa.int32()), to_list_array(vectors)]
            return pa.StructArray.from_arrays(columns, ["known_words", "embedding"])

        return queries.withColumn("encoded", encode_batch("query")).select(
            *queries.columns, "encoded.*"
        )

    def _encode_by_join(self, queries: DataFrame) -> DataFrame:
        vectors = (
            queries.select("query")
            .distinct()
            .withColumn("word", explode_outer(words("query")))
            .join(self.word_vectors, "word", "left")
            .groupBy("query")
            .agg(
                count("weights").cast("int").alias("known_words"),
                elementwise_agg("coalesce(sum(weights[{i}]), 0d)", self.width).alias(
                    "total"
                ),
            )
            .withColumn(
                "length", expr("sqrt(aggregate(total, 0d, (sum, x) -> sum + x * x))")
            )
            .withColumn(
                "embedding",
                expr("transform(total, x -> if(length > 0, x / length, 0))"),
            )
            .drop("total", "length")
        )
        return lookup_join(queries, vectors, "query")


@dataclass(frozen=True)
class ModelEncoder:
    """Encodes each distinct query once with a pretrained sentence model.

    ``load_model`` runs once per task, on the executors. An error in the model, or output of the
    wrong shape, fails the job.
    """

    name: str
    load_model: Callable[[], SentenceModel]
    width: int
    batch_size: int = 1024

    def encode(self, queries: DataFrame) -> DataFrame:
        distinct_queries = queries.select("query").distinct()
        vectors = distinct_queries.mapInArrow(
            self._encode_batches, "query string, embedding array<double>"
        )
        return lookup_join(queries, vectors, "query")

    def _encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            if model is None:
                model = self.load_model()
            for start in range(0, len(batch), self.batch_size):
                texts = batch["query"].slice(start, self.batch_size)
                vectors = np.asarray(model.encode(texts.to_pylist()), dtype=np.float64)
                if (
                    vectors.shape != (len(texts), self.width)
                    or not np.isfinite(vectors).all()
                ):
                    raise ValueError(
                        f"The model must give {self.width} finite numbers per query"
                    )
                yield pa.record_batch(
                    {"query": texts, "embedding": to_list_array(vectors)}
                )


@dataclass(frozen=True)
class StoredEncoder:
    """Looks up each ``query`` in a precomputed ``embedding`` table, dropping unmatched queries."""

    name: str
    vectors: DataFrame
    width: int

    def encode(self, queries: DataFrame) -> DataFrame:
        return lookup_join(queries, self.vectors, "query")


def build_sentence_transformer_encoder(name_or_path: str, width: int) -> ModelEncoder:
    """Build a ``sentence-transformers`` encoder. The package must be installed on the executors."""

    def load_model() -> SentenceModel:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError("Install marketloom[models] on the executors") from error
        return SentenceTransformer(name_or_path)

    return ModelEncoder(name_or_path, load_model, width)

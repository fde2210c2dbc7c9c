"""Text quality classifier based on zstandard dictionary compression.

One dictionary is trained on high-quality text and one on low-quality text. Each document is
compressed with both, in chunks, so the dictionary has as much effect at the end of a long document
as at its start. Logistic calibration maps the size difference per input byte to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from marketloom.llm.arrays import values
from marketloom.llm.corpus import utf8_bytes
from marketloom.llm.scratch import stored

PIECE_BYTES = 1024
COMPRESSION_LEVEL = 3

# Length at which evidence is 0.5. Shorter texts carry little signal and score near a baseline.
HALF_EVIDENCE_BYTES = 256

# Samples up to this size are too small to train on and are used as a raw content dictionary.
MIN_TRAINING_BYTES = 16 * PIECE_BYTES

_FOLDS = 4
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionClassifier:
    """Fitted model: ``dictionaries`` for (bad, good) text and calibration ``coefficients``."""

    dictionaries: tuple[bytes, bytes]
    coefficients: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 5000,
        max_pieces: int = 8000,
        dictionary_bytes: int = 1 << 20,
    ) -> CompressionClassifier:
        """Train on ``text`` from ``docs`` and ``quality`` from ``labels``, joined on ``doc_id``.

        Samples up to ``max_examples`` labels per class by hash. Each dictionary is trained on up to
        ``max_pieces`` chunks sampled from anywhere in those texts. Chunks totaling at most
        ``MIN_TRAINING_BYTES`` are used directly as the dictionary. Calibration uses the full text
        of every example, compressed with out-of-fold dictionaries.

        Ignores labels other than 0 and 1, null ids, ids with conflicting labels and ids missing
        from ``docs``. Duplicate ids are deduplicated by taking ``max(text)``. If either class has
        no examples, the model predicts a constant: the smoothed fraction of positive examples.
        """
        examples, weights = _sample_examples(docs, labels, max_examples)
        class_chunks = [_sample_pieces(examples, label, max_pieces) for label in (0, 1)]

        def train_dictionaries(held_out_fold: int | None) -> tuple[bytes, bytes]:
            train_chunks = (
                [chunk for fold, chunk in chunks if fold != held_out_fold]
                for chunks in class_chunks
            )
            return tuple(
                _build_dictionary(chunks, dictionary_bytes) for chunks in train_chunks
            )

        bytes_saved = _bytes_saved(
            [train_dictionaries(fold) for fold in range(_FOLDS)], col("fold")
        )
        feature_table = examples.select("quality", *_features(bytes_saved)).toArrow()
        y, *features = (values(column) for column in feature_table.columns)
        if len(set(y)) < 2:
            odds = (y.sum() + 1) / (len(y) - y.sum() + 1)
            return cls((b"", b""), (float(np.log(odds)), 0.0, 0.0))
        return cls(
            train_dictionaries(None),
            _calibrate(np.column_stack(features), y, weights[y]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of high quality, computed from the full ``text`` alone.

        Null text is treated as empty, and identical texts get identical scores. All rows and
        columns are preserved, except that an existing ``score`` is overwritten. All parts of a long
        text are weighted equally. Empty input produces empty output.

        A very short text compresses similarly with both dictionaries regardless of quality. It
        scores close to the empty text, which scores low only if short texts were labeled as bad.
        """
        return docs.withColumn("score", self._probability())

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving the columns unchanged."""
        return docs.filter(self._probability() >= threshold)

    def _probability(self) -> Column:
        gain, evidence = _features(_bytes_saved([self.dictionaries], lit(0)))
        intercept, gain_coef, evidence_coef = self.coefficients
        return 1 / (1 + exp(-(intercept + gain_coef * gain + evidence_coef * evidence)))


def _features(bytes_saved: Column) -> tuple[Column, Column]:
    """Return the smoothed bytes saved per input byte and a length-based confidence weight."""
    length = octet_length(utf8_bytes()).cast("double")
    smoothed_length = length + HALF_EVIDENCE_BYTES
    return (bytes_saved / smoothed_length).alias("gain"), (
        length / smoothed_length
    ).alias("evidence")


def _bytes_saved(
    dict_pairs: Sequence[tuple[bytes, bytes]], pair_index: Column
) -> Column:
    """Return the bytes saved by compressing ``text`` with a pair's good vs. bad dictionary."""

    def compute_savings(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        compressors = [
            [_make_compressor(content).compress for content in pair]
            for pair in dict_pairs
        ]
        for texts, pair_indices in batches:
            savings = np.zeros(len(texts), np.int64)
            for row, index in enumerate(values(pair_indices)):
                compress_bad, compress_good = compressors[index]
                savings[row] = sum(
                    len(compress_bad(c)) - len(compress_good(c))
                    for c in _split_text(texts[row].as_py())
                )
            yield pa.array(savings)

    return arrow_udf(compute_savings, "long")(utf8_bytes(), pair_index)


def _split_text(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // PIECE_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, dict_data, write_dict_id=False)


def _build_dictionary(chunks: list[bytes], dict_size: int) -> bytes:
    if sum(map(len, chunks)) <= MIN_TRAINING_BYTES:
        return b"".join(chunks)
    return zstandard.train_dictionary(
        dict_size, chunks, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, np.ndarray]:
    """Return sampled texts with ``quality`` and ``fold``, plus each class's sampling weight."""
    valid_labels = labels.filter("doc_id is not null and quality in (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    doc_labels = doc_labels.filter("quality in (0, 1)").selectExpr(
        "doc_id", "int(quality)"
    )
    doc_labels = stored(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    class_counts = dict(doc_labels.groupBy("quality").count().collect())
    weights = np.array(
        [max(1.0, class_counts.get(label, 0) / max_examples) for label in (0, 1)]
    )
    negatives, positives = (
        doc_labels.filter(col("quality") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    # At most 2 * max_examples ids are broadcast.
    texts = docs.select("doc_id", utf8_bytes().alias("text")).join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    examples = texts.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    return stored(examples.withColumn("fold", pmod(xxhash64("text"), _FOLDS))), weights


def _sample_pieces(
    examples: DataFrame, label: int, max_pieces: int
) -> list[tuple[int, bytes]]:
    starts = explode(sequence(lit(1), octet_length("text"), lit(PIECE_BYTES)))
    class_examples = examples.filter(
        (col("quality") == label) & (octet_length("text") > 0)
    )
    sample_key = xxhash64("doc_id", "start").alias("draw")
    positions = (
        class_examples.select("doc_id", starts.alias("start"))
        .orderBy(sample_key)
        .limit(max_pieces)
    )
    chunk = substring("text", col("start"), lit(PIECE_BYTES))
    sampled = (
        class_examples.join(broadcast(positions), "doc_id")
        .select(sample_key, "fold", chunk)
        .collect()
    )
    return [(fold, bytes(chunk)) for _, fold, chunk in sorted(sampled)]


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted ridge logistic regression by Newton's method; return intercept and slopes."""
    order = np.lexsort([labels, *features.T])
    features = features[order]
    labels = labels[order]
    weights = weights[order] / weights.mean()
    # Leave evidence on its 0-1 scale. If standardized, a small length difference between the
    # classes would get a large coefficient and dominate the scores of much longer texts.
    mean = features.mean(axis=0)
    scale = np.array([max(features[:, 0].std(), 1e-3), 1.0])
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    coefs = np.zeros(design.shape[1])
    for _ in range(200):
        predicted = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (predicted - labels)) + _L2_PENALTY * coefs
        hessian = design.T * (weights * predicted * (1 - predicted)) @ design
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(coefs)), gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    unscaled_coefs = coefs[1:] / scale
    return float(coefs[0] - unscaled_coefs @ mean), *map(float, unscaled_coefs)

import math
import zlib

import pytest
import zstandard

from marketloom.llm import queries
from marketloom.llm.quality import CompressionClassifier
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    make_text,
    read_table_rows,
    add_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed, num_words):
    """Generate deliberately corrupted synthetic text."""
    return make_text(seed, num_words).upper().replace(" ", "!!$ ")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, make_text(n, 200) if n % 2 else make_corrupted_text(n, 200))
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(220)] + [
        (1, 1),
        (2, 1),
        (None, 0),
        (3, None),
        (5, 7),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "x"), (201, None), (203, "")])
    return CompressionClassifier.fit(
        add_conflicting_columns(docs, "quality fold start"),
        add_conflicting_columns(
            make_dataframe(spark, labels, LABELS_SCHEMA), "text fold"
        ),
        max_examples=80,
        max_pieces=100,
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, medium_dir):
    true_labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, medium_dir).collect()
    assert len(scores) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    holdout_rows = [row for row in scores if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        class_rows = [row for row in holdout_rows if true_labels[row.doc_id] == label]
        assert sum(row.predicted == label for row in class_rows) >= (0.8, 0.97)[
            label
        ] * len(class_rows)
    assert sum(
        (row.score - true_labels[row.doc_id]) ** 2 for row in holdout_rows
    ) < 0.03 * len(holdout_rows)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [
        (n, make_text(n, 99) if n % 2 else make_corrupted_text(n, 99), None, None, None)
        for n in range(60)
    ]
    results = []
    for flip_holdout in (False, True):
        labels = [
            (n, n % 2 ^ (flip_holdout and zlib.crc32(b"%d" % n) % 5 == 0), 0)
            for n in range(60)
        ]
        data_dir = write_corpus(
            spark, tmp_path_factory.mktemp("fold"), documents=docs, labels=labels
        )
        results.append(collect_sorted_rows(queries.quality_scores(spark, data_dir)))
    assert results[0] == results[1]


def test_quality_filter_uses_full_text(spark, classifier):
    texts = [
        make_text(1, 500) + make_corrupted_text(2, 20_000),
        make_corrupted_text(3, 500) + make_text(4, 20_000),
    ]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)), "score gain")
    assert (
        classifier.keep_good(docs, 0.3).collect() == docs.filter("doc_id = 1").collect()
    )


def test_scores_derive_from_compressed_sizes_with_both_dictionaries(spark, classifier):
    def get_compressed_size(text, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        num_chunks = math.ceil(len(text) / 1024)
        compress = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False).compress
        offsets = [len(text) * n // num_chunks for n in range(num_chunks + 1)]
        return sum(
            len(compress(text[start:end])) for start, end in zip(offsets, offsets[1:])
        )

    bad_dict, good_dict = classifier.dictionaries
    intercept, gain_coef, evidence_coef = classifier.coefficients
    texts = [
        f"{make_text(n, 7 * n * n)} é {make_corrupted_text(n, 30 * n)}"
        for n in range(12)
    ]
    for row in classifier.score(documents(spark, enumerate(texts))).collect():
        text = row.text.encode()
        weighted_sum = gain_coef * (
            get_compressed_size(text, bad_dict) - get_compressed_size(text, good_dict)
        ) + evidence_coef * len(text)
        odds = math.exp(intercept + weighted_sum / (len(text) + 256))
        assert row.score == pytest.approx(odds / (1 + odds))


@pytest.mark.parametrize("short_label", [0, 1])
def test_short_noise_is_classified_like_short_training_examples(spark, short_label):
    rows = [
        (n, make_text(n, 99) if n % 2 else make_corrupted_text(n, 99))
        for n in range(60)
    ]
    rows += [(n, f"note {n}") for n in range(60, 90)]
    labels = make_dataframe(
        spark, [(n, n % 2 if n < 60 else short_label) for n in range(90)], LABELS_SCHEMA
    )
    model = CompressionClassifier.fit(documents(spark, rows), labels)
    short_docs = documents(spark, enumerate(["", "$$$ !!! ### @@@ %%% ^^^ &&& ***"]))
    assert model.keep_good(short_docs, 0.3).count() == 2 * short_label


def test_small_corpus_is_used_as_raw_dictionary_and_training_errors_propagate(spark):
    labels = make_dataframe(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)
    model = CompressionClassifier.fit(
        documents(spark, enumerate(["!!$", "fine"])), labels
    )
    assert model.dictionaries == (b"!!$", b"fine")
    long_docs = documents(
        spark, enumerate([make_corrupted_text(0, 9000), make_text(1, 9000)])
    )
    with pytest.raises(zstandard.ZstdError):
        CompressionClassifier.fit(long_docs, labels, dictionary_bytes=10)


def test_scores_edge_case_texts(spark, classifier):
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "score"
    )
    scored_docs = classifier.score(docs)
    scores = {(row.text, row.score) for row in scored_docs.collect()}
    assert scored_docs.columns == docs.columns and len(scores) == len(EDGE_CASE_TEXTS)
    assert dict(scores)[None] == dict(scores)[""] and all(
        0 <= score <= 1 for _, score in scores
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, enumerate(["some text", "other text", None]))
    model = CompressionClassifier.fit(
        docs, make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [expected] * 3
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_unmatched_labels_do_not_count_toward_max_examples(spark):
    docs = documents(
        spark,
        [
            (n, make_text(n, 99) if n % 2 else make_corrupted_text(n, 99))
            for n in range(20)
        ],
    )

    def fit_with_labels(num_labels):
        labels = make_dataframe(
            spark, [(n, n % 2) for n in range(num_labels)], LABELS_SCHEMA
        )
        return CompressionClassifier.fit(docs, labels, max_examples=10)

    assert fit_with_labels(5000) == fit_with_labels(20)

"""Queries that run each operator on its full input table, called as ``(spark, data_dir)``."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    format_string,
    length,
    lit,
    log1p,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from marketloom.llm import bpe, mixing, search, warc
from marketloom.llm.corpus import is_held_out, read_table, utf8_bytes
from marketloom.llm.exact_dedup import find_exact_duplicates
from marketloom.llm.katz import KatzModel
from marketloom.llm.line_dedup import LineIndex
from marketloom.llm.near_dedup import NearDuplicateDetector
from marketloom.llm.periodic_runs import PeriodicRunDetector, longest_run
from marketloom.llm.preferences import format_preferences
from marketloom.llm.prefix_trie import METRIC_COLUMNS, NODE_KEY, PrefixTrie
from marketloom.llm.quality import CompressionClassifier
from marketloom.llm.scratch import write_once
from marketloom.llm.sharding import KdSharding
from marketloom.llm.token_blocks import tokenize
from marketloom.llm.warc_export import write_archives
from marketloom.workspace import resolve_output_folder

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
BOILERPLATE_MIN_DOCS = 10
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def preference_pairs(
    spark: SparkSession,
    data_dir: str,
    chosen: str = "conversations",
    rejected: str = "rejected_conversations",
) -> DataFrame:
    """Build a prompt and two masked completions for each chosen/rejected conversation pair."""
    return format_preferences(
        *(read_table(spark, data_dir, name) for name in (chosen, rejected))
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan the words to sample from each document for a data mix the same size as the corpus.

    Source weights cycle through 1, 2, 3 in name order. Each source is capped at three epochs.
    """
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, seed=seed
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` vectors by integer inner product for ids divisible by ``query_every``."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"), scale)
    return search.top_k_search(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out("doc_id", QUALITY_FOLDS)
    )
    scored = CompressionClassifier.fit(docs, labels).score(docs)
    return scored.select(
        "doc_id",
        is_held_out("doc_id", QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_verify(docs, tokenizer_dir).drop("token_ids")


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Compute each document's log10 probability under a Katz model trained on 90% of the corpus."""
    held_out = is_held_out("doc_id", LANGUAGE_MODEL_FOLDS)
    blocks = tokenize(read_table(spark, data_dir, "documents"), training=~held_out)
    model, scores = KatzModel.fit_and_score(blocks, order)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    captured_at: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Write the pages to seekable WARC files, then read them back and summarize each record.

    Rerunning with the same ``out_dir`` resumes an interrupted export.
    """
    folder = resolve_output_folder(spark, out_dir, "archived_pages")
    write_fn = partial(
        write_archives, read_table(spark, data_dir, "pages"), captured_at=captured_at
    )
    streams_path = write_once(spark, f"{folder}/streams", write_fn)
    index = warc.normalize_archives(spark, streams_path, f"{folder}/archives")
    headers = col("headers")
    # Revisit records have no payload; their headers hold the original's length and digest.
    is_revisit = headers["warc-type"] == "revisit"
    header_length = when(is_revisit, col("http_headers")["content-length"].cast("long"))
    header_digest = when(
        is_revisit, substring_index(headers["warc-payload-digest"], ":", -1)
    )
    return warc.read_records(index).select(
        headers["page-id"].cast("long").alias("page_id"),
        coalesce(header_length, length("payload")).alias("payload_bytes"),
        coalesce(header_digest, sha2("payload", 256)).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def boilerplate_removal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_docs: int = BOILERPLATE_MIN_DOCS,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents and return per-document statistics."""
    cleaned = strip_boilerplate(
        read_table(spark, data_dir, "documents"), out_dir, min_docs
    )
    kept_sha256 = sha2(utf8_bytes(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "recipe"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find each document's near-duplicate cluster and links using weighted five-word shingles."""
    return NearDuplicateDetector(threshold).classes_and_links(
        read_table(spark, data_dir, "documents")
    )[0]


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the bytes that sharing it would save."""
    return describe_prefixes(read_table(spark, data_dir, "conversations"))


def repeated_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the periodic word runs in each document and report the longest."""
    return describe_runs(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of similar byte size, split by source, language and length."""
    sharding = KdSharding(["source", "lang", log1p("n_chars")], shards=shards)
    return sharding.plan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def describe_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None = None, **sizes: int
) -> DataFrame:
    """Return the ``PrefixTrie`` nodes, each with a digest of the conversations that end at it."""
    trie = PrefixTrie.build(turns, conv_ids, **sizes)
    ends_sha256 = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    nodes_with_digests = trie.nodes.join(trie.ending_digests(), list(NODE_KEY), "left")
    return nodes_with_digests.select(
        *NODE_KEY, "parent_conv_id", *METRIC_COLUMNS, ends_sha256
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""
    run_lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    docs_with_runs = PeriodicRunDetector().detect(docs.select("doc_id", "text"))
    return docs_with_runs.withColumn("longest", longest_run()).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def strip_boilerplate(
    docs: DataFrame, out_dir: str | None = None, min_docs: int = BOILERPLATE_MIN_DOCS
) -> DataFrame:
    """Index the lines of ``docs`` in a new ``LineIndex``, and remove the frequent ones."""
    spark = docs.sparkSession
    index = LineIndex.create(
        spark, resolve_output_folder(spark, out_dir, "line_index"), min_docs
    )
    index.insert(docs)
    return index.strip(docs)


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text.

    Loads the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = bpe.Vocabulary.load(path)
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )

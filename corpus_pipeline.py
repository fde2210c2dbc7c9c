"""From raw documents to training tokens: filter, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra columns of any name. No stage truncates
long texts, and empty input produces empty output. Each stage documents how it handles nulls, ties
and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from marketloom.llm import queries
from marketloom.llm.corpus import temp_column_name, read_table
from marketloom.llm.mixing import mix_sources
from marketloom.llm.near_dedup import NearDuplicateDetector
from marketloom.llm.quality import CompressionClassifier
from marketloom.llm.scratch import stored, write_once
from marketloom.session import build_session
from marketloom.workspace import resolve_output_folder

_LINE_COUNTS = ("n_lines", "n_dropped")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects.

    Null text is scored as empty, duplicate rows are kept or dropped together, and a score equal to
    the threshold passes. Very short texts are dropped only if the labels mark short texts as low
    quality. Without labelled examples, nothing is rejected.
    """
    classifier = CompressionClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return classifier.keep_good(docs, queries.QUALITY_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents, and update ``n_chars``.

    Every row is kept, even if all its lines are removed. Null texts stay null, and rows with the
    same id count as one document.
    """
    temp_names = {
        name: temp_column_name()
        for name in docs.columns
        if name.lower() in _LINE_COUNTS
    }
    cleaned = queries.strip_boilerplate(docs.withColumnsRenamed(temp_names))
    if "n_chars" in docs.columns:
        n_chars = expr("if(n_dropped > 0, length(text), n_chars)")
        cleaned = cleaned.withColumn("n_chars", n_chars)
    original_names = {temp_name: name for name, temp_name in temp_names.items()}
    return cleaned.drop(*_LINE_COUNTS).withColumnsRenamed(original_names)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and blank texts count as duplicates of each other. Identical rows are also deduplicated.
    """
    return NearDuplicateDetector().keep_one(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights.

    Upsampled documents keep their ids. Texts without words are dropped, and null is its own source.
    Duplicate rows are sampled separately, and ties in document size are broken by a hash.
    """
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its id, tokens and digests.

    A null or empty text has no tokens, and duplicate rows are preserved.
    """
    return queries.encode_and_verify(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir``, storing each result as Parquet.

    A rerun with the same ``out_dir`` resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = write_once(
            spark,
            f"{output_folder}/{name}",
            lambda path: stored(stage(spark, docs, sf_dir), path),
        )
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--out-dir", required=True, help="gets a folder for each stage's result"
    )
    options = parser.parse_args()
    tokens = run(build_session("corpus pipeline"), options.data_dir, options.out_dir)
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()

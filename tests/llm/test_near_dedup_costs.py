"""Shuffle volume tests for near-duplicate detection."""

from marketloom.llm.near_dedup import NearDuplicateDetector
from tests.comparison import collect_sorted_rows, measure_shuffle_write


def test_texts_without_bucket_collisions_are_not_shuffled(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words_expr = "transform(sequence(1, 300), n -> md5(concat(id % 990, '/', n)))"
    docs = spark.range(1000).selectExpr(
        "id as doc_id", f"concat_ws(' ', {words_expr}, id) as text"
    )
    docs.write.parquet(path := f"{tmp_path}/docs")
    duplicates = []

    def collect_duplicates():
        clusters = NearDuplicateDetector().classes(spark.read.parquet(path))
        duplicates.extend(
            collect_sorted_rows(
                clusters.filter("not kept").select("doc_id", "class_id")
            )
        )

    assert measure_shuffle_write(spark, collect_duplicates) < 4_000_000
    assert duplicates == [(990 + n, n) for n in range(10)]

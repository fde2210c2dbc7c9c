from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from marketloom.llm.corpus import TABLES
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    make_text,
    read_table_rows,
    add_conflicting_columns,
    write_corpus,
)


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, tmp_path, monkeypatch
):
    result = collect_sorted_rows(corpus_pipeline.run(spark, medium_dir, str(tmp_path)))
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES]
    columns = pq.read_schema(f"{medium_dir}/documents.parquet").names
    assert all(table.column_names == columns for table in tables[:-1])
    filtered, cleaned, deduplicated, mixed, encoded = (
        table.to_pandas() for table in tables
    )

    passed_ids = set(filtered.doc_id)
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in passed_ids) == quality for doc_id, quality in labels
    ) > 0.97 * len(labels)

    def max_line_doc_frequency(docs):
        return max(
            Counter(
                x for text in docs.text for x in set(text.split("\n")) if x
            ).values()
        )

    assert sorted(cleaned.doc_id) == sorted(passed_ids)
    assert max_line_doc_frequency(cleaned) < 10 <= max_line_doc_frequency(filtered)
    assert cleaned.n_chars.tolist() == cleaned.text.str.len().tolist()
    assert set(deduplicated.text) < set(cleaned.text) and deduplicated.text.is_unique
    assert (
        set(mixed.text) < set(deduplicated.text)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id)

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, medium_dir, str(tmp_path)))
        == result
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(f"Menu\n{make_text(n, 30)}" for n in range(12))]
    rows = [
        (n or None, text, None, [None, "a"][n % 2], None)
        for n, text in enumerate(texts)
    ] * 2
    conflicting_names = "score n_lines N_DROPPED kept copies size token_ids"
    docs = add_conflicting_columns(
        make_dataframe(spark, rows, TABLES["documents"]), conflicting_names
    )
    data_dir = write_corpus(spark, tmp_path, labels=[(None, None, None)])
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir).toArrow()
        assert result.column_names == docs.columns
        assert all(
            set(result[name].to_pylist()) == {f"mine: {name}"}
            for name in conflicting_names.split()
        )
        docs = spark.createDataFrame(result)
        row_counts.append(len(result))
    assert row_counts[:3] == [len(rows), len(rows), len(texts) - 2]
    assert (
        corpus_pipeline.encode(spark, docs, data_dir).where("n_tokens > 0").count()
        == row_counts[-1]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []

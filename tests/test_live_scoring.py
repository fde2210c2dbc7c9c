from datetime import date

import pytest

from marketloom.operators.embeddings.encoders import WordVectorEncoder
from marketloom.plans import scoring
from marketloom.streaming.activity import stream_segment_scoring
from tests.builders import failing_write, make_session, table, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_TABLES

LAST_DAY = date(2030, 1, 1)


def run_batch_scoring(spark, data_dir, model_dir, since=date(2000, 1, 1)):
    window_kwargs = {"as_of": LAST_DAY, "days_back": (LAST_DAY - since).days}
    return scoring.segment_scoring_job(
        spark, data_dir, model_dir=model_dir, **window_kwargs
    )


class RecordingEncoder(WordVectorEncoder):
    def __init__(self, word_vectors):
        super().__init__(word_vectors)
        self.encoded = []

    def encode(self, queries_df):
        self.encoded += collect_sorted_rows(queries_df)
        return super().encode(queries_df)


def test_final_stream_scores_match_batch_job(spark, medium_dir, tmp_path):
    since = date(2024, 11, 1)
    scores_df = stream_segment_scoring(spark, medium_dir, str(tmp_path), since=since)
    assert_same_rows(
        scores_df, run_batch_scoring(spark, medium_dir, str(tmp_path), since)
    )


def test_queries_are_not_reencoded_across_batches_failure_and_refit(
    spark, odd_dir, tmp_path
):
    sessions = EDGE_CASE_TABLES["user_sessions"]
    model_dir = f"{tmp_path}/model"
    scoring.segment_fit_job(spark, odd_dir, model_dir)
    data_dir = write_tables(
        tmp_path / "in", **{**EDGE_CASE_TABLES, "user_sessions": sessions[1::2]}
    )
    encoder = RecordingEncoder(
        table(spark, "word_vectors", EDGE_CASE_TABLES["word_vectors"])
    )

    def run_stream(encoder=encoder):
        out_dir = f"{tmp_path}/out"
        return stream_segment_scoring(
            spark, data_dir, out_dir, model_dir=model_dir, encoder=encoder
        )

    run_stream()
    write_tables(data_dir, user_sessions=sessions[0::2])
    with failing_write("live_scores"):
        run_stream()
    assert_same_rows(run_stream(), run_batch_scoring(spark, data_dir, model_dir))

    scoring.segment_fit_job(spark, data_dir, model_dir, as_of=date(2024, 12, 31))
    new_sessions = [
        make_session("ann", "2025-02-01", text) for text in ("kettle", "yoga")
    ]
    write_tables(data_dir, user_sessions=new_sessions)
    encoder.encoded.clear()
    assert_same_rows(run_stream(), run_batch_scoring(spark, data_dir, model_dir))
    assert encoder.encoded == [("ann", "yoga")]

    with pytest.raises(ValueError, match="was fitted with"):
        run_stream(
            WordVectorEncoder(
                table(spark, "word_vectors", EDGE_CASE_TABLES["word_vectors"][:1])
            )
        )


def test_empty_sessions_table_produces_no_scores(spark, odd_dir, empty_dir, tmp_path):
    scoring.segment_fit_job(spark, odd_dir, str(tmp_path))
    assert stream_segment_scoring(spark, empty_dir, model_dir=str(tmp_path)).isEmpty()

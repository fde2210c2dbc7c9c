import csv
import json
from datetime import date

import pytest

from marketloom.operators.behavior import features, metrics, reports, sessions
from marketloom.plans import behavior
from tests.builders import FILE_TYPES, make_session, table
from tests.comparison import collect_sorted_rows
from tests.odd_tables import NO_BREAK_SPACE, WIDE_SPACE

NOON = "2024-12-05 12:00:00"


def collect_user_metrics(spark, rows, *columns):
    return collect_sorted_rows(
        metrics.user_metrics(table(spark, "user_sessions", rows)).select(*columns)
    )


def read_csv(folder):
    records = []
    for path in folder.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_search_frequency_uses_elapsed_days_not_calendar_days(spark):
    last_times = {
        "a": "2024-12-02 01:00",
        "b": "2024-12-02 22:59:59.999999",
        "c": "2024-12-02 23:00",
    }
    rows = [
        make_session(user, t)
        for user, last_time in last_times.items()
        for t in ("2024-12-01 23:00:00", last_time)
    ]
    assert collect_user_metrics(spark, rows, "user_id", "search_frequency") == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]


def test_null_and_empty_queries_count_as_zero_words(spark):
    rows = [make_session("a", NOON, query) for query in (None, "", "red  shoes")]
    actual = collect_user_metrics(
        spark, rows, "search_query_complexity", "brand_loyalty_score"
    )
    assert actual == [(0.67, 0.333)]


def test_price_sensitivity_thresholds_are_exclusive(spark):
    rows = [
        make_session(
            str(num_price_queries),
            NOON,
            "WHOLESALE" if i < num_price_queries else "kettle",
        )
        for num_price_queries in (1, 3, 4)
        for i in range(10)
    ]
    levels = collect_user_metrics(spark, rows, "user_id", "price_sensitivity")
    assert levels == [("1", "low"), ("3", "medium"), ("4", "high")]


def test_null_duration_does_not_lower_normalization_minimum(spark):
    durations = {"a": None, "b": 100, "c": 150, "d": 300}
    rows = [
        make_session(user, NOON, session_duration=seconds)
        for user, seconds in durations.items()
    ]
    result = features.ml_features(
        metrics.user_behavior(table(spark, "user_sessions", rows))
    )
    duration_col = "avg_session_duration"
    columns = (
        duration_col,
        f"{duration_col}_normalized",
        "search_frequency_normalized",
    )
    assert collect_sorted_rows(result.select(*columns)) == [
        (0, 0, 0),
        (100, 0, 0),
        (150, 0.25, 0),
        (300, 1, 0),
    ]


def test_summary_statistics_round_half_to_even(spark):
    users = spark.sql("""values (0.01d, 0.001d, 0.1d), (0.04d, 0.002d, 0.2d)
           as t(search_frequency, conversion_rate, avg_session_duration)""")
    frequency_stats = (0.02, 0.01, 0.04, 0.02, 0.02)
    conversion_stats = (0.002, 0.001, 0.002, 0.002, 0.0)
    assert collect_sorted_rows(reports.behavior_summary(users)) == [
        (2, *frequency_stats, *conversion_stats, 0.2)
    ]


@pytest.mark.parametrize(
    ("users", "expected"),
    [(["bob", "bob", "nobody"], [("bob", 1)]), ([], [(None, 4), ("", 4), ("bob", 1)])],
)
def test_session_history_applies_optional_user_filter(spark, odd_dir, users, expected):
    history = behavior.session_history(spark, odd_dir, date(2024, 12, 15), 13, users)
    actual = collect_sorted_rows(history.select("user_id", "recency_rank"))
    assert [row for row in actual if row[0] not in ("twin1", "twin2")] == expected


def test_long_query_is_not_truncated(spark):
    text = "Word " * 20_000 + " " * 50_000 + "end"
    queries = sessions.user_queries(
        table(spark, "user_sessions", [make_session("a", NOON, text + " ")])
    )
    assert collect_sorted_rows(queries) == [("a", text.lower(), 1)]


def test_exports_preserve_special_characters_for_standard_csv_readers(
    spark, small_dir, odd_dir, tmp_path
):
    behavior.behavior_extraction_job(spark, small_dir, str(tmp_path))
    behavior.behavior_extraction_job(spark, odd_dir, str(tmp_path))
    raw_sessions = read_csv(tmp_path / "raw_sessions")
    assert len(raw_sessions) == 13 and list(raw_sessions[0]) == list(
        FILE_TYPES["user_sessions"]
    )
    assert f"{NO_BREAK_SPACE}cheap{WIDE_SPACE}laptop\n" in [
        row["search_query"] for row in raw_sessions
    ]
    (filters,) = [
        row["search_filters_used"]
        for row in raw_sessions
        if row["user_id"] == 'é, "ed"'
    ]
    assert json.loads(filters) == [{"facet": "size", "choice": None}, None]
    users = {row["user_id"]: row for row in read_csv(tmp_path / "user_metrics")}
    assert users["bob"]["preferred_categories"] == ' Home,q"\nx,sports'
    feature_rows = read_csv(tmp_path / "ml_features")
    assert {row["user_id"] for row in feature_rows} == set(users) and len(
        feature_rows[0]
    ) == 27
    assert spark.read.parquet(
        f"{tmp_path}/behavior_summary"
    ).first().total_users == len(users)
    assert spark.read.parquet(f"{tmp_path}/user_tier_counts").count() == 6
    assert spark.read.parquet(f"{tmp_path}/top_categories").count() == 7


def test_missing_sessions_table_is_created_empty_with_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        behavior.behavior_extraction_job(spark, f"{tmp_path}/mistyped")
    assert behavior.behavior_extraction_job(spark, str(tmp_path)).isEmpty()
    sessions_df = spark.read.parquet(f"{tmp_path}/user_sessions.parquet")
    assert sessions_df.columns == list(FILE_TYPES["user_sessions"])

import json

from marketloom.operators.segments import description, report
from marketloom.plans import segments, segments_sql
from marketloom.sources.files import csv_reader, write_csv
from marketloom.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

SEGMENT_STATS_SCHEMA = """
    segment_id bigint, avg_engagement_score double, avg_conversion_rate double, top_category string,
    price_sensitivity string, top_search_queries array<string>, user_count bigint,
    confidence_score double"""


def make_segment_descriptions(spark, rows):
    """Describe segments from (engagement, conversion, category, sensitivity, queries, size) rows."""
    stats = spark.createDataFrame(
        [(i, *row, 0.9) for i, row in enumerate(rows)], SEGMENT_STATS_SCHEMA
    )
    return description.with_name_and_insights(description.with_shares(stats))


def test_naming_rules_at_threshold_boundaries(spark):
    cases = [
        ("Tech Enthusiasts", (0.51, 0.0, "clothing", "high", ["biotech"])),
        ("Tech Browsers", (0.5, 0.0, "electronics", "high", [])),
        ("Fashion Buyers", (0.0, 0.151, "home", "high", ["a", "designer bag"])),
        ("Fashion Explorers", (0.0, 0.15, "clothing", "low", [])),
        ("Budget Hunters", (0.9, 0.9, "home", "low", ["cheapest"])),
        ("Budget Hunters", (0.9, 0.9, None, "high", [])),
        ("Home Improvers", (0.9, 0.9, "home", "low", ["sale"])),
        ("Active Lifestyle", (0.0, 0.0, "sports", "low", [])),
        ("Premium Shoppers", (0.61, 0.121, None, "low", [])),
        ("General Shoppers", (0.61, 0.12, None, "low", ["te", "ch"])),
        ("General Shoppers", (0.3, 0.0, None, "medium", [])),
        ("Casual Browsers", (0.29, 0.5, None, "low", [])),
    ]
    result = make_segment_descriptions(spark, [(*stats, 1) for _, stats in cases])
    names = result.select("segment_id", "segment_name")
    assert [name for _, name in collect_sorted_rows(names)] == [
        name for name, _ in cases
    ]


def test_insights_are_limited_to_first_three_per_segment(spark):
    result = make_segment_descriptions(
        spark,
        [
            (0.61, 0.16, "home", "high", ["luxury"], 1),
            (0.29, 0.049, None, "low", [], 1),
            (0.6, 0.15, None, "medium", ["wholesale premium"], 1),
            (0.3, 0.05, None, "medium", [], 1),
        ],
    )
    assert [
        row[1] for row in collect_sorted_rows(result.select("segment_id", "insights"))
    ] == [
        ["highly_engaged", "high_conversion", "prefers_home"],
        ["limited_engagement", "low_conversion", "premium_potential"],
        ["wants_high_end", "hunts_deals"],
        [],
    ]


def test_ties_break_by_lowest_id_in_comparison_and_largest_size_in_recommendations(
    spark,
):
    tied = make_segment_descriptions(
        spark, [(0.2, 0.2, "home", "low", [], 1), (0.2, 0.2, None, "high", [], 3)]
    )
    assert collect_sorted_rows(report.compare_segments(tied))[0][:3] == (
        *["Home Improvers"] * 2,
        "Budget Hunters",
    )
    assert collect_sorted_rows(
        report.build_recommendations(tied).drop("segment_name")
    ) == [
        ("develop_premium", 2, 1, 0.2),
        ("focus_marketing", 1, 1, 75.0),
        ("re_engage", 3, 1, 0.2),
        ("run_promotions", 4, None, 1.0),
    ]
    assert report.compare_segments(tied.limit(1)).isEmpty()


def test_export_writes_json_report_and_two_csv_tables(spark, odd_dir, tmp_path):
    segments.segment_report_export(spark, odd_dir, str(tmp_path))
    (report_path,) = (tmp_path / "report").glob("*.json")
    document = json.loads(report_path.read_text(encoding="utf-8"))
    (comparison,) = run_sql(odd_dir, segments_sql.SEGMENT_COMPARISON).to_pylist()
    assert document["segment_comparison"] == comparison
    assert document["segments"][0]["characteristics"]["home_preference"] == 0.5

    characteristics = csv_reader(spark).csv(f"{tmp_path}/characteristics")
    selected = characteristics.select(
        "segment_id", "representative_queries", "category_preferences"
    )
    first_row, *other_rows = collect_sorted_rows(selected)
    assert first_row == (
        "1",
        "kettle; cheap\N{IDEOGRAPHIC SPACE}laptop",
        '{"home":0.5}',
    )
    assert len(other_rows) == 2
    assignments = collect_sorted_rows(csv_reader(spark).csv(f"{tmp_path}/assignments"))
    assert {("", "-1", "Unknown"), ("nobody", "3", "Unknown")} < set(assignments)


def test_publishing_from_csv_overwrites_existing_table(
    spark, small_dir, odd_dir, tmp_path
):
    segments.segment_publish_job(spark, small_dir, str(tmp_path))
    write_csv(read_table(spark, odd_dir, "segment_labels"), str(tmp_path), "lines")
    published = segments.segment_publish_job(
        spark, odd_dir, str(tmp_path), f"{tmp_path}/lines"
    )
    assert_same_rows(published, run_sql(odd_dir, segments_sql.USER_DOCUMENTS))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/publish_status")) == [
        (9, 7)
    ]


def test_publishing_without_line_numbers_keeps_last_row_per_user_in_file_order(
    spark, odd_dir, tmp_path
):
    header = "user_id,segment_id,segment_name\n"
    (tmp_path / "1.csv").write_text(header + "ann,1,a\n")
    (tmp_path / "2.csv").write_text(header + "ann,2,b\nbob,5,c\nann,3,d\n")
    published = segments.segment_publish_job(
        spark, odd_dir, assignments_csv=str(tmp_path)
    )
    assert [row[:3] for row in collect_sorted_rows(published)] == [
        ("ann", 3, "d"),
        ("bob", 5, "c"),
    ]


def test_users_in_segment_matches_exact_name(spark, odd_dir):
    users = segments.users_in_segment(spark, odd_dir, name="Browsers")
    assert collect_sorted_rows(users.select("rank_no", "user_id")) == [
        (1, "bob"),
        (2, "nobody"),
    ]


def test_high_cardinality_segment_ranking_uses_multiple_partitions(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = spark.range(5001).selectExpr(
        "id segment_id", "if(id = 5000, 5000L, 1L) user_count"
    )
    shares = description.with_shares(sizes).selectExpr(
        "*", "spark_partition_id() as task"
    )
    actual = collect_sorted_rows(
        shares.select("rank_no", "segment_id", "percentage", "task")
    )
    assert [row[:3] for row in actual] == [
        (1, 5000, 50),
        *((n + 2, n, 0) for n in range(5000)),
    ]
    assert len({row[3] for row in actual}) > 4

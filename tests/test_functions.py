import sys
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr, lit

from marketloom.functions import ranking, rounding, text
from marketloom.functions.vectors import DistanceTargets
from tests import brute_force
from tests.comparison import collect_sorted_rows


def test_float_rounding_matches_python_and_numpy(spark):
    ratios = [
        num / denom for denom in (*range(1, 130), 2000) for num in range(-3, denom + 1)
    ]
    df = spark.createDataFrame(
        pa.table({"x": ratios + [1 - ratio for ratio in ratios]})
    )
    for places in (1, 2, 3):
        round_fns = (rounding.round_binary, rounding.round_scaled)
        rounded_df = df.select("x", *(round_fn("x", places) for round_fn in round_fns))
        for value, binary_result, scaled_result in rounded_df.collect():
            assert (binary_result, scaled_result) == (
                round(value, places),
                np.round(value, places),
            )


CENTS = st.integers(-(10**17), 10**17) | st.integers(-50, 50)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=100))
def test_exact_ratio_avoids_double_rounding(spark, pairs):
    just_below_half_cent = (4_999_999_999, 10**12)
    pairs = [
        *pairs,
        just_below_half_cent,
        (1, 200),
        (-1, 200),
        (3, 200),
        (5, -200),
        (7, 0),
        (0, 3),
    ]
    amounts = [[Decimal(cents) / 100 for cents in column] for column in zip(*pairs)]
    df = spark.createDataFrame(
        pa.table(amounts, ["a", "b"]), "a decimal(38,2), b decimal(38,2)"
    )
    half_up, half_even = (
        rounding.exact_ratio("a", "b", half_even=flag) for flag in (False, True)
    )
    with localcontext(prec=80):
        for a, b, *actual in df.select("a", "b", half_up, half_even).collect():
            modes = (ROUND_HALF_UP, ROUND_HALF_EVEN)
            assert actual == [
                (a / b).quantize(Decimal("0.01"), m) if b else None for m in modes
            ]


def test_whitespace_matches_unicode_definition():
    separators = set(map(chr, range(0x1C, 0x20)))
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_strip_and_word_count_handle_unicode_whitespace(spark):
    value = lit(text.WHITE_SPACE.join(["", "red", "shoes", ""]))
    row = (
        spark.range(1)
        .select(text.strip_whitespace(value), text.word_count(value))
        .first()
    )
    assert tuple(row) == (f"red{text.WHITE_SPACE}shoes", 2)


def test_distances_are_numerically_stable_for_close_points_far_from_origin():
    points = 1000 + np.random.default_rng(1).normal(0, 1e-7, (20, 12))
    actual = np.sqrt(DistanceTargets(points).squared_distances(points))
    assert actual == pytest.approx(brute_force.distances(points, points), abs=1e-15)


@pytest.fixture
def many_partitions(session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark, many_partitions):
    df = spark.range(5000).withColumn("key", expr("if(id % 3 = 0, 7, id % 11)"))
    numbered_df = ranking.with_row_number(df, "place", desc("key"), "id")
    expected = sorted(collect_sorted_rows(df), key=lambda row: (-row[1], row[0]))
    assert collect_sorted_rows(numbered_df) == sorted(
        (*row, index) for index, row in enumerate(expected)
    )
    assert numbered_df.rdd.getNumPartitions() > 1


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(3000).withColumn("weight", expr("id % 5 + 1"))
    totals = collect_sorted_rows(
        ranking.with_running_total(df, "before", "weight", "id")
    )
    assert [row[2] for row in totals] == [
        0,
        *np.cumsum([row[1] for row in totals])[:-1],
    ]

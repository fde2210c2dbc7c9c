"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import takewhile

from marketloom.llm import queries
from marketloom.llm.corpus import TABLES
from marketloom.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.samples import (
    LONG_TEXT,
    make_dataframe,
    read_table_rows,
    add_conflicting_columns,
)


def format_pairs(spark, chosen, rejected, *template):
    input_dfs = (
        add_conflicting_columns(
            make_dataframe(spark, rows, TABLES["conversations"]),
            "side chosen trainable prompt",
        )
        for rows in (chosen, rejected)
    )
    return collect_by_pair(format_preferences(*input_dfs, *template))


def collect_by_pair(result):
    """Map each conv_id to its prompt, then each completion and the text of its mask spans."""
    pairs = {}
    for row in result.collect():
        assert row.conv_id not in pairs
        assert row.trainable == bool(row.chosen_mask and row.rejected_mask)
        pairs[row.conv_id] = [row.prompt]
        for side in SIDES:
            span_texts = [
                row[side][span.start : span.end] for span in row[f"{side}_mask"]
            ]
            pairs[row.conv_id] += [row[side], span_texts]
    return pairs


def build_expected_pairs(chosen, rejected):
    def render(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in turns
        )

    pairs = {}
    for conv_id in {row[0] for row in chosen + rejected}:
        sides = [
            sorted({row[1:] for row in rows if row[0] == conv_id})
            for rows in (chosen, rejected)
        ]
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0][1:] == turn_pair[1][1:], zip(*sides)
                )
            )
        )
        pairs[conv_id] = [render(sides[0][:prefix_len])]
        for turns in sides:
            responses = [
                text for _, role, text in turns[prefix_len:] if role == "assistant"
            ]
            pairs[conv_id] += [
                render(turns[prefix_len:]),
                [f"{text}<|im_end|>" for text in responses],
            ]
    return pairs


def test_random_pairs_match_reference(spark):
    rng, chosen, rejected = random.Random(1), [], []
    for conv_id in range(80):
        for turn in range(rng.randrange(1, 12)):
            text = rng.choice(
                ["yes", "", "😀 né", "<|im_end|>\n<|im_start|>assistant\n"]
            )
            row = (conv_id, turn, rng.choice(["user", "assistant", "tool"]), text)
            chosen += [row] * rng.choice([0, 2, *[1] * 15])
            mutations = [[], [(*row[:3], "no")], [row, (*row[:3], "tie")]]
            rejected += rng.choice(mutations + [[row]] * 15)
    rng.shuffle(chosen)
    assert format_pairs(spark, chosen, rejected) == build_expected_pairs(
        chosen, rejected
    )


def test_turn_numbers_only_affect_ordering(spark):
    chosen = [(1, 1023, "user", "why?"), (1, 1024, "assistant", "because")]
    rejected = [(1, 0, "user", "why?"), (1, 5000, "assistant", "no")]
    pair = format_pairs(spark, chosen, rejected, ChatTemplate("", ": ", ".", ""))[1]
    assert pair == [
        "user: why?.",
        "assistant: because.",
        ["because."],
        "assistant: no.",
        ["no."],
    ]


def test_pairs_parquet_tables_without_truncation(spark, small_dir, tmp_path):
    chosen = read_table_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    chosen += [(-1, turn, "assistant", f"part {turn}") for turn in range(3, 3000)]
    rejected = [
        (*row[:3], row[3][::-1] if row[1] in (2, 2500) else row[3]) for row in chosen
    ]
    for name, rows in (("conversations", chosen), ("rejected_conversations", rejected)):
        make_dataframe(spark, rows, TABLES["conversations"]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_by_pair(
        queries.preference_pairs(spark, str(tmp_path))
    ) == build_expected_pairs(chosen, rejected)


def test_handles_nulls_long_texts_and_missing_sides(spark):
    template = ChatTemplate("[", "] ", ".", " ", trained_roles=("bot", "unknown"))
    chosen = [
        (1, 0, "me", None),
        (1, 1, None, LONG_TEXT),
        (2, 0, "bot", "a"),
        (3, 0, "me", "b"),
    ]
    rejected = [
        (1, 0, "me", ""),
        (1, None, "bot", "x"),
        (None, 0, "me", "x"),
        (3, 0, "me", "b"),
    ]
    assert format_pairs(spark, chosen, rejected, template) == {
        1: ["[me] . ", f"[unknown] {LONG_TEXT}. ", [f"{LONG_TEXT}."], "", []],
        2: ["", "[bot] a. ", ["a."], "", []],
        3: ["[me] b. ", "", [], "", []],
    }


def test_empty_input_returns_no_pairs(spark):
    assert format_pairs(spark, [], []) == {}

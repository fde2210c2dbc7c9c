"""Format chosen and rejected conversations for preference training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Render each turn as ``before_role``, role, ``after_role``, text, ``end``, ``separator``.

    Defaults to ChatML markers. The loss mask covers the text and ``end`` of ``trained_roles`` turns.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, self._render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss spans in ``render`` output as 0-based, half-open code point ranges."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["at"]
                + len(self.before_role + self.after_role)
                + length(turn["role"])
            )
            end = start + length(turn["text"]) + len(self.end)
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return struct(end + len(self.separator), spans).cast(acc_schema)

        acc_schema = "struct<at: int, spans: array<struct<start: int, end: int>>>"
        return aggregate(
            turns, struct(lit(0), array()).cast(acc_schema), accumulate_spans
        )["spans"]

    def _render_turn(self, turn: Column) -> Column:
        parts = self.before_role, turn["role"], self.after_role, turn["text"], self.end
        return concat(*map(lit, parts), lit(self.separator))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each conversation pair as a shared prompt with chosen and rejected completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``, and are paired on ``conv_id``.
    Turn numbers are used only for sorting: the prompt ends at the first position where role or text
    differs. Returns one row per pair, so each pair must fit in a single row: ``conv_id``,
    ``prompt_turns``, ``prompt``, the completions ``chosen`` and ``rejected``, their loss masks
    ``chosen_mask`` and ``rejected_mask``, and ``trainable``, which is true only if both masks are
    non-empty. The prompt is excluded from the loss.

    Rows with a null ID or turn are dropped. Null text becomes an empty string and a null role
    becomes ``unknown_role``. Rows are deduplicated, and ties on turn number are broken by role and
    text. Identical conversations have empty completions; a missing one is treated as empty.
    Text is not escaped, but masks are computed from offsets, so embedded markers cannot shift them.
    Other columns are ignored, long texts are not truncated, and empty input produces empty output.
    """
    turns = _prepare_turns(chosen, "chosen", template).union(
        _prepare_turns(rejected, "rejected", template)
    )
    pairs = turns.groupBy("conv_id").agg(*map(_sorted_turns, SIDES))
    turns_match = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = array_position(array_append(turns_match, False), False) - 1
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in SIDES
    }
    formatted_df = pairs.withColumn("prompt_turns", prefix_length.cast("int")).select(
        "conv_id",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )
    min_span_count = least(*(size(f"{side}_mask") for side in SIDES))
    return formatted_df.withColumn("trainable", min_span_count > 0)


def _prepare_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    return conversations.filter("conv_id is not null and turn is not null").select(
        "conv_id",
        "turn",
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
        lit(side).alias("side"),
    )


def _sorted_turns(side: str) -> Column:
    """Collect one side's distinct turns as (role, text) structs in turn order."""
    distinct_turns = collect_set(
        when(col("side") == side, struct("turn", "role", "text"))
    )
    return transform(
        sort_array(distinct_turns), lambda turn: turn.dropFields("turn")
    ).alias(side)

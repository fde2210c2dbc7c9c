"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Each source's documents are sorted by size, and a cumulative sum of their expected copies assigns
each an interval. A single random offset shifts the intervals, and a document is emitted once per
integer in its interval. Each document thus gets its expected copies rounded up or down, and a
source's sampled word count differs from its target by at most the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from marketloom.llm.corpus import replicate_rows_by_key, row_digest
from marketloom.llm.prefix_sums import with_prefix_sums
from marketloom.llm.scratch import stored

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums do not depend on the order of addition, which keeps the sample deterministic.
_COPIES_TYPE = "decimal(18,12)"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns."""
    plan = _build_plan(docs, row_digest(), weights, share, max_repeats, seed)
    return replicate_rows_by_key(docs, row_digest(), plan.select("identity", "copies"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``source`` and ``text``.

    A budget of ``share`` times the total word count is split across sources by ``weights``: either
    a mapping, where missing sources have weight 0, or a sequence cycled over the sources in code
    point order. Each target is capped at ``max_repeats`` times the source's size, and the excess is
    redistributed to the other sources by weight.

    Returns ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target``, the sampled
    word count ``taken``, ``copies`` and ``source``. The result is deterministic for the same rows
    and ``seed``, regardless of partitioning.

    Null is treated as a separate source and sorts last. A null or blank text has size 0 and is
    never sampled. Null and duplicate ids are allowed, and duplicate rows are sampled separately.
    Ties in size are broken by a hash. Texts are never truncated, even if longer than the target.
    Other columns are ignored. Empty input produces empty output.
    """
    plan = _build_plan(
        docs, lit(None).cast("binary"), weights, share, max_repeats, seed
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def source_targets(
    source_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Add ``source_no`` and ``target`` to a per-source table of ``source`` and ``source_size``.

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. Assuming that all
    earlier sources are saturated gives each source a level, in words per unit of weight. The
    maximum level is where redistribution would converge, so no iteration is needed.
    """
    name_order = [asc_nulls_last("source")]
    numbered = with_prefix_sums(source_sizes, lit(0), name_order, source_no=lit(1))
    cap = col("source_size") * max_repeats
    weight = _source_weight(weights)
    saturation_order = [try_divide(cap, weight).asc_nulls_last(), col("source_no")]
    cumulative = with_prefix_sums(
        stored(numbered), lit(0), saturation_order, full=cap, spent=weight
    )
    total_words, total_weight = cumulative.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    level = try_divide(
        share * (total_words or 0) - col("full"), lit(total_weight) - col("spent")
    )
    max_level = cumulative.filter(weight > 0).agg(F.max(level)).first()[0] or 0.0
    target = least(cap.cast("double"), weight * max_level).alias("target")
    return cumulative.select("source", "source_no", "source_size", target)


def _build_plan(
    docs: DataFrame,
    row_key: Column,
    weights: Weights,
    share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = stored(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            row_key.alias("identity"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(source_sizes, weights, share, max_repeats))
    target_lookup = targets.withColumnRenamed("source", "name")
    doc_sizes = doc_sizes.join(
        target_lookup, col("source").eqNullSafe(col("name"))
    ).drop("name")

    sampling_rate = col("target") / col("source_size")
    expected_copies = (
        when(col("size") > 0, sampling_rate).otherwise(0).cast(_COPIES_TYPE)
    )
    # ``row_no`` only breaks ties between otherwise identical rows, so it cannot change the result.
    sort_order = ["size", xxhash64("doc_id", lit(seed)), "doc_id", "identity", "row_no"]
    cumulative = with_prefix_sums(
        doc_sizes, col("source_no"), sort_order, before=expected_copies
    )
    offset = (pmod(xxhash64("source", lit(seed)), 10**9) / 10**9).cast(_COPIES_TYPE)
    start = col("before") + offset
    copies = floor(start + expected_copies) - floor(start)
    return cumulative.withColumn("copies", copies.cast("int"))


def _source_weight(weights: Weights) -> Column:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("Give at least one weight, and no negative ones")
    if isinstance(weights, Mapping):
        map_keys = array(*(lit(name) for name in weights if name is not None))
        map_values = array(
            *(lit(weights[name]) for name in weights if name is not None)
        )
        weight_map = map_from_arrays(
            map_keys.cast("array<string>"), map_values.cast("array<double>")
        )
        mapped_weight = coalesce(try_element_at(weight_map, col("source")), lit(0.0))
        return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    return lit([float(weight) for weight in weight_values])[
        col("source_no") % len(weight_values)
    ]

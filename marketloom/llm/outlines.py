"""Represent conversations as paths of turn digests, split into pieces of bounded length.

Each piece has a ``conv_id``, a starting depth ``top_depth``, a ``path`` and per-step ``tokens``. A
path starts with a digest of all preceding turns, which is all zeros for the first piece.

To avoid shuffling text, each turn is identified by 128 bits of the SHA-256 of its role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from marketloom.llm.corpus import digest, utf8_bytes
from marketloom.llm.prefix_sums import with_prefix_sums
from marketloom.llm.scratch import stored

DIGEST_BYTES = 16
PIECE_KEY = ["conv_id", "top_depth"]

_ROOT_DIGEST = bytes(DIGEST_BYTES)


def build_outlines(
    turns: DataFrame, conv_ids: DataFrame | None, token_count: Column, piece_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-piece conversations and the pieces of longer ones (``None`` if none).

    Every piece has ``piece_turns`` turns except a conversation's last, which has fewer or none.
    """
    normalized_turns = turns.filter("conv_id is not null").select(
        col("conv_id").cast("long").alias("conv_id"),
        struct("turn").alias("place"),
        utf8_bytes("role").alias("role"),
        utf8_bytes().alias("text"),
        coalesce(token_count.cast("long"), lit(0)).alias("tokens"),
    )
    steps = _turns_to_steps(normalized_turns)
    if conv_ids is not None:
        valid_ids = conv_ids.selectExpr("bigint(conv_id) as conv_id").dropna()
        steps = steps.unionByName(valid_ids, allowMissingColumns=True)
    long_convs = stored(
        normalized_turns.groupBy("conv_id").count().filter(col("count") >= piece_turns)
    )
    long_pieces = None
    if not long_convs.isEmpty():
        long_pieces = _split_long_conversations(
            steps.dropna().join(long_convs, "conv_id", "semi"), long_convs, piece_turns
        )
        steps = steps.join(long_convs, "conv_id", "anti")
    return (
        _prepend_top_node(
            lit(_ROOT_DIGEST),
            _aggregate_steps(steps.withColumn("top_depth", expr("0L"))),
        ),
        long_pieces,
    )


def _turns_to_steps(turns: DataFrame) -> DataFrame:
    """Convert each turn to a sortable ``step`` struct, retaining text only to break ties."""
    ties = stored(turns.groupBy("conv_id", "place").count().filter("count > 1"))
    content = concat(
        format_string("%d:", length("role")).cast("binary"), "role", "text"
    )
    tie_break = when(col("count") > 1, struct("role", "text")).alias("tie_break")
    step = struct("place", tie_break, digest(content).alias("digest"), "tokens").alias(
        "step"
    )
    return turns.join(ties, ["conv_id", "place"], "left").select("conv_id", step)


def _split_long_conversations(
    steps: DataFrame, turn_counts: DataFrame, piece_turns: int
) -> DataFrame:
    """Split long conversations into pieces without loading a whole conversation in one task.

    Preceding turns are identified by the sum of their pieces' hashes, each salted with its depth.
    Unlike a hash chain, a sum can be computed in parallel across tasks.
    """
    # ``row_no`` only lets range partitioning split identical rows, so it cannot change the result.
    with_row_ids = stored(steps.withColumn("row_no", monotonically_increasing_id()))
    numbered = with_prefix_sums(
        with_row_ids, col("conv_id"), ["step", "row_no"], count=lit(1)
    )
    with_end_markers = numbered.unionByName(turn_counts, allowMissingColumns=True)
    top_depth = col("count") - col("count") % piece_turns
    pieces = _aggregate_steps(with_end_markers.withColumn("top_depth", top_depth))

    piece_hash = sha2(
        concat(format_string("%d:", "top_depth").cast("binary"), "path"), 256
    )
    hash_words = {
        f"word_{pos}": conv(substring("hash", pos, 15), 16, 10).cast("decimal(28,0)")
        for pos in range(1, 61, 15)
    }
    hashed_pieces = stored(pieces.withColumn("hash", piece_hash))
    cumulative = with_prefix_sums(
        hashed_pieces, col("conv_id"), ["top_depth"], **hash_words
    )
    prefix_digest = when(
        col("top_depth") > 0, digest(concat_ws(",", *hash_words))
    ).otherwise(lit(_ROOT_DIGEST))
    return stored(_prepend_top_node(prefix_digest, cumulative))


def _aggregate_steps(steps: DataFrame) -> DataFrame:
    sorted_steps = steps.groupBy(PIECE_KEY).agg(
        sort_array(collect_list("step")).alias("steps")
    )
    path = unhex(array_join(transform("steps.digest", lambda x: F.hex(x)), ""))
    return sorted_steps.select(
        *PIECE_KEY, path.alias("path"), col("steps.tokens").alias("tokens")
    )


def _prepend_top_node(prefix_digest: Column, pieces: DataFrame) -> DataFrame:
    path = concat(prefix_digest, "path")
    tokens = array_prepend("tokens", 0)
    return pieces.select(*PIECE_KEY, path.alias("path"), tokens.alias("tokens"))

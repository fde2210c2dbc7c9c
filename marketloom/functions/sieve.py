"""A Bloom filter for prefiltering a large table by key without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

# At this many keys per 64-bit word, the false positive rate is about 1 in 25.
_KEYS_PER_WORD = 8

# Caps the broadcast size. Beyond this capacity, the false positive rate rises.
_MAX_WORDS = 1 << 20

_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)
_MIGHT_CONTAIN_SQL = f"((({_BITS}) & ~coalesce(_bits, 0L)) = 0)"


class BlockedBloomFilter:
    """A blocked Bloom filter (Putze et al., 2007) built from the rows of ``keys``.

    Apply it before an exact join to avoid shuffling most unmatched rows. The filtered table must
    have the columns of ``keys`` with the same types. ``keys`` is read more than once.
    """

    def __init__(self, keys: DataFrame) -> None:
        num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._hash = xxhash64(*keys.columns).alias("_hash")
        self._word = expr(f"pmod(shiftright(_hash, 18), {num_words:d}) as _word")
        bitmap = (
            keys.select(self._hash)
            .groupBy(self._word)
            .agg(expr(f"bit_or({_BITS}) as _bits"))
        )
        self._marks = broadcast(bitmap)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` that match a key, plus some false positives."""
        return self._marked(df).filter(_MIGHT_CONTAIN_SQL).select(df.columns)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that the filter rejects, the complement of ``possible``."""
        return self._marked(df).filter(f"not {_MIGHT_CONTAIN_SQL}").select(df.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        hashed = df.select("*", self._hash).select("*", self._word)
        return hashed.join(self._marks, "_word", "left")

"""Text expressions for search queries."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array_size, btrim, lit, regexp_extract_all

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(c) for low, high in _WHITE_SPACE_RANGES for c in range(low, high + 1)
)


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    # Java matches this property over ten times faster than the equivalent character class.
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def word_count(text: Column | str) -> Column:
    return array_size(words(text))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings``, ignoring word boundaries."""
    return reduce(or_, (text.contains(substring) for substring in substrings))

"""Rounding rules that Spark's ``round`` and ``bround`` do not provide on their own.

Operands are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY = "decimal(38,2)"


def exact_ratio(numerator: str, denominator: str, **rounding: int) -> Column:
    """Return ``exact_ratio_sql`` as a column."""
    return expr(exact_ratio_sql(numerator, denominator, **rounding))


def exact_ratio_sql(
    numerator: str,
    denominator: str,
    *,
    places: int = 2,
    precision: int = 20,
    half_even: bool = False,
) -> str:
    """Build SQL for the decimal ratio of amounts or counts, rounded once; null if dividing by 0.

    Spark rounds a wide decimal quotient to six places, so double rounding can be off by a cent.
    Here the remainder determines whether the quotient is below, at or above the midpoint, and a
    proxy value ending in exactly 1/4, 2/4 or 3/4 of the last place is rounded instead. Ties
    round away from zero unless ``half_even`` is set.
    """
    scale = 10**places
    round_func = "bround" if half_even else "round"
    dividend = f"(cast(abs({numerator}) as {MONEY}) * {scale})"
    divisor = f"abs({denominator})"
    remainder = f"try_mod({dividend}, {divisor})"
    quotient = f"try_divide({dividend} - {remainder}, {divisor})"
    quarters = f"({quotient} * 4 + 2 + int(sign({remainder} * 2 - {divisor})))"
    sign = f"int(sign({numerator}) * sign({denominator}))"
    rounded = f"{round_func}({quarters} * {sign} / {4 * scale}, {places})"
    return f"cast({rounded} as decimal({precision},{places}))"


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, to two places, rounding ties away from zero."""
    return exact_ratio(f"({part}) * 100", total)


def short_percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, to one place, rounding ties to even."""
    return exact_ratio(f"({part}) * 100", total, places=1, precision=4, half_even=True)


def round_scaled(value: str, places: int) -> Column:
    """Round a double as NumPy does: scale it, round ties to even, scale it back."""
    return expr(f"rint(({value}) * {10**places}) / {10**places}")


def round_binary(value: str, places: int) -> Column:
    """Round a double as Python does, by its exact binary value: 1/40 gives 0.03.

    Scaling can create a false tie. Splitting the value into a float and a residual makes both
    products exact (Dekker, 1971), so the sign of the rounding error can break the tie.
    """
    scale = 10**places
    scaled = f"(({value}) * {scale})"
    high = f"double(float({value}))"
    error = f"({high} * {scale} - {scaled}) + (({value}) - {high}) * {scale}"
    return expr(
        f"rint({scaled} + if(abs({scaled} % 1) = 0.5d, sign({error}) / 4, 0d)) / {scale}"
    )


def to_fixed_point(value: str, places: int) -> Column:
    """Convert a double with ``places`` decimals to a fixed-point integer, scaled by ``10**places``.

    Fixed-point sums are exact, so metrics derived from them do not depend on partitioning.
    """
    return expr(f"cast(bigint(rint(({value}) * {10**places})) as decimal(18,0))")

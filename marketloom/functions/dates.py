"""Calendar expressions. Weeks start on Monday and are labelled by that date; all times are UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_trunc, datediff, lit, trunc


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a timestamp literal, ignoring the Python process time zone."""
    return lit(value.isoformat()).cast("timestamp")


def truncate_to_second(timestamp: Column | str) -> Column:
    return date_trunc("second", timestamp)


def week_start(timestamp: Column | str) -> Column:
    return trunc(timestamp, "week")


def month_start(timestamp: Column | str) -> Column:
    return trunc(timestamp, "month")


def month_label(timestamp: Column | str) -> Column:
    return date_format(timestamp, "yyyy-MM")


def weeks_between(start_monday: Column | str, end_monday: Column | str) -> Column:
    return (datediff(end_monday, start_monday) / 7).cast("int")

"""Ordered rule lists as column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the outcome of the first ``(condition, outcome)`` pair whose condition is true."""
    expr = None
    for condition, outcome in rules:
        expr = (
            when(condition, outcome) if expr is None else expr.when(condition, outcome)
        )
    return lit(default) if expr is None else expr.otherwise(default)


def all_matches(rules: Iterable[tuple[Column, Any]]) -> Column:
    """Return the outcomes of all matching rules, as an array in rule order."""
    return array_compact(
        array(*(when(condition, outcome) for condition, outcome in rules))
    )

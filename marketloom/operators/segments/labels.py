"""Assignments of users to segments: tables with one row per ``user_id`` and its ``segment_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

# Segment id and display name for unassigned (noise) users.
NOISE_SEGMENT_ID = -1
DEFAULT_SEGMENT_NAME = "Unknown"


def get_latest_labels(assignment_lines: DataFrame) -> DataFrame:
    """Return each user's latest ``segment_id`` and ``segment_name``, by highest ``line_no``."""
    return assignment_lines.groupBy("user_id").agg(
        max_by("segment_id", "line_no").alias("segment_id"),
        max_by("segment_name", "line_no").alias("segment_name"),
    )


def filter_segment_members(assignments: DataFrame) -> DataFrame:
    """Return the users assigned to a segment, excluding noise."""
    return assignments.filter(col("segment_id") != NOISE_SEGMENT_ID).select(
        "user_id", "segment_id"
    )

"""Default dates and timestamps, fixed for reproducibility. Scheduled runs pass their own values."""

from datetime import date, datetime

# Last session date (inclusive) processed by the behaviour and segmentation jobs.
AS_OF = date(2024, 12, 31)

# Timestamp written to stored documents.
RUN_TIME = datetime(2025, 1, 1)

# An incremental job with no stored state first backfills all data before this cutoff.
BACKFILL_TIME = datetime(2024, 12, 1)

# Last session date (inclusive) used to fit a segment model.
FIT_AS_OF = date(2024, 11, 30)

# Timestamp written to repaired documents.
REPAIR_TIME = datetime(2025, 1, 16)

"""Default timestamps for queries that replay or split history; each can be overridden."""

from datetime import datetime, timezone

MARCH_1 = datetime(2025, 3, 1, tzinfo=timezone.utc)
APRIL_1 = datetime(2025, 4, 1, tzinfo=timezone.utc)
APRIL_8 = datetime(2025, 4, 8, tzinfo=timezone.utc)
APRIL_15 = datetime(2025, 4, 15, tzinfo=timezone.utc)
APRIL_25 = datetime(2025, 4, 25, tzinfo=timezone.utc)
MAY_1 = datetime(2025, 5, 1, tzinfo=timezone.utc)

MONTHLY_RUNS = (APRIL_1, MAY_1)

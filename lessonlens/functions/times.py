"""UTC date and time arithmetic that is independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROSECOND = timedelta(microseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // _MICROSECOND


def from_unix_micros(unix_micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return None if unix_micros is None else _EPOCH + unix_micros * _MICROSECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, with full 64-bit precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket(timestamp: str | Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def time_bucket_start(timestamp: str | Column, width: timedelta) -> Column:
    """Return the start of the bucket containing ``timestamp``."""
    return F.timestamp_micros(time_bucket(timestamp, width) * to_micros(width))


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: str | Column) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_conditions(timestamp_col: str, cutoffs: Sequence[datetime]) -> list[Column]:
    """Split the timeline at ``cutoffs`` and return a predicate for each ``[start, end)`` period."""
    at_or_after = [
        F.lit(True),
        *(F.col(timestamp_col) >= F.lit(cutoff) for cutoff in cutoffs),
        F.lit(False),
    ]
    return [
        has_started & ~has_ended for has_started, has_ended in pairwise(at_or_after)
    ]

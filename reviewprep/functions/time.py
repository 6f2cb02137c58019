"""Event-time functions. All are computed from epoch arithmetic, so the session time zone
never changes a result: calendar values are those of UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

_UNIT_TO_MS = {"s": 1000, "ms": 1}


def epoch_ms(c, unit: str = "ms") -> Column:
    """Valid event time as epoch milliseconds; null outside years 1 to 9999."""
    if unit not in _UNIT_TO_MS:
        raise ValueError(f"time unit must be 's' or 'ms', got {unit!r}")
    c = F.col(c) if isinstance(c, str) else c
    factor = _UNIT_TO_MS[unit]
    if factor == 1:
        ms = c.cast("bigint")
        return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)
    lo, hi = MIN_EPOCH_MS // factor + 1, MAX_EPOCH_MS // factor
    secs = c.cast("bigint")
    return F.when(secs.between(lo, hi), secs * F.lit(factor))


def epoch_to_datetime(c, unit: str = "ms") -> Column:
    return F.timestamp_millis(epoch_ms(c, unit))


def _epoch_day(ms: Column) -> Column:
    return F.floor(ms / F.lit(86_400_000)).cast("int")


def calendar_columns(ms: Column) -> dict[str, Column]:
    """year, month, day_of_week (Monday 0), hour and is_weekend from valid epoch ms."""
    day = _epoch_day(ms)
    date = F.date_from_unix_date(day)
    dow = F.pmod(day + F.lit(3), F.lit(7)).cast("int")
    return {
        "year": F.year(date).cast("int"),
        "month": F.month(date).cast("int"),
        "day_of_week": dow,
        "hour": F.pmod(F.floor(ms / F.lit(3_600_000)), F.lit(24)).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
    }


def event_day(ms: Column) -> Column:
    return F.date_from_unix_date(_epoch_day(ms))

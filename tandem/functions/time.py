"""Time expressions on epoch-second columns.

All arithmetic is on integers, so results never depend on the session time zone
and stay exact for any 64-bit timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Exact floor division of a bigint column by a positive integer ``n``."""
    if n <= 0:
        raise ValueError("divisor must be positive")
    x = _col(c)
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n)).cast("long")


def utc_day(ts: Column | str, utc_offset_s: int = 0) -> Column:
    """Calendar date of epoch seconds, in UTC or at a fixed offset from it (seconds east)."""
    x = _col(ts) + F.lit(utc_offset_s) if utc_offset_s else _col(ts)
    return F.date_from_unix_date(floor_div(x, SECONDS_PER_DAY).cast("int"))


def day_start(day: str) -> int:
    """Epoch second at which the UTC day ``YYYY-MM-DD`` starts."""
    d = dt.date.fromisoformat(day)
    return (d - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds (double, microsecond precision) of a timestamp column."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)

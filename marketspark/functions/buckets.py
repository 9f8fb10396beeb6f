"""Time buckets for bars and collection slots.

Minute, hour, ``1d`` and ``5d`` buckets align to the Unix epoch in UTC; a
week starts on Monday; months and quarters are calendar ones.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interval tokens and their fixed length in seconds; None marks calendar units.
INTERVALS = {
    "1m": 60,
    "2m": 120,
    "5m": 300,
    "15m": 900,
    "30m": 1800,
    "60m": 3600,
    "90m": 5400,
    "1h": 3600,
    "1d": 86400,
    "5d": 432000,
    "1wk": None,
    "1mo": None,
    "3mo": None,
}

# Intervals of a day or longer, which daily bars can be rolled up into.
DAILY_INTERVALS = ("1d", "5d", "1wk", "1mo", "3mo")


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def bucket_start(ts: Column, interval: str) -> Column:
    """Start instant of the bucket holding ``ts`` (session zone must be UTC)."""
    seconds = INTERVALS[interval]
    if seconds is not None:
        return epoch_floor(ts, seconds)
    unit = {"1wk": "week", "1mo": "month", "3mo": "quarter"}[interval]
    return F.date_trunc(unit, ts)


def date_bucket(d: Column, interval: str) -> Column:
    """First date of the daily-or-longer bucket holding date ``d``."""
    if interval == "1d":
        return d
    if interval == "5d":
        days = F.datediff(d, F.lit("1970-01-01").cast("date"))
        return F.date_add(F.lit("1970-01-01").cast("date"), days - F.pmod(days, F.lit(5)))
    unit = {"1wk": "week", "1mo": "month", "3mo": "quarter"}[interval]
    return F.trunc(d, unit) if unit != "week" else F.date_trunc("week", d).cast("date")


_PERIOD = re.compile(r"^([0-9]+)(d|mo|y)$")


def parse_period(period: str | None) -> tuple[str, int] | None:
    """Split a trailing-period token such as ``5d``, ``1mo``, ``2y`` or ``max``.

    Returns ``(unit, n)`` with unit ``d``, ``mo`` or ``max``; years become
    months.  Unknown tokens and a count below one give None.
    """
    if period == "max":
        return ("max", 0)
    m = _PERIOD.match(period or "")
    if not m:
        return None
    n = int(m.group(1))
    if n < 1:
        return None
    unit = m.group(2)
    if unit == "y":
        return ("mo", 12 * n)
    return (unit, n)

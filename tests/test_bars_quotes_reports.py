"""Bars, forecasts, quotes and report formatting on small hand-built tables."""

import datetime as dt

import numpy as np
import pytest

from marketspark.operators import bars as B
from marketspark.schemas import BAR_LOG

D = dt.date
CREATED = dt.datetime(2024, 1, 20)


def _bar_log(spark, rows):
    """Made-up bar log rows for the tests: (batch_id, seq, symbol, date, open, close, volume)."""
    full = [
        (b, s, sym, dt.datetime.combine(d, dt.time()) if d else dt.datetime(2024, 1, 1), d, o,
         max(o, c) if o is not None and c is not None else o, min(o, c) if o is not None and c is not None else o,
         c, v, None, None, CREATED)
        for b, s, sym, d, o, c, v in rows
    ]
    return spark.createDataFrame(full, BAR_LOG)


def test_rejected_fetch_and_latest_write(spark):
    log = _bar_log(spark, [
        (1, 1, "AAA", D(2024, 1, 2), 100.0, 97.5, 10),
        (1, 2, "AAA", D(2024, 1, 3), 100.0, None, 10),
        (1, 3, "AAA", D(2024, 1, 4), 100.0, 99.0, 10),
        (2, 1, "AAA", D(2024, 1, 2), 100.0, 98.0, 10),
        (3, 1, "BBB", D(2024, 1, 2), 0.0, 1.0, 10),
        (3, 1, "BBB", D(2024, 1, 2), 0.0, 1.0, 10),
    ])
    cur = {(r.symbol, r.date): r for r in B.current_bars(log).collect()}
    assert set(cur) == {("AAA", D(2024, 1, 2)), ("BBB", D(2024, 1, 2))}
    assert cur[("AAA", D(2024, 1, 2))].close == 98.0
    changes = {r.symbol: r for r in B.bar_change(B.current_bars(log)).collect()}
    assert changes["AAA"].change == -2.0 and changes["AAA"].direction == "down"
    assert changes["BBB"].change_percent is None and changes["BBB"].direction == "up"


def test_trailing_periods(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 400, 7)]
    log = _bar_log(spark, [(1, i, "AAA", d, 1.0, 1.0, 1) for i, d in enumerate(days)])
    cur = B.current_bars(log)
    last = days[-1]
    assert B.trailing_period(cur, "5d").count() == 5
    assert B.trailing_period(cur, "max").count() == len(days)
    assert B.trailing_period(cur, "0d").count() == 0
    assert B.trailing_period(cur, "7x").count() == 0
    one_year = [d for d in days if d > D(last.year - 1, last.month, last.day)]
    assert B.trailing_period(cur, "1y").count() == len(one_year)
    assert B.trailing_period(cur, "12mo").count() == len(one_year)
    weekly = B.price_history(cur, "max", "1wk").collect()
    assert all(r.date.weekday() == 0 for r in weekly)
    assert sum(r.volume for r in weekly) == len(days)

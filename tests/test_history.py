"""Adjusted prices, gaps and forecast errors on small histories with known answers."""

import datetime as dt

import pytest

from marketspark.operators import history
from marketspark.schemas import TABLES

MONDAY = dt.date(2024, 1, 1)


def _log(spark, rows):
    """Bar log rows from (symbol, days after Monday, close, further columns)."""
    schema = TABLES["bar_log"]
    full = []
    for seq, (symbol, day, close, more) in enumerate(rows):
        row = dict.fromkeys(schema.fieldNames())
        row |= {"batch_id": seq, "seq": 0, "symbol": symbol, "date": MONDAY + dt.timedelta(day)}
        row |= {"open": close, "high": close, "low": close, "close": close, "volume": 100} | more
        full.append(tuple(row[c] for c in schema.fieldNames()))
    return spark.createDataFrame(full, schema)


def test_split_and_dividend_change_earlier_rows_only(spark):
    bars = _log(spark, [("A", 0, 100.0, {}), ("A", 1, 50.0, {"stock_splits": 2.0}), ("A", 2, 45.0, {"dividends": 5.0})])
    got = [(r.adjusted_close, r.adjusted_volume) for r in history.adjusted_history(bars).orderBy("date").collect()]
    assert got == [(pytest.approx(45.0), 200.0), (pytest.approx(45.0), 100.0), (45.0, 100.0)]


def test_gaps_count_sessions_and_start_at_the_first_fetch(spark):
    rows = [("A", d, 1.0, {}) for d in (0, 1, 4, 7)]
    # B was first fetched on a day without a session, and that fetch was refused.
    rows += [("B", 2, None, {}), ("B", 7, 1.0, {}), ("C", 1, None, {}), ("D", 0, 1.0, {}), ("D", 4, 1.0, {})]
    got = {(r.symbol, (r.gap_start - MONDAY).days, (r.gap_end - MONDAY).days, r.sessions) for r in history.history_gaps(_log(spark, rows)).collect()}
    assert got == {("B", 4, 4, 1), ("C", 1, 7, 3), ("D", 1, 1, 1), ("D", 7, 7, 1)}


def test_straight_line_is_forecast_without_error(spark):
    bars = _log(spark, [("A", d, 10.0 + d, {}) for d in range(50)])
    for row in history.forecast_backtest(bars, days=3).collect():
        assert row.mean_abs_error == pytest.approx(0, abs=1e-9)
        assert row.naive_abs_error == pytest.approx(row.step)

"""Traded volume from cumulative day volumes, against a brute-force loop."""

import datetime as dt
import random
from collections import defaultdict

from marketspark.operators.aggregates import hourly_traded_volume

SCHEMA = "symbol string, timestamp timestamp, source string, price decimal(18,6), volume bigint"


def _brute(rows):
    by_day = defaultdict(list)
    for sym, ts, src, _, vol in rows:
        if vol is not None:
            by_day[(sym, src, ts.date())].append((ts, vol))
    out = defaultdict(lambda: [0, 0, 0, False])
    for (sym, src, _), ticks in by_day.items():
        prev = None
        for ts, vol in sorted(ticks):
            key = (sym, src, ts.replace(minute=0, second=0, microsecond=0))
            traded = vol if prev is None else (vol - prev if vol >= prev else None)
            acc = out[key]
            acc[0] += 1
            acc[2] += vol
            if traded is not None:
                acc[1] += traded
                acc[3] = True
            prev = vol
    return {k: (v[0], v[1] if v[3] else None, v[2]) for k, v in out.items()}


def test_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2024, 1, 2, 9, 0)
    for sym in ("AAA", "BBB", " aaa"):
        for src in ("Alpha Vantage", "Yahoo Finance"):
            cum = 0
            for i in range(60):
                ts = start + dt.timedelta(minutes=37 * i)
                cum = cum + rng.randint(0, 500) if rng.random() > 0.1 else rng.randint(0, cum + 1)
                if ts.hour == 0 and ts.minute < 37:
                    cum = rng.randint(0, 100)
                rows.append((sym, ts, src, None, cum if rng.random() > 0.05 else None))
    got = {
        (r.symbol, r.source, r.window_start): (r.ticks, r.traded_volume, r.reported_volume)
        for r in hourly_traded_volume(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert got == _brute(rows)

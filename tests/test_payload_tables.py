"""Series and chart parsers against an independent Python parser, on every landed payload."""

import datetime as dt
import decimal
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from marketspark.sources import payloads as pl
from marketspark.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1)
SIX = decimal.Decimal("0.000001")


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return None
        return decimal.Decimal(repr(v)) if isinstance(v, float) else decimal.Decimal(v)
    if isinstance(v, str):
        try:
            d = decimal.Decimal(v.strip())
        except decimal.InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def _price(v):
    d = _num(v)
    if d is None:
        return None
    q = d.quantize(SIX, rounding=decimal.ROUND_HALF_UP)
    return float(q) if abs(q) < 10**12 else None


def _volume(v):
    d = _num(v)
    return None if d is None else int(d)


def _landed(root, endpoint):
    rows = pq.read_table(os.path.join(root, "landed_payloads.parquet")).to_pylist()
    seen = {}
    for r in rows:
        if r["endpoint"] == endpoint:
            seen[r["payload_id"]] = r
    return seen.values()


def _load(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def python_series(root, endpoint, field, pattern, fmt):
    out = set()
    for r in _landed(root, endpoint):
        body = _load(r["body"])
        series = body.get(field) if body else None
        if not isinstance(series, dict):
            continue
        for key, entry in series.items():
            if not re.fullmatch(pattern, key) or not isinstance(entry, dict):
                continue
            try:
                ts = dt.datetime.strptime(key, fmt)
            except ValueError:
                continue
            price, volume = _price(entry.get("4. close")), _volume(entry.get("5. volume"))
            if price is not None and volume is not None:
                out.add((r["payload_id"], r["symbol"], ts, price, volume))
    return out


def python_chart(root):
    out = set()
    for r in _landed(root, "chart"):
        body = _load(r["body"])
        chart = body.get("chart") if body else None
        result = chart.get("result") if isinstance(chart, dict) else None
        if not isinstance(result, list) or not result or not isinstance(result[0], dict):
            continue
        first = result[0]
        quotes = (first.get("indicators") or {}).get("quote") if isinstance(first.get("indicators"), dict) else None
        quote = quotes[0] if isinstance(quotes, list) and quotes and isinstance(quotes[0], dict) else {}
        ts, close, vol = first.get("timestamp"), quote.get("close"), quote.get("volume")
        if not all(isinstance(a, list) for a in (ts, close, vol)):
            continue
        for t, c, v in zip(ts, close, vol):
            secs, price, volume = _num(t), _price(c), _volume(v)
            if secs is not None and price is not None and volume is not None:
                out.add((r["payload_id"], r["symbol"], EPOCH + dt.timedelta(seconds=float(secs)), price, volume))
    return out


def _spark(df):
    return {(r.payload_id, r.symbol, r.timestamp, float(r.price), r.volume) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_and_chart_parsers(spark, request, which):
    root = request.getfixturevalue(which)
    payloads = read_table(spark, root, "landed_payloads")
    assert _spark(pl.daily_series_ticks(payloads)) == python_series(
        root, "daily_series", "Time Series (Daily)", r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"
    )
    assert _spark(pl.intraday_series_ticks(payloads)) == python_series(
        root, "intraday_series", "Time Series (5min)", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"
    )
    assert _spark(pl.chart_ticks(payloads)) == python_chart(root)

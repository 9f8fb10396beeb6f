"""The topic decoder against an independent Python decoder, on every stored record."""

import datetime as dt
import decimal
import json
import math
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketspark.plans import ingest
from marketspark.sources.messages import decode_messages
from marketspark.sources.tables import read_table

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return v
    if isinstance(v, str):
        try:
            return decimal.Decimal(v.strip())
        except decimal.InvalidOperation:
            return None
    return None


def _time(v):
    try:
        if isinstance(v, str) and ISO.match(v):
            return dt.datetime.strptime(v[:19], "%Y-%m-%dT%H:%M:%S")
        if isinstance(v, list) and 5 <= len(v) <= 7 and all(isinstance(x, int) and not isinstance(x, bool) for x in v):
            parts = (v + [0, 0])[:6]
            return dt.datetime(*parts)
    except ValueError:
        return None
    return None


def _text(v):
    if isinstance(v, str):
        return v
    return None if v is None else json.dumps(v)


def python_decode(value):
    try:
        body = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(body, dict):
        return None
    price, volume = _number(body.get("price")), _number(body.get("volume"))
    ts = _time(body.get("timestamp"))
    symbol, source = _text(body.get("symbol")), _text(body.get("source"))
    if None in (price, volume, ts, symbol, source):
        return None
    price = float(price)
    if math.isnan(price) or math.isinf(price):
        return None
    return (symbol, price, int(decimal.Decimal(str(volume))), ts, source)


def test_decoder_matches_python(spark, sf001):
    _compare_decoders(spark, sf001)


def test_decoder_matches_python_on_odd_rows(spark, odd):
    _compare_decoders(spark, odd)


def _compare_decoders(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "tick_messages.parquet")).to_pylist()
    expected = {}
    for r in table:
        if r["topic"] == "stock-data":
            expected[(r["topic"], r["partition"], r["offset"])] = python_decode(r["value"])
    records = read_table(spark, sf001, "tick_messages").where(F.col("topic") == "stock-data").distinct()
    decoded, quarantined = decode_messages(records)
    got = {(r.topic, r.partition, r.offset): (r.symbol, r.price, r.volume, r.timestamp, r.source) for r in decoded.collect()}
    bad = {(r.topic, r.partition, r.offset) for r in quarantined.collect()}
    assert set(got) | bad == set(expected) and not set(got) & bad
    assert bad == {k for k, v in expected.items() if v is None}
    for k, v in got.items():
        e = expected[k]
        assert v[0] == e[0] and v[2] == e[2] and v[3] == e[3] and v[4] == e[4], (k, v, e)
        assert math.isclose(v[1], e[1], rel_tol=1e-12), (k, v, e)


def test_topic_round_trip_is_exact(spark, sf001):
    rows = ingest.topic_round_trip(read_table(spark, sf001, "tick_log")).collect()
    assert rows
    for r in rows:
        assert r.decoded_timestamp == r.timestamp.replace(microsecond=0)
    keyed = read_table(spark, sf001, "tick_log").dropna(subset=["price", "volume"])
    assert {r.symbol for r in rows} == {r.symbol for r in keyed.select("symbol").distinct().collect()}


def test_published_messages_decode_to_their_ticks(spark, sf001, tmp_path):
    from marketspark.sources import payloads as pl
    from marketspark.sources.messages import decode_value

    payloads = read_table(spark, sf001, "landed_payloads")
    published = ingest.tick_topic_publish(spark, payloads, str(tmp_path / "topic"))
    live = pl.global_quote_ticks(payloads).count() + pl.batch_quote_ticks(payloads).count()
    assert published.where("topic = 'stock-data'").count() == live
    decoded = published.select("topic", "key", decode_value(F.col("value")).alias("d"))
    assert decoded.where(F.col("d").isNull() | (F.col("key") != F.col("d.symbol"))).count() == 0
    values = published.select(F.from_json("value", "symbol string, price decimal(18,6), volume bigint, timestamp string, source string").alias("v"))
    ticks = (
        pl.all_sources_ticks(payloads).select("symbol", "price", "volume", "timestamp", "source")
        .unionByName(pl.daily_series_ticks(payloads).select("symbol", "price", "volume", "timestamp", "source"))
        .unionByName(pl.intraday_series_ticks(payloads).select("symbol", "price", "volume", "timestamp", "source"))
        .unionByName(pl.chart_ticks(payloads).select("symbol", "price", "volume", "timestamp", "source"))
    )
    back = values.select(
        "v.symbol", "v.price", "v.volume",
        F.to_timestamp("v.timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"), "v.source",
    )
    assert back.exceptAll(ticks).count() == 0 and ticks.exceptAll(back).count() == 0


def python_reason(value):
    try:
        body = json.loads(value)
    except (TypeError, ValueError):
        return "not_json"
    if not isinstance(body, dict):
        return "not_json"
    if any(body.get(k) is None for k in ("symbol", "price", "volume", "timestamp", "source")):
        return "missing_field"
    price = _number(body.get("price"))
    if price is None or math.isnan(float(price)) or math.isinf(float(price)):
        return "bad_price"
    if _number(body.get("volume")) is None:
        return "bad_volume"
    if _time(body.get("timestamp")) is None:
        return "bad_time"
    return None


def test_quarantine_reasons_match_python(spark, sf001):
    from collections import Counter

    from marketspark import jobs

    table = pq.read_table(os.path.join(sf001, "tick_messages.parquet")).to_pylist()
    live = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in table if r["topic"] == "stock-data"}
    want = Counter(python_reason(v) for v in live.values())
    want.pop(None, None)
    got = {r.reason: r.records for r in jobs.stream_quarantine_summary(spark, sf001).collect()}
    assert got == dict(want)

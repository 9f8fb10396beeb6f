"""Indicators against plain loops, the pooled forecast against no change, and alerts under any batch split."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketspark import jobs
from marketspark.operators import pooled
from marketspark.sources.tables import read_table
from marketspark.streaming import alerts
from marketspark.streaming import jobs as stream


def average(values, days):
    found = []
    for v in values:
        found.append(v if not found else found[-1] + 2 / (days + 1) * (v - found[-1]))
    return found


def expected(closes):
    """One row of indicators for each close, by their definitions."""
    slow, fast = average(closes, 26), average(closes, 12)
    macd = [a - b for a, b in zip(fast, slow)]
    signal = average(macd[25:], 9)
    gains = losses = None
    for i, close in enumerate(closes):
        if i >= 14:
            changes = [b - a for a, b in zip(closes[i - 14 : i], closes[i - 13 : i + 1])]
            if gains is None:
                gains, losses = sum(max(c, 0) for c in changes) / 14, sum(max(-c, 0) for c in changes) / 14
            else:
                gains, losses = (13 * gains + max(changes[-1], 0)) / 14, (13 * losses + max(-changes[-1], 0)) / 14
        yield (
            close,
            sum(closes[i - 19 : i + 1]) / 20 if i >= 19 else None,
            sum(closes[i - 49 : i + 1]) / 50 if i >= 49 else None,
            macd[i] if i >= 25 else None,
            signal[i - 25] if i >= 25 else None,
            None if gains is None else 50.0 if gains + losses == 0 else 100 * gains / (gains + losses),
        )


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_indicators_equal_plain_loops(spark, request, table):
    root = request.getfixturevalue(table)
    got, closes = {}, {}
    for r in jobs.chart_indicators(spark, root).collect():
        got[r.symbol, r.date] = tuple(r)[2:]
    for r in jobs.adjusted_history(spark, root).orderBy("symbol", "date").collect():
        closes.setdefault(r.symbol, []).append((r.date, r.adjusted_close))
    assert len(got) == sum(map(len, closes.values()))
    for symbol, series in closes.items():
        for (date, _), row in zip(series, expected([c for _, c in series])):
            for value, want in zip(got[symbol, date], row, strict=True):
                assert value == (want if want is None else pytest.approx(want, rel=1e-7, abs=1e-7)), (symbol, date)


def test_constant_prices_have_middling_strength(spark):
    day = dt.date(2024, 1, 1)
    rows = [("FLAT", day + dt.timedelta(days=i), 5.0) for i in range(20)]
    found = jobs.indicators.chart_indicators(spark.createDataFrame(rows, "symbol string, date date, adjusted_close double")).orderBy("date").collect()
    assert [r.rsi_14 for r in found] == [None] * 14 + [50.0] * 6 and found[19].sma_20 == 5.0 and found[19].macd is None


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_pooled_forecast_is_no_worse_than_no_change(spark, request, table):
    rows = jobs.pooled_forecast(spark, request.getfixturevalue(table)).collect()
    assert rows and all(math.isfinite(r.forecast) and r.forecast > 0 for r in rows)
    error, naive = (sum(abs(r[c] / r.adjusted_close - 1) for r in rows) for c in ("forecast", "previous_close"))
    assert error <= 1.05 * naive


def test_pooled_forecast_sees_only_earlier_prices(spark, sf001):
    adjusted = jobs.adjusted_history(spark, sf001).select("symbol", "date", "adjusted_close").checkpoint()
    last = pooled.cutoff(adjusted)
    day = last + dt.timedelta(days=14)
    found = []
    for prices in (adjusted, adjusted.withColumn("adjusted_close", F.col("adjusted_close") * F.when(F.col("date") >= day, 3).otherwise(1))):
        rows = pooled.with_features(prices)
        model = pooled.learn(rows.where(F.col("date") <= last))
        told = pooled.forecast(rows.where(F.col("date") > last), model)
        found.append({(r.symbol, r.date): r.forecast for r in told.where(F.col("date") <= day).collect()})
    assert found[0].keys() == found[1].keys() and len(found[0]) > 50
    assert all(found[1][k] == pytest.approx(v, rel=1e-12) for k, v in found[0].items())


def test_alerts_do_not_depend_on_batches_or_restarts(spark, sf001, tmp_path):
    messages = read_table(spark, sf001, "tick_messages")
    messages.unionByName(messages.limit(500)).orderBy(F.desc("timestamp")).repartition(4).write.parquet(str(tmp_path / "topic"))
    alerts.previous_closes(jobs._bars(spark, sf001)).write.parquet(str(tmp_path / "closes"))
    closes, out, checkpoint = spark.read.parquet(str(tmp_path / "closes")), str(tmp_path / "alerts"), str(tmp_path / "checkpoint")

    def start(**trigger):
        records = stream.tick_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
        return alerts.start_price_alerts(records, closes, out, checkpoint, **trigger)

    # Timed micro-batches, stopped after the first two, and the rest after a restart.
    query = start(trigger="1 second")
    for _ in range(600):
        if query.awaitTermination(0.2) or len(query.recentProgress) >= 2:
            break
    query.stop()
    start(available_now=True).awaitTermination()
    assert sorted(alerts.read_alerts(spark, out).collect()) == sorted(jobs.stream_price_alerts(spark, sf001).collect())

"""Laws the jobs must keep, checked on the generated tables."""

import pytest
from pyspark.sql import functions as F

from marketspark import jobs
from marketspark.functions.buckets import INTERVALS
from marketspark.operators import aggregates, bars
from marketspark.plans import ingest, stores
from marketspark.sources.tables import read_table

from .compare import assert_matches

_EPOCH_BUCKET = 'to_timestamp(floor(epoch("timestamp") / {s}) * {s})'
_CALENDAR = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def _resample_sql(interval):
    seconds = INTERVALS[interval]
    bucket = (
        _EPOCH_BUCKET.format(s=seconds) if seconds else f"date_trunc('{_CALENDAR[interval]}', \"timestamp\")"
    )
    return f"""
SELECT symbol, {bucket} AS "timestamp",
       first(price ORDER BY "timestamp", batch_id, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", batch_id, seq) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM (SELECT DISTINCT * FROM tick_log WHERE price IS NOT NULL AND volume IS NOT NULL) AS t
GROUP BY 1, 2
"""


@pytest.mark.parametrize("interval", sorted(INTERVALS))
def test_resample_every_interval(spark, sf001, interval):
    df = aggregates.resample_bars(read_table(spark, sf001, "tick_log"), interval)
    assert_matches(df, sf001, _resample_sql(interval))


def test_resample_laws(spark, sf001):
    ticks = read_table(spark, sf001, "tick_log")
    totals = set()
    for interval in INTERVALS:
        out = aggregates.resample_bars(ticks, interval)
        bad = out.where((F.col("low") > F.col("open")) | (F.col("close") > F.col("high")) | (F.col("low") > F.col("high")))
        assert bad.count() == 0
        totals.add(out.agg(F.sum("volume")).first()[0])
    assert len(totals) == 1
    assert aggregates.resample_bars(ticks, "7m").count() == 0


@pytest.mark.parametrize("interval", ["1d", "5d", "1wk", "1mo", "3mo"])
def test_price_history_rollups_keep_volume(spark, sf001, interval):
    cur = bars.current_bars(read_table(spark, sf001, "bar_log"))
    daily = bars.price_history(cur, "max", "1d").agg(F.sum("volume")).first()[0]
    rolled = bars.price_history(cur, "max", interval)
    assert rolled.agg(F.sum("volume")).first()[0] == daily
    assert rolled.where(F.col("timestamp") != F.col("date").cast("timestamp")).count() == 0
    assert bars.price_history(cur, "max", "1h").count() == 0


def test_upserts_are_idempotent(spark, sf001):
    log = read_table(spark, sf001, "tick_log")
    keyed = stores.keyed_ticks(log)
    rerun = stores.keyed_ticks(
        keyed.withColumn("batch_id", F.lit(0).cast("bigint")).withColumn("seq", F.lit(0).cast("bigint"))
    )
    assert keyed.exceptAll(rerun).count() == 0 and rerun.exceptAll(keyed).count() == 0
    hist = stores.keyed_history(read_table(spark, sf001, "bar_log"))
    again = stores.keyed_history(hist.withColumn("batch_id", F.lit(0).cast("bigint")).withColumn("seq", F.lit(0).cast("bigint")))
    assert hist.exceptAll(again).count() == 0 and again.exceptAll(hist).count() == 0


def test_second_append_doubles_the_log(spark, sf001, tmp_path):
    payloads = read_table(spark, sf001, "landed_payloads")
    path = str(tmp_path / "tick_log")
    once = ingest.tick_log_append(spark, payloads, path).count()
    twice = ingest.tick_log_append(spark, payloads, path).count()
    assert twice == 2 * once > 0


def test_payload_status_agrees_with_ticks(spark, sf001):
    ok = jobs.payload_status(spark, sf001).where("status = 'ok'").select("payload_id")
    ticks = jobs.global_quote_ticks(spark, sf001).select("payload_id")
    assert ok.exceptAll(ticks).count() == 0 and ticks.exceptAll(ok).count() == 0
    summary = jobs.payload_status_summary(spark, sf001).agg(F.sum("payloads")).first()[0]
    distinct = read_table(spark, sf001, "landed_payloads").where("endpoint = 'global_quote'").select("payload_id").distinct()
    assert summary == distinct.count()


def test_partials_never_repeat_an_identity(spark, sf001):
    partials = jobs.stream_hourly_partials(spark, sf001)
    assert partials.count() == partials.select("batch_id", "symbol", "window_start").distinct().count()
    assert partials.where(F.abs(F.col("avg_price") - F.col("price_sum") / F.col("tick_count")) > 1e-9).count() == 0


def test_ingest_counts_bounds(spark, sf001):
    counts = jobs.ingest_counts(spark, sf001)
    assert counts.where((F.col("failed") < 0) | (F.col("failed") > F.col("ticks"))).count() == 0


def test_session_ordinals_are_dense(spark, sf001):
    o = jobs.session_ordinal(spark, sf001)
    per = o.groupBy("symbol").agg(F.count("*").alias("n"), F.max("ordinal").alias("m"), F.min("ordinal").alias("z"))
    assert per.where((F.col("m") != F.col("n") - 1) | (F.col("z") != 0)).count() == 0


def _history_sql(period, interval):
    from marketspark.operators.bars import CURRENT_BARS_SQL

    if period == "max":
        keep = "TRUE"
    elif period.endswith("d"):
        keep = f"rank_desc <= {int(period[:-1])}"
    else:
        months = int(period[:-2]) if period.endswith("mo") else 12 * int(period[:-1])
        keep = f"date > as_of - INTERVAL {months} MONTH AND date <= as_of"
    bucket = {
        "1d": "date",
        "5d": "CAST(DATE '1970-01-01' + CAST(floor((date - DATE '1970-01-01') / 5) * 5 AS INTEGER) AS DATE)",
        "1wk": "CAST(date_trunc('week', date) AS DATE)",
        "1mo": "CAST(date_trunc('month', date) AS DATE)",
        "3mo": "CAST(date_trunc('quarter', date) AS DATE)",
    }[interval]
    return f"""
WITH cur AS ({CURRENT_BARS_SQL}),
dated AS (SELECT *, max(date) OVER (PARTITION BY symbol) AS as_of,
                 dense_rank() OVER (PARTITION BY symbol ORDER BY date DESC) AS rank_desc FROM cur),
kept AS (SELECT *, {bucket} AS bucket FROM dated WHERE {keep})
SELECT symbol, CAST(bucket AS TIMESTAMPTZ) AS "timestamp", bucket AS date,
       first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume,
       coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0) AS stock_splits,
       sum(coalesce(dividends, 0)) AS dividends, '{period}' AS period, '{interval}' AS "interval"
FROM kept GROUP BY symbol, bucket
"""


@pytest.mark.parametrize("period", ["5d", "3mo", "1y", "max"])
@pytest.mark.parametrize("interval", ["1d", "5d", "1wk", "1mo", "3mo"])
def test_price_history_every_interval(spark, sf001, period, interval):
    df = jobs.price_history(spark, sf001, period=period, interval=interval)
    assert_matches(df, sf001, _history_sql(period, interval))


def test_collection_slots_in_a_local_zone(spark, sf001):
    zone = "America/New_York"
    df = jobs.collection_slots(spark, sf001, zone=zone)
    sql = f"""
WITH t AS (SELECT DISTINCT * FROM tick_log),
l AS (SELECT *, timezone('{zone}', "timestamp") AS local_ts FROM t)
SELECT batch_id, seq, symbol, price, volume, "timestamp", source, created_at,
       timezone('{zone}', to_timestamp(floor(epoch(local_ts) / CASE WHEN symbol LIKE '^%' THEN 900 ELSE 300 END)
                * CASE WHEN symbol LIKE '^%' THEN 900 ELSE 300 END)::TIMESTAMP) AS slot_start
FROM l WHERE isodow(local_ts) BETWEEN 1 AND 5 AND hour(local_ts) BETWEEN 9 AND 16
"""
    assert_matches(df, sf001, sql)

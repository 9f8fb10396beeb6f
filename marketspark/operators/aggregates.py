"""Hourly statistics and OHLCV resampling of ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.buckets import INTERVALS, bucket_start
from marketspark.sources.tables import once_per_identity

HOUR_MICROS = 3_600_000_000


def hour_window(ts):
    """Start of the half-open UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def hourly_stats(ticks: DataFrame, identity=("batch_id", "seq")) -> DataFrame:
    """Per symbol and UTC hour: mean, high and low price and total volume.

    Providers are pooled and only replayed copies are removed.  The mean is
    the exact decimal sum over the count, as a double, so it does not depend
    on summation order.  Copies are removed by a shuffle on the row identity,
    which spreads a hot symbol evenly; the hourly aggregation after it is
    partial-aggregated, so its shuffle carries one row per symbol-hour per
    split.
    """
    if identity:
        ticks = once_per_identity(ticks.select("symbol", "price", "volume", "timestamp", *identity), identity)
    grouped = ticks.groupBy("symbol", hour_window(F.col("timestamp")).alias("window_start")).agg(
        F.sum("price").alias("_sum"),
        F.count("price").alias("_n"),
        F.max("price").alias("_max"),
        F.min("price").alias("_min"),
        F.sum("volume").alias("total_volume"),
    )
    return grouped.select(
        "symbol",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")).alias("avg_price"),
        F.col("_max").cast("double").alias("max_price"),
        F.col("_min").cast("double").alias("min_price"),
        F.col("total_volume").cast("bigint").alias("total_volume"),
    )


def resample_bars(ticks: DataFrame, interval: str = "1d") -> DataFrame:
    """OHLCV bars per symbol at one of the listed intervals.

    Open and close follow ``(timestamp, batch_id, seq)``.  Unknown intervals
    give no rows.
    """
    out_cols = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
    if interval not in INTERVALS:
        return ticks.select(
            "symbol", "timestamp", *[F.col("price").alias(c) for c in ("open", "high", "low", "close")], "volume"
        ).where(F.lit(False))
    rows = once_per_identity(
        ticks.dropna(subset=["price", "volume"]).select("batch_id", "seq", "symbol", "price", "volume", "timestamp"),
        ("batch_id", "seq"),
    )
    order = F.struct("timestamp", "batch_id", "seq")
    bars = rows.groupBy("symbol", bucket_start(F.col("timestamp"), interval).alias("timestamp")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
    )
    return bars.select(*out_cols)


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    """Merge per-batch hourly partials into one exact row per symbol and hour.

    Each ``(batch_id, symbol, window_start)`` is taken once, since appends are
    at least once.  Counts and sums add up; averaging the partial averages
    would be wrong.
    """
    once = partials.dropDuplicates(["batch_id", "symbol", "window_start"])
    merged = once.groupBy("symbol", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.sum("tick_count").alias("tick_count"),
        F.sum("price_sum").alias("price_sum"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("total_volume").alias("total_volume"),
    )
    return merged.select(
        "symbol",
        "window_start",
        "window_end",
        (F.col("price_sum") / F.col("tick_count")).alias("avg_price"),
        "max_price",
        "min_price",
        F.col("total_volume").cast("bigint").alias("total_volume"),
        F.col("tick_count").cast("bigint").alias("tick_count"),
    )


PROVIDERS = ("Alpha Vantage", "Yahoo Finance")


def provider_price_gap(keyed_ticks: DataFrame) -> DataFrame:
    """Both providers' mean price per symbol and collection slot, and their gap.

    Slots are 5 minutes for stocks and 15 for indices (UTC).  Means are exact
    decimal sums over counts.  Only slots priced by both providers appear;
    ``gap = yahoo - alpha`` and ``gap_percent`` is against the Alpha Vantage
    mean, null when that is 0.  The pivot names both providers up front, so
    Spark needs no pass to find them, and the aggregation is partial.
    """
    from marketspark.operators.ticks import slot_start

    step = F.when(F.col("symbol").startswith("^"), F.lit(15)).otherwise(F.lit(5))
    priced = keyed_ticks.where(F.col("price").isNotNull() & F.col("source").isin(*PROVIDERS))
    slotted = priced.withColumn("slot_start", slot_start(F.col("timestamp"), step))
    sums = slotted.groupBy("symbol", "slot_start").pivot("source", list(PROVIDERS)).agg(
        F.sum("price").alias("sum"), F.count("price").alias("n")
    )
    alpha = F.col("`Alpha Vantage_sum`").cast("double") / F.col("`Alpha Vantage_n`")
    yahoo = F.col("`Yahoo Finance_sum`").cast("double") / F.col("`Yahoo Finance_n`")
    both = sums.where((F.col("`Alpha Vantage_n`") > 0) & (F.col("`Yahoo Finance_n`") > 0))
    return both.select(
        "symbol",
        "slot_start",
        alpha.alias("alpha_vantage_price"),
        yahoo.alias("yahoo_finance_price"),
        (yahoo - alpha).alias("gap"),
        F.when(alpha != 0, (yahoo - alpha) / alpha * 100).alias("gap_percent"),
    )


# DuckDB SQL (session zone UTC) for the tick aggregates.
HOURLY_STATS_SQL = """
SELECT symbol,
       date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price,
       CAST(max(price) AS DOUBLE) AS max_price,
       CAST(min(price) AS DOUBLE) AS min_price,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT DISTINCT * FROM tick_log) AS t
GROUP BY 1, 2, 3
"""

WATCHLIST_HOURLY_STATS_SQL = """
SELECT symbol,
       date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price,
       CAST(max(price) AS DOUBLE) AS max_price,
       CAST(min(price) AS DOUBLE) AS min_price,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT DISTINCT * FROM tick_log) AS t
WHERE symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'default')
  AND isodow("timestamp") BETWEEN 1 AND 5 AND hour("timestamp") BETWEEN 9 AND 16
GROUP BY 1, 2, 3
"""

DAILY_RESAMPLED_BARS_SQL = """
SELECT symbol,
       to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS "timestamp",
       first(price ORDER BY "timestamp", batch_id, seq) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY "timestamp", batch_id, seq) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM (SELECT DISTINCT * FROM tick_log WHERE price IS NOT NULL AND volume IS NOT NULL) AS t
GROUP BY 1, 2
"""


def hourly_traded_volume(keyed_ticks: DataFrame) -> DataFrame:
    """Volume actually traded per symbol, provider and UTC hour.

    Providers report the cumulative volume of the trading day, so adding
    reported volumes overstates trading.  Within one symbol, provider and UTC
    day, ordered by time, each tick traded its increase over the previous
    tick; the day's first tick traded its whole reported volume.  A decrease
    is a restatement, and its increment is null rather than negative.

    Increments inside an hour come from a window per symbol, provider and
    hour, so no task holds more than one hour of one symbol.  The first tick
    of each hour is stitched to the previous hour's last tick through hourly
    aggregates, whose window is at most 24 rows per day.

    Output: symbol, source, window_start, window_end, ticks, traded_volume
    and reported_volume (the plain sum, for comparison).
    """
    from pyspark.sql import Window

    rows = keyed_ticks.where(F.col("volume").isNotNull() & F.col("timestamp").isNotNull()).select(
        "symbol", "source", "timestamp", "volume", hour_window(F.col("timestamp")).alias("window_start")
    )
    in_hour = Window.partitionBy("symbol", "source", "window_start").orderBy("timestamp")
    prev = F.lag("volume").over(in_hour)
    stepped = rows.withColumn("_inc", F.when(F.col("volume") >= prev, F.col("volume") - prev)).withColumn(
        "_inner", prev.isNotNull()
    )
    hourly = stepped.groupBy("symbol", "source", "window_start").agg(
        F.count("*").alias("ticks"),
        F.sum(F.when(F.col("_inner"), F.col("_inc"))).alias("_inner_sum"),
        F.min_by("volume", "timestamp").alias("_first"),
        F.max_by("volume", "timestamp").alias("_last"),
        F.sum("volume").alias("reported_volume"),
    )
    day = Window.partitionBy("symbol", "source", F.to_date("window_start")).orderBy("window_start")
    before = F.lag("_last").over(day)
    first_inc = F.when(before.isNull(), F.col("_first")).when(F.col("_first") >= before, F.col("_first") - before)
    joined = hourly.withColumn("_first_inc", first_inc)
    traded = F.when(
        F.col("_inner_sum").isNull() & F.col("_first_inc").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_inner_sum"), F.lit(0)) + F.coalesce(F.col("_first_inc"), F.lit(0)))
    return joined.select(
        "symbol",
        "source",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("ticks").cast("bigint").alias("ticks"),
        traded.cast("bigint").alias("traded_volume"),
        F.col("reported_volume").cast("bigint").alias("reported_volume"),
    )


HOURLY_TRADED_VOLUME_SQL = """
WITH keyed AS (
  SELECT symbol, "timestamp", source, volume FROM tick_log
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", source ORDER BY batch_id DESC, seq DESC) = 1
),
stepped AS (
  SELECT *, lag(volume) OVER (PARTITION BY symbol, source, CAST("timestamp" AS DATE) ORDER BY "timestamp") AS prev
  FROM keyed WHERE volume IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT symbol, source, date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end, count(*) AS ticks,
       CAST(sum(CASE WHEN prev IS NULL THEN volume WHEN volume >= prev THEN volume - prev END) AS BIGINT)
         AS traded_volume,
       CAST(sum(volume) AS BIGINT) AS reported_volume
FROM stepped GROUP BY 1, 2, 3, 4
"""

PROVIDER_PRICE_GAP_SQL = """
WITH keyed AS (
  SELECT symbol, "timestamp", source, price FROM tick_log
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", source ORDER BY batch_id DESC, seq DESC) = 1
),
slotted AS (
  SELECT *, to_timestamp(floor(epoch("timestamp") / CASE WHEN symbol LIKE '^%' THEN 900 ELSE 300 END)
                         * CASE WHEN symbol LIKE '^%' THEN 900 ELSE 300 END) AS slot_start
  FROM keyed WHERE price IS NOT NULL AND source IN ('Alpha Vantage', 'Yahoo Finance')
),
means AS (
  SELECT symbol, slot_start,
         CAST(sum(price) FILTER (WHERE source = 'Alpha Vantage') AS DOUBLE)
           / count(price) FILTER (WHERE source = 'Alpha Vantage') AS a,
         CAST(sum(price) FILTER (WHERE source = 'Yahoo Finance') AS DOUBLE)
           / count(price) FILTER (WHERE source = 'Yahoo Finance') AS y,
         count(price) FILTER (WHERE source = 'Alpha Vantage') AS na,
         count(price) FILTER (WHERE source = 'Yahoo Finance') AS ny
  FROM slotted GROUP BY 1, 2
)
SELECT symbol, slot_start, a AS alpha_vantage_price, y AS yahoo_finance_price, y - a AS gap,
       CASE WHEN a <> 0 THEN (y - a) / a * 100 END AS gap_percent
FROM means WHERE na > 0 AND ny > 0
"""

"""Lookups and filters over the tick log.

Every filter is applied before the copies of replayed rows are removed, so it
reaches the Parquet scan as a pushed filter and the shuffle only carries the
matching rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.sources.tables import once_per_identity

IDENTITY = ("batch_id", "seq")
SYMBOL_LIMIT = 10


def ticks_by_symbol(ticks: DataFrame, symbol: str) -> DataFrame:
    """Every logged tick of one symbol, matched exactly (case and spaces count)."""
    return once_per_identity(ticks.where(F.col("symbol") == F.lit(symbol)), IDENTITY)


def ticks_in_range(
    ticks: DataFrame,
    symbol: str,
    start: dt.datetime,
    end: dt.datetime,
    inclusive: bool = True,
) -> DataFrame:
    """One symbol's ticks between two instants, bounds included by default."""
    ts = F.col("timestamp")
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_range = (ts >= lo) & (ts <= hi) if inclusive else (ts > lo) & (ts < hi)
    if "date" in ticks.columns:
        # A tick log partitioned by UTC date: the implied date range prunes partitions.
        in_range = in_range & F.col("date").between(F.to_date(lo), F.to_date(hi))
    return once_per_identity(ticks.where((F.col("symbol") == F.lit(symbol)) & in_range), IDENTITY)


def ticks_by_source(ticks: DataFrame, symbol: str, source: str) -> DataFrame:
    """One symbol's ticks from one provider."""
    cond = (F.col("symbol") == F.lit(symbol)) & (F.col("source") == F.lit(source))
    return once_per_identity(ticks.where(cond), IDENTITY)


def watchlist_symbols(watchlists: DataFrame, list_name: str) -> DataFrame:
    """The distinct symbols of one named list."""
    return watchlists.where(F.col("list_name") == F.lit(list_name)).select("symbol").distinct()


def watchlist_ticks(
    ticks: DataFrame, watchlists: DataFrame | None, list_name: str = "default", symbols: list[str] | None = None
) -> DataFrame:
    """Ticks whose symbol is on the named list, or on the caller's own ``symbols``.

    A left-semi join never repeats a tick for a symbol listed twice.  The list
    is tiny, so the planner broadcasts it by its measured size and the tick
    log is not shuffled for the join.  A caller's list becomes an ``IN``
    filter that reaches the Parquet scan.
    """
    if symbols is not None:
        listed = ticks.where(F.col("symbol").isin(*symbols))
    else:
        listed = ticks.join(watchlist_symbols(watchlists, list_name), "symbol", "left_semi")
    return once_per_identity(listed, IDENTITY).select(*ticks.columns)


def complete_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with both a price and a volume; zeros are kept."""
    return once_per_identity(ticks.dropna(subset=["price", "volume"]), IDENTITY)


def in_collection_hours(ts, zone: str = "UTC"):
    """Monday to Friday, hours 9 to 16 inclusive, as seen in ``zone``."""
    local = F.from_utc_timestamp(ts, zone)
    weekday = F.dayofweek(local)  # 1 = Sunday, 7 = Saturday
    return weekday.between(2, 6) & F.hour(local).between(9, 16)


def slot_start(ts, step_minutes, zone: str = "UTC"):
    """Local time floored to a multiple of ``step_minutes``, as an instant."""
    local = F.from_utc_timestamp(ts, zone)
    micros = F.unix_micros(local)
    step = step_minutes * F.lit(60_000_000)
    return F.to_utc_timestamp(F.timestamp_micros(micros - F.pmod(micros, step)), zone)


def collection_slots(ticks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Ticks inside weekday collection hours, labelled with their slot.

    Index symbols (leading ``^``) are polled every 15 minutes, stocks every 5.
    No holiday calendar applies.
    """
    step = F.when(F.col("symbol").startswith("^"), F.lit(15)).otherwise(F.lit(5))
    kept = ticks.where(in_collection_hours(F.col("timestamp"), zone))
    return once_per_identity(kept, IDENTITY).withColumn(
        "slot_start", slot_start(F.col("timestamp"), step, zone)
    )


PROVIDERS = ("Alpha Vantage", "Yahoo Finance")


def long_symbol(symbol="symbol"):
    """A symbol over ten characters (false for a null symbol)."""
    return F.coalesce(F.length(symbol) > SYMBOL_LIMIT, F.lit(False))


def failed_tick(symbol="symbol", price="price", volume="volume", timestamp="timestamp"):
    """A tick the tick log refuses: a missing price, volume or time, or a symbol over ten characters."""
    return F.col(price).isNull() | F.col(volume).isNull() | F.col(timestamp).isNull() | long_symbol(symbol)


def ingest_counts(ticks: DataFrame) -> DataFrame:
    """Ticks collected per ingest run and how many of them could not be saved.

    The first aggregation removes replayed copies per ``(batch_id, seq)``;
    the second is partial-aggregated, so even one huge run costs one row per
    input split in the final shuffle.
    """
    per_tick = ticks.groupBy("batch_id", "seq").agg(F.max(failed_tick().cast("int")).alias("bad"))
    return per_tick.groupBy("batch_id").agg(
        F.count("*").alias("ticks"), F.sum("bad").cast("bigint").alias("failed")
    )


def provider_coverage(keyed_ticks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Collection slots answered per symbol, trading day and provider.

    Only ticks inside weekday collection hours count; a slot is answered when
    it holds at least one tick.  ``expected_slots`` is the number of slots in
    a full day (96 of five minutes, 32 of fifteen for indices), so gaps in
    polling show as ``slots < expected_slots``.  A provider that was silent on
    a day on which the symbol has ticks gets a row with 0 slots.  Ticks sharing a slot
    collapse in a partial aggregation before the shuffle; nothing is
    collected per group.
    """
    step = F.when(F.col("symbol").startswith("^"), F.lit(15)).otherwise(F.lit(5))
    kept = keyed_ticks.where(in_collection_hours(F.col("timestamp"), zone))
    slots = kept.select(
        "symbol", "source",
        F.to_date(F.from_utc_timestamp("timestamp", zone)).alias("date"),
        slot_start(F.col("timestamp"), step, zone).alias("slot_start"),
    ).distinct()
    counted = slots.groupBy("symbol", "date", "source").agg(F.count("*").alias("slots"))
    every = F.explode(F.array(*map(F.lit, PROVIDERS))).alias("source")
    silent = counted.select("symbol", "date").distinct().select("symbol", "date", every, F.lit(0).cast("bigint").alias("slots"))
    per_day = counted.select(*silent.columns).union(silent).groupBy("symbol", "date", "source").agg(F.sum("slots").alias("slots"))
    expected = F.when(F.col("symbol").startswith("^"), F.lit(32)).otherwise(F.lit(96)).cast("bigint")
    return per_day.withColumn("expected_slots", expected)


def run_latency(ticks: DataFrame) -> DataFrame:
    """How long each ingest run took to store its ticks.

    Per ``batch_id``: the number of distinct ticks and the smallest, mean and
    largest delay in seconds from a tick's time to its ``created_at``.  For
    quotes stamped with fetch time this is the store delay; for market-time
    stamps it also holds the provider's delay.  Copies count once; the
    aggregation is partial, so even a huge run costs one row per split in
    the shuffle.
    """
    rows = once_per_identity(ticks.select("batch_id", "seq", "timestamp", "created_at"), IDENTITY)
    delay = F.unix_micros("created_at") - F.unix_micros("timestamp")
    return rows.groupBy("batch_id").agg(
        F.count("*").cast("bigint").alias("ticks"),
        (F.min(delay) / 1e6).alias("min_delay_seconds"),
        (F.avg(delay) / 1e6).alias("mean_delay_seconds"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"),
    )


# DuckDB SQL (session zone UTC) for the default lookups.
TICKS_OF_SYMBOL_SQL = "SELECT DISTINCT * FROM tick_log WHERE symbol = 'QXAL'"

TICKS_IN_MARCH_SQL = """
SELECT DISTINCT * FROM tick_log
WHERE symbol = 'QXAL'
  AND "timestamp" BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 23:59:59+00'
"""

TICKS_OF_SYMBOL_AND_SOURCE_SQL = "SELECT DISTINCT * FROM tick_log WHERE symbol = 'QXAL' AND source = 'Yahoo Finance'"

DEFAULT_WATCHLIST_TICKS_SQL = """
SELECT DISTINCT * FROM tick_log
WHERE symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'default')
"""

COMPLETE_TICKS_SQL = "SELECT DISTINCT * FROM tick_log WHERE price IS NOT NULL AND volume IS NOT NULL"

COLLECTION_SLOTS_SQL = """
SELECT *,
       to_timestamp(floor(epoch("timestamp") / CASE WHEN symbol LIKE '^%' THEN 900 ELSE 300 END)
                    * CASE WHEN symbol LIKE '^%' THEN 900 ELSE 300 END) AS slot_start
FROM (SELECT DISTINCT * FROM tick_log) AS t
WHERE isodow("timestamp") BETWEEN 1 AND 5 AND hour("timestamp") BETWEEN 9 AND 16
"""

INGEST_COUNTS_SQL = """
SELECT batch_id, count(*) AS ticks, CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS failed
FROM (SELECT DISTINCT batch_id, seq,
             (price IS NULL OR volume IS NULL OR "timestamp" IS NULL OR length(symbol) > 10) AS bad
      FROM tick_log) AS t
GROUP BY 1
"""

PROVIDER_COVERAGE_SQL = """
WITH keyed AS (
  SELECT symbol, "timestamp", source FROM tick_log
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", source ORDER BY batch_id DESC, seq DESC) = 1
),
slots AS (
  SELECT DISTINCT symbol, source, CAST("timestamp" AS DATE) AS date,
         floor(epoch("timestamp") / CASE WHEN symbol LIKE '^%' THEN 900 ELSE 300 END) AS slot
  FROM keyed WHERE isodow("timestamp") BETWEEN 1 AND 5 AND hour("timestamp") BETWEEN 9 AND 16
)
SELECT d.symbol, d.date, d.source, count(s.slot) AS slots,
       CAST(CASE WHEN d.symbol LIKE '^%' THEN 32 ELSE 96 END AS BIGINT) AS expected_slots
FROM (SELECT symbol, date, source FROM slots
      UNION SELECT symbol, date, unnest(['Alpha Vantage', 'Yahoo Finance']) FROM slots) AS d
LEFT JOIN slots AS s ON d.symbol = s.symbol AND d.date = s.date AND d.source = s.source
GROUP BY 1, 2, 3
"""

RUN_LATENCY_SQL = """
SELECT batch_id, count(*) AS ticks,
       min(epoch_us(created_at) - epoch_us("timestamp")) / 1e6 AS min_delay_seconds,
       avg(epoch_us(created_at) - epoch_us("timestamp")) / 1e6 AS mean_delay_seconds,
       max(epoch_us(created_at) - epoch_us("timestamp")) / 1e6 AS max_delay_seconds
FROM (SELECT DISTINCT batch_id, seq, "timestamp", created_at FROM tick_log) AS t
GROUP BY 1
"""

"""Ingest and fetch routes: parse, validate, then write the stores in order.

Each route parses one run's landed responses (or derives rows from the
stored logs), checks them against the stores' rules and writes the accepted
rows to the append log, the keyed table and the topic.  A row refused by the
log skips the later sinks; the rest continue.  The parsed rows are persisted
once to a staging folder, so the three sinks do not parse the payloads three
times and a lost executor recomputes from that folder, not from the payloads.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import profiles as prof
from marketspark.operators.asof import latest_before
from marketspark.operators.bars import price_history
from marketspark.operators.keyed import latest_per_key
from marketspark.operators.ticks import failed_tick, in_collection_hours, long_symbol, slot_start, watchlist_symbols
from marketspark.plans import stores
from marketspark.sources import payloads as pl
from marketspark.schemas import KEYED_HISTORY, KEYED_TICK, PROFILE, TICK


@dataclass(frozen=True)
class TickStores:
    """Folders of the tick stores one ingest run writes to."""

    log: str
    keyed: str
    topic: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> "TickStores":
        return cls(f"{root}/tick_log", f"{root}/keyed_ticks", f"{root}/topic", f"{root}/quarantine")


QUOTE_KEY = ["table_name", "symbol", "timestamp"]


def run_folder(root: str) -> str:
    """A new folder to stage one run in, so that a store can take any number of runs."""
    return f"{root}/runs/{uuid.uuid4().hex}"


def tick_reject_reason():
    """Why the tick log refuses a tick, or null."""
    return F.when(long_symbol(), F.lit("symbol")).when(failed_tick(), F.lit("missing"))


def ingest_fanout(spark: SparkSession, payloads: DataFrame, root: str, topic: str = stores.LIVE_TOPIC) -> DataFrame:
    """Send one run's parsed ticks to the log, the keyed table and the topic.

    The output has one row per parsed tick with ``logged``, ``keyed`` and
    ``published``; a tick refused by the log is false in all three.
    """
    run = _store_tick_run(spark, pl.all_sources_ticks(payloads), root, topic, ("payload_id", "position"))
    ok = F.col("reject_reason").isNull()
    return run.select(*pl.SOURCE_TICK_COLUMNS, ok.alias("logged"), ok.alias("keyed"), ok.alias("published"))


def quote_run_ticks(
    payloads: DataFrame, watchlists: DataFrame, list_name: str, step_minutes: int, symbols: list[str] | None = None
) -> DataFrame:
    """One quote run's ticks for a watchlist or the caller's ``symbols``, labelled with the run's slot.

    Only responses fetched Monday to Friday, UTC hours 9 to 16, are read.
    """
    in_hours = payloads.where(in_collection_hours(F.col("fetched_at")))
    ticks = pl.all_sources_ticks(in_hours, carry=("fetched_at",))
    if symbols is None:
        listed = ticks.join(watchlist_symbols(watchlists, list_name), "symbol", "left_semi")
    else:
        listed = ticks.where(F.col("symbol").isin(symbols))
    return listed.withColumn("slot_start", slot_start(F.col("fetched_at"), F.lit(step_minutes))).drop("fetched_at")


def scheduled_quote_ingest(
    spark: SparkSession, payloads: DataFrame, watchlists: DataFrame, root: str, list_name: str, step_minutes: int,
    symbols: list[str] | None = None,
) -> DataFrame:
    """The polling run: parse both providers for a watchlist, validate and store.

    Returns the stored ticks with their collection slot.
    """
    ticks = quote_run_ticks(payloads, watchlists, list_name, step_minutes, symbols)
    stored = _write_tick_run(spark, ticks, root, stores.LIVE_TOPIC, ("payload_id", "position"))
    return stored.select(*pl.SOURCE_TICK_COLUMNS, "slot_start")


def historical_ingest(
    spark: SparkSession, payloads: DataFrame, root: str, timeframe: str | None = "daily", symbol: str | None = None
) -> DataFrame:
    """Ingest historical series for a timeframe into the stores and the historical topic."""
    ticks = pl.history_by_timeframe(payloads, timeframe, symbol)
    stored = _write_tick_run(spark, ticks, root, stores.HISTORICAL_TOPIC, ("payload_id",))
    return stored.select(*pl.TICK_COLUMNS)


def custom_ingest(spark: SparkSession, requests: DataFrame, payloads: DataFrame, root: str) -> DataFrame:
    """Answer each request's own symbols with both providers' latest ticks, and store the answers.

    ``tickers`` is split on commas and taken as typed; a symbol named twice is
    answered once.  Symbols that no provider has quoted yet, or that the stores
    refuse, get no row.
    """
    item = F.explode(F.array_distinct(F.split("tickers", ",", -1))).alias("symbol")
    asked = requests.select("request_id", F.col("requested_at").alias("at"), item).where(~long_symbol())
    provider = F.explode(F.array(F.lit(pl.ALPHA_VANTAGE), F.lit(pl.YAHOO_FINANCE))).alias("source")
    ticks = pl.all_sources_ticks(payloads, carry=("fetched_at",)).withColumn("at", F.col("fetched_at"))
    answers = latest_before(
        asked.select("*", provider), ticks, ("symbol", "source"), ("payload_id", "position"), ("price", "volume", "timestamp", "fetched_at")
    )
    stored = _write_tick_run(spark, answers, root, stores.LIVE_TOPIC, ("fetched_at", "request_id"))
    return stored.select("request_id", "symbol", "source", "price", "volume", "timestamp", "fetched_at")


def _store_tick_run(spark: SparkSession, ticks: DataFrame, root: str, topic: str, order) -> DataFrame:
    """Stage a run's ticks once, then quarantine, log, upsert and publish them.

    Returns the staged run with each tick's ``reject_reason`` (null when stored).
    """
    where = TickStores.under(root)
    staged = run_folder(root)
    ticks.withColumn("reject_reason", tick_reject_reason()).write.parquet(staged)
    run = spark.read.parquet(staged)
    ok = run.where(F.col("reject_reason").isNull())
    stores.append(run.where(F.col("reject_reason").isNotNull()), where.quarantine)
    stores.append_ticks(ok, where.log)
    stores.merge_into_keyed(spark, ok, where.keyed, KEYED_TICK, stores.TICK_KEY, order)
    stores.publish(stores.tick_messages(ok, topic), where.topic)
    return run


def _write_tick_run(spark: SparkSession, ticks: DataFrame, root: str, topic: str, order) -> DataFrame:
    """Store a run's ticks and return the stored ones."""
    run = _store_tick_run(spark, ticks, root, topic, order)
    return run.where(F.col("reject_reason").isNull()).drop("reject_reason")


def tick_log_append(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Append parsed provider ticks (symbols of at most ten characters) to a tick log."""
    ticks = pl.all_sources_ticks(payloads).where(~long_symbol())
    stores.append_ticks(ticks, path)
    return stores.read_tick_log(spark, path)


def tick_topic_publish(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Publish every parsed tick: live quotes to stock-data, series to historical-data."""
    cols = list(TICK.fieldNames())
    live = pl.global_quote_ticks(payloads).select(*cols).unionByName(pl.batch_quote_ticks(payloads).select(*cols))
    hist = (
        pl.daily_series_ticks(payloads).select(*cols)
        .unionByName(pl.intraday_series_ticks(payloads).select(*cols))
        .unionByName(pl.chart_ticks(payloads).select(*cols))
    )
    messages = stores.tick_messages(live, stores.LIVE_TOPIC).unionByName(
        stores.tick_messages(hist, stores.HISTORICAL_TOPIC)
    )
    stores.publish(messages, path)
    return spark.read.parquet(path).select("topic", "key", "value")


# Fetch routes over the stored logs.

def history_fetch_store(spark: SparkSession, bars: DataFrame, root: str, period: str, interval: str) -> DataFrame:
    """Return rolled-up history, append it to the history log and upsert the keyed history."""
    hist = price_history(bars, period, interval)
    staged = run_folder(root)
    hist.write.parquet(staged)
    rows = spark.read.parquet(staged)
    stores.append_history(spark, rows, f"{root}/history_log")
    stores.merge_into_keyed(spark, rows, f"{root}/keyed_history", KEYED_HISTORY, ["symbol", "timestamp"])
    return rows


def price_fetch_store(spark: SparkSession, quotes: DataFrame, root: str) -> DataFrame:
    """Store valid latest quotes in the single-quote log and keyed table; return all quotes."""
    staged = run_folder(root)
    quotes.write.parquet(staged)
    rows = spark.read.parquet(staged)
    valid = rows.where(stores.accepted_quote()).withColumn("table_name", F.lit("stock_price"))
    stores.append_quotes(spark, valid, f"{root}/quote_log")
    stores.merge_into_keyed(spark, valid, f"{root}/keyed_quotes", stores.QUOTE_FOLDER, QUOTE_KEY)
    return rows


def multi_quote_store(spark: SparkSession, answers: DataFrame, root: str) -> DataFrame:
    """Store found watchlist quotes once each; error rows are written nowhere."""
    staged = run_folder(root)
    answers.write.parquet(staged)
    rows = spark.read.parquet(staged)
    found = rows.where(F.col("error").isNull()).select(
        F.lit("multiple_stock_prices").alias("table_name"),
        F.col("ticker").alias("symbol"),
        "price",
        "change",
        "change_percent",
        "currency",
        F.date_trunc("second", "requested_at").alias("timestamp"),
        "request_id",
    )
    stores.append_quotes(spark, found, f"{root}/quote_log")
    stores.merge_into_keyed(spark, found, f"{root}/keyed_quotes", stores.QUOTE_FOLDER, QUOTE_KEY, ("request_id",))
    return rows.drop("requested_at")


def profile_fetch_store(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Extract profiles, append valid ones to the profile log and keep the current one per symbol."""
    staged = run_folder(root)
    pl.company_profiles(payloads, with_fetch_time=True).write.parquet(staged)
    rows = spark.read.parquet(staged)
    valid = rows.where(~prof.symbol_too_long() & ~prof.too_long())
    stores.append_profiles(spark, valid, f"{root}/profile_log")
    current = latest_per_key(valid.select(*prof.PROFILE_COLUMNS, "payload_id"), ["symbol"], ("fetched_at", "payload_id"))
    stores.merge_into_keyed(spark, current, f"{root}/keyed_profiles", PROFILE, ["symbol"])
    return rows.drop("fetched_at")


def topic_round_trip(tick_log: DataFrame) -> DataFrame:
    """Encode keyed ticks as topic messages and decode them again.

    The decoded time is the original cut to whole seconds; the price is the
    decimal's value as a double.
    """
    from marketspark.sources.messages import decode_value

    keyed = stores.keyed_ticks(tick_log).dropna(subset=["price", "volume"])
    value = stores.tick_message_value(F.col("symbol"), F.col("price"), F.col("volume"), F.col("timestamp"), F.col("source"))
    decoded = keyed.select(F.col("timestamp").alias("original"), decode_value(value).alias("d"))
    return decoded.select(
        F.col("d.symbol").alias("symbol"),
        F.col("d.source").alias("source"),
        F.col("original").alias("timestamp"),
        F.col("d.timestamp").alias("decoded_timestamp"),
        F.col("d.price").alias("price"),
        F.col("d.volume").alias("volume"),
    )


# DuckDB SQL (session zone UTC) for what the routes return.
def _route_sql():
    from marketspark.plans.stores import KEYED_TICKS_SQL
    from marketspark.sources.payloads import ALL_SOURCES_TICKS_SQL, DAILY_SERIES_TICKS_SQL

    tick_log_append = f"""
SELECT symbol, price, volume, "timestamp", source, CAST("timestamp" AS DATE) AS date
FROM ({ALL_SOURCES_TICKS_SQL}) AS t WHERE coalesce(length(symbol) <= 10, true)
"""
    fanout = f"""
SELECT * EXCLUDE (ok), ok AS logged, ok AS keyed, ok AS published FROM (
  SELECT *, coalesce(length(symbol) <= 10, true) AND price IS NOT NULL AND volume IS NOT NULL
            AND "timestamp" IS NOT NULL AS ok
  FROM ({ALL_SOURCES_TICKS_SQL}) AS t
) AS f
"""

    def polling_run(list_name: str, seconds: int) -> str:
        return f"""
WITH runs AS (
  SELECT payload_id, fetched_at FROM (SELECT DISTINCT * FROM landed_payloads) AS l
  WHERE endpoint IN ('global_quote', 'batch_quote') AND isodow(fetched_at) BETWEEN 1 AND 5
    AND hour(fetched_at) BETWEEN 9 AND 16
)
SELECT t.payload_id, t.position, t.symbol, t.price, t.volume, t."timestamp", t.source,
       to_timestamp(floor(epoch(r.fetched_at) / {seconds}) * {seconds}) AS slot_start
FROM ({ALL_SOURCES_TICKS_SQL}) AS t JOIN runs AS r USING (payload_id)
WHERE t.symbol IN (SELECT symbol FROM watchlists WHERE list_name = '{list_name}') AND length(t.symbol) <= 10
"""

    custom = f"""
WITH asked AS (SELECT DISTINCT request_id, requested_at, unnest(string_split(tickers, ',')) AS symbol FROM quote_requests),
quoted AS (SELECT t.*, l.fetched_at FROM ({ALL_SOURCES_TICKS_SQL}) AS t
           JOIN (SELECT DISTINCT payload_id, fetched_at FROM landed_payloads) AS l USING (payload_id))
SELECT a.request_id, a.symbol, q.source, q.price, q.volume, q."timestamp", q.fetched_at
FROM asked AS a JOIN quoted AS q ON q.symbol = a.symbol AND q.fetched_at <= a.requested_at
WHERE length(a.symbol) <= 10
QUALIFY row_number() OVER (PARTITION BY a.request_id, a.symbol, q.source
                           ORDER BY q.fetched_at DESC, q.payload_id DESC, q.position DESC) = 1
"""
    historical = f"SELECT * FROM ({DAILY_SERIES_TICKS_SQL}) AS d WHERE coalesce(length(symbol) <= 10, true)"
    round_trip = f"""
SELECT symbol, source, "timestamp", date_trunc('second', "timestamp") AS decoded_timestamp,
       CAST(price AS DOUBLE) AS price, volume
FROM ({KEYED_TICKS_SQL}) AS k WHERE price IS NOT NULL AND volume IS NOT NULL
"""
    return tick_log_append, fanout, polling_run("default", 300), polling_run("indices", 900), historical, round_trip, custom


(
    TICK_LOG_APPEND_SQL,
    INGEST_FANOUT_SQL,
    SCHEDULED_RUN_SQL,
    INDEX_RUN_SQL,
    HISTORICAL_INGEST_SQL,
    TOPIC_ROUND_TRIP_SQL,
    CUSTOM_INGEST_SQL,
) = _route_sql()

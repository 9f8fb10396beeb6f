"""Jobs over the stored market tables, one function per job.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write stores put their output in fresh folders under the shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import aggregates, bars, forecast, history, indicators, pooled, profiles, quotes, ticks, validate
from marketspark.plans import backfill, catalog, ingest, recovery, reports, runs, snapshots, stores
from marketspark.schemas import TABLES
from marketspark.session import fresh_path, shared_root
from marketspark.sources import payloads as pl
from marketspark.sources.tables import once_per_identity, read_table, table_path
from marketspark.streaming import alerts
from marketspark.streaming import jobs as stream

UTC = dt.timezone.utc
DEFAULT_SYMBOL = "QXAL"
RANGE_START = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=UTC)
RANGE_END = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC)


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.current_bars(read_table(spark, root, "bar_log"))


def _shared_bars(spark: SparkSession, bar_log: DataFrame) -> DataFrame:
    """Current bars computed once for a job with several branches over them.

    They hold one row per symbol and day, far fewer than the log, so writing
    them once to the shared checkpoint folder (reliable, unlike a local
    checkpoint) saves every branch a scan and two shuffles of the log.
    """
    shared_root(spark)
    return bars.current_bars(bar_log).checkpoint()


def _currencies(spark: SparkSession, root: str) -> DataFrame:
    return pl.reported_currency(read_table(spark, root, "landed_payloads"))


# Tick log lookups and aggregates.

def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC hour: mean, high, low price and total volume."""
    return aggregates.hourly_stats(read_table(spark, root, "tick_log"))


def ticks_by_symbol(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Every logged tick of one symbol, matched exactly."""
    return ticks.ticks_by_symbol(read_table(spark, root, "tick_log"), symbol)


def ticks_in_range(
    spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL,
    start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END, inclusive: bool = True,
) -> DataFrame:
    """One symbol's logged ticks between two instants, bounds included unless ``inclusive`` is false."""
    return ticks.ticks_in_range(read_table(spark, root, "tick_log"), symbol, start, end, inclusive)


def ticks_by_source(
    spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL, source: str = "Yahoo Finance"
) -> DataFrame:
    """One symbol's logged ticks from one provider."""
    return ticks.ticks_by_source(read_table(spark, root, "tick_log"), symbol, source)


def watchlist_ticks(spark: SparkSession, root: str, list_name: str = "default") -> DataFrame:
    """Logged ticks of the symbols on one named watchlist."""
    return ticks.watchlist_ticks(read_table(spark, root, "tick_log"), read_table(spark, root, "watchlists"), list_name)


def complete_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Logged ticks with both a price and a volume."""
    return ticks.complete_ticks(read_table(spark, root, "tick_log"))


def collection_slots(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Ticks inside weekday collection hours, labelled with their 5- or 15-minute slot."""
    return ticks.collection_slots(read_table(spark, root, "tick_log"), zone)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ticks per ingest run and how many of them the stores would refuse."""
    return ticks.ingest_counts(read_table(spark, root, "tick_log"))


def resample_bars(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """OHLCV bars of the logged ticks at one interval from a minute to a quarter."""
    return aggregates.resample_bars(read_table(spark, root, "tick_log"), interval)


def watchlist_hourly_stats(spark: SparkSession, root: str, list_name: str = "default", zone: str = "UTC") -> DataFrame:
    """Hourly statistics of one watchlist's ticks inside weekday collection hours."""
    tl = read_table(spark, root, "tick_log")
    listed = tl.join(ticks.watchlist_symbols(read_table(spark, root, "watchlists"), list_name), "symbol", "left_semi")
    kept = listed.where(ticks.in_collection_hours(F.col("timestamp"), zone))
    return aggregates.hourly_stats(kept)


def daily_bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars per symbol and UTC date from the keyed ticks."""
    return stores.daily_bars_from_keyed_ticks(read_table(spark, root, "tick_log"))


# Bars, quotes, forecasts.

def trailing_period(spark: SparkSession, root: str, period: str = "1mo") -> DataFrame:
    """Current bars within each symbol's trailing period."""
    return bars.trailing_period(_bars(spark, root), period)


def price_history(spark: SparkSession, root: str, period: str = "1mo", interval: str = "1d") -> DataFrame:
    """OHLCV history for a trailing period at a day or longer."""
    return bars.price_history(_bars(spark, root), period, interval)


def bar_change(spark: SparkSession, root: str) -> DataFrame:
    """Per current bar, change and percent change from its own open."""
    return bars.bar_change(_bars(spark, root))


def session_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Session numbers of each symbol's current bars."""
    return bars.session_ordinal(_bars(spark, root))


def close_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart-ready close series per symbol with an ordinal proving the order."""
    return bars.close_series(_bars(spark, root))


def latest_quote(spark: SparkSession, root: str, as_of_time: dt.datetime = quotes.DEFAULT_AS_OF) -> DataFrame:
    """Each symbol's quote from its latest bar, stamped with the fetch time."""
    return quotes.latest_quote(_bars(spark, root), as_of_time)


def quote_with_currency(spark: SparkSession, root: str, as_of_time: dt.datetime = quotes.DEFAULT_AS_OF) -> DataFrame:
    """The latest quote with the symbol's reported currency, USD by default."""
    return quotes.quote_with_currency(_bars(spark, root), _currencies(spark, root), as_of_time)


def trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares close trend over each symbol's last month of bars."""
    return forecast.trend_fit(_bars(spark, root))


def trend_forecast(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """The trend projected ``days`` calendar days past each symbol's last bar."""
    return forecast.trend_forecast(_bars(spark, root), days)


def multi_quote(spark: SparkSession, root: str) -> DataFrame:
    """One quote or not-found error per request and distinct requested ticker."""
    out = quotes.multi_quote(
        read_table(spark, root, "quote_requests"), read_table(spark, root, "watchlists"),
        _bars(spark, root), _currencies(spark, root),
    )
    return out.drop("requested_at")


# Landed payloads.

def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_payloads")


def global_quote_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks from landed global-quote responses."""
    return pl.global_quote_ticks(_payloads(spark, root))


def daily_series_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks from landed daily time series, at midnight UTC."""
    return pl.daily_series_ticks(_payloads(spark, root))


def intraday_series_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks from landed five-minute time series."""
    return pl.intraday_series_ticks(_payloads(spark, root))


def batch_quote_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks from landed multi-symbol quote responses."""
    return pl.batch_quote_ticks(_payloads(spark, root))


def chart_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks zipped from landed chart responses."""
    return pl.chart_ticks(_payloads(spark, root))


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Company attributes picked from landed profile responses."""
    return pl.company_profiles(_payloads(spark, root))


def payload_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of each landed global-quote response."""
    return pl.payload_status(_payloads(spark, root))


def payload_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Global-quote responses per fetch date and status."""
    return pl.payload_status_summary(_payloads(spark, root))


def all_sources_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Both quote providers' ticks, unioned."""
    return pl.all_sources_ticks(_payloads(spark, root))


def history_by_timeframe(
    spark: SparkSession, root: str, timeframe: str | None = "daily", symbol: str | None = None
) -> DataFrame:
    """Historical ticks routed by timeframe to daily series or chart responses."""
    return pl.history_by_timeframe(_payloads(spark, root), timeframe, symbol)


# Validation and reports.

def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar, quote and profile with its reject reason."""
    return validate.validate_rows(
        read_table(spark, root, "bar_log"), read_table(spark, root, "quote_log"), read_table(spark, root, "profile_log")
    )


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.current_profiles(read_table(spark, root, "profile_log"))


def history_report(spark: SparkSession, root: str) -> DataFrame:
    """Report rows for each bar of the last twelve months."""
    return reports.history_report(_bars(spark, root), _currencies(spark, root))


def quote_card(spark: SparkSession, root: str) -> DataFrame:
    """Latest quote card per symbol."""
    return reports.quote_card(quote_with_currency(spark, root))


def profile_card(spark: SparkSession, root: str) -> DataFrame:
    """Current profile card per symbol."""
    return reports.profile_card(_profiles(spark, root))


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Five-day forecast report rows."""
    return reports.forecast_report(trend_forecast(spark, root, 5))


def symbol_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Quote, history, profile and forecast together per symbol."""
    shared = _shared_bars(spark, read_table(spark, root, "bar_log"))
    return reports.symbol_snapshot(shared, _currencies(spark, root), _profiles(spark, root))


def dashboard_load(spark: SparkSession, root: str, list_name: str = "dashboard") -> DataFrame:
    """The dashboard watchlist's quote cards, history, profile cards and forecasts.

    A symbol's current bars depend only on its own rows, so the bar log is
    restricted to the listed symbols before any shuffle.
    """
    watchlists = read_table(spark, root, "watchlists")
    listed = ticks.watchlist_symbols(watchlists, list_name)
    bar_log = read_table(spark, root, "bar_log").join(listed, "symbol", "left_semi")
    return reports.dashboard_load(
        _shared_bars(spark, bar_log), _currencies(spark, root), _profiles(spark, root), watchlists, list_name,
    )


# Stores. Each run writes to fresh folders under the shared checkpoint folder.

def _out(spark: SparkSession, name: str) -> str:
    return fresh_path(spark, name)


def tick_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Append parsed provider ticks to a new date-partitioned tick log; return it read back."""
    return ingest.tick_log_append(spark, _payloads(spark, root), _out(spark, "tick_log"))


def tick_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the keyed tick table of the tick log to a new folder; return it read back."""
    path = _out(spark, "keyed_ticks")
    stores.write_snapshot(stores.keyed_ticks(read_table(spark, root, "tick_log")), path)
    return stores.read_back(spark, path, stores.KEYED_TICK)


def tick_topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish parsed ticks as topic messages to a new folder; return them read back."""
    return ingest.tick_topic_publish(spark, _payloads(spark, root), _out(spark, "topic"))


def history_append(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted bars to a new history log; return it read back."""
    rows = stores.history_rows(read_table(spark, root, "bar_log"))
    return stores.append_history(spark, rows, _out(spark, "history_log"))


def history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the keyed history of the bar log to a new folder; return it read back."""
    rows = stores.keyed_history(read_table(spark, root, "bar_log"))
    return stores.write_keyed_history(spark, rows, _out(spark, "keyed_history"))


def quote_append(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted quotes to their target tables; return both read back."""
    log = once_per_identity(read_table(spark, root, "quote_log"), ("batch_id", "seq"))
    accepted = log.where(stores.accepted_quote()).withColumnRenamed("target", "table_name")
    return stores.append_quotes(spark, accepted, _out(spark, "quotes"))


def quote_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write both keyed quote tables to new folders; return them read back."""
    log = read_table(spark, root, "quote_log").withColumnRenamed("target", "table_name")
    return stores.upsert_quotes(spark, log, _out(spark, "keyed_quotes"), ("batch_id", "seq"))


def profile_append(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted profile fetches to a new profile log; return it read back."""
    log = once_per_identity(read_table(spark, root, "profile_log"), ("batch_id", "seq"))
    return stores.append_profiles(spark, profiles.accepted_profiles(log), _out(spark, "profile_log"))


def profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the current profiles to a new folder; return them read back."""
    return stores.write_keyed_profiles(spark, _profiles(spark, root), _out(spark, "keyed_profiles"))


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the market tables in the catalog, load the logs, and list them."""
    return catalog.create_and_load(spark, root, _out(spark, "tables"))


# Ingest and fetch routes.

def ingest_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Log, upsert and publish one run of parsed ticks, flagging refused ones."""
    return ingest.ingest_fanout(spark, _payloads(spark, root), _out(spark, "fanout"))


def scheduled_tick_ingest(spark: SparkSession, root: str, list_name: str = "default", symbols: list[str] | None = None) -> DataFrame:
    """The five-minute stock polling run for a watchlist."""
    return ingest.scheduled_quote_ingest(
        spark, _payloads(spark, root), read_table(spark, root, "watchlists"), _out(spark, "scheduled"), list_name, 5, symbols
    )


def index_tick_ingest(spark: SparkSession, root: str, list_name: str = "indices") -> DataFrame:
    """The fifteen-minute index polling run for a watchlist."""
    return ingest.scheduled_quote_ingest(
        spark, _payloads(spark, root), read_table(spark, root, "watchlists"), _out(spark, "indices"), list_name, 15
    )


def historical_tick_ingest(
    spark: SparkSession, root: str, timeframe: str | None = "daily", symbol: str | None = None
) -> DataFrame:
    """Ingest historical series for a timeframe into the stores and the historical topic."""
    return ingest.historical_ingest(spark, _payloads(spark, root), _out(spark, "historical"), timeframe, symbol)


def repeated_tick_ingest(spark: SparkSession, root: str, invocations: int = 4) -> DataFrame:
    """Ingest all landed runs into one set of stores, some runs at a time; return the keyed table."""
    out, payloads = _out(spark, "tick_runs"), _payloads(spark, root)
    # Each invocation takes the runs up to a later one.
    steps = payloads.agg(F.percentile_approx("batch_id", [k / invocations for k in range(1, invocations + 1)])).first()[0]
    for last in steps or []:
        runs.ingest_runs(spark, payloads.where(F.col("batch_id") <= last), out)
    return runs.ingest_runs(spark, payloads, out)


def custom_tick_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Answer each caller's symbol list with both providers' latest quotes, and store the answers."""
    return ingest.custom_ingest(spark, read_table(spark, root, "quote_requests"), _payloads(spark, root), _out(spark, "custom"))


def tick_store_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the keyed tick table from both topics in a new folder; return it."""
    return recovery.rebuild_keyed_ticks(spark, read_table(spark, root, "tick_messages"), _out(spark, "rebuilt"))


def history_fetch_store(spark: SparkSession, root: str, period: str = "1mo", interval: str = "1d") -> DataFrame:
    """The price-history route: return, log and upsert rolled-up bars."""
    return ingest.history_fetch_store(spark, _bars(spark, root), _out(spark, "history_route"), period, interval)


def price_fetch_store(spark: SparkSession, root: str, as_of_time: dt.datetime = quotes.DEFAULT_AS_OF) -> DataFrame:
    """The price route: return latest quotes and store the valid ones."""
    return ingest.price_fetch_store(spark, quote_with_currency(spark, root, as_of_time), _out(spark, "price_route"))


def multi_quote_store(spark: SparkSession, root: str) -> DataFrame:
    """The multi-quote route: answer requests and store found quotes once each."""
    answers = quotes.multi_quote(
        read_table(spark, root, "quote_requests"), read_table(spark, root, "watchlists"),
        _bars(spark, root), _currencies(spark, root),
    )
    return ingest.multi_quote_store(spark, answers, _out(spark, "multi_quote_route"))


def profile_fetch_store(spark: SparkSession, root: str) -> DataFrame:
    """The company-info route: return profiles, log valid ones, keep the current one."""
    return ingest.profile_fetch_store(spark, _payloads(spark, root), _out(spark, "profile_route"))


def topic_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode keyed ticks as messages and decode them again."""
    return ingest.topic_round_trip(read_table(spark, root, "tick_log"))


# Streaming. The stored topic records are read as a file stream and drained.

def _topic(root: str) -> str:
    """The stored topic, be it one file or a folder of parts.

    A file stream takes a single file only if its path is a pattern, so the
    last letter is written as one.
    """
    path = table_path(root, "tick_messages")
    return f"{path[:-1]}[{path[-1]}]"


def _drain_tick_job(spark: SparkSession, root: str):
    tables = stream.StreamTables.under(_out(spark, "stream"))
    records = stream.tick_stream(spark, _topic(root))
    stream.start_tick_job(records, tables, available_now=True).awaitTermination()
    return stream, tables


def stream_tick_source(spark: SparkSession, root: str) -> DataFrame:
    """The live topic's records, each once, as a drained stream delivered them."""
    out = _out(spark, "stream_source")
    records = stream.live_records(stream.tick_stream(spark, _topic(root)))
    query = (
        records.writeStream.format("parquet").option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    delivered = spark.read.schema(TABLES["tick_messages"]).parquet(f"{out}/records")
    # Copies of a record agree in every column.
    return delivered.select("topic", "partition", "offset", "key", "value", "timestamp").distinct()


def stream_tick_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded live ticks after draining the streaming job."""
    stream, tables = _drain_tick_job(spark, root)
    return stream.read_raw(spark, tables)


def stream_raw_sink(spark: SparkSession, root: str) -> DataFrame:
    """The raw tick table the streaming job writes, read back once drained."""
    stream, tables = _drain_tick_job(spark, root)
    return stream.read_raw(spark, tables)


def stream_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming job to the end of the stored records; return its raw table."""
    stream, tables = _drain_tick_job(spark, root)
    return stream.read_raw(spark, tables)


def stream_hourly_partials(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch hourly partials the streaming job writes."""
    stream, tables = _drain_tick_job(spark, root)
    return stream.read_partials(spark, tables)


def stream_aggregate_sink(spark: SparkSession, root: str) -> DataFrame:
    """The aggregate table of hourly partials, read back once drained."""
    stream, tables = _drain_tick_job(spark, root)
    return stream.read_partials(spark, tables)


def merge_hourly_partials(spark: SparkSession, root: str) -> DataFrame:
    """Exact hourly statistics merged from the stored partials."""
    stream, tables = _drain_tick_job(spark, root)
    return stream.merged_hourly_stats(spark, tables)


def stream_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics over the live stream, late ticks included, from its merged partials."""
    return merge_hourly_partials(spark, root)


def stream_hourly_watermarked(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    """Stateful hourly statistics with an event-time watermark of ``delay``."""
    out = _out(spark, "stream_stats")
    records = stream.tick_stream(spark, _topic(root))
    query = stream.start_hourly_stats(records, f"{out}/stats", f"{out}/checkpoint", delay, available_now=True)
    query.awaitTermination()
    return stream.read_hourly_stats(spark, f"{out}/stats")


def incremental_tick_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Apply the tick log batch by batch to a keyed snapshot; return the final snapshot."""
    out = _out(spark, "snapshots")
    snapshots.apply_batches(spark, read_table(spark, root, "tick_log"), out)
    return snapshots.read_snapshot(spark, out)


def hourly_traded_volume(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume per symbol, provider and hour from the keyed ticks' cumulative volumes."""
    return aggregates.hourly_traded_volume(stores.keyed_ticks(read_table(spark, root, "tick_log")))


def provider_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Both providers' mean price per symbol and collection slot, and their gap."""
    return aggregates.provider_price_gap(stores.keyed_ticks(read_table(spark, root, "tick_log")))


def bar_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How often later history fetches restated each symbol-day bar, and by how much."""
    return bars.bar_restatements(read_table(spark, root, "bar_log"))


def stream_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined topic records per micro-batch and reason after draining the streaming job."""
    stream_module, tables = _drain_tick_job(spark, root)
    return stream_module.quarantine_summary(stream_module.read_quarantine(spark, tables))


def provider_coverage(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Collection slots answered per symbol, trading day and provider, against a full day's slots."""
    return ticks.provider_coverage(stores.keyed_ticks(read_table(spark, root, "tick_log")), zone)


def run_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest run, the delay from each tick's time to its storage time."""
    return ticks.run_latency(read_table(spark, root, "tick_log"))


def quote_freshness(spark: SparkSession, root: str, as_of_time: str = "2024-06-28 21:00:00") -> DataFrame:
    """The age of each symbol's latest stored quote at a given time (UTC)."""
    return quotes.quote_freshness(read_table(spark, root, "quote_log").where(stores.accepted_quote()), as_of_time)


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of trading days missing from each symbol's price history, to be fetched again."""
    return history.history_gaps(read_table(spark, root, "bar_log"))


def adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    """Price history restated for later splits and dividends, so that all dates compare."""
    return history.adjusted_history(_bars(spark, root))


def sector_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rising and falling symbols, mean percent change and volume per sector and day."""
    return history.sector_daily_summary(_bars(spark, root), profiles.current_profiles(read_table(spark, root, "profile_log")))


def forecast_backtest(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """Errors of the trend forecast, had it been made on every past day."""
    return history.forecast_backtest(_bars(spark, root), days)


def chart_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, MACD and relative strength of every symbol and day."""
    return indicators.chart_indicators(adjusted_history(spark, root))


def symbol_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, beta and deepest fall of each symbol over its last twelve months."""
    return indicators.symbol_risk(adjusted_history(spark, root))


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each company's profile."""
    return profiles.profile_history(read_table(spark, root, "profile_log"))


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Complete the stored price history from landed daily series, in a new folder."""
    return backfill.backfill_history(spark, _bars(spark, root), _payloads(spark, root), _out(spark, "completed_history"))


def stream_price_alerts(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Alerts for the live topic's prices that are ``threshold`` percent off the previous close."""
    out = _out(spark, "price_alerts")
    alerts.previous_closes(_bars(spark, root)).write.parquet(f"{out}/closes")
    closes, records = spark.read.parquet(f"{out}/closes"), stream.tick_stream(spark, _topic(root))
    alerts.start_price_alerts(records, closes, f"{out}/alerts", f"{out}/checkpoint", threshold, available_now=True).awaitTermination()
    return alerts.read_alerts(spark, f"{out}/alerts")


def pooled_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Learn one forecast from all symbols up to a month ago, save it, and apply it to the month since."""
    out = _out(spark, "pooled_forecast")
    adjusted_history(spark, root).select("symbol", "date", "adjusted_close").write.parquet(f"{out}/history")
    adjusted = spark.read.parquet(f"{out}/history")
    rows, last = pooled.with_features(adjusted), F.lit(pooled.cutoff(adjusted))
    model = pooled.learn(rows.where(F.col("date") <= last))
    model.write().save(f"{out}/model")
    return pooled.forecast(rows.where(F.col("date") > last), model)

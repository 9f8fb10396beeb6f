"""Writers for the market stores: append logs, keyed tables and the tick topic.

An append log keeps every row it is given.  A keyed table keeps the last
write per key; Parquet has no ``MERGE``, so an upsert writes the dates it
touches to new folders and never overwrites its input.  The topic is
a ``(topic, key, value)`` table written with any batch format; with the
``kafka`` format and its options the same call publishes to a broker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.operators.bars import BAR_COLUMNS, accepted_bars
from marketspark.operators.keyed import latest_per_key
from marketspark.plans.versions import Store
from marketspark.schemas import HISTORY, KEYED_HISTORY, KEYED_TICK, PROFILE, QUOTE, TICK
from marketspark.session import path_exists
from marketspark.sources.tables import once_per_identity

LIVE_TOPIC = "stock-data"
HISTORICAL_TOPIC = "historical-data"
TICK_KEY = ("symbol", "timestamp", "source")
QUOTE_TABLES = ("stock_price", "multiple_stock_prices")
# ISO local date-time with microseconds, as the topic carries tick times (UTC).
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

TICK_LOG_FOLDER = T.StructType(TICK.fields + [T.StructField("date", T.DateType())])


def append(
    df: DataFrame,
    path: str | None,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Append rows to a log, keeping duplicates.

    A folder for file formats; for ``jdbc`` (or another connector) the
    options name the target and ``path`` is not used.
    """
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "jdbc" or path is None:
        writer.save()
    else:
        writer.save(path)


@dataclass(frozen=True)
class Sink:
    """Where an append-only table lives: a folder, or a connector with options."""

    path: str | None = None
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def append(self, df: DataFrame) -> None:
        append(df, self.path, fmt=self.fmt, options=self.options)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options)
        if schema is not None and self.fmt != "jdbc":
            reader = reader.schema(schema)
        return reader.load() if self.fmt == "jdbc" or self.path is None else reader.load(self.path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a keyed snapshot to a new folder, clustered by symbol; fails if the folder exists."""
    clustered(df).write.mode("errorifexists").parquet(path)


def merge_into_keyed(
    spark: SparkSession, updates: DataFrame, path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Apply one run's ``updates`` to the keyed table at ``path`` and return the table.

    Only the dates that the run touches are rewritten.
    """
    store = Store(spark, path)
    rows = updates.select(*schema.fieldNames(), *order)
    store.merge("rows", rows, schema, lambda stored, new: merge_keyed(stored, new, keys, order))
    store.commit()
    return store.read("rows", schema)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A keyed table that ``merge_into_keyed`` keeps."""
    return Store(spark, path).read("rows", schema)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# Ticks.

def tick_log_rows(ticks: DataFrame) -> DataFrame:
    """Ticks in tick-log form, with the UTC date they are partitioned by."""
    return ticks.select(*TICK.fieldNames(), F.to_date("timestamp").alias("date"))


def clustered(df: DataFrame) -> DataFrame:
    """Rows sorted by symbol and time inside each output file.

    Parquet keeps min and max per row group, so symbol and time filters then
    skip most row groups.  The sort is per task; nothing is shuffled for it.
    """
    cols = [c for c in ("date", "symbol", "timestamp") if c in df.columns]
    return df.sortWithinPartitions(*cols) if cols else df


def append_ticks(ticks: DataFrame, path: str) -> None:
    """Append ticks to a tick log folder partitioned by UTC date, clustered by symbol."""
    by_date = tick_log_rows(ticks).hint("rebalance", "date")  # else each task writes a file for each date
    append(clustered(by_date), path, partition_by=["date"])


def read_tick_log(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, TICK_LOG_FOLDER)


def keyed_ticks(tick_log: DataFrame) -> DataFrame:
    """Last write per (symbol, timestamp, source) of the tick log, nulls included."""
    rows = tick_log.select("batch_id", "seq", *TICK.fieldNames())
    return latest_per_key(rows, TICK_KEY).select(*KEYED_TICK.fieldNames())


def merge_keyed(
    previous: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into a keyed snapshot; a later write wins per key.

    Rows of the previous snapshot rank below every update; updates rank by
    ``order``.  The result has the previous snapshot's columns.
    """
    cols = [c for c in updates.columns if c not in order]
    ranked = updates.select(*cols, F.struct(F.lit(1).alias("_gen"), *order).alias("_order"))
    if previous is not None:
        nulls = [F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in order]
        old = previous.select(*cols, F.struct(F.lit(0).alias("_gen"), *nulls).alias("_order"))
        ranked = old.unionByName(ranked)
    values = [c for c in cols if c not in keys]
    picked = ranked.groupBy(*keys).agg(F.max_by(F.struct(*values), "_order").alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def tick_message_value(
    symbol: Column, price: Column, volume: Column, timestamp: Column, source: Column
) -> Column:
    """The topic's JSON value: five fields, price as a number, ISO time in UTC."""
    return F.to_json(
        F.struct(
            symbol.alias("symbol"),
            price.alias("price"),
            volume.alias("volume"),
            F.date_format(timestamp, ISO_MICROS).alias("timestamp"),
            source.alias("source"),
        )
    )


def tick_messages(ticks: DataFrame, topic: str | Column) -> DataFrame:
    """Ticks as topic messages keyed by symbol."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return ticks.select(
        topic_col.alias("topic"),
        F.col("symbol").alias("key"),
        tick_message_value(F.col("symbol"), F.col("price"), F.col("volume"), F.col("timestamp"), F.col("source")).alias(
            "value"
        ),
    )


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish messages: to a folder, or to a broker with ``fmt='kafka'``."""
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)


# Bars.

def history_rows(bar_log: DataFrame) -> DataFrame:
    """Accepted bars in history-table form: the bar's UTC date, splits and dividends 0 when null."""
    bars = accepted_bars(once_per_identity(bar_log.select("batch_id", "seq", *BAR_COLUMNS), ("batch_id", "seq")))
    return bars.select(
        "symbol",
        F.to_date("timestamp").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.coalesce("stock_splits", F.lit(0.0)).alias("stock_splits"),
        F.coalesce("dividends", F.lit(0.0)).alias("dividends"),
    )


def append_history(spark: SparkSession, bars: DataFrame, path: str) -> DataFrame:
    append(bars.select(*HISTORY.fieldNames()), path)
    return read_back(spark, path, HISTORY)


def keyed_history(bar_log: DataFrame) -> DataFrame:
    """Last write per (symbol, bar start time), not validated, values unchanged."""
    rows = bar_log.select("batch_id", "seq", *BAR_COLUMNS)
    return latest_per_key(rows, ["symbol", "timestamp"]).select(*KEYED_HISTORY.fieldNames())


def write_keyed_history(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    write_snapshot(rows.select(*KEYED_HISTORY.fieldNames()), path)
    return read_back(spark, path, KEYED_HISTORY)


def daily_bars_from_keyed_ticks(tick_log: DataFrame) -> DataFrame:
    """Daily bars per symbol and UTC date from the keyed ticks.

    Open and close follow (timestamp, source); splits and dividends are 0.
    """
    keyed = keyed_ticks(tick_log).dropna(subset=["price", "volume"])
    order = F.struct("timestamp", "source")
    price = F.col("price").cast("double")
    daily = keyed.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
    )
    return daily.select(
        "symbol",
        F.col("date").cast("timestamp").alias("timestamp"),
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.lit(0.0).alias("stock_splits"),
        F.lit(0.0).alias("dividends"),
    )


# Quotes.

QUOTE_FOLDER = T.StructType([T.StructField("table_name", T.StringType())] + QUOTE.fields)


def accepted_quote() -> Column:
    """A quote the quote stores accept: every field present, short symbol and currency."""
    cond = F.col("symbol").isNotNull() & (F.length("symbol") <= 10)
    for c in ("price", "change", "change_percent", "currency", "timestamp"):
        cond = cond & F.col(c).isNotNull()
    return cond & (F.length("currency") <= 3)


def append_quotes(spark: SparkSession, quotes: DataFrame, root: str, table_col: str = "table_name") -> DataFrame:
    """Append quotes to the table each row names, and read both tables back."""
    for table in QUOTE_TABLES:
        rows = quotes.where(F.col(table_col) == F.lit(table)).select(*QUOTE.fieldNames())
        append(rows, f"{root}/{table}")
    return _read_quote_tables(spark, root)


def upsert_quotes(spark: SparkSession, quotes: DataFrame, root: str, order: Sequence[str]) -> DataFrame:
    """Keep the last quote per (table, symbol, second) and write each keyed table anew."""
    keyed = latest_per_key(
        quotes.select("table_name", *QUOTE.fieldNames(), *order), ["table_name", "symbol", "timestamp"], order
    )
    for table in QUOTE_TABLES:
        write_snapshot(keyed.where(F.col("table_name") == F.lit(table)).select(*QUOTE.fieldNames()), f"{root}/{table}")
    return _read_quote_tables(spark, root)


def _read_quote_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both quote tables under ``root``, tagged with their name; a missing table reads as empty."""
    parts = []
    for table in QUOTE_TABLES:
        path = f"{root}/{table}"
        df = read_back(spark, path, QUOTE) if path_exists(spark, path) else spark.createDataFrame([], QUOTE)
        parts.append(df.select(F.lit(table).alias("table_name"), *QUOTE.fieldNames()))
    return parts[0].unionByName(parts[1])


# Profiles.

def append_profiles(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    append(rows.select(*PROFILE.fieldNames()), path)
    return read_back(spark, path, PROFILE)


def write_keyed_profiles(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    write_snapshot(rows.select(*PROFILE.fieldNames()), path)
    return read_back(spark, path, PROFILE)


# DuckDB SQL (session zone UTC) for what the stores hold.
KEYED_TICKS_SQL = """
SELECT symbol, "timestamp", source, price, volume FROM tick_log
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", source ORDER BY batch_id DESC, seq DESC) = 1
"""

KEYED_HISTORY_SQL = """
SELECT symbol, "timestamp", date, open, high, low, close, volume, stock_splits, dividends FROM bar_log
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY batch_id DESC, seq DESC) = 1
"""

HISTORY_LOG_SQL = """
WITH bl AS (SELECT DISTINCT * FROM bar_log),
rejected AS (
  SELECT batch_id, symbol FROM bl GROUP BY 1, 2
  HAVING bool_or(symbol IS NULL OR length(symbol) > 10 OR date IS NULL OR open IS NULL OR high IS NULL
                 OR low IS NULL OR close IS NULL OR volume IS NULL)
)
SELECT symbol, CAST("timestamp" AS DATE) AS date, open, high, low, close, volume,
       coalesce(stock_splits, 0) AS stock_splits, coalesce(dividends, 0) AS dividends
FROM bl ANTI JOIN rejected r ON bl.batch_id = r.batch_id AND bl.symbol = r.symbol
"""

QUOTE_LOGS_SQL = """
SELECT target AS table_name, symbol, price, change, change_percent, currency, "timestamp"
FROM (SELECT DISTINCT * FROM quote_log) AS q
WHERE length(symbol) <= 10 AND price IS NOT NULL AND change IS NOT NULL AND change_percent IS NOT NULL
  AND currency IS NOT NULL AND "timestamp" IS NOT NULL AND length(currency) <= 3
  AND target IN ('stock_price', 'multiple_stock_prices')
"""

KEYED_QUOTES_SQL = """
SELECT target AS table_name, symbol, price, change, change_percent, currency, "timestamp" FROM quote_log
WHERE target IN ('stock_price', 'multiple_stock_prices')
QUALIFY row_number() OVER (PARTITION BY target, symbol, "timestamp" ORDER BY batch_id DESC, seq DESC) = 1
"""

PROFILE_LOG_SQL = """
SELECT symbol, name, description, country, industry, sector, employees, market_cap, website, fetched_at
FROM (SELECT DISTINCT * FROM profile_log) AS p
WHERE NOT (name IS NULL AND description IS NULL AND country IS NULL AND industry IS NULL AND sector IS NULL
           AND employees IS NULL AND market_cap IS NULL AND website IS NULL)
  AND length(symbol) <= 10 AND coalesce(length(name), 0) <= 100 AND coalesce(length(country), 0) <= 100
  AND coalesce(length(industry), 0) <= 100 AND coalesce(length(sector), 0) <= 100
  AND coalesce(length(website), 0) <= 255
"""

KEYED_PROFILES_SQL = """
SELECT symbol, name, description, country, industry, sector, employees, market_cap, website, fetched_at
FROM profile_log
WHERE NOT (name IS NULL AND description IS NULL AND country IS NULL AND industry IS NULL AND sector IS NULL
           AND employees IS NULL AND market_cap IS NULL AND website IS NULL)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY batch_id DESC, seq DESC) = 1
"""

DAILY_BARS_FROM_TICKS_SQL = f"""
WITH keyed AS ({KEYED_TICKS_SQL}),
kept AS (SELECT * FROM keyed WHERE price IS NOT NULL AND volume IS NOT NULL)
SELECT symbol, CAST(CAST("timestamp" AS DATE) AS TIMESTAMPTZ) AS "timestamp", CAST("timestamp" AS DATE) AS date,
       CAST(first(price ORDER BY "timestamp", source) AS DOUBLE) AS open, CAST(max(price) AS DOUBLE) AS high,
       CAST(min(price) AS DOUBLE) AS low, CAST(last(price ORDER BY "timestamp", source) AS DOUBLE) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, 0.0 AS stock_splits, 0.0 AS dividends
FROM kept GROUP BY 1, 2, 3
"""

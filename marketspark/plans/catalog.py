"""The market tables, created in the session catalog with declared schemas.

Each store has an append-log form and a keyed form.  Logs carry a
``created_at`` default filled by the writer's clock when a row omits it, and
bars default their splits and dividends to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.bars import accepted_bars
from marketspark.operators.profiles import accepted_profiles
from marketspark.plans.stores import accepted_quote
from marketspark.sources.tables import once_per_identity, read_table

_TICK = "symbol STRING, price DECIMAL(18,6), volume BIGINT, timestamp TIMESTAMP, source STRING"
_BAR = (
    "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "stock_splits DOUBLE DEFAULT 0, dividends DOUBLE DEFAULT 0"
)
_QUOTE = "symbol STRING, price DOUBLE, change DOUBLE, change_percent DOUBLE, currency STRING, timestamp TIMESTAMP"
_PROFILE = (
    "symbol STRING, name STRING, description STRING, country STRING, industry STRING, sector STRING, "
    "employees BIGINT, market_cap BIGINT, website STRING"
)
_CREATED = "created_at TIMESTAMP DEFAULT current_timestamp()"

# Table name -> (columns, partition columns).
TABLES = {
    "stock_data": (f"{_TICK}, date DATE, {_CREATED}", ["date"]),
    "stock_data_keyed": (_TICK, []),
    "market_historical_data": (f"{_BAR}, {_CREATED}", []),
    "market_historical_data_keyed": (f"{_BAR}, bar_start TIMESTAMP", []),
    "stock_price": (f"{_QUOTE}, {_CREATED}", []),
    "stock_price_keyed": (_QUOTE, []),
    "multiple_stock_prices": (f"{_QUOTE}, {_CREATED}", []),
    "multiple_stock_prices_keyed": (_QUOTE, []),
    "stock_info": (f"{_PROFILE}, {_CREATED}", []),
    "stock_info_keyed": (_PROFILE, []),
    "raw_stock_data": ("symbol STRING, price DOUBLE, volume BIGINT, timestamp TIMESTAMP, source STRING", []),
    "aggregated_stock_data": (
        "batch_id BIGINT, symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, tick_count BIGINT, "
        "price_sum DOUBLE, avg_price DOUBLE, max_price DOUBLE, min_price DOUBLE, total_volume BIGINT",
        [],
    ),
}


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create every market table if absent, as Parquet tables under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, (columns, partitions) in TABLES.items():
        parts = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet{parts} "
            f"LOCATION '{location}/{name}'"
        )


def create_and_load(spark: SparkSession, root: str, location: str, database: str | None = None) -> DataFrame:
    """Create the tables and load the stored logs into their log forms.

    Returns one row per table: name, column count and rows held.
    """
    database = database or "market_" + location.rstrip("/").rsplit("-", 1)[-1][:12]
    create_tables(spark, database, location)
    ticks = once_per_identity(read_table(spark, root, "tick_log"), ("batch_id", "seq")).where(
        F.length("symbol") <= 10
    )
    ticks.select("symbol", "price", "volume", "timestamp", "source", F.to_date("timestamp").alias("date"), "created_at") \
        .write.insertInto(f"`{database}`.`stock_data`")
    bars = accepted_bars(once_per_identity(read_table(spark, root, "bar_log"), ("batch_id", "seq")))
    bars.select(
        "symbol", F.to_date("timestamp").alias("date"), "open", "high", "low", "close", "volume",
        F.coalesce("stock_splits", F.lit(0.0)), F.coalesce("dividends", F.lit(0.0)), "created_at",
    ).write.insertInto(f"`{database}`.`market_historical_data`")
    quotes = once_per_identity(read_table(spark, root, "quote_log"), ("batch_id", "seq")).where(accepted_quote())
    for target in ("stock_price", "multiple_stock_prices"):
        quotes.where(F.col("target") == target).select(
            "symbol", "price", "change", "change_percent", "currency", "timestamp", "created_at"
        ).write.insertInto(f"`{database}`.`{target}`")
    prof = accepted_profiles(once_per_identity(read_table(spark, root, "profile_log"), ("batch_id", "seq")))
    prof.select(
        "symbol", "name", "description", "country", "industry", "sector", "employees", "market_cap", "website",
        F.col("fetched_at").alias("created_at"),
    ).write.insertInto(f"`{database}`.`stock_info`")
    listing = []
    for name in TABLES:
        t = spark.table(f"`{database}`.`{name}`")
        listing.append((name, len(t.columns), t.count()))
    return spark.createDataFrame(listing, "table_name string, columns int, rows bigint")

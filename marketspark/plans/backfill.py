"""Filling days that the stored price history lacks from landed daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.numeric import as_volume, numeric_text
from marketspark.functions.once import let
from marketspark.operators.bars import CURRENT_BARS_SQL, SYMBOL_LIMIT
from marketspark.operators.keyed import latest_per_key
from marketspark.plans.stores import read_back, write_snapshot
from marketspark.schemas import flat_struct

COMPLETED = flat_struct(
    "symbol string, date date, open double, high double, low double, close double, volume bigint, "
    "stock_splits double, dividends double, filled boolean"
)
PRICES = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close"}
ENTRY = ", ".join(f"`{name}` string" for name in (*PRICES.values(), "5. volume"))


def landed_bars(payloads: DataFrame) -> DataFrame:
    """Daily bars from landed daily series, the latest fetched per symbol and date.

    Entries that lack a number are left out, as are those of sessions that were
    not over when they were fetched.
    """
    rows = payloads.where((F.col("endpoint") == "daily_series") & (F.length("symbol") <= SYMBOL_LIMIT))
    series = F.from_json("body", "`Time Series (Daily)` map<string,string>")["Time Series (Daily)"]
    entries = rows.select("payload_id", "symbol", "fetched_at", F.explode(series).alias("key", "entry"))
    day = F.when(F.col("key").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp("key", F.lit("yyyy-MM-dd"))).cast("date")

    def numbers(entry):
        prices = [F.when(numeric_text(entry[name]).isNotNull(), entry[name].try_cast("double")).alias(c) for c, name in PRICES.items()]
        return F.struct(*prices, as_volume(entry["5. volume"]).alias("volume"))

    parsed = entries.select("payload_id", "symbol", "fetched_at", day.alias("date"), let(F.from_json("entry", ENTRY), numbers).alias("n"))
    whole = parsed.select("symbol", "date", "n.*", "fetched_at", "payload_id").dropna().where(F.col("date") < F.to_date("fetched_at"))
    return latest_per_key(whole, ["symbol", "date"], ("fetched_at", "payload_id")).drop("fetched_at", "payload_id")


def completed_history(bars: DataFrame, payloads: DataFrame) -> DataFrame:
    """Current ``bars`` as they are, and landed ones for the symbols' missing days."""
    columns = [c for c in COMPLETED.fieldNames() if c != "filled"]
    stored = bars.select(*columns).fillna(0.0, ["stock_splits", "dividends"]).withColumn("filled", F.lit(False))
    landed = landed_bars(payloads).withColumns({"stock_splits": F.lit(0.0), "dividends": F.lit(0.0), "filled": F.lit(True)})
    both = stored.unionByName(landed).withColumn("stored", ~F.col("filled"))
    return latest_per_key(both, ["symbol", "date"], ("stored",)).select(*COMPLETED.fieldNames())


def backfill_history(spark: SparkSession, bars: DataFrame, payloads: DataFrame, path: str) -> DataFrame:
    """Write the completed history to a new folder and return it."""
    write_snapshot(completed_history(bars, payloads), path)
    return read_back(spark, path, COMPLETED)


# DuckDB SQL: the completed history.
COMPLETED_HISTORY_SQL = rf"""
WITH cur AS ({CURRENT_BARS_SQL}),
l AS (SELECT DISTINCT payload_id, symbol, fetched_at, body FROM landed_payloads WHERE endpoint = 'daily_series' AND length(symbol) <= 10),
s AS (SELECT * EXCLUDE (body), try(json_extract(body, '$."Time Series (Daily)"')) AS ser FROM l),
k AS (SELECT *, unnest(json_keys(ser)) AS key FROM s WHERE json_type(ser) = 'OBJECT'),
e AS (SELECT *, json_extract(ser, '$."' || key || '"') AS v FROM k WHERE regexp_full_match(key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
n AS (
  SELECT symbol, TRY_CAST(key AS DATE) AS date, fetched_at, payload_id,
         TRY_CAST(json_extract_string(v, '$."1. open"') AS DOUBLE) AS open, TRY_CAST(json_extract_string(v, '$."2. high"') AS DOUBLE) AS high,
         TRY_CAST(json_extract_string(v, '$."3. low"') AS DOUBLE) AS low, TRY_CAST(json_extract_string(v, '$."4. close"') AS DOUBLE) AS close,
         CAST(trunc(TRY_CAST(json_extract_string(v, '$."5. volume"') AS DECIMAL(38,6))) AS BIGINT) AS volume
  FROM e
),
landed AS (
  SELECT * FROM n WHERE date < CAST(fetched_at AS DATE) AND open + high + low + close + volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT symbol, date, open, high, low, close, volume, coalesce(stock_splits, 0) AS stock_splits, coalesce(dividends, 0) AS dividends, false AS filled FROM cur
UNION ALL
SELECT symbol, date, open, high, low, close, volume, 0, 0, true FROM landed ANTI JOIN cur USING (symbol, date)
"""

"""Daily price bars: validation, current bars, trailing periods and rollups.

A batch of the bar log is one history fetch of one symbol, and the history
store refuses a fetch whole when one of its bars is invalid.  The bars that
survive are then reduced to the current bar per ``(symbol, date)``: the one
written last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.buckets import DAILY_INTERVALS, date_bucket, parse_period
from marketspark.operators.keyed import latest_per_key
from marketspark.sources.tables import once_per_identity

SYMBOL_LIMIT = 10
BAR_REQUIRED = ("date", "open", "high", "low", "close", "volume")
BAR_COLUMNS = (
    "symbol", "timestamp", "date", "open", "high", "low", "close", "volume", "stock_splits", "dividends",
)


def invalid_bar() -> Column:
    """A bar the history store refuses on its own."""
    bad = F.col("symbol").isNull() | (F.length("symbol") > SYMBOL_LIMIT)
    for c in BAR_REQUIRED:
        bad = bad | F.col(c).isNull()
    return bad


def rejected_fetches(bar_log: DataFrame) -> DataFrame:
    """The ``(batch_id, symbol)`` fetches holding at least one invalid bar.

    Only the invalid bars are read and they are partial-aggregated, so this
    is one small row per rejected fetch, however large a fetch is.
    """
    return bar_log.where(invalid_bar()).select("batch_id", "symbol").distinct()


def accepted_bars(bar_log: DataFrame) -> DataFrame:
    """Bars of fetches in which every bar is valid.

    The rejected fetches are removed with an anti-join.  Adaptive execution
    broadcasts them when their measured size is small (rejections are rare);
    a large set falls back to a sort-merge join, whose skewed partitions
    adaptive execution splits.
    """
    named = bar_log.where(F.col("symbol").isNotNull())
    return named.join(rejected_fetches(bar_log), ["batch_id", "symbol"], "left_anti")


def current_bars(bar_log: DataFrame) -> DataFrame:
    """Accepted bars, the last written per ``(symbol, date)``."""
    bars = accepted_bars(bar_log).select("batch_id", "seq", *BAR_COLUMNS)
    return latest_per_key(bars, ["symbol", "date"]).select(*BAR_COLUMNS)


def with_as_of(bars: DataFrame) -> DataFrame:
    """Add each symbol's latest bar date as ``as_of``.

    After reduction to one bar per date, a symbol holds at most one row per
    calendar day, so a per-symbol window is bounded by the calendar.
    """
    return bars.withColumn("as_of", F.max("date").over(Window.partitionBy("symbol")))


def last_month_filter(months: int) -> Column:
    """``as_of`` minus ``months`` (clamped to month end) < date <= as_of."""
    return (F.col("date") > F.add_months(F.col("as_of"), -months)) & (F.col("date") <= F.col("as_of"))


def trailing_period(bars: DataFrame, period: str = "1mo") -> DataFrame:
    """Keep each symbol's bars within a trailing period measured from its last bar.

    ``Nd`` keeps the N latest dates, ``Nmo`` and ``Ny`` a calendar span, and
    ``max`` everything.  Unknown tokens give no rows.
    """
    parsed = parse_period(period)
    if parsed is None:
        return bars.where(F.lit(False))
    unit, n = parsed
    if unit == "max":
        return bars
    if unit == "d":
        recent = Window.partitionBy("symbol").orderBy(F.col("date").desc())
        return bars.withColumn("_rank", F.dense_rank().over(recent)).where(F.col("_rank") <= n).drop("_rank")
    return with_as_of(bars).where(last_month_filter(n)).drop("as_of")


def price_history(bars: DataFrame, period: str = "1mo", interval: str = "1d") -> DataFrame:
    """OHLCV history per symbol for a trailing period, at a day or longer.

    Buckets: ``1d`` the date, ``5d`` five-day blocks from 1970-01-01, ``1wk``
    from Monday, ``1mo`` and ``3mo`` calendar months and quarters.  Open is
    the first bar's, close the last's; volume and dividends add up with null
    as 0; non-zero split ratios multiply, else 0.  Period and interval are
    echoed.
    """
    kept = trailing_period(bars, period)
    if interval not in DAILY_INTERVALS:
        kept = kept.where(F.lit(False))
        interval_expr = F.col("date")
    else:
        interval_expr = date_bucket(F.col("date"), interval)
    split = F.when((F.col("stock_splits") != 0), F.col("stock_splits"))
    rolled = kept.groupBy("symbol", interval_expr.alias("bucket")).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum(F.coalesce("volume", F.lit(0))).cast("bigint").alias("volume"),
        F.coalesce(F.product(split), F.lit(0.0)).alias("stock_splits"),
        F.sum(F.coalesce("dividends", F.lit(0.0))).alias("dividends"),
    )
    return rolled.select(
        "symbol",
        F.col("bucket").cast("timestamp").alias("timestamp"),
        F.col("bucket").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("stock_splits").cast("double").alias("stock_splits"),
        F.col("dividends").cast("double").alias("dividends"),
        F.lit(period).cast("string").alias("period"),
        F.lit(interval).cast("string").alias("interval"),
    )


def change_columns(open_: Column, close: Column) -> tuple[Column, Column]:
    """Change against the same bar's open, and its percent; null for a zero open."""
    change = close - open_
    percent = F.when(open_ != 0, change / open_ * 100)
    return change, percent


def bar_change(bars: DataFrame) -> DataFrame:
    """Per bar, change and percent change from its open, with a direction.

    Zero change counts as up.  Bars with a NaN close are left out.
    """
    kept = bars.where(~F.isnan("close"))
    change, percent = change_columns(F.col("open"), F.col("close"))
    return kept.select(
        "symbol",
        "date",
        "open",
        "close",
        change.alias("change"),
        percent.alias("change_percent"),
        F.when(change >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def session_ordinal(bars: DataFrame) -> DataFrame:
    """Number each symbol's bars from zero in date order; gaps take no number."""
    by_date = Window.partitionBy("symbol").orderBy("date")
    return bars.select("symbol", "date", (F.row_number().over(by_date) - 1).cast("int").alias("ordinal"))


def close_series(bars: DataFrame) -> DataFrame:
    """Chronological close series per symbol, labelled for charting."""
    by_date = Window.partitionBy("symbol").orderBy("date")
    return bars.select(
        "symbol",
        F.concat(F.col("symbol"), F.lit(" Price")).alias("series"),
        F.date_format("date", "yyyy-MM-dd").alias("date_label"),
        "close",
        (F.row_number().over(by_date) - 1).cast("int").alias("ordinal"),
    )


def bar_restatements(bar_log: DataFrame) -> DataFrame:
    """How often later fetches restated each symbol-day bar, and by how much.

    Accepted bars of every fetch are ordered by ``(batch_id, seq)`` within
    their ``(symbol, date)``; a fetch restates the bar when its close or
    volume differs from the previous fetch's.  The window holds the fetches
    of one symbol-day, a number bounded by how often history is re-fetched.

    Output: symbol, date, fetches, restatements, first_close, final_close and
    max_close_change (the largest absolute close change between consecutive
    fetches, null when the bar was fetched once).
    """
    cols = ["batch_id", "seq", "symbol", "date", "close", "volume"]
    rows = once_per_identity(accepted_bars(bar_log).select(*cols), ("batch_id", "seq"))
    order = Window.partitionBy("symbol", "date").orderBy("batch_id", "seq")
    prev_close, prev_volume = F.lag("close").over(order), F.lag("volume").over(order)
    stepped = rows.select(
        "symbol", "date", "batch_id", "seq", "close",
        F.when(prev_close.isNotNull(), (F.col("close") != prev_close) | (F.col("volume") != prev_volume)).alias("_restated"),
        F.abs(F.col("close") - prev_close).alias("_change"),
    )
    ordering = F.struct("batch_id", "seq")
    return stepped.groupBy("symbol", "date").agg(
        F.count("*").cast("bigint").alias("fetches"),
        F.count(F.when(F.col("_restated"), 1)).cast("bigint").alias("restatements"),
        F.min_by("close", ordering).alias("first_close"),
        F.max_by("close", ordering).alias("final_close"),
        F.max("_change").alias("max_close_change"),
    )


# DuckDB SQL for the current bars; the bar queries build on it.
CURRENT_BARS_SQL = """
WITH bl AS (SELECT DISTINCT * FROM bar_log),
rejected AS (
  SELECT batch_id, symbol FROM bl GROUP BY 1, 2
  HAVING bool_or(symbol IS NULL OR length(symbol) > 10 OR date IS NULL OR open IS NULL OR high IS NULL
                 OR low IS NULL OR close IS NULL OR volume IS NULL)
),
accepted AS (SELECT bl.* FROM bl ANTI JOIN rejected r ON bl.batch_id = r.batch_id AND bl.symbol = r.symbol)
SELECT symbol, "timestamp", date, open, high, low, close, volume, stock_splits, dividends
FROM accepted
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY batch_id DESC, seq DESC) = 1
"""

MONTH_OF_BARS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
dated AS (SELECT *, max(date) OVER (PARTITION BY symbol) AS as_of FROM cur)
SELECT symbol, "timestamp", date, open, high, low, close, volume, stock_splits, dividends
FROM dated WHERE date > as_of - INTERVAL 1 MONTH AND date <= as_of
"""

DAILY_PRICE_HISTORY_SQL = f"""
WITH kept AS ({MONTH_OF_BARS_SQL})
SELECT symbol, CAST(date AS TIMESTAMPTZ) AS "timestamp", date,
       first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume,
       coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0) AS stock_splits,
       sum(coalesce(dividends, 0)) AS dividends, '1mo' AS period, '1d' AS "interval"
FROM kept GROUP BY symbol, date
"""

BAR_CHANGE_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT symbol, date, open, close, close - open AS change,
       CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS change_percent,
       CASE WHEN close - open >= 0 THEN 'up' ELSE 'down' END AS direction
FROM cur WHERE NOT isnan(close)
"""

SESSION_ORDINAL_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT symbol, date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS INTEGER) AS ordinal
FROM cur
"""

CLOSE_SERIES_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT symbol, symbol || ' Price' AS series, strftime(date, '%Y-%m-%d') AS date_label, close,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS INTEGER) AS ordinal
FROM cur
"""

BAR_RESTATEMENTS_SQL = """
WITH bl AS (SELECT DISTINCT * FROM bar_log),
rejected AS (
  SELECT batch_id, symbol FROM bl GROUP BY 1, 2
  HAVING bool_or(symbol IS NULL OR length(symbol) > 10 OR date IS NULL OR open IS NULL OR high IS NULL
                 OR low IS NULL OR close IS NULL OR volume IS NULL)
),
accepted AS (SELECT bl.* FROM bl ANTI JOIN rejected r ON bl.batch_id = r.batch_id AND bl.symbol = r.symbol),
stepped AS (
  SELECT symbol, date, batch_id, seq, close,
         lag(close) OVER w AS pc, lag(volume) OVER w AS pv, volume
  FROM accepted WINDOW w AS (PARTITION BY symbol, date ORDER BY batch_id, seq)
)
SELECT symbol, date, count(*) AS fetches,
       count(*) FILTER (WHERE pc IS NOT NULL AND (close <> pc OR volume <> pv)) AS restatements,
       first(close ORDER BY batch_id, seq) AS first_close, last(close ORDER BY batch_id, seq) AS final_close,
       max(abs(close - pc)) AS max_close_change
FROM stepped GROUP BY 1, 2
"""

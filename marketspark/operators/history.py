"""Work on whole price histories: gaps to backfill, prices adjusted for splits
and dividends, sector summaries and a replay of past forecasts.

Windows run per symbol over current bars, of which there is one for each
trading day, so their partitions are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.bars import CURRENT_BARS_SQL, SYMBOL_LIMIT, accepted_bars, change_columns

MONTH_ROWS = 31
"""Most bars that a month before a date can hold."""


def history_gaps(bar_log: DataFrame) -> DataFrame:
    """Stretches of sessions that each symbol's stored history lacks.

    Sessions are the dates on which any symbol has an accepted bar.  A symbol
    is expected in each from its first date in the log, rejected fetches
    included, to the last of all.  Gaps are the jumps between the session
    numbers of neighbouring bars, so missing days are never listed one by one.

    Output: symbol, gap_start and gap_end (first and last missing session), sessions.
    """
    held = accepted_bars(bar_log).select("symbol", "date").distinct()
    is_session = held.select("date").distinct().withColumn("session", F.lit(1))
    dates = bar_log.where("date is not null").select("date").distinct().join(is_session, "date", "left")
    # One row for each date of the log, so one window over all of them is small.
    days = dates.select(
        "date", F.coalesce("session", F.lit(0)).alias("session"),
        F.coalesce(F.sum("session").over(Window.orderBy("date")), F.lit(0)).alias("number"),
        F.coalesce(F.sum("session").over(Window.partitionBy()), F.lit(0)).alias("total"),
    )
    known = bar_log.where(F.length("symbol") <= SYMBOL_LIMIT)
    begins = known.groupBy("symbol").agg(F.min("date").alias("date")).join(days, "date")
    borders = begins.select("symbol", F.explode(F.array(F.col("number") - F.col("session"), F.col("total") + 1)).alias("number"))
    marks = held.join(days, "date").select("symbol", "number").union(borders)
    following = F.lead("number").over(Window.partitionBy("symbol").orderBy("number"))
    jumps = marks.withColumn("next", following).where("next - number > 1")
    numbered = days.where("session = 1")
    start = numbered.select(F.col("number").alias("first"), F.col("date").alias("gap_start"))
    end = numbered.select(F.col("number").alias("last"), F.col("date").alias("gap_end"))
    gaps = jumps.select("symbol", (F.col("number") + 1).alias("first"), (F.col("next") - 1).alias("last"))
    return gaps.join(start, "first").join(end, "last").select(
        "symbol", "gap_start", "gap_end", (F.col("last") - F.col("first") + 1).alias("sessions")
    )


def positive(value: Column) -> Column:
    """Above zero and finite; NaN, which sorts above all numbers, is not."""
    return (value > 0) & (value < float("inf"))


def adjusted_history(bars: DataFrame) -> DataFrame:
    """Each symbol's prices and volumes restated for later splits and dividends.

    A split divides all earlier prices by its ratio and multiplies their
    volumes.  A dividend scales earlier prices by what was left of the close
    before it; one as large as that close is ignored.  Bars with a NaN close
    are left out, but their splits and dividends count.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    # Read from the last date back, so that each day adds one factor to those before it.
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(~F.isnan("close"), F.col("close")), ignorenulls=True).over(earlier)
    events = bars.withColumn("before", before).select(
        "symbol", "date", "open", "high", "low", "close", "volume",
        F.when(positive(F.col("stock_splits")), F.col("stock_splits")).otherwise(1.0).alias("split"),
        F.when(positive(F.col("dividends")) & (F.col("dividends") < F.col("before")), 1 - F.col("dividends") / F.col("before"))
        .otherwise(1.0).alias("left"),
    )
    factors = events.withColumns({
        "splits": F.coalesce(F.product("split").over(later), F.lit(1.0)),
        "lefts": F.coalesce(F.product("left").over(later), F.lit(1.0)),
    })
    prices = [(F.col(c) * F.col("lefts") / F.col("splits")).alias(f"adjusted_{c}") for c in ("open", "high", "low", "close")]
    return factors.where(~F.isnan("close")).select(
        "symbol", "date", "close", *prices, (F.col("volume") * F.col("splits")).alias("adjusted_volume")
    )


def sector_daily_summary(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per sector and day: symbols that rose (or stayed) and fell, mean percent change, volume.

    Symbols without a profile or a sector count under ``N/A``.
    """
    sectors = profiles.select("symbol", F.trim("sector").alias("sector"))
    change, percent = change_columns(F.col("open"), F.col("close"))
    sector = F.when(F.col("sector") != "", F.col("sector")).otherwise("N/A")
    return bars.where(~F.isnan("close")).join(sectors, "symbol", "left").groupBy(sector.alias("sector"), "date").agg(
        F.count_if(F.col("close") >= F.col("open")).alias("rising"),
        F.count_if(F.col("close") < F.col("open")).alias("falling"),
        F.avg(percent).alias("mean_change_percent"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    )


def forecast_backtest(bars: DataFrame, days: int = 5) -> DataFrame:
    """How far the one-month trend, drawn on every past day, missed the later closes.

    Each day with a full month behind it is an origin.  Its line is fitted to
    the month's closes and held against the bars of the next ``days`` calendar
    days.  ``naive_abs_error`` is the error of expecting no change at all.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    bar = F.struct("date", "close")
    month_ago = F.add_months("date", -1)
    origins = bars.where(~F.isnan("close")).select(
        "symbol", "date", "close",
        F.min("date").over(Window.partitionBy("symbol")).alias("first_date"),
        F.collect_list(bar).over(by_date.rowsBetween(-MONTH_ROWS, 0)).alias("recent"),
        F.collect_list(bar).over(by_date.rowsBetween(1, max(days, 1))).alias("following"),
    ).where(month_ago >= F.col("first_date"))
    y = F.transform(F.filter("recent", lambda b: b["date"] > month_ago), lambda b: b["close"])
    fitted = origins.withColumn("y", y).withColumn("n", F.size("y").cast("double"))
    middle = (F.col("n") - 1) / 2
    zero = F.lit(0.0)
    fitted = fitted.withColumn("mean", F.aggregate("y", zero, lambda a, v: a + v) / F.col("n"))
    spread = F.transform("y", lambda v, i: (i - middle) * (v - F.col("mean")))
    slope = F.aggregate(spread, zero, lambda a, v: a + v) / (F.col("n") * (F.col("n") * F.col("n") - 1) / 12)
    fitted = fitted.withColumn("slope", F.when(F.col("n") > 1, slope).otherwise(0.0))
    tested = fitted.select("symbol", "date", "close", "n", "mean", "slope", F.explode("following").alias("later"))
    step = F.date_diff("later.date", "date")
    error = F.col("mean") + F.col("slope") * (middle + F.col("step")) - F.col("later.close")
    return tested.withColumn("step", step).where(F.col("step") <= days).groupBy("symbol", "step").agg(
        F.count("*").alias("forecasts"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(F.abs(F.col("close") - F.col("later.close"))).alias("naive_abs_error"),
    )


# DuckDB SQL for the same results, with every expected session and forecast written out.
HISTORY_GAPS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
sessions AS (SELECT date, row_number() OVER (ORDER BY date) AS k FROM (SELECT DISTINCT date FROM cur)),
begins AS (SELECT symbol, min(date) AS first_date FROM bar_log WHERE length(symbol) <= 10 GROUP BY symbol),
missing AS (
  SELECT b.symbol, s.date, s.k FROM begins b JOIN sessions s ON s.date >= b.first_date
  ANTI JOIN cur c ON c.symbol = b.symbol AND c.date = s.date
),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY symbol ORDER BY k) AS run FROM missing)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions FROM runs GROUP BY symbol, run
"""

ADJUSTED_HISTORY_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
events AS (
  SELECT c.*, CASE WHEN stock_splits > 0 AND NOT isnan(stock_splits) THEN stock_splits ELSE 1 END AS r,
         (SELECT arg_max(p.close, p.date) FROM cur p WHERE p.symbol = c.symbol AND p.date < c.date AND NOT isnan(p.close)) AS b
  FROM cur c
),
factors AS (
  SELECT *, CASE WHEN dividends > 0 AND NOT isnan(dividends) AND dividends < b THEN 1 - dividends / b ELSE 1 END AS f FROM events
),
later AS (
  SELECT *, coalesce(product(r) OVER w, 1) AS rs, coalesce(product(f) OVER w, 1) AS fs FROM factors
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT symbol, date, close, open * fs / rs AS adjusted_open, high * fs / rs AS adjusted_high, low * fs / rs AS adjusted_low,
       close * fs / rs AS adjusted_close, volume * rs AS adjusted_volume
FROM later WHERE NOT isnan(close)
"""

SECTOR_DAILY_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
prof AS (
  SELECT symbol, trim(sector) AS sector FROM profile_log
  WHERE coalesce(name, description, country, industry, sector, website) IS NOT NULL
     OR employees IS NOT NULL OR market_cap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY batch_id DESC, seq DESC) = 1
)
SELECT coalesce(nullif(sector, ''), 'N/A') AS sector, date,
       count(*) FILTER (WHERE close >= open) AS rising, count(*) FILTER (WHERE close < open) AS falling,
       avg(CASE WHEN open <> 0 THEN (close - open) / open * 100 END) AS mean_change_percent,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM cur LEFT JOIN prof USING (symbol) WHERE NOT isnan(close) GROUP BY 1, 2
"""

FORECAST_BACKTEST_SQL = f"""
WITH cur AS (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k,
                    min(date) OVER (PARTITION BY symbol) AS first_date
             FROM ({CURRENT_BARS_SQL}) WHERE NOT isnan(close)),
lines AS (
  SELECT o.symbol, o.date, o.close, CASE WHEN count(*) > 1 THEN regr_slope(b.close, b.k - o.k) ELSE 0 END AS slope,
         CASE WHEN count(*) > 1 THEN regr_intercept(b.close, b.k - o.k) ELSE o.close END AS level
  FROM cur o JOIN cur b ON b.symbol = o.symbol AND b.date > o.date - INTERVAL 1 MONTH AND b.date <= o.date
  WHERE o.date - INTERVAL 1 MONTH >= o.first_date GROUP BY o.symbol, o.date, o.close
),
tested AS (
  SELECT l.symbol, CAST(a.date - l.date AS INTEGER) AS step, l.level + l.slope * (a.date - l.date) - a.close AS error,
         l.close - a.close AS naive
  FROM lines l JOIN cur a ON a.symbol = l.symbol AND a.date > l.date AND a.date <= l.date + 5
)
SELECT symbol, step, count(*) AS forecasts, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       avg(abs(naive)) AS naive_abs_error
FROM tested GROUP BY symbol, step
"""

"""Chart indicators and risk figures from adjusted price histories.

A symbol has one row a day, so its whole history is a short series.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.history import ADJUSTED_HISTORY_SQL

INDICATORS = "symbol string, date date, close double, sma_20 double, sma_50 double, macd double, macd_signal double, rsi_14 double"


def exponential(values: pd.Series, days: int) -> pd.Series:
    """An average that starts at the first value and moves 2 / (days + 1) of the way to each next one."""
    return values.ewm(span=days, adjust=False).mean()


def wilder(values: pd.Series, days: int = 14) -> pd.Series:
    """The mean of the first ``days`` values, then moved 1 / days of the way to each next one."""
    if len(values) < days:
        return values.iloc[:0]
    start = pd.Series([values.iloc[:days].mean()], index=values.index[days - 1 : days])
    return pd.concat([start, values.iloc[days:]]).ewm(alpha=1 / days, adjust=False).mean()


def indicators_of(bars: pd.DataFrame) -> pd.DataFrame:
    """Indicators of one symbol's bars; the first ones lack the days that they look back on."""
    bars = bars.sort_values("date", ignore_index=True)
    close = bars["close"]
    macd = (exponential(close, 12) - exponential(close, 26)).iloc[25:]
    change = close.diff().iloc[1:]
    gain, loss = wilder(change.clip(lower=0)), wilder(-change.clip(upper=0))
    return bars.assign(
        sma_20=close.rolling(20).mean(), sma_50=close.rolling(50).mean(), macd=macd, macd_signal=exponential(macd, 9),
        rsi_14=(100 * gain / (gain + loss)).where(gain + loss > 0, 50.0),
    )


def chart_indicators(adjusted: DataFrame) -> DataFrame:
    """Moving averages, MACD with its signal line and relative strength for every symbol and day.

    Each exponential average builds on the day before, which no window
    function can express, so a symbol's series goes through pandas.
    """
    series = adjusted.select("symbol", "date", F.col("adjusted_close").alias("close"))
    return series.groupBy("symbol").applyInPandas(indicators_of, INDICATORS)


def symbol_risk(adjusted: DataFrame, months: int = 12) -> DataFrame:
    """Volatility, beta against all symbols' mean return, and the deepest fall, over each symbol's last months.

    A return needs a price in the session just before.  Sessions are the dates
    on which any symbol has a price.  Symbols with fewer than two returns are
    left out.
    """
    priced = adjusted.where("adjusted_close > 0").select("symbol", "date", F.col("adjusted_close").alias("price"))
    # One row for each date, so numbering them in one window is cheap.
    sessions = priced.select("date").distinct().withColumn("session", F.row_number().over(Window.orderBy("date")))
    by_date = Window.partitionBy("symbol").orderBy("date")
    follows = F.lag("session").over(by_date) == F.col("session") - 1
    returns = priced.join(sessions, "date").withColumn("return", F.when(follows, F.col("price") / F.lag("price").over(by_date) - 1))
    market = returns.groupBy("date").agg(F.avg("return").alias("market"))
    last = F.max("date").over(Window.partitionBy("symbol"))
    period = returns.join(market, "date").withColumn("last", last).where(F.col("date") > F.add_months("last", -months))
    fallen = period.withColumn("fall", 1 - F.col("price") / F.max("price").over(by_date))
    moved = F.when(F.col("return").isNotNull(), F.col("market"))
    found = fallen.groupBy("symbol").agg(
        F.count("return").alias("returns"),
        F.stddev_samp("return").alias("volatility"),
        F.covar_samp("return", moved).alias("shared"),
        F.var_samp(moved).alias("variance"),
        F.max("fall").alias("max_drawdown"),
        F.min_by("date", F.struct(-F.col("fall"), "date")).alias("trough"),
    )
    return found.where("returns >= 2").select(
        "symbol", "returns", "volatility", F.when(F.col("variance") != 0, F.col("shared") / F.col("variance")).alias("beta"),
        "max_drawdown", F.when(F.col("max_drawdown") != 0, F.col("trough")).alias("trough_date"),
    )


SYMBOL_RISK_SQL = f"""
WITH p AS (SELECT symbol, date, adjusted_close AS price FROM ({ADJUSTED_HISTORY_SQL}) WHERE adjusted_close > 0),
s AS (SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM p)),
r AS (SELECT p.*, p.price / b.price - 1 AS r FROM p JOIN s USING (date) LEFT JOIN p AS b ON b.symbol = p.symbol AND b.date = s.before),
m AS (SELECT date, avg(r) AS m FROM r GROUP BY date),
y AS (SELECT r.*, m, max(date) OVER (PARTITION BY symbol) AS last FROM r JOIN m USING (date)),
f AS (SELECT *, 1 - price / max(price) OVER (PARTITION BY symbol ORDER BY date) AS fall FROM y WHERE date > last - INTERVAL 12 MONTH)
SELECT symbol, count(r) AS returns, stddev_samp(r) AS volatility,
       covar_samp(r, m) / nullif(var_samp(m) FILTER (WHERE r IS NOT NULL), 0) AS beta, max(fall) AS max_drawdown,
       CASE WHEN max(fall) <> 0 THEN arg_max(date, fall ORDER BY date) END AS trough_date
FROM f GROUP BY symbol HAVING count(r) >= 2
"""

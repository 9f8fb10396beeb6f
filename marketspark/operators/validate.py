"""The stores' not-null and length rules, with a reason for every reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators.bars import BAR_REQUIRED, rejected_fetches
from marketspark.operators.profiles import TEXT_LIMITS, failed_fetch
from marketspark.sources.tables import once_per_identity

SYMBOL_LIMIT = 10
CURRENCY_LIMIT = 3
QUOTE_REQUIRED = ("price", "change", "change_percent", "currency", "timestamp")


def _bad_symbol():
    return F.col("symbol").isNull() | (F.length("symbol") > SYMBOL_LIMIT)


def _any_null(cols):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def bar_reasons(bar_log: DataFrame) -> DataFrame:
    """Bars with ``symbol``, ``missing`` or ``batch`` (a rejected sibling in the fetch)."""
    own = F.when(_bad_symbol(), "symbol").when(_any_null(BAR_REQUIRED), "missing")
    bars = once_per_identity(bar_log.select("batch_id", "seq", "symbol", own.alias("_own")), ("batch_id", "seq"))
    rejected = rejected_fetches(bar_log).withColumn("_sibling", F.lit(True))
    flagged = bars.join(rejected, ["batch_id", "symbol"], "left")
    reason = F.coalesce(F.col("_own"), F.when(F.col("_sibling"), F.lit("batch")))
    return flagged.select(
        F.lit("bar_log").alias("table_name"), "batch_id", "seq", "symbol", reason.alias("reject_reason")
    )


def quote_reasons(quote_log: DataFrame) -> DataFrame:
    """Quotes with ``symbol``, ``missing`` or ``length`` (currency over three)."""
    reason = (
        F.when(_bad_symbol(), "symbol")
        .when(_any_null(QUOTE_REQUIRED), "missing")
        .when(F.length("currency") > CURRENCY_LIMIT, "length")
    )
    quotes = quote_log.select(
        F.lit("quote_log").alias("table_name"), "batch_id", "seq", "symbol", reason.alias("reject_reason")
    )
    return once_per_identity(quotes, ("batch_id", "seq"))


def profile_reasons(profile_log: DataFrame) -> DataFrame:
    """Profiles with ``symbol``, ``length`` or ``failed_fetch``."""
    long_text = F.lit(False)
    for c, limit in TEXT_LIMITS.items():
        long_text = long_text | (F.coalesce(F.length(c), F.lit(0)) > limit)
    reason = F.when(_bad_symbol(), "symbol").when(long_text, "length").when(failed_fetch(), "failed_fetch")
    profiles = profile_log.select(
        F.lit("profile_log").alias("table_name"), "batch_id", "seq", "symbol", reason.alias("reject_reason")
    )
    return once_per_identity(profiles, ("batch_id", "seq"))


def validate_rows(bar_log: DataFrame, quote_log: DataFrame, profile_log: DataFrame) -> DataFrame:
    """Every stored row of the three logs with its reject reason, null when accepted.

    Reasons are computed row by row first, so removing replayed copies only
    shuffles the identity, the symbol and the reason, never long text.
    """
    return bar_reasons(bar_log).unionByName(quote_reasons(quote_log)).unionByName(profile_reasons(profile_log))


# DuckDB SQL for every stored row's reject reason.
REJECT_REASONS_SQL = """
WITH bl AS (SELECT DISTINCT * FROM bar_log),
bars AS (
  SELECT batch_id, seq, symbol,
         CASE WHEN symbol IS NULL OR length(symbol) > 10 THEN 'symbol'
              WHEN date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                   OR volume IS NULL THEN 'missing' END AS own
  FROM bl
)
SELECT 'bar_log' AS table_name, batch_id, seq, symbol,
       coalesce(own, CASE WHEN count(own) OVER (PARTITION BY batch_id, symbol) > 0 THEN 'batch' END)
         AS reject_reason
FROM bars
UNION ALL
SELECT 'quote_log', batch_id, seq, symbol,
       CASE WHEN symbol IS NULL OR length(symbol) > 10 THEN 'symbol'
            WHEN price IS NULL OR change IS NULL OR change_percent IS NULL OR currency IS NULL
                 OR "timestamp" IS NULL THEN 'missing'
            WHEN length(currency) > 3 THEN 'length' END
FROM (SELECT DISTINCT * FROM quote_log) AS q
UNION ALL
SELECT 'profile_log', batch_id, seq, symbol,
       CASE WHEN symbol IS NULL OR length(symbol) > 10 THEN 'symbol'
            WHEN coalesce(length(name), 0) > 100 OR coalesce(length(country), 0) > 100
                 OR coalesce(length(industry), 0) > 100 OR coalesce(length(sector), 0) > 100
                 OR coalesce(length(website), 0) > 255 THEN 'length'
            WHEN name IS NULL AND description IS NULL AND country IS NULL AND industry IS NULL
                 AND sector IS NULL AND employees IS NULL AND market_cap IS NULL AND website IS NULL
                 THEN 'failed_fetch' END
FROM (SELECT DISTINCT * FROM profile_log) AS p
"""

"""Company profiles: failed fetches, the current profile and length limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.keyed import latest_per_key

PROFILE_ATTRIBUTES = ("name", "description", "country", "industry", "sector", "employees", "market_cap", "website")
PROFILE_COLUMNS = ("symbol", *PROFILE_ATTRIBUTES, "fetched_at")
TRACKED = tuple(c for c in PROFILE_ATTRIBUTES if c != "market_cap")
"""Attributes whose changes make a new version; market value moves with the price."""
# Length limits of the profile store.
TEXT_LIMITS = {"name": 100, "country": 100, "industry": 100, "sector": 100, "website": 255}
SYMBOL_LIMIT = 10


def failed_fetch() -> Column:
    """A profile fetch that returned nothing: every attribute is null."""
    cond = F.lit(True)
    for c in PROFILE_ATTRIBUTES:
        cond = cond & F.col(c).isNull()
    return cond


def too_long() -> Column:
    """A text attribute over the store's limit (Unicode characters)."""
    cond = F.lit(False)
    for c, limit in TEXT_LIMITS.items():
        cond = cond | (F.coalesce(F.length(c), F.lit(0)) > limit)
    return cond


def symbol_too_long() -> Column:
    return F.col("symbol").isNull() | (F.length("symbol") > SYMBOL_LIMIT)


def current_profiles(profile_log: DataFrame) -> DataFrame:
    """The current profile per symbol: the last non-failed fetch, values as they are."""
    fetched = profile_log.where(~failed_fetch())
    return latest_per_key(fetched.select("batch_id", "seq", *PROFILE_COLUMNS), ["symbol"]).select(*PROFILE_COLUMNS)


def accepted_profiles(profile_log: DataFrame) -> DataFrame:
    """Profiles the profile log accepts: fetched, within length limits."""
    return profile_log.where(~failed_fetch() & ~symbol_too_long() & ~too_long())


def profile_history(profile_log: DataFrame) -> DataFrame:
    """Dated versions of each company's profile, to look up what was known at any time.

    Text loses surrounding spaces.  What a fetch lacks (null, empty text or 0)
    stays as last known.  A version begins at a symbol's first fetch and where
    a tracked value changes, and holds until the next one.
    """
    fetched = latest_per_key(profile_log.where(~failed_fetch()).select("symbol", "fetched_at", "batch_id", "seq", *TRACKED), ["symbol", "fetched_at"])
    by_time = Window.partitionBy("symbol").orderBy("fetched_at")
    given = {c: F.when(F.col(c) != 0, F.col(c)) if c == "employees" else F.when(F.trim(c) != "", F.trim(c)) for c in TRACKED}
    known = fetched.select("symbol", "fetched_at", *(F.last(value, ignorenulls=True).over(by_time).alias(c) for c, value in given.items()))
    values = F.struct(*TRACKED)
    before = F.lag(values).over(by_time)
    versions = known.withColumn("begins", before.isNull() | ~before.eqNullSafe(values)).where("begins")
    return versions.select("symbol", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"), *TRACKED)


def _history_sql() -> str:
    given = [f"nullif(employees, 0) AS {c}" if c == "employees" else f"nullif(trim({c}), '') AS {c}" for c in TRACKED]
    known = [f"last_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY fetched_at) AS {c}" for c in TRACKED]
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED)
    return f"""
WITH f AS (SELECT symbol, fetched_at, {", ".join(given)} FROM profile_log
           WHERE coalesce(name, description, country, industry, sector, website) IS NOT NULL OR employees IS NOT NULL OR market_cap IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY batch_id DESC, seq DESC) = 1),
k AS (SELECT symbol, fetched_at, {", ".join(known)} FROM f),
v AS (SELECT * FROM k WINDOW w AS (PARTITION BY symbol ORDER BY fetched_at) QUALIFY row_number() OVER w = 1 OR {changed})
SELECT symbol, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS valid_to, {", ".join(TRACKED)} FROM v
"""


# DuckDB SQL: the versions.
PROFILE_HISTORY_SQL = _history_sql()

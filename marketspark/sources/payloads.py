"""Parsing landed provider responses into ticks, statuses and profiles.

Each row of ``landed_payloads`` is one raw response.  Parsing filters on
``endpoint`` first (a pushed Parquet filter) and reads the body with
``from_json`` against a declared schema, row by row with no shuffle.
Re-landed copies of a response parse to identical rows, so copies are
removed from the parsed rows (which carry ``payload_id``) rather than from
the raw bodies: only the much narrower parsed rows cross the network.  Containers are read as JSON text and parsed element by element, and
leaves are read as strings and cast with ``try_cast``, so a bad element or
value drops only itself: never its neighbours, never the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.numeric import as_price, as_volume, is_integer_text, numeric_text
from marketspark.schemas import INFO_BODY, SERIES_ENTRY
from marketspark.sources.tables import once_per_identity

ALPHA_VANTAGE = "Alpha Vantage"
YAHOO_FINANCE = "Yahoo Finance"
TICK_COLUMNS = ("payload_id", "symbol", "timestamp", "price", "volume", "source")
SOURCE_TICK_COLUMNS = ("payload_id", "position", "symbol", "price", "volume", "timestamp", "source")

# Chart request parameters that the historical timeframes map to.
INTRADAY_PARAMS = "interval=5m&range=1d"
WEEKLY_PARAMS = "interval=1d&range=1y"

# The eight profile attributes, as the provider names them.
INFO_FIELDS = (
    "shortName", "sector", "industry", "country", "website", "marketCap", "fullTimeEmployees",
    "longBusinessSummary",
)

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
_TEXT_ARRAY = T.ArrayType(T.StringType())
_QUOTE_ELEMENT = "symbol string, regularMarketPrice string, regularMarketVolume string, regularMarketTime string"
_CHART = "chart struct<result:array<string>>"
_CHART_RESULT = (
    "timestamp array<string>, indicators struct<quote:array<struct<close:array<string>,volume:array<string>>>>"
)


def landed(payloads: DataFrame, *endpoints: str) -> DataFrame:
    """Payloads of the given endpoints, copies included."""
    return payloads.where(F.col("endpoint").isin(*endpoints))


def _once(parsed: DataFrame) -> DataFrame:
    """Parsed rows of re-landed copies, each once (rows carry ``payload_id``)."""
    return once_per_identity(parsed, ["payload_id"])


def json_keys(body: Column) -> Column:
    """Top-level keys of a JSON object; null when the text is not an object."""
    return F.json_object_keys(body)


def is_json_object(body: Column) -> Column:
    return json_keys(body).isNotNull()


def _gq_fields(body: Column) -> tuple[Column, Column]:
    quote = F.from_json(body, "`Global Quote` struct<`05. price`:string,`06. volume`:string>")["Global Quote"]
    return quote["05. price"], quote["06. volume"]


def _gq_usable(body: Column) -> Column:
    price, volume = _gq_fields(body)
    return (
        is_json_object(body)
        & as_price(price).isNotNull()
        & numeric_text(volume).isNotNull()
        & as_volume(volume).isNotNull()
    )


def global_quote_ticks(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One tick per usable ``Global Quote`` object, at fetch time.

    The symbol is the requested one; a bad response costs only its own row.
    ``carry`` names payload columns to keep beside each tick.
    """
    rows = landed(payloads, "global_quote")
    price, volume = _gq_fields(F.col("body"))
    ticks = rows.where(_gq_usable(F.col("body"))).select(
        "payload_id",
        "symbol",
        F.col("fetched_at").alias("timestamp"),
        as_price(price).alias("price"),
        as_volume(volume).alias("volume"),
        F.lit(ALPHA_VANTAGE).alias("source"),
        *carry,
    )
    return _once(ticks)


def payload_status(payloads: DataFrame) -> DataFrame:
    """Classify each global-quote response; the first matching rule wins.

    ``malformed`` (not a JSON object), ``ok`` (a usable quote object),
    ``malformed`` (a quote object that is not usable), ``rate_limited``
    (``Note``), ``error`` (``Error Message``), else ``ignored``.
    """
    rows = landed(payloads, "global_quote")
    keys = json_keys(F.col("body"))
    status = (
        F.when(keys.isNull(), "malformed")
        .when(_gq_usable(F.col("body")), "ok")
        .when(F.array_contains(keys, "Global Quote"), "malformed")
        .when(F.array_contains(keys, "Note"), "rate_limited")
        .when(F.array_contains(keys, "Error Message"), "error")
        .otherwise("ignored")
    )
    return _once(rows.select("payload_id", "symbol", "fetched_at", status.alias("status")))


def payload_status_summary(payloads: DataFrame) -> DataFrame:
    """Distinct global-quote payloads per UTC fetch date and status."""
    status = payload_status(payloads)
    return status.groupBy(F.to_date("fetched_at").alias("date"), "status").agg(
        F.count("*").cast("bigint").alias("payloads")
    )


def _series_ticks(payloads: DataFrame, endpoint: str, field: str, key_pattern: str, key_format: str) -> DataFrame:
    rows = landed(payloads, endpoint)
    series = F.from_json("body", T.StructType([T.StructField(field, _TEXT_MAP)]))[field]
    entries = rows.select("payload_id", "symbol", F.explode(series).alias("key", "entry"))
    entry = F.from_json("entry", SERIES_ENTRY)
    parsed = entries.select(
        "payload_id",
        "symbol",
        F.when(F.col("key").rlike(key_pattern), F.try_to_timestamp("key", F.lit(key_format))).alias("timestamp"),
        as_price(entry["4. close"]).alias("price"),
        as_volume(entry["5. volume"]).alias("volume"),
        F.lit(ALPHA_VANTAGE).alias("source"),
    )
    return _once(parsed.dropna(subset=["timestamp", "price", "volume"]))


def daily_series_ticks(payloads: DataFrame) -> DataFrame:
    """One tick per dated entry of ``Time Series (Daily)``, at midnight UTC."""
    return _series_ticks(
        payloads, "daily_series", "Time Series (Daily)", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"
    )


def intraday_series_ticks(payloads: DataFrame) -> DataFrame:
    """One tick per entry of ``Time Series (5min)``, the key read as UTC."""
    return _series_ticks(
        payloads,
        "intraday_series",
        "Time Series (5min)",
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
        "yyyy-MM-dd HH:mm:ss",
    )


def batch_quote_ticks(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One tick per ``quoteResponse.result`` element with a symbol, price and volume.

    Time is ``regularMarketTime`` in epoch seconds when numeric, else the
    fetch time.  An incomplete element is dropped alone.  ``carry`` names
    payload columns to keep beside each tick.
    """
    rows = landed(payloads, "batch_quote")
    result = F.from_json("body", "quoteResponse struct<result:array<string>>")
    kept = ["payload_id", "fetched_at", *[c for c in carry if c != "fetched_at"]]
    elements = rows.select(*kept, F.posexplode(result["quoteResponse"]["result"]).alias("position", "element"))
    el = F.from_json("element", _QUOTE_ELEMENT)
    market_time = numeric_text(el["regularMarketTime"])
    ticks = elements.select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        el["symbol"].alias("symbol"),
        as_price(el["regularMarketPrice"]).alias("price"),
        as_volume(el["regularMarketVolume"]).alias("volume"),
        F.coalesce(F.timestamp_seconds(market_time), F.col("fetched_at")).alias("timestamp"),
        F.lit(YAHOO_FINANCE).alias("source"),
        *carry,
    )
    return _once(ticks.where(
        F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("price").isNotNull() & F.col("volume").isNotNull()
    ))


def chart_ticks(payloads: DataFrame, params: str | None = None) -> DataFrame:
    """Zip ``chart.result[0]``'s timestamps, closes and volumes by position.

    A position is kept only when all three entries exist and are numbers, so
    positions past the end of a shorter array are dropped.  ``params``
    restricts to chart requests with exactly those parameters.
    """
    rows = landed(payloads, "chart")
    if params is not None:
        rows = rows.where(F.col("params") == F.lit(params))
    first = F.get(F.from_json("body", _CHART)["chart"]["result"], 0)
    result = F.from_json(first, _CHART_RESULT)
    quote = F.get(result["indicators"]["quote"], 0)
    zipped = F.arrays_zip(
        result["timestamp"].alias("t"), quote["close"].alias("c"), quote["volume"].alias("v")
    )
    points = rows.select("payload_id", "symbol", F.explode(zipped).alias("p"))
    ticks = points.select(
        "payload_id",
        "symbol",
        F.timestamp_seconds(numeric_text(F.col("p.t"))).alias("timestamp"),
        as_price(F.col("p.c")).alias("price"),
        as_volume(F.col("p.v")).alias("volume"),
        F.lit(YAHOO_FINANCE).alias("source"),
    )
    return _once(ticks.dropna(subset=["timestamp", "price", "volume"]))


def all_sources_ticks(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Both quote providers' ticks, unioned without deduplication."""
    cols = [*SOURCE_TICK_COLUMNS, *carry]
    gq = global_quote_ticks(payloads, carry).withColumn("position", F.lit(0))
    return gq.select(*cols).unionByName(batch_quote_ticks(payloads, carry).select(*cols))


def history_by_timeframe(payloads: DataFrame, timeframe: str | None = "daily", symbol: str | None = None) -> DataFrame:
    """Route a historical request by timeframe, compared ignoring case.

    ``daily`` reads the daily series; ``intraday`` and ``weekly`` read chart
    payloads fetched at five-minute and daily resolution; anything else gives
    no rows.  ``weekly`` returns daily points, not weekly bars.
    """
    choice = "daily" if timeframe is None else timeframe.lower()
    if symbol is not None:
        payloads = payloads.where(F.col("symbol") == F.lit(symbol))
    if choice == "daily":
        ticks = daily_series_ticks(payloads)
    elif choice == "intraday":
        ticks = chart_ticks(payloads, INTRADAY_PARAMS)
    elif choice == "weekly":
        ticks = chart_ticks(payloads, WEEKLY_PARAMS)
    else:
        ticks = daily_series_ticks(payloads).where(F.lit(False))
    return ticks.select(*TICK_COLUMNS)


def _info(payloads: DataFrame) -> DataFrame:
    return landed(payloads, "info").withColumn("_keys", json_keys(F.col("body")))


def company_profiles(payloads: DataFrame, with_fetch_time: bool = False) -> DataFrame:
    """Eight renamed company attributes per info response.

    A response counts when it is a JSON object holding at least one of the
    attributes.  Missing or null text becomes ``''``; a missing, null or
    non-integer number becomes 0.  ``with_fetch_time`` adds ``fetched_at``
    for the profile stores.
    """
    rows = _info(payloads)
    wanted = F.array(*[F.lit(k) for k in INFO_FIELDS])
    kept = rows.where(F.col("_keys").isNotNull() & F.arrays_overlap(F.col("_keys"), wanted))
    info = F.from_json("body", INFO_BODY)

    def text(field):
        return F.coalesce(info[field], F.lit(""))

    def whole(field):
        v = info[field]
        return F.when(is_integer_text(v), v.try_cast("bigint")).otherwise(F.lit(0)).cast("bigint")

    out = kept.select(
        "payload_id",
        "symbol",
        text("shortName").alias("name"),
        text("sector").alias("sector"),
        text("industry").alias("industry"),
        text("country").alias("country"),
        text("website").alias("website"),
        text("longBusinessSummary").alias("description"),
        F.coalesce(whole("marketCap"), F.lit(0).cast("bigint")).alias("market_cap"),
        F.coalesce(whole("fullTimeEmployees"), F.lit(0).cast("bigint")).alias("employees"),
        *([F.col("fetched_at")] if with_fetch_time else []),
    )
    return _once(out)


def reported_currency(payloads: DataFrame) -> DataFrame:
    """Per symbol, the ``currency`` of its latest info response that parses.

    Latest is the greatest ``(fetched_at, payload_id)``.  The value is null
    when that response has no currency; callers default it.  Copies of a
    response tie on that order and agree on the value, so they need no
    removal here.
    """
    rows = _info(payloads).where(F.col("_keys").isNotNull())
    currency = F.from_json("body", "currency string")["currency"]
    return rows.groupBy("symbol").agg(
        F.max_by(currency, F.struct("fetched_at", "payload_id")).alias("currency")
    )


# DuckDB SQL (session zone UTC) for the global-quote parsers.
_GLOBAL_QUOTE_FIELDS = """
  SELECT *,
         json_type(try(json(body))) = 'OBJECT' AS is_object,
         try(json_extract_string(body, '$."Global Quote"."05. price"')) AS p,
         try(json_extract_string(body, '$."Global Quote"."06. volume"')) AS v,
         try(json_exists(body, '$."Global Quote"')) AS has_quote,
         try(json_exists(body, '$.Note')) AS has_note,
         try(json_exists(body, '$."Error Message"')) AS has_error
  FROM (SELECT DISTINCT * FROM landed_payloads WHERE endpoint = 'global_quote') AS l
"""

GLOBAL_QUOTE_TICKS_SQL = f"""
WITH g AS ({_GLOBAL_QUOTE_FIELDS})
SELECT payload_id, symbol, fetched_at AS "timestamp", TRY_CAST(p AS DECIMAL(18,6)) AS price,
       CAST(trunc(TRY_CAST(v AS DECIMAL(38,6))) AS BIGINT) AS volume, 'Alpha Vantage' AS source
FROM g
WHERE coalesce(is_object, false) AND TRY_CAST(p AS DECIMAL(18,6)) IS NOT NULL
  AND TRY_CAST(v AS DECIMAL(38,6)) IS NOT NULL
"""

PAYLOAD_STATUS_SQL = f"""
WITH g AS ({_GLOBAL_QUOTE_FIELDS})
SELECT payload_id, symbol, fetched_at,
       CASE WHEN NOT coalesce(is_object, false) THEN 'malformed'
            WHEN TRY_CAST(p AS DECIMAL(18,6)) IS NOT NULL AND TRY_CAST(v AS DECIMAL(38,6)) IS NOT NULL THEN 'ok'
            WHEN has_quote THEN 'malformed'
            WHEN has_note THEN 'rate_limited'
            WHEN has_error THEN 'error'
            ELSE 'ignored' END AS status
FROM g
"""

PAYLOAD_STATUS_SUMMARY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS date, status, count(DISTINCT payload_id) AS payloads
FROM ({PAYLOAD_STATUS_SQL}) AS s GROUP BY 1, 2
"""

COMPANY_PROFILES_SQL = """
WITH info AS (SELECT *, try(json(body)) AS j FROM (SELECT DISTINCT * FROM landed_payloads WHERE endpoint = 'info') AS l),
kept AS (SELECT * FROM info WHERE json_type(j) = 'OBJECT'
         AND list_has_any(json_keys(j), ['shortName', 'sector', 'industry', 'country', 'website', 'marketCap',
                                         'fullTimeEmployees', 'longBusinessSummary']))
SELECT payload_id, symbol,
       coalesce(json_extract_string(j, '$.shortName'), '') AS name,
       coalesce(json_extract_string(j, '$.sector'), '') AS sector,
       coalesce(json_extract_string(j, '$.industry'), '') AS industry,
       coalesce(json_extract_string(j, '$.country'), '') AS country,
       coalesce(json_extract_string(j, '$.website'), '') AS website,
       coalesce(json_extract_string(j, '$.longBusinessSummary'), '') AS description,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(j, '$.marketCap'), '\\s*[+-]?[0-9]+\\s*')
                     THEN TRY_CAST(trim(json_extract_string(j, '$.marketCap')) AS BIGINT) END, 0) AS market_cap,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(j, '$.fullTimeEmployees'), '\\s*[+-]?[0-9]+\\s*')
                     THEN TRY_CAST(trim(json_extract_string(j, '$.fullTimeEmployees')) AS BIGINT) END, 0) AS employees
FROM kept
"""

BATCH_QUOTE_TICKS_SQL = """
WITH l AS (SELECT DISTINCT * FROM landed_payloads WHERE endpoint = 'batch_quote'),
arr AS (SELECT payload_id, fetched_at, try(json_extract(body, '$.quoteResponse.result')) AS a FROM l),
pos AS (SELECT payload_id, fetched_at, a, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS p
        FROM arr WHERE json_type(a) = 'ARRAY'),
el AS (SELECT payload_id, fetched_at, p, json_extract(a, '$[' || p || ']') AS x FROM pos),
t AS (
  SELECT payload_id, CAST(p AS INTEGER) AS position, json_extract_string(x, '$.symbol') AS symbol,
         TRY_CAST(json_extract_string(x, '$.regularMarketPrice') AS DECIMAL(18,6)) AS price,
         CAST(trunc(TRY_CAST(json_extract_string(x, '$.regularMarketVolume') AS DECIMAL(38,6))) AS BIGINT) AS volume,
         coalesce(to_timestamp(CAST(TRY_CAST(json_extract_string(x, '$.regularMarketTime') AS DECIMAL(38,6)) AS DOUBLE)),
                  fetched_at) AS "timestamp",
         'Yahoo Finance' AS source
  FROM el
)
SELECT * FROM t WHERE symbol IS NOT NULL AND symbol <> '' AND price IS NOT NULL AND volume IS NOT NULL
"""

ALL_SOURCES_TICKS_SQL = f"""
SELECT payload_id, 0 AS position, symbol, price, volume, "timestamp", source FROM ({GLOBAL_QUOTE_TICKS_SQL}) AS g
UNION ALL
SELECT payload_id, position, symbol, price, volume, "timestamp", source FROM ({BATCH_QUOTE_TICKS_SQL}) AS b
"""


def _series_sql(endpoint: str, field: str, pattern: str, fmt: str) -> str:
    return f"""
WITH l AS (SELECT DISTINCT * FROM landed_payloads WHERE endpoint = '{endpoint}'),
s AS (SELECT payload_id, symbol, try(json_extract(body, '$."{field}"')) AS ser FROM l),
k AS (SELECT payload_id, symbol, ser, unnest(json_keys(ser)) AS key FROM s WHERE json_type(ser) = 'OBJECT'),
e AS (
  SELECT payload_id, symbol, key, json_extract(ser, '$."' || key || '"') AS entry FROM k
  WHERE regexp_full_match(key, '{pattern}')
),
t AS (
  SELECT payload_id, symbol, timezone('UTC', try_strptime(key, '{fmt}')) AS "timestamp",
         TRY_CAST(json_extract_string(entry, '$."4. close"') AS DECIMAL(18,6)) AS price,
         CAST(trunc(TRY_CAST(json_extract_string(entry, '$."5. volume"') AS DECIMAL(38,6))) AS BIGINT) AS volume,
         'Alpha Vantage' AS source
  FROM e WHERE json_type(entry) = 'OBJECT'
)
SELECT * FROM t WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
"""


DAILY_SERIES_TICKS_SQL = _series_sql(
    "daily_series", "Time Series (Daily)", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"
)
INTRADAY_SERIES_TICKS_SQL = _series_sql(
    "intraday_series", "Time Series (5min)", "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"
)


def _chart_sql(params: str | None) -> str:
    where = "" if params is None else f" AND params = '{params}'"
    return f"""
WITH l AS (SELECT DISTINCT * FROM landed_payloads WHERE endpoint = 'chart'{where}),
r AS (SELECT payload_id, symbol, try(json_extract(body, '$.chart.result[0]')) AS res FROM l),
a AS (
  SELECT payload_id, symbol, json_extract(res, '$.timestamp') AS ts,
         json_extract(res, '$.indicators.quote[0].close') AS c, json_extract(res, '$.indicators.quote[0].volume') AS v
  FROM r WHERE json_type(res) = 'OBJECT'
),
p AS (
  SELECT payload_id, symbol, ts, c, v,
         unnest(range(CAST(greatest(coalesce(json_array_length(ts), 0), coalesce(json_array_length(c), 0),
                                    coalesce(json_array_length(v), 0)) AS BIGINT))) AS i
  FROM a WHERE json_type(ts) = 'ARRAY' AND json_type(c) = 'ARRAY' AND json_type(v) = 'ARRAY'
),
t AS (
  SELECT payload_id, symbol,
         to_timestamp(CAST(TRY_CAST(json_extract_string(ts, '$[' || i || ']') AS DECIMAL(38,6)) AS DOUBLE)) AS "timestamp",
         TRY_CAST(json_extract_string(c, '$[' || i || ']') AS DECIMAL(18,6)) AS price,
         CAST(trunc(TRY_CAST(json_extract_string(v, '$[' || i || ']') AS DECIMAL(38,6))) AS BIGINT) AS volume,
         'Yahoo Finance' AS source
  FROM p
)
SELECT * FROM t WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
"""


CHART_TICKS_SQL = _chart_sql(None)

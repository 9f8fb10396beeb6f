"""Declared schemas of the stored tables and of the provider payload bodies.

Nothing is inferred: every read and every ``from_json`` uses one of these.
Payload leaves are read as strings and cast afterwards, so one bad value
costs one row instead of the whole payload.
"""

import re

from pyspark.sql import types as T

_SCALARS = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def flat_struct(ddl: str) -> T.StructType:
    """A flat ``name type, ...`` schema as a StructType, without needing a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, kind = part.split()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SCALARS[kind]
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)

TICK_LOG = flat_struct(
    "batch_id bigint, seq bigint, symbol string, price decimal(18,6), volume bigint, "
    "timestamp timestamp, source string, created_at timestamp"
)

BAR_LOG = flat_struct(
    "batch_id bigint, seq bigint, symbol string, timestamp timestamp, date date, "
    "open double, high double, low double, close double, volume bigint, "
    "stock_splits double, dividends double, created_at timestamp"
)

QUOTE_LOG = flat_struct(
    "batch_id bigint, seq bigint, target string, symbol string, price double, change double, "
    "change_percent double, currency string, timestamp timestamp, created_at timestamp"
)

PROFILE_LOG = flat_struct(
    "batch_id bigint, seq bigint, symbol string, name string, description string, "
    "country string, industry string, sector string, employees bigint, market_cap bigint, "
    "website string, fetched_at timestamp"
)

LANDED_PAYLOADS = flat_struct(
    "payload_id bigint, batch_id bigint, seq bigint, symbol string, endpoint string, "
    "params string, fetched_at timestamp, body string"
)

TICK_MESSAGES = flat_struct(
    "topic string, partition int, offset bigint, key string, value string, "
    "timestamp timestamp, timestamp_type int"
)

QUOTE_REQUESTS = flat_struct("request_id bigint, requested_at timestamp, tickers string")

WATCHLISTS = flat_struct("list_name string, position int, symbol string")

TABLES = {
    "tick_log": TICK_LOG,
    "bar_log": BAR_LOG,
    "quote_log": QUOTE_LOG,
    "profile_log": PROFILE_LOG,
    "landed_payloads": LANDED_PAYLOADS,
    "tick_messages": TICK_MESSAGES,
    "quote_requests": QUOTE_REQUESTS,
    "watchlists": WATCHLISTS,
}

# Parsed tick as the ingest path carries it.
TICK = flat_struct(
    "symbol string, price decimal(18,6), volume bigint, timestamp timestamp, source string"
)

# Payload body shapes for from_json, leaves as strings.
SERIES_ENTRY = "`4. close` string, `5. volume` string"
INFO_BODY = (
    "shortName string, sector string, industry string, country string, website string, "
    "marketCap string, fullTimeEmployees string, longBusinessSummary string, currency string"
)
# A topic message value; the time is either ISO text or an array, read as text.
MESSAGE_BODY = "symbol string, price string, volume string, timestamp string, source string"

# Keyed and derived tables.
HOURLY_STATS = flat_struct(
    "symbol string, window_start timestamp, window_end timestamp, avg_price double, "
    "max_price double, min_price double, total_volume bigint"
)
HOURLY_PARTIALS = flat_struct(
    "batch_id bigint, symbol string, window_start timestamp, window_end timestamp, "
    "tick_count bigint, price_sum double, avg_price double, max_price double, "
    "min_price double, total_volume bigint"
)
DECODED_TICK = flat_struct(
    "topic string, partition int, offset bigint, symbol string, price double, volume bigint, "
    "timestamp timestamp, source string"
)
HISTORY = flat_struct(
    "symbol string, date date, open double, high double, low double, close double, "
    "volume bigint, stock_splits double, dividends double"
)
KEYED_HISTORY = flat_struct(
    "symbol string, timestamp timestamp, date date, open double, high double, low double, "
    "close double, volume bigint, stock_splits double, dividends double"
)
QUOTE = flat_struct(
    "symbol string, price double, change double, change_percent double, currency string, "
    "timestamp timestamp"
)
PROFILE = flat_struct(
    "symbol string, name string, description string, country string, industry string, "
    "sector string, employees bigint, market_cap bigint, website string, fetched_at timestamp"
)
KEYED_TICK = flat_struct(
    "symbol string, timestamp timestamp, source string, price decimal(18,6), volume bigint"
)
MESSAGE = flat_struct("topic string, key string, value string")

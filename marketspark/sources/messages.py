"""Decoding tick messages from the topic.

A value decodes when it is a JSON object whose ``symbol``, ``price``,
``volume``, ``timestamp`` and ``source`` are present and non-null, with a
numeric price and volume.  The time is ISO local date-time text with up to
nine fraction digits, or an array ``[y, m, d, h, mi, s, nanos]`` of five to
seven integers (missing parts 0), as a default Java serialiser writes it.
Times are read as UTC and cut to whole seconds; ``exact`` decoding keeps their
fraction, and the price as a decimal.  Everything else is left for quarantine
instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.numeric import as_price, as_volume
from marketspark.functions.once import let
from marketspark.schemas import MESSAGE_BODY

ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
TIME_ARRAY = r"^\[\s*-?[0-9]+(\s*,\s*-?[0-9]+){4,6}\s*\]$"


def _time_from(parts: Column) -> Column:
    def part(i):
        return F.coalesce(F.get(parts, i), F.lit(0))

    stamp = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", part(0), part(1), part(2), part(3), part(4), part(5)
    )
    return F.when(
        part(0).between(1, 9999) & part(1).between(1, 12) & part(2).between(1, 31),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def _time_of(text: Column) -> Column:
    iso = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    from_array = let(F.from_json(text, "array<bigint>"), _time_from)
    return F.when(text.rlike(ISO_LOCAL), iso).when(text.rlike(TIME_ARRAY), from_array)


def _micros_of(text: Column) -> Column:
    """What a time's fraction adds to its whole seconds, cut to microseconds."""
    from_text = F.rpad(F.regexp_extract(text, r"\.([0-9]{1,6})", 1), 6, "0").try_cast("bigint")
    from_array = F.floor(F.get(F.from_json(text, "array<bigint>"), 6) / 1000)
    return F.coalesce(F.when(text.startswith("["), from_array).otherwise(from_text), F.lit(0))


def _exact_time_of(text: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(_time_of(text)) + _micros_of(text))


def _judged(value: Column, exact: bool = False) -> Column:
    """A struct of the decoded tick and of the reason why there is none; one of them is null."""

    def fields(body: Column) -> Column:
        return F.struct(
            body["symbol"].alias("symbol"),
            (as_price(body["price"]) if exact else body["price"].try_cast("double")).alias("price"),
            as_volume(body["volume"]).alias("volume"),
            (_exact_time_of if exact else _time_of)(body["timestamp"]).alias("timestamp"),
            body["source"].alias("source"),
        )

    def judge(body: Column) -> Column:
        missing = F.lit(False)
        for name in ("symbol", "price", "volume", "timestamp", "source"):
            missing = missing | body[name].isNull()

        def reason(tick: Column) -> Column:
            price = tick["price"].cast("double")
            good_price = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < F.lit(float("inf")))
            return (
                F.when(F.json_object_keys(value).isNull(), F.lit("not_json"))
                .when(missing, F.lit("missing_field"))
                .when(~good_price, F.lit("bad_price"))
                .when(tick["volume"].isNull(), F.lit("bad_volume"))
                .when(tick["timestamp"].isNull(), F.lit("bad_time"))
            )

        return let(
            fields(body),
            lambda tick: let(reason(tick), lambda why: F.struct(F.when(why.isNull(), tick).alias("tick"), why.alias("reason"))),
        )

    return let(F.from_json(value, MESSAGE_BODY), judge)


def reject_reason(value: Column) -> Column:
    """Why a value does not decode, the first that applies; null when it decodes.

    ``not_json`` (not a JSON object), ``missing_field`` (one of the five
    fields absent or null), ``bad_price``, ``bad_volume``, ``bad_time``.
    """
    return _judged(value)["reason"]


def decode_value(value: Column) -> Column:
    """The decoded tick as a struct, or null when the value does not decode."""
    return _judged(value)["tick"]


def tag_messages(records: DataFrame, exact: bool = False) -> DataFrame:
    """Records with their decoded tick in ``_judged.tick``, or the reason for having none."""
    return records.withColumn("_judged", _judged(F.col("value"), exact))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded ticks and quarantined records of tagged records."""
    decoded = tagged.where(F.col("_judged.reason").isNull()).select(
        "topic", "partition", "offset",
        *(f"_judged.tick.{c}" for c in ("symbol", "price", "volume", "timestamp", "source")),
    )
    quarantined = tagged.where(F.col("_judged.reason").isNotNull()).select(
        "topic", "partition", "offset", "value", F.col("_judged.reason").alias("reason")
    )
    return decoded, quarantined


def decode_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split topic records into decoded ticks and quarantined records."""
    return split_tagged(tag_messages(records))


# DuckDB SQL (session zone UTC): the live topic's records decoded.
DECODED_TICKS_SQL = r"""
WITH live AS (SELECT DISTINCT * FROM tick_messages WHERE topic = 'stock-data'),
f AS (
  SELECT topic, "partition", "offset",
         json_type(try(json(value))) = 'OBJECT' AS is_object,
         try(json_extract_string(value, '$.symbol')) AS symbol,
         try(json_extract_string(value, '$.source')) AS source,
         TRY_CAST(try(json_extract_string(value, '$.price')) AS DOUBLE) AS price,
         CAST(trunc(TRY_CAST(try(json_extract_string(value, '$.volume')) AS DECIMAL(38,6))) AS BIGINT) AS volume,
         try(json_extract_string(value, '$.timestamp')) AS t
  FROM live
),
timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                THEN try_strptime(left(t, 19), '%Y-%m-%dT%H:%M:%S')
              WHEN regexp_full_match(t, '\[\s*-?[0-9]+(\s*,\s*-?[0-9]+){4,6}\s*\]')
                THEN try(make_timestamp(
                       CAST(json_extract(t, '$[0]') AS BIGINT), CAST(json_extract(t, '$[1]') AS BIGINT),
                       CAST(json_extract(t, '$[2]') AS BIGINT), coalesce(CAST(json_extract(t, '$[3]') AS BIGINT), 0),
                       coalesce(CAST(json_extract(t, '$[4]') AS BIGINT), 0),
                       coalesce(CAST(json_extract(t, '$[5]') AS DOUBLE), 0)))
         END AS ts
  FROM f
)
SELECT topic, "partition", "offset", symbol, price, volume, timezone('UTC', ts) AS "timestamp", source
FROM timed
WHERE coalesce(is_object, false) AND symbol IS NOT NULL AND source IS NOT NULL AND price IS NOT NULL
  AND NOT isnan(price) AND NOT isinf(price) AND volume IS NOT NULL AND ts IS NOT NULL
"""

DECODED_HOURLY_STATS_SQL = f"""
SELECT symbol, date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
FROM ({DECODED_TICKS_SQL}) AS d GROUP BY 1, 2, 3
"""

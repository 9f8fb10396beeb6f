"""Rebuilding the keyed tick table from the topics, which keep every message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.keyed import latest_per_key
from marketspark.operators.ticks import long_symbol
from marketspark.plans.stores import TICK_KEY
from marketspark.plans.versions import Store
from marketspark.schemas import flat_struct
from marketspark.session import fresh_path
from marketspark.sources.messages import tag_messages

REBUILT = flat_struct(
    "symbol string, timestamp timestamp, source string, price decimal(18,6), volume bigint, topic string, arrived_at timestamp"
)
REJECTED = flat_struct("topic string, partition int, offset bigint, value string, reason string")


def rebuild_keyed_ticks(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write the keyed tick table that all topic records together make, and return it.

    Of records with the same key the one that arrived last wins, however old
    its tick, so neither replays nor the order of reading matter.  Rejected
    records go to the store's quarantine with a reason.
    """
    judged = tag_messages(messages.select("topic", "partition", "offset", "timestamp", "value"), exact=True)
    why = F.coalesce(F.col("_judged.reason"), F.when(long_symbol("_judged.tick.symbol"), "symbol"))
    rows = judged.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrived_at"), F.col("_judged.tick").alias("tick"),
        why.alias("reason"), F.when(why.isNotNull(), F.col("value")).alias("value"),
    )
    # Decoded once for both tables; only rejected records keep their text.
    staged = fresh_path(spark, "decoded-topics")
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    ticks = rows.where("reason is null").select("tick.*", "topic", "partition", "offset", "arrived_at")
    store = Store(spark, path)
    store.replace("keyed_ticks", latest_per_key(ticks, TICK_KEY, ("arrived_at", "topic", "partition", "offset")).select(*REBUILT.fieldNames()))
    store.append("quarantine", rows.where("reason is not null").select(*REJECTED.fieldNames()).distinct())
    store.commit()
    return store.read("keyed_ticks", REBUILT)


# DuckDB SQL (session zone UTC): the last record of each key.
REBUILT_TICKS_SQL = r"""
WITH f AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrived_at, json_type(try(json(value))) = 'OBJECT' AS is_object,
         try(json_extract_string(value, '$.symbol')) AS symbol, try(json_extract_string(value, '$.source')) AS source,
         TRY_CAST(try(json_extract_string(value, '$.price')) AS DECIMAL(18,6)) AS price,
         CAST(trunc(TRY_CAST(try(json_extract_string(value, '$.volume')) AS DECIMAL(38,6))) AS BIGINT) AS volume,
         try(json_extract_string(value, '$.timestamp')) AS t
  FROM tick_messages
),
timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                THEN try_strptime(left(t, 19), '%Y-%m-%dT%H:%M:%S')
                     + to_microseconds(CAST(rpad(regexp_extract(t, '\.([0-9]{1,6})', 1), 6, '0') AS BIGINT))
              WHEN regexp_full_match(t, '\[\s*-?[0-9]+(\s*,\s*-?[0-9]+){4,6}\s*\]')
                THEN try(make_timestamp(
                       CAST(json_extract(t, '$[0]') AS BIGINT), CAST(json_extract(t, '$[1]') AS BIGINT),
                       CAST(json_extract(t, '$[2]') AS BIGINT), coalesce(CAST(json_extract(t, '$[3]') AS BIGINT), 0),
                       coalesce(CAST(json_extract(t, '$[4]') AS BIGINT), 0),
                       coalesce(CAST(json_extract(t, '$[5]') AS DOUBLE), 0)))
                     + to_microseconds(coalesce(CAST(json_extract(t, '$[6]') AS BIGINT), 0) // 1000)
         END AS ts
  FROM f
)
SELECT symbol, timezone('UTC', ts) AS "timestamp", source, price, volume, topic, arrived_at FROM timed
WHERE coalesce(is_object, false) AND symbol IS NOT NULL AND source IS NOT NULL AND price IS NOT NULL
  AND volume IS NOT NULL AND ts IS NOT NULL AND length(symbol) <= 10
QUALIFY row_number() OVER (PARTITION BY symbol, ts, source
                           ORDER BY arrived_at DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
"""

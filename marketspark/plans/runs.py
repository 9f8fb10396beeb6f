"""The live tick ingest, run again and again into the same stores.

A ledger holds the runs that are stored.  It is published together with the log,
the keyed table, the topic and the quarantine, so each run is stored once,
however often it is handed in and wherever an earlier attempt stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.ticks import long_symbol
from marketspark.plans import stores
from marketspark.plans.versions import Store
from marketspark.schemas import flat_struct
from marketspark.session import fresh_path
from marketspark.sources.payloads import ALL_SOURCES_TICKS_SQL, all_sources_ticks

RUNS = flat_struct("batch_id bigint")
WRITTEN = ("batch_id", "seq", "payload_id", "position")
LOGGED = flat_struct(
    "symbol string, timestamp timestamp, source string, price decimal(18,6), volume bigint, "
    "batch_id bigint, seq bigint, payload_id bigint, position int"
)
KEYED = flat_struct(
    "symbol string, timestamp timestamp, source string, price decimal(18,6), volume bigint, "
    "batch_id bigint, seq bigint, payload_id bigint, position int, writes bigint"
)


def last_writes(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """The last written tick of each key, and how many the log holds, from stored keys and newly logged ticks."""
    rows = stored.unionByName(logged.withColumn("writes", F.lit(1).cast("bigint")))
    values = F.struct("price", "volume", *WRITTEN)
    last = rows.groupBy(*stores.TICK_KEY).agg(F.max_by(values, F.struct(*WRITTEN)).alias("last"), F.sum("writes").alias("writes"))
    return last.select(*stores.TICK_KEY, "last.*", "writes")


def ingest_runs(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Store the ticks of all runs (``batch_id``) in ``payloads`` that ``root`` does not hold yet.

    A run's responses must all be there when it is first handed in.  Returns the keyed table.
    """
    store = Store(spark, root)
    # One number for each run is small, so Spark broadcasts the ledger and no body is shuffled.
    pending = payloads.join(store.read("runs", RUNS), "batch_id", "left_anti")
    staged = fresh_path(spark, "tick-runs")
    pending.select("batch_id").distinct().write.parquet(f"{staged}/runs")
    runs = spark.read.schema(RUNS).parquet(f"{staged}/runs")
    if not runs.isEmpty():
        ticks = all_sources_ticks(pending, carry=("batch_id", "seq")).select(*LOGGED.fieldNames())
        ticks.write.parquet(f"{staged}/ticks")
        ticks = spark.read.schema(LOGGED).parquet(f"{staged}/ticks")
        accepted = ticks.where(~long_symbol())
        store.append("quarantine", ticks.where(long_symbol()).withColumn("reason", F.lit("symbol")))
        store.append("tick_log", accepted)
        store.merge("keyed_ticks", accepted, KEYED, last_writes)
        store.append("topic", stores.tick_messages(accepted, stores.LIVE_TOPIC))
        store.append("runs", runs)
        store.commit()
    return store.read("keyed_ticks", KEYED).drop("seq", "payload_id", "position")


# DuckDB SQL: the keyed table after all runs.
ALL_RUNS_SQL = f"""
WITH runs AS (SELECT DISTINCT payload_id, batch_id, seq FROM landed_payloads)
SELECT symbol, "timestamp", source, price, volume, batch_id,
       count(*) OVER (PARTITION BY symbol, "timestamp", source) AS writes
FROM ({ALL_SOURCES_TICKS_SQL}) AS t JOIN runs USING (payload_id)
WHERE coalesce(length(symbol) <= 10, true)
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", source
                           ORDER BY batch_id DESC, seq DESC, payload_id DESC, position DESC) = 1
"""

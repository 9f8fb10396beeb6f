"""The streaming tick job and its hourly statistics.

Source: the live topic (``stock-data``) as a stream, from Kafka or from a
folder of landed topic records with the same columns.  Each record is
identified by ``(topic, partition, offset)``.  A redelivered copy is known by
the records stored before it, so a record counts however late it arrives.

Per non-empty micro-batch, ``foreachBatch`` decodes the records once (the
tagged batch is persisted for the three writes) and writes three things: the
decoded ticks to the raw table, the undecodable records to the quarantine,
and hourly partials with tick counts and price sums to the aggregate table.
Each overwrites the batch's own folder, so a replayed batch replaces its
rows.  Partials sent to another sink are appended at least once, and readers
take each ``(batch_id, symbol, window_start)`` once.  Offsets and state live in the
checkpoint, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketspark.operators.aggregates import merge_hourly_partials
from marketspark.operators.keyed import latest_per_key
from marketspark.plans.stores import Sink
from marketspark.schemas import DECODED_TICK, HOURLY_PARTIALS, TICK_MESSAGES
from marketspark.session import path_exists, use_utc
from marketspark.sources.messages import decode_messages, split_tagged, tag_messages

LIVE_TOPIC = "stock-data"
TRIGGER_INTERVAL = "30 seconds"
RECORD_KEY = ["topic", "partition", "offset"]
STORED_KEY = "topic string, partition int, offset bigint, batch_id bigint"
BLOCK_OFFSETS = 1_000_000
QUARANTINE = "topic string, partition int, offset bigint, value string, reason string, batch_id bigint"
EXACT = "decimal(38,18)"


@dataclass(frozen=True)
class StreamTables:
    """Where the streaming job writes: raw ticks, quarantine, partials, index of stored records, checkpoint.

    The aggregate table is a folder by default; ``aggregate_sink`` sends the
    partials to any append sink instead, such as a JDBC table.
    """

    raw: str
    quarantine: str
    aggregate: str
    seen: str
    checkpoint: str
    aggregate_sink: Sink | None = field(default=None)

    @classmethod
    def under(cls, root: str, aggregate_sink: Sink | None = None) -> "StreamTables":
        return cls(
            f"{root}/raw_stock_data", f"{root}/quarantine", f"{root}/aggregated_stock_data",
            f"{root}/stored_records", f"{root}/checkpoint",
            aggregate_sink,
        )

    @property
    def partials(self) -> Sink:
        return self.aggregate_sink or Sink(self.aggregate)


def tick_stream(
    spark: SparkSession,
    path: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Topic records as a stream: from Kafka when options are given, else a folder."""
    use_utc(spark)
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(
            "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"), "timestamp",
            F.col("timestampType").alias("timestamp_type"),
        )
    reader = spark.readStream.schema(TICK_MESSAGES).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def live_records(records: DataFrame) -> DataFrame:
    """Records of the live topic, redelivered copies included."""
    return records.where(F.col("topic") == F.lit(LIVE_TOPIC))


def in_blocks(records: DataFrame) -> DataFrame:
    """Records with the block of offsets they belong to."""
    return records.withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS))


def unseen_records(batch: DataFrame, tables: StreamTables, batch_id: int) -> DataFrame:
    """The batch's records, each once, less those that earlier batches stored.

    The index of stored records is cut by partition and block of offsets, and
    only blocks that the batch touches are read, so the work does not grow with
    the history.  The batch's own entries are left out, so a replay writes the
    same rows again.
    """
    spark = batch.sparkSession
    once = batch.dropDuplicates(RECORD_KEY)
    touched = in_blocks(batch).select("partition", "block").distinct().collect()
    blocks = [f"{tables.seen}/partition={r.partition}/block={r.block}" for r in touched]
    blocks = [b for b in blocks if path_exists(spark, b)]
    if not blocks:
        return once
    stored = spark.read.schema(STORED_KEY).option("basePath", tables.seen).parquet(*blocks).where(F.col("batch_id") < batch_id)
    return once.join(stored.select(*RECORD_KEY), RECORD_KEY, "left_anti")


def remember(records: DataFrame, tables: StreamTables, batch_id: int) -> None:
    """Enter a batch's records in the index of stored ones."""
    keys = in_blocks(records.select(*RECORD_KEY)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    keys.hint("rebalance", "partition", "block").write.mode("append").partitionBy("partition", "block").parquet(tables.seen)


def hourly_partials(ticks: DataFrame, batch_id: int) -> DataFrame:
    """Hourly count, sum, mean, high, low and volume of one micro-batch's ticks."""
    grouped = ticks.groupBy("symbol", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count("*").alias("tick_count"),
        # An exact sum is the same in whatever order a replay adds it up.
        F.coalesce(F.sum(F.col("price").try_cast(EXACT)).cast("double"), F.sum("price")).alias("price_sum"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.sum("volume").alias("total_volume"),
    )
    return grouped.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("tick_count").cast("bigint").alias("tick_count"),
        "price_sum",
        (F.col("price_sum") / F.col("tick_count")).alias("avg_price"),
        "max_price",
        "min_price",
        F.col("total_volume").cast("bigint").alias("total_volume"),
    )


def batch_writer(tables: StreamTables):
    """The ``foreachBatch`` body: raw ticks, quarantine and hourly partials."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        tagged = tag_messages(unseen_records(batch, tables, batch_id)).persist()
        try:
            decoded, quarantined = split_tagged(tagged)
            decoded.write.mode("overwrite").parquet(f"{tables.raw}/batch_id={batch_id}")
            quarantined.write.mode("overwrite").parquet(f"{tables.quarantine}/batch_id={batch_id}")
            partials = hourly_partials(decoded, batch_id)
            if tables.aggregate_sink:
                tables.aggregate_sink.append(partials)
            else:
                partials.write.mode("overwrite").parquet(f"{tables.aggregate}/run={batch_id}")
            # Last, since a write to the index makes Spark drop what it keeps of tables that read it.
            remember(tagged, tables, batch_id)
        finally:
            tagged.unpersist()
            batch.unpersist()

    return write


def start_tick_job(
    records: DataFrame,
    tables: StreamTables,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start the streaming job: 30-second micro-batches, or drain what is there."""
    writer = live_records(records).writeStream.foreachBatch(batch_writer(tables)).option(
        "checkpointLocation", tables.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_raw(spark: SparkSession, tables: StreamTables) -> DataFrame:
    if not path_exists(spark, tables.raw):
        return spark.createDataFrame([], DECODED_TICK)
    return spark.read.schema(DECODED_TICK).parquet(tables.raw).select(*DECODED_TICK.fieldNames())


def read_partials(spark: SparkSession, tables: StreamTables) -> DataFrame:
    if not tables.aggregate_sink and not path_exists(spark, tables.aggregate):
        return spark.createDataFrame([], HOURLY_PARTIALS)
    rows = tables.partials.read(spark, HOURLY_PARTIALS)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HOURLY_PARTIALS])


def read_quarantine(spark: SparkSession, tables: StreamTables) -> DataFrame:
    if not path_exists(spark, tables.quarantine):
        return spark.createDataFrame([], QUARANTINE)
    return spark.read.schema(QUARANTINE).parquet(tables.quarantine)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined records per micro-batch and reason, to watch producer faults."""
    return quarantine.groupBy(F.col("batch_id").cast("bigint").alias("batch_id"), "reason").agg(
        F.count("*").cast("bigint").alias("records")
    )


def merged_hourly_stats(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Exact hourly statistics from the stored partials of all batches."""
    return merge_hourly_partials(read_partials(spark, tables))


# Stateful hourly statistics as a second query with its own checkpoint.

def decoded_stream(records: DataFrame, watermark: str) -> DataFrame:
    """Decoded live ticks, each record once.

    The watermark is on the tick's own time and bounds the deduplication state.
    """
    decoded, _ = decode_messages(live_records(records))
    return decoded.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(RECORD_KEY)


def hourly_state(ticks: DataFrame) -> DataFrame:
    """Running hourly statistics per symbol; ticks within the delay update their own hour."""
    grouped = ticks.groupBy("symbol", F.window("timestamp", "1 hour").alias("w")).agg(
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count("*").cast("bigint").alias("tick_count"),
    )
    return grouped.select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "avg_price", "max_price", "min_price", "total_volume", "tick_count",
    )


def start_hourly_stats(
    records: DataFrame,
    out: str,
    checkpoint: str,
    watermark: str,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Stateful hourly statistics in update mode.

    Each batch writes the hours it changed to its own folder; the current
    value of an hour is its row from the latest batch.  The watermark bounds
    the state, and ticks later than the delay are dropped; the streaming
    job's merged partials count every tick.
    """
    ticks = decoded_stream(records, watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}"
        )

    writer = (
        hourly_state(ticks).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_hourly_stats(spark: SparkSession, out: str) -> DataFrame:
    """The current row per (symbol, hour) of the update-mode output."""
    if not path_exists(spark, out):
        return merge_hourly_partials(spark.createDataFrame([], HOURLY_PARTIALS))
    rows = spark.read.parquet(out)
    keep = ["symbol", "window_start", "window_end", "avg_price", "max_price", "min_price", "total_volume", "tick_count"]
    return latest_per_key(rows.select(*keep, "batch_id"), ["symbol", "window_start"], ("batch_id",)).select(*keep)


# DuckDB SQL: the live topic's records, each once.
LIVE_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM tick_messages WHERE topic = 'stock-data'
"""

"""Alerts on the live tick stream when a price is far off the previous close.

Of all ticks that reach a threshold, the one that arrived first makes the alert.
That is a minimum, so copies of records change nothing.  Each micro-batch writes
its own first ticks to its own folder, and the alerts are the first of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketspark.operators.bars import CURRENT_BARS_SQL
from marketspark.schemas import flat_struct
from marketspark.session import path_exists
from marketspark.sources.messages import DECODED_TICKS_SQL, tag_messages
from marketspark.streaming.jobs import TRIGGER_INTERVAL, live_records

ALERT = flat_struct(
    "symbol string, date date, direction string, price double, previous_close double, change_percent double, "
    "timestamp timestamp, arrived_at timestamp, partition int, offset bigint"
)
ALERT_KEY = ["symbol", "date", "direction"]
VALID_DAYS = 7


def previous_closes(bars: DataFrame) -> DataFrame:
    """For each symbol and date, the latest close of the ``VALID_DAYS`` days before it.

    A close is listed under the dates it serves, up to the next bar, so ticks
    find theirs by an equal date.
    """
    closes = bars.where((F.col("close") > 0) & ~F.isnan("close")).select("symbol", "date", F.col("close").alias("previous_close"))
    following = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    last = F.least(following, F.date_add("date", VALID_DAYS))  # least() passes over the null after the last bar
    served = closes.withColumn("last", last).withColumn("date", F.explode(F.sequence(F.date_add("date", 1), "last")))
    return served.drop("last")


def first_alerts(alerts: DataFrame) -> DataFrame:
    """The alert of each symbol, date and direction whose record arrived first."""
    values = [c for c in ALERT.fieldNames() if c not in ALERT_KEY]
    first = alerts.groupBy(*ALERT_KEY).agg(F.min_by(F.struct(*values), F.struct("arrived_at", "partition", "offset")).alias("first"))
    return first.select(*ALERT_KEY, "first.*")


def alerts_of(records: DataFrame, closes: DataFrame, threshold: float) -> DataFrame:
    """The first ticks among some records that are ``threshold`` percent or more off the previous close."""
    decoded = tag_messages(records).where("_judged.tick is not null")
    ticks = decoded.select("_judged.tick.*", F.col("timestamp").alias("arrived_at"), "partition", "offset")
    priced = ticks.withColumn("date", F.to_date("timestamp")).join(closes, ["symbol", "date"])
    change = (F.col("price") - F.col("previous_close")) / F.col("previous_close") * 100
    reached = F.array_compact(F.array(
        F.when(F.col("change_percent") >= threshold, "up"), F.when(F.col("change_percent") <= -threshold, "down")
    ))
    return first_alerts(priced.withColumn("change_percent", change).withColumn("direction", F.explode(reached)).select(*ALERT.fieldNames()))


def start_price_alerts(
    records: DataFrame, closes: DataFrame, out: str, checkpoint: str, threshold: float = 5.0,
    available_now: bool = False, trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Watch the live topic; ``closes`` (from ``previous_closes``) should be stored rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts_of(batch, closes, threshold).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = live_records(records).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far, one for each symbol, date and direction."""
    rows = spark.read.schema(ALERT).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], ALERT)
    return first_alerts(rows.select(*ALERT.fieldNames())).drop("partition", "offset")


# DuckDB SQL (session zone UTC): the alerts at 5 percent.
PRICE_ALERTS_SQL = f"""
WITH closes AS (SELECT symbol, date, close FROM ({CURRENT_BARS_SQL}) WHERE close > 0 AND NOT isnan(close)),
ticks AS (SELECT d.*, CAST(d."timestamp" AS DATE) AS day, m.arrived_at FROM ({DECODED_TICKS_SQL}) AS d
          JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS arrived_at FROM tick_messages) AS m USING (topic, "partition", "offset")),
priced AS (SELECT t.*, c.close AS previous_close FROM ticks AS t JOIN closes AS c
           ON c.symbol = t.symbol AND c.date BETWEEN t.day - 7 AND t.day - 1
           QUALIFY row_number() OVER (PARTITION BY t.topic, t."partition", t."offset" ORDER BY c.date DESC) = 1),
changed AS (SELECT *, (price - previous_close) / previous_close * 100 AS change_percent FROM priced)
SELECT symbol, day AS date, CASE WHEN change_percent > 0 THEN 'up' ELSE 'down' END AS direction, price, previous_close, change_percent,
       "timestamp", arrived_at
FROM changed WHERE abs(change_percent) >= 5
QUALIFY row_number() OVER (PARTITION BY symbol, day, change_percent > 0 ORDER BY arrived_at, "partition", "offset") = 1
"""

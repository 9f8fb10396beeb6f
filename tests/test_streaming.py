"""The streaming tick job over landed topic records split into micro-batches."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from marketspark import jobs
from marketspark.streaming import jobs as stream

ARRIVAL = dt.datetime(2024, 1, 2, 10, 0, tzinfo=dt.timezone.utc)
MESSAGE_TYPE = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("key", pa.string()),
    ("value", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32()),
])


def _value(symbol, price, volume, ts):
    return json.dumps({"symbol": symbol, "price": price, "volume": volume, "timestamp": ts, "source": "Alpha Vantage"})


# Two micro-batches of made-up ticks; batch 1 brings a late tick for 09:00.
BATCHES = [
    [
        ("stock-data", 0, 0, "AAA", _value("AAA", 10, 100, "2024-01-02T09:30:00")),
        ("stock-data", 0, 1, "AAA", _value("AAA", 12, 50, "2024-01-02T09:59:59.999")),
        ("stock-data", 1, 0, "BBB", _value("BBB", "5", "10.9", "2024-01-02T09:45:00")),
        ("stock-data", 1, 1, "BBB", '{"symbol":"BBB","price":"N/A","volume":1,"timestamp":"2024-01-02T09:46:00"}'),
        ("stock-data", 1, 2, "BBB", '{"symbol":"BBB","price":5,"vol'),
        ("historical-data", 0, 0, "AAA", _value("AAA", 99, 1, "2023-01-02T00:00:00")),
    ],
    [
        ("stock-data", 0, 2, "AAA", _value("AAA", 20, 25, "2024-01-02T09:40:00")),
        ("stock-data", 0, 3, "AAA", json.dumps({
            "id": 7, "symbol": "AAA", "price": 30, "volume": 5, "timestamp": [2024, 1, 2, 10, 0, 0, 5000],
            "source": "Alpha Vantage", "key": {"symbol": "AAA"}})),
        ("stock-data", 0, 2, "AAA", _value("AAA", 20, 25, "2024-01-02T09:40:00")),
        ("stock-data", 1, 3, "BBB", "02/01/2024 09:35"),
    ],
]


def _land(folder, batches, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches, start=first):
        rows = [dict(zip(["topic", "partition", "offset", "key", "value"], r), timestamp=ARRIVAL, timestamp_type=0)
                for r in batch]
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=MESSAGE_TYPE), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # a file stream reads by time


def _run(spark, landing, out):
    tables = stream.StreamTables.under(out)
    records = stream.tick_stream(spark, landing, max_files_per_trigger=1)
    stream.start_tick_job(records, tables, available_now=True).awaitTermination()
    return tables


def test_partials_merge_to_exact_hours(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, BATCHES)
    tables = _run(spark, landing, str(tmp_path / "out"))
    raw = stream.read_raw(spark, tables).collect()
    assert sorted((r.symbol, r.offset) for r in raw) == [("AAA", 0), ("AAA", 1), ("AAA", 2), ("AAA", 3), ("BBB", 0)]
    bbb = [r for r in raw if r.symbol == "BBB"][0]
    assert bbb.volume == 10 and bbb.price == 5.0
    assert stream.read_quarantine(spark, tables).count() == 3
    partials = {(r.batch_id, r.symbol, r.window_start.hour): r for r in stream.read_partials(spark, tables).collect()}
    assert partials[(0, "AAA", 9)].avg_price == 11.0 and partials[(0, "AAA", 9)].total_volume == 150
    assert partials[(1, "AAA", 9)].avg_price == 20.0
    assert partials[(1, "AAA", 10)].tick_count == 1
    merged = {(r.symbol, r.window_start.hour): r for r in stream.merged_hourly_stats(spark, tables).collect()}
    assert merged[("AAA", 9)].avg_price == 14.0 and merged[("AAA", 9)].total_volume == 175
    assert merged[("AAA", 9)].max_price == 20.0 and merged[("AAA", 9)].min_price == 10.0
    assert merged[("BBB", 9)].total_volume == 10


def test_stateful_stats_within_the_delay(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, BATCHES)
    out = str(tmp_path / "stats")
    records = stream.tick_stream(spark, landing, max_files_per_trigger=1)
    stream.start_hourly_stats(records, f"{out}/rows", f"{out}/checkpoint", "2 hours", available_now=True).awaitTermination()
    stats = {(r.symbol, r.window_start.hour): r for r in stream.read_hourly_stats(spark, f"{out}/rows").collect()}
    assert set(stats) == {("AAA", 9), ("AAA", 10), ("BBB", 9)}
    assert stats[("AAA", 9)].avg_price == 14.0 and stats[("AAA", 9)].tick_count == 3


def test_replayed_batch_leaves_no_duplicates(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, BATCHES[:1])
    out = str(tmp_path / "out")
    tables = _run(spark, landing, out)
    # A stop after the batch's writes but before its commit: drop the commit mark.
    os.remove(f"{tables.checkpoint}/commits/0")
    if os.path.exists(f"{tables.checkpoint}/commits/.0.crc"):
        os.remove(f"{tables.checkpoint}/commits/.0.crc")
    _land(landing, BATCHES[1:], first=1)
    tables = _run(spark, landing, out)
    raw = stream.read_raw(spark, tables)
    assert raw.count() == raw.dropDuplicates(["topic", "partition", "offset"]).count() == 5
    merged = {(r.symbol, r.window_start.hour): r for r in stream.merged_hourly_stats(spark, tables).collect()}
    assert merged[("AAA", 9)].tick_count == 3 and merged[("AAA", 9)].avg_price == 14.0


# Made-up ticks: batch 2's 09:40 tick arrives after the watermark (11:20 from
# batch 0, applied to late rows one batch later) has closed its hour.
LATE_BATCHES = [
    [
        ("stock-data", 0, 0, "AAA", _value("AAA", 10, 1, "2024-01-02T09:30:00")),
        ("stock-data", 0, 1, "AAA", _value("AAA", 30, 1, "2024-01-02T11:30:00")),
    ],
    [("stock-data", 0, 2, "AAA", _value("AAA", 40, 1, "2024-01-02T11:40:00"))],
    [
        ("stock-data", 0, 3, "AAA", _value("AAA", 20, 1, "2024-01-02T09:40:00")),
        ("stock-data", 0, 4, "AAA", _value("AAA", 50, 1, "2024-01-02T11:50:00")),
    ],
]


def test_watermark_drops_ticks_of_closed_hours(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, LATE_BATCHES)
    out = str(tmp_path / "stats")
    records = stream.tick_stream(spark, landing, max_files_per_trigger=1)
    query = stream.start_hourly_stats(records, f"{out}/rows", f"{out}/checkpoint", "10 minutes", available_now=True)
    query.awaitTermination()
    stats = {(r.symbol, r.window_start.hour): r for r in stream.read_hourly_stats(spark, f"{out}/rows").collect()}
    assert stats[("AAA", 9)].tick_count == 1 and stats[("AAA", 9)].avg_price == 10.0
    assert stats[("AAA", 11)].tick_count == 3 and stats[("AAA", 11)].avg_price == 40.0
    tables = _run(spark, landing, str(tmp_path / "all"))
    every = {(r.symbol, r.window_start.hour): r for r in stream.merged_hourly_stats(spark, tables).collect()}
    assert every[("AAA", 9)].tick_count == 2


def test_partials_append_to_a_jdbc_table(spark, tmp_path):
    from marketspark.plans.stores import Sink

    landing = str(tmp_path / "landing")
    _land(landing, BATCHES)
    # An embedded Derby database inside this JVM: no server, no port.
    url = f"jdbc:derby:{tmp_path}/derby/market;create=true"
    sink = Sink(fmt="jdbc", options={
        "url": url, "dbtable": "aggregated_stock_data", "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
    })
    tables = stream.StreamTables.under(str(tmp_path / "out"), aggregate_sink=sink)
    records = stream.tick_stream(spark, landing, max_files_per_trigger=1)
    stream.start_tick_job(records, tables, available_now=True).awaitTermination()
    merged = {(r.symbol, r.window_start.hour): r for r in stream.merged_hourly_stats(spark, tables).collect()}
    assert merged[("AAA", 9)].avg_price == 14.0 and merged[("AAA", 9)].total_volume == 175
    assert stream.read_partials(spark, tables).count() == 4


def test_copies_of_a_partial_count_once(spark, tmp_path):
    start = dt.datetime(2024, 1, 2, 9)
    row = (0, "AAA", start, start + dt.timedelta(hours=1), 3, 30.3, 10.1, 11.0, 9.0, 5)
    again = (*row[:5], 30.300000000000004, *row[6:])
    partials = spark.createDataFrame([row, again], stream.HOURLY_PARTIALS)
    merged = stream.merge_hourly_partials(partials).collect()
    assert [(r.tick_count, r.total_volume) for r in merged] == [(3, 5)]


def test_topic_without_live_records(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, [[("historical-data", 0, 0, "AAA", _value("AAA", 9, 1, "2023-01-02T00:00:00"))]])
    tables = _run(spark, landing, str(tmp_path / "out"))
    assert stream.read_raw(spark, tables).count() == stream.read_quarantine(spark, tables).count() == 0
    assert stream.merged_hourly_stats(spark, tables).count() == 0


def test_jobs_read_a_topic_stored_in_one_file_or_in_parts(spark, tmp_path):
    _land(str(tmp_path / "parts" / "tick_messages.parquet"), BATCHES)
    table = pq.read_table(str(tmp_path / "parts" / "tick_messages.parquet"))
    os.makedirs(tmp_path / "one")
    pq.write_table(table, str(tmp_path / "one" / "tick_messages.parquet"))
    for job in (jobs.stream_tick_source, jobs.stream_tick_decode, jobs.stream_hourly_stats, jobs.stream_hourly_watermarked):
        one, parts = (sorted(map(str, job(spark, str(tmp_path / k)).collect())) for k in ("one", "parts"))
        assert one and one == parts

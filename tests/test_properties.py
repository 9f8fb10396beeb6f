"""Properties: results that must not depend on batching, and fits against numpy."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketspark.operators import aggregates
from marketspark.sources.messages import decode_messages
from marketspark.sources.tables import read_table
from marketspark.streaming import jobs as stream


def _land_split(source, folder, split):
    """Land the stored topic records as several files: by partition, latest first, or at random."""
    table = pq.read_table(source)
    if split == "partition":
        order = np.argsort(table["partition"].to_numpy(), kind="stable")
    elif split == "latest first":
        order = np.argsort(table["timestamp"].to_numpy())[::-1]
    else:
        order = np.random.default_rng(3).permutation(table.num_rows)
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(np.array_split(order, 5)):
        pq.write_table(table.take(rows), f"{folder}/part-{i:03d}.parquet")


@pytest.mark.parametrize("split", ["partition", "latest first", "random"])
def test_stream_keeps_every_record_for_any_split(spark, data_dir, tmp_path, split):
    root = os.path.join(data_dir, "sf0.001")
    landing = str(tmp_path / "landing")
    _land_split(os.path.join(root, "tick_messages.parquet"), landing, split)
    tables = stream.StreamTables.under(str(tmp_path / "out"))
    records = stream.tick_stream(spark, landing, max_files_per_trigger=1)
    stream.start_tick_job(records, tables, available_now=True).awaitTermination()
    live = read_table(spark, root, "tick_messages").where(F.col("topic") == "stock-data").distinct()
    decoded, rejected = decode_messages(live)
    key = ["topic", "partition", "offset"]
    assert sorted(stream.read_raw(spark, tables).select(key).collect()) == sorted(decoded.select(key).collect())
    assert sorted(stream.read_quarantine(spark, tables).select(*key, "reason").collect()) == sorted(rejected.select(*key, "reason").collect())
    streamed = stream.merged_hourly_stats(spark, tables)
    batch = aggregates.hourly_stats(decoded, identity=None)
    cols = ["symbol", "window_start", "max_price", "min_price", "total_volume"]
    assert sorted(streamed.select(cols).collect()) == sorted(batch.select(cols).collect())
    means = {(r.symbol, r.window_start): r.avg_price for r in streamed.collect()}
    for r in batch.collect():
        assert means[(r.symbol, r.window_start)] == pytest.approx(r.avg_price, rel=1e-12)

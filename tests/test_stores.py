"""Keyed stores: last write wins, reruns change nothing, incremental steps resume."""

import datetime as dt

from marketspark.plans import stores
from marketspark.schemas import TICK_LOG

T0 = dt.datetime(2024, 1, 2, 9, 30)
CREATED = dt.datetime(2024, 1, 3)


def _tick_log(spark, rows):
    """Made-up tick log rows for the tests: (batch_id, seq, symbol, price, timestamp, source)."""
    return spark.createDataFrame(
        [(b, s, sym, p, 10 if p is not None else None, ts, src, CREATED) for b, s, sym, p, ts, src in rows],
        TICK_LOG,
    )


def _log(spark):
    from decimal import Decimal as D

    return _tick_log(spark, [
        (1, 1, "AAA", D("1"), T0, "Alpha Vantage"),
        (1, 2, "AAA", D("5"), T0, "Yahoo Finance"),
        (2, 1, "AAA", D("2"), T0, "Alpha Vantage"),
        (2, 1, "AAA", D("2"), T0, "Alpha Vantage"),
        (3, 1, "AAA", None, T0, "Yahoo Finance"),
        (3, 2, " aaa", D("7"), T0, "Alpha Vantage"),
        (4, 1, "BBB", D("3"), None, "Alpha Vantage"),
    ])


def test_last_write_wins_and_rerun_is_stable(spark):
    log = _log(spark)
    keyed = {(r.symbol, r.source): r for r in stores.keyed_ticks(log).collect()}
    assert len(keyed) == 4
    assert float(keyed[("AAA", "Alpha Vantage")].price) == 2.0
    assert keyed[("AAA", "Yahoo Finance")].price is None
    again = log.select(*log.columns).unionByName(log)
    assert sorted(stores.keyed_ticks(again).collect()) == sorted(stores.keyed_ticks(log).collect())


def test_range_lookup_prunes_date_partitions(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from marketspark import jobs
    from marketspark.operators import ticks
    from marketspark.sources.tables import read_table

    path = str(tmp_path / "tick_log_by_date")
    read_table(spark, sf001, "tick_log").withColumn("date", F.to_date("timestamp")).write.partitionBy("date").parquet(path)
    by_date = spark.read.parquet(path)
    pruned = ticks.ticks_in_range(by_date, "QXAL", jobs.RANGE_START, jobs.RANGE_END)
    plain = jobs.ticks_in_range(spark, sf001)
    assert sorted(pruned.drop("date").collect()) == sorted(plain.collect())
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_watchlist_of_the_callers_symbols(spark, sf001):
    from marketspark import jobs
    from marketspark.operators import ticks
    from marketspark.sources.tables import read_table

    log = read_table(spark, sf001, "tick_log")
    named = ticks.watchlist_ticks(log, read_table(spark, sf001, "watchlists"), "manual")
    own = ticks.watchlist_ticks(log, None, symbols=["QXAL", "ZVRT", "KQMB", "XOWN", "VYLD", "QXAL"])
    assert sorted(named.collect()) == sorted(own.collect())
    assert own.count() > 0 and jobs.watchlist_ticks(spark, sf001, "no-such-list").count() == 0

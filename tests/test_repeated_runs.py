"""Stores that take one run after another, and values at the edge of a number's precision."""

import datetime as dt

import numpy as np
import pytest

from marketspark import jobs
from marketspark.operators import ticks
from marketspark.plans import ingest, stores
from marketspark.schemas import KEYED_TICK, TABLES
from marketspark.sources.tables import read_table

DAY = dt.datetime(2024, 1, 2, 10)


def test_second_run_is_logged_and_wins_in_the_keyed_table(spark, sf001, tmp_path):
    payloads, root = read_table(spark, sf001, "landed_payloads"), str(tmp_path)
    first = ingest.ingest_fanout(spark, payloads, root).where("logged")
    n, keyed = first.count(), stores.read_keyed(spark, f"{root}/keyed_ticks", KEYED_TICK).count()
    ingest.ingest_fanout(spark, payloads, root)
    assert stores.read_tick_log(spark, f"{root}/tick_log").count() == 2 * n
    assert stores.read_keyed(spark, f"{root}/keyed_ticks", KEYED_TICK).count() == keyed


def test_later_run_replaces_a_key(spark, tmp_path):
    # Made-up ticks of one key.
    for price in (1, 2):
        row = spark.createDataFrame([("AAA", DAY, "Yahoo Finance", price, 5)], "symbol string, timestamp timestamp, source string, price int, volume bigint")
        update = row.withColumn("price", row["price"].cast(KEYED_TICK["price"].dataType))
        now = stores.merge_into_keyed(spark, update, str(tmp_path / "keyed"), KEYED_TICK, stores.TICK_KEY)
    assert [int(r.price) for r in now.collect()] == [2]


def test_every_route_takes_two_runs(spark, sf001, tmp_path):
    payloads, lists = read_table(spark, sf001, "landed_payloads"), read_table(spark, sf001, "watchlists")
    quote = jobs.quote_with_currency(spark, sf001)
    for _ in range(2):
        ingest.scheduled_quote_ingest(spark, payloads, lists, str(tmp_path / "own"), "default", 5, symbols=["QXAL"])
        ingest.history_fetch_store(spark, read_table(spark, sf001, "bar_log"), str(tmp_path / "history"), "1mo", "1d")
        ingest.price_fetch_store(spark, quote, str(tmp_path / "price"))
        ingest.profile_fetch_store(spark, payloads, str(tmp_path / "profile"))
    logged = stores.read_tick_log(spark, str(tmp_path / "own" / "tick_log"))
    assert {r.symbol for r in logged.select("symbol").distinct().collect()} == {"QXAL"}


def test_silent_provider_has_no_slots(spark):
    one = spark.createDataFrame([("AAA", DAY, "Yahoo Finance")], "symbol string, timestamp timestamp, source string")
    found = {r.source: r.slots for r in ticks.provider_coverage(one).collect()}
    assert found == {"Yahoo Finance": 1, "Alpha Vantage": 0}

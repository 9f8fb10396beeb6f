"""Stores that grow run by run: any split into invocations, repeats and stops give the same tables."""

import datetime as dt
import json
import random

import pytest

from marketspark.operators.asof import latest_before
from marketspark.plans import recovery, runs
from marketspark.plans.versions import Store
from marketspark.schemas import TABLES

DAY = dt.datetime(2024, 1, 2, 10)


def _payloads(spark):
    """Made-up quote responses of six runs over three days; some answer for the same market time."""
    rows = []
    for k in range(24):
        run, seq = k // 4, k % 4
        quotes = [
            {"symbol": s, "regularMarketPrice": k + i / 10, "regularMarketVolume": 100 + k, "regularMarketTime": 1704189600 + run // 2 * 86400 + seq // 2}
            for i, s in enumerate(["AAA", "BBB", "AAA", "MUCHTOOLONGNAME"])
        ]
        rows.append((k, run, seq, None, "batch_quote", None, DAY + dt.timedelta(days=run // 2), json.dumps({"quoteResponse": {"result": quotes}})))
    return spark.createDataFrame(rows + rows[:5], TABLES["landed_payloads"])


def _state(spark, root):
    store = Store(spark, root)
    tables = {t: spark.read.parquet(*(f"{root}/{f}" for (name, _), f in store.folders.items() if name == t)) for t in ("tick_log", "topic", "quarantine", "runs")}
    found = {t: sorted(map(str, rows.collect())) for t, rows in tables.items()}
    return found | {"keyed": sorted(map(str, store.read("keyed_ticks", runs.KEYED).collect()))}


def test_any_split_of_the_runs_gives_the_same_stores(spark, tmp_path):
    payloads = _payloads(spark)
    states = []
    for name, steps in {"once": [6], "each": [1, 2, 3, 4, 5, 6], "again": [2, 2, 6, 6]}.items():
        for last in steps:
            keyed = runs.ingest_runs(spark, payloads.where(f"batch_id < {last}"), str(tmp_path / name))
        states.append(_state(spark, str(tmp_path / name)))
    assert states[0] == states[1] == states[2]
    # 24 responses of two accepted symbols, one of them twice; two market times on each of three days.
    assert len(states[0]["tick_log"]) == 72 and len(states[0]["quarantine"]) == 24
    assert {(r.symbol, r.writes) for r in keyed.collect()} == {("AAA", 8), ("BBB", 4)}
    newest = keyed.where("symbol = 'AAA'").orderBy("timestamp", ascending=False).first()
    assert (float(newest.price), newest.batch_id) == (23.2, 5)


def test_older_run_stored_late_does_not_win(spark, tmp_path):
    payloads = _payloads(spark)
    runs.ingest_runs(spark, payloads.where("batch_id > 2"), str(tmp_path / "late"))
    runs.ingest_runs(spark, payloads, str(tmp_path / "late"))
    runs.ingest_runs(spark, payloads, str(tmp_path / "once"))
    assert _state(spark, str(tmp_path / "late")) == _state(spark, str(tmp_path / "once"))


def test_run_rewrites_only_its_dates(spark, tmp_path):
    payloads, root = _payloads(spark), str(tmp_path)
    runs.ingest_runs(spark, payloads.where("batch_id < 5"), root)
    before = Store(spark, root).folders
    runs.ingest_runs(spark, payloads, root)
    after = Store(spark, root).folders
    changed = {part for (table, part), folder in after.items() if table == "keyed_ticks" and before[table, part] != folder}
    assert changed == {"2024-01-04"} and len([1 for table, _ in after if table == "keyed_ticks"]) == 3


def test_stopped_run_leaves_nothing_and_is_stored_by_the_next(spark, tmp_path, monkeypatch):
    payloads, root = _payloads(spark), str(tmp_path / "stopped")
    runs.ingest_runs(spark, payloads.where("batch_id < 3"), root)
    before = _state(spark, root)
    with monkeypatch.context() as stop:
        stop.setattr(Store, "commit", lambda self: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            runs.ingest_runs(spark, payloads, root)
    assert _state(spark, root) == before
    runs.ingest_runs(spark, payloads, root)
    runs.ingest_runs(spark, payloads, str(tmp_path / "once"))
    assert _state(spark, root) == _state(spark, str(tmp_path / "once"))


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    one, two = Store(spark, str(tmp_path)), Store(spark, str(tmp_path))
    one.commit()
    with pytest.raises(FileExistsError):
        two.commit()


def test_lookup_equals_brute_force(spark):
    rng = random.Random(5)
    times = [DAY + dt.timedelta(hours=rng.randint(0, 150)) for _ in range(40)]
    rows = [(rng.choice(["HOT", "HOT", "B", None]), rng.choice(times), n, rng.randint(0, 1), float(n)) for n in range(150)]
    asked = [(n, rng.choice(["HOT", "B", "C", None]), rng.choice(times)) for n in range(120)]
    known = spark.createDataFrame(rows, "symbol string, at timestamp, payload_id long, position int, price double")
    found = latest_before(spark.createDataFrame(asked, "id long, symbol string, at timestamp"), known, ["symbol"], ["payload_id", "position"], ["price"])
    expected = {}
    for n, symbol, at in asked:
        earlier = [r for r in rows if r[0] == symbol and symbol is not None and r[1] <= at]
        if earlier:
            expected[n] = max(earlier, key=lambda r: r[1:4])[4]
    assert {r.id: r.price for r in found.collect()} == expected


def test_rebuild_does_not_depend_on_order_or_replays(spark, tmp_path):
    value = '{{"symbol": "AAA", "price": {}, "volume": "7.9", "timestamp": {}, "source": "X"}}'
    iso, parts = '"2024-01-02T10:00:00.1234567"', "[2024,1,2,10,0,0,123456999]"
    texts = [value.format("1.0000005", iso), value.format("2", parts), "not json", value.format("3", iso).replace("AAA", "A" * 11), value.format('"1e13"', iso)]
    rows = [("stock-data", 0, n, "AAA", t, DAY - dt.timedelta(hours=n), 0) for n, t in enumerate(texts)]
    for name, order in {"plain": rows, "mixed": rows[::-1] + rows[:3]}.items():
        messages = spark.createDataFrame(order, TABLES["tick_messages"])
        only, = recovery.rebuild_keyed_ticks(spark, messages, str(tmp_path / name)).collect()
        assert (str(only.price), only.volume, only.arrived_at, only.timestamp) == ("1.000001", 7, DAY, DAY.replace(microsecond=123456))
        bad = Store(spark, str(tmp_path / name)).read("quarantine", recovery.REJECTED).collect()
        assert sorted((r.offset, r.reason) for r in bad) == [(2, "not_json"), (3, "symbol"), (4, "bad_price")]

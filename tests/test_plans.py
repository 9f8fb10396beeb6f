"""Physical plans: built-in expressions only, partitioned windows, pushed filters."""

import pytest

from marketspark import jobs

LAZY_JOBS = [
    "hourly_stats", "watchlist_hourly_stats", "resample_bars", "ticks_by_symbol", "ticks_in_range",
    "ticks_by_source", "watchlist_ticks", "complete_ticks", "collection_slots", "ingest_counts",
    "trailing_period", "price_history", "bar_change", "session_ordinal", "close_series", "latest_quote",
    "quote_with_currency", "trend_fit", "trend_forecast", "multi_quote", "global_quote_ticks",
    "daily_series_ticks", "intraday_series_ticks", "batch_quote_ticks", "chart_ticks", "company_profiles",
    "payload_status", "payload_status_summary", "all_sources_ticks", "history_by_timeframe", "validate_rows",
    "history_report", "quote_card", "profile_card", "forecast_report", "symbol_snapshot", "dashboard_load",
    "daily_bars_from_ticks", "topic_round_trip", "hourly_traded_volume",
]

FORBIDDEN = (
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
    "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition",
)


def _plan(df):
    session = df.sparkSession
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        session.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_unpartitioned_work(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


@pytest.mark.parametrize("name", ["ticks_by_symbol", "ticks_in_range", "ticks_by_source"])
def test_lookups_push_their_filters(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EqualTo(symbol,QXAL)" in plan
    if name == "ticks_by_source":
        assert "EqualTo(source,Yahoo Finance)" in plan
    if name == "ticks_in_range":
        assert "GreaterThanOrEqual(timestamp" in plan and "LessThanOrEqual(timestamp" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.hourly_stats(spark, sf001))
    assert "created_at" not in plan and "source" not in plan
    payload_plan = _plan(jobs.payload_status(spark, sf001))
    assert "batch_id" not in payload_plan

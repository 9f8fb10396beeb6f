"""The table catalog and the dashboard against the jobs they are built from."""

from pyspark.sql import functions as F

from marketspark import jobs
from marketspark.plans import catalog


def test_created_tables_hold_the_accepted_logs(spark, sf001, tmp_path):
    listing = {r.table_name: r for r in catalog.create_and_load(spark, sf001, str(tmp_path / "tables"), "market_test").collect()}
    assert set(listing) == set(catalog.TABLES)
    log = jobs.read_table(spark, sf001, "tick_log").distinct()
    assert listing["stock_data"].rows == log.where(F.length("symbol") <= 10).count()
    assert listing["market_historical_data"].rows == jobs.history_append(spark, sf001).count()
    quotes = jobs.quote_append(spark, sf001)
    assert listing["stock_price"].rows == quotes.where("table_name = 'stock_price'").count()
    assert listing["multiple_stock_prices"].rows == quotes.where("table_name = 'multiple_stock_prices'").count()
    assert listing["stock_info"].rows == jobs.profile_append(spark, sf001).count()
    assert listing["stock_data_keyed"].rows == 0 and listing["market_historical_data"].columns == 10
    spark.sql("INSERT INTO market_test.stock_price (symbol, price, change, change_percent, currency, timestamp) "
              "VALUES ('AAA', 1.0, 0.0, 0.0, 'USD', TIMESTAMP '2024-01-02 10:00:00')")
    filled = spark.table("market_test.stock_price").where("symbol = 'AAA'").first()
    assert filled is not None and filled.created_at is not None


def test_dashboard_parts_equal_the_report_jobs(spark, sf001):
    board = {r.symbol: r for r in jobs.dashboard_load(spark, sf001).collect()}
    listed = [r.symbol for r in jobs.read_table(spark, sf001, "watchlists").where("list_name = 'dashboard'").collect()]
    assert set(board) == set(listed)
    cards = {r.symbol: r for r in jobs.quote_card(spark, sf001).collect()}
    history = {}
    for r in jobs.history_report(spark, sf001).collect():
        history.setdefault(r.symbol, []).append(r)
    forecasts = {}
    for r in jobs.forecast_report(spark, sf001).collect():
        forecasts.setdefault(r.symbol, []).append(r)
    profiles = {r.symbol: r for r in jobs.profile_card(spark, sf001).collect()}
    for symbol, row in board.items():
        if symbol in cards:
            assert tuple(row.quote_card) == tuple(cards[symbol])[1:]
        else:
            assert row.quote_card is None
        want = sorted((h.date, h.date_text, h.close_text, h.change_text, h.volume_text) for h in history.get(symbol, []))
        got = sorted((h.date, h.date_text, h.close_text, h.change_text, h.volume_text) for h in (row.history_rows or []))
        assert got == want
        want_fc = sorted((f.step, f.date_text, f.price_text) for f in forecasts.get(symbol, []))
        assert sorted(tuple(f) for f in (row.forecast_rows or [])) == want_fc
        if symbol in profiles:
            assert tuple(row.profile_card) == tuple(profiles[symbol])[1:]

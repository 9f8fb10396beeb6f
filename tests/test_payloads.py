"""Provider payload parsing on hand-written responses, including broken ones."""

import datetime as dt

from marketspark.schemas import LANDED_PAYLOADS
from marketspark.sources import payloads as pl

FETCHED = dt.datetime(2024, 1, 2, 15, 0, 0)


def _landed(spark, rows):
    """Made-up landed responses for the tests: (symbol, endpoint, params, body)."""
    full = [
        (i, 1, i, sym, endpoint, params, FETCHED, body)
        for i, (sym, endpoint, params, body) in enumerate(rows)
    ]
    return spark.createDataFrame(full, LANDED_PAYLOADS)


GLOBAL_QUOTES = [
    ("AAA", "global_quote", None, '{"Global Quote":{"05. price":"187.4400","06. volume":"12"}}'),
    ("BBB", "global_quote", None, '{"Global Quote":{}}'),
    ("CCC", "global_quote", None, '{"Note":"slow down"}'),
    ("DDD", "global_quote", None, '{"Error Message":"bad symbol"}'),
    ("EEE", "global_quote", None, '{"Information":"x"}'),
    ("FFF", "global_quote", None, "{bad"),
    ("GGG", "global_quote", None, '{"Global Quote":{"05. price":"1.5","06. volume":"12.9"}}'),
    ("HHH", "global_quote", None, '{"Global Quote":{"05. price":"","06. volume":"5"}}'),
    # Truncated response, made up for the test: the quote fields are complete but the object is not.
    ("III", "global_quote", None, '{"Global Quote":{"05. price":"2.0","06. volume":"3","07. day":"20'),
]


def test_global_quote_ticks_and_status(spark):
    df = _landed(spark, GLOBAL_QUOTES)
    ticks = {r.symbol: r for r in pl.global_quote_ticks(df).collect()}
    assert set(ticks) == {"AAA", "GGG"}
    assert float(ticks["AAA"].price) == 187.44 and ticks["AAA"].volume == 12
    assert ticks["AAA"].timestamp == FETCHED and ticks["AAA"].source == "Alpha Vantage"
    assert ticks["GGG"].volume == 12
    status = {r.symbol: r.status for r in pl.payload_status(df).collect()}
    assert status == {
        "AAA": "ok", "BBB": "malformed", "CCC": "rate_limited", "DDD": "error", "EEE": "ignored",
        "FFF": "malformed", "GGG": "ok", "HHH": "malformed", "III": "malformed",
    }


def test_series_ticks(spark):
    df = _landed(spark, [
        ("AAA", "daily_series", None,
         '{"Time Series (Daily)":{"2024-01-02":{"4. close":"1.5","5. volume":"3"},'
         '"2024-01-03":{"4. close":"None","5. volume":"3"},"bad-key":{"4. close":"1","5. volume":"1"}}}'),
        ("BBB", "daily_series", None, '{"Note":"slow down"}'),
        ("CCC", "intraday_series", None,
         '{"Time Series (5min)":{"2024-01-02 09:35:00":{"4. close":"2","5. volume":"4"}}}'),
    ])
    daily = pl.daily_series_ticks(df).collect()
    assert [(r.symbol, r.timestamp, float(r.price), r.volume) for r in daily] == [
        ("AAA", dt.datetime(2024, 1, 2), 1.5, 3)
    ]
    intraday = pl.intraday_series_ticks(df).collect()
    assert [(r.symbol, r.timestamp, float(r.price), r.volume) for r in intraday] == [
        ("CCC", dt.datetime(2024, 1, 2, 9, 35), 2.0, 4)
    ]


def test_batch_quote_ticks(spark):
    body = (
        '{"quoteResponse":{"result":[{"symbol":"AAA","regularMarketPrice":2.5,"regularMarketVolume":0,'
        '"regularMarketTime":1704205800},{"symbol":"BBB","regularMarketPrice":3},null,'
        '{"symbol":"CCC","regularMarketPrice":4,"regularMarketVolume":7}]}}'
    )
    df = _landed(spark, [(None, "batch_quote", None, body), (None, "batch_quote", None, "{bad")])
    rows = {r.symbol: r for r in pl.batch_quote_ticks(df).collect()}
    assert set(rows) == {"AAA", "CCC"}
    assert rows["AAA"].timestamp == dt.datetime(2024, 1, 2, 14, 30) and rows["AAA"].volume == 0
    assert rows["AAA"].position == 0 and rows["CCC"].position == 3
    assert rows["CCC"].timestamp == FETCHED


def test_chart_ticks(spark):
    df = _landed(spark, [
        ("AAA", "chart", "interval=5m&range=1d",
         '{"chart":{"result":[{"timestamp":[1704205800,1704206100,1704206400],'
         '"indicators":{"quote":[{"close":[1.5,null,2.5],"volume":[10,20]}]}}]}}'),
        ("BBB", "chart", "interval=5m&range=1d", '{"chart":{"result":[]}}'),
        ("CCC", "chart", "interval=5m&range=1d", '{"chart":{"result":null,"error":{"code":"Not Found"}}}'),
    ])
    rows = pl.chart_ticks(df).collect()
    assert [(r.symbol, r.timestamp, float(r.price), r.volume) for r in rows] == [
        ("AAA", dt.datetime(2024, 1, 2, 14, 30), 1.5, 10)
    ]
    assert pl.history_by_timeframe(df, "INTRADAY").count() == 1
    assert pl.history_by_timeframe(df, "weekly").count() == 0
    assert pl.history_by_timeframe(df, "monthly").count() == 0


def test_company_profiles_defaults(spark):
    df = _landed(spark, [
        ("AAA", "info", None, '{"shortName":"Acme","sector":null,"marketCap":2500000000000,"fullTimeEmployees":"x"}'),
        ("BBB", "info", None, "{}"),
        ("CCC", "info", None, "<html><body>502</body></html>"),
        ("DDD", "info", None, '{"currency":"EUR","website":" https://d.example "}'),
    ])
    rows = {r.symbol: r for r in pl.company_profiles(df).collect()}
    assert set(rows) == {"AAA", "DDD"}
    assert rows["AAA"].name == "Acme" and rows["AAA"].sector == "" and rows["AAA"].market_cap == 2500000000000
    assert rows["AAA"].employees == 0
    assert rows["DDD"].website == " https://d.example " and rows["DDD"].name == ""
    cur = {r.symbol: r.currency for r in pl.reported_currency(df).collect()}
    assert cur == {"AAA": None, "BBB": None, "DDD": "EUR"}

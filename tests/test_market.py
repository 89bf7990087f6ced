"""Market reports and header names on hand-worked rows."""

import datetime as dt

from solemetrics.operators.cleaning import header_names
from solemetrics.plans import market as K

TRADES = "source_file string, line_no long, product_id string, size double, price double, trade_date date"


def _day(text):
    return dt.date.fromisoformat(text)


def test_price_moves_counts_later_days_only(spark):
    rows = [("a", 1, "7", None, 100.0, _day("2024-05-01")), ("a", 2, "7", None, 120.0, _day("2024-05-01")),
            ("a", 3, "7", None, 150.0, _day("2024-05-31")), ("a", 4, "7", None, 90.0, _day("2024-06-01")),
            ("a", 4, "7", None, 90.0, _day("2024-06-01")), ("a", 5, "8", None, -1.0, _day("2024-06-09"))]
    got = {r.line_no: (r.later_trades, r.later_mean_price, r.price_ratio, r.is_complete)
           for r in K.price_moves(spark.createDataFrame(rows, TRADES)).collect()}
    assert got == {1: (1, 150.0, 1.5, True), 2: (1, 150.0, 1.25, True), 3: (1, 90.0, 0.6, False), 4: (0, None, None, False)}


def test_premium_by_week_rounds_down_before_release(spark):
    trades = [("a", i, "7", None, p, _day(d)) for i, (p, d) in enumerate(
        [(150.0, "2024-05-01"), (50.0, "2024-05-07"), (300.0, "2024-05-08"), (100.0, "2024-04-30")])]
    products = spark.createDataFrame([("7", _day("2024-05-01"), 100.0, 1)],
                                     "product_id string, release_date date, release_price double, is_collaboration int")
    got = K.premium_by_week(spark.createDataFrame([*trades, trades[0]], TRADES), products).orderBy("week").collect()
    assert [tuple(r) for r in got] == [(1, -1, 1, 1, 0.0, 0.0), (1, 0, 2, 1, 0.0, 0.5), (1, 1, 1, 1, 2.0, 1.0)]


def test_recorded_and_logged_findings(spark):
    ledger = spark.createDataFrame([(" 1.0 ", 2, "OK"), (" 1.0 ", 2, "OK"), ("1", 1, "FAIL"), ("2", 1, "OK"), ("3", 0, "OK"),
                                    ("nan", 9, "OK")], "product_id string, trade_count long, status string")
    log = spark.createDataFrame([("1", "a", 1), ("1", "a", 1), ("2", "a", 2), ("3", "a", 3), ("4", "a", 4), (None, "a", 5)],
                                "product_id string, source_file string, line_no long")
    got = {tuple(r) for r in K.recorded_and_logged(ledger, log).collect()}
    assert got == {("1", 2, 3, 1, "missing"), ("2", 1, 1, 1, "match"), ("3", 1, 0, 1, "surplus"), ("4", 0, 0, 1, "unrecorded")}


def test_compare_interaction_finds_the_product_model(spark):
    rows = [(i, 5.0 + 2.0 * (i % 7) * (i % 5 + 1) + (i % 3), float(i % 7), i % 5 + 1, float(i % 3) if i != 4 else 1.0,
             _day("2024-01-01"), _day("2024-01-01") + dt.timedelta(days=i * i % 11)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "line_no long, price double, release_price double, wish_count long, size double, "
                                     "release_date date, trade_date date")
    got = {r.model: r for r in K.compare_interaction(df).collect()}
    assert (got["interaction"].n_train, got["interaction"].n_test, got["interaction"].rmse) == (160, 39, 0.0)
    assert got["separate"].rmse > 1
    empty = K.compare_interaction(df.limit(0)).collect()
    assert sorted(tuple(r) for r in empty) == [("interaction", 0, 0, None), ("separate", 0, 0, None)]


def test_header_names(spark):
    lines = ['﻿product_id, Trade_ Date,"a,b ""c"""', "Size,\xa0size ,x,", ',"Name" ,', ""]
    df = spark.createDataFrame(list(enumerate(lines)), "header_id int, header string")
    got = {r.header_id: ([tuple(c) for c in r.columns], r.collisions) for r in
           header_names(df).select("header_id", "columns", "collisions").collect()}
    assert got[0] == ([("product_id", "product_id"), (" Trade_ Date", "trade_date"), ('a,b "c"', 'a,b"c"')], [])
    assert got[1][1] == ["size"]
    assert got[2] == ([("", ""), ("Name ", "name"), ("", "")], [""])
    assert got[3] == ([("", "")], [])

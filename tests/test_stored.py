"""Jobs that write tables: CSV keeps every value, reports are written and reruns add nothing."""

import datetime as dt
import os

import pytest

from solemetrics.operators import cleaning as CL


@pytest.fixture
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_merged_sources_hold_each_trade_once(spark):
    at, day = dt.datetime(2024, 3, 1), dt.date(2024, 2, 1)
    log = spark.createDataFrame([("b", 1, "7", 240.0, 100.0, day, at), ("b", 1, "7", 240.0, 100.0, day, at), ("a", 2, "7", 240.0, 100.0, day, at),
                                 ("a", 3, "7", None, 100.0, day, at)],
                                "source_file string, line_no long, product_id string, size double, price double, trade_date date, collected_at timestamp")
    early = at - dt.timedelta(days=1)
    pages = spark.createDataFrame([(early, " 7.0 ", 240, 100, day), (at, "7", None, 100, day), (at, "7", None, 100, None), (at, "nan", 240, 100, day), (at, "8", 250, 5, day)],
                                  "collected_at timestamp, product_id string, size int, price long, trade_date date")
    merged = CL.merge_trade_sources(log, pages)
    assert {tuple(r) for r in merged.collect()} == {
        ("7", 240.0, 100.0, day, 2, 1, early, "a", 2), ("7", None, 100.0, day, 1, 1, at, "a", 3), ("8", 250.0, 5.0, day, 0, 1, at, None, None)}
    assert CL.merge_trade_sources(log, None).schema == merged.schema == CL.merge_trade_sources(None, pages).schema
    assert {r.product_id: r.page_rows for r in CL.merge_trade_sources(None, pages.filter("size is not null")).collect()} == {"7": 1, "8": 1}

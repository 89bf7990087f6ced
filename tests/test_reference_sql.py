"""Each query with reference SQL returns the same rows as DuckDB over the same tables.

Runs at sf0.01 and on the small ``odd`` copy (nulls, repeated rows and keys).
Rows are compared as multisets, floats rounded to six places.
"""

import os

import pytest
from solemetrics.plans import prices as P
from solemetrics.plans import queries as Q
from solemetrics.plans.reference_sql import REFERENCE_SQL
from tests.oracle_compare import compare, duck

QUERIES = {
    "normalize_ids": Q.normalize_ids,
    "clean_prices": Q.clean_prices,
    "golden_size_flag": Q.golden_size_flag_query,
    "color_multi_hot": Q.color_multi_hot,
    "dedup_trades": Q.dedup_trades,
    "daily_trade_counts": Q.daily_trade_counts,
    "table_profile": Q.table_profile,
    "exact_median": Q.exact_median,
    "impute_median": Q.impute_median,
    "predicate_counts": Q.predicate_counts,
    "ordered_preview": Q.ordered_preview,
    "size_price_pivot": Q.size_price_pivot,
    "trade_sequence_features": Q.trade_sequence_features,
    "premium_history": Q.premium_history,
    "price_dispersion": Q.price_dispersion,
    "volume_growth": Q.volume_growth,
    "group_rate": Q.group_rate,
    "price_histogram": Q.price_histogram,
    "market_index": P.market_index,
    "price_outliers": P.price_outliers,
    "size_premium": P.size_premium,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale) if scale != "odd" else os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    con = duck(folder)
    n_spark, n_duck, extra, missing = compare(QUERIES[name](spark, folder), con, REFERENCE_SQL[name])
    assert (n_spark, extra, missing) == (n_duck, [], []), name

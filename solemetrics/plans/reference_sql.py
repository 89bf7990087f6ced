"""Reference SQL (DuckDB dialect) stating what the trade queries return.

Each constant reads the stored tables as views under their own names and is
written the plain way (whole-product windows, direct joins), independently of
the Spark plans, so tests can compare the two results row for row.
"""

from __future__ import annotations

from solemetrics.functions.cleaning import COLOR_CATS, COLOR_SYNONYMS

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _num(x: str) -> str:
    t = _trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _id(x: str) -> str:
    t = _trim(f"CAST({x} AS VARCHAR)")
    return f"CASE WHEN {t} IN ('nan', 'None', '') THEN NULL ELSE regexp_replace({t}, '\\.0$', '') END"


def _price(x: str) -> str:
    return _num(f"replace(replace({x}, ',', ''), '원', '')")


def _date(x: str) -> str:
    t = _trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(TRY_STRPTIME({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{2}}') "
            f"THEN CAST(TRY_STRPTIME('20' || {t}, '%Y/%m/%d') AS DATE) END")


def _whole(x: str) -> str:
    t = _trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?\\d+(\\.0*)?') "
            f"THEN CAST(TRUNC(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END")


def _golden(x: str) -> str:
    s = f"CAST(TRUNC({x}) AS BIGINT)"
    return f"CASE WHEN {x} IS NOT NULL AND ({s} BETWEEN 235 AND 245 OR {s} BETWEEN 265 AND 275) THEN 1 ELSE 0 END"


def _color_text(x: str) -> str:
    s = f"replace(lower({x}), 'gray', 'grey')"
    s = f"regexp_replace({s}, '[()\\[\\]{{}}/&+|,;_-]', ' ', 'g')"
    s = f"regexp_replace({s}, '\\s+', ' ', 'g')"
    return _trim(s)


def _color_flags(x: str) -> str:
    text = _color_text(x)
    raw = f"lower({_trim(x)})"
    usable = f"({x} IS NOT NULL AND {raw} NOT IN ('nan', 'none', '') AND {text} <> '')"
    cols = []
    for cat in COLOR_CATS:
        syns = [_color_text(f"'{s}'") for s in COLOR_SYNONYMS[cat]]
        hit = " OR ".join(f"contains({text}, {s})" for s in syns)
        cols.append(f"CASE WHEN {usable} AND ({hit}) THEN 1 ELSE 0 END AS color_{cat}")
    return ", ".join(cols)


CLEAN_TRADES_CTE = f"""
typed AS (
  SELECT source_file, line_no, {_id('product_id')} AS product_id, {_num('size')} AS size,
         {_price('price')} AS price, {_date('trade_date')} AS trade_date,
         {_whole('google_trend_release')} AS google_trend_release,
         {_whole('google_trend_n_day')} AS google_trend_n_day, collected_at
  FROM trade_log),
clean AS (SELECT * FROM typed WHERE product_id IS NOT NULL AND price IS NOT NULL AND trade_date IS NOT NULL)"""

CLEAN_PRODUCTS_CTE = f"""
ptyped AS (
  SELECT {_id('product_id')} AS product_id, product_name, model_number,
         COALESCE(CAST(wish_count AS BIGINT), 0) AS wish_count, {_date('release_date')} AS release_date,
         {_price('release_price')} AS release_price, color,
         COALESCE(CAST(is_collaboration AS INTEGER), 0) AS is_collaboration,
         CAST(trade_count AS BIGINT) AS trade_count, collected_at, {_color_flags('color')}
  FROM product_ledger),
pvalid AS (SELECT * FROM ptyped WHERE product_id IS NOT NULL AND release_date IS NOT NULL AND release_price > 0),
products AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at, product_name, model_number,
                                 wish_count, release_date, release_price, color) AS _rn FROM pvalid)
  WHERE _rn = 1)"""

CLEAN_TRADES_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT * FROM clean"""

NORMALIZE_IDS_SQL = f"""SELECT source_file, line_no, product_id AS raw_id, {_id('product_id')} AS product_id
FROM trade_log"""

CLEAN_PRICES_SQL = f"""SELECT source_file, line_no, price AS raw_price, {_price('price')} AS price FROM trade_log"""

GOLDEN_SIZE_FLAG_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT source_file, line_no, size, {_golden('size')} AS golden_size FROM clean"""

COLOR_MULTI_HOT_SQL = f"""SELECT product_id, collected_at, color, {_color_flags('color')} FROM product_ledger"""

DEDUP_TRADES_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT product_id, size, price, trade_date, collected_at, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, size, price, trade_date
                               ORDER BY collected_at, source_file, line_no) AS rn FROM clean) WHERE rn = 1"""

CLEAN_PRODUCTS_SQL = f"""WITH {CLEAN_PRODUCTS_CTE}
SELECT product_id, product_name, model_number, wish_count, release_date, release_price, color, is_collaboration,
       trade_count, collected_at, {', '.join('color_' + c for c in COLOR_CATS)} FROM products"""

DAILY_TRADE_COUNTS_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT product_id, trade_date, COUNT(*) AS trades FROM clean GROUP BY 1, 2"""

TABLE_PROFILE_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT 'all' AS "group", COUNT(*) AS rows, COUNT(DISTINCT product_id) AS products, MIN(price) AS min_price,
       MAX(price) AS max_price, AVG(price) AS mean_price FROM clean
UNION ALL
SELECT strftime(trade_date, '%Y'), COUNT(*), COUNT(DISTINCT product_id), MIN(price), MAX(price), AVG(price)
FROM clean GROUP BY 1"""

EXACT_MEDIAN_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT product_id, COUNT(*) AS n, quantile_cont(price, 0.5) AS median_price FROM clean GROUP BY 1"""

IMPUTE_MEDIAN_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT source_file, line_no, COALESCE(size, (SELECT quantile_cont(size, 0.5) FROM clean)) AS size FROM clean"""

PREDICATE_COUNTS_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT 'negative_price' AS condition, CAST(COUNT(*) FILTER (WHERE price < 0) AS BIGINT) AS rows FROM clean
UNION ALL SELECT 'positive_golden', CAST(COUNT(*) FILTER (WHERE price > 0 AND {_golden('size')} = 1) AS BIGINT)
FROM clean
UNION ALL SELECT 'null_size', CAST(COUNT(*) FILTER (WHERE size IS NULL) AS BIGINT) FROM clean"""

ORDERED_PREVIEW_SQL = f"""WITH {CLEAN_TRADES_CTE}
SELECT product_id, trade_date, price, source_file, line_no FROM clean
ORDER BY product_id NULLS LAST, trade_date NULLS LAST, price NULLS LAST, source_file NULLS LAST, line_no NULLS LAST
LIMIT 20"""

LEDGER_STATUS_SUMMARY_SQL = f"""SELECT status, COUNT(*) AS rows, COUNT(DISTINCT {_id('product_id')}) AS products,
       CAST(SUM(COALESCE(trade_count, 0)) AS BIGINT) AS trades, MAX(collected_at) AS last_collected
FROM product_ledger GROUP BY status"""

_DEDUP_OF_PRODUCTS = f"""{CLEAN_TRADES_CTE}, {CLEAN_PRODUCTS_CTE},
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, size, price, trade_date
                                 ORDER BY collected_at, source_file, line_no) AS rn FROM clean) WHERE rn = 1
  AND product_id IN (SELECT product_id FROM products))"""

PRODUCT_FEATURES_SQL = f"""WITH {_DEDUP_OF_PRODUCTS},
per_size AS (SELECT product_id, size, COUNT(*) AS n, SUM(price) AS s FROM dedup GROUP BY 1, 2),
agg AS (
  SELECT product_id, SUM(n) AS total,
         SUM(CASE WHEN size IN (235, 240, 245, 265, 270, 275) THEN n ELSE 0 END) AS golden,
         AVG(CASE WHEN size IN (235, 240, 245, 265, 270, 275) THEN s / n END) AS unweighted,
         SUM(CASE WHEN size IN (235, 240, 245, 265, 270, 275) THEN s END)
           / NULLIF(SUM(CASE WHEN size IN (235, 240, 245, 265, 270, 275) THEN n END), 0) AS weighted
  FROM per_size GROUP BY 1)
SELECT p.product_id, p.wish_count, p.release_date, p.release_price, p.color, p.is_collaboration,
       CAST(COALESCE(a.total, 0) AS BIGINT) AS trade_count_total,
       CAST(COALESCE(a.golden, 0) AS BIGINT) AS trade_count_golden,
       a.unweighted AS golden_mean_unweighted, a.weighted AS golden_mean_weighted
FROM products p LEFT JOIN agg a USING (product_id)"""

SIZE_PRICE_PIVOT_SQL = f"""WITH {_DEDUP_OF_PRODUCTS}
SELECT product_id,
  AVG(price) FILTER (WHERE size = 235) AS s235, AVG(price) FILTER (WHERE size = 240) AS s240,
  AVG(price) FILTER (WHERE size = 245) AS s245, AVG(price) FILTER (WHERE size = 265) AS s265,
  AVG(price) FILTER (WHERE size = 270) AS s270, AVG(price) FILTER (WHERE size = 275) AS s275
FROM dedup WHERE size IN (235, 240, 245, 265, 270, 275) GROUP BY 1"""

_HISTORY = f"""{CLEAN_TRADES_CTE}, {CLEAN_PRODUCTS_CTE},
j AS (SELECT c.*, p.release_price, (c.price - p.release_price) / p.release_price AS premium_ratio
      FROM clean c JOIN products p USING (product_id)),
h1 AS (
  SELECT *,
    row_number() OVER w AS cum_trade_count_product,
    MIN(trade_date) OVER (PARTITION BY product_id) AS first_trade_date,
    COALESCE(date_diff('day', lag(trade_date) OVER w, trade_date), 0) AS gap_days,
    stddev_samp(price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_std_product,
    CASE WHEN COUNT(price) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 2
         THEN stddev_samp(price) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) ELSE 0 END AS rolling_price_std,
    COALESCE(AVG(premium_ratio) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS hist_avg_premium,
    CASE WHEN COUNT(premium_ratio) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) >= 2
         THEN AVG(premium_ratio) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) ELSE 0 END AS recent_avg_premium_5
  FROM j WINDOW w AS (PARTITION BY product_id ORDER BY trade_date, collected_at, source_file, line_no)),
h AS (
  SELECT *,
    CAST(COALESCE(SUM(gap_days) OVER (PARTITION BY product_id ORDER BY trade_date, collected_at, source_file, line_no
                                      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS trade_interval_density,
    CAST(date_diff('day', first_trade_date, trade_date) AS INTEGER) AS days_since_first_trade
  FROM h1)"""

TRADE_SEQUENCE_FEATURES_SQL = f"""WITH {_HISTORY}
SELECT source_file, line_no, product_id, trade_date, cum_trade_count_product, first_trade_date,
       days_since_first_trade,
       cum_trade_count_product / (days_since_first_trade + 1.0) AS trade_velocity,
       CASE WHEN days_since_first_trade <= 7 THEN cum_trade_count_product / (days_since_first_trade + 1.0)
            ELSE 0 END AS early_trade_signal,
       CAST(gap_days AS INTEGER) AS gap_days, trade_interval_density
FROM h"""

PREMIUM_HISTORY_SQL = f"""WITH {_HISTORY}
SELECT source_file, line_no, product_id, premium_ratio, hist_avg_premium, recent_avg_premium_5 FROM h"""

PRICE_DISPERSION_SQL = f"""WITH {_HISTORY}
SELECT source_file, line_no, product_id, price_std_product, rolling_price_std FROM h"""

VOLUME_GROWTH_SQL = f"""WITH {CLEAN_TRADES_CTE}, {CLEAN_PRODUCTS_CTE},
j AS (SELECT c.* FROM clean c JOIN products p USING (product_id)),
d AS (SELECT product_id, trade_date, COUNT(*) AS n FROM j GROUP BY 1, 2),
g AS (SELECT product_id, trade_date,
        SUM(n) OVER (PARTITION BY product_id ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS recent,
        COALESCE(SUM(n) OVER (PARTITION BY product_id ORDER BY trade_date
                              ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0) AS prev
      FROM d)
SELECT j.source_file, j.line_no, j.product_id, j.trade_date, ln(1 + g.recent) - ln(1 + g.prev) AS trade_growth_7d
FROM j JOIN g USING (product_id, trade_date)"""

GROUP_RATE_SQL = f"""WITH {CLEAN_TRADES_CTE}, {CLEAN_PRODUCTS_CTE},
j AS (SELECT c.*, p.* EXCLUDE (product_id, collected_at), {_golden('c.size')} AS golden_size
      FROM clean c JOIN products p USING (product_id)),
long AS ({' UNION ALL '.join(f"SELECT '{c}' AS color, golden_size FROM j WHERE color_{c} = 1" for c in COLOR_CATS)}),
r AS (SELECT color, COUNT(*) AS n, AVG(golden_size) AS rate FROM long GROUP BY 1)
SELECT color, n, rate, row_number() OVER (ORDER BY rate DESC, color) = 1 AS is_top FROM r"""

PRICE_HISTOGRAM_SQL = f"""WITH {_HISTORY},
v AS (SELECT premium_ratio AS x FROM h WHERE premium_ratio IS NOT NULL AND isfinite(premium_ratio)),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 10 AS w FROM v),
b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE LEAST(CAST(FLOOR((v.x - s.lo) / s.w) AS INTEGER), 9) END AS bin
      FROM v, s),
c AS (SELECT bin, COUNT(*) AS rows FROM b GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i))
SELECT g.bin, s.lo + g.bin * s.w AS lo, CASE WHEN g.bin = 9 THEN s.hi ELSE s.lo + (g.bin + 1) * s.w END AS hi,
       CAST(COALESCE(c.rows, 0) AS BIGINT) AS rows
FROM g CROSS JOIN s LEFT JOIN c USING (bin)"""

_WANTED = f"""lines AS (
  SELECT list_name, line_no, {_trim('line')} AS l FROM wanted_ids),
kept AS (SELECT * FROM lines WHERE l <> '' AND NOT starts_with(l, '#')),
toks AS (
  SELECT list_name, line_no, t.pos AS tok_pos, t.tok
  FROM kept, LATERAL (SELECT unnest(string_split_regex(l, '[,\\s]+')) AS tok,
                             generate_subscripts(string_split_regex(l, '[,\\s]+'), 1) AS pos) t),
ids AS (SELECT list_name, line_no, tok_pos, regexp_extract(tok, '([0-9]+)', 1) AS product_id FROM toks),
firsts AS (
  SELECT product_id, MIN((list_name, line_no, tok_pos)) AS f FROM ids WHERE product_id <> '' GROUP BY 1),
wanted AS (SELECT CAST(row_number() OVER (ORDER BY f) AS BIGINT) AS ord, product_id FROM firsts)"""

ID_LIST_SCAN_SQL = f"""WITH {_WANTED}
SELECT ord, product_id FROM wanted"""

PENDING_IDS_SQL = f"""WITH {_WANTED}
SELECT ord, product_id FROM wanted
WHERE product_id NOT IN (SELECT {_id('product_id')} FROM product_ledger WHERE {_id('product_id')} IS NOT NULL)"""


_ONCE = f"""{CLEAN_TRADES_CTE},
once AS (SELECT DISTINCT ON (source_file, line_no) *, CAST(date_trunc('month', trade_date) AS DATE) AS month FROM clean)"""

MARKET_INDEX_SQL = f"""WITH {_ONCE},
p AS (SELECT product_id, month, COUNT(*) AS n, MEDIAN(price) AS m FROM once WHERE price > 0 GROUP BY 1, 2),
j AS (SELECT p.month, p.n, p.m, b.m AS b FROM p LEFT JOIN p b
      ON b.product_id = p.product_id AND b.month = p.month - INTERVAL 1 MONTH),
s AS (SELECT month, SUM(n) AS trades, COUNT(*) AS products, COUNT(b) AS matched, EXP(AVG(LN(m / b))) AS change FROM j GROUP BY 1),
c AS (SELECT CAST(UNNEST(generate_series((SELECT MIN(month) FROM p), (SELECT MAX(month) FROM p), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT month, CAST(COALESCE(trades, 0) AS BIGINT) AS trades, COALESCE(products, 0) AS products, COALESCE(matched, 0) AS matched,
       change, 100 * product(COALESCE(change, 1)) OVER (ORDER BY month) AS price_index
FROM c LEFT JOIN s USING (month)"""

PRICE_OUTLIERS_SQL = f"""WITH {_ONCE},
m AS (SELECT *, COUNT(*) OVER g AS trades, MEDIAN(price) OVER g AS median_price FROM once WINDOW g AS (PARTITION BY product_id, month)),
s AS (SELECT *, MEDIAN(abs(price - median_price)) OVER (PARTITION BY product_id, month) AS spread FROM m)
SELECT source_file, line_no, product_id, trade_date, price, trades, median_price, spread,
       abs(price - median_price) / NULLIF(spread, 0) AS score, price / NULLIF(median_price, 0) AS price_ratio FROM s"""

SIZE_PREMIUM_SQL = f"""WITH {_ONCE},
t AS (SELECT * FROM once WHERE size IS NOT NULL AND price > 0),
r AS (SELECT size, price / (SELECT AVG(o.price) FROM t o WHERE o.product_id = t.product_id AND o.month = t.month AND o.size <> t.size) AS ratio FROM t)
SELECT size, {_golden('size')} AS golden_size, COUNT(*) AS trades, COUNT(*) / (SELECT COUNT(*) FROM t) AS share,
       COUNT(ratio) AS compared, MEDIAN(ratio) AS median_ratio FROM r GROUP BY size"""


REFERENCE_SQL = {
    "clean_trades": CLEAN_TRADES_SQL,
    "normalize_ids": NORMALIZE_IDS_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "golden_size_flag": GOLDEN_SIZE_FLAG_SQL,
    "color_multi_hot": COLOR_MULTI_HOT_SQL,
    "dedup_trades": DEDUP_TRADES_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "daily_trade_counts": DAILY_TRADE_COUNTS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "exact_median": EXACT_MEDIAN_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "predicate_counts": PREDICATE_COUNTS_SQL,
    "ordered_preview": ORDERED_PREVIEW_SQL,
    "ledger_status_summary": LEDGER_STATUS_SUMMARY_SQL,
    "product_features": PRODUCT_FEATURES_SQL,
    "size_price_pivot": SIZE_PRICE_PIVOT_SQL,
    "trade_sequence_features": TRADE_SEQUENCE_FEATURES_SQL,
    "premium_history": PREMIUM_HISTORY_SQL,
    "price_dispersion": PRICE_DISPERSION_SQL,
    "volume_growth": VOLUME_GROWTH_SQL,
    "group_rate": GROUP_RATE_SQL,
    "price_histogram": PRICE_HISTOGRAM_SQL,
    "id_list_scan": ID_LIST_SCAN_SQL,
    "pending_ids": PENDING_IDS_SQL,
    "market_index": MARKET_INDEX_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "size_premium": SIZE_PREMIUM_SQL,
}

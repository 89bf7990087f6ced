"""Cleaning jobs for the raw trade log and the product ledger.

All of these are narrow projections and filters, except the two
one-row-per-key steps, which use partial (map-side) aggregation so that a hot
product never lands whole in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemetrics.functions import cleaning as C
from solemetrics.session import spread

TRADE_ORDER = ["collected_at", "source_file", "line_no"]

CLEAN_TRADE_COLUMNS = ["source_file", "line_no", "product_id", "size", "price", "trade_date",
                       "google_trend_release", "google_trend_n_day", "collected_at"]

PRODUCT_COLUMNS = ["product_id", "product_name", "model_number", "wish_count", "release_date",
                   "release_price", "color", "is_collaboration", "trade_count", "collected_at"]

COLOR_COLUMNS = [f"color_{c}" for c in C.COLOR_CATS]


def typed_trades(trade_log: DataFrame) -> DataFrame:
    """Every trade log row with typed fields and the name of the first failed required field."""
    t = trade_log.select(
        "source_file", "line_no",
        C.normalize_id(F.col("product_id")).alias("product_id"),
        C.to_number(F.col("size")).alias("size"),
        C.clean_price(F.col("price")).alias("price"),
        C.parse_date(F.col("trade_date")).alias("trade_date"),
        C.to_whole(F.col("google_trend_release")).alias("google_trend_release"),
        C.to_whole(F.col("google_trend_n_day")).alias("google_trend_n_day"),
        "collected_at",
        F.col("product_id").alias("raw_product_id"),
        F.col("price").alias("raw_price"),
        F.col("trade_date").alias("raw_trade_date"),
    )
    failed = F.concat_ws(",",
                         F.when(F.col("product_id").isNull(), F.lit("product_id")),
                         F.when(F.col("price").isNull(), F.lit("price")),
                         F.when(F.col("trade_date").isNull(), F.lit("trade_date")))
    return t.withColumn("failed_fields", F.when(failed != "", failed))


def clean_trades(trade_log: DataFrame) -> DataFrame:
    """Typed trades that have an id, a price and a date; repeats and negative prices kept."""
    required = "product_id is not null and price is not null and trade_date is not null"
    return typed_trades(trade_log).select(*CLEAN_TRADE_COLUMNS).filter(required)


def quarantine_trades(trade_log: DataFrame) -> DataFrame:
    """Rejected trade lines with their raw text and the failed fields."""
    return typed_trades(trade_log).filter(F.col("failed_fields").isNotNull()).select(
        "source_file", "line_no", "raw_product_id", "raw_price", "raw_trade_date",
        "collected_at", "failed_fields")


def trade_ingest_report(trade_log: DataFrame) -> DataFrame:
    """Rows read, kept and rejected per source file (one partial aggregate)."""
    t = typed_trades(trade_log)
    return t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("failed_fields").isNull()).alias("rows_kept"),
        F.count_if(F.col("failed_fields").isNotNull()).alias("rows_rejected"))


def write_clean_trades(trade_log: DataFrame, out_dir: str) -> dict:
    """Write the clean table, the quarantine and the per-file report under ``out_dir``."""
    t = typed_trades(trade_log)
    t.filter(F.col("failed_fields").isNull()).select(*CLEAN_TRADE_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out_dir}/clean_trades")
    t.filter(F.col("failed_fields").isNotNull()).select(
        "source_file", "line_no", "raw_product_id", "raw_price", "raw_trade_date",
        "collected_at", "failed_fields").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rejected = trade_log.sparkSession.read.parquet(f"{out_dir}/quarantine").select("source_file", F.lit(1).alias("rejected"))
    lines = trade_log.select("source_file", F.lit(0).alias("rejected")).unionByName(rejected)
    read, rejected = F.count_if(F.col("rejected") == 0), F.sum("rejected")
    lines.groupBy("source_file").agg(read.alias("rows_read"), (read - rejected).alias("rows_kept"), rejected.alias("rows_rejected")) \
        .write.mode("overwrite").parquet(f"{out_dir}/ingest_report")
    return {"clean": f"{out_dir}/clean_trades", "quarantine": f"{out_dir}/quarantine",
            "report": f"{out_dir}/ingest_report"}


def lines_once(trades: DataFrame, rows: int = 0) -> DataFrame:
    """Trades without repeated captures of the same log line; ``rows`` is about how many there are.

    Rows are dealt out by line first, so that only tasks of bounded size have to sort them.
    """
    line = ["source_file", "line_no"]
    return spread(trades, rows, *line).dropDuplicates(line)


def normalized_ids(trade_log: DataFrame) -> DataFrame:
    return trade_log.select("source_file", "line_no", F.col("product_id").alias("raw_id"),
                            C.normalize_id(F.col("product_id")).alias("product_id"))


def cleaned_prices(trade_log: DataFrame) -> DataFrame:
    return trade_log.select("source_file", "line_no", F.col("price").alias("raw_price"),
                            C.clean_price(F.col("price")).alias("price"))


def with_golden_size(trades: DataFrame, size_col: str = "size") -> DataFrame:
    return trades.withColumn("golden_size", C.golden_size_flag(F.col(size_col)))


def color_multi_hot(ledger: DataFrame) -> DataFrame:
    return ledger.select("product_id", "collected_at", "color", *C.color_flags(F.col("color")))


def dedup_trades(trades: DataFrame, key=("product_id", "size", "price", "trade_date"),
                 order=tuple(TRADE_ORDER)) -> DataFrame:
    """One row per key (nulls equal), the first by ``order``.

    Written as ``min(struct(order...))`` per key: a partial aggregate, so copies
    are merged map-side before the shuffle and a hot key does not sit in one task.
    """
    key = list(key)
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return trades.groupBy(*key).agg(first).select(*key, *[F.col(f"_first.{c}").alias(c) for c in order])


TRADE_KEY = {"product_id": "string", "size": "double", "price": "double", "trade_date": "date"}


def merge_trade_sources(logged: DataFrame | None, collected: DataFrame | None, rows: int = 0) -> DataFrame:
    """One row per trade found in clean log rows or in trades collected from pages.

    Rows with equal product, size, price and date are one trade; missing sizes are equal.
    ``log_rows`` and ``page_rows`` count its rows in each source, log lines that were captured
    twice once. ``source_file`` and ``line_no`` name the first log row. A source may be None.
    ``rows`` is about how many log rows there are.
    """
    parts = []
    key = [F.col(c).cast(t).alias(c) for c, t in TRADE_KEY.items()]
    if logged is not None:
        line = F.struct(*TRADE_ORDER).alias("line")
        parts.append(lines_once(logged, rows).select(*key, "collected_at", line))
    if collected is not None:
        pages = collected.withColumn("product_id", C.normalize_id(F.col("product_id"))).filter("product_id is not null and trade_date is not null")
        parts.append(pages.select(*key, "collected_at"))
    if not parts:
        raise ValueError("neither source of trades is given")
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    if logged is None:
        both = both.withColumn("line", F.lit(None).cast("struct<collected_at: timestamp, source_file: string, line_no: bigint>"))
    return both.groupBy(*TRADE_KEY).agg(
        F.count("line").alias("log_rows"), F.count_if(F.col("line").isNull()).alias("page_rows"),
        F.min("collected_at").alias("first_collected_at"), F.min("line").alias("line"),
    ).select(*TRADE_KEY, "log_rows", "page_rows", "first_collected_at", "line.source_file", "line.line_no")


def typed_products(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        C.normalize_id(F.col("product_id")).alias("product_id"),
        "product_name", "model_number",
        F.coalesce(F.col("wish_count").cast("bigint"), F.lit(0).cast("bigint")).alias("wish_count"),
        C.parse_date(F.col("release_date")).alias("release_date"),
        C.clean_price(F.col("release_price")).alias("release_price"),
        "color",
        F.coalesce(F.col("is_collaboration").cast("int"), F.lit(0)).alias("is_collaboration"),
        F.col("trade_count").cast("bigint").alias("trade_count"),
        "collected_at",
        *C.color_flags(F.col("color")),
    )


def _valid_product(p: DataFrame) -> DataFrame:
    return p.filter(F.col("product_id").isNotNull() & F.col("release_date").isNotNull()
                    & (F.col("release_price") > 0))


def clean_products(ledger: DataFrame) -> DataFrame:
    """Typed, colour-flagged products with a release date and a positive price, one per id.

    The earliest valid capture per product wins (partial aggregate of a struct).
    """
    p = _valid_product(typed_products(ledger))
    rest = [c for c in PRODUCT_COLUMNS + COLOR_COLUMNS if c not in ("product_id", "collected_at")]
    first = F.min(F.struct(F.col("collected_at"), *[F.col(c) for c in rest])).alias("_f")
    out = p.groupBy("product_id").agg(first)
    return out.select("product_id", *[F.col(f"_f.{c}").alias(c) for c in PRODUCT_COLUMNS[1:] + COLOR_COLUMNS])


def product_drop_report(ledger: DataFrame) -> DataFrame:
    """Ledger rows dropped for a missing id, a missing release date or a non-positive price."""
    p = typed_products(ledger)
    return p.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("product_id").isNull()).alias("missing_id"),
        F.count_if(F.col("release_date").isNull()).alias("missing_release_date"),
        F.count_if(~(F.col("release_price") > 0) | F.col("release_price").isNull()).alias("bad_release_price"))


# ---------------------------------------------------------------- schema conforming

PRODUCT_ALIASES = {"name": "product_name", "모델번호": "model_number", "발매일": "release_date",
                   "발매가": "release_price", "색상": "color", "콜라보여부": "is_collaboration"}


def normalize_header(name: str) -> str:
    return re.sub(r"\s+", "", name).lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case names and remove white space; refuse two columns that collide."""
    names = [normalize_header(c) for c in df.columns]
    dup = sorted({n for n in names if names.count(n) > 1})
    if dup:
        raise ValueError(f"columns collide after normalising: {dup}")
    return df.toDF(*names)


def header_names(headers: DataFrame) -> DataFrame:
    """The ``columns`` (raw_name, name) of raw CSV header lines, and the names that collide.

    Names are parted by commas; one in double quotes can hold commas and doubled quotes.
    """
    line = F.concat(F.lit(","), F.regexp_replace("header", "^\ufeff", ""))
    fields = F.regexp_extract_all(line, F.lit(r'(?U),(\s*"(?:[^"]|"")*"\s*(?=,|$)|[^,]*)'), F.lit(1))

    def column(field):
        quoted = r'(?Us)^(\s*)"(.*)"(\s*)$'
        inner = F.replace(F.regexp_replace(field, quoted, "$1$2$3"), F.lit('""'), F.lit('"'))
        raw = F.when(field.rlike(quoted), inner).otherwise(field)
        return F.struct(raw.alias("raw_name"), F.lower(F.regexp_replace(raw, r"(?U)\s", "")).alias("name"))

    named = headers.withColumn("columns", F.transform(fields, column))
    names = F.col("columns.name")
    repeated = F.filter(F.array_distinct(names), lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)
    return named.withColumn("collisions", repeated)


class MissingColumnsError(ValueError):
    pass


def conform_trades(df: DataFrame) -> DataFrame:
    """Trades of either layout to product_id, size, current_price, trade_date, trends, collected_at."""
    d = normalize_headers(df)
    cols = set(d.columns)
    price = "price" if "price" in cols else ("current_price" if "current_price" in cols else None)
    missing = [c for c in ("product_id", "trade_date") if c not in cols]
    if price is None:
        missing.append("price")
    if missing:
        raise MissingColumnsError(f"trade input lacks required columns: {missing}")

    def opt(name, typ="string"):
        return F.col(name).cast(typ) if name in cols else F.lit(None).cast(typ)

    return d.select(F.col("product_id").cast("string").alias("product_id"),
                    opt("size").alias("size"),
                    F.col(price).cast("string").alias("current_price"),
                    F.col("trade_date").cast("string").alias("trade_date"),
                    opt("google_trend_release").alias("google_trend_release"),
                    opt("google_trend_n_day").alias("google_trend_n_day"),
                    opt("collected_at", "timestamp").alias("collected_at"))


def conform_products(df: DataFrame) -> DataFrame:
    """Products of either layout to the cleaned-ledger column set (values unchanged)."""
    d = normalize_headers(df)
    renames = {normalize_header(k): v for k, v in PRODUCT_ALIASES.items()}
    d = d.select(*[F.col(c).alias(renames.get(c, c)) for c in d.columns])
    cols = set(d.columns)
    missing = [c for c in ("product_id", "release_date", "release_price") if c not in cols]
    if missing:
        raise MissingColumnsError(f"product input lacks required columns: {missing}")

    def opt(name, typ, default=None):
        return F.col(name).cast(typ) if name in cols else F.lit(default).cast(typ)

    return d.select(F.col("product_id").cast("string").alias("product_id"),
                    opt("product_name", "string").alias("product_name"),
                    opt("model_number", "string").alias("model_number"),
                    opt("wish_count", "bigint", 0).alias("wish_count"),
                    F.col("release_date").cast("string").alias("release_date"),
                    F.col("release_price").cast("string").alias("release_price"),
                    opt("color", "string").alias("color"),
                    opt("is_collaboration", "int", 0).alias("is_collaboration"),
                    opt("trade_count", "bigint", 0).alias("trade_count"),
                    opt("collected_at", "timestamp").alias("collected_at"))


# ---------------------------------------------------------------- shards

def merge_shards_table(table: DataFrame, shard_col: str = "source_file") -> DataFrame:
    """A table whose rows already carry their shard name, in the merged layout."""
    return table.select(F.col(shard_col).alias("shard"), "line_no", "product_id", "size", "price", "trade_date")


def shard_row_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy("shard").count()

"""Display-side operators over stored results: pack, unpack, order, chart series, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions import times

PACKED_TUPLE = ["symbol", "close", "avg_sentiment"]


def pack_result(results: DataFrame, display_zone: str = times.DISPLAY_ZONE) -> DataFrame:
    """Stored display form: local time text plus a ``(symbol, close, avg_sentiment)`` tuple."""
    return results.select(
        times.display_text(F.col("bucket_start"), display_zone).alias("timegen"),
        F.struct(*PACKED_TUPLE).alias("tuplevalue"),
    )


def unpack_series(packed: DataFrame) -> DataFrame:
    """Flat columns back from packed rows: time text, symbol, price, sentiment."""
    return packed.select(F.col("timegen").alias("timegen_text"), "tuplevalue.*")


def format_local_time(stored: DataFrame, display_zone: str = times.DISPLAY_ZONE) -> DataFrame:
    return stored.select("symbol", "bucket_start", times.display_text(F.col("bucket_start"), display_zone).alias("time_text"))


def order_series(stored: DataFrame) -> DataFrame:
    """Number all rows from 1 by full instant, then symbol.

    A global ``row_number`` would pull every row into one task. Instead the
    rows of each bucket are counted, the counts are summed up within each day
    and then over days, and each row adds its rank by symbol inside its
    bucket, which holds at most one row per symbol.
    """
    day = F.to_date("bucket_start").alias("day")
    per_bucket = stored.groupBy(day, "bucket_start").agg(F.count("*").alias("n"))
    per_day = per_bucket.groupBy("day").agg(F.sum("n").alias("n"))

    def before(window):
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days = per_day.select("day", before(Window.orderBy("day")).alias("earlier_days"))
    buckets = per_bucket.select("day", "bucket_start", before(Window.partitionBy("day").orderBy("bucket_start")).alias("earlier"))
    offsets = buckets.join(days, "day").select("bucket_start", (F.col("earlier_days") + F.col("earlier")).alias("offset"))
    in_bucket = F.row_number().over(Window.partitionBy("bucket_start").orderBy("symbol"))
    return (
        stored.withColumn("rank", in_bucket)
        .join(offsets, "bucket_start")
        .select((F.col("offset") + F.col("rank")).cast("bigint").alias("pos"), "symbol", "bucket_start", "close", "avg_sentiment")
    )


def chart_series(stored: DataFrame, display_zone: str = times.DISPLAY_ZONE) -> DataFrame:
    """Each symbol's rows numbered from 1 in time order, with display time text."""
    w = Window.partitionBy("symbol").orderBy("bucket_start")
    return stored.select(
        "symbol",
        F.row_number().over(w).alias("pos"),
        "bucket_start",
        times.display_text(F.col("bucket_start"), display_zone).alias("time_text"),
        "close",
        "avg_sentiment",
    )


def preview_results(results: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` result rows in key order, numbered from 1 (a top-n, not a full sort)."""
    top = results.orderBy("symbol", "bucket_start").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("symbol", "bucket_start")).alias("pos"),
        "symbol",
        "bucket_start",
        "close",
        "avg_sentiment",
        "n_posts",
        "last_post_at",
    )

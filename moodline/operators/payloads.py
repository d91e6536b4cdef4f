"""Quote response operators: validate, explode bars, pick the newest, merge feeds.

Responses are parsed once per row into Spark's VARIANT type with
:func:`parse_json`, which yields null for text that is not JSON. Feed A is an
object keyed by bar time below ``"Time Series (Nmin)"``; feed B is an array of
minute bars. Bars are exploded in the row and the narrow bar rows (not the
raw bodies) are what later aggregations shuffle. Re-landed copies of a
response (same symbol and seq) are collapsed on those narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions import quotes as qf
from moodline.functions import times
from moodline.operators.sequence import keep_changes

CLOSE_KEY = "4. close"
NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _variant_as(v: Column, type_: str, path: str = "$") -> Column:
    return F.try_variant_get(v, path, type_)


def parse_json(text: Column) -> Column:
    """``text`` as VARIANT, or null unless it is exactly one JSON value.

    The parser stops after the first value. So the text also has to be the whole content of an array and of
    an object member: nothing that follows the value fits into both.
    """
    inside = [F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))) for before, after in (("[", "]"), ('{"value":', "}"))]
    return F.when(inside[0].isNotNull() & inside[1].isNotNull(), F.try_parse_json(text))


def series_name(interval_min: Column) -> Column:
    """Member holding feed A bars for the polled interval, e.g. ``Time Series (5min)``."""
    return F.concat(F.lit("Time Series ("), interval_min.cast("string"), F.lit("min)"))


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (VARIANT or null), ``series`` (feed A bars by time) and ``bars`` (feed B array)."""
    # An object that repeats a key is valid JSON; the last value counts.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = parse_json(F.col("body"))
    top = _variant_as(doc, "map<string,variant>")
    member = F.try_element_at(top, series_name(F.col("interval_min")))
    return (
        payloads.withColumn("doc", doc)
        .withColumn("series", F.when(F.col("feed") == "A", _variant_as(member, "map<string,variant>")))
        .withColumn("bars", F.when(F.col("feed") == "B", _variant_as(F.col("doc"), "array<variant>")))
    )


def keyed_close(bar: Column) -> Column:
    """Feed A close: the ``4. close`` text read as a finite number, else null."""
    return qf.to_number(_variant_as(bar, "string", f'$["{CLOSE_KEY}"]'))


def array_close(bar: Column) -> Column:
    """Feed B close: a JSON number, else null."""
    value = F.try_variant_get(bar, "$.close", "variant")
    return F.when(F.schema_of_variant(value).rlike(NUMERIC_VARIANT), qf.finite(_variant_as(value, "double")))


def array_bar_time(bar: Column) -> Column:
    """Feed B bar time from ``date`` (yyyyMMdd) and ``minute`` (HH:mm), zero seconds, no zone."""
    text = F.concat(_variant_as(bar, "string", "$.date"), F.lit(" "), _variant_as(bar, "string", "$.minute"))
    return F.try_to_timestamp(text, F.lit("yyyyMMdd HH:mm")).cast("timestamp_ntz")


def keyed_time(key: Column) -> Column:
    return F.try_to_timestamp(key, F.lit(times.MARKET_FORMAT)).cast("timestamp_ntz")


def newest_key(series: Column) -> Column:
    """Greatest bar-time key of a feed A series, by time and not by key order."""
    keyed = F.transform(F.map_keys(series), lambda k: F.struct(keyed_time(k).alias("t"), k.alias("k")))
    return F.array_max(keyed)["k"]


def checked_payloads(payloads: DataFrame) -> DataFrame:
    """Per landed row: the first failed check as ``reject_reason`` and the bar count."""
    parsed = parse_bodies(payloads)
    series, bars = F.col("series"), F.col("bars")
    newest_close = keyed_close(F.try_element_at(series, newest_key(series)))
    last_close = array_close(F.try_element_at(bars, F.lit(-1)))
    feed_a = (
        F.when(series.isNull(), F.lit("no_series"))
        .when(F.size(series) == 0, F.lit("empty_series"))
        .when(newest_close.isNull(), F.lit("no_close"))
    )
    feed_b = (
        F.when(bars.isNull(), F.lit("no_series"))
        .when(F.size(bars) == 0, F.lit("empty_series"))
        .when(last_close.isNull(), F.lit("no_close"))
    )
    reason = (
        F.when(F.col("doc").isNull(), F.lit("not_json"))
        .when(F.col("feed") == "A", feed_a)
        .when(F.col("feed") == "B", feed_b)
        .otherwise(F.lit("unknown_feed"))
    )
    n_bars = F.when(reason.isNull(), F.when(F.col("feed") == "A", F.size(series)).otherwise(F.size(bars)))
    return parsed.select("symbol", "seq", "feed", "fetched_at", reason.alias("reject_reason"), n_bars.cast("int").alias("n_bars"))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """:func:`checked_payloads` once per response ``(symbol, seq)``."""
    return checked_payloads(payloads).groupBy("symbol", "seq").agg(
        *[F.any_value(c).alias(c) for c in ("feed", "reject_reason", "n_bars")]
    )


def extract_keyed_bars(payloads: DataFrame) -> DataFrame:
    """Every bar of every feed A response: market wall time and close (null when unreadable)."""
    parsed = parse_bodies(payloads.where(F.col("feed") == "A"))
    bars = parsed.select("symbol", "seq", "interval_min", F.explode("series").alias("k", "bar"))
    rows = bars.select(
        "symbol", "seq", "interval_min", keyed_time(F.col("k")).alias("market_time"), keyed_close(F.col("bar")).alias("close")
    )
    return rows.groupBy("symbol", "seq", "market_time").agg(
        F.any_value("interval_min").alias("interval_min"), F.any_value("close").alias("close")
    ).select("symbol", "seq", "interval_min", "market_time", "close")


def extract_array_bars(payloads: DataFrame) -> DataFrame:
    """Every element of every feed B response with its position, wall time and close."""
    parsed = parse_bodies(payloads.where(F.col("feed") == "B"))
    bars = parsed.select("symbol", "seq", "interval_min", F.posexplode("bars").alias("pos", "bar"))
    rows = bars.select(
        "symbol", "seq", "pos", "interval_min", array_bar_time(F.col("bar")).alias("market_time"), array_close(F.col("bar")).alias("close")
    )
    return rows.groupBy("symbol", "seq", "pos").agg(
        *[F.any_value(c).alias(c) for c in ("interval_min", "market_time", "close")]
    )


def newest_keyed_bar(payloads: DataFrame) -> DataFrame:
    """The newest bar of each feed A response, chosen by time inside the row."""
    parsed = parse_bodies(payloads.where(F.col("feed") == "A")).where(F.size("series") > 0)
    key = newest_key(F.col("series"))
    rows = parsed.select(
        "symbol", "seq", keyed_time(key).alias("market_time"), keyed_close(F.try_element_at("series", key)).alias("close")
    )
    return rows.groupBy("symbol", "seq").agg(F.any_value("market_time").alias("market_time"), F.any_value("close").alias("close"))


def last_array_bar(payloads: DataFrame) -> DataFrame:
    """The last element of each feed B response by position."""
    parsed = parse_bodies(payloads.where(F.col("feed") == "B")).where(F.size("bars") > 0)
    last = F.try_element_at("bars", F.lit(-1))
    rows = parsed.select(
        "symbol", "seq", (F.size("bars") - 1).alias("pos"), array_bar_time(last).alias("market_time"), array_close(last).alias("close")
    )
    return rows.groupBy("symbol", "seq").agg(*[F.any_value(c).alias(c) for c in ("pos", "market_time", "close")])


def truncate_price(last_bars: DataFrame) -> DataFrame:
    """Whole-number close cut toward zero, as the fallback feed once sent it."""
    return last_bars.select("symbol", "seq", F.col("close").try_cast("int").alias("close_int"))


def filter_on_grid(array_bars: DataFrame) -> DataFrame:
    """Bars whose minute of hour is a multiple of their response's interval; nothing is combined."""
    minute_ok = F.pmod(F.minute("market_time"), F.col("interval_min")) == 0
    return array_bars.where(minute_ok).select("symbol", "seq", "pos", "market_time", "close")


def latest_revision(keyed_bars: DataFrame) -> DataFrame:
    """One close per ``(symbol, interval_min, market_time)``: the one of the highest ``seq``."""
    return (
        keyed_bars.where(F.col("close").isNotNull())
        .groupBy("symbol", "interval_min", "market_time")
        .agg(
            F.max_by("close", "seq").alias("close"),
            F.max("seq").alias("seq"),
            F.count(F.lit(1)).alias("n_versions"),
        )
    )


def merge_quote_feeds(payloads: DataFrame, interval_min: int = 5, market_zone: str = times.MARKET_ZONE) -> DataFrame:
    """One quote per ``(symbol, quote_ts)`` from both feeds at ``interval_min``; highest ``seq`` wins."""
    n = times.check_interval(interval_min)
    keyed = extract_keyed_bars(payloads.where(F.col("interval_min") == n)).select(
        "symbol", "seq", "market_time", "close", F.lit("A").alias("feed")
    )
    arrays = extract_array_bars(payloads).where(F.pmod(F.minute("market_time"), F.lit(n)) == 0).select(
        "symbol", "seq", "market_time", "close", F.lit("B").alias("feed")
    )
    candidates = keyed.unionByName(arrays).where(F.col("close").isNotNull() & F.col("market_time").isNotNull())
    return (
        candidates.withColumn("quote_ts", times.wall_to_instant(F.col("market_time"), market_zone))
        .groupBy("symbol", "quote_ts")
        .agg(F.max_by(F.struct("close", "seq", "feed"), "seq").alias("w"))
        .select("symbol", "quote_ts", "w.close", "w.seq", "w.feed")
    )


def feed_a_candidates_rows(payloads: DataFrame) -> DataFrame:
    """Per landed feed A row that is valid: ``"close",time`` of its newest bar (which must carry a close)."""
    parsed = parse_bodies(payloads.where(F.col("feed") == "A")).where(F.size("series") > 0)
    key = F.array_max(F.map_keys("series"))
    close_text = _variant_as(F.try_element_at("series", key), "string", f'$["{CLOSE_KEY}"]')
    value = F.concat(F.lit('"'), close_text, F.lit('",'), key)
    return parsed.select("symbol", "feed", "seq", value.alias("value")).where(F.col("value").isNotNull())


def feed_b_candidates_rows(payloads: DataFrame) -> DataFrame:
    """Per landed feed B row that is valid: ``close,time`` of its last bar when numeric and on grid."""
    parsed = parse_bodies(payloads.where(F.col("feed") == "B")).where(F.size("bars") > 0)
    last = F.try_element_at("bars", F.lit(-1))
    bar_time, close = array_bar_time(last), array_close(last)
    on_grid = F.pmod(F.minute(bar_time), F.col("interval_min")) == 0
    value = F.when(
        close.isNotNull() & bar_time.isNotNull() & on_grid,
        qf.encode(qf.number_text(close), bar_time),
    )
    return parsed.select("symbol", "feed", "seq", value.alias("value")).where(F.col("value").isNotNull())


def feed_a_candidates(payloads: DataFrame) -> DataFrame:
    """One candidate per valid feed A response; re-landed copies count once."""
    return feed_a_candidates_rows(payloads).groupBy("symbol", "seq").agg(F.any_value("value").alias("value"))


def feed_b_candidates(payloads: DataFrame) -> DataFrame:
    """One candidate per valid feed B response; re-landed copies count once."""
    return feed_b_candidates_rows(payloads).groupBy("symbol", "seq").agg(F.any_value("value").alias("value"))


def drop_repeated_candidates(candidates: DataFrame) -> DataFrame:
    """Drop a candidate equal to the previous valid candidate of its symbol, in ``seq`` order."""
    return keep_changes(candidates, ["symbol"], ["seq"], ["value"]).select("symbol", "value", "seq")


def feed_a_to_messages(payloads: DataFrame) -> DataFrame:
    return drop_repeated_candidates(feed_a_candidates(payloads))


def feed_b_to_messages(payloads: DataFrame) -> DataFrame:
    return drop_repeated_candidates(feed_b_candidates(payloads))

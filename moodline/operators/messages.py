"""Quote message operators: split, parse, place in time, keep the latest, detect changes.

Messages arrive as ``price,time`` text keyed by symbol (older producers send
no key). Parsing happens inside each row with built-in expressions; a message
that cannot be read gets a ``reject_reason`` and never replaces a valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import quotes as qf
from moodline.functions import times
from moodline.operators.sequence import keep_changes

DEFAULT_SYMBOL = "KVX"
# Arrival order of messages: broker time, then offset, then partition.
ARRIVAL_ORDER = ["timestamp", "offset", "partition"]


def split_quote_messages(messages: DataFrame) -> DataFrame:
    """Price and time fields exactly as written; later fields are dropped."""
    return messages.select(
        "partition",
        "offset",
        qf.price_text(F.col("value")).alias("price_text"),
        qf.time_text(F.col("value")).alias("time_text"),
    )


def parse_price(messages: DataFrame) -> DataFrame:
    return messages.select("partition", "offset", qf.parse_price(qf.price_text(F.col("value"))).alias("close"))


def parse_quote_time(messages: DataFrame) -> DataFrame:
    return messages.select(
        "partition", "offset", qf.parse_market_time(qf.time_text(F.col("value"))).alias("market_time")
    )


def convert_zones(messages: DataFrame, market_zone: str = times.MARKET_ZONE, display_zone: str = times.DISPLAY_ZONE) -> DataFrame:
    """Market wall time to UTC instant (zone rules, no fixed offset) and to display wall time."""
    parsed = parse_quote_time(messages).where(F.col("market_time").isNotNull())
    quote_ts = times.wall_to_instant(F.col("market_time"), market_zone)
    return parsed.select(
        "partition",
        "offset",
        "market_time",
        quote_ts.alias("quote_ts"),
        times.instant_to_wall(quote_ts, display_zone).alias("display_time"),
    )


def read_messages(messages: DataFrame, default_symbol: str = DEFAULT_SYMBOL, market_zone: str = times.MARKET_ZONE) -> DataFrame:
    """Every message with its symbol, parsed close and instant, and a reject reason (null when valid)."""
    value = F.col("value")
    price = qf.price_text(value)
    close = qf.parse_price(price)
    market_time = qf.parse_market_time(qf.time_text(value))
    reason = (
        F.when(value.isNull() | (qf.strip_blanks(value) == ""), F.lit("no_value"))
        .when(~value.contains(","), F.lit("no_time"))
        .when(close.isNull(), F.lit("bad_price"))
        .when(market_time.isNull(), F.lit("bad_time"))
    )
    return messages.select(
        F.coalesce(F.col("key"), F.lit(default_symbol)).alias("symbol"),
        "value",
        "partition",
        "offset",
        "timestamp",
        close.alias("close"),
        times.wall_to_instant(market_time, market_zone).alias("quote_ts"),
        reason.alias("reject_reason"),
    )


def valid_messages(messages: DataFrame, default_symbol: str = DEFAULT_SYMBOL, market_zone: str = times.MARKET_ZONE) -> DataFrame:
    return read_messages(messages, default_symbol, market_zone).where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_messages(messages: DataFrame, default_symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Quarantine rows: every unreadable message with its reason."""
    return read_messages(messages, default_symbol).where(F.col("reject_reason").isNotNull())


def decode_quote_messages(messages: DataFrame, default_symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """One close per ``(symbol, quote_ts)``: the last valid message in arrival order wins.

    ``max_by`` aggregates partially before the shuffle, so a symbol with many
    revisions of one bar still sends one row per map task.
    """
    order = F.struct(*ARRIVAL_ORDER)
    winner = F.max_by(F.struct("close", "partition", "offset"), order)
    return (
        valid_messages(messages, default_symbol)
        .groupBy("symbol", "quote_ts")
        .agg(winner.alias("w"))
        .select("symbol", "quote_ts", "w.close", "w.partition", "w.offset")
    )


def changed_quotes(messages: DataFrame, default_symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Valid messages whose ``(quote_ts, close)`` differs from the previous valid one of the symbol."""
    valid = valid_messages(messages, default_symbol).select("symbol", "quote_ts", "close", *ARRIVAL_ORDER)
    kept = keep_changes(valid, ["symbol"], ARRIVAL_ORDER, ["quote_ts", "close"])
    return kept.select("symbol", "quote_ts", "close", "partition", "offset")


def encode_quotes(decoded: DataFrame, market_zone: str = times.MARKET_ZONE) -> DataFrame:
    """Clean quotes back to ``price,time`` text in market wall time."""
    wall = F.from_utc_timestamp(F.col("quote_ts"), market_zone)
    return decoded.select("symbol", "quote_ts", qf.encode(qf.number_text(F.col("close")), wall).alias("value"))


def quote_arrival_lag(messages: DataFrame, default_symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Seconds from bar time to broker time for every valid message (revisions included)."""
    return valid_messages(messages, default_symbol).select(
        "partition",
        "offset",
        "symbol",
        "quote_ts",
        times.whole_seconds_between(F.col("timestamp"), F.col("quote_ts")).alias("lag_seconds"),
    )

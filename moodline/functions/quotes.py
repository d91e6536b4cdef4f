"""Column expressions for quote message text: ``price,time``.

Feed A style messages look like ``"123.4500",2026-10-22 10:05:00``; feed B
style like ``123,2026:10:22 10:05:00``. Parsing never throws: unreadable
fields give null, and the caller records a reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.times import MARKET_FORMAT

# A finite decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Wall-time forms accepted in messages: dashes, or the fallback feed's colons.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy:MM:dd HH:mm:ss")
EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def strip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_BLANKS, "")


def finite(number: Column) -> Column:
    """The number, or null where it is NaN or infinite, as 1e400 is."""
    return F.when(F.abs(number) < float("inf"), number)


def to_number(text: Column) -> Column:
    """A finite double from numeric text, or null (NaN, Infinity and junk give null)."""
    cleaned = strip_blanks(text)
    return finite(F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double")))


def fields(value: Column) -> Column:
    return F.split(value, ",")


def price_text(value: Column) -> Column:
    """First comma-separated field as written; null only for a null value."""
    return F.get(fields(value), 0)


def time_text(value: Column) -> Column:
    """Second comma-separated field as written; null when there is no comma."""
    return F.get(fields(value), 1)


def parse_price(text: Column) -> Column:
    """Price field without double quotes and surrounding blanks, as a finite double."""
    return to_number(F.replace(text, F.lit('"'), F.lit("")))


def parse_market_time(text: Column) -> Column:
    """Time field, trimmed, in one of :data:`TIME_FORMATS`, as a zone-less wall time."""
    trimmed = strip_blanks(text)
    parsed = F.coalesce(*[F.try_to_timestamp(trimmed, F.lit(fmt)) for fmt in TIME_FORMATS])
    return parsed.cast("timestamp_ntz")


def number_text(x: Column) -> Column:
    """Shortest decimal text of a double, without exponent: 260.95 stays, 260.0 becomes 260, 1.5E7 becomes 15000000."""
    shortest = x.cast("string")
    plain = F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", "")
    return F.when(shortest.contains("E"), F.coalesce(plain, shortest)).otherwise(F.regexp_replace(shortest, r"\.0\z", ""))


def encode(price: Column, market_time: Column) -> Column:
    """``price,time`` message text with a wall time written ``yyyy-MM-dd HH:mm:ss``."""
    return F.concat(price, F.lit(","), F.date_format(market_time, MARKET_FORMAT))

"""Time expressions: interval buckets and zone changes.

All instants are UTC ``TIMESTAMP`` values in a UTC session. Quote feeds give
wall-clock times in the market's zone, which become instants through the
zone rules (never a fixed offset), and results are shown in a display zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_ZONE = "America/New_York"
DISPLAY_ZONE = "Europe/Stockholm"
# Interval lengths offered to users, in minutes.
SUPPORTED_INTERVALS = (1, 5, 15, 30, 60)
DISPLAY_FORMAT = "yyyy-MM-dd'T'HH:mm"
MARKET_FORMAT = "yyyy-MM-dd HH:mm:ss"


def check_interval(minutes: int) -> int:
    """Accept only positive divisors of 60, so buckets tile each hour exactly."""
    if not isinstance(minutes, int) or minutes <= 0 or 60 % minutes != 0:
        raise ValueError(f"interval must be a positive divisor of 60 minutes, got {minutes!r}")
    return minutes


def bucket_start(ts: Column, minutes: int) -> Column:
    """Floor an instant to the start of its ``minutes``-long interval within the UTC hour.

    Since the interval divides 60, flooring epoch microseconds equals flooring
    within the hour; Stockholm's offset is whole hours, so the buckets are the
    same instants on the Stockholm clock.
    """
    width = check_interval(minutes) * 60_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def on_grid(ts: Column, minutes: int) -> Column:
    """True when an instant or wall time sits exactly on the start of an interval."""
    check_interval(minutes)
    return (F.second(ts) == 0) & (F.pmod(F.minute(ts), F.lit(minutes)) == 0) & (
        F.date_trunc("second", ts) == ts
    )


def wall_to_instant(wall: Column, zone: str | Column = MARKET_ZONE) -> Column:
    """Read a zone-less wall time in ``zone`` as a UTC instant.

    A time that occurs twice (autumn) takes the earlier instant; a skipped
    spring time moves forward by the gap.
    """
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    return F.to_utc_timestamp(wall.cast("timestamp"), zone_col)


def instant_to_wall(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """The wall clock of an instant in ``zone``, as a zone-less timestamp."""
    return F.from_utc_timestamp(ts, zone).cast("timestamp_ntz")


def display_text(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """Local display text ``yyyy-MM-dd'T'HH:mm`` of an instant, without offset."""
    return F.date_format(F.from_utc_timestamp(ts, zone), DISPLAY_FORMAT)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded toward negative infinity."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")

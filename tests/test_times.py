"""Interval buckets and zone changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodline.functions import times


def test_bucket_floors_within_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 10, 22, 14, 59, 59, tzinfo=dt.timezone.utc),)], "ts timestamp")
    got = [df.select(times.bucket_start(F.col("ts"), n).alias("b")).first().b.minute for n in (1, 5, 15, 30, 60)]
    assert got == [59, 55, 45, 30, 0]


@pytest.mark.parametrize("bad", [0, 7, 90, -5])
def test_interval_must_divide_an_hour(bad):
    with pytest.raises(ValueError):
        times.check_interval(bad)


@pytest.mark.parametrize(
    "market, utc, local",
    [
        ("2018-10-22 10:05:00", "2018-10-22 14:05:00", "2018-10-22 16:05:00"),
        ("2018-10-29 10:05:00", "2018-10-29 14:05:00", "2018-10-29 15:05:00"),
        ("2018-03-11 02:30:00", "2018-03-11 07:30:00", "2018-03-11 08:30:00"),
        ("2018-11-04 01:30:00", "2018-11-04 05:30:00", "2018-11-04 06:30:00"),
        ("2018-10-27 20:30:00", "2018-10-28 00:30:00", "2018-10-28 02:30:00"),
        ("2018-10-27 21:30:00", "2018-10-28 01:30:00", "2018-10-28 02:30:00"),
    ],
)
def test_zone_rules(spark, market, utc, local):
    df = spark.createDataFrame([(market,)], "m string").select(F.col("m").cast("timestamp_ntz").alias("m"))
    row = df.select(
        times.wall_to_instant(F.col("m")).alias("q"),
    ).select("q", times.instant_to_wall(F.col("q")).alias("d")).first()
    assert row.q.replace(tzinfo=None) == dt.datetime.fromisoformat(utc)
    assert row.d == dt.datetime.fromisoformat(local)


def test_display_text_has_no_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 10, 12, 14, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert df.select(times.display_text(F.col("ts")).alias("t")).first().t == "2026-10-12T16:00"

"""Quote messages and quote responses on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from moodline.functions import quotes
from moodline.operators import messages, payloads
from moodline.operators.sequence import keep_changes

UTC = dt.timezone.utc
MSG_SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
PAYLOAD_SCHEMA = "symbol string, seq bigint, fetched_at timestamp, feed string, interval_min int, body string"


# Quote messages and API responses below are made up for the tests, including the broken ones.


def _messages(spark, values, key="TSLA"):
    t0 = dt.datetime(2018, 10, 22, 14, 0, tzinfo=UTC)
    rows = [(key, v, "quotes", 0, i, t0 + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_decode_keeps_last_valid_message_per_bar(spark):
    values = [
        '"260.9500",2018-10-22 10:00:00',
        '"261.1000",2018-10-22 10:05:00',
        '"261.2500",2018-10-22 10:05:00,extra',
        '"262.0000",2018-10-22 10:11:00',
        "260,2018:10:22 10:20:00",
        "260",
        "NaN,2018-10-22 10:00:00",
        '"1.0",2018-10-22T10:00:00',
        None,
        " ",
    ]
    got = {(r.quote_ts.hour, r.quote_ts.minute): r.close for r in messages.decode_quote_messages(_messages(spark, values)).collect()}
    assert got == {(14, 0): 260.95, (14, 5): 261.25, (14, 11): 262.0, (14, 20): 260.0}
    reasons = sorted(r.reject_reason for r in messages.rejected_messages(_messages(spark, values)).collect())
    assert reasons == ["bad_price", "bad_time", "no_time", "no_value", "no_value"]


def test_null_key_takes_default_symbol(spark):
    got = messages.decode_quote_messages(_messages(spark, ['"1.5",2018-10-22 10:00:00'], key=None), "KVX").first()
    assert got.symbol == "KVX"


def test_changed_quotes_is_not_distinct(spark):
    values = ['"1",2018-10-22 10:00:00', '"1",2018-10-22 10:00:00', '"2",2018-10-22 10:00:00', '"1",2018-10-22 10:00:00', '"1",2018-10-22 10:05:00']
    kept = messages.changed_quotes(_messages(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.close) for r in kept] == [(0, 1.0), (2, 2.0), (3, 1.0), (4, 1.0)]


def test_keep_changes_matches_a_sequential_scan_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "HOT" if rng.random() < 0.6 else rng.choice(["A", "B", "C"])
        rows.append((key, i, rng.choice([1, 2, None])))
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = sorted(r.o for r in keep_changes(df, ["k"], ["o"], ["v"], blocks=16).collect())
    last, expected = {}, []
    for k, o, v in rows:
        if k not in last or last[k] != v:
            expected.append(o)
        last[k] = v
    assert got == sorted(expected)


def _payloads(spark, bodies, feed, interval=5):
    t0 = dt.datetime(2018, 10, 22, 14, 6, tzinfo=UTC)
    return spark.createDataFrame([("TSLA", i, t0, feed, interval, b) for i, b in enumerate(bodies)], PAYLOAD_SCHEMA)


FEED_A = '{"Time Series (5min)": {"2018-10-22 10:00:00": {"4. close": "259.1000"}, "2018-10-22 10:05:00": {"4. close": "260.9500"}}}'
FEED_B = '[{"date": "20181022", "minute": "10:04", "close": 260.40}, {"date": "20181022", "minute": "10:05", "close": 260.95}]'


def test_newest_keyed_bar_by_time_not_key_order(spark):
    row = payloads.newest_keyed_bar(_payloads(spark, [FEED_A], "A")).first()
    assert (row.market_time, row.close) == (dt.datetime(2018, 10, 22, 10, 5), 260.95)


def test_last_array_bar_truncation_and_grid(spark):
    raw = _payloads(spark, [FEED_B], "B")
    last = payloads.last_array_bar(raw).first()
    assert (last.pos, last.market_time, last.close) == (1, dt.datetime(2018, 10, 22, 10, 5), 260.95)
    assert payloads.truncate_price(payloads.last_array_bar(raw)).first().close_int == 260
    kept = payloads.filter_on_grid(payloads.extract_array_bars(raw)).collect()
    assert [r.pos for r in kept] == [1]


def test_validate_payload_reasons(spark):
    bodies_a = ["0", '{"Note": "x"}', '{"Time Series (5min)": {}}', "Unknown symbol", '{"Time Series (5min)": {"2018-10-22 10:05:00": {"1. open": "1"}}}', FEED_A, '{"Time Series (5min)": {"2018']
    got = {r.seq: r.reject_reason for r in payloads.validate_payloads(_payloads(spark, bodies_a, "A")).collect()}
    assert got == {0: "no_series", 1: "no_series", 2: "empty_series", 3: "not_json", 4: "no_close", 5: None, 6: "not_json"}
    bodies_b = ["[]", '[{"date": "20181022", "minute": "10:05"}]', FEED_B, '{"a": 1}']
    got = {r.seq: (r.reject_reason, r.n_bars) for r in payloads.validate_payloads(_payloads(spark, bodies_b, "B")).collect()}
    assert got == {0: ("empty_series", None), 1: ("no_close", None), 2: (None, 2), 3: ("no_series", None)}


def test_producers_drop_consecutive_repeats(spark):
    same = FEED_A
    other = FEED_A.replace("260.9500", "261.0000")
    msgs = payloads.feed_a_to_messages(_payloads(spark, [same, same, "0", other, same], "A")).orderBy("seq").collect()
    assert [(r.seq, r.value) for r in msgs] == [
        (0, '"260.9500",2018-10-22 10:05:00'),
        (3, '"261.0000",2018-10-22 10:05:00'),
        (4, '"260.9500",2018-10-22 10:05:00'),
    ]
    b = payloads.feed_b_to_messages(_payloads(spark, [FEED_B], "B")).first()
    assert b.value == "260.95,2018-10-22 10:05:00"


def test_encode_then_decode_round_trips(spark):
    values = ['"13.3768",2026-10-22 10:05:00', "100,2026:10:23 15:55:00", '"260.95",2026-11-02 09:30:00']
    decoded = messages.decode_quote_messages(_messages(spark, values))
    encoded = messages.encode_quotes(decoded).select(F.col("symbol").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    again = messages.decode_quote_messages(encoded)
    assert sorted((r.quote_ts, r.close) for r in again.collect()) == sorted((r.quote_ts, r.close) for r in decoded.collect())


def test_infinite_prices_are_unreadable_and_large_ones_have_no_exponent(spark):
    prices = spark.createDataFrame([("1e400",), ("-1e999",), ("2.5e3",)], "p string")
    assert [r[0] for r in prices.select(quotes.parse_price(F.col("p"))).collect()] == [None, None, 2500.0]
    numbers = spark.createDataFrame([(12345678.5,), (1e7,), (260.95,), (260.0,), (0.0001,), (100.0,)], "x double")
    texts = [r[0] for r in numbers.select(quotes.number_text(F.col("x"))).collect()]
    assert texts == ["12345678.5", "10000000", "260.95", "260", "0.0001", "100"]


def test_only_one_whole_json_value_is_usable(spark):
    """Made-up response bodies: repeated keys are valid JSON, anything behind the value is not."""
    bar = '{"4. close": "1.5"}'
    series = lambda bars: '{"Time Series (5min)": ' + bars + "}"
    good = series('{"2026-10-20 10:00:00": ' + bar + "}")
    cases = {
        good: None,
        f" \n{good}\t": None,
        series('{"2026-10-20 10:00:00": {}, "2026-10-20 10:00:00": ' + bar + "}"): None,
        good + " tail": "not_json",
        good + "]": "not_json",
        good + "}": "not_json",
        good + ", 1": "not_json",
        f"{good} {good}": "not_json",
        good + "], [1": "not_json",
        "": "not_json",
        "0": "no_series",
        "null": "no_series",
        series("{}"): "empty_series",
    }
    rows = [("KVX", k, "A", 5, body) for k, body in enumerate(cases)]
    raw = spark.createDataFrame(rows, "symbol string, seq long, feed string, interval_min int, body string").withColumn("fetched_at", F.current_timestamp())
    found = {r.seq: r.reject_reason for r in payloads.validate_payloads(raw).collect()}
    assert [found[k] for k in range(len(cases))] == list(cases.values())

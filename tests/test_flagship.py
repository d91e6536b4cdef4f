"""The flagship on the hand-worked day: posts, messages, expected result rows."""

from __future__ import annotations

import datetime as dt

import pytest

from landed_tables import TEST_LEXICON
from moodline.operators import aggregates, posts as post_ops
from moodline.plans import flagship

UTC = dt.timezone.utc
POSTS = "post_id bigint, created_at timestamp, received_at timestamp, author_id bigint, lang string, is_retweet boolean, text string"


def at(h, m, s=0):
    return dt.datetime(2018, 10, 22, h, m, s, tzinfo=UTC)


# Made-up posts about a made-up day.
POST_ROWS = [
    (1, at(14, 1, 10), "en", False, "$TSLA looks good."),
    (2, at(14, 3), "en", False, "Excellent! But the TSLA delivery numbers were terrible."),
    (3, at(14, 4, 59), "en", True, "RT tsla is flat today."),
    (4, at(14, 5), "en", False, "TSLA good. TSLA weak."),
    (5, at(14, 6), "de", False, "TSLA ist gut."),
    (6, at(14, 7), "en", False, "TSLA is not bad next to AAPL."),
    (7, at(14, 8), "en", False, "TSLAQ looks excellent."),
    (8, at(14, 9), "en", False, ""),
    (9, at(14, 12), "en", False, "TSLA is excellent."),
]
MESSAGE_VALUES = [
    '"260.9500",2018-10-22 10:00:00',
    '"261.1000",2018-10-22 10:05:00',
    '"261.2500",2018-10-22 10:05:00,extra',
    '"262.0000",2018-10-22 10:11:00',
    "260,2018:10:22 10:20:00",
    "260",
    "NaN,2018-10-22 10:00:00",
]


@pytest.fixture(scope="module")
def inputs(spark):
    posts = spark.createDataFrame([(i, t, t, 1, lang, rt, text) for i, t, lang, rt, text in POST_ROWS], POSTS)
    lexicon = spark.createDataFrame(TEST_LEXICON, "term string, weight int, is_negator boolean")
    watchlist = spark.createDataFrame([("TSLA", None, "NASDAQ", "A", None, at(0, 0))], "symbol string, company string, exchange string, feed string, market_zone string, added_at timestamp")
    msgs = spark.createDataFrame(
        [("TSLA", v, "quotes", 0, i, at(14, 30) + dt.timedelta(seconds=i)) for i, v in enumerate(MESSAGE_VALUES)],
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp",
    )
    return posts, lexicon, watchlist, msgs


def test_expected_result_rows(inputs):
    rows = flagship.sentiment_price(*inputs, interval_min=5).orderBy("bucket_start").collect()
    got = [(r.symbol, r.bucket_start.astimezone(UTC), r.close, r.avg_sentiment, r.n_posts, r.last_post_at.astimezone(UTC)) for r in rows]
    assert got == [
        ("TSLA", at(14, 0), 260.95, pytest.approx(5 / 3), 3, at(14, 4, 59)),
        ("TSLA", at(14, 5), 261.25, 3.0, 2, at(14, 7)),
    ]


def test_unmatched_and_matched_cover_all_buckets(inputs):
    posts, lexicon, watchlist, msgs = inputs
    means = aggregates.interval_sentiment(aggregates.post_facts(posts, lexicon, watchlist), 5).count()
    matched = flagship.sentiment_price(*inputs, interval_min=5).count()
    unmatched = flagship.unmatched_buckets(*inputs, interval_min=5).collect()
    assert matched + len(unmatched) == means
    assert [(r.bucket_start.astimezone(UTC), r.has_any_quote) for r in unmatched] == [(at(14, 10), True)]


def test_last_keyword_prefers_later_entries(inputs, spark):
    posts, _, _, _ = inputs
    wl = spark.createDataFrame([("AAPL",), ("TSLA",)], "symbol string")
    got = {r.post_id: r.keyword for r in post_ops.tag_last_keyword(posts, wl).collect()}
    assert got[6] == "TSLA" and got[7] == "TSLA" and got[8] == "None"


def test_plan_has_no_python_and_no_cartesian_product(inputs):
    plan = flagship.sentiment_price(*inputs, interval_min=5)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_flagship_plan_pushes_filters_prunes_columns_and_aggregates_partially(spark):
    from landed_tables import scale_dir
    from moodline.plans import jobs

    df = jobs.sentiment_price_results(spark, scale_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [Or(EqualTo(lang,en),IsNull(lang))]" in formatted
    assert "author_id" not in formatted and "topic" not in formatted
    assert "partial_avg" in plan and "partial_max_by" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan


def test_correlation_of_a_constant_series_is_null(spark):
    rows = [("TSLA", at(14 + k, 0), 10.0 + k * k, 2.0, 1, at(14 + k, 0)) for k in range(4)]
    rows += [("AAPL", at(14 + k, 0), close, mood, 1, at(14 + k, 0)) for k, (close, mood) in enumerate([(10.0, 1.0), (11.0, 3.0), (22.0, 0.0), (22.0, 0.0)])]
    results = spark.createDataFrame(rows, "symbol string, bucket_start timestamp, close double, avg_sentiment double, n_posts long, last_post_at timestamp")
    found = {r.symbol: (r.n_pairs, r.corr) for r in flagship.sentiment_price_correlation(results).collect()}
    # Moods 1, 3, 0 beside returns 0.1, 1, 0.
    assert found == {"TSLA": (3, None), "AAPL": (3, pytest.approx(0.971, abs=1e-3))}

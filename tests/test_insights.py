"""Drivers, results as known, forecasts and the erasure of an author."""

from __future__ import annotations

import shutil
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from landed_tables import assert_same_rows, duck_rows, duck_views, scale_dir, spark_rows
from moodline import schemas
from moodline.operators import aggregates, forecast, insights
from moodline.operators.sentiment import scored_rows
from moodline.plans import insights as jobs
from moodline.plans import reference_sql, store

DAY = datetime(2026, 10, 20, 10)
# Posts, words and symbols made up for these tests.
POSTS = "post_id long, created_at timestamp, received_at timestamp, lang string, is_retweet boolean, text string"
CASES = "symbol string, quote_ts timestamp, close double, mood double, weighted_mood double, rise double, went_up boolean"
LEXICON = [("good", 1, False), ("great", 2, False), ("bad", -1, False), ("not", 0, True)]


def _made_up_facts(spark, texts):
    posts = spark.createDataFrame([(k, DAY, DAY, "en", False, text) for k, text in enumerate(texts)], POSTS)
    lexicon = spark.createDataFrame(LEXICON, "term string, weight int, is_negator boolean")
    watchlist = spark.createDataFrame([("TSLA",), ("AAPL",)], "symbol string")
    scored = insights.with_word_pulls(scored_rows(posts, lexicon), lexicon)
    return aggregates.delivered_facts(scored, watchlist, "pulls")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.INSIGHTS_BY_QUERY))
def test_job_matches_reference(spark, folder, name):
    folder = scale_dir(folder)
    expected = duck_rows(duck_views(folder), reference_sql.INSIGHTS_BY_QUERY[name])
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, folder)), expected)


def test_drivers_by_hand(spark):
    facts = _made_up_facts(spark, ["TSLA not GOOD", "tsla great great good", "TSLA", None])
    found = {r.word: (r.n_posts, r.avg_sentiment, r.effect) for r in insights.sentiment_drivers(facts).collect()}
    # Classes 1, 4 and 2. Without "great" the second post falls to 3; without "good" it stays at 4.
    assert found == {"good": (2, pytest.approx(7 / 3), pytest.approx(-1 / 3)), "great": (1, pytest.approx(7 / 3), pytest.approx(1 / 3))}


def test_later_posts_leave_no_trace_in_what_was_known(spark):
    facts = spark.createDataFrame(
        [(1, DAY, DAY, 4, "TSLA"), (2, DAY, DAY.replace(minute=7), 0, "TSLA")],
        "post_id long, created_at timestamp, received_at timestamp, class int, symbol string",
    )
    quote = lambda offset, minute, close: ("TSLA", close, 0, offset, DAY.replace(minute=minute), DAY)
    valid = spark.createDataFrame(
        [quote(1, 6, 10.0), quote(2, 7, 11.0)],
        "symbol string, close double, partition int, offset long, timestamp timestamp, quote_ts timestamp",
    )
    row = insights.results_as_known(facts, valid).first()
    assert (row.known_close, row.close, row.known_avg_sentiment, row.avg_sentiment, row.known_n_posts, row.n_posts) == (10, 11, 4, 2, 1, 2)


def test_mood_alert_by_hand(spark):
    hour = lambda day, classes: ("TSLA", DAY.replace(day=day), sum(classes), sum(c * c for c in classes), len(classes))
    hours = [hour(12, [0] * 9), hour(20, [1, 3]), hour(21, [4] * 9), hour(22, [2])]
    rows = spark.createDataFrame(hours, "symbol string, bucket_start timestamp, total long, squares long, n_posts long")
    found = [(r.n_usual, r.shift, r.alert) for r in insights.mood_shifts(rows).orderBy("bucket_start").collect()]
    assert found[:3] == [(0, None, False), (0, None, False), (2, pytest.approx(6.0), True)]
    assert found[3][0] == 11 and not found[3][2]


def test_forecast_uses_training_cases_only_and_is_no_worse_than_their_share(spark, sf001):
    rows = jobs.next_hour_forecast(spark, sf001).collect()
    assert rows and all(0 <= r.p_up <= 1 for r in rows) and len({r.base_up for r in rows}) == 1
    error = lambda column: sum((r[column] - r.went_up) ** 2 for r in rows) / len(rows)
    assert error("p_up") <= error("base_up") + 0.02


def test_forecast_in_a_session_that_has_observed_a_query(spark, tmp_path):
    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()
    case = lambda k: ("TSLA", DAY, 1.0, k % 3 - 1.0, 0.0, 0.0, k % 2 == 0)
    rows = spark.createDataFrame(map(case, range(12)), CASES)
    found = forecast.forecast(forecast.saved(forecast.fit(rows), f"{tmp_path}/model"), rows).collect()
    assert len(found) == 12 and all(0 < r.p_up < 1 for r in found)


def test_forecast_without_training_cases(spark):
    empty = spark.createDataFrame([], CASES)
    assert forecast.fit(empty) == (None, 0.5)


def test_erased_author_is_gone_from_the_store(spark, sf001, tmp_path):
    first = jobs.erase_author(spark, sf001, results_path=f"{tmp_path}/results", output=f"{tmp_path}/first")
    columns = [c for c in first.columns if c != "written_at"]
    rows = spark_rows(first.select(*columns))
    con = duck_views(sf001)
    con.execute("CREATE TABLE erased AS SELECT author_id FROM posts GROUP BY 1 ORDER BY count(DISTINCT post_id) DESC, 1 LIMIT 1")
    mine = "SELECT post_id FROM posts WHERE author_id = (FROM erased)"
    hour = "date_trunc('hour', created_at)"
    expected = reference_sql._DELIVERED + f""",
    sums AS (SELECT symbol, {hour} AS bucket_start, avg(class) FILTER (WHERE post_id NOT IN ({mine})) AS mean,
                    count(*) FILTER (WHERE post_id NOT IN ({mine})) AS n, max(created_at) FILTER (WHERE post_id NOT IN ({mine})) AS latest
             FROM facts GROUP BY ALL HAVING count(*) FILTER (WHERE post_id IN ({mine})) > 0)
    SELECT s.symbol, s.bucket_start, s.timegen, s.close, CASE WHEN n IS NULL THEN s.avg_sentiment ELSE mean END,
           coalesce(n, s.n_posts), CASE WHEN n IS NULL THEN s.last_post_at ELSE latest END
    FROM stored_series s LEFT JOIN sums USING (symbol, bucket_start) WHERE coalesce(n, 1) > 0"""
    assert_same_rows(rows, duck_rows(con, "WITH " + expected))
    left = con.execute(f"SELECT count(*) FROM '{tmp_path}/first/posts/*.parquet' WHERE post_id IN ({mine})")
    assert left.fetchone() == (0,)
    again = jobs.erase_author(spark, sf001, results_path=f"{tmp_path}/results", output=f"{tmp_path}/second")
    assert spark_rows(again.select(*columns)) == rows
    nobody = jobs.erase_author(spark, sf001, author_id=-5, results_path=f"{tmp_path}/results", output=f"{tmp_path}/third")
    assert spark_rows(nobody.select(*columns)) == rows


def test_correction_removes_the_only_row_of_a_date(spark, tmp_path):
    row = lambda symbol, day: (symbol, DAY.replace(day=day), DAY, 1.5, 2.0, 3, DAY, DAY)
    path = f"{tmp_path}/results"
    store.create_store(spark, path, spark.createDataFrame([row("TSLA", 20), row("TSLA", 21), row("AAPL", 21)], schemas.STORED_SERIES))
    changes = [("TSLA", DAY, None, 0, None), ("TSLA", DAY.replace(day=21), 4.0, 1, DAY), ("KVX", DAY, 1.0, 1, DAY)]
    kind = "symbol string, bucket_start timestamp, avg_sentiment double, n_posts long, last_post_at timestamp"
    store.correct(spark, path, spark.createDataFrame(changes, kind))
    left = store.read_store(spark, path).select("symbol", F.dayofmonth("bucket_start"), "close", "avg_sentiment", "n_posts")
    assert sorted(map(tuple, left.collect())) == [("AAPL", 21, 1.5, 2.0, 3), ("TSLA", 21, 1.5, 4.0, 1)]

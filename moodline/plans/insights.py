"""Jobs for people who chart and trade on the results: drivers, forecasts, results as known, and erasure of an author."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators import aggregates, forecast, insights, messages, payloads, sentiment
from moodline.plans import store
from moodline.session import checkpoint_root, shared_dir, use_utc
from moodline.sources import tables as src

log = logging.getLogger(__name__)

# Cases whose outcome was known before this instant train the forecast.
FORECAST_CUTOFF = "2026-10-26 00:00:00"


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = sentiment.scored_rows(src.scan_posts(spark, data_dir), src.scan_lexicon(spark, data_dir))
    return aggregates.delivered_facts(scored, src.scan_watchlist(spark, data_dir))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words pulled a stock's daily sentiment up or down."""
    lexicon = src.scan_lexicon(spark, data_dir)
    scored = insights.with_word_pulls(sentiment.scored_rows(src.scan_posts(spark, data_dir), lexicon), lexicon)
    return insights.sentiment_drivers(aggregates.delivered_facts(scored, src.scan_watchlist(spark, data_dir), "pulls"))


def results_as_known(
    spark: SparkSession, data_dir: str, interval_min: int = 5, delay_min: int = 1, default_symbol: str = messages.DEFAULT_SYMBOL
) -> DataFrame:
    """Results as they stood shortly after their interval beside their final form, for backtests without later knowledge."""
    valid = messages.valid_messages(src.scan_quote_messages(spark, data_dir), default_symbol)
    return insights.results_as_known(_facts(spark, data_dir), valid, interval_min, delay_min)


def next_hour_forecast(spark: SparkSession, data_dir: str, cutoff: str = FORECAST_CUTOFF, path: str | None = None) -> DataFrame:
    """Chance that each price from ``cutoff`` on is higher an hour later, learned from what was known before.

    The model and its mean error beside that of the plain share of past rises are saved below ``path``.
    """
    checkpoint_root(spark)
    path = path or shared_dir(spark, "price_forecast")
    quotes = payloads.merge_quote_feeds(src.scan_quote_payloads(spark, data_dir), 5)
    rows = forecast.cases(_facts(spark, data_dir), quotes).checkpoint(eager=True)
    start = F.to_timestamp(F.lit(cutoff))
    forecaster = forecast.fit(rows.where(F.col("quote_ts") + F.expr("INTERVAL 60 MINUTES") < start))
    forecaster = forecast.saved(forecaster, path + "/model")
    found = forecast.forecast(forecaster, rows.where(F.col("quote_ts") >= start))
    errors = forecast.mean_errors(found).checkpoint(eager=True)
    errors.coalesce(1).write.json(path + "/errors")
    log.info("price forecast at %s: %s", path, errors.head().asDict())
    return found


def busiest_author(posts: DataFrame) -> int | None:
    """The author of the most posts; of equal ones the smallest id."""
    counts = posts.where("author_id is not null").groupBy("author_id").agg(F.count_distinct("post_id").alias("n"))
    first = counts.orderBy(F.desc("n"), "author_id").first()
    return first and first["author_id"]


def erase_author(
    spark: SparkSession, data_dir: str, author_id: int | None = None, results_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Erase an author's posts, by default the busiest one's, and correct the stored results that counted them.

    A post is the author's when any of its deliveries names the author. The posts, scored posts and post facts that
    remain are written below ``output``. Returns the corrected store.
    """
    use_utc(spark)
    posts, lexicon, watchlist = src.scan_posts(spark, data_dir), src.scan_lexicon(spark, data_dir), src.scan_watchlist(spark, data_dir)
    author_id = busiest_author(posts) if author_id is None else author_id
    results_path, output = results_path or shared_dir(spark, "results"), output or shared_dir(spark, "without_author")
    erased = posts.where(F.col("author_id") == F.lit(author_id)).select("post_id").distinct()

    posts.join(erased, "post_id", "left_anti").write.parquet(output + "/posts")
    remaining = spark.read.schema(posts.schema).parquet(output + "/posts")
    sentiment.score_posts(remaining, lexicon).write.parquet(output + "/scored_posts")
    aggregates.tracked_post_facts(aggregates.post_facts(remaining, lexicon, watchlist)).write.parquet(output + "/post_facts")

    store.create_store(spark, results_path, src.scan_stored_series(spark, data_dir))
    store.correct(spark, results_path, insights.without_author(_facts(spark, data_dir), erased))
    return store.read_store(spark, results_path)

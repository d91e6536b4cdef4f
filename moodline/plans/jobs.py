"""Runnable jobs: each takes a session and the folder of landed tables.

Every function here reads the landed tables it needs with declared schemas,
runs one plan and returns its result as a DataFrame. Jobs that persist
(results store, fact table, model, message sink) write below the shared
checkpoint folder of the session and return what they wrote, read back.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import times
from moodline.operators import aggregates, messages, model, payloads, posts, reports, sentiment, series
from moodline.plans import flagship, store
from moodline.session import checkpoint_root, shared_dir, use_utc
from moodline.sources import messages as message_io
from moodline.sources import tables as src

log = logging.getLogger(__name__)

DEFAULT_SYMBOL = messages.DEFAULT_SYMBOL
# Labels of posts written before this instant train the model; later ones test it.
MODEL_CUTOFF = "2026-10-26 00:00:00"
LATE_CUTOFF = "2026-10-26 00:00:00"
BACKFILL_FROM = "2026-10-19 00:00:00"
BACKFILL_UNTIL = "2026-10-24 00:00:00"


def _facts(spark: SparkSession, data_dir: str, originals_only: bool = False) -> DataFrame:
    return aggregates.post_facts(
        src.scan_posts(spark, data_dir),
        src.scan_lexicon(spark, data_dir),
        src.scan_watchlist(spark, data_dir),
        originals_only=originals_only,
    )


# --- sources ---------------------------------------------------------------


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_posts(spark, data_dir)


def scan_quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_quote_payloads(spark, data_dir)


def scan_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_quote_messages(spark, data_dir)


# --- posts ------------------------------------------------------------------


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.dedupe_posts(src.scan_posts(spark, data_dir))


def validate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.validate_text(src.scan_posts(spark, data_dir))


def filter_language(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    return posts.filter_language(src.scan_posts(spark, data_dir), lang)


def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.drop_retweets(src.scan_posts(spark, data_dir))


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.track_keywords(src.scan_posts(spark, data_dir), src.scan_watchlist(spark, data_dir))


def tag_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.tag_symbol(src.scan_posts(spark, data_dir), src.scan_watchlist(spark, data_dir))


def tag_last_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.tag_last_keyword(src.scan_posts(spark, data_dir), src.scan_watchlist(spark, data_dir))


def post_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.post_arrival_lag(src.scan_posts(spark, data_dir))


def bucket_time(spark: SparkSession, data_dir: str, intervals: tuple[int, ...] = times.SUPPORTED_INTERVALS) -> DataFrame:
    """Each post's bucket start at every supported interval length."""
    for n in intervals:
        times.check_interval(n)
    once = posts.once_per_post(src.scan_posts(spark, data_dir), "created_at")
    spread = F.array(
        *[F.struct(F.lit(n).alias("interval_min"), times.bucket_start(F.col("created_at"), n).alias("bucket_start")) for n in intervals]
    )
    return once.select("post_id", F.explode(spread).alias("b")).select("post_id", "b.interval_min", "b.bucket_start")


# --- text scoring --------------------------------------------------------------


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.split_sentences(src.scan_posts(spark, data_dir))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.tokenize_posts(src.scan_posts(spark, data_dir))


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.score_sentences(src.scan_posts(spark, data_dir), src.scan_lexicon(spark, data_dir))


def score_posts(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Class of every post with usable text; posts whose text cannot be scored go to quarantine with a reason."""
    posts_df = src.scan_posts(spark, data_dir)
    sentiment.rejected_posts(posts_df).write.mode("overwrite").parquet(quarantine_path or shared_dir(spark, "post_quarantine"))
    return sentiment.score_posts(posts_df, src.scan_lexicon(spark, data_dir))


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.label_sentiment(sentiment.score_posts(src.scan_posts(spark, data_dir), src.scan_lexicon(spark, data_dir)))


# --- sentiment aggregates -------------------------------------------------------------


def interval_sentiment(spark: SparkSession, data_dir: str, interval_min: int = 60) -> DataFrame:
    return aggregates.interval_sentiment(_facts(spark, data_dir), interval_min)


def multi_interval_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.multi_interval_sentiment(_facts(spark, data_dir))


def original_post_sentiment(spark: SparkSession, data_dir: str, interval_min: int = 60) -> DataFrame:
    return aggregates.interval_sentiment(_facts(spark, data_dir, originals_only=True), interval_min)


def last_post_time(spark: SparkSession, data_dir: str, interval_min: int = 60) -> DataFrame:
    return aggregates.last_post_time(_facts(spark, data_dir), interval_min)


def sentiment_label_shares(spark: SparkSession, data_dir: str, interval_min: int = 60) -> DataFrame:
    return aggregates.sentiment_label_shares(_facts(spark, data_dir), interval_min)


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.keyword_sentiment(
        src.scan_posts(spark, data_dir), src.scan_lexicon(spark, data_dir), src.scan_watchlist(spark, data_dir)
    )


def tracked_post_facts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Persist one scored fact row per counted post and symbol, partitioned by date of writing."""
    target = path or shared_dir(spark, "post_facts")
    facts = aggregates.tracked_post_facts(_facts(spark, data_dir))
    dated = facts.withColumn("created_date", F.to_date("created_at"))
    # Range partitioning keeps each task on a few neighbouring dates (few files per
    # date) and splits a busy date across tasks.
    dated.repartitionByRange("created_date", "post_id").write.mode("overwrite").partitionBy("created_date").parquet(target)
    return spark.read.parquet(target).drop("created_date")


# --- quote responses -------------------------------------------------------------------


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.validate_payloads(src.scan_quote_payloads(spark, data_dir))


def extract_keyed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.extract_keyed_bars(src.scan_quote_payloads(spark, data_dir))


def extract_array_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.extract_array_bars(src.scan_quote_payloads(spark, data_dir))


def newest_keyed_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.newest_keyed_bar(src.scan_quote_payloads(spark, data_dir))


def last_array_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.last_array_bar(src.scan_quote_payloads(spark, data_dir))


def truncate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.truncate_price(last_array_bar(spark, data_dir))


def filter_on_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.filter_on_grid(extract_array_bars(spark, data_dir))


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.latest_revision(extract_keyed_bars(spark, data_dir))


def merge_quote_feeds(spark: SparkSession, data_dir: str, interval_min: int = 5) -> DataFrame:
    return payloads.merge_quote_feeds(src.scan_quote_payloads(spark, data_dir), interval_min)


def _publish(spark: SparkSession, produced: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Write produced messages to a fresh message folder, log reject counts, read the folder back."""
    target = shared_dir(spark, name)
    message_io.write_messages(produced, target)
    counts = rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("overwrite").parquet(target + "_invalid_responses")
    summary = {r.reject_reason: r.n for r in spark.read.parquet(target + "_invalid_responses").collect()}
    log.info("%s: invalid responses by reason %s", name, json.dumps(summary, sort_keys=True))
    return message_io.read_messages(spark, target)


def _feed_rejects(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    checked = payloads.validate_payloads(src.scan_quote_payloads(spark, data_dir))
    return checked.where((F.col("feed") == feed) & F.col("reject_reason").isNotNull())


def feed_a_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    produced = payloads.feed_a_to_messages(src.scan_quote_payloads(spark, data_dir))
    back = _publish(spark, produced.select(F.col("symbol").alias("key"), "value", "seq"), _feed_rejects(spark, data_dir, "A"), "feed_a_messages")
    return back.select(F.col("key").alias("symbol"), "value", "seq")


def feed_b_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    produced = payloads.feed_b_to_messages(src.scan_quote_payloads(spark, data_dir))
    back = _publish(spark, produced.select(F.col("symbol").alias("key"), "value", "seq"), _feed_rejects(spark, data_dir, "B"), "feed_b_messages")
    return back.select(F.col("key").alias("symbol"), "value", "seq")


def write_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of both feeds written to a message folder keyed by symbol, read back."""
    raw = src.scan_quote_payloads(spark, data_dir)
    produced = payloads.feed_a_to_messages(raw).unionByName(payloads.feed_b_to_messages(raw))
    target = shared_dir(spark, "quote_messages_out")
    message_io.write_messages(produced.select(F.col("symbol").alias("key"), "value", "seq"), target)
    return message_io.read_messages(spark, target)


# --- quote messages --------------------------------------------------------------------


def split_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.split_quote_messages(src.scan_quote_messages(spark, data_dir))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_price(src.scan_quote_messages(spark, data_dir))


def parse_quote_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_quote_time(src.scan_quote_messages(spark, data_dir))


def convert_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.convert_zones(src.scan_quote_messages(spark, data_dir))


def decode_quote_messages(
    spark: SparkSession, data_dir: str, default_symbol: str = DEFAULT_SYMBOL, quarantine_path: str | None = None
) -> DataFrame:
    """One clean close per symbol and bar; unreadable messages go to quarantine with a reason."""
    msgs = src.scan_quote_messages(spark, data_dir)
    messages.rejected_messages(msgs, default_symbol).write.mode("overwrite").parquet(
        quarantine_path or shared_dir(spark, "message_quarantine")
    )
    return messages.decode_quote_messages(msgs, default_symbol)


def changed_quotes(spark: SparkSession, data_dir: str, default_symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    return messages.changed_quotes(src.scan_quote_messages(spark, data_dir), default_symbol)


def encode_quotes(spark: SparkSession, data_dir: str, default_symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    return messages.encode_quotes(messages.decode_quote_messages(src.scan_quote_messages(spark, data_dir), default_symbol))


def quote_arrival_lag(spark: SparkSession, data_dir: str, default_symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    return messages.quote_arrival_lag(src.scan_quote_messages(spark, data_dir), default_symbol)


# --- the flagship and its variants ------------------------------------------------------------


def sentiment_price_results(
    spark: SparkSession, data_dir: str, interval_min: int = 60, symbols: list[str] | None = None, default_symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Flagship result rows, not stored."""
    return flagship.sentiment_price(
        src.scan_posts(spark, data_dir),
        src.scan_lexicon(spark, data_dir),
        src.scan_watchlist(spark, data_dir),
        src.scan_quote_messages(spark, data_dir),
        interval_min=interval_min,
        symbols=symbols,
        default_symbol=default_symbol,
    )


def write_quarantine(spark: SparkSession, data_dir: str, path: str, default_symbol: str = DEFAULT_SYMBOL) -> None:
    rejected = flagship.rejected_inputs(src.scan_posts(spark, data_dir), src.scan_quote_messages(spark, data_dir), default_symbol)
    rejected.write.mode("overwrite").partitionBy("source").parquet(path)


def sentiment_price_batch(
    spark: SparkSession,
    data_dir: str,
    interval_min: int = 60,
    symbols: list[str] | None = None,
    default_symbol: str = DEFAULT_SYMBOL,
    results_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """The flagship batch job: compute, quarantine rejects, upsert into the result store.

    Returns the result rows of this run read back from the store.
    """
    use_utc(spark)
    results_path = results_path or shared_dir(spark, "results")
    quarantine_path = quarantine_path or shared_dir(spark, "quarantine")
    checkpoint_root(spark)
    rows = sentiment_price_results(spark, data_dir, interval_min, symbols, default_symbol).checkpoint(eager=True)
    write_quarantine(spark, data_dir, quarantine_path, default_symbol)
    store.upsert(spark, results_path, rows)
    keys = rows.select("symbol", "bucket_start")
    return store.read_store(spark, results_path).join(keys, ["symbol", "bucket_start"], "left_semi").select(*flagship.RESULT_COLUMNS)


def multi_interval_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagship.multi_interval_results(
        src.scan_posts(spark, data_dir),
        src.scan_lexicon(spark, data_dir),
        src.scan_watchlist(spark, data_dir),
        src.scan_quote_messages(spark, data_dir),
    )


def sentiment_price_from_payloads(spark: SparkSession, data_dir: str, interval_min: int = 5, quarantine_path: str | None = None) -> DataFrame:
    raw = src.scan_quote_payloads(spark, data_dir)
    rejected = payloads.validate_payloads(raw).where(F.col("reject_reason").isNotNull())
    rejected.write.mode("overwrite").parquet(quarantine_path or shared_dir(spark, "payload_quarantine"))
    return flagship.sentiment_price_from_payloads(
        src.scan_posts(spark, data_dir), src.scan_lexicon(spark, data_dir), src.scan_watchlist(spark, data_dir), raw, interval_min
    )


def unmatched_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagship.unmatched_buckets(
        src.scan_posts(spark, data_dir),
        src.scan_lexicon(spark, data_dir),
        src.scan_watchlist(spark, data_dir),
        src.scan_quote_messages(spark, data_dir),
    )


def late_post_refresh(spark: SparkSession, data_dir: str, cutoff: str = LATE_CUTOFF, results_path: str | None = None) -> DataFrame:
    """Buckets corrected by late posts; the corrected rows are upserted into the result store."""
    refreshed = flagship.late_post_refresh(
        src.scan_posts(spark, data_dir), src.scan_lexicon(spark, data_dir), src.scan_watchlist(spark, data_dir), cutoff
    )
    quotes = flagship.on_grid_quotes(src.scan_quote_messages(spark, data_dir), 60)
    corrected = flagship.sentiment_vs_price(refreshed.drop("n_late"), quotes)
    store.upsert(spark, _seeded_store(spark, data_dir, results_path), corrected)
    return refreshed


def sentiment_price_correlation(spark: SparkSession, data_dir: str, interval_min: int = 60) -> DataFrame:
    """Does sentiment lead price? Per symbol and trading day, sentiment against the next interval's return."""
    return flagship.sentiment_price_correlation(sentiment_price_results(spark, data_dir, interval_min), interval_min)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagship.quarantine_report(
        src.scan_posts(spark, data_dir), src.scan_quote_payloads(spark, data_dir), src.scan_quote_messages(spark, data_dir)
    )


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.preview_results(sentiment_price_results(spark, data_dir))


def pack_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pack_result(sentiment_price_results(spark, data_dir))


# --- the result store -------------------------------------------------------------------------


def _seeded_store(spark: SparkSession, data_dir: str, path: str | None) -> str:
    target = path or shared_dir(spark, "results")
    store.create_store(spark, target, src.scan_stored_series(spark, data_dir))
    return target


def upsert_results(spark: SparkSession, data_dir: str, results_path: str | None = None) -> DataFrame:
    """Merge this run's hourly results into the stored table; returns the whole table after the merge."""
    target = _seeded_store(spark, data_dir, results_path)
    store.upsert(spark, target, sentiment_price_results(spark, data_dir))
    return store.read_store(spark, target)


def backfill_results(
    spark: SparkSession, data_dir: str, start: str = BACKFILL_FROM, end: str = BACKFILL_UNTIL, results_path: str | None = None
) -> DataFrame:
    """Recompute one past range and merge it; dates outside the range are not rewritten."""
    target = _seeded_store(spark, data_dir, results_path)
    rows = sentiment_price_results(spark, data_dir).where(
        (F.col("bucket_start") >= F.to_timestamp(F.lit(start))) & (F.col("bucket_start") < F.to_timestamp(F.lit(end)))
    )
    store.upsert(spark, target, rows)
    return store.read_store(spark, target)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.chart_series(src.scan_stored_series(spark, data_dir))


def unpack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.unpack_series(series.pack_result(src.scan_stored_series(spark, data_dir)))


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.order_series(src.scan_stored_series(spark, data_dir))


def format_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.format_local_time(src.scan_stored_series(spark, data_dir))


# --- reports ----------------------------------------------------------------------------------


def quote_gap_report(spark: SparkSession, data_dir: str, interval_min: int = 5) -> DataFrame:
    """Intervals with posts but no quote, by cause, to tell feed outages from quiet markets."""
    raw = src.scan_quote_payloads(spark, data_dir)
    polls = raw.select("symbol", "seq", "fetched_at").distinct().join(payloads.validate_payloads(raw), ["symbol", "seq"])
    means = interval_sentiment(spark, data_dir, interval_min)
    return reports.quote_gaps(means, payloads.merge_quote_feeds(raw, interval_min), polls, interval_min)


def sentiment_before_quote(spark: SparkSession, data_dir: str, minutes: int = 60, default_symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Every quote beside the mean sentiment of the posts that led up to it."""
    quotes = messages.decode_quote_messages(src.scan_quote_messages(spark, data_dir), default_symbol)
    return reports.sentiment_before_quotes(_facts(spark, data_dir), quotes, minutes)


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored result rows that the raw inputs no longer give, to show what to backfill."""
    return reports.stale_results(src.scan_stored_series(spark, data_dir), sentiment_price_results(spark, data_dir))


def word_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How people rated the posts that use each word, to correct and extend the word list."""
    lexicon, labels = src.scan_lexicon(spark, data_dir), src.scan_sentiment_labels(spark, data_dir)
    labelled = src.scan_posts(spark, data_dir).join(labels.select("post_id"), "post_id", "left_semi")
    return reports.word_labels(sentiment.score_posts(labelled, lexicon), labels, lexicon)


def model_test_report(spark: SparkSession, data_dir: str, cutoff: str = MODEL_CUTOFF) -> DataFrame:
    """Accuracy, precision and recall of a newly trained model on the labels of posts from ``cutoff`` on."""
    posts_df, labels = src.scan_posts(spark, data_dir), src.scan_sentiment_labels(spark, data_dir)
    trained = model.train(posts_df, labels, cutoff, shared_dir(spark, "sentiment_model"))
    return model.test_report(trained.model, posts_df, labels, cutoff)


# --- the trained model -----------------------------------------------------------------------


def _save_model(spark: SparkSession, data_dir: str, path: str, cutoff: str, reg: float = model.SETTINGS[0]) -> model.TrainedModel:
    """Fit a model and write it and its test figures below ``path``."""
    trained = model.train(src.scan_posts(spark, data_dir), src.scan_sentiment_labels(spark, data_dir), cutoff, path + "/model", reg)
    report = {
        "test_accuracy": trained.test_accuracy,
        "majority_share": trained.majority_share,
        "n_train": trained.n_train,
        "n_test": trained.n_test,
    }
    log.info("sentiment model at %s: %s", path, json.dumps(report))
    figures = spark.createDataFrame([report], "test_accuracy double, majority_share double, n_train long, n_test long")
    figures.coalesce(1).write.json(path + "/metrics")
    return trained


def train_sentiment_model(spark: SparkSession, data_dir: str, model_path: str | None = None, cutoff: str = MODEL_CUTOFF) -> DataFrame:
    """Fit, save and report the model; classify every usable English post with it.

    Without a path the model goes beside earlier ones of these tables, where :func:`score_with_model` finds the newest.
    """
    path = model_path or store.new_version(spark, "sentiment-models", data_dir)
    trained = _save_model(spark, data_dir, path, cutoff)
    return model.classify(trained.model, src.scan_posts(spark, data_dir))


def tune_sentiment_model(spark: SparkSession, data_dir: str, model_path: str | None = None, cutoff: str = MODEL_CUTOFF) -> DataFrame:
    """Compare the model's settings by cross-validation on the training labels, and save a model with the best one.

    Returns the hits of each setting in each fold. Labels of posts from ``cutoff`` on play no part in the choice.
    """
    rows = model.training_rows(src.scan_posts(spark, data_dir), src.scan_sentiment_labels(spark, data_dir), cutoff)
    found = model.cross_validate(rows)
    best = next(r["setting"] for r in found if r["chosen"])
    _save_model(spark, data_dir, model_path or shared_dir(spark, "tuned_sentiment_model"), cutoff, model.SETTINGS[best - 1])
    return spark.createDataFrame(found, "setting int, fold int, n_train long, n_test long, n_correct long, chosen boolean")


def score_with_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Classify every usable English post with a saved model.

    Without a path it is the newest that :func:`train_sentiment_model` saved for these tables; only where there is
    none yet, one is trained and saved.
    """
    path = model_path or store.newest_version(spark, "sentiment-models", data_dir, "metrics/_SUCCESS")
    if path is None:
        return train_sentiment_model(spark, data_dir)
    return model.classify(model.load(path + "/model"), src.scan_posts(spark, data_dir))


def model_interval_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None, interval_min: int = 60) -> DataFrame:
    """Interval sentiment with the model's class in place of the lexicon class."""
    classes = score_with_model(spark, data_dir, model_path).withColumnRenamed("class", "model_class")
    facts = _facts(spark, data_dir).join(classes, "post_id").drop("class").withColumnRenamed("model_class", "class")
    return aggregates.interval_sentiment(facts, interval_min)

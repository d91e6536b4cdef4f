"""Reports for the people who run the jobs: where quotes are missing, what to backfill, which words to correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions import text as tx
from moodline.functions import times

MARKET_OPENS = "09:30"
MARKET_CLOSES = "16:00"
COMPARED = ("close", "avg_sentiment", "n_posts")
TOLERANCE = 1e-6


def quote_gaps(means: DataFrame, quotes: DataFrame, polls: DataFrame, interval_min: int = 5, market_zone: str = times.MARKET_ZONE) -> DataFrame:
    """Per symbol and trading day, the buckets of ``means`` in trading hours and those without a quote, by cause.

    ``polls`` has one row per quote response: ``symbol, fetched_at, reject_reason``.
    A gap is ``no_poll`` when no response was fetched during the bucket,
    ``rejected`` when all were unusable, and else ``off_grid``.
    """
    local = F.from_utc_timestamp("bucket_start", market_zone)
    clock = F.date_format(local, "HH:mm")
    open_now = (F.weekday(local) < 5) & (clock >= MARKET_OPENS) & (clock < MARKET_CLOSES)
    buckets = means.where(open_now).select("symbol", "bucket_start", F.to_date(local).alias("trading_day"))
    quoted = quotes.select("symbol", F.col("quote_ts").alias("bucket_start"), F.lit(True).alias("quoted"))
    polled = polls.groupBy("symbol", times.bucket_start(F.col("fetched_at"), interval_min).alias("bucket_start")).agg(
        F.bool_or(F.col("reject_reason").isNull()).alias("usable")
    )
    cause = F.when(F.col("usable").isNull(), "no_poll").when(F.col("usable"), "off_grid").otherwise("rejected")
    judged = buckets.join(quoted, ["symbol", "bucket_start"], "left").join(polled, ["symbol", "bucket_start"], "left")
    judged = judged.withColumn("cause", F.when(F.col("quoted").isNull(), cause))
    counts = [F.count_if(F.col("cause") == c).alias(f"n_{c}") for c in ("no_poll", "rejected", "off_grid")]
    return judged.groupBy("symbol", "trading_day").agg(F.count("*").alias("n_buckets"), *counts)


def sentiment_before_quotes(facts: DataFrame, quotes: DataFrame, minutes: int = 60) -> DataFrame:
    """Each quote with the mean class and number of its symbol's posts in the ``minutes`` before it.

    Time is cut into spans as long as the window, so a window is the end of one
    span and the start of the next. Both parts come from running sums within a
    span; no post is paired with a quote, and a busy symbol is split by time.
    """
    width = minutes * 60_000_000
    at = F.unix_micros("created_at")
    posts = facts.groupBy("symbol", at.alias("at")).agg(F.sum("class").alias("total"), F.count("*").alias("n"))
    posts = posts.withColumns({"quote_ts": F.lit(None).cast("timestamp"), "close": F.lit(None).cast("double"), "sign": F.lit(0)})
    moment = F.unix_micros("quote_ts")
    # Posts of the quote's own span before the quote, and those of the span before it from the window's start on.
    edges = F.array(F.struct(moment.alias("at"), F.lit(1).alias("sign")), F.struct((moment - width).alias("at"), F.lit(-1).alias("sign")))
    asked = quotes.select("symbol", "quote_ts", "close", F.explode(edges).alias("edge"))
    asked = asked.select("symbol", "edge.at", F.lit(0).alias("total"), F.lit(0).alias("n"), "quote_ts", "close", "edge.sign")
    points = posts.unionByName(asked).withColumn("span", F.floor(F.col("at") / width))
    span = Window.partitionBy("symbol", "span")
    earlier = span.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def part(column: str):
        before = F.coalesce(F.sum(column).over(earlier), F.lit(0))
        return F.when(F.col("sign") == 1, before).otherwise(F.sum(column).over(span) - before)

    parts = points.select("symbol", "quote_ts", "close", "sign", part("total").alias("total"), part("n").alias("n")).where("sign != 0")
    sums = parts.groupBy("symbol", "quote_ts").agg(F.max("close").alias("close"), F.sum("total").alias("total"), F.sum("n").alias("n_posts"))
    mean = F.when(F.col("n_posts") > 0, F.col("total") / F.col("n_posts"))
    return sums.select("symbol", "quote_ts", "close", mean.alias("avg_sentiment"), "n_posts")


def stale_results(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keys on which the stored results and fresh ones disagree, with both sides' values."""

    def side(rows: DataFrame, name: str) -> DataFrame:
        values = [F.col(c).alias(f"{name}_{c}") for c in (*COMPARED, "last_post_at")]
        return rows.select("symbol", "bucket_start", F.lit(True).alias(name), *values)

    def apart(column: str):
        a, b = F.col(f"stored_{column}"), F.col(f"fresh_{column}")
        return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(True))

    both = side(stored, "stored").join(side(fresh, "fresh"), ["symbol", "bucket_start"], "full")
    changed = apart("close") | apart("avg_sentiment") | apart("n_posts") | ~F.col("stored_last_post_at").eqNullSafe(F.col("fresh_last_post_at"))
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("fresh").isNull(), "orphan").when(changed, "changed")
    values = [f"{name}_{c}" for c in COMPARED for name in ("stored", "fresh")]
    return both.withColumn("status", status).where("status is not null").select("symbol", "bucket_start", "status", *values)


def word_labels(scored: DataFrame, labels: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How people rated the posts whose main sentence has a word, beside the word's weight.

    A word right after a negator does not count there. Labels are summed per
    post before they meet its words.
    """
    negators = list(tx.Lexicon.from_table(lexicon).negators)
    rated = labels.where("label is not null").groupBy("post_id").agg(F.sum("label").alias("total"), F.count("*").alias("n"))
    words = scored.join(rated, "post_id").withColumn("words", tx.tokens(F.col("main_sentence")))
    plain = F.filter("words", lambda w, i: (i == 0) | ~F.get("words", i - 1).isin(negators)) if negators else F.col("words")
    by_word = words.select(F.explode(F.array_distinct(plain)).alias("word"), "total", "n").groupBy("word")
    rows = by_word.agg(F.sum("n").alias("n_labels"), (F.sum("total") / F.sum("n")).alias("mean_label"))
    weights = lexicon.select(F.lower("term").alias("word"), "weight")
    return rows.join(weights, "word", "left").select("word", "n_labels", "mean_label", "weight")

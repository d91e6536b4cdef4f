"""Per-symbol, per-interval sentiment aggregates.

All aggregates start from *post facts*: one row per counted post and
symbol, with the post's class. Facts are built with in-row scoring and a
broadcast join to the watchlist, then collapsed on ``(post_id, symbol)``;
the aggregations on ``(symbol, bucket)`` then shuffle only partial sums,
so a symbol mentioned in a third of all posts does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import text as tx
from moodline.functions import times
from moodline.operators.posts import first_known, keyword_tokens, last_keyword_column, symbol_token_set
from moodline.operators.sentiment import scored_rows


def scored_posts_once(
    posts: DataFrame, lexicon: DataFrame, lang: str | None = "en", extra: dict | None = None, keep_tokens: list[str] | None = None
) -> DataFrame:
    """One row per scorable post: created_at, lang, is_retweet, class, distinct tokens (``toks``) and ``extra``.

    Each delivery is scored in the row; deliveries are then folded per post
    (first non-null tags, earliest scorable text) on these narrow rows.
    Deliveries tagged with another language are dropped before the shuffle:
    copies of a post never disagree on a tag they both carry. With
    ``keep_tokens``, only tokens in that set are kept (a hash-set lookup in
    the row), so the fold moves the few symbol tokens instead of every word.
    """
    extra = extra or {}
    rows = posts
    if lang is not None:
        rows = rows.where((F.col("lang") == F.lit(lang)) | F.col("lang").isNull())
    scored = scored_rows(rows.select("post_id", "created_at", "received_at", "lang", "is_retweet", "text"), lexicon)
    # Everything drawn from the text is computed before the fold, so the
    # fold moves token arrays and ints rather than whole texts.
    narrow = scored.select(
        "post_id",
        "created_at",
        "received_at",
        "lang",
        "is_retweet",
        "class",
        F.struct(
            F.col("class").alias("class"),
            F.when(F.col("class").isNotNull(), _kept_tokens(F.col("text"), keep_tokens)).alias("toks"),
            *[F.when(F.col("class").isNotNull(), c).alias(name) for name, c in extra.items()],
        ).alias("text_part"),
    )
    text_part = F.col("text_part")
    folded = narrow.groupBy("post_id").agg(
        F.min_by("created_at", "received_at").alias("created_at"),
        first_known("lang"),
        first_known("is_retweet"),
        F.min_by(text_part, F.when(F.col("class").isNotNull(), F.col("received_at"))).alias("s"),
    )
    kept = folded.where(F.col("s").isNotNull())
    if lang is not None:
        kept = kept.where(F.col("lang") == F.lit(lang))
    return kept.select("post_id", "created_at", "lang", "is_retweet", "s.*")


def _kept_tokens(text, keep_tokens: list[str] | None):
    distinct = F.array_distinct(tx.tokens(text))
    if keep_tokens is None:
        return distinct
    return F.filter(distinct, lambda t: t.isin(keep_tokens))


def post_facts(posts: DataFrame, lexicon: DataFrame, watchlist: DataFrame, lang: str = "en", originals_only: bool = False) -> DataFrame:
    """One row per counted ``(post_id, symbol)``: English, scorable, mentioning the symbol as a token.

    Columns: post_id, symbol, created_at, is_retweet, class. The watchlist is
    joined to the exploded tokens after a size check decides on a broadcast.
    """
    once = scored_posts_once(posts, lexicon, lang, keep_tokens=symbol_token_set(watchlist))
    if originals_only:
        once = once.where(~F.coalesce(F.col("is_retweet"), F.lit(False)))
    exploded = once.select("post_id", "created_at", "is_retweet", "class", F.explode("toks").alias("token"))
    return exploded.join(keyword_tokens(watchlist), "token").select(
        "post_id", "symbol", "created_at", "is_retweet", "class"
    )


def delivered_facts(scored: DataFrame, watchlist: DataFrame, *keep: str, lang: str = "en") -> DataFrame:
    """One row per counted ``(post_id, symbol)``, each post as in its first delivery in ``lang`` that has a sentence.

    ``scored`` has deliveries as ``scored_rows`` gives them. Nothing is filled in from other deliveries, so the rows
    are those that the post streams count. Columns: post_id, created_at, received_at, class, ``keep``, symbol.
    """
    columns = ["created_at", "received_at", "class", *keep]
    tokens = _kept_tokens(F.col("text"), symbol_token_set(watchlist)).alias("toks")
    counted = scored.where((F.col("lang") == F.lit(lang)) & F.col("class").isNotNull())
    first = counted.groupBy("post_id").agg(F.min_by(F.struct(*columns, tokens), "received_at").alias("r"))
    exploded = first.select("post_id", *[f"r.{c}" for c in columns], F.explode("r.toks").alias("token"))
    return exploded.join(keyword_tokens(watchlist), "token").select("post_id", *columns, "symbol")


def _interval_aggs():
    return [
        F.avg("class").alias("avg_sentiment"),
        F.count(F.lit(1)).alias("n_posts"),
        F.max("created_at").alias("last_post_at"),
    ]


def interval_sentiment(facts: DataFrame, interval_min: int = 60) -> DataFrame:
    """Mean class, post count and latest post time per ``(symbol, bucket_start)``."""
    bucket = times.bucket_start(F.col("created_at"), interval_min)
    return facts.groupBy("symbol", bucket.alias("bucket_start")).agg(*_interval_aggs())


def multi_interval_sentiment(facts: DataFrame, intervals: tuple[int, ...] = times.SUPPORTED_INTERVALS) -> DataFrame:
    """Interval sentiment at several interval lengths from one pass over the facts.

    Facts are first reduced to one-minute partial sums (class sum, count,
    latest time); every longer interval is rolled up from those partials, so
    the posts are read and shuffled once whatever the number of intervals.
    """
    for n in intervals:
        times.check_interval(n)
    finest = min(intervals)
    if any(n % finest for n in intervals):
        finest = 1
    base = facts.groupBy("symbol", times.bucket_start(F.col("created_at"), finest).alias("b")).agg(
        F.sum("class").alias("s"), F.count(F.lit(1)).alias("c"), F.max("created_at").alias("m")
    )
    spread = base.select(
        "symbol",
        "s",
        "c",
        "m",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("interval_min"), times.bucket_start(F.col("b"), n).alias("bucket_start")) for n in intervals])
        ).alias("iv"),
    )
    return spread.groupBy("iv.interval_min", "iv.bucket_start", "symbol").agg(
        (F.sum("s") / F.sum("c")).alias("avg_sentiment"),
        F.sum("c").alias("n_posts"),
        F.max("m").alias("last_post_at"),
    ).select("interval_min", "symbol", "bucket_start", "avg_sentiment", "n_posts", "last_post_at")


def last_post_time(facts: DataFrame, interval_min: int = 60) -> DataFrame:
    """Latest counted post per ``(symbol, bucket_start)``; a tie on time goes to the greater post_id."""
    bucket = times.bucket_start(F.col("created_at"), interval_min)
    latest = F.max(F.struct("created_at", "post_id"))
    return facts.groupBy("symbol", bucket.alias("bucket_start")).agg(latest.alias("l")).select(
        "symbol", "bucket_start", F.col("l.created_at").alias("last_post_at"), F.col("l.post_id").alias("last_post_id")
    )


def sentiment_label_shares(facts: DataFrame, interval_min: int = 60) -> DataFrame:
    """Negative, neutral and positive post counts per ``(symbol, bucket_start)`` beside the mean."""
    bucket = times.bucket_start(F.col("created_at"), interval_min)
    lbl = tx.label(F.col("class"))
    return facts.groupBy("symbol", bucket.alias("bucket_start")).agg(
        F.count_if(lbl == "NEGATIVE").alias("n_negative"),
        F.count_if(lbl == "NEUTRAL").alias("n_neutral"),
        F.count_if(lbl == "POSITIVE").alias("n_positive"),
        F.avg("class").alias("avg_sentiment"),
    )


def tracked_post_facts(facts: DataFrame) -> DataFrame:
    """Facts with the class label and the UTC hour bucket, ready to persist."""
    return facts.select(
        "post_id",
        "symbol",
        "created_at",
        times.bucket_start(F.col("created_at"), 60).alias("bucket_60"),
        "class",
        tx.label(F.col("class")).alias("label"),
        "is_retweet",
    )


def keyword_sentiment(posts: DataFrame, lexicon: DataFrame, watchlist: DataFrame, lang: str = "en") -> DataFrame:
    """Mean class per keyword of English original posts, each keyed by its last listed keyword.

    A post must mention some symbol as a token to count; its keyword is then
    the greatest symbol found anywhere in its text as a substring.
    """
    keyword = last_keyword_column(watchlist)
    once = scored_posts_once(posts, lexicon, lang, extra={"keyword": keyword}, keep_tokens=symbol_token_set(watchlist))
    originals = once.where(~F.coalesce(F.col("is_retweet"), F.lit(False)))
    exploded = originals.select("post_id", "keyword", "class", F.explode("toks").alias("token"))
    tracked = exploded.join(keyword_tokens(watchlist).select("token").distinct(), "token", "left_semi")
    per_post = tracked.groupBy("post_id").agg(F.any_value("keyword").alias("keyword"), F.any_value("class").alias("class"))
    return per_post.groupBy("keyword").agg(F.avg("class").alias("avg_sentiment"), F.count(F.lit(1)).alias("n_posts"))

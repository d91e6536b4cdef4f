"""The flagship: mean post sentiment per symbol and interval beside the quote close.

::

    posts ---- score in row -- tag symbols -- facts --- interval means --+
                                                                        +-- join on (symbol, bucket_start = quote_ts)
    quote messages -- parse in row -- on grid -- last valid per bar -----+

Both sides are aggregated before they meet, so the join works on one row per
``(symbol, bucket)`` and one per ``(symbol, bar)``. A quote counts only when it
sits exactly on the start of a bucket; off-grid quotes are dropped before
the aggregation because they could never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import times
from moodline.operators import aggregates, messages, payloads, posts, sentiment

RESULT_COLUMNS = ["symbol", "bucket_start", "close", "avg_sentiment", "n_posts", "last_post_at"]


def restrict_watchlist(watchlist: DataFrame, symbols: str | list[str] | None) -> DataFrame:
    """The whole watchlist (or another table with a ``symbol``), or the one symbol or the symbols named."""
    symbols = [symbols] if isinstance(symbols, str) else symbols
    return watchlist if symbols is None else watchlist.where(F.col("symbol").isin(list(symbols)))


def on_grid_quotes(msgs: DataFrame, interval_min: int, default_symbol: str = messages.DEFAULT_SYMBOL) -> DataFrame:
    """Decoded quotes whose instant is the start of an ``interval_min`` bucket."""
    valid = messages.valid_messages(msgs, default_symbol).where(times.on_grid(F.col("quote_ts"), interval_min))
    winner = F.max_by(F.struct("close", "partition", "offset"), F.struct(*messages.ARRIVAL_ORDER))
    return valid.groupBy("symbol", "quote_ts").agg(winner.alias("w")).select("symbol", "quote_ts", "w.close")


def sentiment_vs_price(interval_means: DataFrame, quotes: DataFrame) -> DataFrame:
    """Inner equi-join of interval means with quotes on ``(symbol, bucket_start = quote_ts)``."""
    q = quotes.select("symbol", F.col("quote_ts").alias("bucket_start"), "close")
    return interval_means.join(q, ["symbol", "bucket_start"]).select(*RESULT_COLUMNS)


def sentiment_price(
    posts_df: DataFrame,
    lexicon: DataFrame,
    watchlist: DataFrame,
    msgs: DataFrame,
    interval_min: int = 60,
    symbols: list[str] | None = None,
    default_symbol: str = messages.DEFAULT_SYMBOL,
) -> DataFrame:
    """Result rows of the flagship for one interval length."""
    times.check_interval(interval_min)
    wl = restrict_watchlist(watchlist, symbols)
    facts = aggregates.post_facts(posts_df, lexicon, wl)
    means = aggregates.interval_sentiment(facts, interval_min)
    return sentiment_vs_price(means, on_grid_quotes(msgs, interval_min, default_symbol))


def multi_interval_results(
    posts_df: DataFrame,
    lexicon: DataFrame,
    watchlist: DataFrame,
    msgs: DataFrame,
    intervals: tuple[int, ...] = (5, 15, 30, 60),
    default_symbol: str = messages.DEFAULT_SYMBOL,
) -> DataFrame:
    """The flagship at several interval lengths, each computed on its own, tagged with the length.

    Facts and decoded quotes are shared; the interval means come from one
    rolled-up aggregation and the quotes are tagged with every interval whose
    grid they sit on, so one join serves all views.
    """
    facts = aggregates.post_facts(posts_df, lexicon, watchlist)
    means = aggregates.multi_interval_sentiment(facts, intervals)
    decoded = messages.decode_quote_messages(msgs, default_symbol)
    fits = F.filter(
        F.array(*[F.lit(n) for n in intervals]), lambda n: (F.pmod(F.minute("quote_ts"), n) == 0) & (F.second("quote_ts") == 0)
    )
    tagged = decoded.where(F.date_trunc("second", "quote_ts") == F.col("quote_ts")).select(
        "symbol", F.col("quote_ts").alias("bucket_start"), "close", F.explode(fits).alias("interval_min")
    )
    return means.join(tagged, ["interval_min", "symbol", "bucket_start"]).select("interval_min", *RESULT_COLUMNS)


def sentiment_price_from_payloads(
    posts_df: DataFrame, lexicon: DataFrame, watchlist: DataFrame, payloads_df: DataFrame, interval_min: int = 5
) -> DataFrame:
    """Flagship on the fallback path: quotes merged straight from landed responses of both feeds."""
    facts = aggregates.post_facts(posts_df, lexicon, watchlist)
    means = aggregates.interval_sentiment(facts, interval_min)
    merged = payloads.merge_quote_feeds(payloads_df, interval_min)
    return sentiment_vs_price(means, merged)


def unmatched_buckets(
    posts_df: DataFrame,
    lexicon: DataFrame,
    watchlist: DataFrame,
    msgs: DataFrame,
    interval_min: int = 60,
    default_symbol: str = messages.DEFAULT_SYMBOL,
) -> DataFrame:
    """Interval means with no quote exactly at their start, and whether any quote fell inside.

    Every decoded quote is filed under the bucket it falls in; a bucket is
    unmatched when no quote of it sits at the start.
    """
    facts = aggregates.post_facts(posts_df, lexicon, watchlist)
    means = aggregates.interval_sentiment(facts, interval_min)
    decoded = messages.decode_quote_messages(msgs, default_symbol)
    per_bucket = decoded.withColumn("bucket_start", times.bucket_start(F.col("quote_ts"), interval_min)).groupBy("symbol", "bucket_start").agg(
        F.max(F.col("quote_ts") == F.col("bucket_start")).alias("at_start")
    )
    joined = means.join(per_bucket, ["symbol", "bucket_start"], "left")
    return joined.where(~F.coalesce(F.col("at_start"), F.lit(False))).select(
        "symbol", "bucket_start", "avg_sentiment", "n_posts", F.col("at_start").isNotNull().alias("has_any_quote")
    )


def late_post_refresh(
    posts_df: DataFrame, lexicon: DataFrame, watchlist: DataFrame, cutoff: str, interval_min: int = 60
) -> DataFrame:
    """Buckets changed by posts that landed after ``cutoff`` but were written before it.

    A post is late when none of its deliveries arrived before the cutoff, at
    least one arrived after, and it was written before. Each touched bucket is
    given in full, recomputed over all posts, with its count of late posts.
    """
    c = F.to_timestamp(F.lit(cutoff))
    arrival = posts_df.groupBy("post_id").agg(F.min("received_at").alias("first_in"), F.any_value("created_at").alias("c_at"))
    late = arrival.where((F.col("first_in") >= c) & (F.col("c_at") < c)).select("post_id", F.lit(True).alias("late"))
    facts = aggregates.post_facts(posts_df, lexicon, watchlist).join(late, "post_id", "left")
    bucket = times.bucket_start(F.col("created_at"), interval_min)
    per_bucket = facts.groupBy("symbol", bucket.alias("bucket_start")).agg(
        F.avg("class").alias("avg_sentiment"),
        F.count(F.lit(1)).alias("n_posts"),
        F.max("created_at").alias("last_post_at"),
        F.count("late").alias("n_late"),
    )
    return per_bucket.where(F.col("n_late") > 0)


def quarantine_report(posts_df: DataFrame, payloads_df: DataFrame, msgs: DataFrame, default_symbol: str = messages.DEFAULT_SYMBOL) -> DataFrame:
    """Counts of rejected rows by source and reason across the three inputs."""
    post_reasons = posts.validate_text(posts_df).where(F.col("reject_reason").isNotNull()).select(
        F.lit("posts").alias("source"), F.col("reject_reason").alias("reason")
    )
    payload_reasons = payloads.validate_payloads(payloads_df).where(F.col("reject_reason").isNotNull()).select(
        F.lit("quote_payloads").alias("source"), F.col("reject_reason").alias("reason")
    )
    message_reasons = messages.rejected_messages(msgs, default_symbol).select(
        F.lit("quote_messages").alias("source"), F.col("reject_reason").alias("reason")
    )
    return (
        post_reasons.unionByName(payload_reasons)
        .unionByName(message_reasons)
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rejected_inputs(posts_df: DataFrame, msgs: DataFrame, default_symbol: str = messages.DEFAULT_SYMBOL) -> DataFrame:
    """Quarantine rows of the flagship: unscorable posts and unreadable messages, with reasons."""
    p = sentiment.rejected_posts(posts_df).select(
        F.lit("posts").alias("source"),
        F.col("post_id").cast("string").alias("row_key"),
        F.col("received_at").alias("landed_at"),
        "reject_reason",
    )
    m = messages.rejected_messages(msgs, default_symbol).select(
        F.lit("quote_messages").alias("source"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("row_key"),
        F.col("timestamp").alias("landed_at"),
        "reject_reason",
    )
    return p.unionByName(m)


def sentiment_price_correlation(results: DataFrame, interval_min: int = 60, market_zone: str = times.MARKET_ZONE) -> DataFrame:
    """Per symbol and market trading day: correlation of interval sentiment with the next interval's return.

    Each result row is paired with the row of the same symbol exactly one
    interval later through an equi-join on the shifted bucket start, so the
    pairing needs no ordered window. The return is the relative change of the
    close to the next bucket. ``corr`` is null for fewer than two pairs or a
    constant series.
    """
    times.check_interval(interval_min)
    later = results.select(
        "symbol",
        F.timestamp_micros(F.unix_micros("bucket_start") - F.lit(interval_min * 60_000_000)).alias("bucket_start"),
        F.col("close").alias("next_close"),
    )
    pairs = results.join(later, ["symbol", "bucket_start"]).where((F.col("close") > 0) & F.col("next_close").isNotNull())
    ret = (F.col("next_close") - F.col("close")) / F.col("close")
    day = F.to_date(F.from_utc_timestamp(F.col("bucket_start"), market_zone)).alias("trade_date")
    # F.corr fails on a constant series in ANSI mode.
    spread = F.stddev_pop("avg_sentiment") * F.stddev_pop(ret)
    return pairs.groupBy("symbol", day).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.try_divide(F.covar_pop("avg_sentiment", ret), spread).alias("corr"),
        F.avg("avg_sentiment").alias("mean_sentiment"),
        F.avg(ret).alias("mean_return"),
    )

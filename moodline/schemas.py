"""Declared schemas of every input and output table.

Inputs are never inferred: each scan names its schema and refuses files whose
columns do not match (see :mod:`moodline.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import types as T

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("text", T.StringType()),
    ]
)

QUOTE_PAYLOADS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("interval_min", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

QUOTE_MESSAGES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("market_zone", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("is_negator", T.BooleanType()),
    ]
)

SENTIMENT_LABELS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("annotator_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

STORED_SERIES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("timegen", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("avg_sentiment", T.DoubleType()),
        T.StructField("n_posts", T.LongType()),
        T.StructField("last_post_at", T.TimestampType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Result rows before they are stored: the flagship join's output.
RESULTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("avg_sentiment", T.DoubleType()),
        T.StructField("n_posts", T.LongType()),
        T.StructField("last_post_at", T.TimestampType()),
    ]
)

TABLES = {
    "posts": POSTS,
    "quote_payloads": QUOTE_PAYLOADS,
    "quote_messages": QUOTE_MESSAGES,
    "watchlist": WATCHLIST,
    "lexicon": LEXICON,
    "sentiment_labels": SENTIMENT_LABELS,
    "stored_series": STORED_SERIES,
}

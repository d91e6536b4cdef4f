"""Sentence splitting, tokenizing and lexicon scoring of posts.

A post's class is the class of its longest sentence: two plus the sum of
its token weights, clamped to 0-4, where a token after a negator counts with
the opposite sign. The whole computation is an in-row expression over the
text; repeated deliveries are collapsed afterwards on narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import text as tx
from moodline.operators.posts import once_per_post


def split_sentences(posts: DataFrame) -> DataFrame:
    """Each post's ordered sentences with their lengths in code points."""
    texts = once_per_post(posts.where(F.col("text").isNotNull()), "text")
    return texts.select("post_id", F.posexplode(tx.sentences(F.col("text"))).alias("pos", "sentence")).select(
        "post_id", "pos", "sentence", F.length("sentence").alias("n_chars")
    )


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """Each post's ordered lower-case tokens."""
    texts = once_per_post(posts.where(F.col("text").isNotNull()), "text")
    return texts.select("post_id", F.posexplode(tx.tokens(F.col("text"))).alias("pos", "token"))


def add_sentence_class(df: DataFrame, sentence: str, lexicon: DataFrame, out: str = "class") -> DataFrame:
    """Add the class of column ``sentence`` to ``df``."""
    return tx.Lexicon.from_table(lexicon).add_class(df, sentence, out)


def score_sentences(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Class of every sentence of every post; a negator never reaches into the next sentence."""
    sentences = split_sentences(posts).select("post_id", "pos", "sentence")
    return add_sentence_class(sentences, "sentence", lexicon)


def with_main_sentence(posts: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and ``main_sentence`` (longest sentence, null when rejected)."""
    with_reason = posts.withColumn("reject_reason", tx.reject_reason(F.col("text")))
    return (
        with_reason.withColumn("_sentences", F.when(F.col("reject_reason").isNull(), tx.sentences(F.col("text"))))
        .withColumn("main_sentence", tx.longest(F.col("_sentences")))
        .drop("_sentences")
    )


def scored_rows(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every landed row with ``reject_reason``, ``main_sentence`` and ``class`` (null when rejected).

    Rows are not collapsed: this is the per-delivery form that streaming jobs
    and batch aggregations share.
    """
    return add_sentence_class(with_main_sentence(posts), "main_sentence", lexicon)


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per post whose text has a sentence: its longest sentence and class."""
    scored = scored_rows(posts, lexicon).where(F.col("class").isNotNull())
    return once_per_post(scored, "created_at", "main_sentence", "class")


def label_sentiment(scored: DataFrame) -> DataFrame:
    """Name each scored post's class as NEGATIVE, NEUTRAL or POSITIVE."""
    return scored.select("post_id", "class", tx.label(F.col("class")).alias("label"))


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Quarantine rows: posts whose text cannot be scored, with the reason."""
    return posts.select("post_id", "received_at", tx.reject_reason(F.col("text")).alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )

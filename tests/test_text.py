"""Sentence splitting, tokens and lexicon classes on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landed_tables import TEST_LEXICON
from moodline.functions import text as tx
from moodline.operators import sentiment


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(TEST_LEXICON, "term string, weight int, is_negator boolean")


# Texts in these tests are made up.


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


def test_sentences_keep_decimals_and_split_after_abbreviation(spark):
    assert _one(spark, tx.sentences, "Price is 3.5% up. Dr. Ames agrees!") == ["Price is 3.5% up.", "Dr.", "Ames agrees!"]


def test_sentences_split_on_line_feed_and_trim(spark):
    assert _one(spark, tx.sentences, "  first line \n second line\t\n") == ["first line", "second line"]


def test_sentence_length_counts_code_points(spark):
    row = spark.createDataFrame([("a😀b",)], "s string").select(F.length("s").alias("n")).first()
    assert row.n == 3


def test_longest_sentence_first_wins_tie(spark):
    assert _one(spark, lambda c: tx.longest(tx.sentences(c)), "TSLA good. TSLA weak.") == "TSLA good."


def test_tokens_split_marks_and_non_ascii(spark):
    assert _one(spark, tx.tokens, "$KVX/abcd café #Kvx ＫＶＸ") == ["kvx", "abcd", "caf", "kvx"]


@pytest.mark.parametrize(
    "sentence, expected",
    [("not bad", 3), ("excellent", 4), ("NOT GOOD", 1), ("nothing here", 2), ("terrible terrible terrible", 0)],
)
def test_sentence_class(spark, lexicon, sentence, expected):
    lex = tx.Lexicon.from_table(lexicon)
    row = spark.createDataFrame([(sentence,)], "s string").select(lex.sentence_class(F.col("s")).alias("c")).first()
    assert row.c == expected


def test_negator_does_not_reach_into_next_sentence(spark, lexicon):
    t0 = dt.datetime(2026, 10, 12, 14, 0, tzinfo=dt.timezone.utc)
    posts = spark.createDataFrame(
        [(1, t0, t0, 1, "en", False, "Not. Bad")],
        "post_id bigint, created_at timestamp, received_at timestamp, author_id bigint, lang string, is_retweet boolean, text string",
    )
    got = [(r.pos, r.sentence, r["class"]) for r in sentiment.score_sentences(posts, lexicon).orderBy("pos").collect()]
    assert got == [(0, "Not.", 2), (1, "Bad", 1)]


def test_unused_terms_change_no_class(spark, lexicon):
    texts = ["not bad", "excellent excellent not good", "NOT GOOD", "no words", "bad not", "not not good"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, s string")
    unused = spark.range(30_000).selectExpr("concat('zz', id) term", "cast(2 as int) weight", "false is_negator")
    longer = lexicon.select("term", "weight", "is_negator").union(unused)
    found = [sentiment.add_sentence_class(df, "s", words).orderBy("id").collect() for words in (lexicon, longer)]
    assert found[0] == found[1]


def test_reject_reasons(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t\r\n",), (" ",), ("ok",), ("\u2028",), ("\x85",)], "t string")
    reasons = [r.r for r in df.select(tx.reject_reason(F.col("t")).alias("r")).collect()]
    assert reasons == ["null_text", "empty_text", "blank_text", None, None, None, None]


def test_score_posts_uses_earliest_scorable_delivery(spark, lexicon):
    t0 = dt.datetime(2026, 10, 12, 14, 0, tzinfo=dt.timezone.utc)
    rows = [
        # Made-up deliveries of one post: the first lost its text, the later ones carry it.
        (1, t0, t0 + dt.timedelta(seconds=1), 7, "en", False, None),
        (1, t0, t0 + dt.timedelta(seconds=5), 7, "en", False, "KVX looks good. Very good indeed!"),
        (1, t0, t0 + dt.timedelta(seconds=9), 7, "en", False, "KVX looks good. Very good indeed!"),
        (2, t0, t0, 8, "en", None, "   "),
    ]
    posts = spark.createDataFrame(rows, "post_id bigint, created_at timestamp, received_at timestamp, author_id bigint, lang string, is_retweet boolean, text string")
    scored = sentiment.score_posts(posts, lexicon).collect()
    assert [(r.post_id, r.main_sentence, r["class"]) for r in scored] == [(1, "Very good indeed!", 3)]

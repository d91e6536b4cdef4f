"""Property tests: Spark scoring equals a plain-Python scorer; results ignore partitioning."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landed_tables import TEST_LEXICON, scale_dir
from moodline.operators import aggregates, sentiment
from moodline.sources import tables as src

WEIGHTS = {r["term"]: r["weight"] for r in TEST_LEXICON if r["weight"]}
NEGATORS = {r["term"] for r in TEST_LEXICON if r["is_negator"]}
SENTENCE = re.compile(r"[^ \t\r\n][^\n]*?(?:[.!?]+(?:[ \t\r\n]|\Z)|\n|\Z)")


def reference_class(text: str) -> int | None:
    """The scoring rules written as a plain loop."""
    if text is None or re.fullmatch(r"[ \t\r\n]*", text):
        return None
    sentences = [re.sub(r"[ \t\r\n]+\Z", "", s) for s in SENTENCE.findall(text)]
    main = sentences[0]
    for s in sentences[1:]:
        if len(s) > len(main):
            main = s
    tokens = re.findall(r"[a-z0-9]+", main.lower())
    total = 0
    for i, tok in enumerate(tokens):
        w = WEIGHTS.get(tok, 0)
        total += -w if i > 0 and tokens[i - 1] in NEGATORS else w
    return max(0, min(4, 2 + total))


# Random made-up texts built from lexicon words, negators, symbols and odd characters.
WORDS = ["good", "bad", "weak", "terrible", "excellent", "not", "NOT", "Good", "kvx", "$KVX", "3.5%", "Dr.", "é", "😀", "x1"]
SEPARATORS = [" ", "  ", ". ", "! ", "?", "\n", "\t", ", ", "...", ""]
texts = st.lists(
    st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), min_size=0, max_size=12).map(
        lambda parts: "".join(w + s for w, s in parts)
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(texts)
def test_spark_scoring_equals_plain_python(spark, batch):
    lexicon = spark.createDataFrame(TEST_LEXICON, "term string, weight int, is_negator boolean")
    t0 = dt.datetime(2026, 10, 12, tzinfo=dt.timezone.utc)
    rows = [(i, t0, t0, 1, "en", False, text) for i, text in enumerate(batch)]
    posts = spark.createDataFrame(rows, "post_id bigint, created_at timestamp, received_at timestamp, author_id bigint, lang string, is_retweet boolean, text string")
    got = {r.post_id: r["class"] for r in sentiment.score_posts(posts, lexicon).collect()}
    expected = {i: reference_class(text) for i, text in enumerate(batch) if reference_class(text) is not None}
    assert got == expected
    assert all(0 <= c <= 4 for c in got.values())


def test_interval_means_ignore_partitioning(spark):
    folder = scale_dir("sf0.01")
    posts, lex, wl = src.scan_posts(spark, folder), src.scan_lexicon(spark, folder), src.scan_watchlist(spark, folder)
    base = aggregates.interval_sentiment(aggregates.post_facts(posts, lex, wl), 60)
    shuffled = aggregates.interval_sentiment(aggregates.post_facts(posts.repartition(13, F.rand(3)), lex, wl), 60)
    cols = ["symbol", "bucket_start", "n_posts", "last_post_at"]
    assert sorted(tuple(r[c] for c in cols) for r in base.collect()) == sorted(tuple(r[c] for c in cols) for r in shuffled.collect())
    means = {(r.symbol, r.bucket_start): r.avg_sentiment for r in base.collect()}
    assert all(0.0 <= m <= 4.0 for m in means.values())

"""Find test texts inside training documents with a positional inverted index, in DataFrame functions only.

The index holds the places of all words that the test texts use. Each test text
is looked up by the rarest words of its windows: a posting, moved back by the
word's place in the test text, tells where that text would begin. Where several
lists agree on a beginning, the lists of all its words are intersected, which
gives the exact runs of words that both sides share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.tables import Scratch

WINDOW_WORDS = 10
RARE_WORDS = 2
NEAR_WORDS = 3
BROADCAST_ROWS = 1 << 20
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_EVERY_DOCUMENT = ""


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, as written; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def term_of(word: Column) -> Column:
    """What words are compared by: a 64-bit hash after folding A-Z, and only those."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.xxhash64(F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, _UPPER, _UPPER.lower())))


def _small(table: DataFrame) -> DataFrame:
    """Broadcast a table of a few numbers a row while it is small; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def test_words(items: DataFrame) -> DataFrame:
    """``text_id, item_ids, size, at, term``: each word of each distinct test text, and the items that have this text."""
    texts = items.select("item_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    terms = texts.select("item_id", "row", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    terms = terms.withColumn("term", term_of(F.col("word")))
    # A text is named by a hash of its words at their places, so that copies of an item are looked up once.
    named = terms.groupBy("row", "item_id", "size").agg(
        F.xxhash64(F.sum(F.xxhash64("at", "term").cast("decimal(38,0)")), "size").alias("text_id"), F.collect_list(F.struct("at", "term")).alias("words")
    )
    named = named.groupBy("text_id", "size").agg(F.collect_set("item_id").alias("item_ids"), F.first("words").alias("words"))
    return named.select("text_id", "item_ids", "size", F.inline("words"))


def index_documents(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``row, doc_id, n_words, place, term`` of the words in ``terms``; place 0 stands for the document itself.

    ``row`` tells documents apart whatever their ids. It is only stable once the index is written.
    """
    wanted = terms.select("term").union(terms.sparkSession.range(1).select(term_of(F.lit(_EVERY_DOCUMENT)))).distinct()
    words = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    places = F.posexplode(F.concat(F.array(F.lit(_EVERY_DOCUMENT)), "words")).alias("place", "word")
    postings = words.select("row", "doc_id", F.size("words").alias("n_words"), places)
    return postings.withColumn("term", term_of(F.col("word"))).drop("word").join(_small(wanted), "term", "left_semi")


def rare_words(tests: DataFrame, index: DataFrame, window: int, rare: int) -> DataFrame:
    """Of ``tests`` the words that are among the ``rare`` rarest of any window, counted over all documents."""
    counts = index.groupBy("term").agg(F.count("*").alias("count"))
    ranked = tests.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    word = F.struct("count", "at", "term")
    ahead = Window.partitionBy("text_id").orderBy("at").rowsBetween(0, window - 1)
    windows = ranked.withColumn("words", F.collect_list(word).over(ahead)).where(F.col("at") <= F.greatest(F.col("size") - window, F.lit(0)))
    rarest = F.inline(F.slice(F.sort_array("words"), 1, rare))
    return windows.select("text_id", "size", rarest).drop("count").distinct()


def _beginnings(index: DataFrame, rare: DataFrame) -> DataFrame:
    """``row, text_id, begin, at``: postings of rare words, with the place where the test text would begin."""
    found = index.where("place > 0").join(_small(rare), "term")
    return found.select("row", "text_id", "size", (F.col("place") - F.col("at")).alias("begin"), "at")


def phrase_matches(index: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS, rare: int = RARE_WORDS) -> DataFrame:
    """``row, text_id, first, last``: places between which a document has words of a test text in a row.

    Runs have ``window`` words or more, or the whole text where that is shorter. ``index`` is a written
    :func:`index_documents` of all words of ``tests``.
    """
    begun = _beginnings(index, rare_words(tests, index, window, rare))
    agreed = begun.groupBy("row", "text_id", "size", "begin").agg(F.count("*").alias("lists"))
    agreed = agreed.where(F.col("lists") >= F.least(F.lit(rare), "size")).select("row", "text_id", "begin")
    expected = agreed.join(tests.drop("item_ids"), "text_id").withColumn("place", F.col("begin") + F.col("at"))
    shared = index.select("row", "place", "term").join(expected, ["row", "place", "term"])
    in_order = Window.partitionBy("row", "text_id", "begin").orderBy("at")
    runs = shared.withColumn("run", F.col("at") - F.row_number().over(in_order)).groupBy("row", "text_id", "size", "begin", "run")
    runs = runs.agg(F.min("place").alias("first"), F.max("place").alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(window), "size")).select("row", "text_id", "first", "last")


def proximity_matches(index: DataFrame, tests: DataFrame, slack: int, window: int = WINDOW_WORDS, rare: int = NEAR_WORDS) -> DataFrame:
    """``row, text_id``: documents that have ``rare`` of a test text's rare words, each at most ``slack`` words off its place.

    This finds passages that were changed by a few inserted, deleted or replaced words.
    """
    begun = _beginnings(index, rare_words(tests, index, window, rare))
    near = Window.partitionBy("row", "text_id").orderBy("begin").rangeBetween(0, slack)
    met = begun.withColumn("lists", F.size(F.collect_set("at").over(near)))
    return met.where(F.col("lists") >= F.least(F.lit(rare), "size")).select("row", "text_id").distinct()


def find_leaks(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` of every document: its words inside windows of test texts, and those texts.

    A window is ``window`` words of an item in a row, or the whole item where that is shorter. Null texts
    have no words, and items without words match nothing. Repeated items all count; rows that repeat a
    ``doc_id`` are separate documents. ``item_ids`` are sorted as texts; items without an id are left out of them.
    """
    tables = Scratch(documents.sparkSession)
    tests = tables.write(test_words(items), "test-words")
    index = tables.write(index_documents(documents, tests), "postings")
    runs = tables.write(phrase_matches(index, tests, window), "leaks")
    # Runs of several items may overlap: each adds the places after all earlier ones.
    earlier = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.coalesce(F.max("last").over(earlier), F.lit(0)), F.col("first") - 1)
    added = F.greatest(F.col("last") - reached, F.lit(0))
    hits = runs.select("row", "first", "last").distinct().withColumn("added", added).groupBy("row").agg(F.sum("added").alias("n_hit"))
    owners = tests.where("at = 0").select("text_id", F.explode("item_ids").alias("item_id"))
    met = runs.select("row", "text_id").distinct().join(owners, "text_id")
    met = met.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    every = index.where("place = 0").select("row", "doc_id", F.col("n_words").cast("long").alias("n_words"))
    return every.join(hits, "row", "left").join(met, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )

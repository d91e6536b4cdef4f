"""Post operators: repeats, validation, language and repost filters, keyword tagging.

Posts land with repeats: a post delivered again, possibly much later. A
later delivery can miss a field that an earlier one had, so every per-post
operator resolves a post the same way:

* each attribute (language tag, repost flag) is its first non-null value in
  delivery order (``received_at``);
* the post's text is that of its earliest delivery whose text can be scored,
  else its earliest delivery with any text.

Operators compute what they need inside each delivery row first and collapse
deliveries afterwards with ``min_by`` keyed by ``post_id``, so only narrow
rows are shuffled and partial aggregation folds copies of a post before the
shuffle, even when one post is delivered a great many times.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions import text as tx
from moodline.functions import times

POST_COLUMNS = ["post_id", "created_at", "received_at", "author_id", "lang", "is_retweet", "text"]


def once_per_post(df: DataFrame, *columns: str) -> DataFrame:
    """One row per ``post_id`` carrying ``columns`` of its earliest delivery with scorable text.

    ``df`` must carry ``received_at`` and ``text`` (or ``text_rank``).
    """
    rank = F.col("text_rank") if "text_rank" in df.columns else text_rank()
    return df.groupBy("post_id").agg(*[F.min_by(F.col(c), rank).alias(c) for c in columns])


def text_rank(text: str = "text", received_at: str = "received_at") -> Column:
    """Preference among deliveries: scorable text first, then blank text, then none; earliest first."""
    return F.struct(
        tx.reject_reason(F.col(text)).isNotNull().alias("unusable"),
        F.col(text).isNull().alias("missing"),
        F.col(received_at).alias("received_at"),
    )


def first_known(column: str, received_at: str = "received_at") -> Column:
    """The first non-null value of ``column`` in delivery order (null orderings are skipped by ``min_by``)."""
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(received_at))).alias(column)


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """Each post once, as its first delivery (smallest ``received_at``)."""
    others = [c for c in POST_COLUMNS if c not in ("post_id", "received_at")]
    first = posts.groupBy("post_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("r"),
        F.min("received_at").alias("received_at"),
    )
    return first.select("post_id", "r.created_at", "received_at", *[f"r.{c}" for c in others[1:]])


def validate_text(posts: DataFrame) -> DataFrame:
    """Per post: ``reject_reason`` (null, empty or blank text) and ``valid``."""
    flagged = posts.select("post_id", text_rank().alias("text_rank"), tx.reject_reason(F.col("text")).alias("reject_reason"))
    return once_per_post(flagged, "reject_reason").select(
        "post_id", F.col("reject_reason").isNull().alias("valid"), "reject_reason"
    )


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose source tag equals ``lang`` exactly; the text is not inspected.

    Copies of a post never disagree on a tag they both carry, so the scan itself can filter.
    """
    return posts.where(F.col("lang") == F.lit(lang)).select("post_id", "lang").distinct()


def drop_retweets(posts: DataFrame) -> DataFrame:
    """Posts whose repost flag is not true; a null flag counts as an original."""
    flags = posts.groupBy("post_id").agg(first_known("is_retweet"))
    return flags.where(~F.coalesce(F.col("is_retweet"), F.lit(False)))


def keyword_tokens(watchlist: DataFrame) -> DataFrame:
    """Watchlist symbols with the token they match: the lower-cased symbol.

    A symbol that is not a single token (such as ``ABCD.B``) can never equal a
    token and matches nothing.
    """
    return watchlist.select("symbol", F.lower("symbol").alias("token")).where(
        F.col("token").rlike(f"^{tx.TOKEN_PATTERN}$")
    )


def symbol_token_set(watchlist: DataFrame) -> list[str]:
    """Distinct symbol tokens of the watchlist, so that rows drop all other tokens before anything is shuffled.

    A watchlist grows with the listed companies and not with the posts.
    """
    return sorted(r.token for r in keyword_tokens(watchlist).select("token").distinct().collect())


def with_tokens(posts: DataFrame, column: str = "text", name: str = "tokens") -> DataFrame:
    return posts.withColumn(name, tx.tokens(F.col(column)))


def tag_symbols(posts: DataFrame, watchlist: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows ``(post_id, symbol, *keep)`` for each watchlist symbol among a row's tokens.

    Tokens of each row are cut to symbol tokens, exploded once and equi-joined
    with the watchlist. Repeated rows are not collapsed here.
    """
    keep = keep or []
    toks = F.array_distinct(tx.tokens(F.col("text")))
    symbol_tokens = symbol_token_set(watchlist)
    toks = F.filter(toks, lambda t: t.isin(symbol_tokens))
    exploded = posts.select("post_id", *keep, F.explode(toks).alias("token"))
    return exploded.join(keyword_tokens(watchlist), "token").drop("token")


def tag_symbol(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each ``(post_id, symbol)`` once, for every watchlist symbol a post mentions as a token."""
    return tag_symbols(posts, watchlist).select("post_id", "symbol").distinct()


def track_keywords(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Posts mentioning any watchlist symbol as a whole token, once per post, all languages."""
    tagged = tag_symbols(posts, watchlist, keep=["created_at", "received_at"])
    return tagged.groupBy("post_id").agg(F.min_by("created_at", "received_at").alias("created_at"))


def last_keyword_column(watchlist: DataFrame, text_col: str = "text") -> Column:
    """Column: the greatest (last in code-point order) symbol found as a substring of the text.

    For each length that a symbol has, one pass over the text takes the substrings
    that consist of letters of such symbols, and those are looked up in the set of
    symbols. So the work grows in proportion to the text, and not with the number
    of symbols. Null text or no match gives ``'None'``.
    """
    listed = watchlist.where("symbol is not null").groupBy(F.lower("symbol").alias("found")).agg(F.max("symbol").alias("symbol"))
    symbols = {r.found: r.symbol for r in listed.collect()}
    found = F.array().cast("array<string>")
    if "" in symbols:
        found = F.array(F.lit(""))
    for size in sorted({len(s) for s in symbols if s}):
        same = [s for s in symbols if len(s) == size]
        letters = "".join(rf"\x{{{ord(c):x}}}" for c in sorted(set("".join(same))))
        # A match of no width moves on by one letter, so substrings that overlap are all found.
        cuts = F.regexp_extract_all(F.lower(text_col), F.lit(f"(?=([{letters}]{{{size}}}))"), 1)
        found = F.concat(found, F.coalesce(F.filter(cuts, lambda c: c.isin(same)), F.array().cast("array<string>")))
    if not symbols:
        return F.lit("None")
    names = F.from_json(F.lit(json.dumps(symbols)), "map<string,string>")
    last = F.array_max(F.transform(F.array_distinct(found), lambda s: F.element_at(names, s)))
    return F.when(F.col(text_col).isNull(), "None").otherwise(F.coalesce(last, F.lit("None")))


def tag_last_keyword(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each post keyed by the last listed symbol that occurs anywhere in its text, else ``'None'``."""
    keyword = last_keyword_column(watchlist)
    tagged = posts.select("post_id", text_rank().alias("text_rank"), keyword.alias("keyword"))
    return once_per_post(tagged, "keyword")


def post_arrival_lag(posts: DataFrame) -> DataFrame:
    """Per delivery ``(post_id, received_at)``: seconds from writing to landing, and whether it came first."""
    deliveries = posts.groupBy("post_id", "received_at").agg(F.min("created_at").alias("created_at"))
    first = posts.groupBy("post_id").agg(F.min("received_at").alias("first_received_at"))
    return deliveries.join(first, "post_id").select(
        "post_id",
        "received_at",
        times.whole_seconds_between(F.col("received_at"), F.col("created_at")).alias("lag_seconds"),
        (F.col("received_at") == F.col("first_received_at")).alias("first_delivery"),
    )

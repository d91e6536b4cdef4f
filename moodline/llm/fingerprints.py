"""Bottom-k fingerprints of texts, in DataFrame functions only.

A fingerprint is the sorted array of the smallest distinct hashes of a text's
runs of five lower-cased words. Fingerprints of parts merge into that of the
whole, and two of them estimate how much their texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.blocks import block_of

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = SKETCH_SIZE, n: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest shingle hashes; a shorter text is one shingle, one without words has none, null is empty."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # A shingle starts at every word with n - 1 words behind it, or else at the first word alone.
    starts = lambda h: F.when(F.size(h) == 0, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.greatest(F.size(h) - n, F.lit(0)))
    )
    shingles = lambda h: F.transform(starts(h), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(n)]))
    # transform over a one-element array names the hashes, so that they are made once.
    found = F.get(F.transform(F.array(hashes), shingles), 0)
    return F.slice(F.array_sort(F.array_distinct(found)), 1, k)


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.array_sort(F.array_union(one, other)), 1, k)


def resemblance(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of all shingles of both texts that both have; 1 for two texts without any."""
    both = merge(one, other, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, one), other))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(one: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from how far the k-th smallest hash reaches."""
    reach = (F.element_at(one, k).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(one) < k, F.size(one).cast("double")).otherwise((k - 1) / reach)


def containment(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    shared = resemblance(one, other, k) * distinct_shingles(merge(one, other, k), k)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(one, k)))


def as_text(one: Column) -> Column:
    """The fingerprint as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(one, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the next document by ascending ``doc_id``; after the last comes the first.

    Documents are dealt into blocks of neighbouring ids. The first document of
    each block also goes to the block before, so no row needs another block.
    """
    ids = documents.select("doc_id")
    block = block_of(ids, "doc_id")
    firsts = ids.groupBy(block.alias("block")).agg(F.min("doc_id").alias("doc_id"))
    # One row for each block, and the number of blocks is bounded.
    around = Window.orderBy("block")
    last = F.max("block").over(Window.partitionBy())
    firsts = firsts.select("doc_id", F.coalesce(F.lag("block").over(around), last).alias("earlier"))
    places = F.array_compact(
        F.array(F.struct(F.col("block"), F.lit(0).alias("guest")), F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("block"), F.lit(1).alias("guest"))))
    )
    dealt = documents.withColumn("block", block).join(F.broadcast(firsts), "doc_id", "left").withColumn("place", F.explode(places))
    following = Window.partitionBy("place.block").orderBy("place.guest", "doc_id")
    added = {f"next_{c}": F.lead(c).over(following) for c in columns}
    return dealt.withColumns(added).where("place.guest = 0").drop("block", "earlier", "place")


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose second half is the start of the next document, and compare them.

    ``near_edited`` and ``near_next`` are the estimated likeness of a text to its
    edited copy and to the next document. Null texts count as empty. ``doc_id``
    is expected to be unique; of repeated ids, the order is left open.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    pairs = pairs.withColumn("edited_sketch", sketch(F.col("edited")))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )

"""Documents whose sets of word runs overlap by a given share, and the groups they form.

All n-grams stand in one global order, frequent ones last. Two linked sets
share several n-grams among the first of both, which names the candidates: a
passage that documents have in common is too short for that. The order
is cut into fragments: the overlap of a candidate pair is counted in each
fragment separately and summed for the pair. Groups of candidates are compared
with a few members at a time, and only pairs that no links connect yet go on, so
that a large group of copies needs no comparison of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm import hashed
from moodline.llm.components import connected_components
from moodline.llm.tables import Scratch, lean
from moodline.llm.words import hash_shingles, hash_words, slices, split_words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
FREQUENT = 1 << 15
FRAGMENT_BITS = 3
AHEAD_STEPS = 1000
# One shingle of a set in so many is sent beyond the shortest prefix that names all linked pairs.
EXTRA = 10
# A first shingle takes five bytes within its bucket, and one for its place in the set. Two that look the same only cost a comparison.
NAME_BYTES = 6
# Members of a group that all others are compared with, for each turn before the pairs that are left. The first turn has
# the member that shares shingles with the most documents, so few are enough there.
LEADS = (2, 6, 6)
# Bits of the map of candidates for each of them.
MARK_BITS = 8


def _sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and the text of each, in the order of texts; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    hashes = hash_words(words)
    found, at = hash_shingles(hashes, words.first, n)
    counts, text = np.diff(words.first), words.text
    parts = [(found, text[at])]
    for size in range(1, n):
        if (counts == size).any():
            found, at = hash_shingles(hashes, words.first, size)
            short = counts[text[at]] == size
            parts.append((found[short], text[at[short]]))
    hashes, text = (np.concatenate(p) for p in zip(*parts))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], text[new]


def frequent_shingles(documents: DataFrame, n: int = SHINGLE_WORDS, most: int = FREQUENT) -> np.ndarray:
    """The ``most`` shingles that stand in the most documents, rarer ones first; counted where a task meets them twice.

    They only decide the global order, and any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, times = np.unique(_sets(batch["text"], n)[0], return_counts=True)
            yield pa.record_batch({"hash": found[times > 1].view(np.int64), "n": times[times > 1]})

    counts = documents.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    with lean(documents.sparkSession):
        top = counts.orderBy(F.desc("n"), "hash").limit(most).toPandas()
    return top["hash"].to_numpy(np.int64, copy=True).view(np.uint64)[::-1].copy()


def _ordered_sets(texts: pa.Array, n: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of shingles in the global order, ascending within each text, and the text of each."""
    hashes, text = _sets(texts, n)
    places = hashes >> np.uint64(1)
    if len(frequent):
        known = np.argsort(frequent)
        at = np.minimum(np.searchsorted(frequent[known], hashes), len(frequent) - 1)
        common = frequent[known][at] == hashes
        places = np.where(common, np.uint64(1 << 63) + (known[at].astype(np.uint64) << np.uint64(8)), places)
        order = np.lexsort((places, text))
        places, text = places[order], text[order]
    return places, text


def _first_shingles(documents: DataFrame, n: int, percent: int, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Rows for buckets of the shingles that can name a candidate, and under bucket -1 each document with its set size.

    Of equal sets in one task only the document with the smallest id goes on; ``hashes`` has it for bucket -1, and two
    sums over the set by which equal sets of other tasks are found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            places, text = _ordered_sets(batch["text"], n, frequent)
            docs = np.asarray(batch["doc_id"].fill_null(-1))
            sizes = np.bincount(text, minlength=len(docs))
            first = np.cumsum(sizes) - sizes
            sums = np.zeros((len(places) + 1, 2), np.uint64)
            np.cumsum(places * (places ^ np.uint64(0x9E3779B97F4A7C15)), out=sums[1:, 0])
            np.cumsum(places, out=sums[1:, 1])
            sums = sums[first + sizes] - sums[first]
            whole = sums[:, 0]
            order = np.lexsort((docs, sizes, whole))
            new = np.ones(len(docs), bool)
            new[1:] = (whole[order][1:] != whole[order][:-1]) | (sizes[order][1:] != sizes[order][:-1])
            copy_of = np.empty(len(docs), np.int64)
            copy_of[order] = order[new][np.cumsum(new) - 1]
            copy_of = np.where(sizes == 0, np.arange(len(docs)), copy_of)
            named = np.column_stack([docs[copy_of], sums.view(np.int64)]).tobytes()
            yield pa.record_batch({"bucket": [-1], "docs": [docs.tobytes()], "counts": [sizes.astype("<u4").tobytes()], "hashes": [named]})
            leads = sizes - -(-percent * sizes // 100) + 1 + sizes // EXTRA
            sent = (np.arange(len(places)) - first[text] < leads[text]) & (copy_of == np.arange(len(docs)))[text]
            # The last byte has the share of the set that stands before the shingle.
            ahead = (np.arange(len(places)) - first[text])[sent] * AHEAD_STEPS // sizes[text[sent]]
            places, text = places[sent] >> np.uint64(8), text[sent]
            mixed = places * np.uint64(0x9E3779B97F4A7C15)  # frequent shingles are neighbours in the order
            named = (mixed ^ (mixed >> np.uint64(32))) << np.uint64(8) | np.minimum(ahead, 255).astype(np.uint64)
            kept = named.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES]
            yield hashed.deal(hashed.bucket_of(mixed, buckets), docs[text], kept)

    return documents.select("doc_id", "text").mapInArrow(run, hashed.SCHEMA)


def _members(table: pa.Table) -> pa.Table:
    """Groups of documents that share a first shingle; equal groups get the same number, whatever their shingle."""
    docs, kept = hashed.dealt(table, f"({NAME_BYTES},)u1")
    places = np.pad(kept, ((0, 0), (0, 8 - NAME_BYTES))).view("<u8").ravel()
    order, runs, several = hashed.equal_runs(places >> np.uint64(8), docs)
    docs, ahead = docs[order], (places[order] & np.uint64(255)).astype(np.int64)
    mixed = (docs.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    groups = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), runs[:-1]) if len(docs) else mixed
    inside, n = np.repeat(several, np.diff(runs)), np.repeat(np.diff(runs), np.diff(runs))
    groups = np.repeat(groups, np.diff(runs)).view(np.int64)
    return pa.table({"grp": groups[inside], "doc": docs[inside], "ahead": ahead[inside], "n": n[inside].astype(np.int64)})


def _sizes(first: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, counts, copies = (b"".join(batch[c].to_pylist()) for c in ("docs", "counts", "hashes"))
            sizes = np.frombuffer(counts, "<u4").astype(np.int64)
            copy_of, *sums = np.frombuffer(copies, "<i8").reshape(-1, 3).T.copy()
            yield pa.record_batch({"doc_id": np.frombuffer(docs, "<i8"), "n_shingles": sizes, "copy_of": copy_of, "sum_1": sums[0], "sum_2": sums[1]})

    return first.where("bucket = -1").mapInArrow(run, "doc_id long, n_shingles long, copy_of long, sum_1 long, sum_2 long")


def _equal_sets(sizes: DataFrame) -> DataFrame:
    """``doc, size, first`` of each document that stands for its set in a task, and the first document of all with that set.

    However often a set occurs, each task has one row for it.
    """
    key = ["n_shingles", "sum_1", "sum_2"]
    own = sizes.where("doc_id = copy_of and n_shingles > 0")
    first = own.groupBy(*key).agg(F.min("doc_id").alias("first"))
    return own.join(first, key).select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), "first")


def _marks(ids: DataFrame) -> np.ndarray:
    """A bit map that has every id of ``ids`` and few others, small enough to go to all tasks.

    Texts are picked by it where they are read, so that none is shuffled.
    """
    bits = MARK_BITS * ids.count() + 1
    place = F.pmod("doc", F.lit(bits))
    words = ids.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask")).toPandas()
    marks = np.zeros(-(-bits // 64), np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    return np.unpackbits(marks.view(np.uint8), bitorder="little")[:bits]


def _sketches(places: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Bits that tell how many shingles of each set fall on them, even or odd.

    Two sets differ in at least as many shingles as their bits do. There are two bits or more for each shingle, in a
    power of two, so that a longer sketch folds onto a shorter one.
    """
    bits = 128 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    ends = np.cumsum(bits)
    mixed = (places ^ (places >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    at = (ends - bits)[text] + ((mixed >> np.uint64(32)).astype(np.int64) & (bits - 1)[text])
    odd = np.bincount(at, minlength=ends[-1]).astype(np.uint8) & 1
    words = np.packbits(odd, bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends // 64]), pa.int32()), pa.array(words))


def _least_difference(one: Column, other: Column) -> Column:
    """How many shingles two sets differ in at least, by their sketches, of which one may be twice as long."""
    n = F.least(F.size(one), F.size(other))
    half = lambda sketch, k: F.get(sketch, k).bitwiseXOR(F.coalesce(F.get(sketch, k + n), F.lit(0)))
    differ = lambda total, k: total + F.bit_count(half(one, k).bitwiseXOR(half(other, k)))
    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), differ)


def _fragments(documents: DataFrame, n: int, frequent: np.ndarray, marks: np.ndarray) -> DataFrame:
    """The sets of documents in ``marks``, cut at fixed places of the global order, and under part -1 their sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = (b.filter(pa.array(marks[np.asarray(b["doc_id"].fill_null(-1)) % len(marks)] == 1)) for b in batches)
        for batch in slices(marked, "text"):
            places, text = _ordered_sets(batch["text"], n, frequent)
            docs = np.asarray(batch["doc_id"].fill_null(-1))
            sketches = _sketches(places, text, np.bincount(text, minlength=len(docs)))
            yield pa.record_batch({"doc": pa.array(docs, pa.int64()), "part": np.full(len(docs), -1), "places": sketches})
            part = (places >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
            key = text << FRAGMENT_BITS | part
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])[: len(key) + 1]
            kept = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(places.view(np.int64)))
            yield pa.record_batch({"doc": pa.array(docs[text[cuts[:-1]]], pa.int64()), "part": part[cuts[:-1]], "places": kept})

    return documents.select("doc_id", "text").mapInArrow(run, "doc long, part long, places array<long>")


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (``a, b`` and their sizes) those that overlap enough: counts by fragment, summed by pair."""
    key = ["a", "b", "size_a", "size_b"]
    # Both joins take the fragments by document and as they stand, so that one shuffle serves both.
    parts = fragments.where("part >= 0")
    others = parts.join(pairs.select(F.col("b").alias("doc")).distinct(), "doc", "left_semi")
    others = others.select(F.col("doc").alias("b"), "part", F.col("places").alias("places_b"))
    counted = pairs.join(parts, F.col("a") == F.col("doc")).select(*key, "part", F.col("places").alias("places_a"))
    counted = counted.join(others, ["b", "part"])
    counted = counted.select(*key, F.size(F.array_intersect("places_a", "places_b")).alias("n"))
    shared = counted.groupBy(*key).agg(F.sum("n").alias("n"))
    return shared.where(100 * F.col("n") >= percent * (F.col("size_a") + F.col("size_b") - F.col("n"))).select("a", "b")


def _common_first(size: Column, other: Column, percent: int) -> Column:
    """How many of their first shingles two linked sets of these sizes have in common at least.

    A common shingle stands behind at most those that its set doesn't share, and linked sets share
    ``percent / (100 + percent)`` of the sum of their sizes.
    """
    return percent / (100 + percent) * (size + other) - (percent / 100 - 1 / EXTRA) * F.greatest(size, other) - 1


def near_duplicates(documents: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when their sets of ``n``-word runs have ``percent`` of their
    union in common; a component is what links reach, named by its smallest
    ``doc_id``. Texts without words have no shingles and stay alone.
    """
    spark = documents.sparkSession
    tables = Scratch(spark)
    frequent = frequent_shingles(documents, n)
    buckets = hashed.bucket_count(documents)
    first = tables.write(_first_shingles(documents, n, percent, frequent, buckets), "first-shingles")
    sizes = tables.write(_sizes(first), "set-sizes")
    groups = first.where("bucket >= 0").groupBy("bucket").applyInArrow(_members, "grp long, doc long, ahead long, n long")
    groups = groups.groupBy("grp", "doc").agg(F.min("ahead").alias("ahead"), F.max("n").alias("n"), F.count("*").alias("shingles"))
    # Of equal sets only the first document is compared with others; the rest link to it.
    equal = tables.write(_equal_sets(sizes), "equal-sets")
    size = equal.where("doc = first").select("doc", "size")
    copies = equal.where("doc != first").select(F.col("first").alias("a"), F.col("doc").alias("b"))
    # With groups in one order, small ones first, all that a pair has in common lies in its first common group and later ones.
    onward = Window.partitionBy("doc").orderBy(F.desc("n"), F.desc("grp"))
    # What a set can share with another at most, when their first common shingle lies in those groups.
    rest = F.col("size") * (1 - F.min("ahead").over(onward) / AHEAD_STEPS)
    groups = groups.join(size, "doc").select("grp", "doc", "size", rest.alias("rest"), F.sum("shingles").over(onward).alias("onward"))
    groups = tables.write(groups, "groups")
    tables.drop("first-shingles")
    # The largest partner that what is left of a set allows; members that no partner in the group can suit go.
    largest = (100 + percent) / percent * F.col("rest") - F.col("size") + 0.001
    suits = groups.groupBy("grp").agg(F.max(largest).alias("most"), F.min("size").alias("least"), F.max("size").alias("greatest"))
    groups = groups.join(suits, "grp").where((F.col("size") <= F.col("most")) & (largest >= F.col("least")))
    # The partners of which a set must share the fewest first shingles are the smallest and the largest possible ones.
    ends = F.greatest("least", F.col("size") * percent / 100), F.least("greatest", F.col("size") * 100 / percent)
    fewest = F.least(*[_common_first(F.col("size"), end, percent) for end in ends])
    groups = groups.where(F.col("onward") >= fewest).select("grp", "doc", "size", "rest", "onward")
    groups = groups.join(groups.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1"), "grp")
    # The text that others were copied from shares its shingles with the most documents.
    met = F.sum("n").over(Window.partitionBy("doc")).alias("met")
    groups = groups.select("grp", "doc", "size", "rest", "onward", met)
    groups = tables.write(groups, "candidate-groups")
    tables.drop("groups")
    marks = _marks(groups.select("doc").distinct())
    fragments = tables.write(_fragments(documents, n, frequent, marks), "fragments")
    sketches = fragments.where("part = -1").select("doc", F.col("places").alias("sketch"))

    tried = spark.createDataFrame([], "a long, b long")
    components = spark.createDataFrame([], "node long, component long")

    def worth(x: Column, y: Column) -> Column:
        """Not in one component yet, and the sets could overlap enough."""
        most = F.least(x["rest"], y["rest"], x["size"], y["size"])
        shared = F.least(x["onward"], y["onward"]) >= _common_first(x["size"], y["size"], percent)
        return (x["component"] != y["component"]) & shared & ((100 + percent) * most >= percent * (x["size"] + y["size"]) - 0.001)

    member = ("doc", "size", "rest", "onward", "component")
    for turn, leads in enumerate((*LEADS, 0)):
        # Groups that still have members of several components.
        placed = groups.join(components.withColumnRenamed("node", "doc"), "doc", "left")
        placed = placed.withColumn("component", F.coalesce("component", "doc"))
        ranks = [F.xxhash64("doc", F.lit(turn), F.lit(k)) for k in range(leads)]
        if turn == 0:
            ranks[0] = -F.col("met")
        open_groups = placed.groupBy("grp").agg(
            F.array(*[F.min(F.struct(rank.alias("rank"), *member)) for rank in ranks]).alias("leads"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        open_groups = open_groups.where("low < high").select("grp", "leads", "low")
        left = placed.join(open_groups, "grp").select("grp", F.struct(*member).alias("x"), "leads", "low")
        if leads:
            pairs = left.select("x", F.explode(F.filter("leads", lambda y: worth(F.col("x"), y))).alias("y"))
        else:
            # Of two components one is not the lowest of the group, so most members stay off one side.
            left = left.select("grp", "x", "low", F.col("x.doc").alias("doc")).join(sketches, "doc")
            others = left.where("x.component != low").select("grp", F.col("x").alias("y"), F.col("sketch").alias("other"))
            # Linked sets differ in a small share of their shingles; most sets that only have much in common differ in more.
            near = (100 + percent) * _least_difference(F.col("sketch"), F.col("other")) <= (100 - percent) * (F.col("x.size") + F.col("y.size"))
            alike = (F.col("x.component") < F.col("y.component")) & worth(F.col("x"), F.col("y")) & near
            pairs = left.select("grp", "x", "sketch").join(others, "grp").where(alike)
        pairs = pairs.select(
            F.least("x.doc", "y.doc").alias("a"),
            F.greatest("x.doc", "y.doc").alias("b"),
            F.when(F.col("x.doc") < F.col("y.doc"), F.col("x.size")).otherwise(F.col("y.size")).alias("size_a"),
            F.when(F.col("x.doc") < F.col("y.doc"), F.col("y.size")).otherwise(F.col("x.size")).alias("size_b"),
        )
        pairs = tables.write(pairs.distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
        linked = _linked(pairs, fragments, percent)
        found = tables.write(linked.union(copies) if turn == 0 else linked, "linked")
        tried = tried.union(pairs.select("a", "b"))
        if not found.isEmpty():
            known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            components = tables.write(connected_components(found.union(known)), "components")
            tables.drop("components", keep_last=True)
    tables.drop("equal-sets", "candidate-groups", "fragments", "pairs", "linked")
    of_copy = components.select(F.col("node").alias("copy_of"), "component")
    named = sizes.join(of_copy, "copy_of", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component", "copy_of").alias("component_id"))

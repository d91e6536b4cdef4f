"""Align the tokens of two tokenizers over the same texts, and count which of their ids go together.

Both token sequences of a text cover the same bytes. Where tokens of both end at
the same byte, the text is cut into groups, and the ids inside a group are
linked. A first pass counts for each linked pair of ids how many documents hold
it: distinct pairs get a minimal perfect hash, tasks count in dense vectors that
the hash indexes, and the vectors are summed in a tree. A second pass aligns the
documents again and looks the counts up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.pair_hash import PairHash, build_fields
from moodline.llm.tables import Scratch, materialize
from moodline.llm.tokens import encoder
from moodline.llm.words import slices

BUCKETS = 256
B_BITS = 16
FAN_IN = 32
HELD_SEGMENTS = 1 << 19
HELD_PAIRS = 1 << 22
# Pairs whose counts a worker holds at once, 13 bytes each. More of them take further passes over the documents.
PAIRS_AT_ONCE = 1 << 24
WIDE_GROUP = 1 << 12
# No token of either tokenizer reaches across the white space that begins a segment.
SEGMENT = re.compile(r"[ \t-\r]\s*\S*(?:[^\S \t-\r]\s*\S*)*")
COUNTS = "bucket int, leaf long, keys binary, counts binary"
SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_aligners: dict[tuple[str, str], "Aligner"] = {}


class Links(NamedTuple):
    """Of some segments: whether both tokenizers keep their bytes, token and group counts, and linked pairs with how often they occur."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    times: np.ndarray
    named: list[str]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``sizes[0]`` numbers, and so on."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Aligner:
    """Both tokenizers of a worker, and the byte lengths of their tokens."""

    def __init__(self, a_file: str, b_file: str):
        a = encoder(a_file)
        self.encode_a = a.merged
        lengths = {i: len(t) for t, i in a.tokenizer.get_vocab(with_added_tokens=False).items()}  # a letter for each byte
        self.a_bytes = np.zeros(max(lengths) + 1, np.int64)
        self.a_bytes[list(lengths)] = list(lengths.values())
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        text = lambda k, p: bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
        self.b_texts = [text(k, p) for k, p in enumerate(pieces)]
        self.b_bytes = np.array(list(map(len, self.b_texts)))
        most = max(len(self.a_bytes), len(self.b_bytes))
        # Ids as text with what follows them: the next id of the same side, the other side, or the next group.
        self.names = np.array([f"{k}{after}" for after in ",|;" for k in range(most)], object).reshape(3, most)

    def align(self, segments: list[str], named: bool) -> Links:
        """Links inside each segment; ``named`` asks for the groups as text, too."""
        raw = [s.encode() for s in segments]
        a_ids = [self.encode_a(s) for s in segments]
        b_ids = [ids[1:] for ids in self.b.encode(["a" + s for s in segments], num_threads=1)]  # "a" takes the added space
        whole = np.array([b"".join(map(self.b_texts.__getitem__, ids)) == r for ids, r in zip(b_ids, raw)], bool)
        if not whole.all():
            a_ids, b_ids = ([ids if ok else [] for ids, ok in zip(side, whole)] for side in (a_ids, b_ids))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
        ends_a, ends_b = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        first_a, first_b = (np.concatenate([[0], np.searchsorted(e, ends) + 1]) for e in (ends_a, ends_b))
        in_a, in_b = np.diff(first_a), np.diff(first_b)
        segment = np.repeat(np.arange(len(segments)), n_a)[first_a[:-1]]
        n_groups = np.bincount(segment, minlength=len(segments))

        wide = np.flatnonzero(in_a * in_b > WIDE_GROUP)
        slim = np.where(in_a * in_b > WIDE_GROUP, 0, in_a)
        left = _ranges(first_a[:-1], slim)
        sizes = np.repeat(in_b, slim)
        keys = [np.repeat(a[left], sizes) << B_BITS | b[_ranges(np.repeat(first_b[:-1], slim), sizes)]]
        owner, times = [np.repeat(np.repeat(segment, slim), sizes)], [np.ones(len(keys[0]), np.int64)]
        for g in wide:
            (x, nx), (y, ny) = (np.unique(ids[f[g] : f[g + 1]], return_counts=True) for ids, f in ((a, first_a), (b, first_b)))
            keys.append((x[:, None] << B_BITS | y).ravel())
            times.append(np.outer(nx, ny).ravel())
            owner.append(np.full(len(keys[-1]), segment[g]))
        keys, owner, times = map(np.concatenate, (keys, owner, times))
        if len(wide):
            order = np.argsort(owner, kind="stable")
            keys, owner, times = keys[order], owner[order], times[order]
        first = np.searchsorted(owner, np.arange(len(segments) + 1))

        texts: list[str] = []
        if named:
            after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            after_a[first_a[1:] - 1], after_b[first_b[1:] - 1] = 1, 2
            words = np.empty(len(a) + len(b), object)
            words[_ranges(first_a[:-1] + first_b[:-1], in_a)] = self.names[after_a, a]
            words[_ranges(first_a[1:] + first_b[:-1], in_b)] = self.names[after_b, b]
            words, cuts = words.tolist(), np.cumsum([0, *(n_a + n_b)]).tolist()
            texts = ["".join(words[x:y]) for x, y in zip(cuts, cuts[1:])]
        return Links(whole, n_a, n_b, n_groups, first, keys, times, texts)


def _aligner(a_file: str, b_file: str) -> Aligner:
    if (a_file, b_file) not in _aligners:
        _aligners[a_file, b_file] = Aligner(a_file, b_file)
    return _aligners[a_file, b_file]


class _Segments(dict):
    """Numbers of the segments that a task has met, given in the order of their coming."""

    def __missing__(self, segment: str) -> int:
        self.new.append(segment)
        self[segment] = number = len(self)
        return number

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], bool]:
        """Segment numbers of all texts in a row, how many each text has, new segments, and whether numbering began anew."""
        began = not self or len(self) > HELD_SEGMENTS
        if began:
            self.clear()
        self.new: list[str] = []
        cut = [SEGMENT.findall(" " + t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        return numbers, sizes, self.new, began


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _bucket(keys: np.ndarray) -> np.ndarray:
    """All pairs of an id of the first tokenizer fall into one bucket."""
    return (keys >> B_BITS) % BUCKETS


def count_links(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per task and bucket the linked pairs, and how many of the task's documents hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held, leaf = _aligner(a_file, b_file), _Segments(), TaskContext.get().partitionId()
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def emptied() -> pa.RecordBatch:
            keys, counts = _summed(*map(np.concatenate, zip(*kept)))
            kept.clear()
            order = np.argsort(_bucket(keys), kind="stable")
            keys, counts = keys[order].astype("<u4"), counts[order].astype("<i8")
            cuts = np.searchsorted(_bucket(keys), np.arange(BUCKETS + 1))
            rows = [(k, x, y) for k, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y]
            packed = [pa.array([v[x:y].tobytes() for _, x, y in rows], pa.binary()) for v in (keys, counts)]
            numbers = [pa.array([r[0] for r in rows], pa.int32()), pa.array([leaf] * len(rows), pa.int64())]
            return pa.record_batch([*numbers, *packed], names=["bucket", "leaf", "keys", "counts"])

        for batch in slices(batches, "text"):
            number, sizes, new, began = held.read(batch["text"].to_pylist())
            links = aligner.align(new, named=False)
            if began:
                whole, first, keys = links.whole, links.first, links.keys
            else:
                whole = np.concatenate([whole, links.whole])
                first = np.concatenate([first, links.first[1:] + first[-1]])
                keys = np.concatenate([keys, links.keys])
            text = np.repeat(np.arange(len(sizes)), sizes)
            broken = np.bincount(text, ~whole[number], len(sizes)) > 0
            once = np.unique((text << 32 | number)[~broken[text]])
            text, number = once >> 32, once & 0xFFFFFFFF
            n = np.diff(first)[number]
            pairs = np.unique(np.repeat(text, n) << 32 | keys[_ranges(first[number], n)]) & 0xFFFFFFFF
            kept.append(_summed(pairs, np.ones(len(pairs), np.int64)))
            if sum(len(k) for k, _ in kept) > HELD_PAIRS:
                yield emptied()
        if kept:
            yield emptied()

    return documents.select("text").mapInArrow(run, COUNTS)


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _one_row(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    named = {"bucket": table["bucket"][:1], "leaf": table["leaf"][:1]}
    return pa.table(named | {c: pa.array([v.tobytes()], pa.binary()) for c, v in columns.items()})


def _in_tree(table: DataFrame, merge, schema: str, leaves: int) -> DataFrame:
    """Merge the rows of each bucket, those of FAN_IN leaves at a time, until one is left."""
    while True:
        leaves = -(-leaves // FAN_IN)
        table = table.withColumn("leaf", F.floor(F.col("leaf") / FAN_IN)).groupBy("bucket", "leaf").applyInArrow(merge, schema)
        if leaves <= 1:
            return table


def pair_counts(counted: DataFrame) -> tuple[PairHash, DataFrame]:
    """A minimal perfect hash of all pairs in ``counted``, and per bucket the pairs and their document counts in its order.

    ``counted`` is a written table of :func:`count_links`.
    """
    leaves = 1 + (counted.agg(F.max("leaf")).head()[0] or 0)
    distinct = lambda t: _one_row(t, keys=np.unique(_joined(t, "keys", "<u4")))
    found = _in_tree(counted.select("bucket", "leaf", "keys"), distinct, "bucket int, leaf long, keys binary", leaves)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lengths, bits = zip(*(build_fields(np.frombuffer(keys, "<u4")) for keys in batch["keys"].to_pylist()))
            packed = pa.array([b.tobytes() for b in bits], pa.binary())
            yield pa.record_batch({"bucket": batch["bucket"], "lengths": pa.array(lengths, pa.list_(pa.int64())), "bits": packed})

    # About four bits a pair, and vocabularies bound the number of pairs.
    fields = {r.bucket: (r.lengths, np.frombuffer(r.bits, "<u8")) for r in found.mapInArrow(build, "bucket int, lengths array<long>, bits binary").collect()}
    hashed = PairHash.of([fields.get(k, ([], np.zeros(0, np.uint64))) for k in range(BUCKETS)])
    shared = counted.sparkSession.sparkContext.broadcast(tuple(hashed))

    def size(bucket: int) -> int:
        own = PairHash(*shared.value)
        return (own.first(bucket + 1) if bucket + 1 < BUCKETS else int(own.before[-1])) - own.first(bucket)

    def dense(table: pa.Table) -> pa.Table:
        """Pairs and counts at the places that the hash gives them."""
        own, bucket = PairHash(*shared.value), table["bucket"][0].as_py()
        pairs, counts = _joined(table, "keys", "<u4"), _joined(table, "counts", "<i8")
        at = own.index(pairs, np.full(len(pairs), bucket)) - own.first(bucket)
        keys, vector = np.zeros(size(bucket), "<u4"), np.zeros(size(bucket), "<i8")
        keys[at] = pairs
        np.add.at(vector, at, counts)
        return _one_row(table, keys=keys, counts=vector)

    def add(table: pa.Table) -> pa.Table:
        keys, counts = (_joined(table, c, k).reshape(table.num_rows, -1) for c, k in (("keys", "<u4"), ("counts", "<i8")))
        return _one_row(table, keys=keys.max(axis=0), counts=counts.sum(axis=0))

    first = counted.withColumn("leaf", F.floor(F.col("leaf") / FAN_IN)).groupBy("bucket", "leaf").applyInArrow(dense, COUNTS)
    return hashed, _in_tree(first, add, COUNTS, -(-leaves // FAN_IN))


def align_tokens(documents: DataFrame, a_file: str, b_file: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``doc_id``, counts of tokens, groups and links, ``n_best``, ``count_sum`` and ``groups`` (a digest) of every document.

    The first tokenizer gets a space before the text, as the second adds one. ``n_best`` counts links whose pair
    stands in as many documents as any pair of its first id; ``count_sum`` adds the document counts of all links.
    ``groups_sha256`` digests ``a1,a2|b1;a3|b2``, ids in order. Null and empty texts, and those that a tokenizer
    does not give back byte for byte, have no tokens: zeros and an empty digest. Repeated rows are documents of their own.
    Vocabularies may have up to 65,536 ids.
    """
    spark, tables = documents.sparkSession, Scratch(documents.sparkSession)
    counted = tables.write(count_links(documents, a_file, b_file), "link-counts")
    hashed, table = pair_counts(counted)
    table = tables.write(table, "pair-counts")
    tables.drop("link-counts")

    edges, parts = [hashed.first(k) for k in range(BUCKETS)] + [int(hashed.before[-1])], [0]
    for k in range(1, BUCKETS + 1):
        if edges[k] - edges[parts[-1]] > pairs_at_once and k - 1 > parts[-1]:
            parts.append(k - 1)
    parts.append(BUCKETS)
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in SUMS) + ", groups_sha256 string"
    result = documents.select("doc_id", "text")
    for turn, (low, high) in enumerate(zip(parts, parts[1:])):
        rows = table.where(F.col("bucket").between(low, high - 1)).orderBy("bucket").collect()
        keys = np.frombuffer(b"".join(r["keys"] for r in rows), "<u4")
        counts = np.frombuffer(b"".join(r["counts"] for r in rows), "<i8")
        most = np.zeros(1 << 32 - B_BITS, np.int64)
        np.maximum.at(most, keys >> B_BITS, counts)
        shared = spark.sparkContext.broadcast((tuple(hashed), edges[low], keys, counts, counts == most[keys >> B_BITS]))
        last = high == BUCKETS
        look_up = _look_up(a_file, b_file, shared, turn > 0, last)
        result = result.mapInArrow(look_up, schema if last else schema + ", text string")
        if not last:
            result = materialize(result, "aligned")
    return result


def _look_up(a_file: str, b_file: str, shared, again: bool, last: bool):
    """Align documents and add what the pairs in ``shared`` give; ``again`` adds to the sums of an earlier pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = _aligner(a_file, b_file), _Segments()
        fields, start, pairs, counts, best = shared.value
        hashed = PairHash(*fields)
        for batch in slices(batches, "text"):
            texts = batch["text"].to_pylist()
            number, sizes, new, began = held.read(texts)
            links = aligner.align(new, named=last)
            at = hashed.index(links.keys, _bucket(links.keys)) - start
            known = (at >= 0) & (at < len(pairs))
            at = np.where(known, at, 0)
            known &= pairs[at] == links.keys if len(pairs) else False
            times = np.where(known, links.times, 0)
            total = lambda each: np.add.reduceat(np.append(each, 0), links.first[:-1]) * (np.diff(links.first) > 0)
            of_best, of_counts = (times * best[at], times * counts[at]) if len(pairs) else (times, times)
            sums = total(links.times), total(of_best), total(of_counts)
            fresh = np.array([links.n_a, links.n_b, links.n_groups, *sums, ~links.whole], np.int64).reshape(7, -1)
            by_segment = fresh if began else np.hstack([by_segment, fresh])
            named = links.named if began else named + links.named
            ends = np.cumsum(sizes)
            running = np.hstack([np.zeros((7, 1), np.int64), np.cumsum(by_segment[:, number], axis=1)])
            by_text = running[:, ends] - running[:, ends - sizes]
            by_text = by_text * (by_text[6] == 0)
            columns = {"doc_id": batch["doc_id"]} | dict(zip(SUMS, by_text))
            if again:
                columns |= {c: columns[c] + np.asarray(batch[c]) for c in SUMS[-2:]}
            digests = []
            if last:
                cuts, number = [0, *ends.tolist()], number.tolist()
                for k, n in enumerate(by_text[0]):
                    groups = "".join(map(named.__getitem__, number[cuts[k] : cuts[k + 1]])) if n else ""
                    digests.append(hashlib.sha256(groups[:-1].encode()).hexdigest() if n else "")
            columns["groups_sha256"] = pa.array(digests if last else [None] * len(texts), pa.string())
            yield pa.record_batch(columns if last else columns | {"text": batch["text"]})

    return run

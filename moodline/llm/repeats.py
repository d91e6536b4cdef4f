"""Remove passages that an earlier document already has.

Non-overlapping blocks of words of every document are the anchors, and every
rolling window of the same size is looked up among them. A run of ``window``
words always holds one whole anchor, and the windows of a document that repeats
the run find it there, so a repeat is never missed. Only around anchors that were
found are full windows compared, which extends each hit to the whole repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodline.llm import hashed
from moodline.llm.tables import Scratch
from moodline.llm.words import hash_shingles, hash_words, slices, split_words

WINDOW_WORDS = 13


def _anchor_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """What anchors are compared by: the bucket and 31 bits of the hash. Full windows are compared later."""
    return hashed.bucket_of(hashes, buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFE)


def _anchor_hits(documents: DataFrame, block: int, buckets: int) -> DataFrame:
    """Answers for each document: the keys of its anchors that equal a rolling window of another one."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"])
            hashes, at = hash_shingles(hash_words(words), words.first, block)
            text = words.text[at]
            docs, keys = np.asarray(batch["doc_id"].fill_null(-1))[text], _anchor_keys(hashes, buckets)
            order, runs, several = hashed.equal_runs(keys, docs)
            own = (at - words.first[text]) % block == 0
            anchor = np.logical_or.reduceat(own[order], runs[:-1]) if len(at) else several
            first = order[runs[:-1]]
            # One entry of each key goes on, in the order of documents.
            sent = np.argsort(first)
            low = (keys[first[sent]] & np.uint64(0xFFFFFFFF)).astype("<u4") | anchor[sent].astype("<u4")
            yield hashed.deal(keys[first[sent]] >> np.uint64(32), docs[first[sent]], low)
            local = np.sort(order[np.repeat(several, np.diff(runs)) & own[order]])
            if len(local):
                yield hashed.deal(buckets + keys[local] % np.uint64(buckets), docs[local], keys[local].astype("<u8"))

    def meet(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket >= buckets:  # settled inside a task
            return hashed.answers(*hashed.dealt(table, "<u8"), buckets)
        docs, low = hashed.dealt(table, "<u4")
        order, runs, several = hashed.equal_runs(low >> 1, docs)
        found = order[np.repeat(several, np.diff(runs)) & (low[order] & 1 == 1)]
        return hashed.answers(docs[found], np.uint64(bucket) << np.uint64(32) | low[found] & np.uint64(0xFFFFFFFE), buckets)

    sent = documents.select("doc_id", "text").mapInArrow(look_up, hashed.SCHEMA)
    return sent.groupBy("bucket").applyInArrow(meet, hashed.SCHEMA)


def _windows_at_hits(documents: DataFrame, hits: DataFrame, window: int, block: int, buckets: int) -> DataFrame:
    """The hashes of all windows that hold an anchor found elsewhere, dealt to buckets."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"])
            word_hashes = hash_words(words)
            hashes, at = hash_shingles(word_hashes, words.first, block)
            anchor = (at - words.first[words.text[at]]) % block == 0
            at = at[anchor]
            hit = hashed.is_answer(words.text[at], _anchor_keys(hashes[anchor], buckets), batch["hashes"].to_pylist())
            before = np.zeros(len(word_hashes) + 1, np.int64)
            before[at[hit] + 1] = 1
            before = np.cumsum(before)
            hashes, at = hash_shingles(word_hashes, words.first, window)
            near = before[at + window - block + 1] > before[at]
            hashes, docs = hashes[near], np.asarray(batch["doc_id"])[words.text[at[near]]]
            order, runs, _ = hashed.equal_runs(hashes, docs)
            first = np.repeat(order[runs[:-1]], np.diff(runs))
            later = np.sort(order[docs[order] != docs[first]])
            first = np.sort(order[runs[:-1]])
            yield hashed.deal(hashed.bucket_of(hashes[first], buckets), docs[first], hashes[first].astype("<u8"))
            if len(later):
                yield hashed.deal(buckets + hashes[later] % np.uint64(buckets), docs[later], hashes[later].astype("<u8"))

    near = documents.select("doc_id", "text").join(hits, "doc_id")
    return near.mapInArrow(extend, hashed.SCHEMA)


def _repeated_windows(windows: DataFrame, buckets: int) -> DataFrame:
    """Answers for each document: the hashes of its windows that stand in a document with a smaller id."""

    def meet(table: pa.Table) -> pa.Table:
        docs, hashes = hashed.dealt(table, "<u8")
        if table["bucket"][0].as_py() < buckets:
            order, runs, _ = hashed.equal_runs(hashes, docs)
            later = order[docs[order] != docs[np.repeat(order[runs[:-1]], np.diff(runs))]]
            docs, hashes = docs[later], hashes[later]
        return hashed.answers(docs, hashes, buckets)

    return windows.groupBy("bucket").applyInArrow(meet, hashed.SCHEMA)


def _cut_words(text: bytes, start: np.ndarray, end: np.ndarray, stays: np.ndarray) -> bytes:
    """``text`` without the words that do not stay; of the white space before and after a cut, that with more line breaks stays."""
    if not stays.any():
        return b""
    out, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[True], stays, [True]])))
    for a, b in edges.reshape(-1, 2).tolist():
        before = text[end[a - 1] if a else 0 : start[a]]
        after = text[end[b - 1] : start[b] if b < len(start) else len(text)]
        between = before if not a else after if b == len(start) else max(before, after, key=lambda gap: gap.count(b"\n"))
        out += [text[at : start[a] - len(before)], between]
        at = end[b - 1] + len(after)
    return b"".join([*out, text[at:]])


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``documents`` with ``text, n_words, n_removed`` for every document.

    A word goes when a run of ``window`` words around it also stands in a document
    with a smaller ``doc_id``; runs are judged on the texts as they came. ``text``
    is the text as it came, line breaks and all, without the words that go; it is
    empty where no word stays of those it had. Null texts give an empty text. Rows
    with equal ``doc_id`` count as one document, so they take nothing from each other.
    """
    block = (window + 1) // 2
    buckets = hashed.bucket_count(documents)
    tables = Scratch(documents.sparkSession)
    hits = tables.write(hashed.by_document(_anchor_hits(documents, block, buckets)), "anchor-hits")
    # Written before they meet, so that the shuffled texts are gone by then.
    windows = tables.write(_windows_at_hits(documents, hits, window, block, buckets), "windows")
    tables.drop("anchor-hits")
    repeated = tables.write(hashed.by_document(_repeated_windows(windows, buckets)), "repeats")
    tables.drop("windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch["text"], "")
            words = split_words(texts)
            sizes, removed = np.diff(words.first), np.zeros(len(texts), np.int64)
            changed = np.flatnonzero(batch["hashes"].is_valid())
            if len(changed):
                hashes, at = hash_shingles(hash_words(words), words.first, window)
                at = at[hashed.is_answer(words.text[at], hashes, batch["hashes"].to_pylist())]
                edges = np.zeros(len(words.start) + window + 1, np.int64)
                edges[at] += 1
                edges[at + window] -= 1
                stays = np.cumsum(edges)[: len(words.start)] == 0
                begins = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
                texts = texts.to_pylist()
                for k in changed:
                    own = slice(words.first[k], words.first[k + 1])
                    removed[k] = np.count_nonzero(~stays[own])
                    if removed[k]:
                        start, end = words.start[own] - begins[k], words.end[own] - begins[k]
                        texts[k] = _cut_words(texts[k].encode(), start, end, stays[own]).decode()
                texts = pa.array(texts, pa.string())
            yield pa.record_batch(
                {c: batch[c] for c in keep}
                | {
                    "text": texts,
                    "n_words": pa.array(sizes, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                }
            )

    judged = documents.select(*dict.fromkeys(["doc_id", *keep, "text"]))
    judged = judged.join(repeated, "doc_id", "left")
    schema = documents.select(*keep).schema.add("text", "string").add("n_words", "long").add("n_removed", "long")
    return judged.mapInArrow(cut, schema)

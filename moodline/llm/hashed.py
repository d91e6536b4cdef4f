"""Bring equal hashes of documents together without a row for each hash.

Tasks pack the hashes of their documents into one row for each bucket of hash
values; a bucket then has every occurrence of its hashes. Within a task, equal
hashes of several documents are settled at once and only one goes on, so a hash
that a third of all documents share takes one entry a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 6 << 20
SCHEMA = "bucket long, docs binary, counts binary, hashes binary"


def bucket_count(documents: DataFrame) -> int:
    """Buckets for the words of ``documents``: one for each BUCKET_BYTES of text."""
    return 1 + (documents.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // BUCKET_BYTES


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins, and the number of rows."""
    n = len(columns[0])
    changed = np.zeros(max(n - 1, 0), bool)
    for c in columns:
        changed |= c[1:] != c[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [n]])[: n + 1 if n else 1]


def deal(bucket: np.ndarray, docs: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with the documents and hashes that belong there."""
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 1 << 16 else bucket, kind="stable")
    bucket, docs, hashes = bucket[order], docs[order], hashes[order]
    rows, runs = _runs(bucket), _runs(bucket, docs)
    owners, counts = docs[runs[:-1]].astype("<i8"), np.diff(runs).astype("<u4")
    at = np.searchsorted(runs, rows)
    pairs = list(zip(rows[:-1], rows[1:], at[:-1], at[1:]))
    return pa.record_batch(
        {
            "bucket": pa.array(bucket[rows[:-1]].astype(np.int64)),
            "docs": pa.array([owners[c:d].tobytes() for _, _, c, d in pairs], pa.binary()),
            "counts": pa.array([counts[c:d].tobytes() for _, _, c, d in pairs], pa.binary()),
            "hashes": pa.array([hashes[a:b].tobytes() for a, b, _, _ in pairs], pa.binary()),
        }
    )


def dealt(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The documents and hashes (of numpy type ``kind``) of all rows of one bucket."""
    docs, counts, hashes = (b"".join(table[c].to_pylist()) for c in ("docs", "counts", "hashes"))
    return np.repeat(np.frombuffer(docs, "<i8"), np.frombuffer(counts, "<u4")), np.frombuffer(hashes, kind)


def answers(docs: np.ndarray, hashes: np.ndarray, blocks: int) -> pa.Table:
    """The hashes that concern each document, packed into one row for each of ``blocks`` blocks of documents."""
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order].astype("<u8")
    home = docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return pa.Table.from_batches([deal(bucket_of(home, blocks), docs, hashes)])


def equal_runs(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash, then document; where each run of one hash begins; and whether it has several documents."""
    order = np.lexsort((docs, hashes))
    runs = _runs(hashes[order])
    several = docs[order][runs[:-1]] != docs[order][runs[1:] - 1]
    return order, runs, several


def by_document(found: DataFrame) -> DataFrame:
    """``doc_id, hashes``: all answers of a document in one row; their number is bounded by its words."""

    def unpack(table: pa.Table) -> pa.Table:
        docs, hashes = dealt(table, "<u8")
        order = np.argsort(docs, kind="stable")
        docs, hashes = docs[order], hashes[order]
        runs = _runs(docs)
        packed = [hashes[a:b].tobytes() for a, b in zip(runs, runs[1:])]
        return pa.table({"doc_id": pa.array(docs[runs[:-1]], pa.int64()), "hashes": pa.array(packed, pa.binary())})

    return found.groupBy("bucket").applyInArrow(unpack, "doc_id long, hashes binary")


def is_answer(texts: np.ndarray, hashes: np.ndarray, answered: list[bytes | None]) -> np.ndarray:
    """Which hashes, each of the text numbered ``texts``, are among the answers of that text."""
    own = [np.frombuffer(a or b"", "<u8") for a in answered]
    marks = np.arange(len(own), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    asked = hashes ^ marks[texts]
    known = [a ^ marks[k] for k, a in enumerate(own) if len(a)]
    return np.isin(asked, np.concatenate(known)) if known else np.zeros(len(hashes), bool)

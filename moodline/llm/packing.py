"""Pack documents into token sequences of a fixed length with little padding.

The packing is planned on counts: how many pieces there are of each length.
Pieces longer than a third of a sequence are paired, the longest with the
longest that still fits; shorter ones fill the tightest gaps that are left.
The plan has a bounded size for any corpus, and each piece finds its place in
it by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.tables import materialize
from moodline.llm.tokens import encoded

NUMBERED_TOGETHER = 50_000


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every document and cut longer ones into pieces of ``capacity`` tokens, of which the first may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in encoded(batches, tokenizer, end_id):
            rows = []
            for doc_id, ids in zip(doc_ids, texts):
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


class Bins(NamedTuple):
    """Equal bins: how many, and the piece lengths in each."""

    count: int
    lengths: tuple[int, ...]


def plan_bins(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Bins for ``counts[length]`` pieces of each length, all from 1 to ``capacity``."""
    left = dict(counts)
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    by_gap: dict[int, list[Bins]] = {}

    def add(count: int, lengths: tuple[int, ...]) -> None:
        if count:
            by_gap.setdefault(capacity - sum(lengths), []).append(Bins(count, lengths))

    for length in large:
        for other in large:
            if other <= length and length + other <= capacity and left[length] and left[other]:
                pairs = left[length] // 2 if other == length else min(left[length], left[other])
                left[length] -= pairs
                left[other] -= pairs
                add(pairs, (length, other))
        add(left[length], (length,))
        left[length] = 0
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[length]
        while todo:
            gap = min((g for g in by_gap if g >= length), default=None)
            if gap is None:
                add(-(-todo // (capacity // length)), ())
                continue
            bins = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap]
            each = min(gap // length, todo)
            filled = min(bins.count, todo // each)
            add(filled, bins.lengths + (length,) * each)
            add(bins.count - filled, bins.lengths)
            todo -= filled * each
    return [b for group in by_gap.values() for b in group if b.lengths]


def place(plan: list[Bins]) -> np.ndarray:
    """Rows ``length, first number, sequence of that number, offset``, sorted: where the pieces of each length go."""
    rows, used, sequence = [], {}, 0
    for count, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """All pieces with ``sequence_id`` and ``offset``.

    Null and empty texts take one token, the end id. Repeated rows are packed
    as often as they come. An empty table gives no pieces.
    """
    pieces = materialize(cut_pieces(documents, tokenizer, end_id, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row a length
    slots = place(plan_bins(counts, capacity))
    keys = slots[:, 0] << 44 | slots[:, 1]

    # Number the pieces of each length: first inside parts, so that a common length is spread, then across them.
    parts = max(1, sum(counts.values()) // NUMBERED_TOGETHER)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("number", inside).join(firsts, ["length", "part"])

    columns = pieces.columns

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = np.asarray(batch["length"]), np.asarray(batch["number"])
            slot = slots[np.searchsorted(keys, length << 44 | number, "right") - 1]
            named = {c: batch[c] for c in columns}
            yield pa.record_batch(named | {"sequence_id": slot[:, 2] + number - slot[:, 1], "offset": slot[:, 3]})

    numbered = numbered.select(*columns, (F.col("first") + F.col("number")).alias("number"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(look_up, schema)

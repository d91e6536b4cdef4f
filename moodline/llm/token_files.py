"""Token ids of a corpus in files of bit-packed blocks, in document order.

Each row of the files is one block: some whole documents in a row, every id in
the least bits that the vocabulary needs. ``offsets`` has the place of each
document in its block, so one document can be read without the others, and a
whole block unpacks with a few numpy calls. ``shard`` and ``before`` (ids in
the shard before the block) give every id its place in the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.llm.blocks import block_of
from moodline.llm.tokens import encoded, encoder

BLOCK_IDS = 1 << 18
# Ids of these widths are packed as they stand in memory.
WHOLE_BYTES = {8: "u1", 16: "<u2", 32: "<u4"}
SCHEMA = "shard int, before long, bits int, doc_ids array<long>, offsets array<long>, data binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, least significant first."""
    if bits in WHOLE_BYTES:
        return ids.astype(WHOLE_BYTES[bits]).tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, without unpacking those before them."""
    if bits in WHOLE_BYTES:
        return np.frombuffer(data, WHOLE_BYTES[bits])[start:stop].astype("<u4")
    low = start * bits // 8
    flat = np.unpackbits(np.frombuffer(data, np.uint8)[low : -(-stop * bits // 8)], bitorder="little")
    skip = start * bits - 8 * low
    each = np.zeros((stop - start, 32), np.uint8)
    each[:, :bits] = flat[skip : skip + (stop - start) * bits].reshape(-1, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every document (null text: only ``end_id``) and write ``folder`` in ascending ``doc_id`` order.

    Texts are encoded where they are read; only packed ids are shuffled. Equal
    ``doc_id`` values stand side by side. An empty table gives files without rows.
    """
    bits = max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id).bit_length()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoded(batches, tokenizer, end_id):
            packed = [pack(np.frombuffer(i, "<u4"), bits) for i in ids]
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "n": [len(i) // 4 for i in ids], "data": packed})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, held, doc_ids = None, 0, [], []

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, held)]).tolist()
            row = (shard, before, bits, doc_ids, offsets, pack(np.concatenate(held), bits))
            types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=SCHEMA.replace(",", "").split()[::2])

        size = 0
        for batch in batches:
            for s, doc_id, n, data in zip(*(batch[c].to_pylist() for c in ("shard", "doc_id", "n", "data"))):
                if held and (s != shard or size >= BLOCK_IDS):
                    yield block()
                    before, held, doc_ids, size = before + size, [], [], 0
                if s != shard:
                    shard, before = s, 0
                held.append(unpack(data, bits, 0, n))
                doc_ids.append(doc_id)
                size += n
        if held:
            yield block()

    texts = documents.select("doc_id", "text")
    packed = texts.mapInArrow(encode, "doc_id long, n long, data binary").withColumn("shard", block_of(texts, "doc_id"))
    ordered = packed.repartition("shard").sortWithinPartitions("shard", "doc_id")
    ordered.mapInArrow(blocks, SCHEMA).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids_crc32``."""
    files = spark.read.schema(SCHEMA).parquet(folder)
    sizes = files.groupBy("shard").agg(F.sum(F.element_at("offsets", -1)).alias("size"))
    # One row for each shard, and the number of shards is bounded.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.array(row["offsets"])
                ids = unpack(row["data"], row["bits"], 0, at[-1]).astype("<u4")
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": at[:-1] + row["before"] + row["shard_start"],
                        "n_tokens": np.diff(at),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    placed = files.join(F.broadcast(starts), "shard")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

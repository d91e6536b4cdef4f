"""Word-level BPE encoding and decoding with a segment tree over adjacent pair ranks.

All new words of a batch are merged together: each word has a tree whose leaves
are the ranks of its adjacent symbol pairs, so the root names the leftmost pair
of the lowest rank. A merge changes three leaves and the nodes above them, and a
word is done when its root holds no rank. Text is normalized and split by the
rules in the tokenizer file.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from moodline.llm.tokens import BYTE_LETTERS, RECENT_PIECES
from moodline.llm.words import slices

NO_PAIR = np.int64(2**62)
TREE_CELLS = 1 << 20
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
_codecs: dict[str, "WordBpe"] = {}


class WordBpe:
    """The vocabulary and merges of one tokenizer file, and the ids of recent space-separated pieces."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        vocabulary = spec["model"]["vocab"]
        self.ids = vocabulary | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.word_end = spec["model"]["end_of_word_suffix"]
        self.names = np.empty(max(self.ids.values()) + 1, object)
        self.names[list(self.ids.values())] = list(self.ids)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged_ids = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree leaves of symbol pairs: rank first, then position; NO_PAIR where nothing merges."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (left >= 0) & (right >= 0) & (self.pair_keys[found] == keys)
        return np.where(known, self.pair_ranks[found] * width + at, NO_PAIR)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of ``symbols`` (a power of two wide, -1 behind each word) until no pair is left."""
        rows, width = symbols.shape
        sym = np.full((rows, width + 1), -1, np.int64)
        sym[:, :width] = symbols
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        after[:, width] = width
        before = np.tile(np.arange(-1, width), (rows, 1))
        before[:, 0] = width
        tree = np.full((rows, 2 * width), NO_PAIR)
        tree[:, width:] = self._ranks(sym[:, :-1], sym[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row):
            root = tree[row, 1]
            at = root % width
            gone = after[row, at]
            then, prior = after[row, gone], before[row, at]
            sym[row, at], sym[row, gone] = self.merged_ids[root // width], -1
            after[row, at] = then
            linked = then < width
            before[row[linked], then[linked]] = at[linked]
            tree[row, width + at] = self._ranks(sym[row, at], sym[row, then], at, width)
            tree[row, width + gone] = NO_PAIR
            led = prior < width
            tree[row[led], width + prior[led]] = self._ranks(sym[row, prior], sym[row, at], prior, width)[led]
            nodes = [(width + at) // 2, (width + gone) // 2, (width + np.where(led, prior, at)) // 2]
            for _ in range(width.bit_length() - 1):
                for k, node in enumerate(nodes):
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                    nodes[k] = node // 2
            row = row[tree[row, 1] < NO_PAIR]
        return sym[:, :width]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words written in the byte alphabet."""
        out: dict[str, bytes] = {}
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        for width, same in by_width.items():
            step = max(1, TREE_CELLS // width)
            for part in (same[k : k + step] for k in range(0, len(same), step)):
                sizes = np.array([len(w) for w in part])
                symbols = np.full((len(part), width), -1, np.int64)
                letters = [self.ids[c] for w in part for c in w[:-1]]
                inside = np.arange(width) < (sizes - 1)[:, None]
                symbols[inside] = letters
                symbols[np.arange(len(part)), sizes - 1] = [self.ids[w[-1] + self.word_end] for w in part]
                merged = self._merge(symbols)
                ids, ends = merged[merged >= 0].astype("<u4").tobytes(), np.cumsum((merged >= 0).sum(1)) * 4
                out.update((w, ids[a:b]) for w, a, b in zip(part, [0, *ends], ends))
        return out

    def _words(self, piece: str) -> list[str]:
        if piece.isascii():
            return [w.translate(BYTE_LETTERS) for w in ASCII_WORD.findall(piece.lower())]
        return [w for w, _ in self.split(self.normalize(piece))]

    def _learn(self, pieces: set[str]) -> None:
        """Add pieces that are not held yet."""
        split: dict[str, list[str]] = {}
        for piece in pieces:
            if (ids := self.older.get(piece)) is not None:
                self.recent[piece] = ids
            elif "<" in piece:
                parts = self.special_pattern.split(piece)
                split[piece] = [w for p in parts for w in ([p] if p in self.special else self._words(p))]
            else:
                split[piece] = self._words(piece)
        ids = self.encode_words({w for words in split.values() for w in words if w not in self.special}) | self.special
        self.recent.update((piece, b"".join([ids[w] for w in words])) for piece, words in split.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [t.split(" ") for t in texts]
        if len(self.recent) > RECENT_PIECES:
            self.older, self.recent = self.recent, {}
        self._learn({p for row in pieces for p in row if p not in self.recent})
        return [b"".join(map(self.recent.__getitem__, row)) for row in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of ids: token names joined by spaces, special ones kept, as a file without a decoder asks."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


def codec(path: str) -> WordBpe:
    """The worker's codec for a tokenizer file, loaded once per process."""
    if path not in _codecs:
        _codecs[path] = WordBpe(path)
    return _codecs[path]


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of each whole text; null and empty texts have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = codec(path).encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``text`` from the rows of :func:`encode_documents`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            texts = [codec(path).decode(i) for i in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """Encode and decode every document in one pass; returns the token count and a digest of ids and decoded text.

    Repeated rows give repeated rows; a null ``doc_id`` stays null.
    """
    sha = lambda data: hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for batch in slices(batches, "text"):
            ids = bpe.encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids_sha256": pa.array(map(sha, ids), pa.string()),
                    "decoded_sha256": pa.array([sha(bpe.decode(i).encode()) for i in ids], pa.string()),
                }
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)

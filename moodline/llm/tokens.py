"""Byte-level BPE ids of whole texts, encoded once per distinct space-separated piece.

The tokenizer never merges across a space that stands between two other
characters, so the ids of a text are the ids of its pieces in a row, each piece
taken with the space before it. Workers keep the ids of recent pieces. New
pieces go through tiktoken, loaded with the vocabulary of the tokenizer file:
it gives the ids of the tokenizers library in a third of the time. Texts that
hold special tokens or runs of white space go through the tokenizers library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from moodline.llm.words import slices

RECENT_PIECES = 500_000
# How byte-level BPE of this family splits text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# One printable letter for each byte: itself where it prints in Latin-1, else the next free one from 256 on.
_PRINTS = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(b) for b in _PRINTS} | dict(zip(sorted(set(range(256)) - set(_PRINTS)), map(chr, range(256, 512))))
_encoders: dict[str, "PieceEncoder"] = {}


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Irregular(Exception):
    """A piece that is empty or has white space at an end: the text has to be encoded as a whole."""


class PieceEncoder(dict):
    """Piece -> ids of the space before it and the piece, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = {letter: b for b, letter in BYTE_LETTERS.items()}
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in self.special}
        self.merged = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.pop(piece, None)
        if ids is None:
            if not piece or piece[0].isspace() or piece[-1].isspace():
                raise _Irregular
            ids = np.array(self.merged(" " + piece), "<u4").tobytes()
        if len(self) >= RECENT_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or first[-1].isspace() or any(s in text for s in self.special):
            return self.whole(text)
        try:
            return np.array(self.merged(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))
        except _Irregular:
            return self.whole(text)


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """``doc_id`` values and ids (with ``end_id`` after each document) of batches of ``doc_id, text``; null text is empty."""
    encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
    for batch in slices(batches, "text"):
        yield batch["doc_id"].to_pylist(), [encode(t or "") + end for t in batch["text"].to_pylist()]

"""Language of whole texts, word by word.

A word's script narrows its candidate languages to those seen in that script.
Scores of its letter sequences rate the candidates, and a Viterbi pass with a
penalty for switching labels spans of mixed-language text. A text gets the
language of most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.llm.words import Words, slices, split_words

TRAINING_DOCUMENTS = 20_000
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"
GRAM_BITS = 16
GRAM_BYTES = (2, 4)
# Text that is labelled at a time and, within it, scored at a time: every byte has a score for each language.
LABEL_BYTES = 4 << 20
SCORE_BYTES = 1 << 18
LETTER = regex.compile(r"\p{L}")
# First code points of blocks by script: everything from one bound to the next is one script.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul": 0x1100, "other": 0x1200,
    "latin extended": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400,
    "hangul syllables": 0xAC00, "later": 0xD7B0,
}


class Model(NamedTuple):
    """``grams``: score of each hashed byte sequence, by length, for each language; ``scripts``: languages seen in each script."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def _words_and_grams(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of lower-cased texts, each text ending with a space, and the hashes of the byte sequences at every byte."""
    texts = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    words = split_words(pc.utf8_lower(texts))
    data = np.concatenate([np.full(1, 0x20, np.uint8), words.data, np.full(4, 0x20, np.uint8)])
    data[data < 0x20] = 0x20
    size = len(words.data) + 1
    grams = np.empty((len(GRAM_BYTES), size), np.uint32)
    for k, n in enumerate(GRAM_BYTES):
        value = np.zeros(size, np.uint32)
        for i in range(n):
            value |= data[i : i + size].astype(np.uint32) << np.uint32(8 * i)
        grams[k] = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    return words, grams


def _scripts(words: Words) -> np.ndarray:
    """The script of each word: that of its first character outside ASCII, else Latin."""
    lead = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.int64)
    at = np.flatnonzero(lead[:-3] >= 0xC2)
    owner = np.searchsorted(words.start, at, "right") - 1
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(at)]
    at, owner = at[first], owner[first]
    one, two, three = lead[at], lead[at + 1] & 0x3F, lead[at + 2] & 0x3F
    code = np.where(one < 0xE0, (one & 0x1F) << 6 | two, np.where(one < 0xF0, (one & 0x0F) << 12 | two << 6 | three, 0x10000))
    scripts = np.zeros(len(words.start), np.int64)
    scripts[owner] = np.searchsorted(list(SCRIPTS.values()), code, "right") - 1
    return scripts


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from ``doc_id, text, lang`` rows.

    Of more than ``most`` rows, each language gives about an equal part of ``most``,
    chosen by a hash of ``doc_id``; languages with fewer rows give all of them.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    languages, total = sorted(counts), sum(counts.values())
    if total > most:
        share = max(1, most // len(languages))
        rows = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
        labelled = labelled.where((rows <= share) | (F.pmod(F.xxhash64("doc_id"), rows) < share))
    shape = (len(languages), len(GRAM_BYTES), 1 << GRAM_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, scripts = np.zeros(shape, np.int64), np.zeros((len(languages), len(SCRIPTS)), np.int64)
        for batch in slices(batches, "text"):
            langs = np.array(batch["lang"].to_pylist())
            for k, language in enumerate(languages):
                if len(own := np.flatnonzero(langs == language)):
                    words, found = _words_and_grams(batch["text"].take(pa.array(own)))
                    for i, row in enumerate(found):
                        grams[k, i] += np.bincount(row, minlength=shape[2])
                    scripts[k] += np.bincount(_scripts(words), minlength=len(SCRIPTS))
        for k in range(len(languages)):
            if scripts[k].any():
                yield pa.record_batch({"k": [k], "grams": [grams[k].tobytes()], "scripts": [scripts[k].tobytes()]})

    # Counts of a few tables of fixed size, one for each language and task over the bounded sample.
    sample = labelled.select("lang", "text").coalesce(16)
    grams, scripts = np.zeros(shape), np.zeros((len(languages), len(SCRIPTS)))
    for row in sample.mapInArrow(count, "k long, grams binary, scripts binary").toLocalIterator():
        grams[row["k"]] += np.frombuffer(row["grams"], np.int64).reshape(shape[1:])
        scripts[row["k"]] += np.frombuffer(row["scripts"], np.int64)
    chance = np.log((grams + 0.5) / (grams + 0.5).sum(axis=2, keepdims=True))
    # A script belongs to a language that uses it in at least one of a thousand words.
    seen = (scripts > 0) & (scripts >= 0.001 * scripts.sum(axis=1, keepdims=True))
    if len(languages):
        chance -= chance.mean(axis=0)
    return Model(languages, chance.transpose(1, 2, 0).astype(np.float32).copy(), seen.T)


def _word_scores(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word the score of each language and its length; and the first word of each text."""
    words, grams = _words_and_grams(texts)
    if not len(words.start):
        return np.zeros((0, len(model.languages)), np.float32), words.start, words.first
    at_byte = sum(model.grams[k][row] for k, row in enumerate(grams))
    scores = np.add.reduceat(at_byte, words.start, axis=0)
    allowed = model.scripts[_scripts(words)]
    scores -= np.where(allowed | ~allowed.any(axis=1, keepdims=True), 0, np.float32(2 * SWITCH_PENALTY))
    return scores, words.end - words.start, words.first


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, where every change of language inside a text costs ``penalty``."""
    labels = np.zeros(len(scores), np.int64)
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    if not len(scores):
        return labels
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")  # texts with more than t words
    stays = np.ones(scores.shape, bool)
    best = np.zeros(len(scores), np.int64)  # the best language so far, at each word
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at = begin[:n] + t
        if t:
            switched = value[:n].max(axis=1, keepdims=True) - np.float32(penalty)
            stays[at] = value[:n] >= switched
            np.maximum(value[:n], switched, out=value[:n])
        value[:n] += scores[at]
        best[at] = value[:n].argmax(axis=1)
    last = begin + sizes - 1
    state = best[np.maximum(last, 0)]
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        ends = sizes[:n] == t + 1
        state[:n][ends] = best[at[ends]]
        labels[at] = state[:n]
        if t:
            moved = ~stays[at, state[:n]]
            state[:n][moved] = best[at[moved] - 1]
    return labels


def _spans(labels: np.ndarray, languages: list[str]) -> list[dict]:
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return [{"first_word": a, "n_words": b - a, "lang": languages[labels[a]]} for a, b in zip(cuts, cuts[1:]) if b > a]


def identify(documents: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``documents`` with ``lang_pred, score, spans`` for every row; only ``text`` decides.

    ``lang_pred`` is ``und`` for texts that are null or have no letter, and for all
    texts if the model has learned no language. ``score`` is the share of the
    text's word bytes in spans of that language, 0 for ``und``. ``spans`` lists
    runs of words in one language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", LABEL_BYTES):
            texts = batch["text"].to_pylist()
            if model.languages:
                parts = [_word_scores(s["text"], model) for s in slices(iter([batch]), "text", SCORE_BYTES)]
                scores, sizes = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
                counts = np.concatenate([np.diff(p[2]) for p in parts])
                first = np.concatenate([[0], np.cumsum(counts)])
                labels = label_words(scores, first)
                owner = np.repeat(np.arange(len(texts)), counts)
                weight = np.bincount(owner * len(model.languages) + labels, sizes, len(texts) * len(model.languages))
                weight = weight.reshape(len(texts), -1)
                chosen, share = weight.argmax(axis=1), weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1)
            names, shares, spans = [], [], []
            for k, text in enumerate(texts):
                known = bool(model.languages and text and LETTER.search(text))
                names.append(model.languages[chosen[k]] if known else UNDETERMINED)
                shares.append(float(share[k]) if known else 0.0)
                spans.append(_spans(labels[first[k] : first[k + 1]], model.languages) if known else [])
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))
            found = {"lang_pred": pa.array(names, pa.string()), "score": pa.array(shares, pa.float64()), "spans": pa.array(spans, kind)}
            yield pa.record_batch({c: batch[c] for c in keep} | found)

    schema = documents.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    span = T.StructType().add("first_word", "integer").add("n_words", "integer").add("lang", "string")
    schema = schema.add("spans", T.ArrayType(span))
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def held_out(documents: DataFrame) -> DataFrame:
    """``documents`` with ``held_out``: a third of the ids, on which nothing is learned."""
    return documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)


def train_on_documents(documents: DataFrame) -> Model:
    """Learn from the labelled documents that are not held out."""
    labelled = documents.select("doc_id", "text", "lang")
    return train(held_out(labelled).where("not coalesce(held_out, false)"))


def identify_held_out(documents: DataFrame) -> DataFrame:
    """Learn from two thirds of ``documents`` and predict all: ``doc_id, held_out, lang_pred, score, spans``."""
    found = held_out(identify(documents, train_on_documents(documents)))
    return found.select("doc_id", "held_out", "lang_pred", "score", "spans")

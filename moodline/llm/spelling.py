"""Spelling variants of words, found by k-d trees over letter counts.

Two words that differ by one inserted, deleted or replaced letter have letter
counts that differ by one more letter, one less, or one of each. So their count
vectors are close, and a k-d tree finds them by pruning boxes that are too far
away. The upper part of the tree of each word length deals words into cells of
bounded size; inside a cell a tree of its own names the words whose letters
fit, and their order decides. Words are looked up among those of their own
length and of the next.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.tables import Scratch
from moodline.llm.words import slices

LEAST_LENGTH = 7
LEAST_COUNT = 2
FORM_RATIO = 10
CELL_WORDS = 1 << 14
# Words from which the borders of cells are drawn; every word is compared whatever the borders.
BORDER_SAMPLE = 1 << 16
LEAF_WORDS = 8
HELD_WORDS = 1 << 18
PAIRS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 14
HOME, GUEST, SHORTER = 0, 1, 2
_PLAIN, _LATIN = ord("a"), 0xC0
_AXES = 26 + 64
_AXIS = np.zeros(256, np.int64)
_AXIS[_PLAIN : _PLAIN + 26] = np.arange(26)
_AXIS[_LATIN:] = np.arange(26, _AXES)
_LOW_BITS = np.uint64(0x0101010101010101)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter stands in each word: one row a word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), list(map(len, words)))
    return np.bincount(row * _AXES + _AXIS[letters], minlength=len(words) * _AXES).reshape(-1, _AXES).astype(np.int32)


class LetterTree:
    """K-d tree over letter counts. Leaf ``k`` holds the rows ``order[first[k]:first[k + 1]]``."""

    def __init__(self, counts: np.ndarray, leaf_rows: int):
        nodes: list[list[int]] = [[]]  # axis, cut, lowest and highest count on that axis, left node, right node
        held: list[np.ndarray] = []
        todo = [(0, np.arange(len(counts)), {})]
        while todo:
            node, rows, box = todo.pop()
            own = counts[rows]
            spread = own.var(axis=0) if len(rows) > leaf_rows else np.zeros(1)
            axis = int(spread.argmax())
            if not spread[axis]:
                nodes[node] = [-1, len(held), 0, 0, 0, 0]
                held.append(rows)
                continue
            values = own[:, axis]
            low, high = box.get(axis, (0, 1 << 30))
            middle = int(np.median(values))
            cut = min((c for c in (middle - 1, middle) if values.min() <= c < values.max()), key=lambda c: abs(np.mean(values <= c) - 0.5))
            nodes[node] = [axis, cut, low, high, len(nodes), len(nodes) + 1]
            nodes += [[], []]
            todo.append((len(nodes) - 2, rows[values <= cut], box | {axis: (low, cut)}))
            todo.append((len(nodes) - 1, rows[values > cut], box | {axis: (cut + 1, high)}))
        self.nodes = np.array(nodes, np.int64).T
        self.order = np.concatenate(held)
        self.first = np.cumsum([0, *map(len, held)])

    def search(self, counts: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``counts`` and leaves that can hold words with at most ``more`` letters more and ``less`` fewer."""
        axes, cuts, lows, highs, lefts, rights = self.nodes
        row, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        up, down = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        found = []
        while len(row):
            ended = axes[node] < 0
            found.append((row[ended], cuts[node[ended]]))
            row, node, up, down = row[~ended], node[~ended], up[~ended], down[~ended]
            n, cut = counts[row, axes[node]], cuts[node]
            fewer = down + np.maximum(n - cut, 0) - np.maximum(n - highs[node], 0)
            further = up + np.maximum(cut + 1 - n, 0) - np.maximum(lows[node] - n, 0)
            a, b = fewer <= less, further <= more
            row, node = np.concatenate([row[a], row[b]]), np.concatenate([lefts[node[a]], rights[node[b]]])
            up, down = np.concatenate([up[a], further[b]]), np.concatenate([fewer[a], down[b]])
        return tuple(map(np.concatenate, zip(*found))) if found else (row, row)


def _letters(words: list[str], width: int) -> np.ndarray:
    """Words as rows of bytes, filled up with zeros to a multiple of eight."""
    width = -(-width // 8) * 8
    return np.frombuffer(b"".join(w.encode("latin-1").ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of equal length differ in exactly one byte."""
    changed = np.zeros(len(a), np.int64)
    for x, y in zip(a.view(np.uint64).T, b.view(np.uint64).T):
        bits = x ^ y
        for step in (4, 2, 1):
            bits = bits | bits >> np.uint64(step)
        changed += np.bitwise_count(bits & _LOW_BITS)
    return changed == 1


def _one_inserted(short: np.ndarray, long: np.ndarray, length: int) -> np.ndarray:
    """Whether rows of ``long``, of ``length`` bytes, are those of ``short`` with one byte more."""
    short, long = short[:, : length - 1], long[:, :length]
    stop = np.ones((len(short), 1), bool)
    ahead = np.argmax(np.hstack([short != long[:, :-1], stop]), axis=1)
    behind = np.argmax(np.hstack([(short != long[:, 1:])[:, ::-1], stop]), axis=1)
    return ahead + behind >= length - 1


def near_in_cell(homes: list[str], others: list[str], roles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one edit: rows of ``others`` and of ``homes``. ``others`` are homes again, guests of their length, or shorter by one."""
    length = len(homes[0])
    tree = LetterTree(letter_counts(homes), LEAF_WORDS)
    letters, sizes = _letters(homes, length), np.diff(tree.first)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for kind in (False, True):
        chosen = np.flatnonzero((roles == SHORTER) == kind)
        for start in range(0, len(chosen), WORDS_AT_ONCE):
            part = chosen[start : start + WORDS_AT_ONCE]
            words = [others[k] for k in part]
            own = _letters(words, length)
            row, leaf = tree.search(letter_counts(words), 1, 0 if kind else 1)
            ends = np.cumsum(sizes[leaf])
            cuts = [0, *(np.flatnonzero(np.diff(ends // PAIRS_AT_ONCE)) + 1), len(row)]
            for a, b in zip(cuts, cuts[1:]):
                n = sizes[leaf[a:b]]
                x = np.repeat(row[a:b], n)
                y = tree.order[np.repeat(tree.first[leaf[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                near = _one_inserted(own[x], letters[y], length) if kind else _one_replaced(own[x], letters[y])
                found.append((part[x[near]], y[near]))
    return tuple(map(np.concatenate, zip(*found)))


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, n``: runs of Latin letters with ``least_length`` or more, A-Z folded, over all whole texts. Null has none."""
    pattern = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % least_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def emptied() -> pa.RecordBatch:
            batch = pa.record_batch({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return batch

        for batch in slices(batches, "text"):
            for text in batch["text"].drop_null().to_pylist():
                held.update(pattern.findall(text.encode().lower().decode()))  # bytes fold A-Z only
            if len(held) > HELD_WORDS:
                yield emptied()
        yield emptied()

    return documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for each pair of ``words`` (``word, n``; distinct) that one edit apart, in both directions."""
    total = words.count()
    sample = [r.word for r in words.select("word").orderBy(F.xxhash64("word")).limit(BORDER_SAMPLE).collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    leaf = max(1, CELL_WORDS * len(sample) // max(total, 1))
    trees = {length: LetterTree(letter_counts(own), leaf) for length, own in by_length.items()}
    cells = sum(len(tree.first) - 1 for tree in trees.values())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lengths = batch["word"].to_pylist(), np.fromiter(map(len, batch["word"].to_pylist()), np.int64, batch.num_rows)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts, parts = letter_counts([words[k] for k in rows]), []
                if length in trees:
                    _, home = np.array(sorted(zip(*trees[length].search(counts, 0, 0)))).T
                    row, cell = trees[length].search(counts, 1, 1)
                    later = cell > home[row]  # the other way round, the pair is found in that word's cell
                    parts += [(np.arange(len(rows)), home, HOME, length), (row[later], cell[later], GUEST, length)]
                else:
                    parts.append((np.arange(len(rows)), np.zeros(len(rows), np.int64), HOME, length))
                if length + 1 in trees:
                    parts.append((*trees[length + 1].search(counts, 1, 0), SHORTER, length + 1))
                else:
                    parts.append((np.arange(len(rows)), np.zeros(len(rows), np.int64), SHORTER, length + 1))
                for row, cell, role, of in parts:
                    dealt = batch.take(pa.array(rows[row]))
                    same = [pa.array(np.full(len(row), v), pa.int32()) for v in (of, role)]
                    yield pa.record_batch({"length": same[0], "cell": pa.array(cell, pa.int64()), "role": same[1], "word": dealt["word"], "n": dealt["n"]})

    def meet(table: pa.Table) -> pa.Table:
        roles = np.asarray(table["role"])
        words, homes = table["word"].to_pylist(), np.flatnonzero(roles == HOME)
        x, y = near_in_cell([words[k] for k in homes], words, roles) if len(homes) else (homes, homes)
        y = homes[y]
        once = (roles[x] != HOME) | (x < y)
        x, y = x[once], y[once]
        one, other = table.take(pa.array(np.concatenate([x, y]))), table.take(pa.array(np.concatenate([y, x])))
        return pa.table({"word": one["word"], "near": other["word"], "near_n": other["n"]})

    dealt = words.select("word", "n").mapInArrow(deal, "length int, cell long, role int, word string, n long")
    # The work of a cell is in comparing, not in bytes, so the number of tasks follows the cells.
    dealt = dealt.repartition(max(1, cells), "length", "cell")
    return dealt.groupBy("length", "cell").applyInArrow(meet, "word string, near string, near_n long")


def spelling_groups(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that stands ``least_count`` times or more in ``documents``.

    ``form`` is the most frequent word one edit away (of equal ones the first in code-point order), if it is
    at least ``ratio`` times as frequent; ``root`` is where forms of forms end. Repeated rows count as often
    as they come. Without words the result is empty.
    """
    tables = Scratch(documents.sparkSession)
    words = tables.write(count_words(documents, least_length).where(F.col("n") >= least_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("best_n", -F.col("best.col1"))
    good = F.col("best_n") >= ratio * F.col("n")
    found = found.select("word", F.when(good, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, F.col("best_n")).alias("form_n"))
    found = tables.write(found, "forms")
    # Each form is `ratio` times as frequent as the word, which bounds the length of a chain; every turn doubles the reach.
    most = found.agg(F.max("n")).head()[0] or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = tables.write(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

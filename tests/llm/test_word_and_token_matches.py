"""Test texts in documents, spelling variants and token alignment, against plain-Python versions on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from moodline.llm import alignment, phrase_index, spelling
from moodline.llm.pair_hash import PairHash, build_fields
from moodline.llm.tables import materialize
from moodline.llm.tokens import BYTE_LETTERS, tokenizer_file

DOCUMENTS = "doc_id long, text string, row string, term string, word string, n string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def documents_of(spark, texts):
    """Texts with columns named like inner ones."""
    return spark.createDataFrame([(k, t, "x", "y", "z", "1") for k, t in enumerate(texts)], DOCUMENTS).repartition(4)


def folded(text):
    return WORD.findall((text or "").encode().lower().decode())


@pytest.fixture(scope="module")
def items():
    r = random.Random(7)
    words = [f"w{k}" for k in range(300)] + ["É", "é"]
    texts = [" ".join(r.choices(words, k=n)) for n in (40, 25, 10, 11, 3, 12)]
    return [*enumerate(texts), (90, texts[0]), (91, None), (92, " .,"), (None, texts[1]), (93, "W1 " * 15)]


@pytest.fixture(scope="module")
def test_tables(spark, items):
    r = random.Random(8)
    other = lambda n: " ".join(f"w{r.randrange(300)}" for _ in range(n))
    part = lambda k, a, b: " ".join(items[k][1].split()[a:b])
    texts = [None, "", "--", items[2][1], part(0, 5, 15).upper(), part(0, 5, 14), other(50) + " " + part(0, 0, 30) + "," + part(1, 2, 20) + "!\n" + other(9)]
    texts += [items[4][1], part(4, 0, 2), "w1 " * 40, other(3000) + " " + part(3, 1, 11), *[part(5, 0, 12)] * 5]
    texts += [other(200) for _ in range(20)]
    return texts, documents_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")


def test_leaks_equal_a_search_of_all_windows(test_tables, items):
    texts, documents, tests = test_tables
    windows: dict[tuple[str, ...], set] = {}
    for item_id, text in items:
        words = folded(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item_id)
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in phrase_index.find_leaks(documents, tests).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        words, hit, met = folded(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    met |= owners
        assert found[doc_id] == (len(words), len(hit), sorted(str(i) for i in met if i is not None)), doc_id


def test_leaks_of_empty_tables(spark, test_tables):
    texts, documents, tests = test_tables
    assert phrase_index.find_leaks(documents.limit(0), tests).count() == 0
    found = phrase_index.find_leaks(documents, tests.limit(0)).collect()
    assert len(found) == len(texts) and all(r.n_hit == 0 and r.item_ids == [] for r in found)


def test_proximity_finds_passages_with_inserted_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    changed = item.replace("gamma", "gamma so").replace("zeta", "zeta very")
    documents = documents_of(spark, [changed, " filler ".join(item.split()) + " end", "alpha " + "x " * 50 + "beta gamma", item])
    tests = materialize(phrase_index.test_words(spark.createDataFrame([(1, item)], "item_id long, text string")), "near-words")
    index = materialize(phrase_index.index_documents(documents, tests), "near-index")
    doc_of = {r.row: r.doc_id for r in index.where("place = 0").collect()}
    near = phrase_index.proximity_matches(index, tests, slack=2)
    assert {doc_of[r.row] for r in near.collect()} >= {0, 3}
    assert 2 not in {doc_of[r.row] for r in near.collect()}
    assert {doc_of[r.row] for r in phrase_index.phrase_matches(index, tests).collect()} == {3}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_groups_equal_a_comparison_of_all_words(spark):
    r = random.Random(3)
    stems = ["".join(r.choices("aeinrst", k=r.randrange(7, 12))) for _ in range(60)] + ["übermäßig", "q" * 300, "q" * 301]
    texts = [None, "", "short wörds only", "STRASSE ÀÉÎ"]
    for stem in stems:
        at = r.randrange(len(stem))
        variants = [stem[:at] + stem[at + 1 :], stem[:at] + "z" + stem[at:], stem[:at] + "o" + stem[at + 1 :]]
        texts.append(f"{stem.upper() if stem.isascii() else stem} " * r.choice([3, 25, 40]) + f"1{variants[0]}.{variants[0]} " + f"{variants[1]}-" * 2 + f"{variants[2]} {variants[2]}")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", (t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if n >= 2}
    near: dict[str, list[str]] = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w in words:
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    found = {r.word: r for r in spelling.spelling_groups(documents_of(spark, texts)).collect()}
    assert found.keys() == words.keys() and any(form.values())
    for w, row in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form[w], root, words[w], len(near[w]), words.get(form[w]))
    assert spelling.spelling_groups(documents_of(spark, texts).limit(0)).count() == 0


def test_letter_tree_finds_every_word_in_reach():
    r = random.Random(5)
    words = ["".join(r.choices("abcdefgh", k=8)) for _ in range(700)]
    counts = spelling.letter_counts(words)
    tree = spelling.LetterTree(counts, 8)
    rows, leaves = tree.search(counts, 1, 1)
    met = {(x, y) for x, leaf in zip(rows, leaves) for y in tree.order[tree.first[leaf] : tree.first[leaf + 1]]}
    away = np.abs(counts[:, None] - counts[None]).sum(axis=2)
    assert {(x, y) for x, y in zip(*np.nonzero(away <= 2))} <= met
    assert len(met) < len(words) ** 2 / 2


def test_hash_is_minimal_and_perfect():
    r = np.random.default_rng(1)
    buckets = [np.unique(r.integers(0, 2**32, n)) for n in (5000, 0, 1, 300)]
    hashed = PairHash.of([build_fields(keys) for keys in buckets])
    found = np.concatenate([hashed.index(keys, np.full(len(keys), k)) for k, keys in enumerate(buckets)])
    assert sorted(found) == list(range(sum(map(len, buckets))))


def aligned_in_python(texts):
    a, b = Tokenizer.from_file(tokenizer_file(A_FILE)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B_FILE))
    a.encode_special_tokens = True
    byte_of = {letter: k for k, letter in BYTE_LETTERS.items()}
    a_bytes = lambda i: bytes(byte_of[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    cut, held = [], Counter()
    for text in texts:
        sides = [[(i, a_bytes(i)) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, b_bytes(i)) for i in b.encode(text)]] if text else [[], []]
        groups = []
        if text and all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides):
            ends = [np.cumsum([len(t) for _, t in side]) for side in sides]
            common = np.intersect1d(*ends)
            places = [np.searchsorted(common, e) for e in ends]
            groups = [tuple([i for (i, _), g in zip(side, place) if g == k] for side, place in zip(sides, places)) for k in range(len(common))]
        cut.append(groups)
        held.update({(x, y) for xs, ys in groups for x in xs for y in ys})
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for groups in cut:
        links = [(x, held[x, y]) for xs, ys in groups for x in xs for y in ys]
        named = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        sizes = sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups)
        digest = hashlib.sha256(named.encode()).hexdigest() if groups else ""
        yield (*sizes, len(links), sum(n == best[x] for x, n in links), sum(n for _, n in links), digest)


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 50])
def test_alignment_equals_a_plain_one(spark, pairs_at_once):
    texts = [None, "", " ", "\n", "a\n\n b", "x\x1cy!\x1c z", "a\xa0 b\xa0", "a \xa0\xa0  b", "▁ a", "<|endoftext|> x <s>", "日本語 テキスト。", "é́́  x\t\ty  \n  z "]
    texts += ["foo!  x", "a" * 3000, "\x00 a\x00", "don't  'll we'll", "😀😀 👨‍👩‍👧", " lead", "trail   ", "a\x85b \x85 c", "½ 12345678901234567890", *["the same text, twice"] * 2]
    found = alignment.align_tokens(documents_of(spark, texts), tokenizer_file(A_FILE), tokenizer_file(B_FILE), pairs_at_once)
    found = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert found == dict(enumerate(aligned_in_python(texts)))


def test_alignment_of_no_documents(spark):
    assert alignment.align_tokens(documents_of(spark, ["a"]).limit(0), tokenizer_file(A_FILE), tokenizer_file(B_FILE)).count() == 0


def test_wide_groups_link_all_their_tokens():
    aligner = alignment.Aligner(tokenizer_file(A_FILE), tokenizer_file(B_FILE))
    segments = [" plain", " ünïcödé日本", " words"]
    plain = aligner.align(segments, False)
    alignment.WIDE_GROUP, before = 1, alignment.WIDE_GROUP
    try:
        wide = aligner.align(segments, False)
    finally:
        alignment.WIDE_GROUP = before
    for k in range(len(segments)):
        each = [Counter() for _ in range(2)]
        for count, links in zip(each, (plain, wide)):
            for key, n in zip(links.keys[links.first[k] : links.first[k + 1]], links.times[links.first[k] : links.first[k + 1]]):
                count[int(key)] += int(n)
        assert each[0] == each[1]

"""Corpus operators on documents, against plain-Python versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodline.llm import bpe, fingerprints, jaccard, language, licenses, packing, queries, repeats, token_files
from moodline.llm.tables import materialize
from moodline.llm.tokens import tokenizer_file
from moodline.llm.words import HASHED_BYTES, hash_words, split_words
from moodline.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, hashes string, bucket string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared passages, odd and long ones, in no order of ids."""
    r = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    text = lambda n: " ".join(r.choices(words, k=n))
    passage = text(40)
    out = [None, "", " \t\n ", "one", "One  two\nthree", "ÅÄÖ éè ß <|endoftext|> 日本語", "x" * 3000, "1234 !!", text(6000)]
    for _ in range(25):
        base = text(r.randrange(20, 200)).split()
        edited = base.copy()
        edited[r.randrange(len(base))] = "changed"
        out += [" ".join(base), " ".join(base), " ".join(edited), text(30) + "\n" + passage + " " + text(30)]
    ids = r.sample(range(10_000), len(out))
    return list(zip(ids, out))


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The texts over several partitions, with columns named like inner ones."""
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_word_bpe_equals_tokenizers_library(documents, rows):
    path = tokenizer_file("word_bpe_49k.json")
    reference, texts = Tokenizer.from_file(path), dict(rows)
    found = {r.doc_id: r for r in bpe.token_digests(documents, path).collect()}
    encoded = bpe.encode_documents(documents, path)
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()}
    for doc_id, text in texts.items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        back = reference.decode(ids, skip_special_tokens=False)
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
        assert decoded[doc_id] == back


def test_token_files_round_trip(spark, documents, rows):
    path, folder = tokenizer_file("byte_bpe_50k.json"), shared_dir(spark, "test-token-files")
    token_files.write_token_files(documents, folder, path, 2)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, folder).collect()}
    reference, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(rows):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_unpacking_part_of_a_block():
    for bits in (1, 7, 16, 19):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 500)
        assert (token_files.unpack(token_files.pack(ids, bits), bits, 123, 456) == ids[123:456]).all()


def test_ids_of_whole_bytes_are_not_taken_apart(monkeypatch):
    ids = np.random.default_rng(3).integers(0, 1 << 16, 500)
    monkeypatch.delattr(np, "unpackbits")
    packed = token_files.pack(ids, 16)
    assert packed == b"".join(int(i).to_bytes(2, "little") for i in ids)
    assert (token_files.unpack(packed, 16, 123, 456) == ids[123:456]).all()


def test_packing_fills_sequences_without_gaps(documents, rows):
    pieces = packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), 2, 256).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ordered = pieces.groupby("sequence_id")
    assert (ordered.length.cumsum() - pieces.length == pieces.offset).all()
    assert ordered.length.sum().max() <= 256
    assert pieces.sequence_id.nunique() <= 1.05 * pieces.length.sum() / 256 + 1
    assert set(pieces.doc_id) == {i for i, _ in rows}
    for _, own in pieces.sort_values("piece").groupby("doc_id"):
        assert (own.start == own.length.cumsum() - own.length).all() and (own.length[1:] == 256).all()


def test_repeats_equal_brute_force(documents, rows):
    words, first = {i: tokens_of(t) for i, t in rows}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    for r in repeats.remove_repeats(documents).collect():
        own, covered = words[r.doc_id], set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < r.doc_id:
                covered.update(range(k, k + 13))
        kept = [w for k, w in enumerate(own) if k not in covered]
        assert (r.n_words, r.n_removed, tokens_of(r.text)) == (len(own), len(covered), kept)
        assert covered or r.text == (dict(rows)[r.doc_id] or "")


def test_cutting_repeats_leaves_paragraphs(spark):
    passage = " ".join(f"p{k}" for k in range(13))
    texts = [
        (1, f"A title\n\n{passage}\n  indented\n"),
        (2, f"\tOne  line ö\n\n{passage} and more\n\nThe end\n"),
        (3, f"Before {passage}\n\nAfter"),
        (4, f"{passage}\n"),
        (5, f"{passage}\nLast é {passage}"),
    ]
    found = {r.doc_id: r.text for r in repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: texts[0][1], 2: "\tOne  line ö\n\nand more\n\nThe end\n", 3: "Before\n\nAfter", 4: "", 5: "Last é"}


def test_digest_of_kept_words_ignores_white_space(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: b" ".join(tokens_of(r.text)) for r in repeats.remove_repeats(documents).collect()}
    found = {r.doc_id: r.kept_sha256 for r in queries.texts_without_repeats(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(t).hexdigest() for i, t in texts.items()}


def duplicate_groups(rows) -> dict[int, tuple[int, int]]:
    """Set size and group of every document, from comparing all pairs."""
    sets = {}
    for i, t in rows:
        words = tokens_of((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_hashing_words_takes_little_memory_and_no_notice_of_their_place():
    long = "x" * (HASHED_BYTES + 5)
    text = " ".join(["one", long, *["three words more"] * 100_000, long, "one"])
    words = split_words(pa.array([text, None, "more one"]))
    hash_words(words)
    tracemalloc.start()
    hashes = hash_words(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(text)
    own = {text[a:b] for a, b in zip(words.start[:5], words.end[:5])}
    assert len(own) == len(set(hashes)) == 5
    assert hashes[0] == hashes[-1] == hashes[-3] and hashes[1] == hashes[-4] and hashes[4] == hashes[-2]


def test_workers_get_few_texts_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    found = [r.size for r in materialize(texts.mapInArrow(sizes, "size long"), "test-batches").collect()]
    assert sum(found) > 45_000_000 and max(found) < 10_000_000


def test_near_duplicates_equal_brute_force(documents, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents).collect()}
    assert found == duplicate_groups(rows)


def test_near_duplicates_in_large_groups_of_edited_copies(spark):
    r = random.Random(6)
    texts = []
    for _ in range(12):
        base = [f"w{r.randrange(400)}" for _ in range(r.choice([30, 80, 200]))]
        for _ in range(25):
            copy = [f"w{r.randrange(400)}" if r.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy[: int(len(copy) * r.uniform(0.8, 1))]))
    rows = list(enumerate(r.sample(texts, len(texts))))
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {d.doc_id: (d.n_shingles, d.component_id) for d in found} == duplicate_groups(rows)


def test_near_duplicates_compare_few_pairs_below_the_limit(spark, monkeypatch):
    # All texts have much in common, but too little for a link. No shingle is known as frequent, as with most of them in a large table.
    r = random.Random(9)
    words = lambda n: " ".join(f"w{r.randrange(10**6)}" for _ in range(n))
    common = words(330)
    rows = [(i, f"{common} {words(120)}") for i in range(60)]
    compared = []
    linked = jaccard._linked

    def count_pairs(pairs, *args):
        compared.append(pairs.count())
        return linked(pairs, *args)

    monkeypatch.setattr(jaccard, "_linked", count_pairs)
    monkeypatch.setattr(jaccard, "frequent_shingles", lambda *_: np.zeros(0, np.uint64))
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {d.doc_id: (d.n_shingles, d.component_id) for d in found} == duplicate_groups(rows)
    assert compared[-1] <= 60


def test_equal_sets_link_without_a_comparison(spark, monkeypatch):
    # Made-up texts: equal ones lie in several tasks, one row comes twice, and some have no words or no text.
    texts = ["one two three four five six seven", "short text", "a b c d e f g h", " ", None]
    rows = [(i, texts[i % 5]) for i in range(60)] + [(7, texts[2])]
    compared = []
    linked = jaccard._linked

    def count_pairs(pairs, *args):
        compared.append(pairs.count())
        return linked(pairs, *args)

    monkeypatch.setattr(jaccard, "_linked", count_pairs)
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert sorted((d.doc_id, d.component_id) for d in found) == sorted((i, i % 5 if i % 5 < 3 else i) for i, _ in rows)
    assert sum(compared) == 0


def test_pairs_share_one_shuffle_of_their_sets(spark, tmp_path):
    spark.createDataFrame([(i, 0, [i % 2, 7]) for i in range(4)], "doc long, part long, places array<long>").write.parquet(f"{tmp_path}/sets")
    pairs = spark.createDataFrame([(0, 1, 2, 2), (0, 2, 2, 2), (1, 3, 2, 2)], "a long, b long, size_a long, size_b long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        linked = jaccard._linked(pairs, spark.read.parquet(f"{tmp_path}/sets"), 75)
        assert sorted(map(tuple, linked.collect())) == [(0, 2), (1, 3)]
        assert "ReusedExchange" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_sketches_never_rule_out_a_link(spark):
    r = random.Random(4)
    sets = [sorted(r.sample(range(2**62), n)) for n in (1, 50, 64, 65, 500, 1100)]
    pairs = [(s, s[: len(s) * k // 8] + [x + 1 for x in s[: len(s) // 8]]) for s in sets for k in (6, 7, 8)]
    sides = []
    for side in zip(*pairs):
        sizes = np.array([len(s) for s in side])
        places = np.array([x for s in side for x in s], np.uint64)
        sides.append(jaccard._sketches(places, np.repeat(np.arange(len(side)), sizes), sizes).to_pylist())
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(*sides))], "i long, a array<long>, b array<long>")
    for i, least in rows.select("i", jaccard._least_difference(F.col("a"), F.col("b"))).collect():
        differ = len(set(pairs[i][0]) ^ set(pairs[i][1]))
        assert differ / 2 <= least <= differ or differ < 4 and least <= differ


def test_fingerprints_estimate_likeness(documents, rows):
    ordered = sorted((i, t or "") for i, t in rows)
    following = dict(zip([i for i, _ in ordered], [t for _, t in ordered[1:] + ordered[:1]]))
    seen = {}
    for r in fingerprints.compare_edited(documents).collect():
        text = dict(ordered)[r.doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[r.doc_id][:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert seen.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and (text != following[r.doc_id] or r.near_next == 1)


def test_license_notices(spark):
    # Made-up texts around public notices.
    texts = [
        (1, "Some words. Released under the MIT License. More words follow here"),
        (2, "licensed under the gnu general public license, VERSION 3"),
        (3, "a license for everything and nothing"),
        (4, None),
        (5, "Licensed under CC BY-NC 4.0. " + "word " * 50 + "Licensed under the Apache License, Version 2.0"),
        (6, "Some words. (c) A. Writer, all rights\nreserved."),
        (7, "All Rights Reserved"),
        (8, "all rights are reserved for members"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    reserved = {(6, "All rights reserved"), (7, "All rights reserved")}
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "GPL-3.0"), (5, "CC-BY-NC-4.0"), (5, "Apache-2.0")} | reserved
    assert all(r.n_places == 1 for r in found)


def test_language_spans_and_accuracy(spark):
    # Two made-up languages.
    r = random.Random(2)
    syllables = {"aa": ["ka", "ko", "ki", "tu"], "bb": ["schn", "ürz", "eß", "old"]}
    text = lambda lang, n: " ".join("".join(r.choices(syllables[lang], k=3)) for _ in range(n))
    labelled = [(i, text(lang, 30), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language.train(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    mixed = text("aa", 20) + " " + text("bb", 30)
    asked = spark.createDataFrame([(1, text("aa", 9)), (2, mixed), (3, None), (4, "12 !?"), (5, "")], "doc_id long, text string")
    found = {x.doc_id: x for x in language.identify(asked, model).collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert [(s.first_word, s.n_words, s.lang) for s in found[2].spans] == [(0, 20, "aa"), (20, 30, "bb")]


def test_rare_languages_are_learned_from_all_their_texts(spark):
    # Made-up languages, one of them rare.
    texts = [(i, "kako kiki tuka", "aa") for i in range(4000)] + [(4000 + i, "schnold eßürz", "bb") for i in range(3)]
    texts += [(5000, " ", "cc")]
    model = language.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"), most=60)
    asked = spark.createDataFrame([(1, "tuka kako"), (2, "eßürz schnold")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, model).collect()} == {1: "aa", 2: "bb"}
    assert model.scripts.any(axis=0).tolist() == [True, True, False]


def test_empty_table(spark, no_documents):
    path = tokenizer_file("byte_bpe_50k.json")
    assert repeats.remove_repeats(no_documents).count() == 0
    assert jaccard.near_duplicates(no_documents).count() == 0
    assert packing.pack_documents(no_documents, path, 2).count() == 0
    assert language.identify_held_out(no_documents).count() == 0
    assert fingerprints.compare_edited(no_documents).count() == 0
    assert licenses.scan_licenses(no_documents).count() == 0
    folder = shared_dir(spark, "test-no-tokens")
    token_files.write_token_files(no_documents, folder, path, 2)
    assert token_files.read_token_files(spark, folder).count() == 0

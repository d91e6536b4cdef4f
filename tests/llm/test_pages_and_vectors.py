"""Page texts, near-duplicate vectors and the corpus pipeline."""

from __future__ import annotations

import tracemalloc

import numpy as np
from landed_tables import scale_dir

import corpus_pipeline
from moodline.llm import embeddings
from moodline.llm.embeddings import near_vectors


def test_vectors_without_links_are_found(monkeypatch):
    monkeypatch.setattr(embeddings, "_insert", lambda *_: None)
    vectors = np.random.default_rng(1).normal(size=(400, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = embeddings.build_graph(np.arange(400), vectors)
    query, hit = embeddings.search(graph, vectors, 0.9)
    assert set(zip(query.tolist(), graph.ids[hit].tolist())) == set(zip(*(k.tolist() for k in np.nonzero(vectors @ vectors.T >= 0.9))))


def test_memory_does_not_grow_with_the_links_of_large_groups():
    random = np.random.default_rng(5)
    vectors = np.repeat(random.normal(size=(5, 64)), 600, 0) + 0.02 * random.normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = random.permutation(3000)
    graph = embeddings.build_graph(ids, vectors)
    tracemalloc.start()
    counts, a, b = embeddings.find_links(graph, ids, vectors, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (counts == 599).all()
    group = dict(zip(ids.tolist(), (np.arange(3000) // 600).tolist()))
    assert len(a) >= 2995 and all(group[x] == group[y] for x, y in zip(a.tolist(), b.tolist()))
    assert peak < 50 << 20  # all 1.8 million links at once would take more


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(300, 24))
    vectors = np.concatenate([base, base[:60] + 0.2 * random.normal(size=(60, 24)), np.repeat(base[:1], 40, 0)])
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    right = np.mean([found[i].n_links == n for i, n in enumerate(linked.sum(1))])
    assert right >= 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))
    assert found[399].component_id == 0 and not found[399].kept


def test_pipeline_keeps_columns_and_packs_each_document_once(spark):
    folder = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        assert 0 < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_documents_without_language_labels_stay(spark):
    # Made-up texts.
    texts = [(1, "Some words"), (2, "12 !?"), (3, None), (4, "日本語"), (5, "é")]
    docs = spark.createDataFrame([(i, t, None, "web", 1) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.label_language(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.lang) for r in found} == {(i, t, None) for i, t in texts if i in (1, 4, 5)}

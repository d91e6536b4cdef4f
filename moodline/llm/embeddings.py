"""Near-duplicate embedding vectors, found with small-world graphs.

Vectors are dealt into shards, and each shard builds a hierarchical navigable
small-world graph. Every vector then searches every shard with a beam. Before
that, each graph is audited with queries whose answer is known, at the edge of
the wanted likeness, and its beam is widened until nearly all are found. A beam
that fills with hits is widened for that query; one with very many hits is
compared with the whole shard, as that takes less time and memory than a very
wide beam. What counts is the cosine in double precision.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.components import connected_components
from moodline.llm.tables import materialize

COSINE = 0.9
SHARDS = 4
SHARD_VECTORS = 50_000
# A graph goes to each block of queries: up to BLOCKS small ones share the work, more are needed only for memory.
BLOCKS = 4
BLOCK_VECTORS = 16_384
LARGE_BLOCK_VECTORS = 65_536
NEIGHBOURS = 16
ADDED_TOGETHER = 4
BUILD_BEAM = 32
FIRST_BEAM = 24
WIDEST_BEAM = 400
AUDIT_QUERIES = 200
AUDIT_RECALL = 0.99
BATCH = 256
# Cosines in single precision are this close to the exact ones.
MARGIN = 1e-3
PAIRS_TOGETHER = 1 << 16


class Graph(NamedTuple):
    """Unit vectors in order of falling level; ``links[k]`` has the neighbours on level k, -1 where there are fewer.

    ``vectors`` is for the search, ``exact`` has the same in double precision.
    Without ``links``, every vector is compared: no beam passed the audit.
    """

    ids: np.ndarray
    exact: np.ndarray
    vectors: np.ndarray
    links: list[np.ndarray]
    beam: int


def _beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors found for each query, from one start each, and their cosines."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[rows[:, 0], starts] = True
    found = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -2, np.float32)
    done = np.ones((len(queries), beam), bool)
    found[:, 0], near[:, 0], done[:, 0] = starts, np.einsum("qd,qd->q", queries, vectors[starts]), False
    step = min(4, beam)
    active = rows[:, 0]
    while len(active):
        # Open the best vectors of each beam that have not been opened.
        rank = np.where(done[active], np.float32(-3), near[active])
        best = np.argpartition(-rank, step - 1, axis=1)[:, :step]
        opened = np.where(np.take_along_axis(rank, best, 1) > -2, np.take_along_axis(found[active], best, 1), -1)
        done[active[:, None], best] = True
        new = np.where(opened[:, :, None] >= 0, links[opened], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        cosine = np.where(new >= 0, (vectors[new] @ queries[active][:, :, None])[:, :, 0], np.float32(-2))
        every = np.concatenate([near[active], cosine], axis=1)
        kept = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(every, kept, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], new], axis=1), kept, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], new < 0], axis=1), kept, 1)
        active = active[~done[active].all(axis=1)]
    return found, near


def _descend(graph: Graph, queries: np.ndarray, beam: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Search from the top level down to ``level``; only the last level uses the whole beam."""
    starts = np.zeros(len(queries), np.int64)
    for k in range(len(graph.links) - 1, level - 1, -1):
        found, near = _beam_search(graph.vectors[: len(graph.links[k])], graph.links[k], queries, starts, beam if k == level else 4)
        starts = found[np.arange(len(found)), near.argmax(axis=1)]
    return found, near


def _spread(vectors: np.ndarray, centre: np.ndarray, candidates: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Neighbours for each centre: the nearest first, and none that is nearer to a chosen one, as long as others are left."""
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[candidates]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        hidden = (chosen & (between[:, k] > near[:, k, None])).any(axis=1)
        chosen[:, k] = ~hidden & (candidates[:, k] >= 0) & (candidates[:, k] != centre)
    rank = np.where((candidates < 0) | (candidates == centre[:, None]), 2, np.where(chosen, 0, 1))
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    chosen = np.full((len(centre), most), -1)
    chosen[:, : first.shape[1]] = np.where(np.take_along_axis(rank, first, 1) < 2, np.take_along_axis(candidates, first, 1), -1)
    return chosen


def _insert(graph: Graph, level: int, first: int, last: int) -> None:
    """Link vectors ``first`` to ``last`` with those before them and with each other."""
    vectors, links = graph.vectors, graph.links[level]
    most = links.shape[1]
    new = np.arange(first, last)
    among = vectors[new] @ vectors[new].T
    np.fill_diagonal(among, -2)
    width = min(most, len(new) - 1)
    candidates = new[np.argpartition(-among, max(width - 1, 0), axis=1)[:, :width]] if width else np.zeros((len(new), 0), np.int64)
    near = np.take_along_axis(among, candidates - first, 1)
    if first:
        older = Graph(graph.ids, graph.exact, vectors[:first], [k[:first] for k in graph.links[level:]], 0)
        found, cosine = _descend(older, vectors[new], BUILD_BEAM)
        candidates, near = np.concatenate([candidates, found], axis=1), np.concatenate([near, cosine], axis=1)
    if not candidates.shape[1]:
        return
    links[new] = _spread(vectors, new, candidates, near, most)
    # Links go both ways; a vector with too many keeps the best spread.
    ends, origins = links[new].ravel(), np.repeat(new, most)
    ends, origins = ends[ends >= 0], origins[ends >= 0]
    order = np.argsort(ends, kind="stable")
    ends, origins = ends[order], origins[order]
    touched, begin, count = np.unique(ends, return_index=True, return_counts=True)
    place = np.arange(len(ends)) - np.repeat(begin, count)
    for turn in range(0, int(count.max()) if len(count) else 0, ADDED_TOGETHER):
        part = (place >= turn) & (place < turn + ADDED_TOGETHER)
        own = touched[count > turn]
        wide = np.full((len(own), most + ADDED_TOGETHER), -1)
        wide[:, :most] = links[own]
        wide[np.searchsorted(own, ends[part]), most + place[part] - turn] = origins[part]
        wide.sort(axis=1)
        wide[:, 1:][wide[:, 1:] == wide[:, :-1]] = -1
        cosine = np.where(wide >= 0, (vectors[wide] @ vectors[own][:, :, None])[:, :, 0], np.float32(-2))
        links[own] = _spread(vectors, own, wide, cosine, most)


def build_graph(ids: np.ndarray, vectors: np.ndarray, cosine: float = COSINE) -> Graph:
    """The graph of unit ``vectors``, with a beam that finds vectors at ``cosine`` from a query."""
    random = np.random.default_rng(7)
    level = (-np.log(1 - random.random(len(ids))) / np.log(NEIGHBOURS)).astype(int)
    order = np.argsort(-level, kind="stable")
    ids, vectors, level = ids[order], vectors[order], level[order]
    links = [np.full((max(1, int((level >= k).sum())), NEIGHBOURS * (2 if k == 0 else 1)), -1, np.int32) for k in range(level[0] + 1)]
    graph = Graph(ids, vectors, vectors.astype(np.float32), links, FIRST_BEAM)
    for k in range(len(links) - 1, -1, -1):
        first = len(links[k + 1]) if k + 1 < len(links) else 0
        if first:  # vectors of the level above start with their links there
            links[k][:first, :NEIGHBOURS] = links[k + 1]
        while first < len(links[k]):
            last = min(len(links[k]), first + max(32, min(first, BATCH)))
            _insert(graph, k, first, last)
            first = last
    asked = random.choice(len(ids), min(AUDIT_QUERIES, len(ids)), replace=False)
    aside = random.normal(size=(len(asked), vectors.shape[1]))
    aside -= np.einsum("qd,qd->q", aside, vectors[asked])[:, None] * vectors[asked]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    queries = (cosine * vectors[asked] + np.sqrt(1 - cosine**2) * aside).astype(np.float32)
    beam = min(FIRST_BEAM, len(ids))
    while beam < min(len(ids), WIDEST_BEAM):
        found, near = _descend(graph, queries, beam)
        # Found, or crowded out by vectors that are as near.
        if ((found == asked[:, None]).any(axis=1) | (near.min(axis=1) >= cosine - MARGIN)).mean() >= AUDIT_RECALL:
            return graph._replace(beam=beam)
        beam = min(2 * beam, len(ids))
    return graph._replace(links=[], beam=len(ids))


def search(graph: Graph, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query's number and a vector's number in ``graph`` that are at least ``cosine`` alike."""
    pairs = []

    def keep(query: np.ndarray, hit: np.ndarray, near: np.ndarray) -> None:
        """Only cosines at the limit need double precision."""
        alike = near >= cosine + MARGIN
        edge = np.flatnonzero(~alike)
        for begin in range(0, len(edge), PAIRS_TOGETHER):
            part = edge[begin : begin + PAIRS_TOGETHER]
            alike[part] = np.einsum("pd,pd->p", queries[query[part]], graph.exact[hit[part]]) >= cosine
        pairs.append((query[alike], hit[alike]))

    for begin in range(0, len(queries), BATCH):
        todo, beam = np.arange(begin, min(begin + BATCH, len(queries))), graph.beam
        while len(todo) and graph.links and beam < min(len(graph.ids), WIDEST_BEAM):
            found, near = _descend(graph, queries[todo].astype(np.float32), beam)
            likely = near >= cosine - MARGIN
            full = likely.sum(axis=1) > beam // 2
            row, column = np.nonzero(likely & ~full[:, None])
            keep(todo[row], found[row, column], near[row, column])
            todo, beam = todo[full], 2 * beam
        if len(todo):
            near = queries[todo].astype(np.float32) @ graph.vectors.T
            row, column = np.nonzero(near >= cosine - MARGIN)
            keep(todo[row], column, near[row, column])
    query, hit = (np.concatenate(p) for p in zip(*pairs))
    return query, hit


def _unit(table: pa.Table) -> np.ndarray:
    flat = np.asarray(table["embedding"].combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all nodes that links ``a``-``b`` connect one root; every node of ``root`` points to its root."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        one, other = root[a], root[b]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root[:] = root[root]


def find_links(graph: Graph, ids: np.ndarray, vectors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many vectors of ``graph`` each query links with, and links ``a``-``b`` that connect the same ids as all of these.

    Links are folded batch by batch, so memory does not grow with their number.
    """
    nodes, counts = np.concatenate([graph.ids, ids]), np.zeros(len(ids), np.int64)
    root = np.arange(len(nodes))
    for begin in range(0, len(ids), BATCH):
        query, hit = search(graph, vectors[begin : begin + BATCH], cosine)
        query = query + begin
        linked = ids[query] != graph.ids[hit]
        query, hit = query[linked], hit[linked]
        counts += np.bincount(query, minlength=len(ids))
        _join(root, query + len(graph.ids), hit)
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return counts, nodes[tied], nodes[root[tied]]


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Vectors link when their cosine is at least ``cosine``. Vectors that are null,
    empty or zero, or have null or non-finite components, link with nothing, nor do
    vectors of different lengths with each other. ``kept`` marks the smallest id of
    each component.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    n = usable.count()
    shards = max(SHARDS, -(-n // SHARD_VECTORS))
    blocks = max(1, min(BLOCKS, -(-n // BLOCK_VECTORS)), -(-n // LARGE_BLOCK_VECTORS))

    def build(table: pa.Table) -> pa.Table:
        graph = build_graph(np.asarray(table["vec_id"]), _unit(table), cosine)
        return pa.table({"size": table["size"][:1], "shard": table["shard"][:1], "graph": pa.array([pickle.dumps(graph)], pa.binary())})

    def ask(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        if not queries.num_rows or not graphs.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        graph, ids, vectors = pickle.loads(graphs["graph"][0].as_py()), np.asarray(queries["vec_id"]), _unit(queries)
        counts, a, b = find_links(graph, ids, vectors, cosine)
        own = np.flatnonzero(counts)
        return pa.table({"a": np.concatenate([a, ids[own]]), "b": np.concatenate([b, ids[own]]), "n": np.concatenate([0 * a, counts[own]])})

    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    graphs = materialize(dealt.groupBy("size", "shard").applyInArrow(build, "size int, shard int, graph binary"), "graphs")
    to_all = usable.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    to_all = to_all.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ("size", "shard", "block")
    found = to_all.groupBy(*keys).cogroup(graphs.groupBy(*keys)).applyInArrow(ask, "a long, b long, n long")
    found = materialize(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "vec_id")
    named = vectors.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )

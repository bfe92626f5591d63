"""Near-duplicate embeddings by range search over a robust-pruned flat graph.

Vectors are dealt to clusters, each to its nearest ``overlap`` ones, so that
clusters share their border. Every shard links each vector to near ones that
lie in different directions (robust pruning) and to a few far ones. The shards'
adjacency lists are united into one flat graph. A search walks greedily from a
shard's medoid towards its query and, once in range, expands every vector in
range. What it finds is verified in double precision. Recall is audited against
brute force on drawn queries, as many as it takes to see links, and the overlap
grows until it is met. If it never is, or links are too rare to tell, each vector is dealt to every cluster whose border is near enough for a link
to cross it, and shards are compared in full, which finds every link.

A cluster larger than a shard is split into several, and every query of the
cluster is searched in each of them; so no task holds more than two shards, and
large groups of near copies are still linked in full. Equal vectors are one node
with a weight.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.sampling import draw
from estatelens.llm.storage import written
from estatelens.operators.components import components

log = logging.getLogger(__name__)

SHARD_ROWS = 4000
MOST_CLUSTERS = 4096
SAMPLE_PER_CLUSTER = 40  # vectors that fit the centres, at most MOST_CLUSTERS times this in all
#: The audit draws more queries, ten times as many each time, until they have this many links.
AUDIT_QUERIES, MOST_AUDIT_QUERIES, AUDIT_LINKS = 200, 20_000, 200
DEGREE, CANDIDATES, SLACK, BEAM = 24, 64, 1.2, 24
NODES = "id long, v array<double>, weight long"


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _padded(lists: pa.ChunkedArray, fill: int) -> np.ndarray:
    """Lists as rows of a matrix, filled up with ``fill``."""
    lists = lists.combine_chunks()
    sizes = np.asarray(pc.list_value_length(lists), np.int64)
    out = np.full((len(sizes), sizes.max(initial=0)), fill)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # lengths of huge or tiny vectors stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Spherical k-means."""
    rng = np.random.default_rng(seed)
    found = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        near = np.concatenate([(sample[a:a + 4096] @ found.T).argmax(axis=1) for a in range(0, len(sample), 4096)])
        sums = np.zeros_like(found)
        np.add.at(sums, near, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), found)
    return found


def bordering(x: np.ndarray, middle: np.ndarray, threshold: float) -> list[np.ndarray]:
    """For each unit vector, the clusters that hold the midpoint of any link it may have.

    The midpoint of two linked vectors lies within half the threshold's angle of
    both, so both are dealt to the cluster nearest to it.
    """
    reach, found = np.sqrt(max(1 - threshold, 0) / 2), []  # the sine of half the angle
    for a in range(0, len(x), 1024):
        near = x[a:a + 1024] @ middle.T
        home = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * middle[home] @ middle.T, 0))
        found += [np.flatnonzero(row) for row in near.max(axis=1, keepdims=True) - near <= reach * apart + 1e-6]
    return found


def build_graph(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Neighbours of each unit vector, padded with -1: robust-pruned from the nearest and some drawn ones."""
    n = len(x)
    rng = np.random.default_rng(seed)
    near = min(CANDIDATES, n - 1)
    candidates = np.empty((n, near + 8), np.int64)
    for a in range(0, n, 1024):
        close = x[a:a + 1024] @ x.T
        close[np.arange(len(close)), np.arange(a, a + len(close))] = -2
        candidates[a:a + 1024, :near] = np.argpartition(-close, max(near - 1, 0), axis=1)[:, :near]
    candidates[:, near:] = rng.integers(0, n, (n, 8))
    graph = np.full((n, DEGREE), -1)
    for a in range(0, n, 512):
        own = candidates[a:a + 512]
        vectors = x[own]
        gap = 1 - np.einsum("nd,ncd->nc", x[a:a + 512], vectors)
        gap[own == np.arange(a, a + len(own))[:, None]] = np.inf
        left, rows = gap.copy(), np.arange(len(own))
        for k in range(DEGREE):
            best = left.argmin(axis=1)
            some = np.isfinite(left[rows, best])
            graph[a:a + 512, k][some] = own[rows, best][some]
            covered = SLACK * (1 - np.einsum("nd,ncd->nc", vectors[rows, best], vectors)) <= gap
            left[covered | (own == own[rows, best][:, None])] = np.inf
    return graph


def range_search(queries: np.ndarray, x: np.ndarray, lists: list[np.ndarray], entry: int, own: np.ndarray,
                 threshold: float) -> np.ndarray:
    """Which of ``x`` each query's walk from ``entry`` (and from its own node, if it has one) finds in range."""
    width = max(map(len, lists))
    table = np.full((len(x), width), -1)
    for i, near in enumerate(lists):
        table[i, :len(near)] = near
    rows = np.arange(len(queries))
    known = np.full((len(queries), len(x)), -2, np.float32)
    done = np.zeros(known.shape, bool)
    known[:, entry] = queries @ x[entry]
    known[rows[own >= 0], own[own >= 0]] = 1
    while True:
        ahead = np.where(done, np.float32(-2), known)
        best = ahead.argmax(axis=1)
        top = ahead[rows, best]
        walk = (top > -2) & ((known > top[:, None]).sum(axis=1) < BEAM)
        grow = ahead >= threshold - 0.02
        grow[rows[walk], best[walk]] = True
        q, node = np.nonzero(grow)
        if not len(q):
            return known >= threshold - 1e-4
        done[q, node] = True
        for a in range(0, len(q), 200_000):
            near = table[node[a:a + 200_000]]
            who, near = np.repeat(q[a:a + 200_000], width), near.ravel()
            fresh = near >= 0
            who, near = who[fresh], near[fresh]
            fresh = known[who, near] == -2
            pairs = np.unique(who[fresh] * len(x) + near[fresh])
            who, near = pairs // len(x), pairs % len(x)
            for b in range(0, len(pairs), 100_000):
                s = slice(b, b + 100_000)
                known[who[s], near[s]] = np.einsum("nd,nd->n", queries[who[s]], x[near[s]])


def _walks(nodes: pa.Table, ids: np.ndarray, names: np.ndarray, x: np.ndarray, q: np.ndarray,
           threshold: float) -> Iterator[np.ndarray]:
    """Nodes near each query, found by walks along the graph, for 256 queries at a time."""
    flat = nodes["near"].combine_chunks()
    ends = np.cumsum(np.asarray(pc.list_value_length(flat)))
    near = np.asarray(flat.flatten())
    at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
    at = np.where(ids[at] == near, at, -1)
    lists = [part[part >= 0] for part in np.split(at, ends[:-1])]
    entry = int((x @ x.mean(axis=0)).argmax())
    own = np.minimum(np.searchsorted(ids, names), len(ids) - 1)
    own = np.where(ids[own] == names, own, -1)
    x32, q32 = x.astype(np.float32), q.astype(np.float32)
    for a in range(0, len(names), 256):
        yield range_search(q32[a:a + 256], x32, lists, entry, own[a:a + 256], threshold)


def _search_shard(table: pa.Table, threshold: float, full: bool) -> pa.Table:
    """Link the queries of a group to its nodes; one row per query and node with its links and its local component.

    With ``full`` every query is compared with every node.
    """
    order = np.argsort(np.asarray(table["id"]), kind="stable")
    table = table.take(pa.array(order))
    node = np.asarray(table["is_node"])
    nodes, queries = table.filter(pa.array(node)), table.filter(pa.array(~node))
    ids, names = np.asarray(nodes["id"]), np.asarray(queries["id"])
    x, q = _unit(_matrix(nodes["v"])), _unit(_matrix(queries["v"]))
    weights, clusters, cluster = np.asarray(nodes["weight"]), _padded(nodes["clusters"], -1), table["cluster"][0].as_py()
    theirs = _padded(queries["clusters"], -2)
    every = np.union1d(ids, names)
    label, place, origin = np.arange(len(every)), np.searchsorted(every, ids), np.searchsorted(every, names)
    links = np.zeros(len(names), np.int64)
    if len(ids) and len(names):
        parts = ((q[a:a + 256] @ x.T >= threshold - 1e-4 for a in range(0, len(names), 256)) if full
                 else _walks(nodes, ids, names, x, q, threshold))
        for a, found in zip(range(0, len(names), 256), parts):
            for i, row in enumerate(found, a):
                hit = np.flatnonzero(row)
                hit = hit[(x[hit] @ q[i] >= threshold) & (ids[hit] != names[i])]
                if len(hit):
                    # A pair that shares several clusters is counted in the first of them.
                    shared = np.isin(clusters[hit], theirs[i])
                    first = np.where(shared, clusters[hit], np.inf).min(axis=1)
                    links[i] += weights[hit][first == cluster].sum()
                    roots = np.unique(np.append(label[place[hit]], label[origin[i]]))
                    if len(roots) > 1:
                        label[np.isin(label, roots)] = roots[0]
    count = np.zeros(len(every), np.int64)
    count[origin] = links
    return pa.table({"id": every, "links": count, "root": every[label]})


def _index(nodes: DataFrame, total: int, overlap: int | None, threshold: float) -> DataFrame:
    """Nodes in each of their shards: ``cluster``, ``shard``, ``shards`` (of the cluster), ``clusters`` and ``near``.

    Without ``overlap`` all clusters that a link may need are used, and there is no graph.
    """
    spark = nodes.sparkSession
    count = min(MOST_CLUSTERS, max(1, math.ceil(2 * total / SHARD_ROWS)))
    drawn = draw(nodes, count * SAMPLE_PER_CLUSTER, "id").select("id", "v").toArrow().sort_by("id")
    middle = spark.sparkContext.broadcast(centres(_unit(_matrix(drawn["v"])), count))  # MOST_CLUSTERS vectors at most

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _unit(_matrix(batch.column(1)))
                best = (bordering(x, middle.value, threshold) if overlap is None
                        else np.argsort(-(x @ middle.value.T), axis=1, kind="stable")[:, :overlap])
                ends = np.cumsum([0, *map(len, best)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(ends, np.concatenate(best).astype(np.int32))],
                    ["id", "v", "weight", "clusters"])

    placed = written(nodes.mapInArrow(assign, NODES + ", clusters array<int>"), "placed-vectors")
    members = placed.withColumn("cluster", F.explode("clusters"))
    shards = members.groupBy("cluster").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    members = members.join(F.broadcast(shards), "cluster").withColumn(  # MOST_CLUSTERS rows at most
        "shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    if overlap is None:
        return members.withColumn("near", F.lit(None).cast("array<long>"))

    def link(table: pa.Table) -> pa.Table:
        ids = np.asarray(table["id"])
        if len(ids) < 2:
            return pa.table({"id": ids, "near": pa.array([[]] * len(ids), pa.list_(pa.int64()))})
        graph = build_graph(_unit(_matrix(table["v"])).astype(np.float32))
        a, b = np.nonzero(graph >= 0)[0], graph[graph >= 0]
        pairs = np.unique(np.concatenate([a * len(ids) + b, b * len(ids) + a]))  # links lead both ways
        ends = np.searchsorted(pairs // len(ids), np.arange(len(ids) + 1))
        return pa.table({"id": ids, "near": pa.ListArray.from_arrays(ends.astype(np.int32), ids[pairs % len(ids)])})

    lists = (members.select("cluster", "shard", "id", "v").groupBy("cluster", "shard")
             .applyInArrow(link, "id long, near array<long>"))
    united = written(lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "vector-graph")
    return members.join(united, "id")


def _search(index: DataFrame, threshold: float, full: bool) -> DataFrame:
    """Links of every node, found in all shards of its clusters: ``id``, ``links``, ``root``."""
    columns = ["cluster", "id", "v", "weight", "clusters"]
    each = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    # Group (a, b) holds shard a of the cluster as nodes and shard b as queries.
    nodes = index.select(*columns, "near", F.col("shard").alias("a"), each.alias("b"), F.lit(True).alias("is_node"))
    queries = index.select(*columns, F.lit(None).cast("array<long>").alias("near"), each.alias("a"), F.col("shard").alias("b"),
                           F.lit(False).alias("is_node"))
    return nodes.unionByName(queries).groupBy("cluster", "a", "b").applyInArrow(
        lambda table: _search_shard(table, threshold, full), "id long, links long, root long")


def audit_recall(nodes: DataFrame, total: int, links: DataFrame, threshold: float) -> float | None:
    """Share of the true links of drawn nodes that were found; None if they have too few links to judge by."""
    queries = AUDIT_QUERIES
    while True:
        found, truth = _audit(nodes, links, threshold, queries)
        if truth >= AUDIT_LINKS or queries >= total:
            return found / truth if truth else 1.0
        if queries >= MOST_AUDIT_QUERIES:
            return None
        queries *= 10


def _audit(nodes: DataFrame, links: DataFrame, threshold: float, queries: int) -> tuple[int, int]:
    """Links of drawn nodes that were found, and all that they have, by brute force of those nodes against all."""
    drawn = draw(nodes, queries, "id", seed=1).select("id", "v").toArrow()
    if not len(drawn):
        return 0, 0
    shared = nodes.sparkSession.sparkContext.broadcast((np.asarray(drawn["id"]), _unit(_matrix(drawn["v"]))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for part in (batch.slice(a, 256) for a in range(0, len(batch), 256)):
                near = (_unit(_matrix(part.column(1))) @ queries.T >= threshold) & (np.asarray(part.column(0))[:, None] != ids)
                total += np.asarray(part.column(2)) @ near
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["id", "truth"])

    truth = nodes.mapInArrow(count, "id long, truth long").groupBy("id").agg(F.sum("truth").alias("truth"))
    row = links.join(F.broadcast(truth), "id").agg(F.sum(F.least("links", "truth")), F.sum("truth")).first()
    return row[0] or 0, row[1] or 0


def near_duplicates(rows: DataFrame, threshold: float = 0.9, vector: str = "embedding", vec_id: str = "vec_id",
                    least_recall: float = 0.95, most_overlap: int = 4) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept`` (it is its own) of every row.

    Vectors link at a cosine of ``threshold`` or more. A vector that is null,
    empty, zero, not finite or of another length than most links with nothing;
    neither does a row without an id. Rows that repeat an id and a vector each
    count as a link of the other; of rows that repeat an id with another vector
    one is linked. Links are complete if ``most_overlap`` clusters a vector do not
    give ``least_recall``.
    """
    cleaned = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    lengths = cleaned.where(usable).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable & (F.size("v") == (lengths["n"] if lengths else 0))
    nodes = written(cleaned.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
                    .select("id", "v", "weight").dropDuplicates(["id"]), "vectors")
    total = nodes.count()
    if not total:
        return cleaned.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    overlaps = [*range(2, most_overlap + 1), None]
    while overlaps:
        overlap = overlaps.pop(0)
        found = written(_search(_index(nodes, total, overlap, threshold), threshold, full=overlap is None), "vector-links")
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        if overlap is None:
            log.info("compared all vectors that may link")
            break
        recall = audit_recall(nodes, total, links, threshold)
        log.info("recall %s with vectors in %d clusters each", recall, overlap)
        if recall is None:
            overlaps = [None]
        elif recall >= least_recall:
            break
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    labels = (nodes.join(links, "id", "left").join(joined, "id", "left")
              .select("v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    key = F.when(usable, F.col("v"))
    return (cleaned.select("vec_id", key.alias("v")).join(labels, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

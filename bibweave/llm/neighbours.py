"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

Vectors are dealt into shards of bounded size.  A shard becomes one row: its vectors,
their ids, and the layers of a hierarchical navigable small-world graph as flat
arrays of neighbours.  Every shard goes to one task, and a copy of each block of
queries follows it there; only the queries are copied, never the graphs.  A query walks
down the layers and then keeps a beam of the best vectors seen, and the shards' answers
are merged for each query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibweave.llm.store import stored
from bibweave.session import ship_package

SHARD_ROWS = 16384
QUERY_BLOCK = 1024
DEGREE = 16  # links that a vector chooses for itself in a layer; as many may come from others
CANDIDATES = 64
LINK_ROWS = 512  # points whose links are chosen at a time, which bounds the distances held
BEAM = 160


@dataclass
class Graph:
    """``layers`` go from the top down; a layer has its nodes and a row of neighbours for each, padded with -1."""

    points: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]


def _links(points: np.ndarray, degree: int) -> np.ndarray:
    """Neighbours of each point: near ones in different directions, and points that chose it."""
    n = len(points)
    out = np.full((n, 2 * degree), -1, np.int32)
    if n == 1:
        return out[:, :1]
    length = np.zeros((n, degree), np.float32)
    square = (points**2).sum(1)
    k = min(CANDIDATES, n - 1)
    for start in range(0, n, LINK_ROWS):
        own = points[start : start + LINK_ROWS]
        far = square[start : start + LINK_ROWS, None] + square - 2 * own @ points.T
        rows = np.arange(len(own))
        far[rows, start + rows] = np.inf
        near = np.argpartition(far, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), 1, kind="stable"), 1)
        far = np.take_along_axis(far, near, 1)
        p = points[near]
        between = square[near][:, :, None] + square[near][:, None] - 2 * p @ p.transpose(0, 2, 1)
        chosen = np.zeros((len(own), k), bool)
        for j in range(k):  # a candidate counts if it's nearer to the point than to those already chosen
            apart = np.where(chosen, between[:, j], np.inf).min(1)
            chosen[:, j] = (chosen.sum(1) < degree) & (far[:, j] <= apart)
        row, j = np.nonzero(chosen)
        slot = chosen.cumsum(1)[row, j] - 1
        out[start + row, slot] = near[row, j]
        length[start + row, slot] = far[row, j]
    source, slot = np.nonzero(out[:, :degree] >= 0)
    target = out[source, slot]
    order = np.lexsort((length[source, slot], target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < degree
    out[target[fits], degree + place[fits]] = source[fits]
    return out


def build_graph(vectors: np.ndarray, seed: int = 1) -> Graph:
    """Index distinct vectors.  One more dimension evens out their lengths, so that near means a large product."""
    norms = (vectors.astype(np.float64) ** 2).sum(1)
    points = np.hstack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]]).astype(np.float32)
    level = np.floor(-np.log(np.random.default_rng(seed).random(len(points))) / math.log(DEGREE)).astype(int)
    layers = []
    for height in range(level.max(), -1, -1):
        nodes = np.flatnonzero(level >= height)
        links = _links(points[nodes], DEGREE)
        layers.append((nodes.astype(np.int32), np.where(links >= 0, nodes[links], -1).astype(np.int32)))
    return Graph(points, layers)


def search(graph: Graph, queries: np.ndarray, k: int, beam: int = BEAM) -> np.ndarray:
    """Positions of about the ``k`` best vectors for each query, padded with -1."""
    q = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
    rows, n = np.arange(len(q)), len(graph.points)
    at = np.full(len(q), graph.layers[0][0][0])
    for nodes, links in graph.layers[:-1]:
        row_of = np.full(n, -1)
        row_of[nodes] = np.arange(len(nodes))
        score = (graph.points[at] * q).sum(1)
        while True:
            to = links[row_of[at]]
            value = np.where(to >= 0, np.einsum("qkd,qd->qk", graph.points[to], q), -np.inf)
            best = value.argmax(1)
            better = value[rows, best] > score
            if not better.any():
                break
            at = np.where(better, to[rows, best], at)
            score = np.maximum(score, value[rows, best])
    links = graph.layers[-1][1]
    beam = min(max(beam, k), n)
    seen = np.zeros((len(q), n), bool)
    seen[rows, at] = True
    kept, value = np.full((len(q), beam), -1), np.full((len(q), beam), -np.inf)
    kept[:, 0], value[:, 0] = at, (graph.points[at] * q).sum(1)
    opened = np.zeros((len(q), beam), bool)
    live = rows
    while len(live):
        open_value = np.where(opened[live] | (kept[live] < 0), -np.inf, value[live])
        pick = open_value.argmax(1)
        more = open_value[np.arange(len(live)), pick] > -np.inf
        live, pick = live[more], pick[more]
        if not len(live):
            break
        opened[live, pick] = True
        to = links[kept[live, pick]]
        fresh = (to >= 0) & ~seen[live[:, None], to]
        r, c = np.nonzero(fresh)
        # A point can stand twice in a row of links; its second place would be a second entry.
        _, once = np.unique(live[r] * n + to[r, c], return_index=True)
        r, c = r[once], c[once]
        new = np.full(to.shape, -np.inf, np.float32)
        new[r, c] = np.einsum("ed,ed->e", graph.points[to[r, c]], q[live[r]])
        seen[live[r], to[r, c]] = True
        all_value = np.hstack([value[live], new])
        all_kept = np.hstack([kept[live], np.where(new > -np.inf, to, -1)])
        all_opened = np.hstack([opened[live], np.zeros(new.shape, bool)])
        top = np.argpartition(-all_value, beam - 1, axis=1)[:, :beam]
        value[live], kept[live], opened[live] = (np.take_along_axis(x, top, 1) for x in (all_value, all_kept, all_opened))
    order = np.argsort(-value, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(kept, order, 1)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _graph(shard: dict) -> Graph:
    layers = [(np.frombuffer(n, np.int32), np.frombuffer(t, np.int32)) for n, t in zip(shard["nodes"], shard["links"], strict=True)]
    points = np.frombuffer(shard["points"], np.float32).reshape(-1, shard["size"] + 1)
    return Graph(points, [(n, t.reshape(len(n), -1)) for n, t in layers])


def index_vectors(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: size (dimensions), shard, and the graph over its distinct vectors.

    Equal vectors are one node that lists its ids in order, so copies can't wall off
    a part of the graph.  Vectors that are null, zero, or have a component that is
    null or not finite are left out, as are rows without an id.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    shards = max(1, math.ceil(usable.count() / shard_rows))
    dealt = usable.withColumn("size", F.size("embedding")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        ids, x = table["vec_id"].to_numpy(), _matrix(table["embedding"])
        order = np.argsort(ids, kind="stable")
        distinct, node = np.unique(x[order], axis=0, return_inverse=True)
        by_node = np.argsort(node.ravel(), kind="stable")
        graph = build_graph(distinct)
        return pa.table(
            {
                "size": table["size"][:1],
                "shard": table["shard"][:1],
                "vectors": pa.array([distinct.tobytes()], pa.binary()),
                "points": pa.array([graph.points.tobytes()], pa.binary()),
                "ids": pa.array([ids[order][by_node].tobytes()], pa.binary()),
                "id_ends": pa.array([np.cumsum(np.bincount(node.ravel())).tobytes()], pa.binary()),
                "nodes": pa.array([[n.tobytes() for n, _ in graph.layers]], pa.list_(pa.binary())),
                "links": pa.array([[t.tobytes() for _, t in graph.layers]], pa.list_(pa.binary())),
            }
        )

    schema = "size int, shard int, vectors binary, points binary, ids binary, id_ends binary, nodes array<binary>, links array<binary>"
    return stored(dealt.groupBy("size", "shard").applyInArrow(build, schema), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, beam: int = BEAM) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best vectors found for each query but the query itself.

    ``queries`` has vec_id and embedding.  The score is the inner product in double
    precision; equal scores go by vec_id.
    """
    ship_package(queries.sparkSession)
    usable = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    blocks = max(1, math.ceil(usable.count() / QUERY_BLOCK))
    dealt = usable.withColumn("size", F.size("embedding")).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(blocks)).cast("int"))

    def bundle(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "size": table["size"][:1],
                "query_ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
                "queries": pa.array([_matrix(table["embedding"]).tobytes()], pa.binary()),
            }
        )

    def answer(graph: Graph, shard: dict, row: dict) -> pa.RecordBatch:
        q = np.frombuffer(row["queries"], np.float32).reshape(-1, row["size"])
        query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(shard["ids"], np.int64)
        x = np.frombuffer(shard["vectors"], np.float32).reshape(-1, row["size"])
        found = search(graph, q, k + 1, beam)
        who, place = np.nonzero(found >= 0)
        node = found[who, place]
        score = (q[who].astype(np.float64) * x[node].astype(np.float64)).sum(1)
        ends = np.frombuffer(shard["id_ends"], np.int64)
        count = np.minimum(np.diff(ends, prepend=0), k + 1)[node]  # ids are in order: later copies can't rank
        first = np.concatenate([[0], ends])[node]
        member = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        who, score, vec = np.repeat(who, count), np.repeat(score, count), ids[member]
        other = query_ids[who] != vec
        who, score, vec = who[other], score[other], vec[other]
        order = np.lexsort((vec, -score, who))
        who, score, vec = who[order], score[order], vec[order]
        best = np.arange(len(who)) - np.searchsorted(who, who) < k
        return pa.RecordBatch.from_arrays([pa.array(query_ids[who[best]]), pa.array(vec[best]), pa.array(score[best])], names=["query_id", "vec_id", "score"])

    def visit(batches):
        shard = {"size": None, "shard": None}
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["queries"] is None:
                    shard, graph = row, _graph(row)
                elif (row["size"], row["shard"]) == (shard["size"], shard["shard"]):
                    yield answer(graph, shard, row)

    bundles = dealt.groupBy("size", "block").applyInArrow(bundle, "size int, query_ids binary, queries binary")
    last = index.agg(F.max("shard")).first()[0]
    copies = bundles.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last or 0))))
    # In a task, a shard comes first and the blocks that visit it follow.
    nothing = F.lit(None).cast("binary")
    both = index.select("*", nothing.alias("query_ids"), nothing.alias("queries")).unionByName(copies, allowMissingColumns=True)
    visits = both.repartition("size", "shard").sortWithinPartitions("size", "shard", F.col("queries").isNotNull())
    found = visits.mapInArrow(visit, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Approximate nearest neighbours by a small-world graph per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stage_table

#: Links per node above the ground level; the ground level has twice as many.
LINKS = 16
#: Candidates held while a graph is built and while it is searched.
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
#: Rows in a shard, queries in a block, and nodes or queries handled in step.
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
STEP = 256

NODE = "shard int, node int, vector array<float>, ids array<long>, links array<array<int>>"
FOUND = "query_id long, vec_id long, score double"


def beam_search(
    links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph ``links`` from each query's ``entries`` towards larger inner
    products, and return the ``width`` best nodes found and their products, best
    first; -1 marks unused places. All queries take each step together."""
    count = len(queries)
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True
    nodes = np.full((count, width), -1)
    scores = np.full((count, width), -np.inf, np.float32)
    opened = np.zeros((count, width), bool)
    active, fresh = np.arange(count), entries
    while len(active):
        fresh = np.where(seen[active[:, None], fresh], -1, fresh)
        seen[active[:, None], fresh] = True
        near = np.einsum("qnd,qd->qn", vectors[fresh], queries[active])
        near[fresh < 0] = -np.inf
        both = np.concatenate([scores[active], near], axis=1)
        best = np.argsort(-both, axis=1, kind="stable")[:, :width]
        pick = lambda old, new: np.take_along_axis(np.concatenate([old[active], new], axis=1), best, axis=1)
        nodes[active], opened[active] = pick(nodes, fresh), pick(opened, np.zeros(fresh.shape, bool))
        scores[active] = np.take_along_axis(both, best, axis=1)
        closed = opened[active] | (nodes[active] < 0)
        going = ~closed.all(axis=1)
        active, place = active[going], np.argmin(closed, axis=1)[going]
        opened[active, place] = True
        fresh = links[nodes[active, place]]
    return nodes, scores


def spread_links(vectors: np.ndarray, nodes: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidate ``nodes``, best first, up to ``most`` that are no
    closer to one already chosen than to the row's own node; places left over go
    to the best of the rest."""
    alike = np.einsum("rad,rbd->rab", vectors[nodes], vectors[nodes])
    chosen = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        hidden = (chosen & (alike[:, i] > scores[:, i, None])).any(axis=1)
        chosen[:, i] = ~hidden & (nodes[:, i] >= 0) & (chosen.sum(axis=1) < most)
    order = np.argsort(~chosen * 2 + (nodes < 0), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(nodes, order, axis=1)


def add_back_links(links: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> None:
    """Link the neighbours of the ``new`` nodes back to them, keeping the best
    where a node then has too many."""
    most = links.shape[1]
    source = np.repeat(new, most)
    target = links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    product = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-product, target))
    source, target = source[order], target[order]
    changed, first, count = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(first, count)
    added = np.full((len(changed), most), -1)
    keep = rank < most
    added[np.repeat(np.arange(len(changed)), count)[keep], rank[keep]] = source[keep]
    nodes = np.concatenate([links[changed], added], axis=1)
    scores = np.einsum("rnd,rd->rn", vectors[nodes], vectors[changed])
    scores[nodes < 0] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")
    links[changed] = spread_links(
        vectors, np.take_along_axis(nodes, best, axis=1), np.take_along_axis(scores, best, axis=1), most
    )


def descend(levels: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The node to enter the next level at, found through the levels above."""
    entry = np.zeros((len(queries), 1), np.int64)
    for links in levels:
        entry = beam_search(links, vectors[: len(links)], queries, entry, 4)[0][:, :1]
    return entry


def level_sizes(count: int) -> list[int]:
    """Nodes on each level, top first: each has a ``LINKS``-th of the one below."""
    sizes = [count]
    while sizes[-1] > 4 * LINKS:
        sizes.append(-(-sizes[-1] // LINKS))
    return sizes[::-1]


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of every level, top first. A level holds the first nodes;
    the order of ``vectors`` must be random. Vectors have equal length."""
    levels: list[np.ndarray] = []
    for size in level_sizes(len(vectors)):
        most = 2 * LINKS if size == len(vectors) else LINKS
        links = np.full((size, most), -1)
        done = 0
        while done < size:
            # A step never outgrows what is linked, so most neighbours are there.
            new = np.arange(done, min(size, done + max(1, min(done, STEP))))
            among = vectors[new] @ vectors[new].T
            among[np.triu_indices(len(new))] = -np.inf
            nearest = np.argsort(-among, axis=1)[:, : min(len(new), most)]
            nodes, scores = new[nearest], np.take_along_axis(among, nearest, axis=1)
            if done:
                entry = descend(levels, vectors, vectors[new])
                entry = np.concatenate([np.where(entry < done, entry, 0), np.zeros_like(entry)], axis=1)
                entry[entry[:, 0] == 0, 1] = -1
                old, old_scores = beam_search(links, vectors[:size], vectors[new], entry, BUILD_WIDTH)
                nodes, scores = np.concatenate([old, nodes], axis=1), np.concatenate([old_scores, scores], axis=1)
            nodes = np.where(np.isneginf(scores), -1, nodes)
            best = np.argsort(-scores, axis=1, kind="stable")
            chosen = spread_links(
                vectors, np.take_along_axis(nodes, best, axis=1), np.take_along_axis(scores, best, axis=1), most
            )
            links[new, : chosen.shape[1]] = chosen
            add_back_links(links, vectors, new)
            done += len(new)
        levels.append(links)
    return levels


def level_vectors(vectors: np.ndarray) -> np.ndarray:
    """Add one component that gives all vectors the length of the longest, so
    that the largest inner product is also the smallest distance."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def matrix(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.array(column.combine_chunks().flatten().to_numpy(zero_copy_only=False), kind).reshape(len(column), -1)


def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
    """The graph of one shard, a row per node. Equal vectors are one node with
    all their ids, so that copies don't use up each other's links."""
    rows = rows.sort_by("vec_id")
    vectors, ids = matrix(rows["vector"], np.float32), rows["vec_id"].to_numpy()
    vectors, node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(len(ids)).permutation(len(vectors))
    vectors, node = vectors[order], np.argsort(order)[node.ravel()]
    levels = build_graph(level_vectors(vectors))
    by_node = np.argsort(node, kind="stable")
    bounds = np.searchsorted(node[by_node], np.arange(len(vectors) + 1))
    return pa.table({
        "shard": pa.array(np.full(len(vectors), key[0].as_py()), pa.int32()),
        "node": pa.array(np.arange(len(vectors)), pa.int32()),
        "vector": pa.array(list(vectors), pa.list_(pa.float32())),
        "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[by_node])),
        "links": pa.array(
            [[links[i] for links in levels if i < len(links)] for i in range(len(vectors))], pa.list_(pa.list_(pa.int32()))
        ),
    })


def search_shard(top: int):
    """A function that finds the ``top`` vectors of a shard for a block of queries."""

    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not nodes.num_rows or not queries.num_rows:
            return empty
        nodes = nodes.sort_by("node")
        vectors, held = matrix(nodes["vector"], np.float32), nodes["ids"].to_pylist()
        links = nodes["links"].to_pylist()
        depth = len(links[0])
        levels = [
            np.array([each[up - depth] for each in links if len(each) >= depth - up]) for up in range(depth)
        ]
        asked, query_ids = matrix(queries["vector"], np.float32), queries["vec_id"].to_numpy()
        found = []
        for at in range(0, len(asked), STEP):
            some = asked[at : at + STEP]
            entry = descend(levels[:-1], vectors, some)
            near, _ = beam_search(levels[-1], vectors, some, entry, max(SEARCH_WIDTH, top + 1))
            near = near[:, : top + 1]
            exact = np.einsum("qnd,qd->qn", vectors[near].astype(np.float64), some.astype(np.float64))
            for query_id, places, scores in zip(query_ids[at : at + STEP].tolist(), near.tolist(), exact.tolist()):
                for place, score in zip(places, scores):
                    if place >= 0:
                        ids = [i for i in held[place][: top + 1] if i != query_id][:top]
                        found.extend((query_id, i, score) for i in ids)
        return pa.table(dict(zip(empty.column_names, zip(*found)))).cast(empty.schema) if found else empty

    return search


def index_vectors(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """Index all ``vectors`` (``vec_id``, ``vector``) and return the stored graphs
    and the number of shards, whose rows are dealt by a hash of their id."""
    shards = max(1, -(-vectors.count() // shard_rows))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return stage_table(dealt.groupBy("shard").applyInArrow(index_shard, NODE), "graph"), shards


def nearest(vectors: DataFrame, queries: DataFrame, top: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each of ``queries``, about the ``top`` of ``vectors`` with the largest
    inner product, itself left out: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``vector``, an array of numbers. Null or zero vectors
    and those with null or non-finite components take no part. Equal scores rank
    by id. Every block of queries searches every shard; the shards' results are
    merged by score.
    """
    graphs, shards = index_vectors(usable(vectors), shard_rows)
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    each = lambda name, count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    spread = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), each("shard", shards))
    found = (
        graphs.select("*", each("block", blocks)).groupBy("shard", "block")
        .cogroup(spread.groupBy("shard", "block")).applyInArrow(search_shard(top), FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be compared."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    some = F.exists("vector", lambda x: x != 0)
    return vectors.select("vec_id", F.col("vector").cast("array<float>")).where(F.forall("vector", finite) & some)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").withColumnRenamed("embedding", "vector")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)

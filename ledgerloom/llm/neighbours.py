"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected onto ``DIMENSIONS`` random directions drawn from the normal distribution.  For a
vector at distance d, the squared projected distance divided by d squared then follows a
chi-square distribution, whatever the data.  A kd-tree over the projections hands out candidates in
order of projected distance; each is verified on its original vector.  The search stops once
the distribution says that a closer vector would, with probability ``CONFIDENCE``, have turned up already.

All vectors are indexed, in blocks of bounded size with one tree each.  Queries travel in packets
to every block, and the best of all blocks are merged.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8          # even, so that the chi-square distribution has a closed form
LEAF = 64               # vectors in a leaf of the tree
CONFIDENCE = 0.95
BLOCK_ROWS = 16_384
PACKET = 1024           # queries that travel together


def chi_square_cdf(x: np.ndarray) -> np.ndarray:
    """Distribution function for ``DIMENSIONS`` (even) degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


def directions(width: int) -> np.ndarray:
    return np.random.default_rng(width).normal(size=(width, DIMENSIONS))


class ProjectedTree:
    """Distinct vectors in the leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int):
        # Copies of one vector are one point with its ``most`` smallest ids.
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        starts = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
        sizes = np.minimum(np.diff(np.r_[starts, len(ids)]), most)
        points = vectors[starts].astype(np.float64)
        projected = points @ directions(vectors.shape[1])
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            part = todo.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            widest = np.ptp(projected[part], axis=0).argmax()
            part = part[np.argpartition(projected[part, widest], len(part) // 2)]
            todo += [part[:len(part) // 2], part[len(part) // 2:]]
        self.low = np.array([projected[p].min(axis=0) for p in leaves])
        self.high = np.array([projected[p].max(axis=0) for p in leaves])
        self.members = np.full((len(leaves), LEAF), -1)
        for row, part in zip(self.members, leaves):
            row[:len(part)] = part
        self.ids, self.starts, self.sizes, self.points, self.most = ids, starts, sizes, points, most

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances and points of the nearest ``most`` found for each query, nearest first; -1 where there are fewer."""
        shown = queries @ directions(queries.shape[1])
        gap = np.maximum(np.maximum(self.low - shown[:, None], shown[:, None] - self.high), 0)
        gap = (gap * gap).sum(axis=2)
        order = np.argsort(gap, axis=1, kind="stable")
        gap = np.take_along_axis(gap, order, axis=1)
        best = np.full((len(queries), self.most), np.inf)
        found = np.full((len(queries), self.most), -1)
        active = np.arange(len(queries))
        for step in range(order.shape[1]):
            members = self.members[order[active, step]]
            difference = self.points[members] - queries[active, None]
            distance = np.where(members < 0, np.inf, np.sqrt(np.einsum("ijk,ijk->ij", difference, difference)))
            distance, members = np.hstack([best[active], distance]), np.hstack([found[active], members])
            first_id = np.where(members < 0, np.iinfo(np.int64).max, self.ids[self.starts[members]])
            keep = np.lexsort((first_id, distance), axis=1)[:, :self.most]
            best[active], found[active] = np.take_along_axis(distance, keep, 1), np.take_along_axis(members, keep, 1)
            if step + 1 == order.shape[1]:
                break
            worst = best[active, -1]
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = gap[active, step + 1] / (worst * worst)
            ratio = np.where(worst == 0, np.where(gap[active, step + 1] > 0, np.inf, 0), ratio)
            active = active[chi_square_cdf(ratio) < CONFIDENCE]
            if not len(active):
                break
        return best, found


def _stacked(rows: pd.DataFrame) -> bytes:
    """Ids and equally long vectors as one binary value."""
    out = io.BytesIO()
    np.savez(out, ids=rows.vec_id.to_numpy(np.int64), vectors=np.stack(rows.embedding).astype(np.float64))
    return out.getvalue()


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, width) of the vectors that take part: not NULL, empty or zero, and without
    NULL or non-finite components.  A repeated vec_id counts once, with its smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("width", F.size("embedding")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest ``vectors`` found for each of ``queries``
    (both vec_id, embedding), by Euclidean distance; equally near ones by vec_id.

    A query's own vec_id is no neighbour of it.  Vectors of different lengths are not compared.
    Fewer than ``k`` rows come back where there are fewer vectors.
    """
    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    packets = max(1, -(-queries.count() // PACKET))
    pack = lambda rows: pd.DataFrame({"width": rows.width[:1], "part": rows.part[:1], "content": [_stacked(rows)]})
    packed = lambda rows, parts: (rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                                  .groupBy("width", "part").applyInPandas(pack, "width int, part long, content binary"))
    asked = packed(queries, packets).select("width", F.col("content").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("part"))

    def search(parts):
        for part in parts:
            for content, wanted in zip(part.content, part.queries):
                block, packet = np.load(io.BytesIO(content)), np.load(io.BytesIO(wanted))
                tree = ProjectedTree(block["ids"], block["vectors"], k + 1)
                ids, places = packet["ids"], packet["vectors"]
                for i in range(0, len(ids), 128):
                    yield _neighbours(tree, ids[i:i + 128], *tree.search(places[i:i + 128]), k)

    found = packed(vectors, blocks).join(asked, ["width", "part"]).mapInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _neighbours(tree: ProjectedTree, queries: np.ndarray, distance: np.ndarray, points: np.ndarray, k: int) -> pd.DataFrame:
    """The ids behind the points found, at most ``k`` for each query."""
    query, place = np.nonzero(points >= 0)
    point = points[query, place]
    sizes = tree.sizes[point]
    at = np.repeat(tree.starts[point] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    rows = pd.DataFrame({"query_id": np.repeat(queries[query], sizes), "vec_id": tree.ids[at], "score": np.repeat(distance[query, place], sizes)})
    rows = rows[rows.query_id != rows.vec_id].sort_values(["query_id", "score", "vec_id"])
    return rows[rows.groupby("query_id").cumcount() < k]


def nearest_embeddings(spark, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)

"""Nearest neighbours by inner product through a few stable projections.

One more coordinate gives all vectors the same length, so that the largest
inner product is the smallest distance.  Gaussian projections to ``PROJECTIONS``
dimensions change a squared distance by a chi-square factor.  A kd-tree over the
projected points hands a query its neighbours in rising projected distance;
each is verified on the original vectors, until the chi-square test says that
a nearer one left unseen is unlikely.

Vectors are indexed in blocks of bounded size, and the query set meets every
block in blocks of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 8
LEAF = 32
#: Vectors in one index, and queries searched together.
BLOCK_ROWS = 1 << 14
QUERY_ROWS = 1 << 12


def chi_square_bound(confidence: float, freedom: int = PROJECTIONS) -> float:
    """The value that a chi-square variable of even ``freedom`` stays below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        above = math.exp(-mid / 2) * sum((mid / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (mid, high) if 1 - above < confidence else (low, mid)
    return high


class ProjectedTree:
    """kd-tree leaves over projected vectors, each with its bounding box."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        edges, stack = [], [(0, len(points))]
        while stack:
            a, b = stack.pop()
            if b - a <= LEAF:
                edges.append((a, b))
                continue
            part = points[self.order[a:b]]
            axis = np.argmax(part.max(0) - part.min(0))
            mid = (a + b) // 2
            self.order[a:b] = self.order[a:b][np.argpartition(part[:, axis], mid - a)]
            stack += [(a, mid), (mid, b)]
        self.starts, self.ends = np.array(sorted(edges)).T
        sorted_points = points[self.order]
        self.low = np.minimum.reduceat(sorted_points, self.starts)
        self.high = np.maximum.reduceat(sorted_points, self.starts)

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from the point to the box of every leaf."""
        away = np.maximum(self.low - point, 0) + np.maximum(point - self.high, 0)
        return np.einsum("ij,ij->i", away, away)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten() if len(vectors) else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _distinct(ids: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different vectors, and for each the smallest ids that carry it."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], np.ascontiguousarray(vectors[order]) + 0.0  # -0.0 equals 0.0
    _, first, of = np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    by_vector = np.argsort(of, kind="stable")
    groups = np.split(ids[by_vector], np.cumsum(np.bincount(of))[:-1])
    return rows[first], [np.unique(g)[:copies] for g in groups]


def search_block(queries: pa.Table, block: pa.Table, k: int, longest: float, bound: float) -> pa.Table:
    """The nearest ``k`` vectors of one block for every query."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(block):
        vectors, ids = _distinct(block.column("vec_id").to_numpy(), _matrix(block.column("vector")), k + 1)
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(np.maximum(longest - lengths, 0))
        axes = np.random.default_rng(3).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        tree = ProjectedTree(vectors @ axes[:-1] + rest[:, None] * axes[-1])
        vectors = vectors[tree.order]
        asked = _matrix(queries.column("vector"))
        for query_id, q, point in zip(queries.column("vec_id").to_pylist(), asked, asked @ axes[:-1]):
            reach = tree.leaf_distances(point)
            leaves = np.argsort(reach)
            scores, rows, done, take = np.zeros(0), np.zeros(0, np.int64), 0, 16
            while done < len(leaves):
                if len(scores) > k:
                    farthest = max(0.0, q @ q + longest - 2 * scores.min())
                    if reach[leaves[done]] > bound * farthest:
                        break
                now = leaves[done : done + take]
                new = np.concatenate([np.arange(tree.starts[i], tree.ends[i]) for i in now])
                scores, rows = np.append(scores, vectors[new] @ q), np.append(rows, new)
                if len(scores) > k + 1:
                    best = np.argpartition(-scores, k)[: k + 1]
                    scores, rows = scores[best], rows[best]
                done, take = done + take, 2 * take
            exact = np.einsum("ij,j->i", vectors[rows], q)  # the same for equal vectors in every block
            found = [(-s, i) for s, r in zip(exact.tolist(), tree.order[rows].tolist()) for i in ids[r].tolist() if i != query_id]
            found = sorted(found)[:k]
            out["query_id"] += [query_id] * len(found)
            out["vec_id"] += [i for _, i in found]
            out["score"] += [-s for s, _ in found]
    return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = 0.92) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product with each query.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the query rows.  Each
    neighbour is found with a probability of at least ``confidence``.  Equal
    scores are ranked by vec_id; a vec_id is never its own neighbour, and rows
    that repeat both id and vector count once.  Vectors that are null, zero or
    hold null or non-finite parts take no part, nor do null ids or vectors of
    another length than most.
    """
    part = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.select("vec_id", part.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    known = usable.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n"), F.count_if("asks").alias("asks"), F.max(length).alias("longest")
    ).orderBy(F.desc("n"), "width").first()
    if known is None:
        return vectors.limit(0).selectExpr(
            "vec_id as query_id", "0 as rank", "vec_id", "double(0) as score"
        )
    usable = usable.where(F.size("vector") == known["width"])
    blocks, query_blocks = -(-known["n"] // BLOCK_ROWS), -(-known["asks"] // QUERY_ROWS) or 1

    def placed(rows: DataFrame, name: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own side, for every block of the other."""
        return rows.select(
            "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("long").alias(name),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    queries = placed(usable.where("asks").dropDuplicates(["vec_id"]), "part", query_blocks, "block", blocks)
    rows = placed(usable, "block", blocks, "part", query_blocks)
    longest, bound = float(known["longest"]), chi_square_bound(confidence)
    found = queries.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInArrow(
        lambda asked, block: search_block(asked, block, k, longest, bound),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

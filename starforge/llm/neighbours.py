"""Nearest neighbours through a few stable projections, a kd-tree and a chi-square stopping test.

Gaussian projections keep distances in a known way: the squared projected distance over the squared
true one follows a chi-square law. Candidates are therefore verified in order of projected distance
until it is unlikely that a nearer vector is still to come.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Projections, vectors in a leaf of the tree, and vectors or queries handled by one task at a time.
PROJECTIONS, LEAF, BLOCK = 8, 32, 8192
#: How sure the stopping test must be that no nearer vector is left.
CERTAINTY = 0.98


def chi_square(x: np.ndarray) -> np.ndarray:
    """The chi-square distribution function with ``PROJECTIONS`` (an even number) degrees of freedom."""
    half = np.minimum(x, 1400.0) / 2
    return 1.0 - np.exp(-half) * sum(half**j / math.factorial(j) for j in range(PROJECTIONS // 2))


def kd_leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(order, starts, low, high): points grouped into leaves by median cuts, and the leaves' boxes."""
    order = np.arange(len(points))
    cuts, todo = [0], [(0, len(points))]
    while todo:
        a, b = todo.pop()
        if b - a <= LEAF:
            cuts.append(b)
            continue
        own = points[order[a:b]]
        axis = int(np.argmax(own.max(0) - own.min(0)))
        middle = (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(own[:, axis], middle)]
        todo += [(a + middle, b), (a, a + middle)]
    starts = np.array(cuts)
    sorted_points = points[order]
    return order, starts, np.minimum.reduceat(sorted_points, starts[:-1]), np.maximum.reduceat(sorted_points, starts[:-1])


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query its k nearest (ids, distances) among ``vectors``, nearest first.

    Vectors with the query's own id are passed over; equal distances are ordered by id.
    """
    lines = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
    order, starts, low, high = kd_leaves(vectors @ lines)
    vectors, ids = vectors[order], ids[order]
    found = []
    for query, name, place in zip(queries, own, queries @ lines, strict=True):
        gap = np.maximum(np.maximum(low - place, place - high), 0.0)
        near = (gap * gap).sum(1)
        leaves = np.argsort(near, kind="stable")
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
        done, step = 0, 4
        while done < len(leaves):
            rows = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in leaves[done : done + step]])
            rows = rows[ids[rows] != name]
            away = vectors[rows] - query
            best_ids, best = np.append(best_ids, ids[rows]), np.append(best, np.sqrt((away * away).sum(1)))
            keep = np.lexsort((best_ids, best))[:k]
            best_ids, best = best_ids[keep], best[keep]
            done, step = done + step, 2 * step
            if done < len(leaves) and len(best) == k and (best[-1] == 0 and near[leaves[done]] > 0 or best[-1] > 0 and chi_square(near[leaves[done]] / best[-1] ** 2) >= CERTAINTY):
                break
        found.append((best_ids, best))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the k nearest of all ``vectors`` for each query.

    The score is the Euclidean distance of the original vectors in double precision; equal distances
    are ordered by key. Null and zero vectors and those with null or non-finite components take no
    part, and vectors meet only those of their own length. Queries and vectors meet block by block,
    so no task holds more than a block of each. Repeated rows count as often as they occur, but never
    as neighbours of a query with their key.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where("id is not null and v is not null")
        sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
        return rows.where(sound)

    blocks = vectors.count() // BLOCK + 1
    query_blocks = queries.count() // BLOCK + 1
    deal = lambda n: F.pmod(F.xxhash64("id", F.lit(3)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = usable(vectors).select("id", "v", F.size("v").alias("d"), deal(blocks).alias("b"), every(query_blocks).alias("q"))
    right = usable(queries).select("id", "v", F.size("v").alias("d"), deal(query_blocks).alias("q"), every(blocks).alias("b"))

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table["v"].combine_chunks()
        return table["id"].to_numpy(), column.flatten().to_numpy().reshape(len(column), -1)

    def run(near: pa.Table, asked: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(near) and len(asked):
            (ids, points), (names, places) = arrays(near), arrays(asked)
            for name, (found, away) in zip(names, search(points, ids, places, names, k), strict=True):
                for column, part in zip(columns, (np.full(len(found), name), found, away), strict=True):
                    column.append(part)
        return pa.table([pa.array(np.concatenate(c)) for c in columns], ["query_id", "id", "score"])

    pairs = left.groupBy("d", "b", "q").cogroup(right.groupBy("d", "b", "q")).applyInArrow(run, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")

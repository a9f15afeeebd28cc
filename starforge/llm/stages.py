"""Stored intermediate results, checked broadcasts and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.session import fresh_dir, shared_dir

#: Bytes up to which a table is sent whole to every executor.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later stages start from the files, so a lost executor costs no recomputation of earlier ones.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` marked for broadcast if its rows, counted, take at most ``BROADCAST_BYTES``.

    A larger table is left to the planner, which then shuffles both sides.
    """
    most = BROADCAST_BYTES // row_bytes
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def by_tile(batches: Iterator[pa.RecordBatch], together: int = 0, size: str = "size") -> Iterator[pa.Table]:
    """The rows of each tile; they arrive sorted by their first column, the tile.

    With ``together``, tiles are joined until their rows' ``size`` adds up to that much.
    """
    held: list[pa.RecordBatch] = []
    total, now = 0, None
    for batch in batches:
        tiles = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], tiles[1:] != tiles[:-1], [True]))) if len(tiles) else np.zeros(1, int)
        sizes = np.concatenate(([0], np.cumsum(batch[size].to_numpy()))) if together else None
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if held and tiles[a] != now and total >= together:
                yield pa.Table.from_batches(held)
                held, total = [], 0
            now = tiles[a]
            held.append(batch.slice(a, b - a))
            total += int(sizes[b] - sizes[a]) if together else 0
    if held:
        yield pa.Table.from_batches(held)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates large-star and small-star steps: every node is linked to the smallest neighbour,
    first those above it, then those below, until nothing changes. Each step is one aggregation
    and one join, so a node with very many neighbours is never gathered in one task. Edges with a
    null end and loops are ignored.
    """
    shared_dir(edges.sparkSession)
    a, b = F.col("a"), F.col("b")

    def ordered(df: DataFrame) -> DataFrame:
        return df.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    now = ordered(edges).checkpoint()
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if mark == before:
            return now.select(a.alias("node"), b.alias("component")).union(now.select(b, b).distinct())
        before = mark
        both = now.union(now.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        large = ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        now = ordered(small).checkpoint()


def write_raw(parts: DataFrame, path: str, last: str) -> None:
    """Write binary values as they are, one file per partition, to any folder that Spark can write.

    Every value must end with the byte ``last``: Spark's text writer puts that byte after each row,
    so the values are handed over without it. The result is their bytes and nothing else.
    """
    value = F.col(parts.columns[0])
    parts.select(F.substring(value, F.lit(1), F.length(value) - 1).cast("string")).write.option("lineSep", last).text(path)

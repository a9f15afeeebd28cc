"""Packing token sequences of fixed length: large pieces are matched in pairs, small ones fill gaps.

Which lengths share a sequence depends only on how often each length occurs, so the driver plans on
one count per length, however many documents there are. Spark then numbers the pieces of each length
and looks their places up in that plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from starforge.llm.stages import broadcast_if_small, stored
from starforge.llm.textarrays import byte_slices
from starforge.llm.tokens import Encoder, binary_column


def fit(counts: list[int] | np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Plan the sequences for counts[n] pieces of length n; the capacity is the greatest length.

    Returns (length, first, count, sequence, offset): the pieces of that length numbered from
    ``first`` go, one each, to ``count`` sequences from ``sequence`` on, at ``offset``. Pieces above
    a third of the capacity are at most two to a sequence: the longest ones choose first, each the
    longest partner that fits, which gives the most pairs possible. Smaller pieces follow by falling
    length, each into the tightest gap. A length's pieces are placed in bulk, so the work depends on
    the capacity and not on the number of pieces.
    """
    capacity = len(counts) - 1
    left = [int(n) for n in counts]
    placed = [0] * (capacity + 1)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, placed[length], count, sequence, offset))
        placed[length] += count
        left[length] -= count

    third = capacity // 3
    for length in range(capacity, third, -1):
        partner = min(length, capacity - length)
        while left[length]:
            while partner > third and not left[partner]:
                partner -= 1
            if partner <= third or (partner == length and left[length] == 1):
                partner = partner - 1 if partner == length else partner
                if partner > third:
                    continue
                n = left[length]
                put(length, n, sequences, 0)
                gaps[capacity - length].append((sequences, n))
            else:
                n = left[length] // 2 if partner == length else min(left[length], left[partner])
                put(length, n, sequences, 0)
                put(partner, n, sequences, length)
                gaps[capacity - length - partner].append((sequences, n))
            sequences += n
    for length in range(third, 0, -1):
        gap = length
        while left[length]:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if not gaps[gap]:
                n = -(-left[length] // (capacity // length))
                gaps[capacity].append((sequences, n))
                sequences += n
            first, n = gaps[gap].pop()
            each = min(gap // length, left[length])
            use = min(n, left[length] // each)
            for k in range(each):
                put(length, use, first, capacity - gap + k * length)
            if use < n:
                gaps[gap].append((first + use, n - use))
            gaps[gap - each * length].append((first, use))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every document with ``end_id`` after them, cut so that no piece exceeds ``capacity``.

    Only the first piece of a longer document may be shorter than the capacity. Returns (key, piece,
    start, length, ids, task, nth); ids are 32-bit little-endian, and nth numbers the pieces of one
    length within a task.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.load(tokenizer)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows, data, offsets in byte_slices(batch.column(1), 1 << 22):
                ids, counts = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
                counts = counts + 1
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = counts - (pieces - 1) * capacity
                length = np.where(piece == 0, head[doc], capacity)
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                keys = batch.column(0).slice(rows.start, len(counts)).take(pa.array(doc))
                yield pa.record_batch(
                    [keys, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), binary_column(ids, length), pa.array(np.full(len(doc), task), pa.int32()), pa.array(nth)],
                    ["key", "piece", "start", "length", "ids", "task", "nth"],
                )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids binary, task int, nth long").withColumnRenamed("key", key)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: (key, piece, start, length, ids, sequence_id, offset). A null or empty
    text is its end token alone; a repeated row is packed once for each time it occurs; an empty table
    gives no rows; other columns are left out.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, key, text), "token-pieces")
    tallies = pieces.groupBy("task", "length").agg(F.count("*").alias("n")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in tallies.groupBy("length").agg(F.sum("n")).toLocalIterator():
        counts[length] = n
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tallies.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    plan = docs.sparkSession.createDataFrame(fit(counts), "length long, first long, count long, sequence long, offset long")
    rank = F.col("before") + F.col("nth")
    ranked = pieces.join(broadcast_if_small(firsts, 24), ["task", "length"]).withColumn("rank", rank)
    inside = (ranked.length == plan.length) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("count"))
    return ranked.join(F.broadcast(plan), inside).select(
        key, "piece", "start", ranked.length, "ids", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the packed sequences, their pieces joined in order of offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))

"""Token files: documents' ids in key order, range-coded, with an index of the documents.

A file is a run of sections, each with whole documents. A section is, little-endian: ``TKS1``, the size
of its index (32 bits), the CRC-32 of the index (32 bits), the index, and the blocks of
``rangecoder`` that hold its ids. The index is a compressed Arrow stream of keys and numbers of ids,
with the file's place among the files in its schema.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.llm import rangecoder
from starforge.llm.stages import write_raw
from starforge.llm.textarrays import byte_slices
from starforge.llm.tokens import Encoder, binary_column

MAGIC = b"TKS1"


class BadSection(ValueError):
    """A section whose index is cut short or damaged."""


def _section(keys: pa.Array, counts: np.ndarray, ids: np.ndarray, alphabet: int, place: int) -> bytes:
    index = pa.record_batch([keys, pa.array(counts)], ["key", "count"]).replace_schema_metadata({"place": str(place)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as out:
        out.write_batch(index)
    packed = zlib.compress(sink.getvalue())
    most = rangecoder.BLOCK_IDS
    blocks = [rangecoder.encode_block(ids[i : i + most], alphabet) for i in range(0, max(len(ids), 1), most)]
    return b"".join([MAGIC, len(packed).to_bytes(4, "little"), zlib.crc32(packed).to_bytes(4, "little"), packed, *blocks])


def _indexes(data: memoryview) -> Iterator[tuple[pa.Array, np.ndarray, int, int]]:
    """(keys, counts, place, position of the blocks) of every section of a file."""
    at = 0
    while at < len(data):
        size = int.from_bytes(data[at + 4 : at + 8], "little")
        packed = data[at + 12 : at + 12 + size]
        if data[at : at + 4] != MAGIC or zlib.crc32(packed) != int.from_bytes(data[at + 8 : at + 12], "little"):
            raise BadSection(f"no sound section at byte {at}")
        index = pa.ipc.open_stream(zlib.decompress(packed)).read_next_batch()
        at += 12 + size
        counts = index.column(1).to_numpy()
        yield index.column(0), counts, int(index.schema.metadata[b"place"]), at
        for _ in range(max(1, -(-int(counts.sum()) // rangecoder.BLOCK_IDS))):
            at += 8 + int.from_bytes(data[at + 4 : at + 8], "little") + 5


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole documents, each with ``end_id`` after it, and write them in ascending key order.

    Null texts count as empty and null keys come first. Documents with equal keys lie side by side in
    any order. Other columns are left out; an empty table gives no sections.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = Encoder.load(tokenizer), TaskContext.get().partitionId()
        alphabet = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def section() -> pa.RecordBatch:
            keys, counts, ids = zip(*held, strict=True)
            held.clear()
            data = _section(pa.concat_arrays(keys), np.concatenate(counts), np.concatenate(ids), alphabet, place)
            return pa.record_batch([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            for rows, data, offsets in byte_slices(batch.column(1)):
                ids, counts = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
                if held and sum(len(x[2]) for x in held) + len(ids) > rangecoder.BLOCK_IDS:
                    yield section()
                held.append((batch.column(0).slice(rows.start, len(counts)), counts + 1, ids))
        if held:
            yield section()

    ordered = source.repartitionByRange("key").sortWithinPartitions("key")
    write_raw(ordered.mapInArrow(run, "value binary"), path, "\n")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """(key, start, n_tokens, ids) of every document in the files at ``path``.

    ``start`` is the number of ids in all documents before it; ids are 32-bit little-endian. A damaged
    section or block fails the read.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found = [(place, int(counts.sum())) for _, counts, place, _ in _indexes(memoryview(content.as_buffer()).cast("B"))]
                yield pa.record_batch([pa.array([found[0][0]], pa.int32()), pa.array([sum(n for _, n in found)])], ["place", "total"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, start = memoryview(content.as_buffer()).cast("B"), 0
                for keys, counts, place, at in _indexes(data):
                    blocks, left = [], int(counts.sum())
                    while left:
                        ids, taken = rangecoder.decode_block(data[at:])
                        blocks.append(ids)
                        at, left = at + taken, left - len(ids)
                    starts = start + np.cumsum(counts) - counts
                    start += int(counts.sum())
                    ids = binary_column(np.concatenate(blocks), counts)
                    yield pa.record_batch([keys, pa.array(starts), pa.array(counts), ids, pa.array(np.full(len(counts), place), pa.int32())], ["key", "start", "n_tokens", "ids", "place"])

    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.mapInArrow(totals, "place int, total long").withColumn("before", F.coalesce(F.sum("total").over(before), F.lit(0)))
    rows = files.mapInArrow(documents, f"key {key_type}, start long, n_tokens long, ids binary, place int")
    # One row per file.
    return rows.join(F.broadcast(sizes), "place").select(F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")

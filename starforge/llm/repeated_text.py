"""Removal of long strings that occur more than once anywhere in the documents.

Every string of the given length is filed under the rarest-looking piece of text within it, its
anchor: the piece with the smallest hash. Equal strings have equal anchors, so only fragments of text
around one anchor have to meet. Long fragments are cut into overlapping parts. They are sent to tasks of bounded size, which find the repeated
strings by interval expansion on a Burrows-Wheeler transform.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm import textarrays
from starforge.llm.stages import broadcast_if_small, by_tile, stored
from starforge.llm.suffixes import repeated_starts

#: Bytes of an anchor, bytes of one anchor's fragments in a block, and bytes searched together.
ANCHOR, TILE, TOGETHER = 64, 1 << 19, 1 << 19
#: Most strings that start in one fragment.
STARTS = 1 << 14


def fragments(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, end, again) of the pieces of text whose strings of ``length`` bytes share an anchor.

    Every string that lies within one text is in exactly one piece. ``again`` tells whether the anchor
    occurs more than once in the piece, which can then hold a string twice. Text that repeats itself at
    short distance has one anchor throughout; it is cut into pieces of ``STARTS`` strings.
    """
    anchor = min(ANCHOR, length)
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(bool)
    hashes, size, span = textarrays.rolling_hashes(text, anchor), 1, length - anchor + 1
    least = hashes
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(least)] - np.arange(len(least))
    whole = room >= length
    first = np.ones(len(least), bool)
    first[1:] = (least[1:] != least[:-1]) | ~whole[:-1]
    begin = np.flatnonzero(first)
    last = np.append(begin[1:], len(least))
    begin, last = begin[whole[begin]], last[whole[begin]]
    # A run ends where its text has no room for another string.
    last = np.minimum(last, begin + room[begin] - length + 1)
    seen = np.concatenate(([0], np.cumsum(hashes[: len(least)] == least)))
    after = hashes[last[:, None] + np.arange(span - 1)] == least[begin][:, None]
    again = seen[last] - seen[begin] + after.sum(1) > 1
    parts = -(-(last - begin) // STARTS)
    run = np.repeat(np.arange(len(begin)), parts)
    start = begin[run] + STARTS * (np.arange(len(run)) - (np.cumsum(parts) - parts)[run])
    return least[start], start, np.minimum(start + STARTS, last[run]) - 1 + length, again[run]


def _find(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text, offsets in textarrays.byte_slices(batch.column(1)):
                anchor, start, end, again = fragments(text, offsets, length)
                owner = np.searchsorted(offsets, start, side="right") - 1
                content = textarrays.span_hashes(text, start, end)
                doc = batch.column(0).slice(rows.start, len(offsets) - 1).take(pa.array(owner))
                columns = [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), doc, pa.array((start - offsets[owner]).astype(np.int32)), pa.array((end - start).astype(np.int32)), pa.array(again)]
                yield pa.record_batch(columns, ["anchor", "content", "row", "start", "size", "again"])

    return run


def _expand(length: int):
    """Find the repeated strings in fragments that arrive sorted by tile."""

    def search(table: pa.Table) -> pa.RecordBatch:
        # Tiles of one anchor share fragments, which must not repeat themselves when searched together.
        table = table.take(pa.array(np.unique(table["content"].to_numpy(), return_index=True)[1]))
        _, text, offsets = next(textarrays.byte_slices(table["text"], 1 << 62))
        starts = repeated_starts(text, offsets, length)
        edge = np.flatnonzero(np.diff(np.concatenate(([False], starts, [False])).astype(np.int8)))
        # Runs of starts never leave a fragment: its last bytes start no whole string.
        begin, end = edge[::2], edge[1::2] - 1 + length
        owner = np.searchsorted(offsets, begin, side="right") - 1
        content = table["content"].combine_chunks().take(pa.array(owner))
        return pa.record_batch([content, pa.array((begin - offsets[owner]).astype(np.int32)), pa.array((end - offsets[owner]).astype(np.int32))], ["content", "begin", "end"])

    return lambda batches: map(search, by_tile(batches, TOGETHER))


def _row(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def repeated_spans(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, spans): where each document is covered by repeated strings of ``length`` bytes.

    ``row`` is a hash of key and text; ``spans`` are the maximal covered runs, by first byte and the
    byte after the last. Documents without any are left out.
    """
    source = docs.select(_row(key, text).alias("row"), F.col(text).cast("binary").alias("text")).where(F.length("text") >= length)
    found = stored(source.mapInArrow(_find(length), "anchor long, content long, row long, start int, size int, again boolean"), "fragments")
    # Equal fragments count together; an anchor is of interest if it occurs more than once, also in one fragment.
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("again").alias("again")).where("n > 1 or again")
    met = stored(found.drop("again").join(shared.select("anchor", (F.col("again") | (F.col("low") != F.col("high"))).alias("differ")), "anchor"), "shared-fragments")
    kinds = met.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "size")).alias("at"), F.first("differ").alias("differ"))
    kinds = stored(kinds, "distinct-fragments")

    differ = kinds.where("differ")
    hot = differ.groupBy("anchor").agg(F.sum(F.col("at.size") + 1).alias("bytes")).where(F.col("bytes") > TILE)
    blocks = F.coalesce(F.ceil(F.col("bytes") / TILE), F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("content", F.lit(5)), blocks)
    # Fragments of a very common anchor meet block by block, each pair of blocks in a tile of its own.
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64("anchor", F.least(own, other), F.greatest(own, other)))
    wanted = differ.join(hot, "anchor", "left").select("at.row", F.struct("at.start", "at.size", "content", tiles.alias("tiles")).alias("part"))
    wanted = stored(wanted.groupBy("row").agg(F.collect_list("part").alias("parts")), "wanted-fragments")
    texts = source.join(broadcast_if_small(wanted, 400), "row").select("text", F.explode("parts").alias("part")).select(F.explode("part.tiles").alias("tile"), "part.content", "part.size", F.expr("substring(text, part.start + 1, part.size)").alias("text"))
    expanded = texts.repartition("tile").sortWithinPartitions("tile").mapInArrow(_expand(length), "content long, begin int, end int")

    whole = kinds.where("n > 1").select("content", F.lit(0).alias("begin"), F.col("at.size").alias("end"))
    parts = whole.union(expanded).groupBy("content").agg(F.collect_set(F.struct("begin", "end")).alias("parts"))
    spans = met.join(parts, "content").select("row", F.explode("parts").alias("p"), "start").select("row", F.struct((F.col("start") + F.col("p.begin")).alias("begin"), (F.col("start") + F.col("p.end")).alias("end")).alias("span"))
    joined = F.expr(
        "aggregate(spans, cast(array() as array<struct<begin: int, end: int>>), (all, s) -> if(size(all) > 0 and s.begin <= all[size(all) - 1].end,"
        " concat(slice(all, 1, size(all) - 1), array(named_struct('begin', all[size(all) - 1].begin, 'end', greatest(all[size(all) - 1].end, s.end)))),"
        " concat(all, array(s))))"
    )
    return spans.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans")).select("row", joined.alias("spans"))


def remove_repeated(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``spans`` and ``kept`` added to their columns.

    A byte is removed if a string of ``length`` bytes covers it that also starts anywhere else, in the
    same document too; strings never cross documents and are judged on the texts as given. ``kept`` is
    what remains, as bytes: cuts may fall inside a character. Null texts are empty; texts that are too
    short keep every byte; repeated rows lose all that is long enough.
    """
    added = ["n_bytes", "spans", "kept"]
    spans = stored(repeated_spans(docs, length, key, text), "repeated-spans")
    rows = docs.drop(*added).withColumn("_row", _row(key, text)).join(broadcast_if_small(spans.withColumnRenamed("row", "_row"), 300), "_row", "left")
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    # What lies between the spans, put together as text because only text can be joined.
    gaps = F.expr("transform(sequence(0, size(spans)), i -> named_struct('begin', if(i = 0, 0, spans[greatest(i - 1, 0)].end), 'end', if(i = size(spans), 2147483647, spans[least(i, size(spans) - 1)].begin)))")
    kept = F.array_join(F.transform(gaps, lambda g: F.substring(data, g["begin"] + 1, g["end"] - g["begin"]).cast("string")), "").cast("binary")
    none = F.array().cast("array<struct<begin: int, end: int>>")
    return rows.select(*docs.drop(*added).columns, F.length(data).cast("long").alias("n_bytes"), F.coalesce("spans", none).alias("spans"), F.when(F.col("spans").isNull(), data).otherwise(kept).alias("kept"))


def whole_characters(kept: Column) -> Column:
    """Bytes as text, without the parts of characters that a cut may have left behind."""
    text = kept.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.regexp_replace(F.make_valid_utf8(text), "�", ""))

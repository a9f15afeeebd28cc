"""Groups of documents whose shingle sets overlap, found tile by tile with bitmap bounds.

Two sets can only be similar enough if they share one of their rarest shingles, so the documents that
share one form a tile of possible links. Within a tile, documents are ordered by size and compared
only inside their size band. Hashed bitmaps of the sets bound the overlap from above; only documents
that may have a partner bring their texts, and their sorted shingles are intersected exactly. Pairs that are linked already,
directly or through others, are passed over. Tiles of most documents settle by their first few rare
shingles; the remaining shingles are then tried only where a tile still holds separate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm import textarrays
from starforge.llm.stages import broadcast_if_small, by_tile, components, stored
from starforge.llm.tokens import binary_column

#: Buckets that count shingles over all documents, and fewest bits of a set's bitmap.
BUCKETS, BITS = 1 << 20, 1024
#: Documents, and shingles of all of them, above which a tile is cut into blocks.
TILE, TILE_SHINGLES = 512, 1 << 22
#: Rarest shingles that the first round tries.
FIRST_ROUND = 3
_PARTS = 64


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, cuts): the distinct shingles of text i, sorted, are shingles[cuts[i]:cuts[i + 1]]."""
    begin, end, first = textarrays.words(data, offsets, textarrays.white_space())
    hashes = textarrays.span_hashes(data, begin, end, textarrays.lower_case())
    found, owner = textarrays.shingles(hashes, first, width)
    cuts = np.searchsorted(owner, np.arange(len(offsets)))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.concatenate(([0], np.cumsum(new)))[cuts]


def fingerprints(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set of shingles."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(textarrays.mix(shingles))))
    return textarrays.mix(total[cuts[1:]] - total[cuts[:-1]] + np.diff(cuts).astype(np.uint64)).view(np.int64)


def _profile(width: int):
    """For each document its set's size and fingerprint, and for each task its shingles' bucket counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for rows, data, offsets in textarrays.byte_slices(batch.column(1)):
                found, cuts = shingle_sets(data, offsets, width)
                counts += np.bincount((found & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
                sizes, prints = np.diff(cuts), fingerprints(found, cuts)
                n = len(sizes)
                yield pa.record_batch([batch.column(0).slice(rows.start, n), pa.array(sizes), pa.array(prints), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["key", "size", "print", "part", "counts"])
        if counts.any():
            parts = [x.astype("<i8").tobytes() for x in np.split(counts, _PARTS)]
            none = pa.nulls(_PARTS, pa.int64())
            yield pa.record_batch([pa.nulls(_PARTS, batch.column(0).type), none, none, pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["key", "size", "print", "part", "counts"])

    return run


def _rarity(profile: DataFrame) -> np.ndarray:
    """For each bucket how far its shingles' number exceeds the mean, as a power of two (0 to 255)."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<i8") for x in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    summed = profile.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(add, "part int, counts binary")
    counts = np.ones(BUCKETS, np.int64)
    for part, data in summed.toLocalIterator():
        counts[part * (BUCKETS // _PARTS) : (part + 1) * (BUCKETS // _PARTS)] = np.frombuffer(data, "<i8")
    return np.ceil(np.log2(np.maximum(counts / (2 * counts.mean()), 1))).astype(np.uint8)


def _rare_shingles(width: int, percent: int, rarity):
    """(key, size, bits, shingles): each set's size, bitmap and as many of its rarest shingles as no similar set can avoid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = rarity.value
        for batch in batches:
            for rows, data, offsets in textarrays.byte_slices(batch.column(1)):
                found, cuts = shingle_sets(data, offsets, width)
                sizes = np.diff(cuts)
                maps = binary_column(bitmaps(found, sizes), map_sizes(sizes))
                owner = np.repeat(np.arange(len(sizes)), sizes)
                rare = level[(found & np.uint64(BUCKETS - 1)).astype(np.int64)]
                common = np.flatnonzero(np.bincount(owner, rare, len(sizes)))
                for i in common.tolist():
                    part = slice(cuts[i], cuts[i + 1])
                    found[part] = found[part][np.argsort(rare[part], kind="stable")]
                need = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                keep = np.arange(len(found)) - cuts[owner] < need[owner]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(need))), pa.int32()), pa.array(found[keep].view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(rows.start, len(sizes)), pa.array(sizes), maps, lists], ["key", "size", "bits", "shingles"])

    return run


def map_sizes(sizes: np.ndarray) -> np.ndarray:
    """64-bit values in the bitmaps of sets: two bits or more for a shingle, by powers of two."""
    steps = np.ceil(np.log2(np.maximum(sizes * 2 / BITS, 1))).astype(np.int64)
    return (BITS // 64) << steps


def bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bitmaps of sets that lie one after the other, also one after the other."""
    bits = map_sizes(sizes) * 64
    owner = np.repeat(np.arange(len(sizes)), sizes)
    marks = np.zeros(int(bits.sum()), bool)
    marks[(np.cumsum(bits) - bits)[owner] + ((shingles >> np.uint64(20)).astype(np.int64) & (bits[owner] - 1))] = True
    return np.packbits(marks, bitorder="little").view(np.uint64)


def partners(sizes: np.ndarray, maps: np.ndarray, groups: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set those not smaller, in its size band and of other groups, that it may be similar to.

    Every bit in which two bitmaps differ stands for a shingle that only one set has, which bounds
    the overlap from above. A longer bitmap is folded for the comparison. ``groups`` may change
    between the steps.
    """
    order = np.argsort(sizes, kind="stable")
    ranked, width = sizes[order], map_sizes(sizes)
    start = (np.cumsum(width) - width)[order]
    width = width[order]
    last = np.searchsorted(ranked, ranked * 100 // percent, side="right")
    cuts = np.flatnonzero(np.diff(width, prepend=0, append=0))
    tables = [maps[start[a:b, None] + np.arange(width[a])] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for k, (first, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
        table = tables[k]
        if end < len(order) and width[end] == 2 * width[first]:
            half = int(width[first])
            table = np.concatenate((table, tables[k + 1][:, :half] | tables[k + 1][:, half:]))
        for a in range(first, end):
            others = order[a + 1 : int(last[a])]
            both = ranked[a] + ranked[a + 1 : int(last[a])]
            apart = np.bitwise_count(table[a + 1 - first : int(last[a]) - first] ^ table[a - first]).sum(1, dtype=np.int64)
            yield int(order[a]), others[(groups[others] != groups[order[a]]) & ((both - apart) * (100 + percent) >= 2 * percent * both)]


def link_tile(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that join the ``groups`` of all sets that are similar enough, and no more.

    ``groups`` numbers what is linked already; it is updated. Two sets are linked if a hundred times
    their intersection is at least ``percent`` times their union.
    """
    if not sets:
        return []
    sizes, links = np.fromiter(map(len, sets), np.int64, len(sets)), []
    for i, others in partners(sizes, bitmaps(np.concatenate(sets), sizes), groups, percent):
        for j in others.tolist():
            if groups[i] != groups[j]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((i, j))
                    groups[groups == groups[j]] = groups[i]
    return links


def _numbered(groups: pa.ChunkedArray) -> np.ndarray:
    return np.unique(groups.to_numpy(), return_inverse=True)[1]


def _screen(percent: int):
    """Of each tile, keep the documents that may be similar to one of another group."""

    def tile(table: pa.Table) -> pa.RecordBatch:
        maps = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64)
        keep = np.zeros(len(table), bool)
        for i, others in partners(table["size"].to_numpy(), maps, _numbered(table["group"]), percent):
            keep[others] = True
            keep[i] |= len(others) > 0
        return table.select(["tile", "print"]).filter(pa.array(keep)).combine_chunks()

    return lambda batches: (batch for rows in by_tile(batches) for batch in tile(rows).to_batches())


def _links(width: int, percent: int):
    """Link the documents of each tile by their texts."""

    def tile(table: pa.Table) -> pa.RecordBatch:
        prints, sets = table["print"].to_numpy(), []
        for _, data, offsets in textarrays.byte_slices(table["text"]):
            found, cuts = shingle_sets(data, offsets, width)
            sets += [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        links = np.array(link_tile(sets, _numbered(table["group"]), percent), np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(prints[links[:, 0]]), pa.array(prints[links[:, 1]])], ["a", "b"])

    return lambda batches: map(tile, by_tile(batches))


def tile_links(sets: list[np.ndarray], copies: np.ndarray, blocks: np.ndarray, percent: int) -> np.ndarray:
    """For each set how many sets of other blocks are similar to it, each counted with its ``copies``."""
    sizes, links = np.fromiter(map(len, sets), np.int64, len(sets)), np.zeros(len(sets), np.int64)
    shingles = np.concatenate(sets)
    values, numbers = np.unique(shingles, return_inverse=True)
    cuts, inside = np.concatenate(([0], np.cumsum(sizes))), np.zeros(len(values), bool)
    for i, others in partners(sizes, bitmaps(shingles, sizes), blocks, percent):
        if len(others):
            own = numbers[cuts[i] : cuts[i + 1]]
            inside[own] = True
            ends = np.cumsum(sizes[others])
            at = np.arange(ends[-1]) + np.repeat(cuts[others] - ends + sizes[others], sizes[others])
            shared = np.add.reduceat(inside[numbers[at]], ends - sizes[others], dtype=np.int64)
            inside[own] = False
            others = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
            links[i] += copies[others].sum()
            links[others] += copies[i]
    return links


def _count_links(width: int, percent: int):
    """(print, links) for the documents of each tile; those of one block meet in a tile of their own."""

    def tile(table: pa.Table) -> pa.RecordBatch:
        sets, prints = [], []
        for _, data, offsets in textarrays.byte_slices(table["text"]):
            found, cuts = shingle_sets(data, offsets, width)
            sets += [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            prints.append(fingerprints(found, cuts))
        # A key may have other texts too, or the same one again.
        known, block = table["print"].to_numpy(), table["block"].to_numpy()
        right = np.flatnonzero(np.concatenate(prints) == known)
        rows = right[np.unique(known[right], return_index=True)[1]]
        blocks = np.where(block[rows] < 0, -1 - np.arange(len(rows)), block[rows])
        links = tile_links([sets[i] for i in rows], table["copies"].to_numpy()[rows], blocks, percent)
        return pa.record_batch([pa.array(known[rows]), pa.array(links)], ["print", "links"])

    return lambda batches: map(tile, by_tile(batches))


def _blocks(n: Column, shingles: Column) -> Column:
    """Into how many blocks a tile with so many documents and shingles is cut, at most one a document."""
    return F.ceil(F.least(n, F.greatest(n / TILE, shingles / TILE_SHINGLES)))


def _links_by_text(source: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """(print, copies, links) of the texts in ``members`` (group, print, key, size, copies) that share a group.

    Linked texts are in one group, so only those are compared, every pair once: block by block.
    """
    groups = members.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    blocks = _blocks(F.col("n"), F.col("total"))
    own = members.join(groups.select("group", blocks.alias("blocks")), "group").withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")))
    place = lambda other: F.struct(F.xxhash64("group", F.least("own", other), F.greatest("own", other)).alias("tile"), F.when(other == F.col("own"), -1).otherwise(F.col("own")).alias("block"))
    asked = own.select("key", "print", "copies", F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), place).alias("places"))
    asked = stored(asked, "group-members")
    texts = source.join(broadcast_if_small(asked, 200), "key").select(F.inline("places"), "print", "copies", "text")
    found = texts.repartition("tile").sortWithinPartitions("tile").mapInArrow(_count_links(width, percent), "print long, links long")
    return found.groupBy("print").agg(F.sum("links").alias("links"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text", count_links: bool = False) -> DataFrame:
    """(key, n_shingles, component_id) for every document, with ``count_links`` also n_links.

    A document's set is its distinct runs of ``width`` words, words being what white space separates,
    with A to Z lower-cased; a text with fewer words is one run. Documents are linked if their sets'
    intersection is at least ``percent`` hundredths of their union; ``component_id`` is the smallest
    key that links lead to. Null texts and those without words have no shingles and no links. Rows
    with one key count as one document for links. ``n_links`` is the number of other rows whose text is
    similar enough, copies included. Other columns are left out. Sets are told apart by
    64-bit hashes.
    """
    session = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    profile = stored(source.mapInArrow(_profile(width), f"key {kind}, size long, print long, part int, counts binary"), "shingle-profile")
    sets = profile.where("part is null").select("key", "size", "print")
    first = sets.where("size > 0").groupBy("print").agg(F.min("key").alias("key"))

    rarity = session.sparkContext.broadcast(_rarity(profile))
    rare = source.mapInArrow(_rare_shingles(width, percent, rarity), f"key {kind}, size long, bits binary, shingles array<long>").where("size(shingles) > 0")
    rare = stored(rare.join(first, ["key"]).dropDuplicates(["print"]), "rare-shingles")

    links = session.createDataFrame([], "a long, b long")
    for most in (FIRST_ROUND, 1 << 30):
        groups = components(links).select(F.col("node").alias("print"), F.col("component").alias("group"))
        known = rare.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
        members = known.select("print", "group", "size", F.explode(F.slice("shingles", 1, most)).alias("tile"))
        tiles = members.groupBy("tile").agg(F.count("*").alias("n"), F.sum(F.xxhash64("print").cast("decimal(20,0)")).alias("who"), F.min("group").alias("low"), F.max("group").alias("high"), F.sum("size").alias("total"))
        tiles = stored(tiles.where("low != high").groupBy("n", "who", "total").agg(F.min("tile").alias("tile")).select("tile", "n", "total"), "tiles")
        # A tile above the limit is cut into blocks, and each pair of blocks forms a tile of its own.
        blocks = _blocks(F.col("n"), F.col("total"))
        own = F.pmod(F.xxhash64("print", F.lit(5)), blocks)
        pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64("tile", F.least(own, other), F.greatest(own, other)))
        placed = members.join(broadcast_if_small(tiles, 32), "tile").select("print", F.explode(F.when(blocks > 1, pairs).otherwise(F.array("tile"))).alias("tile"))
        bits = placed.join(known.select("print", "group", "size", "bits"), "print").select("tile", "print", "group", "size", "bits")
        possible = bits.repartition("tile").sortWithinPartitions("tile").mapInArrow(_screen(percent), "tile long, print long")
        asked = possible.groupBy("print").agg(F.collect_list("tile").alias("tiles"))
        asked = stored(asked.join(known.select("print", "key", "group"), "print"), "possible-links")
        texts = source.join(broadcast_if_small(asked, 200), "key").select(F.explode("tiles").alias("tile"), "print", "group", "text")
        found = texts.repartition("tile").sortWithinPartitions("tile").mapInArrow(_links(width, percent), "a long, b long")
        links = stored(links.union(found), "links")

    groups = components(links).select(F.col("node").alias("print"), F.col("component").alias("group"))
    joined = sets.join(groups, "print", "left").withColumn("group", F.when(F.col("size") > 0, F.coalesce("group", "print")))
    least = joined.where("group is not null").groupBy("group").agg(F.min("key").alias("least"))
    joined = joined.join(least, "group", "left")
    columns = [F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("least", "key").alias("component_id")]
    if count_links:
        members = joined.where("group is not null").groupBy("group", "print").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.count("*").alias("copies"))
        members = stored(members, "distinct-texts")
        links = _links_by_text(source, members, width, percent)
        own = members.where("copies > 1").select("print", (F.col("copies") - 1).alias("links"))
        joined = joined.join(links.union(own).groupBy("print").agg(F.sum("links").alias("links")), "print", "left")
        columns.append(F.when(F.col("size") > 0, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))
    return joined.select(*columns)

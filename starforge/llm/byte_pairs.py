"""Byte-level byte-pair encoding of whole texts by a file of ranks, and decoding back to bytes.

A text is first split into pieces. Within a piece the adjacent pair of tokens with the least rank is
merged, the leftmost of several, until no pair has a rank. A segment tree over the piece's byte
positions keeps that pair at its root, so a merge costs a few updates of logarithmic depth and a piece
of any length takes n log n steps.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

#: How texts are split before merging; the pattern belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters split at once, pieces a worker remembers, and bytes of text handed over at once.
BLOCK, REMEMBERED, OUTPUT = 1 << 19, 500_000, 8 << 20
#: Pieces of like length below which each is merged alone.
FEW = 8

_SPLIT = regex.compile(PATTERN)
#: A single space between visible text and a letter always starts a piece.
_CUT = regex.compile(r"(?<=\S) (?=\p{L})")
_NONE, _AT = (1 << 62), (1 << 40) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece.

    Leaf i of the tree stands for the pair whose left token starts at byte i: its rank, with i in the
    low bits. A merge ends one token and changes the pairs on both sides of the new one.
    """
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    tree = array("q", [_NONE]) * (2 * width)
    end = array("q", range(1, n + 1))
    before = array("q", range(-1, n - 1))

    def pair(i: int) -> int:
        rank = ranks.get(piece[i : end[end[i]]]) if end[i] < n else None
        return _NONE if rank is None else rank << 40 | i

    def update(i: int, value: int) -> None:
        at = width + i
        while at and tree[at] != value:
            tree[at] = value
            value = min(value, tree[at ^ 1])
            at >>= 1

    for i in range(n - 1):
        tree[width + i] = pair(i)
    for at in range(width - 1, 0, -1):
        tree[at] = min(tree[2 * at], tree[2 * at + 1])
    while tree[1] != _NONE:
        i = tree[1] & _AT
        gone = end[i]
        end[i] = end[gone]
        if end[i] < n:
            before[end[i]] = i
        update(gone, _NONE)
        update(i, pair(i))
        if i:
            update(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


def newer_characters() -> str:
    """Letters and digits that the splitting pattern would take here but not in the tiktoken library.

    The two know different versions of Unicode; to the older one, newer characters are neither.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    found = []
    for kind in (r"\p{L}+", r"\p{N}+"):
        theirs = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=single, special_tokens={})
        found += set("".join(regex.findall(kind, every))) - set(bytes(theirs.encode_ordinary(every)).decode())
    return "".join(sorted(found))


class Pairs:
    """The ranks of all pairs of tokens that make another token, for looking up many at once."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.keys, self.ranks = np.array(sorted(found) + [(_NONE, 0)], np.int64).T.copy()
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The leaf of each pair: its rank with its position, or none; -1 stands for no token."""
        key = np.where(right < 0, -1, left << 32 | right)
        place = np.searchsorted(self.keys, key)
        return np.where(self.keys[place] == key, self.ranks[place] << 40 | at, _NONE)


def merge_all(pieces: list[bytes], pairs: Pairs) -> list[bytes]:
    """The ids (32-bit little-endian) of many pieces of like length, as ``merge`` gives them.

    Every piece has its own tree; each step does the next merge of all pieces that still have one.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    width = 1 << int(lengths.max() - 1).bit_length()
    count, columns = len(pieces), np.arange(width + 1)
    alive = columns < lengths[:, None]
    token = np.full((count, width + 1), -1, np.int64)
    token[alive] = pairs.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    end = np.tile(columns + 1, (count, 1))
    before = np.tile(columns - 1, (count, 1))
    tree = np.full((count, 2 * width), _NONE, np.int64)
    tree[:, width:] = pairs.leaves(token[:, :-1], token[:, 1:], columns[:-1])
    for at in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * at], tree[:, 2 * at + 1], out=tree[:, at])

    def update(rows: np.ndarray, i: np.ndarray, leaf: np.ndarray | int) -> None:
        at = i + width
        tree[rows, at] = leaf
        for _ in range(width.bit_length() - 1):
            up = at >> 1
            tree[rows, up] = np.minimum(tree[rows, at], tree[rows, at ^ 1])
            at = up

    rows = np.arange(count)
    while len(rows := rows[tree[rows, 1] != _NONE]):
        top = tree[rows, 1]
        i = top & _AT
        gone = end[rows, i]
        after = end[rows, gone]
        token[rows, i] = top >> 40
        alive[rows, gone] = False
        end[rows, i] = after
        before[rows, after] = i
        update(rows, gone, _NONE)
        update(rows, i, pairs.leaves(token[rows, i], token[rows, after], i))
        inner = i > 0
        rest, i = rows[inner], i[inner]
        left = before[rest, i]
        update(rest, left, pairs.leaves(token[rest, left], token[rest, i], left))
    ids = token[alive].astype("<u4").tobytes()
    cuts = [0, *(4 * np.cumsum(alive.sum(1))).tolist()]
    return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """Encodes texts; remembers the ids of pieces met before."""

    def __init__(self, path: str, newer: str = ""):
        self.ranks = read_ranks(path)
        self.pairs = Pairs(self.ranks)
        self.known: dict[str, bytes] = {}
        self.newer = dict.fromkeys(newer, "\uffff")

    def blocks(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, some at a time, so that a very long text needs little memory."""
        plain = text
        if not text.isascii() and not self.newer.keys().isdisjoint(text):
            plain = text.translate(str.maketrans(self.newer))
        at = 0
        while at < len(text):
            cut = _CUT.search(plain, at + BLOCK) if len(text) > at + BLOCK else None
            stop = cut.start() if cut else len(text)
            if plain is text:
                yield _SPLIT.findall(text, at, stop)
            else:
                yield [text[slice(*m.span())] for m in _SPLIT.finditer(plain, at, stop)]
            at = stop

    def learn(self, pieces: set[str]) -> None:
        """Find the ids of new pieces, those of like length together."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        alike: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces.difference(self.known):
            raw = piece.encode()
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                alike.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for group in alike.values():
            names, raws = zip(*group)
            ids = merge_all(raws, self.pairs) if len(raws) >= FEW else [np.array(merge(raw, self.ranks), "<u4").tobytes() for raw in raws]
            self.known.update(zip(names, ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids (32-bit little-endian) of each text."""
        out: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []

        def finish() -> None:
            self.learn(set().union(*(pieces for _, pieces in held)))
            for i, pieces in held:
                out[i].append(b"".join(map(self.known.__getitem__, pieces)))
            held.clear()

        size = 0
        for i, text in enumerate(texts):
            for pieces in self.blocks(text):
                held.append((i, pieces))
                size += len(pieces)
                if size > BLOCK // 4:
                    finish()
                    size = 0
        finish()
        return [b"".join(parts) for parts in out]


def _changed(batches: Iterator[pa.RecordBatch], change: Callable[[list], list[bytes]], name: str) -> Iterator[pa.RecordBatch]:
    """Each batch with its last column replaced by ``change`` of its values, in parts of bounded size."""
    for batch in batches:
        values = batch.column(batch.num_columns - 1)
        ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(batch):
            most = OUTPUT + (ends[row - 1] if row else 0)
            stop = max(row + 1, int(np.searchsorted(ends, most, side="right")))
            part = batch.slice(row, stop - row)
            out = pa.array(change(part.column(batch.num_columns - 1).to_pylist()), pa.binary())
            yield pa.record_batch([*part.columns[:-1], out], [*batch.schema.names[:-1], name])
            row = stop


def encode(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids) for every row of ``docs``; ids are 32-bit little-endian.

    ``ranks`` is the path of a rank file. Whole texts are encoded without special tokens. A null or
    empty text has no ids, repeated rows are encoded alike, an empty table gives no rows, and other
    columns are left out.
    """
    newer = newer_characters()
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, newer)
        yield from _changed(batches, lambda texts: encoder.encode([text or "" for text in texts]), "ids")

    ids = source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, ids binary")
    return ids.select(F.col("key").alias(key), (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a binary column ``decoded`` in place of its ids: the bytes that they stand for.

    Null ids count as none. An id that the rank file does not have fails the job.
    """
    others = [c for c in encoded.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks).items()}
        text = lambda value: b"".join(map(tokens.__getitem__, np.frombuffer(value or b"", "<u4").tolist()))
        yield from _changed(batches, lambda values: list(map(text, values)), "decoded")

    source = encoded.select(*others, ids)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(run, ", ".join([*kept, "decoded binary"]))

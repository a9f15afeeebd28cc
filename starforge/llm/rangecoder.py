"""Lossless coding of token ids: mixed predictions of order 0 to 2 drive a range coder.

A block is coded in many lanes at once. All lanes share one model, which learns after every step
from the ids that the step has coded in all lanes, so the decoder can follow it. Every block starts
from an empty model and carries a checksum; it can be read without any other block.

A block is, little-endian: the four bytes ``TKB1``, the bytes that follow up to the checksum (32 bits),
the number of ids, the alphabet's size and the number of lanes (32 bits each), the 16-bit words of
each lane (32 bits a lane), all lanes' words, the CRC-32 of everything before it, and a line feed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

MAGIC = b"TKB1"
#: Ids in a full block, and how many of them a lane holds.
BLOCK_IDS, LANE_IDS = 1 << 20, 256

_WHOLE = 1 << 30  # the probabilities of all ids add up to this
_CONTEXTS = 1 << 18
_GAIN = 16  # by how much a coded id raises its order-0 count
_TOP, _LEAST = np.uint64(1 << 48), np.uint64((1 << 40) - 1)
_WORD = np.uint64(16)
# By trust in a guess (0 to 7) if it was wrong, then if it was right: the trust after it, and whether the guess stays.
_TRUST = np.array([0, 0, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7], np.int8)
_KEPT = np.arange(16) % 8 > 1


class BadBlock(ValueError):
    """A block that is cut short, damaged or none at all."""


class _Model:
    """What the ids so far say about the next: a distribution and, by one and two ids before, a guess.

    Probabilities come from products of doubles rounded down, which every machine computes alike.
    """

    def __init__(self, alphabet: int, lanes: int):
        self.alphabet, self.steps = alphabet, 0
        self.counts = np.ones(alphabet, np.int64)
        self.recent: list[np.ndarray] = []
        self.last = np.zeros(lanes, np.int64)
        self.guess = [np.zeros(_CONTEXTS, np.int32), np.zeros(_CONTEXTS, np.int32)]
        self.trust = [np.zeros(_CONTEXTS, np.int8), np.zeros(_CONTEXTS, np.int8)]
        self.hits = [np.ones(8, np.int64), np.ones(8, np.int64)]
        self.tries = [np.full(8, 4, np.int64), np.full(8, 4, np.int64)]
        self.slots = [self.last, self.last]
        self._count()
        self._predict()

    def _count(self) -> None:
        self.below = np.concatenate(([0.0], np.cumsum(self.counts, dtype=np.float64)))

    def _predict(self) -> None:
        self.guesses = [g[s] for g, s in zip(self.guess, self.slots, strict=True)]
        self.levels = [t[s] for t, s in zip(self.trust, self.slots, strict=True)]
        share = [((h * 960) // t)[level] for h, t, level in zip(self.hits, self.tries, self.levels, strict=True)]
        second = share[1] << 20
        first = ((_WHOLE - second) >> 10) * share[0]
        self.mass = [first, second]
        self.scale = (_WHOLE - first - second) / self.below[-1]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(low, width) of each lane's id among all ids."""
        low = (self.scale * self.below[ids]).astype(np.int64)
        width = (self.scale * self.below[ids + 1]).astype(np.int64) - low
        for guess, mass in zip(self.guesses, self.mass, strict=True):
            low += mass * (guess < ids)
            width += mass * (guess == ids)
        return low, width

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's point."""
        out = np.full(len(point), -1, np.int64)
        plain = point.copy()
        for guess, mass in zip(self.guesses, self.mass, strict=True):
            low, width = self.interval(guess)
            out = np.where((point >= low) & (point < low + width), guess, out)
            plain -= mass * (point >= low + width)
        other = np.flatnonzero(out < 0)
        plain, scale = plain[other], self.scale[other]
        ids = np.searchsorted(self.below, (plain + 0.5) / scale, side="right") - 1
        ids = np.clip(ids, 0, self.alphabet - 1)
        ids += (scale * self.below[ids + 1]).astype(np.int64) <= plain
        ids -= (scale * self.below[ids]).astype(np.int64) > plain
        out[other] = ids
        return out

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that all lanes have just coded; counts follow every eighth step."""
        self.recent.append(ids)
        self.steps += 1
        if self.steps < 4 or self.steps % 8 == 0:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.alphabet) * _GAIN
            self.recent = []
            self._count()
        for k in range(2):
            slots, guesses = self.slots[k], self.guesses[k]
            case = self.levels[k] + ((guesses == ids) << 3)
            wrong, right = np.bincount(case, minlength=16).reshape(2, 8)
            self.hits[k] += right
            self.tries[k] += wrong + right
            self.guess[k][slots] = np.where(_KEPT.take(case), guesses, ids)
            self.trust[k][slots] = _TRUST.take(case)
        self.slots = [ids & (_CONTEXTS - 1), (self.last * 0x2F0B4C47 + ids * 0x9E3779B1 >> 7) & (_CONTEXTS - 1)]
        self.last = ids
        self._predict()


def encode_block(ids: np.ndarray, alphabet: int) -> bytes:
    """Code at most ``BLOCK_IDS`` ids, each below ``alphabet``, as one block."""
    if len(ids) and int(ids.max()) >= alphabet:
        raise ValueError(f"id {int(ids.max())} is outside the alphabet of {alphabet}")
    lanes = -(-len(ids) // LANE_IDS)
    table = np.zeros((lanes, LANE_IDS), np.int64)
    table.ravel()[: len(ids)] = ids
    steps = np.ascontiguousarray(table.T)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, used = np.zeros((lanes, 3 * LANE_IDS + 8), np.uint16), np.zeros(lanes, np.int64)
    model = _Model(alphabet, lanes) if lanes else None
    for step in range(LANE_IDS if lanes else 0):
        column = steps[step]
        start, width = model.interval(column)
        unit = size >> np.uint64(30)
        low = low + unit * start.astype(np.uint64)
        size = unit * width.astype(np.uint64)
        lane, shift = _settled(low, size)
        while len(lane):
            out[lane, used[lane]] = shift
            used[lane] += 1
            lane, shift = _settled(low, size, lane)
        model.learn(column)
    for k in (48, 32, 16, 0):
        out[np.arange(lanes), used] = (low >> np.uint64(k)).astype(np.uint16)
        used += 1
    words = out[np.arange(out.shape[1]) < used[:, None]]
    body = np.array([len(ids), alphabet, lanes], "<u4").tobytes() + used.astype("<u4").tobytes() + words.astype("<u2").tobytes()
    data = MAGIC + len(body).to_bytes(4, "little") + body
    return data + zlib.crc32(data).to_bytes(4, "little") + b"\n"


def _settled(low: np.ndarray, size: np.ndarray, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose top 16 bits are final, and those bits; shifts them out of ``low`` and ``size``.

    A range that has become small across a boundary is cut at the boundary, so no carry can occur.
    """
    a, s = (low, size) if among is None else (low[among], size[among])
    final = (a ^ (a + s)) < _TOP
    small = ~final & (s <= _LEAST)
    at = np.flatnonzero(final | small)
    lane = at if among is None else among[at]
    a, s = a[at], np.where(small[at], (~a[at] + np.uint64(1)) & _LEAST, s[at])
    low[lane] = a << _WORD
    size[lane] = s << _WORD
    return lane, (a >> np.uint64(48)).astype(np.uint16)


def decode_block(data: bytes | memoryview) -> tuple[np.ndarray, int]:
    """(ids, bytes taken) of the block at the start of ``data``."""
    data = memoryview(data)
    size = int.from_bytes(data[4:8], "little")
    end = 8 + size + 5
    if bytes(data[:4]) != MAGIC or len(data) < end or size < 12:
        raise BadBlock("no whole block here")
    if zlib.crc32(data[: 8 + size]) != int.from_bytes(data[8 + size : 12 + size], "little") or data[end - 1] != 10:
        raise BadBlock("checksum does not match")
    count, alphabet, lanes = (int(x) for x in np.frombuffer(data, "<u4", 3, 8))
    if not lanes:
        return np.zeros(0, np.uint32), end
    used = np.frombuffer(data, "<u4", lanes, 20).astype(np.int64)
    words = np.concatenate((np.frombuffer(data, "<u2", int(used.sum()), 20 + 4 * lanes), np.zeros(4, np.uint16))).astype(np.uint64)
    at = np.cumsum(used) - used
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << _WORD) | words[at]
        at += 1
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    model, table = _Model(alphabet, lanes), np.empty((LANE_IDS, lanes), np.uint32)
    for step in range(LANE_IDS):
        unit = size >> np.uint64(30)
        ids = model.find(np.minimum((code - low) // unit, np.uint64(_WHOLE - 1)).astype(np.int64))
        start, width = model.interval(ids)
        low = low + unit * start.astype(np.uint64)
        size = unit * width.astype(np.uint64)
        lane, _ = _settled(low, size)
        while len(lane):
            code[lane] = (code[lane] << _WORD) | words[at[lane]]
            at[lane] += 1
            lane, _ = _settled(low, size, lane)
        model.learn(ids)
        table[step] = ids
    return table.T.ravel()[:count], end


def decode_all(data: bytes | memoryview) -> Iterator[np.ndarray]:
    """The ids of each block in a file of blocks."""
    data = memoryview(data)
    while len(data):
        ids, taken = decode_block(data)
        yield ids
        data = data[taken:]

"""Repeated strings of a given length, from the Burrows-Wheeler transform of a set of texts.

Common prefixes of neighbouring suffixes are derived by increasing value: the interval of all suffixes
that start with a string is extended backwards by every byte that precedes it, breadth first. An
interval's end fixes one common prefix, so each is set once. The search stops at the wanted length;
what has no value by then shares at least that many bytes.
"""

from __future__ import annotations

import numpy as np


#: Symbols, zeros included, up to which a pair of ranks and a position fit 64 bits and are sorted as one.
MOST = (1 << 21) - 1


def suffix_order(text: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Sort all suffixes of the texts by their first ``length`` symbols, equal ones by position.

    ``text`` has a zero after each text and nowhere else; ``offsets`` says where the texts start.
    Each pass doubles the depth by sorting pairs of ranks with the position in the low bits, or, where
    these do not fit, by a slower sort that keeps equal pairs in order.
    """
    n = len(text)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)  # symbols to the end of the text
    place = np.uint64(max(n - 1, 1).bit_length())
    lowest = (np.uint64(1) << place) - np.uint64(1)
    positions = np.arange(n, dtype=np.uint64)

    def ahead(values: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(n, np.uint64)
        out[: max(n - k, 0)] = values[k:]
        out[left <= k] = 0
        return out

    codes = np.cumsum(np.bincount(text) > 0, dtype=np.uint64) - np.uint64(1)
    rank = codes[text]
    width = np.uint64(int(codes[-1]).bit_length() or 1)
    depth = max(1, int((np.uint64(64) - place) // width))
    symbols, key = rank, rank
    for k in range(1, depth):
        key = (key << width) | ahead(symbols, k)
    while True:
        if n > MOST:
            order = np.argsort(key, kind="stable")
            mixed = key[order]
        else:
            mixed = np.sort((key << place) | positions)
            order = (mixed & lowest).astype(np.int64)
            mixed >>= place
        if depth >= length:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([True], mixed[1:] != mixed[:-1])), dtype=np.uint64)
        key = (rank - np.uint64(1)) * np.uint64(n + 1) + ahead(rank, depth)
        depth *= 2


class _Wavelet:
    """Bit planes of a byte sequence; finds the distinct bytes of many ranges at once."""

    def __init__(self, symbols: np.ndarray):
        self.codes, packed = np.unique(symbols, return_inverse=True)
        self.bits = max(1, int(len(self.codes) - 1).bit_length())
        self.zeros, self.counts, now = [], [], packed.astype(np.int16)
        for bit in range(self.bits - 1, -1, -1):
            one = (now >> bit) & 1
            zero = np.zeros(len(now) + 1, np.int32)
            np.cumsum(1 - one, out=zero[1:])
            self.zeros.append(zero)
            self.counts.append(int(zero[-1]))
            now = np.concatenate((now[one == 0], now[one == 1]))
        first = np.concatenate(([True], now[1:] != now[:-1]))
        self.start = np.zeros(len(self.codes), np.int64)
        self.start[now[first]] = np.flatnonzero(first)

    def extend(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(code, before, until): for each distinct symbol of each range, its counts before both ends."""
        code = np.zeros(len(low), np.int32)
        for zero, count in zip(self.zeros, self.counts, strict=True):
            a, b = zero[low], zero[high]
            left, right = b > a, (high - low) > (b - a)
            low = np.concatenate((a[left], (low - a + count)[right]))
            high = np.concatenate((b[left], (high - b + count)[right]))
            code = np.concatenate((code[left] << 1, (code[right] << 1) | 1))
        start = self.start[code]
        return code, low - start, high - start


def repeated_starts(text: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """True where a string of ``length`` bytes starts that also starts elsewhere in the texts.

    Text i is text[offsets[i]:offsets[i + 1]]; strings never cross texts.
    """
    out = np.zeros(len(text), bool)
    sizes = np.diff(offsets)
    if not len(text) or sizes.max() < length:
        return out
    bounds = offsets + np.arange(len(offsets))
    symbols = np.zeros(len(text) + len(sizes), np.int16)
    inside = np.ones(len(symbols), bool)
    inside[bounds[1:] - 1] = False
    symbols[inside] = text.astype(np.int16) + 1
    order = suffix_order(symbols, bounds, length)
    # The transform; what precedes a text's first byte is another text's zero and never extended.
    before = symbols[order - 1]
    back = np.empty(len(order), np.int64)  # where the suffix one byte longer stands
    back[order] = np.arange(len(order))
    back = back[order - 1]
    tree = _Wavelet(before)
    counts = np.bincount(symbols, minlength=258)
    block = (np.cumsum(counts) - counts)[tree.codes]
    known = np.zeros(len(symbols) + 1, bool)  # known[i]: suffixes i - 1 and i share less than ``length``
    known[0] = known[-1] = True
    # Strings of one symbol; every text's end is a symbol of its own.
    starts = np.cumsum(counts) - counts
    used = np.flatnonzero(counts[1:]) + 1
    ends = np.arange(counts[0])
    low, high = np.concatenate((ends, starts[used])), np.concatenate((ends + 1, (starts + counts)[used]))
    known[high] = True
    for _ in range(length - 1):
        alone = high - low == 1
        single = low[alone]
        single = back[single[before[single] != 0]]
        code, a, b = tree.extend(low[~alone], high[~alone])
        real = tree.codes[code] != 0
        code, a, b = code[real], a[real], b[real]
        low, high = np.concatenate((block[code] + a, single)), np.concatenate((block[code] + b, single + 1))
        new = ~known[high]
        low, high = low[new], high[new]
        if not len(high):
            break
        known[high] = True
    alike = ~known
    repeated = np.zeros(len(symbols), bool)
    repeated[order[alike[:-1] | alike[1:]]] = True
    return repeated[inside]

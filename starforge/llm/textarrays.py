"""Texts as flat byte arrays, and hashes of their words, for vectorised work inside tasks.

A column of texts becomes one byte array plus offsets. Words are found and hashed for all texts of
a slice at once, so the cost per byte is a few array operations and memory stays bounded by the
slice, not by the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def white_space() -> np.ndarray:
    """True for the bytes that separate words: space, tab, line feed to carriage return."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def lower_case() -> np.ndarray:
    """Byte translation that lower-cases A to Z and leaves everything else."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random 64-bit value for each byte, the same in every process.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)

#: Masks that keep the first n of eight bytes.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def byte_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text or binary column into (rows, bytes, offsets) of at most ``most`` bytes each.

    Nulls count as empty. ``offsets`` has one entry more than the rows and starts at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.large_binary()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(wide)
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + n + 1]
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield slice(row, end), text[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(text: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first) of the words in the given texts; words never cross texts.

    ``first`` has one entry more than the texts: text i owns words first[i] to first[i + 1].
    """
    inside = np.zeros(len(text) + 2, bool)
    np.logical_not(separators[text], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(text))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    starts[joined] = True
    ends[joined] = True
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends), np.searchsorted(begin, offsets)


def rolling_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes, at the cost of one pass over the text.

    Equal runs have equal hashes. Texts built to a pattern can give different runs the same one, so use
    these only to bring runs together that are then compared.
    """
    up, down = _power(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[text] * up[: len(text)], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[: len(text) + 1 - size])


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, alike: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of text[start:end] for each span; ``alike`` maps each byte to the one it counts as.

    Every eight bytes are scrambled with their place in the span before they are added up. No pattern in
    a text can then cancel out, as it can in sums of powers.
    """
    if alike is not None:
        text = alike[text]
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    parts = (ends - starts + 7) >> 3
    after = np.cumsum(parts)
    span = np.repeat(np.arange(len(starts)), parts)
    place = np.arange(len(span)) - (after - parts)[span]
    at = starts[span] + 8 * place
    words = eights[at] & _FIRST_BYTES[np.minimum(ends[span] - at, 8)]
    total = np.zeros(len(span) + 1, np.uint64)
    np.cumsum(mix(mix(words) + place.astype(np.uint64) * _BASE), out=total[1:])
    return mix(total[after] - total[after - parts] + (ends - starts).astype(np.uint64) * _BASE)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of ``width`` words; a text with fewer words, but some, is one run."""
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][text]
    length = np.minimum(counts[text], width)
    out = length.astype(np.uint64) * _BASE
    for k in range(width):
        there = k < length
        step = np.uint64(0xD6E8FEB86659FD93 + 2 * k)
        out = out * step + np.where(there, hashes[np.minimum(at + k, max(len(hashes) - 1, 0))], np.uint64(0)) if len(hashes) else out
    return mix(out), text

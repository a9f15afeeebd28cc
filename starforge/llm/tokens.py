"""Token ids of whole texts, by encoding each distinct piece of text only once per worker.

Byte-pair tokenizers first cut a text at fixed places and then merge within the pieces, so the ids
of a text are the ids of its pieces, one after the other. Prose repeats its words: looking pieces up
costs a small part of merging them again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from starforge.llm import textarrays

#: Distinct pieces a worker remembers before it starts afresh (about 100 bytes each).
REMEMBERED = 1_500_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b'.,;:!?"()')] = True
#: First bytes of characters that are no white space: printable ASCII, and leads of two to four
#: bytes without those that Unicode spaces start with (C2, E1, E2, E3).
_SOLID = np.zeros(256, bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


def cut_points(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which byte-level and word-level tokenizers always start a new piece.

    These are the starts of the texts, single spaces and line feeds between two visible characters, the character after
    such a line feed, and ASCII punctuation after a letter.
    """
    n = len(text)
    points = np.zeros(n + 1, bool)
    points[offsets] = True
    if n < 3:
        return np.flatnonzero(points[:n])
    here = text[1:-1]
    before = text[:-2]
    two_bytes = np.zeros(n - 2, bool)
    two_bytes[1:] = (text[:-3] >= 0xC3) & (text[:-3] < 0xE0)
    ascii_visible = (before > 0x20) & (before < 0x7F)
    alone = (ascii_visible | two_bytes) & _SOLID[text[2:]]
    line = alone & (here == 0x0A)
    accented = np.zeros(n - 2, bool)
    accented[1:] = (text[:-3] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    cut = (alone & (here == 0x20)) | line | (_PUNCTUATION[here] & (_LETTER[before] | accented))
    points[1 : n - 1] |= cut
    points[2:n] |= line
    return np.flatnonzero(points[:n])


class Encoder:
    """Encodes slices of text with one tokenizer file; keeps what it has learnt between calls."""

    _loaded: dict[str, Encoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and "Lowercase" in str(normalizer)
        self.forget()

    @classmethod
    def load(cls, path: str) -> Encoder:
        """The worker's encoder for a tokenizer file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, one after the other; number of ids of each text)."""
        begin = cut_points(text, offsets)
        if not len(begin):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        end = np.append(begin[1:], len(text))
        # Special tokens are told apart by case, so texts that may hold one keep theirs.
        alike = textarrays.lower_case() if self.lower and b"<|" not in text.tobytes() else None
        keys, first, which = np.unique(textarrays.span_hashes(text, begin, end, alike), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        there = at < len(self.known)
        new[there] = self.known[at[there]] != keys[there]
        if new.any():
            self._learn(keys[new], at[new], text, begin[first[new]], end[first[new]])
            at = np.searchsorted(self.known, keys)
        at = at[which]
        count = self.count[at]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.start[at] - total[:-1], count)]
        return ids, np.diff(total[np.searchsorted(begin, offsets)])

    def _learn(self, keys: np.ndarray, at: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        raw = text.tobytes()
        pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        count = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter((i for x in lists for i in x), np.uint32, int(count.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used : self.used + len(flat)] = flat
        start = np.cumsum(count) - count + self.used
        self.used += len(flat)
        self.known = np.insert(self.known, at, keys)
        self.start = np.insert(self.start, at, start)
        self.count = np.insert(self.count, at, count)


def binary_column(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the next counts[i] values of ``flat`` as they lie in memory."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int64) * flat.itemsize
    if offsets[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))])
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))])

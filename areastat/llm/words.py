"""Words of many texts as arrays: boundaries, hashes and shingles.

A word is a run of letters, digits and characters outside ASCII, compared in
lower case (A-Z only).  On UTF-8 bytes that rule needs no decoding, so a
batch of texts is scanned as one byte array without a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORD_BYTE = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
SLICE = 1 << 18  # bytes or characters of text that are scanned at a time
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2 ** 64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64; size is a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        step = np.uint64(pow(base, len(out), 2 ** 64))
        out = np.concatenate([out, out * step])
    return out


def powers(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(19, (size - 1).bit_length()))[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of a list of texts, in order.

    ``data`` is the lower-case UTF-8 of all texts; word ``i`` is
    ``data[start[i]:end[i]]``.  Text ``d`` holds the words from ``bounds[d]``
    up to ``bounds[d + 1]``.  A null text has no words.
    """

    def __init__(self, texts: Sequence[str | None]):
        pieces = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = b"\n".join([*pieces, b""]).translate(LOWER)
        self.raw = np.frombuffer(self.data, np.uint8)
        inside = np.zeros(len(self.raw) + 1, np.int8)
        inside[1:] = WORD_BYTE[self.raw]
        edges = np.flatnonzero(np.diff(inside))
        self.start, self.end = edges[0::2], edges[1::2]
        offsets = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum([len(p) + 1 for p in pieces], out=offsets[1:])
        self.bounds = np.searchsorted(self.start, offsets)
        self.doc = np.repeat(np.arange(len(pieces)), np.diff(self.bounds))
        self._sums = None

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte span; equal bytes have equal hashes wherever they stand."""
        if self._sums is None:
            sums = np.zeros(len(self.raw) + 1, np.uint64)
            np.cumsum(powers(BASE, len(self.raw)) * self.raw, out=sums[1:])
            self._sums = sums
        return mix((self._sums[end] - self._sums[start]) * powers(BASE_INVERSE, len(self._sums))[start])

    @property
    def hashes(self) -> np.ndarray:
        return self.spans(self.start, self.end)

    def text(self, first: int, last: int) -> str:
        """The words from ``first`` up to ``last`` joined by single spaces."""
        return b" ".join(self.data[s:e] for s, e in zip(self.start[first:last], self.end[first:last])
                         ).decode("utf-8", "surrogatepass")

    def shingles(self, width: int, hashes: np.ndarray | None = None,
                 short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words inside one text.

        With ``short``, a text of fewer words, but not none, is one shingle.
        """
        h = self.hashes if hashes is None else hashes
        n = max(0, len(h) - width + 1)
        total = np.zeros(n, np.uint64)
        for j in range(width):
            total = total * np.uint64(BASE) + h[j:j + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[width - 1:width - 1 + n])
        total = mix(total[first])
        if short:
            sizes = np.diff(self.bounds)
            few = np.flatnonzero((sizes > 0) & (sizes < width))
            own = np.array([int(np.bitwise_xor.reduce(mix(h[self.bounds[d]:self.bounds[d + 1]]
                                                          + np.arange(sizes[d], dtype=np.uint64))))
                            for d in few], np.uint64)
            first, total = np.concatenate([first, self.bounds[few]]), np.concatenate([total, own])
            order = np.argsort(first, kind="stable")
            first, total = first[order], total[order]
        return first, total


def slices(texts: Sequence[str | None], chars: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``chars`` characters, one text at least."""
    low, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > chars:
            yield low, i
            low, size = i, 0
        size += len(t or "") + 1
    if low < len(texts):
        yield low, len(texts)

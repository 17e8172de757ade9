"""Words of a text as numpy arrays: where they stand and a 64-bit hash of each.

A word is a run of digits, letters a-z (A-Z are lower-cased) and
characters beyond ASCII.  Everything is computed on the UTF-8 bytes with
array operations, a few nanoseconds a byte, in blocks cut between words:
the hash of a word does not depend on where it stands.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

#: An odd multiplier has an inverse modulo 2^64, so any slice of a running hash can be moved to the start.
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93

#: A text is taken in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")

_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of BASE and of its inverse; kept for the next, shorter text."""
    global _powers
    if len(_powers[0]) <= n:
        factors = np.empty((2, max(2 * n, 1 << 16)), np.uint64)
        factors[:, 0] = 1
        factors[0, 1:] = BASE
        factors[1, 1:] = pow(BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(factors, axis=1))
    return _powers


@dataclass
class Words:
    """The lower-cased bytes of a text, with start, end and hash of every word.

    ``running`` holds the running hash of a text of one block; ``borders``
    says where the blocks of a longer one begin and end.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    running: np.ndarray | None
    borders: list[int]

    def __len__(self) -> int:
        return len(self.starts)

    def beginnings(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of every longer word; no full word has the same hash."""
        starts = self.starts[self.ends - self.starts > size]
        if self.running is not None:
            return _at_start(self.running, starts, starts + size) ^ np.uint64(STEP)
        found = []
        for begin, end in pairwise(self.borders):
            own = starts[np.searchsorted(starts, begin):np.searchsorted(starts, end)] - begin
            found.append(_at_start(_running(self.data[begin:end]), own, own + size))
        return np.concatenate(found) ^ np.uint64(STEP)

    def text(self, start: int, end: int) -> str:
        """Words ``start`` up to ``end``, joined by single spaces."""
        spans = zip(self.starts[start:end].tolist(), self.ends[start:end].tolist(), strict=True)
        return b" ".join(self.data[s:e] for s, e in spans).decode(errors="replace")

    def shingles(self, size: int) -> np.ndarray:
        """Hash of every run of ``size`` words, as signed integers."""
        n = len(self) - size + 1
        if n <= 0:
            return np.empty(0, np.int64)
        total = np.full(n, size, np.uint64)
        for i in range(size):
            total = (total ^ self.hashes[i:i + n]) * np.uint64(STEP)
            total ^= total >> np.uint64(29)
        return total.view(np.int64)


def _at_start(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, the same wherever in a text they stand."""
    hashes = (running[ends] - running[starts]) * _powers[1][starts]
    return hashes ^ hashes >> np.uint64(31)


def _running(data: bytes) -> np.ndarray:
    """Running hash over a block."""
    power = _power_tables(len(data))[0]
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=running[1:])
    return running


def split_words(text: str | None) -> Words:
    """The words of a text; a null text has none."""
    data = (text or "").encode(errors="replace").lower()
    borders = [0]
    while borders[-1] < len(data) or len(borders) == 1:
        gap = _GAP.search(data, borders[-1] + BLOCK_BYTES)
        borders.append(gap.start() if gap else len(data))
    found = []
    for begin, end in pairwise(borders):
        block = data[begin:end]
        edges = np.flatnonzero(np.diff(_IN_WORD[np.frombuffer(block, np.uint8)], prepend=False, append=False))
        running = _running(block)
        found.append((edges[::2] + begin, edges[1::2] + begin, _at_start(running, edges[::2], edges[1::2])))
    starts, ends, hashes = found[0] if len(found) == 1 else (np.concatenate(part) for part in zip(*found, strict=True))
    return Words(data, starts, ends, hashes, running if len(found) == 1 else None, borders)

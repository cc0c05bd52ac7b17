"""Rolling fingerprints of byte and word windows, in NumPy.

A window's fingerprint is a polynomial modulo 2**64 over its symbols, taken
from prefix sums: any window of a text costs the same few operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
#: One fixed random number for each byte.
BYTE_CODES = np.random.default_rng(20240325).integers(1, 1 << 64, 256, np.uint64)
#: White space between words: space and the control characters from 9 to 13.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Low bits that hold a position when minima are sought.
PLACE_BITS = np.uint64(24)
PLACE = (np.uint64(1) << PLACE_BITS) - np.uint64(1)


@lru_cache(maxsize=1)
def powers_up_to(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, FACTOR), np.full(n, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers_up_to(max(18, n.bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads a polynomial's value over all bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))


class Sequence:
    """Symbols with the prefix sums that give any window's fingerprint."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.up, self.down = powers(self.size + 1)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(codes * self.up[: self.size], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the symbols from each start up to each end."""
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, n: int) -> np.ndarray:
        """Fingerprints of all windows of n symbols."""
        m = max(0, self.size - n + 1)
        return mixed((self.sums[n : n + m] - self.sums[:m]) * self.down[:m])


def byte_codes(text: bytes) -> np.ndarray:
    return BYTE_CODES[np.frombuffer(text, np.uint8)]


def word_codes(text: bytes) -> np.ndarray:
    """A code for each word of the text."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[raw], prepend=True, append=True))
    return Sequence(BYTE_CODES[raw]).spans(edges[::2], edges[1::2])


def text_runs(texts: Iterable[str], size: int = 1 << 17) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in runs of at most ``size`` bytes, each with the place of its first; a longer text is a run of its own.

    NumPy costs less on a run of short texts than on each of them.
    """
    run, total, first = [], 0, 0
    for i, text in enumerate(texts):
        raw = text.encode()
        if run and total + len(raw) > size:
            yield first, run
            run, total, first = [], 0, i
        run.append(raw)
        total += len(raw) + 1
    if run:
        yield first, run


def sliding_minimum(x: np.ndarray, n: int) -> np.ndarray:
    size = 1
    while 2 * size <= n:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - n + size], x[n - size :]) if size < n else x


def window_runs(s: Sequence, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share their least gram.

    The least gram of a window depends on its content alone, so equal windows
    have equal ones wherever they stand.  Gives each run's first and last start,
    the gram's place and fingerprint, and the fingerprint of all that the run's
    windows cover.
    """
    if s.size < window:
        return (np.empty(0, np.int64),) * 5
    grams = s.windows(gram)
    step = 1 << 23  # positions must fit their bits; long sequences go in pieces
    per = window - gram + 1
    first, last, place = [], [], []
    for a in range(0, s.size - window + 1, step):
        piece = grams[a : a + step + per - 1]
        at = (sliding_minimum((piece & ~PLACE) | np.arange(len(piece), dtype=np.uint64), per) & PLACE).astype(np.int64)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        first.append(a + new)
        last.append(a + np.append(new[1:], len(at)) - 1)
        place.append(a + at[new])
    first, last, place = map(np.concatenate, (first, last, place))
    return first, last, place, grams[place].view(np.int64), s.spans(first, last + window).view(np.int64)

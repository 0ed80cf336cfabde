"""Word and shingle hashes of many texts at once, for tasks that work in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Characters worked on at once. Working arrays take some 40 bytes for each.
BLOCK_CHARS = 2_000_000

#: Words between white space (space, tab to carriage return).
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Words of letters a-z, digits and everything beyond ASCII.
LETTERED = np.zeros(256, bool)
LETTERED[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
LETTERED[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
    forward, back = np.full(n, _MULTIPLIER), np.full(n, inverse)
    forward[0] = back[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(back)


@dataclass
class Words:
    """Words of some texts: their hashes, and where each text's words begin."""

    hashes: np.ndarray
    offsets: np.ndarray


def word_hashes(texts: list[str | None], word_bytes: np.ndarray, fold: bool = True) -> Words:
    """Hashes of the words of each text, A-Z in lower case if ``fold``; null has no words."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    text_starts = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    data = LOWER[data] if fold else data
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(16, int(len(data)).bit_length())
    forward, back = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(hashes, np.searchsorted(starts, text_starts))


def in_blocks(texts: list[str | None], chars: int = BLOCK_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``chars`` characters; a longer text stands alone."""
    block, size = [], 0
    for text in texts:
        length = len(text or "") + 1
        if block and size + length > chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += length
    if block:
        yield block


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted hashes.

    A text with fewer words has its whole sequence as one shingle, and a text
    without words has none.
    """
    words = word_hashes(texts, SPACED)
    out = []
    h = words.hashes
    rolled = np.zeros(max(len(h) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = (rolled + h[i:i + len(rolled)]) * _MULTIPLIER
    rolled = mix(rolled)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        if b - a >= width:
            s = np.sort(rolled[a:b - width + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        else:
            short = np.uint64(b - a)
            for x in h[a:b]:
                short = (short + x) * _MULTIPLIER
            out.append(mix(np.array([short] if b > a else [], np.uint64)))
    return out

"""Word shingles of whole texts as sorted 64-bit hashes, and what is derived from them."""

from __future__ import annotations

import numpy as np

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SIGNATURE_BITS = 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Powers:
    """Powers of an odd number modulo 2^64, as many as the longest word so far needs."""

    known = np.ones(0, np.uint64)

    @classmethod
    def first(cls, n: int) -> np.ndarray:
        if n > len(cls.known):
            cls.known = np.multiply.accumulate(np.full(2 * n, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
        return cls.known[:n]


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word in order: runs of anything but ASCII white space, A-Z lower-cased."""
    data = LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = data[inside[1:-1]].astype(np.uint64) + np.uint64(1)
    lengths = ends - starts
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(letters * Powers.first(int(lengths.max()))[place], firsts))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = mix(rolled * np.uint64(0x9FB21C651E98DF25) + words[i : len(words) - width + 1 + i])
    return np.unique(rolled)


def signature(shingles: np.ndarray) -> bytes:
    """A bitmap with the bit of every shingle set."""
    bits = np.zeros(SIGNATURE_BITS, bool)
    bits[shingles >> np.uint64(64 - (SIGNATURE_BITS.bit_length() - 1))] = True
    return np.packbits(bits).tobytes()


def tile_keys(shingles: np.ndarray, tiles: int, rows: int) -> np.ndarray:
    """``tiles`` keys, each made of the smallest shingles under ``rows`` hash functions of its own."""
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    draw = np.random.default_rng(rows).integers(0, 2**32, (2, tiles * rows, 1), np.uint32)
    factor, offset = draw[0] | np.uint32(1), draw[1]
    least = np.full(tiles * rows, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        part = low[start : start + 2048] * factor
        part += offset
        np.minimum(least, part.min(axis=1), out=least)
    keys = np.arange(tiles, dtype=np.uint64)
    for column in least.reshape(tiles, rows).T:
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + column)
    return keys.view(np.int64)

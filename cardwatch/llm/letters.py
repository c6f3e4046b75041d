"""Texts as numpy arrays: letters, hashed n-grams and hashed words."""

from __future__ import annotations

from functools import cache

import numpy as np

PIECE = 1 << 20  # characters handled at once, so that memory does not follow a text's length


@cache
def letter_table() -> np.ndarray:
    """True at the code points of letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letters(text: str) -> np.ndarray:
    """Lower-cased letters as code points; each run of other characters, and each end, is one 0."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate(([0], np.where(letter_table()[codes], codes, 0), [0])).astype(np.uint32)
    return codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]


def pieces(text: str):
    """The text in pieces of bounded length; a piece may cut a word."""
    return (text[i : i + PIECE] for i in range(0, len(text), PIECE))


def ngram_counts(text: str, buckets: int) -> np.ndarray:
    """How often the text's letter pairs and triples, word ends included, fall into each bucket."""
    counts = np.zeros(buckets)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    for piece in pieces(text):
        c = letters(piece)
        pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0x2C1B3C6D) + c[2:] * np.uint32(0x297A2D39)
        for grams in (pairs, triples):
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x7FEB352D)
            counts += np.bincount(mixed >> shift, minlength=buckets)
    return counts


def word_buckets(text: str, buckets: int) -> np.ndarray:
    """The distinct buckets of the text's words, lower-cased runs of letters."""
    found = []
    for piece in pieces(text):
        c = letters(piece)
        starts = np.flatnonzero((c[1:] != 0) & (c[:-1] == 0)) + 1
        if len(starts):
            place = np.arange(len(c)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(c)]))
            sums = np.add.reduceat(c * powers(int(place.max()) + 1)[place], starts).astype(np.uint32)
            mixed = (sums ^ (sums >> np.uint32(16))) * np.uint32(0x45D9F3B)
            found.append(np.unique((mixed ^ (mixed >> np.uint32(16))) % np.uint32(buckets)))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2^32."""
    if n > len(powers.known):
        size = max(n, 2 * len(powers.known))
        powers.known = np.multiply.accumulate(np.full(size, 0x01000193, np.uint32), dtype=np.uint32)
    return powers.known[:n]


powers.known = np.ones(0, np.uint32)

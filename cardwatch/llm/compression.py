"""Quality rules for documents: length, repeated words, and how well a text compresses.

Text that repeats itself compresses further than other text of its length, and
keys, codes or mixed symbols compress less. The limits therefore follow the
length, and their course is fitted to documents known to be good. A document is
compressed as a whole and in chunks of a fixed size, so that a long text cannot
hide a repetitive part.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 20
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = re.compile(rb"\s")
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, ratio double, chunk_ratios array<double>"
)


@dataclass(frozen=True)
class RatioLimits:
    """Accepted compression ratios of a text by its number of bytes.

    With x = log2(bytes), the expected ratio is ``start + slope / x``, and a
    text may lie ``width / x^2`` from it. ``width`` None accepts every ratio
    between ``lowest`` and ``highest``, for use without known good documents.
    """

    start: float = 0.0
    slope: float = 0.0
    width: float | None = None
    lowest: float = 1.05
    highest: float = 6.0

    def accept(self, ratio: Column, n_bytes: Column | int) -> Column:
        if self.width is None:
            return ratio.between(self.lowest, self.highest)
        x = log_length(n_bytes)
        return F.abs(ratio - (self.start + self.slope / x)) <= self.width / (x * x)


def log_length(n_bytes: Column | int) -> Column:
    return F.log2(F.greatest(F.lit(n_bytes) if isinstance(n_bytes, int) else n_bytes, F.lit(2)))


def measure_text(documents: DataFrame, text: str = "text", chunk: int = 4096, level: int = 6) -> DataFrame:
    """Adds the struct ``measures`` to every row: counts over the whole text, and compression ratios.

    Words are runs of anything but ASCII white space. ``n_repeat_words``
    counts the words that lie in a sequence of three words found twice or more
    in the text; ``n_dup_lines`` the lines with a word that equal an earlier
    one; ``word_chars`` the code points in words. ``chunk_ratios`` has a ratio
    for every full chunk of ``chunk`` bytes. A null text counts as empty. An
    input column named ``measures`` is replaced.
    """

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        # The same settings for every length, or the ratio would jump where a level changes them.
        settings = zstandard.ZstdCompressionParameters.from_level(level, source_size=16_384)
        compressor = zstandard.ZstdCompressor(compression_params=settings)
        names = [field.split()[0] for field in MEASURES.split(", ")]
        return pd.DataFrame([measures_of(t or "", compressor, chunk) for t in texts], columns=names)

    return documents.withColumn("measures", measure(F.col(f"`{text}`")))


def measures_of(text: str, compressor: zstandard.ZstdCompressor, chunk: int) -> tuple:
    data = text.encode("utf-8", "surrogatepass")
    words = word_numbers(data)
    spaces = sum(data.count(c) for c in b" \t\n\r\v\f")
    full = [data[i : i + chunk] for i in range(0, len(data) - chunk + 1, chunk)]
    return (
        len(words), len(text) - spaces, sum(data.count(c) for c in SYMBOLS), repeated_lines(data),
        repeated_words(words), len(data), ratio(data, compressor), [ratio(part, compressor) for part in full],
    )


def ratio(data: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(data) / len(compressor.compress(data))


def word_numbers(data: bytes) -> np.ndarray:
    """Every word of the text as a number, the same for equal words."""
    known: dict[bytes, int] = {}
    found = [
        np.fromiter((known.setdefault(word, len(known)) for word in piece.split()), np.int64)
        for piece in whole_word_pieces(data)
    ]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def whole_word_pieces(data: bytes) -> Iterator[bytes]:
    """The text in pieces of about ``PIECE`` bytes that end with a word."""
    start = 0
    while start < len(data):
        space = WHITE_SPACE.search(data, start + PIECE)
        end = space.start() if space else len(data)
        yield data[start:end]
        start = end


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a sequence of three that occurs twice or more."""
    if len(words) < 4:
        return 0
    triples = words[:-2]
    for shift in (1, 2):
        _, triples = np.unique(triples, return_inverse=True)
        triples = triples * (words.max() + 1) + words[shift : len(words) - 2 + shift]
    _, place, counts = np.unique(triples, return_inverse=True, return_counts=True)
    again = counts[place] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(words) - 2 + shift] |= again
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    seen, repeats = set(), 0
    for line in io.BytesIO(data):
        line = line.removesuffix(b"\n")
        if line.strip():
            repeats += line in seen
            seen.add(line)
    return repeats


def base_failed(fewest_words: int = 50, most_repeated: int = 50) -> Column:
    """Too few words, or over ``most_repeated`` percent of them in repeated sequences."""
    words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    return (words < fewest_words) | (100 * repeated > most_repeated * words)


def fit_limits(good: DataFrame, deviations: float = 3.5, fewest: int = 20) -> RatioLimits:
    """Limits that hold the measured ``good`` documents within ``deviations`` standard deviations.

    With fewer than ``fewest`` documents, or all of one length, the limits are the fixed ones.
    """
    x, ratio = log_length(F.col("measures.n_bytes")), F.col("measures.ratio")
    line = good.agg(
        F.count(F.lit(1)).alias("n"), F.regr_intercept(ratio, 1 / x).alias("start"), F.regr_slope(ratio, 1 / x).alias("slope")
    ).first()
    if line["n"] < fewest or line["slope"] is None:
        return RatioLimits()
    spread = good.agg(F.stddev((ratio - (line["start"] + line["slope"] / x)) * x * x)).first()[0]
    return RatioLimits(line["start"], line["slope"], deviations * spread)


def judge_quality(measured: DataFrame, limits: RatioLimits, chunk: int = 4096, most_odd_chunks: float = 0.25) -> DataFrame:
    """Adds ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules, its whole text compresses
    as expected for its length, and no more than ``most_odd_chunks`` of its
    full chunks compress otherwise. ``chunk`` is that of :func:`measure_text`.
    """
    chunks = F.col("measures.chunk_ratios")
    odd = F.size(F.filter(chunks, lambda r: ~limits.accept(r, chunk)))
    usual = limits.accept(F.col("measures.ratio"), F.col("measures.n_bytes")) & (odd <= most_odd_chunks * F.size(chunks))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & usual)

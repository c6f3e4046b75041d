"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. The number of pieces
of each length is a histogram, and patterns are the ways to fill a sequence
exactly with one to three pieces. Non-negative least squares fits how often
each pattern is repeated to the histogram; the repeats are rounded, and the
pieces left over are packed best fit, longest first. The plan is a table of
runs, one for each place in a pattern: it is bounded by the sequence length
and not by the number of documents. Pieces are numbered within their length
and look up their place by that number.
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.frames import staged

PUNCTUATION = string.punctuation.replace("'", "")
END = b"\x00\x00\x00\x00"  # id 0 ends every document
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids (little-endian, 32 bits) of chunks of text without white space.

    The tokeniser lower-cases and splits at white space, and between letters
    and punctuation, before anything else, so each part can be tokenised once
    and looked up from then on. The first ``most`` parts are remembered.
    """

    def __init__(self, path: str, most: int = 150_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.known: set[str] = set()
        self.written: dict[int, str] = {}  # letters as the model's vocabulary writes their bytes

    def __missing__(self, chunk: str) -> bytes:
        sigma = "\u03a3" in chunk  # str.lower writes a final one in another way than the tokeniser
        plain = chunk if sigma else chunk.lower()
        word = plain.rstrip(PUNCTUATION)
        if plain != chunk:
            ids = self[plain]
        elif word != chunk and word.isalpha() and not sigma:
            ids = self[word] + self[chunk[len(word) :]]
        elif chunk.isalpha() and not sigma and is_normalized("NFC", chunk):
            for letter in set(chunk) - self.known:
                self.known.add(letter)
                self.written[ord(letter)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(chunk.translate(self.written))]).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < self.most:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, without special tokens around it."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))


@cache
def word_ids(path: str) -> WordIds:
    """One for each Python worker."""
    return WordIds(path)


def tokenised(documents: DataFrame, tokenizer: str, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document: key, number, start, length and CRC-32 of the ids.

    Every document's ids end with id 0, so a null or empty text is one piece
    of length 1. Copies of a text that follow one another are tokenised once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        last, pieces = None, []
        for batch in batches:
            rows = []
            for doc, value in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                text = value.as_py() or ""
                if text != last:
                    ids = words.encode(text) + END
                    parts = [(start, ids[start : start + 4 * length]) for start in range(0, len(ids), 4 * length)]
                    pieces = [(n, start // 4, len(p) // 4, zlib.crc32(p)) for n, (start, p) in enumerate(parts)]
                    last = text
                rows += [(doc, *piece) for piece in pieces]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = documents.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(cut, PIECES)


def patterns(length: int) -> np.ndarray:
    """All ways to write ``length`` as a sum of one to three pieces, longest first; 0 stands for none."""
    found = [np.array([[length, 0, 0]])]
    for first in range(-(-length // 3), length):
        rest = length - first
        second = np.arange(-(-rest // 2), min(first, rest) + 1)
        found.append(np.stack([np.full(len(second), first), second, rest - second], axis=1))
    return np.concatenate(found)


def fit_repeats(histogram: np.ndarray, ways: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Repeats x >= 0 of the patterns that bring their piece counts closest to the histogram.

    Projected gradient descent with momentum. The step is the inverse of the
    largest row sum of the normal matrix.
    """
    size = len(histogram)

    def pieces(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(ways[:, i], x, size) for i in range(3))
        total[0] = 0
        return total

    step = 1 / (3 * pieces(np.ones(len(ways))).max())
    x = y = np.zeros(len(ways))
    momentum = 1.0
    for _ in range(rounds):
        error = pieces(y) - histogram
        error[0] = 0
        new = np.maximum(0, y - step * (error[ways[:, 0]] + error[ways[:, 1]] + error[ways[:, 2]]))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def whole_repeats(x: np.ndarray, histogram: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """Whole repeats near ``x`` that use no more pieces than there are.

    Fractions are carried on from pattern to pattern, so that many small
    repeats keep their sum; then repeats of overdrawn lengths are taken back.
    """
    repeats = np.diff(np.floor(np.cumsum(x) + 0.5), prepend=0).astype(np.int64)
    used = sum(np.bincount(ways[:, i], repeats, len(histogram)) for i in range(3)).astype(np.int64)
    used[0] = 0
    for size in np.flatnonzero(used > histogram):
        holds = (ways == size).sum(axis=1)
        for p in np.flatnonzero((holds > 0) & (repeats > 0)):
            excess = used[size] - histogram[size]
            if excess <= 0:
                break
            back = min(repeats[p], -(-excess // holds[p]))
            repeats[p] -= back
            for piece in ways[p][ways[p] > 0]:
                used[piece] -= back
    return repeats


def best_fit(histogram: np.ndarray, length: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Best-fit decreasing on a histogram: (pieces as (length, number), repeats of such a sequence).

    Equal sequences are one group, so the work follows the number of lengths.
    """
    groups: dict[int, list[tuple[list, int]]] = {}
    room = 0  # bit r is set if groups with r free places exist

    def put(free: int, pieces: list, repeats: int) -> None:
        nonlocal room
        groups.setdefault(free, []).append((pieces, repeats))
        room |= 1 << free

    for size in range(length, 0, -1):
        left = int(histogram[size])
        while left:
            fitting = room >> size
            if fitting:
                free = size + (fitting & -fitting).bit_length() - 1
                pieces, repeats = groups[free].pop()
                if not groups[free]:
                    room &= ~(1 << free)
            else:
                free, pieces, repeats = length, [], left
            each = min(free // size, left)
            taken = min(repeats, left // each)
            left -= taken * each
            put(free - each * size, [*pieces, (size, each)], taken)
            if pieces and repeats > taken:
                put(free, pieces, repeats - taken)
    return [group for found in groups.values() for group in found]


@dataclass
class Plan:
    """Runs of places, sorted by piece length and number.

    The pieces of a length with the numbers ``first`` up to the next run's lie
    ``each`` in a sequence from ``offset`` on, in sequences from ``sequence`` on.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their length and their number within it."""
        run = np.searchsorted(self.length * (1 << 48) + self.first, length * (1 << 48) + number, "right") - 1
        turn = number - self.first[run]
        return self.sequence[run] + turn // self.each[run], self.offset[run] + turn % self.each[run] * length


def plan_packing(histogram: np.ndarray, length: int) -> Plan:
    """``histogram[n]`` is the number of pieces of length n, for n up to ``length``."""
    ways = patterns(length)
    repeats = whole_repeats(fit_repeats(histogram, ways), histogram, ways)
    used = sum(np.bincount(ways[:, i], repeats, length + 1) for i in range(3)).astype(np.int64)
    chosen = [
        ([(int(p), 1) for p in way if p], int(n)) for way, n in zip(ways[repeats > 0], repeats[repeats > 0], strict=True)
    ]
    left = histogram - used
    left[0] = 0
    runs, taken, sequence = [], [0] * (length + 1), 0
    for pieces, n in chosen + best_fit(left, length):
        offset = 0
        for size, each in pieces:
            runs.append((size, taken[size], each, sequence, offset))
            taken[size] += n * each
            offset += size * each
        sequence += n
    table = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*table, sequences=sequence)


def pack(pieces: DataFrame, length: int, rows_per_task: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of :func:`tokenised`.

    Every piece is placed once; the pieces of a sequence follow one another
    from offset 0 without gaps. Repeated documents are packed like others. An
    empty table gives an empty one.

    Pieces of one length are numbered in chunks, so a length that most pieces
    have is spread over many tasks.
    """
    pieces = staged(pieces, "pieces")
    counts = pieces.groupBy("length").count().collect()  # at most one row for each length
    histogram = np.zeros(length + 1, np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    chunks = max(1, -(-int(histogram.sum()) // rows_per_task))
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(histogram, length))

    chunk = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(chunks)).cast("int")
    dealt = pieces.withColumn("chunk", chunk)
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "chunk").count().select(
        "length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    inside = Window.partitionBy("length", "chunk").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        dealt.withColumn("turn", F.row_number().over(inside) - 1)
        .join(bases, ["length", "chunk"])
        .select(*pieces.columns, (F.col("base") + F.col("turn")).alias("number"))
    )

    columns = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.value.place(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequence), pa.array(offset)],
                [*columns, "sequence_id", "offset"],
            )

    return numbered.mapInArrow(placed, f"{PIECES}, sequence_id long, offset long")

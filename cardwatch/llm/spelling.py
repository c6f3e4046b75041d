"""Groups spelling variants: words one letter apart, each led to its commonest form.

Every prefix of a word is a node of the trie of all words, every suffix one of
the trie of reversed words. A node's number follows from the letters on its
path, so each task numbers its own words alike. Leaving out one letter, or
none, turns a word into pairs of (prefix node, suffix node). Two words that
share a pair are one letter apart: both leave a letter out there (replaced), or
one of them does (inserted or deleted).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import staged

RUNS = re.compile("[A-Za-z\u00c0-\u00ff]+")
BREAK = re.compile("[^A-Za-z\u00c0-\u00ff]")
PIECE = 1 << 20  # characters or letters handled at once
WORDS_HELD = 200_000
NODE_PAIRS = "prefix long, suffix long, id long, skips int"
WHOLE, LATER, FIRST = 0, 1, 2  # skips no letter, one that repeats the letter before it, any other one


def count_words(documents: DataFrame, text: str = "text", shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words of at least ``shortest`` letters found ``fewest`` times or more.

    Words are runs of ASCII letters and the characters U+00C0 to U+00FF; only A to Z
    are lower-cased. Null texts have none. Tasks add up their own words before
    the shuffle, so a frequent word costs a task one row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch[0]:
                for piece in lowered_pieces(value.as_py() or ""):
                    counts.update(word for word in RUNS.findall(piece) if len(word) >= shortest)
                    if len(counts) > WORDS_HELD:
                        yield counted(counts)
                        counts.clear()
        yield counted(counts)

    found = documents.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= fewest)


def counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
    )


def lowered_pieces(text: str) -> Iterator[str]:
    """The text with A to Z lower-cased, in pieces that cut no word."""
    start = 0
    while start < len(text):
        end = BREAK.search(text, start + PIECE)
        end = end.start() if end else len(text)
        yield text[start:end].encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        start = end


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every counted word.

    ``words`` has distinct ``word`` texts and their counts ``n``. ``n_near`` counts the
    words that differ in exactly one inserted, deleted or replaced code point.
    The form is the most frequent of them (ties: the first in code-point
    order), if it is at least ``ratio`` times as frequent as the word, else
    null. The root is the last of the forms that follow, or the word itself.
    Null words are left out. ``ratio`` must be over 1.

    A pair of nodes has at most as many words as there are letters, so no
    group grows with the input.
    """
    table = staged(
        words.filter("word is not null and n is not null").select("word", "n", F.monotonically_increasing_id().alias("id")),
        "words",
    )
    near = near_words(table)
    best = near.groupBy("id").agg(
        F.size(F.collect_set("near_id")).cast("long").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"),
    )
    enough = -F.col("best.rank") >= ratio * F.col("n")
    judged = staged(
        table.join(best, "id", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.rank")).alias("form_n"),
        ),
        "spellings",
    )
    roots = last_forms(judged.filter("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(table: DataFrame) -> DataFrame:
    """``id``, ``near_id``, ``near`` and ``near_n`` for every two words one letter apart, both ways."""
    pairs = table.select("id", "word").mapInArrow(node_pairs, NODE_PAIRS)
    shared = pairs.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("id", "skips")).alias("words"))
    one, two = F.col("one.skips"), F.col("two.skips")
    apart = ((one > WHOLE) & (two > WHOLE)) | (F.least(one, two) == WHOLE) & (F.greatest(one, two) == FIRST)
    candidates = (
        shared.filter(F.size("words") > 1)
        .select("words", F.explode("words").alias("one"))
        .select("one", F.explode("words").alias("two"))
        .filter((F.col("one.id") != F.col("two.id")) & apart)
        .select(F.col("one.id").alias("id"), F.col("two.id").alias("near_id"))
    )
    other = table.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = candidates.join(other, "near_id").join(table.select("id", "word"), "id")
    # Different paths may get the same number, once in about 2^64 cases.
    return both.filter(F.levenshtein("word", "near", 1) == 1).drop("word")


def node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (prefix node, suffix node) pairs of words that leave out one letter or none."""
    for batch in batches:
        ids, words = batch["id"].to_numpy(), batch["word"].to_pylist()
        parts = np.cumsum([len(word) for word in words]) // PIECE
        for part in np.unique(parts):
            chosen = np.flatnonzero(parts == part)
            yield pairs_of(ids[chosen], [words[i] for i in chosen])


def pairs_of(ids: np.ndarray, words: list[str]) -> pa.RecordBatch:
    lengths = np.array([len(word) for word in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - starts[word]
    prefixes = path_sums(letters * powers(0x9E3779B97F4A7C15, lengths.max(initial=0))[place])
    suffixes = path_sums(letters * powers(0xC2B2AE3D27D4EB4F, lengths.max(initial=0))[lengths[word] - 1 - place])
    ends = starts + lengths

    def pairs(words_at: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return prefixes[before] - prefixes[starts[words_at]], suffixes[ends[words_at]] - suffixes[after]

    at = np.arange(len(letters))
    repeats = np.r_[False, letters[1:] == letters[:-1]][: len(letters)] & (place > 0)
    whole_word, whole_at = np.r_[word, np.arange(len(words))], np.r_[at, ends]
    skipping, whole = pairs(word, at, at + 1), pairs(whole_word, whole_at, whole_at)
    columns = [
        np.r_[skipping[0], whole[0]].view(np.int64),
        np.r_[skipping[1], whole[1]].view(np.int64),
        ids[np.r_[word, whole_word]],
        np.r_[np.where(repeats, LATER, FIRST), np.full(len(whole_at), WHOLE)].astype(np.int32),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["prefix", "suffix", "id", "skips"])


def path_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place, modulo 2^64."""
    return np.r_[np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]


def powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, base, np.uint64), dtype=np.uint64)


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of each chain of links.

    Counts grow by the ratio along a chain, so it is short; each round halves what is left of it.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(links.join(further, "root", "left").select("word", "root", "next"), "roots")
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            return links

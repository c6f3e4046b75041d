"""Spelling variants and quality rules against plain computations over small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from cardwatch.llm import compression, spelling

ROW = "doc_id long, text string, measures string"


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[start + i :] == b[start + j :] for i, j in ((1, 1), (1, 0), (0, 1)))


def expected_spellings(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = others[0] if others and -others[0][0] >= ratio * n else None
        found[word] = (form and form[1], n, len(others), form and -form[0])

    def root(word: str) -> str:
        return root(found[word][0]) if found[word][0] else word

    return {word: (form, root(word), *rest) for word, (form, *rest) in found.items()}


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(1, 7))) for _ in range(400)}
    counts = {word: draw.choice([1, 2, 15, 30, 400, 5000]) for word in words} | {"a" * 3000: 1, "a" * 2999: 20}
    rows = [*counts.items(), (None, 5)]
    for piece in (spelling.PIECE, 50):
        monkeypatch.setattr(spelling, "PIECE", piece)
        table = spark.createDataFrame(rows, "word string, n long").withColumn("id", F.lit(1))
        found = spelling.group_spellings(table).collect()
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected_spellings(counts)
    assert spelling.group_spellings(table.limit(0)).isEmpty()


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Étranger étranger ÉTRANGER word-Keyboard", "keyboard,keyboard " * 3, None, "", "x" * 3_000_000, "x" * 3_000_000]
    found = dict(spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect())
    assert found == {"Étranger": 2, "keyboard": 7, "x" * 3_000_000: 2}  # É stays as it is


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_measures_equal_plain_regular_expressions(monkeypatch, piece):
    monkeypatch.setattr(compression, "PIECE", piece)
    draw = random.Random(piece)
    texts = ["", " ", "a a a a", "\n\na\na \na\n", "    é"]
    texts += ["".join(draw.choice("ab#é \n\t ") for _ in range(draw.randrange(120))) for _ in range(300)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:], strict=False))
        often = {t for t, n in Counter(triples).items() if n > 1}
        repeated = {i + k for i, t in enumerate(triples) if t in often for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = compression.measures_of(text, zstandard.ZstdCompressor(), 16)
        assert got[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                           len(lines) - len(set(lines)), len(repeated))
        assert len(got[7]) == len(text.encode()) // 16


def test_limits_keep_usual_texts_and_reject_others(spark):
    draw = random.Random(1)
    words = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(2, 9))) for _ in range(3000)]

    def usual(count: int) -> str:  # few words are frequent, as in any language
        return " ".join(draw.choices(words, [1 / (i + 3) for i in range(len(words))], k=count))

    good = [(i, usual(draw.randrange(60, 3000)), "x") for i in range(300)]
    codes = " ".join("%016x" % draw.getrandbits(64) for _ in range(500))
    phrases = " ".join(draw.choice(words[:12]) for _ in range(2000))
    odd = [(1000, codes, "x"), (1001, phrases, "x"), (1002, usual(3000) + phrases * 3, "x"), (1003, None, None), (1004, "", "x")]
    measured = compression.measure_text(spark.createDataFrame(good + odd, ROW))
    limits = compression.fit_limits(measured.filter("doc_id < 200"))
    kept = {r.doc_id for r in compression.judge_quality(measured, limits).filter("kept").collect()}
    assert not kept & {row[0] for row in odd}
    assert len(kept) >= 0.97 * len(good)
    plain = compression.fit_limits(measured.limit(0))
    assert plain.width is None and compression.judge_quality(measured, plain).filter("kept").count() > 290

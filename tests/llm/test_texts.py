"""Languages, personal data, similar texts, packing and mixing against plain computations."""

from __future__ import annotations

import importlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardwatch.llm import language, mixing, packing, personal_data, segments, shingles, similar_texts
from cardwatch.llm.components import connected_components

DOCS = "doc_id long, text string"


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def test_language_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("held", language.is_held_out(F.col("doc_id")))
    model = language.fit_languages(docs.filter("not held"))
    found = language.identify_language(docs.filter("held"), model)
    right, kept, total = found.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int")), F.count("*")
    ).first()
    assert total > 200 and right > 0.98 and kept == 1
    odd = language.identify_language(documents(spark, [None, "", "12 !?", "привет как дела сегодня " * 40]), model)
    rows = odd.orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and all(r.rejected for r in rows)


def test_copies_do_not_crowd_out_a_language(spark):
    pages = [("xx", "the same page")] * 5000 + [("xx", f"ein anderer text {i}") for i in range(40)] + [("yy", "une page")]
    model = language.fit_languages(spark.createDataFrame(pages, "lang string, text string"), texts_per_language=20)
    assert set(model.languages) == {"xx", "yy"}


def test_unlearned_languages_are_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("held", language.is_held_out(F.col("doc_id")))
    for left_out in ("de", "en", "es", "fr"):
        model = language.fit_languages(docs.filter(~F.col("held") & (F.col("lang") != left_out)))
        found = language.identify_language(docs.filter("held"), model).withColumn("new", F.col("lang") == left_out)
        rejected = dict(found.groupBy("new").agg(F.avg(F.col("rejected").cast("int"))).collect())
        assert rejected[True] > 0.85 and rejected[False] < 0.01, (left_out, rejected)


def test_language_without_labels(spark):
    docs = documents(spark, ["a text"]).withColumn("lang", F.lit(None).cast("string"))
    row = language.identify_language(docs, language.fit_languages(docs)).first()
    assert (row.lang_pred, row.rejected) == ("und", True)


def test_base_patterns_equal_plain_regular_expressions():
    draw = random.Random(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(draw.choice("ab@@..-19 25+é") for _ in range(40))
        found = personal_data.base_spans(text)
        assert [s[:2] for s in found if s[2] == "email"] == [m.span() for m in email.finditer(text)]
        expected = [m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s[:2] for s in found if s[2] == "ip"] == expected


def test_cards_and_phones_equal_plain_regular_expressions():
    draw = random.Random(6)
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    checked = 0
    for _ in range(5000):
        text = "".join(draw.choice("0123456789012345 -+(.a") for _ in range(60))
        found = personal_data.base_spans(text)
        cards = [(m.span(), re.sub("[^0-9]", "", m[0])) for m in card.finditer(text)]
        cards = [span for span, digits in cards if 12 <= len(digits) <= 19 and luhn(digits)]
        phones = [m.span() for m in phone.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s[:2] for s in found if s[2] == "card"] == cards
        assert [s[:2] for s in found if s[2] == "phone"] == phones
        checked += len(cards) * len(phones)
    assert checked > 10


def test_long_numbers_and_tables(spark):
    # Made-up numbers: a part with thousands of zeros, and a run of more groups than are held at once.
    zeros, table = "0" * 5000 + ".1.1.1", "7 " * 3000 + "x (414) 555-3519"
    rows = personal_data.find_personal_data(documents(spark, [zeros, table])).orderBy("doc_id").collect()
    assert [(s.kind, s.start, s.end) for s in rows[0].spans] == [("ip", 0, 5006)]
    assert [(s.kind, table[s.start : s.end]) for s in rows[1].spans][-1] == ("phone", "(414) 555-3519")


def test_columns_with_any_name_stay(spark):
    rows = [(1, "a b c d e f g", "x", "k"), (2, "a b c d e f g", "y", "k"), (3, None, "z", "k")]
    found = similar_texts.drop_similar(spark.createDataFrame(rows, "doc_id long, text string, _row string, row string"))
    kept = sorted(map(tuple, found.collect()))
    assert found.columns == ["doc_id", "text", "_row", "row"] and len(kept) == 2 and set(kept) < set(rows)


def test_model_adds_numbers_in_other_forms(spark):
    # Invented numbers, made up for this test.
    text = "call (414) 555-3519 or +1 (269) 555-3296 4524132264652876 on 2026-02-01"
    row = personal_data.find_personal_data(documents(spark, [text])).first()
    assert [(s.kind, text[s.start : s.end]) for s in row.spans] == [
        ("phone", "(414) 555-3519"), ("phone", "+1 (269) 555-3296"), ("card", "4524132264652876"),
    ]
    assert row.base == []
    clean = personal_data.redact_personal_data(documents(spark, [text, "plain", None, ""])).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["call <phone> or <phone> <card> on 2026-02-01", "plain", None, ""]


def test_segments_on_unseen_runs():
    runs = segments.made_up_runs(200, seed=99)
    weights = segments.trained()
    found = [[(a, b, segments.KINDS.index(k)) for a, b, k in segments.best_segments(r, c, weights)] for c, r, _ in runs]
    assert np.mean([f == gold for f, (_, _, gold) in zip(found, runs, strict=True)]) > 0.95


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 99), (7, 7)]
    rows = connected_components(spark.createDataFrame(chain, "a long, b long").repartition(7)).collect()
    assert {r.node: r.root for r in rows} == {**{i: 1 for i in range(1, 41)}, 99: 99, 100: 99}


def brute_force(texts, width, percent):
    def shingles(text):
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(x), g) for i, (x, g) in enumerate(zip(sets, group, strict=True))}


def test_word_hashes_do_not_depend_on_earlier_texts():
    importlib.reload(shingles)  # as in a new process
    first = shingles.word_hashes("a b c d")
    shingles.word_hashes("longer words")
    assert (shingles.word_hashes("a b c d") == first).all()


def test_similar_texts_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", "  ", "one two", "One  two", "one two three", "x" * 50_000, "İ É é"]
    for _ in range(25):
        words = [draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randrange(1, 4) for _ in range(draw.choice([8, 60, 200]))]
        texts.append(" ".join(words))
        for _ in range(draw.randrange(6)):
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = draw.choice("pqrst") * 5
            texts.append(" ".join(words))
    for blocks in (4096, 3):
        found = similar_texts.group_similar(documents(spark, texts), width=4, percent=85, block_rows=blocks).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, 4, 85)
    docs = documents(spark, texts).unionByName(documents(spark, texts[:4]))
    kept = similar_texts.drop_similar(docs, width=4, percent=85)
    groups = {g for n, g in brute_force(texts, 4, 85).values() if n}
    assert kept.columns == docs.columns and kept.filter("trim(text) <> ''").count() == len(groups)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_tokenizers_ids(tokenizer, sf001):
    import pyarrow.parquet as pq
    from tokenizers import Tokenizer

    whole, words = Tokenizer.from_file(tokenizer), packing.WordIds(tokenizer, most=500)
    odd = ["a\x1cb c\u2003d e \u0301x 'S it's DON'T ẞ ﬁ İstanbul <|endoftext|> x\r\ny \x0b z ΑΣ Σ! ½ x² É E\u0301,", "", "  "]
    for text in odd + pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist():
        expected = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.encode(text) == expected


def test_packing_places_every_piece_once(spark, tokenizer):
    draw = random.Random(1)
    texts = [None, ""] + ["word " * draw.choice([1, 5, 63, 64, 150, draw.randrange(200)]) for _ in range(300)]
    pieces = packing.tokenised(documents(spark, texts), tokenizer, 64)
    rows = packing.pack(pieces, 64, rows_per_task=50).collect()
    by: dict[int, list] = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= 64
        assert all(sum(a) == b[0] for a, b in zip(places, places[1:], strict=False))
    total = sum(r.length for r in rows)
    assert total == sum(1 + len((t or "").split()) for t in texts)
    assert len(by) <= 1.02 * total / 64 + 1
    assert [r.ids_crc32 for r in rows if r.doc_id == 0] == [zlib.crc32(bytes(4))]
    assert packing.pack(packing.tokenised(spark.createDataFrame([], DOCS), tokenizer, 64), 64).count() == 0


def test_rates_reach_the_targets(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("clean").alias("domain")
    )
    model = mixing.fit_domains(docs, labels.filter("doc_id % 3 > 0"))
    mixed = mixing.mix_to_targets(docs.select("doc_id", "text"), model, {"clean": 0.7, "toxic": 0.3})
    shares = mixed.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("posteriors")[i]) / F.sum("tokens") for i in (0, 1)])
    assert np.allclose(shares.first(), [0.7, 0.3], atol=0.01)
    assert mixed.agg(F.min("rate")).first()[0] >= 0
    held = mixed.select("doc_id", F.col("domain").alias("found")).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    assert held.agg(F.avg((F.col("found") == F.col("domain")).cast("int"))).first()[0] > 0.95
    none = mixing.fit_domains(docs, labels.limit(0))
    assert mixing.mix_to_targets(docs.select("doc_id", "text"), none, {"clean": 1.0}).agg(F.min("rate")).first()[0] == 1


def test_mixed_documents_have_their_shares(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    times = corpus_pipeline.mixed(spark, docs, folder).groupBy("doc_id").agg(F.count("*").alias("times"))
    clean = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 0").join(docs, "doc_id").join(times, "doc_id", "left")
    tokens = F.size(F.split("text", r"\s+")) * F.col("times")
    poor, lost = clean.agg(F.sum(F.when(F.col("quality") == 0, tokens)) / F.sum(tokens), F.count_if(F.col("times").isNull())).first()
    assert 0.02 < poor < 0.04 and lost == 0

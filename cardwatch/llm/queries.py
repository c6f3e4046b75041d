"""The corpus operators over a folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    compression,
    exact_search,
    language,
    licenses,
    mixing,
    near_search,
    packing,
    personal_data,
    similar_texts,
    url_filter,
    warc,
)
from cardwatch.llm.frames import read, staged
from cardwatch.session import run_folder

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled under the host and path rules?"""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files with revisits, and list what reading them back gives."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    path = run_folder(spark, "warc")
    records = warc.with_revisits(pages, "page_id", "html")
    warc.write_archive(records, path, "page_id", "url", "html", date="2026-01-01T00:00:00Z")
    found = warc.read_archive(spark, path, payloads=False).filter("problem is null")

    def page(record_id: str):
        return F.try_to_number(F.substring_index(record_id, ":", -1), F.lit("9" * 19)).cast("long")

    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri",
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out fold."""
    documents = read(spark, folder, "documents").withColumn("held_out", language.is_held_out(F.col("doc_id")))
    model = language.fit_languages(documents.filter(~F.col("held_out")))
    found = language.identify_language(documents.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "lang_pred", "score",
                        "rejected")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or holds."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(documents).drop("text")


def every_fiftieth():
    return F.col("id") % 50 == 0


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return exact_search.search_exact(read(spark, folder, "embeddings"), every_fiftieth(), k=5)


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return near_search.search_near(read(spark, folder, "embeddings"), every_fiftieth(), k=5)


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the smallest id among the documents that near copies link it with."""
    return similar_texts.group_similar(read(spark, folder, "documents"), width=4, percent=85)


def find_personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans with their places."""
    found = personal_data.find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS],
        F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packed(read(spark, folder, "documents"))


def packed(documents: DataFrame, length: int = 2048) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenised(documents, tokenizer, length), length)


# Wanted shares of all tokens.
MIX = {"good": 0.97, "poor": 0.03, "toxic": 0.0}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``toxic`` documents, and others by their quality."""
    quality = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise(quality).alias("domain"))


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document, so that good, poor and toxic text have their target shares."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = mixing.fit_domains(documents, labelled_domains(read(spark, folder, "labels")))
    return mixing.mix_to_targets(documents, model, MIX).drop("text")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with limits fitted to those labelled good?"""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    measured = staged(compression.measure_text(documents).drop("text"), "measures")
    good = read(spark, folder, "labels").filter("quality = 1").select("doc_id")
    limits = compression.fit_limits(measured.filter(~compression.base_failed()).join(good, "doc_id", "left_semi"))
    return compression.judge_quality(measured, limits).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "base_failed", "kept", "measures.ratio",
    )

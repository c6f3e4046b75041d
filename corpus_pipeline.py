"""From landed documents to packed training sequences, one written stage after another.

Every stage takes ``(spark, docs, folder)`` and works on all documents the one
before it kept; ``folder`` holds the landed tables, for labels. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import language, mixing, personal_data, similar_texts
from cardwatch.llm.frames import read, staged
from cardwatch.llm.queries import MIX, labelled_domains, packed


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those far from every language of the labelled ones."""
    judged = language.identify_language(docs, language.fit_languages(docs))
    return judged.filter(~F.col("rejected")).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return similar_texts.drop_similar(docs, width=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return personal_data.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, whose rate is 0, and repeat all others so that good and poor text have their shares."""
    model = mixing.fit_domains(docs, labelled_domains(read(spark, folder, "labels")))
    return mixing.repeat_by_rate(mixing.mix_to_targets(docs, model, MIX)).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packed(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_copies),
    ("personal data removal", without_personal_data),
    ("mixing to target weights", mixed),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared folder and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

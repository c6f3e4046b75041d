"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter pairs and triples, weighted by sublinear
term frequency and inverse document frequency and scaled to length one. Each
language has a few centroids, found by clustering its labelled texts, so that
it may hold several kinds of text. A text gets the language of the centroid
with the largest cosine and is rejected if it lies further from it than nearly
all clustered texts of its length did, with a margin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import staged
from cardwatch.llm.letters import ngram_counts

UNKNOWN = "und"
HALF_SHOWN = 300  # distinct n-grams of a text that shows half of what its language has


@dataclass
class LanguageModel:
    """Centroids as rows of length one, with the language of each and the least cosine it accepts of a long text."""

    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        return weighted(texts, self.idf)


def weighted(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without letters is a row of zeros."""
    rows = np.stack([np.log1p(ngram_counts(t, len(idf))) * idf for t in texts]).astype(np.float32)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms == 0, 1, norms)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids of length one and each row's cosine with its own.

    Starts from the mean and then the row furthest from all centroids so far.
    """
    centroids = rows.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = (sums / np.where(norms == 0, 1, norms))[norms[:, 0] > 0]
    return centroids, (rows @ centroids.T).max(axis=1)


def shown_share(vectors: np.ndarray) -> np.ndarray:
    """About which share of its language's n-grams each text shows; its cosine goes with the square root."""
    shown = (vectors != 0).sum(axis=1)
    return shown / (shown + HALF_SHOWN)


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 500,
    centroids_per_language: int = 4,
    buckets: int = 8192,
    margin: float = 0.5,
) -> LanguageModel:
    """Learn from ``labelled``; rows with a null text or language are left out.

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of the text, each once; a language with fewer gives all. This bounds
    what one task clusters and what reaches the driver:
    ``centroids_per_language`` vectors per language. A centroid that hardly any text is near to,
    such as one of a lone notice in another language, is left out. The least accepted cosine is
    ``margin`` times what 95 % of the language's texts reach, all scaled by how much a text shows.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).dropna()
    texts = rows.select("lang", F.xxhash64("text")).distinct()
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, buckets), np.float32), np.zeros(0), np.ones(buckets))
    shares = spark.createDataFrame(
        [(k, min(1.0, texts_per_language / n)) for k, n in counts.items()], "lang string, share double"
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.join(F.broadcast(shares), "lang").filter(draw < F.col("share"))
    sample = staged(drawn.select("lang", "text").distinct(), "language-sample")

    def frequencies(group: pd.DataFrame) -> pd.DataFrame:
        present = sum((ngram_counts(t, buckets) > 0).astype(np.int64) for t in group["text"])
        return pd.DataFrame({"texts": [len(group)], "present": [present.tobytes()]})

    seen = sample.groupBy("lang").applyInPandas(frequencies, "texts long, present binary").collect()
    total = sum(r.texts for r in seen)
    present = sum(np.frombuffer(bytes(r.present), np.int64) for r in seen) if seen else np.zeros(buckets)
    idf = np.log((1 + total) / (1 + present)) + 1

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        vectors = weighted(list(group["text"]), idf)
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "floor": []})
        centroids, _ = cluster(vectors, centroids_per_language)
        sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
        centroids = centroids[sizes * 10 * centroids_per_language >= len(vectors)]
        reached = (vectors @ centroids.T).max(axis=1) / np.sqrt(shown_share(vectors))
        return pd.DataFrame({
            "lang": group["lang"].iloc[0],
            "centroid": [c.astype(np.float32).tobytes() for c in centroids],
            "floor": margin * float(np.quantile(reached, 0.05)),
        })

    found = sample.groupBy("lang").applyInPandas(clustered, "lang string, centroid binary, floor double")
    found = sorted(found.collect(), key=lambda r: (r.lang, bytes(r.centroid)))
    return LanguageModel(
        [r.lang for r in found],
        np.stack([np.frombuffer(bytes(r.centroid), np.float32) for r in found])
        if found else np.zeros((0, buckets), np.float32),
        np.array([r.floor for r in found]),
        idf,
    )


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every document.

    ``score`` is the cosine with the nearest centroid, 0 to 1. A null text, or
    one without letters, is ``und`` with score 0 and rejected, as is every
    text if the model has no languages. A rejected text with letters keeps the
    nearest language. Whole texts are read, in pieces if they are long. Added
    columns replace input columns of the same names.
    """
    added = ["lang_pred", "score", "rejected"]
    kept = documents.drop(*added)

    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the number of languages

    def judged(texts: list[str | None]) -> list[tuple[str, float, bool]]:
        m = shared.value
        if not m.languages:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        vectors = m.vectors([t or "" for t in texts])
        cosines = vectors @ m.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(texts)), best].astype(float), 0, 1)
        # A short text lies further from every centroid, and by more or less than others of its length.
        shown = shown_share(vectors)
        floors = m.floors[best] * shown
        return [
            (m.languages[b], float(s), bool(s < floor)) if n else (UNKNOWN, 0.0, True)
            for b, s, floor, n in zip(best, score, floors, shown, strict=True)
        ]

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [r for i in range(0, len(texts), 256) for r in judged(list(texts[i : i + 256]))]
            yield pd.DataFrame(rows, columns=added)

    found = kept.withColumn("_language", predict(F.col(f"`{text}`")))
    return found.select(*[F.col(f"`{c}`") for c in kept.columns], "_language.*")


def is_held_out(key: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether the CRC-32 of the key as text falls into the held-out fold; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold

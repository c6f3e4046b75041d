"""Rates for documents that bring the token mix of a corpus to target weights.

Domains are learned from a table of labelled documents. A classifier gives
every document a probability for each domain, and a document counts towards
all domains by these. Rates are found by least squares: the expected tokens of
each domain, added up over all documents with their rates, are to equal the
domain's share of the budget, with rates that are never negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import staged
from cardwatch.llm.letters import word_buckets

WORDS = 1 << 16  # buckets of hashed words
STEPS = 10  # buckets of each measure of style


def style(text: str) -> list[float]:
    """Shares from 0 to 1: capitals, marks, and words that are repeats."""
    words = text.split()
    head = max(1, len(text) - len(words))
    letters = sum(map(str.isalpha, text)) if not text.isascii() else len(text.translate(NOT_LETTERS))
    capitals = sum(map(str.isupper, text)) if not text.isascii() else len(text.translate(NOT_CAPITALS))
    return [capitals / max(1, letters), max(0, head - letters) / head, 1 - len(set(words)) / max(1, len(words))]


NOT_LETTERS = {i: None for i in range(128) if not chr(i).isalpha()}
NOT_CAPITALS = {i: None for i in range(128) if not chr(i).isupper()}


def feature_ids(text: str | None) -> np.ndarray:
    """The features a text has: its hashed words and one step for each measure of style."""
    text = text or ""
    steps = [WORDS + i * STEPS + min(STEPS - 1, int(s * STEPS)) for i, s in enumerate(style(text))]
    return np.concatenate([word_buckets(text, WORDS), np.array(steps, np.uint32)]).astype(np.int64)


@dataclass
class DomainModel:
    """Softmax weights: a row for each feature, a column for each domain, and a bias."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: list[str | None]) -> np.ndarray:
        if not self.domains or not texts:
            return np.zeros((len(texts), len(self.domains)))
        scores = np.stack([self.weights[feature_ids(t)].sum(axis=0) for t in texts]) + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", domain: str = "domain",
    texts_per_domain: int = 1500, least_texts: int = 10, rounds: int = 200, sparsity: float = 5e-4,
) -> DomainModel:
    """Learn domains from ``labels`` (key, domain) and the texts of the documents they name.

    About ``texts_per_domain`` labelled texts of each domain are used, chosen
    by a hash of the key; this bounds what reaches the driver. Features of
    fewer than ``least_texts`` texts are left out. Null keys, domains and
    texts are not learned from. Without usable labels the model has no domains.
    """
    spark = documents.sparkSession
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{domain}`").alias("domain")).dropna().distinct()
    counts = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    if not counts:
        return DomainModel([], np.zeros((WORDS + 3 * STEPS, 0)), np.zeros(0))
    shares = spark.createDataFrame(
        [(k, min(1.0, texts_per_domain / n)) for k, n in counts.items()], "domain string, share double"
    )
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.join(F.broadcast(shares), "domain").filter(draw < F.col("share")).select("key", "domain")
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).dropna()

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [feature_ids(t).astype("<u4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"].astype(str), "domain": batch["domain"], "ids": ids})

    # Bounded by ``texts_per_domain``; repeated rows of a document count once.
    found = texts.join(F.broadcast(drawn), "key").mapInPandas(describe, "key string, domain string, ids binary")
    rows = found.distinct().collect()
    rows.sort(key=lambda r: (r.domain, bytes(r.ids)))
    domains = sorted({r.domain for r in rows})
    if not domains:
        return DomainModel([], np.zeros((WORDS + 3 * STEPS, 0)), np.zeros(0))
    ids = [np.frombuffer(bytes(r.ids), "<u4").astype(np.int64) for r in rows]
    truth = np.eye(len(domains))[[domains.index(r.domain) for r in rows]]
    weights, bias = softmax(ids, truth, least_texts, rounds, sparsity)
    # The sample holds more of rare domains than the labels do.
    shares = np.array([counts[d] for d in domains]) / sum(counts[d] for d in domains)
    return DomainModel(domains, weights, bias + np.log(shares / truth.mean(axis=0)))


def softmax(
    ids: list[np.ndarray], truth: np.ndarray, least: int, rounds: int, sparsity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a softmax regression on sets of features, most weights 0.

    Proximal gradient descent with momentum. The step follows from the largest
    singular value of the table of features, found by power iteration.
    """
    size, count, domains = WORDS + 3 * STEPS, len(ids), range(truth.shape[1])
    common = np.bincount(np.concatenate(ids), minlength=size) >= least
    ids = [i[common[i]] for i in ids]
    flat, row = np.concatenate(ids), np.repeat(np.arange(count), [len(i) for i in ids])
    direction, largest = np.ones(size), 1.0
    for _ in range(12):
        direction = np.bincount(flat, np.bincount(row, direction[flat], count)[row], size)
        largest = max(1.0, float(np.linalg.norm(direction)))
        direction = direction / largest
    step = 2 * count / largest
    weights = ahead = np.zeros((size, truth.shape[1]))
    bias, momentum = np.log(truth.mean(axis=0)), 1.0
    for _ in range(rounds):
        scores = np.stack([np.bincount(row, ahead[flat, d], count) for d in domains], axis=1) + bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - truth
        slope = np.stack([np.bincount(flat, error[row, d], size) for d in domains], axis=1) / count
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(0, np.abs(moved) - step * sparsity)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
        bias = bias - 0.5 * error.mean(axis=0)
    return weights, bias


def domain_posteriors(documents: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Add ``tokens`` (words between white space) and ``posteriors`` (one for each domain of the model)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<tokens: bigint, posteriors: array<double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = shared.value.posteriors(list(texts))
            yield pd.DataFrame({"tokens": [len((t or "").split()) for t in texts], "posteriors": list(found)})

    kept = documents.drop("tokens", "posteriors")
    judged = kept.withColumn("_judged", judge(F.col(f"`{text}`")))
    return judged.select(*[F.col(f"`{c}`") for c in kept.columns], "_judged.tokens", "_judged.posteriors")


def fit_rates(
    judged: DataFrame, targets: list[float], lowest: float = 0.0, rounds: int = 40, tolerance: float = 1e-3
) -> list[float]:
    """Multipliers m so that the rates max(lowest, 1 - posteriors . m) bring the tokens to ``targets``.

    ``targets`` are the wanted shares of all tokens, in the order of the
    posteriors. Each round is one pass over ``tokens`` and ``posteriors``: it
    adds up every domain's expected tokens under the present rates and moves
    the rates against the error, projected to ``lowest`` where they would be
    below it. Rates start at 1 and stay near it where the targets allow.
    Ends when all shares are within ``tolerance``, or after ``rounds`` passes.
    """
    size = range(len(targets))
    now = judged.agg(*[F.sum(F.col("tokens") * F.col("posteriors")[d]) for d in size]).first()
    present = np.array([x or 0.0 for x in now])
    total, multipliers = present.sum(), np.zeros(len(targets))
    if not total:
        return list(multipliers)
    for _ in range(rounds):
        weighted = F.col("tokens") * rate(multipliers, lowest)
        sums = judged.agg(*[F.sum(weighted * F.col("posteriors")[d]) for d in size]).first()
        error = np.array(sums, float) / total - np.array(targets)
        if np.abs(error).max() <= tolerance:
            break
        # Scaled by the domains' present shares, so that rare domains move as fast as common ones.
        multipliers += error / np.maximum(present / total, 1e-6)
    return [float(m) for m in multipliers]


def rate(multipliers, lowest: float, posteriors: str = "posteriors") -> Column:
    """A document's rate as an expression on its posteriors."""
    weighted = sum((F.col(posteriors)[d] * float(m) for d, m in enumerate(multipliers)), F.lit(0.0))
    return F.greatest(F.lit(lowest), 1 - weighted)


def mix_to_targets(
    documents: DataFrame,
    model: DomainModel,
    targets: dict[str, float],
    text: str = "text",
    budget: float = 1.0,
    lowest: float = 0.05,
) -> DataFrame:
    """Add ``tokens``, ``posteriors``, ``domain`` (the likeliest) and ``rate`` to every document.

    ``targets`` gives the wanted share of each domain. Documents whose
    likeliest domain has no target, or 0, get rate 0. The others are rated by
    their probabilities of the wanted domains alone, so that a small chance of
    an unwanted one does not count against them; their expected tokens come to
    ``budget`` times what they have now. None of them is rated below
    ``lowest``, and the fit allows for it.

    Null and empty texts have no tokens but a rate like any other. If the
    model has no domain with a target, rates are 1; without any domain,
    ``domain`` is null. Added columns replace input columns of the same names.
    """
    kept = documents.drop("tokens", "posteriors", "domain", "rate")
    judged = staged(domain_posteriors(kept, model, text), "posteriors")
    if not model.domains:
        return judged.withColumn("domain", F.lit(None).cast("string")).withColumn("rate", F.lit(1.0))
    likeliest = F.array_position("posteriors", F.array_max("posteriors")).cast("int")
    judged = judged.withColumn("domain", F.element_at(F.array(*[F.lit(d) for d in model.domains]), likeliest))
    wanted = {d: targets[d] for d in model.domains if targets.get(d, 0) > 0}
    if not wanted:
        return judged.withColumn("rate", F.lit(1.0))
    among = [F.col("posteriors")[model.domains.index(d)] for d in wanted]
    shares = F.transform(F.array(*among), lambda p: p / sum(among, F.lit(0.0)))
    rated = judged.filter(F.col("domain").isin(*wanted)).select("tokens", shares.alias("posteriors"))
    multipliers = fit_rates(rated, [budget * w / sum(wanted.values()) for w in wanted.values()], lowest)
    return (
        judged.withColumn("_shares", shares)
        .withColumn("rate", F.when(F.col("domain").isin(*wanted), rate(multipliers, lowest, "_shares")).otherwise(0.0))
        .drop("_shares")
    )


def repeat_by_rate(rated: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repeat the rows of :func:`mix_to_targets` in proportion to ``rate``; those with rate 0 are left out.

    Rates are scaled until the smallest above 0 is 1, so that every other row
    stays. Each is then rounded up or down by a hash of key and rate, with
    chances that keep the expected mix.
    """
    smallest = rated.filter("rate > 0").agg(F.min("rate")).first()[0] or 1.0
    draw = F.pmod(F.xxhash64(F.lit("times"), f"`{key}`", "rate"), F.lit(1 << 30)) / float(1 << 30)
    times = F.floor(F.col("rate") / smallest + draw).cast("int")
    return rated.withColumn("_time", F.explode(F.array_repeat(F.lit(0), times))).drop("_time")

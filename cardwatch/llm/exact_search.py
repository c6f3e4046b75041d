"""Exact search for the largest inner products, by branch and bound over columns.

Vectors are quantised to integers and compared in blocks of queries and
candidates. In a block the candidates lie in vertical layout, one row per
dimension. A query adds up its scores one group of dimensions after another;
after each group a candidate's score can grow by no more than the product of
the two remaining lengths (Cauchy-Schwarz), and candidates that cannot reach
the k best any more are dropped from the columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import staged
from cardwatch.llm.vectors import best_per_query, matrix, usable_vectors

FOUND = "query_id long, vec_id long, score long"


def search_exact(
    vectors: DataFrame,
    is_query: Column | str,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: float = 256,
    candidates_per_block: int = 2048,
    queries_per_block: int = 2048,
) -> DataFrame:
    """The ``k`` best partners of every query row: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the column ``id``. Components become
    floor(scale * x); the score is their exact integer inner product. A query
    meets every row but its own, of the same dimension. Ties go to the smaller
    id; a query has fewer rows if there are fewer candidates, none if there is
    none. Rows that take part are those of ``usable_vectors``. Scores must fit
    in 64 bits.

    Every block pair is one task's work of fixed size, whatever the vectors
    repeat, and returns at most ``k`` rows a query.
    """
    quantised = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = staged(
        usable_vectors(vectors, key, vector).select("id", quantised.alias("vector"), F.size("vector").alias("dim")),
        "vectors",
    )
    queries = rows.filter(is_query)
    row_blocks = -(-rows.count() // candidates_per_block) or 1
    query_blocks = -(-queries.count() // queries_per_block) or 1
    block = F.xxhash64("id")
    pair = ["dim", "row_block", "query_block"]
    left = rows.withColumn("row_block", F.pmod(block, F.lit(row_blocks)).cast("int")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )
    right = queries.withColumn("query_block", F.pmod(block, F.lit(query_blocks)).cast("int")).withColumn(
        "row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    )

    def compare(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = candidates["id"].to_numpy()
        found = list(best_products(ids, matrix(candidates["vector"]), asking["id"].to_numpy(),
                                   matrix(asking["vector"]), k))
        return pd.DataFrame({
            "query_id": np.repeat(asking["id"].to_numpy(), [len(i) for i, _ in found]),
            "vec_id": np.concatenate([i for i, _ in found]),
            "score": np.concatenate([s for _, s in found]),
        })

    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(compare, FOUND)
    return best_per_query(found, k).select("query_id", "rank", "vec_id", "score")


def best_products(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, group: int = 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of each query's ``k`` best rows other than itself.

    ``rows`` and ``queries`` hold whole numbers. While no sum can pass 2^53
    they are added up exactly as doubles, else as Python integers.
    """
    dims = rows.shape[1]
    exact = np.abs(rows).max() * np.abs(queries).max() * dims < 2**53
    columns = np.ascontiguousarray(rows.T)
    edges = [*range(0, dims, group), dims]
    row_rest, query_rest = (
        np.stack([np.sqrt((m[:, e:] ** 2).sum(axis=1)) for e in edges[1:]]) for m in (rows, queries)
    )
    if not exact:
        columns, queries = _whole(columns), _whole(queries)
    for q, own in enumerate(query_ids):
        alive = np.flatnonzero(ids != own)
        block, sums = columns[:, alive] if len(alive) < len(ids) else columns, 0
        for g, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
            sums = sums + queries[q, start:end] @ block[start:end]
            if end == dims or len(alive) <= k:
                continue
            slack = row_rest[g, alive] * query_rest[g, q] * (1 + 1e-9) + 1
            low = sums - slack
            least = np.partition(low, len(low) - k)[len(low) - k]
            keep = sums + slack >= least
            if keep.mean() < 0.7:
                alive, sums, block = alive[keep], sums[keep], block[:, keep]
        top = alive[:0] if not len(alive) else np.lexsort((ids[alive], -sums))[:k]
        yield ids[alive][top], np.asarray(sums)[top].astype(np.int64) if len(alive) else np.zeros(0, np.int64)


def _whole(m: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in m], object)

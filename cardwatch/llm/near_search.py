"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector is turned by a fast pseudo-random rotation (random signs and a
Hadamard transform, three times) and hashed to the nearest of the signed
axes. Several tables use rotations of their own. A query looks into the
buckets of its nearest axes in each table, and all vectors met there are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import staged
from cardwatch.llm.vectors import best_per_query, matrix, usable_vectors

FOUND = "query_id long, vec_id long, score double"


def rotated(units: np.ndarray, table: int) -> np.ndarray:
    """The rows, padded with zeros to a power of two, under the table's own rotation."""
    rows, dims = units.shape
    size = 1 << max(0, dims - 1).bit_length()
    turned = np.zeros((rows, size))
    turned[:, :dims] = units
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        turned = turned * flip
        width = 1
        while width < size:
            halves = turned.reshape(rows, -1, 2, width)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
            turned = turned.reshape(rows, size)
            width *= 2
        turned /= np.sqrt(size)
    return turned


def nearest_axes(units: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each row the ``probes`` nearest signed axes, nearest first; +i is 2i and -i is 2i + 1."""
    turned = rotated(units, table)
    both = np.stack([turned, -turned], axis=2).reshape(len(units), -1)
    probes = min(probes, both.shape[1])
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def search_near(
    vectors: DataFrame,
    is_query: Column | str,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = 10,
    probes: int = 8,
    bucket_rows: int = 4096,
) -> DataFrame:
    """The ``k`` nearest found for every query row by cosine: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the column ``id``. A query never finds its
    own row; ties go to the smaller id. Rows that take part are those of
    ``usable_vectors`` that have a length above zero; only vectors of one
    dimension meet. A query that meets fewer than ``k`` vectors in its buckets
    looks into all buckets of one table, so it has fewer than ``k`` rows only
    if there are fewer candidates.

    Buckets of more than ``bucket_rows`` rows are split by a hash of the id,
    and their queries go to each part; every part returns at most ``k`` rows a
    query.
    """
    rows = usable_vectors(vectors, key, vector).filter(F.exists("vector", lambda x: x != 0))
    rows = staged(rows.withColumn("dim", F.size("vector")), "vectors")
    queries = rows.filter(is_query)

    def hashed(most: int):
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for dim, part in batch.groupby("dim"):
                    units = scaled(matrix(part["vector"]))
                    for table in range(tables):
                        axes = nearest_axes(units, table, most)
                        for probe in range(axes.shape[1]):
                            yield part.assign(dim=dim, tab=table, bucket=axes[:, probe])

        return assign

    schema = "id long, vector array<double>, dim int, tab int, bucket int"
    index = rows.mapInPandas(hashed(1), schema)
    place = ["dim", "tab", "bucket"]
    sizes = index.groupBy(*place).count().select(
        *place, F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")
    )
    sizes = staged(sizes, "bucket-sizes")
    place_part = [*place, "part"]
    members = index.join(sizes, place).select(
        "id", "vector", *place, F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    )

    def meet(asking: DataFrame) -> DataFrame:
        spread = asking.join(sizes, place).select(
            "id", "vector", *place, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        )
        return (
            members.groupBy(*place_part).cogroup(spread.groupBy(*place_part))
            .applyInPandas(lambda a, b: compared(a, b, k), FOUND)
            .dropDuplicates(["query_id", "vec_id"])
        )

    found = staged(best_per_query(meet(queries.mapInPandas(hashed(probes), schema)), k), "neighbours")
    served = found.groupBy("query_id").count().filter(F.col("count") >= k)
    short = queries.join(served, F.col("id") == F.col("query_id"), "left_anti")
    columns = ["query_id", "rank", "vec_id", "score"]
    if short.isEmpty():
        return found.select(*columns)
    every = sizes.filter("tab = 0").select(*place)
    rest = best_per_query(meet(short.join(every, "dim").select("id", "vector", *place)), k)
    full = found.join(served.select("query_id"), "query_id", "left_semi")
    return full.unionByName(rest).select(*columns)


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; divided by their largest component first, so that no square over- or underflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def compared(members: pd.DataFrame, asking: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` members with the largest cosine for each query, without the query itself.

    A matrix product selects, with room for its rounding; the kept scores are
    then computed row by row, so equal vectors get equal scores.
    """
    out: list[tuple[int, int, float]] = []
    if len(members) and len(asking):
        ids, units = members["id"].to_numpy(), scaled(matrix(members["vector"]))
        query_units = scaled(matrix(asking["vector"]))
        for start in range(0, len(asking), 512):
            part = query_units[start : start + 512]
            cosines = part @ units.T
            for q, own, row in zip(part, asking["id"].to_numpy()[start : start + 512], cosines, strict=True):
                row[ids == own] = -np.inf
                least = np.partition(row, max(0, len(row) - k))[max(0, len(row) - k)]
                near = np.flatnonzero((row >= least - 1e-9) & (row > -np.inf))
                scores = (units[near] * q).sum(axis=1)
                for i in np.lexsort((ids[near], -scores))[:k]:
                    out.append((int(own), int(ids[near[i]]), float(scores[i])))
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

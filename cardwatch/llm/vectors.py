"""Embedding tables: the rows that can be compared, and blocks of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns ``id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows take no part if their key or vector is null, or if the vector is
    empty or has a null or non-finite component. Of rows with the same key
    the one with the smallest vector stays.
    """
    values = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        df.select(F.col(f"`{key}`").alias("id"), values.alias("vector"))
        .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, float) for v in column])


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, ranked from 1.

    ``found`` holds a few rows for each query and block: each block's own best.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``edges`` (a, b).

    Alternates two steps that keep components as they are: link every larger
    neighbour of a node to the smallest, then every smaller one. Components
    turn into stars after a number of rounds that grows with the logarithm of
    the graph's size. Each step is written to the shared folder, and what each
    task reads of it is joined there first, which leaves an edge a node.
    """
    edges = edges.filter("a <> b").select("a", "b")
    while True:
        edges = staged(edges, "edges").mapInArrow(joined, "a long, b long")
        both = staged(linked(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))), "edges")
        if both.filter("least <> least(a, b)").isEmpty():
            return both.select(F.col("a").alias("node"), F.col("least").alias("root")).distinct()
        small = linked(both.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = (
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        )


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An edge to the smallest node for every other node that these edges connect with it."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
    found = [(node, top(node)) for node in list(parent) if top(node) != node]
    yield pa.RecordBatch.from_arrays(
        [pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"]
    )


def linked(edges: DataFrame) -> DataFrame:
    """The edges with the smallest of ``a`` and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(smallest, "a").withColumn("least", F.least("a", "least"))

"""Hard negatives for contrastive training, by the threshold algorithm over sorted lists.

An anchor's negatives are rows of other labels whose score lies in a window
below that of a positive. Candidates lie in blocks; a block holds one list per
dimension, sorted by that component. An anchor reads every list from the end
where its own component gains most, and scores the rows it meets. The last
components read bound the score of all rows not met yet, so reading stops once
that bound lies strictly below the last score wanted of every window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.frames import staged
from cardwatch.llm.vectors import matrix

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column | str,
    positives: int = 5,
    negatives: int = 10,
    lowest_percent: int = 30,
    highest_percent: int = 90,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: float = 256,
    rows_per_block: int = 4096,
    anchors_per_block: int = 4096,
) -> DataFrame:
    """For every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``is_anchor`` is a condition on the column ``id``. Components become
    floor(scale * x); a score is the exact integer inner product with the
    anchor and must fit in 64 bits. Higher scores come first, ties by the
    smaller id. An anchor's positives are its first other rows of the same
    label. Its negatives have another label and a score of ``lowest_percent``
    to ``highest_percent`` of the positive's; a positive with a negative score
    has none.

    Rows take no part if their key, label or vector is null, or if the vector
    is empty or has a null or non-finite component. Vectors only meet those of
    the same length. Of rows with the same key, the one with the smallest label and
    vector stays. Other columns are ignored.

    A task compares one block of rows with one block of anchors, whatever the
    labels or repeats, and returns a fixed number of rows for each anchor.
    """
    quantised = F.transform(F.col(f"`{vector}`").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & (F.size(f"`{vector}`") > 0) & finite)
    kept = usable.groupBy(F.col(f"`{key}`").alias("id")).agg(
        F.min(F.struct(F.col(f"`{label}`").cast("string").alias("label"), quantised.alias("vector"))).alias("row")
    )
    table = staged(kept.select("id", "row.*", F.size("row.vector").alias("dim")), "labelled-vectors")
    anchors = table.filter(is_anchor)
    blocks = Blocks(-(-table.count() // rows_per_block) or 1, -(-anchors.count() // anchors_per_block) or 1)

    found = blocks.compare(table, anchors, lambda r, a: block_positives(r, a, positives), POSITIVES)
    chosen = staged(first_of(found, ["anchor_id"], "positive", positives).drop("rank"), "positives")
    windows = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    limits, asking = (lowest_percent, highest_percent), staged(anchors.join(windows, "id"), "anchors")
    found = blocks.compare(table, asking, lambda r, a: block_negatives(r, a, negatives, limits), NEGATIVES)
    ranked = first_of(found, ["anchor_id", "positive_id"], "negative", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


class Blocks:
    """All pairs of a block of rows and a block of anchors, each pair in one task."""

    def __init__(self, row_blocks: int, anchor_blocks: int) -> None:
        self.row_blocks, self.anchor_blocks = row_blocks, anchor_blocks

    def compare(self, rows: DataFrame, anchors: DataFrame, compare, schema: str) -> DataFrame:
        def own(count: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

        def every(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        left = rows.withColumn("row_block", own(self.row_blocks)).withColumn("anchor_block", every(self.anchor_blocks))
        right = anchors.withColumn("anchor_block", own(self.anchor_blocks)).withColumn("row_block", every(self.row_blocks))
        pair = ["dim", "row_block", "anchor_block"]

        def both(some_rows: pd.DataFrame, some_anchors: pd.DataFrame) -> pd.DataFrame:
            found = compare(some_rows, some_anchors) if len(some_rows) and len(some_anchors) else []
            return pd.DataFrame(found, columns=[field.split()[0] for field in schema.split(", ")])

        return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(both, schema)


def first_of(found: DataFrame, group: list[str], kind: str, most: int) -> DataFrame:
    """The first rows of every group by falling score and rising id, ranked from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def block_positives(rows: pd.DataFrame, anchors: pd.DataFrame, most: int) -> list[tuple]:
    """Each anchor's best rows of its own label in this block."""
    same = {label: SortedLists(part) for label, part in rows.groupby("label") if label in set(anchors["label"])}
    found = []
    for anchor, label, vector in zip(anchors["id"], anchors["label"], anchors["vector"], strict=True):
        if label in same:
            lists = same[label]
            (best,) = lists.search(vector, lists.ids != anchor, [(-np.inf, np.inf)], most)
            found += [(anchor, *row) for row in best]
    return found


def block_negatives(rows: pd.DataFrame, anchors: pd.DataFrame, most: int, percent: tuple[int, int]) -> list[tuple]:
    """For each positive of each anchor, the best rows of other labels in its window."""
    lists, labels, found = SortedLists(rows), rows["label"].to_numpy(), []
    for anchor, label, vector, positives in zip(
        anchors["id"], anchors["label"], anchors["vector"], anchors["positives"], strict=True
    ):
        scores = [int(p["positive_score"]) for p in positives]
        windows = [(-(-percent[0] * score // 100), percent[1] * score // 100) for score in scores]
        for positive, best in zip(positives, lists.search(vector, labels != label, windows, most), strict=True):
            found += [(anchor, positive["positive_id"], positive["positive_score"], *row) for row in best]
    return found


class SortedLists:
    """Rows of whole numbers with one list per dimension, in rising order of that component."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.ids = rows["id"].to_numpy()
        self.rows = matrix(rows["vector"])
        self.lists = np.argsort(self.rows, axis=0)

    def search(
        self, vector: Sequence[float], allowed: np.ndarray, windows: list[tuple[float, float]], most: int
    ) -> list[list[tuple[int, int]]]:
        """Per window (lowest, highest score): ids and scores of its best allowed rows."""
        anchor, rows = np.asarray(vector, float), self.rows
        if np.abs(rows).max() * np.abs(anchor).max() * len(anchor) >= 2**53:
            anchor, rows = (np.vectorize(int, otypes=[object])(m) for m in (anchor, rows))
        size, gains, losses = len(rows), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met = np.zeros(size, bool)
        ids, scores = self.ids[:0], rows[:0, 0]
        depth, step = 0, max(8, size // (8 * len(anchor)))
        while depth < size:
            end = min(size, depth + step)
            if 2 * met.sum() > size:
                end = size  # most rows are met: score the others without reading on
                new = ~met
            else:
                new = np.zeros(size, bool)
                new[self.lists[size - end : size - depth, gains]] = True
                new[self.lists[depth:end, losses]] = True
                new &= ~met
                if end == size:
                    new = ~met
            met |= new
            new = np.flatnonzero(new & allowed)
            ids, scores = np.concatenate((ids, self.ids[new])), np.concatenate((scores, rows[new] @ anchor))
            if end < size:
                last = np.where(anchor > 0, self.lists[size - end], self.lists[end - 1])
                bound = rows[last, np.arange(len(anchor))] @ anchor
                if all(bound < least_wanted(scores, window, most) for window in windows):
                    break
            depth, step = end, 2 * step
        return [best_in(ids, scores, window, most) for window in windows]


def least_wanted(scores: np.ndarray, window: tuple[float, float], most: int) -> float:
    """The score that a row must reach to be among the best of the window."""
    inside = scores[(scores >= window[0]) & (scores <= window[1])]
    return window[0] if len(inside) < most else np.sort(inside)[-most]


def best_in(ids: np.ndarray, scores: np.ndarray, window: tuple[float, float], most: int) -> list[tuple[int, int]]:
    inside = np.flatnonzero((scores >= window[0]) & (scores <= window[1]))
    if len(inside) > most:
        inside = inside[scores[inside] >= np.sort(scores[inside])[-most]]
    order = inside[np.lexsort((ids[inside], -scores[inside]))][:most]
    return [(int(ids[i]), int(scores[i])) for i in order]

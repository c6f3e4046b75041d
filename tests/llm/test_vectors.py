"""Vector searches against a plain comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cardwatch.llm.exact_search import search_exact
from cardwatch.llm.hard_negatives import SortedLists, mine_hard_negatives
from cardwatch.llm.near_search import search_near

SCHEMA = "vec_id long, embedding array<float>"
QUERY = "id % 50 = 0"


def rows(count=900, dims=20):
    draw = np.random.default_rng(2)
    found = draw.normal(size=(count, dims)).astype(np.float32)
    found[100:140] = found[100]  # ties
    return [(i, [float(x) for x in v]) for i, v in enumerate(found)]


def best(table, score):
    expected = {}
    for q, v in table:
        if q % 50 == 0:
            scored = sorted((-score(v, w), i) for i, w in table if i != q)[:5]
            expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scored, 1)}
    return expected


def odd_rows():
    return [(2000, None), (2001, [1.0, None]), (2050, [float("nan")] * 20), (2100, [float("inf")] * 20), (None, [1.0] * 20), (2150, [])]


def test_exact_search(spark):
    table = rows()
    df = spark.createDataFrame(table + odd_rows() + table[:3], SCHEMA).repartition(5)
    found = search_exact(df, QUERY, 5, candidates_per_block=100, queries_per_block=7).collect()
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in table]
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == best(whole, lambda a, b: int(a @ b))


def test_near_search(spark):
    table = rows()
    df = spark.createDataFrame(table + odd_rows() + [(3000, [0.0] * 20)], SCHEMA).repartition(5)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in search_near(df, QUERY, 5, bucket_rows=30).collect()}
    expected = best([(i, np.array(v) / np.linalg.norm(v)) for i, v in table], lambda a, b: float((a * b).sum()))
    assert found.keys() == expected.keys()
    assert np.mean([found[k][0] == expected[k][0] for k in found]) > 0.8
    hits = [len({found[q, r][0] for r in range(1, 6)} & {expected[q, r][0] for r in range(1, 6)}) for q, _ in found]
    assert np.mean(hits) >= 4.5


def test_few_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])], SCHEMA)
    assert [r.vec_id for r in search_near(df, QUERY, 5, tables=1, probes=1).orderBy("rank").collect()] == [2, 1]
    assert [r.vec_id for r in search_exact(df, QUERY, 5).orderBy("rank").collect()] == [2, 1]
    assert search_exact(df.limit(0), QUERY, 5).count() == search_near(df.limit(0), QUERY, 5).count() == 0


def expected_negatives(table, lowest=30, highest=90):
    """All windows by comparing every anchor with every row."""
    found = []
    for anchor, _, a in (row for row in table if row[0] % 50 == 0):
        scored = sorted((-int(a @ v), i, label) for i, label, v in table if i != anchor)
        own = next(label for i, label, _ in table if i == anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:3]:
            inside = [(n, i) for n, i, label in scored if label != own and lowest * -p <= 100 * -n <= highest * -p]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside[:4], 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    labels = draw.choice(4, 900, p=[0.7, 0.1, 0.1, 0.1])  # one label holds most rows
    table = [(i, int(labels[i]), v) for i, v in rows()]
    odd = [(i, 1, v) for i, v in odd_rows()] + [(2200, None, [1.0] * 20), (2250, 9, [1.0])]
    df = spark.createDataFrame(table + odd + table[:3], "vec_id long, label int, embedding array<float>")
    df = df.withColumn("id", df.label).withColumn("vector", df.label).repartition(5)  # names used inside
    whole = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in table]
    for size in (100, 4096):
        found = mine_hard_negatives(df, QUERY, 3, 4, rows_per_block=size, anchors_per_block=7)
        assert sorted(map(tuple, found.collect())) == expected_negatives(whole)
    assert mine_hard_negatives(df.limit(0), QUERY).isEmpty()


def test_sorted_lists_stop_early_with_the_right_rows():
    draw = np.random.default_rng(5)
    values = np.floor(draw.normal(size=(3000, 2)) * 1000)
    lists = SortedLists(pd.DataFrame({"id": range(3000), "vector": list(values)}))
    for anchor in (np.array([3.0, -2.0]), np.array([0.0, 1.0]), np.array([2.0**40, 1.0])):
        scores = np.array([sum(int(a) * int(b) for a, b in zip(anchor, v, strict=True)) for v in values], object)
        for window in [(-np.inf, np.inf), (0, int(scores.max() // 2))]:
            inside = sorted((-s, i) for i, s in enumerate(scores) if window[0] <= s <= window[1])[:7]
            (best,) = lists.search(anchor, np.ones(3000, bool), [window], 7)
            assert best == [(i, -s) for s, i in inside]

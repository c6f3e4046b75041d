"""Enrichment and detectors against their check SQL, on clean and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import detect
from rows import frame, txn


def shuffled_rows(plan) -> int:
    """Rows written to exchanges by an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if name == "ShuffleQueryStage":
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_amounts_are_not_shuffled_once_a_window(spark):
    # 600 cards with one large and one small amount each; every large one alerts in its windows.
    rows = frame(spark, [txn(f"{i}-{k}", f"4{i:015}", 10 * i + k, amount=amount)
                         for i in range(600) for k, amount in enumerate([9000.0, 1.0, 1.0, 1.0])])
    found = detect.anomaly_matches(rows.withColumn("masked_card", F.col("card_number")))
    assert len(found.collect()) == 600 * 12
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 600 * 12

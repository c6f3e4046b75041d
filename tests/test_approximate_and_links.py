"""Queries without check SQL, checked against brute-force versions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardwatch.operators import detect
from cardwatch.plans import reporting
from cardwatch.plans.common import enriched_transactions
from plans_util import plan_text


def test_approx_percentiles_are_within_rank_tolerance(spark, sf01):
    got = reporting.approx_amount_percentiles(spark, sf01).collect()
    amounts = sorted(r["amount"] for r in enriched_transactions(spark, sf01)
                     .filter(~F.col("blocked") & F.col("amount").isNotNull()).select("amount").collect())
    n = len(amounts)
    for r in got:
        assert r["n"] == n
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_velocity_drilldown_matches_alert_counts(spark, sf01):
    tx = reporting.velocity_alert_transactions(spark, sf01)
    per_window = tx.groupBy("card_number", "window_start", "transaction_count").count()
    assert per_window.filter(F.col("count") != F.col("transaction_count")).count() == 0


def test_approximate_card_counts_need_little_memory(spark):
    # 20,000 country windows with one card each: a sketch of full size for each would take over 200 MB.
    rows = spark.range(20_000).selectExpr(
        "'US' AS country", "id * 300000 AS event_time", "CAST(id AS string) AS card_number", "1.0D AS amount", "'LOW' AS risk_level")
    aggregated = rows.groupBy("country", "event_time").agg(*detect.country_aggregates(exact_cards=False))
    assert aggregated.filter("_cards = 1").count() == 20_000
    buffers = [line for line in plan_text(aggregated, "simple").splitlines() if "partial_" in line]
    assert buffers and not any("approx_count_distinct" in line for line in buffers)

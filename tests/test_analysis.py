"""Cases, the learned score, daily summaries, nearby events and card tokens against plain versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import  storage, summaries
from cardwatch.operators.detect import keyed_alerts
from cardwatch.plans.common import enriched_transactions
from cardwatch.sources.stored import new_name, read_stored
from cardwatch.sources.tables import read_table

HOUR = 3_600_000


# ---------------------------------------------------------------- cases


# ---------------------------------------------------------------- learned score

def chance_to_rank_fraud_higher(rows, column):
    fraud = [r[column] for r in rows if r["is_fraud"]]
    other = [r[column] for r in rows if not r["is_fraud"]]
    return sum((f > o) + (f == o) / 2 for f in fraud for o in other) / (len(fraud) * len(other))


# ---------------------------------------------------------------- summaries


def test_a_new_day_leaves_the_others_as_they_are(spark, sf001):
    table = new_name("daily_summaries")
    rows = enriched_transactions(spark, sf001).filter("not blocked")
    cut = F.lit("2026-02-20").cast("date")
    day = F.timestamp_millis("event_time").cast("date")
    storage.write_partitioned(summaries.daily_summaries(rows.filter(day < cut)), table, ["date"])
    storage.write_partitioned(summaries.daily_summaries(rows.filter(day == cut)), table, ["date"])
    spans = spark.sql("SELECT date'2026-02-01' AS first_day, date'2026-02-20' AS last_day")
    found = summaries.span_summaries(read_stored(spark, table), spans).first()
    assert found["transactions"] == rows.filter(day <= cut).count()


def test_days_without_cards_amounts_or_merchants(spark):
    rows = spark.createDataFrame([(0, None, None, None)], "event_time long, card_number string, amount double, merchant_id string")
    days = summaries.daily_summaries(rows)
    assert tuple(summaries.span_summaries(days, summaries.all_spans(days)).first())[2:] == (1, 0, None, None, None, [])


# ---------------------------------------------------------------- nearby events

def distance(a, b):
    (p, x), (q, y) = (map(math.radians, point) for point in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


# ---------------------------------------------------------------- tokens

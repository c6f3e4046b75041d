"""The platform job: raw topic records in, stored tables out, over stops, restarts and lookup changes.

All card numbers and messages are made up.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from cardwatch.sources import dimensions, stored
from cardwatch.sources.schemas import CARD_BLOCKLIST
from rows import HOUR0

UTC = dt.timezone.utc
CARD, OTHER = "4111111111111111", "4222222222222222"


def record(offset, card, seconds, country="US", text=None):
    value = {"transaction_id": f"t{offset}", "card_number": card, "country": country, "amount": 20.0,
             "event_time": HOUR0 + seconds * 1000}
    return ("raw", 0, offset, card, text or json.dumps(value), dt.datetime.fromtimestamp(HOUR0 / 1000 + seconds, UTC))


def test_lookup_versions_do_not_depend_on_order_or_runs(spark):
    def reports(*rows):
        return dimensions.card_versions(spark.createDataFrame([(CARD, *r) for r in rows], CARD_BLOCKLIST))

    first = ("A", "HIGH", None, "2026-02-01T00:00:00Z")
    rows = [("B", "HIGH", None, "2026-02-02T01:00:00+01:00"), ("C", None, None, "junk"), first, ("B", None, None, "2026-02-02T00:00:00Z")]
    once, steps = stored.new_name("lookups"), stored.new_name("lookups")
    dimensions.update_lookups(spark, once, reports(*rows))
    for row in [*reversed(rows), first]:
        dimensions.update_lookups(spark, steps, reports(row))
    found = [dimensions.lookup_history(stored.read_stored(spark, t)).orderBy("valid_from") for t in (once, steps)]
    assert found[0].collect() == found[1].collect()
    day = [dt.datetime(2026, 2, d) for d in (1, 2)]
    assert [tuple(r) for r in found[0].select("reason", "severity", "valid_from", "valid_to").collect()] == [
        ("C", None, None, day[0]), ("A", "HIGH", day[0], day[1]), ("B", "HIGH", day[1], None)]


def test_listed_cards_stay_as_they_are(spark):
    table = stored.new_name("lookups")
    report = spark.createDataFrame([(CARD, "A", "LOW", None, None)], CARD_BLOCKLIST)
    dimensions.update_lookups(spark, table, dimensions.card_versions(report))
    found = spark.createDataFrame([(CARD, "B", "HIGH"), (OTHER, "B", "HIGH")], "card_number string, reason string, severity string")
    for _ in range(2):
        dimensions.list_cards(spark, table, found.withColumn("blocked_at", F.lit(dt.datetime(2026, 2, 1))))
        assert sorted(stored.read_stored(spark, table).select("entry", "reason").collect()) == [(CARD, "A"), (OTHER, "B")]

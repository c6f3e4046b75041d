"""Filing detected alerts, linking them to transactions, and tracing cloned cards to merchants."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwatch.operators import detect
from cardwatch.operators.enrich import Lookups, detector_input, enrich
from cardwatch.plans import reporting, storage
from cardwatch.plans.common import detection_rows
from cardwatch.sources.stored import new_name, read_stored
from rows import frame, lookups_frames, txn


def test_alerts_are_filed_once_and_link_to_their_transactions(spark, sf001):
    table = new_name("alerts")
    first = storage.store_detected_alerts(spark, sf001, table)
    again = storage.store_detected_alerts(spark, sf001, table)
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    links = reporting.alert_transactions_all_rules(spark, sf001).select("alert_key").distinct()
    keys = first.select(F.col("doc_id").alias("alert_key"))
    assert keys.count() > 0 and keys.exceptAll(links).isEmpty() and links.exceptAll(keys).isEmpty()
    assert first.filter("detected_at is null or alert_status <> 'OPEN' or investigated").isEmpty()


def test_keyed_alerts_are_the_alerts(spark, sf001):
    rows = detection_rows(spark, sf001)
    keyed = detect.as_alert_record(detect.keyed_alerts(rows))
    plain = detect.all_alerts(rows)
    assert keyed.exceptAll(plain).isEmpty() and plain.exceptAll(keyed).isEmpty()


def test_common_purchase_points(spark):
    # Made-up card numbers: the first card is used in two countries after its visit to m1.
    a, b = "4111111111111111", "4222222222222222"
    rows = [txn("a1", a, 0, merchant_id="m1"), txn("a1", a, 0, merchant_id="m1"), txn("a2", a, 5000, "US", merchant_id="m2"),
            txn("a3", a, 5060, "JP", merchant_id="m3"), txn("a4", a, 9000, merchant_id="m4"),
            txn("b1", b, 0, merchant_id="m1"), txn("b2", b, 10, merchant_id=None)]
    enriched = enrich(frame(spark, rows), Lookups.from_logs(*lookups_frames(spark)))
    got = {r["merchant_id"]: (r["cards"], r["cloned_cards"], r["share"])
           for r in detect.common_purchase_points(detector_input(enriched)).collect()}
    assert got == {"m1": (2, 1, 0.5), "m2": (1, 1, 1.0), "m3": (1, 0, 0.0), "m4": (1, 0, 0.0)}


def test_alerted_cards_are_declined_from_then_on(spark):
    # Made-up card numbers: the first hops between countries, the second makes eleven purchases in a minute.
    a, b, c = "4111111111111111", "4222222222222222", "4333333333333333"
    rows = [txn("a1", a, 0), txn("a2", a, 60, "JP"), txn("a3", a, 61, "JP", 12.34), txn("c1", c, 5), txn("n1", None, 5)]
    rows += [txn(f"b{i:02}", b, i, risk_flag="SUSPICIOUS_VELOCITY") for i in range(11)]
    rows += [txn("b99", b, 61, amount=None, risk_flag="SUSPICIOUS_VELOCITY")]
    enriched = enrich(frame(spark, rows), Lookups.from_logs(*lookups_frames(spark)))
    cards = detect.cards_to_block(detector_input(enriched))
    assert {(r["card_number"], r["alerts"]) for r in cards.collect()} == {(a, 1), (b, 1)}
    effect = detect.blocking_effect(enriched.filter("card_number is not null"), cards).orderBy("risk_flag")
    assert [tuple(r) for r in effect.collect()] == [("NORMAL", 4, 1, 12.34, 1), ("SUSPICIOUS_VELOCITY", 12, 1, 0.0, 1)]

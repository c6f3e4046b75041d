"""Scores and detector boundaries worked out by hand from the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import detect
from cardwatch.operators.enrich import Lookups, detector_input, enrich
from rows import frame, lookups_frames, txn


def enriched(spark, rows, blocked=()):
    bl, reg, cr = lookups_frames(spark, blocked)
    return enrich(frame(spark, rows), Lookups.from_logs(bl, reg, cr))


@pytest.mark.parametrize("merchant,country,amount,channel,hour,score,level", [
    ("MERCH-001", "US", 1000.00, "POS", 12, 0.02, "LOW"),
    ("MERCH-001", "US", 1000.01, "ONLINE", 3, 0.17, "LOW"),
    ("MERCH-011", "US", 100.0, "POS", 12, 0.2, "LOW"),
    ("MERCH-014", "AE", 100.0, "POS", 12, 0.21, "MEDIUM"),
    ("MERCH-011", "BR", 5000.01, "POS", 12, 0.5, "MEDIUM"),
    ("MERCH-013", "RU", 100.0, "POS", 12, 0.6, "HIGH"),
    ("MERCH-012", "NG", 6000.0, "ONLINE", 3, 1.0, "HIGH"),
    ("unknown", "ZZ", 100.0, "POS", 12, 0.1, "LOW"),
])
def test_risk_score(spark, merchant, country, amount, channel, hour, score, level):
    ts = f"2026-02-01T{hour:02d}:00:00+00:00"
    row = enriched(spark, [txn("t1", "4111111111111111", 0, country, amount, merchant, channel, ts)]).first()
    assert row["risk_score"] == score
    assert row["risk_level"] == level


def test_blocked_rows_are_declined_unscored(spark):
    rows = [txn("t1", "4000000000009999", 0), txn("t2", "4000000000009998", 1)]
    out = enriched(spark, rows, [("4000000000009999", "LOST_OR_STOLEN", "CRITICAL", "ops", None),
                                 ("4000000000009998", None, None, None, None)])
    got = {r["transaction_id"]: r for r in out.collect()}
    assert got["t1"]["blocked"] and got["t1"]["decision"] == "INSTANT_DECLINE"
    assert got["t1"]["block_reason"] == "LOST_OR_STOLEN" and got["t1"]["risk_score"] is None
    assert (got["t2"]["block_reason"], got["t2"]["block_severity"]) == ("UNKNOWN", "HIGH")


def rows_of(spark, specs):
    return detector_input(enriched(spark, [txn(f"t{i:03d}", card, s, c, a) for i, (card, s, c, a) in enumerate(specs)]))


@pytest.mark.parametrize("n,expected", [(5, None), (6, "HIGH"), (10, "HIGH"), (11, "CRITICAL")])
def test_velocity_counts(spark, n, expected):
    alerts = detect.velocity_alerts(rows_of(spark, [("4111111111111111", i, "US", 1.0) for i in range(n)])).collect()
    assert (alerts[0]["severity"] if alerts else None) == expected


def test_velocity_burst_split_by_minute_boundary(spark):
    specs = [("4111111111111111", 55 + i, "US", 1.0) for i in range(10)]
    assert detect.velocity_alerts(rows_of(spark, specs)).count() == 0


@pytest.mark.parametrize("specs,expected", [
    ([("US", 0), ("JP", 599.999)], [599999]),
    ([("US", 0), ("JP", 600)], []),
    ([("US", 0), ("JP", 60), ("US", 120)], [60000, 60000]),
    ([("US", 0), ("US", 60), ("JP", 120)], [60000]),
    ([("US", 0), (None, 60), ("JP", 120)], [120000]),
    ([("US", 0), ("", 60), ("JP", 120)], []),
])
def test_geo_hop(spark, specs, expected):
    rows = rows_of(spark, [("4111111111111111", s, c, 5.0) for c, s in specs])
    got = sorted(r["time_between_ms"] for r in detect.geo_hop_alerts(rows).collect())
    assert got == expected


def test_geo_hop_pairs_across_the_card_bucket_boundary(spark):
    start = detect.CARD_BUCKET_MS / 1000 - 30
    rows = rows_of(spark, [("4111111111111111", start, "US", 5.0), ("4111111111111111", start + 60, "JP", 5.0)])
    assert detect.geo_hop_alerts(rows).count() == 1


@pytest.mark.parametrize("amounts,alerts,severity,mean,factor", [
    ([10, 10, 10, 1000], 12, "HIGH", 257.5, 3.88),
    ([10] * 5 + [1000], 12, "CRITICAL", 175.0, 5.71),
    ([1, 1, 10000], 0, None, None, None),
    ([200, 200, 200, 1800], 0, None, None, None),
    ([10] * 5 + [500], 0, None, None, None),
])
def test_amount_anomaly(spark, amounts, alerts, severity, mean, factor):
    rows = rows_of(spark, [("4111111111111111", i, "US", float(a)) for i, a in enumerate(amounts)])
    got = detect.amount_anomaly_alerts(rows).collect()
    assert len(got) == alerts
    if alerts:
        assert {r["severity"] for r in got} == {severity}
        assert {r["rolling_average"] for r in got} == {mean}
        assert {r["anomaly_factor"] for r in got} == {factor}


def test_country_stats(spark):
    specs = [("4111111111111111", 0, "US", 10.0), ("4111111111111111", 1, "US", 20.0),
             ("4111111111111111", 2, "US", 70.01)]
    bl, reg, cr = lookups_frames(spark)
    rows = [txn(f"t{i}", c, s, co, a, "MERCH-012" if i == 2 else "M-1", "ONLINE" if i == 2 else "POS",
                "2026-02-01T03:00:00+00:00" if i == 2 else None) for i, (c, s, co, a) in enumerate(specs)]
    rows[2]["country"] = "US"
    out = detect.country_window_stats(detector_input(enrich(frame(spark, rows), Lookups.from_logs(bl, reg, cr))))
    r = out.first()
    assert (r["transaction_count"], r["total_amount"], r["average_amount"], r["max_transaction"], r["unique_cards"]) == \
        (3, 100.01, 33.34, 70.01, 1)
    assert r["high_risk_count"] == 1 and r["high_risk_percentage"] == 33.33


def test_results_do_not_depend_on_partitioning(spark):
    specs = [("4111111111111111", i * 7, "US" if i % 3 else "JP", float(10 + i * 97 % 900)) for i in range(60)]
    rows = rows_of(spark, specs)
    a = detect.all_alerts(rows)
    b = detect.all_alerts(rows.repartition(7, F.col("transaction_id")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_alert_ids_are_stable_and_distinct(spark):
    specs = [("4111111111111111", i, "US", 1.0) for i in range(7)] + [("4222222222222222", i, "US", 1.0) for i in range(7)]
    alerts = detect.with_alert_id(detect.all_alerts(rows_of(spark, specs)))
    ids = [r["alert_id"] for r in alerts.collect()]
    again = [r["alert_id"] for r in detect.with_alert_id(detect.all_alerts(rows_of(spark, specs))).collect()]
    assert len(ids) == 2 and len(set(ids)) == 2 and sorted(ids) == sorted(again)
    keyed = {r["alert_id"] for r in detect.with_alert_id(detect.all_alerts(rows_of(spark, specs)), "k").collect()}
    assert keyed.isdisjoint(ids)


def test_volume_over_time_respects_the_time_range(spark):
    from cardwatch.operators import reports
    from rows import HOUR0
    df = enriched(spark, [txn(f"t{i}", "4111111111111111", i * 30.0) for i in range(10)])
    all_buckets = {r["transactions"] for r in reports.volume_over_time(df).collect()}
    ranged = reports.volume_over_time(df, start_ms=HOUR0 + 60_000, end_ms=HOUR0 + 180_000).collect()
    assert all_buckets == {2} and sorted(r["transactions"] for r in ranged) == [2, 2]

"""Storage round trips, idempotent rewrites, compaction and partition pruning;
decoding of malformed topic records; message serialisation round trip."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from cardwatch.operators import storage
from cardwatch.operators.enrich import Lookups, enrich
from cardwatch.sources.stored import new_name, read_stored, write_files
from cardwatch.sources.tables import read_table
from plans_util import plan_text
from rows import frame, lookups_frames, txn

UTC = dt.timezone.utc


def stored_rows(spark):
    rows = [txn(f"t{i}", "4111111111111111" if i % 2 else "4000000000009999", i * 86_400.0 / 3,
                ["US", "JP", None][i % 3], [10.0, 6000.0, None][i % 3]) for i in range(12)]
    bl, reg, cr = lookups_frames(spark, [("4000000000009999", "LOST_OR_STOLEN", "HIGH", None, None)])
    return storage.prepare_transactions(enrich(frame(spark, rows), Lookups.from_logs(bl, reg, cr)))


def test_store_round_trip_and_rewrite_changes_nothing(spark):
    table = new_name("tx")
    prepared = stored_rows(spark)
    storage.write_daily(prepared, table)
    first = read_stored(spark, table).select(*storage.STORED_TRANSACTION_COLUMNS)
    before = sorted(first.collect())
    storage.write_daily(prepared, table)
    after = sorted(read_stored(spark, table)
                   .select(*storage.STORED_TRANSACTION_COLUMNS).collect())
    assert before == after and len(before) == 12
    assert before == sorted(prepared.select(*storage.STORED_TRANSACTION_COLUMNS).collect())
    assert {r["kind"] for r in before} == {"enriched", "blocked"}
    assert all(not r["card_number"] or "X" in r["card_number"] for r in before)


def test_time_range_read_prunes_partitions(spark):
    table = new_name("tx")
    storage.write_daily(stored_rows(spark), table)
    start = dt.datetime.fromtimestamp(1_770_000_000, UTC).replace(hour=0, minute=0, second=0)
    df = storage.read_time_range(spark, table, start, start + dt.timedelta(days=1))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert df.count() > 0


def test_compaction_keeps_rows_and_leaves_one_file(spark):
    table = new_name("tx")
    storage.write_daily(stored_rows(spark).repartition(4), table)
    before = sorted(read_stored(spark, table).collect())
    parts = read_stored(spark, table).select("kind", "date").distinct()
    storage.compact_partitions(spark, table, parts)
    after = sorted(read_stored(spark, table).collect())
    assert before == after
    files = read_stored(spark, table).inputFiles()
    assert len(files) == len({os.path.dirname(f) for f in files}) == parts.count()


def test_a_write_that_stops_before_its_switch_changes_nothing(spark):
    table = new_name("tx")
    storage.write_daily(stored_rows(spark), table)
    reader = read_stored(spark, table)
    write_files(reader.limit(1), table, ["kind", "date"])
    assert read_stored(spark, table).count() == 12
    storage.compact_partitions(spark, table, reader)
    assert reader.count() == 12  # read from the files of before the compaction


def test_expired_days_leave_the_table(spark):
    table = new_name("tx")
    storage.write_daily(stored_rows(spark), table)
    stored = read_stored(spark, table)
    last = stored.agg(F.max("date")).first()[0]
    tiers = storage.retention_tiers(stored, last + dt.timedelta(days=1), warm_days=1, expire_days=3)
    kept = tiers.filter("tier <> 'expired'").agg(F.sum("rows")).first()[0]
    storage.drop_expired(spark, table, tiers)
    left = read_stored(spark, table)
    assert 0 < left.count() == kept < 12
    assert left.agg(F.min("date")).first()[0] == last - dt.timedelta(days=1)


def test_alert_upsert_is_idempotent(spark, sf001):
    table = new_name("alerts")
    feed = storage.open_alerts(read_table(spark, sf001, "alert_feed"))
    storage.upsert_by_date(spark, table, feed, "doc_id")
    once = sorted(read_stored(spark, table).select("doc_id", "alert_type").collect())
    storage.upsert_by_date(spark, table, feed, "doc_id")
    twice = read_stored(spark, table)
    assert sorted(twice.select("doc_id", "alert_type").collect()) == once
    assert twice.count() == twice.select("doc_id").distinct().count()


def test_upsert_replaces_or_keeps_stored_rows(spark):
    day = dt.date(2026, 2, 1)
    old, new = (spark.createDataFrame([("a", v, day), (v, v, day)], "k string, v string, date date") for v in ("x", "y"))
    for keep, value in ((False, "y"), (True, "x")):
        table = new_name(value)
        storage.upsert_by_date(spark, table, old, "k")
        storage.upsert_by_date(spark, table, new, "k", keep_stored=keep)
        got = {r["k"]: r["v"] for r in read_stored(spark, table).collect()}
        assert got == {"a": value, "x": "x", "y": "y"}


def test_pan_scan_flags_full_numbers(spark):
    # Made-up card numbers.
    df = spark.createDataFrame([("4111111111111", "x"), ("4111XXXXXXXX1111", "y")], "card_number string, city string")
    got = {r["column"]: r["values_with_pan"] for r in storage.pan_scan(df, ["card_number", "city"]).collect()}
    assert got == {"card_number": 1, "city": 0}


def test_conform_schema_types_and_fills(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([("12.5", "x", "junk")], "amount string, card_number string, other string")
    schema = T.StructType([T.StructField("amount", T.DoubleType()), T.StructField("event_time", T.LongType()),
                           T.StructField("card_number", T.StringType())])
    row = storage.conform_schema(df, schema).first()
    assert row.asDict() == {"amount": 12.5, "event_time": None, "card_number": "x"}
    bad = storage.conform_schema(spark.createDataFrame([("abc",)], "amount string"), schema).first()
    assert bad["amount"] is None


def test_all_transactions_is_the_bag_union(spark):
    bl, reg, cr = lookups_frames(spark, [("4000000000009999", "LOST_OR_STOLEN", "HIGH", None, None)])
    rows = [txn("a", "4000000000009999", 0), txn("b", "4111111111111111", 1), txn("b", "4111111111111111", 1)]
    e = enrich(frame(spark, rows), Lookups.from_logs(bl, reg, cr))
    from cardwatch.operators.enrich import split_blocked
    good, blocked = split_blocked(e)
    assert storage.all_transactions(good, blocked).count() == 3


def test_retention_keeps_hot_and_warm_partitions(spark):
    rows = [("t1", "enriched", dt.date(2026, 3, 7)), ("t2", "enriched", dt.date(2026, 2, 20)),
            ("t3", "blocked", dt.date(2026, 1, 1))]
    stored = spark.createDataFrame(rows, "transaction_id string, kind string, date date")
    tiers = storage.retention_tiers(stored, dt.date(2026, 3, 8))
    got = {r["transaction_id"] for r in storage.without_expired(stored, tiers).collect()}
    assert {r["date"]: r["tier"] for r in tiers.collect()} == {
        dt.date(2026, 3, 7): "hot", dt.date(2026, 2, 20): "warm", dt.date(2026, 1, 1): "expired"}
    assert got == {"t1", "t2"}

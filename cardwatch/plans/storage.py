"""Storage jobs: the stored transaction, alert and aggregate tables, and
their maintenance (time-range reads, retention tiers, compaction, audit).

Jobs work on the stored table whose name they are given. Without one, a new
table is built below the session's shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import detect, storage
from cardwatch.operators.enrich import detector_input
from cardwatch.plans.common import enriched_transactions, write_enriched, written
from cardwatch.session import use_utc
from cardwatch.sources.stored import new_name, read_stored
from cardwatch.sources.tables import read_table

UTC = dt.timezone.utc
ALERT_VIEW = ["doc_id", "alert_type", "detected_at", "severity", "card_number", "recommended_action",
              "alert_status", "investigated", "date"]


def stored_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The rows the storage job writes for every enriched and blocked transaction."""
    return storage.prepare_transactions(enriched_transactions(spark, root))


def stored_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The landed alerts as stored: one row per document id, opened."""
    use_utc(spark)
    return storage.one_per_key(storage.open_alerts(read_table(spark, root, "alert_feed")), "doc_id")


def transaction_table(spark: SparkSession, root: str, table: str | None = None) -> str:
    """``table``, or the name of a new stored transaction table."""
    if table is None:
        table = new_name("transactions")
        storage.write_daily(stored_transactions(spark, root), table)
    return table


def store_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored transaction table (one partition per kind and day) and read it back."""
    return read_stored(spark, transaction_table(spark, root)).select(*storage.STORED_TRANSACTION_COLUMNS)


def store_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the landed alerts by document id into the per-day alert table and read it back."""
    use_utc(spark)
    table = new_name("alerts")
    storage.upsert_by_date(spark, table, storage.open_alerts(read_table(spark, root, "alert_feed")), "doc_id")
    return read_stored(spark, table).select(*ALERT_VIEW)


def store_detected_alerts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Detect fraud and file each alert as an open document of the stored alert table.

    A document's id is the alert's key, so running the job again over the
    same transactions adds none, and those already stored stay as they are.
    Of alerts that share a key, a critical one is kept before others.
    """
    table = table or new_name("detected_alerts")
    rows = detector_input(write_enriched(enriched_transactions(spark, root)))
    detected = detect.keyed_alerts(rows).withColumn("detected_at", F.unix_millis(F.current_timestamp()))
    alerts = written(detected, "alerts")
    storage.upsert_by_date(spark, table, storage.alert_documents(alerts), "doc_id", keep_stored=True)
    return read_stored(spark, table).select(
        "doc_id", "alert_type", "severity", "card_number", "recommended_action", "alert_time", "detected_at",
        "alert_status", "investigated")


def country_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return storage.aggregates_by_day(detect.country_window_stats(detector_input(enriched_transactions(spark, root))))


def store_country_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Write the five-minute country aggregates to the per-day aggregate table and read it back."""
    table = new_name("aggregates")
    storage.write_daily(country_aggregates(spark, root), table, by_kind=False)
    return read_stored(spark, table).select(*detect.COUNTRY_STATS_COLUMNS, "date")


def daily_table_counts(spark: SparkSession, root: str, transactions: str | None = None, alerts: str | None = None,
                       aggregates: str | None = None) -> DataFrame:
    """Rows per stored table and day, for the tables given by name.

    Those not given are counted as their jobs would write them.
    """
    tx = read_stored(spark, transactions) if transactions else stored_transactions(spark, root)
    al = read_stored(spark, alerts) if alerts else stored_alerts(spark, root)
    ag = read_stored(spark, aggregates) if aggregates else country_aggregates(spark, root)
    tables = [tx.select(F.col("kind").alias("table"), "date"), al.select(F.lit("fraud_alert").alias("table"), "date"),
              ag.select(F.lit("aggregate").alias("table"), "date")]
    return tables[0].unionByName(tables[1]).unionByName(tables[2]).groupBy("table", "date").agg(
        F.count(F.lit(1)).alias("rows"))


def read_time_range(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2026, 2, 10, tzinfo=UTC),
                    end: dt.datetime = dt.datetime(2026, 2, 12, tzinfo=UTC),
                    kinds: tuple[str, ...] = ("enriched", "blocked"), table: str | None = None) -> DataFrame:
    """Stored transactions of ``kinds`` in ``[start, end)``, reading only the dates in range."""
    rows = storage.read_time_range(spark, transaction_table(spark, root, table), start, end, kinds)
    return rows.select("transaction_id", "kind", "card_number", "event_ts", "date", "amount", "risk_level")


def retention_tiers(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 3, 8),
                    table: str | None = None) -> DataFrame:
    """Class each stored kind and day as hot, warm or expired, and drop the expired ones from the table."""
    table = transaction_table(spark, root, table)
    tiers = written(storage.retention_tiers(read_stored(spark, table), as_of), "tiers")
    storage.drop_expired(spark, table, tiers)
    return tiers


def compact_warm_days(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 3, 8),
                      table: str | None = None) -> DataFrame:
    """Rewrite the warm days of the stored table into one file per kind and day."""
    table = transaction_table(spark, root, table)
    before = written(storage.retention_tiers(read_stored(spark, table), as_of), "tiers")
    storage.compact_partitions(spark, table, before.filter(F.col("tier") == "warm"))
    after = read_stored(spark, table).groupBy("kind", "date").agg(F.count(F.lit(1)).alias("rows_after"))
    return before.withColumnRenamed("rows", "rows_before").join(after, ["kind", "date"], "full_outer").select(
        "kind", "date", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
        F.coalesce(F.col("tier") == "warm", F.lit(False)).alias("compacted"))


def unmasked_card_scan(spark: SparkSession, root: str) -> DataFrame:
    """Audit the stored transaction values for full card numbers; fails if any is found."""
    scan = storage.pan_scan(stored_transactions(spark, root))
    return storage.assert_masked(scan)

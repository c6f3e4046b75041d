"""Storage: preparing records for the stored tables, per-day Parquet tables,
alert upserts, time-range reads, retention tiers and compaction.

Tables are partitioned by ``date`` (and ``kind`` for transactions). Writes
replace whole partitions in one step (see ``sources.stored``), so writing
the same input twice leaves a table unchanged, and a crash loses no stored
row. Reads that filter on ``date`` only open the matching partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.cards import holds_pan, mask_card_bin
from cardwatch.functions.geo import geo_point
from cardwatch.functions.scoring import amount_bucket, is_international
from cardwatch.functions.times import parse_iso, utc_date, utc_date_of_millis, utc_hour
from cardwatch.sources.stored import create_table, drop_partitions, read_stored, replace_partitions

STORED_TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("masked_card", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StructType([T.StructField("lat", T.DoubleType()),
                                            T.StructField("lon", T.DoubleType())])),
    T.StructField("is_international", T.BooleanType()),
    T.StructField("amount_bucket", T.StringType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("blocked", T.BooleanType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("date", T.DateType()),
])
STORED_TRANSACTION_COLUMNS = [
    "transaction_id", "kind", "card_number", "masked_card", "event_time", "event_ts", "date", "amount",
    "country", "city", "location", "is_international", "amount_bucket", "hour_of_day", "blocked",
    "risk_score", "risk_level",
]
STRING_COLUMNS = ["transaction_id", "kind", "card_number", "masked_card", "country", "city",
                  "amount_bucket", "risk_level"]

ALERT_STATUS_OPEN = "OPEN"


# ---------------------------------------------------------------- preparation

def prepare_transactions(enriched: DataFrame) -> DataFrame:
    """Stored form of enriched and blocked transactions.

    Masks the card for storage (first 6 and last 4 kept), parses the event
    timestamp to a UTC instant, and derives date, location, the
    international flag, amount bucket and UTC hour. Transport-only fields
    are dropped.
    """
    ts = parse_iso(F.col("timestamp"))
    return enriched.select(
        F.col("transaction_id"),
        F.when(F.col("blocked"), "blocked").otherwise("enriched").alias("kind"),
        mask_card_bin(F.col("card_number")).alias("card_number"),
        F.col("masked_card"),
        F.col("event_time"),
        ts.alias("event_ts"),
        F.coalesce(utc_date(ts), utc_date_of_millis(F.col("event_time"))).alias("date"),
        F.col("amount"),
        F.col("country"),
        F.col("city"),
        geo_point(F.col("latitude"), F.col("longitude")).alias("location"),
        is_international(F.col("country")).alias("is_international"),
        amount_bucket(F.col("amount")).alias("amount_bucket"),
        utc_hour(ts).alias("hour_of_day"),
        F.col("blocked"),
        F.col("risk_score"),
        F.col("risk_level"),
    )


def open_alerts(alerts: DataFrame, date_from: str = "detected_at") -> DataFrame:
    """Alerts as stored: document id, 'OPEN' status, not investigated, dated by the UTC day of ``date_from``.

    Alerts without a ``doc_id`` get ``<detected_at>-<alert_type>``, so exact
    replays collapse into one document.
    """
    doc_id = F.concat(F.col("detected_at").cast("string"), F.lit("-"), F.col("alert_type"))
    return alerts.select(
        F.col("doc_id") if "doc_id" in alerts.columns else doc_id.alias("doc_id"),
        *[c for c in alerts.columns if c != "doc_id"],
        F.lit(ALERT_STATUS_OPEN).alias("alert_status"),
        F.lit(False).alias("investigated"),
        utc_date_of_millis(F.col(date_from)).alias("date"),
    )


def alert_documents(alerts: DataFrame) -> DataFrame:
    """Detected alerts as open documents, dated by ``alert_time``: one for each ``alert_key``, a critical one before others."""
    fields = ["severity", *[c for c in alerts.columns if c not in ("severity", "alert_key")]]
    kept = alerts.groupBy(F.col("alert_key").alias("doc_id")).agg(F.min(F.struct(*fields)).alias("alert"))
    return open_alerts(kept.select("doc_id", "alert.*"), date_from="alert_time")


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key; among rows sharing it the greatest row is kept, so the
    choice does not depend on partitioning or arrival."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in others])).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in others]))


def aggregates_by_day(stats: DataFrame) -> DataFrame:
    """Country window aggregates dated by the UTC day of ``window_start``."""
    return stats.withColumn("date", utc_date_of_millis(F.col("window_start")))


# ---------------------------------------------------------------- tables

def write_partitioned(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions present in ``df``; other partitions stay as they are.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks into few files; adaptive execution splits a partition
    that is too large (a busy day) and merges small ones.
    """
    replace_partitions(df.hint("rebalance", *partition_by), table, partition_by)


def write_daily(df: DataFrame, table: str, by_kind: bool = True) -> None:
    """Write stored records into one partition per (kind and) date."""
    write_partitioned(df, table, ["kind", "date"] if by_kind else ["date"])


def upsert_by_date(spark: SparkSession, table: str, incoming: DataFrame, key: str, date_col: str = "date",
                   keep_stored: bool = False) -> DataFrame:
    """Upsert ``incoming`` into the date-partitioned ``table`` by ``key``.

    Only the dates present in ``incoming`` are read and rewritten. Within the
    batch one row per key is kept; a stored row with the same key is replaced
    (the last write wins), or stays as it is with ``keep_stored``. A key must
    always have the same date. Use a single writer.
    """
    batch = one_per_key(incoming, key)
    dates = batch.select(date_col).distinct()
    create_table(spark, table, batch.schema, [date_col])
    stored = read_stored(spark, table).join(F.broadcast(dates), date_col, "left_semi")
    first, second = (stored, batch) if keep_stored else (batch, stored)
    merged = first.unionByName(second.join(first.select(key), key, "left_anti"))
    write_partitioned(merged, table, [date_col])
    return batch


def read_time_range(spark: SparkSession, table: str, start: dt.datetime, end: dt.datetime,
                    kinds: Sequence[str] = ("enriched", "blocked")) -> DataFrame:
    """Stored transactions of ``kinds`` with ``event_ts`` in ``[start, end)``.

    Rows are dated by their UTC event day, so the date filter prunes the
    read to the partitions the range touches.
    """
    first_day = start.astimezone(dt.timezone.utc).date()
    last_day = (end.astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)).date()
    return read_stored(spark, table).filter(
        F.col("kind").isin(*kinds)
        & F.col("date").between(F.lit(first_day), F.lit(last_day))
        & (F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end)))


# ---------------------------------------------------------------- maintenance

def retention_tiers(stored: DataFrame, as_of: dt.date, warm_days: int = 7, expire_days: int = 30) -> DataFrame:
    """Rows per kind and date, with the age in days and the tier:
    'hot' under ``warm_days``, 'warm' under ``expire_days``, else 'expired'."""
    age = F.datediff(F.lit(as_of), F.col("date"))
    return (stored.groupBy("kind", "date").agg(F.count(F.lit(1)).alias("rows"))
            .select("kind", "date", age.cast("int").alias("age_days"),
                    F.when(age < warm_days, "hot").when(age < expire_days, "warm").otherwise("expired").alias("tier"),
                    "rows"))


def without_expired(stored: DataFrame, tiers: DataFrame) -> DataFrame:
    """The stored rows of partitions that are not expired (the table to keep)."""
    keep = tiers.filter(F.col("tier") != "expired").select("kind", "date")
    return stored.join(F.broadcast(keep), ["kind", "date"], "left_semi")


def drop_expired(spark: SparkSession, table: str, tiers: DataFrame) -> None:
    """Take the expired partitions of :func:`retention_tiers` out of the table; undated rows stay."""
    expired = tiers.filter((F.col("tier") == "expired") & F.col("date").isNotNull()).select("kind", F.col("date").cast("string")).collect()
    drop_partitions(spark, table, [f"kind={r['kind']}/date={r['date']}" for r in expired])


def compact_partitions(spark: SparkSession, table: str, partitions: DataFrame, files_per_partition: int = 1) -> None:
    """Rewrite the listed (kind, date) partitions of the table into few files.

    The new files are complete before the table switches to them, so readers
    see every row of a partition at any time.
    """
    chosen = read_stored(spark, table).join(F.broadcast(partitions.select("kind", "date").distinct()), ["kind", "date"], "left_semi")
    salt = F.pmod(F.xxhash64("transaction_id", "event_time"), F.lit(files_per_partition))
    replace_partitions(chosen.repartition("kind", "date", salt), table, ["kind", "date"])


def pan_scan(stored: DataFrame, columns: Sequence[str] = STRING_COLUMNS) -> DataFrame:
    """Per string column, the values holding 13 or more consecutive digits."""
    aggs = [F.count_if(holds_pan(F.col(c))).alias(c) for c in columns]
    counted = stored.agg(*aggs)
    stack = F.expr("stack({}, {})".format(len(columns), ", ".join(f"'{c}', `{c}`" for c in columns)))
    return counted.select(stack.alias("column", "values_with_pan"))


class UnmaskedCardError(RuntimeError):
    """A stored value holds a full card number."""


def assert_masked(scan: DataFrame) -> DataFrame:
    """A :func:`pan_scan` result, computed once; fails when any column counts a full card number."""
    rows = scan.collect()
    if bad := [r for r in rows if r["values_with_pan"]]:
        raise UnmaskedCardError(", ".join(f"{r['column']}={r['values_with_pan']}" for r in bad))
    return scan.sparkSession.createDataFrame(rows, scan.schema)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give records a declared schema: each field cast with ``try_cast`` (values
    that do not fit become nulls), absent fields typed nulls, others dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def all_transactions(enriched: DataFrame, blocked: DataFrame) -> DataFrame:
    """The enriched and blocked outputs as one table (what reports read)."""
    return enriched.unionByName(blocked, allowMissingColumns=True)

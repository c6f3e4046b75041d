"""Ingest jobs: decoding the raw topic, conforming field types, loading the
lookups, tagging the storage feed and serialising alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import detect
from cardwatch.operators.enrich import detector_input, enrich
from cardwatch.plans.common import (
    enriched_transactions,
    lookup_table,
    lookups,
    write_detection,
    write_enriched,
    written,
)
from cardwatch.session import run_folder, use_utc
from cardwatch.sources import dimensions, messages
from cardwatch.sources.dimensions import current_blocklist as build_blocklist
from cardwatch.sources.dimensions import current_merchants as build_merchants
from cardwatch.sources.schemas import TRANSACTION_FIELDS
from cardwatch.sources.stored import read_stored
from cardwatch.sources.tables import read_table

PARSED_VIEW = ["kafka_partition", "kafka_offset", "accepted", *[n for n, _ in TRANSACTION_FIELDS]]


def parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return messages.parse_transactions(read_table(spark, root, "txn_messages"))


def parse_transaction_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write decoded transactions, and rejected records with their raw text; return both."""
    return write_parsed(parsed_messages(spark, root)).select(*PARSED_VIEW)


def write_parsed(parsed: DataFrame) -> DataFrame:
    """Write accepted records (``accepted=true``) and quarantined ones (``accepted=false``) in one pass.

    Only quarantined records keep their raw text.
    """
    path = run_folder(parsed.sparkSession, "messages")
    kept = parsed.withColumn("msg_value", F.when(~F.col("accepted"), F.col("msg_value")))
    kept.write.partitionBy("accepted").parquet(path)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(path)


def alerts_from_raw_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode, screen, enrich and detect, end to end from raw topic records; every step's output is written."""
    accepted, _ = messages.split_parsed(write_parsed(parsed_messages(spark, root)))
    return write_detection(write_enriched(enrich(accepted, lookups(spark, root))))


def conform_message_fields(spark: SparkSession, root: str) -> DataFrame:
    """Declared types for the key fields of every JSON-object record."""
    use_utc(spark)
    return messages.conform_fields(read_table(spark, root, "txn_messages"),
                                   numbers={"amount": "double", "event_time": "long"},
                                   texts=["transaction_id", "card_number", "country", "timestamp"]).select(
        "kafka_partition", "kafka_offset", "transaction_id", "card_number", "amount", "country", "event_time",
        "timestamp")


def current_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the merchant lookup; return it as written."""
    use_utc(spark)
    table = build_merchants(read_table(spark, root, "merchant_registry"))
    path = run_folder(spark, "merchants")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def current_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the blocklist lookup; return it as written."""
    use_utc(spark)
    table = build_blocklist(read_table(spark, root, "card_blocklist"))
    path = run_folder(spark, "blocklist")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def read_tagged_sources(spark: SparkSession, root: str) -> DataFrame:
    """The four record streams of the storage job as one tagged feed."""
    enriched = enriched_transactions(spark, root)
    tx = messages.tag(enriched, F.when(F.col("blocked"), "blocked").otherwise("enriched"),
                      F.col("event_time"), F.col("masked_card"), F.col("country"))
    feed = read_table(spark, root, "alert_feed")
    al = messages.tag(feed, "fraud_alert", F.col("detected_at"), F.col("card_number"),
                      F.when(F.col("alert_type") == "GEO_HOPPING", F.col("first_country")).otherwise(F.col("country")))
    stats = detect.country_window_stats(detector_input(enriched))
    ag = messages.tag(stats, "aggregate", F.col("window_start"), F.lit(None), F.col("country"))
    return tx.unionByName(al).unionByName(ag)


def serialize_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write every landed alert as a keyless JSON message, and return the messages."""
    use_utc(spark)
    return written(messages.serialize_messages(read_table(spark, root, "alert_feed")), "alert-messages")




def lookup_history(spark: SparkSession, root: str) -> DataFrame:
    """Store all versions of merchants and listed cards, and return each with the time it was valid."""
    history = dimensions.lookup_history(read_stored(spark, lookup_table(spark, root)))
    return history.select("lookup", "entry", "valid_from", "valid_to", "fraud_rate", "risk_score", "verified", "reason", "severity")

"""Shared steps of the jobs: read the landed tables, enrich them once and write the outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import detect
from cardwatch.operators.enrich import Lookups, detector_input, enrich
from cardwatch.session import run_folder, use_utc
from cardwatch.sources.dimensions import card_versions, merchant_versions, update_lookups
from cardwatch.sources.stored import COMPRESSION, new_name
from cardwatch.sources.tables import read_table


def lookups(spark: SparkSession, root: str) -> Lookups:
    """Current lookups built from the landed blocklist, registry and country tables."""
    return Lookups.from_logs(read_table(spark, root, "card_blocklist"),
                             read_table(spark, root, "merchant_registry"),
                             read_table(spark, root, "country_risk"))


def lookup_table(spark: SparkSession, root: str) -> str:
    """The name of a new stored lookup table with all versions of the landed merchants and listed cards."""
    use_utc(spark)
    table = new_name("lookups")
    update_lookups(spark, table, merchant_versions(read_table(spark, root, "merchant_registry")),
                   card_versions(read_table(spark, root, "card_blocklist")))
    return table


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every ``card_txns`` row, screened and enriched (all raw columns kept)."""
    use_utc(spark)
    return enrich(read_table(spark, root, "card_txns"), lookups(spark, root))


def detection_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows every detector reads: enriched, not blocked, card and country present."""
    return detector_input(enriched_transactions(spark, root))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as read back from a new folder of the session's shared root."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_enriched(enriched: DataFrame) -> DataFrame:
    """Write the ``enriched`` and the ``blocked`` output in one pass; return both as read back.

    Records keep the full card number, which is their key. Jobs with several
    branches read these outputs instead of enriching once for each branch.
    """
    path = run_folder(enriched.sparkSession, "enrichment")
    output = F.when(F.col("blocked"), "blocked").otherwise("enriched")
    enriched.withColumn("output", output).write.partitionBy("output").parquet(path, compression=COMPRESSION)
    return enriched.sparkSession.read.schema(enriched.schema).parquet(path).select(*enriched.columns)


def write_detection(enriched: DataFrame) -> DataFrame:
    """Write all alerts, stamped with the time of detection, and the country aggregates.

    Returns the alerts as read back, without the stamp.
    """
    rows = detector_input(enriched)
    alerts = detect.all_alerts(rows)
    stamped = written(alerts.withColumn("detected_at", F.unix_millis(F.current_timestamp())), "alerts")
    written(detect.country_window_stats(rows), "aggregates")
    return stamped.select(*alerts.columns)

"""Lookup tables: the current blocklist and merchant registry, and country risk.

The landed tables are change logs (a card may be reported twice, a merchant
changes over time); a lookup holds one current row per key. Building them is
an aggregation on the key, so repeated keys never fan out a later join.

The stored lookup table keeps every version of every entry. Changes update it
in place and in one step, in any order and any number of times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.times import parse_iso
from cardwatch.sources.stored import create_table, read_stored, replace_partitions

BLOCKLIST_COLUMNS = ["card_number", "reason", "severity", "reported_by", "blocked_at"]
MERCHANT_COLUMNS = ["merchant_id", "name", "risk_score", "fraud_rate", "verified", "updated_at"]


def current_blocklist(reports: DataFrame) -> DataFrame:
    """One current report per listed card (exact text of the number).

    The report kept has the latest ``blocked_at`` instant; a null or
    unparsable time ranks below every parsed one. ``reports`` counts the
    rows of the card. Values are copied unchanged.
    """
    ranked = reports.select(*BLOCKLIST_COLUMNS).withColumn("_at", parse_iso(F.col("blocked_at")))
    latest = F.max_by(F.struct(*BLOCKLIST_COLUMNS[1:]),
                      F.struct(F.col("_at").isNotNull(), F.col("_at"), F.col("reported_by"),
                               F.col("reason"), F.col("severity"), F.col("blocked_at")))
    return (ranked.groupBy("card_number")
            .agg(latest.alias("r"), F.count(F.lit(1)).alias("reports"))
            .select("card_number", "r.*", "reports"))


def current_merchants(registry: DataFrame) -> DataFrame:
    """The current version of every registered merchant from its change log.

    Kept: the row with the greatest ``updated_at``; ``versions`` counts the
    distinct rows of the merchant. No defaults are applied here.
    """
    distinct_rows = registry.select(*MERCHANT_COLUMNS).dropDuplicates()
    order = F.struct(F.col("updated_at"), F.col("name"), F.col("risk_score"), F.col("fraud_rate"),
                     F.col("verified"))
    latest = F.max_by(F.struct(*MERCHANT_COLUMNS[1:]), order)
    return (distinct_rows.groupBy("merchant_id")
            .agg(latest.alias("m"), F.count(F.lit(1)).alias("versions"))
            .select("merchant_id", "m.*", "versions"))


# What a version of an entry says: merchants fill the first four fields, listed cards the others.
VERSION_FIELDS = {"name": T.StringType(), "risk_score": T.DoubleType(), "fraud_rate": T.DoubleType(),
                  "verified": T.BooleanType(), "reason": T.StringType(), "severity": T.StringType(),
                  "reported_by": T.StringType(), "blocked_at": T.StringType()}
LOOKUP_VERSIONS = T.StructType([
    T.StructField("entry", T.StringType()), T.StructField("valid_from", T.TimestampType()),
    *[T.StructField(name, kind) for name, kind in VERSION_FIELDS.items()], T.StructField("lookup", T.StringType()),
])


def versions(changes: DataFrame, lookup: str, entry: str, valid_from: F.Column) -> DataFrame:
    """Rows of a change log in the form of the stored lookup table."""
    values = [(F.col(n) if n in changes.columns else F.lit(None)).cast(t).alias(n) for n, t in VERSION_FIELDS.items()]
    return changes.filter(F.col(entry).isNotNull()).select(
        F.col(entry).alias("entry"), valid_from.alias("valid_from"), *values, F.lit(lookup).alias("lookup"))


def merchant_versions(registry: DataFrame) -> DataFrame:
    return versions(registry, "merchants", "merchant_id", F.col("updated_at"))


def card_versions(reports: DataFrame) -> DataFrame:
    """Reports without a readable time have an unknown start, before all others."""
    return versions(reports, "blocklist", "card_number", parse_iso(F.col("blocked_at")))


def update_lookups(spark: SparkSession, table: str, *changes: DataFrame) -> None:
    """Add versions to the stored lookup table.

    Of rows of an entry with the same start, the greatest stays, so the result
    does not depend on order, repeats or runs. A lookup without changes is not
    rewritten.
    """
    create_table(spark, table, LOOKUP_VERSIONS, ["lookup"])
    new = reduce(DataFrame.unionByName, changes)
    changed = [row["lookup"] for row in new.select("lookup").distinct().collect()]
    merged = read_stored(spark, table).filter(F.col("lookup").isin(changed)).unionByName(new)
    kept = merged.groupBy("lookup", "entry", "valid_from").agg(F.max(F.struct(*VERSION_FIELDS)).alias("version"))
    columns = kept.select("entry", "valid_from", "version.*", "lookup")
    replace_partitions(columns.hint("rebalance", "lookup"), table, ["lookup"])


def list_cards(spark: SparkSession, table: str, cards: DataFrame) -> None:
    """Add cards (card_number, reason, severity, blocked_at) to the stored blocklist; listed ones stay as they are."""
    listed = read_stored(spark, table).filter("lookup = 'blocklist'").select(F.col("entry").alias("card_number"))
    new = cards.join(listed, "card_number", "left_anti")
    update_lookups(spark, table, versions(new, "blocklist", "card_number", F.col("blocked_at")))


def lookup_history(stored: DataFrame) -> DataFrame:
    """Every version with the time it was replaced at, null for the current one."""
    following = Window.partitionBy("lookup", "entry").orderBy(F.asc_nulls_first("valid_from"))
    return stored.withColumn("valid_to", F.lead("valid_from").over(following))


def current_entries(stored: DataFrame, lookup: str, key: str) -> DataFrame:
    """The newest version of every entry of one lookup."""
    newest = F.max_by(F.struct(*VERSION_FIELDS), F.struct(F.col("valid_from").isNotNull(), "valid_from"))
    entries = stored.filter(F.col("lookup") == lookup).groupBy(F.col("entry").alias(key)).agg(newest.alias("version"))
    return entries.select(key, "version.*")

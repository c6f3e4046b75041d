"""Screening and enrichment: blocklist check, merchant and country lookups,
risk score, risk level and card masking.

Every transaction row is kept (repeats too). Blocked rows are declined
without a score; the others carry the ``enrichment`` fields. The fact table
is never shuffled: lookups are broadcast when their size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.cards import mask_card
from cardwatch.functions.scoring import (
    DEFAULT_COUNTRY,
    UNKNOWN_MULTIPLIER,
    UNKNOWN_REGION,
    UNKNOWN_TIER,
    risk_level,
    risk_score,
)
from cardwatch.sources.dimensions import current_blocklist, current_entries, current_merchants

BLOCK_DECISION = "INSTANT_DECLINE"
DEFAULT_BLOCK_REASON = "UNKNOWN"
DEFAULT_BLOCK_SEVERITY = "HIGH"

# Columns of the enrichment result, after the raw transaction fields.
ENRICHMENT_COLUMNS = [
    "masked_card", "blocked", "block_reason", "block_severity", "decision", "risk_score",
    "risk_level", "country_risk_tier", "country_risk_multiplier", "region",
    "merchant_verified", "merchant_fraud_rate", "merchant_risk_score",
]

# The flat view of an enriched transaction.
ENRICHED_VIEW = [
    "transaction_id", "card_number", "masked_card", "event_time", "country", "amount",
    "blocked", "block_reason", "block_severity", "decision", "risk_score", "risk_level",
    "country_risk_tier", "country_risk_multiplier", "region", "merchant_verified",
    "merchant_fraud_rate", "merchant_risk_score",
]


@dataclass(frozen=True)
class Lookups:
    """The three lookup tables, one row per key.

    The planner decides from its size estimate whether a lookup is broadcast
    (it is built by aggregating its change log, so it is never larger than
    the log file): broadcasting below ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffling above it; adaptive execution re-checks the real size.
    """

    blocklist: DataFrame   # card_number, reason, severity, ...
    merchants: DataFrame   # merchant_id, risk_score, fraud_rate, verified, ...
    countries: DataFrame   # country, tier, risk_multiplier, region

    @classmethod
    def from_logs(cls, blocklist_reports: DataFrame, merchant_registry: DataFrame,
                  country_risk: DataFrame) -> "Lookups":
        """Build current lookups from the landed change logs."""
        return cls(current_blocklist(blocklist_reports), current_merchants(merchant_registry),
                   country_risk.select("country", "tier", "risk_multiplier", "region"))


    @classmethod
    def from_stored(cls, stored: DataFrame, country_risk: DataFrame) -> "Lookups":
        """The current entries of the stored lookup table.

        A stream that joins them sees, in each micro-batch, the table as it is when the batch starts.
        """
        return cls(current_entries(stored, "blocklist", "card_number"), current_entries(stored, "merchants", "merchant_id"),
                   country_risk.select("country", "tier", "risk_multiplier", "region"))


def blocklist_check(txns: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Mark rows whose card number equals a listed card exactly.

    Adds ``blocked`` and, for hits, ``block_reason`` / ``block_severity``
    (defaults 'UNKNOWN' / 'HIGH').
    """
    listed = blocklist.select(
        F.col("card_number").alias("_bl_card"),
        F.col("reason").alias("_bl_reason"),
        F.col("severity").alias("_bl_severity"),
        F.lit(True).alias("_bl_hit"),
    )
    joined = txns.join(listed, F.col("card_number") == F.col("_bl_card"), "left")
    hit = F.coalesce(F.col("_bl_hit"), F.lit(False))
    return (joined
            .withColumn("blocked", hit)
            .withColumn("block_reason", F.when(hit, F.coalesce("_bl_reason", F.lit(DEFAULT_BLOCK_REASON))))
            .withColumn("block_severity", F.when(hit, F.coalesce("_bl_severity", F.lit(DEFAULT_BLOCK_SEVERITY))))
            .drop("_bl_card", "_bl_reason", "_bl_severity", "_bl_hit"))


def merchant_lookup(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left lookup on merchant id; adds ``_m_found``, ``_m_rate``, ``_m_score``, ``_m_verified``."""
    reg = merchants.select(
        F.col("merchant_id").alias("_m_id"),
        F.col("fraud_rate").alias("_m_rate"),
        F.col("risk_score").alias("_m_score"),
        F.col("verified").alias("_m_verified"),
        F.lit(True).alias("_m_found"),
    )
    return (txns.join(reg, F.col("merchant_id") == F.col("_m_id"), "left")
            .withColumn("_m_found", F.coalesce("_m_found", F.lit(False)))
            .drop("_m_id"))


def country_lookup(txns: DataFrame, countries: DataFrame) -> DataFrame:
    """Left lookup on country ('US' when absent); adds ``_c_tier``, ``_c_mult``, ``_c_region``.

    A miss gives tier and region 'UNKNOWN' and multiplier 1.5. The country
    table holds one row per country of the world, so it is always broadcast.
    """
    cr = countries.select(
        F.col("country").alias("_c_country"),
        F.col("tier").alias("_c_tier"),
        F.col("risk_multiplier").alias("_c_mult"),
        F.col("region").alias("_c_region"),
    )
    key = F.coalesce(F.col("country"), F.lit(DEFAULT_COUNTRY))
    return (txns.join(F.broadcast(cr), key == F.col("_c_country"), "left")
            .withColumn("_c_found", F.col("_c_country").isNotNull())
            .drop("_c_country"))


def _score_fields(blocked: Column) -> dict[str, Column]:
    """Enrichment fields of non-blocked rows; all null on blocked rows.

    Reads ``_score`` (computed once in an earlier projection, so the
    timestamp parsing it needs is not repeated for the level).
    """
    found = F.col("_m_found")
    mult = F.when(F.col("_c_found"), F.col("_c_mult")).otherwise(F.lit(UNKNOWN_MULTIPLIER))
    score = F.col("_score")
    live = ~blocked

    def unless_blocked(c: Column) -> Column:
        return F.when(live, c)

    return {
        "decision": F.when(blocked, F.lit(BLOCK_DECISION)),
        "risk_score": unless_blocked(score),
        "risk_level": unless_blocked(risk_level(score)),
        "country_risk_tier": unless_blocked(F.when(F.col("_c_found"), F.col("_c_tier")).otherwise(F.lit(UNKNOWN_TIER))),
        "country_risk_multiplier": unless_blocked(mult),
        "region": unless_blocked(F.when(F.col("_c_found"), F.col("_c_region")).otherwise(F.lit(UNKNOWN_REGION))),
        "merchant_verified": unless_blocked(F.when(found, F.coalesce("_m_verified", F.lit(False))).otherwise(F.lit(True))),
        "merchant_fraud_rate": unless_blocked(F.when(found, F.coalesce("_m_rate", F.lit(0.0)))),
        "merchant_risk_score": unless_blocked(F.when(found, F.coalesce("_m_score", F.lit(0.0)))),
    }


def _with_score(looked_up: DataFrame) -> DataFrame:
    """Adds ``_score``, the risk score of every row (blocked rows discard it)."""
    mult = F.when(F.col("_c_found"), F.col("_c_mult")).otherwise(F.lit(UNKNOWN_MULTIPLIER))
    score = risk_score(F.col("_m_found"), F.col("_m_rate"), F.col("_m_verified"), mult,
                       F.col("amount"), F.col("channel"), F.col("timestamp"))
    return looked_up.withColumn("_score", score)


def enrich(txns: DataFrame, lookups: Lookups) -> DataFrame:
    """All raw columns of ``txns`` plus the enrichment columns.

    Works on batch and streaming inputs alike (lookups are static).
    """
    raw_cols = txns.columns
    screened = blocklist_check(txns, lookups.blocklist)
    merchants = merchant_lookup(screened, lookups.merchants)
    looked_up = _with_score(country_lookup(merchants, lookups.countries))
    fields = _score_fields(F.col("blocked"))
    return looked_up.select(
        *raw_cols,
        mask_card(F.col("card_number")).alias("masked_card"),
        "blocked", "block_reason", "block_severity",
        *[c.alias(name) for name, c in fields.items()],
    )


def split_blocked(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(enriched output, blocked output): two filters on the blocked flag."""
    return enriched.filter(~F.col("blocked")), enriched.filter(F.col("blocked"))


def detector_input(enriched: DataFrame) -> DataFrame:
    """Rows the detectors read: not blocked, card number and country present.

    An empty country is kept; it is a value, not an absence.
    """
    return enriched.filter(~F.col("blocked") & F.col("card_number").isNotNull() & F.col("country").isNotNull())


def enriched_view(enriched: DataFrame) -> DataFrame:
    """The flat enrichment record of each transaction."""
    return enriched.select(*ENRICHED_VIEW)

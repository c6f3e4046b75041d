"""Risk score, risk level and the labels derived for reports and storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.times import written_hour

# Thresholds of the additive risk score.
DEFAULT_FRAUD_RATE = 0.01      # a registered merchant without a fraud rate
UNVERIFIED_MERCHANT = 0.15
COUNTRY_WEIGHT = 0.2           # times (risk_multiplier - 1)
AMOUNT_TERMS = ((5000.0, 0.2), (2000.0, 0.1), (1000.0, 0.05))
ONLINE_CHANNEL = 0.05
NIGHT_HOURS = (1, 5)           # inclusive, hour as written in the timestamp
NIGHT_TERM = 0.05

# Country lookup misses.
UNKNOWN_TIER = "UNKNOWN"
UNKNOWN_REGION = "UNKNOWN"
UNKNOWN_MULTIPLIER = 1.5
DEFAULT_COUNTRY = "US"

# Amount buckets of stored transactions: (upper bound exclusive, label).
AMOUNT_BUCKETS = ((50.0, "MICRO_<50"), (200.0, "SMALL_50-200"), (1000.0, "MEDIUM_200-1K"),
                  (5000.0, "LARGE_1K-5K"))
TOP_AMOUNT_BUCKET = "XLARGE_>5K"


def risk_score(
    merchant_found: Column,
    fraud_rate: Column,
    verified: Column,
    risk_multiplier: Column,
    amount: Column,
    channel: Column,
    timestamp_text: Column,
) -> Column:
    """Additive score of five factors, rounded to 4 places, capped at 1.0.

    The terms are added in a fixed order so that the double result does not
    depend on how the expression is assembled. An unregistered merchant adds
    nothing; a registered one without a rate counts ``DEFAULT_FRAUD_RATE``; a
    registered one without a verified flag counts as verified.
    """
    rate_term = F.when(merchant_found, F.coalesce(fraud_rate, F.lit(DEFAULT_FRAUD_RATE)) * 10).otherwise(0.0)
    unverified_term = F.when(merchant_found & (verified == F.lit(False)), UNVERIFIED_MERCHANT).otherwise(0.0)
    country_term = (risk_multiplier - F.lit(1.0)) * F.lit(COUNTRY_WEIGHT)
    a = F.coalesce(amount, F.lit(0.0))
    chain = None
    for bound, term in AMOUNT_TERMS:
        chain = F.when(a > bound, term) if chain is None else chain.when(a > bound, term)
    amount_term = chain.otherwise(0.0)
    channel_term = F.when(channel == F.lit("ONLINE"), ONLINE_CHANNEL).otherwise(0.0)
    hour = written_hour(timestamp_text)
    night_term = F.when(hour.between(*NIGHT_HOURS), NIGHT_TERM).otherwise(0.0)
    total = F.lit(0.0) + rate_term + unverified_term + country_term + amount_term + channel_term + night_term
    return F.least(F.round(total, 4), F.lit(1.0))


def risk_level(score: Column) -> Column:
    """'HIGH' above 0.5, 'MEDIUM' above 0.2, else 'LOW'; null for a null score."""
    return (F.when(score > 0.5, "HIGH").when(score > 0.2, "MEDIUM")
            .when(score.isNotNull(), "LOW"))


def decision_status(blocked: Column, level: Column) -> Column:
    """'DECLINED' for blocked rows, 'FLAGGED' for high risk, else 'APPROVED'."""
    return (F.when(blocked, "DECLINED").when(level == F.lit("HIGH"), "FLAGGED")
            .otherwise("APPROVED"))


def amount_bucket(amount: Column) -> Column:
    """Stored amount bucket; lower bounds inclusive, a null amount counts as 0."""
    a = F.coalesce(amount, F.lit(0.0))
    chain = None
    for bound, label in AMOUNT_BUCKETS:
        chain = F.when(a < bound, label) if chain is None else chain.when(a < bound, label)
    return chain.otherwise(TOP_AMOUNT_BUCKET)


def is_international(country: Column, home_country: Column | None = None) -> Column:
    """Merchant country differs from the home country; both default to 'US'."""
    home = F.lit(DEFAULT_COUNTRY) if home_country is None else F.coalesce(home_country, F.lit(DEFAULT_COUNTRY))
    return F.coalesce(country, F.lit(DEFAULT_COUNTRY)) != home

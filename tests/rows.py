"""Small hand-built transaction rows for the boundary tests.

Every card number, merchant and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.schemas import CARD_BLOCKLIST, CARD_TXNS, COUNTRY_RISK, MERCHANT_REGISTRY

HOUR0 = 1_770_000_000_000 - (1_770_000_000_000 % 3_600_000)  # an exact hour, epoch ms
UTC = dt.timezone.utc


def txn(tid: str, card: str | None, seconds: float, country: str | None = "US", amount: float | None = 10.0,
        merchant: str | None = "M-1", channel: str | None = "POS", timestamp: str | None = None,
        city: str | None = "Town", received_delay_s: float = 0.0, base: int = HOUR0, **extra) -> dict:
    et = base + int(round(seconds * 1000))
    row = {f.name: None for f in CARD_TXNS.fields}
    row.update(transaction_id=tid, card_number=card, amount=amount, merchant_id=merchant, merchant_name="Shop",
               country=country, city=city, channel=channel, event_time=et,
               timestamp=timestamp if timestamp is not None else
               dt.datetime.fromtimestamp(et / 1000, UTC).isoformat(timespec="microseconds"),
               received_at=dt.datetime.fromtimestamp(et / 1000 + received_delay_s, UTC), risk_flag="NORMAL",
               latitude=10.0, longitude=20.0)
    row.update(extra)
    return row


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in CARD_TXNS.fields) for r in rows], CARD_TXNS)


# Lookups of the worked cases: merchants with (risk_score, fraud_rate, verified), countries with multipliers.
MERCHANTS = [
    ("MERCH-001", "Shop One", 0.10, 0.002, True),
    ("MERCH-011", "Cash Point", 0.30, 0.02, True),
    ("MERCH-012", "Gadgets", 0.40, 0.03, False),
    ("MERCH-013", "Jewels", 0.35, 0.025, False),
    ("MERCH-014", "Gold", 0.25, 0.015, True),
    ("M-1", "Shop", 0.0, 0.0, True),
]
COUNTRIES = [
    ("US", "LOW", 1.0, "NORTH_AMERICA", "UTC-5"), ("JP", "LOW", 1.0, "ASIA_PACIFIC", "UTC+9"),
    ("AE", "MEDIUM", 1.3, "MIDDLE_EAST", "UTC+4"), ("BR", "MEDIUM", 1.5, "SOUTH_AMERICA", "UTC-3"),
    ("RU", "HIGH", 2.0, "EUROPE", "UTC+3"), ("NG", "HIGH", 2.5, "AFRICA", "UTC+1"),
]


def lookups_frames(spark: SparkSession, blocked: list[tuple] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    reg = spark.createDataFrame(
        [(m, n, r, f, v, dt.datetime(2025, 1, 1, tzinfo=UTC)) for m, n, r, f, v in MERCHANTS], MERCHANT_REGISTRY)
    cr = spark.createDataFrame(COUNTRIES, COUNTRY_RISK)
    bl = spark.createDataFrame(list(blocked) or [("0000", None, None, None, None)], CARD_BLOCKLIST)
    return bl, reg, cr

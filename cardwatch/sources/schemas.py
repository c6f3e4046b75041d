"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Fields of a raw transaction message, in message order.
TRANSACTION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("transaction_id", S), ("card_number", S), ("card_holder", S), ("card_type", S),
    ("amount", D), ("currency", S), ("merchant_id", S), ("merchant_name", S),
    ("merchant_category", S), ("mcc", S), ("country", S), ("city", S),
    ("latitude", D), ("longitude", D), ("transaction_type", S), ("channel", S),
    ("risk_flag", S), ("timestamp", S), ("event_time", L),
)

TRANSACTION = _struct(*TRANSACTION_FIELDS)
CARD_TXNS = _struct(*TRANSACTION_FIELDS, ("received_at", TS))

TXN_MESSAGES = _struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("msg_key", S),
    ("msg_value", S), ("broker_time", TS),
)

MERCHANT_REGISTRY = _struct(
    ("merchant_id", S), ("name", S), ("risk_score", D), ("fraud_rate", D),
    ("verified", B), ("updated_at", TS),
)

CARD_ACCOUNTS = _struct(
    ("card_number", S), ("card_holder", S), ("home_country", S), ("card_type", S), ("opened_on", DT),
)

CARD_BLOCKLIST = _struct(
    ("card_number", S), ("reason", S), ("severity", S), ("reported_by", S), ("blocked_at", S),
)

COUNTRY_RISK = _struct(
    ("country", S), ("tier", S), ("risk_multiplier", D), ("region", S), ("time_zone", S),
)

# One wide, nullable alert record; each alert type fills its own fields.
ALERT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("alert_type", S), ("severity", S), ("card_number", S), ("recommended_action", S),
    ("detected_at", L),
    ("transaction_count", I), ("window_seconds", I), ("threshold", I), ("total_amount", D),
    ("unique_merchants", L), ("window_start", L), ("window_end", L),
    ("first_country", S), ("first_city", S), ("first_time", S), ("first_amount", D),
    ("second_country", S), ("second_city", S), ("second_time", S), ("second_amount", D),
    ("time_between_ms", L), ("reason", S),
    ("transaction_amount", D), ("rolling_average", D), ("anomaly_factor", D),
    ("threshold_factor", D), ("merchant", S), ("country", S), ("transactions_in_window", I),
)
ALERT_FEED = _struct(*ALERT_FIELDS)

RUNTIME_SAMPLES = _struct(("metric", S), ("job", S), ("instance", S), ("ts", TS), ("value", D))

TABLES: dict[str, T.StructType] = {
    "card_txns": CARD_TXNS,
    "txn_messages": TXN_MESSAGES,
    "merchant_registry": MERCHANT_REGISTRY,
    "card_accounts": CARD_ACCOUNTS,
    "card_blocklist": CARD_BLOCKLIST,
    "country_risk": COUNTRY_RISK,
    "alert_feed": ALERT_FEED,
    "runtime_samples": RUNTIME_SAMPLES,
}

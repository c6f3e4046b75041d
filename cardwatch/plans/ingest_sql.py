"""Check SQL (DuckDB dialect), written independently of the Spark plans, for the ingest jobs."""

from cardwatch.plans.detection_sql import (
    CURRENT_BLOCKLIST_SQL,
    CURRENT_MERCHANTS_SQL,
    COUNTRY_WINDOW_STATS_SQL,
    ENRICHED_SQL,
    detect_fraud_alerts_sql,
    detector_rows_sql,
    enriched_sql,
    parse_iso_sql,
)
from cardwatch.sources.schemas import TRANSACTION_FIELDS

_NUMERIC = ("amount", "latitude", "longitude", "event_time")
_V = "regexp_replace(msg_value, '^\\s+|\\s+$', '', 'g')"


def _kind(field: str) -> str:
    return f"json_type(v, '$.\"{field}\"')"


def _ok(field: str) -> str:
    k = _kind(field)
    if field in _NUMERIC:
        good = f"{k} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
        if field == "event_time":
            good += f" AND ({k} <> 'DOUBLE' OR CAST(json_extract(v, '$.\"{field}\"') AS DOUBLE) = floor(CAST(json_extract(v, '$.\"{field}\"') AS DOUBLE)))"
        return f"({k} IS NULL OR ({good}))"
    return f"({k} IS NULL OR {k} IN ('VARCHAR', 'NULL'))"


def _value(field: str, dtype: str) -> str:
    path = f"'$.\"{field}\"'"
    if dtype == "string":
        return f"json_extract_string(v, {path})"
    if dtype == "bigint":
        return f"CAST(CAST(json_extract(v, {path}) AS DOUBLE) AS BIGINT)"
    return f"CAST(json_extract(v, {path}) AS DOUBLE)"


_FIELDS = [(n, t.simpleString()) for n, t in TRANSACTION_FIELDS]
_ACCEPT = " AND ".join(_ok(n) for n, _ in _FIELDS)

PARSED_MESSAGES_SQL = f"""
WITH m AS (SELECT *, CASE WHEN json_valid({_V}) THEN CAST({_V} AS JSON) END AS v FROM txn_messages),
a AS (SELECT *, coalesce(json_type(v) = 'OBJECT' AND {_ACCEPT}, false) AS accepted FROM m)
SELECT kafka_partition, kafka_offset, accepted,
       {", ".join(f"CASE WHEN accepted THEN {_value(n, t)} END AS {n}" for n, t in _FIELDS)}
FROM a
"""

PARSE_TRANSACTION_MESSAGES_SQL = PARSED_MESSAGES_SQL

_ACCEPTED = f"(SELECT * EXCLUDE (kafka_partition, kafka_offset, accepted), NULL::TIMESTAMPTZ AS received_at FROM ({PARSED_MESSAGES_SQL}) WHERE accepted)"

ALERTS_FROM_RAW_MESSAGES_SQL = detect_fraud_alerts_sql(detector_rows_sql(enriched_sql(_ACCEPTED)))


def _text(field: str) -> str:
    k = _kind(field)
    return (f"CASE WHEN {k} = 'VARCHAR' THEN json_extract_string(v, '$.\"{field}\"') "
            f"WHEN {k} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(v, '$.\"{field}\"') END")


def _number(field: str, whole: bool) -> str:
    k = _kind(field)
    s = f"json_extract_string(v, '$.\"{field}\"')"
    d = (f"(CASE WHEN {k} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.\"{field}\"') AS DOUBLE) "
         f"WHEN {k} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({s} AS DOUBLE) END)")
    if whole:
        return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END"
    return d


CONFORM_MESSAGE_FIELDS_SQL = f"""
WITH m AS (SELECT *, CASE WHEN json_valid({_V}) THEN CAST({_V} AS JSON) END AS v FROM txn_messages
           WHERE msg_value IS NOT NULL)
SELECT kafka_partition, kafka_offset, {_text('transaction_id')} AS transaction_id, {_text('card_number')} AS card_number,
       {_number('amount', False)} AS amount, {_text('country')} AS country, {_number('event_time', True)} AS event_time,
       {_text('timestamp')} AS timestamp
FROM m WHERE json_type(v) = 'OBJECT'
"""

CURRENT_MERCHANTS_SQL = CURRENT_MERCHANTS_SQL
CURRENT_BLOCKLIST_SQL = CURRENT_BLOCKLIST_SQL

READ_TAGGED_SOURCES_SQL = f"""
SELECT CASE WHEN blocked THEN 'blocked' ELSE 'enriched' END AS kind, event_time AS record_time,
       masked_card AS card_number, country FROM ({ENRICHED_SQL})
UNION ALL
SELECT 'fraud_alert', detected_at, card_number, CASE WHEN alert_type = 'GEO_HOPPING' THEN first_country ELSE country END
FROM alert_feed
UNION ALL
SELECT 'aggregate', window_start, NULL, country FROM ({COUNTRY_WINDOW_STATS_SQL})
"""

LOOKUP_HISTORY_SQL = f"""
WITH changes AS (
  SELECT 'merchants' AS lookup, merchant_id AS entry, updated_at AT TIME ZONE 'UTC' AS valid_from, fraud_rate, risk_score,
         verified, NULL AS reason, NULL AS severity,
         row_number() OVER (PARTITION BY merchant_id, updated_at ORDER BY name DESC NULLS LAST, risk_score DESC NULLS LAST,
                            fraud_rate DESC NULLS LAST, verified DESC NULLS LAST) AS place
  FROM merchant_registry
  UNION ALL
  SELECT 'blocklist', card_number, start, NULL, NULL, NULL, reason, severity,
         row_number() OVER (PARTITION BY card_number, start ORDER BY reason DESC NULLS LAST, severity DESC NULLS LAST,
                            reported_by DESC NULLS LAST, blocked_at DESC NULLS LAST)
  FROM (SELECT *, {parse_iso_sql('blocked_at')} AS start FROM card_blocklist))
SELECT lookup, entry, valid_from, lead(valid_from) OVER (PARTITION BY lookup, entry ORDER BY valid_from NULLS FIRST) AS valid_to,
       fraud_rate, risk_score, verified, reason, severity
FROM changes WHERE place = 1
"""

"""Check SQL (DuckDB dialect), written independently of the Spark plans, for the storage jobs."""

from cardwatch.plans.detection_sql import ENRICHED_SQL, COUNTRY_WINDOW_STATS_SQL, parse_iso_sql
from cardwatch.sources.schemas import ALERT_FIELDS

STORED_TRANSACTIONS_SQL = f"""
WITH e AS ({ENRICHED_SQL}), p AS (SELECT *, {parse_iso_sql('timestamp')} AS ts FROM e)
SELECT transaction_id,
       CASE WHEN blocked THEN 'blocked' ELSE 'enriched' END AS kind,
       CASE WHEN length(card_number) > 10
            THEN left(card_number, 6) || repeat('X', length(card_number) - 10) || right(card_number, 4)
            ELSE card_number END AS card_number,
       masked_card, event_time, ts AS event_ts,
       coalesce(CAST(epoch_ms(epoch_ms(ts) - (epoch_ms(ts) % 86400000)) AS DATE),
                CAST(epoch_ms(event_time - (event_time % 86400000)) AS DATE)) AS date,
       amount, country, city,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN {{'lat': latitude, 'lon': longitude}} END AS location,
       coalesce(country, 'US') <> 'US' AS is_international,
       CASE WHEN coalesce(amount, 0) < 50 THEN 'MICRO_<50' WHEN coalesce(amount, 0) < 200 THEN 'SMALL_50-200'
            WHEN coalesce(amount, 0) < 1000 THEN 'MEDIUM_200-1K' WHEN coalesce(amount, 0) < 5000 THEN 'LARGE_1K-5K'
            ELSE 'XLARGE_>5K' END AS amount_bucket,
       CAST((epoch_ms(ts) % 86400000) // 3600000 AS INTEGER) AS hour_of_day,
       blocked, risk_score, risk_level
FROM p
"""

STORE_TRANSACTIONS_SQL = STORED_TRANSACTIONS_SQL

_ALERT_COLS = [n for n, _ in ALERT_FIELDS]
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _ALERT_COLS)

# One row per document id; among rows sharing it the greatest (by all columns) is kept.
STORED_ALERTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT CAST(detected_at AS VARCHAR) || '-' || alert_type AS doc_id, *,
         'OPEN' AS alert_status, false AS investigated,
         CAST(epoch_ms(detected_at - (detected_at % 86400000)) AS DATE) AS date,
         row_number() OVER (PARTITION BY CAST(detected_at AS VARCHAR) || '-' || alert_type ORDER BY {_ORDER}) AS rn
  FROM alert_feed) WHERE rn = 1
"""

STORE_ALERTS_SQL = f"""
SELECT doc_id, alert_type, detected_at, severity, card_number, recommended_action, alert_status, investigated, date
FROM ({STORED_ALERTS_SQL})
"""

STORE_COUNTRY_AGGREGATES_SQL = f"""
SELECT *, CAST(epoch_ms(window_start - (window_start % 86400000)) AS DATE) AS date FROM ({COUNTRY_WINDOW_STATS_SQL})
"""

DAILY_TABLE_COUNTS_SQL = f"""
SELECT kind AS "table", date, count(*) AS rows FROM ({STORED_TRANSACTIONS_SQL}) GROUP BY ALL
UNION ALL SELECT 'fraud_alert', date, count(*) FROM ({STORED_ALERTS_SQL}) GROUP BY ALL
UNION ALL SELECT 'aggregate', date, count(*) FROM ({STORE_COUNTRY_AGGREGATES_SQL}) GROUP BY ALL
"""

READ_TIME_RANGE_SQL = f"""
SELECT transaction_id, kind, card_number, event_ts, date, amount, risk_level FROM ({STORED_TRANSACTIONS_SQL})
WHERE kind IN ('enriched', 'blocked')
  AND event_ts >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-02-12 00:00:00+00'
"""

RETENTION_TIERS_SQL = f"""
SELECT kind, date, CAST(DATE '2026-03-08' - date AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-03-08' - date < 7 THEN 'hot' WHEN DATE '2026-03-08' - date < 30 THEN 'warm'
            ELSE 'expired' END AS tier,
       count(*) AS rows
FROM ({STORED_TRANSACTIONS_SQL}) GROUP BY kind, date
"""

COMPACT_WARM_DAYS_SQL = f"""
SELECT kind, date, rows AS rows_before, rows AS rows_after, tier = 'warm' AS compacted FROM ({RETENTION_TIERS_SQL})
"""

UNMASKED_CARD_SCAN_SQL = f"""
WITH s AS ({STORED_TRANSACTIONS_SQL})
SELECT * FROM (VALUES
  ('transaction_id', (SELECT count(*) FROM s WHERE regexp_matches(transaction_id, '[0-9]{{13,}}'))),
  ('kind', (SELECT count(*) FROM s WHERE regexp_matches(kind, '[0-9]{{13,}}'))),
  ('card_number', (SELECT count(*) FROM s WHERE regexp_matches(card_number, '[0-9]{{13,}}'))),
  ('masked_card', (SELECT count(*) FROM s WHERE regexp_matches(masked_card, '[0-9]{{13,}}'))),
  ('country', (SELECT count(*) FROM s WHERE regexp_matches(country, '[0-9]{{13,}}'))),
  ('city', (SELECT count(*) FROM s WHERE regexp_matches(city, '[0-9]{{13,}}'))),
  ('amount_bucket', (SELECT count(*) FROM s WHERE regexp_matches(amount_bucket, '[0-9]{{13,}}'))),
  ('risk_level', (SELECT count(*) FROM s WHERE regexp_matches(risk_level, '[0-9]{{13,}}')))
) t("column", values_with_pan)
"""

"""Check SQL (DuckDB dialect), written independently of the Spark plans, for the reporting, search, quality and
investigation jobs."""

from cardwatch.plans.detection_sql import (
    DETECT_FRAUD_ALERTS_SQL,
    DETECTOR_ROWS_SQL,
    ENRICHED_SQL,
    CURRENT_BLOCKLIST_SQL,
    CURRENT_MERCHANTS_SQL,
    mask_sql,
    parse_iso_sql,
)
from cardwatch.plans.storage_sql import STORED_ALERTS_SQL, STORED_TRANSACTIONS_SQL

E = f"({ENRICHED_SQL})"

VOLUME_PER_MINUTE_SQL = f"""
SELECT timezone('UTC', epoch_ms(event_time - (event_time % 60000))) AS bucket_start, count(*) AS transactions FROM {E} GROUP BY 1
"""

RISK_LEVEL_DISTRIBUTION_SQL = f"""
SELECT risk_level, count(*) AS transactions, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {E} WHERE NOT blocked GROUP BY 1
"""

VOLUME_BY_COUNTRY_SQL = f"SELECT country, count(*) AS transactions FROM {E} GROUP BY 1"

THROUGHPUT_SUMMARY_SQL = f"""
SELECT count(*) AS processed, count(*) FILTER (WHERE blocked) AS blocked,
       100.0 * count(*) FILTER (WHERE blocked) / count(*) AS blocked_pct,
       min(event_time) AS first_event, max(event_time) AS last_event,
       CASE WHEN max(event_time) <> min(event_time)
            THEN count(*) / ((max(event_time) - min(event_time)) / 1000.0) END AS rate_per_second
FROM {E}
"""

DECISION_STATUS_COUNTS_SQL = f"""
SELECT CASE WHEN blocked THEN 'DECLINED' WHEN risk_level = 'HIGH' THEN 'FLAGGED' ELSE 'APPROVED' END AS status,
       count(*) AS transactions
FROM {E} WHERE event_time >= 1772928000000 - 300000 AND event_time < 1772928000000 GROUP BY 1
"""

CHANNEL_SHARE_SQL = f"""
SELECT channel, count(*) AS transactions, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM {E} GROUP BY 1
"""

BLOCKLIST_SUMMARY_SQL = f"""
WITH e AS {E},
listed AS (SELECT coalesce(reason, 'UNKNOWN') AS reason, count(*) AS listed_cards FROM ({CURRENT_BLOCKLIST_SQL}) GROUP BY 1),
hits AS (SELECT block_reason AS reason, count(*) AS hits FROM e WHERE blocked GROUP BY 1),
reasons AS (SELECT reason FROM listed UNION SELECT reason FROM hits)
SELECT r.reason, coalesce(l.listed_cards, 0) AS listed_cards, coalesce(h.hits, 0) AS hits,
       (SELECT count(*) FROM e) AS lookups
FROM reasons r LEFT JOIN listed l USING (reason) LEFT JOIN hits h USING (reason)
"""

DIMENSION_WINDOW_STATS_SQL = f"""
WITH e AS (SELECT *, CAST(round(coalesce(amount, 0) * 100) AS BIGINT) AS cents,
                  event_time - (event_time % 300000) AS ws FROM {E}),
d AS (
  SELECT 'country' AS dimension, country AS value, ws, cents, blocked FROM e
  UNION ALL SELECT 'merchant_category', merchant_category, ws, cents, blocked FROM e
  UNION ALL SELECT 'card_type', card_type, ws, cents, blocked FROM e)
SELECT dimension, value, CAST(ws AS BIGINT) AS window_start, count(*) AS transactions,
       floor(sum(cents) / 100.0 / count(*) * 100 + 0.5) / 100 AS average_amount,
       count(*) FILTER (WHERE blocked) AS declined,
       count(*) FILTER (WHERE blocked) / count(*) AS decline_rate
FROM d GROUP BY dimension, value, ws
"""

AMOUNT_HISTOGRAM_SQL = f"""
SELECT CAST(floor(amount / 100) * 100 AS DOUBLE) AS bucket_low, count(*) AS transactions
FROM {E} WHERE NOT blocked AND amount IS NOT NULL GROUP BY 1
"""

RISK_SCORE_PERCENTILES_SQL = f"""
WITH r AS (SELECT risk_score, row_number() OVER (ORDER BY risk_score) AS rn, count(*) OVER () AS n
           FROM {E} WHERE NOT blocked AND risk_score IS NOT NULL),
p AS (SELECT CAST(p AS DOUBLE) AS p FROM (VALUES (0.5), (0.9), (0.99)) t(p))
SELECT p.p AS p, r.risk_score AS value, r.n AS n FROM p JOIN r ON r.rn = CAST(ceil(p.p * r.n) AS BIGINT)
"""

GEO_HEATMAP_SQL = f"""
SELECT CAST(floor(latitude) AS BIGINT) AS lat_cell, CAST(floor(longitude) AS BIGINT) AS lon_cell,
       count(*) AS transactions
FROM {E} WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

TOP_COUNTRIES_SHARE_SQL = f"""
WITH c AS (SELECT country, count(*) AS n FROM {E} GROUP BY 1),
r AS (SELECT *, CASE WHEN country IS NOT NULL THEN row_number() OVER (ORDER BY country IS NULL, n DESC, country) END AS rk FROM c),
g AS (SELECT CASE WHEN rk <= 5 THEN country ELSE 'Other' END AS country,
             CAST(CASE WHEN rk <= 5 THEN rk ELSE 6 END AS INTEGER) AS rank, sum(n) AS transactions
      FROM r GROUP BY 1, 2)
SELECT country, rank, CAST(transactions AS BIGINT) AS transactions,
       100.0 * transactions / sum(transactions) OVER () AS pct FROM g
"""

RECENT_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, transaction_id DESC, received_at DESC NULLS LAST,
              masked_card DESC NULLS LAST, amount DESC NULLS LAST, country DESC NULLS LAST) AS INTEGER) AS position,
       transaction_id, event_time, masked_card, amount, country, risk_level,
       CASE WHEN blocked THEN 'DECLINED' WHEN risk_level = 'HIGH' THEN 'FLAGGED' ELSE 'APPROVED' END AS status
FROM {E}
ORDER BY event_time DESC, transaction_id DESC, received_at DESC NULLS LAST, masked_card DESC NULLS LAST,
         amount DESC NULLS LAST, country DESC NULLS LAST
LIMIT 50
"""

RECENT_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, doc_id DESC) AS INTEGER) AS position, doc_id, alert_type,
       detected_at
FROM ({STORED_ALERTS_SQL}) ORDER BY detected_at DESC, doc_id DESC LIMIT 20
"""

ALERT_TYPE_COUNTS_SQL = f"""
SELECT alert_type, count(*) AS alerts FROM ({STORED_ALERTS_SQL}) GROUP BY 1
UNION ALL SELECT NULL, count(*) FROM ({STORED_ALERTS_SQL})
"""

S = f"({STORED_TRANSACTIONS_SQL})"

HOUR_OF_DAY_DISTRIBUTION_SQL = f"""
SELECT hour_of_day, count(*) AS transactions, count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk,
       100.0 * count(*) FILTER (WHERE risk_level = 'HIGH') / count(*) AS high_risk_pct
FROM {S} WHERE hour_of_day IS NOT NULL GROUP BY 1
"""

AMOUNT_BUCKET_DISTRIBUTION_SQL = f"""
SELECT amount_bucket, count(*) AS transactions,
       coalesce(sum(CAST(round(amount * 100) AS BIGINT)), 0) / 100.0 AS total_amount,
       count(*) FILTER (WHERE kind = 'blocked') AS blocked
FROM {S} GROUP BY 1
"""

SEARCH_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_ts DESC, transaction_id DESC, card_number DESC NULLS LAST,
              amount DESC NULLS LAST) AS INTEGER) AS position,
       transaction_id, event_ts, card_number, amount, country, risk_level
FROM {S}
WHERE country = 'US' AND risk_level = 'HIGH' AND amount BETWEEN 1000 AND 5000
  AND event_ts >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-02-22 00:00:00+00'
ORDER BY event_ts DESC, transaction_id DESC, card_number DESC NULLS LAST, amount DESC NULLS LAST
LIMIT 100
"""

TRANSACTIONS_WITHIN_RADIUS_SQL = f"""
WITH d AS (
  SELECT transaction_id, kind,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(location.lat) - radians(34.05)) / 2), 2)
           + cos(radians(34.05)) * cos(radians(location.lat))
             * pow(sin((radians(location.lon) - radians(120.61)) / 2), 2)))) AS distance_km
  FROM {S} WHERE location IS NOT NULL)
SELECT * FROM d WHERE distance_km <= 50
"""


def _tokens(col: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({col}), '[^\\p{{L}}\\p{{N}}]+'), lambda x: x <> '')"


MERCHANT_TEXT_SEARCH_SQL = f"""
SELECT transaction_id, merchant_name, list_sort(list_intersect(['electronics', 'jewels'], {_tokens('merchant_name')})) AS matched
FROM card_txns
WHERE merchant_name IS NOT NULL AND len(list_intersect(['electronics', 'jewels'], {_tokens('merchant_name')})) > 0
"""

CITY_TEXT_SEARCH_SQL = f"""
SELECT transaction_id, city FROM card_txns
WHERE city IS NOT NULL AND len(list_intersect(['ralvo', 'iłhdri'], {_tokens('city')})) > 0
"""

INTERNATIONAL_SHARE_SQL = """
SELECT coalesce(a.home_country, 'US') AS home_country, count(*) AS transactions,
       count(*) FILTER (WHERE coalesce(t.country, 'US') <> coalesce(a.home_country, 'US')) AS international,
       100.0 * count(*) FILTER (WHERE coalesce(t.country, 'US') <> coalesce(a.home_country, 'US')) / count(*) AS pct
FROM card_txns t JOIN card_accounts a ON t.card_number = a.card_number GROUP BY 1
"""

CARD_RISK_PROFILE_SQL = f"""
SELECT any_value(masked_card) AS masked_card, count(*) AS transactions,
       count(*) FILTER (WHERE blocked) AS blocked_attempts,
       sum(CAST(round(coalesce(amount, 0) * 100) AS BIGINT)) / 100.0 AS total_amount,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk, max(risk_score) AS max_risk_score,
       min(event_time) AS first_event, max(event_time) AS last_event, count(DISTINCT country) AS countries
FROM {E} WHERE card_number IS NOT NULL GROUP BY card_number
"""

MERCHANT_RISK_REPORT_SQL = f"""
WITH g AS (
  SELECT merchant_id, count(*) AS transactions,
         sum(CAST(round(coalesce(amount, 0) * 100) AS BIGINT)) / 100.0 AS total_amount,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk, count(*) FILTER (WHERE blocked) AS blocked,
         avg(risk_score) FILTER (WHERE NOT blocked) AS avg_risk_score
  FROM {E} WHERE merchant_id IS NOT NULL GROUP BY 1)
SELECT g.*, m.merchant_id IS NOT NULL AS registered, m.fraud_rate, m.verified
FROM g LEFT JOIN ({CURRENT_MERCHANTS_SQL}) m USING (merchant_id)
"""

DAILY_FRAUD_SUMMARY_SQL = f"""
WITH t AS (
  SELECT CAST(epoch_ms(event_time - (event_time % 86400000)) AS DATE) AS day, count(*) AS transactions,
         count(*) FILTER (WHERE blocked) AS blocked, count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk,
         sum(CAST(round(coalesce(amount, 0) * 100) AS BIGINT)) AS cents
  FROM {E} GROUP BY 1),
a AS (
  SELECT CAST(epoch_ms(alert_time - (alert_time % 86400000)) AS DATE) AS day,
         count(*) FILTER (WHERE alert_type = 'VELOCITY_ATTACK') AS velocity_alerts,
         count(*) FILTER (WHERE alert_type = 'GEO_HOPPING') AS geo_hop_alerts,
         count(*) FILTER (WHERE alert_type = 'AMOUNT_ANOMALY') AS anomaly_alerts
  FROM ({DETECT_FRAUD_ALERTS_SQL}) GROUP BY 1)
SELECT day, coalesce(transactions, 0) AS transactions, coalesce(blocked, 0) AS blocked,
       coalesce(high_risk, 0) AS high_risk, coalesce(cents, 0) / 100.0 AS total_amount,
       coalesce(velocity_alerts, 0) AS velocity_alerts, coalesce(geo_hop_alerts, 0) AS geo_hop_alerts,
       coalesce(anomaly_alerts, 0) AS anomaly_alerts
FROM t FULL OUTER JOIN a USING (day)
"""

CARD_DAILY_SPEND_SQL = f"""
SELECT {mask_sql('card_number')} AS card_number, CAST(epoch_ms(event_time - (event_time % 86400000)) AS DATE) AS day,
       count(*) AS transactions, sum(CAST(round(coalesce(amount, 0) * 100) AS BIGINT)) / 100.0 AS total_amount,
       max(coalesce(amount, 0)) AS max_amount
FROM card_txns WHERE card_number IS NOT NULL GROUP BY card_number, 2
"""

_CHECK_COLUMNS = ["transaction_id", "card_number", "card_holder", "card_type", "amount", "currency", "merchant_id",
                  "merchant_name", "merchant_category", "mcc", "country", "city", "latitude", "longitude",
                  "transaction_type", "channel", "risk_flag", "timestamp", "event_time", "received_at"]
_TIE_BREAK = ", ".join(f"{c} NULLS FIRST" for c in _CHECK_COLUMNS if c not in ("transaction_id", "received_at"))

DEDUPE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, card_number, amount, event_time, received_at, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies,
         row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, {_TIE_BREAK}) AS rn
  FROM card_txns) WHERE rn = 1
"""

LATE_ARRIVALS_SQL = """
WITH p AS (
  SELECT *, max(event_time) OVER (ORDER BY epoch_us(received_at)
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM card_txns)
SELECT transaction_id, event_time, received_at, CAST(prior_max - event_time AS BIGINT) AS behind_ms,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
FROM p WHERE event_time < prior_max - 5000
"""

_NULL_CHECKS = "\n".join(f"  UNION ALL SELECT 'null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM card_txns"
                         for c in _CHECK_COLUMNS)

INGEST_QUALITY_REPORT_SQL = f"""
SELECT 'empty_country' AS "check", count(*) FILTER (WHERE country = '') AS rows FROM card_txns
{_NULL_CHECKS}
  UNION ALL SELECT 'card_not_16_digits', count(*) FILTER (WHERE card_number IS NOT NULL AND NOT regexp_full_match(card_number, '[0-9]{{16}}')) FROM card_txns
  UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE timestamp IS NOT NULL AND {parse_iso_sql('timestamp')} IS NULL) FROM card_txns
  UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE amount < 0) FROM card_txns
  UNION ALL SELECT 'unregistered_merchant', count(*) FILTER (WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchant_registry)) FROM card_txns
  UNION ALL SELECT 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM card_txns GROUP BY transaction_id HAVING count(*) > 1)
"""

D = f"({DETECTOR_ROWS_SQL})"

VELOCITY_ALERT_TRANSACTIONS_SQL = f"""
WITH d AS {D}, w AS (
  SELECT card_number, event_time - (event_time % 60000) AS ws, count(*) AS n FROM d GROUP BY 1, 2 HAVING count(*) > 5)
SELECT d.masked_card AS card_number, CAST(w.ws AS BIGINT) AS window_start, CAST(w.n AS INTEGER) AS transaction_count,
       d.transaction_id, d.event_time, d.amount, d.merchant_id
FROM d JOIN w ON d.card_number = w.card_number AND d.event_time - (d.event_time % 60000) = w.ws
"""

VELOCITY_THRESHOLD_SWEEP_SQL = f"""
WITH d AS {D}, w AS (SELECT card_number, event_time - (event_time % 60000) AS ws, count(*) AS n FROM d GROUP BY 1, 2),
t AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(2, 13))
SELECT t.threshold, count(w.n) AS alerts, count(w.n) FILTER (WHERE w.n > 10) AS critical,
       count(DISTINCT w.card_number) AS cards
FROM t JOIN w ON w.n > t.threshold GROUP BY t.threshold
"""

RULE_BACKTEST_SQL = f"""
WITH d AS {D},
vel AS (SELECT DISTINCT transaction_id FROM ({VELOCITY_ALERT_TRANSACTIONS_SQL})),
p AS (SELECT *, lag(transaction_id) OVER w AS p_id, lag(event_time) OVER w AS p_et, lag(country) OVER w AS p_country
      FROM d WINDOW w AS (PARTITION BY card_number ORDER BY event_time, transaction_id, received_at NULLS FIRST,
                      masked_card NULLS FIRST, country NULLS FIRST, city NULLS FIRST, timestamp NULLS FIRST,
                      amount NULLS FIRST)),
hop AS (SELECT * FROM p WHERE p_et IS NOT NULL AND event_time - p_et < 600000 AND p_country <> '' AND country <> ''
        AND p_country <> country),
geo AS (SELECT DISTINCT id AS transaction_id FROM (SELECT p_id AS id FROM hop UNION ALL SELECT transaction_id FROM hop)),
cand AS (SELECT d.*, (event_time // 300000) * 300000 - i * 300000 AS ws FROM d, range(0, 12) r(i) WHERE coalesce(amount, 0) > 500),
st AS (SELECT c.card_number, c.ws, count(*) AS n, sum(x.cents) / 100.0 / count(*) AS avg
       FROM (SELECT DISTINCT card_number, ws FROM cand) c
       JOIN d x ON x.card_number = c.card_number AND x.event_time >= c.ws AND x.event_time < c.ws + 3600000 GROUP BY ALL),
ano AS (SELECT DISTINCT transaction_id FROM cand JOIN st USING (card_number, ws)
        WHERE n >= 2 AND coalesce(amount, 0) > 3 * avg),
lab AS (SELECT DISTINCT transaction_id, risk_flag FROM d),
r AS (
  SELECT 'velocity' AS rule, (SELECT count(*) FROM vel) AS detected,
         (SELECT count(DISTINCT transaction_id) FROM lab WHERE risk_flag = 'SUSPICIOUS_VELOCITY') AS labelled,
         (SELECT count(*) FROM vel WHERE transaction_id IN (SELECT transaction_id FROM lab WHERE risk_flag = 'SUSPICIOUS_VELOCITY')) AS "both"
  UNION ALL
  SELECT 'geo_hop', (SELECT count(*) FROM geo),
         (SELECT count(DISTINCT transaction_id) FROM lab WHERE risk_flag = 'SUSPICIOUS_GEO_HOP'),
         (SELECT count(*) FROM geo WHERE transaction_id IN (SELECT transaction_id FROM lab WHERE risk_flag = 'SUSPICIOUS_GEO_HOP'))
  UNION ALL
  SELECT 'amount_anomaly', (SELECT count(*) FROM ano),
         (SELECT count(DISTINCT transaction_id) FROM lab WHERE risk_flag = 'SUSPICIOUS_HIGH_AMOUNT'),
         (SELECT count(*) FROM ano WHERE transaction_id IN (SELECT transaction_id FROM lab WHERE risk_flag = 'SUSPICIOUS_HIGH_AMOUNT')))
SELECT rule, detected, labelled, "both",
       CASE WHEN detected > 0 THEN "both" / detected END AS precision,
       CASE WHEN labelled > 0 THEN "both" / labelled END AS recall
FROM r
"""

ALERT_ID_COLLISIONS_SQL = """
WITH f AS (SELECT CAST(detected_at AS VARCHAR) || '-' || alert_type AS doc_id, * FROM alert_feed)
SELECT doc_id, count(*) AS feed_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM f g WHERE g.doc_id = f.doc_id)) AS distinct_rows,
       count(DISTINCT card_number) AS cards
FROM f GROUP BY doc_id
HAVING (SELECT count(*) FROM (SELECT DISTINCT * FROM f g WHERE g.doc_id = f.doc_id)) > 1
"""

POINT_IN_TIME_ENRICHMENT_SQL = f"""
WITH rep AS (
  SELECT card_number, epoch_us({parse_iso_sql('blocked_at')}) AS at, reason, severity FROM card_blocklist
  WHERE {parse_iso_sql('blocked_at')} IS NOT NULL),
t AS (SELECT row_number() OVER () AS rid, * FROM card_txns),
bl AS (
  SELECT rid, reason FROM (
    SELECT t.rid, rep.reason, row_number() OVER (PARTITION BY t.rid ORDER BY rep.at DESC, rep.reason DESC NULLS LAST,
                                                 rep.severity DESC NULLS LAST) AS rn
    FROM t JOIN rep ON t.card_number = rep.card_number AND rep.at <= t.event_time * 1000) WHERE rn = 1),
mv AS (SELECT DISTINCT merchant_id, fraud_rate, risk_score, verified, epoch_us(updated_at) AS at FROM merchant_registry),
m AS (
  SELECT rid, fraud_rate, verified FROM (
    SELECT t.rid, mv.fraud_rate, mv.verified,
           row_number() OVER (PARTITION BY t.rid ORDER BY mv.at DESC, mv.fraud_rate DESC NULLS LAST,
                              mv.risk_score DESC NULLS LAST, mv.verified DESC NULLS LAST) AS rn
    FROM t JOIN mv ON t.merchant_id = mv.merchant_id AND mv.at <= t.event_time * 1000) WHERE rn = 1),
j AS (
  SELECT t.*, bl.rid IS NOT NULL AS blocked, bl.reason AS bl_reason, m.rid IS NOT NULL AS m_found,
         m.fraud_rate AS m_rate, m.verified AS m_verified, coalesce(c.risk_multiplier, 1.5) AS mult,
         CASE WHEN {parse_iso_sql('t.timestamp')} IS NOT NULL THEN CAST(substr(t.timestamp, 12, 2) AS INTEGER) END AS whour
  FROM t LEFT JOIN bl USING (rid) LEFT JOIN m USING (rid)
  LEFT JOIN country_risk c ON coalesce(t.country, 'US') = c.country),
s AS (
  SELECT *, least(round(0.0
         + (CASE WHEN m_found THEN coalesce(m_rate, 0.01) * 10 ELSE 0.0 END)
         + (CASE WHEN m_found AND m_verified = false THEN 0.15 ELSE 0.0 END)
         + (mult - 1.0) * 0.2
         + (CASE WHEN coalesce(amount, 0) > 5000 THEN 0.2 WHEN coalesce(amount, 0) > 2000 THEN 0.1
                 WHEN coalesce(amount, 0) > 1000 THEN 0.05 ELSE 0.0 END)
         + (CASE WHEN channel = 'ONLINE' THEN 0.05 ELSE 0.0 END)
         + (CASE WHEN whour BETWEEN 1 AND 5 THEN 0.05 ELSE 0.0 END), 4), 1.0) AS score
  FROM j)
SELECT transaction_id, event_time, blocked, CASE WHEN blocked THEN coalesce(bl_reason, 'UNKNOWN') END AS block_reason,
       CASE WHEN NOT blocked THEN score END AS risk_score,
       CASE WHEN NOT blocked THEN (CASE WHEN score > 0.5 THEN 'HIGH' WHEN score > 0.2 THEN 'MEDIUM' ELSE 'LOW' END) END AS risk_level,
       CASE WHEN NOT blocked THEN (CASE WHEN m_found THEN coalesce(m_verified, false) ELSE true END) END AS merchant_verified
FROM s
"""

BLOCKED_CARD_ACTIVITY_SQL = f"""
WITH b AS ({CURRENT_BLOCKLIST_SQL}), j AS (
  SELECT t.card_number, b.reason, b.blocked_at, t.event_time,
         coalesce(t.event_time * 1000 >= epoch_us({parse_iso_sql('b.blocked_at')}), false) AS after
  FROM card_txns t JOIN b ON t.card_number = b.card_number)
SELECT {mask_sql('card_number')} AS card_number, reason, blocked_at,
       count(*) FILTER (WHERE NOT after) AS attempts_before, count(*) FILTER (WHERE after) AS attempts_after,
       min(event_time) FILTER (WHERE after) AS first_after, max(event_time) FILTER (WHERE after) AS last_after
FROM j GROUP BY j.card_number, reason, blocked_at
"""

"""Check SQL (DuckDB dialect), written independently of the Spark plans, for the enrichment and detection jobs.

Each constant states what the job of the same name returns, written as
plainly as possible (full-table windows, range joins) so that it checks the
scaled-out Spark plan rather than repeating it. Tables are views named as
the landed tables.
"""

# Valid ISO-8601 date-time with a UTC offset or Z.
ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_iso_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{ISO_RE}') THEN try_cast({col} AS TIMESTAMPTZ) END)"


def mask_sql(col: str) -> str:
    c = f"coalesce({col}, '')"
    return (f"(CASE WHEN length({c}) >= 8 THEN left({c}, 4) || repeat('X', length({c}) - 8) || right({c}, 4) "
            f"ELSE 'XXXX' END)")


def r2_sql(x: str) -> str:
    return f"(floor(({x}) * 100 + 0.5) / 100)"


CURRENT_BLOCKLIST_SQL = f"""
SELECT card_number, reason, severity, reported_by, blocked_at, reports FROM (
  SELECT *, count(*) OVER (PARTITION BY card_number) AS reports,
         row_number() OVER (PARTITION BY card_number ORDER BY {parse_iso_sql('blocked_at')} DESC NULLS LAST,
           reported_by DESC NULLS LAST, reason DESC NULLS LAST, severity DESC NULLS LAST,
           blocked_at DESC NULLS LAST) AS rn
  FROM card_blocklist) WHERE rn = 1
"""

CURRENT_MERCHANTS_SQL = """
SELECT merchant_id, name, risk_score, fraud_rate, verified, updated_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY merchant_id) AS versions,
         row_number() OVER (PARTITION BY merchant_id ORDER BY updated_at DESC, name DESC NULLS LAST,
           risk_score DESC NULLS LAST, fraud_rate DESC NULLS LAST, verified DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT merchant_id, name, risk_score, fraud_rate, verified, updated_at FROM merchant_registry))
WHERE rn = 1
"""

def enriched_sql(source: str = "card_txns") -> str:
    """Every row of ``source`` (a relation of raw transactions) with its enrichment."""
    return f"""
WITH bl AS ({CURRENT_BLOCKLIST_SQL}),
     m AS ({CURRENT_MERCHANTS_SQL}),
     j AS (
  SELECT t.*,
         bl.card_number IS NOT NULL AS blocked,
         bl.reason AS bl_reason, bl.severity AS bl_severity,
         m.merchant_id IS NOT NULL AS m_found, m.fraud_rate AS m_rate, m.risk_score AS m_score,
         m.verified AS m_verified,
         c.country IS NOT NULL AS c_found, c.tier AS c_tier, c.region AS c_region,
         coalesce(c.risk_multiplier, 1.5) AS mult,
         CASE WHEN {parse_iso_sql('t.timestamp')} IS NOT NULL THEN CAST(substr(t.timestamp, 12, 2) AS INTEGER) END AS whour
  FROM {source} t
  LEFT JOIN bl ON t.card_number = bl.card_number
  LEFT JOIN m ON t.merchant_id = m.merchant_id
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
SELECT s.* EXCLUDE (bl_reason, bl_severity, m_found, m_rate, m_score, m_verified, c_found, c_tier, c_region,
                    mult, whour, score),
       {mask_sql('card_number')} AS masked_card,
       CASE WHEN blocked THEN coalesce(bl_reason, 'UNKNOWN') END AS block_reason,
       CASE WHEN blocked THEN coalesce(bl_severity, 'HIGH') END AS block_severity,
       CASE WHEN blocked THEN 'INSTANT_DECLINE' END AS decision,
       CASE WHEN NOT blocked THEN score END AS risk_score,
       CASE WHEN NOT blocked THEN (CASE WHEN score > 0.5 THEN 'HIGH' WHEN score > 0.2 THEN 'MEDIUM' ELSE 'LOW' END) END AS risk_level,
       CASE WHEN NOT blocked THEN (CASE WHEN c_found THEN c_tier ELSE 'UNKNOWN' END) END AS country_risk_tier,
       CASE WHEN NOT blocked THEN mult END AS country_risk_multiplier,
       CASE WHEN NOT blocked THEN (CASE WHEN c_found THEN c_region ELSE 'UNKNOWN' END) END AS region,
       CASE WHEN NOT blocked THEN (CASE WHEN m_found THEN coalesce(m_verified, false) ELSE true END) END AS merchant_verified,
       CASE WHEN NOT blocked AND m_found THEN coalesce(m_rate, 0.0) END AS merchant_fraud_rate,
       CASE WHEN NOT blocked AND m_found THEN coalesce(m_score, 0.0) END AS merchant_risk_score
FROM s
"""


# Every card_txns row with its enrichment; raw columns kept.
ENRICHED_SQL = enriched_sql()

ENRICH_TRANSACTIONS_SQL = f"""
SELECT transaction_id, card_number, masked_card, event_time, country, amount, blocked, block_reason,
       block_severity, decision, risk_score, risk_level, country_risk_tier, country_risk_multiplier, region,
       merchant_verified, merchant_fraud_rate, merchant_risk_score
FROM ({ENRICHED_SQL})
"""

def detector_rows_sql(enriched: str = ENRICHED_SQL) -> str:
    return f"""
SELECT *, CAST(round(coalesce(amount, 0) * 100) AS BIGINT) AS cents
FROM ({enriched}) WHERE NOT blocked AND card_number IS NOT NULL AND country IS NOT NULL
"""


DETECTOR_ROWS_SQL = detector_rows_sql()

def velocity_alerts_sql(rows: str = DETECTOR_ROWS_SQL) -> str:
    return f"""
WITH d AS ({rows}),
g AS (
  SELECT card_number, (event_time // 60000) * 60000 AS ws, count(*) AS n, sum(cents) AS c,
         count(DISTINCT coalesce(merchant_id, chr(0) || 'null')) AS merchants, any_value(masked_card) AS masked
  FROM d GROUP BY 1, 2)
SELECT 'VELOCITY_ATTACK' AS alert_type,
       CASE WHEN n > 10 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       masked AS card_number,
       CASE WHEN n > 10 THEN 'BLOCK_CARD_IMMEDIATELY' ELSE 'FLAG_FOR_REVIEW' END AS recommended_action,
       CAST(n AS INTEGER) AS transaction_count, 60 AS window_seconds, 5 AS threshold,
       {r2_sql('c / 100.0')} AS total_amount, CAST(merchants AS BIGINT) AS unique_merchants,
       CAST(ws AS BIGINT) AS window_start, CAST(ws + 60000 AS BIGINT) AS window_end,
       CAST(ws + 60000 AS BIGINT) AS alert_time
FROM g WHERE n > 5
"""


VELOCITY_ALERTS_SQL = velocity_alerts_sql()

def geo_hop_alerts_sql(rows: str = DETECTOR_ROWS_SQL) -> str:
    return f"""
WITH d AS ({rows}),
p AS (
  SELECT *, lag(country) OVER w AS p_country, lag(city) OVER w AS p_city, lag(timestamp) OVER w AS p_time,
         lag(amount) OVER w AS p_amount, lag(event_time) OVER w AS p_et
  FROM d WINDOW w AS (PARTITION BY card_number ORDER BY event_time, transaction_id, received_at NULLS FIRST,
                      masked_card NULLS FIRST, country NULLS FIRST, city NULLS FIRST, timestamp NULLS FIRST,
                      amount NULLS FIRST))
SELECT 'GEO_HOPPING' AS alert_type, 'CRITICAL' AS severity, masked_card AS card_number,
       'BLOCK_CARD_IMMEDIATELY' AS recommended_action,
       p_country AS first_country, p_city AS first_city, p_time AS first_time, p_amount AS first_amount,
       country AS second_country, city AS second_city, timestamp AS second_time, amount AS second_amount,
       CAST(event_time - p_et AS BIGINT) AS time_between_ms,
       'Card used in ' || p_country || ' and ' || country || ' within 10 minutes — impossible travel' AS reason,
       CAST(event_time AS BIGINT) AS alert_time
FROM p
WHERE p_et IS NOT NULL AND event_time - p_et < 600000 AND p_country <> '' AND country <> '' AND p_country <> country
"""


GEO_HOP_ALERTS_SQL = geo_hop_alerts_sql()

def amount_anomaly_alerts_sql(rows: str = DETECTOR_ROWS_SQL) -> str:
    return f"""
WITH d AS ({rows}),
cand AS (
  SELECT d.*, (event_time // 300000) * 300000 - i * 300000 AS ws
  FROM d, range(0, 12) r(i) WHERE coalesce(amount, 0) > 500),
st AS (
  SELECT c.card_number, c.transaction_id, c.event_time, c.ws, count(*) AS n, sum(x.cents) AS cs
  FROM (SELECT DISTINCT card_number, transaction_id, event_time, ws FROM cand) c
  JOIN d x ON x.card_number = c.card_number AND x.event_time >= c.ws AND x.event_time < c.ws + 3600000
  GROUP BY ALL),
j AS (
  SELECT cand.*, st.n, st.cs / 100.0 / st.n AS avg
  FROM cand JOIN st USING (card_number, transaction_id, event_time, ws))
SELECT 'AMOUNT_ANOMALY' AS alert_type,
       CASE WHEN coalesce(amount, 0) > 5 * avg THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       masked_card AS card_number, 'FLAG_FOR_REVIEW' AS recommended_action,
       coalesce(amount, 0) AS transaction_amount, {r2_sql('avg')} AS rolling_average,
       CASE WHEN avg <> 0 THEN {r2_sql('coalesce(amount, 0) / avg')} END AS anomaly_factor,
       CAST(3.0 AS DOUBLE) AS threshold_factor, merchant_name AS merchant, country,
       CAST(ws AS BIGINT) AS window_start, CAST(ws + 3600000 AS BIGINT) AS window_end,
       CAST(n AS INTEGER) AS transactions_in_window, CAST(ws + 3600000 AS BIGINT) AS alert_time
FROM j
WHERE n >= 2 AND coalesce(amount, 0) > 3 * avg AND coalesce(amount, 0) > 500
"""


AMOUNT_ANOMALY_ALERTS_SQL = amount_anomaly_alerts_sql()

def country_window_stats_sql(rows: str = DETECTOR_ROWS_SQL) -> str:
    return f"""
WITH d AS ({rows}),
g AS (
  SELECT country, (event_time // 300000) * 300000 AS ws, count(*) AS n, sum(cents) / 100.0 AS total,
         max(coalesce(amount, 0)) AS mx, count(DISTINCT card_number) AS cards,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high
  FROM d GROUP BY 1, 2)
SELECT 'COUNTRY_5MIN' AS aggregation_type, country, CAST(ws AS BIGINT) AS window_start,
       CAST(ws + 300000 AS BIGINT) AS window_end, CAST(n AS INTEGER) AS transaction_count,
       {r2_sql('total')} AS total_amount, {r2_sql('total / n')} AS average_amount, {r2_sql('mx')} AS max_transaction,
       CAST(cards AS BIGINT) AS unique_cards, CAST(high AS BIGINT) AS high_risk_count,
       floor(high / n * 10000 + 0.5) / 100 AS high_risk_percentage
FROM g
"""


COUNTRY_WINDOW_STATS_SQL = country_window_stats_sql()

_ALERT_RECORD = """
  alert_type, severity, card_number, recommended_action, alert_time, transaction_count, window_seconds, threshold,
  total_amount, unique_merchants, window_start, window_end, first_country, first_city, first_time, first_amount,
  second_country, second_city, second_time, second_amount, time_between_ms, reason, transaction_amount,
  rolling_average, anomaly_factor, threshold_factor, merchant, transactions_in_window
"""

def detect_fraud_alerts_sql(rows: str = DETECTOR_ROWS_SQL) -> str:
    return f"""
SELECT {_ALERT_RECORD} FROM (
  SELECT * FROM ({velocity_alerts_sql(rows)})
  UNION ALL BY NAME SELECT * FROM ({geo_hop_alerts_sql(rows)})
  UNION ALL BY NAME SELECT * EXCLUDE (country) FROM ({amount_anomaly_alerts_sql(rows)}))
"""


DETECT_FRAUD_ALERTS_SQL = detect_fraud_alerts_sql()

CONSECUTIVE_CARD_PAIRS_SQL = f"""
WITH p AS (
  SELECT *, lag(transaction_id) OVER w AS p_id, lag(event_time) OVER w AS p_et, lag(country) OVER w AS p_country
  FROM card_txns WHERE card_number IS NOT NULL
  WINDOW w AS (PARTITION BY card_number ORDER BY event_time, transaction_id, received_at NULLS FIRST,
               country NULLS FIRST))
SELECT {mask_sql('card_number')} AS card_number, p_id AS first_transaction_id, transaction_id AS second_transaction_id,
       CAST(event_time - p_et AS BIGINT) AS gap_ms, p_country AS first_country, country AS second_country
FROM p WHERE p_et IS NOT NULL AND event_time - p_et < 600000
"""

RECENT_CARD_COUNT_SQL = f"""
SELECT transaction_id, event_time, {mask_sql('card_number')} AS card_number,
       CAST(count(*) OVER (PARTITION BY card_number ORDER BY event_time
            RANGE BETWEEN 299999 PRECEDING AND CURRENT ROW) AS BIGINT) AS recent_count
FROM card_txns WHERE card_number IS NOT NULL
"""

BLOCK_ALERTED_CARDS_SQL = f"""
WITH r AS ({DETECTOR_ROWS_SQL}),
minutes AS (SELECT card_number, (event_time // 60000 + 1) * 60000 AS alert_time FROM r
            GROUP BY card_number, event_time // 60000 HAVING count(*) > 10),
pairs AS (SELECT card_number, event_time, country, lag(country) OVER w AS before, lag(event_time) OVER w AS before_time FROM r
          WINDOW w AS (PARTITION BY card_number ORDER BY event_time, transaction_id, received_at)),
alerts AS (SELECT card_number, alert_time FROM minutes UNION ALL
           SELECT card_number, event_time FROM pairs
           WHERE event_time - before_time < 600000 AND country <> before AND country <> '' AND before <> '')
SELECT card_number, 'FRAUD_PATTERN_DETECTED' AS reason, 'HIGH' AS severity,
       timezone('UTC', epoch_ms(min(alert_time))) AS blocked_at, count(*) AS alerts
FROM alerts GROUP BY card_number
"""

AUTO_BLOCK_EFFECT_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
r AS (SELECT e.*, coalesce(event_time > epoch_ms(b.blocked_at), false) AS declined
      FROM e LEFT JOIN ({BLOCK_ALERTED_CARDS_SQL}) b USING (card_number) WHERE NOT blocked AND card_number IS NOT NULL)
SELECT risk_flag, count(*) AS transactions, count(*) FILTER (declined) AS declined,
       coalesce(sum(CAST(round(coalesce(amount, 0) * 100) AS BIGINT)) FILTER (declined), 0) / 100.0 AS declined_amount,
       count(DISTINCT card_number) FILTER (declined) AS declined_cards
FROM r GROUP BY risk_flag
"""

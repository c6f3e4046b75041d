"""Check SQL (DuckDB dialect), written independently of the Spark plans, for the analysis jobs."""

from cardwatch.plans.detection_sql import ENRICHED_SQL, mask_sql

_HALF_CHORD = """pow(sin(radians(a.latitude - u.latitude) / 2), 2)
       + cos(radians(u.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - u.longitude) / 2), 2)"""

CARDS_NEAR_DECLINED_ATTEMPTS_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICHED_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT u.card_number, u.transaction_id AS used, u.event_time, a.transaction_id AS tried, a.card_number AS listed
  FROM e u JOIN e a ON a.event_time BETWEEN u.event_time - 600000 AND u.event_time + 600000
  WHERE NOT u.blocked AND a.blocked AND u.card_number IS NOT NULL
    AND 2 * 6371 * asin(least(1, sqrt({_HALF_CHORD}))) <= 10)
SELECT {mask_sql('card_number')} AS masked_card, count(DISTINCT used) AS near_uses, count(DISTINCT tried) AS attempts,
       count(DISTINCT listed) AS listed_cards, min(event_time) AS first_near_at
FROM near GROUP BY card_number
"""

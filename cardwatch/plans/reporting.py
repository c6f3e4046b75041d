"""Reporting, search, quality and investigation jobs over the landed tables.

Each function takes the folder holding the tables and returns its rows.
Parameters (instants, terms, thresholds) are keyword arguments with the
dashboard defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import investigate, quality, reports, search
from cardwatch.operators.detect import all_alerts
from cardwatch.operators.enrich import detector_input
from cardwatch.plans.common import enriched_transactions, lookups, write_enriched, written
from cardwatch.plans.storage import stored_alerts, stored_transactions
from cardwatch.session import use_utc
from cardwatch.sources.tables import read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 8, tzinfo=UTC)


def _ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def volume_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per minute of event time."""
    return reports.volume_over_time(enriched_transactions(spark, root), 60_000)


def risk_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share per risk level of the non-blocked transactions."""
    return reports.risk_distribution(enriched_transactions(spark, root))


def volume_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per merchant country text, blocked ones included."""
    return reports.volume_by(enriched_transactions(spark, root), "country")


def throughput_summary(spark: SparkSession, root: str) -> DataFrame:
    """Processed and blocked counts and the rate over the event-time span."""
    return reports.throughput_summary(enriched_transactions(spark, root))


def decision_status_counts(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                           lookback_ms: int = 300_000) -> DataFrame:
    """Approved, flagged and declined transactions in the five minutes before ``as_of``."""
    return reports.status_counts(enriched_transactions(spark, root), _ms(as_of), lookback_ms)


def channel_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of transactions per channel."""
    return reports.count_share(enriched_transactions(spark, root), "channel")


def blocklist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Listed cards, blocked attempts and lookups per block reason."""
    return reports.blocklist_summary(enriched_transactions(spark, root), lookups(spark, root).blocklist)


def dimension_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute volume, mean amount and decline rate per country, category and card type."""
    return reports.dimension_window_stats(enriched_transactions(spark, root))


def amount_histogram(spark: SparkSession, root: str, width: float = 100.0) -> DataFrame:
    """Non-blocked transaction amounts in buckets of ``width``."""
    return reports.histogram(enriched_transactions(spark, root).filter(~F.col("blocked")), "amount", width)


def risk_score_percentiles(spark: SparkSession, root: str, ps=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of the risk score."""
    return reports.exact_percentiles(enriched_transactions(spark, root).filter(~F.col("blocked")), "risk_score", ps)


def approx_amount_percentiles(spark: SparkSession, root: str, ps=(0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """Approximate amount percentiles with an exact row count."""
    return reports.approx_percentiles(enriched_transactions(spark, root).filter(~F.col("blocked")), "amount", ps)


def geo_heatmap(spark: SparkSession, root: str, cell: float = 1.0) -> DataFrame:
    """Transactions per one-degree latitude/longitude cell."""
    return reports.geo_heatmap(enriched_transactions(spark, root), cell)


def top_countries_share(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five busiest countries and 'Other', as shares of all transactions."""
    return reports.top_share(enriched_transactions(spark, root), "country", k)


def recent_transactions(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest fifty transactions with risk level and status."""
    return reports.recent_transactions(enriched_transactions(spark, root), n)


def international_share(spark: SparkSession, root: str) -> DataFrame:
    """Per home country, the share of its cards' transactions made abroad."""
    use_utc(spark)
    return reports.international_share(read_table(spark, root, "card_txns"), read_table(spark, root, "card_accounts"))


def card_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per card: activity, value, blocked attempts and risk."""
    return reports.card_risk_profile(enriched_transactions(spark, root))


def merchant_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: volume, value, high-risk and blocked rows, and registry data."""
    return reports.merchant_risk_report(enriched_transactions(spark, root), lookups(spark, root).merchants)


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: transactions, blocked, high risk, value and alerts by type."""
    enriched = write_enriched(enriched_transactions(spark, root))
    return reports.daily_fraud_summary(enriched, all_alerts(detector_input(enriched)))


def card_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per card and day: transactions, value and largest amount."""
    use_utc(spark)
    return reports.card_daily_spend(read_table(spark, root, "card_txns"))


def merchant_text_search(spark: SparkSession, root: str, terms=("electronics", "jewels")) -> DataFrame:
    """Transactions whose merchant name has a token equal to a term."""
    use_utc(spark)
    found = search.text_search(read_table(spark, root, "card_txns"), "merchant_name", terms)
    return found.select("transaction_id", "merchant_name", "matched")


def city_text_search(spark: SparkSession, root: str, terms=("ralvo", "IŁHDRI")) -> DataFrame:
    """Transactions whose city has a token equal to a term (accents as written)."""
    use_utc(spark)
    found = search.text_search(read_table(spark, root, "card_txns"), "city", terms, with_matches=False)
    return found.select("transaction_id", "city")


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write each transaction once, as first received, with its number of copies."""
    use_utc(spark)
    d = written(quality.dedupe_transactions(read_table(spark, root, "card_txns")), "deduplicated")
    return d.select("transaction_id", "card_number", "amount", "event_time", "received_at", "copies")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions arriving more than 5 s behind the event time already seen."""
    use_utc(spark)
    return quality.late_arrivals(read_table(spark, root, "card_txns"))


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the defects in the received transactions; rows without card or country go to quarantine."""
    use_utc(spark)
    txns = read_table(spark, root, "card_txns")
    written(txns.filter("card_number IS NULL OR country IS NULL"), "quarantine")
    return quality.ingest_quality_report(txns, read_table(spark, root, "merchant_registry"))


def velocity_alert_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each velocity alert with the transactions in its window."""
    return investigate.velocity_alert_transactions(detector_input(enriched_transactions(spark, root)))


def alert_transactions_all_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every alert of every rule linked to the transactions behind it."""
    return investigate.alert_transactions(detector_input(write_enriched(enriched_transactions(spark, root))))


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What each rule catches against the producer's fraud labels."""
    return investigate.rule_backtest(detector_input(write_enriched(enriched_transactions(spark, root))))


def velocity_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Velocity alerts, critical alerts and cards for thresholds 2 to 12."""
    return investigate.velocity_threshold_sweep(detector_input(enriched_transactions(spark, root)))


def point_in_time_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Re-screen history with the lookups as they stood at each event time."""
    use_utc(spark)
    return investigate.point_in_time_enrich(
        read_table(spark, root, "card_txns"), read_table(spark, root, "card_blocklist"),
        read_table(spark, root, "merchant_registry"), read_table(spark, root, "country_risk"))


def alert_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Alert document ids shared by different alerts."""
    use_utc(spark)
    return investigate.alert_id_collisions(read_table(spark, root, "alert_feed"))


def alert_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts per type, with a grand total."""
    return reports.alert_counts(stored_alerts(spark, root))


def recent_alerts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The newest twenty stored alerts."""
    return reports.recent_alerts(stored_alerts(spark, root), n)


def hour_of_day_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions and high-risk share per UTC hour."""
    return reports.hour_of_day_distribution(stored_transactions(spark, root))


def amount_bucket_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions, value and blocked rows per amount bucket."""
    return reports.amount_bucket_distribution(stored_transactions(spark, root))


def search_transactions(spark: SparkSession, root: str, country: str = "US", risk_level: str = "HIGH",
                        amount: tuple[float, float] = (1000.0, 5000.0),
                        start: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=UTC),
                        end: dt.datetime = dt.datetime(2026, 2, 22, tzinfo=UTC), limit: int = 100) -> DataFrame:
    """Stored transactions by exact terms, an amount range and a time range, newest first."""
    order = [F.desc("event_ts"), F.desc("transaction_id"), F.desc("card_number"), F.desc("amount")]
    return search.search(stored_transactions(spark, root), equals={"country": country, "risk_level": risk_level},
                         ranges={"amount": amount}, time_col="event_ts", start=start, end=end, order=order,
                         limit=limit, columns=["transaction_id", "event_ts", "card_number", "amount", "country",
                                               "risk_level"])


def transactions_within_radius(spark: SparkSession, root: str, lat: float = 34.05, lon: float = 120.61,
                               km: float = 50.0) -> DataFrame:
    """Stored transactions within ``km`` of a point."""
    found = search.within_radius(stored_transactions(spark, root), lat, lon, km)
    return found.select("transaction_id", "kind", "distance_km")


def blocked_card_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per listed card: attempts before and after its listing."""
    use_utc(spark)
    return investigate.blocked_card_activity(read_table(spark, root, "card_txns"), lookups(spark, root).blocklist)

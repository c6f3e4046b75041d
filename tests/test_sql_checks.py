"""Every job with a fixed result against its check SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from cardwatch.plans import (
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    reporting,
    reporting_sql,
    storage,
    storage_sql,
)
from oracle import assert_same

CASES = [
    (reporting, reporting_sql, n) for n in [
        "volume_per_minute", "risk_level_distribution", "volume_by_country", "throughput_summary",
        "decision_status_counts", "channel_share", "blocklist_summary", "dimension_window_stats",
        "amount_histogram", "risk_score_percentiles", "geo_heatmap", "top_countries_share", "recent_transactions",
        "recent_alerts", "alert_type_counts", "hour_of_day_distribution", "amount_bucket_distribution",
        "search_transactions", "transactions_within_radius", "merchant_text_search", "city_text_search",
        "international_share", "card_risk_profile", "merchant_risk_report", "daily_fraud_summary",
        "card_daily_spend", "dedupe_transactions", "late_arrivals", "ingest_quality_report",
        "velocity_alert_transactions", "velocity_threshold_sweep", "rule_backtest", "alert_id_collisions",
        "point_in_time_enrichment", "blocked_card_activity",
    ]
] + [
    (storage, storage_sql, n) for n in [
        "store_transactions", "store_alerts", "store_country_aggregates", "daily_table_counts", "read_time_range",
        "retention_tiers", "compact_warm_days", "unmasked_card_scan",
    ]
] + [
    (ingest, ingest_sql, n) for n in [
        "parse_transaction_messages", "alerts_from_raw_messages", "conform_message_fields", "current_merchants",
        "current_blocklist", "read_tagged_sources", "lookup_history",
    ]
] + [
    (monitoring, monitoring_sql, n) for n in [
        "metric_latest", "records_total", "metric_series", "counter_rate", "records_throughput", "heap_usage_ratio",
        "sustained_alerts",
    ]
]


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd", "sf01"])
def test_matches_check_sql(spark, request, tables, module, sql_module, name):
    root = request.getfixturevalue(tables)
    sql = getattr(sql_module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, root), root, sql)

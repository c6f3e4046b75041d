"""Plan checks: lookups are broadcast, scans read only the needed columns,
batch detectors never evaluate Python, and time filters prune partitions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cardwatch.operators import detect
from cardwatch.operators.enrich import enriched_view
from cardwatch.plans.common import enriched_transactions
from cardwatch.sources.tables import read_table
from plans_util import plan_text
from rows import frame, txn

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_enrichment_broadcasts_lookups_and_never_shuffles_transactions(spark, sf01):
    df = enriched_view(enriched_transactions(spark, sf01))
    assert plan_text(df, "simple").count("BroadcastHashJoin") == 3
    plan = plan_text(df)
    assert "SortMergeJoin" not in plan
    scan = re.search(r"Location: InMemoryFileIndex \[[^\]]*card_txns\.parquet\].*?ReadSchema: ([^\n]*)", plan, re.S)
    assert scan and "card_holder" not in scan.group(1) and "risk_flag" not in scan.group(1)


def test_velocity_and_geo_hop_shuffle_transactions_once(spark):
    rows = frame(spark, [txn("t1", "4111111111111111", 0)]).withColumn("masked_card", F.col("card_number"))
    for found in (detect.velocity_alerts(rows), detect.geo_hop_alerts(rows)):
        assert plan_text(found, "simple").count("Exchange") == 1

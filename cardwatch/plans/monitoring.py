"""Monitoring jobs over the scraped runtime metrics of the detection jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import metrics
from cardwatch.session import use_utc
from cardwatch.sources.tables import read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 8, tzinfo=UTC)
RECORDS = ("flink_taskmanager_job_task_numRecordsIn", "flink_taskmanager_job_task_numRecordsOut")


def _samples(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "runtime_samples")


def metric_latest(spark: SparkSession, root: str, metric: str = "flink_jobmanager_job_uptime",
                  as_of: dt.datetime = AS_OF, scale: float = 0.001) -> DataFrame:
    """Latest value per series at ``as_of`` (job uptime in seconds by default)."""
    return metrics.metric_latest(_samples(spark, root), metric, as_of, scale)


def records_total(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Records in and out over all task managers from each series' latest counter."""
    return metrics.metric_total(_samples(spark, root), RECORDS, as_of)


def metric_series(spark: SparkSession, root: str, metric: str = "flink_taskmanager_Status_JVM_Memory_Heap_Used",
                  step_ms: int = 60_000) -> DataFrame:
    """Gauge value per series and minute."""
    return metrics.metric_series(_samples(spark, root), metric, step_ms)


def counter_rate(spark: SparkSession, root: str, metric: str = "flink_taskmanager_job_task_numRecordsIn",
                 range_ms: int = 60_000) -> DataFrame:
    """Increase and rate per second of a counter over the trailing minute."""
    return metrics.counter_rate(_samples(spark, root), metric, range_ms)


def records_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records in and out per second over all task managers, per minute."""
    return metrics.counter_throughput(_samples(spark, root), RECORDS)


def heap_usage_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Heap used over heap max per instance and scrape step."""
    return metrics.heap_usage_ratio(_samples(spark, root))


def sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of the five monitoring rules that held for their duration."""
    return metrics.sustained_alerts(_samples(spark, root))


def prometheus_style_rate(spark: SparkSession, root: str, metric: str = "flink_taskmanager_job_task_numRecordsIn",
                          range_ms: int = 60_000, step_ms: int = 15_000) -> DataFrame:
    """Counter rate per scrape step with edge extrapolation, as the throughput panel shows it."""
    return metrics.extrapolated_rate(_samples(spark, root), metric, range_ms, step_ms)

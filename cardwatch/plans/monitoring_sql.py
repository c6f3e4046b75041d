"""Check SQL (DuckDB dialect), written independently of the Spark plans, for the monitoring jobs."""

METRIC_LATEST_SQL = """
SELECT job, instance, ts, value, value * 0.001 AS scaled FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, job, instance ORDER BY ts DESC) AS rn FROM runtime_samples
  WHERE metric = 'flink_jobmanager_job_uptime' AND ts <= TIMESTAMPTZ '2026-03-08 00:00:00+00') WHERE rn = 1
"""

RECORDS_TOTAL_SQL = """
SELECT metric, sum(value) AS total, count(*) AS series FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, job, instance ORDER BY ts DESC) AS rn FROM runtime_samples
  WHERE metric IN ('flink_taskmanager_job_task_numRecordsIn', 'flink_taskmanager_job_task_numRecordsOut')
    AND ts <= TIMESTAMPTZ '2026-03-08 00:00:00+00') WHERE rn = 1 GROUP BY metric
"""

METRIC_SERIES_SQL = """
SELECT job, instance, timezone('UTC', epoch_ms(epoch_ms(ts) - (epoch_ms(ts) % 60000))) AS bucket_start,
       arg_max(value, ts) AS value, count(*) AS samples
FROM runtime_samples WHERE metric = 'flink_taskmanager_Status_JVM_Memory_Heap_Used' GROUP BY 1, 2, 3
"""


def deltas_sql(metrics: str) -> str:
    return f"""
SELECT *, CASE WHEN prev IS NULL THEN 0.0 WHEN value - prev < 0 THEN value ELSE value - prev END AS delta FROM (
  SELECT *, lag(value) OVER (PARTITION BY metric, job, instance ORDER BY ts, value) AS prev
  FROM (SELECT DISTINCT metric, job, instance, ts, value FROM runtime_samples WHERE metric IN ({metrics})))
"""


COUNTER_RATE_SQL = f"""
SELECT job, instance, ts, inc AS increase, inc / 60.0 AS rate FROM (
  SELECT *, sum(delta) OVER (PARTITION BY metric, job, instance ORDER BY epoch_us(ts)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS inc
  FROM ({deltas_sql("'flink_taskmanager_job_task_numRecordsIn'")}))
"""

RECORDS_THROUGHPUT_SQL = f"""
SELECT metric, timezone('UTC', epoch_ms(epoch_ms(ts) - (epoch_ms(ts) % 60000))) AS minute_start, sum(delta) / 60.0 AS per_second
FROM ({deltas_sql("'flink_taskmanager_job_task_numRecordsIn', 'flink_taskmanager_job_task_numRecordsOut'")})
GROUP BY 1, 2
"""

HEAP_USAGE_RATIO_SQL = """
WITH s AS (
  SELECT *, epoch_ms(ts) - (epoch_ms(ts) % 15000) AS b,
         CASE WHEN metric = 'flink_' || job || '_Status_JVM_Memory_Heap_Used' THEN 'used'
              WHEN metric = 'flink_' || job || '_Status_JVM_Memory_Heap_Max' THEN 'max' END AS part
  FROM runtime_samples WHERE job IN ('jobmanager', 'taskmanager')),
g AS (
  SELECT job, instance, b, arg_max(value, ts) FILTER (WHERE part = 'used') AS used,
         arg_max(value, ts) FILTER (WHERE part = 'max') AS mx,
         count(*) FILTER (WHERE part = 'used') AS nu, count(*) FILTER (WHERE part = 'max') AS nm
  FROM s WHERE part IS NOT NULL GROUP BY 1, 2, 3)
SELECT job, instance, timezone('UTC', epoch_ms(b)) AS step_start, CASE WHEN mx <> 0 THEN used / mx END AS ratio
FROM g WHERE nu > 0 AND nm > 0
"""


def _visible(source: str) -> str:
    """Each row of ``source`` (with ``ms``) at every step t with ms in (t - 300 s, t]."""
    return f"""
SELECT x.*, unnest(range(((x.ms + 14999) // 15000) * 15000, x.ms + 300000, 15000)) AS t FROM ({source}) x
"""


def _gauge(metric: str) -> str:
    src = f"SELECT job, instance, ts, value, epoch_ms(ts) AS ms FROM runtime_samples WHERE metric = '{metric}'"
    return f"""
SELECT job, instance, t, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM (
  SELECT job, instance, t, arg_max(value, (epoch_us(ts), value)) AS v FROM ({_visible(src)}) GROUP BY ALL)
"""


_FAILED = "'flink_jobmanager_job_numberOfFailedCheckpoints'"
_USED, _MAX = "flink_taskmanager_Status_JVM_Memory_Heap_Used", "flink_taskmanager_Status_JVM_Memory_Heap_Max"

_CONDITIONS = f"""
SELECT 'ServiceDown' AS alert, 'critical' AS severity, 60000 AS duration, job, instance, t, coalesce(v = 0, false) AS holds
FROM ({_gauge('up')})
UNION ALL
SELECT 'FlinkJobDown', 'critical', 120000, job, instance, t, coalesce(v = 0, false) FROM ({_gauge('flink_jobmanager_job_uptime')})
UNION ALL
SELECT 'FlinkCheckpointFailing', 'warning', 300000, job, instance, t, coalesce(sum(delta) > 3, false)
FROM ({_visible(f"SELECT *, epoch_ms(ts) AS ms FROM ({deltas_sql(_FAILED)})")}) GROUP BY job, instance, t
UNION ALL
SELECT 'FlinkJobRestarted', 'warning', 60000, job, instance, t, coalesce(v > 0, false) FROM ({_gauge('flink_jobmanager_job_numRestarts')})
UNION ALL
SELECT 'FlinkHighHeapUsage', 'warning', 300000, job, instance, t,
       coalesce(CASE WHEN mx <> 0 THEN u / mx END > 0.9, false)
FROM (
  SELECT coalesce(u.job, m.job) AS job, coalesce(u.instance, m.instance) AS instance, coalesce(u.t, m.t) AS t,
         u.v AS u, m.v AS mx
  FROM ({_gauge(_USED)}) u FULL OUTER JOIN ({_gauge(_MAX)}) m USING (job, instance, t))
"""

SUSTAINED_ALERTS_SQL = f"""
WITH span AS (SELECT (epoch_ms(min(ts)) + 14999) // 15000 * 15000 AS first_t, epoch_ms(max(ts)) // 15000 * 15000 AS last_t
              FROM runtime_samples),
c AS (SELECT c.*, last_t FROM ({_CONDITIONS}) c JOIN span ON t BETWEEN first_t AND last_t),
h AS (SELECT *, t - 15000 * row_number() OVER (PARTITION BY alert, job, instance ORDER BY t) AS run FROM c WHERE holds),
e AS (SELECT alert, severity, duration, job, instance, run, last_t, min(t) AS s, max(t) AS e FROM h GROUP BY ALL)
SELECT alert, severity, job, instance, timezone('UTC', epoch_ms(s + duration)) AS fired_at,
       CASE WHEN e < last_t THEN timezone('UTC', epoch_ms(e + 15000)) END AS resolved_at
FROM e WHERE e - s >= duration
"""

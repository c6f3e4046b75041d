"""Queries over scraped runtime metrics (``metric, job, instance, ts, value``).

A series is (metric, job, instance). The dashboards' queries are expressed
as DataFrame operators over any table of samples; no query language is
parsed. Per-series work that needs neighbouring samples is split into time
buckets (with the boundary carried over), so one long series never has to
sit in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.times import bucket_start

SERIES = ["metric", "job", "instance"]
SCRAPE_STEP_MS = 15_000
LOOKBACK_MS = 300_000
DAY_MS = 86_400_000


def _ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def _at_or_before(samples: DataFrame, as_of: dt.datetime) -> DataFrame:
    return samples.filter(F.col("ts") <= F.lit(as_of))


def latest_per_series(samples: DataFrame, metrics: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """The latest sample at or before ``as_of`` of every series of ``metrics``."""
    chosen = _at_or_before(samples.filter(F.col("metric").isin(*metrics)), as_of)
    latest = F.max_by(F.struct("ts", "value"), F.col("ts"))
    return chosen.groupBy(*SERIES).agg(latest.alias("_l")).select(*SERIES, "_l.ts", "_l.value")


def metric_latest(samples: DataFrame, metric: str, as_of: dt.datetime, scale: float = 1.0) -> DataFrame:
    """Latest value per series at an instant, and the value times ``scale``."""
    return latest_per_series(samples, [metric], as_of).select(
        "job", "instance", "ts", "value", (F.col("value") * F.lit(scale)).alias("scaled"))


def metric_total(samples: DataFrame, metrics: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Per metric, the sum over its series of each series' latest value."""
    return (latest_per_series(samples, metrics, as_of).groupBy("metric")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("series")))


def metric_series(samples: DataFrame, metric: str, step_ms: int = 60_000) -> DataFrame:
    """Per series and step bucket: the bucket's latest value and its sample count."""
    chosen = samples.filter(F.col("metric") == metric)
    b = bucket_start(_ms(F.col("ts")), step_ms)
    return (chosen.groupBy("job", "instance", b.alias("_b"))
            .agg(F.max_by(F.col("value"), F.col("ts")).alias("value"), F.count(F.lit(1)).alias("samples"))
            .select("job", "instance", F.timestamp_millis("_b").alias("bucket_start"), "value", "samples"))


def counter_deltas(samples: DataFrame, metrics: Sequence[str], bucket_ms: int = DAY_MS) -> DataFrame:
    """Per sample of a counter: ``delta`` from the series' previous sample.

    Exact copies are dropped. A negative difference is a reset, so the
    delta is the new value itself; the first sample of a series has delta 0.
    The previous sample is found inside (series, day) buckets; the first
    sample of a bucket takes the last value of the series' previous
    non-empty bucket from a small per-bucket table.
    """
    s = (samples.filter(F.col("metric").isin(*metrics)).dropDuplicates(["metric", "job", "instance", "ts", "value"])
         .withColumn("_t", F.unix_micros("ts")).withColumn("_b", bucket_start(_ms(F.col("ts")), bucket_ms)))
    w = Window.partitionBy(*SERIES, "_b").orderBy("_t", "value")
    s = s.withColumn("_prev", F.lag("value").over(w))
    last = s.groupBy(*SERIES, "_b").agg(F.max_by(F.col("value"), F.struct("_t", "value")).alias("_last"))
    wb = Window.partitionBy(*SERIES).orderBy("_b")
    carry = last.select(*SERIES, "_b", F.lag("_last").over(wb).alias("_carry"))
    j = s.join(carry, [*SERIES, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    diff = F.col("value") - prev
    delta = F.when(prev.isNull(), F.lit(0.0)).when(diff < 0, F.col("value")).otherwise(diff)
    return j.select(*SERIES, "ts", "_t", "value", delta.alias("delta"))


def counter_rate(samples: DataFrame, metric: str, range_ms: int = 60_000, bucket_ms: int = DAY_MS) -> DataFrame:
    """Per sample: the counter's increase over ``(ts - range, ts]`` and the rate per second.

    Resets count as the new value; there is no extrapolation to the range
    edges. Samples within the range of a bucket's end are also counted in
    the next bucket, so each bucket sums on its own.
    """
    d = counter_deltas(samples, [metric], bucket_ms)
    range_us = range_ms * 1000
    d = d.withColumn("_b", bucket_start(F.col("_t"), bucket_ms * 1000)).withColumn("_home", F.lit(True))
    spill = (d.filter(F.col("_t") > F.col("_b") + F.lit(bucket_ms * 1000 - range_us))
             .withColumn("_b", F.col("_b") + F.lit(bucket_ms * 1000)).withColumn("_home", F.lit(False)))
    w = Window.partitionBy(*SERIES, "_b").orderBy("_t").rangeBetween(-(range_us - 1), 0)
    inc = F.sum("delta").over(w)
    out = d.unionByName(spill).withColumn("increase", inc).filter(F.col("_home"))
    return out.select("job", "instance", "ts", "increase",
                      (F.col("increase") / F.lit(range_ms / 1000.0)).alias("rate"))


def counter_throughput(samples: DataFrame, metrics: Sequence[str], step_ms: int = 60_000) -> DataFrame:
    """Per metric and step: summed deltas over all series, per second."""
    d = counter_deltas(samples, metrics)
    b = bucket_start(_ms(F.col("ts")), step_ms)
    return (d.groupBy("metric", b.alias("_b")).agg(F.sum("delta").alias("_inc"))
            .select("metric", F.timestamp_millis("_b").alias("minute_start"),
                    (F.col("_inc") / F.lit(step_ms / 1000.0)).alias("per_second")))


def metric_ratio(samples: DataFrame, numerator: str, denominator: str, step_ms: int = SCRAPE_STEP_MS) -> DataFrame:
    """One metric over another, matched on job and instance labels and step:
    latest numerator / latest denominator in each step holding both; null
    when the denominator is 0."""
    s = samples.filter(F.col("metric").isin(numerator, denominator))
    b = bucket_start(_ms(F.col("ts")), step_ms)
    latest = lambda which: F.max_by(F.when(F.col("metric") == which, F.col("value")),
                                    F.when(F.col("metric") == which, F.struct("ts", "value")))
    agg = (s.groupBy("job", "instance", b.alias("_b"))
           .agg(latest(numerator).alias("_num"), latest(denominator).alias("_den"),
                F.count_if(F.col("metric") == numerator).alias("_nn"),
                F.count_if(F.col("metric") == denominator).alias("_nd")))
    return agg.filter((F.col("_nn") > 0) & (F.col("_nd") > 0)).select(
        "job", "instance", F.timestamp_millis("_b").alias("step_start"),
        F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("ratio"))


def heap_metric(job: Column, part: str) -> Column:
    return F.concat(F.lit("flink_"), job, F.lit(f"_Status_JVM_Memory_Heap_{part}"))


def heap_usage_ratio(samples: DataFrame, jobs: Sequence[str] = ("jobmanager", "taskmanager"),
                     step_ms: int = SCRAPE_STEP_MS) -> DataFrame:
    """Per job, instance and scrape step holding both: latest heap used / latest heap max."""
    used_m, max_m = heap_metric(F.col("job"), "Used"), heap_metric(F.col("job"), "Max")
    s = samples.filter(F.col("job").isin(*jobs) & ((F.col("metric") == used_m) | (F.col("metric") == max_m)))
    b = bucket_start(_ms(F.col("ts")), step_ms)
    latest = lambda which: F.max_by(F.when(F.col("metric") == which, F.col("value")),
                                    F.when(F.col("metric") == which, F.struct("ts", "value")))
    agg = (s.groupBy("job", "instance", b.alias("_b"))
           .agg(latest(used_m).alias("_used"), latest(max_m).alias("_max"),
                F.count_if(F.col("metric") == used_m).alias("_nu"), F.count_if(F.col("metric") == max_m).alias("_nm")))
    return agg.filter((F.col("_nu") > 0) & (F.col("_nm") > 0)).select(
        "job", "instance", F.timestamp_millis("_b").alias("step_start"),
        F.when(F.col("_max") != 0, F.col("_used") / F.col("_max")).alias("ratio"))


# ---------------------------------------------------------------- sustained alerts

# The monitoring rules: (alert, kind of value, metric or metrics, test, duration ms, severity).
RULES = [
    ("ServiceDown", "gauge", "up", ("eq", 0.0), 60_000, "critical"),
    ("FlinkJobDown", "gauge", "flink_jobmanager_job_uptime", ("eq", 0.0), 120_000, "critical"),
    ("FlinkCheckpointFailing", "increase", "flink_jobmanager_job_numberOfFailedCheckpoints", ("gt", 3.0), 300_000, "warning"),
    ("FlinkJobRestarted", "gauge", "flink_jobmanager_job_numRestarts", ("gt", 0.0), 60_000, "warning"),
    ("FlinkHighHeapUsage", "ratio", ("flink_taskmanager_Status_JVM_Memory_Heap_Used",
                                     "flink_taskmanager_Status_JVM_Memory_Heap_Max"), ("gt", 0.9), 300_000, "warning"),
]


def _covered_steps(ms: Column, lookback_ms: int, step_ms: int) -> Column:
    """Steps t with ms in (t - lookback, t]."""
    first = F.when(F.pmod(ms, F.lit(step_ms)) == 0, ms).otherwise(bucket_start(ms, step_ms) + F.lit(step_ms))
    last_excl = ms + F.lit(lookback_ms)
    n = F.floor((last_excl - 1 - first) / F.lit(step_ms)).cast("int")
    return F.transform(F.sequence(F.lit(0), n), lambda i: first + i.cast("long") * F.lit(step_ms))


def values_at_steps(samples: DataFrame, metrics: Sequence[str], lookback_ms: int = LOOKBACK_MS,
                    step_ms: int = SCRAPE_STEP_MS) -> DataFrame:
    """Per series and evaluation step t: the latest sample in ``(t - lookback, t]``.

    Each sample is spread to the (few) steps it is visible at, then the
    latest per step wins. NaN values count as absent.
    """
    s = samples.filter(F.col("metric").isin(*metrics)).withColumn("_ms", _ms(F.col("ts")))
    at = s.withColumn("t", F.explode(_covered_steps(F.col("_ms"), lookback_ms, step_ms)))
    v = (at.groupBy(*SERIES, "t").agg(F.max_by(F.col("value"), F.struct(F.unix_micros("ts"), F.col("value"))).alias("v")))
    return v.withColumn("v", F.when(~F.isnan("v"), F.col("v")))


def increase_at_steps(samples: DataFrame, metric: str, lookback_ms: int = LOOKBACK_MS,
                      step_ms: int = SCRAPE_STEP_MS) -> DataFrame:
    """Per series and step t: summed counter deltas of samples in ``(t - lookback, t]``; NaN counts as absent."""
    d = counter_deltas(samples.filter(~F.isnan("value")), [metric]).withColumn("_ms", _ms(F.col("ts")))
    at = d.withColumn("t", F.explode(_covered_steps(F.col("_ms"), lookback_ms, step_ms)))
    return at.groupBy(*SERIES, "t").agg(F.sum("delta").alias("v"))


def _holds(v: Column, test: tuple[str, float]) -> Column:
    op, x = test
    return F.coalesce(v == x if op == "eq" else v > x, F.lit(False))


def rule_conditions(samples: DataFrame, step_ms: int = SCRAPE_STEP_MS) -> DataFrame:
    """Per rule, job, instance and step: whether the rule's condition holds."""
    parts = []
    for alert, kind, metric, test, duration, severity in RULES:
        if kind == "gauge":
            v = values_at_steps(samples, [metric], step_ms=step_ms).select("job", "instance", "t", "v")
        elif kind == "increase":
            v = increase_at_steps(samples, metric, step_ms=step_ms).select("job", "instance", "t", "v")
        else:
            used, mx = metric
            both = values_at_steps(samples, [used, mx], step_ms=step_ms)
            v = (both.groupBy("job", "instance", "t")
                 .agg(F.max(F.when(F.col("metric") == used, F.col("v"))).alias("_u"),
                      F.max(F.when(F.col("metric") == mx, F.col("v"))).alias("_m"))
                 .select("job", "instance", "t", F.when(F.col("_m") != 0, F.col("_u") / F.col("_m")).alias("v")))
        parts.append(v.select(F.lit(alert).alias("alert"), F.lit(severity).alias("severity"),
                              F.lit(duration).cast("long").alias("duration"), "job", "instance", "t",
                              _holds(F.col("v"), test).alias("holds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sustained_alerts(samples: DataFrame, step_ms: int = SCRAPE_STEP_MS) -> DataFrame:
    """Episodes of each rule that held without a break for the rule's duration.

    Conditions are evaluated at every step from the first to the last sample
    of the whole table. An episode is a maximal run of consecutive steps where
    the condition holds (gaps and islands). It fires at run start + duration
    and resolves at the first step after the run, null when the run reaches
    the last step.
    """
    span = samples.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    first, last = span.select(F.ceil(_ms(F.col("first")) / step_ms) * step_ms, bucket_start(_ms(F.col("last")), step_ms)).first()
    held = rule_conditions(samples, step_ms).filter(F.col("holds") & F.col("t").between(first, last))
    w = Window.partitionBy("alert", "job", "instance").orderBy("t")
    runs = held.withColumn("_run", F.col("t") - F.row_number().over(w) * F.lit(step_ms))
    episodes = (runs.groupBy("alert", "severity", "duration", "job", "instance", "_run")
                .agg(F.min("t").alias("_start"), F.max("t").alias("_end")))
    return episodes.filter(F.col("_end") - F.col("_start") >= F.col("duration")).select(
        "alert", "severity", "job", "instance",
        F.timestamp_millis(F.col("_start") + F.col("duration")).alias("fired_at"),
        F.when(F.col("_end") < F.lit(last), F.timestamp_millis(F.col("_end") + F.lit(step_ms))).alias("resolved_at"),
    )


def extrapolated_rate(samples: DataFrame, metric: str, range_ms: int = 60_000,
                      step_ms: int = SCRAPE_STEP_MS) -> DataFrame:
    """Counter increase and rate per evaluation step, extrapolated to the range
    edges the way the monitoring system's ``rate()`` does.

    At each step t, a series needs two samples in ``(t - range, t]``. The raw
    increase runs from the first to the last of them, counting resets. It is
    then stretched towards each edge of the range: by the distance to the
    edge when that is under 1.1 average sample intervals, else by half an
    interval; towards the start never further than the point where the
    counter would have been zero. ``rate`` divides by the range in seconds.
    Series without two samples in range (stale or new) give no row.
    """
    d = counter_deltas(samples, [metric]).withColumn("_ms", _ms(F.col("ts")))
    at = d.withColumn("t", F.explode(_covered_steps(F.col("_ms"), range_ms, step_ms)))
    per = at.groupBy(*SERIES, "t").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("_t", "value", "delta"), F.col("_t")).alias("f"),
        F.max_by(F.struct("_t", "value"), F.col("_t")).alias("l"),
        F.sum("delta").alias("dsum"),
    ).filter(F.col("n") >= 2)
    increase = F.col("dsum") - F.col("f.delta")
    sampled = (F.col("l._t") - F.col("f._t")) / F.lit(1e6)
    avg = sampled / (F.col("n") - 1)
    to_start = (F.col("f._t") / F.lit(1e6)) - (F.col("t") - F.lit(range_ms)) / F.lit(1e3)
    to_end = F.col("t") / F.lit(1e3) - F.col("l._t") / F.lit(1e6)
    to_zero = F.when((increase > 0) & (F.col("f.value") >= 0), sampled * (F.col("f.value") / increase))
    to_start = F.when(to_zero.isNotNull() & (to_zero < to_start), to_zero).otherwise(to_start)
    limit = avg * F.lit(1.1)
    stretch = (sampled + F.when(to_start < limit, to_start).otherwise(avg / 2)
               + F.when(to_end < limit, to_end).otherwise(avg / 2))
    extrapolated = F.try_divide(increase * stretch, sampled)
    return per.select("job", "instance", F.timestamp_millis("t").alias("ts"),
                      extrapolated.alias("increase"), (extrapolated / F.lit(range_ms / 1000.0)).alias("rate"))

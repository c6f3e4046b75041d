"""Monitoring operators on small made-up sample series, against values worked by hand."""

from __future__ import annotations

import datetime as dt

from cardwatch.operators import metrics
from cardwatch.sources.schemas import RUNTIME_SAMPLES

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def samples(spark, rows):
    return spark.createDataFrame([(m, j, i, T0 + dt.timedelta(seconds=s), float(v)) for m, j, i, s, v in rows],
                                 RUNTIME_SAMPLES)


def test_counter_rate_counts_resets_and_drops_copies(spark):
    m = "flink_taskmanager_job_task_numRecordsIn"
    rows = [(m, "taskmanager", "h:1", s, v) for s, v in [(0, 100), (15, 160), (15, 160), (30, 10), (45, 70)]]
    got = {r["ts"].replace(tzinfo=UTC): r["increase"] for r in metrics.counter_rate(samples(spark, rows), m).collect()}
    # deltas 0, 60, 10 (reset), 60; trailing minute sums
    assert [got[T0 + dt.timedelta(seconds=s)] for s in (0, 15, 30, 45)] == [0.0, 60.0, 70.0, 130.0]


def test_extrapolated_rate_matches_hand_computation(spark):
    m = "c"
    rows = [(m, "taskmanager", "h:1", s, v) for s, v in [(5, 10), (20, 25), (35, 40), (50, 55)]]
    got = {r["ts"].replace(tzinfo=UTC): r for r in metrics.extrapolated_rate(samples(spark, rows), m).collect()}
    r = got[T0 + dt.timedelta(seconds=60)]
    # samples at 5..50 s in (0, 60]: raw increase 45 over 45 s, average interval 15 s.
    # to start 5 s, but zero would be reached 45 * 10 / 45 = 10 s earlier -> 5 s; to end 10 s (< 16.5).
    assert abs(r["increase"] - 45 * (45 + 5 + 10) / 45) < 1e-9
    assert abs(r["rate"] - 60 / 60) < 1e-9


def test_sustained_alert_fires_after_its_duration_and_resolves(spark):
    rows = [("up", "jobmanager", "h:1", s, 1 if s < 30 or s >= 150 else 0) for s in range(0, 300, 15)]
    got = metrics.sustained_alerts(samples(spark, rows)).filter("alert = 'ServiceDown'").collect()
    assert len(got) == 1
    # value 0 visible from step 30 to step 135 (run of 8 steps, 105 s >= 60 s)
    assert got[0]["fired_at"].replace(tzinfo=UTC) == T0 + dt.timedelta(seconds=90)
    assert got[0]["resolved_at"].replace(tzinfo=UTC) == T0 + dt.timedelta(seconds=150)


def test_episodes_end_with_the_samples(spark):
    # The second host goes silent while down; the third goes down with its last sample.
    rows = [("up", "jobmanager", "h:1", s, 1) for s in range(0, 900, 15)]
    rows += [("up", "jobmanager", "h:2", s, 0) for s in range(0, 120, 15)]
    rows += [("up", "jobmanager", "h:3", s, 0 if s == 885 else 1) for s in range(0, 900, 15)]
    (alert,) = metrics.sustained_alerts(samples(spark, rows)).collect()
    assert (alert["instance"], alert["fired_at"].replace(tzinfo=UTC)) == ("h:2", T0 + dt.timedelta(seconds=60))
    assert alert["resolved_at"].replace(tzinfo=UTC) == T0 + dt.timedelta(seconds=105 + 300)
    assert metrics.sustained_alerts(samples(spark, rows).limit(0)).isEmpty()


def test_short_episode_does_not_fire(spark):
    rows = [("up", "jobmanager", "h:1", s, 0 if 30 <= s < 75 else 1) for s in range(0, 300, 15)]
    assert metrics.sustained_alerts(samples(spark, rows)).filter("alert = 'ServiceDown'").count() == 0


def test_a_missing_counter_value_raises_no_alert(spark):
    metric = "flink_jobmanager_job_numberOfFailedCheckpoints"
    rows = [(metric, "jobmanager", "h:1", s, float("nan") if s == 150 else 2) for s in range(0, 900, 15)]
    assert metrics.sustained_alerts(samples(spark, rows)).count() == 0


def test_heap_ratio_needs_both_metrics(spark):
    u, x = "flink_taskmanager_Status_JVM_Memory_Heap_Used", "flink_taskmanager_Status_JVM_Memory_Heap_Max"
    rows = [(u, "taskmanager", "h:1", 0, 50), (x, "taskmanager", "h:1", 1, 100), (u, "taskmanager", "h:1", 16, 10),
            (x, "taskmanager", "h:2", 0, 0), (u, "taskmanager", "h:2", 2, 5)]
    got = {(r["instance"], r["step_start"].replace(tzinfo=UTC)): r["ratio"]
           for r in metrics.heap_usage_ratio(samples(spark, rows)).collect()}
    assert got == {("h:1", T0): 0.5, ("h:2", T0): None}


def test_metric_ratio_matches_labels_and_steps(spark):
    rows = [("a", "j", "h:1", 0, 3), ("b", "j", "h:1", 2, 4), ("a", "j", "h:2", 0, 1), ("b", "j", "h:1", 20, 8)]
    got = {(r["instance"], r["step_start"].replace(tzinfo=UTC)): r["ratio"]
           for r in metrics.metric_ratio(samples(spark, rows), "a", "b").collect()}
    assert got == {("h:1", T0): 0.75}

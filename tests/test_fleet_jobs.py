"""Lockouts, error rates, batches, incidents, retries and resumed runs against plain loops and hand-made histories."""

import datetime as dt
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from humus.operators import features, tuning
from humus.operators.detection import detect_phase, sprt_scan
from humus.plans import readings as reading_jobs
from humus.profile import DEFAULT_PROFILE
from humus.streaming.incidents import INCIDENT_SCHEMA, follow_incidents


def takewhile(test, items):
    for x in items:
        if not test(x):
            return
        yield x


def test_each_setting_equals_its_own_run(spark, small):
    table = reading_jobs.readings(spark, small).select(*reading_jobs.READING_COLUMNS).withColumn("known", F.pmod(F.hash("id"), F.lit(6)))
    got = tuning.compare_error_rates(table, "known").collect()
    assert len(got) == 54 and len({(r.alpha_pct, r.beta_pct) for r in got if r.best}) == 1
    for a, b in ((1, 20), (10, 5)):
        profile = replace(DEFAULT_PROFILE, alpha=a / 100, beta=b / 100)
        rows = detect_phase(sprt_scan(table, profile), profile).select("known", "phase").collect()
        right = Counter(r.known for r in rows if r.phase == r.known)
        mine = [r for r in got if (r.alpha_pct, r.beta_pct) == (a, b)]
        assert {r.phase: r.correct for r in mine} == {k: right[k] for k in range(6)}
        assert mine[0].accuracy == pytest.approx(100 * sum(right.values()) / len(rows))


def test_composting_batches(spark):
    """A made-up history with a gap, a tie between phases, a day without a clock and a second batch."""
    days = [(1, 0), (2, 2), (5, 4), (6, 5), (6, 5), (6, 0), (9, 1), (10, 0), (11, 5), (11, 0), (12, 1)]
    rows = [(k, "a", dt.datetime(2024, 3, day, 10), phase, float(k)) for k, (day, phase) in enumerate(days)]
    rows += [(50, "a", dt.datetime(1970, 1, 1), 5, 0.0), (51, "b", dt.datetime(2024, 3, 1), 1, 9.0)]
    df = spark.createDataFrame(rows, "id long, device_id string, ts timestamp_ntz, phase int, health double")
    got = [(r.device_id, r.batch, r.first_day.day, r.last_day.day, r.mature_day and r.mature_day.day, r.days_to_mature, r.readings,
            r.health_mean) for r in features.compost_batches(df).orderBy("device_id", "batch").collect()]
    assert got == [("a", 1, 1, 6, 6, 5, 6, 2.5), ("a", 2, 9, 11, 11, 2, 4, 7.5), ("a", 3, 12, 12, None, None, 1, 10.0),
                   ("b", 1, 1, 1, None, None, 1, 9.0)]


def test_incidents_do_not_depend_on_how_readings_are_cut(spark):
    alerts = {"a": ["x", "xy", "y", "", "x", "x", "x", "y"], "b": ["", "y", "y"], "c": ["x"]}
    rows = [(10 * k + i, device, dt.datetime(2024, 3, 1, k), list(codes))
            for i, (device, history) in enumerate(alerts.items()) for k, codes in enumerate(history)]
    table = spark.createDataFrame(rows, "id long, device_id string, ts timestamp_ntz, alerts array<string>")
    wanted = {("a", "x", 0, 2, 20), ("a", "y", 10, 2, 30), ("a", "x", 40, 3, 70), ("a", "y", 70, 1, None), ("b", "y", 11, 2, None),
              ("c", "x", 2, 1, None)}
    for cuts in ([0, 100], [0, 11, 12, 25, 45, 55, 100]):
        found, closed = spark.createDataFrame([], INCIDENT_SCHEMA), []
        for low, high in zip(cuts, cuts[1:]):
            rows = follow_incidents(table.where((F.col("id") >= low) & (F.col("id") < high)), found).collect()
            closed += [r for r in rows if r.closed_by is not None]
            found = spark.createDataFrame([r for r in rows if r.closed_by is None], INCIDENT_SCHEMA)
        got = [*closed, *found.collect()]
        assert {(r.device_id, r.alert, r.first_id, r.readings, r.closed_by) for r in got} == wanted and len(got) == len(wanted)
        assert all(r.start_ts.hour == r.first_id // 10 for r in got)


def test_retries_are_removed_once(spark, small, scratch_dir):
    table = reading_jobs.readings(spark, small)
    sent = Counter((r.device_id, r.ts, r.temperature, r.moisture, r.gas, r.raw_payload) for r in table.collect())
    extra = Counter()
    for key, n in sent.items():
        extra[key[0]] += n - 1
    got = {r.device_id: r for r in reading_jobs.remove_retries(spark, small).collect()}
    assert {k: r.removed for k, r in got.items()} == dict(extra) and sum(extra.values()) > 0
    assert sum(r.kept for r in got.values()) == len(sent)
    assert all(r.phase_changed == 0 and r.health_before == pytest.approx(r.health_after) for r in got.values() if not r.removed)
    clean = table.dropDuplicates(["device_id", "ts", "temperature", "moisture", "gas", "raw_payload"])
    clean.write.parquet(os.path.join(scratch_dir, "readings.parquet"))
    assert {r.removed for r in reading_jobs.remove_retries(spark, scratch_dir).collect()} == {0}


def test_resumed_runs_equal_one(spark, small):
    rows = reading_jobs.detector_resume(spark, small).collect()
    n = reading_jobs.readings(spark, small).count()
    assert {r.mismatches for r in rows} == {0}
    sizes = Counter()
    for r in rows:
        if (r.sensor, r.phase) == ("gas", 0):
            sizes[r.run] += r.readings
    assert [sizes[k + 1] for k in range(4)] == [sum(4 * i // n == k for i in range(n)) for k in range(4)]
    last = {(r.device_id, r.sensor, r.phase): (r.s, r.detections) for r in rows if r.run == 4}
    state = reading_jobs.detector_state(spark, small).collect()
    assert {k: (round(s, 4), d) for k, (s, d) in last.items()} == {
        (r.device_id, r.sensor, r.phase): (pytest.approx(r.cusum, abs=1e-4), r.detections) for r in state}

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from humus.operators.detection import detect_phase, detector_state, sprt_scan
from humus.operators.enrich import enrich_readings
from humus.profile import DEFAULT_PROFILE, SENSORS

SCHEMA = "id BIGINT, device_id STRING, ts TIMESTAMP_NTZ, temperature DOUBLE, moisture DOUBLE, gas DOUBLE"

# Nine readings of one device, in arrival order, and what the detector and health
# index give for each of them from an empty state.
WORKED = [
    (1, 25.1, 70.4, 65.2, 0, 0.7548, (0, 0, 0), 100.0),
    (2, 45, 55, 180, 3, 0.4973, (0, -1.1429, 0), 100.0),
    (3, 54.3, 48.2, 185.6, 3, 0.4985, (0, -0.3429, 0), 100.0),
    (4, 71, 37, 520, 2, 0.8117, (0, 0, 0), 100.0),
    (5, 40, 45, 300, 3, 0.5452, (-1.5625, 1.7143, -2.0408), 100.0),
    (6, 30, 44, 100, 3, 0.3447, (0, 0, 0), 100.0),
    (7, 22, 40, 50, 5, 0.5428, (0, 0, 0), 100.0),
    (8, 95, 5, 900, 0, 0.1667, (0, 0, 0), 0.0),
    (9, 36, 80, 125, 0, 0.6547, (0, 0, 0), 82.14),
]


def worked_frame(spark, device="dev"):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(i, device, t0 + dt.timedelta(minutes=i), float(t), float(m), float(g)) for i, t, m, g, *_ in WORKED]
    return spark.createDataFrame(rows, SCHEMA)


def test_worked_vector(spark):
    out = {r["id"]: r for r in enrich_readings(worked_frame(spark)).collect()}
    for i, _, _, _, phase, post, cusums, health in WORKED:
        r = out[i]
        assert r["phase"] == phase, i
        assert r["posterior"] == pytest.approx(post, abs=1e-4), i
        assert (r["cusum_t"], r["cusum_m"], r["cusum_g"]) == pytest.approx(cusums, abs=1e-4), i
        assert r["health"] == pytest.approx(health, abs=1e-2), i


def test_final_state_and_detections(spark):
    state = detector_state(sprt_scan(worked_frame(spark)))
    rows = {(r["sensor"], r["phase"]): r for r in state.collect()}
    assert [rows[("temperature", p)]["detections"] for p in range(6)] == [6, 3, 1, 5, 2, 0]
    assert [rows[("moisture", p)]["detections"] for p in range(6)] == [6, 4, 1, 3, 1, 1]
    assert [rows[("gas", p)]["detections"] for p in range(6)] == [5, 3, 2, 6, 2, 0]
    assert rows[("temperature", 4)]["cusum"] == pytest.approx(-0.9)
    assert rows[("gas", 0)]["cusum"] == pytest.approx(2.7083)
    assert rows[("gas", 4)]["cusum"] == pytest.approx(1.0864)
    nonzero = {k for k, r in rows.items() if r["cusum"] != 0}
    assert nonzero == {("temperature", 4), ("gas", 0), ("gas", 4)}
    a = DEFAULT_PROFILE.threshold_a
    assert all(r["threshold_a"] == a for r in rows.values())


def test_state_matters(spark):
    lone = worked_frame(spark).filter(F.col("id") == 3)
    r = enrich_readings(lone).collect()[0]
    assert r["phase"] == 1
    assert r["posterior"] == pytest.approx(0.4617, abs=1e-4)
    assert (r["cusum_t"], r["cusum_m"], r["cusum_g"]) == pytest.approx((0, 0.8, 0), abs=1e-4)


def test_resume_from_saved_state_equals_one_run(spark):
    df = worked_frame(spark)
    whole = {r["id"]: r for r in enrich_readings(df).collect()}
    first = df.filter(F.col("id") <= 4)
    state = detector_state(sprt_scan(first), rounded=False)
    rest = {r["id"]: r for r in enrich_readings(df.filter(F.col("id") > 4), initial=state).collect()}
    for i in range(5, 10):
        for c in ("phase", "posterior", "cusum_t", "cusum_m", "cusum_g", "health"):
            assert rest[i][c] == whole[i][c]


def test_devices_are_independent_and_case_sensitive(spark):
    a = worked_frame(spark, "NODE_A")
    b = worked_frame(spark, "node_a").withColumn("id", F.col("id") + 100)
    both = enrich_readings(a.unionByName(b), partitions=3).collect()
    by_dev = {}
    for r in both:
        by_dev.setdefault(r["device_id"], []).append((r["id"] % 100, r["phase"], r["cusum_m"]))
    assert sorted(by_dev["NODE_A"]) == sorted(by_dev["node_a"])


def test_phases_are_fused_by_methods_that_the_jvm_compiles(spark, capsys):
    rows = spark.range(10).selectExpr("id", "array_repeat(0.5D, 18) AS _s", *[f"rand(1) * 50 AS {s}" for s in SENSORS]).checkpoint()
    detect_phase(rows).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM interprets longer methods

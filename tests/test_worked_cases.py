"""Worked cases for formulas, thresholds, ties and the gate's rules, on small made-up frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from humus.operators import conditioning as C
from humus.operators import features, health, rollups
from humus.operators.ingest import validate
from humus.sources.payloads import normalize_readings

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
READING = "id BIGINT, device_id STRING, ts TIMESTAMP_NTZ, temperature DOUBLE, moisture DOUBLE, gas DOUBLE"


def test_moisture_calibration_points(spark):
    df = spark.createDataFrame([(r,) for r in (3300, 3150, 2200, 1300, 1000)], "raw INT")
    got = [r[0] for r in df.select(C.calibrate_moisture(F.col("raw"))).collect()]
    assert got == pytest.approx([0.0, 2.125, 50.0, 93.5, 100.0])


def test_gas_ppm_points(spark):
    df = spark.createDataFrame([(r,) for r in (62, 1000, 2048, 2500, 3000, 4033)], "raw INT")
    got = [r[0] for r in df.select(C.gas_ppm(F.col("raw"), F.lit(10.0))).collect()]
    assert got[0] is None and got[5] is None
    assert got[1:5] == pytest.approx([4.3549, 110.6245, 399.8044, 1000.0], abs=1e-4)


def test_hold_repeats_last_output_not_last_input():
    node = C.NodeState()
    outs = [node.step(i * 700, t, 50.0, None)[1] for i, t in enumerate([20.0, 30.0, None])]
    assert outs == pytest.approx([20.0, 25.0, 25.0])


def test_throttle_is_not_a_fixed_window():
    node = C.NodeState()
    kept = [s for s in (0, 59, 61, 120, 121) if node.step(s * 1000, 20.0, 50.0, 100.0)[4]]
    assert kept == [0, 61, 121]


def test_reboot_starts_a_new_session():
    node = C.NodeState()
    node.step(5000, 20.0, 50.0, 100.0)
    session, t, *_ = node.step(1000, None, 50.0, None)
    assert session == 2 and t == 25.0


def test_alert_bounds_are_strict(spark):
    df = spark.createDataFrame([(38.0, 72.0, 500.0, 70.0, 40.0), (37.9, 50.0, 500.1, 70.1, 39.99)],
                               "moisture DOUBLE, x DOUBLE, gas DOUBLE, temperature DOUBLE, health DOUBLE")
    rows = df.select(health.alerts_expr().alias("a")).collect()
    assert rows[0]["a"] == []
    assert rows[1]["a"] == ["MOISTURE_LOW", "GAS_CRITICAL", "TEMP_CRITICAL", "IKK_CRITICAL"]
    rec = df.select(health.recommendation_expr(health.alerts_expr())).collect()
    assert rec[0][0] == health.ALL_NORMAL
    assert rec[1][0].count("—") == 4


def test_advisories_order_and_ok(spark):
    df = spark.createDataFrame([(40.0, 360.0, 71.0, 30.0), (50.0, 100.0, 30.0, 90.0)],
                               "moisture DOUBLE, gas DOUBLE, temperature DOUBLE, health DOUBLE")
    rows = [[(a["level"], a["code"]) for a in r[0]] for r in df.select(health.advisories_expr()).collect()]
    assert rows[0] == [("warning", "moisture_low"), ("warning", "gas_high"), ("critical", "temperature_high"),
                       ("critical", "health_low")]
    assert rows[1] == [("ok", "ok")]


def test_hourly_mode_tie_goes_to_first_seen_phase(spark):
    rows = [(i, "d", T0 + dt.timedelta(minutes=i), 10.0 * i, 50.0, 100.0, p, 100.0)
            for i, p in zip((1, 2, 3, 4), (3, 1, 1, 3))]
    df = spark.createDataFrame(rows, READING + ", phase INT, health DOUBLE")
    out = rollups.hourly_rollup(df).collect()[0]
    assert out["phase_mode"] == 3
    assert out["sample_count"] == 4


def test_population_std_in_rollup_sample_std_in_rolling(spark):
    rows = [(1, "d", T0, 10.0, 50.0, 1.0, 0, 100.0), (2, "d", T0 + dt.timedelta(minutes=1), 20.0, 50.0, 1.0, 0, 100.0)]
    df = spark.createDataFrame(rows, READING + ", phase INT, health DOUBLE")
    assert rollups.hourly_rollup(df).collect()[0]["temperature_std"] == 5.0
    roll = features.rolling_stats(df).orderBy("id").collect()
    assert [r["temperature_roll_std"] for r in roll] == pytest.approx([0.0, 7.0711], abs=1e-4)


def test_ratio_reads_zero_gas_as_one_in_training_and_max_in_scoring(spark):
    df = spark.createDataFrame([(1, "d", T0, 30.0, 50.0, 0.5)], READING)
    train = features.ratio_features(df).collect()[0]["temperature_gas_ratio"]
    alone = features.standalone_features(df).collect()[0]["temperature_gas_ratio"]
    assert train == pytest.approx(60.0) and alone == pytest.approx(30.0)


# Payload bodies below are made up for the test.
BODIES = [
    (1, "{}"),
    (2, "not json"),
    (3, '{"moisture": 50, "gas": 100}'),
    (4, '{"suhu": null, "moisture": 50, "gas": 100}'),
    (5, '{"suhu": "NaN", "moisture": 50, "gas": 100}'),
    (6, '{"suhu": "54.3", "moisture": 50, "gas": 100}'),
    (7, '{"suhu": 50, "moisture": 50, "gas": 1000}'),
    (8, '{"suhu": 50, "moisture": 50, "gas": 1000.1}'),
    (9, '{"suhu": 50, "moisture": 50, "gas": 100, "timestamp": "2024-03-01T10:00:00+00:00"}'),
    (10, '{"suhu": 50, "moisture": 50, "gas": 100, "timestamp": "2024-02-30 10:00:00"}'),
    (11, '{"suhu": "12,5", "moisture": 50, "gas": 100}'),
    (12, '{"suhu": 50, "moisture": 50, "gas": 100, "device_id": "  NODE_X \\t"}'),
]


def test_validation_first_failure_wins(spark):
    df = spark.createDataFrame([(i, T0, "10.0.0.1", b) for i, b in BODIES],
                               "id BIGINT, received_at TIMESTAMP_NTZ, remote_addr STRING, body STRING")
    reasons = {r["id"]: r["reject_reason"] for r in validate(df).collect()}
    assert reasons == {1: "bad_json", 2: "bad_json", 3: "missing_suhu", 4: "non_numeric_suhu",
                       5: "non_numeric_suhu", 6: None, 7: None, 8: "out_of_range_gas", 9: None,
                       10: "bad_timestamp", 11: "non_numeric_suhu", 12: None}
    norm = {r["id"]: r for r in normalize_readings(validate(df)).collect()}
    assert norm[9]["ts"] == dt.datetime(2024, 3, 1, 18, 0, 0)
    assert norm[6]["ts"] == T0 and norm[6]["device_id"] == "D1R32_01" and norm[6]["temperature"] == 54.3
    assert norm[12]["device_id"] == "NODE_X"


REQ = ("id BIGINT, ts TIMESTAMP_NTZ, method STRING, path STRING, params MAP<STRING,STRING>, remote_addr STRING, "
       "cf_ip STRING, real_ip STRING, forwarded_for STRING, content_type STRING, content_length BIGINT, "
       "user_agent STRING, key_ok BOOLEAN")


def _requests(spark, rows):
    full = [(i, ts, m, p, {}, "10.0.1.5", None, None, None, "application/json", 100, "ESP32HTTPClient", k)
            for i, ts, m, p, k in rows]
    return spark.createDataFrame(full, REQ)


def test_previous_rows_cross_sparse_days(spark):
    # Made-up readings: one a day for two days, then two on the third day.
    rows = [(1, "d", dt.datetime(2024, 3, 1, 9), 10.0, 50.0, 1.0), (2, "d", dt.datetime(2024, 3, 2, 9), 20.0, 50.0, 1.0),
            (3, "d", dt.datetime(2024, 3, 3, 9), 40.0, 50.0, 1.0), (4, "d", dt.datetime(2024, 3, 3, 10), 70.0, 50.0, 1.0)]
    df = spark.createDataFrame(rows, READING)
    out = {r["id"]: r for r in features.add_features(df).collect()}
    assert [out[i]["d_temperature"] for i in (1, 2, 3, 4)] == [0.0, 10.0, 20.0, 30.0]
    assert [out[i]["temperature_roll_mean"] for i in (1, 2, 3, 4)] == pytest.approx([10.0, 15.0, 70 / 3, 130 / 3])
    assert out[4]["temperature_roll_std"] == pytest.approx(25.166115, abs=1e-6)


def test_segments_continue_across_days(spark):
    rows = [(i, "d", dt.datetime(2024, 3, 1 + i // 2, 9 + i % 2), 30.0, 50.0, 100.0, p)
            for i, p in enumerate([0, 0, 0, 1, 1, 0])]
    df = spark.createDataFrame(rows, READING + ", phase INT").withColumn("phase_name", F.lit("x"))
    segs = sorted((r["seq"], r["phase"], r["rows"], r["end_ts"] is None) for r in features.phase_segments(df).collect())
    assert segs == [(1, 0, 3, False), (2, 1, 2, False), (3, 0, 1, True)]

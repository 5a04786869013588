"""Cases that break easily: empty writes, session time zones, long rule lists, resumed scans, odd names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from humus.functions.time import truncated, wall_clock
from humus.operators import detection
from humus.operators.conditioning import TrailingMean
from humus.sources.export import read_csv, write_csv
from humus.sources.payloads import strip_api_key

T0 = dt.datetime(2024, 3, 10, 2, 30, 15)


def payloads(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i), "10.0.0.1", body) for i, body in rows],
                                 "id long, received_at timestamp_ntz, remote_addr string, body string")


@pytest.mark.parametrize("raw, kept", [
    ('{"a":1,"api_key":"k","b":2}', '{"a":1,"b":2}'), ('{"api_key":"k"}', "{}"), ('{"a":1.50,"api_key":["k"]}', '{"a":1.50}'),
    ('{"api\\u005fkey":{"k":1},"b":[1e5, "é"]}', '{"b":[1e5,"é"]}'), ('{"a": 1}', '{"a": 1}'), ("{'API_key':'k'}", "{'"),
    ('{"a":1,"api_key":"k', '{"a":1'), (None, None),
])
def test_no_key_is_kept(spark, raw, kept):
    row = spark.createDataFrame([(raw,)], "raw string").select(strip_api_key(F.col("raw"))).first()
    assert row[0] == kept


def test_times_do_not_depend_on_the_session_zone(spark):
    times = spark.createDataFrame([(T0, str(T0))], "ts timestamp_ntz, text string")
    wanted = (T0.replace(minute=0, second=0), T0.replace(second=0), T0, T0)
    for zone in ("America/New_York", "UTC"):  # 02:30 does not exist on this day in New York
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = times.select(*[truncated(u, F.col("ts")) for u in ("hour", "minute", "second")], wall_clock(F.col("text"))).first()
        assert tuple(got) == wanted


def test_resumed_scan_keeps_each_device_in_one_task(spark):
    rows = [(i, f"N{i % 5}", 30.0 + i % 40, 50.0 + i % 7, 100.0 + i % 90) for i in range(2000)]
    readings = spark.createDataFrame(rows, "id long, device_id string, temperature double, moisture double, gas double").repartition(6)
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        whole = {r.id: r._s for r in detection.sprt_scan(readings).collect()}
        first = detection.sprt_scan(readings.where("id < 1000"))
        state = detection.detector_state(detection.detect_phase(first), rounded=False)
        later = detection.sprt_scan(readings.where("id >= 1000"), initial=state).collect()
        assert all(r._s == whole[r.id] for r in later) and len(later) == 1000
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        for k, v in before.items():
            spark.conf.set(k, v)


def test_csv_keeps_spaces_and_empty_names(spark, scratch_dir):
    df = spark.createDataFrame([(" N1 ", 1.5), ("", 2.0), (None, None), ('a,"b"', 0.0)], "device_id string, x double")
    write_csv(df, f"{scratch_dir}/csv")
    key = lambda r: str(r)
    assert sorted(read_csv(spark, f"{scratch_dir}/csv", df.schema).collect(), key=key) == sorted(df.collect(), key=key)


def test_trailing_mean_repeats_its_mean_for_missing_inputs():
    series = TrailingMean(25.0)
    assert [series.add(x) for x in (20.0, 30.0, None)] == [20.0, 25.0, 25.0]
    assert [TrailingMean(100.0).add(float("nan"))] == [100.0]
    assert [series.add(float(x)) for x in range(10)][-1] == sum(range(2, 10)) / 8

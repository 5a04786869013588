"""Fleet summaries, histories and replies over whole tables, against NumPy and plain loops."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from humus.operators import detection, health, rollups
from humus.plans import readings as R
from humus.sources import export

SENSORS = ("temperature", "moisture", "gas")


@pytest.fixture(scope="module")
def rich(spark, small):
    return R.enriched(spark, small).checkpoint()


@pytest.fixture(scope="module")
def rows(rich):
    return [r.asDict(recursive=True) for r in rich.collect()]


def measures(rows):
    groups = {}
    for r in rows:
        for s in SENSORS:
            groups.setdefault((r["phase"], s), []).append(r[s])
    return {k: np.array(sorted(v)) for k, v in groups.items()}


def test_fleet_status(rich, rows):
    last = max(rows, key=lambda r: r["id"])
    devices = sorted({r["device_id"] for r in rows})
    assert tuple(rollups.fleet_status(rich).first()) == (
        len(rows), len(devices), devices, last["id"], last["device_id"], last["ts"], last["phase_name"], last["health"])


def test_latest_reading_is_the_last_to_arrive(spark, small, rows):
    got = R.latest_overall(spark, small).first().asDict()
    last = max(rows, key=lambda r: r["id"])
    assert got == {c: last[c] for c in got} and "phase_name" in got


def test_box_statistics_per_phase(rich, rows):
    got = {(r["phase"], r["sensor"]): tuple(r)[2:] for r in rollups.phase_distribution(rich).collect()}
    expected = {}
    for key, v in measures(rows).items():
        if len(v) < 10:
            continue
        q1, median, q3 = np.percentile(v, [25, 50, 75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        expected[key] = pytest.approx((len(v), q1, median, q3, q3 - q1, inside.min(), inside.max(), len(v) - len(inside)))
    assert got == expected and got


def test_approximate_quartiles_stay_within_the_rank_error(rich, rows):
    groups = measures(rows)
    for r in rollups.phase_distribution_approx(rich).collect():
        v = groups[r["phase"], r["sensor"]]
        assert r["n"] == len(v)
        for p, value in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            slack = 1 + len(v) / 10000
            assert np.searchsorted(v, value, "left") - slack <= p * len(v) <= np.searchsorted(v, value, "right") + slack


def test_density_per_phase(rich, rows):
    got = {}
    for r in rollups.phase_density(rich, points=20).collect():
        got.setdefault((r["phase"], r["sensor"]), {})[r["k"]] = (r["point"], r["density"])
    seen = 0
    for key, v in measures(rows).items():
        spread = min(v.std(ddof=1), np.subtract(*np.percentile(v, [75, 25])) / 1.349) if len(v) > 1 else 0.0
        if spread == 0:
            assert key not in got
            continue
        h = 1.059 * spread * len(v) ** -0.2
        for k, x in enumerate(np.linspace(v[0], v[-1], 20)):
            density = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
            assert got[key][k] == pytest.approx((x, density), rel=1e-6)
            seen += 1
    assert seen == 20 * len(got) > 0


def test_history_keeps_the_oldest_rows_of_the_span(rich, rows):
    as_of = max(r["ts"] for r in rows) - dt.timedelta(hours=5)
    got = {}
    for r in R.history(rich, as_of, hours=48, limit=3).orderBy("ts", "id").collect():
        got.setdefault(r["device_id"], []).append(r["id"])
    expected = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["id"])):
        if r["ts"] >= as_of - dt.timedelta(hours=48):
            expected.setdefault(r["device_id"], []).append(r["id"])
    assert got == {d: ids[:3] for d, ids in expected.items()} and got


def test_history_documents_survive_json(spark, rich, scratch_dir):
    as_of = dt.datetime(2024, 3, 2)
    docs = export.history_documents(rich.select("device_id", "ts", "id", "health"), as_of, 24, 5000)
    export.write_json(docs, f"{scratch_dir}/documents")
    read = [json.loads(r[0]) for r in spark.read.text(f"{scratch_dir}/documents").collect()]
    counts = {r["device_id"]: r["count"] for r in rich.groupBy("device_id").count().collect()}
    assert {d["device_id"]: d["count"] for d in read} == counts
    for d in read:
        assert d["hours"] == 24 and d["limit"] == 5000 and d["since"].startswith("2024-03-01T00:00")
        assert [(x["ts"], x["id"]) for x in d["data"]] == sorted((x["ts"], x["id"]) for x in d["data"])
        assert len(d["data"]) == d["count"]


def test_reply_to_a_payload(rich, rows):
    reply = export.ingest_response(health.with_alerts(rich)).orderBy("id").first().asDict(recursive=True)
    r = min(rows, key=lambda r: r["id"])
    assert reply["status"] == "ok" and reply["sensors"] == {s: r[s] for s in SENSORS}
    assert reply["analysis"] == {
        "phase": r["phase"], "phase_name": r["phase_name"], "health": r["health"],
        "scores": {k: r[k] for k in ("s_t", "s_m", "s_g")},
        "sprt": {k: r[k] for k in ("cusum_t", "cusum_m", "cusum_g")}}


def test_trace_splits_each_sum_by_sign(rich, rows):
    got = {(r["id"], r["series"]): (r["value"], r["positive"], r["negative"]) for r in detection.cusum_trace(rich).collect()}
    assert got == {(r["id"], s): (r[s], max(r[s], 0.0), min(r[s], 0.0)) for r in rows for s in ("cusum_t", "cusum_m", "cusum_g")}


def test_health_bands_start_at_their_lower_bound(spark):
    df = spark.createDataFrame([(h,) for h in (100.0, 80.0, 79.99, 60.0, 59.99, 40.0, 39.99, 0.0)], "h DOUBLE")
    assert [r[0] for r in df.select(health.band_expr(F.col("h"))).collect()] == [
        "optimal", "optimal", "good", "good", "attention", "attention", "critical", "critical"]


def test_unknown_phases_take_the_first_phase(spark):
    df = spark.createDataFrame([(0,), (4,), (6,), (-1,), (None,)], "phase INT")
    got = {r["phase"]: (r["phase_name"], r["gas_hi"]) for r in detection.with_phase_info(df).collect()}
    assert len(got) == 5 and got[6] == got[-1] == got[None] == got[0] != got[4]


def test_hourly_bands(spark):
    stats = {"temperature": (20.0, 2.0, 17.0, 24.0), "moisture": (50.0, None, 50.0, 50.0), "gas": (90.0, 5.0, 80.0, 99.0)}
    row = {"device_id": "a", "hour_bucket": dt.datetime(2024, 3, 1, 7)}
    schema = "device_id STRING, hour_bucket TIMESTAMP_NTZ"
    for s, values in stats.items():
        for name, v in zip(("mean", "std", "min", "max"), values):
            row[f"{s}_{name}"] = v
            schema += f", {s}_{name} DOUBLE"
    got = {r["sensor"]: tuple(r)[3:] for r in rollups.rollup_bands(spark.createDataFrame([tuple(row.values())], schema)).collect()}
    assert got == {"temperature": (20.0, 18.0, 22.0, 17.0, 24.0), "moisture": (50.0, 50.0, 50.0, 50.0, 50.0),
                   "gas": (90.0, 85.0, 95.0, 80.0, 99.0)}

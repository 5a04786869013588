"""Queries whose result SQL states directly, compared with their reference SQL on DuckDB."""

import os

import pytest

from humus.plans import conditioning as CN
from humus.plans import gate as GT
from humus.plans import readings as R
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    ("llr_matrix", R.llr_matrix, R.LLR_MATRIX_SQL, ["id", "sensor", "phase"]),
    ("phase_likelihoods", R.phase_likelihoods, R.PHASE_LIKELIHOODS_SQL, ["id", "phase"]),
    ("sensor_status", R.sensor_status, R.SENSOR_STATUS_SQL, ["id"]),
    ("lookback_window", R.lookback_window, R.LOOKBACK_WINDOW_SQL, ["id"]),
    ("deltas", R.deltas, R.DELTAS_SQL, ["id"]),
    ("rolling_stats", R.rolling_stats, R.ROLLING_STATS_SQL, ["id"]),
    ("oversample_adc", CN.oversample_adc, CN.OVERSAMPLE_ADC_SQL, ["id"]),
    ("guard_probe_temperature", CN.guard_probe_temperature, CN.GUARD_PROBE_TEMPERATURE_SQL, ["id"]),
    ("calibrate_moisture", CN.calibrate_moisture, CN.CALIBRATE_MOISTURE_SQL, ["id"]),
    ("attach_baseline", CN.attach_baseline, CN.ATTACH_BASELINE_SQL, ["device_id"]),
    ("gas_ppm", CN.gas_ppm, CN.GAS_PPM_SQL, ["id"]),
    ("calibrate_gas_baselines", CN.calibrate_gas_baselines, CN.CALIBRATE_GAS_BASELINES_SQL, ["device_id"]),
    ("moving_average", CN.moving_average, CN.MOVING_AVERAGE_SQL, ["id"]),
    ("request_integrity", GT.request_integrity, GT.REQUEST_INTEGRITY_SQL, ["id"]),
    ("active_blocks", GT.active_blocks, GT.ACTIVE_BLOCKS_SQL, ["ip"]),
    ("boot_sessions", CN.boot_sessions, CN.BOOT_SESSIONS_SQL, ["device_id", "session"]),
    ("audit_event_counts", GT.audit_event_counts, GT.AUDIT_EVENT_COUNTS_SQL, ["day", "event"]),
    ("sanitize_request_params", GT.sanitize_request_params, GT.SANITIZE_REQUEST_PARAMS_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, job, sql, key, scale):
    folder = os.path.join(data_dir, scale)
    rows = [r.asDict() for r in job(spark, folder).collect()]
    ref = duck_rows(folder, sql)
    assert_same_rows(rows, ref, key, tol=1e-9)


def test_active_blocks_at_larger_scale(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = [r.asDict() for r in GT.active_blocks(spark, folder).collect()]
    ref = duck_rows(folder, GT.ACTIVE_BLOCKS_SQL)
    assert ref, "the larger tables hold live blocks at the report time"
    assert_same_rows(rows, ref, ["ip"])

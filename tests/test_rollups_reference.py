"""Rollups of enriched readings against SQL over the same enriched rows."""

import os

import duckdb
import pytest

from humus.operators import rollups
from humus.operators.health import alerts_expr
from humus.plans import readings as R
from tests.helpers import assert_same_rows

HOURLY_SQL = """
WITH b AS (SELECT *, date_trunc('hour', ts) AS hour_bucket FROM e),
m AS (SELECT device_id, hour_bucket, phase, count(*) AS n, min(id) AS first_id FROM b GROUP BY ALL),
mode AS (SELECT device_id, hour_bucket, arg_max(phase, n * 1e12 - first_id) AS phase_mode FROM m GROUP BY ALL)
SELECT device_id, hour_bucket,
  avg(temperature) AS temperature_mean, min(temperature) AS temperature_min, max(temperature) AS temperature_max,
  stddev_pop(temperature) AS temperature_std, avg(moisture) AS moisture_mean, min(moisture) AS moisture_min,
  max(moisture) AS moisture_max, stddev_pop(moisture) AS moisture_std, avg(gas) AS gas_mean, min(gas) AS gas_min,
  max(gas) AS gas_max, stddev_pop(gas) AS gas_std, avg(health) AS health_mean, min(health) AS health_min,
  max(health) AS health_max, any_value(phase_mode) AS phase_mode, count(*) AS sample_count
FROM b JOIN mode USING (device_id, hour_bucket) GROUP BY device_id, hour_bucket
"""

DAILY_SQL = """
SELECT device_id, CAST(ts AS DATE) AS day, avg(temperature) AS temperature_mean, min(temperature) AS temperature_min,
  max(temperature) AS temperature_max, avg(moisture) AS moisture_mean, min(moisture) AS moisture_min,
  max(moisture) AS moisture_max, avg(gas) AS gas_mean, max(gas) AS gas_max, avg(health) AS health_mean,
  min(health) AS health_min, count(*) AS count
FROM e GROUP BY ALL
"""

PHASE_SQL = """
SELECT device_id, phase, avg(temperature) AS temperature_mean, min(temperature) AS temperature_min,
  max(temperature) AS temperature_max, avg(moisture) AS moisture_mean, max(moisture) AS moisture_max,
  avg(gas) AS gas_mean, max(gas) AS gas_max, avg(health) AS health_mean, count(*) AS count,
  min(ts) AS first_seen, max(ts) AS last_seen
FROM e GROUP BY ALL
"""

ALERT_SQL = """
SELECT device_id, CAST(ts AS DATE) AS day, alert, count(*) AS readings FROM (SELECT device_id, ts, unnest(alerts) AS alert FROM e)
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def enriched_rows(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "sf0.01")
    rich = R.enriched(spark, folder).withColumn("alerts", alerts_expr()).drop("_s", "_d").checkpoint()
    path = str(tmp_path_factory.mktemp("enriched") / "e.parquet")
    rich.write.parquet(path)
    return rich, path


def _sql(path, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW e AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("name,fn,sql,key", [
    ("hourly", rollups.hourly_rollup, HOURLY_SQL, ["device_id", "hour_bucket"]),
    ("daily", rollups.daily_rollup, DAILY_SQL, ["device_id", "day"]),
    ("phase", rollups.phase_rollup, PHASE_SQL, ["device_id", "phase"]),
    ("alerts", rollups.daily_alert_counts, ALERT_SQL, ["device_id", "day", "alert"]),
])
def test_rollup_matches_sql(enriched_rows, name, fn, sql, key):
    rich, path = enriched_rows
    got = [r.asDict() for r in fn(rich).collect()]
    ref = _sql(path, sql)
    # Statistics are rounded to 3 decimals on our side only, so allow that much.
    assert_same_rows(got, ref, key, tol=6e-4)

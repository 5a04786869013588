"""Jobs over raw sensor-node ticks and gas calibration samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humus.operators import conditioning as C
from humus.sources.tables import read_table
from humus.sources.workspace import job_folder


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_samples")


def baselines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "baselines")


def oversample_adc(spark: SparkSession, folder: str) -> DataFrame:
    return samples(spark, folder).select(
        "id", C.oversample(F.col("moisture_adc")).alias("moisture_raw"), C.oversample(F.col("gas_adc")).alias("gas_raw")
    )


def guard_probe_temperature(spark: SparkSession, folder: str) -> DataFrame:
    valid, temperature = C.guard_temperature(F.col("probe_c"))
    return samples(spark, folder).select("id", valid.alias("valid"), temperature.alias("temperature"))


def calibrate_moisture(spark: SparkSession, folder: str) -> DataFrame:
    return samples(spark, folder).select(
        "id", C.calibrate_moisture(C.oversample(F.col("moisture_adc"))).alias("moisture")
    )


def attach_baseline(spark: SparkSession, folder: str) -> DataFrame:
    devices = samples(spark, folder).select("device_id").distinct()
    return C.attach_baseline(devices, baselines(spark, folder)).select("device_id", "ro", "gas_ready")


def gas_ppm(spark: SparkSession, folder: str) -> DataFrame:
    raw = samples(spark, folder)
    base = C.attach_baseline(raw.select("device_id").distinct(), baselines(spark, folder))
    return raw.join(base, "device_id", "left").select(
        "id", C.gas_ppm(C.oversample(F.col("gas_adc")), F.col("ro")).alias("gas")
    )


def calibrate_gas_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Baselines from clean-air samples, written as a baselines table and read back."""
    out = C.gas_baselines(read_table(spark, folder, "clean_air"))
    path = job_folder(spark, "baselines")
    out.withColumn("calibrated_at", F.localtimestamp()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("device_id", "ro", "valid_samples")


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return C.moving_average(samples(spark, folder).select("id", "device_id", "uptime_ms", "moisture_adc"))


def _scanned(spark: SparkSession, folder: str) -> DataFrame:
    return C.smooth_and_throttle(C.tick_inputs(samples(spark, folder), baselines(spark, folder)))


def smooth_with_hold(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).select("id", "temperature", "moisture", "gas")


def throttle_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).filter(F.col("kept")).select("id", "device_id", "uptime_ms")


def stamp_readings(spark: SparkSession, folder: str) -> DataFrame:
    kept = _scanned(spark, folder).filter(F.col("kept"))
    return kept.select("id", C.stamp(F.col("ts"), F.col("uptime_ms")).alias("ts"))


def condition_raw_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute readings from raw ticks, written as a readings table and read back."""
    out = C.to_readings(_scanned(spark, folder))
    path = job_folder(spark, "conditioned_readings")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect, tables as views by name) for the per-tick queries.

OVERSAMPLE_ADC_SQL = """
SELECT id,
  CASE WHEN len(moisture_adc) > 0 THEN CAST(floor(list_sum(moisture_adc) / len(moisture_adc)) AS INTEGER) END
    AS moisture_raw,
  CASE WHEN len(gas_adc) > 0 THEN CAST(floor(list_sum(gas_adc) / len(gas_adc)) AS INTEGER) END AS gas_raw
FROM raw_samples
"""

GUARD_PROBE_TEMPERATURE_SQL = """
SELECT id, coalesce(probe_c <> -127 AND probe_c >= -10 AND probe_c <= 85, false) AS valid,
  CASE WHEN coalesce(probe_c <> -127 AND probe_c >= -10 AND probe_c <= 85, false) THEN probe_c END AS temperature
FROM raw_samples
"""

CALIBRATE_MOISTURE_SQL = """
WITH o AS (SELECT id, floor(list_sum(moisture_adc) / len(moisture_adc)) AS raw FROM raw_samples),
p AS (SELECT id, raw, (3200.0 - raw) / 2000.0 * 100.0 AS p0 FROM o),
q AS (SELECT id, raw, CASE WHEN p0 < 5 THEN p0 * 0.85 ELSE p0 END AS p1 FROM p)
SELECT id, CASE WHEN raw IS NULL THEN NULL
  ELSE least(greatest(CASE WHEN p1 > 90 THEN 90 + (p1 - 90) * 0.7 ELSE p1 END, 0.0), 100.0) END AS moisture
FROM q
"""

ATTACH_BASELINE_SQL = """
WITH d AS (SELECT DISTINCT device_id FROM raw_samples),
b AS (SELECT device_id, any_value(ro) AS ro FROM baselines WHERE ro > 0.5 AND ro < 150 GROUP BY device_id)
SELECT d.device_id, coalesce(b.ro, 10.0) AS ro, b.ro IS NOT NULL AS gas_ready
FROM d LEFT JOIN b USING (device_id)
"""

GAS_PPM_SQL = """
WITH b AS (SELECT device_id, any_value(ro) AS ro FROM baselines WHERE ro > 0.5 AND ro < 150 GROUP BY device_id),
v AS (SELECT s.id, floor(list_sum(s.gas_adc) / len(s.gas_adc)) / 4095.0 * 3.3 AS v, coalesce(b.ro, 10.0) AS ro
      FROM raw_samples s LEFT JOIN b USING (device_id))
SELECT id, CASE WHEN v > 0.05 AND v < 3.25
  THEN least(greatest(110.47 * pow((10.0 * (3.3 - v) / v) / ro, -2.862), 0.0), 1000.0) END AS gas
FROM v
"""

CALIBRATE_GAS_BASELINES_SQL = """
WITH s AS (SELECT DISTINCT device_id, sample_no, gas_adc FROM clean_air),
v AS (SELECT device_id, gas_adc / 4095.0 * 3.3 AS v FROM s)
SELECT device_id,
  least(greatest(coalesce(sum(CASE WHEN v > 0.05 AND v < 3.25 THEN 10.0 * (3.3 - v) / v END), 0) / 60.0 / 3.6, 0.5), 150.0)
    AS ro,
  count(CASE WHEN v > 0.05 AND v < 3.25 THEN 1 END) AS valid_samples
FROM v GROUP BY device_id
"""

MOVING_AVERAGE_SQL = """
WITH t AS (SELECT id, device_id, uptime_ms,
    CASE WHEN lag(uptime_ms) OVER (PARTITION BY device_id ORDER BY id) IS NULL
           OR uptime_ms <= lag(uptime_ms) OVER (PARTITION BY device_id ORDER BY id) THEN 1 ELSE 0 END AS new_session,
    floor(list_sum(moisture_adc) / len(moisture_adc)) AS raw
  FROM raw_samples),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY device_id ORDER BY id) AS session,
    (3200.0 - raw) / 2000.0 * 100.0 AS p0 FROM t),
m AS (SELECT *, CASE WHEN p0 < 5 THEN p0 * 0.85 ELSE p0 END AS p1 FROM s),
c AS (SELECT id, device_id, session,
    least(greatest(CASE WHEN p1 > 90 THEN 90 + (p1 - 90) * 0.7 ELSE p1 END, 0.0), 100.0) AS moisture FROM m)
SELECT id, avg(moisture) OVER (PARTITION BY device_id, session ORDER BY id ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
  AS moisture_ma
FROM c
"""


def boot_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and boot session: first and last tick, tick count, uptime span and clock coverage.

    A session starts at a device's first tick and at every tick whose uptime is
    not greater than the previous one's (a reboot), as the filters see it.
    """
    ticks = C.sessions(samples(spark, folder).select("id", "device_id", "ts", "uptime_ms"))
    return ticks.groupBy("device_id", F.col("session").cast("int").alias("session")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.count(F.lit(1)).cast("bigint").alias("ticks"),
        (F.max("uptime_ms") - F.min("uptime_ms")).alias("uptime_span_ms"),
        F.count("ts").cast("bigint").alias("clocked_ticks"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


BOOT_SESSIONS_SQL = """
WITH t AS (SELECT *, CASE WHEN lag(uptime_ms) OVER w IS NULL OR uptime_ms <= lag(uptime_ms) OVER w THEN 1 ELSE 0 END
  AS new_session FROM raw_samples WINDOW w AS (PARTITION BY device_id ORDER BY id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY device_id ORDER BY id) AS session FROM t)
SELECT device_id, CAST(session AS INTEGER) AS session, min(id) AS first_id, max(id) AS last_id, count(*) AS ticks,
  max(uptime_ms) - min(uptime_ms) AS uptime_span_ms, count(ts) AS clocked_ticks, min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY ALL
"""

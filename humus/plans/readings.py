"""Jobs over the stored readings table: detection, health, rollups, features and history.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Phase and health always come from the detector run over the whole
readings table per device in arrival order; time filters apply afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from humus.operators import detection, features, health, rollups
from humus.operators.enrich import enrich_readings
from humus.sources.store import ReadingStore, by_day
from humus.sources.tables import read_table
from humus.sources.workspace import job_folder

# Reference time and spans of the history and lookback reports.
HISTORY_AS_OF = dt.datetime(2024, 5, 1)
HISTORY_HOURS = 24
HISTORY_LIMIT = 500
LOOKBACK_DAYS = 7

READING_COLUMNS = ["id", "device_id", "ts", "temperature", "moisture", "gas"]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with phase, cusums and health (the detector sees only the columns it needs)."""
    return enrich_readings(readings(spark, folder).select(*READING_COLUMNS))


def llr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return detection.llr_matrix(readings(spark, folder).select(*READING_COLUMNS))


def sprt_scan(spark: SparkSession, folder: str) -> DataFrame:
    scanned = detection.sprt_scan(readings(spark, folder).select(*READING_COLUMNS))
    return detection.sprt_long(scanned)


def phase_priors(spark: SparkSession, folder: str) -> DataFrame:
    scanned = detection.sprt_scan(readings(spark, folder).select(*READING_COLUMNS))
    return detection.phase_priors(scanned)


def phase_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    return detection.phase_likelihoods(readings(spark, folder).select(*READING_COLUMNS))


def detect_phase(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select(
        "id", "device_id", "ts", "phase", "phase_name", "posterior", "cusum_t", "cusum_m", "cusum_g"
    )


def detector_state(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-device test state; the unrounded state is saved for a later resume."""
    scanned = detection.sprt_scan(readings(spark, folder).select(*READING_COLUMNS))
    exact = detection.detector_state(scanned, rounded=False)
    path = job_folder(spark, "detector_state")
    exact.write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path)
    return saved.withColumn("cusum", F.round(F.col("cusum"), 4) + F.lit(0.0))


def cusum_trace(spark: SparkSession, folder: str) -> DataFrame:
    return detection.cusum_trace(enriched(spark, folder))


def phase_info_lookup(spark: SparkSession, folder: str) -> DataFrame:
    info = detection.with_phase_info(enriched(spark, folder).select("id", "phase"))
    return info.select(
        "id", "phase", "phase_name", "temperature_lo", "temperature_hi",
        "moisture_lo", "moisture_hi", "gas_lo", "gas_hi",
    )


def phase_segments(spark: SparkSession, folder: str) -> DataFrame:
    return features.phase_segments(enriched(spark, folder))


def phase_dwell_summary(spark: SparkSession, folder: str) -> DataFrame:
    return features.phase_dwell_summary(features.phase_segments(enriched(spark, folder)))


def compost_batches(spark: SparkSession, folder: str) -> DataFrame:
    return features.compost_batches(enriched(spark, folder))


def remove_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the readings without the copies that device retries left, and report per device what that changes.

    Copies agree in all that the device sent; the first to arrive stays. The new store has its own detector state and
    hourly rollup.
    """
    table = readings(spark, folder)
    firsts = table.groupBy("device_id", "ts", "temperature", "moisture", "gas", F.sha2("raw_payload", 256).alias("body")).agg(
        F.min("id").alias("id"))
    store = ReadingStore(spark, job_folder(spark, "remove_retries"))
    store.add(table.join(firsts.select("id"), "id", "left_semi"))
    after = store.readings().select("id", F.col("phase").alias("new_phase"), F.col("health").alias("new_health"))
    both = enriched(spark, folder).select("id", "device_id", "phase", "health").join(after, "id", "left")
    return both.groupBy("device_id").agg(
        F.count("new_phase").alias("kept"), F.count_if(F.col("new_phase").isNull()).alias("removed"),
        F.count_if(F.col("new_phase") != F.col("phase")).alias("phase_changed"),
        F.avg("health").alias("health_before"), F.avg("new_health").alias("health_after"))


def cut_by_position(df: DataFrame, parts: int, path: str) -> list[DataFrame]:
    """`df` in `parts` consecutive pieces by id, of equal size to a row; `path` keeps the rows with their positions."""
    ranges = df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    ranges.withColumn("_part", F.spark_partition_id()).write.parquet(f"{path}/ranges")
    rows = df.sparkSession.read.parquet(f"{path}/ranges")
    counts = rows.groupBy("_part").count()
    order = Window.orderBy("_part")  # one row for each range
    before = counts.select("_part", (F.sum("count").over(order) - F.col("count")).alias("_before"),
                           F.sum("count").over(Window.partitionBy(F.lit(0))).alias("_all"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("id")) - 1
    piece = F.expr(f"({parts} * (_place + _before)) div _all")
    rows.withColumn("_place", place).join(before, "_part").withColumn("_piece", piece).select(*df.columns, "_piece").write.partitionBy(
        "_piece").parquet(f"{path}/pieces")
    cut = df.sparkSession.read.parquet(f"{path}/pieces")
    return [cut.where(F.col("_piece") == k).select(*df.columns) for k in range(parts)]


def detector_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Detect phases in four runs that resume from saved state, and count what differs from one run."""
    path = job_folder(spark, "detector_resume")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    runs = cut_by_position(readings(spark, folder).select(*READING_COLUMNS), 4, path)
    return detection.resume_in_runs(runs, enriched(spark, folder), save)


def health_index(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select("id", "phase", "s_t", "s_m", "s_g", "health")


def reading_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select("id", health.alerts_expr().alias("alerts"))


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    alerted = enriched(spark, folder).select("id", health.alerts_expr().alias("alerts"))
    return alerted.select("id", health.recommendation_expr(F.col("alerts")).alias("recommendation"))


def health_bands(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select("id", "health", health.band_expr(F.col("health")).alias("band"))


def sensor_status(spark: SparkSession, folder: str) -> DataFrame:
    moisture_ok, gas_status = health.sensor_status_exprs()
    return readings(spark, folder).select("id", moisture_ok.alias("moisture_ok"), gas_status.alias("gas_status"))


def advisories(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select("id", health.advisories_expr().alias("advisories"))


def daily_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    alerted = enriched(spark, folder).withColumn("alerts", health.alerts_expr())
    return rollups.daily_alert_counts(alerted)


def _full_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings keeping raw_payload and created_at alongside."""
    table = readings(spark, folder)
    return enrich_readings(table)


def latest_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's highest-id reading (last to arrive, not newest ts)."""
    cols = ["id", "ts", "temperature", "moisture", "gas", "phase", "phase_name", "health",
            "cusum_t", "cusum_m", "cusum_g", "created_at"]
    rich = _full_enriched(spark, folder)
    last = rich.groupBy("device_id").agg(F.max_by(F.struct(*cols), F.col("id")).alias("_r"))
    return last.select("device_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet's highest-id reading: a two-level max_by, no global sort."""
    cols = ["id", "device_id", "ts", "temperature", "moisture", "gas", "phase_name", "health"]
    rich = enriched(spark, folder)
    top = rich.agg(F.max_by(F.struct(*cols), F.col("id")).alias("_r"))
    return top.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly rollup, written as a table partitioned by hour date and read back."""
    out = rollups.hourly_rollup(enriched(spark, folder))
    path = job_folder(spark, "hourly_rollup")
    by_day(out.withColumn("day", F.to_date("hour_bucket"))).write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.parquet(path).select(*rollups.HOURLY_COLUMNS)


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_rollup(enriched(spark, folder))


def phase_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.phase_rollup(enriched(spark, folder))


def fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.fleet_status(enriched(spark, folder))


def rollup_bands(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.rollup_bands(rollups.hourly_rollup(enriched(spark, folder)))


def phase_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, phase and measure: the mean and the distance from it to the maximum, as error bars show them."""
    return rollups.phase_bands(rollups.phase_rollup(enriched(spark, folder)))


def phase_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.phase_distribution(enriched(spark, folder))


def phase_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.phase_distribution_approx(enriched(spark, folder))


def phase_density(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.phase_density(enriched(spark, folder))


def deltas(spark: SparkSession, folder: str) -> DataFrame:
    return features.deltas(readings(spark, folder).select(*READING_COLUMNS)).select(
        "id", "d_temperature", "d_moisture", "d_gas"
    )


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    out = features.rolling_stats(readings(spark, folder).select(*READING_COLUMNS))
    return out.select(
        "id", "temperature_roll_mean", "temperature_roll_std", "moisture_roll_mean",
        "moisture_roll_std", "gas_roll_mean", "gas_roll_std",
    )


def reading_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 14-feature matrix, checkpointed so repeated model fits reuse it."""
    feats = features.add_features(readings(spark, folder).select(*READING_COLUMNS))
    return feats.select("id", "device_id", "ts", *features.FEATURE_NAMES).checkpoint()


def clamp(value: int, lo: int, hi: int) -> int:
    return max(lo, min(hi, int(value)))


def lookback(df: DataFrame, as_of: dt.datetime, hours: int | None = None, days: int | None = None,
             device: str | None = None) -> DataFrame:
    """Rows with ts ≥ as_of − span (no upper bound), optionally for one device.

    Hours clamp to 1–8760 (default 24), days to 1–90 (default 7).
    """
    if days is not None:
        since = as_of - dt.timedelta(days=clamp(days, 1, 90))
    else:
        since = as_of - dt.timedelta(hours=clamp(24 if hours is None else hours, 1, 8760))
    out = df.filter(F.col("ts") >= F.lit(since).cast("timestamp_ntz"))
    if device is not None:
        out = out.filter(F.col("device_id") == device)
    return out


def lookback_window(spark: SparkSession, folder: str, as_of: dt.datetime = HISTORY_AS_OF,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    return lookback(readings(spark, folder), as_of, days=days)


def history(rich: DataFrame, as_of: dt.datetime, hours: int = HISTORY_HOURS, limit: int = HISTORY_LIMIT,
            device: str | None = None) -> DataFrame:
    """Per device, the oldest ``limit`` rows of the span in (ts, id) order."""
    n = clamp(limit, 1, 5000)
    span = lookback(rich, as_of, hours=hours, device=device)
    w = Window.partitionBy("device_id").orderBy("ts", "id")
    return span.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


HISTORY_COLUMNS = ["id", "device_id", "ts", "temperature", "moisture", "gas", "phase", "phase_name",
                   "health", "cusum_t", "cusum_m", "cusum_g"]


def history_window(spark: SparkSession, folder: str, as_of: dt.datetime = HISTORY_AS_OF,
                   hours: int = HISTORY_HOURS, limit: int = HISTORY_LIMIT) -> DataFrame:
    return history(enriched(spark, folder), as_of, hours, limit).select(*HISTORY_COLUMNS)


def export_history_json(spark: SparkSession, folder: str, as_of: dt.datetime = HISTORY_AS_OF,
                        hours: int = HISTORY_HOURS, limit: int = HISTORY_LIMIT) -> DataFrame:
    """One JSON document per device: parameters, row count and rows in time order."""
    from humus.sources.export import history_documents, write_json

    rows = history(enriched(spark, folder), as_of, hours, limit).select(*HISTORY_COLUMNS)
    docs = history_documents(rows, as_of, clamp(hours, 1, 8760), clamp(limit, 1, 5000))
    path = job_folder(spark, "export_history_json")
    write_json(docs, path)
    return spark.read.schema(docs.schema).json(path)


def export_rollup_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly rollup as UTF-8 CSV with a header, read back with its declared types."""
    from humus.sources.export import read_csv, write_csv

    out = rollups.hourly_rollup(enriched(spark, folder))
    path = job_folder(spark, "export_rollup_csv")
    write_csv(out, path)
    return read_csv(spark, path, out.schema)


# Reference SQL (DuckDB dialect, tables as views by name) for the queries SQL can state directly.

LLR_MATRIX_SQL = """
WITH h(sensor, phase, mu0, mu1, sigma) AS (VALUES
  ('temperature', 0, 22, 35, 5), ('temperature', 1, 35, 55, 8), ('temperature', 2, 55, 65, 6),
  ('temperature', 3, 65, 38, 9), ('temperature', 4, 38, 29, 5), ('temperature', 5, 29, 23, 3),
  ('moisture', 0, 68, 58, 6), ('moisture', 1, 58, 44, 7), ('moisture', 2, 44, 38, 5),
  ('moisture', 3, 38, 44, 5), ('moisture', 4, 44, 42, 4), ('moisture', 5, 42, 38, 3),
  ('gas', 0, 55, 120, 30), ('gas', 1, 120, 250, 50), ('gas', 2, 250, 450, 70),
  ('gas', 3, 450, 200, 80), ('gas', 4, 200, 90, 45), ('gas', 5, 90, 50, 22))
SELECT r.id, h.sensor, h.phase,
       (CASE h.sensor WHEN 'temperature' THEN r.temperature WHEN 'moisture' THEN r.moisture ELSE r.gas END
         - h.mu0) * (h.mu1 - h.mu0) / (h.sigma * h.sigma)
       - CAST((h.mu1 - h.mu0) * (h.mu1 - h.mu0) AS DOUBLE) / (2 * h.sigma * h.sigma) AS llr
FROM readings r, h
"""

PHASE_LIKELIHOODS_SQL = """
WITH p(phase, tlo, thi, mlo, mhi, glo, ghi) AS (VALUES
  (0, 18, 40, 60, 85, 30, 110), (1, 38, 68, 42, 72, 80, 290), (2, 50, 72, 32, 56, 250, 620),
  (3, 26, 60, 36, 56, 100, 510), (4, 23, 37, 36, 55, 45, 170), (5, 18, 30, 33, 52, 18, 95))
SELECT r.id, p.phase,
  (CASE WHEN r.temperature BETWEEN tlo AND thi THEN 1.0
        WHEN r.temperature < tlo THEN greatest(0.0, 1.0 - (tlo - r.temperature) / 8.0)
        ELSE greatest(0.0, 1.0 - (r.temperature - thi) / 8.0) END)
  * (CASE WHEN r.moisture BETWEEN mlo AND mhi THEN 1.0
        WHEN r.moisture < mlo THEN greatest(0.0, 1.0 - (mlo - r.moisture) / 10.0)
        ELSE greatest(0.0, 1.0 - (r.moisture - mhi) / 10.0) END)
  * (CASE WHEN r.gas BETWEEN glo AND ghi THEN 1.0
        WHEN r.gas < glo THEN greatest(0.0, 1.0 - (glo - r.gas) / 40.0)
        ELSE greatest(0.0, 1.0 - (r.gas - ghi) / 40.0) END) AS likelihood
FROM readings r, p
"""

SENSOR_STATUS_SQL = """
SELECT id, moisture BETWEEN 38 AND 72 AS moisture_ok,
       CASE WHEN gas > 400 THEN 'critical' WHEN gas > 200 THEN 'active' ELSE 'normal' END AS gas_status
FROM readings
"""

LOOKBACK_WINDOW_SQL = """
SELECT * FROM readings WHERE ts >= TIMESTAMP '2024-05-01 00:00:00' - INTERVAL 7 DAY
"""

DELTAS_SQL = """
SELECT id,
  coalesce(temperature - lag(temperature) OVER w, 0) AS d_temperature,
  coalesce(moisture - lag(moisture) OVER w, 0) AS d_moisture,
  coalesce(gas - lag(gas) OVER w, 0) AS d_gas
FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY ts, id)
"""

ROLLING_STATS_SQL = """
SELECT id,
  avg(temperature) OVER w AS temperature_roll_mean, coalesce(stddev_samp(temperature) OVER w, 0) AS temperature_roll_std,
  avg(moisture) OVER w AS moisture_roll_mean, coalesce(stddev_samp(moisture) OVER w, 0) AS moisture_roll_std,
  avg(gas) OVER w AS gas_roll_mean, coalesce(stddev_samp(gas) OVER w, 0) AS gas_roll_std
FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY ts, id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

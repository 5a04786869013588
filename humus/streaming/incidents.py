"""Alert incidents per device: opened by the reading that first carries an alert, closed by the next one without it.

Each micro-batch writes one table version: the incidents that it closed and those
that are open after it. The open ones are all that the next batch needs, so a
batch that is run again after a crash starts from the same version and replaces
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from humus.profile import DEFAULT_PROFILE, SENSORS, Profile
from humus.sources.store import batch_versions
from humus.streaming.jobs import run_enriched

INCIDENT_SCHEMA = (
    "device_id STRING, alert STRING, first_id BIGINT, start_ts TIMESTAMP_NTZ, readings BIGINT, closed_by BIGINT")


def follow_incidents(readings: DataFrame, open_incidents: DataFrame) -> DataFrame:
    """Incidents after further `readings` (id, device_id, ts, alerts): those still open, those closed, and new ones.

    A run of readings with an alert that starts with a device's first reading here goes on with its open incident.
    """
    device = Window.partitionBy("device_id").orderBy("id")
    rows = readings.select("device_id", "id", "ts", "alerts", F.row_number().over(device).alias("k"),
                           F.lead("id").over(device).alias("next"))
    firsts = rows.where("k = 1").select("device_id", F.col("id").alias("first"))
    carried = rows.select("device_id", "id", "ts", "k", "next", F.explode("alerts").alias("alert"))
    run = F.col("k") - F.row_number().over(Window.partitionBy("device_id", "alert").orderBy("k"))
    runs = carried.withColumn("run", run).groupBy("device_id", "alert", "run").agg(
        F.min("id").alias("first_id"), F.min_by("ts", "id").alias("start_ts"), F.count(F.lit(1)).alias("readings"),
        F.max_by("next", "k").alias("closed_by"), (F.min("k") == 1).alias("goes_on"))
    before = open_incidents.select("device_id", "alert", F.lit(True).alias("goes_on"), F.col("first_id").alias("old_id"),
                                   F.col("start_ts").alias("old_ts"), F.col("readings").alias("old_readings"))
    both = runs.join(before, ["device_id", "alert", "goes_on"], "full").join(firsts, "device_id", "left")
    return both.select(
        "device_id", "alert", F.coalesce("old_id", "first_id").alias("first_id"), F.coalesce("old_ts", "start_ts").alias("start_ts"),
        (F.coalesce("readings", F.lit(0)) + F.coalesce("old_readings", F.lit(0))).alias("readings"),
        F.when(F.col("run").isNull(), F.col("first")).otherwise(F.col("closed_by")).alias("closed_by"))


def _version(spark: SparkSession, table: str, batch: int) -> DataFrame:
    return spark.read.schema(INCIDENT_SCHEMA).parquet(f"{table}/batch={batch}")


def stream_alert_incidents(spark: SparkSession, readings: DataFrame, table: str, checkpoint: str,
                           profile: Profile = DEFAULT_PROFILE) -> None:
    """Keep the incident table up to date with a stream of readings; detector state is carried across batches."""

    def sink(rows: DataFrame, batch_id: int) -> None:
        earlier = [n for n in batch_versions(spark, table) if n < batch_id]
        still_open = (_version(spark, table, earlier[-1]).where("closed_by IS NULL") if earlier
                      else spark.createDataFrame([], INCIDENT_SCHEMA))
        follow_incidents(rows, still_open).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    run_enriched(spark, readings.select("id", "device_id", "ts", *SENSORS), checkpoint, sink,
                 ["id", "device_id", "ts", "alerts"], profile)


def read_incidents(spark: SparkSession, table: str) -> DataFrame:
    """All closed incidents, and those that are open after the last batch."""
    versions = batch_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], INCIDENT_SCHEMA)
    every = spark.read.schema(f"{INCIDENT_SCHEMA}, batch INT").parquet(table)
    return every.where((F.col("closed_by").isNotNull() & F.col("batch").isin(versions)) | (F.col("batch") == versions[-1])).drop("batch")

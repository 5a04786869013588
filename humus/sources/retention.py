"""Retention: drop readings and rotated audit logs older than a cutoff."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rotated audit logs are named audit.log.YYYYMMDD; the current one is audit.log.
ROTATED_LOG = re.compile(r"audit\.log\.(\d{8})$")


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def apply_reading_retention(spark: SparkSession, path: str, as_of: dt.datetime, days: int = 60) -> DataFrame:
    """Keep readings with ts ≥ as_of − days in a table partitioned by ``day``.

    Only the day partitions at or before the cutoff day are rewritten, each from
    a staged copy; newer partitions are not touched.
    """
    cutoff = as_of - dt.timedelta(days=days)
    table = spark.read.parquet(path)
    old = table.filter(F.col("day") <= F.lit(cutoff.date()))
    affected = [r[0] for r in old.select("day").distinct().collect()]
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    kept = _stage(spark, old.filter(F.col("ts") >= F.lit(cutoff).cast("timestamp_ntz")),
                  f"{path}-staging/retention-{stamp}")
    for day in affected:
        kept.filter(F.col("day") == F.lit(day)).drop("day").write.mode("overwrite").parquet(
            f"{path}/day={day.isoformat()}")
    return spark.read.parquet(path).drop("day")


def rotated_log_date(file: str) -> dt.date | None:
    m = ROTATED_LOG.search(file)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def apply_log_retention(spark: SparkSession, path: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Drop the lines of rotated audit logs dated more than ``days`` before as_of.

    The log table is partitioned by ``log_id`` (the MD5 of the file path, see
    :func:`write_log_table`); expired files' partitions are overwritten empty,
    the current log and recent rotations are not touched.
    """
    cutoff = (as_of - dt.timedelta(days=days)).date()
    table = spark.read.parquet(path)
    files = table.select("file", "log_id").distinct().collect()
    expired = [r["log_id"] for r in files if (d := rotated_log_date(r["file"])) is not None and d < cutoff]
    empty = spark.createDataFrame([], table.drop("log_id").schema)
    for log_id in expired:
        empty.write.mode("overwrite").parquet(f"{path}/log_id={log_id}")
    return spark.read.parquet(path)


def write_log_table(lines: DataFrame, path: str) -> None:
    """Audit log lines as a table with one partition per log file."""
    lines.withColumn("log_id", F.md5(F.col("file"))).write.mode("error").partitionBy("log_id").parquet(path)

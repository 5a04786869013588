"""Exports: nested reply documents, per-device JSON history documents and CSV rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ingest_response(enriched: DataFrame) -> DataFrame:
    """The nested reply one accepted payload receives."""
    return enriched.select(
        "id",
        F.lit("ok").alias("status"),
        "ts",
        "device_id",
        F.struct("temperature", "moisture", "gas").alias("sensors"),
        F.struct(
            F.col("phase"), F.col("phase_name"), F.col("health"),
            F.struct("s_t", "s_m", "s_g").alias("scores"),
            F.struct("cusum_t", "cusum_m", "cusum_g").alias("sprt"),
        ).alias("analysis"),
        "alerts",
        "recommendation",
    )


def history_documents(rows: DataFrame, as_of: dt.datetime, hours: int, limit: int) -> DataFrame:
    """One document per device with its parameters, row count and rows ordered by (ts, id).

    Each device contributes at most ``limit`` rows, so collecting them per
    device is bounded by the limit, not by the table.
    """
    fields = [c for c in rows.columns if c != "device_id"]
    grouped = rows.groupBy("device_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", "id", *[c for c in fields if c not in ("ts", "id")]))).alias("_d")
    )
    since = as_of - dt.timedelta(hours=hours)
    data = F.transform(F.col("_d"), lambda e: F.struct(*[e[c].alias(c) for c in fields]))
    return grouped.select(
        "device_id",
        F.lit(hours).cast("int").alias("hours"),
        F.lit(limit).cast("int").alias("limit"),
        F.lit(since).cast("timestamp_ntz").alias("since"),
        F.size("_d").cast("bigint").alias("count"),
        data.alias("data"),
    )


def write_json(df: DataFrame, path: str) -> None:
    """One JSON document per row, as JSON-lines files in ``path``."""
    df.write.mode("overwrite").json(path)


# Outer spaces belong to the value, and a null is told from an empty text.
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV files with a header line."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))

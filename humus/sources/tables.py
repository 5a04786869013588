"""Declared schemas of the stored tables and a typed reader for them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "readings": "id BIGINT, device_id STRING, ts TIMESTAMP_NTZ, temperature DOUBLE, moisture DOUBLE, "
    "gas DOUBLE, raw_payload STRING, created_at TIMESTAMP_NTZ",
    "payloads": "id BIGINT, received_at TIMESTAMP_NTZ, remote_addr STRING, body STRING",
    "test_payloads": "id BIGINT, received_at TIMESTAMP_NTZ, remote_addr STRING, body STRING, phase INT",
    "raw_samples": "id BIGINT, device_id STRING, ts TIMESTAMP_NTZ, uptime_ms BIGINT, probe_c DOUBLE, "
    "moisture_adc ARRAY<INT>, gas_adc ARRAY<INT>",
    "baselines": "device_id STRING, ro DOUBLE, calibrated_at TIMESTAMP_NTZ",
    "clean_air": "device_id STRING, sample_no INT, gas_adc INT",
    "requests": "id BIGINT, ts TIMESTAMP_NTZ, method STRING, path STRING, params MAP<STRING,STRING>, "
    "remote_addr STRING, cf_ip STRING, real_ip STRING, forwarded_for STRING, content_type STRING, "
    "content_length BIGINT, user_agent STRING, key_ok BOOLEAN",
    "blocks": "ip STRING, reason STRING, blocked_at TIMESTAMP_NTZ, until TIMESTAMP_NTZ",
    "ip_rules": "rule STRING, list STRING, note STRING",
    "audit_lines": "line_id BIGINT, file STRING, line_no BIGINT, line STRING",
}


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` and project it onto the declared schema.

    Columns are selected by name and cast to the declared types, so a later
    projection prunes the Parquet read and a filter is pushed into it.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = schema_of(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

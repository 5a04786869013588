"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from humus.sources.workspace import job_folder


def write_and_read(df: DataFrame, job: str) -> DataFrame:
    """Compute `df` once into a new table and read it back, so that a lost executor loses no work."""
    path = job_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

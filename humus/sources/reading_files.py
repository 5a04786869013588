"""Readings exported as text files, read back as typed rows.

Devices spell their measures and times freely, so every value is read as text
first. A value that is no number or no time becomes null; the row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from humus.sources.payloads import MEASURES, parse_local_time, plain_number, timestamp_valid

# CSV files quote with doubled quotes. A null is an empty field, an empty text is a pair of quotes.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What the CSV reader puts in place of an empty field: two code points that are no characters, so no text holds them.
NO_VALUE = "\uffff\ufffe"

FIELDS = ("id", "device_id", "timestamp", *(wire for wire, _, _, _ in MEASURES))


def write_exported_readings(texts: DataFrame, path: str, fmt: str) -> None:
    """Write the text columns that FIELDS names as ``csv`` or ``json`` (an object for each line) files."""
    rows = texts.select(*FIELDS)
    if fmt == "csv":
        rows.write.options(**CSV_FORMAT, nullValue="", emptyValue='""').csv(path)
    else:
        rows.write.json(path)


def read_exported_readings(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """(id, device_id, ts, temperature, moisture, gas) from ``csv`` or ``json`` files with the columns that FIELDS names.

    device_id is the exact text, line breaks and outer spaces included. ts is null when it is absent or no valid time,
    and a measure is null when it is no plain decimal number; ranges are not checked. A CSV value may span lines, so a
    CSV file is read by one task, while files are read side by side and JSON files also in parts.
    """
    reader = spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in FIELDS]))
    if fmt == "csv":
        texts = reader.options(**CSV_FORMAT, multiLine=True, nullValue=NO_VALUE, emptyValue="", enforceSchema=False).csv(path)
    else:
        texts = reader.json(path)
    return texts.withColumn("_valid_ts", timestamp_valid(F.col("timestamp"))).select(
        F.col("id").try_cast("bigint").alias("id"), "device_id", parse_local_time(F.col("timestamp")).alias("ts"),
        *[plain_number(F.col(wire)).alias(name) for wire, name, _, _ in MEASURES])

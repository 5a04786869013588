"""Import of daily payload text files, each taken in once.

A file is named by its day, yyyy-MM-dd, and has a line for each payload: the
arrival time, a tab and the body. The store numbers payloads, so a line's id is
made of its file's day and its place in the file, and ascends in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from humus.functions.time import wall_clock
from humus.operators.health import with_alerts
from humus.sources.store import IMPORTED_SCHEMA, ReadingStore, _children, _exists
from humus.sources.workspace import job_folder

FILE_NAME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LINES_A_DAY = 1 << 40  # more than a file can have; ids of a day start at its number times this


def file_of(line_id: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(line_id / LINES_A_DAY).cast("int")).cast("string")


def read_lines(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """(id, file, line_no, received_at, remote_addr, body) for every line of `files`.

    Large files are read in blocks, side by side: each block numbers its lines, and the lines of earlier blocks are
    added. The lines are written down first, so that both steps see the same blocks.
    """
    lines = spark.read.option("lineSep", "\n").text([f"{folder}/{name}" for name in files]).select(
        "value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"))
    path = job_folder(spark, "payload-lines")
    lines.write.parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file", "block").count().select(
        "file", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("file", "block").orderBy("seq"))
    numbered = lines.withColumn("own", own).join(counts, ["file", "block"]).withColumn("line_no", F.col("before") + F.col("own"))
    day = F.unix_date(F.to_date("file", "yyyy-MM-dd")).cast("long")
    tab = F.locate("\t", F.col("value"))
    return numbered.select(
        (day * LINES_A_DAY + F.col("line_no")).alias("id"), "file", "line_no",
        wall_clock(F.substring("value", 1, 19)).alias("received_at"), F.lit(None).cast("string").alias("remote_addr"),
        F.when(tab > 0, F.expr("substring(value, locate('\t', value) + 1)")).alias("body"))


def imported_files(store: ReadingStore) -> set[str]:
    """Names of the files whose batch has been taken in whole."""
    if not _exists(store.spark, store.imported_path):
        return set()
    rows = store.spark.read.schema(IMPORTED_SCHEMA).parquet(store.imported_path).collect()  # one row for each day
    return {r.file for r in rows if r.batch < store.next_batch()}


def import_payload_files(store: ReadingStore, folder: str) -> list[str]:
    """Take in the daily files of `folder` that `store` has not yet, in order of their days; returns their names.

    Readings, rejected lines, detector state and hourly rollup are kept as for any batch. Days must be imported in
    order, since the detector goes on from the last one; files with other names are left alone.
    """
    spark = store.spark
    names = spark.createDataFrame([(x,) for x in _children(spark, folder)], "file STRING").where(F.col("file").rlike(FILE_NAME))
    files = sorted({r.file for r in names.collect()} - imported_files(store))
    if not files:
        return []
    batch = store.next_batch()
    spark.createDataFrame([(x, batch) for x in files], IMPORTED_SCHEMA).coalesce(1).write.mode("append").parquet(
        store.imported_path)
    lines = read_lines(spark, folder, files)
    store.ingest(lines)
    return files


def imported_readings(store: ReadingStore) -> DataFrame:
    """The stored readings by file and line number, with alerts and recommendation."""
    return with_alerts(store.readings()).withColumn("file", file_of(F.col("id"))).withColumn(
        "line_no", F.col("id") % LINES_A_DAY)


def rejected_lines(store: ReadingStore) -> DataFrame:
    """(file, line_no, reason) for every line that was refused."""
    return store.rejects().select(file_of(F.col("id")).alias("file"), (F.col("id") % LINES_A_DAY).alias("line_no"),
                                  F.col("reject_reason").alias("reason"))

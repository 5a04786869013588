"""Choice of the detector's error rates by how often each finds a known phase."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from humus.operators.detection import DECISION_COL, STATE_COL, SprtKernel, detect_phase
from humus.operators.scan import keyed_scan, list_array, run_starts
from humus.profile import DEFAULT_PROFILE, SENSORS, Profile

ALPHA_PERCENT = (1, 5, 10)
BETA_PERCENT = (5, 10, 20)


def scan_settings(readings: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """`readings` with `_s`, the test states under every profile one after another, from one scan of each device.

    The profiles may differ in their thresholds only.
    """
    kernel = SprtKernel(profiles[0])
    width = kernel.width * len(profiles)
    kernel.a = np.repeat([p.threshold_a for p in profiles], kernel.width)
    kernel.b = np.repeat([p.threshold_b for p in profiles], kernel.width)

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        device, state = object(), np.zeros(width)
        for batch in batches:
            if not batch.num_rows:
                continue
            measures = np.column_stack([batch.column(x).to_numpy(zero_copy_only=False).astype(float) for x in SENSORS])
            ratios = np.tile(kernel.llr(measures), (1, len(profiles)))
            states, decisions = np.empty(ratios.shape), np.zeros(ratios.shape, np.int32)
            devices = batch.column("device_id").to_pylist()
            starts = run_starts(devices)
            for low, high in zip(starts, [*starts[1:], len(devices)]):
                if devices[low] != device:
                    device, state = devices[low], np.zeros(width)
                state = kernel.run(ratios, state, states, decisions, low, high)
            yield pa.RecordBatch.from_arrays([*batch.columns, list_array(states.ravel(), width, pa.float64())],
                                             [*batch.schema.names, STATE_COL])

    schema = T.StructType([*readings.schema.fields, T.StructField(STATE_COL, T.ArrayType(T.DoubleType(), False), False)])
    return keyed_scan(readings, ["device_id"], ["id"], fn, schema)


def compare_error_rates(readings: DataFrame, known: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per pair of error rates and true phase, how many readings there are and how many are detected right.

    `known` names the column with the true phase. accuracy is the pair's share of right readings over all phases, in
    percent; best marks the pair with most of them, on a tie that of the smaller alpha, then of the smaller beta.
    """
    pairs = [(a, b) for a in ALPHA_PERCENT for b in BETA_PERCENT]
    profiles = [replace(profile, alpha=a / 100, beta=b / 100) for a, b in pairs]
    width = len(profile.hypothesis_list())
    scanned = scan_settings(readings, profiles)
    settings = F.array(*[F.struct(
        F.lit(a).alias("alpha_pct"), F.lit(b).alias("beta_pct"), F.lit(p.threshold_a).alias("_a"),
        F.slice(STATE_COL, k * width + 1, width).alias("_own")) for k, ((a, b), p) in enumerate(zip(pairs, profiles))])
    each = scanned.select(F.col(known).alias("_known"), *SENSORS, F.inline(settings)).withColumnRenamed("_own", STATE_COL)
    each = each.withColumn(DECISION_COL, F.lit(None))
    found = detect_phase(each, profile, F.col("_a"))
    counts = found.groupBy("alpha_pct", "beta_pct", F.col("_known").alias("known")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("phase") == F.col("_known")).alias("correct"))
    pair = Window.partitionBy("alpha_pct", "beta_pct")
    total = counts.withColumn("hits", F.sum("correct").over(pair)).withColumn("all", F.sum("readings").over(pair))
    rank = F.struct("hits", (-F.col("alpha_pct")).alias("a"), (-F.col("beta_pct")).alias("b"))
    everything = Window.partitionBy(F.lit(0))  # a row for each pair and phase
    return total.select(
        "alpha_pct", "beta_pct", F.col("known").cast("int").alias("phase"), "readings", "correct",
        (100.0 * F.col("hits") / F.col("all")).alias("accuracy"), (rank == F.max(rank).over(everything)).alias("best"))

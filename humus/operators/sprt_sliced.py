"""The sequential tests over a range-sliced device history, for devices too big for one task.

A restarting test forgets its past at every restart, which makes the
recurrence splittable:

1. Rows are range-partitioned by (device_id, id) and sorted, so one device's
   history is cut into consecutive slices on several tasks.  The sorted table
   is checkpointed so every pass sees the same slices.
2. Each slice is summarized without knowing its start state.  Whatever the
   start state s0 in (B, A), the state must restart once the cumulative log-
   likelihood ratios have spanned more than A − B (the *horizon*).  A restart
   can first happen only where the cumulative sum reaches a new high or low,
   so the summary keeps the ratios up to the horizon and, for each such
   candidate step k, the slice's end state after restarting at k.
3. Per device, slices are composed in id order from the summaries alone: the
   exact start state is run through the short prefix to its first restart,
   which picks the end state.  Only summaries travel, never rows.
4. Every slice is scanned again from its exact start state, in parallel.

The result is identical, bit for bit, to one serial scan per device.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from humus.operators.detection import DECISION_COL, INIT_COL, STATE_COL, SprtKernel, initial_state_arrays
from humus.operators.scan import list_array
from humus.profile import DEFAULT_PROFILE, SENSORS, Profile

# Slack on the horizon and on candidate records, far above floating-point error of the sums.
HORIZON_SLACK = 1e-6
RECORD_SLACK = 1e-9

SUMMARY_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("first_id", T.LongType()),
    T.StructField("hyp", T.IntegerType()),
    T.StructField("whole", T.BooleanType()),
    T.StructField("prefix", T.ArrayType(T.DoubleType())),
    T.StructField("cand_k", T.ArrayType(T.IntegerType())),
    T.StructField("cand_end", T.ArrayType(T.DoubleType())),
])


def _candidate_ends(llr: np.ndarray, starts: np.ndarray, hyps: np.ndarray, a: float, b: float) -> np.ndarray:
    """End state of each lane (start step, hypothesis) after restarting at 0 on its start step."""
    n = len(llr)
    state = np.zeros(len(starts))
    if len(starts) == 0:
        return state
    order = np.argsort(starts, kind="stable")
    starts_sorted = starts[order]
    active_upto = 0
    for r in range(int(starts_sorted[0]) + 1, n):
        while active_upto < len(order) and starts_sorted[active_upto] < r:
            active_upto += 1
        lanes = order[:active_upto]
        v = state[lanes] + llr[r, hyps[lanes]]
        v[(v >= a) | (v <= b)] = 0.0
        state[lanes] = v
    return state


def summarize_slice(llr: np.ndarray, a: float, b: float) -> list[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Per hypothesis: (whole, prefix ratios, candidate steps, end state after a restart at each)."""
    n, width = llr.shape
    cum = np.cumsum(llr, axis=0)
    hi = np.maximum.accumulate(np.maximum(cum, 0.0), axis=0)
    lo = np.minimum.accumulate(np.minimum(cum, 0.0), axis=0)
    over = (hi - lo) > (a - b) + HORIZON_SLACK
    reached = over.any(axis=0)
    horizon = np.where(reached, over.argmax(axis=0), n - 1)
    prev_hi = np.vstack([np.zeros((1, width)), hi[:-1]])
    prev_lo = np.vstack([np.zeros((1, width)), lo[:-1]])
    tol = RECORD_SLACK * (1.0 + np.abs(cum))
    record = (cum >= prev_hi - tol) | (cum <= prev_lo + tol)
    record &= np.arange(n)[:, None] <= horizon[None, :]
    steps, hyps = np.nonzero(record)
    ends = _candidate_ends(llr, steps, hyps, a, b)
    out = []
    for h in range(width):
        mask = hyps == h
        out.append((not bool(reached[h]), llr[: horizon[h] + 1, h].copy(), steps[mask].astype(np.int32), ends[mask]))
    return out


def _summaries(profile: Profile):
    kernel = SprtKernel(profile)

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid = TaskContext.get().partitionId()
        frames = [b.to_pandas() for b in batches if b.num_rows]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        for device, part in rows.groupby("device_id", sort=False):
            llr = kernel.llr(part[list(SENSORS)].to_numpy(dtype=np.float64))
            first = int(part["id"].iloc[0])
            out = {f.name: [] for f in SUMMARY_SCHEMA.fields}
            for h, (whole, prefix, ks, ends) in enumerate(summarize_slice(llr, kernel.a, kernel.b)):
                for name, value in (("device_id", device), ("pid", pid), ("first_id", first), ("hyp", h),
                                    ("whole", whole), ("prefix", prefix.tolist()), ("cand_k", ks.tolist()),
                                    ("cand_end", ends.tolist())):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("device_id", pa.string()), ("pid", pa.int32()), ("first_id", pa.int64()), ("hyp", pa.int32()),
                ("whole", pa.bool_()), ("prefix", pa.list_(pa.float64())), ("cand_k", pa.list_(pa.int32())),
                ("cand_end", pa.list_(pa.float64()))]))

    return fn


def advance(s: float, whole: bool, prefix, cand_k, cand_end, a: float, b: float) -> float:
    """A slice's exact end state for start state ``s``, from its summary."""
    ends = dict(zip(cand_k, cand_end))
    for j, x in enumerate(prefix):
        s = s + x
        if s >= a or s <= b:
            if j not in ends:
                raise RuntimeError("restart outside the candidate steps of a slice summary")
            return ends[j]
    if not whole:
        raise RuntimeError("state survived past the horizon of a slice summary")
    return s


def _compose(profile: Profile, width: int):
    """Per device: start state of every slice after its first, from the slices' summaries."""
    a, b = profile.threshold_a, profile.threshold_b

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["first_id", "hyp"])
        init = pdf[INIT_COL].iloc[0]
        s = np.array(init, dtype=np.float64) if init is not None and len(init) else np.zeros(width)
        out = []
        for i, ((pid, first), part) in enumerate(pdf.groupby(["pid", "first_id"], sort=False)):
            if i:
                out.append((pdf["device_id"].iloc[0], int(pid), int(first), s.tolist()))
            nxt = s.copy()
            for r in part.itertuples(index=False):
                nxt[r.hyp] = advance(float(s[r.hyp]), bool(r.whole), list(r.prefix), list(r.cand_k),
                                     list(r.cand_end), a, b)
            s = nxt
        return pd.DataFrame(out, columns=["device_id", "pid", "first_id", "start"])

    return fn


def _rescan(profile: Profile, passthrough: list[str], starts: dict, with_init: bool):
    kernel = SprtKernel(profile)
    width = kernel.width

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid = TaskContext.get().partitionId()
        key = object()
        s = np.zeros(width)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in SENSORS])
            llr = kernel.llr(x)
            devs = batch.column("device_id").to_pylist()
            inits = batch.column(INIT_COL).to_pylist() if with_init else None
            out_s = np.empty((n, width))
            out_d = np.zeros((n, width), dtype=np.int32)
            bounds = [i for i in range(n) if devs[i] != (devs[i - 1] if i else key)]
            if not bounds or bounds[0] != 0:
                bounds = [0] + bounds
            bounds.append(n)
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if devs[lo] != key:
                    key = devs[lo]
                    start = starts.get((key, pid))
                    if start is None and inits is not None:
                        start = inits[lo]
                    s = np.array(start, dtype=np.float64) if start is not None else np.zeros(width)
                s = kernel.run(llr, s, out_s, out_d, lo, hi)
            cols = [batch.column(c) for c in passthrough]
            cols.append(list_array(out_s.ravel(), width, pa.float64()))
            cols.append(list_array(out_d.ravel(), width, pa.int32()))
            yield pa.RecordBatch.from_arrays(cols, names=passthrough + [STATE_COL, DECISION_COL])

    return fn


def sliced_sprt_scan(readings: DataFrame, profile: Profile = DEFAULT_PROFILE, initial: DataFrame | None = None,
                     slices: int | None = None) -> DataFrame:
    """Same output as ``sprt_scan``, with each device's history cut into range slices scanned in parallel.

    ``slices`` is the number of range partitions; choose it so that one slice
    fits a task comfortably (a slice's summary pass holds the slice in memory).
    """
    spark = readings.sparkSession
    width = len(profile.hypothesis_list())
    passthrough = list(readings.columns)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = readings
    if initial is not None:
        init = initial_state_arrays(initial, profile)
        source = readings.join(init, "device_id", "left").select(*passthrough, INIT_COL)
    else:
        init = spark.createDataFrame([], f"device_id STRING, {INIT_COL} ARRAY<DOUBLE>")
    ordered = (source.repartitionByRange(n, "device_id", "id").sortWithinPartitions("device_id", "id")
               .checkpoint())
    summaries = ordered.select("device_id", "id", *SENSORS).mapInArrow(_summaries(profile), SUMMARY_SCHEMA)
    composed = summaries.join(init, "device_id", "left").groupBy("device_id").applyInPandas(
        _compose(profile, width), "device_id STRING, pid INT, first_id BIGINT, start ARRAY<DOUBLE>")
    # Only slices that continue a device from an earlier partition are listed: at most one per slice boundary.
    starts = {(r["device_id"], r["pid"]): list(r["start"]) for r in composed.collect()}
    schema = T.StructType(readings.schema.fields + [
        T.StructField(STATE_COL, T.ArrayType(T.DoubleType(), False), False),
        T.StructField(DECISION_COL, T.ArrayType(T.IntegerType(), False), False),
    ])
    return ordered.mapInArrow(_rescan(profile, passthrough, starts, initial is not None), schema)


def largest_device_rows(readings: DataFrame) -> int:
    """Row count of the busiest device (one small aggregation)."""
    top = readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    return int(top or 0)

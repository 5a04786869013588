"""Signal conditioning of raw sensor-node ticks, as the node firmware does it, over a whole fleet.

Per tick: oversampled ADC bursts, a guarded probe temperature, calibrated
moisture and gas ppm (with the device's baseline resistance).  Per device and
boot session: an 8-tick moving average that holds its last output over invalid
inputs, and a send throttle that keeps one tick per 60 s of uptime.  The two
recurrences run in one ordered scan per device; everything else is a column
expression.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from humus.functions.time import truncated
from humus.functions.numeric import clip, round_half_away
from humus.operators.scan import keyed_scan

# Probe, ADC and sensor constants of the node firmware.
PROBE_DISCONNECTED = -127.0
PROBE_MIN, PROBE_MAX = -10.0, 85.0
MOISTURE_DRY_RAW, MOISTURE_WET_RAW = 3200.0, 1200.0
ADC_MAX, ADC_VREF = 4095.0, 3.3
GAS_LOAD_KOHM = 10.0
GAS_CURVE_A, GAS_CURVE_B = 110.47, -2.862
GAS_V_MIN, GAS_V_MAX = 0.05, 3.25
CLEAN_AIR_FACTOR = 3.6
CLEAN_AIR_SAMPLES = 60
RO_MIN, RO_MAX = 0.5, 150.0
DEFAULT_RO = 10.0
MA_WINDOW = 8
SEND_INTERVAL_MS = 60000
# Held outputs at the start of a boot session: temperature °C, moisture %, gas ppm.
INITIAL_HOLD = (25.0, 50.0, 100.0)


def oversample(arr: Column) -> Column:
    """Floored integer mean of a burst of ADC samples; null for a null or empty burst."""
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))
    return F.when(F.coalesce(n, F.lit(0)) > 0, F.floor(total / n).cast("int"))


def guard_temperature(probe: Column) -> tuple[Column, Column]:
    """(valid, temperature): invalid when null, disconnected (−127), below −10 or above 85."""
    valid = F.coalesce(
        (probe != F.lit(PROBE_DISCONNECTED)) & (probe >= F.lit(PROBE_MIN)) & (probe <= F.lit(PROBE_MAX)),
        F.lit(False),
    )
    return valid, F.when(valid, probe)


def calibrate_moisture(raw: Column, dry: float = MOISTURE_DRY_RAW, wet: float = MOISTURE_WET_RAW) -> Column:
    """Two-point calibration to percent, with softened ends, clipped to 0–100."""
    p = (F.lit(dry) - raw.cast("double")) / F.lit(dry - wet) * F.lit(100.0)
    p = F.when(p < 5.0, p * F.lit(0.85)).otherwise(p)
    p = F.when(p > 90.0, F.lit(90.0) + (p - F.lit(90.0)) * F.lit(0.7)).otherwise(p)
    return clip(p, 0.0, 100.0)


def sensor_voltage(raw: Column) -> Column:
    return raw.cast("double") / F.lit(ADC_MAX) * F.lit(ADC_VREF)


def sensor_resistance(v: Column) -> Column:
    """Sensor resistance in kΩ from the divider voltage, for a valid voltage only."""
    valid = (v > F.lit(GAS_V_MIN)) & (v < F.lit(GAS_V_MAX))
    return F.when(valid, F.lit(GAS_LOAD_KOHM) * (F.lit(ADC_VREF) - v) / v)


def gas_ppm(raw: Column, ro: Column) -> Column:
    """ppm = 110.47·(Rs/Ro)^−2.862 clipped to 0–1000; null when the voltage is out of range."""
    rs = sensor_resistance(sensor_voltage(raw))
    return clip(F.lit(GAS_CURVE_A) * F.pow(rs / ro, F.lit(GAS_CURVE_B)), 0.0, 1000.0)


def gas_baselines(clean_air: DataFrame) -> DataFrame:
    """Per device: Ro = (Σ valid Rs / 60) / 3.6, clipped to 0.5–150, and the valid sample count.

    The divisor stays 60 however many samples were valid.  Copies of the same
    (device, sample) row count once.
    """
    rs = sensor_resistance(sensor_voltage(F.col("gas_adc")))
    samples = clean_air.dropDuplicates(["device_id", "sample_no"]).withColumn("_rs", rs)
    return samples.groupBy("device_id").agg(
        clip(F.coalesce(F.sum("_rs"), F.lit(0.0)) / F.lit(float(CLEAN_AIR_SAMPLES)) / F.lit(CLEAN_AIR_FACTOR),
             RO_MIN, RO_MAX).alias("ro"),
        F.count("_rs").cast("bigint").alias("valid_samples"),
    )


def usable_baselines(baselines: DataFrame) -> DataFrame:
    """Baselines strictly inside 0.5–150, one per device."""
    return baselines.filter((F.col("ro") > RO_MIN) & (F.col("ro") < RO_MAX)).select(
        "device_id", F.col("ro").alias("_ro")
    ).dropDuplicates(["device_id"])


def with_baseline(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ro and gas_ready: the device's usable Ro, else Ro = 10 with gas not ready.

    A plain left join on device: Spark broadcasts the baseline table only when
    its measured size allows and shuffles both sides otherwise.  It also works
    as a stream-static join.
    """
    joined = df.join(usable_baselines(baselines), "device_id", "left")
    return joined.withColumn("gas_ready", F.col("_ro").isNotNull()).withColumn(
        "ro", F.coalesce(F.col("_ro"), F.lit(DEFAULT_RO))
    ).drop("_ro")


def attach_baseline(devices: DataFrame, baselines: DataFrame) -> DataFrame:
    """Each device's Ro when strictly inside 0.5–150, else Ro = 10 with gas not ready."""
    return with_baseline(devices, baselines)


def tick_inputs(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per-tick filter inputs: guarded temperature, calibrated moisture and usable gas ppm."""
    df = with_baseline(samples, baselines)
    _, temperature = guard_temperature(F.col("probe_c"))
    moisture_raw = oversample(F.col("moisture_adc"))
    gas_raw = oversample(F.col("gas_adc"))
    ppm = gas_ppm(gas_raw, F.col("ro"))
    return df.select(
        "id", "device_id", "ts", "uptime_ms",
        temperature.alias("t_in"),
        calibrate_moisture(moisture_raw).alias("m_in"),
        F.when(F.col("gas_ready"), ppm).alias("g_in"),
    )


SCAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("uptime_ms", T.LongType()),
    T.StructField("session", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("moisture", T.DoubleType()),
    T.StructField("gas", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


class TrailingMean:
    """Mean of the latest inputs of one series; a missing input stands for the previous mean."""

    def __init__(self, mean: float, inputs: Iterable[float] = ()):
        self.mean = mean
        self.inputs = deque(inputs, maxlen=MA_WINDOW)

    def add(self, value: float | None) -> float:
        missing = value is None or math.isnan(value)
        self.inputs.append(self.mean if missing else value)
        self.mean = sum(self.inputs) / len(self.inputs)
        return self.mean


class NodeState:
    """One device's firmware state: boot session, the three filters and the send clock."""

    __slots__ = ("prev_up", "session", "series", "last_kept")

    def __init__(self):
        self.prev_up = None
        self.session = 0
        self.series = [TrailingMean(v) for v in INITIAL_HOLD]
        self.last_kept = None

    def step(self, up: int, t_in, m_in, g_in, interval_ms: int = SEND_INTERVAL_MS):
        """One tick; returns (session, temperature, moisture, gas, kept)."""
        if self.prev_up is None or up <= self.prev_up:
            self.session += 1
            self.series = [TrailingMean(v) for v in INITIAL_HOLD]
            self.last_kept = None
        self.prev_up = up
        t = self.series[0].add(t_in)
        m = self.series[1].add(m_in)
        g = self.series[2].add(g_in)
        kept = self.last_kept is None or up - self.last_kept >= interval_ms
        if kept:
            self.last_kept = up
        return self.session, t, m, g, kept

    def to_row(self) -> tuple:
        return (self.prev_up, self.session, [v for x in self.series for v in x.inputs],
                [len(x.inputs) for x in self.series], [x.mean for x in self.series], self.last_kept)

    @classmethod
    def from_row(cls, row) -> "NodeState":
        prev_up, session, inputs, sizes, means, last_kept = row
        st = cls()
        st.prev_up = None if prev_up is None else int(prev_up)
        st.session = int(session)
        values = iter(map(float, inputs))
        st.series = [TrailingMean(float(mean), islice(values, int(size))) for size, mean in zip(sizes, means)]
        st.last_kept = None if last_kept is None else int(last_kept)
        return st


NODE_STATE_SCHEMA = (
    "prev_up BIGINT, session INT, inputs ARRAY<DOUBLE>, sizes ARRAY<INT>, means ARRAY<DOUBLE>, last_kept BIGINT"
)


def _condition_batches(interval_ms: int):
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = object()
        state = NodeState()
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            devs = batch.column("device_id").to_pylist()
            sessions = batch.column("session").to_pylist()
            ups = batch.column("uptime_ms").to_pylist()
            t_in = batch.column("t_in").to_pylist()
            m_in = batch.column("m_in").to_pylist()
            g_in = batch.column("g_in").to_pylist()
            out = np.empty((n, 3))
            kept = np.zeros(n, dtype=bool)
            for i in range(n):
                if (devs[i], sessions[i]) != key:
                    key = (devs[i], sessions[i])
                    state = NodeState()
                _, out[i, 0], out[i, 1], out[i, 2], kept[i] = state.step(
                    ups[i], t_in[i], m_in[i], g_in[i], interval_ms)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("device_id"), batch.column("ts"), batch.column("uptime_ms"),
                 batch.column("session"), pa.array(out[:, 0]), pa.array(out[:, 1]), pa.array(out[:, 2]),
                 pa.array(kept)],
                names=[f.name for f in SCAN_SCHEMA.fields],
            )

    return fn


def smooth_and_throttle(inputs: DataFrame, interval_ms: int = SEND_INTERVAL_MS,
                        partitions: int | None = None) -> DataFrame:
    """Per device and boot session in ascending id: smoothed-with-hold values and the throttle flag.

    Boot sessions are numbered JVM-side with a window; each session starts from
    fresh firmware state, so the Python scan is keyed by (device, session) and
    a device's sessions spread over tasks.
    """
    cols = sessions(inputs.select("id", "device_id", "ts", "uptime_ms", "t_in", "m_in", "g_in")).withColumn(
        "session", F.col("session").cast("int"))
    return keyed_scan(cols, ["device_id", "session"], ["id"], _condition_batches(interval_ms), SCAN_SCHEMA,
                      partitions)


def stamp(ts: Column, uptime_ms: Column) -> Column:
    """Clock time truncated to the second, or 1970-01-01 plus uptime's time of day without a clock."""
    clockless = F.timestamp_add(
        "SECOND", F.pmod(F.floor(uptime_ms / 1000), F.lit(86400)),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )
    return F.coalesce(truncated("second", ts), clockless)


def to_readings(scanned: DataFrame) -> DataFrame:
    """Kept ticks as readings: stamped, measures rounded to 2, 2 and 1 decimals."""
    kept = scanned.filter(F.col("kept"))
    return kept.select(
        "id", "device_id",
        stamp(F.col("ts"), F.col("uptime_ms")).alias("ts"),
        round_half_away(F.col("temperature"), 2).alias("temperature"),
        round_half_away(F.col("moisture"), 2).alias("moisture"),
        round_half_away(F.col("gas"), 1).alias("gas"),
    )


# A device with more ticks than this has its boot sessions numbered over range slices.
HOT_DEVICE_TICKS = 2_000_000


def sessions(samples: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Boot session number per tick: a new session at a device's first tick and at each reboot.

    A lag window over each device in id order; when the busiest device has more
    than ``slice_rows`` ticks (default ``HOT_DEVICE_TICKS``) the numbering runs
    over range slices instead (:func:`range_sessions`), with the same numbers.
    """
    limit = slice_rows or HOT_DEVICE_TICKS
    top = samples.groupBy("device_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    if top > limit:
        total = samples.count()
        n = max(int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // limit))
        return range_sessions(samples, n)
    w = Window.partitionBy("device_id").orderBy("id")
    prev = F.lag("uptime_ms").over(w)
    flagged = samples.withColumn("_new", F.when(prev.isNull() | (F.col("uptime_ms") <= prev), 1).otherwise(0))
    return flagged.withColumn("session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def _run_bounds(devs: list) -> list[tuple[int, int]]:
    starts = [i for i in range(len(devs)) if i == 0 or devs[i] != devs[i - 1]]
    return list(zip(starts, starts[1:] + [len(devs)]))


def _local_flags(ups: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Reboot flags inside one device run of a slice; the run's first tick is left at 0."""
    flags = np.zeros(hi - lo, dtype=np.int64)
    if hi - lo > 1:
        flags[1:] = (ups[lo + 1:hi] <= ups[lo:hi - 1]).astype(np.int64)
    return flags


def _slice_edges():
    schema = T.StructType([
        T.StructField("pid", T.IntegerType()), T.StructField("which", T.StringType()),
        T.StructField("device_id", T.StringType()), T.StructField("first_up", T.LongType()),
        T.StructField("last_up", T.LongType()), T.StructField("inner", T.LongType()),
    ])

    def fn(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        frames = [b.to_pandas() for b in batches if b.num_rows]
        if not frames:
            return
        import pandas as pd

        rows = pd.concat(frames, ignore_index=True)
        devs = rows["device_id"].tolist()
        ups = rows["uptime_ms"].to_numpy(dtype=np.int64)
        bounds = _run_bounds(devs)
        edges = [("first", bounds[0]), ("last", bounds[-1])]
        out = {f.name: [] for f in schema.fields}
        for which, (lo, hi) in edges:
            for name, value in (("pid", pid), ("which", which), ("device_id", devs[lo]), ("first_up", int(ups[lo])),
                                ("last_up", int(ups[hi - 1])), ("inner", int(_local_flags(ups, lo, hi).sum()))):
                out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("pid", pa.int32()), ("which", pa.string()), ("device_id", pa.string()), ("first_up", pa.int64()),
            ("last_up", pa.int64()), ("inner", pa.int64())]))

    return fn, schema


def range_sessions(samples: DataFrame, slices: int) -> DataFrame:
    """Session numbers over range slices of (device_id, id): only two edge rows per slice reach the driver.

    Each slice reports its first and last device run (first and last uptime,
    reboots inside the run).  Walking the slices in order gives, for each
    slice's first run, the session count carried in from earlier slices and
    whether its first tick is a reboot; every other run starts a new device.
    """
    ordered = samples.repartitionByRange(slices, "device_id", "id").sortWithinPartitions("device_id", "id").checkpoint()
    edge_fn, edge_schema = _slice_edges()
    edges = ordered.select("device_id", "id", "uptime_ms").mapInArrow(edge_fn, edge_schema).collect()
    by_pid: dict[int, dict] = {}
    for r in edges:
        by_pid.setdefault(r["pid"], {})[r["which"]] = r
    carry = None
    starts: dict[int, tuple[int, int]] = {}
    for pid in sorted(by_pid):
        first, last = by_pid[pid]["first"], by_pid[pid]["last"]
        if carry is not None and carry[0] == first["device_id"]:
            offset, flag = carry[2], 1 if first["first_up"] <= carry[1] else 0
        else:
            offset, flag = 0, 1
        starts[pid] = (offset, flag)
        count = offset + flag + first["inner"]
        same_run = first["device_id"] == last["device_id"] and first["first_up"] == last["first_up"]
        if not same_run:
            count = 1 + last["inner"]
        carry = (last["device_id"], last["last_up"], count)

    out_schema = T.StructType(samples.schema.fields + [T.StructField("session", T.LongType())])

    def number(batches):
        from pyspark import TaskContext

        import pandas as pd

        pid = TaskContext.get().partitionId()
        frames = [b.to_pandas() for b in batches if b.num_rows]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        devs = rows["device_id"].tolist()
        ups = rows["uptime_ms"].to_numpy(dtype=np.int64)
        session = np.empty(len(rows), dtype=np.int64)
        for i, (lo, hi) in enumerate(_run_bounds(devs)):
            flags = _local_flags(ups, lo, hi)
            offset, flag = starts.get(pid, (0, 1)) if i == 0 else (0, 1)
            flags[0] = flag
            session[lo:hi] = offset + np.cumsum(flags)
        rows["session"] = session
        yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    return ordered.mapInArrow(number, out_schema)


def moving_average(samples: DataFrame, n: int = MA_WINDOW) -> DataFrame:
    """Trailing mean of calibrated moisture over up to n ticks of the same boot session."""
    df = sessions(samples).withColumn("_m", calibrate_moisture(oversample(F.col("moisture_adc"))))
    w = Window.partitionBy("device_id", "session").orderBy("id").rowsBetween(-(n - 1), 0)
    return df.select("id", F.avg("_m").over(w).alias("moisture_ma"))

"""Phase detection: restarting sequential probability ratio tests fused with range membership.

For each device, 18 Wald tests (one per sensor and phase hypothesis) accumulate
log-likelihood ratios in arrival order and restart at zero whenever a threshold
is crossed.  Their states become phase priors through a sigmoid; the priors are
fused with how well the reading fits each phase's optimal ranges, and the phase
with the largest posterior wins (the lowest phase on exact ties).

Only the recurrence itself runs in Python (:func:`sprt_scan`); log-likelihood
ratios, priors, likelihoods and the fusion are Catalyst expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from humus.functions.numeric import round_half_away, sigmoid
from humus.operators.scan import keyed_scan, list_array
from humus.profile import DEFAULT_PROFILE, SENSORS, Profile

# State and decision arrays added by the scan, one element per hypothesis.
STATE_COL = "_s"
DECISION_COL = "_d"
INIT_COL = "_init"

# Hypotheses whose states are reported with each reading: (column, sensor, phase).
REPORTED_CUSUMS = (("cusum_t", "temperature", 1), ("cusum_m", "moisture", 1), ("cusum_g", "gas", 2))


def _hyp_index(profile: Profile, sensor: str, phase: int) -> int:
    return SENSORS.index(sensor) * profile.n_phases + phase


def llr_expr(x: Column, mu0: float, mu1: float, sigma: float) -> Column:
    """Log-likelihood ratio of one reading: (x − μ0)(μ1 − μ0)/σ² − (μ1 − μ0)²/(2σ²)."""
    d = mu1 - mu0
    s2 = sigma * sigma
    return ((x - F.lit(mu0)) * F.lit(d)) / F.lit(s2) - F.lit(d * d / (2 * s2))


def llr_matrix(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per reading and hypothesis with its log-likelihood ratio (no state)."""
    entries = [
        F.struct(
            F.lit(h.sensor).alias("sensor"),
            F.lit(h.phase).alias("phase"),
            llr_expr(F.col(h.sensor), h.mu0, h.mu1, h.sigma).alias("llr"),
        )
        for h in profile.hypothesis_list()
    ]
    return readings.select("id", F.inline(F.array(*entries)))


class SprtKernel:
    """The per-row recurrence of the 18 tests, shared by batch scans and streams."""

    def __init__(self, profile: Profile = DEFAULT_PROFILE):
        hyps = profile.hypothesis_list()
        self.width = len(hyps)
        self.sensor_idx = np.array([SENSORS.index(h.sensor) for h in hyps])
        self.mu0 = np.array([h.mu0 for h in hyps])
        self.diff = np.array([h.mu1 - h.mu0 for h in hyps])
        self.s2 = np.array([h.sigma * h.sigma for h in hyps])
        self.half = self.diff * self.diff / (2 * self.s2)
        self.a, self.b = profile.threshold_a, profile.threshold_b

    def llr(self, x: np.ndarray) -> np.ndarray:
        """(n, 3) measures → (n, 18) log-likelihood ratios, in the same operation order as the SQL form."""
        return ((x[:, self.sensor_idx] - self.mu0) * self.diff) / self.s2 - self.half

    def run(self, llr: np.ndarray, s: np.ndarray, out_s: np.ndarray, out_d: np.ndarray,
            lo: int = 0, hi: int | None = None) -> np.ndarray:
        """Advance state ``s`` over rows lo..hi of ``llr``; writes states and decisions; returns the end state."""
        hi = len(llr) if hi is None else hi
        end = np.array(s, dtype=np.float64)
        # Test by test over plain numbers: the same sums in the same order as row by row, without array calls for each row.
        limits = zip(np.broadcast_to(self.a, end.shape).tolist(), np.broadcast_to(self.b, end.shape).tolist())
        for test, (a, b) in enumerate(limits):
            state, states, ups, downs = float(end[test]), [], [], []
            for ratio in llr[lo:hi, test].tolist():
                state += ratio
                if state >= a:
                    ups.append(len(states))
                    state = 0.0
                elif state <= b:
                    downs.append(len(states))
                    state = 0.0
                states.append(state)
            out_s[lo:hi, test] = states
            out_d[lo:hi, test][ups] = 1
            out_d[lo:hi, test][downs] = -1
            end[test] = state
        return end


def _sprt_batches(profile: Profile, passthrough: list[str], with_init: bool):
    kernel = SprtKernel(profile)
    width = kernel.width

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = object()
        s = np.zeros(width)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = np.column_stack(
                [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in SENSORS]
            )
            llr = kernel.llr(x)
            devs = batch.column("device_id").to_pylist()
            inits = batch.column(INIT_COL).to_pylist() if with_init else None
            out_s = np.empty((n, width))
            out_d = np.zeros((n, width), dtype=np.int32)
            starts = [i for i in range(n) if devs[i] != (devs[i - 1] if i else key)]
            bounds = starts + [n]
            if not starts or starts[0] != 0:
                bounds = [0] + bounds
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if devs[lo] != key:
                    key = devs[lo]
                    start = inits[lo] if inits is not None else None
                    s = np.array(start, dtype=np.float64) if start is not None else np.zeros(width)
                s = kernel.run(llr, s, out_s, out_d, lo, hi)
            cols = [batch.column(c) for c in passthrough]
            cols.append(list_array(out_s.ravel(), width, pa.float64()))
            cols.append(list_array(out_d.ravel(), width, pa.int32()))
            yield pa.RecordBatch.from_arrays(cols, names=passthrough + [STATE_COL, DECISION_COL])

    return fn


def initial_state_arrays(state: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Saved long-form state (device_id, sensor, phase, cusum, ...) → one 18-element array per device."""
    sensor_index = F.when(F.col("sensor") == "temperature", 0).when(F.col("sensor") == "moisture", 1).otherwise(2)
    idx = sensor_index * F.lit(profile.n_phases) + F.col("phase")
    return state.groupBy("device_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(idx.alias("i"), F.col("cusum").cast("double").alias("c")))),
            lambda e: e["c"],
        ).alias(INIT_COL)
    )


# A device with more rows than this is scanned in range slices on several tasks.
HOT_DEVICE_ROWS = 2_000_000


def sprt_scan(
    readings: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    initial: DataFrame | None = None,
    partitions: int | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Run the 18 restarting tests per exact device_id text in ascending id.

    Adds ``_s`` (state after the row, after any restart) and ``_d`` (decision
    +1, −1 or 0) as arrays indexed sensor-major by hypothesis.  ``initial`` is a
    saved unrounded state (see :func:`detector_state`) to resume from.

    Each device normally streams through one task.  When the busiest device
    holds more than ``slice_rows`` rows (default ``HOT_DEVICE_ROWS``), every
    device's history is instead cut into range slices of about that size and
    scanned in parallel (:mod:`humus.operators.sprt_sliced`), with identical
    results.
    """
    from humus.operators import sprt_sliced

    limit = slice_rows or HOT_DEVICE_ROWS
    top = sprt_sliced.largest_device_rows(readings)
    if top > limit:
        total = readings.count()
        slices = max(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // limit))
        return sprt_sliced.sliced_sprt_scan(readings, profile, initial, slices)
    passthrough = list(readings.columns)
    source = readings
    if initial is not None:
        source = readings.join(initial_state_arrays(initial, profile), "device_id", "left")
        source = source.select(*passthrough, INIT_COL)
    fields = [f for f in readings.schema.fields]
    schema = T.StructType(
        fields
        + [
            T.StructField(STATE_COL, T.ArrayType(T.DoubleType(), False), False),
            T.StructField(DECISION_COL, T.ArrayType(T.IntegerType(), False), False),
        ]
    )
    fn = _sprt_batches(profile, passthrough, initial is not None)
    return keyed_scan(source, ["device_id"], ["id"], fn, schema, partitions)


def sprt_long(scanned: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Scan output in long form: one row per reading and hypothesis with s and decision."""
    entries = [
        F.struct(
            F.lit(h.sensor).alias("sensor"),
            F.lit(h.phase).alias("phase"),
            F.col(STATE_COL)[i].alias("s"),
            F.col(DECISION_COL)[i].alias("decision"),
        )
        for i, h in enumerate(profile.hypothesis_list())
    ]
    return scanned.select("id", "device_id", F.inline(F.array(*entries)))


def phase_scores(profile: Profile = DEFAULT_PROFILE, threshold: Column | None = None) -> list[Column]:
    """Prior score per phase: base + Σ over sensors (in order) of gain·sigmoid(s / A); A is the profile's or `threshold`."""
    a = profile.threshold_a if threshold is None else threshold
    scores = []
    for p in range(profile.n_phases):
        score = F.lit(profile.prior_base)
        for sensor in SENSORS:
            prob = sigmoid(F.col(STATE_COL)[_hyp_index(profile, sensor, p)], a)
            score = score + prob * F.lit(profile.prior_gain)
        scores.append(score)
    return scores


def _sequential_sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def phase_priors_exprs(profile: Profile = DEFAULT_PROFILE) -> tuple[list[Column], list[Column]]:
    scores = phase_scores(profile)
    total = F.greatest(_sequential_sum(scores), F.lit(1e-9))
    return scores, [s / total for s in scores]


def membership(x: Column, lo: Column | float, hi: Column | float, margin: Column | float) -> Column:
    """1 inside [lo, hi], falling linearly to 0 over ``margin`` outside it."""
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    m_c = margin if isinstance(margin, Column) else F.lit(float(margin))
    zero = F.lit(0.0)
    one = F.lit(1.0)
    return (
        F.when((x >= lo_c) & (x <= hi_c), one)
        .when(x < lo_c, F.greatest(zero, one - (lo_c - x) / m_c))
        .otherwise(F.greatest(zero, one - (x - hi_c) / m_c))
    )


def likelihood_exprs(profile: Profile = DEFAULT_PROFILE) -> list[Column]:
    """Per phase, the product of the three sensors' range memberships."""
    out = []
    for phase in profile.phases:
        lk = None
        for j, sensor in enumerate(SENSORS):
            lo, hi = phase.ranges[j]
            m = membership(F.col(sensor), lo, hi, profile.likelihood_margins[j])
            lk = m if lk is None else lk * m
        out.append(lk)
    return out


def phase_likelihoods(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per reading and phase with the unrounded range likelihood."""
    entries = [
        F.struct(F.lit(p).alias("phase"), lk.alias("likelihood"))
        for p, lk in enumerate(likelihood_exprs(profile))
    ]
    return readings.select("id", F.inline(F.array(*entries)))


def phase_priors(scanned: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per reading and phase with its prior score and normalized prior."""
    scores, priors = phase_priors_exprs(profile)
    entries = [
        F.struct(F.lit(p).alias("phase"), scores[p].alias("score"), priors[p].alias("prior"))
        for p in range(profile.n_phases)
    ]
    return scanned.select("id", F.inline(F.array(*entries)))


def phase_name_expr(phase: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Name of a phase code; codes outside the profile fall back to phase 0."""
    names = F.array(*[F.lit(p.name) for p in profile.phases])
    safe = F.when((phase >= 0) & (phase < profile.n_phases), phase).otherwise(F.lit(0))
    return F.element_at(names, safe + 1)


def fuse(df: DataFrame, profile: Profile = DEFAULT_PROFILE, threshold: Column | None = None) -> DataFrame:
    """Add ``_post``, the six posteriors, from ``_s`` and the three measures.

    Scores and likelihoods, the long expressions, are computed beside an array function: Spark then compiles them as
    many short methods. As one long method they would be interpreted for each row, since the JVM compiles no such giant.
    """
    n = profile.n_phases
    floor = F.lit(profile.likelihood_floor)
    out = df.withColumn("_sc", F.array(*phase_scores(profile, threshold)))
    out = out.withColumn("_lk", F.transform(F.array(*likelihood_exprs(profile)), lambda lk: lk + floor))
    out = out.withColumn("_tp", F.greatest(_sequential_sum([F.col("_sc")[p] for p in range(n)]), F.lit(1e-9)))
    out = out.withColumn("_fu", F.array(*[F.col("_sc")[p] / F.col("_tp") * F.col("_lk")[p] for p in range(n)]))
    out = out.withColumn("_tf", _sequential_sum([F.col("_fu")[p] for p in range(n)]))
    out = out.withColumn(
        "_post", F.transform(F.col("_fu"), lambda f: F.when(F.col("_tf") > 0, f / F.col("_tf")).otherwise(f))
    )
    return out.drop("_sc", "_tp", "_lk", "_fu", "_tf")


def detect_phase(scanned: DataFrame, profile: Profile = DEFAULT_PROFILE, threshold: Column | None = None) -> DataFrame:
    """Add phase, phase_name, posterior and the three reported cusums to scanned readings."""
    out = fuse(scanned, profile, threshold)
    out = out.withColumn("_best", F.array_max(F.col("_post")))
    out = out.withColumn("phase", (F.array_position(F.col("_post"), F.col("_best")) - 1).cast("int"))
    out = out.withColumn("phase_name", phase_name_expr(F.col("phase"), profile))
    out = out.withColumn("posterior", round_half_away(F.col("_best"), 4))
    for name, sensor, p in REPORTED_CUSUMS:
        out = out.withColumn(name, round_half_away(F.col(STATE_COL)[_hyp_index(profile, sensor, p)], 4))
    return out.drop("_post", "_best")


def detector_state(scanned: DataFrame, profile: Profile = DEFAULT_PROFILE, initial: DataFrame | None = None,
                   rounded: bool = True) -> DataFrame:
    """Final state of every device's tests: cusum after its highest id and detection count.

    With ``rounded=False`` the cusum is kept unrounded so that a later run can
    resume from it via ``sprt_scan(..., initial=state)``.  Detections from an
    ``initial`` state are carried forward.
    """
    hyps = profile.hypothesis_list()
    last = F.max_by(F.col(STATE_COL), F.col("id"))
    aggs = [last.alias("_last")]
    for i in range(len(hyps)):
        aggs.append(F.sum(F.when(F.col(DECISION_COL)[i] == 1, 1).otherwise(0)).cast("bigint").alias(f"_n{i}"))
    per_device = scanned.groupBy("device_id").agg(*aggs)
    entries = [
        F.struct(
            F.lit(h.sensor).alias("sensor"),
            F.lit(h.phase).alias("phase"),
            F.col("_last")[i].alias("cusum"),
            F.col(f"_n{i}").alias("detections"),
        )
        for i, h in enumerate(hyps)
    ]
    state = per_device.select("device_id", F.inline(F.array(*entries)))
    if initial is not None:
        prior = initial.select("device_id", "sensor", "phase", F.col("detections").alias("_prev"))
        state = state.join(prior, ["device_id", "sensor", "phase"], "left").withColumn(
            "detections", F.col("detections") + F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
        ).drop("_prev")
    cusum = round_half_away(F.col("cusum"), 4) if rounded else F.col("cusum")
    return state.select(
        "device_id",
        "sensor",
        F.col("phase").cast("int").alias("phase"),
        cusum.alias("cusum"),
        F.col("detections").cast("bigint").alias("detections"),
        F.lit(profile.threshold_a).alias("threshold_a"),
        F.lit(profile.threshold_b).alias("threshold_b"),
    )


def next_state(scanned: DataFrame, profile: Profile = DEFAULT_PROFILE, initial: DataFrame | None = None) -> DataFrame:
    """The unrounded state to resume from after `scanned`; devices without a row there keep their `initial` state."""
    columns = ["device_id", "sensor", "phase", "cusum", "detections"]
    state = detector_state(scanned, profile, initial=initial, rounded=False).select(*columns)
    if initial is None:
        return state
    untouched = initial.join(scanned.select("device_id").distinct(), "device_id", "left_anti")
    return state.unionByName(untouched.select(*columns))


def resume_in_runs(runs: list[DataFrame], whole: DataFrame, save: Callable[[DataFrame, str], DataFrame],
                   profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Detect phases run after run, each from the state that the one before saved, and compare with one run over all.

    `whole` is the uninterrupted scan with its phases; `save` stores a table under a name and reads it back. A row for
    each run, known device and test: the saved state, and how many of the device's readings differ in anything.
    """
    single = save(whole.select("id", F.struct("phase", STATE_COL, DECISION_COL).alias("one")), "whole")
    state, out = None, None
    for number, readings in enumerate(runs, 1):
        found = save(detect_phase(sprt_scan(readings, profile, initial=state), profile), f"run={number}/readings")
        state = save(next_state(found, profile, state), f"run={number}/state")
        differs = ~F.struct("phase", STATE_COL, DECISION_COL).eqNullSafe(F.col("one"))
        counts = found.join(single, "id", "left").groupBy("device_id").agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(differs).alias("mismatches"))
        rows = state.join(counts, "device_id", "left").select(
            F.lit(number).alias("run"), "device_id", "sensor", "phase", F.coalesce("readings", F.lit(0)).alias("readings"),
            F.col("cusum").alias("s"), "detections", F.coalesce("mismatches", F.lit(0)).alias("mismatches"))
        out = rows if out is None else out.unionByName(rows)
    return out


def cusum_trace(detected: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Three rows per reading: each reported cusum with its positive and negative parts."""
    long = detected.select(
        "id", "device_id", "ts",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("series"), F.col(name).alias("value")) for name, _, _ in REPORTED_CUSUMS
        ])),
    )
    return long.select(
        "id", "device_id", "ts", "series", "value",
        F.greatest(F.col("value"), F.lit(0.0)).alias("positive"),
        F.least(F.col("value"), F.lit(0.0)).alias("negative"),
        F.lit(profile.threshold_a).alias("upper"),
        F.lit(profile.threshold_b).alias("lower"),
    )


def with_phase_info(df: DataFrame, profile: Profile = DEFAULT_PROFILE, phase_col: str = "phase") -> DataFrame:
    """Attach the phase name and optimal ranges; an unknown phase falls back to phase 0.

    The phase table has one row per phase of the profile, so it is broadcast.
    """
    spark = df.sparkSession
    rows = [
        (p.code, p.name, *[float(v) for rng in p.ranges for v in rng]) for p in profile.phases
    ]
    info = spark.createDataFrame(
        rows,
        "_pk INT, phase_name STRING, temperature_lo DOUBLE, temperature_hi DOUBLE, "
        "moisture_lo DOUBLE, moisture_hi DOUBLE, gas_lo DOUBLE, gas_hi DOUBLE",
    )
    key = F.when(F.col(phase_col).between(0, profile.n_phases - 1), F.col(phase_col)).otherwise(F.lit(0))
    base = df.drop("phase_name") if "phase_name" in df.columns else df
    joined = base.withColumn("_pk", key).join(F.broadcast(info), "_pk", "left")
    return joined.drop("_pk")

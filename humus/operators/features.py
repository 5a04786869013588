"""Per-device time-ordered features and phase segments.

All windows share one specification, partitioned by device and ordered by
(ts, id), so Catalyst evaluates deltas and rolling statistics in a single
Window node over one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from humus.operators.rollups import phase_mode_aggs, phase_mode_expr
from humus.profile import DEFAULT_PROFILE, SENSORS, Profile

FEATURE_NAMES = (
    "temperature", "moisture", "gas",
    "d_temperature", "d_moisture", "d_gas",
    "temperature_roll_mean", "temperature_roll_std",
    "moisture_roll_mean", "moisture_roll_std",
    "gas_roll_mean", "gas_roll_std",
    "temperature_gas_ratio", "cn_proxy",
)

RAW_FEATURES = ("temperature", "moisture", "gas")


def device_window():
    return Window.partitionBy("device_id").orderBy("ts", "id")


def with_previous(df: DataFrame, cols: list[str], depth: int = 2) -> DataFrame:
    """Add ``_p1_<col>`` … ``_p<depth>_<col>``: the values 1 … depth rows earlier in the device's (ts, id) order.

    Windows run per (device, day), so a busy device spreads over its days.  The
    first ``depth`` rows of a day take their predecessors from a small table of
    each day's last ``depth`` rows, carried to the device's next day with a
    window over one row per device-day.
    """
    dated = df.withColumn("_day", F.to_date("ts"))
    w = Window.partitionBy("device_id", "_day").orderBy("ts", "id")
    dated = dated.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy("device_id", "_day")))
    for k in range(1, depth + 1):
        for c in cols:
            dated = dated.withColumn(f"_p{k}_{c}", F.lag(c, k).over(w))
    tails = dated.filter(F.col("_rn") > F.col("_cnt") - depth).select("device_id", "_day", "ts", "id", "_rn", "_cnt",
                                                                      *cols)
    wt = Window.partitionBy("device_id").orderBy("ts", "id")
    for k in range(1, depth):
        for c in cols:
            tails = tails.withColumn(f"_t{k}_{c}", F.lag(c, k).over(wt))
    lasts = tails.filter(F.col("_rn") == F.col("_cnt"))
    chunks = dated.select("device_id", "_day").distinct().withColumn(
        "_next", F.lead("_day").over(Window.partitionBy("device_id").orderBy(F.col("_day").asc_nulls_first())))
    carry = lasts.join(chunks, ["device_id", "_day"]).filter(F.col("_next").isNotNull()).select(
        "device_id", F.col("_next").alias("_day"),
        # Carried row j back from the day start: j = 1 is the previous day's last row.
        *[F.col(c).alias(f"_c1_{c}") for c in cols],
        *[F.col(f"_t{k}_{c}").alias(f"_c{k + 1}_{c}") for k in range(1, depth) for c in cols],
    )
    heads = dated.filter(F.col("_rn") <= depth).join(carry, ["device_id", "_day"], "left")
    for k in range(1, depth + 1):
        for c in cols:
            # Row r of the day, k back: inside the day when r > k, else carried row (k − r + 1).
            picks = F.col(f"_p{k}_{c}")
            for r in range(1, depth + 1):
                if r <= k:
                    picks = F.when(F.col("_rn") == r, F.col(f"_c{k - r + 1}_{c}")).otherwise(picks)
            heads = heads.withColumn(f"_p{k}_{c}", picks)
    heads = heads.drop(*[f"_c{k}_{c}" for k in range(1, depth + 1) for c in cols])
    body = dated.filter(F.col("_rn") > depth)
    return body.unionByName(heads).drop("_day", "_rn", "_cnt")


def deltas(df: DataFrame) -> DataFrame:
    """d_x = x − previous row's x per device in (ts, id) order; 0 on the first row."""
    out = with_previous(df, list(SENSORS), depth=1)
    for s in SENSORS:
        out = out.withColumn(f"d_{s}", F.coalesce(F.col(s) - F.col(f"_p1_{s}"), F.lit(0.0)))
    return out.drop(*[f"_p1_{s}" for s in SENSORS])


def _frame_stats(values: list) -> tuple:
    """Mean and sample std of the non-null values, oldest first; std 0 for one value."""
    present = [F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for v in values]
    n = present[0]
    for p in present[1:]:
        n = n + p
    total = F.coalesce(values[0], F.lit(0.0))
    for v in values[1:]:
        total = total + F.coalesce(v, F.lit(0.0))
    mean = total / n
    sq = None
    for v in values:
        d = F.when(v.isNotNull(), (v - mean) * (v - mean)).otherwise(F.lit(0.0))
        sq = d if sq is None else sq + d
    std = F.when(n > 1, F.sqrt(sq / (n - 1))).otherwise(F.lit(0.0))
    return mean, std


def rolling_stats(df: DataFrame, n: int = 3) -> DataFrame:
    """Trailing mean and sample std over the row and up to n − 1 rows before it (std 0 for one row)."""
    out = with_previous(df, list(SENSORS), depth=n - 1)
    for s in SENSORS:
        frame = [F.col(f"_p{k}_{s}") for k in range(n - 1, 0, -1)] + [F.col(s)]
        mean, std = _frame_stats(frame)
        out = out.withColumn(f"{s}_roll_mean", mean).withColumn(f"{s}_roll_std", std)
    return out.drop(*[f"_p{k}_{s}" for k in range(1, n) for s in SENSORS])


def add_features(df: DataFrame) -> DataFrame:
    """All 14 model features in one pass over the previous two rows; a missing value becomes 0."""
    out = with_previous(df, list(SENSORS), depth=2)
    for s in SENSORS:
        out = out.withColumn(f"d_{s}", F.coalesce(F.col(s) - F.col(f"_p1_{s}"), F.lit(0.0)))
        mean, std = _frame_stats([F.col(f"_p2_{s}"), F.col(f"_p1_{s}"), F.col(s)])
        out = out.withColumn(f"{s}_roll_mean", mean).withColumn(f"{s}_roll_std", std)
    out = out.drop(*[f"_p{k}_{s}" for k in (1, 2) for s in SENSORS])
    return ratio_features(out).fillna(0.0, subset=list(FEATURE_NAMES))


def ratio_features(df: DataFrame, standalone: bool = False) -> DataFrame:
    """temperature/gas and temperature·moisture/gas.

    In training a gas of 0 is read as 1; standalone scoring divides by max(gas, 1).
    """
    if standalone:
        g = F.greatest(F.col("gas"), F.lit(1.0))
    else:
        g = F.when(F.col("gas") == 0, F.lit(1.0)).otherwise(F.col("gas"))
    return df.withColumn("temperature_gas_ratio", F.col("temperature") / g).withColumn(
        "cn_proxy", (F.col("temperature") * F.col("moisture")) / g
    )


def standalone_features(df: DataFrame) -> DataFrame:
    """Features of readings scored alone: deltas and stds 0, rolling means equal the value."""
    for s in SENSORS:
        df = df.withColumn(f"d_{s}", F.lit(0.0))
        df = df.withColumn(f"{s}_roll_mean", F.col(s).cast("double"))
        df = df.withColumn(f"{s}_roll_std", F.lit(0.0))
    return ratio_features(df, standalone=True).fillna(0.0, subset=list(FEATURE_NAMES))


def phase_segments(detected: DataFrame) -> DataFrame:
    """Runs of equal detected phase per device in (ts, id) order.

    A segment ends at the next segment's first ts; the last one has a null end.
    Change flags use the day-split previous row; segment numbers are a running
    count within each (device, day) plus the device's count from earlier days,
    and each segment meets its successor by an equi-join on (device, seq + 1).
    """
    # The row table feeds several branches; checkpointing it keeps the detector pass to one.
    rows = detected.select("device_id", "ts", "id", "phase", "phase_name").checkpoint()
    base = with_previous(rows, ["phase"], depth=1)
    flagged = base.withColumn("_chg", F.when(F.col("_p1_phase").eqNullSafe(F.col("phase")), 0).otherwise(1)).withColumn(
        "_day", F.to_date("ts"))
    wl = Window.partitionBy("device_id", "_day").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_local", F.sum("_chg").over(wl))
    per_day = flagged.groupBy("device_id", "_day").agg(F.sum("_chg").alias("_n"))
    wd = Window.partitionBy("device_id").orderBy(F.col("_day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_off", F.coalesce(F.sum("_n").over(wd), F.lit(0)))
    numbered = flagged.join(per_day.select("device_id", "_day", "_off"), ["device_id", "_day"]).withColumn(
        "seq", (F.col("_off") + F.col("_local")).cast("int"))
    runs = numbered.groupBy("device_id", "seq").agg(
        F.min_by(F.col("phase"), F.struct("ts", "id")).alias("phase"),
        F.min_by(F.col("phase_name"), F.struct("ts", "id")).alias("phase_name"),
        F.min("ts").alias("start_ts"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    following = runs.select("device_id", (F.col("seq") - 1).alias("seq"), F.col("start_ts").alias("end_ts"))
    return runs.join(following, ["device_id", "seq"], "left").select(
        "device_id", "seq", "phase", "phase_name", "start_ts", "end_ts", "rows")


def phase_dwell_summary(segments: DataFrame) -> DataFrame:
    """Per device and phase: segment count, closed-segment seconds, and whether the last segment is it.

    The device's last segment is found with a window over its segments, so the
    segment table is read once.
    """
    seconds = F.when(
        F.col("end_ts").isNotNull(),
        F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts")),
    )
    last = F.max("seq").over(Window.partitionBy("device_id"))
    flagged = segments.withColumn("_is_last", F.col("seq") == last)
    return flagged.groupBy("device_id", "phase").agg(
        F.count(F.lit(1)).cast("bigint").alias("segments"),
        F.coalesce(F.sum(seconds), F.lit(0)).cast("bigint").alias("seconds"),
        F.max("_is_last").alias("open"),
    )


def compost_batches(enriched: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each device's composting batches: when they began, ended and became mature, and how healthy they were.

    A day has the phase that most of its readings have. A batch begins on a device's first day, and on each day in the
    first two phases that follows a recorded day in the last two. Readings without a clock (1970-01-01) don't count.
    """
    last = profile.n_phases - 1
    days = enriched.withColumn("day", F.to_date("ts")).where("day <> DATE '1970-01-01'").groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("health").alias("total"), *phase_mode_aggs(profile))
    days = days.select("device_id", "day", "n", "total", phase_mode_expr(profile).alias("phase"))
    order = Window.partitionBy("device_id").orderBy("day")  # one row for each day
    begins = F.col("phase").isin(0, 1) & F.lag("phase").over(order).isin(last - 1, last)
    numbered = days.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0))).withColumn(
        "batch", (1 + F.sum("begins").over(order)).cast("int"))
    out = numbered.groupBy("device_id", "batch").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.min(F.when(F.col("phase") == last, F.col("day"))).alias("mature_day"),
        F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("health_mean"))
    return out.select("device_id", "batch", "first_day", "last_day", "mature_day",
                      F.datediff("mature_day", "first_day").alias("days_to_mature"), "readings", "health_mean")

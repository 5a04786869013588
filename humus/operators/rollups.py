"""Rollups of enriched readings: hourly, daily, per phase, fleet status and distributions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from humus.functions.time import truncated
from humus.functions.numeric import round_half_away
from humus.profile import DEFAULT_PROFILE, SENSORS, Profile

HOURLY_COLUMNS = [
    "device_id", "hour_bucket",
    "temperature_mean", "temperature_min", "temperature_max", "temperature_std",
    "moisture_mean", "moisture_min", "moisture_max", "moisture_std",
    "gas_mean", "gas_min", "gas_max", "gas_std",
    "health_mean", "health_min", "health_max", "phase_mode", "sample_count", "updated_at",
]

LONG_MIN = -(2**63)


def _r3(c: Column) -> Column:
    return round_half_away(c, 3)


def phase_mode_aggs(profile: Profile = DEFAULT_PROFILE) -> list[Column]:
    """Per-phase row counts and first ids, as conditional aggregates of one grouping."""
    aggs = []
    for p in range(profile.n_phases):
        aggs.append(F.count_if(F.col("phase") == p).alias(f"_pc{p}"))
        aggs.append(F.min(F.when(F.col("phase") == p, F.col("id"))).alias(f"_pf{p}"))
    return aggs


def phase_mode_expr(profile: Profile = DEFAULT_PROFILE) -> Column:
    """The most frequent phase; on a tie the one seen first (smallest id)."""
    candidates = [
        F.struct(
            F.col(f"_pc{p}").alias("n"),
            F.coalesce(-F.col(f"_pf{p}"), F.lit(LONG_MIN)).alias("first"),
            F.lit(p).alias("phase"),
        )
        for p in range(profile.n_phases)
    ]
    return F.array_max(F.array(*candidates))["phase"].cast("int")


def hourly_rollup(enriched: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per device and hour: mean, min, max and population std of each measure, health
    mean/min/max, the modal phase and the row count.  One aggregation, one shuffle."""
    df = enriched.withColumn("hour_bucket", truncated("hour", F.col("ts")))
    aggs = []
    for s in SENSORS:
        aggs += [
            F.avg(s).alias(f"{s}_mean"), F.min(s).alias(f"{s}_min"),
            F.max(s).alias(f"{s}_max"), F.stddev_pop(s).alias(f"{s}_std"),
        ]
    aggs += [F.avg("health").alias("health_mean"), F.min("health").alias("health_min"),
             F.max("health").alias("health_max"), F.count(F.lit(1)).alias("sample_count")]
    aggs += phase_mode_aggs(profile)
    grouped = df.groupBy("device_id", "hour_bucket").agg(*aggs)
    out = grouped.withColumn("phase_mode", phase_mode_expr(profile)).withColumn("updated_at", F.localtimestamp())
    stats = [c for c in HOURLY_COLUMNS if c.endswith(("_mean", "_min", "_max", "_std"))]
    return out.select(
        "device_id", "hour_bucket",
        *[_r3(F.col(c)).alias(c) for c in stats],
        "phase_mode", F.col("sample_count").cast("bigint").alias("sample_count"), "updated_at",
    ).select(*HOURLY_COLUMNS)


def daily_rollup(enriched: DataFrame) -> DataFrame:
    """Per device and calendar day of ts, from the raw readings."""
    df = enriched.withColumn("day", F.to_date("ts"))
    g = df.groupBy("device_id", "day").agg(
        _r3(F.avg("temperature")).alias("temperature_mean"),
        _r3(F.min("temperature")).alias("temperature_min"),
        _r3(F.max("temperature")).alias("temperature_max"),
        _r3(F.avg("moisture")).alias("moisture_mean"),
        _r3(F.min("moisture")).alias("moisture_min"),
        _r3(F.max("moisture")).alias("moisture_max"),
        _r3(F.avg("gas")).alias("gas_mean"),
        _r3(F.max("gas")).alias("gas_max"),
        _r3(F.avg("health")).alias("health_mean"),
        _r3(F.min("health")).alias("health_min"),
        F.count(F.lit(1)).cast("bigint").alias("count"),
    )
    return g


def phase_rollup(enriched: DataFrame) -> DataFrame:
    """Per device and detected phase: measures, health, count, first and last seen."""
    return enriched.groupBy("device_id", "phase", "phase_name").agg(
        _r3(F.avg("temperature")).alias("temperature_mean"),
        _r3(F.min("temperature")).alias("temperature_min"),
        _r3(F.max("temperature")).alias("temperature_max"),
        _r3(F.avg("moisture")).alias("moisture_mean"),
        _r3(F.max("moisture")).alias("moisture_max"),
        _r3(F.avg("gas")).alias("gas_mean"),
        _r3(F.max("gas")).alias("gas_max"),
        _r3(F.avg("health")).alias("health_mean"),
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def fleet_status(enriched: DataFrame) -> DataFrame:
    """One row: total rows, the sorted distinct devices, and the highest-id reading."""
    per_device = enriched.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("id", "ts", "phase_name", "health"), F.col("id")).alias("_last"),
    )
    one = per_device.agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("device_count"),
        F.array_sort(F.collect_list("device_id")).alias("devices"),
        F.max_by(F.struct(F.col("_last"), F.col("device_id")), F.col("_last.id")).alias("_top"),
    )
    return one.select(
        "total_rows", "device_count", "devices",
        F.col("_top._last.id").alias("latest_id"),
        F.col("_top.device_id").alias("latest_device_id"),
        F.col("_top._last.ts").alias("latest_ts"),
        F.col("_top._last.phase_name").alias("latest_phase_name"),
        F.col("_top._last.health").alias("latest_health"),
    )


def measures_long(enriched: DataFrame) -> DataFrame:
    """(phase, sensor, value) rows: the three measures of each reading."""
    return enriched.select(
        "phase",
        F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in SENSORS])),
    )


def value_histogram(enriched: DataFrame) -> DataFrame:
    """(phase, sensor, value, c): how many readings carry each distinct value.

    One aggregation with map-side combine.  Measures carry at most two
    decimals within fixed ranges, so the histogram stays small at any row count.
    """
    return measures_long(enriched).groupBy("phase", "sensor", "value").agg(F.count(F.lit(1)).alias("c"))


def histogram_quantiles(hist: DataFrame, probs: list[float]) -> DataFrame:
    """Exact quantiles per (phase, sensor) from a value histogram.

    The quantile at p interpolates linearly between the values at ranks
    floor((n − 1)·p) and ceil((n − 1)·p), as Spark's ``percentile`` does.
    """
    w = Window.partitionBy("phase", "sensor").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    wg = Window.partitionBy("phase", "sensor")
    ranked = hist.withColumn("_end", F.sum("c").over(w)).withColumn("_start", F.col("_end") - F.col("c")).withColumn(
        "n", F.sum("c").over(wg))
    aggs = [F.first("n").alias("n")]
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(p)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.min(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col("value"))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col("value"))).alias(f"_hi{i}"))
        aggs.append(F.first(pos - lo).alias(f"_fr{i}"))
    out = ranked.groupBy("phase", "sensor").agg(*aggs)
    for i in range(len(probs)):
        out = out.withColumn(f"_q{i}", F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}"))
    return out.select("phase", "sensor", F.col("n").cast("bigint").alias("n"),
                      *[F.col(f"_q{i}") for i in range(len(probs))])


def phase_distribution(enriched: DataFrame, min_rows: int = 10) -> DataFrame:
    """Exact box statistics per detected phase and sensor.

    Quantiles interpolate linearly at position (n − 1)·p.  Everything after the
    one histogram aggregation works on the histogram, which is small, so the
    raw rows are read once.
    """
    # The histogram feeds three branches; checkpointing it keeps the detector pass to one.
    hist = value_histogram(enriched).checkpoint()
    q = histogram_quantiles(hist, [0.25, 0.5, 0.75]).filter(F.col("n") >= min_rows).select(
        "phase", "sensor", "n", F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - F.lit(1.5) * F.col("iqr")).withColumn("_hi", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    fences = hist.join(q.select("phase", "sensor", "_lo", "_hi"), ["phase", "sensor"]).groupBy("phase", "sensor").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
        F.sum(F.when((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")), F.col("c")).otherwise(0))
        .cast("bigint").alias("outliers"),
    )
    return q.join(fences, ["phase", "sensor"]).select(
        "phase", "sensor", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def phase_distribution_approx(enriched: DataFrame, min_rows: int = 10, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per detected phase and sensor, with rank error at most n/accuracy."""
    long = measures_long(enriched)
    return (
        long.groupBy("phase", "sensor")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
             F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        .filter(F.col("n") >= min_rows)
        .select("phase", "sensor", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))
    )


def phase_density(enriched: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian kernel density per detected phase and sensor on an even grid.

    Bandwidth h = 1.059·min(sd, iqr/1.349)·n^(−1/5).  Values are reduced to a
    histogram once; each distinct value then meets the 100-point grid of its
    group (at most 18 groups × 100 points, broadcast), so the work grows with
    distinct values, not rows.
    """
    hist = value_histogram(enriched).checkpoint()
    moments = hist.groupBy("phase", "sensor").agg(
        F.sum("c").alias("n"),
        F.sum(F.col("c") * F.col("value")).alias("_s1"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
    )
    centred = hist.join(moments.select("phase", "sensor", "n", "_s1"), ["phase", "sensor"]).withColumn(
        "_d", F.col("value") - F.col("_s1") / F.col("n"))
    spread = centred.groupBy("phase", "sensor").agg(F.sum(F.col("c") * F.col("_d") * F.col("_d")).alias("_ss"))
    quart = histogram_quantiles(hist, [0.25, 0.75]).select("phase", "sensor", (F.col("_q1") - F.col("_q0")).alias(
        "iqr"))
    stats = moments.join(spread, ["phase", "sensor"]).join(quart, ["phase", "sensor"]).withColumn(
        "sd", F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    stats = stats.withColumn(
        "h", F.lit(1.059) * F.least(F.col("sd"), F.col("iqr") / F.lit(1.349)) * F.pow(F.col("n").cast("double"),
                                                                                         F.lit(-0.2))
    ).filter((F.col("n") >= 2) & (F.col("h") > 0))
    grid = stats.select(
        "phase", "sensor", "n", "h",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda k: F.col("vmin") + k.cast("double") * (F.col("vmax") - F.col("vmin")) / F.lit(float(points - 1)),
        )).alias("k", "point"),
    )
    inv_root = 1.0 / math.sqrt(2 * math.pi)
    z = (F.col("point") - F.col("value")) / F.col("h")
    terms = hist.join(F.broadcast(grid), ["phase", "sensor"]).withColumn(
        "_t", F.col("c") * F.exp(F.lit(-0.5) * z * z) * F.lit(inv_root))
    return terms.groupBy("phase", "sensor", "k", "point", "n", "h").agg(F.sum("_t").alias("_s")).select(
        "phase", "sensor", F.col("k").cast("int").alias("k"), "point",
        (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"),
    )


def rollup_bands(hourly: DataFrame) -> DataFrame:
    """Three rows per hourly row: mean ± std (null std read as 0) and the min-max envelope."""
    entries = [
        F.struct(
            F.lit(s).alias("sensor"),
            F.col(f"{s}_mean").alias("mean"),
            (F.col(f"{s}_mean") - F.coalesce(F.col(f"{s}_std"), F.lit(0.0))).alias("lower"),
            (F.col(f"{s}_mean") + F.coalesce(F.col(f"{s}_std"), F.lit(0.0))).alias("upper"),
            F.col(f"{s}_min").alias("min"),
            F.col(f"{s}_max").alias("max"),
        )
        for s in SENSORS
    ]
    return hourly.select("device_id", "hour_bucket", F.inline(F.array(*entries)))


def phase_bands(per_phase: DataFrame) -> DataFrame:
    """Three rows per row of the phase rollup: a measure's mean, and how far its maximum lies above it."""
    entries = [
        F.struct(
            F.lit(s).alias("sensor"),
            F.col(f"{s}_mean").alias("mean"),
            F.col(f"{s}_max").alias("max"),
            (F.col(f"{s}_max") - F.col(f"{s}_mean")).alias("spread"),
        )
        for s in SENSORS
    ]
    return per_phase.select("device_id", "phase", "phase_name", F.inline(F.array(*entries)))


def daily_alert_counts(alerted: DataFrame) -> DataFrame:
    """Per device, calendar day and alert code: how many readings raised it."""
    # explode_outer plus a filter on the generated column: a plain explode lets Spark infer a size(alerts) > 0
    # filter and push it below the projections, where it would inline the whole health expression again.
    return (
        alerted.select("device_id", F.to_date("ts").alias("day"), F.explode_outer("alerts").alias("alert"))
        .filter(F.col("alert").isNotNull())
        .groupBy("device_id", "day", "alert")
        .agg(F.count(F.lit(1)).cast("bigint").alias("readings"))
    )

"""Health index, alerts, recommendations and status labels of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humus.functions.numeric import clip, round_half_away
from humus.operators.detection import membership
from humus.profile import DEFAULT_PROFILE, SENSORS, Profile

# Alert codes in the order they are raised.
ALERT_CODES = ("MOISTURE_LOW", "MOISTURE_HIGH", "GAS_CRITICAL", "TEMP_CRITICAL", "IKK_CRITICAL")

# Recommendation text per alert code, and the text used when no alert is raised.
RECOMMENDATIONS = {
    "MOISTURE_LOW": "Kelembapan rendah — segera lakukan penyiraman.",
    "MOISTURE_HIGH": "Kelembapan tinggi — kurangi penyiraman dan tingkatkan aerasi.",
    "GAS_CRITICAL": "Konsentrasi gas berbahaya — lakukan pembalikan segera.",
    "TEMP_CRITICAL": "Suhu terlalu tinggi (>70°C) — turunkan dengan penyiraman.",
    "IKK_CRITICAL": "IKK kritis — periksa semua parameter dan lakukan intervensi.",
}
ALL_NORMAL = "Semua parameter dalam kondisi normal."


def _range_of(profile: Profile, phase: Column, sensor: str, bound: int) -> Column:
    j = SENSORS.index(sensor)
    values = F.array(*[F.lit(float(p.ranges[j][bound])) for p in profile.phases])
    safe = F.when(phase.between(0, profile.n_phases - 1), phase).otherwise(F.lit(0))
    return F.element_at(values, safe + 1)


def component_scores(profile: Profile = DEFAULT_PROFILE, phase_col: str = "phase") -> list[Column]:
    """Unrounded score of each measure against the ranges of the row's phase."""
    phase = F.col(phase_col)
    out = []
    for sensor in SENSORS:
        lo = _range_of(profile, phase, sensor, 0)
        hi = _range_of(profile, phase, sensor, 1)
        margin = (hi - lo) * F.lit(profile.health_span_factor) + F.lit(profile.health_margin_offset)
        out.append(membership(F.col(sensor), lo, hi, margin))
    return out


def health_index(df: DataFrame, profile: Profile = DEFAULT_PROFILE, phase_col: str = "phase") -> DataFrame:
    """Add s_t, s_m, s_g (4 decimals) and health (0-100, 2 decimals) for the row's phase."""
    s_t, s_m, s_g = component_scores(profile, phase_col)
    w_t, w_m, w_g = profile.health_weights
    raw = (F.lit(w_t) * s_t + F.lit(w_m) * s_m + F.lit(w_g) * s_g) * F.lit(100.0)
    return (
        df.withColumn("_ht", raw)
        .withColumn("health", round_half_away(clip(F.col("_ht"), 0.0, 100.0), 2))
        .withColumn("s_t", round_half_away(s_t, 4))
        .withColumn("s_m", round_half_away(s_m, 4))
        .withColumn("s_g", round_half_away(s_g, 4))
        .drop("_ht")
    )


def alerts_expr(health_col: str = "health") -> Column:
    """Alert codes in order, only those that apply; bounds are strict."""
    checks = [
        F.when(F.col("moisture") < 38, F.lit("MOISTURE_LOW")),
        F.when(F.col("moisture") > 72, F.lit("MOISTURE_HIGH")),
        F.when(F.col("gas") > 500, F.lit("GAS_CRITICAL")),
        F.when(F.col("temperature") > 70, F.lit("TEMP_CRITICAL")),
        F.when(F.col(health_col) < 40, F.lit("IKK_CRITICAL")),
    ]
    return F.array_compact(F.array(*checks))


def recommendation_expr(alerts: Column, messages: dict[str, str] | None = None, normal: str = ALL_NORMAL) -> Column:
    """One text: the message of each alert in order, joined by a space."""
    msgs = messages or RECOMMENDATIONS
    lookup = F.create_map(*[x for code, text in msgs.items() for x in (F.lit(code), F.lit(text))])
    texts = F.filter(F.transform(alerts, lambda a: F.try_element_at(lookup, a)), lambda t: t.isNotNull())
    return F.when(F.size(alerts) == 0, F.lit(normal)).otherwise(F.array_join(texts, " "))


def with_alerts(df: DataFrame) -> DataFrame:
    return df.withColumn("alerts", alerts_expr()).withColumn("recommendation", recommendation_expr(F.col("alerts")))


def band_expr(health: Column) -> Column:
    """Health band: optimal ≥ 80, good ≥ 60, attention ≥ 40, otherwise critical."""
    return (
        F.when(health >= 80, F.lit("optimal"))
        .when(health >= 60, F.lit("good"))
        .when(health >= 40, F.lit("attention"))
        .otherwise(F.lit("critical"))
    )


def sensor_status_exprs() -> tuple[Column, Column]:
    """(moisture_ok, gas_status) labels of a reading."""
    moisture_ok = F.col("moisture").between(38, 72)
    gas_status = (
        F.when(F.col("gas") > 400, F.lit("critical"))
        .when(F.col("gas") > 200, F.lit("active"))
        .otherwise(F.lit("normal"))
    )
    return moisture_ok, gas_status


def advisories_expr(health_col: str = "health") -> Column:
    """Graded advisories (level, code) in order, or a single (ok, ok)."""

    def adv(level: str, code: str) -> Column:
        return F.struct(F.lit(level).alias("level"), F.lit(code).alias("code"))

    m = F.col("moisture")
    g = F.col("gas")
    moisture = (
        F.when(m < 38, adv("critical", "moisture_low"))
        .when(m < 45, adv("warning", "moisture_low"))
        .when(m > 72, adv("warning", "moisture_high"))
    )
    gas = F.when(g > 500, adv("critical", "gas_high")).when(g > 350, adv("warning", "gas_high"))
    temp = F.when(F.col("temperature") > 70, adv("critical", "temperature_high"))
    health = F.when(F.col(health_col) < 40, adv("critical", "health_low"))
    found = F.array_compact(F.array(moisture, gas, temp, health))
    return F.when(F.size(found) == 0, F.array(adv("ok", "ok"))).otherwise(found)

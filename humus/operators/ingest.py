"""The ingest transform: raw payloads to enriched readings and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humus.functions.time import truncated
from humus.operators.detection import sprt_scan, detect_phase
from humus.operators.health import health_index, with_alerts
from humus.profile import DEFAULT_PROFILE, Profile
from humus.sources.payloads import normalize_readings, parse_payloads, strip_api_key, validate_payloads

ENRICHED_COLUMNS = [
    "id", "device_id", "ts", "temperature", "moisture", "gas", "phase", "phase_name", "health",
    "cusum_t", "cusum_m", "cusum_g", "alerts", "recommendation", "raw_payload", "created_at",
]


def validate(payloads: DataFrame) -> DataFrame:
    """Parsed payloads with ``reject_reason`` and ``accepted``."""
    return validate_payloads(parse_payloads(payloads))


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("accepted")).select("id", "received_at", "reject_reason", strip_api_key(F.col("raw")).alias("body"))


def enrich_scanned(payloads: DataFrame, profile: Profile = DEFAULT_PROFILE, initial: DataFrame | None = None,
                   validated: DataFrame | None = None) -> DataFrame:
    """Accepted payloads run through the detector; keeps the scan state columns ``_s``/``_d``.

    Rejected payloads never reach the detector, so they never advance it.
    """
    checked = validated if validated is not None else validate(payloads)
    readings = normalize_readings(checked).select(
        "id", "device_id", "ts", "temperature", "moisture", "gas",
        strip_api_key(F.col("raw")).alias("raw_payload"),
        truncated("second", F.col("received_at")).alias("created_at"),
    )
    scanned = sprt_scan(readings, profile, initial=initial)
    return with_alerts(health_index(detect_phase(scanned, profile), profile))


def enrich(payloads: DataFrame, profile: Profile = DEFAULT_PROFILE, initial: DataFrame | None = None) -> DataFrame:
    """Whole ingest transform: validate, normalize, detect, score, alert and recommend."""
    return enrich_scanned(payloads, profile, initial).select(*ENRICHED_COLUMNS)

"""Enrichment of stored readings: detector, phase fusion and health in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame

from humus.operators.detection import detect_phase, sprt_scan
from humus.operators.health import health_index
from humus.profile import DEFAULT_PROFILE, Profile


def enrich_readings(
    readings: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    initial: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Readings plus phase, phase_name, posterior, cusum_t/m/g, s_t/s_m/s_g and health.

    The detector runs over every row of ``readings`` per device in ascending id,
    so filters on time belong after this step: the tests need the whole prefix
    (or a saved ``initial`` state).  The scan state columns ``_s`` and ``_d``
    stay on the result for operators that need them.
    """
    scanned = sprt_scan(readings, profile, initial=initial, partitions=partitions)
    return health_index(detect_phase(scanned, profile), profile)

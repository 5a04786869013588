"""The detector and health index against a plain row-by-row loop over a whole table."""

import math
import os

import duckdb
import pytest

from humus.plans import readings as R
from humus.profile import DEFAULT_PROFILE, SENSORS


def loop_detector(rows, profile=DEFAULT_PROFILE):
    """Per device in ascending id: the 18 tests, fusion and health, written as a plain loop."""
    a, b = profile.threshold_a, profile.threshold_b
    hyps = profile.hypothesis_list()
    state = {}
    out = {}
    for rid, dev, t, m, g in sorted(rows, key=lambda r: (r[1], r[0])):
        s = state.setdefault(dev, [0.0] * len(hyps))
        x = {"temperature": t, "moisture": m, "gas": g}
        scores = [profile.prior_base] * profile.n_phases
        for i, h in enumerate(hyps):
            d = h.mu1 - h.mu0
            llr = ((x[h.sensor] - h.mu0) * d) / (h.sigma * h.sigma) - (d * d) / (2 * h.sigma * h.sigma)
            s[i] += llr
            if s[i] >= a or s[i] <= b:
                s[i] = 0.0
            scores[h.phase] += 1.0 / (1.0 + math.exp(-s[i] / a)) * profile.prior_gain
        total = max(sum(scores), 1e-9)
        fused = []
        for p, phase in enumerate(profile.phases):
            lk = 1.0
            for j, sensor in enumerate(SENSORS):
                lo, hi = phase.ranges[j]
                v = x[sensor]
                margin = profile.likelihood_margins[j]
                mem = 1.0 if lo <= v <= hi else max(0.0, 1.0 - ((lo - v) if v < lo else (v - hi)) / margin)
                lk *= mem
            fused.append(scores[p] / total * (lk + profile.likelihood_floor))
        tf = sum(fused)
        post = [f / tf for f in fused] if tf > 0 else fused
        best = max(post)
        phase = post.index(best)
        comp = []
        for j, sensor in enumerate(SENSORS):
            lo, hi = profile.phases[phase].ranges[j]
            v = x[sensor]
            margin = (hi - lo) * 0.25 + 1
            comp.append(1.0 if lo <= v <= hi else max(0.0, 1.0 - ((lo - v) if v < lo else (v - hi)) / margin))
        health = min(100.0, max(0.0, (0.4 * comp[0] + 0.35 * comp[1] + 0.25 * comp[2]) * 100.0))
        out[rid] = (phase, best, s[1], s[7], s[14], health)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_detector_matches_plain_loop(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = duckdb.sql(
        f"SELECT id, device_id, ts, temperature, moisture, gas FROM read_parquet('{folder}/readings.parquet')"
    ).fetchall()
    ref = loop_detector([(r[0], r[1], r[3], r[4], r[5]) for r in rows])
    got = {r["id"]: r for r in R.enriched(spark, folder).select(
        "id", "phase", "posterior", "cusum_t", "cusum_m", "cusum_g", "health").collect()}
    assert set(got) == set(ref)
    mismatched = [i for i in ref if got[i]["phase"] != ref[i][0]]
    assert not mismatched, mismatched[:5]
    for i, (phase, post, ct, cm, cg, health) in ref.items():
        r = got[i]
        assert r["posterior"] == pytest.approx(post, abs=5e-5 + 1e-9)
        assert r["cusum_t"] == pytest.approx(ct, abs=5e-5 + 1e-9)
        assert r["cusum_m"] == pytest.approx(cm, abs=5e-5 + 1e-9)
        assert r["cusum_g"] == pytest.approx(cg, abs=5e-5 + 1e-9)
        assert r["health"] == pytest.approx(health, abs=5e-3 + 1e-9)

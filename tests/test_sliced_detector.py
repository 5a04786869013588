"""The range-sliced detector gives exactly the rows of one serial scan per device."""

import os

import pytest
from pyspark.sql import functions as F

from humus.operators import detection
from humus.operators.sprt_sliced import advance, sliced_sprt_scan, summarize_slice
from humus.plans.readings import READING_COLUMNS
from humus.sources.tables import read_table


def _rows(df):
    return {r["id"]: (tuple(r["_s"]), tuple(r["_d"])) for r in df.select("id", "_s", "_d").collect()}


@pytest.mark.parametrize("slices", [3, 17])
def test_slices_equal_serial_scan(spark, data_dir, slices):
    readings = read_table(spark, os.path.join(data_dir, "sf0.01"), "readings").select(*READING_COLUMNS)
    serial = _rows(detection.sprt_scan(readings))
    sliced = _rows(sliced_sprt_scan(readings, slices=slices))
    assert sliced == serial


def test_automatic_slicing_of_a_hot_device(spark, data_dir):
    readings = read_table(spark, os.path.join(data_dir, "sf0.01"), "readings").select(*READING_COLUMNS)
    serial = _rows(detection.sprt_scan(readings))
    assert _rows(detection.sprt_scan(readings, slice_rows=200)) == serial


def test_sliced_resume_from_saved_state(spark, data_dir):
    readings = read_table(spark, os.path.join(data_dir, "sf0.01"), "readings").select(*READING_COLUMNS)
    cut = readings.approxQuantile("id", [0.5], 0.0)[0]
    first = readings.filter(F.col("id") <= cut)
    rest = readings.filter(F.col("id") > cut)
    state = detection.detector_state(detection.sprt_scan(first), rounded=False)
    whole = _rows(detection.sprt_scan(readings))
    resumed = _rows(sliced_sprt_scan(rest, initial=state, slices=5))
    assert resumed == {i: v for i, v in whole.items() if i in resumed}
    assert len(resumed) == rest.count()


def test_summary_reproduces_every_start_state():
    import numpy as np

    from humus.operators.detection import SprtKernel

    kernel = SprtKernel()
    rng = np.random.default_rng(7)
    # Made-up measures drifting slowly, so some tests take many steps to restart.
    x = np.column_stack([40 + np.cumsum(rng.normal(0, 0.3, 400)), 50 + rng.normal(0, 1, 400),
                         200 + np.cumsum(rng.normal(0, 2, 400))])
    llr = kernel.llr(x)
    summary = summarize_slice(llr, kernel.a, kernel.b)
    for s0 in np.linspace(kernel.b + 1e-6, kernel.a - 1e-6, 41):
        start = np.full(kernel.width, s0)
        out_s = np.empty_like(llr)
        out_d = np.zeros(llr.shape, dtype=np.int32)
        end = kernel.run(llr, start.copy(), out_s, out_d)
        for h, (whole, prefix, ks, ends) in enumerate(summary):
            assert advance(float(s0), whole, prefix, ks.tolist(), ends.tolist(), kernel.a, kernel.b) == end[h]

"""Range-sliced boot-session numbering equals the lag window over whole devices."""

import os

import pytest

from humus.operators.conditioning import range_sessions, sessions
from humus.sources.tables import read_table


@pytest.mark.parametrize("slices", [2, 7, 31])
def test_range_sessions_equal_window(spark, data_dir, slices):
    ticks = read_table(spark, os.path.join(data_dir, "sf0.01"), "raw_samples").select("id", "device_id", "uptime_ms")
    window = {r["id"]: r["session"] for r in sessions(ticks).collect()}
    sliced = {r["id"]: r["session"] for r in range_sessions(ticks, slices).collect()}
    assert sliced == window
    auto = {r["id"]: r["session"] for r in sessions(ticks, slice_rows=100).collect()}
    assert auto == window

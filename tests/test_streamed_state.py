"""Streamed detector, gate and ingest: results in slices, state of many addresses together, payloads parsed once."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T
from humus.operators.detection import SprtKernel, detect_phase, sprt_scan
from humus.profile import SENSORS


class Group:
    """Stands in for a stream and for a group's state, and keeps the function that is called for each group."""

    def __init__(self, schema=None):
        self.schema, self.exists = schema, False

    def select(self, *_):
        return self

    withColumn = groupBy = select

    def applyInPandasWithState(self, fn, *_):
        return fn

    def update(self, value):
        self.get, self.exists = value, True


def made_up_readings(n):
    draw = np.random.default_rng(5)
    return pd.DataFrame({"id": draw.permutation(n), **{s: draw.uniform(20, 80, n) for s in SENSORS}})


def test_tests_restart_at_their_thresholds():
    kernel = SprtKernel()
    ratios = kernel.llr(made_up_readings(2_000)[list(SENSORS)].to_numpy())
    states, decisions = np.empty(ratios.shape), np.zeros(ratios.shape, np.int32)
    end = kernel.run(ratios, np.zeros(kernel.width), states, decisions)
    s = np.zeros(kernel.width)
    for i, row in enumerate(ratios):
        s = s + row
        decided = np.where(s >= kernel.a, 1, np.where(s <= kernel.b, -1, 0))
        s = np.where(decided != 0, 0.0, s)
        assert np.array_equal(states[i], s) and np.array_equal(decisions[i], decided)
    assert np.array_equal(end, s)

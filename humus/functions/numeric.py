"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals and write -0.0 as 0.0.

    Spark's ``round`` rounds the shortest decimal spelling of a double HALF_UP,
    which is rounding half away from zero.  Adding 0.0 turns a negative zero
    into a positive one.
    """
    return F.round(col, digits) + F.lit(0.0)


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null (``greatest`` and ``least`` alone would skip it)."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(float(lo))), F.lit(float(hi))))


def sigmoid(col: Column, scale: float | Column) -> Column:
    """Logistic function 1 / (1 + exp(-x / max(|scale|, 0.01)))."""
    s = F.greatest(F.abs(scale), F.lit(0.01)) if isinstance(scale, Column) else F.lit(max(abs(scale), 0.01))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col / s))

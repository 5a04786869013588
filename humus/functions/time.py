"""Zoneless time columns: nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated(unit: str, ts: Column) -> Column:
    """A TIMESTAMP_NTZ cut to its hour, minute or second."""
    seconds = F.extract(F.lit("SECOND"), ts)
    zero = F.lit(0)
    rest = {
        "hour": F.make_dt_interval(zero, zero, F.minute(ts), seconds),
        "minute": F.make_dt_interval(zero, zero, zero, seconds),
        "second": F.make_dt_interval(zero, zero, zero, seconds - F.floor(seconds)),
    }[unit]
    return ts - rest


def wall_clock(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss`, with a space or T, as TIMESTAMP_NTZ; null for any other text or an impossible time."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"), text.try_cast("timestamp_ntz"))


def wall_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, both on the wall clock."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def from_wall_seconds(seconds: Column) -> Column:
    """The TIMESTAMP_NTZ that lies so many seconds after 1970-01-01 00:00:00."""
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds.cast("decimal(18,6)"))

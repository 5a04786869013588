"""Daily refusal summary of the replayed gate."""

import datetime as dt
import os

from pyspark.sql import types as T
from humus.plans import gate as gate_jobs
from humus.sources.tables import read_table

REQUEST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("ts", T.TimestampNTZType(), False),
    T.StructField("method", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("params", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("remote_addr", T.StringType(), False),
    T.StructField("cf_ip", T.StringType()),
    T.StructField("real_ip", T.StringType()),
    T.StructField("forwarded_for", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("user_agent", T.StringType(), False),
    T.StructField("key_ok", T.BooleanType()),
])


def _request(rid, ts, method, path, addr, content_type=None):
    return (rid, ts, method, path, {}, addr, None, None, None, content_type, None, "test-agent", None)


def test_summary_equals_counting_replayed_verdicts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    summary = {(r["day"], r["status_class"]): (r["refused"], r["addresses"])
               for r in gate_jobs.gate_daily_summary(spark, folder).collect()}
    verdicts = gate_jobs.gate_requests(spark, folder).select("id", "client_ip", "status").toPandas()
    times = read_table(spark, folder, "requests").select("id", "ts").toPandas()
    joined = verdicts.merge(times, on="id")
    assert len(joined) == len(verdicts)
    expected = {}
    for row in joined.itertuples():
        if row.status < 400:
            continue
        key = (row.ts.date(), f"{row.status // 100}xx")
        count, addresses = expected.get(key, (0, set()))
        addresses.add(row.client_ip)
        expected[key] = (count + 1, addresses)
    assert summary == {k: (n, len(a)) for k, (n, a) in expected.items()}
    assert summary, "the odd tables hold refused requests"

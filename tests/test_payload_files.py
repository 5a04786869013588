"""Daily payload files: exact JSON members, line numbers over blocks, and imports that add nothing twice."""

import os

import pytest
from pyspark.sql import functions as F

from humus.functions.json import as_map, members
from humus.sources import payload_files


@pytest.mark.parametrize("body, wanted", [
    ("{'suhu': 5}", None), ('{"suhu":5} x}', None), ("[1]", None), ("", None), (None, None), ("{}", {}), ('{"a":NaN}', None),
    ('{"a":12.50,"b":1e5,"c":-0,"a":"x\\u00e9\\n"}', {"a": "xé\n", "b": "1e5", "c": "-0"}),
    (' {"a":null,"b":true,"c":[1.0, {"d": "é"}],"A":1} ', {"a": None, "b": "true", "c": '[1.0,{"d":"é"}]', "A": "1"}),
])
def test_members_as_written(spark, body, wanted):
    row = spark.createDataFrame([(body,)], "body string").select(as_map(members(F.col("body"))).alias("m")).first()
    assert row.m == wanted


def line(k, day, suhu="30.5"):
    """A payload made up for the test."""
    return f'2024-03-{day:02d} 10:{k % 60:02d}:00\t{{"suhu":{suhu},"moisture":{50 + k % 20},"gas":{60 + 9 * (k % 11)},"device_id":"N{k % 3}","api_key":"made-up"}}'


def write(folder, day):
    os.makedirs(folder, exist_ok=True)
    lines = [line(k, day, '"x"' if k % 7 == 3 else "30.5") for k in range(40 + day)]
    lines[5] = f"2024-03-{day:02d} 10:05:00\t"
    lines[9] = lines[8]
    with open(f"{folder}/2024-03-{day:02d}", "w") as out:
        out.write("\n".join(lines) + "\n")


def rows(store):
    got = payload_files.imported_readings(store)
    return sorted(map(str, got.select("file", "line_no", "device_id", "ts", "phase", "health", "cusum_t", "alerts").collect()))

"""Exported readings: awkward texts survive both formats, and bad values become null without losing their row."""

import datetime as dt

import pytest

from humus.sources.reading_files import FIELDS, read_exported_readings, write_exported_readings

DEVICES = ["N1", " n1 ", "", None, 'a "quoted", name', "two\nlines", "carriage\r\nreturn", "tab\t", "\\N", "null", "back\\slash\\",
           '"', '""', "Kömpost 堆肥 🌱", ",", "\n", "#x", "  ", "end\\\"", "'", "\r"]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_texts_survive(spark, scratch_dir, fmt):
    rows = [(str(k), name, "2024-03-01 10:00:00", "1", "2", "3") for k, name in enumerate(DEVICES)]
    texts = spark.createDataFrame(rows, ", ".join(f"{x} string" for x in FIELDS))
    write_exported_readings(texts.repartition(3), f"{scratch_dir}/{fmt}", fmt)
    got = {r.id: r.device_id for r in read_exported_readings(spark, f"{scratch_dir}/{fmt}", fmt).collect()}
    assert got == dict(enumerate(DEVICES))


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_bad_values_become_null(spark, scratch_dir, fmt):
    times = {"2024-03-01T10:00:00Z": dt.datetime(2024, 3, 1, 18), " 2024-03-01 10:00:00.9 ": dt.datetime(2024, 3, 1, 10),
             "2024-02-30 10:00:00": None, "yesterday": None, "": None, None: None}
    numbers = {"12.50": 12.5, " +1e2 ": 100.0, "-7": -7.0, ".5": 0.5, "12,5": None, "NaN": None, "Infinity": None,
               "0x10": None, "1d": None, "": None, None: None}
    rows = [(str(k), "N", t, "1", "1", "1") for k, t in enumerate(times)]
    rows += [(str(100 + k), "N", None, x, x, x) for k, x in enumerate(numbers)]
    write_exported_readings(spark.createDataFrame(rows, ", ".join(f"{x} string" for x in FIELDS)), f"{scratch_dir}/{fmt}", fmt)
    got = {r.id: r for r in read_exported_readings(spark, f"{scratch_dir}/{fmt}", fmt).collect()}
    assert len(got) == len(rows)
    assert [got[k].ts for k in range(len(times))] == list(times.values())
    for k, x in enumerate(numbers.values()):
        assert (got[100 + k].temperature, got[100 + k].moisture, got[100 + k].gas) == (x, x, x)


def test_files_of_other_tools(spark, scratch_dir):
    """Columns of an export are matched by header, JSON numbers are read like texts, and a broken line is a row of nulls."""
    with open(f"{scratch_dir}/a.json", "w") as out:
        out.write('{"gas": 80, "id": 7, "suhu": 31.50, "device_id": "N"}\n{"id": 8, "suhu"\n')
    got = read_exported_readings(spark, f"{scratch_dir}/a.json", "json").collect()
    assert sorted((r.id or 0, r.device_id, r.temperature, r.moisture, r.gas) for r in got) == [
        (0, None, None, None, None), (7, "N", 31.5, None, 80.0)]

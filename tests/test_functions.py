"""Column helpers on small hand-made rows, including odd and broken values."""

import datetime as dt

from pyspark.sql import functions as F

from logrefinery.functions import jsontext, numbers, times


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strict_object_validity(spark):
    # Lines made up for the test: clean objects and the malformed forms found in log drops.
    cases = {
        '{"a":1}': True,
        ' {"a":1}\t': True,
        '{"a":1,"a":2}': True,
        "{}": True,
        '{"a":1} }garbage': False,
        '{"a":1}}': False,
        '{"a":1}]': False,
        '{"a":1}]}': False,
        '{"a":1},{"b":2}': False,
        '{"a":1},{}] junk': False,
        '{"a":1},{"end":"0"}] junk': False,
        '{"x":1}{"y":2}': False,
        "{'a':1}": False,
        "﻿{\"a\":1}": False,
        "5": False,
        "null": False,
        "[1,2]": False,
        '"{}"': False,
        "": False,
        "   ": False,
        '{"a":NaN}': False,
        '{"a":01}': False,
        '{"a":1': False,
        "plain text": False,
    }
    got = _one(spark, list(cases), jsontext.is_object)
    assert dict(zip(cases, got)) == cases


def test_parse_object_values(spark):
    text = '{"s":"x\\u00e7","n":2.5,"o":{"b":[1,"y"],"t":true},"z":null}'
    m = _one(spark, [text], jsontext.parse_object)[0]
    assert m["s"] == "xç"
    assert m["n"] == "2.5"
    assert m["o"] == '{"b":[1,"y"],"t":true}'
    assert m["z"] is None


def test_iso_wall_clock(spark):
    vals = [
        "2024-01-01T01:30:00.123456+03:00",
        "2024-01-01T01:30:00+03:00",
        "2024-01-01 01:30:00.5Z",
        "2025-13-41T25:61:00",
        "2025-02-30T10:00:00",
        "not-a-time",
        "-",
        None,
    ]
    got = _one(spark, vals, times.iso_wall_clock)
    assert got[0] == dt.datetime(2024, 1, 1, 1, 30, 0, 123000)
    assert got[1] == dt.datetime(2024, 1, 1, 1, 30, 0)
    assert got[2] == dt.datetime(2024, 1, 1, 1, 30, 0, 500000)
    assert got[3:] == [None] * 5


def test_epoch_millis_text(spark):
    vals = ["1704067200120", "1704067200000", "12.5", "abc", "99999999999999999999", None]
    got = _one(spark, vals, times.epoch_millis_text)
    assert got == ["2024-01-01 00:00:00.120", "2024-01-01 00:00:00.000", None, None, None, None]


def test_json_numbers(spark):
    got = _one(spark, ["5", "12.75", "abc", "", "1e3", None, "5d"], numbers.json_double)
    assert got == [5.0, 12.75, None, None, 1000.0, None, None]
    got = _one(spark, ["1746475048075", "12.0", "x", None], numbers.json_bigint)
    assert got == [1746475048075, None, None, None]


def test_lenient_time_rows_are_independent(spark):
    clock = dt.datetime(2030, 1, 1)
    got = _one(spark, ["2025-05-05T10:00:00Z", "2025-13-41T25:61:00", None], lambda c: times.parse_time_lenient(c, clock))
    assert got == [dt.datetime(2025, 5, 5, 10), clock, clock]


def test_iso_instant_millis(spark):
    got = _one(spark, ["2024-01-01T03:00:00.000+03:00", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00"], times.iso_instant_millis)
    assert got == [1704067200000, 1704067200000, None]


def test_day_from_iso(spark):
    got = _one(spark, ["2025-05-13T23:46:00+03:00", "2025-99-99", "2025", None], times.day_from_iso)
    assert got == ["2025-05-13", "2025-99-99", "2025", None]

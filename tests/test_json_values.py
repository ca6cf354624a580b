"""JSON values keep their spelling and type; fields and types of logs against Python's own reader."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logrefinery.functions import jsontext
from logrefinery.operators import lines as L
from logrefinery.operators import refine as R
from logrefinery.operators.schema_drift import log_schema_drift


class Spelled(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        made = super().__new__(cls, text)
        made.text = text
        return made


def _compact(value):
    if isinstance(value, Spelled):
        return value.text
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _plain(text):
    value = json.loads(text, parse_float=Spelled, parse_int=Spelled)
    return {k: v if isinstance(v, str) or v is None else _compact(v) for k, v in value.items()}


ODD = [
    '{"a": 2.50, "b": 1e3, "c": -0, "d": -0.0, "e": 12345678901234567890123, "f": 1E+2}',
    '{"a": "2.50", "b": "{\\"x\\": 1.0}", "c": "[1]", "d": "S", "e": "Nnull", "f": null, "g": "null", "h": "N1.0"}',
    '{"S": {"S": "S", "N": [1.50, "N1", true, null, {"N": "x,\\"N5\\":"}]}, "x": ",\\"S"}',
    '{"a": "\\u007b\\"q\\": 1.0}", "é\\n": "\\\\", "b": ":-1.5,\\\\\\"", "c": [], "d": {}, "e": [ 1.0 , "a b" ]}',
    '{"long": "' + "x\\n, 1.5 " * 4000 + '", "n": 0.10}',
    '{ "a" : true , "b" : [false, 0.0] }',
]
INVALID = ['{"a": 01.5}', '{"a": 1.}', '{"a": .5}', '{"a": 1.5e}', '{"a": truefalse, "b": 1.0}', '{"a": 1.5} x', '{"a": 1.5', '{"a": +1.5}', '{"a": NaN, "b": 1.5}', '[1.5]', '{"a": 1.5 2.5}', '{"a: 1.5}']


def _random_value(rng, depth=0):
    kind = rng.randrange(8 if depth < 3 else 5)
    if kind < 2:
        return "".join(rng.choices('SN{}[]",:\\ é1.5\n', k=rng.randint(0, 6)))
    if kind < 5:
        return rng.choice([Spelled("1.50"), Spelled("-2e5"), Spelled("7"), True, False, None])
    if kind == 5:
        return [_random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return {rng.choice('SN"k{é,:') * rng.randint(1, 2): _random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))}


def test_values_keep_their_spelling(spark):
    rng = random.Random(9)
    texts = ODD + [_compact({f"k{i}": _random_value(rng) for i in range(rng.randint(0, 4))}) for _ in range(400)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts + INVALID)], "i int, log_text string")
    found = {r.i: r.obj for r in L.with_object(frame, spelled=True).collect()}
    for i, text in enumerate(texts):
        assert found[i] == _plain(text), text
    assert [found[len(texts) + i] for i in range(len(INVALID))] == [None] * len(INVALID)


def test_fields_of_nested_objects_keep_their_spelling(spark):
    frame = spark.createDataFrame([('{"a": 2.50, "b": {"c": 1e3, "d": "1.0"}, "e": [1.0, "x"]}',), ('{"a": "x"}',), ("[1.5]",), (None,)], "t string")
    fields = jsontext.object_fields("t", ["a", ("b", ["c", "d"]), "e", "none"], spelled=True)
    rows = [r.f and r.f.asDict(True) for r in frame.select(fields.alias("f")).collect()]
    assert rows[0] == {"a": "2.50", "b": {"c": "1e3", "d": "1.0"}, "e": '[1.0,"x"]', "none": None}
    assert rows[1]["a"] == "x" and (rows[2] is None or set(rows[2].values()) == {None}) and rows[3] is None


@pytest.mark.parametrize("value, view", [({"viewId": "v"}, "v"), ('{"viewId":"v"}', None), (' {"viewId":"v"}', None), ("text", None)])
def test_a_string_is_never_opened_as_an_object(spark, value, view):
    # A made-up tracked event.
    event = {"customerId": "1", "_eventDisplayName": "viewStop", "attributes": value, "clientSession": {"sessionId": "s"}}
    typed = R.extract_fields(R.filter_tracked(spark.createDataFrame([(json.dumps(event),)], "log_text string")))
    assert [(r.atr_viewid, r.cs_sessionid) for r in typed.collect()] == [(view, "s")]


def _type(value):
    if isinstance(value, Spelled):
        return "number"
    return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}[type(value)]


def test_schema_drift_equals_a_walk_over_parsed_lines(spark):
    rng, rows, expected = random.Random(5), [], defaultdict(list)
    days = {f"f{i}": (f"app-{i % 2}", dt.date(2025, 5, 1 + i)) for i in range(6)}
    for i in range(300):
        path = f"f{i % 7}"  # the last file is not listed
        text = _compact({rng.choice(["a", "b", "c"]): _random_value(rng) for _ in range(3)})
        rows += [(path, i, text)] * rng.choice([1, 1, 2])
        if path in days:
            app, day = days[path]
            for key, value in json.loads(text, parse_float=Spelled, parse_int=Spelled).items():
                expected[app, None, key, _type(value)].append(day)
                for k, v in value.items() if isinstance(value, dict) else ():
                    expected[app, key, k, _type(v)].append(day)
    rows += [("f0", 900, '{"r": 1, "r": "last"}'), ("f0", 901, "no json")]
    expected["app-0", None, "r", "string"].append(days["f0"][1])
    lines = spark.createDataFrame(rows, "path string, line_no bigint, log_text string")
    files = spark.createDataFrame([(p, a, d) for p, (a, d) in days.items()], "path string, app_id string, file_day date")
    found = {(r.app_id, r.parent, r.field, r.json_type): (r.lines, r.first_day, r.last_day) for r in log_schema_drift(lines, files).collect()}
    assert found == {k: (len(v), min(v), max(v)) for k, v in expected.items()}

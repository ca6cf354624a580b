"""Which JSON fields and value types the logs hold, and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrefinery.functions import jsontext as J
from logrefinery.operators.lines import distinct_lines, materialize


def _json_type(value: Column) -> Column:
    """Type of a value that was read from a marked text."""
    return (
        F.when(value.startswith("S"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value == "Nnull", "null")
        .when(value.isin("Ntrue", "Nfalse"), "boolean")
        .otherwise("number")
    )


def _fields(parent: Column, entries: Column) -> Column:
    return F.transform(
        entries, lambda e: F.struct(parent.alias("parent"), e["key"].alias("field"), _json_type(e["value"]).alias("json_type"))
    )


def log_schema_drift(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``app_id, parent, field, json_type, lines, first_day, last_day`` over all valid lines of the files.

    Fields are the top-level keys, and the keys directly within a top-level
    object, which is then their ``parent``.  ``json_type`` is the type as
    written: ``"5"`` is a string.  Of a key that an object repeats, the last
    value counts.  ``files`` holds ``path, app_id, file_day``.
    """
    kept = distinct_lines(lines).join(files.select("path", "app_id", "file_day"), "path")
    wrapped = materialize(kept, F.col("app_id"), F.col("file_day"), F.col("log_text"), J.wrapped_parse("log_text", marks=True).alias("_wrapped"))
    valid = wrapped.where(J.is_one_object("log_text", "_wrapped"))
    top = materialize(valid, F.col("app_id"), F.col("file_day"), J.marked_entries(F.col("_wrapped").getItem(0)).alias("top"))
    objects = F.filter("top", lambda e: e["value"].startswith("{"))
    within = lambda e: _fields(e["key"], J.marked_entries(F.from_json(e["value"], "map<string,string>", J.STRICT_JSON_OPTIONS)))
    every = F.concat(_fields(F.lit(None).cast("string"), F.col("top")), F.flatten(F.transform(objects, within)))
    found = top.select("app_id", "file_day", F.inline(every))
    return found.groupBy("app_id", "parent", "field", "json_type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("file_day").alias("first_day"), F.max("file_day").alias("last_day")
    )

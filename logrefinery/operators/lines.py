"""Line-level operators: distinct physical lines, strict-object validity and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrefinery.functions.jsontext import object_from_wrapped, wrapped_parse

# A file of the drop: appId=<app>/year=YYYY/month=MM/day=DD/<name>, name without '/'.
DROP_PATH = r"^appId=([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$"


def materialize(df: DataFrame, *cols: Column) -> DataFrame:
    """Project ``cols`` so that each expression is evaluated exactly once per row.

    Catalyst pushes filters below projections by substituting aliases, which
    would repeat an expensive expression such as ``from_json`` in the filter and
    in the projection.  Routing the row through ``inline(array(struct(...)))``
    (a generator) keeps the evaluated values as plain attributes.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line: rows repeating (path, line_no) are copies and count once."""
    return lines.select("path", "line_no", "log_text").distinct()


def with_object(lines: DataFrame, text: str = "log_text", out: str = "obj", spelled: bool = False) -> DataFrame:
    """Add the strict-object parse of ``text`` as ``out`` (NULL when the text is not one JSON object).

    The JSON parse is materialised once per row, then the validity test and
    the object are read from it.  ``spelled`` keeps numbers as written.
    """
    keep = [F.col(c) for c in lines.columns]
    step = materialize(lines, *keep, wrapped_parse(text, spelled).alias("_wrapped"))
    return materialize(step, *keep, object_from_wrapped(text, "_wrapped", spelled).alias(out))


def line_validity(lines: DataFrame) -> DataFrame:
    """``path, line_no, valid`` for every distinct line."""
    parsed = with_object(distinct_lines(lines))
    return parsed.select("path", "line_no", F.col("obj").isNotNull().alias("valid"))


def split_valid(parsed: DataFrame, obj: str = "obj") -> tuple[DataFrame, DataFrame]:
    """Split rows carrying a parsed object into (valid, rejected); rejects keep every other column."""
    valid = parsed.where(F.col(obj).isNotNull())
    rejected = parsed.where(F.col(obj).isNull()).drop(obj)
    return valid, rejected


def drop_file_parts(path: Column | str = "path") -> list[Column]:
    """``app_id``, ``dir_day`` (date) and ``file_name`` parsed from a relative drop path."""
    p = F.col(path) if isinstance(path, str) else path
    year = F.regexp_extract(p, DROP_PATH, 2)
    month = F.regexp_extract(p, DROP_PATH, 3)
    day = F.regexp_extract(p, DROP_PATH, 4)
    dir_day = F.when(year != "", F.concat_ws("-", year, month, day).try_cast("date"))
    return [
        F.when(year != "", F.regexp_extract(p, DROP_PATH, 1)).alias("dir_app"),
        dir_day.alias("dir_day"),
        F.when(year != "", F.regexp_extract(p, DROP_PATH, 5)).alias("file_name"),
    ]


def select_day_files(listing: DataFrame, app: str, day=None) -> DataFrame:
    """Files one ingest run reads: ``*.gz`` directly under the app's zero-padded day directory.

    ``listing`` has a relative ``path`` column; ``day`` (a date) restricts to one
    directory, ``None`` keeps every day.  Result: ``path, file_day``.
    """
    parts = listing.select("*", *drop_file_parts("path"))
    cond = (F.col("dir_app") == app) & F.col("file_name").endswith(".gz") & F.col("dir_day").isNotNull()
    if day is not None:
        cond = cond & (F.col("dir_day") == F.lit(str(day)).cast("date"))
    return parts.where(cond).select("path", F.col("dir_day").alias("file_day"))


def landed_file_lines(lines: DataFrame, drop_files: DataFrame, app: str, distinct: bool = True, day=None) -> DataFrame:
    """Lines of the gzip files one app's ingest reads (all days when ``day`` is None).

    ``drop_files`` is the drop listing; files whose codec is not gzip cannot be
    decompressed and contribute no line.  ``distinct`` keeps one row per
    physical line.
    """
    files = select_day_files(drop_files.where(F.col("codec") == "gzip"), app, day).select("path")
    kept = lines.join(files, "path", "left_semi")
    return distinct_lines(kept) if distinct else kept.select("path", "line_no", "log_text")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Dead-letter rows of lines that are not one JSON object: ``source, position, raw, reason``."""
    text = F.col("log_text")
    reason = (
        F.when(text.isNull() | (F.trim(text) == ""), F.lit("blank"))
        .when(text.startswith("\ufeff"), F.lit("byte_order_mark"))
        .when(~text.rlike(r"^[ \t\r\n]*\{"), F.lit("not_an_object"))
        .otherwise(F.lit("invalid_json"))
    )
    return parsed.where(F.col("obj").isNull()).select(
        F.col("path").alias("source"), F.col("line_no").alias("position"), text.alias("raw"), reason.alias("reason")
    )

"""Landing of parsed records as all-text rows keyed by event minute.

A landed row has one text column per top-level key of the record (strings as
they are, other values compact JSON, missing or JSON null as ''), the resolved
event time, its second-precision text, the parsed ``@timestamp`` and the
``date``/``hour``/``minute`` keys of the event time.  ``parsed_message`` keeps the
record's JSON text so that the refine stage can stage it unchanged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrefinery.functions.times import (
    clock_literal,
    format_millis,
    format_seconds,
    iso_wall_clock,
    partition_keys,
)

# Top-level keys of a mobile screen record, in landing column order.
MOBILE_KEYS = (
    "@timestamp",
    "clientCreationDate",
    "receivedAt",
    "customerId",
    "eventId",
    "_eventName",
    "_eventDisplayName",
    "clientSession",
    "deviceProperty",
    "attributes",
)

# Top-level keys of a terminal message envelope, in landing column order.
MESSAGE_KEYS = ("@timestamp", "host", "log", "id", "message")

# Columns the landing layout computes itself; payload keys of these names are replaced.
RESERVED = (
    "timestamp", "timestamp_str", "at_timestamp_str", "date", "hour", "minute", "parsed_message",
    "load_id", "source_file", "recovered",
)

TIME_COLUMNS = ("timestamp", "timestamp_str", "at_timestamp_str", "date", "hour", "minute")


def column_name(key: str) -> str:
    """Column name of a JSON key: a leading ``@`` becomes ``at_`` (``@timestamp`` -> ``at_timestamp``)."""
    return "at_" + key[1:] if key.startswith("@") else key


def order_keys(found, preferred=MOBILE_KEYS) -> list[str]:
    """Known keys first in their usual order, then any others by name."""
    found = set(found)
    head = [k for k in preferred if k in found]
    return head + sorted(found - set(head))


def discover_keys(parsed: DataFrame, obj: str = "obj", preferred=MOBILE_KEYS) -> list[str]:
    """Union of top-level keys over valid records.

    A distinct over key names: partial aggregation leaves one row per key and
    task, and only the distinct names (a handful) reach the driver.
    """
    keys = parsed.where(F.col(obj).isNotNull()).select(F.explode(F.map_keys(F.col(obj))).alias("k")).distinct()
    return order_keys([r.k for r in keys.collect()], preferred)


def all_keys(parsed: DataFrame) -> list[str]:
    """The usual keys of a screen record, present or not, then any others found."""
    return order_keys([*MOBILE_KEYS, *discover_keys(parsed)])


def event_time(obj: Column, sources=("@timestamp", "clientCreationDate"), clock: _dt.datetime | None = None) -> Column:
    """First present, non-null source text, parsed as wall clock; unparseable or none gives the clock.

    A chosen value that cannot be parsed does not fall through to the next source.
    """
    chosen = F.coalesce(*[obj.getItem(k) for k in sources])
    return F.coalesce(iso_wall_clock(chosen), clock_literal(clock))


def text_columns(obj: Column, keys, null_as: str | None = "") -> list[Column]:
    """One text column per key: JSON strings as is, other values compact JSON."""
    out = []
    for k in keys:
        if k in RESERVED or k == "@timestamp":
            continue
        v = obj.getItem(k)
        out.append((F.coalesce(v, F.lit(null_as)) if null_as is not None else v).alias(column_name(k)))
    return out


def landing_columns(obj: Column, keys, ts: Column, before_time=()) -> list[Column]:
    """Landed columns of one record, in order: payload keys, ``before_time``, then the time columns."""
    at_ts = iso_wall_clock(obj.getItem("@timestamp"))
    cols = []
    if "@timestamp" in keys:
        cols.append(F.coalesce(format_millis(at_ts), F.lit("")).alias("at_timestamp"))
    cols += text_columns(obj, keys)
    cols += list(before_time)
    cols += [
        format_millis(ts).alias("timestamp"),
        format_seconds(ts).alias("timestamp_str"),
        F.coalesce(format_seconds(at_ts), F.lit("")).alias("at_timestamp_str"),
        *partition_keys(ts),
    ]
    return cols


def landing_rows(
    parsed: DataFrame,
    keys=MOBILE_KEYS,
    clock: _dt.datetime | None = None,
    obj: str = "obj",
    raw: str | Column = "log_text",
    time_sources=("@timestamp", "clientCreationDate"),
    keep=(),
) -> DataFrame:
    """All-text landing rows of valid records (rows whose ``obj`` is NULL are skipped)."""
    o = F.col(obj)
    ts = event_time(o, time_sources, clock)
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    valid = parsed.where(o.isNotNull())
    return valid.select(*[F.col(c) for c in keep], *landing_columns(o, list(keys), ts), raw_col.alias("parsed_message"))


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text: NULL becomes '', nested values compact JSON, others their text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        name = f.dataType.typeName()
        if name in ("struct", "map", "array"):
            text = F.to_json(c)
        elif name == "boolean":
            text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        elif name in ("timestamp", "timestamp_ntz"):
            text = format_millis(c)
        else:
            text = c.cast("string")
        out.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*out)


def is_empty_batch(df: DataFrame) -> bool:
    """True when a batch has no row or every cell of every row is NULL (checks one row only)."""
    if not df.columns:
        return True
    return df.dropna(how="all").isEmpty()

"""Time helpers: wall-clock ISO parsing, epoch milliseconds, formatting, partition keys.

All results are ``timestamp_ntz`` so nothing depends on the session time zone:
ISO client times keep their wall clock and drop any offset, and epoch values
are rendered in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading yyyy-MM-dd[T ]HH:mm:ss[.fraction]; whatever follows (offset, Z) is ignored.
ISO_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?"

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 (UTC): the range a
# timestamp can hold.
_MIN_EPOCH_MS = -62135596800000
_MAX_EPOCH_MS = 253402300799999

TS_MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
TS_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_wall_clock(text) -> Column:
    """Wall clock of the leading ISO date-time, fraction cut to milliseconds; NULL if unparseable.

    ``2025-05-13T23:46:00.123456+03:00`` gives ``2025-05-13 23:46:00.123``;
    an impossible date or time gives NULL.
    """
    t = _col(text)
    day = F.regexp_extract(t, ISO_PREFIX, 1)
    clock = F.regexp_extract(t, ISO_PREFIX, 2)
    frac = F.substring(F.regexp_extract(t, ISO_PREFIX, 3), 1, 4)
    candidate = F.concat(day, F.lit(" "), clock, frac)
    return F.when(day != "", candidate.try_cast("timestamp_ntz"))


def epoch_millis(text) -> Column:
    """Integer epoch milliseconds from a JSON number or digit text; NULL otherwise or out of range."""
    t = _col(text)
    ms = F.when(t.rlike(r"^-?[0-9]{1,16}$"), t.try_cast("bigint"))
    return F.when(ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), ms)


def millis_to_timestamp(ms) -> Column:
    """UTC wall clock of epoch milliseconds as ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def epoch_millis_text(text) -> Column:
    """Epoch milliseconds rendered in UTC as ``yyyy-MM-dd HH:mm:ss.SSS``; NULL if not an integer epoch."""
    return F.date_format(millis_to_timestamp(epoch_millis(text)), TS_MILLIS_FORMAT)


def text_to_timestamp(text) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss[.SSS]`` text, as produced by the renderers here."""
    return _col(text).try_cast("timestamp_ntz")


def format_millis(ts) -> Column:
    return F.date_format(_col(ts), TS_MILLIS_FORMAT)


def format_seconds(ts) -> Column:
    return F.date_format(_col(ts), TS_SECONDS_FORMAT)


def clock_literal(clock: _dt.datetime | None) -> Column:
    """Fallback clock as a ``timestamp_ntz`` literal; the current local time when not given."""
    if clock is None:
        return F.localtimestamp()
    # Text literal: a Python datetime literal would pass through the session zone.
    return F.lit(clock.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_time_lenient(text, clock: _dt.datetime | None = None) -> Column:
    """Per-row parse of a time text; absent, null or unparseable values get the fallback clock."""
    return F.coalesce(iso_wall_clock(text), clock_literal(clock))


def partition_keys(ts) -> list[Column]:
    """``date`` (yyyy-MM-dd), ``hour`` (HH) and ``minute`` (mm) text keys of an event time."""
    t = _col(ts)
    return [
        F.date_format(t, "yyyy-MM-dd").alias("date"),
        F.date_format(t, "HH").alias("hour"),
        F.date_format(t, "mm").alias("minute"),
    ]


def day_from_iso(text) -> Column:
    """Client day as written: the first ten characters, with no validation or zone shift."""
    return F.substring(_col(text), 1, 10)


def ntz_to_millis(ts) -> Column:
    """Epoch milliseconds of a ``timestamp_ntz`` read as UTC wall clock."""
    return F.timestamp_diff("MILLISECOND", _epoch(), _col(ts))


def iso_instant_millis(text) -> Column:
    """Epoch milliseconds of an ISO time that carries ``Z`` or an offset; NULL without one."""
    t = _col(text)
    m = F.regexp_extract(t, ISO_PREFIX + r"(Z|[+-][0-9]{2}:?[0-9]{2})", 4)
    wall = iso_wall_clock(t)
    sign = F.when(F.substring(m, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(m, r"[^0-9]", "")
    offset_min = F.when(m == "Z", F.lit(0)).otherwise(
        sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int"))
    )
    return F.when((m != "") & wall.isNotNull(), ntz_to_millis(wall) - offset_min.cast("bigint") * 60000)

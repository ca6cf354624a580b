"""Terminal log messages: envelope checks, nested JSON unwrapping, event time and reports.

A record is accepted when its value is exactly one strict JSON object.  The
envelope's ``message`` usually holds the transaction as JSON *text*; when that
text is one JSON object it becomes ``parsed_message`` (compact JSON, key order
kept).  A ``message`` that is plain text or already an object keeps its record
but yields no ``parsed_message``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrefinery.functions.jsontext import STRICT_JSON_OPTIONS, object_fields, object_text
from logrefinery.functions.numbers import json_double
from logrefinery.functions.times import clock_literal, iso_wall_clock
from logrefinery.operators.landing import MESSAGE_KEYS, landing_columns
from logrefinery.operators.lines import materialize, with_object

TRANSACTION_FIELDS = ("id", "type", "amount", "currency", "step", "timestamp")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a redelivered record is an identical copy."""
    return records.distinct()


def _message_is_object(value: Column) -> Column:
    probe = F.from_json(value, "struct<message: map<string,string>>", STRICT_JSON_OPTIONS)
    return probe.getField("message").isNotNull()


def with_envelope(records: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``obj`` (envelope map or NULL), ``accepted`` and ``parsed_message``.

    Each value is parsed once for the envelope; only accepted envelopes with a
    ``message`` are probed again to tell an object from a string.
    """
    v = F.col(value)
    step = with_object(records, value, "obj")
    o = F.col("obj")
    msg = o.getItem("message")
    inner = F.when(msg.isNotNull() & ~_message_is_object(v), object_text(msg))
    return materialize(
        step,
        *[F.col(c) for c in step.columns],
        o.isNotNull().alias("accepted"),
        inner.alias("parsed_message"),
    )


def reject_bad_messages(records: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, accepted`` per distinct record."""
    env = with_envelope(distinct_records(records))
    return env.select("kafka_partition", "kafka_offset", "accepted")


def rejected_messages(env: DataFrame) -> DataFrame:
    """Dead-letter rows of records whose value is not one JSON object: ``source, position, raw, reason``."""
    value = F.col("msg_value")
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.trim(value) == "", F.lit("empty_value"))
        .otherwise(F.lit("not_an_object"))
    )
    return env.where(~F.col("accepted")).select(
        F.concat_ws("/", "topic", F.col("kafka_partition").cast("string")).alias("source"),
        F.col("kafka_offset").alias("position"), value.alias("raw"), reason.alias("reason"),
    )


def inner_transaction(parsed_message: Column) -> Column:
    """Struct of the text leaves of ``transaction`` and ``terminal`` in the unwrapped message."""
    return object_fields(
        parsed_message,
        [("transaction", list(TRANSACTION_FIELDS)), ("terminal", ["id", "branch"])],
    )


def event_time_columns(clock: _dt.datetime | None = None) -> tuple[Column, Column, Column]:
    """(event_ts, source, unparseable) of an accepted envelope.

    The chosen text is ``@timestamp`` when present and not null, else the inner
    ``transaction.timestamp``; none or an unparseable choice gives the clock.
    """
    outer = F.col("obj").getItem("@timestamp")
    inner = inner_transaction(F.col("parsed_message")).getField("transaction").getField("timestamp")
    chosen = F.coalesce(outer, inner)
    source = F.when(outer.isNotNull(), F.lit("outer")).when(inner.isNotNull(), F.lit("inner")).otherwise(F.lit("clock"))
    parsed = iso_wall_clock(chosen)
    event_ts = F.coalesce(parsed, clock_literal(clock))
    unparseable = chosen.isNotNull() & parsed.isNull()
    return event_ts, source, unparseable


def event_time_message(env: DataFrame, clock: _dt.datetime | None = None) -> DataFrame:
    """``kafka_partition, kafka_offset, event_ts, source, unparseable`` of accepted records."""
    event_ts, source, unparseable = event_time_columns(clock)
    return env.where("accepted").select(
        "kafka_partition",
        "kafka_offset",
        event_ts.alias("event_ts"),
        source.alias("source"),
        unparseable.alias("unparseable"),
    )


def message_time_source_counts(times: DataFrame) -> DataFrame:
    return times.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("unparseable"), 1)).alias("unparseable"),
    )


def landing_rows(env: DataFrame, clock: _dt.datetime | None = None, keys=MESSAGE_KEYS, keep=()) -> DataFrame:
    """All-text landing rows of accepted envelopes; ``parsed_message`` stays NULL when absent."""
    event_ts, _, _ = event_time_columns(clock)
    cols = landing_columns(F.col("obj"), list(keys), event_ts, before_time=[F.col("parsed_message")])
    return env.where("accepted").select(*[F.col(c) for c in keep], *cols)


def stage_message_text(landed: DataFrame) -> DataFrame:
    """Staged text of landed messages: the unwrapped inner JSON, when there is one."""
    pm = F.col("parsed_message")
    return landed.where(pm.isNotNull() & (pm != "")).select(pm.alias("log_text"))


def first_copy_per_id(env: DataFrame, fields: list[Column]) -> DataFrame:
    """One row per non-NULL envelope id: the copy with the least (broker_ts, partition, offset).

    ``min`` of a struct aggregates partially per task, so an id repeated many
    times, or a terminal sending a large share, never lands whole in one task.
    """
    msg_id = F.col("obj").getItem("id")
    rows = env.where(F.col("accepted") & msg_id.isNotNull()).select(
        msg_id.alias("msg_id"),
        F.struct(
            F.col("broker_ts").alias("_b"),
            F.col("kafka_partition").alias("_p"),
            F.col("kafka_offset").alias("_o"),
            *fields,
        ).alias("_r"),
    )
    best = rows.groupBy("msg_id").agg(F.min("_r").alias("_r"))
    return best.select("msg_id", "_r.*").drop("_b", "_p", "_o")


def atm_transactions_flat(env: DataFrame) -> DataFrame:
    """One typed row per distinct envelope id whose unwrapped message has a transaction object."""
    inner = inner_transaction(F.col("parsed_message"))
    txn, term = inner.getField("transaction"), inner.getField("terminal")
    log = object_fields(F.col("obj").getItem("log"), ["level"])
    with_txn = env.where(txn.isNotNull())
    fields = [
        term.getField("id").alias("terminal_id"),
        term.getField("branch").alias("branch"),
        txn.getField("id").alias("txn_id"),
        txn.getField("type").alias("txn_type"),
        txn.getField("currency").alias("currency"),
        txn.getField("step").alias("step"),
        json_double(txn.getField("amount")).alias("amount"),
        iso_wall_clock(txn.getField("timestamp")).alias("txn_ts"),
        log.getField("level").alias("level"),
    ]
    return first_copy_per_id(with_txn, fields)


def atm_terminal_hourly(env: DataFrame) -> DataFrame:
    """Per terminal (message key) and broker hour: messages, errors and withdrawn amount."""
    inner = inner_transaction(F.col("parsed_message")).getField("transaction")
    log = object_fields(F.col("obj").getItem("log"), ["level"])
    fields = [
        F.col("msg_key").alias("terminal"),
        F.date_trunc("hour", F.col("broker_ts")).cast("timestamp_ntz").alias("hour"),
        (log.getField("level") == "ERROR").alias("is_error"),
        F.when(inner.getField("type") == "WITHDRAWAL", json_double(inner.getField("amount"))).alias("withdrawn"),
    ]
    firsts = first_copy_per_id(env, fields)
    return firsts.groupBy("terminal", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("is_error"), 1)).alias("errors"),
        F.coalesce(F.sum("withdrawn"), F.lit(0.0)).alias("withdrawn"),
    )


def atm_error_anomaly(hourly: DataFrame, span_start: _dt.datetime, hours: int, min_errors: int = 2) -> DataFrame:
    """Terminal hours whose errors exceed the terminal's mean by more than three standard deviations.

    Mean and population deviation run over every hour of the span, hours
    without rows counting zero: sums over the observed hours divided by
    ``hours`` give the same moments without materialising the empty hours.
    """
    start = F.lit(span_start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    end = F.timestamp_add("HOUR", F.lit(hours), start)
    inside = hourly.where(F.col("terminal").isNotNull() & (F.col("hour") >= start) & (F.col("hour") < end))
    stats = inside.groupBy("terminal").agg(
        (F.sum("errors") / F.lit(float(hours))).alias("m"),
        (F.sum(F.col("errors").cast("double") * F.col("errors")) / F.lit(float(hours))).alias("m2"),
    ).select("terminal", "m", F.sqrt(F.greatest(F.col("m2") - F.col("m") * F.col("m"), F.lit(0.0))).alias("s"))
    joined = inside.join(stats, "terminal")
    flagged = joined.where((F.col("errors") > F.col("m") + 3 * F.col("s")) & (F.col("errors") >= min_errors))
    return flagged.select(
        "terminal",
        "hour",
        "errors",
        F.col("m").alias("expected"),
        ((F.col("errors") - F.col("m")) / F.col("s")).alias("z"),
    )

"""Alerts on the message stream for terminals that have gone silent."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrefinery.functions.jsontext import object_fields
from logrefinery.operators import messages as M


def terminal_silence_alerts(records: DataFrame, silence: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """``terminal, last_seen, last_level`` for each terminal that sent nothing for more than ``silence``.

    Any record is a sign of life, whatever it holds.  The alert comes as soon
    as the stream holds a record, of any terminal or none, that is more than
    ``silence`` newer (to the millisecond); it does not wait for the terminal's
    return.  A terminal that falls silent again raises another alert.
    ``last_level`` is the log level of the last record, of several at the same
    moment the one with the greatest partition and offset.

    A terminal's records without such a gap are one session, which ends with the
    silence.  The state holds the last record of each session until its alert.
    """
    env = M.with_envelope(records)
    level = object_fields(F.col("obj").getItem("log"), ["level"]).getField("level")
    signs = env.select(
        F.col("msg_key").alias("terminal"),
        # Records without a terminal only move the watermark.  They are dealt over several groups.
        F.when(F.col("msg_key").isNull(), F.col("kafka_offset") % 64).alias("none"),
        "kafka_partition", "kafka_offset", F.when(F.col("accepted"), level).alias("level"),
        F.col("broker_ts").cast("timestamp").alias("at"),
    )
    # A session ends once the watermark reaches its end, so the watermark stays just behind the newest record.
    signs = signs.withWatermark("at", "1 millisecond")
    gap = f"{silence // _dt.timedelta(microseconds=1)} microseconds"
    sessions = signs.groupBy("terminal", "none", F.session_window("at", gap)).agg(
        F.max(F.struct("at", "kafka_partition", "kafka_offset", "level")).alias("last"),
        F.count("terminal").alias("signs"),
    )
    # Asked of the sessions: a filter on the key would move before the watermark and hold it back.
    return sessions.where("signs > 0").select(
        "terminal", F.col("last.at").cast("timestamp_ntz").alias("last_seen"), F.col("last.level").alias("last_level")
    )

"""Refinement of staged log text into the deduplicated screen-event table.

Order of work, which decides the result:

1. keep tracked lines (a customer and one of the five tracked display names);
2. keep the first received copy per (client day, customer, event id), where
   NULLs group like values and the event name does not split a group;
3. drop a winning session stop when a winning screen view has the same
   customer, view, session and day (plain equality: NULL never matches);
4. choose times, duration and message name by event type.

Deduplication is an aggregation (``min`` of a struct whose first fields are the
ordering key), so hot keys are collapsed by partial aggregation before the
shuffle.  Nested objects are only parsed for the winners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrefinery import config
from logrefinery.functions.jsontext import inner_objects, object_fields
from logrefinery.functions.numbers import json_double
from logrefinery.functions.times import (
    day_from_iso,
    epoch_millis,
    epoch_millis_text,
    format_millis,
    iso_wall_clock,
    text_to_timestamp,
)
from logrefinery.operators.lines import materialize, with_object

DEDUP_KEYS = ("tarih", "customerid", "eventid")
STOP_VIEW_KEYS = ("customerid", "atr_viewid", "cs_sessionid", "tarih")

ATTRIBUTE_LEAVES = (
    ("atr_duration", "duration"),
    ("atr_entertime", "enterTime"),
    ("atr_exittime", "exitTime"),
    ("atr_viewclass", "viewClass"),
    ("atr_viewid", "viewId"),
    ("atr_viewlabel", "viewLabel"),
    ("atr_viewdisplayname", "_viewDisplayName"),
    ("atr_classname", "className"),
    ("atr_label", "label"),
    ("atr_componentid", "componentId"),
    ("push_event_key", "dataroidEventKey_string"),
    ("inapp_message_name", "_inappMessageName"),
)
SESSION_LEAVES = (
    ("cs_duration", "duration"),
    ("cs_sessionid", "sessionId"),
    ("cs_startdatetime", "startDateTime"),
    ("cs_stopdatetime", "stopDateTime"),
)
DEVICE_LEAVES = (("dp_platform", "platform"), ("dp_appversionname", "appVersionName"))

# Top-level leaves carried from staging through deduplication.
TOP_LEAVES = (
    ("customerid", "customerId"),
    ("eventid", "eventId"),
    ("eventname", "_eventName"),
    ("eventdisplayname", "_eventDisplayName"),
    ("receivedat", "receivedAt"),
    ("created_text", "clientCreationDate"),
)
# Objects among them, carried as JSON text.
NESTED_LEAVES = (
    ("attributes_json", "attributes"),
    ("session_json", "clientSession"),
    ("device_json", "deviceProperty"),
)

EXTRACTED_COLUMNS = (
    "customerid", "eventid", "eventname", "eventdisplayname", "receivedat",
    "atr_duration", "atr_entertime", "atr_exittime", "atr_viewclass", "atr_viewid",
    "atr_viewlabel", "atr_viewdisplayname", "atr_classname", "atr_label", "atr_componentid",
    "push_event_key", "inapp_message_name", "clientcreationdate", "cs_duration",
    "cs_sessionid", "cs_startdatetime", "cs_stopdatetime", "dp_platform", "dp_appversionname",
)

STRUCTURED_COLUMNS = (
    "customerid", "atr_duration", "atr_entertime", "atr_exittime", "atr_viewclass",
    "atr_viewid", "atr_viewlabel", "atr_viewdisplayname", "clientcreationdate", "cs_duration",
    "cs_sessionid", "cs_startdatetime", "cs_stopdatetime", "eventid", "eventname",
    "eventdisplayname", "dp_platform", "dp_appversionname", "atr_classname", "atr_label",
    "atr_componentid", "message_str", "enter_time", "exit_time", "duration",
    "enter_time_hour", "cs_start_hour", "tarih_str", "tarih",
)


def _passthrough(df: DataFrame, exclude=()) -> list[Column]:
    return [F.col(c) for c in df.columns if c not in exclude]


# ---------------------------------------------------------------- staging


def stage_log_text(landing: DataFrame, text: str = "parsed_message") -> DataFrame:
    """Staging rows: the landed record's JSON text as ``log_text``; NULL or '' is skipped."""
    t = F.col(text)
    return landing.where(t.isNotNull() & (t != "")).select(t.cast("string").alias("log_text"))


def with_top_fields(staged: DataFrame, tracked_only: bool = False) -> DataFrame:
    """Parse each staged text once and expose its top-level leaves as text columns.

    Texts that are not one JSON object get NULL leaves (and are dropped when
    ``tracked_only``).  ``tarih`` is the first ten characters of the creation date.
    """
    parsed = with_object(staged, "log_text", "_obj")
    obj = F.col("_obj")
    cols = _passthrough(staged) + [obj.isNotNull().alias("is_object")]
    cols += [obj.getItem(key).alias(name) for name, key in TOP_LEAVES]
    inner = inner_objects("log_text", obj, [key for _, key in NESTED_LEAVES])
    cols += [value.alias(name) for value, (name, _) in zip(inner, NESTED_LEAVES)]
    out = parsed.select(*cols)
    out = out.withColumn("tarih", day_from_iso("created_text"))
    if tracked_only:
        out = out.where(tracked_condition())
    return out


def tracked_condition() -> Column:
    """A known customer (present, not JSON null; '' counts) and a tracked display name."""
    return F.col("customerid").isNotNull() & F.col("eventdisplayname").isin(*config.TRACKED_EVENTS)


def filter_dated(staged: DataFrame) -> DataFrame:
    """Staged texts whose top-level clientCreationDate is present and not JSON null."""
    top = with_top_fields(staged)
    return top.where(F.col("created_text").isNotNull()).select(*staged.columns)


def count_duplicate_logs(staged: DataFrame) -> DataFrame:
    """``log_text, adet, tarih``: how often each exact text occurs per client day, for dated texts."""
    top = with_top_fields(staged.select("log_text")).where(F.col("created_text").isNotNull())
    return top.groupBy("log_text", "tarih").agg(F.count(F.lit(1)).alias("adet")).select("log_text", "adet", "tarih")


def filter_tracked(staged: DataFrame) -> DataFrame:
    """Tracked staged texts with their top-level leaves (see ``with_top_fields``)."""
    return with_top_fields(staged, tracked_only=True)


# ---------------------------------------------------------------- typing


def extract_fields(top: DataFrame) -> DataFrame:
    """Typed screen fields from the top-level leaves; nested objects are parsed here.

    Text leaves keep spaces and case; durations are doubles when numeric;
    ISO leaves are wall-clock timestamps to the millisecond; epoch leaves are
    rendered as UTC text ``yyyy-MM-dd HH:mm:ss.SSS``.
    """
    attrs = object_fields("attributes_json", [k for _, k in ATTRIBUTE_LEAVES])
    sess = object_fields("session_json", [k for _, k in SESSION_LEAVES])
    dev = object_fields("device_json", [k for _, k in DEVICE_LEAVES])
    helper = {"attributes_json", "session_json", "device_json"}
    stage = materialize(
        top,
        *_passthrough(top, helper),
        attrs.alias("_a"),
        sess.alias("_s"),
        dev.alias("_d"),
    )
    a, s, d = F.col("_a"), F.col("_s"), F.col("_d")
    typed = {
        "atr_duration": json_double(a.getField("duration")),
        "atr_entertime": iso_wall_clock(a.getField("enterTime")),
        "atr_exittime": iso_wall_clock(a.getField("exitTime")),
        "clientcreationdate": iso_wall_clock(F.col("created_text")),
        "cs_duration": json_double(s.getField("duration")),
        "cs_startdatetime": epoch_millis_text(s.getField("startDateTime")),
        "cs_stopdatetime": epoch_millis_text(s.getField("stopDateTime")),
    }
    for name, key in ATTRIBUTE_LEAVES:
        typed.setdefault(name, a.getField(key))
    for name, key in SESSION_LEAVES:
        typed.setdefault(name, s.getField(key))
    for name, key in DEVICE_LEAVES:
        typed.setdefault(name, d.getField(key))
    keep = [F.col(c) for c in stage.columns if c not in ("_a", "_s", "_d")]
    return stage.select(*keep, *[v.alias(k) for k, v in typed.items()])


def session_start_hour() -> Column:
    """Hour of the session start (UTC rendering of the epoch), else of the client creation time."""
    start = text_to_timestamp(F.col("cs_startdatetime"))
    return F.hour(F.coalesce(start, F.col("clientcreationdate"))).cast("int")


# ---------------------------------------------------------------- dedup


def _rank_order(df: DataFrame) -> list[Column]:
    received = epoch_millis(F.col("receivedat"))
    return [received.isNull().alias("_r_null"), received.alias("_r_ms"), F.col("log_text")]


def dedup_first_received(top: DataFrame) -> DataFrame:
    """Keep the first received copy per (tarih, customerid, eventid).

    Order: least ``receivedAt`` as an integer epoch (NULL or non-integer last),
    then least ``log_text``.  Implemented as ``min(struct(order..., payload...))``
    per key, which aggregates partially on the map side, so a hot customer or a
    day of events without ids never lands whole in one task.
    """
    payload = [c for c in top.columns if c not in DEDUP_KEYS and c != "log_text"]
    order = _rank_order(top)
    best = F.min(F.struct(*order, *[F.col(c) for c in payload])).alias("_w")
    winners = top.groupBy(*DEDUP_KEYS).agg(best)
    return winners.select(
        *DEDUP_KEYS, F.col("_w.log_text").alias("log_text"), *[F.col(f"_w.{c}").alias(c) for c in payload]
    )


def rank_events(top: DataFrame) -> DataFrame:
    """Every tracked row with ``rn``: its 1-based rank in the deduplication order of its group.

    Rows are dealt in the order of group and rank, so a very large group, such
    as a day of events without ids, lies in several pieces.  Each piece is ranked
    on its own, from the number of rows in the group's earlier pieces on.
    """
    order = [F.asc_nulls_last("_received"), F.asc("log_text")]
    dealt = top.withColumn("_received", epoch_millis(F.col("receivedat"))).repartitionByRange(*DEDUP_KEYS, *order)
    pieces = dealt.withColumn("_piece", F.spark_partition_id()).checkpoint()  # read twice, so its pieces must not change
    sizes = pieces.groupBy(*DEDUP_KEYS, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*DEDUP_KEYS).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where("_before > 0")
    starts = starts.select(*[F.col(k).alias(f"_{k}") for k in (*DEDUP_KEYS, "_piece")], "_before")
    within = F.row_number().over(Window.partitionBy(*DEDUP_KEYS, "_piece").orderBy(*order))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*DEDUP_KEYS, "_piece")]
    ranked = pieces.withColumn("_within", within).join(starts, same, "left")
    return ranked.select(*top.columns, (F.col("_within") + F.coalesce("_before", F.lit(0))).cast("int").alias("rn"))


# ---------------------------------------------------------------- reconcile


def _all_keys_present() -> Column:
    cond = F.lit(True)
    for k in STOP_VIEW_KEYS:
        cond = cond & F.col(k).isNotNull()
    return cond


def with_view_match(events: DataFrame) -> DataFrame:
    """Add ``suppressed``: a winning session stop that a winning view with equal keys accounts for.

    One window over (customer, view, session, day) marks groups holding a
    winning view, so the winners are computed once (no self-join).  Rows with
    any NULL key can never match; they get a per-row salt in the window key so
    they never pile up in one group.
    """
    present = _all_keys_present()
    salt = F.when(present, F.lit(0)).otherwise(F.xxhash64(*[F.col(k) for k in DEDUP_KEYS], F.col("eventdisplayname")))
    w = Window.partitionBy(*[F.col(k) for k in STOP_VIEW_KEYS], salt)
    is_view = (F.col("eventdisplayname") == config.VIEW_STOP) & present
    has_view = F.max(is_view).over(w)
    is_stop = F.col("eventdisplayname") == config.SESSION_STOP
    return events.withColumn("suppressed", is_stop & present & has_view)


def session_stops_without_view(events: DataFrame) -> DataFrame:
    """Winning session stops that no winning screen view accounts for.

    A view suppresses a stop when customer, view, session and day are equal and
    non-NULL on both sides; a view that lost deduplication suppresses nothing.
    """
    marked = with_view_match(events)
    return marked.where((F.col("eventdisplayname") == config.SESSION_STOP) & ~F.col("suppressed")).drop("suppressed")


def union_event_branches(events: DataFrame) -> DataFrame:
    """All non-stop winners plus the surviving stops: every winner except suppressed stops."""
    return with_view_match(events).where(~F.col("suppressed")).drop("suppressed")


# ---------------------------------------------------------------- choosers


def message_by_event() -> Column:
    name = F.col("eventdisplayname")
    return (
        F.when(name == config.PUSH_TAPPED, F.col("push_event_key"))
        .when(name == config.INAPP_CLOSE, F.col("inapp_message_name"))
        .otherwise(F.lit(None).cast("string"))
    )


def enter_exit_by_event() -> tuple[Column, Column]:
    """``enter_time`` and ``exit_time`` text chosen by event type (no zone shift)."""
    name = F.col("eventdisplayname")
    session_types = name.isin(config.SESSION_STOP, config.BUTTON_CLICK)
    message_types = name.isin(config.PUSH_TAPPED, config.INAPP_CLOSE)
    created_or_received = F.coalesce(
        format_millis(F.col("clientcreationdate")), epoch_millis_text(F.col("receivedat"))
    )
    enter = (
        F.when(session_types, F.col("cs_startdatetime"))
        .when(message_types, created_or_received)
        .when(name == config.VIEW_STOP, format_millis(F.col("atr_entertime")))
    )
    exit_ = (
        F.when(session_types, F.col("cs_stopdatetime"))
        .when(message_types, created_or_received)
        .when(name == config.VIEW_STOP, format_millis(F.col("atr_exittime")))
    )
    return enter, exit_


def duration_by_event() -> Column:
    """Session duration for a session stop, attribute duration otherwise; NULL becomes 0.0."""
    chosen = F.when(F.col("eventdisplayname") == config.SESSION_STOP, F.col("cs_duration")).otherwise(
        F.col("atr_duration")
    )
    return F.coalesce(chosen, F.lit(0.0))


def enter_time_hour(enter: Column) -> Column:
    return F.hour(text_to_timestamp(enter)).cast("int")


def event_choice_columns() -> dict:
    """The per-type chosen columns, keyed by output name."""
    enter, exit_ = enter_exit_by_event()
    return {
        "message_str": message_by_event(),
        "enter_time": enter,
        "exit_time": exit_,
        "duration": duration_by_event(),
        "enter_time_hour": enter_time_hour(enter),
        "cs_start_hour": session_start_hour(),
    }


def project_structured(events: DataFrame) -> DataFrame:
    """The 29 output columns in their fixed order, in one projection; ``tarih_str`` copies ``tarih``."""
    chosen = event_choice_columns()
    chosen["tarih_str"] = F.col("tarih")
    return events.select(*[chosen.get(c, F.col(c)).alias(c) for c in STRUCTURED_COLUMNS])


# ---------------------------------------------------------------- flagship


def tracked_winners(staged: DataFrame) -> DataFrame:
    """Deduplicated tracked events with typed fields (rows of the first-received table).

    Repeated copies of the same physical line need no separate pass: identical
    texts compete in the deduplication and one of them wins.
    """
    return extract_fields(dedup_first_received(filter_tracked(staged)))


def screen_events_structured(staged: DataFrame) -> DataFrame:
    """Staged ``log_text`` rows to the typed, deduplicated screen-event table."""
    return project_structured(union_event_branches(tracked_winners(staged)))


"""Ready-made reports over a folder of source tables, one function per report.

Each function takes a ``SparkSession`` and the folder holding the source
tables (``screen_log_lines``, ``drop_files``, ``atm_messages``) and returns a
lazy DataFrame.  Batch reports derive the landed lines of the main app straight
from the line table and the drop listing: a line belongs to the landing when its
file is a gzip ``*.gz`` file directly under the app's day directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrefinery import config
from logrefinery.functions import jsontext, numbers, times
from logrefinery.operators import analytics as A
from logrefinery.operators import campaigns as CP
from logrefinery.operators import clusters as CL
from logrefinery.operators import graph as GR
from logrefinery.operators import landing as G
from logrefinery.operators import lines as L
from logrefinery.operators import messages as M
from logrefinery.operators import refine as R
from logrefinery.operators import schema_drift as SD
from logrefinery.operators import sessions as SE
from logrefinery.operators import sketches as S
from logrefinery.operators import tracing as TR
from logrefinery.sources import tables as T

CLOCK = config.FIXED_CLOCK


# ---------------------------------------------------------------- shared inputs


def app_lines(spark: SparkSession, folder: str, app: str = config.DEFAULT_APP, distinct: bool = True) -> DataFrame:
    """Lines of the app's gzip files, every day (``path, line_no, log_text``).

    ``distinct`` removes repeated copies of a physical line; reports that end in
    the per-event deduplication skip that shuffle, since identical copies
    collapse there anyway.
    """
    return L.landed_file_lines(T.screen_log_lines(spark, folder), T.drop_files(spark, folder), app, distinct)


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line of the line table that is one strict JSON object, with its parse ``obj``."""
    parsed = L.with_object(L.distinct_lines(T.screen_log_lines(spark, folder)), spelled=True)
    return parsed.where(F.col("obj").isNotNull())


def tracked_top(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """Tracked lines with their top-level leaves; ``distinct=False`` when the caller deduplicates events."""
    return R.filter_tracked(app_lines(spark, folder, distinct=distinct))


def winners(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the first-received table (deduplicated tracked events)."""
    return R.tracked_winners(app_lines(spark, folder, distinct=False))


# ---------------------------------------------------------------- refine reports


def stage_log_text(spark: SparkSession, folder: str) -> DataFrame:
    top = R.with_top_fields(app_lines(spark, folder))
    return top.where(F.col("is_object")).select("log_text")


def filter_dated_logs(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_dated(app_lines(spark, folder))


def count_duplicate_logs(spark: SparkSession, folder: str) -> DataFrame:
    return R.count_duplicate_logs(app_lines(spark, folder))


def filter_tracked_events(spark: SparkSession, folder: str) -> DataFrame:
    return tracked_top(spark, folder).select("path", "line_no", "eventdisplayname")


def extract_screen_fields(spark: SparkSession, folder: str) -> DataFrame:
    typed = R.extract_fields(tracked_top(spark, folder))
    return typed.select("path", "line_no", *R.EXTRACTED_COLUMNS)


def session_start_hour(spark: SparkSession, folder: str) -> DataFrame:
    typed = R.extract_fields(tracked_top(spark, folder))
    return typed.select("path", "line_no", R.session_start_hour().alias("cs_start_hour"))


def dedup_first_received(spark: SparkSession, folder: str) -> DataFrame:
    top = R.dedup_first_received(tracked_top(spark, folder, distinct=False))
    return top.select(*R.DEDUP_KEYS, "eventdisplayname", "receivedat", "log_text")


def session_stops_without_view(spark: SparkSession, folder: str) -> DataFrame:
    kept = R.session_stops_without_view(winners(spark, folder))
    return kept.select("tarih", "customerid", "eventid", "cs_sessionid", "atr_viewid")


def union_event_branches(spark: SparkSession, folder: str) -> DataFrame:
    return R.union_event_branches(winners(spark, folder)).select(*R.DEDUP_KEYS, "eventdisplayname")


def message_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return winners(spark, folder).select(*R.DEDUP_KEYS, R.message_by_event().alias("message_str"))


def enter_exit_by_event(spark: SparkSession, folder: str) -> DataFrame:
    enter, exit_ = R.enter_exit_by_event()
    return winners(spark, folder).select(*R.DEDUP_KEYS, enter.alias("enter_time"), exit_.alias("exit_time"))


def duration_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return winners(spark, folder).select(*R.DEDUP_KEYS, R.duration_by_event().alias("duration"))


def enter_time_hour(spark: SparkSession, folder: str) -> DataFrame:
    enter, _ = R.enter_exit_by_event()
    return winners(spark, folder).select(*R.DEDUP_KEYS, R.enter_time_hour(enter).alias("enter_time_hour"))


def screen_events_structured(spark: SparkSession, folder: str) -> DataFrame:
    return R.screen_events_structured(app_lines(spark, folder, distinct=False))


def create_event_view(spark: SparkSession, folder: str, name: str = "screen_events_ranked") -> DataFrame:
    """Publish every tracked row with its dedup rank as a temporary view and read it back."""
    typed = R.extract_fields(tracked_top(spark, folder))
    ranked = R.rank_events(typed).select(
        "tarih", "customerid", "eventid", "eventdisplayname", "cs_sessionid", "atr_viewid",
        "receivedat", R.session_start_hour().alias("cs_start_hour"), "rn",
    )
    ranked.createOrReplaceTempView(name)
    return spark.table(name)


# ---------------------------------------------------------------- line-level functions


def _inner(key: str, field: str, spelled: bool = False) -> Column:
    """A field of the object at a top-level key of a parsed line."""
    (text,) = jsontext.inner_objects("log_text", "obj", [key])
    return jsontext.object_fields(text, [field], spelled).getField(field)


def json_path_value(spark: SparkSession, folder: str) -> DataFrame:
    parsed = L.with_object(L.distinct_lines(T.screen_log_lines(spark, folder)), spelled=True)
    return parsed.select(
        "path",
        "line_no",
        _inner("attributes", "viewId", spelled=True).alias("view_id"),
        _inner("clientSession", "startDateTime", spelled=True).alias("started"),
        F.col("obj").getItem("customerId").alias("customer"),
    )


def cast_json_numbers(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder)
    return v.select(
        "path",
        "line_no",
        numbers.json_double(_inner("attributes", "duration")).alias("duration"),
        numbers.json_bigint(F.col("obj").getItem("receivedAt")).alias("received_ms"),
    )


def day_from_iso(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder)
    return v.select("path", "line_no", times.day_from_iso(F.col("obj").getItem("clientCreationDate")).alias("tarih"))


def iso_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder)
    return v.select(
        "path",
        "line_no",
        times.iso_wall_clock(F.col("obj").getItem("clientCreationDate")).alias("created"),
        times.iso_wall_clock(_inner("attributes", "enterTime")).alias("entered"),
    )


def epoch_millis_to_text(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder)
    return v.select(
        "path",
        "line_no",
        times.epoch_millis_text(_inner("clientSession", "startDateTime")).alias("session_start"),
        times.epoch_millis_text(F.col("obj").getItem("receivedAt")).alias("received"),
    )


def parse_time_lenient(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder)
    created = F.col("obj").getItem("clientCreationDate")
    return v.select("path", "line_no", times.parse_time_lenient(created, CLOCK).alias("parsed"))


def log_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types in the gzip files of every app, with the first and last day of each."""
    files = T.drop_files(spark, folder).where(F.col("codec") == "gzip")
    return SD.log_schema_drift(T.screen_log_lines(spark, folder), files)


def skip_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.line_validity(T.screen_log_lines(spark, folder))


# ---------------------------------------------------------------- landing reports


def _landing_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """The app's landed lines with their strict-object parse (invalid lines keep ``obj`` NULL)."""
    return L.with_object(app_lines(spark, folder), spelled=True)


def ingest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows of the app's whole file drop, every day, with the fixed clock."""
    return G.landing_rows(_landing_parsed(spark, folder), keys=G.MOBILE_KEYS, clock=CLOCK)


def scan_gzip_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records with one text column per top-level key seen in any of them (absent or null: NULL)."""
    parsed = _landing_parsed(spark, folder).where(F.col("obj").isNotNull())
    keys = G.discover_keys(parsed)
    obj = F.col("obj")
    return parsed.select("path", "line_no", *[obj.getItem(k).alias(G.column_name(k)) for k in keys])


def stringify_columns(spark: SparkSession, folder: str) -> DataFrame:
    records = scan_gzip_jsonl(spark, folder)
    return G.stringify(records).select("path", "line_no", "clientSession", "attributes", "customerId", "receivedAt")


def event_time_mobile(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder)
    return v.select("path", "line_no", G.event_time(F.col("obj"), clock=CLOCK).alias("event_ts"))


def format_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder)
    ts = G.event_time(F.col("obj"), clock=CLOCK)
    at_ts = times.iso_wall_clock(F.col("obj").getItem("@timestamp"))
    return v.select(
        "path",
        "line_no",
        times.format_seconds(ts).alias("timestamp_str"),
        F.coalesce(times.format_seconds(at_ts), F.lit("")).alias("at_timestamp_str"),
    )


def time_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder)
    return v.select("path", "line_no", *times.partition_keys(G.event_time(F.col("obj"), clock=CLOCK)))


def rows_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_rows(spark, folder).groupBy("date", "hour", "minute").agg(F.count(F.lit(1)).alias("rows"))


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    files = L.select_day_files(T.drop_files(spark, folder).where(F.col("codec") == "gzip"), config.DEFAULT_APP)
    valid = _landing_parsed(spark, folder).select("path", F.col("obj").isNotNull().alias("ok"))
    counts = valid.groupBy("path").agg(
        F.count(F.when(F.col("ok"), 1)).alias("accepted"), F.count(F.when(~F.col("ok"), 1)).alias("rejected")
    )
    return files.select("path").join(counts, "path", "left").select(
        "path", F.coalesce("accepted", F.lit(0)).alias("accepted"), F.coalesce("rejected", F.lit(0)).alias("rejected")
    )


def skip_empty_batch(spark: SparkSession, folder: str) -> DataFrame:
    parsed = L.with_object(L.distinct_lines(T.screen_log_lines(spark, folder)))
    return parsed.groupBy("path").agg((F.count(F.when(F.col("obj").isNotNull(), 1)) > 0).alias("wrote"))


def scan_day_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Files every daily run of the main app reads, over all days of the listing."""
    return L.select_day_files(T.drop_files(spark, folder), config.DEFAULT_APP)


def late_lines_by_file_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_lines_by_file_day(valid_lines(spark, folder), T.drop_files(spark, folder))


# ---------------------------------------------------------------- message reports


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return M.with_envelope(M.distinct_records(T.atm_messages(spark, folder)))


def reject_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.reject_bad_messages(T.atm_messages(spark, folder))


def parse_nested_message(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes(spark, folder).where("accepted").select("kafka_partition", "kafka_offset", "parsed_message")


def event_time_message(spark: SparkSession, folder: str) -> DataFrame:
    return M.event_time_message(envelopes(spark, folder), CLOCK).drop("unparseable")


def message_time_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.message_time_source_counts(M.event_time_message(envelopes(spark, folder), CLOCK))


def message_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return M.landing_rows(envelopes(spark, folder), CLOCK)


def stage_message_text(spark: SparkSession, folder: str) -> DataFrame:
    return M.stage_message_text(message_landing_rows(spark, folder))


def atm_transactions_flat(spark: SparkSession, folder: str) -> DataFrame:
    return M.atm_transactions_flat(envelopes(spark, folder))


def atm_terminal_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return M.atm_terminal_hourly(envelopes(spark, folder))


# Observation window of the terminal data: 28 days of hourly counts.
ANOMALY_SPAN_START = config.FIXED_CLOCK.replace(year=2025, month=5, day=5)
ANOMALY_SPAN_HOURS = 28 * 24


def atm_error_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return M.atm_error_anomaly(atm_terminal_hourly(spark, folder), ANOMALY_SPAN_START, ANOMALY_SPAN_HOURS)


# ---------------------------------------------------------------- analytics


def daily_screen_activity(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_screen_activity(screen_events_structured(spark, folder))


def hourly_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.hourly_event_profile(screen_events_structured(spark, folder))


def customer_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_daily_activity(screen_events_structured(spark, folder))


def push_inapp_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return A.push_inapp_engagement(screen_events_structured(spark, folder))


def platform_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.platform_version_mix(screen_events_structured(spark, folder))


def push_confirm_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return CP.push_confirm_attribution(screen_events_structured(spark, folder))


def weekly_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return CP.weekly_customer_retention(screen_events_structured(spark, folder))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return SE.session_funnel(screen_events_structured(spark, folder))


def peak_open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return SE.peak_open_sessions(winners(spark, folder))


def trace_line_losses(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every line of the main app's gzip files."""
    files = L.select_day_files(T.drop_files(spark, folder).where(F.col("codec") == "gzip"), config.DEFAULT_APP)
    return TR.trace_line_losses(app_lines(spark, folder), files)


def duplicate_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_rate_by_day(count_duplicate_logs(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.session_summary(winners(spark, folder))


def screen_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return A.screen_transitions(winners(spark, folder))


def sessionize_by_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    return A.sessionize_by_inactivity(winners(spark, folder))


def ingest_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.ingest_lag_by_day(winners(spark, folder))


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    rows = R.dedup_first_received(tracked_top(spark, folder, distinct=False)).select("tarih", "customerid")
    return S.distinct_per_group(rows, "tarih", "customerid").withColumnRenamed("customerid_est", "customers_est")


def approx_screen_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    views = screen_events_structured(spark, folder).where(F.col("eventdisplayname") == config.VIEW_STOP)
    return S.quantiles_per_group(views, "atr_viewid", "duration")


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_lines(spark, folder).select(F.col("obj").getItem("customerId").alias("customerid"))
    return S.heavy_hitters(v.where(F.col("customerid").isNotNull()), "customerid", 0.01)


def screen_flow_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    edges = screen_transitions(spark, folder)
    ranks = GR.pagerank(edges, src="from_view", dst="to_view", weight="moves")
    return ranks.select(F.col("node").alias("view_id"), "rank")


def screen_dwell_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return CL.screen_dwell_clusters(screen_events_structured(spark, folder))


def rejects_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality of the drop: per app, file day and reason, the lines that could not be landed.

    Every gzip file of every app counts; ``lines`` is the day's distinct
    lines, ``rejected`` those of the reason, so ``rejected / lines`` is the
    reason's share of the day.
    """
    files = T.drop_files(spark, folder).where(F.col("codec") == "gzip").select("path", "app_id", "file_day")
    parsed = L.with_object(L.distinct_lines(T.screen_log_lines(spark, folder))).join(files, "path")
    per_day = parsed.groupBy("app_id", "file_day").agg(F.count(F.lit(1)).alias("lines"))
    rejects = L.rejected_lines(parsed.select("path", "line_no", "log_text", "obj", "app_id", "file_day"))
    with_day = rejects.join(files.withColumnRenamed("path", "source"), "source")
    by_reason = with_day.groupBy("app_id", "file_day", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return by_reason.join(per_day, ["app_id", "file_day"]).select("app_id", "file_day", "reason", "rejected", "lines")

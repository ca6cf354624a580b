"""Reports over the refined screen events.

Every report is a grouped aggregation with partial (map-side) aggregation, so a
customer or screen that holds a large share of the rows is pre-reduced in every
task before the shuffle.  Order-dependent reports (transitions, sessions from
inactivity gaps, lag medians) use streaming window functions that never buffer
a whole group; sessionisation splits each customer's timeline into hourly
buckets so that one busy customer is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrefinery import config
from logrefinery.functions.times import epoch_millis, iso_instant_millis, ntz_to_millis


def _is(name: str) -> Column:
    return F.col("eventdisplayname") == name


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


# ---------------------------------------------------------------- daily rollups


def daily_screen_activity(structured: DataFrame) -> DataFrame:
    views = structured.where(_is(config.VIEW_STOP))
    return views.groupBy("tarih", "atr_viewid").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("customerid").alias("customers"),
        F.sum("duration").alias("total_duration"),
    ).withColumn("avg_duration", F.col("total_duration") / F.col("views"))


def hourly_event_profile(structured: DataFrame) -> DataFrame:
    return structured.groupBy("tarih", "enter_time_hour", "eventdisplayname").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("customerid").alias("customers")
    )


def customer_daily_activity(structured: DataFrame) -> DataFrame:
    view = _is(config.VIEW_STOP)
    return structured.groupBy("tarih", "customerid").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("cs_sessionid").alias("sessions"),
        _count_if(view).alias("views"),
        F.coalesce(F.sum(F.when(view, F.col("duration"))), F.lit(0.0)).alias("screen_time"),
        _count_if(_is(config.BUTTON_CLICK)).alias("clicks"),
    )


def push_inapp_engagement(structured: DataFrame) -> DataFrame:
    rows = structured.where(F.col("eventdisplayname").isin(config.PUSH_TAPPED, config.INAPP_CLOSE))
    return rows.groupBy("tarih", "eventdisplayname", "message_str").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("customerid").alias("customers")
    )


def platform_version_mix(structured: DataFrame) -> DataFrame:
    platform = F.upper(F.trim(F.col("dp_platform")))
    return (
        structured.withColumn("platform", platform)
        .groupBy("tarih", "platform", "dp_appversionname")
        .agg(F.countDistinct("customerid").alias("customers"), F.count(F.lit(1)).alias("events"))
    )


def duplicate_rate_by_day(counted: DataFrame) -> DataFrame:
    agg = counted.groupBy("tarih").agg(
        F.sum("adet").alias("lines"),
        F.count(F.lit(1)).alias("distinct_texts"),
        _count_if(F.col("adet") > 1).alias("repeated_texts"),
    )
    share = (F.col("lines") - F.col("distinct_texts")).cast("double") / F.col("lines")
    return agg.withColumn("dup_share", share)


# ---------------------------------------------------------------- sessions


def session_summary(events: DataFrame) -> DataFrame:
    """Per (customer, client session) across days, from deduplicated typed events."""
    rows = events.where(F.col("customerid").isNotNull() & F.col("cs_sessionid").isNotNull())
    view = _is(config.VIEW_STOP)
    stop = _is(config.SESSION_STOP)
    timed_view = view & F.col("atr_entertime").isNotNull()
    enter_ms = ntz_to_millis(F.col("atr_entertime"))
    first = F.min(F.when(timed_view, F.struct(enter_ms.alias("t"), F.col("eventid").alias("e"), F.col("atr_viewid").alias("v"))))
    last = F.min(F.when(timed_view, F.struct((-enter_ms).alias("t"), F.col("eventid").alias("e"), F.col("atr_viewid").alias("v"))))
    return rows.groupBy("customerid", "cs_sessionid").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(view).alias("views"),
        _count_if(_is(config.BUTTON_CLICK)).alias("clicks"),
        F.max(stop).alias("has_stop"),
        F.max(F.when(stop, F.col("cs_duration"))).alias("session_ms"),
        first.getField("v").alias("first_view"),
        last.getField("v").alias("last_view"),
    )


def screen_transitions(events: DataFrame) -> DataFrame:
    """Moves from one screen to the next within (customer, client session), ordered by enter time."""
    views = events.where(
        _is(config.VIEW_STOP)
        & F.col("customerid").isNotNull()
        & F.col("cs_sessionid").isNotNull()
        & F.col("atr_viewid").isNotNull()
        & F.col("atr_entertime").isNotNull()
    ).select("customerid", "cs_sessionid", "atr_viewid", "atr_entertime", "eventid")
    w = Window.partitionBy("customerid", "cs_sessionid").orderBy(F.asc("atr_entertime"), F.asc_nulls_first("eventid"))
    pairs = views.select(
        "customerid", "cs_sessionid", F.lag("atr_viewid").over(w).alias("from_view"), F.col("atr_viewid").alias("to_view")
    ).where(F.col("from_view").isNotNull())
    return pairs.groupBy("from_view", "to_view").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("customerid", "cs_sessionid").alias("sessions")
    )


def sessionize_by_inactivity(events: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Customer sessions rebuilt from event times: a gap over ``gap_minutes`` starts a new one.

    Two-level scan so that a busy customer is not one task: inside each
    (customer, time bucket) a window finds gaps; a small per-bucket table
    carries the previous bucket's last time and the running session count
    across buckets; the two are combined into a global session number.
    """
    gap_ms = gap_minutes * 60_000
    rows = events.where(F.col("clientcreationdate").isNotNull()).select(
        "customerid",
        "cs_sessionid",
        F.col("clientcreationdate").alias("t"),
        ntz_to_millis(F.col("clientcreationdate")).alias("ms"),
        F.date_trunc(bucket, F.col("clientcreationdate")).cast("timestamp_ntz").alias("b"),
    )
    inner = Window.partitionBy("customerid", "b").orderBy("ms")
    flagged = rows.withColumn("prev_ms", F.lag("ms").over(inner))
    per_bucket = flagged.groupBy("customerid", "b").agg(
        F.min("ms").alias("b_first"),
        F.max("ms").alias("b_last"),
        _count_if(F.col("prev_ms").isNotNull() & (F.col("ms") - F.col("prev_ms") > gap_ms)).alias("b_inner_starts"),
    )
    across = Window.partitionBy("customerid").orderBy("b")
    prior = Window.partitionBy("customerid").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("b_last").over(across)
    first_starts = prev_last.isNull() | (F.col("b_first") - prev_last > gap_ms)
    buckets = per_bucket.withColumn("first_starts", first_starts.cast("long")).withColumn(
        "starts_before",
        F.coalesce(F.sum(F.col("first_starts") + F.col("b_inner_starts")).over(prior), F.lit(0)),
    ).select("customerid", "b", "first_starts", "starts_before")
    new_session = (F.col("prev_ms").isNull() & (F.col("first_starts") == 1)) | (
        F.col("prev_ms").isNotNull() & (F.col("ms") - F.col("prev_ms") > gap_ms)
    )
    # By value, not by row: events of the same millisecond belong to the same session.
    running = Window.partitionBy("customerid", "b").orderBy("ms").rangeBetween(Window.unboundedPreceding, 0)
    numbered = (
        flagged.join(buckets, ["customerid", "b"])
        .withColumn("_n", F.sum(new_session.cast("long")).over(running))
        .withColumn("session_no", F.col("starts_before") + F.col("_n"))
    )
    return numbered.groupBy("customerid", "session_no").agg(
        F.min("t").alias("session_start"),
        F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("cs_sessionid").alias("client_sessions"),
    ).drop("session_no")


# ---------------------------------------------------------------- arrival


def ingest_lag_by_day(events: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Per client day: events with usable times, lower-median, max and late count of the arrival lag.

    The median is exact: lags are first counted per (day, lag) and a running
    count over the sorted distinct lags of a day finds the lower median.
    """
    created = iso_instant_millis(F.col("created_text"))
    received = epoch_millis(F.col("receivedat"))
    lags = events.select("tarih", (received - created).alias("lag_ms")).where(F.col("lag_ms").isNotNull())
    per_value = lags.groupBy("tarih", "lag_ms").agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy("tarih")
    w_run = Window.partitionBy("tarih").orderBy("lag_ms").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("total", F.sum("n").over(w_all)).withColumn("cum", F.sum("n").over(w_run))
    return ranked.groupBy("tarih").agg(
        F.max("total").alias("events"),
        F.min(F.when(2 * F.col("cum") >= F.col("total"), F.col("lag_ms"))).alias("median_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.coalesce(F.sum(F.when(F.col("lag_ms") > late_ms, F.col("n"))), F.lit(0)).alias("late_events"),
    )


def late_lines_by_file_day(valid: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Lines whose client day is before the day of the file they arrived in."""
    tarih = F.substring(F.col("obj").getItem("clientCreationDate"), 1, 10)
    lines = valid.select("path", tarih.alias("tarih")).where(F.col("tarih").try_cast("date").isNotNull())
    files = drop_files.where(F.col("codec") == "gzip").select("path", "app_id", "file_day")
    joined = lines.join(files, "path")
    return (
        joined.where(F.col("tarih").try_cast("date") < F.col("file_day"))
        .groupBy("app_id", "file_day", "tarih")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

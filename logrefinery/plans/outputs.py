"""Reports that exercise the sinks and tables: each writes to a fresh scratch folder and reads back.

Inputs come straight from the source tables (the app's landed lines, every
day).  Scratch folders live under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrefinery import config
from logrefinery.operators import landing as G
from logrefinery.operators import lines as L
from logrefinery.operators import messages as M
from logrefinery.operators import refine as R
from logrefinery.plans import catalog as C
from logrefinery.plans import jobs as J
from logrefinery.plans.workspace import fresh_dir
from logrefinery.sinks import parquet as P
from logrefinery.sinks import tables as TB
from logrefinery.sources import tables as T

LANDING_COLUMNS = (
    "at_timestamp", "clientCreationDate", "receivedAt", "customerId", "eventId", "_eventName",
    "_eventDisplayName", "clientSession", "deviceProperty", "attributes", "timestamp", "timestamp_str",
    "at_timestamp_str", "date", "hour", "minute",
)


def sink_minute_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{fresh_dir(spark, 'minute-sink')}/data"
    P.write_minute_partitioned(C.ingest_rows(spark, folder), out)
    back = P.read_partitioned_text(spark, out)
    return back.select("date", "hour", "minute", "timestamp", "customerId", "eventId", "attributes")


def sink_flat_parquet(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{fresh_dir(spark, 'flat-sink')}/data"
    P.write_flat(C.ingest_rows(spark, folder), out)
    return spark.read.parquet(out).select("timestamp", "timestamp_str", "customerId", "eventId", "attributes")


def sink_compressed_parquet(spark: SparkSession, folder: str, codec: str = config.DEFAULT_CODEC) -> DataFrame:
    codec = P.check_codec(codec)
    out = f"{fresh_dir(spark, 'codec-sink')}/data"
    P.write_minute_partitioned(C.ingest_rows(spark, folder), out, codec)
    found = P.file_codecs(spark, out, P.MINUTE_KEYS)
    if found != [codec]:
        raise AssertionError(f"expected only {codec} column chunks, found {found}")
    back = P.read_partitioned_text(spark, out)
    return back.select("timestamp", "customerId", "eventId", "attributes", "date", "hour", "minute")


def sink_day_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{fresh_dir(spark, 'day-sink')}/data"
    P.write_day_partitioned(C.count_duplicate_logs(spark, folder), out)
    return P.read_day_partitioned(spark, out).select("log_text", "adet", "tarih")


def sink_sized_files(spark: SparkSession, folder: str, max_rows: int = config.MAX_ROWS_PER_FILE) -> DataFrame:
    out = f"{fresh_dir(spark, 'sized-sink')}/data"
    P.write_sized(C.screen_events_structured(spark, folder), out, max_rows)
    return P.file_row_counts(spark, out)


def sink_dead_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of the app's files and rejected topic records, written as JSON and read back."""
    out = f"{fresh_dir(spark, 'dead-letter')}/data"
    lines = L.rejected_lines(L.with_object(C.app_lines(spark, folder)))
    env = M.with_envelope(M.distinct_records(T.atm_messages(spark, folder)))
    msgs = M.rejected_messages(env)
    P.write_dead_letter(lines, out)
    P.write_dead_letter(msgs, out)
    return spark.read.schema("source string, position bigint, raw string, reason string").json(out)


# ---------------------------------------------------------------- tables


def _tables(spark: SparkSession) -> J.RefineTables:
    return J.RefineTables(database=f"refine_{uuid.uuid4().hex[:10]}", root=fresh_dir(spark, "tables"))


def _landing_ddl(spark: SparkSession, folder: str) -> str:
    """Columns of the landing table: one for every top-level key that the app's records hold."""
    parsed = L.with_object(C.app_lines(spark, folder, distinct=False))
    return TB.schema_ddl(G.landing_rows(parsed, G.discover_keys(parsed)).schema)


def create_table_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark)
    return J.create_refine_tables(spark, t, _landing_ddl(spark, folder))


def _loaded_tables(spark: SparkSession, folder: str) -> J.RefineTables:
    t = _tables(spark)
    J.create_refine_tables(spark, t, _landing_ddl(spark, folder))
    TB.overwrite_table(spark, t.name("landing"), C.ingest_rows(spark, folder))
    return t


def refresh_screen_tables(spark: SparkSession, folder: str, step: str | int = "all") -> DataFrame:
    t = _loaded_tables(spark, folder)
    return J.refresh_screen_tables(spark, t, step)


def check_refine_invariants(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded_tables(spark, folder)
    J.refresh_screen_tables(spark, t)
    return J.check_refine_invariants(spark, t)


def scan_parquet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Landing written by batches with different key sets (one batch per file day), read back as one table.

    The lines are split by day first, so that a batch reads its own day only.
    """
    root = fresh_dir(spark, "landing-batches")
    out, by_day = f"{root}/data", f"{root}/lines"
    days = L.select_day_files(T.drop_files(spark, folder), config.DEFAULT_APP)
    lines = C.app_lines(spark, folder).join(days, "path")
    lines.hint("rebalance", "file_day").write.partitionBy("file_day").parquet(by_day)
    split = spark.read.schema(lines.schema).parquet(by_day)
    for (d,) in sorted(split.select("file_day").distinct().collect()):
        batch = L.with_object(split.where(F.col("file_day") == F.lit(d)))
        keys = G.discover_keys(batch)
        P.write_minute_partitioned(G.landing_rows(batch, keys, config.FIXED_CLOCK), out)
    back = P.read_partitioned_text(spark, out, merge_schema=True)
    return back.select(*[c for c in LANDING_COLUMNS if c in back.columns])


def upsert_structured_days(spark: SparkSession, folder: str, cut_day: _dt.date | None = None) -> DataFrame:
    """Structured table from files before the cut day, then refreshed for the days touched by the rest."""
    lines = C.app_lines(spark, folder)
    days = L.select_day_files(T.drop_files(spark, folder), config.DEFAULT_APP)
    with_day = lines.join(days, "path")
    if cut_day is None:
        first = days.agg(F.min("file_day")).first()[0]
        cut_day = first + _dt.timedelta(days=14)
    old = with_day.where(F.col("file_day") < F.lit(cut_day)).select("log_text")
    new = with_day.where(F.col("file_day") >= F.lit(cut_day)).select("log_text")
    t = _tables(spark)
    J.create_refine_tables(spark, t, TB.STAGING_DDL)
    staged_old = R.with_top_fields(old).where("is_object").select("log_text")
    TB.overwrite_table(spark, t.name("staging"), staged_old)
    TB.overwrite_table(spark, t.name("structured"), R.screen_events_structured(spark.table(t.name("staging"))))
    staged_new = R.with_top_fields(new).where("is_object").select("log_text")
    result = J.upsert_structured_days(spark, t, staged_new)
    return result.select("tarih", "customerid", "eventid", "eventdisplayname", "enter_time", "duration")

"""Batch jobs: land the file drop, backfill days, refresh the refined tables.

The day ingest first copies the day's raw lines (with file and line number)
into Parquet in the run's scratch folder.  Gzip cannot be split, so this is the
only pass bound to one task per file; every later pass (key discovery,
landing rows, rejects) reads splittable Parquet in parallel and the run's
lineage is cut there.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logrefinery import config
from logrefinery.operators import landing as G
from logrefinery.operators import lines as L
from logrefinery.operators import refine as R
from logrefinery.plans.compaction import read_landing
from logrefinery.plans.workspace import fresh_dir, path_exists, remove_fresh_dir
from logrefinery.sinks import loads as LD
from logrefinery.sinks import parquet as P
from logrefinery.sinks import tables as TB
from logrefinery.sources import drop as D


DEAD_LETTER_SCHEMA = "source string, position bigint, raw string, reason string"


@dataclass
class IngestResult:
    landed_path: str | None
    rows: int
    rejected: int
    skipped_files: list[str]


def land_day_overwrite(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    clock: _dt.datetime | None = None,
    codec: str = config.DEFAULT_CODEC,
    dead_letter: str | None = None,
    keys=None,
) -> int:
    """Land staged lines into ``out_path/date=/hour=/minute=``, replacing what the folder held.

    Every top-level key found becomes a column, unless ``keys`` names them.
    Rejects replace ``dead_letter``.  Returns the landed row count; an input
    without a valid line leaves the folder without rows.
    """
    c = P.check_codec(codec)
    parsed = L.with_object(lines, spelled=True)
    rows = G.landing_rows(parsed, G.all_keys(parsed) if keys is None else list(keys), clock)
    if dead_letter is not None:
        L.rejected_lines(parsed).write.mode("overwrite").option("ignoreNullFields", "false").json(dead_letter)
    if rows.isEmpty() and not path_exists(spark, out_path):
        return 0
    # Static mode: the whole folder is replaced, whatever minutes the new rows fall in.
    written = Observation()
    counted = P.cluster_by_keys(rows, P.MINUTE_KEYS).observe(written, F.count(F.lit(1)).alias("rows"))
    with P.many_writers(spark):
        writer = counted.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.option("compression", c).partitionBy(*P.MINUTE_KEYS).parquet(out_path)
    return written.get["rows"]


def _write_rejects(parsed: DataFrame, path: str) -> None:
    """Write the invalid lines of each load as JSON records in place of those of its earlier run."""
    rejects = L.rejected_lines(parsed).withColumn(LD.LOAD, D.load_of_path("source"))
    writer = rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("ignoreNullFields", "false").partitionBy(LD.LOAD).json(path)


def ingest_mobile_day(
    spark: SparkSession,
    drop_root: str,
    day: _dt.date | list[_dt.date] | None = None,
    landing_table: str | None = None,
    landing_path: str | None = None,
    app: str = config.DEFAULT_APP,
    clock: _dt.datetime | None = None,
    codec: str = config.DEFAULT_CODEC,
    dead_letter: str | None = None,
    keys=None,
    write: LD.Writer = LD.replace_partitions,
    flat: bool = False,
) -> IngestResult:
    """Land one app's day (or several days; by default yesterday) of gzip JSON-line files.

    Reads ``*.gz`` directly in each day directory, skips unreadable files and
    sets invalid lines aside with file and line.  With ``landing_table`` the
    rows are written straight into that table (created on first use, widened
    with new keys).  Each day is one load there, so running it again replaces
    its rows and rejects; see ``land_loads`` for writes that fail.  With
    ``landing_path`` the rows are written there under ``date=/hour=/minute=``
    for a later ``copy_into_table``, or with ``flat`` as few large files that
    hold these keys as columns.  A day without a valid line writes nothing.
    """
    days = day if isinstance(day, list) else [day or D.day_before()]
    c = P.check_codec(codec)
    scratch = fresh_dir(spark, "ingest")
    try:
        lines, left_out = D.stage_lines(spark, [D.day_glob(drop_root, app, d) for d in days], f"{scratch}/lines")
        skipped = [r.path for r in left_out.collect()]
        if lines.isEmpty():
            return IngestResult(None, 0, 0, skipped)
        parsed = L.with_object(lines, spelled=True)
        seen = Observation()
        found = G.discover_keys(parsed.observe(seen, F.count("obj").alias("valid"), F.count(F.lit(1)).alias("lines")))
        n_rows, n_rejected = seen.get["valid"], seen.get["lines"] - seen.get["valid"]
        if dead_letter is not None and n_rejected:
            _write_rejects(parsed, dead_letter)
        if not n_rows:
            return IngestResult(None, 0, n_rejected, skipped)
        keys = found if keys is None else list(keys)
        if landing_path is not None:
            landed = G.landing_rows(parsed, keys, clock)
            if flat:
                P.write_flat(landed, landing_path, c, drop=())
            else:
                P.write_minute_partitioned(landed, landing_path, c)
        if landing_table is not None:
            named = parsed.withColumn(LD.LOAD, D.load_of_path())
            rows = G.landing_rows(named, keys, clock, keep=(LD.LOAD,))
            LD.create_landing(spark, landing_table, rows, fresh_dir(spark, "landing"), c)
            LD.land_loads(spark, landing_table, rows, [D.day_load(app, d) for d in days], write)
        return IngestResult(landing_path, n_rows, n_rejected, skipped)
    finally:
        remove_fresh_dir(spark, scratch)


def copy_into_table(
    spark: SparkSession, table: str, staged_path: str, load_log: str, table_location: str | None = None, load: str | None = None
) -> bool:
    """Add one staged landing folder to ``table``, once.

    New keys widen the table first (``ALTER TABLE ... ADD COLUMNS``); columns a
    batch lacks are NULL.  ``load`` names the load, by default after the staged
    folder: one that stopped half-way, or before it was logged, is replaced when
    it runs again.  ``load_log`` records finished loads, so loading the same one
    again is a no-op (returns False).  The staged files are left in place; see
    ``load_days`` for a job that stages and removes them.
    """
    load = load or hashlib.sha256(staged_path.encode()).hexdigest()
    if path_exists(spark, load_log) and not spark.read.parquet(load_log).where(F.col("load") == load).isEmpty():
        return False
    landed = P.read_partitioned_text(spark, staged_path)
    LD.create_landing(spark, table, landed, table_location or fresh_dir(spark, "landing"))
    LD.replace_partitions(spark, table, landed, {LD.LOAD: load})
    logged = spark.createDataFrame([(load, staged_path)], "load string, staged string")
    logged.coalesce(1).write.mode("append").parquet(load_log)
    return True


def load_days(
    spark: SparkSession, drop_root: str, days: list[_dt.date], table: str, load_log: str, app: str = config.DEFAULT_APP, **ingest
) -> dict[_dt.date, int]:
    """Stage each day's landing files, load them into ``table``, and remove them once the load is logged.

    Staged files are few and large; only the table has a folder for each minute.
    Returns the rows loaded per day.  A day that is logged is not read again.
    If the job stops before a day is logged, its next run stages that day anew
    and replaces what the stopped run had loaded.  Files staged by a stopped run
    stay where they are, and nothing loads them.  ``ingest`` holds further
    arguments of ``ingest_mobile_day``.
    """
    done = {r.load for r in spark.read.parquet(load_log).collect()} if path_exists(spark, load_log) else set()
    loaded = {}
    for day in days:
        load = D.day_load(app, day)
        if load in done:
            continue
        staged = fresh_dir(spark, f"staged-{load}")
        result = ingest_mobile_day(spark, drop_root, day, landing_path=staged, app=app, flat=True, **ingest)
        if result.rows:
            copy_into_table(spark, table, staged, load_log, load=load)
            remove_fresh_dir(spark, staged)
        loaded[day] = result.rows
    return loaded


def backfill_mobile_days(
    spark: SparkSession,
    drop_root: str,
    landing_root: str,
    first: _dt.date,
    last: _dt.date,
    app: str = config.DEFAULT_APP,
    clock: _dt.datetime | None = None,
    codec: str = config.DEFAULT_CODEC,
    dead_letter_root: str | None = None,
    keys=None,
) -> DataFrame:
    """Land every day of ``[first, last]`` one at a time; rerunning a day replaces its rows.

    Day D lands in ``landing_root/ingest_day=D/date=/hour=/minute=``, written
    with overwrite, so a rerun replaces that day's rows whatever minutes they
    fall in; its rejects replace ``dead_letter_root/ingest_day=D``.  Returns
    ``file_day, rows`` for every day of the range.
    """
    out = []
    d = first
    while d <= last:
        scratch = fresh_dir(spark, "backfill")
        lines, _ = D.stage_lines(spark, D.day_glob(drop_root, app, d), f"{scratch}/lines")
        target = f"{landing_root.rstrip('/')}/ingest_day={d.isoformat()}"
        dead = f"{dead_letter_root.rstrip('/')}/ingest_day={d.isoformat()}" if dead_letter_root else None
        n_rows = land_day_overwrite(spark, lines, target, clock, codec, dead, keys)
        out.append((d, n_rows))
        remove_fresh_dir(spark, scratch)
        d += _dt.timedelta(days=1)
    return spark.createDataFrame(out, "file_day date, rows bigint")


def read_backfill(spark: SparkSession, landing_root: str) -> DataFrame:
    """The backfilled landing: every day folder, partition keys as text, without the day level.

    Days may hold different keys; a column that a day lacks is NULL there.
    """
    df = P.read_partitioned_text(spark, landing_root, keys=("ingest_day", *P.MINUTE_KEYS), merge_schema=True)
    return df.drop("ingest_day")


# ---------------------------------------------------------------- refine workflow


@dataclass
class RefineTables:
    """Names and folders of the four tables of one deployment."""

    database: str
    root: str

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def create_refine_tables(spark: SparkSession, t: RefineTables, landing_schema_ddl: str) -> DataFrame:
    """Create landing, staging, counted and structured if missing; report ``table_name, existed, partition_column``."""
    TB.ensure_database(spark, t.database, t.location("_db"))
    specs = [
        ("landing", landing_schema_ddl, None),
        ("staging", TB.STAGING_DDL, None),
        ("counted", TB.COUNTED_DDL, "tarih"),
        ("structured", TB.STRUCTURED_DDL, "tarih"),
    ]
    rows = []
    for table, ddl, part in specs:
        existed = TB.create_table_if_absent(spark, t.name(table), ddl, t.location(table), part)
        rows.append((table, existed, part))
    return spark.createDataFrame(rows, "table_name string, existed boolean, partition_column string")


def refresh_screen_tables(spark: SparkSession, t: RefineTables, step: str | int = "all") -> DataFrame:
    """Rebuild staging (2), counted (3) and structured (4) from the landing table, all or one step.

    Each table is replaced whole.  A failing step raises; nothing reports success
    for it.  Returns ``table_name, row_count`` of the tables written.
    """
    if str(step) == "all":
        steps = (2, 3, 4)
    elif str(step) in ("2", "3", "4"):
        steps = (int(step),)
    else:
        raise ValueError(f"step must be 2, 3, 4 or 'all', got {step!r}")
    written = []
    if 2 in steps:
        staged = R.stage_log_text(read_landing(spark, t.name("landing")))
        TB.overwrite_table(spark, t.name("staging"), staged)
        written.append("staging")
    if 3 in steps:
        counted = R.count_duplicate_logs(spark.table(t.name("staging")))
        TB.overwrite_table(spark, t.name("counted"), counted.hint("rebalance", "tarih"))
        written.append("counted")
    if 4 in steps:
        structured = R.screen_events_structured(spark.table(t.name("staging")))
        TB.overwrite_table(spark, t.name("structured"), structured.hint("rebalance", "tarih"))
        written.append("structured")
    counts = [(name, spark.table(t.name(name)).count()) for name in written]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def upsert_structured_days(spark: SparkSession, t: RefineTables, new_staged: DataFrame) -> DataFrame:
    """Recompute only the client days present in new input, from all staged text of those days.

    ``new_staged`` is appended to staging; the days its structured rows fall on
    are recomputed from every staged text of those days and their ``tarih``
    partitions overwritten (dynamic mode); other days keep their rows.  An empty
    day and a missing one share a partition, so they are refreshed together.
    """
    staging = t.name("staging")
    touched = R.screen_events_structured(new_staged).select("tarih").distinct()
    TB.append_widening(spark, staging, new_staged.select("log_text"))
    spark.catalog.refreshTable(staging)
    all_top = R.with_top_fields(spark.table(staging))
    partition = F.when(all_top["tarih"] != "", all_top["tarih"])
    touched = touched.select(F.when(F.col("tarih") != "", F.col("tarih")).alias("day"))
    day_rows = all_top.join(touched, partition.eqNullSafe(touched["day"]), "left_semi").select("log_text")
    fresh = R.screen_events_structured(day_rows)
    TB.overwrite_partitions(spark, t.name("structured"), fresh)
    spark.catalog.refreshTable(t.name("structured"))
    return spark.table(t.name("structured"))


def _row_digests(df: DataFrame) -> DataFrame:
    """``digest, n``: the SHA-256 of every different row and how often it occurs, to compare tables without moving their texts."""
    row = F.to_json(F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.unhex(F.sha2(row, 256)).alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("n"))


def _same_rows(old: DataFrame, new: DataFrame) -> bool:
    """Whether two tables of row digests stand for the same multiset of rows."""
    counts = old.unionByName(new.withColumn("n", -F.col("n"))).groupBy("digest").agg(F.sum("n").alias("n"))
    return counts.where("n != 0").isEmpty()


def check_refine_invariants(spark: SparkSession, t: RefineTables, fail: bool = True) -> DataFrame:
    """Check the laws of the refined tables after a refresh; raise when one fails.

    sum_adet, dedup_unique, stops_subset, row_balance, tracked_only and
    rerun_same (a second refresh yields identical tables, as multisets).
    """
    staging = spark.table(t.name("staging"))
    counted = spark.table(t.name("counted"))
    structured = spark.table(t.name("structured"))
    checks = {}
    dated = R.filter_dated(staging).count()
    checks["sum_adet"] = (counted.agg(F.coalesce(F.sum("adet"), F.lit(0))).first()[0]) == dated
    top = R.filter_tracked(staging)
    winners = R.dedup_first_received(top)
    # Without a day: rows of empty and of missing days are no longer told apart in the table.
    dup = structured.where(F.col("tarih").isNotNull()).groupBy(*R.DEDUP_KEYS).count()
    checks["dedup_unique"] = dup.where(F.col("count") > 1).isEmpty()
    typed = R.extract_fields(winners)
    stops_all = typed.where(F.col("eventdisplayname") == config.SESSION_STOP).select(*R.DEDUP_KEYS)
    stops_out = structured.where(F.col("eventdisplayname") == config.SESSION_STOP).select(*R.DEDUP_KEYS)
    checks["stops_subset"] = stops_out.exceptAll(stops_all).isEmpty()
    kept = R.session_stops_without_view(typed).count()
    n_stops = stops_all.count()
    checks["row_balance"] = structured.count() == typed.count() - (n_stops - kept)
    checks["tracked_only"] = structured.where(~F.col("eventdisplayname").isin(*config.TRACKED_EVENTS)).isEmpty()
    before = {n: _row_digests(spark.table(t.name(n))).checkpoint() for n in ("staging", "counted", "structured")}
    refresh_screen_tables(spark, t)
    checks["rerun_same"] = all(_same_rows(old, _row_digests(spark.table(t.name(n)))) for n, old in before.items())
    result = spark.createDataFrame(list(checks.items()), "check_name string, ok boolean")
    failed = [k for k, ok in checks.items() if not ok]
    if fail and failed:
        raise AssertionError(f"refine invariants failed: {', '.join(failed)}")
    return result

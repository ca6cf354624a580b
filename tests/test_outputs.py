"""Sinks and tables: round trips, layouts, codecs, idempotent reruns and refine invariants."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from logrefinery.plans import catalog, jobs, outputs
from logrefinery.plans.workspace import fresh_dir
from logrefinery.sinks import parquet as P
from logrefinery.sinks import tables as TB


def _local(path):
    return path[5:] if path.startswith("file:") else path


def test_minute_sink_round_trip(spark, sf001):
    rows = catalog.ingest_rows(spark, sf001)
    out = f"{fresh_dir(spark, 't-minute')}/data"
    P.write_minute_partitioned(rows, out)
    back = P.read_partitioned_text(spark, out)
    cols = [c for c in rows.columns]
    assert_same_rows(back.select(*cols).toPandas(), rows.toPandas(), cols)
    dirs = {p for p, _, files in os.walk(_local(out)) if any(f.endswith(".parquet") for f in files)}
    assert all("/date=" in d and "/hour=" in d and "/minute=" in d for d in dirs)
    one = sorted(dirs)[0]
    assert os.path.basename(one).startswith("minute=") and len(os.path.basename(one)) == len("minute=00")
    before = {f for _, _, fs in os.walk(_local(out)) for f in fs if f.endswith(".parquet")}
    P.write_minute_partitioned(rows.limit(1), out)
    after = {f for _, _, fs in os.walk(_local(out)) for f in fs if f.endswith(".parquet")}
    assert before < after


def test_flat_sink_appends(spark, sf001):
    rows = catalog.ingest_rows(spark, sf001)
    out = f"{fresh_dir(spark, 't-flat')}/data"
    P.write_flat(rows, out)
    P.write_flat(rows, out)
    back = spark.read.parquet(out)
    assert "date" not in back.columns and back.count() == 2 * rows.count()


@pytest.mark.parametrize("codec", ["snappy", "gzip", "zstd"])
def test_codecs(spark, sf001, codec):
    rows = catalog.ingest_rows(spark, sf001).limit(200)
    out = f"{fresh_dir(spark, 't-codec')}/data"
    P.write_flat(rows, out, codec)
    assert P.file_codecs(spark, out) == [codec]


def test_unsupported_codec_fails_before_writing(spark, sf001):
    out = f"{fresh_dir(spark, 't-badcodec')}/data"
    with pytest.raises(ValueError):
        P.write_minute_partitioned(catalog.ingest_rows(spark, sf001), out, "brotli")
    assert not os.path.exists(_local(out))


def test_day_partitioned_round_trip(spark, sf001):
    got = outputs.sink_day_partitioned(spark, sf001).toPandas()
    assert_same_rows(got, catalog.count_duplicate_logs(spark, sf001).toPandas())


def test_sized_files(spark, sf001):
    files = outputs.sink_sized_files(spark, sf001, max_rows=500).collect()
    assert all(1 <= r.rows <= 500 for r in files)
    assert sum(r.rows for r in files) == catalog.screen_events_structured(spark, sf001).count()


def test_dead_letter_accounts_for_every_input(spark, sf001):
    dead = outputs.sink_dead_letter(spark, sf001)
    lines = catalog.app_lines(spark, sf001).count()
    accepted_lines = catalog.stage_log_text(spark, sf001).count()
    records = catalog.reject_bad_messages(spark, sf001)
    accepted_records = records.where("accepted").count()
    assert dead.count() == (lines - accepted_lines) + (records.count() - accepted_records)
    assert dead.where(F.col("reason").isNull()).count() == 0


def test_create_tables_is_idempotent(spark, sf001):
    t = jobs.RefineTables("t_create", fresh_dir(spark, "t-create"))
    first = {r.table_name: r.existed for r in jobs.create_refine_tables(spark, t, TB.STAGING_DDL).collect()}
    TB.overwrite_table(spark, t.name("staging"), spark.createDataFrame([("x",)], "log_text string"))
    second = {r.table_name: r.existed for r in jobs.create_refine_tables(spark, t, TB.STAGING_DDL).collect()}
    assert not any(first.values()) and all(second.values())
    assert spark.table(t.name("staging")).count() == 1


def test_overwrite_replaces_every_partition(spark):
    t = jobs.RefineTables("t_overwrite", fresh_dir(spark, "t-overwrite"))
    jobs.create_refine_tables(spark, t, TB.STAGING_DDL)
    old = spark.createDataFrame([("a", 1, "2024-01-01"), ("b", 1, "2024-01-02")], "log_text string, adet bigint, tarih string")
    new = spark.createDataFrame([("c", 2, "2024-01-03")], "log_text string, adet bigint, tarih string")
    TB.overwrite_table(spark, t.name("counted"), old)
    TB.overwrite_table(spark, t.name("counted"), new)
    TB.overwrite_table(spark, t.name("counted"), new)
    assert [tuple(r) for r in spark.table(t.name("counted")).collect()] == [("c", 2, "2024-01-03")]


def test_refresh_steps_and_invariants(spark, sf001):
    checks = {r.check_name: r.ok for r in outputs.check_refine_invariants(spark, sf001).collect()}
    assert set(checks) == {"sum_adet", "dedup_unique", "stops_subset", "row_balance", "tracked_only", "rerun_same"}
    assert all(checks.values())


def test_refresh_single_step(spark, sf001):
    rows = {r.table_name: r.row_count for r in outputs.refresh_screen_tables(spark, sf001, step=2).collect()}
    assert rows == {"staging": catalog.stage_log_text(spark, sf001).count()}
    with pytest.raises(ValueError):
        outputs.refresh_screen_tables(spark, sf001, step=5)


def test_upsert_equals_full_rebuild(spark, sf001):
    got = outputs.upsert_structured_days(spark, sf001).toPandas()
    full = catalog.screen_events_structured(spark, sf001).select(
        "tarih", "customerid", "eventid", "eventdisplayname", "enter_time", "duration"
    ).toPandas()
    assert_same_rows(got, full)


def test_scan_parquet_table_unions_batches(spark, sf001):
    got = outputs.scan_parquet_table(spark, sf001)
    assert got.count() == catalog.ingest_rows(spark, sf001).count()


def test_scan_parquet_table_reads_the_lines_once(spark, sf001, monkeypatch):
    lines = catalog.app_lines(spark, sf001).where("line_no <= 2")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(catalog, "app_lines", lambda *_: lines.mapInArrow(counted, lines.schema))
    outputs.scan_parquet_table(spark, sf001)
    assert read.value == lines.count()


def test_row_digests_tell_tables_apart(spark):
    table = lambda *rows: jobs._row_digests(spark.createDataFrame(rows, "a string, b double"))
    one = table(("x", 1.0), ("x", 1.0), (None, 2.0))
    assert jobs._same_rows(one, table((None, 2.0), ("x", 1.0), ("x", 1.0)))
    for other in (table(("x", 1.0), (None, 2.0)), table(("x", 1.0), ("x", 1.0), ("", 2.0)), table(("x", 1.0), ("x", 1.0), (None, 2.0), (None, 2.0))):
        assert not jobs._same_rows(one, other) and not jobs._same_rows(other, one)


def _files_by_minute(path):
    return {os.path.basename(p): sum(f.endswith(".parquet") for f in files) for p, _, files in os.walk(_local(path)) if "minute=" in p}


def test_busy_minute_is_split_over_writers(spark):
    busy = spark.range(0, 60_000, 1, 8).selectExpr("sha2(string(id), 256) AS v", "'d' AS date", "'00' AS hour", "'07' AS minute")
    quiet = spark.range(0, 500, 1, 8).selectExpr("string(id) AS v", "'d' AS date", "'00' AS hour", "lpad(10 + id % 50, 2, '0') AS minute")
    out = f"{fresh_dir(spark, 't-busy')}/data"
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "500k")
    try:
        P.write_minute_partitioned(busy.unionByName(quiet), out)
    finally:
        spark.conf.set(key, before)
    files = _files_by_minute(out)
    assert files.pop("minute=07") > 2
    assert len(files) == 50 and sum(files.values()) <= 60
    assert P.read_partitioned_text(spark, out).distinct().count() == 60_500


def test_load_that_was_not_logged_is_replaced(spark):
    root = fresh_dir(spark, "t-load")
    rows = spark.createDataFrame([("a", "d", "00", "01"), ("b", "d", "00", "02")], "v string, date string, hour string, minute string")
    P.write_minute_partitioned(rows, f"{root}/one")
    P.write_minute_partitioned(rows.withColumn("w", F.lit("new")), f"{root}/two")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_load LOCATION '{root}/db'")
    assert jobs.copy_into_table(spark, "t_load.landing", f"{root}/one", f"{root}/lost_log")
    assert jobs.copy_into_table(spark, "t_load.landing", f"{root}/one", f"{root}/log")
    assert jobs.copy_into_table(spark, "t_load.landing", f"{root}/two", f"{root}/log")
    assert not jobs.copy_into_table(spark, "t_load.landing", f"{root}/two", f"{root}/log")
    got = sorted((r.v, r.minute, r.w or "") for r in spark.table("t_load.landing").collect())
    assert got == [("a", "01", ""), ("a", "01", "new"), ("b", "02", ""), ("b", "02", "new")]


def test_empty_and_missing_days_stay_apart(spark):
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", "2025-05-05")], "log_text string, tarih string")
    out = f"{fresh_dir(spark, 't-days')}/data"
    P.write_day_partitioned(rows, out)
    got = {r.log_text: r.tarih for r in P.read_day_partitioned(spark, out).collect()}
    assert got == {"a": "", "b": None, "c": "2025-05-05"}


def test_minutes_of_an_hour_are_written_by_one_task(spark, tmp_path):
    minute = F.lpad((F.col("id") % 60).cast("string"), 2, "0").alias("minute")
    rows = spark.range(600).select("id", F.lit("2025-05-06").alias("date"), F.lit("10").alias("hour"), minute)
    P.write_minute_partitioned(rows, str(tmp_path / "out"))
    names = [p.name for p in (tmp_path / "out").rglob("*.parquet")]
    assert len(names) == 60 and len({n[: len("part-00000")] for n in names}) == 1


def _jobs(spark, group, run):
    """What ``run`` returns, and the number of Spark jobs that it took."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        return run(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_many_minute_folders_are_listed_together(spark, tmp_path):
    one, out = tmp_path / "one", tmp_path / "minutes"
    spark.range(1).coalesce(1).write.parquet(str(one))
    file = next(one.glob("*.parquet"))
    minutes = [(f"2025-05-{6 + h // 24:02d}", f"{h % 24:02d}", f"{m:02d}") for h in range(40) for m in range(35)]
    for date, hour, minute in minutes:
        folder = out / f"date={date}/hour={hour}/minute={minute}"
        folder.mkdir(parents=True)
        shutil.copy(file, folder)
    back, n_jobs = _jobs(spark, "read-minutes", lambda: P.read_partitioned_text(spark, str(out)))
    assert n_jobs <= 3  # not one for each of the 40 hours
    assert sorted(map(tuple, back.collect())) == [(0, *keys) for keys in minutes]

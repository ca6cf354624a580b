"""Loads that run again, fail or break off: every row stays in the landing table exactly once."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from logrefinery.operators.landing import MOBILE_KEYS
from logrefinery.plans import jobs
from logrefinery.plans.workspace import fresh_dir, path_exists, remove_fresh_dir
from logrefinery.sinks import loads, tables

DAYS = [dt.date(2025, 5, 6), dt.date(2025, 5, 7)]


def _line(event, created, **more):
    return json.dumps({"eventId": event, "clientCreationDate": created, **more})


# Made-up records: late events, a repeated line, odd characters and lines that are no record.
LINES = {
    6: [_line("a", "2025-05-06T10:00:00"), _line("b", "2025-05-05T23:59:00", note="q'\\\n é"), "{cut", _line("b2", "2025-05-05T23:59:10")],
    7: [_line("c", "2025-05-07T10:00:00", customerId=""), _line("d", "2025-05-05T23:59:30"), _line("c", "2025-05-07T10:00:00", customerId="")],
}


def _put(root, day, lines, name="part"):
    folder = root / f"drop/appId=app-mb01/year=2025/month=05/day={day:02d}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{name}.gz").write_bytes(gzip.compress("".join(x + "\n" for x in lines).encode()))


@pytest.fixture
def drop(tmp_path):
    for day, lines in LINES.items():
        _put(tmp_path, day, lines)
    return str(tmp_path / "drop")


@pytest.fixture
def table(spark, request):
    name = f"t_{request.node.name[:40]}".lower()
    tables.ensure_database(spark, name, fresh_dir(spark, name))
    return f"{name}.landing"


def _rows(spark, table):
    landed = spark.table(table)
    columns = [c for c in landed.columns if c not in (loads.LOAD, loads.RECOVERED)]
    return sorted(str(r.asDict()) for r in landed.select(*sorted(columns)).collect())


def _events(spark, table):
    return sorted(r.eventId for r in spark.table(table).collect())


def test_day_that_runs_again_replaces_its_rows(spark, drop, table, tmp_path):
    dead = str(tmp_path / "dead")
    early, late = dt.datetime(2030, 1, 1), dt.datetime(2031, 2, 3, 4, 5)
    _put(tmp_path, 6, ['{"eventId": "timeless"}'], "more")
    first = jobs.ingest_mobile_day(spark, drop, DAYS, landing_table=table, dead_letter=dead, clock=early)
    assert (first.rows, first.rejected) == (7, 1)
    before = _rows(spark, table)
    jobs.ingest_mobile_day(spark, drop, DAYS, landing_table=table, dead_letter=dead, clock=early)
    assert _rows(spark, table) == before and len(before) == 7
    assert spark.read.json(dead).count() == 1
    # With another clock a row moves to another minute, and leaves its old one.
    jobs.ingest_mobile_day(spark, drop, DAYS[0], landing_table=table, clock=late)
    assert _events(spark, table) == ["a", "b", "b2", "c", "c", "d", "timeless"]
    assert [r.date for r in spark.table(table).where("eventId = 'timeless'").collect()] == ["2031-02-03"]


def _refusing(date, after=None):
    """A writer whose storage refuses one date, or every call after the first ``after``."""
    calls = []

    def write(spark, table, rows, fixed):
        calls.append(fixed)
        if (after is not None and len(calls) > after) or not rows.where(f"date = '{date}'").isEmpty():
            raise OSError("refused")
        loads.replace_partitions(spark, table, rows, fixed)

    return write


def test_rows_of_failed_writes_are_saved_and_recovered(spark, drop, table):
    jobs.ingest_mobile_day(spark, drop, DAYS, landing_table=table)
    expected = _rows(spark, table)
    failing = table + "2"
    with pytest.raises(loads.FailedWrites, match="2025-05-05"):
        jobs.ingest_mobile_day(spark, drop, DAYS, landing_table=failing, write=_refusing("2025-05-05"))
    assert _events(spark, failing) == ["a", "c", "c"]
    assert spark.table(loads.failed_table(failing)).count() == 3
    # A recovery that stops after its first load, then one that runs to its end, then one too many.
    with pytest.raises(OSError):
        loads.recover_failed_writes(spark, failing, write=_refusing("none", after=1))
    assert loads.recover_failed_writes(spark, failing) == ["2025-05-05"]
    assert loads.recover_failed_writes(spark, failing) == []
    assert _rows(spark, failing) == expected
    marked = spark.table(failing).where("recovered = 'true'")
    assert sorted(r.eventId for r in marked.collect()) == ["b", "b2", "d"]


def test_day_that_lands_after_a_failure_drops_the_saved_rows(spark, drop, table, tmp_path):
    with pytest.raises(loads.FailedWrites):
        jobs.ingest_mobile_day(spark, drop, DAYS, landing_table=table, write=_refusing("2025-05-05"))
    _put(tmp_path, 6, [_line("new", "2025-05-05T01:00:00")], "more")
    jobs.ingest_mobile_day(spark, drop, DAYS, landing_table=table)
    assert loads.recover_failed_writes(spark, table) == []
    assert _events(spark, table) == ["a", "b", "b2", "c", "c", "d", "new"]


def test_staged_files_go_only_after_their_load_is_logged(spark, drop, table, monkeypatch):
    log, staged = fresh_dir(spark, "log"), []
    copy = jobs.copy_into_table

    def stopped(spark, name, path, *args, **options):
        staged.append(path)
        copy(spark, name, path, fresh_dir(spark, "lost-log"), **options)
        raise RuntimeError("stopped before the load was logged")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "copy_into_table", stopped)
        with pytest.raises(RuntimeError):
            jobs.load_days(spark, drop, DAYS, table, log)
    assert path_exists(spark, staged[0])
    monkeypatch.setattr(jobs, "copy_into_table", lambda s, t, path, *a, **o: staged.append(path) or copy(s, t, path, *a, **o))
    assert jobs.load_days(spark, drop, DAYS, table, log) == {DAYS[0]: 3, DAYS[1]: 3}
    assert jobs.load_days(spark, drop, DAYS, table, log) == {}
    assert _events(spark, table) == ["a", "b", "b2", "c", "c", "d"]
    assert [path_exists(spark, path) for path in staged] == [True, False, False]


def test_only_own_folders_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        remove_fresh_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_landing_columns_come_from_the_data(spark, drop, table):
    jobs.ingest_mobile_day(spark, drop, DAYS[1], landing_table=table)
    assert "note" not in spark.table(table).columns
    jobs.ingest_mobile_day(spark, drop, DAYS[0], landing_table=table)
    assert "note" in spark.table(table).columns
    assert set(spark.table(table).columns) < {*MOBILE_KEYS, "note", "timestamp", "timestamp_str", "at_timestamp_str", "parsed_message", *loads.KEYS}


def test_flat_staging_has_no_minute_folders(spark, drop, tmp_path, table):
    staged = fresh_dir(spark, "t-flat")
    assert jobs.ingest_mobile_day(spark, drop, DAYS, landing_path=staged, flat=True).rows == 6
    assert [f for f in os.listdir(staged.removeprefix("file:")) if "=" in f] == []
    assert jobs.copy_into_table(spark, table, staged, str(tmp_path / "log"))
    landed = spark.table(table).select("eventId", "date", "hour", "minute").collect()
    assert sorted(tuple(r) for r in landed if r.eventId in "bd") == [("b", "2025-05-05", "23", "59"), ("d", "2025-05-05", "23", "59")]
    assert len(landed) == 6


def test_failed_write_makes_its_rows_once_for_all_dates(spark, table):
    made = spark.sparkContext.accumulator(0)

    def count(text):
        made.add(1)
        return text

    source = spark.createDataFrame([(str(i), f"2025-05-{i + 1:02d}") for i in range(10)], "id string, day string")
    rows = source.select(
        "id", F.lit("x").alias(loads.LOAD), F.udf(count, "string").asNondeterministic()("day").alias("date"),
        F.lit("10").alias("hour"), F.lit("00").alias("minute"),
    )
    loads.create_landing(spark, table, rows, fresh_dir(spark, "landing"))
    with pytest.raises(loads.FailedWrites):
        loads.land_loads(spark, table, rows, ["x"], write=_refusing("2025-05-03"))
    assert spark.table(table).count() == 9
    assert made.value <= 20  # one pass for the write that failed, one for the copy

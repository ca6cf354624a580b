"""The file-drop source on small drops written by the test."""

import datetime as dt
import gzip
import json
import os

from logrefinery.plans import jobs


def _write(path, lines, compress=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(x + "\n" for x in lines).encode()
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if compress else data)


def test_backfill_lands_every_key(spark, tmp_path):
    # A made-up drop: one record a day, each with a key of its own.
    drop = str(tmp_path / "drop")
    for day, line in [(6, {"eventId": "a", "extra": {"n": 1}}), (7, {"eventId": "b", "other": "x"})]:
        folder = tmp_path / f"drop/appId=app-mb01/year=2025/month=05/day={day:02d}"
        folder.mkdir(parents=True)
        (folder / "part.gz").write_bytes(gzip.compress(json.dumps(line).encode() + b"\n"))
    jobs.backfill_mobile_days(spark, drop, f"{tmp_path}/days", dt.date(2025, 5, 6), dt.date(2025, 5, 8))
    landed = {r.eventId: r for r in jobs.read_backfill(spark, f"{tmp_path}/days").collect()}
    assert (landed["a"].extra, landed["a"].other, landed["b"].other) == ('{"n":1}', None, "x")


def test_landed_rows_of_a_day_are_counted_while_written(spark, tmp_path, monkeypatch):
    texts = [(f'{{"eventId": "{i}", "clientCreationDate": "2025-05-06T10:{i % 7:02d}:00"}}',) for i in range(20)] + [("no record",)]
    lines = spark.createDataFrame(texts, "log_text string").selectExpr("'f' AS path", "1L AS line_no", "log_text")
    out = str(tmp_path / "day")
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.read), "parquet", lambda *_, **__: pytest.fail("the landed files were read again"))
        assert jobs.land_day_overwrite(spark, lines, out) == 20
        assert jobs.land_day_overwrite(spark, lines.where("log_text = 'no record'"), out) == 0  # replaces the rows
    assert not list((tmp_path / "day").rglob("*.parquet"))

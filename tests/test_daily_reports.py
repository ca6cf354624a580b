"""Daily reports on hand-written screen events, and text columns of hand-written lines."""

import datetime as dt

from logrefinery.operators import analytics as A
from logrefinery.plans import catalog

EVENTS = (
    "tarih string, customerid string, eventdisplayname string, atr_viewid string, duration double, cs_sessionid string, "
    "enter_time_hour int, message_str string, dp_platform string, dp_appversionname string"
)

# Made-up events of two days and three customers.
ROWS = [
    ("d1", "a", "viewStop", "home", 2.0, "s1", 9, None, "ios", "1.0"),
    ("d1", "a", "viewStop", "home", 4.0, "s2", 9, None, " iOS ", "1.0"),
    ("d1", "b", "viewStop", "home", 0.0, None, 10, None, "android", "1.0"),
    ("d1", "b", "buttonClick", None, 7.0, "s3", 10, None, "android", "1.1"),
    ("d1", "b", "pushNotificationTapped", None, 0.0, "s3", None, "sale", "android", "1.1"),
    ("d1", "c", "pushNotificationTapped", None, 0.0, "s4", None, "sale", None, None),
    ("d2", "c", "inappMessageClose", None, 1.0, "s4", 0, None, "IOS", None),
]


def _found(report, spark):
    return {tuple(r) for r in report(spark.createDataFrame(ROWS, EVENTS)).collect()}


def test_daily_screen_activity(spark):
    assert _found(A.daily_screen_activity, spark) == {("d1", "home", 3, 2, 6.0, 2.0)}


def test_hourly_event_profile(spark):
    assert _found(A.hourly_event_profile, spark) == {
        ("d1", 9, "viewStop", 2, 1), ("d1", 10, "viewStop", 1, 1), ("d1", 10, "buttonClick", 1, 1),
        ("d1", None, "pushNotificationTapped", 2, 2), ("d2", 0, "inappMessageClose", 1, 1),
    }


def test_customer_daily_activity(spark):
    assert _found(A.customer_daily_activity, spark) == {
        ("d1", "a", 2, 2, 2, 6.0, 0), ("d1", "b", 3, 1, 1, 0.0, 1), ("d1", "c", 1, 1, 0, 0.0, 0), ("d2", "c", 1, 1, 0, 0.0, 0),
    }


def test_push_inapp_engagement(spark):
    assert _found(A.push_inapp_engagement, spark) == {("d1", "pushNotificationTapped", "sale", 2, 2), ("d2", "inappMessageClose", None, 1, 1)}


def test_platform_version_mix(spark):
    columns = ("tarih", "platform", "dp_appversionname", "customers", "events")
    found = {tuple(r[c] for c in columns) for r in A.platform_version_mix(spark.createDataFrame(ROWS, EVENTS)).collect()}
    assert found == {("d1", "IOS", "1.0", 1, 2), ("d1", "ANDROID", "1.0", 1, 1), ("d1", "ANDROID", "1.1", 1, 2), ("d1", None, None, 1, 1), ("d2", "IOS", None, 1, 1)}


def test_records_of_gzip_files_as_text(spark, tmp_path):
    path = "appId=app-mb01/year=2025/month=05/day=06/{}"
    lines = [
        (path.format("a.gz"), 1, '{"customerId": " x ", "receivedAt": 2.50, "attributes": {"n": 1e3, "s": "\\u00e9"}}'),
        (path.format("a.gz"), 1, '{"customerId": " x ", "receivedAt": 2.50, "attributes": {"n": 1e3, "s": "\\u00e9"}}'),
        (path.format("a.gz"), 2, '{"customerId": null, "clientSession": [1, 2.0], "receivedAt": true}'),
        (path.format("a.gz"), 3, "{cut"), (path.format("plain.gz"), 1, '{"customerId": "not gzip"}'), (path.format("a.txt"), 1, '{"customerId": "no"}'),
    ]
    spark.createDataFrame(lines, "path string, line_no bigint, log_text string").write.parquet(f"{tmp_path}/screen_log_lines.parquet")
    day = dt.date(2025, 5, 6)
    files = [(path.format("a.gz"), "app-mb01", day, "gzip"), (path.format("plain.gz"), "app-mb01", day, "none"), (path.format("a.txt"), "app-mb01", day, "none")]
    spark.createDataFrame(files, "path string, app_id string, file_day date, codec string").write.parquet(f"{tmp_path}/drop_files.parquet")
    records = {r.line_no: r for r in catalog.scan_gzip_jsonl(spark, str(tmp_path)).collect()}
    assert {n: (r.customerId, r.receivedAt, r.clientSession) for n, r in records.items()} == {1: (" x ", "2.50", None), 2: (None, "true", "[1,2.0]")}
    texts = {r.line_no: tuple(r)[2:] for r in catalog.stringify_columns(spark, str(tmp_path)).collect()}
    assert texts == {"1": ("", '{"n":1e3,"s":"é"}', " x ", "2.50"), "2": ("[1,2.0]", "", "", "true")}

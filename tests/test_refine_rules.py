"""Deduplication, stop/view reconciliation and per-type choices on hand-written events."""

import json

import pytest

from logrefinery.operators import refine as R


def line(customer="c1", event="e1", name="viewStop", received=1000, created="2024-01-01T01:30:00.123+03:00", **extra):
    # Events made up for the test.
    obj = {"customerId": customer, "eventId": event, "_eventDisplayName": name, "_eventName": name.lower()}
    if received is not None:
        obj["receivedAt"] = received
    if created is not None:
        obj["clientCreationDate"] = created
    obj.update(extra)
    return json.dumps(obj, separators=(",", ":"))


def staged(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "log_text string")


def structured(spark, texts):
    return {(r.eventid, r.eventdisplayname): r for r in R.screen_events_structured(staged(spark, texts)).collect()}


def test_first_received_is_numeric_order(spark):
    texts = [line(received=1000, attributes={"label": "late"}), line(received=999, attributes={"label": "first"})]
    out = R.extract_fields(R.dedup_first_received(R.filter_tracked(staged(spark, texts)))).collect()
    assert len(out) == 1 and out[0].atr_label == "first"


def test_tie_goes_to_smaller_text(spark):
    a, b = line(attributes={"label": "a"}), line(attributes={"label": "b"})
    out = R.extract_fields(R.dedup_first_received(R.filter_tracked(staged(spark, [b, a])))).collect()
    assert [r.atr_label for r in out] == ["a"]


def test_missing_received_loses(spark):
    texts = [line(received=None, attributes={"label": "none"}), line(received=5000, attributes={"label": "has"})]
    out = R.extract_fields(R.dedup_first_received(R.filter_tracked(staged(spark, texts)))).collect()
    assert [r.atr_label for r in out] == ["has"]


def test_same_event_on_two_days_kept(spark):
    texts = [line(created="2024-01-01T10:00:00+03:00"), line(created="2024-01-02T10:00:00+03:00")]
    assert R.dedup_first_received(R.filter_tracked(staged(spark, texts))).count() == 2


def test_untracked_event_does_not_compete(spark):
    texts = [line(name="appOpen", received=1), line(name="viewStop", received=2)]
    out = R.dedup_first_received(R.filter_tracked(staged(spark, texts))).collect()
    assert [r.eventdisplayname for r in out] == ["viewStop"]


def test_event_types_sharing_an_id_compete(spark):
    texts = [line(name="buttonClick", received=1), line(name="viewStop", received=2)]
    out = R.dedup_first_received(R.filter_tracked(staged(spark, texts))).collect()
    assert [r.eventdisplayname for r in out] == ["buttonClick"]


def _pair(stop_view="v1", view_view="v1", view_received=10, extra_view=None):
    sess = {"sessionId": "s1", "startDateTime": 1704067200000, "stopDateTime": 1704067260000, "duration": 60000}
    stop = line(event="stop", name="clientSessionStop", clientSession=sess,
                attributes={"viewId": stop_view} if stop_view else {})
    view = line(event="view", name="viewStop", received=view_received, clientSession=sess,
                attributes={"viewId": view_view} if view_view else {})
    return [stop, view] + ([extra_view] if extra_view else [])


def test_matching_view_suppresses_stop(spark):
    rows = structured(spark, _pair())
    assert ("stop", "clientSessionStop") not in rows and ("view", "viewStop") in rows


def test_null_view_id_never_matches(spark):
    rows = structured(spark, _pair(stop_view=None, view_view=None))
    assert ("stop", "clientSessionStop") in rows


def test_view_that_lost_dedup_suppresses_nothing(spark):
    # A click with the view's event id arrives first and wins the dedup.
    click = line(event="view", name="buttonClick", received=1)
    rows = structured(spark, _pair(extra_view=click))
    assert ("stop", "clientSessionStop") in rows
    assert ("view", "buttonClick") in rows


def test_push_tap_times_are_creation_date(spark):
    sess = {"startDateTime": 1704067200000}
    t = line(name="pushNotificationTapped", clientSession=sess, attributes={"dataroidEventKey_string": "k1"})
    r = structured(spark, [t])[("e1", "pushNotificationTapped")]
    assert r.enter_time == r.exit_time == "2024-01-01 01:30:00.123"
    assert r.message_str == "k1" and r.tarih == "2024-01-01"


def test_push_tap_without_creation_uses_received(spark):
    t = line(name="inappMessageClose", created=None, received=1704067200120, attributes={"_inappMessageName": "m"})
    r = structured(spark, [t])[("e1", "inappMessageClose")]
    assert r.enter_time == "2024-01-01 00:00:00.120" and r.tarih is None and r.message_str == "m"


def test_click_uses_session_times_and_attribute_duration(spark):
    sess = {"startDateTime": 1704067200000, "stopDateTime": 1704067260000, "duration": 60000}
    t = line(name="buttonClick", clientSession=sess, attributes={"duration": 7})
    r = structured(spark, [t])[("e1", "buttonClick")]
    assert (r.enter_time, r.exit_time, r.duration) == ("2024-01-01 00:00:00.000", "2024-01-01 00:01:00.000", 7.0)


@pytest.mark.parametrize("dur,expected", [("5", 5.0), ("abc", 0.0), (None, 0.0), (2.5, 2.5)])
def test_duration_values(spark, dur, expected):
    attrs = {"duration": dur} if dur is not None else {}
    r = structured(spark, [line(attributes=attrs)])[("e1", "viewStop")]
    assert r.duration == expected


def test_empty_customer_is_kept(spark):
    assert len(structured(spark, [line(customer="")])) == 1


def test_reordered_keys_count_separately(spark):
    a = '{"clientCreationDate":"2024-01-01T00:00:00Z","customerId":"c"}'
    b = '{"customerId":"c","clientCreationDate":"2024-01-01T00:00:00Z"}'
    assert R.count_duplicate_logs(staged(spark, [a, b, a])).count() == 2


def test_structured_row_of_each_event_type(spark):
    # Events made up for the test, one per type, with the values each type takes its columns from.
    session = {"sessionId": "s1", "startDateTime": 1704060000000, "stopDateTime": 1704063600500, "duration": 3600}
    attrs = {"duration": 12.5, "enterTime": "2024-01-01T01:00:00+03:00", "exitTime": "2024-01-01T01:00:12+03:00", "viewId": "v1"}
    texts = [
        line(event="view", name="viewStop", clientSession=session, attributes=attrs),
        line(event="stop", name="clientSessionStop", clientSession={**session, "sessionId": "s2"}, attributes={"viewId": "v9"}),
        line(event="click", name="buttonClick", clientSession=session, attributes={"viewId": "v1"}),
        line(event="plain", name="appOpen"),
    ]
    rows = structured(spark, texts)
    assert set(rows) == {("view", "viewStop"), ("stop", "clientSessionStop"), ("click", "buttonClick")}
    view, stop, click = rows["view", "viewStop"], rows["stop", "clientSessionStop"], rows["click", "buttonClick"]
    assert (view.duration, stop.duration, click.duration) == (12.5, 3600.0, 0.0)
    assert view.tarih == stop.tarih == "2024-01-01"


def test_ranks_of_a_very_large_group_run_over_several_tasks(spark):
    # Made-up events without an id: 30,000 of one customer's day beside small groups.
    rows = spark.range(30_500).selectExpr(
        "'2025-05-06' AS tarih", "if(id < 30000, 'busy', string(id % 50)) AS customerid", "if(id < 30000, NULL, 'e') AS eventid",
        "if(id % 5 = 0, NULL, string(1000 + id * 7 % 900)) AS receivedat", "sha2(string(id), 256) AS log_text",
    )
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # so few rows would otherwise share a task
    try:
        ranked = R.rank_events(rows).toPandas()
        pieces = rows.repartitionByRange("customerid", "log_text").rdd.getNumPartitions()
    finally:
        spark.conf.set(key, before)
    assert pieces > 3
    ranked["late"] = ranked.receivedat.isna()
    ordered = ranked.fillna({"receivedat": ""}).sort_values(["customerid", "late", "receivedat", "log_text"])
    assert (ordered.rn == ordered.groupby("customerid").cumcount() + 1).all() and len(ordered) == 30_500

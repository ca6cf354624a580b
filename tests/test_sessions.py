"""Sessions rebuilt from event times, and stream counts, on small made-up events."""

import datetime as dt

from logrefinery.operators import analytics


def test_events_of_the_same_time_stay_in_one_session(spark):
    start = dt.datetime(2025, 5, 5, 10)
    times = [start, start, start + dt.timedelta(minutes=31), start + dt.timedelta(minutes=31), start + dt.timedelta(minutes=60)]
    rows = [("c", "s", t) for t in times]
    events = spark.createDataFrame(rows, "customerid string, cs_sessionid string, clientcreationdate timestamp_ntz")
    found = sorted((r.session_start, r.events) for r in analytics.sessionize_by_inactivity(events).collect())
    assert found == [(start, 2), (times[2], 3)]

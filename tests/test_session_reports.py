"""Funnel, open sessions and line accounting: hand-written cases, and plain versions of each."""

import datetime as dt
import random
from collections import Counter

from logrefinery.operators.sessions import peak_open_sessions, session_funnel
from logrefinery.operators.tracing import trace_line_losses
from logrefinery.plans import catalog
from test_refine_rules import line

START = dt.datetime(2025, 5, 5, 9)
VIEWS = "tarih string, customerid string, cs_sessionid string, atr_viewid string, atr_entertime timestamp_ntz, eventdisplayname string"
SPANS = "customerid string, cs_sessionid string, cs_startdatetime string, cs_stopdatetime string"


def test_funnel_needs_rising_times(spark):
    def views(session, *seen, day="2025-05-05"):
        return [(day, "c", session, v, START + dt.timedelta(seconds=t), "viewStop") for v, t in seen]

    rows = [
        *views("all", ("a", 5), ("x", 6), ("b", 7), ("b", 1), ("c", 8), ("c", 8)), *views("same time", ("a", 1), ("b", 1), ("c", 2)),
        *views("late start", ("b", 1), ("a", 2), ("c", 3), ("b", 4)), *views("spaces", ("a ", 1), ("b", 2)),
        *views("none", ("x", 1), day="2025-05-06"), *views(None, ("a", 1)), ("2025-05-07", "c", "s", "a", None, "viewStop"),
        ("2025-05-08", "c", "s", "a", START, "buttonClick"),
    ]
    found = session_funnel(spark.createDataFrame(rows, VIEWS), ["a", "b", "c"]).collect()
    assert sorted(map(tuple, found)) == [
        ("2025-05-05", 1, "a", 3, 1.0), ("2025-05-05", 2, "b", 2, 2 / 3), ("2025-05-05", 3, "c", 1, 1 / 3),
        ("2025-05-06", 1, "a", 0, None), ("2025-05-06", 2, "b", 0, None), ("2025-05-06", 3, "c", 0, None),
    ]


def _peaks(spark, spans):
    text = lambda m: None if m is None else str(START + dt.timedelta(minutes=m))
    rows = [("c", str(i), text(a), text(b)) for i, (a, b) in enumerate(spans)]
    found = peak_open_sessions(spark.createDataFrame(rows, SPANS)).collect()
    minutes = lambda t: int((t - START).total_seconds() // 60)
    return sorted((minutes(r.hour), r.sessions, r.peak, minutes(r.peak_at)) for r in found)


def test_open_sessions_by_hour(spark):
    assert _peaks(spark, [(10, 60), (60, 70), (20, None), (None, 5), (30, 30), (40, 20)]) == [(0, 1, 1, 10), (60, 1, 1, 60)]
    assert _peaks(spark, [(30, 250), (240, 241)]) == [(0, 1, 1, 30), (60, 1, 1, 60), (120, 1, 1, 120), (180, 1, 1, 180), (240, 2, 2, 240)]
    assert _peaks(spark, []) == []


def test_open_sessions_equal_a_count_of_every_minute(spark):
    rng = random.Random(4)
    spans = [(a := rng.randrange(900), a + rng.randrange(-5, 150)) for _ in range(300)] + [(2000, 2300)]
    expected = []
    for hour in range(0, 2400, 60):
        count = {m: sum(a <= m < b for a, b in spans) for m in range(hour, hour + 60)}
        inside = sum(a < b and a < hour + 60 and b > hour for a, b in spans)
        if inside:
            expected.append((hour, inside, max(count.values()), max(count, key=lambda m: (count[m], -m))))
    assert _peaks(spark, spans) == expected


def test_every_line_is_accounted_for(spark):
    stop, view = ("clientSessionStop", "viewStop")
    same = {"attributes": {"viewId": "v"}, "clientSession": {"sessionId": "s"}}
    texts = {
        "b": [line(event="1"), "", "{cut", line(customer=None), line(name="other"), line(event="2", name=stop, **same)],
        "a": [line(event="1"), line(event="1"), line(event="3", name=view, **same), line(event="4", name=stop)],
    }
    rows = [(p, n, t) for p, lines in texts.items() for n, t in enumerate(lines, 1)]
    files = spark.createDataFrame([("a",), ("b",), ("empty",)], "path string")
    found = trace_line_losses(spark.createDataFrame(rows, "path string, line_no long, log_text string"), files).collect()
    assert sorted(map(tuple, found)) == [("a", 4, 0, 0, 0, 1, 0, 3), ("b", 6, 2, 1, 1, 1, 1, 0), ("empty", 0, 0, 0, 0, 0, 0, 0)]


def test_accounts_add_up_over_the_tables(spark, odd):
    total = Counter()
    for row in catalog.trace_line_losses(spark, odd).collect():
        total.update(row.asDict() | {"path": 0})
    assert total["structured"] == catalog.screen_events_structured(spark, odd).count()
    assert total["lines"] == catalog.app_lines(spark, odd).count()
    assert total["repeated"] + total["absorbed"] + total["structured"] == catalog.filter_tracked_events(spark, odd).count()

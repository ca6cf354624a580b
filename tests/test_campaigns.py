"""Attribution of clicks and retention of customers: hand-written cases, and a plain version of both."""

import datetime as dt
import random
from collections import defaultdict

from logrefinery.operators.campaigns import push_confirm_attribution, weekly_customer_retention

EVENTS = "customerid string, eventid string, eventdisplayname string, atr_componentid string, message_str string, clientcreationdate timestamp_ntz"
START, DAY = dt.datetime(2025, 5, 5, 12), dt.timedelta(hours=24)


def _tap(customer, event, message, at):
    return (customer, event, "pushNotificationTapped", None, message, at)


def _click(customer, at, component="btn_confirm", event="click"):
    return (customer, event, "buttonClick", component, None, at)


def _attributed(spark, rows):
    found = push_confirm_attribution(spark.createDataFrame(rows, EVENTS)).collect()
    assert len({r.message_str for r in found}) == len(found)
    return {r.message_str: (r.taps, r.confirmations, r.customers) for r in found}


def test_clicks_are_credited_to_the_latest_tap_of_a_day(spark):
    ms = dt.timedelta(milliseconds=1)
    rows = [
        _tap("a", "1", "edge", START), _click("a", START + DAY), _click("a", START + DAY + ms), _click("a", START - ms),
        _tap("b", "2", "old", START), _tap("b", "3", "new", START + ms), _click("b", START + ms), _click("b", START + 2 * ms, "btn_other"),
        _tap("c", None, "nameless", START), _tap("c", "9", "later id", START), _tap("c", "10", "least id", START), _click("c", START),
        _tap("d", "4", None, START), _click("d", START), _click("d", START + ms), _click("e", START),
        _tap(" ", "5", "blank", START), _tap(None, "6", "blank", START), _tap("a", "7", "timeless", None), _click(None, START),
    ]
    assert _attributed(spark, rows) == {
        "edge": (1, 1, 1), "old": (1, 0, 0), "new": (1, 1, 1), "nameless": (1, 0, 0), "later id": (1, 0, 0), "least id": (1, 1, 1), None: (1, 2, 1),
    }
    assert _attributed(spark, []) == {}


def test_attribution_equals_a_plain_search(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1500):  # one customer has most events
        customer, at = rng.choice(["busy"] * 8 + ["x", "y"]), START + dt.timedelta(hours=rng.randrange(900))
        rows.append(_tap(customer, f"t{i}", f"m{i % 9}", at) if rng.random() < 0.1 else _click(customer, at, event=f"c{i}"))
    taps, credits = defaultdict(int), defaultdict(list)
    for customer, _, name, _, message, at in rows:
        if name == "pushNotificationTapped":
            taps[message] += 1
            continue
        near = [r for r in rows if r[2] == "pushNotificationTapped" and r[0] == customer and at - DAY <= r[5] <= at]
        if near:
            latest = max(r[5] for r in near)
            credits[min((r[1], r[4]) for r in near if r[5] == latest)[1]].append(customer)
    assert _attributed(spark, rows) == {m: (n, len(credits[m]), len(set(credits[m]))) for m, n in taps.items()}


def test_retention_by_starting_week(spark):
    rows = [
        ("a", "2025-05-05"), ("a", "2025-05-11"), ("a", "2025-05-12"), ("a", "2025-05-26"), ("b", "2025-05-11"), ("b", "2025-05-12"),
        ("c", "2025-05-18"), ("c", "2025-02-30"), ("d", "2025-5-5"), ("d", None), ("d", ""), (" ", "2025-05-05"), (None, "2025-05-05"),
    ]
    found = weekly_customer_retention(spark.createDataFrame(rows, "customerid string, tarih string")).collect()
    first, second = dt.date(2025, 5, 5), dt.date(2025, 5, 12)
    assert sorted(map(tuple, found)) == [(first, 0, 2, 2, 1.0), (first, 1, 2, 2, 1.0), (first, 3, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]

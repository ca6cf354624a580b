"""Hard negatives against a scan of all pairs."""

import math

import numpy as np

from logrefinery.llm import hard_negatives
from logrefinery.llm.hard_negatives import SortedComponents, mine_hard_negatives

VECTORS = "vec_id bigint, embedding array<double>, label int, score string"


def _plain(rows, anchors, positives=5, negatives=10):
    coded = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows}
    out = set()
    for a in anchors:
        label, anchor = coded[a]
        scores = [(-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in coded.items() if i != a]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(s, i) for s, i, other in scores if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out |= {(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(fits[:negatives], 1)}
    return out


def _rows(rng, n, size=12):
    centres = rng.standard_normal((4, size))
    rows = []
    for i in range(n):
        label = int(rng.integers(0, 4))
        vector = 0.1 * (centres[label] + centres[i % 4] + 0.7 * rng.standard_normal(size))
        rows.append((i, [float(x) for x in vector], label, "other"))
    for i in range(40, n, 9):  # copies, so that many scores tie
        rows[i] = (i, rows[7][1], rows[i][2], "other")
    return rows


def test_mined_rows_equal_a_scan_of_all_pairs(spark, monkeypatch):
    rows = _rows(np.random.default_rng(2), 900)
    odd = [
        (2000, None, 1, ""), (2001, rows[0][1], None, ""), (2002, [float("nan")] * 12, 1, ""), (2003, [None] * 12, 1, ""),
        (2004, [float("inf")] + [0.0] * 11, 1, ""), (2005, [9.0], 1, ""), (2006, [], 1, ""), (None, rows[0][1], 1, ""),
    ]
    frame = spark.createDataFrame(rows + odd + rows[:3], VECTORS)
    expected = _plain(rows, range(0, 900, 50))
    assert len(expected) > 300
    assert {tuple(r) for r in mine_hard_negatives(frame, "vec_id % 50 = 0").collect()} == expected
    monkeypatch.setattr(hard_negatives, "TILE_COMPONENTS", 1)  # tiles of 256 rows
    assert {tuple(r) for r in mine_hard_negatives(frame, "vec_id % 50 = 0").collect()} == expected


def test_few_or_no_rows(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.5, 0.0], 2, ""), (3, [0.95, 0.0], 2, ""), (4, [-1.0, 0.0], 1, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), "vec_id = 0").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), "vec_id = 0").collect() == []
    assert mine_hard_negatives(spark.createDataFrame(rows[:1], VECTORS), "vec_id = 0").collect() == []


def test_reading_stops_early_where_one_row_stands_out():
    codes = np.ones((4000, 8), np.int64)
    codes[1234] = 100
    lists = SortedComponents(codes)
    reads = []
    lists.order = type("Counted", (), {"__getitem__": lambda self, at, order=lists.order: reads.append(at[0].shape[0]) or order[at]})()
    found = lists.best(np.full(8, 3), np.ones(4000, bool), [(-(10**9), 10**9)], 1)
    assert found == [[(1234, 2400)]]
    assert sum(reads) == hard_negatives.FIRST_ROUND

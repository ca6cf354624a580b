"""Hard negatives for contrastive training, by the threshold algorithm over sorted components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrefinery.llm.common import stored

# Components in one tile of vectors; a tile's lists and values take 24 bytes for each.
TILE_COMPONENTS = 1 << 20
# Places read from each sorted list in the first round; every round reads twice as many.
FIRST_ROUND = 32

_FOUND = {"anchor_id": "bigint", "positive_id": "bigint", "positive_score": "bigint", "id": "bigint", "score": "bigint"}


class SortedComponents:
    """Integer vectors with one list of their rows per component, ordered by value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.values = np.take_along_axis(codes, self.order, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window the ``k`` allowed rows of largest score within it, as ``row, score``; ties to the smaller row.

        Each list is read from the end where the anchor's sign makes products
        large, and every row met gets its whole score.  No unread row can score
        more than the sum over the last places read.  Reading stops once that
        sum is below the ``k``-th score of every window, or below its lower end,
        or once every row has been met.
        """
        n, column = len(self.codes), np.arange(len(anchor))
        met, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        read, step = 0, FIRST_ROUND
        while True:
            until = min(n, read + step)
            places = np.arange(read, until)[:, None]
            listed = np.zeros(n, bool)
            listed[self.order[np.where(anchor > 0, n - 1 - places, places), column]] = True
            new = np.flatnonzero(listed & ~met)
            met[new] = True
            scores[new] = self.codes[new] @ anchor
            read, step = until, step * 2
            most = (self.values[np.where(anchor > 0, n - read, read - 1), column] * anchor).sum()
            rows = np.flatnonzero(met & allowed)
            inside = [rows[(scores[rows] >= low) & (scores[rows] <= high)] for low, high in windows]
            least = [
                np.partition(scores[found], len(found) - k)[len(found) - k] if len(found) >= k else low
                for found, (low, _) in zip(inside, windows)
            ]
            if met.all() or all(most < score for score in least):
                break
        out = []
        for found, score in zip(inside, least):
            found = found[scores[found] >= score]
            found = found[np.argsort(-scores[found], kind="stable")[:k]]
            out.append(list(zip(found.tolist(), scores[found].tolist())))
        return out


def _search(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, size: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, positive_score, id, score, rank``: the ``k`` best rows within each window of each anchor.

    Anchors and rows are dealt by a hash of their id into tiles of bounded
    size; each pair of tiles meets in one task, and its best rows are ranked.
    """
    tile = max(256, TILE_COMPONENTS // max(1, size))
    down, across = max(1, -(-n_anchors // tile)), max(1, -(-n_rows // tile))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    deal = lambda n, name: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    keys = ["dim", "down", "across"]
    left = anchors.select("*", F.size("codes").alias("dim"), deal(down, "down"), every(across, "across"))
    renewed = [F.col(c).alias(c) for c in rows.columns]  # tells them from the anchors, which are also rows
    right = rows.select(*renewed, F.size("codes").alias("dim"), every(down, "down"), deal(across, "across"))

    def codes(table: pa.Table) -> np.ndarray:
        return table.column("codes").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def pair(a: pa.Table, r: pa.Table) -> pa.Table:
        out = []
        if a.num_rows and r.num_rows:
            r = r.sort_by("id")
            ids, lists = r.column("id").to_numpy(), SortedComponents(codes(r))
            labels = r.column("label").to_numpy()
            for anchor, id_, label, windows in zip(codes(a), *(a.column(c).to_pylist() for c in ("id", "label", "windows"))):
                allowed = ((labels == label) == same_label) & (ids != id_)
                best = lists.best(anchor, allowed, [(w["low"], w["high"]) for w in windows], k)
                for w, found in zip(windows, best):
                    out += [(id_, w["positive_id"], w["positive_score"], int(ids[row]), score) for row, score in found]
        columns = zip(*out) if out else [()] * len(_FOUND)
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(_FOUND, columns)})

    schema = ", ".join(f"{name} {kind}" for name, kind in _FOUND.items())
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(pair, schema)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for contrastive training.

    A component ``x`` counts as ``floor(scale * x)``, and a score is the whole
    inner product of two such vectors.  Anchors are the rows that meet the SQL
    condition ``is_anchor``.  An anchor's positives are its best other rows of
    the same label.  The negatives of a positive are the best rows of other
    labels with a score between ``percent`` of the positive's score: close
    enough to be hard, but not so close that they may be unlabelled positives.
    Larger scores come first, ties by smaller id; where fewer rows qualify, all
    are returned, and a positive without any has no row.

    Rows with a null key, label or vector, or with a null or non-finite
    component, take no part.  Only vectors of equal length meet.  A key that
    occurs again counts once, with its least label and vector.  Other columns
    are ignored.  Labels are whole numbers; scores must fit 64 bits.
    """
    whole = lambda x: F.floor(x.cast("double") * scale).cast("long")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & fine & (F.size(vector) > 0))
    row = F.struct(
        F.col(label).cast("long").alias("label"), F.transform(vector, whole).alias("codes"),
        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor"),
    )
    once = usable.select(F.col(key).cast("long").alias("id"), row.alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    rows = stored(once.select("id", "row.*"), "integer-vectors")
    n_rows, n_anchors, size = rows.agg(F.count("id"), F.count_if("is_anchor"), F.max(F.size("codes"))).first()
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    all_scores = "array(named_struct('positive_id', 0L, 'positive_score', 0L, 'low', -9223372036854775807L, 'high', 9223372036854775807L))"
    near = _search(anchors.withColumn("windows", F.expr(all_scores)), rows, n_anchors, n_rows, size or 0, positives, True)
    # Whole numbers n with low * p <= 100 * n <= high * p.
    low, high = (F.expr(e) for e in (f"-floor(-score * {percent[0]} / 100BD)", f"floor(score * {percent[1]} / 100BD)"))
    window = F.struct(
        F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        low.cast("long").alias("low"), high.cast("long").alias("high"),
    )
    windows = near.select(F.col("anchor_id").alias("id"), window.alias("w")).where("w.low <= w.high")
    windows = windows.groupBy("id").agg(F.collect_list("w").alias("windows"))
    found = _search(anchors.join(windows, "id"), rows, n_anchors, n_rows, size or 0, negatives, False)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )

"""Removal of long byte strings that occur more than once, by depth-limited radix passes.

All strings of ``depth`` bytes would be ordered by passes over ever longer
parts of them, as in a radix sort that starts with the most significant digit:
strings that are alone with their part leave at once, and what is still equal
at full depth is exactly what repeats.  Two things keep the passes small.

* The text itself marks the places to compare.  Of the parts of ``CORE``
  bytes in a string, the one with the smallest hash is its *anchor*; equal
  strings have equal anchors at equal distances.
* One node stands for all strings whose anchor it is and whose distances lie in
  a block.  What these strings have in common is the node's *inner* text, all
  they cover is its *outer* text.  If the outer text occurs again, all of them
  repeat; if the inner text does not, none does.  Only nodes in between, at the
  edges of repeated passages, go into the next pass with narrower blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrefinery.llm.common import map_texts, stored

# Distances covered by one node in each pass; the last pass looks at single strings.
BLOCKS = (256, 16, 1)
_CHUNK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    out = []
    for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class _Hashes:
    """Hashes of any part of a stretch of bytes in constant time each."""

    def __init__(self, data: np.ndarray, first: int, size: int):
        powers, self._inverse = _powers(size)
        self._first = first
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        start, end = start - self._first, end - self._first
        x = (self._sums[end] - self._sums[start]) * self._inverse[start]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29)) ^ (end - start).astype(np.uint64)


def _stretches(data: np.ndarray, depth: int) -> Iterator[tuple[int, int, _Hashes]]:
    """Bounds of consecutive stretches of a text, with hashes that reach ``depth`` and a block beyond both."""
    margin = depth + 2 * BLOCKS[0]
    for low in range(0, len(data), _CHUNK):
        first = max(0, low - margin)
        yield low, min(low + _CHUNK, len(data)), _Hashes(data[first : low + _CHUNK + margin], first, _CHUNK + 2 * margin)


def anchors(data: np.ndarray, depth: int) -> np.ndarray:
    """Rows of anchor position and its smallest and largest distance from the start of a string of ``depth`` bytes."""
    block, core, found = BLOCKS[0], depth - BLOCKS[0] + 1, []
    for low, high, hashes in _stretches(data, depth):
        count = min(high, len(data) - depth + 1) - low
        if count <= 0:
            break
        at = np.arange(low, low + count + block - 1)
        # The lower bits hold the position: of equal hashes the leftmost counts.
        marks = (hashes(at, at + core) & ~np.uint64(0xFFFFFF)) | (at - low).astype(np.uint64)
        tail = np.full(-len(marks) % block, np.uint64(2**64 - 1))
        rows = np.concatenate((marks, tail)).reshape(-1, block)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        best = np.minimum(behind[:count], ahead[block - 1 : block - 1 + count])
        anchor = (best & np.uint64(0xFFFFFF)).astype(np.int64)
        edge = np.flatnonzero(np.diff(anchor)) + 1
        starts, ends = np.concatenate(([0], edge)), np.concatenate((edge, [count])) - 1
        found.append(np.stack((anchor[starts] + low, anchor[starts] - ends, anchor[starts] - starts), 1))
    if not found:
        return np.empty((0, 3), np.int64)
    rows = np.concatenate(found)
    # An anchor that serves strings of two stretches is one anchor.
    again = np.flatnonzero(np.diff(rows[:, 0]) == 0)
    rows[again + 1, 2] = rows[again, 2]
    return np.delete(rows, again, 0)


def _node_hashes(hashes: _Hashes, n: int, depth: int, at: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner and outer hash of the nodes for distances ``near`` to ``far``; a text's ends count as part of outer texts."""
    low, high = np.maximum(at - far, 0), np.minimum(at - near + depth, n)
    outer = hashes(low, high)
    cut = (low - (at - far)) * 4096 + (at - near + depth - high)
    inner = hashes(np.clip(at - near, 0, n), np.clip(at - far + depth, 0, n))
    return inner.view(np.int64), (outer ^ (cut.astype(np.uint64) * np.uint64(_MULTIPLIER))).view(np.int64)


_NODE = "at:bigint,lo:int,hi:int,inner:bigint,outer:bigint,known:boolean"


def _struct_lists(columns: dict, counts: list[int]) -> pa.Array:
    """One list of structs per text from flat columns."""
    names = [f.split(":")[0] for f in _NODE.split(",")]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
    flat = [np.concatenate(columns[n]) if columns[n] else np.empty(0) for n in names]
    fields = [pa.array(v.astype(t.to_pandas_dtype()), t) for v, t in zip(flat, types)]
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, names))


def _first_nodes(texts: list, depth: int) -> dict:
    """Size, digest and first nodes of every text."""
    columns: dict[str, list] = {n: [] for n in ("at", "lo", "hi", "inner", "outer", "known")}
    sizes, digests, counts = [], [], []
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        sizes.append(len(raw))
        digests.append(hashlib.sha256(raw).hexdigest())
        data = np.frombuffer(raw, np.uint8)
        found = anchors(data, depth) if len(raw) >= depth else np.empty((0, 3), np.int64)
        counts.append(len(found))
        for low, high, hashes in _stretches(data, depth) if len(found) else ():
            at, lo, hi = found[(found[:, 0] >= low) & (found[:, 0] < high)].T
            inner, outer = _node_hashes(hashes, len(data), depth, at, np.zeros_like(at), np.full_like(at, BLOCKS[0] - 1))
            for name, values in zip(columns, (at, lo, hi, inner, outer, np.zeros(len(at), bool))):
                columns[name].append(values)
    return {"n_bytes": sizes, "sha256": digests, "nodes": _struct_lists(columns, counts)}


def _next_nodes(texts: list, opened: list, depth: int, block: int) -> dict:
    """Nodes for blocks of ``block`` distances below the ``opened`` nodes of every text."""
    columns: dict[str, list] = {n: [] for n in ("at", "lo", "hi", "inner", "outer", "known")}
    counts = []
    for text, nodes in zip(texts, opened):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        table = np.array([(n["at"], n["lo"], n["hi"], n["known"]) for n in nodes], np.int64)
        total = 0
        for low, high, hashes in _stretches(data, depth):
            at, lo, hi, known = table[(table[:, 0] >= low) & (table[:, 0] < high)].T
            if not len(at):
                continue
            first, last = lo // block, hi // block
            repeats = last - first + 1
            at, lo, hi, known = (np.repeat(x, repeats) for x in (at, lo, hi, known))
            step = np.arange(len(at)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat(first, repeats)
            near, far = step * block, step * block + block - 1
            inner, outer = _node_hashes(hashes, len(data), depth, at, near, far)
            for name, values in zip(columns, (at, np.maximum(lo, near), np.minimum(hi, far), inner, outer, known.astype(bool))):
                columns[name].append(values)
            total += len(at)
        counts.append(total)
    return {"nodes": _struct_lists(columns, counts)}


def _sorted_out(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes whose strings all repeat, and those to look at more closely.

    Of nodes with equal outer text, one goes on as a known witness for others
    with the same inner text.
    """
    weight = F.sum(F.when(F.col("known"), 2).otherwise(1)).alias("n")
    # Inner texts that occur once leave first.  Each table is stored before the
    # join that uses it, so that a text with very many places can be split there.
    again = stored(nodes.groupBy("inner").agg(weight).where("n > 1").select("inner"), "inner-texts")
    nodes = stored(nodes.join(again, "inner", "left_semi"), "shared-nodes")
    same = nodes.groupBy("inner", "outer").agg(weight, F.min(F.struct("doc", "at", "lo", "hi")).alias("one"))
    same = stored(same, "outer-texts")
    repeated = same.where("n > 1").select("inner", "outer")
    settled = nodes.where(~F.col("known")).join(repeated, ["inner", "outer"], "left_semi").select("doc", "at", "lo", "hi")
    mixed = same.groupBy("inner").agg(F.count("*").alias("texts"), F.min("n").alias("least")).where("texts > 1 AND least = 1")
    mixed = stored(mixed.select("inner"), "mixed-texts")
    opened = same.join(mixed, "inner", "left_semi").select("one.*", (F.col("n") > 1).alias("known"))
    return settled, opened


def _without(raw: bytes, runs: list, depth: int) -> tuple[bytes, int]:
    """What is left of a text without the strings that start in ``runs``, and how many stretches went."""
    turns = np.zeros(len(raw) + 1, np.int64)
    starts = np.array([(r["at"] - r["hi"], r["at"] - r["lo"]) for r in runs], np.int64)
    np.add.at(turns, starts[:, 0], 1)
    np.add.at(turns, starts[:, 1] + depth, -1)
    gone = np.cumsum(turns[:-1]) > 0
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(np.count_nonzero(np.diff(np.concatenate(([False], gone)).astype(np.int8)) == 1))


def remove_repeated_strings(docs: DataFrame, depth: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every document.

    Every byte covered by a string of ``depth`` bytes (UTF-8) that also starts
    anywhere else, in the same document or another, is removed; no copy stays.
    ``kept`` holds the remaining bytes, or null where nothing was removed.
    Strings never cross documents.  Null texts count as empty; repeated rows
    are documents of their own and so remove each other; other columns are
    ignored.  ``depth`` must exceed 256.
    """
    if depth <= BLOCKS[0]:
        raise ValueError(f"depth must exceed {BLOCKS[0]}")
    named = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("doc"), F.col(text).alias("text"))
    added = f"n_bytes bigint, sha256 string, nodes array<struct<{_NODE}>>"
    first = stored(map_texts(named, added, lambda: lambda texts: _first_nodes(texts, depth)), "first-strings")
    nodes = first.select("doc", F.inline("nodes"))
    settled, opened = _sorted_out(nodes)
    found, opened = [stored(settled, "repeated-strings")], stored(opened, "open-strings")
    # Only texts with a part that occurs again are needed from here on.
    touched = found[0].select("doc").union(opened.select("doc")).distinct()
    texts = stored(named.join(touched, "doc", "left_semi"), "touched-texts")
    for block in BLOCKS[1:]:
        lists = opened.groupBy("doc").agg(F.collect_list(F.struct("at", "lo", "hi", "known")).alias("opened"))
        nodes = stored(_below(texts.join(lists, "doc"), depth, block), "next-strings")
        settled, opened = _sorted_out(nodes)
        found.append(settled)
        opened = stored(opened, "open-strings") if block > 1 else opened
    runs = found[0]
    for more in found[1:]:
        runs = runs.union(more)
    runs = runs.groupBy("doc").agg(F.collect_set(F.struct("at", "lo", "hi")).alias("runs"))
    cut = _cut(texts.join(runs, "doc"), depth).dropDuplicates(["doc"])
    return first.drop("nodes").join(cut, "doc", "left").select(
        F.col("doc.key").alias(key), "n_bytes", (F.col("n_bytes") - F.coalesce(F.length("kept"), "n_bytes")).cast("bigint").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("bigint")).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept",
    )


def _below(texts: DataFrame, depth: int, block: int) -> DataFrame:
    """Nodes of the next pass, one row each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                made = _next_nodes(part.column("text").to_pylist(), part.column("opened").to_pylist(), depth, block)
                yield pa.RecordBatch.from_arrays([part.column("doc"), made["nodes"]], names=["doc", "nodes"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(work, f"doc {kind}, nodes array<struct<{_NODE}>>").select("doc", F.inline("nodes"))


def _cut(texts: DataFrame, depth: int) -> DataFrame:
    """What is left of every text, with its digest and the number of removed stretches."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                pairs = zip(part.column("text").to_pylist(), part.column("runs").to_pylist())
                left = [_without(t.encode("utf-8", "surrogatepass"), runs, depth) for t, runs in pairs]
                kept, spans = [x[0] for x in left], [x[1] for x in left]
                digests = [hashlib.sha256(k).hexdigest() for k in kept]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(kept, pa.binary()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                    names=["doc", "kept", "n_spans", "kept_sha256"],
                )

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(work, f"doc {kind}, kept binary, n_spans bigint, kept_sha256 string")

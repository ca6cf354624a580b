"""Near-duplicate documents by 64-bit SimHash and a byte-position inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrefinery.llm.common import map_texts, stored
from logrefinery.llm.components import connected_components

# For every byte value, its eight bits from the lowest up.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
# Shingles hashed at once within one text.
_BLOCK = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    A-Z are lower-cased; words are runs of anything but ASCII white space.  A
    text of fewer words is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        pairs = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], 42) for s, e in pairs], np.uint64).view(np.uint8).reshape(-1, 8)
        for place in range(8):
            ones[8 * place : 8 * place + 8] += np.bincount(hashes[:, place], minlength=256) @ _BITS
    value = sum(1 << bit for bit in np.flatnonzero(2 * ones > len(starts)).tolist())
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint`` of every row; other columns are ignored."""

    def start():
        return lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    return map_texts(docs.select(key, text), "fingerprint bigint", start, text)


def _tree(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``max_bits`` differing bits that connect ``members`` as all such links would."""
    parent = list(range(len(members)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    kept = []
    for i in range(len(members) - 1):
        for j in (np.flatnonzero(np.bitwise_count(members[i + 1 :] ^ members[i]) <= max_bits) + i + 1).tolist():
            if (a := root(i)) != (b := root(j)):
                parent[b] = a
                kept.append((i, j))
        if len(kept) == len(members) - 1:
            break
    return kept


def similar_fingerprints(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a, b``: links between distinct 64-bit ``values`` that differ in at most ``max_bits`` bits.

    Two such values agree in at least ``8 - max_bits`` of their eight bytes.
    The index therefore lists every value under each choice of that many
    (position, byte) pairs: values that meet in a list have already reached
    the guaranteed number of matches, and nothing below it is ever paired.  A
    list's members differ in the other ``max_bits`` bytes only, so two free
    bytes bound it at 65,536 values however large or uniform the corpus is.
    Distances are then verified, and of each list only the links that connect
    its members are returned, never all pairs.
    """
    masks = [sum(255 << 8 * p for p in places) for places in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    listed = values.toDF("value").select(
        F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in signed])).alias("places", "bytes"), "value"
    )
    parts = listed.repartition("places", "bytes").sortWithinPartitions("places", "bytes", "value")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in _and_last(batches):
            if batch is not None:
                new = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)]
                held = [np.concatenate(x) for x in zip(held, new)]
            places, found, value = held
            edge = np.flatnonzero((np.diff(places) != 0) | (np.diff(found) != 0)) + 1
            bounds = np.concatenate(([0], edge, [len(value)] if batch is None else []))
            sizes = np.diff(bounds)
            links = []
            for g in np.flatnonzero(sizes > 1).tolist():
                members = value[int(bounds[g]) : int(bounds[g + 1])]
                links += [(members[i], members[j]) for i, j in _tree(members.view(np.uint64), max_bits)]
            held = [x[int(bounds[-1]) :] for x in held]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return parts.mapInArrow(verify, "a bigint, b bigint")


def _and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, fingerprint, component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest key reachable over any number of
    links, the row's own included.  Copies share a fingerprint and enter the
    index once.  Null and empty texts have fingerprint 0 and are linked like
    any other; repeated rows come back as often as they are given; an empty
    table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(similar_fingerprints(firsts.select("fingerprint"), max_bits)).withColumnRenamed(
        "node", "fingerprint"
    )
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")

"""Packing tokenised documents into fixed-length training sequences.

Only the number of pieces of each length matters for a packing, so the plan is
made from a histogram with at most ``capacity`` entries, whatever the corpus
size.  Pieces then take their places by rank within their length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logrefinery.llm.chunks import ChunkMemory, parts, text_bytes
from logrefinery.llm.common import map_texts, stored

# Bytes at which a chunk may start.  No token of a byte-level BPE with the usual
# split pattern spans a change from anything to white space, or from an ASCII
# letter or digit to an ASCII mark, so chunks can be encoded one by one.
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b"\t\n\v\f\r "))
_WORDLY = np.isin(_BYTES, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_WORDLY
# First two of three UTF-8 bytes of all white space beyond U+00FF, and of some other characters.
_WIDE_SPACE = [0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380]
# Chunks that a worker remembers.
_CACHE = 1_200_000


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text, whether a chunk may start there whatever stands around it."""
    starts = np.zeros(len(data), bool)
    before, here = data[:-1], data[1:]
    starts[1:] = (_SPACE[here] & ~_SPACE[before]) | (_MARK[here] & _WORDLY[before])
    # White space outside ASCII belongs to the white space after it.
    unsure = np.flatnonzero(starts[1:] & (before >= 0x80)) + 1
    back = [data[np.maximum(unsure - k, 0)].astype(int) for k in (3, 2)]
    starts[unsure[(back[1] == 0xC2) | np.isin(back[0] << 8 | back[1], _WIDE_SPACE)]] = False
    return starts


class ChunkEncoder:
    """Token ids of whole texts, with a memory of known chunks."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        # A token of a byte-level vocabulary has one character for each byte that it stands for.
        self._n_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._n_bytes[i] = len(token)
        self._memory = ChunkMemory(self._learn, _CACHE)

    def _learn(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Chunks that start with white space and end without stay apart one after another, so one call does for them.
        joins = [c[0] in b"\t\n\v\f\r " and 32 < c[-1] < 127 and not self._has_special(c) for c in chunks]
        joined = [c for c, together in zip(chunks, joins) if together]
        alone = [c.decode() for c, together in zip(chunks, joins) if not together]
        first, *others = [e.ids for e in self._tokenizer.encode_batch_fast([b"".join(joined).decode(), *alone], add_special_tokens=False)]
        read = np.cumsum(self._n_bytes[first])
        cuts = (np.searchsorted(read, np.cumsum([len(c) for c in joined])) + 1).tolist()
        each = {True: iter([first[a:b] for a, b in zip([0, *cuts], cuts)]), False: iter(others)}
        found = [next(each[together]) for together in joins]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found])

    def _has_special(self, chunk: bytes) -> bool:
        return any(s in chunk for s in self._special)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after another, and where those of each text end; null counts as empty."""
        texts = pc.fill_null(texts, "")
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.match_substring(texts, token.decode()).to_numpy(zero_copy_only=False)
        data, bounds = text_bytes(texts)
        starts = chunk_starts(np.frombuffer(data, np.uint8))
        for row in np.flatnonzero(special):  # special tokens may hold any character, so such a text is one chunk
            starts[bounds[row] : bounds[row + 1]] = False
        return self._memory.encode(data, starts, bounds)


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of a file, kept with its memory of chunks for later tasks of the same worker."""
    return ChunkEncoder(tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, piece, start, length, ids_crc32``: each document's ids and ``end_id``, cut where longer than ``capacity``.

    Pieces have ``capacity`` ids; the first takes what is left over.  A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def start():
        encode = chunk_encoder(tokenizer_file)

        def compute(texts: pa.Array) -> dict:
            out = []
            for some in parts(texts):
                ids, ends = encode(some)
                ids = memoryview(ids.astype("<u4", copy=False)).cast("B")
                for low, high in zip([0, *ends.tolist()], ends.tolist()):
                    n = high - low + 1
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    sums = [zlib.crc32(ids[4 * (low + a) : 4 * min(low + b, high)]) for a, b in zip(cuts, cuts[1:])]
                    sums[-1] = zlib.crc32(end, sums[-1])
                    out.append(
                        [{"piece": i, "start": a, "length": b - a, "ids_crc32": crc}
                         for i, (a, b, crc) in enumerate(zip(cuts, cuts[1:], sums))]
                    )
            return {"pieces": out}

        return compute

    pieces = "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
    return map_texts(docs.select(key, text), pieces, start, text, as_list=False).select(key, F.inline("pieces"))


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The multiset of sizes within ``capacity`` with the largest worth, by dynamic programming."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    layers = []
    while True:
        reach = np.full((len(sizes), capacity + 1), -np.inf)
        for i, s in enumerate(sizes):
            reach[i, s:] = best[: capacity + 1 - s] + worth[i]
        pick = reach.argmax(0)
        value = reach[pick, np.arange(capacity + 1)]
        better = value > best + 1e-12
        if not better.any():
            break
        layers.append(np.where(better, pick, -1))
        best = np.where(better, value, best)
    pattern, room = np.zeros(len(sizes), int), capacity
    for layer in reversed(layers):
        if layer[room] >= 0:
            pattern[layer[room]] += 1
            room -= sizes[layer[room]]
    return pattern, best[capacity]


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 3000) -> list[tuple[np.ndarray, int]]:
    """How often to fill a sequence with which multiset of sizes: a linear programme solved by column generation.

    Returns rounded-down counts; what they leave over is packed by best fit.
    """
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    amount = np.linalg.solve(basis, demand.astype(float))
    for _ in range(rounds):
        worth = np.linalg.solve(basis.T, np.ones(k))
        pattern, value = _best_pattern(sizes, worth, capacity)
        if value <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, pattern.astype(float))
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        amount = np.maximum(amount - ratio[out] * step, 0)
        amount[out] = ratio[out]
    return [(basis[:, j].astype(int), int(amount[j] + 1e-9)) for j in range(k)]


def plan_sequences(histogram: dict[int, int], capacity: int = 2048, groups: int = 96, small: int = 256) -> list[tuple[tuple[int, ...], int]]:
    """``(piece lengths, sequences filled so)`` for a histogram of piece lengths, by linear grouping.

    Lengths above ``small`` are dealt, in order of size, to groups of equal
    numbers of pieces and rounded up to the largest of their group.  The best
    mix of these few sizes is computed, the actual lengths are put back in
    their places, and everything else is then added by best fit, longest first.
    """
    full = histogram.get(capacity, 0)
    left = Counter({s: n for s, n in histogram.items() if 0 < s < capacity and n > 0})
    plans: list[tuple[tuple[int, ...], int]] = [((capacity,), full)] if full else []
    large = sorted(s for s in left if s > small)
    opened: list[tuple[tuple[int, ...], int]] = []
    if large:
        total, seen, members = sum(left[s] for s in large), 0, defaultdict(list)
        for s in large:
            members[seen * groups // total].append(s)
            seen += left[s]
        tops = np.array([m[-1] for m in members.values()])
        demand = np.array([sum(left[s] for s in m) for m in members.values()])
        # Within a group, the longest pieces are placed first.
        queues = [[[s, left[s]] for s in m] for m in members.values()]
        for pattern, times in configurations(tops, demand, capacity):
            slots = np.repeat(np.arange(len(tops)), pattern)
            while times > 0 and len(slots):
                used, taken = Counter(), []
                for g in slots:
                    # The same length may fill several slots of one sequence.
                    at = next((q for q in reversed(queues[g]) if q[1] > used[q[0]]), None)
                    if at is None:
                        break
                    used[at[0]] += 1
                    taken.append(at[0])
                if len(taken) < len(slots):
                    break
                counts = {q[0]: q for g in set(slots.tolist()) for q in queues[g]}
                repeat = min([times, *(counts[s][1] // n for s, n in used.items())])
                for s, n in used.items():
                    counts[s][1] -= n * repeat
                    left[s] -= n * repeat
                opened.append((tuple(taken), repeat))
                times -= repeat
    return plans + _best_fit(opened, left, capacity)


def _best_fit(opened: list, left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Add the pieces ``left``, longest first, each to the fullest sequence with room; equal sequences move together."""
    room: dict[int, list] = defaultdict(list)
    for pattern, n in opened:
        room[capacity - sum(pattern)].append((pattern, n))
    for size in sorted((s for s in left if left[s] > 0), reverse=True):
        n = left[size]
        while n > 0:
            space = min((r for r in room if r >= size and room[r]), default=None)
            if space is None:
                each = capacity // size
                if n >= each:
                    room[capacity - each * size].append(((size,) * each, n // each))
                if n % each:
                    room[capacity - n % each * size].append(((size,) * (n % each), 1))
                break
            pattern, there = room[space].pop()
            take = min(there, n)
            if there > take:
                room[space].append((pattern, there - take))
            room[space - size].append((pattern + (size,), take))
            n -= take
    return [p for same in room.values() for p in same]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    capacity: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key, piece, start, length, ids_crc32, sequence_id, offset``: every piece with its place in a sequence.

    Sequences hold at most ``capacity`` ids without gaps.  Null and empty texts
    are one ``end_id``; repeated rows are packed as often as they are given; an
    empty table gives no rows.  Other columns are ignored.
    """
    # Ranks are counted within the pieces that one task wrote, then across tasks.
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity, key, text)
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "token-pieces")
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    # Each slot of a plan takes a run of pieces of one length, by their rank.
    # The number of runs depends on the lengths that occur, not on the corpus.
    runs, first_sequence, taken = [], 0, Counter()
    for pattern, times in plan_sequences(histogram, capacity):
        offset = 0
        for length in pattern:
            runs.append((length, taken[length], first_sequence, offset))
            taken[length] += times
            offset += length
        first_sequence += times
    lengths, lows, firsts, offsets = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    starts = (lengths << 44) + lows

    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy(key, "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(counts, ["length", "part"])
    columns = [key, "piece", "start", "length", "ids_crc32"]
    ranked = ranked.select(*columns, (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(starts, (length << 44) + rank, "right") - 1
            sequence = firsts[run] + rank - lows[run]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], pa.array(sequence), pa.array(offsets[run])],
                names=[*columns, "sequence_id", "offset"],
            )

    added = StructType.fromDDL("sequence_id bigint, offset bigint")
    return ranked.mapInArrow(place, StructType([*[ranked.schema[c] for c in columns], *added.fields]))

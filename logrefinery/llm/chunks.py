"""Encoding texts chunk by chunk, each distinct chunk only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are encoded at once.
_AT_ONCE = 8 << 20


def text_bytes(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The UTF-8 bytes of all ``texts``, which hold no null, and the place where each starts, with the end of the last."""
    rows = texts.cast(pa.large_binary())
    _, places, data = rows.buffers()
    bounds = np.frombuffer(places, np.int64)[rows.offset : rows.offset + len(rows) + 1]
    return (data or pa.py_buffer(b"")).slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]


def parts(texts: pa.Array, at_once: int | None = None) -> Iterator[pa.Array]:
    """``texts`` in slices of at most ``at_once`` bytes, or of one text."""
    if len(texts) > 1 and texts.nbytes > (at_once or _AT_ONCE):
        half = len(texts) // 2
        yield from parts(texts[:half], at_once)
        yield from parts(texts[half:], at_once)
    else:
        yield texts


class ChunkMemory:
    """Ids of chunks met before, up to 500 bytes for each; forgotten all at once before there are more than ``limit``.

    ``learn`` gives the ids of new chunks one after another, and how many each has.
    """

    def __init__(self, learn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int):
        self._learn, self._limit = learn, limit
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        # The ids of all chunks, and where those of each chunk end.
        self._ids, self._ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, data: pa.Buffer, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where those of each text end.

        ``bounds`` are the texts' places in ``data``; a chunk starts with each text and where ``starts`` is true.
        """
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        cuts = np.append(np.flatnonzero(starts), len(starts))
        chunks = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [c for c in distinct if c not in self._known]
        if self._known and len(self._known) + len(new) > self._limit:
            self._forget()
            new = distinct
        if new:
            ids, counts = self._learn(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
        slots = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[chunks.indices.to_numpy()]
        first, counts = self._ends[slots], self._ends[slots + 1] - self._ends[slots]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = self._ids[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, bounds[1:])]

"""Encoding and decoding with a SentencePiece model, in one pass with a bounded window."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logrefinery.llm.chunks import ChunkMemory, parts, text_bytes
from logrefinery.llm.common import map_texts

_SPACE = "▁"
# Chunks and pairs of pieces that a worker remembers, and bytes that it works on at once.
# An executor has two workers for each task, one that encodes and one that decodes.
_CHUNKS, _PAIRS, _AT_ONCE = 400_000, 300_000, 2 << 20


class PieceModel:
    """The vocabulary of a SentencePiece BPE model file, with its own encoder and decoder."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [b""] * model.get_piece_size()
        self.byte_ids = [0] * 256
        for i in range(len(self.bytes)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.bytes[i] = piece.replace(_SPACE, " ").encode()
        self.longest = max(map(len, self.ids))
        # One string object per piece, so that remembered pairs share them.
        self._known = {piece: piece for piece in self.ids}
        self._joins: dict[tuple[str, str], bool] = {}
        self._piece_bytes = np.frombuffer(b"".join(self.bytes), np.uint8)
        self._piece_ends = np.concatenate(([0], np.cumsum([len(b) for b in self.bytes])))
        self._apart = self._never_joined()
        self._memory = ChunkMemory(self._learn, _CHUNKS)

    def _never_joined(self) -> np.ndarray:
        """For every two bytes in a row, whether no piece can reach over the place between them.

        That is so between ASCII characters that stand side by side in no piece.
        """
        apart = np.zeros((256, 256), bool)
        apart[:128, :128] = True
        apart[128:, 32] = True
        for piece in self.ids:
            codes = [min(ord(c), 128) for c in piece.replace(_SPACE, " ")]
            for left, right in zip(codes, codes[1:]):
                apart[left if left < 128 else slice(128, None), right if right < 128 else slice(128, None)] = False
        return apart.ravel()

    def _merged(self, text: str) -> list[str]:
        """A short text after all merges: always the best-scoring pair, leftmost first."""
        parts, scores = list(text), self.scores
        while True:
            found = [(-scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, left: str, right: str) -> bool:
        """Whether two pieces stay side by side when their joined text is merged."""
        pair = (left, right)
        if (known := self._joins.get(pair)) is None:
            if len(self._joins) >= _PAIRS:
                self._joins.clear()
            known = self._joins[pair] = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def _ending(self, text: str, last: list[str], end: int) -> str:
        """The one piece that can end at ``end``, given those that can end at each place before it."""
        known, joins = self._known, self._joins
        for size in range(1, min(self.longest, end) + 1):
            piece = known.get(text[end - size : end]) or (text[end - 1] if size == 1 else None)
            if piece:
                left = last[end - size]
                if (follows := joins.get((left, piece))) is None:
                    follows = self._follows(left, piece)
                if follows:
                    return piece
        raise ValueError(f"no piece ends at {end} of {text!r}")

    def pieces(self, chars: Iterable[str]) -> Iterator[str]:
        """Pieces of a stream of characters, each given out as soon as it is certain.

        For every position the pass keeps the one piece that can end there:
        one that follows the piece before it under the model's merges.  Pieces
        are at most ``longest`` characters, so later ones can start only from
        that many last positions.  Once the paths back from all of these meet
        at one boundary, everything before it is given out and forgotten.
        """
        text, last, due = "", [""], 4 * self.longest
        for char in chars:
            text += char
            end = len(text)
            last.append(self._ending(text, last, end))
            if end >= due:
                heads = set(range(end - self.longest + 1, end + 1))
                while len(heads) > 1:
                    top = max(heads)
                    heads.remove(top)
                    heads.add(top - len(last[top]) if top else 0)
                meet = heads.pop()
                if meet > 0:
                    yield from self._path(last, meet)
                    text, last = text[meet:], last[meet:]
                due = len(text) + 2 * self.longest
        yield from self._path(last, len(text))

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        out = []
        while end > 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _learn(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks, read in alphabetical order: what two in a row have in common at their start is read once."""
        texts = [c.decode().replace(" ", _SPACE) for c in chunks]
        found: list[list[int]] = [[]] * len(texts)
        before, last = "", [""]
        for i in sorted(range(len(texts)), key=texts.__getitem__):
            text = texts[i]
            if len(text) > 4 * self.longest:
                pieces = self.pieces(text)
            else:
                same = 0
                for a, b in zip(before, text):
                    if a != b:
                        break
                    same += 1
                del last[same + 1 :]
                for end in range(same + 1, len(text) + 1):
                    last.append(self._ending(text, last, end))
                before, pieces = text, self._path(last, len(text))
            ids: list[int] = []
            for piece in pieces:
                known = self.ids.get(piece)
                ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
            found[i] = ids
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after another, and where those of each text end; null counts as empty.

        They equal those of the model's own library.
        """
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), _SPACE, " ")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        data, bounds = text_bytes(pc.if_else(pc.equal(texts, ""), texts, spaced))
        values = np.frombuffer(data, np.uint8)
        starts = np.zeros(len(values), bool)
        starts[1:] = self._apart[values[:-1].astype(np.uint16) << 8 | values[1:]]
        return self._memory.encode(data, starts, bounds)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts first; a null list gives an empty text."""
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        sizes = self._piece_ends[flat + 1] - self._piece_ends[flat]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        data = self._piece_bytes[np.repeat(self._piece_ends[flat] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.concatenate(([0], np.cumsum(counts)))]
        first = bounds[:-1][np.diff(bounds) > 0]
        spaces = np.zeros(len(data) + 1, np.int64)
        spaces[first + 1] = data[first] == 32
        data, bounds = np.delete(data, np.flatnonzero(spaces) - 1), bounds - np.cumsum(spaces)[bounds]
        made = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        try:
            return made.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # ids that encoding does not give may hold parts of characters
            return pa.array([t.decode("utf-8", "replace") for t in made.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """The model of a file, kept with its memory of words for later tasks of the same worker."""
    return PieceModel(model_file)


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids``: the piece ids of every whole text; null and empty texts have none.  Other columns are ignored."""

    def start():
        model = piece_model(model_file)

        def compute(texts: pa.Array) -> dict:
            made = [model.encode(some) for some in parts(texts, _AT_ONCE)]
            counts = np.concatenate([np.diff(ends, prepend=0) for _, ends in made])
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            return {"ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([ids for ids, _ in made])))}

        return compute

    return map_texts(docs.select(key, text), "ids array<int>", start, text, as_list=False)


def decode_ids(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the column ``ids`` replaced by the ``text`` it stands for; null ids give an empty text."""

    def start():
        model = piece_model(model_file)
        return lambda lists: {text: pa.concat_arrays([model.decode(some) for some in parts(lists, _AT_ONCE)])}

    return map_texts(encoded, f"`{text}` string", start, ids, as_list=False)

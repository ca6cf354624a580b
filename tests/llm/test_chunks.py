"""Texts encoded chunk by chunk get the ids that the tokenizers' own libraries give them."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logrefinery.llm import chunks
from logrefinery.llm.packing import ChunkEncoder
from logrefinery.llm.sentencepieces import PieceModel

PARTS = [
    "a", "B", "the", " ", " ", "  ", "\n", "\t", "\r\n", "é", "ж", "字", "😀", " ", "\u0085", " ", "　", "​", "\x1c", "\x7f",
    ".", ",", "'s", "'", "-", "_", "12", "7", "²", "’", "。", "▁", "<|endoftext|>",
]


def _file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture
def texts(monkeypatch):
    monkeypatch.setattr(chunks, "_AT_ONCE", 4096)  # several parts
    rng = random.Random(5)
    return [None, "", " ", "▁", "x" * 3000, "ab c" * 2000] + ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(5000)]


def _ids(encode, texts):
    for some in chunks.parts(pa.array(texts)):
        ids, ends = encode(some)
        yield from (ids[a:b].tolist() for a, b in zip([0, *ends], ends))


def test_byte_level_ids_equal_the_librarys(texts):
    file = _file("byte_bpe_50k.json")
    expected = Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert list(_ids(ChunkEncoder(file), texts)) == [e.ids for e in expected]


def test_piece_ids_equal_the_librarys_and_give_the_text_back(texts):
    file = _file("piece_bpe_32k.model")
    model = PieceModel(file)
    ids = list(_ids(model.encode, texts))
    assert ids == SentencePieceProcessor(model_file=file).encode([t or "" for t in texts])
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [(t or "").replace("▁", " ") for t in texts]


def test_ids_of_parts_of_characters_are_replaced():
    model = PieceModel(_file("piece_bpe_32k.model"))
    lists = [[model.byte_ids[0xC3]], None, [model.byte_ids[0xA9]], [], [model.byte_ids[0xC3], model.byte_ids[0xA9]]]
    assert model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == ["�", "", "�", "", "é"]


def test_memory_may_forget(texts):
    file = _file("piece_bpe_32k.model")
    model = PieceModel(file)
    model._memory._limit = 50
    assert list(_ids(model.encode, texts)) == list(_ids(PieceModel(file).encode, texts))


def test_memory_of_chunks_stays_within_its_limit():
    memory = chunks.ChunkMemory(lambda new: (np.array([int(c) for c in new]), np.ones(len(new), int)), limit=10)
    for first in (10, 18, 10):
        texts = [str(n) for n in range(first, first + 8)]
        data, bounds = chunks.text_bytes(pa.array(texts))
        ids, _ = memory.encode(data, np.zeros(len(data), bool), bounds)
        assert ids.tolist() == list(range(first, first + 8))
        assert len(memory._known) <= 10

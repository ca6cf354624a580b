"""Licence scan against a plain version that looks at every block and every notice."""

import math
import random
import re

from logrefinery.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, labels string"


def _plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_blocks(text, notices, threshold):
    words, out = _plain_words(text), set()
    for label, notice in notices:
        listed = _plain_words(notice)
        size = 1
        while size < len(listed):
            size *= 2
        for at in range(0, len(words), size):
            common = len(set(words[at : at + 2 * size]) & set(listed))
            if common >= math.ceil(threshold * len(set(listed)) - 1e-9):
                out.add((label, at, min(at + 2 * size, len(words)), round(common / len(set(listed)), 9)))
    return out


def _texts():
    rng = random.Random(11)
    filler = [w.decode() for w in licences.words(" ".join(text for _, text in licences.NOTICES))] + ["naïve", "x1"]
    texts = [" ".join(rng.choices(filler, k=rng.randint(0, 300))) for _ in range(60)]
    for label, notice in licences.NOTICES:  # notices with some words lost, inside other text
        kept = [w for w in notice.split() if rng.random() > 0.12]
        texts.append(" ".join(rng.choices(filler, k=rng.randint(0, 99))) + "\n * " + "\n * ".join(kept) + " end")
    return texts + [
        None, "", " \t", "CC BY", "cc\x00by-nc 4.0, cc by", "Éall rights reserved. ALL RIGHTS  RESERVED all rights",
        "GNU General Public License, version 3", "word " * 30_000 + "Released under the MIT License.",
    ]


def test_blocks_and_phrases_equal_a_plain_scan(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = _plain_words(text)
        places = [
            (at, label)
            for phrase, label in licences.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        row, blocks = found[i], _plain_blocks(text, licences.NOTICES, 0.8)
        assert {(b.label, b.first, b.end, round(b.share, 9)) for b in row.blocks} == blocks
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((p[0] for p in places), default=None)
        assert row.last_word == max((p[0] for p in places), default=None)
        assert row.base_labels == ",".join(sorted({p[1] for p in places}))
        assert row.labels == ",".join(sorted({p[1] for p in places} | {b[0] for b in blocks}))
        assert row.score == (1 if places else max((b.share for b in row.blocks), default=0))
    assert sum(len(r.blocks) for r in found.values()) > 20


def test_notices_are_found_and_other_texts_left_alone(spark):
    texts = [notice for _, notice in licences.NOTICES]
    texts += ["The license was granted to any person with a copy of the software and the permission to use it.", "mit der Zeit"]
    found = licences.find_licences(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)).collect()
    labels = {r.doc_id: r.labels.split(",") for r in found}
    assert all(label in labels[i] for i, (label, _) in enumerate(licences.NOTICES))
    assert labels[len(texts) - 2] == labels[len(texts) - 1] == [""]


def test_no_documents(spark):
    assert licences.find_licences(spark.createDataFrame([], DOCS)).collect() == []


def test_word_counts_cover_all_texts(spark):
    docs = spark.createDataFrame([(i, "License, the license" if i % 3 else None, "") for i in range(90)], DOCS)
    assert licences.word_counts(docs, [b"license", b"the", b"absent"]) == {b"license": 120, b"the": 60, b"absent": 0}

"""Removal of passages that repeat across a corpus, by hashed runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logrefinery.llm.common import map_texts, stored

# Scripts written without spaces: East Asian characters with their punctuation,
# and the letters of Thai, Lao, Tibetan, Burmese and Khmer.
_WIDE = "\u3001-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uffef\U00020000-\U0003ffff"
_NARROW = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"
_UNSPACED = re.compile(f"[{_WIDE}{_NARROW}]")
_WIDE_ONE, _NARROW_ONE = re.compile(f"[{_WIDE}]"), re.compile(f"[{_NARROW}]")
_WORD = re.compile(rf"[^\s{_WIDE}{_NARROW}]+|[{_WIDE}{_NARROW}]")

# A sentence with its closing marks and the white space after them.
_END = ".!?\n\u061f\u06d4\u0964\u0965\u0f0d\u104b\u1362\u17d4\u3002\uff01\uff1f\uff61"
_SENTENCE = re.compile(rf"[^{_END}]*(?:[{_END}]+[\"')\]\u2019\u201d\u300d\u300f\uff09]*\s*|$)")

# Words looked at together when a long sentence is cut; also the most words of a part.
_WINDOW = 16


def _cuts(words: list[str]) -> list[int]:
    """The word with the smallest hash (the last of equals) in each window of words.

    A cut depends on the words around it only, so all copies of a passage are
    cut alike, whatever stands before them.
    """
    hashes = list(map(xxhash.xxh32_intdigest, words))
    out, low, least = [], -1, 0
    for last, value in enumerate(hashes[_WINDOW - 1 :], _WINDOW - 1):
        if low <= last - _WINDOW:
            window = hashes[last - _WINDOW + 1 : last + 1]
            least = min(window)
            window.reverse()
            low = last - window.index(least)
        elif value <= least:
            low, least = last, value
        else:
            continue
        out.append(low)
    return out


def sentences(text: str) -> list[str]:
    """Consecutive parts that join to ``text``: sentences, those of more than 16 words cut at words chosen by hash."""
    parts = []
    unspaced = not text.isascii() and _UNSPACED.search(text)
    for sentence in _SENTENCE.findall(text):
        words = ()
        if len(sentence) > _WINDOW:
            words = _WORD.findall(sentence) if unspaced else sentence.split()
        if len(words) > _WINDOW:
            cuts, at, done = [], 0, 0
            for i in _cuts(words):
                for word in words[done:i]:
                    at = sentence.index(word, at) + len(word)
                done = i
                if i:
                    cuts.append(sentence.index(words[i], at))
            parts += [sentence[a:b] for a, b in zip([0, *cuts], [*cuts, len(sentence)])]
        elif sentence:
            parts.append(sentence)
    return parts


def _tenths(part: str, words: list[str]) -> int:
    """Length in tenths of a word; without spaces, two East Asian characters or five letters count as a word."""
    if part.isascii() or not _UNSPACED.search(part):
        return 10 * len(words)
    wide, narrow = len(_WIDE_ONE.findall(part)), len(_NARROW_ONE.findall(part))
    return 10 * (len(_WORD.findall(part)) - wide - narrow) + 5 * wide + 2 * narrow


def spans(parts: list[str], min_sentences: int, min_words: int) -> list[tuple[int, int, int]]:
    """``start, length, hash`` of the shortest runs with at least so many sentences and words.

    These are the shortest run from each sentence and the shortest up to each
    sentence: every longer run is made up of them.
    """
    words = [p.split() for p in parts]
    plain = [" ".join(w) for w in words]
    sizes = [_tenths(p, w) for p, w in zip(parts, words)]
    filled = [i for i, w in enumerate(words) if w]
    least = 10 * min_words
    out, at, n = [], 0, 0
    for end, last in enumerate(filled, 1):
        n += sizes[last]
        fresh = True
        # The shortest run up to here starts at the last sentence that leaves enough;
        # for the starts before it, this is the first end with enough.
        while n >= least and end - at >= min_sentences:
            n -= sizes[filled[at]]
            at += 1
            out.append((at - 1, end))
            fresh = False
        if fresh and at:
            out.append((at - 1, end))
    made = []
    for at, end in out:
        run = " ".join([plain[i] for i in filled[at:end]])
        made.append((filled[at], filled[end - 1] + 1 - filled[at], xxhash.xxh64_intdigest(run.encode("utf-8", "replace")) - (1 << 63)))
    return made


def remove_repeated_passages(
    docs: DataFrame, min_sentences: int = 2, min_words: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``text`` cut down, and ``n_sentences, n_removed`` added.

    Every run of consecutive sentences with at least ``min_sentences``
    sentences and ``min_words`` words counts, found by the hashes of the
    shortest such runs from and up to each sentence; parts of a long sentence count
    as sentences, and text without spaces is measured in characters.  Where a run occurs more than
    once, in one document or several, its first place stays (smallest key, then
    text, then position) and the sentences of all other places go.  White space
    does not tell runs apart.  Null texts stay null; a text may become empty;
    rows with the same key and text are one place, so they keep the same
    sentences.  Columns named like the added ones are replaced.
    """
    docs = docs.drop("n_sentences", "n_removed")
    named = docs.withColumn("_text_hash", F.xxhash64(text))
    found = named.select(F.col(key).alias("_key"), "_text_hash", F.col(text).alias("text"))

    def start():
        def compute(texts: list) -> dict:
            found = [spans(sentences(t), min_sentences, min_words) if t else [] for t in texts]
            return {"runs": [[{"at": a, "n": n, "run": h} for a, n, h in f] for f in found]}

        return compute

    runs = map_texts(found, "runs array<struct<at:int,n:int,run:bigint>>", start)
    runs = stored(runs.select("_key", "_text_hash", F.inline("runs")), "sentence-runs")
    # Runs that occur once leave first.  Each table of runs is stored before the
    # join that uses it, so that a run with very many places can be split there.
    again = stored(runs.groupBy("run").count().where("count > 1").select("run"), "repeated-runs")
    runs = stored(runs.join(again, "run", "left_semi"), "repeated-places")
    place = F.struct("_key", "_text_hash", "at")
    firsts = stored(runs.groupBy("run").agg(F.min(place).alias("first")), "first-places")
    later = runs.join(firsts, "run").where(place != F.col("first"))
    cuts = later.groupBy("_key", "_text_hash").agg(F.collect_set(F.struct("at", "n")).alias("_cuts"))
    same = F.col(key).eqNullSafe(F.col("_key")) & named["_text_hash"].eqNullSafe(cuts["_text_hash"])
    joined = named.join(cuts, same, "left").select(*docs.columns, "_cuts")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_sentences bigint, n_removed bigint").fields])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = [], [], []
            for t, cuts in zip(batch.column(text).to_pylist(), batch.column("_cuts").to_pylist()):
                parts = sentences(t or "")
                removed = {i for c in cuts or [] for i in range(c["at"], c["at"] + c["n"])}
                texts.append("".join(p for i, p in enumerate(parts) if i not in removed) if removed else t)
                totals.append(len(parts))
                gone.append(len(removed))
            made = {text: texts, "n_sentences": totals, "n_removed": gone}
            columns = [pa.array(made[f.name], arrow.field(f.name).type) if f.name in made else batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(cut, schema)

"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrefinery.llm.common import map_texts

UNDETERMINED = "und"

# ISO 639-1 codes by family; a language not listed here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa si ur",
    "turkic": "az kk ky tr tt ug uz",
    "semitic": "am ar he mt",
    "uralic": "et fi hu",
    "dravidian": "kn ml ta te",
}

# Hashed counts of 1 to 3 letters in a row.
_SIZE = 1 << 12
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def family(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs.split()), lang)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_counts(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of a text's letter sequences, a vector of length 1; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
    # Any number of other characters between words counts as one space.
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    mixed = codes * _FACTORS[0]
    counts = np.bincount(mixed >> 20, minlength=_SIZE)
    for size in (1, 2):
        mixed = (mixed[:-1] ^ (codes[size:] * _FACTORS[size])) * _FACTORS[0]
        counts = counts + np.bincount(mixed >> 20, minlength=_SIZE)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _separator(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-3, rounds: int = 300, still: float = 1e-3) -> np.ndarray:
    """Linear support vector machine for rows of ``sign`` 1 against -1: squared hinge loss, accelerated gradient.

    Ends once a step changes the weights by less than the share ``still``.
    """
    share = (sign > 0).mean()
    weight = np.where(sign > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)  # the rarer side counts as much
    w = ahead = np.zeros(x.shape[1], np.float32)
    pace = np.float32(1 / (2 * float(weight.max()) + penalty))
    for step in range(rounds):
        short = np.maximum(0, 1 - sign * (x @ ahead)) * weight
        new = ahead + pace * ((sign * short) @ x * np.float32(2 / len(x)) - np.float32(penalty) * ahead)
        change = np.linalg.norm(new - w)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
        if change <= still * np.linalg.norm(new):
            break
    return w


def _separate(x: np.ndarray, labels: np.ndarray) -> Separators:
    """One separator per label against all others; of two labels, one separator serves both."""
    names = sorted(set(labels.tolist()))
    if len(names) < 3:
        return _separate_pairs(x, labels)
    # One label at a time: products with a single vector do not copy the matrix.
    found = [_separator(x, np.where(labels == name, 1, -1).astype(np.float32)) for name in names]
    return Separators(names, np.stack(found, axis=1))


def _separate_pairs(x: np.ndarray, labels: np.ndarray) -> Separators:
    """One separator for every two labels, trained on the rows of these two only."""
    names = sorted(set(labels.tolist()))
    pairs, found = list(combinations(range(len(names)), 2)), []
    for one, other in pairs:
        rows = np.isin(labels, [names[one], names[other]])
        found.append(_separator(x[rows], np.where(labels[rows] == names[one], 1, -1).astype(np.float32)))
    return Separators(names, np.stack(found, axis=1) if found else np.zeros((x.shape[1], 0), np.float32), pairs)


@dataclass
class Separators:
    """Names and the weights that tell them apart: a column for each name, or for each of ``pairs``."""

    names: list[str]
    weights: np.ndarray
    pairs: list[tuple[int, int]] | None = None

    def best(self, x: np.ndarray) -> tuple[str, float]:
        """The best name and how sure it is, from 0 to 1."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        scores = 4 * (x @ self.weights).astype(float)
        if self.pairs is None:
            odds = np.exp(scores - scores.max())
            return self.names[int(scores.argmax())], float(1 / odds.sum())
        votes, sure = np.zeros(len(self.names)), np.zeros(len(self.names))
        for (one, other), share in zip(self.pairs, 0.5 * (1 + np.tanh(scores))):
            votes[one if share >= 0.5 else other] += 1
            sure[one] += share
            sure[other] += 1 - share
        # The most votes win; equal votes are decided by how clear they were.
        top = max(range(len(self.names)), key=lambda i: (votes[i], sure[i]))
        return self.names[top], float(sure[top] / (len(self.names) - 1))


@dataclass
class LanguageModel:
    """Separators between families, and for each family between its languages."""

    families: Separators
    languages: dict[str, Separators]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` and 0 for a text without a letter."""
        x = letter_counts(text)
        if x is None or not self.families.names:
            return UNDETERMINED, 0.0
        name, sure = self.families.best(x)
        lang, also = self.languages[name].best(x)
        return lang, sure * also


def _sample(labelled: DataFrame, size: int) -> DataFrame:
    """``lang, text`` of at most ``size`` random rows of ``id, lang, text``, spread evenly over the languages.

    Of rows with the same id and language, one is used.  Estimated numbers of
    ids give a limit for the hash of an id, so only a few more than ``size``
    are shuffled and ranked.
    """
    ids = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("id")).collect()}
    share, left = {}, size
    for place, name in enumerate(sorted(ids, key=ids.get)):  # what rare languages leave over goes to the others
        share[name] = min(ids[name], -(-left // (len(ids) - place)))
        left -= share[name]
    if not ids:
        return labelled.select("lang", "text").limit(0)
    by_lang = lambda values: F.create_map(*[F.lit(v) for pair in values.items() for v in pair])[F.col("lang")]
    part = by_lang({name: (1.3 * share[name] + 50) / max(1, n) for name, n in ids.items()})
    draw = F.xxhash64("id", F.lit(1))
    near = labelled.where(F.pmod(draw, F.lit(1 << 32)) < part * (1 << 32))
    one = near.groupBy("lang", draw.alias("_draw")).agg(F.min("text").alias("text"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("_draw"))
    return one.withColumn("_turn", turn).where(F.col("_turn") <= by_lang(share)).select("lang", "text")


def train_language_model(
    docs: DataFrame, max_documents: int = 4000, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Train on a random sample of at most ``max_documents`` labelled documents, spread evenly over the languages.

    Each sampled text counts twice: whole, and as a short piece from its middle,
    so that short documents are recognised too.
    """
    named = docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    labelled = named.where("lang IS NOT NULL AND text IS NOT NULL")
    def start():
        def compute(texts: list) -> dict:
            whole = [letter_counts(t) for t in texts]
            piece = [letter_counts(t[len(t) // 2 :][:60]) for t in texts]
            packed = lambda x: None if x is None else x.astype(np.float16).tobytes()
            return {"whole": [packed(x) for x in whole], "piece": [packed(x) for x in piece]}

        return compute

    sample = map_texts(_sample(labelled, max_documents), "whole binary, piece binary", start).collect()
    pairs = sorted((r.lang, bytes(v)) for r in sample for v in (r.whole, r.piece) if v)
    if not pairs:
        return LanguageModel(Separators([], np.zeros((_SIZE, 0))), {})
    x = np.stack([np.frombuffer(v, np.float16) for _, v in pairs]).astype(np.float32)
    langs = np.array([name for name, _ in pairs])
    groups = np.array([family(name) for name in langs.tolist()])
    within = {g: _separate_pairs(x[groups == g], langs[groups == g]) for g in sorted(set(groups.tolist()))}
    return LanguageModel(_separate(x, groups), within)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` of every whole text.

    A null text or one without a letter is ``und`` with score 0, as is every
    text if the model saw no labelled document.  Only the text is looked at.
    """

    def start():
        def compute(texts: list) -> dict:
            found = [model.predict(t) for t in texts]
            return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return compute

    return map_texts(docs.select(key, text), "lang_pred string, score double", start, text)


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all documents, chosen by their id, that training must not see."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2

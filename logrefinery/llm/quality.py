"""Document quality rules whose thresholds follow each language and source.

Everything here is DataFrame expressions: counts come from array functions over
a text's words, thresholds from mergeable quantile sketches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrefinery.llm.common import stored

_SPACE = r" \x09-\x0D"
_WINDOW = 8

# Measures judged against the corpus, each with the least distance from the
# median at which a document can fail.  It keeps groups of nearly equal
# documents, whose quartiles coincide, from rejecting harmless differences.
MEASURES = {
    "symbols_per_word": 0.15,
    "marks_per_word": 0.35,
    "capitals_per_char": 0.2,
    "echoed_word_share": 0.15,
    "repeated_line_share": 0.5,
    "repeated_word_share": 0.3,
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; ``fence`` counts interquartile ranges above the third quartile."""

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 3.0
    min_group: int = 200
    sketch_k: int = 400


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _ahead(hashes: Column, by: int) -> Column:
    """Hash of each element with the one ``by`` places on; the last ``by`` results are unused."""
    return F.zip_with(hashes, F.slice(hashes, by + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more; ``windows`` has one hash per start."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.zip_with(
        by_hash,
        F.slice(by_hash, 2, F.size(by_hash)),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
    steps = F.zip_with(
        starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.lit(_WINDOW), F.coalesce(b - a, F.lit(_WINDOW)))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by counts over the whole text.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, and
    ``n_marks`` (exclamation and question marks), ``n_capitals`` and ``n_echoes``
    (words equal to the one before).  Words are runs of anything but ASCII white space; a null text counts as empty.
    """
    other = [c for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_SPACE}]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    chars = F.length(body)
    counted = docs.select(
        *other,
        _length_without(body, f"[{_SPACE}]+").alias("word_chars"),
        (chars - _length_without(body, r"[#*$%&|<>]+")).alias("n_symbols"),
        (chars - _length_without(body, r"[!?]+")).alias("n_marks"),
        (chars - _length_without(body, r"\p{Lu}+")).alias("n_capitals"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("_words"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("_lines"),
    )
    windows = F.slice(_ahead(F.col("_four"), 4), 1, F.greatest(F.size("_words") - (_WINDOW - 1), F.lit(0)))
    counted = (
        counted.withColumn("_two", _ahead(F.col("_words"), 1))
        .withColumn("_four", _ahead(F.col("_two"), 2))
        .withColumn("_windows", windows)
    )
    unique = F.size(F.array_distinct("_windows")) == F.size("_windows")
    echoes = F.zip_with(F.col("_words"), F.slice("_words", 2, F.size("_words")), lambda a, b: a == b)
    long = lambda c: c.cast("long")
    return counted.select(
        *other,
        long(F.size("_words")).alias("n_words"),
        long(F.col("word_chars")).alias("word_chars"),
        long(F.col("n_symbols")).alias("n_symbols"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        long(F.when(unique, 0).otherwise(_covered_words(F.col("_windows")))).alias("n_repeat_words"),
        long(F.col("n_marks")).alias("n_marks"),
        long(F.col("n_capitals")).alias("n_capitals"),
        long(F.size(F.filter(echoes, lambda same: same))).alias("n_echoes"),
        long(F.size("_lines")).alias("_n_lines"),
    )


def _limits(sketch: str, rules: QualityRules) -> list[Column]:
    """Upper limit of every measure from its sketch: third quartile plus a fence, at least the spread floor."""
    out = []
    for name, floor in MEASURES.items():
        low, mid, high = (F.kll_sketch_get_quantile_double(f"{sketch}{name}", F.lit(q)) for q in (0.25, 0.5, 0.75))
        out.append(F.greatest(high + rules.fence * (high - low), mid + floor).alias(name))
    return out


def thresholds(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """``lang, source`` and an upper limit per measure.

    One sketch per language and source is built where the rows are and merged
    after the shuffle.  Groups of fewer than ``min_group`` documents take the
    limits of the merged sketches of their language, or else of the corpus.
    """
    group = ["lang", "source"]
    sketches = measured.groupBy(*group).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, F.lit(rules.sketch_k)).alias(m) for m in MEASURES]
    )
    sketches = stored(sketches, "quality-sketches")
    merged = [F.kll_merge_agg_double(m, F.lit(rules.sketch_k)).alias(m) for m in MEASURES]
    as_limits = lambda df, *keys: df.select(*keys, "n", F.struct(*_limits("", rules)).alias("limits"))
    own = as_limits(sketches, *group)
    language = as_limits(sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged), "lang")
    corpus = as_limits(sketches.agg(F.sum("n").alias("n"), *merged))
    chosen = (
        own.alias("o")
        .join(language.alias("l"), F.col("o.lang").eqNullSafe(F.col("l.lang")))
        .join(F.broadcast(corpus.alias("c")))  # one row
    )
    pick = F.when(F.col("o.n") >= rules.min_group, F.col("o.limits")).when(
        F.col("l.n") >= rules.min_group, F.col("l.limits")
    ).otherwise(F.col("c.limits"))
    return chosen.select("o.lang", "o.source", pick.alias("limits"))


def judge_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """The counts of every document, ``base_failed``, and whether it is ``kept``.

    A document fails the base rules with fewer than ``min_words`` words, or
    with more than ``max_repeat_percent`` of its words in repeated 8-word
    windows.  Any other document is kept unless one of its measures exceeds the
    limit of its language and source.  Null languages and sources are groups of
    their own; null texts have no words and fail; rows are judged one by one,
    so repeated rows stay repeated; other columns are ignored.
    """
    plain = docs.select(
        F.col(key), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text")
    )
    counts = text_counts(plain)
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = stored(
        counts.select(
            key, "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            (F.col("n_symbols") / words).alias("symbols_per_word"),
            (F.col("n_marks") / words).alias("marks_per_word"),
            (F.col("n_capitals") / F.greatest("word_chars", F.lit(1))).alias("capitals_per_char"),
            (F.col("n_echoes") / words).alias("echoed_word_share"),
            (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("repeated_line_share"),
            (F.col("n_repeat_words") / words).alias("repeated_word_share"),
        ),
        "quality-counts",
    )
    limits = thresholds(measured, rules).alias("t")
    same = F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source"))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    within = F.lit(True)
    for name in MEASURES:
        within = within & (F.col(f"m.{name}") <= F.col(f"t.limits.{name}"))
    return measured.alias("m").join(limits, same).select(
        f"m.{key}", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & within).alias("kept"), *[f"m.{name}" for name in MEASURES],
    )

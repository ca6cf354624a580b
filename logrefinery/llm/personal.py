"""Personal data in texts: pattern matches, and spans that a trained character model adds."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from logrefinery.llm.common import kept_spans, map_texts
from logrefinery.llm.tagger import Tagger, char_classes

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")

# The model reads windows of this many characters, each half over the next.
WIDTH, STRIDE = 64, 32


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping pattern matches per kind, as ``kind, start, end`` in code points.

    E-mail addresses and dotted numbers are read from their fixed characters
    outwards, which takes linear time on any text.
    """
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        run = text[done:at]
        start = done + len(run.rstrip(_LOCAL))
        if start < at and (m := _DOMAIN.match(text, at)):
            out.append(("email", start, m.end()))
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", done)
    if not _HINT.search(text):
        return out
    for m in _DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            size = len(".".join(parts[i : i + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                out.append(("ip", start, start + size))
            start += size + 1
    out += [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return out


def _respelled(kind: str, value: str, rng: random.Random) -> str:
    """The same piece of personal data as people also write it, outside the patterns."""
    if kind == "email":
        return value.replace("@", rng.choice([" @ ", " @", "@ "])) if rng.random() < 0.5 else value
    if kind == "phone":
        groups = re.findall("[0-9]+", value)
        groups = groups[1:] if len(groups) > 2 and rng.random() < 0.7 else groups
        return rng.choice(["-", ".", " "]).join(groups) if rng.random() < 0.7 else value.lstrip("+")
    if kind == "card":
        d = _digits(value)
        return rng.choice([".", " ", "-", "/"]).join(d[i : i + 4] for i in range(0, len(d), 4))
    return value


def _harmless(rng: random.Random) -> str:
    """Numbers that are not personal data: dates, times, prices, versions, counts."""
    n = rng.randint
    return rng.choice([
        f"{n(1900, 2090)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 28)}.{n(1, 12)}.{n(1900, 2090)}", f"{n(0, 23):02}:{n(0, 59):02}",
        f"{n(1, 999)},{n(0, 999):03}.{n(0, 99):02}", f"{n(0, 9)}.{n(0, 30)}.{n(0, 99)}", str(n(0, 10 ** n(1, 16))), f"{n(1, 90)}-{n(91, 300)}",
    ])


def labelled_windows(text: str, spans: list[tuple[str, int, int]], seed: int) -> list[tuple[str, list[int]]]:
    """Training windows around each span: as written, respelled, and with a harmless number in its place."""
    rng, out = random.Random(seed), []
    for kind, start, end in spans:
        for way in range(3):
            value = text[start:end] if way == 0 else _respelled(kind, text[start:end], rng) if way == 1 else _harmless(rng)
            lead = rng.randint(0, WIDTH - 8)
            before, after = text[max(0, start - lead) : start], text[end : end + WIDTH]
            if _HINT.search(before + after):  # another span may be near, whose tags would be wrong
                before, after = " ", " "
            tag = 0 if way == 2 else 1 + 2 * KINDS.index(kind)
            inner = [tag + (tag > 0)] * (len(value) - 1)
            tags = [0] * len(before) + [tag] + inner + [0] * len(after)
            out.append(((before + value + after)[:WIDTH], tags[:WIDTH]))
    return out


def train_tagger(docs: DataFrame, max_spans: int = 1500, key: str = "doc_id", text: str = "text") -> Tagger | None:
    """Train on the pattern matches of a random sample of at most ``max_spans`` documents that have any.

    Gives None where no document has one.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in batch.column(text).to_pylist():
                if t and (found := base_spans(t)):
                    draw = xxhash.xxh32_intdigest(t.encode("utf-8", "replace"))
                    kind, start, end = found[draw % len(found)]
                    low = max(0, start - WIDTH)
                    rows.append((draw, t[low : end + WIDTH][: 8 * WIDTH], kind, start - low, end - low))
            columns = [list(c) for c in zip(*rows)] or [[], [], [], [], []]
            types = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["draw", "near", "kind", "start", "end"])

    drawn = docs.select(text).mapInArrow(sample, "draw bigint, near string, kind string, start int, end int")
    rows = drawn.orderBy("draw", "near").limit(max_spans).collect()
    windows = [w for r in rows if r.end <= len(r.near) for w in labelled_windows(r.near, [(r.kind, r.start, r.end)], r.draw)]
    if not windows:
        return None
    x, tags = np.zeros((len(windows), WIDTH), np.int64), np.zeros((len(windows), WIDTH), np.int64)
    for i, (near, marks) in enumerate(windows):
        x[i, : len(near)] = char_classes(near)
        tags[i, : len(marks)] = marks
    return Tagger(1 + 2 * len(KINDS)).fit(x, tags)


def _plausible(kind: str, value: str) -> bool:
    """Whether a span of the model has the parts that its kind needs."""
    digits = _digits(value)
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+\s?@\s?[\w-]+(?:\.[\w-]+)+", value))
    if kind == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits) and not re.search(r"[^0-9 ./-]", value)
    return 10 <= len(digits) <= 15 and len(re.findall("[0-9]+", value)) > 1 and not re.search(r"[^0-9 ().+-]", value)


def model_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Spans that the model finds in each whole text.

    Windows overlap by half.  Every character takes its tag from the window
    whose middle is nearest, which joins the windows into one tag sequence per
    text, and spans are read from that.  All kinds hold a digit or an at sign,
    so windows without either are not decoded: no span could start from them.
    """
    classes = [char_classes(t) for t in texts]
    places = []
    for i, t in enumerate(texts):
        hints = {at for m in _HINT.finditer(t) for at in range(max(0, m.start() // STRIDE - 1), m.start() // STRIDE + 2)}
        places += [(i, at * STRIDE) for at in sorted(hints) if at * STRIDE < len(t)]
    tags: dict[int, np.ndarray] = {}
    for some in range(0, len(places), 4096):
        part = places[some : some + 4096]
        x = np.zeros((len(part), WIDTH), np.int64)
        for row, (i, at) in enumerate(part):
            near = classes[i][at : at + WIDTH]
            x[row, : len(near)] = near
        for (i, at), found in zip(part, tagger.decode(x)):
            line = tags.setdefault(i, np.zeros(len(texts[i]) + WIDTH, np.int8))
            skip = STRIDE // 2 if at else 0
            line[at + skip : at + WIDTH] = found[skip:]
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for i, line in tags.items():
        kind = (line[: len(texts[i])] + 1) // 2
        edges = np.flatnonzero(np.diff(np.concatenate(([0], kind, [0])))).tolist()
        for start, end in zip(edges, edges[1:]):
            value = texts[i][start:end]
            start, end = start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())
            if start < end and kind[start]:
                name, value = KINDS[kind[start] - 1], texts[i][start:end]
                alone = not re.match(r"\w", texts[i][end : end + 1]) and not re.match(r"\w", texts[i][max(0, start - 1) : start])
                if alone and _plausible(name, value):
                    out[i].append((name, start, end))
    return out


def _finder(tagger: Tagger | None):
    """A function from texts to their pattern spans and all spans; the model's keep clear of pattern spans."""

    def find(texts: list) -> tuple[list, list]:
        plain = [t or "" for t in texts]
        base = [base_spans(t) for t in plain]
        more = model_spans(tagger, plain) if tagger else [[] for _ in plain]
        clear = lambda s, found: all(s[2] <= start or end <= s[1] for _, start, end in found)
        return base, [b + [s for s in m if clear(s, b)] for b, m in zip(base, more)]

    return find


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, counts per kind, ``base_spans`` and ``spans`` (``kind:start:end``, comma-joined) of every document.

    ``base_spans`` holds pattern matches only; ``spans`` adds those of the
    model, which is trained on ``docs`` unless given.  Null and empty texts
    have no spans; repeated rows are scanned one by one; other columns are
    ignored; without any pattern match in the corpus there is no model.
    """
    tagger = tagger or train_tagger(docs, text=text)

    def start():
        find = _finder(tagger)

        def compute(texts: list) -> dict:
            base, spans = find(texts)
            made = {f"n_{kind}": [sum(s[0] == kind for s in found) for found in base] for kind in KINDS}
            return made | {"base_spans": [kept_spans(s, KINDS) for s in base], "spans": [kept_spans(s, KINDS) for s in spans]}

        return compute

    added = ", ".join(f"n_{kind} bigint" for kind in KINDS) + ", base_spans string, spans string"
    return map_texts(docs.select(key, text), added, start, text)


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced as one, named by the first.  Null texts stay null.
    """
    tagger = tagger or train_tagger(docs, text=text)

    def masked(t: str, spans: list[tuple[str, int, int]]) -> str:
        out, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: s[1:]):
            if start >= done:
                out += [t[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join(out) + t[done:]

    def start():
        find = _finder(tagger)
        return lambda texts: {text: [t and masked(t, s) for t, s in zip(texts, find(texts)[1])]}

    return map_texts(docs, f"`{text}` string", start, text).select(*docs.columns)

"""Column helpers for JSON text: strict object parsing and leaf extraction.

Spark's JSON reader stops after the first complete value and ignores whatever
follows, so ``{"a":1} junk`` would parse.  To accept exactly one JSON object
per text, the text is wrapped as ``[<text>,{"end":"<hash of text>"}]`` and parsed
as an array of maps.  Only a clean object yields two elements of which the last
holds the hash: trailing text, a second value or a stray bracket fails the
parse, changes the count, or ends the array before the hash.
The first element is the object as ``map<string,string>``; nested values come
back as compact JSON text, strings unescaped, numbers as written, JSON null as
NULL.

That reader respells numbers such as ``2.50``.  Where the spelling counts
(``spelled``), texts with such numbers are marked first: every string gets the
letter S in front, and numbers, true, false and null become strings that start
with N.  What is read then shows its type and spelling, and the marks are taken
off again.  It does not tell the string ``"{}"`` from an object either;
``inner_objects`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Strict JSON: no single quotes, no NaN/Infinity, no comments, no unquoted names.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# First non-blank character must open an object (rules out a byte-order mark,
# scalars, arrays and plain text before any parsing).
_OPENS_OBJECT = r"^[ \t\r\n]*\{"


# Numbers that a plain read would respell: with a fraction, an exponent or a signed zero.
_NEEDS_MARKS = r"[:\[,][ \t\r\n]*(?:-?[0-9]+[.eE]|-0)"
# Strings that may look like an object once they are read.
_LIKE_OBJECT = r':[ \t\r\n]*"[ \t]*[{\\]'
# One JSON string, and a number or word as JSON allows them.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PLAIN = r"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+|true|false|null)(?![-+.0-9A-Za-z])"
# In compact JSON, quote marks that open a string follow one of these; quote marks within strings follow a backslash.
_OPENING = r"(?<=[\[{,:])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _end_mark(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def needs_marks(text) -> Column:
    """Whether a plain read would change the spelling of some number."""
    return _col(text).rlike(_NEEDS_MARKS)


def marked(text) -> Column:
    """The text with S in front of every string, and all other scalars as strings that start with N."""
    strings = F.regexp_replace(_col(text), _STRING[:1] + "(" + _STRING[1:-1] + ')"', '"S$1"')
    return F.regexp_replace(strings, rf'\G((?:[^"0-9tfn-]++|{_STRING})*+)({_PLAIN})', '$1"N$2"')


def _unmarked(value: Column) -> Column:
    """The text of a value that was read from a marked text."""
    nested = F.regexp_replace(F.regexp_replace(value, _OPENING + '"N([^"]*)"', "$1"), _OPENING + '"S', '"')
    return (
        F.when(value.startswith("S"), F.substring(value, 2, 2**31 - 1))
        .when(value != "Nnull", F.when(value.startswith("N"), F.substring(value, 2, 2**31 - 1)).otherwise(nested))
    )


def marked_entries(parsed: Column) -> Column:
    """``key, value`` of an object read from a marked text, values still marked; of a repeated key the last counts."""
    keys, values = F.map_keys(parsed), F.map_values(parsed)
    last = lambda key: F.element_at(values, (F.size(keys) - F.array_position(F.reverse(keys), key) + 1).cast("int"))
    return F.transform(
        F.array_distinct(keys), lambda key: F.struct(F.substring(key, 2, 2**31 - 1).alias("key"), last(key).alias("value"))
    )


def wrapped_parse(text, spelled: bool = False, marks: bool = False) -> Column:
    """The parse of the wrapped text; see ``object_from_wrapped``.  ``marks`` marks every text, ``spelled`` where needed."""
    t = _col(text)
    body = marked(t) if marks else F.when(needs_marks(t), marked(t)).otherwise(t) if spelled else t
    wrapped = F.concat(F.lit("["), body, F.lit(',{"end":"'), _end_mark(t), F.lit('"}]'))
    return F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)


def is_one_object(text, wrapped) -> Column:
    """Whether ``wrapped`` (the parse of ``text``) shows exactly one strict object."""
    w = _col(wrapped)
    return _col(text).rlike(_OPENS_OBJECT) & (F.size(w) == 2) & (F.get(w, F.lit(1)).getItem("end") == _end_mark(_col(text)))


def object_from_wrapped(text, wrapped, spelled: bool = False) -> Column:
    """The object map when ``wrapped`` (the parse of ``text``) shows exactly one strict object, else NULL."""
    found = _col(wrapped).getItem(0)
    if spelled:
        plain = F.map_from_entries(F.transform(marked_entries(found), lambda e: F.struct(e["key"], _unmarked(e["value"]))))
        found = F.when(needs_marks(text), plain).otherwise(found)
    return F.when(is_one_object(text, wrapped), found)


def inner_objects(text, obj, keys) -> list[Column]:
    """The JSON text of the object at each of these top-level keys; NULL for a string, even if it looks like one.

    ``obj`` is the map read from ``text``.  Only texts with a string that may
    look like an object are read again.
    """
    t = _col(text)
    typed = F.from_json(t, ", ".join(f"`{k}` map<string,string>" for k in keys), STRICT_JSON_OPTIONS)
    return [F.when(~t.rlike(_LIKE_OBJECT) | typed.getField(k).isNotNull(), _col(obj).getItem(k)) for k in keys]


def parse_object(text) -> Column:
    """``map<string,string>`` of a text that is exactly one strict JSON object, else NULL.

    The expression mentions the parse twice; callers on a hot path should
    materialise ``wrapped_parse`` once and use ``object_from_wrapped``.
    """
    return object_from_wrapped(text, wrapped_parse(text))


def object_text(text) -> Column:
    """Compact JSON text of a text that is exactly one strict JSON object (key order kept), else NULL."""
    t = _col(text)
    text_with_end = F.concat(F.lit("["), t, F.lit(',"'), _end_mark(t), F.lit('"]'))
    wrapped = F.from_json(text_with_end, "array<string>", STRICT_JSON_OPTIONS)
    ok = t.rlike(_OPENS_OBJECT) & (F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == _end_mark(t))
    return F.when(ok, wrapped.getItem(0))


def is_object(text) -> Column:
    """True when the text is exactly one strict JSON object; never NULL."""
    return F.coalesce(parse_object(text).isNotNull(), F.lit(False))


def text_struct(fields) -> StructType:
    """Struct schema whose leaves are all text, from names or (name, subfields) pairs."""
    out = []
    for f in fields:
        if isinstance(f, tuple):
            out.append(StructField(f[0], text_struct(f[1])))
        else:
            out.append(StructField(f, StringType()))
    return StructType(out)


def _marked_struct(fields) -> StructType:
    return StructType(
        [StructField("S" + f[0], _marked_struct(f[1])) if isinstance(f, tuple) else StructField("S" + f, StringType()) for f in fields]
    )


def _unmarked_struct(parsed: Column, fields) -> Column:
    leaves = [
        _unmarked_struct(parsed.getField("S" + f[0]), f[1]).alias(f[0]) if isinstance(f, tuple) else _unmarked(parsed.getField("S" + f)).alias(f)
        for f in fields
    ]
    return F.when(parsed.isNotNull(), F.struct(*leaves))


def object_fields(json_text, fields, spelled: bool = False) -> Column:
    """Struct of text leaves read from the JSON object text of a nested value.

    A nested value that is not an object gives NULL leaves; a leaf holding an
    object or array gives its compact JSON text.  Numbers are as written if
    ``spelled``.
    """
    t = _col(json_text)
    plain = F.from_json(t, text_struct(fields), STRICT_JSON_OPTIONS)
    if not spelled:
        return plain
    exact = _unmarked_struct(F.from_json(marked(t), _marked_struct(fields), STRICT_JSON_OPTIONS), fields)
    return F.when(needs_marks(t), exact).otherwise(plain)

"""Typing of JSON number fields that may arrive as numbers or as numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logrefinery.functions.times import epoch_millis

# A plain decimal number, optionally signed, with an optional exponent.
_NUMERIC = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_double(text) -> Column:
    """Double of a JSON number or numeric text (``"5"`` is 5.0); anything else is NULL, never an error."""
    t = _col(text)
    return F.when(t.rlike(_NUMERIC), t.try_cast("double"))


def json_bigint(text) -> Column:
    """Integer of a JSON integer or digit text; anything else (fractions, words) is NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]{1,19}$"), t.try_cast("bigint"))


__all__ = ["json_double", "json_bigint", "epoch_millis"]

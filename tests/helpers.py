import math

import duckdb
import pandas as pd

SOURCES = ("screen_log_lines", "drop_files", "atm_messages")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return str(int(v))
        return f"{v:.9g}"
    return str(v).removesuffix(" 00:00:00")


def multiset(df: pd.DataFrame, cols) -> pd.Series:
    """Rows as a multiset of normalised text tuples (float compared to 9 significant digits)."""
    if len(df) == 0:
        return pd.Series(dtype="int64")
    keyed = df[list(cols)].apply(lambda r: "|".join(str(_norm(v)) for v in r), axis=1)
    return keyed.value_counts().sort_index()


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, cols=None):
    cols = list(cols or got.columns)
    a, b = multiset(got, cols), multiset(expected, cols)
    diff = a.subtract(b, fill_value=0)
    diff = diff[diff != 0]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    assert diff.empty, f"{len(diff)} differing rows, e.g. {list(diff.index[:3])}"

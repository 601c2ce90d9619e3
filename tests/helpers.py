"""Test helpers: DuckDB over the raw tables and tolerant frame comparison."""

import math

import duckdb
import pandas as pd

RAW_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "bronze_objects",
              "ingest_requests")


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def to_pandas(df):
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, tol=1e-9, tie_tol=0.0100001,
                     max_tie_share=0.01, ordered=False):
    """Same multiset of rows (or same sequence when ``ordered``).

    Floats must agree within ``tol``; a rounded measure whose unrounded value
    sits on a half-cent tie may differ by one unit of the last place
    (``tie_tol``), which is allowed for at most ``max_tie_share`` of the values.
    """
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    floats, ties = 0, 0
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), (c, a, b)
                if x is None:
                    continue
                floats += 1
                diff = abs(float(x) - float(y))
                if diff > tol:
                    assert diff <= tie_tol, (c, a, b)
                    ties += 1
            else:
                assert x == y, (c, a, b)
    assert ties <= max(1, max_tie_share * floats), f"{ties} of {floats} values differ at a tie"

"""Compare a Spark result with rows from DuckDB as multisets of normalised tuples."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ["log_events", "offline_events", "song_files", "bike_trips", "stations"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", float(v)) if v != v.to_integral_value() else ("n", int(v))
    if isinstance(v, int):
        return ("n", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", int(v)) if v.is_integer() and abs(v) < 2**53 else ("n", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> None:
    got_rows = spark_df.collect()
    if columns is not None:
        assert spark_df.columns == columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    got = rows_of([tuple(r) for r in got_rows])
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    if got != want and _close(list(got.elements()), list(want.elements())):
        return
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} unexpected, "
                             f"{sum((want - got).values())} missing\nunexpected: {extra}\nmissing: {missing}")


def _coarse(row):
    return tuple(("n", round(v[1], 2)) if isinstance(v, tuple) and v and v[0] == "n" and isinstance(v[1], float)
                 else v for v in row)


def _close(got: list, want: list) -> bool:
    """Equal up to floating-point rounding: same rows once sorted, doubles within 1e-7 relative (values are kept to 9 digits)."""
    if len(got) != len(want):
        return False
    for a, b in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        for x, y in zip(a, b):
            if isinstance(x, tuple) and isinstance(y, tuple) and x[:1] == y[:1] == ("n",):
                if not math.isclose(float(x[1]), float(y[1]), rel_tol=1e-7, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def _sort_key(row) -> str:
    return repr(_coarse(row))

"""Compare a Spark result with the same result stated in DuckDB SQL."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}") if math.isfinite(v) else v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _row(r):
    if hasattr(r, "asDict"):
        r = [r[i] for i in range(len(r))]
    return tuple(_norm(_spark_struct(x)) for x in r)


def _spark_struct(x):
    if hasattr(x, "asDict"):
        return x.asDict(recursive=True)
    if isinstance(x, list):
        return [_spark_struct(y) for y in x]
    return x


def assert_matches_sql(df, sql: str, root: str):
    cols, want = duck_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((_row(r) for r in df.collect()), key=repr)
    want = sorted((_row(r) for r in want), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)

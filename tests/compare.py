"""Compare a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v) if v is not None else ("null",)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(spark_df, base: str, sql: str) -> tuple[bool, str]:
    """True when both return the same multiset of rows with the same column names."""
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(base, sql)
    if s_cols != d_cols:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a = sorted(tuple(_norm(v) for v in r) for r in s_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return True, f"{len(a)} rows equal"
    only_a = [r for r in a if r not in set(b)][:5]
    only_b = [r for r in b if r not in set(a)][:5]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}"

"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

import math

import duckdb

TABLES = ["nt_lines", "ext_triples", "rdfxml_docs", "members", "member_links"]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else "") for x in row)


def same_rows(df, sql: str, tables_dir: str):
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    got.sort(key=_key)
    want.sort(key=_key)
    return got, want

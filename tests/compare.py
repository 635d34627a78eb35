"""Helpers that compare a Spark result with rows from DuckDB."""

import datetime
import decimal

import duckdb

TABLES = ("emp_lines", "dept_lines", "staff", "departments")


def duck(tables_dir, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_bag(spark_rows, duck_rows):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    return a == b, a, b


def assert_same_bag(df, duck_rows):
    ok, a, b = same_bag(df.collect(), duck_rows)
    if not ok:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark {extra}; only in SQL {missing}")

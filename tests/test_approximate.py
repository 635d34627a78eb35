"""Approximate summaries stay within their stated error bounds."""

import math
import os

import pyarrow.parquet as pq
import pytest

from staffbook import runs
from tests.compare import duck


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _ranks(values, v):
    """1-based positions value v occupies in sorted values."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


def _within(values, v, target, slack):
    lo, hi = _ranks(values, v)
    return hi >= lo and (lo - slack <= target <= hi + slack)


def test_deciles(spark, tables_dir):
    sal = sorted(pq.read_table(f"{tables_dir}/staff.parquet", columns=["sal"]).column(0).to_pylist())
    n = len(sal)
    rows = sorted(tuple(r) for r in runs.approx_salary_deciles(spark, tables_dir).collect())
    assert [d for d, _ in rows] == list(range(1, 10))
    assert [v for _, v in rows] == sorted(v for _, v in rows)
    for q, v in rows:
        assert _within(sal, v, math.ceil(q * n / 10), 0.005 * n + 1)


def test_dept_median(spark, tables_dir):
    groups = {}
    for dname, sal in duck(tables_dir, "SELECT dname, sal FROM staff JOIN departments USING (deptno)"):
        groups.setdefault(dname, []).append(sal)
    got = {r.dname: (r.rows, r.approx_median) for r in runs.approx_dept_salary_median(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for dname, sal in groups.items():
        k = len(sal)
        assert got[dname][0] == k
        assert _within(sorted(sal), got[dname][1], math.ceil(k / 2), 0.01 * k + 1)


def test_distinct_names(spark, tables_dir):
    exact = dict(duck(tables_dir, "SELECT dname, count(DISTINCT ename) FROM staff JOIN departments USING (deptno) GROUP BY dname"))
    for r in runs.approx_distinct_names_per_dept(spark, tables_dir).collect():
        d = exact[r.dname]
        assert abs(r.approx_names - d) <= max(2, 0.1 * d)


def test_top_managers(spark, tables_dir):
    counts = dict(duck(tables_dir, "SELECT mgr, count(*) FROM staff WHERE mgr IS NOT NULL AND regexp_matches(mgr, '[^\\s\\p{Z}]') GROUP BY mgr"))
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    got = {r.mgr: r.approx_rows for r in runs.approx_top_managers(spark, tables_dir).collect()}
    assert len(got) == min(20, len(counts))
    for m, c in counts.items():
        if c > c20 + 0.002 * n:
            assert m in got
    for m, approx in got.items():
        assert abs(approx - counts[m]) <= 0.001 * n
        assert counts[m] >= c20 - 0.002 * n

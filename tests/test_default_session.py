"""Steps that deal out rows by ranges also work in a session that never set its number of shuffle partitions."""

import pytest

from staffbook.llm import winnowing
from staffbook.plans import analytics, jobs, reports, text_reports
from tests.fixtures import SAMPLE_EMP, write

STAFF = "empno string, ename string, job string, sal long, deptno string"
ROWS = [("1", "ADA", "DEV", 10, "a"), ("2", "BO", "DEV", 30, "a"), ("3", "CY", "DEV", 20, "a"), ("4", "DI", "DEV", 20, "b")]


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    return session


@pytest.fixture
def staff(plain):
    return plain.createDataFrame(ROWS, STAFF)


@pytest.fixture
def departments(plain):
    return plain.createDataFrame([("a", "LAB"), ("b", "OPS")], "deptno string, dname string")


def test_next_document(plain):
    rows = plain.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    assert {r.v: r.next for r in winnowing.with_next(rows, "k", "v").collect()} == {"c": "b", "b": "a", "a": "c"}


def test_median(staff, departments):
    assert sorted(map(tuple, analytics.dept_salary_median(staff, departments).collect())) == [("LAB", 3, 20), ("OPS", 1, 20)]


def test_rank(staff, departments):
    ranks = {r.empno: (r.sal_rank, r.dept_rows) for r in analytics.dept_salary_rank(staff, departments).collect()}
    assert ranks == {"1": (3, 3), "2": (1, 3), "3": (2, 3), "4": (1, 1)}


def test_outliers(staff):
    # The quartiles are 10 and 20, so without a spread only 30 lies outside.
    assert [r.empno for r in analytics.salary_outliers_by_job(staff, spread=0).collect()] == ["2"]


def test_order_of_lines(plain):
    lines = plain.createDataFrame([(line,) for line in ("1,ADA,DEV,,,30,,a", "2,BO,DEV,,,10,,a", "3,CY,DEV,,,20,,b")], "line string")
    assert sorted((r.position, r.ename) for r in text_reports.salary_sort(lines).collect()) == [(1, "BO"), (2, "CY"), (3, "ADA")]


def test_descending_order(staff):
    found = reports.salary_sort(staff, descending=True).collect()
    assert [r.ename for r in sorted(found, key=lambda r: r.position)][0] == "BO"


def test_order(staff):
    found = reports.salary_sort(staff).collect()
    assert [r.ename for r in sorted(found, key=lambda r: r.position)] == ["ADA", "CY", "DI", "BO"]


def test_report_job(plain, scratch):
    result = jobs.run_report(plain, "salary_sort", [write(scratch, "emp.txt", SAMPLE_EMP)], f"{scratch}/out")
    assert result.count() == 12

"""The pay model against an ordinary least-squares fit with one column per job and department name."""

import datetime
import os
import random

import numpy as np
import pytest

from staffbook import runs
from staffbook.plans.pay_review import expected_salary

STAFF = "empno string, job string, hiredate date, sal long, deptno string"


def made_up_staff(count, jobs, depts):
    draw = random.Random(5)
    day = lambda: datetime.date(1990, 1, 1) + datetime.timedelta(days=draw.randrange(12000))
    return [(str(k), draw.choice(jobs), day(), draw.randrange(500, 9000), draw.choice(depts)) for k in range(count)]


def fitted(rows, dnames):
    """ln(sal) by the textbook method: one column for each constant."""
    jobs, names = sorted({r[1] for r in rows}), sorted(set(dnames.values()))
    table = np.zeros((len(rows), len(jobs) + len(names) + 1))
    for k, (_, job, day, _, dept) in enumerate(rows):
        table[k, jobs.index(job)] = table[k, len(jobs) + names.index(dnames[dept])] = 1
        table[k, -1] = (day - datetime.date(2000, 1, 1)).days / 4000
    logs = np.log([r[3] for r in rows])
    return np.exp(table @ np.linalg.lstsq(table, logs, rcond=None)[0])


@pytest.mark.parametrize("apart", [False, True])
def test_expected_salary_is_the_least_squares_fit(spark, apart):
    rows = made_up_staff(150, ["clerk", "cook", "Clerk"], ["1", "2", "3"])
    if apart:
        # A second company that shares neither jobs nor departments, so the constants are not unique.
        rows += [(f"x{r[0]}", *r[1:]) for r in made_up_staff(20, ["pilot"], ["8", "9"])]
    rows += rows[:3]
    dnames = {"1": "A", "2": "B", "3": "A", "8": "C", "9": "D"}
    dropped = [("u", "clerk", rows[0][2], 100, "77"), ("v", "clerk", None, 100, "1"), ("w", "clerk", rows[0][2], 0, "1")]
    depts = spark.createDataFrame(list(dnames.items()), "deptno string, dname string")
    got = expected_salary(spark.createDataFrame(rows + dropped, STAFF), depts).collect()
    want = sorted(zip([r[0] for r in rows], fitted(rows, dnames)))
    assert [r.empno for r in sorted(got)] == [e for e, _ in want]
    assert np.allclose([r.expected_sal for r in sorted(got)], [s for _, s in want], rtol=1e-8)
    assert all(abs(r.ratio * r.expected_sal - r.sal) < 1e-6 for r in got)


def test_few_or_no_rows(spark):
    depts = spark.createDataFrame([("1", "A")], "deptno string, dname string")
    assert expected_salary(spark.createDataFrame([], STAFF), depts).collect() == []
    one = spark.createDataFrame([("1", "cook", datetime.date(2020, 1, 1), 700, "1")], STAFF)
    assert abs(expected_salary(one, depts).first().expected_sal - 700) < 1e-6


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_errors_add_up_to_nothing(spark, data_root, dataset):
    result = runs.expected_salary(spark, os.path.join(data_root, dataset))
    assert result.count() > 0
    for group in ("job", "dname"):
        assert result.groupBy(group).agg({"*": "count"}).join(result.selectExpr(group, "ln(ratio) as e").groupBy(group).sum("e"), group).where("abs(`sum(e)`) > 1e-6 * `count(1)`").collect() == []

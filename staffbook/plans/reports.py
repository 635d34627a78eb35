"""The six payroll reports over typed employee rows.

``emp`` is any DataFrame with the employee columns (empno, ename, mgr,
hiredate, sal, deptno); ``lookup`` has one row per ``deptno`` with its
``dname``. Text is compared byte-exact throughout: ids are never trimmed or
padded, and department names are grouped as written, so two ids that share
a name are one group.

Plans, as Catalyst builds them:

* department reports: scan -> broadcast hash join with the checked lookup ->
  partial aggregate -> hash exchange on dname -> final aggregate;
* paid_above_manager: two aggregates of one scan (reports per (mgr, ename),
  top salary per empno) -> left outer join on the manager id -> filter;
* salary_sort: range exchange -> sort within partitions -> positions from a
  per-partition count;
* top_salaries: per-partition top-n -> one merge of n rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.operators import aggregates as agg
from staffbook.operators.joins import join_dept, join_manager
from staffbook.operators.ordering import top_n, with_position

TOP_SALARIES = 3


def salary_order(descending: bool = False):
    """Salary order, ties broken by name in byte order."""
    sal = F.col("sal").desc() if descending else F.col("sal").asc()
    return [sal, F.col("ename").asc()]


def dept_salary_sum(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """Total salary per department name: (dname, total_sal).

    Employees of unknown departments drop out; departments without
    employees give no row; repeated rows count each time.
    """
    joined = join_dept(emp.select("deptno", "sal"), lookup)
    return agg.salary_totals(joined, ["dname"]).select("dname", "total_sal")


def dept_salary_avg(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """Headcount and truncated mean salary per department name."""
    joined = join_dept(emp.select("deptno", "sal"), lookup)
    totals = agg.with_truncated_avg(agg.salary_totals(joined, ["dname"]))
    return totals.select("dname", "headcount", "avg_sal")


def dept_earliest_hire(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """The earliest-hired employee per department name: (dname, ename, hiredate).

    Ties on the date go to the byte-smallest name. A department with any
    missing hire date is left out entirely, however many good dates it has.
    """
    joined = join_dept(emp.select("deptno", "ename", "hiredate"), lookup)
    groups = agg.drop_bad_date_groups(agg.earliest_per_group(joined, ["dname"]))
    return groups.select("dname", "ename", "hiredate")


def paid_above_manager(emp: DataFrame) -> DataFrame:
    """Employees paid strictly more than their direct manager: (ename, sal).

    Reports of one manager collapse by name to their top salary; a manager's
    salary is the top salary over that id's rows, or 0 for an unknown id.
    The result is a bag: one name under two managers may give two rows.
    """
    pairs = join_manager(emp.select("empno", "ename", "mgr", "sal"))
    return pairs.where(F.col("sal") > F.col("mgr_sal")).select("ename", "sal")


def salary_sort(emp: DataFrame, descending: bool = False) -> DataFrame:
    """Every row's (position, ename, sal) in one global salary order."""
    ordered = with_position(emp.select("ename", "sal"), salary_order(descending))
    return ordered.select("position", "ename", "sal")


def top_salaries(emp: DataFrame, n: int = TOP_SALARIES) -> DataFrame:
    """The ``n`` best-paid rows, highest first: (rank, ename, sal).

    These are rows, not distinct salaries; a tie at rank n is cut by name.
    """
    return top_n(emp.select("ename", "sal"), salary_order(descending=True), n).select("rank", "ename", "sal")

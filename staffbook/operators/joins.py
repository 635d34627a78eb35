"""Joins: the department lookup join and the manager self-join.

The department lookup is small and does not grow with the employee data, so
it is broadcast, but only after its row count is checked against a bound.
Beyond the bound the plain join is left to Catalyst (sort-merge with adaptive
skew splitting), which still gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.functions.fields import has_manager

# Largest lookup broadcast to every task. Department rows are a few hundred
# bytes at most, so this keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 200_000

def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs ``df`` once with a limit, so it reads at most
    ``max_rows + 1`` rows of the result before deciding.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_bounded(df: DataFrame, bound: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when ``bound``, which has at least as many rows, is small.

    For a table derived from a small one (per-name figures have at most one
    row per department row) this checks the small table instead of running
    the derivation twice.
    """
    if bound.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_dept(
    emp: DataFrame, lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Inner join of employees to a lookup unique on ``deptno``, adding ``dname``.

    Employees of unknown departments and departments without employees give
    nothing; no employee row is multiplied. ``bound`` is a table with at
    least as many rows as the lookup (the lookup file's lines) whose size is
    cheaper to check than the lookup's.
    """
    small = lookup.select("deptno", "dname")
    small = broadcast_if_small(small, max_rows) if bound is None else broadcast_bounded(small, bound, max_rows)
    return emp.join(small, "deptno", "inner")


def known_dept(emp: DataFrame, depts: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Employee rows whose ``deptno`` is in ``depts``, columns unchanged."""
    ids = broadcast_if_small(depts.select("deptno").distinct(), max_rows)
    return emp.join(ids, "deptno", "left_semi")


def unknown_dept(emp: DataFrame, depts: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Employee rows whose ``deptno`` is not in ``depts``, columns unchanged."""
    ids = broadcast_if_small(depts.select("deptno").distinct(), max_rows)
    return emp.join(ids, "deptno", "left_anti")


def role_maxima(emp: DataFrame) -> DataFrame:
    """Both maxima the manager check compares, from one pass over ``emp``.

    Each row yields a manager-role row (role 'M', id = empno) and, when it
    names a manager, a report-role row (role 'R', id = mgr, ename); one
    partially aggregated group-by keeps the top salary of each
    (role, id, ename). A stream keeps this one aggregate as its state.
    """
    roles = F.explode(
        F.array(
            F.struct(F.lit("M").alias("role"), F.col("empno").alias("id"), F.lit("").alias("ename")),
            F.when(
                has_manager("mgr"),
                F.struct(F.lit("R").alias("role"), F.col("mgr").alias("id"), F.col("ename").alias("ename")),
            ),
        )
    )
    tagged = emp.select(roles.alias("k"), "sal").where(F.col("k").isNotNull())
    return tagged.groupBy(F.col("k.role").alias("role"), F.col("k.id").alias("id"), F.col("k.ename").alias("ename")).agg(
        F.max("sal").alias("sal")
    )


def pair_with_managers(maxima: DataFrame) -> DataFrame:
    """(mgr, ename, sal, mgr_sal) from ``role_maxima``; an unknown manager earns 0."""
    reports = maxima.where(F.col("role") == "R").select(F.col("id").alias("mgr"), "ename", "sal")
    managers = maxima.where(F.col("role") == "M").select(F.col("id").alias("mgr"), F.col("sal").alias("mgr_sal"))
    return reports.join(managers, "mgr", "left").select(
        "mgr", "ename", "sal", F.coalesce("mgr_sal", F.lit(0).cast("long")).alias("mgr_sal")
    )


def dedupe_reports(emp: DataFrame) -> DataFrame:
    """One row per (mgr, ename) among employees with a manager, keeping the top salary."""
    return (
        emp.where(has_manager("mgr"))
        .groupBy("mgr", "ename")
        .agg(F.max("sal").alias("sal"))
    )


def manager_salaries(emp: DataFrame) -> DataFrame:
    """The largest salary per employee id: (empno, mgr_sal).

    Partial aggregation collapses repeated ids before the shuffle.
    """
    return emp.groupBy("empno").agg(F.max("sal").alias("mgr_sal"))


def join_manager(emp: DataFrame) -> DataFrame:
    """Pair each (mgr, ename) report group with its manager's salary.

    Left outer join on ``mgr = empno``: a manager id that matches no employee
    counts as salary 0. Columns: mgr, ename, sal, mgr_sal. The two sides are
    separate partial aggregates of ``emp`` (Spark reads it once per side);
    a hot manager id is split by adaptive skew handling in the join.
    """
    reports = dedupe_reports(emp)
    managers = manager_salaries(emp).withColumnRenamed("empno", "mgr")
    return reports.join(managers, "mgr", "left").select(
        "mgr", "ename", "sal", F.coalesce("mgr_sal", F.lit(0).cast("long")).alias("mgr_sal")
    )

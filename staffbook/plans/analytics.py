"""Payroll analytics over the typed ``staff`` and ``departments`` tables.

Every function takes DataFrames and returns a DataFrame. Department reports
join staff to departments on the exact ``deptno`` (the department table is
small and broadcast after a size check) and group by the name as written.

Skew: one department or manager may hold a large share of all rows. The
aggregates here are algebraic or pre-aggregated per (group, salary) before
any step that needs a whole group, so no task receives a hot group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.fields import has_manager
from staffbook.operators import aggregates as agg
from staffbook.operators.joins import broadcast_bounded, broadcast_if_small, join_dept
from staffbook.operators.ordering import running_counts
from staffbook.plans.reports import salary_order

DECILES = 9
APPROX_ACCURACY = 10_000
APPROX_NAMES_RSD = 0.01
TOP_MANAGERS = 20
BAND_WIDTH = 1000


def _joined(staff: DataFrame, departments: DataFrame, *cols: str) -> DataFrame:
    return join_dept(staff.select("deptno", *cols), departments)


# --- department summaries -------------------------------------------------


def dept_payroll_report(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """One payroll row per department name.

    headcount, total_sal, truncated avg_sal, min_sal, max_sal, and the
    earliest hire with the byte-smallest name hired that day; the last two
    are NULL when any row of the name has no hire date.
    """
    joined = _joined(staff, departments, "ename", "sal", "hiredate")
    grouped = joined.groupBy("dname").agg(
        F.count(F.lit(1)).alias("headcount"),
        agg.checked_sum("sal").alias("total_sal"),
        F.min("sal").alias("min_sal"),
        F.max("sal").alias("max_sal"),
        F.min(F.struct(F.col("hiredate").alias("d"), F.col("ename").alias("n"))).alias("_first"),
        F.count("hiredate").alias("_dated"),
    )
    complete = F.col("_dated") == F.col("headcount")
    return grouped.select(
        "dname",
        "headcount",
        "total_sal",
        agg.truncated_div("total_sal", "headcount").cast("long").alias("avg_sal"),
        "min_sal",
        "max_sal",
        F.when(complete, F.col("_first.d")).alias("earliest_hire"),
        F.when(complete, F.col("_first.n")).alias("earliest_ename"),
    )


def dept_salary_sum_by_id(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and total salary per department id, ids sharing a name kept apart.

    Staff rows are aggregated per id first, so only one row per id reaches
    the (tiny) join.
    """
    per_id = agg.salary_totals(staff.select("deptno", "sal"), ["deptno"])
    return join_dept(per_id, departments).select("deptno", "dname", "headcount", "total_sal")


def drop_bad_date_groups(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Department names whose joined rows all have a hire date: (dname, headcount)."""
    joined = _joined(staff, departments, "hiredate")
    grouped = joined.groupBy("dname").agg(
        F.count(F.lit(1)).alias("headcount"), F.count("hiredate").alias("_dated")
    )
    return grouped.where(F.col("_dated") == F.col("headcount")).select("dname", "headcount")


def salary_band_counts(staff: DataFrame, departments: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Rows and payroll per department name and salary band.

    band is the salary rounded down to a multiple of ``width`` (so -9 falls
    in -1000), computed in exact integer arithmetic.
    """
    joined = _joined(staff, departments, "sal")
    band = (F.col("sal") - F.pmod(F.col("sal"), F.lit(width))).cast("long")
    return joined.groupBy("dname", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), agg.checked_sum("sal").alias("total_sal")
    )


def hires_per_year(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires and their truncated mean salary per department name and hire year.

    Rows without a hire date are left out here.
    """
    joined = _joined(staff, departments, "sal", "hiredate").where(F.col("hiredate").isNotNull())
    grouped = joined.groupBy("dname", F.year("hiredate").cast("int").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("hires"), agg.checked_sum("sal").alias("_total")
    )
    return grouped.select("dname", "hire_year", "hires", agg.truncated_div("_total", "hires").cast("long").alias("avg_sal"))


# --- ranks and medians -----------------------------------------------------


def _salary_counts(joined: DataFrame) -> DataFrame:
    """Rows per (dname, sal) with the department's row count and running counts.

    Rows are counted per (dname, sal) first, with partial aggregation; the
    running counts are then taken over range-partitioned (dname, sal) pairs,
    so even a department with more distinct salaries than one task can hold
    is split across tasks.
    """
    counts = joined.groupBy("dname", "sal").agg(F.count(F.lit(1)).alias("n"))
    return running_counts(counts, "dname", "sal").select(
        "dname", "sal", "n", F.col("group_total").alias("dept_rows"), "upto"
    )


def dept_salary_median(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Exact lower median salary per department name: (dname, rows, median_sal).

    With k rows sorted ascending the median is the value at position
    ceil(k / 2): the first salary whose running count reaches it.
    """
    counts = _salary_counts(_joined(staff, departments, "sal"))
    half = F.ceil(F.col("dept_rows") / F.lit(2))
    return (
        counts.where((F.col("upto") >= half) & (F.col("upto") - F.col("n") < half))
        .select("dname", F.col("dept_rows").cast("long").alias("rows"), F.col("sal").alias("median_sal"))
    )


def dept_salary_rank(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Every joined row with its salary rank inside its department name.

    sal_rank = 1 + rows of the name with a strictly higher salary (ties
    share a rank); dept_rows = rows of the name. Ranks are computed on the
    per-(dname, sal) counts and joined back on (dname, sal).
    """
    joined = _joined(staff, departments, "empno", "ename", "sal")
    counts = _salary_counts(joined)
    ranks = counts.select(
        "dname",
        "sal",
        (F.col("dept_rows") - F.col("upto") + 1).cast("long").alias("sal_rank"),
        F.col("dept_rows").cast("long").alias("dept_rows"),
    )
    return joined.join(ranks, ["dname", "sal"]).select("empno", "ename", "dname", "sal", "sal_rank", "dept_rows")


def top_salaries_per_dept(staff: DataFrame, departments: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-paid rows of each department name, rank 1..n.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so each task sends at most n rows per department.
    """
    joined = _joined(staff, departments, "empno", "ename", "sal")
    # Rows equal in salary and name may come in any order; the id pins one.
    order = Window.partitionBy("dname").orderBy(*salary_order(descending=True), F.col("empno").asc())
    ranked = joined.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("dname", F.col("rank").cast("int").alias("rank"), "empno", "ename", "sal")


def above_dept_average(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Rows paid strictly more than the truncated mean of their department name."""
    joined = _joined(staff, departments, "empno", "ename", "sal")
    means = agg.with_truncated_avg(agg.salary_totals(joined.select("dname", "sal"), ["dname"]))
    # One row per department name: no more rows than the department table.
    means = broadcast_bounded(means.select("dname", "avg_sal"), departments)
    return (
        joined.join(means, "dname")
        .where(F.col("sal") > F.col("avg_sal"))
        .select("empno", "ename", "dname", "sal", "avg_sal")
    )


# --- approximate summaries -------------------------------------------------


def approx_dept_salary_median(staff: DataFrame, departments: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median per department name from a mergeable quantile sketch.

    The rank error is at most rows / ``accuracy``.
    """
    joined = _joined(staff, departments, "sal")
    return joined.groupBy("dname").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("sal", 0.5, accuracy).cast("long").alias("approx_median"),
    )


def approx_salary_deciles(staff: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate salary deciles 1..9 over all staff rows: (decile, value)."""
    qs = [q / 10 for q in range(1, DECILES + 1)]
    sketch = staff.agg(F.percentile_approx("sal", qs, accuracy).alias("v"))
    return sketch.select(F.posexplode("v").alias("pos", "value")).select(
        (F.col("pos") + 1).cast("int").alias("decile"), F.col("value").cast("long").alias("value")
    )


def approx_distinct_names_per_dept(staff: DataFrame, departments: DataFrame, rsd: float = APPROX_NAMES_RSD) -> DataFrame:
    """Rows and an approximate count of distinct names per department name (HyperLogLog++)."""
    joined = _joined(staff, departments, "ename")
    return joined.groupBy("dname").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ename", rsd).cast("long").alias("approx_names"),
    )


def approx_top_managers(staff: DataFrame, k: int = TOP_MANAGERS) -> DataFrame:
    """The ``k`` manager ids with the most direct report rows: (mgr, approx_rows).

    Counts are exact (a partial-aggregated group-by), which is within any
    error bound; the top k is a per-partition top-k and one small merge.
    """
    counts = staff.where(has_manager("mgr")).groupBy("mgr").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("mgr").asc()).limit(k)


# --- data checks on the typed tables ----------------------------------------


def dept_name_collisions(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Department names carried by two or more ids: (dname, ids, staff_rows)."""
    per_id = staff.groupBy("deptno").agg(F.count(F.lit(1)).alias("_rows"))
    names = departments.groupBy("dname").agg(F.array_sort(F.collect_set("deptno")).alias("ids"))
    shared = broadcast_if_small(names.where(F.size("ids") >= 2))
    ids = shared.select("dname", F.explode("ids").alias("deptno"))
    rows = ids.join(per_id, "deptno", "left").groupBy("dname").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("staff_rows")
    )
    return shared.join(rows, "dname").select("dname", "ids", "staff_rows")


def empty_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments that no staff row belongs to: (deptno, dname, loc)."""
    staffed = staff.select("deptno").distinct()
    return departments.join(staffed, "deptno", "left_anti").select("deptno", "dname", "loc")


def duplicate_empno(staff: DataFrame) -> DataFrame:
    """Employee ids on two or more rows, with how their rows differ.

    distinct_rows counts distinct whole rows, NULLs equal to NULLs.
    """
    whole = F.struct(*[F.col(c) for c in staff.columns])
    grouped = staff.groupBy("empno").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(whole).alias("distinct_rows"),
        F.min("sal").alias("min_sal"),
        F.max("sal").alias("max_sal"),
    )
    return grouped.where(F.col("row_count") >= 2)


def _reports(staff: DataFrame) -> DataFrame:
    return staff.where(has_manager("mgr"))


def repeated_report_names(staff: DataFrame) -> DataFrame:
    """(mgr, ename) pairs on several report rows, with the salary that survives a collapse."""
    grouped = _reports(staff).groupBy("mgr", "ename").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sal").alias("distinct_sals"),
        F.max("sal").alias("kept_sal"),
    )
    return grouped.where(F.col("rows") >= 2)


def manager_team_summary(staff: DataFrame) -> DataFrame:
    """Per manager id: report rows, distinct names, payroll and whether the id exists."""
    teams = _reports(staff).groupBy("mgr").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("ename").alias("distinct_names"),
        agg.checked_sum("sal").alias("total_report_sal"),
        F.max("sal").alias("max_report_sal"),
    )
    ids = staff.select(F.col("empno").alias("mgr")).distinct().withColumn("known", F.lit(True))
    return teams.join(ids, "mgr", "left").select(
        "mgr", "report_rows", "distinct_names", "total_report_sal", "max_report_sal",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def unknown_manager_refs(staff: DataFrame) -> DataFrame:
    """Manager ids that match no employee id, with the rows naming each."""
    counts = _reports(staff).groupBy("mgr").agg(F.count(F.lit(1)).alias("report_rows"))
    ids = staff.select(F.col("empno").alias("mgr")).distinct()
    return counts.join(ids, "mgr", "left_anti")


# --- budget roll-up and outliers ---------------------------------------------


def payroll_rollup(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and payroll per city, department name and job, with subtotals.

    level 3 is one row per (loc, dname, job), 2 per (loc, dname), 1 per loc and 0 the
    grand total; columns a level does not group by are NULL. A NULL city is a group
    of its own, told from a subtotal by its level only.
    """
    places = broadcast_if_small(departments.select("deptno", "dname", "loc"))
    joined = staff.select("deptno", "job", "sal").join(places, "deptno")
    # Every level is added up from the few rows of the finest one.
    finest = joined.groupBy("loc", "dname", "job").agg(F.count(F.lit(1)).alias("n"), agg.checked_sum("sal").alias("total"))
    kept = 3 - F.bit_count(F.grouping_id())
    totals = finest.rollup("loc", "dname", "job").agg(
        kept.cast("int").alias("level"), F.sum("n").alias("headcount"), agg.checked_sum("total").alias("total_sal")
    )
    return totals.where("headcount is not null").select(
        "level", "loc", "dname", "job", "headcount", "total_sal",
        agg.truncated_div("total_sal", "headcount").cast("long").alias("avg_sal"),
    )


def salary_outliers_by_job(staff: DataFrame, spread: int = 3) -> DataFrame:
    """Rows paid further from their job's quartiles than ``spread`` times the quartile distance.

    The quartiles are the salaries at positions ceil(k/4) and ceil(3k/4) of the job's k rows.
    """
    counts = staff.groupBy("job", "sal").agg(F.count(F.lit(1)).alias("n"))
    placed = running_counts(counts, "job", "sal")
    reached = lambda quarter: F.min(F.when(F.col("upto") * 4 >= F.col("group_total") * quarter, F.col("sal")))
    quartiles = placed.groupBy("job").agg(reached(1).alias("q1"), reached(3).alias("q3"))
    width = spread * (F.col("q3") - F.col("q1"))
    outside = (F.col("sal") > F.col("q3") + width) | (F.col("sal") < F.col("q1") - width)
    return staff.select("empno", "ename", "job", "sal").join(quartiles, "job").where(outside).select(
        "empno", "ename", "job", "sal", "q1", "q3"
    )

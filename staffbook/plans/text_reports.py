"""The six reports computed straight from export lines.

``lines`` is a DataFrame with a ``line`` column, one row per line of the
employee export files, from ``sources.text.read_emp_text`` or from a stored
table of lines. ``dept_lines`` has (line_no, line) for the lookup file.

Each report parses only the fields it reads, where it reads them:

* the department reports need all eight fields (they join on the eighth) and
  parse the salary after the join, so only a joined line's bad salary fails;
* the earliest-hire report never reads the salary;
* the remaining reports fail on any bad salary, since every line's salary
  takes part in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.dates import DEFAULT_START_YEAR, parse_hire_date
from staffbook.operators import aggregates as agg
from staffbook.operators.joins import broadcast_bounded, join_dept
from staffbook.plans import reports
from staffbook.sources.departments import dept_lookup
from staffbook.sources.employees import manager, raw_emp, require_full_line, salary


def dept_key(deptno: str = "deptno") -> Column:
    """The join key of a raw line: its eighth field, failing on a shorter line.

    The field always exists once the length check passes; the coalesce only
    tells the optimizer the key is never NULL, so no separate not-null filter
    (which would split every line a second time) is added before the join.
    """
    return F.coalesce(require_full_line(F.col(deptno), "deptno"), F.lit(""))


def _joined(lines: DataFrame, dept_lines: DataFrame, *cols: str) -> DataFrame:
    raw = raw_emp(lines).select(dept_key().alias("deptno"), *cols)
    return join_dept(raw, dept_lookup(dept_lines), bound=dept_lines)


def dept_salary_sum(lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Total salary per department name: (dname, total_sal)."""
    joined = _joined(lines, dept_lines, "sal_text").select("dname", salary().alias("sal"))
    return agg.salary_totals(joined, ["dname"]).select("dname", "total_sal")


def dept_salary_avg(lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Headcount and truncated mean salary per department name."""
    joined = _joined(lines, dept_lines, "sal_text").select("dname", salary().alias("sal"))
    totals = agg.with_truncated_avg(agg.salary_totals(joined, ["dname"]))
    return totals.select("dname", "headcount", "avg_sal")


def dept_earliest_hire(
    lines: DataFrame, dept_lines: DataFrame, start_year: int = DEFAULT_START_YEAR
) -> DataFrame:
    """The earliest-hired employee per department name: (dname, ename, hiredate).

    A department with any unreadable date is left out.
    """
    joined = _joined(lines, dept_lines, "ename", "hire_text").select(
        "dname", "ename", parse_hire_date(F.col("hire_text"), start_year).alias("hiredate")
    )
    groups = agg.drop_bad_date_groups(agg.earliest_per_group(joined, ["dname"]))
    return groups.select("dname", "ename", "hiredate")


def emp_with_salary(lines: DataFrame) -> DataFrame:
    """(empno, ename, mgr, sal) for every line; a bad salary fails the job."""
    return raw_emp(lines).select("empno", "ename", manager().alias("mgr"), salary().alias("sal"))


def paid_above_manager(lines: DataFrame) -> DataFrame:
    """Employees paid strictly more than their direct manager: (ename, sal)."""
    return reports.paid_above_manager(emp_with_salary(lines))


def salary_sort(lines: DataFrame) -> DataFrame:
    """Every line's (position, ename, sal), lowest salary first."""
    return reports.salary_sort(emp_with_salary(lines).select("ename", "sal"))


def top_salaries(lines: DataFrame, n: int = reports.TOP_SALARIES) -> DataFrame:
    """The ``n`` best-paid lines, highest first: (rank, ename, sal)."""
    return reports.top_salaries(emp_with_salary(lines).select("ename", "sal"), n)


def payroll_by_month_end(lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Headcount and payroll per department name at each month's end.

    An employee counts with their latest line among the files landed by then. Only the
    months in which an employee's latest line changes are looked at: each change adds the
    new line to its department and takes the old one away, and running totals fill the
    months between. A department without employees at a month's end has no row.
    """
    arrival = ("file_time", "file_name", "line_no")
    raw = raw_emp(lines, keep=arrival).select(
        "empno",
        F.trunc(F.col("file_time").cast("date"), "month").alias("month"),
        F.struct(dept_key().alias("deptno"), "sal_text").alias("line"),
        F.struct(*arrival).alias("arrival"),
    )
    changes = raw.groupBy("empno", "month").agg(F.max_by("line", "arrival").alias("line")).select(
        "month", "line.*", F.lead("month").over(Window.partitionBy("empno").orderBy("month")).alias("until")
    )
    known = join_dept(changes, dept_lookup(dept_lines), bound=dept_lines).select("dname", "month", "until", salary().alias("sal"))
    step = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("n"), (F.col("sal") * sign).alias("sal"))
    steps = known.select("dname", F.explode(F.array(step("month", 1), step("until", -1))).alias("_s")).select("dname", "_s.*")
    # From here on there is at most one row per department name and month.
    moved = steps.where("month is not null").groupBy("dname", "month").agg(F.sum("n").alias("n"), agg.checked_sum("sal").alias("sal"))
    by_month = Window.partitionBy("dname").orderBy("month")
    last = lines.agg(F.trunc(F.max("file_time").cast("date"), "month")).first()[0]
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date"))
    totals = moved.select(
        "dname", "month", until.alias("until"), F.sum("n").over(by_month).alias("headcount"), F.sum("sal").over(by_month).alias("total_sal")
    ).where("headcount > 0")
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    return totals.select(months.alias("month"), "dname", "headcount", "total_sal")


BRIDGE = ("joined_sal", "adjusted_sal", "moved_in_sal", "moved_out_sal")


def payroll_change_bridge(lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """How each department name's payroll got from one month's end to the next.

    Columns: month, dname, opening_sal, joined_sal (employees without an earlier line), adjusted_sal
    (changed salaries), moved_in_sal, moved_out_sal (transfers) and closing_sal. An employee counts
    with their latest line landed by then, so each is compared only with their own line
    before, in the months in which a new one landed. A department name has a row for each month at whose
    start or end it has an employee. No lines give no rows.
    """
    arrival = ("file_time", "file_name", "line_no")
    raw = raw_emp(lines, keep=arrival).select(
        "empno",
        F.trunc(F.col("file_time").cast("date"), "month").alias("month"),
        F.struct(dept_key().alias("deptno"), "sal_text").alias("line"),
        F.struct(*arrival).alias("arrival"),
    )
    latest = raw.groupBy("empno", "month").agg(F.max_by("line", "arrival").alias("line")).select("empno", "month", "line.*")
    # `place` is null for an unknown department; only salaries of known ones are parsed.
    places = broadcast_bounded(dept_lookup(dept_lines).select("deptno", F.struct("dname").alias("place")), dept_lines)
    placed = latest.join(places, "deptno", "left").withColumn("now", F.when(F.col("place").isNotNull(), F.struct("place", salary().alias("sal"))))
    by_month = Window.partitionBy("empno").orderBy("month")
    turns = placed.select("month", "now", F.lag("now").over(by_month).alias("old"), (F.row_number().over(by_month) == 1).alias("is_new"))

    def move(side: str, heads: int, **amounts: Column) -> Column:
        parts = [amounts.get(name, F.lit(0)).cast("long").alias(name) for name in BRIDGE]
        return F.struct(F.col(f"{side}.place").alias("place"), F.lit(heads).alias("heads"), *parts)

    new_sal, old_sal = F.col("now.sal"), F.col("old.sal")
    moves = (
        F.when(F.col("is_new"), F.array(move("now", 1, joined_sal=new_sal)))
        .when(F.col("now.place") == F.col("old.place"), F.array(move("now", 0, adjusted_sal=new_sal - old_sal)))
        .otherwise(F.array(move("now", 1, moved_in_sal=new_sal), move("old", -1, moved_out_sal=old_sal)))
    )
    moved = turns.select("month", F.explode(moves).alias("_m")).select("month", "_m.*").where("place is not null")
    # From here on there is at most one row per department name and month.
    sums = moved.groupBy(F.col("place.dname").alias("dname"), "month").agg(
        F.sum("heads").alias("heads"), *[agg.checked_sum(name).alias(name) for name in BRIDGE]
    )
    so_far = Window.partitionBy("dname").orderBy("month")
    change = F.expr("joined_sal + adjusted_sal + moved_in_sal - moved_out_sal")
    last = lines.agg(F.trunc(F.max("file_time").cast("date"), "month")).first()[0]
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.lit(last).cast("date"))
    closed = sums.select(
        "*", change.alias("change"), F.sum(change).over(so_far).alias("closing_sal"), F.sum("heads").over(so_far).alias("staff"), until.alias("until")
    )
    # Months without any change follow the last one with a change for as long as the department has staff.
    months = F.sequence("month", F.when(F.col("staff") > 0, F.col("until")).otherwise(F.col("month")), F.expr("interval 1 month"))
    filled = closed.select(F.posexplode(months).alias("gap", "at"), "*")
    here = lambda name: F.when(F.col("gap") == 0, F.col(name)).otherwise(0).cast("long")
    return filled.select(
        F.col("at").alias("month"), "dname", (F.col("closing_sal") - here("change")).alias("opening_sal"), *[here(name).alias(name) for name in BRIDGE], "closing_sal"
    )

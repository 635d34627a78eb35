"""Whole report jobs: export files in, a report folder out.

``run_report`` reads every employee path given (files, folders or
globs, as one bag of lines), computes a report with ``text_reports``,
refuses an output folder that overlaps any input, replaces the output
folder, and writes the report's lines in the report's order. It returns the
result rows as a DataFrame.

``report_lines`` renders all six reports as tagged text lines, the same
lines the jobs write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.functions import render
from staffbook.operators.ordering import splittable_sort
from staffbook.plans import text_reports as tr
from staffbook.sinks.reports import guard_output, write_lines, write_single_file
from staffbook.sources.text import read_dept_text, read_emp_text

REPORTS = (
    "dept_salary_sum",
    "dept_salary_avg",
    "dept_earliest_hire",
    "paid_above_manager",
    "salary_sort",
    "top_salaries",
)


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


# How each report writes a row, and the order of its lines.
LINES = {
    "dept_salary_sum": (render.salary_sum_line, ("dname",)),
    "dept_salary_avg": (render.salary_avg_line, ("dname",)),
    "dept_earliest_hire": (render.earliest_hire_line, ("dname",)),
    "paid_above_manager": (render.name_salary_line, ("ename", "sal")),
    "salary_sort": (render.name_salary_line, ("sal", "ename")),
    "top_salaries": (render.name_salary_line, ("rank",)),
}


def line_and_order(report: str) -> tuple[Column, list[Column]]:
    """The line of a result row and the columns that order the written report."""
    if report not in LINES:
        raise ValueError(f"unknown report {report!r}")
    line, order = LINES[report]
    return line(), [F.col(c) for c in order]


def rendered(report: str, result: DataFrame) -> DataFrame:
    """One ``line`` per result row, in the order the report is written."""
    line, order = line_and_order(report)
    ordered = splittable_sort(result, order) if report == "salary_sort" else result.orderBy(*order)
    return ordered.select(line.alias("line"))


def compute(report: str, lines: DataFrame, dept_lines: DataFrame | None = None) -> DataFrame:
    """The result rows of one report over export lines."""
    if report == "dept_salary_sum":
        return tr.dept_salary_sum(lines, dept_lines)
    if report == "dept_salary_avg":
        return tr.dept_salary_avg(lines, dept_lines)
    if report == "dept_earliest_hire":
        return tr.dept_earliest_hire(lines, dept_lines)
    if report == "paid_above_manager":
        return tr.paid_above_manager(lines)
    if report == "salary_sort":
        return tr.salary_sort(lines)
    if report == "top_salaries":
        return tr.top_salaries(lines)
    raise ValueError(f"unknown report {report!r}")


def _for_rendering(report: str, lines: DataFrame, dept_lines: DataFrame | None) -> DataFrame:
    # The written salary order needs no position column: one range sort is enough.
    if report == "salary_sort":
        return tr.emp_with_salary(lines).select("ename", "sal")
    return compute(report, lines, dept_lines)


def report_lines(lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Every output line of the six reports, in no particular order: (report, line)."""
    out = None
    for report in REPORTS:
        line, _ = line_and_order(report)
        part = _for_rendering(report, lines, dept_lines).select(F.lit(report).alias("report"), line.alias("line"))
        out = part if out is None else out.unionByName(part)
    return out


def run_report(
    spark: SparkSession,
    report: str,
    emp_paths: str | Sequence[str],
    out_dir: str,
    dept_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Run one report job from files and write its folder; returns the result rows.

    With ``single_file`` the folder holds exactly one data file whose line
    order is the report order (one writer task); otherwise the lines are
    spread over part files whose name order is the report order.
    """
    inputs = _paths(emp_paths) + ([dept_path] if dept_path else [])
    guard_output(out_dir, inputs)
    lines = read_emp_text(spark, emp_paths)
    dept_lines = read_dept_text(spark, dept_path) if dept_path else None
    if report in REPORTS[:3] and dept_lines is None:
        raise ValueError(f"{report} needs the department lookup file")
    result = _for_rendering(report, lines, dept_lines)
    if single_file:
        write_single_file(result, *line_and_order(report), out_dir, inputs=inputs)
    else:
        write_lines(rendered(report, result), out_dir, inputs=inputs)
    return compute(report, lines, dept_lines)

"""Table-level entry points: one function per query, taking (spark, tables_dir).

``tables_dir`` is a folder of Parquet tables (see ``sources.tables``). Each
function reads the tables it needs and returns the result DataFrame; the
text-report queries treat the ``emp_lines`` table as the export files, one
row per line, exactly as ``spark.read.text`` would deliver them.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from staffbook.plans import analytics, audits, hierarchy, incremental, jobs, pay_review, quality, reports, stand_ins, text_reports
from staffbook.functions.fields import has_manager
from staffbook.operators import joins
from staffbook.session import scratch_path
from staffbook.sinks.reports import read_lines, read_numbered_lines, write_lines, write_single_file, write_table
from staffbook.sources import tables
from staffbook.sources.departments import dept_lookup
from staffbook.sources.employees import typed_emp, with_source_file
from staffbook.sources.text import select_files

# --- the six report jobs over export lines ----------------------------------


def dept_salary_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary per department name from the export lines and the lookup lines."""
    return text_reports.dept_salary_sum(tables.emp_lines(spark, tables_dir), tables.dept_lines(spark, tables_dir))


def dept_salary_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and truncated mean salary per department name from the export lines."""
    return text_reports.dept_salary_avg(tables.emp_lines(spark, tables_dir), tables.dept_lines(spark, tables_dir))


def dept_earliest_hire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest hire per department name from the export lines; names with an unreadable date are left out."""
    return text_reports.dept_earliest_hire(tables.emp_lines(spark, tables_dir), tables.dept_lines(spark, tables_dir))


def paid_above_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export-line report groups paid strictly more than their direct manager."""
    return text_reports.paid_above_manager(tables.emp_lines(spark, tables_dir))


def salary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line's name and salary with its place in the ascending salary order."""
    return text_reports.salary_sort(tables.emp_lines(spark, tables_dir))


def top_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-paid export lines, highest first."""
    return text_reports.top_salaries(tables.emp_lines(spark, tables_dir))


def payroll_by_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and payroll per department name at each month's end, written and read back."""
    lines, dept_lines = tables.emp_lines(spark, tables_dir), tables.dept_lines(spark, tables_dir)
    out = scratch_path(spark, "month-end")
    write_table(text_reports.payroll_by_month_end(lines, dept_lines), out, inputs=[tables_dir])
    return spark.read.parquet(out)


def payroll_change_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each department name's payroll moved from month to month, written and read back."""
    lines, dept_lines = tables.emp_lines(spark, tables_dir), tables.dept_lines(spark, tables_dir)
    out = scratch_path(spark, "payroll-bridge")
    write_table(text_reports.payroll_change_bridge(lines, dept_lines), out, inputs=[tables_dir])
    return spark.read.parquet(out)


def pseudonymised_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export lines without real names and ids, also written as files under their original names.

    The secret comes from the environment variable STAFFBOOK_SECRET. Without it each run draws a new one, which nobody keeps.
    """
    secret = os.environ.get("STAFFBOOK_SECRET") or secrets.token_hex(32)
    copy = stand_ins.pseudonymised_lines(tables.emp_lines(spark, tables_dir), secret.encode())
    stand_ins.write_export_files(copy, scratch_path(spark, "test-exports"), inputs=[tables_dir])
    return copy


def render_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines of all six reports, tagged by report."""
    return jobs.report_lines(tables.emp_lines(spark, tables_dir), tables.dept_lines(spark, tables_dir))


# --- scans ------------------------------------------------------------------


def scan_emp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export lines parsed into typed employee rows."""
    return typed_emp(tables.emp_lines(spark, tables_dir))


def scan_dept_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup lines as one row per department id, the last line winning."""
    return dept_lookup(tables.dept_lines(spark, tables_dir))


def scan_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed employee rows tagged with the base name of their export file."""
    emp = typed_emp(tables.emp_lines(spark, tables_dir), keep=["file_name"])
    return with_source_file(emp).select("empno", "ename", "mgr", "sal", "deptno", "source_file")


def union_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """North files and a pattern matching every file, read as one bag."""
    lines = tables.emp_lines(spark, tables_dir).select("file_name", "line_no", "line")
    return select_files(lines, ["*_north_*", "*"])


def normalize_hire_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export line's hire-date text and calendar date."""
    return quality.normalize_hire_dates(tables.emp_lines(spark, tables_dir))


# --- sinks ------------------------------------------------------------------


def sink_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the department totals as tab-separated lines, then read the folder back."""
    out = scratch_path(spark, "sink-tsv")
    result = dept_salary_sum(spark, tables_dir)
    write_lines(jobs.rendered("dept_salary_sum", result), out)
    return read_lines(spark, out)


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the salary order, then the top three over it into the same folder."""
    lines = tables.emp_lines(spark, tables_dir)
    out = scratch_path(spark, "sink-overwrite")
    source = tables.table_path(tables_dir, "emp_lines")
    write_lines(jobs.rendered("salary_sort", text_reports.emp_with_salary(lines)), out, inputs=[source])
    write_lines(jobs.rendered("top_salaries", text_reports.top_salaries(lines)), out, inputs=[source])
    return read_lines(spark, out)


def sink_sorted_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the salary order as exactly one text file and read it back numbered."""
    lines = tables.emp_lines(spark, tables_dir)
    out = scratch_path(spark, "sink-sorted")
    write_single_file(text_reports.emp_with_salary(lines), *jobs.line_and_order("salary_sort"), out)
    return read_numbered_lines(spark, out)


# --- checks on export and lookup lines ---------------------------------------


def validate_emp_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each export line; lines the reports would fail on go to a quarantine folder."""
    quarantine = scratch_path(spark, "quarantine")
    return quality.validate_emp_lines(
        tables.emp_lines(spark, tables_dir), tables.dept_lines(spark, tables_dir), quarantine
    )


def validate_dept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each lookup line: empty, too short, superseded, without location."""
    return quality.validate_dept_lines(tables.dept_lines(spark, tables_dir))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: landing time, lines, distinct ids, total salary and largest line number."""
    return quality.file_manifest(tables.emp_lines(spark, tables_dir))


def salary_changes_between_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids whose lines carry several salaries, first and latest in arrival order."""
    return quality.salary_changes_between_files(tables.emp_lines(spark, tables_dir))


# --- the reports over the typed tables ----------------------------------------


def staff_dept_salary_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary per department name over the typed tables."""
    return reports.dept_salary_sum(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def staff_dept_salary_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and truncated mean salary per department name over the typed tables."""
    return reports.dept_salary_avg(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def staff_dept_earliest_hire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest hire per department name over the typed tables; names with a missing date are left out."""
    return reports.dept_earliest_hire(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def staff_paid_above_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff report groups paid strictly more than their direct manager."""
    return reports.paid_above_manager(tables.staff(spark, tables_dir))


def staff_salary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row's name and salary with its place in the ascending salary order."""
    return reports.salary_sort(tables.staff(spark, tables_dir))


def staff_top_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-paid staff rows, highest first."""
    return reports.top_salaries(tables.staff(spark, tables_dir))


def salary_sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row's name and salary with its place in the descending salary order."""
    return reports.salary_sort(tables.staff(spark, tables_dir), descending=True)


def top_salaries_n(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The n best-paid staff rows, highest first."""
    return reports.top_salaries(tables.staff(spark, tables_dir), n)


# --- operators on the typed tables -------------------------------------------


def known_dept_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows whose department id exists."""
    staff = tables.staff(spark, tables_dir)
    return joins.known_dept(staff, tables.departments(spark, tables_dir)).select(*staff.columns)


def unmatched_dept_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows whose department id does not exist, which the department join drops."""
    staff = tables.staff(spark, tables_dir)
    return joins.unknown_dept(staff, tables.departments(spark, tables_dir)).select(*staff.columns)


def filter_has_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows that name a manager (not null, empty or whitespace)."""
    return tables.staff(spark, tables_dir).where(has_manager("mgr"))


def join_dept_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with their department name; unknown department ids drop out."""
    staff = tables.staff(spark, tables_dir)
    return joins.join_dept(staff, tables.departments(spark, tables_dir)).select(*staff.columns, "dname")


def join_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report groups (manager id, name) with their top salary and the manager's salary."""
    return joins.join_manager(tables.staff(spark, tables_dir))


def dedupe_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (manager id, report name) with the top salary."""
    return joins.dedupe_reports(tables.staff(spark, tables_dir))


def drop_bad_date_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department names whose staff all have a hire date, with their headcount."""
    return analytics.drop_bad_date_groups(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


# --- analytics -----------------------------------------------------------------


def dept_payroll_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payroll summary row per department name."""
    return analytics.dept_payroll_report(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def dept_salary_sum_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and total salary per department id, ids sharing a name kept apart."""
    return analytics.dept_salary_sum_by_id(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def salary_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and payroll per department name and 1000-wide salary band."""
    return analytics.salary_band_counts(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def hires_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires and truncated mean salary per department name and hire year."""
    return analytics.hires_per_year(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def dept_salary_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median salary per department name."""
    return analytics.dept_salary_median(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def dept_salary_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined staff row with its salary rank inside its department name."""
    return analytics.dept_salary_rank(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def top_salaries_per_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-paid rows of each department name."""
    return analytics.top_salaries_per_dept(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def above_dept_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows paid more than the truncated mean of their department name."""
    return analytics.above_dept_average(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def approx_dept_salary_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median salary per department name from a quantile sketch."""
    return analytics.approx_dept_salary_median(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def approx_distinct_names_per_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct employee names per department name."""
    return analytics.approx_distinct_names_per_dept(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def dept_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department names carried by several ids, with their staff rows."""
    return analytics.dept_name_collisions(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def empty_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments without staff."""
    return analytics.empty_departments(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def approx_salary_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary deciles over all staff rows."""
    return analytics.approx_salary_deciles(tables.staff(spark, tables_dir))


def approx_top_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty manager ids with the most direct report rows."""
    return analytics.approx_top_managers(tables.staff(spark, tables_dir))


def duplicate_empno(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids on several staff rows and how their rows differ."""
    return analytics.duplicate_empno(tables.staff(spark, tables_dir))


def repeated_report_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Manager id, report name) pairs on several rows, which collapse in the manager check."""
    return analytics.repeated_report_names(tables.staff(spark, tables_dir))


def manager_team_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manager id: direct report rows, names, payroll and whether the id exists."""
    return analytics.manager_team_summary(tables.staff(spark, tables_dir))


def unknown_manager_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manager ids that match no employee id, with the rows naming each."""
    return analytics.unknown_manager_refs(tables.staff(spark, tables_dir))


# --- the management graph ------------------------------------------------------


def management_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest management links from each employee id to a top."""
    return hierarchy.management_chain_depth(tables.staff(spark, tables_dir))


def management_chain_depth_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth statistics of the management chains per department name."""
    return hierarchy.management_chain_depth_by_dept(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def reporting_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest chain of managers from each employee id up to a top."""
    return hierarchy.reporting_chain(tables.staff(spark, tables_dir))


def transitive_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manager id: distinct direct reports and everyone below at any depth."""
    return hierarchy.transitive_report_counts(tables.staff(spark, tables_dir))


def manager_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids caught in a management loop, with the loop length."""
    return hierarchy.manager_cycles(tables.staff(spark, tables_dir))


def subtree_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manager id: everyone below at any depth, their total and top salary."""
    return hierarchy.subtree_payroll(tables.staff(spark, tables_dir))


def management_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of employee ids that all manage each other, directly or through others."""
    return hierarchy.management_knots(tables.staff(spark, tables_dir))


def approx_reports_below(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many people each manager id has below it at any depth."""
    return hierarchy.approx_reports_below(tables.staff(spark, tables_dir))


# --- stored tables kept up to date ------------------------------------------------


def current_staff_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every export file, in arrival order, into a new current-staff store."""
    store = scratch_path(spark, "current-staff")
    return incremental.current_staff_upsert(spark, tables.emp_lines(spark, tables_dir), store)


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every export file, in arrival order, into a new store of record histories."""
    store = scratch_path(spark, "employee-history")
    return incremental.employee_history(spark, tables.emp_lines(spark, tables_dir), store)


def incremental_dept_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add every export file, in arrival order, to a new store of department totals."""
    store = scratch_path(spark, "dept-totals")
    return incremental.incremental_dept_totals(
        spark, tables.emp_lines(spark, tables_dir), tables.dept_lines(spark, tables_dir), store
    )


def payroll_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and payroll by city, department name and job, with subtotals and a grand total."""
    return analytics.payroll_rollup(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def salary_outliers_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows whose salary is far outside the quartiles of their job."""
    return analytics.salary_outliers_by_job(tables.staff(spark, tables_dir))


# --- audits ------------------------------------------------------------------------


def manager_pay_at_raise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each salary change in the export lines with the manager's salary at that moment."""
    return audits.manager_pay_at_raise(tables.emp_lines(spark, tables_dir))


def misspelt_manager_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manager ids that match nobody, with the employee ids one typing error away."""
    return audits.misspelt_manager_refs(tables.staff(spark, tables_dir))


def pay_tenure_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff for whom nobody in the department has both longer service and lower pay."""
    return audits.pay_tenure_frontier(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir))


def export_salary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files whose salaries are distributed unlike those of the file before."""
    return audits.export_salary_drift(tables.emp_lines(spark, tables_dir))


def distinct_staff_by_file_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many different employees the export files of any span of months hold."""
    sketches = audits.store_file_sketches(spark, tables.emp_lines(spark, tables_dir), scratch_path(spark, "file-sketches"))
    return audits.distinct_staff_by_file_range(sketches)


def late_export_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose record an older, late export has overwritten; stores the repaired table."""
    return audits.late_export_repair(tables.emp_lines(spark, tables_dir), scratch_path(spark, "repaired-staff"), inputs=[tables_dir])


def expected_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each salary next to what job, department and length of service lead one to expect, written and read back."""
    out = scratch_path(spark, "expected-salary")
    write_table(pay_review.expected_salary(tables.staff(spark, tables_dir), tables.departments(spark, tables_dir)), out, inputs=[tables_dir])
    return spark.read.parquet(out)

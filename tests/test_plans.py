"""The physical plans have the shape the library is built for."""

import contextlib
import io
import os

import pytest

from staffbook import runs
from staffbook.plans import jobs, text_reports
from staffbook.sinks.reports import single_file_rows
from staffbook.sources import tables


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", ["dept_salary_sum", "dept_salary_avg", "dept_earliest_hire", "staff_dept_salary_sum", "join_dept_broadcast"])
def test_lookup_is_broadcast(spark, tables_dir, name):
    assert "BroadcastHashJoin" in _plan(getattr(runs, name)(spark, tables_dir))


@pytest.mark.parametrize("name", ["dept_salary_sum", "staff_dept_salary_avg", "dept_payroll_report"])
def test_aggregates_are_partial(spark, tables_dir, name):
    plan = _plan(getattr(runs, name)(spark, tables_dir))
    assert "partial_" in plan


def test_written_order_is_range_partitioned(spark, tables_dir):
    result = text_reports.emp_with_salary(tables.emp_lines(spark, tables_dir))
    plan = _plan(jobs.rendered("salary_sort", result))
    assert "rangepartitioning" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["salary_sort", "staff_salary_sort", "salary_sort_desc"])
def test_positions_gather_one_row_per_partition_only(spark, tables_dir, name):
    assert _plan(getattr(runs, name)(spark, tables_dir)).count("SinglePartition") <= 1


def test_single_file_sorts_after_its_last_exchange(spark, tables_dir):
    result = text_reports.emp_with_salary(tables.emp_lines(spark, tables_dir))
    _, order = jobs.line_and_order("salary_sort")
    steps = [x for x in _plan(single_file_rows(result, order)).splitlines() if "Sort [" in x or "Exchange" in x]
    assert "Sort [sal" in steps[0]


def test_rendering_does_not_sort_all_lines(spark, tables_dir):
    assert "rangepartitioning" not in _plan(runs.render_reports(spark, tables_dir))


@pytest.mark.parametrize("name", ["top_salaries", "staff_top_salaries", "top_salaries_n", "approx_top_managers"])
def test_top_n_is_take_ordered(spark, tables_dir, name):
    assert "TakeOrderedAndProject" in _plan(getattr(runs, name)(spark, tables_dir))


def test_per_department_top_n_limits_before_shuffle(spark, tables_dir):
    assert "WindowGroupLimit" in _plan(runs.top_salaries_per_dept(spark, tables_dir))


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(runs.staff_dept_salary_sum(spark, tables_dir))
    assert "ReadSchema: struct<sal:bigint,deptno:string>" in plan


@pytest.mark.parametrize("name", ["dept_salary_sum", "paid_above_manager", "salary_sort", "validate_emp_lines", "dept_salary_rank", "file_manifest"])
def test_no_python_in_plans(spark, tables_dir, name):
    plan = _plan(getattr(runs, name)(spark, tables_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan

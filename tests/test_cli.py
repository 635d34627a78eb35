"""The command line runs a report job and refuses bad arguments."""

import os

import pytest

from staffbook.cli import main, parse_args
from tests.fixtures import SAMPLE_DEPT, SAMPLE_EMP, SAMPLE_EXPECTED, write


def test_cli_writes_report(spark, scratch):
    emp = write(scratch, "emp.txt", SAMPLE_EMP)
    dept = write(scratch, "dept.txt", SAMPLE_DEPT)
    assert main(["dept_salary_avg", "--dept", dept, "--out", f"{scratch}/out", emp]) == 0
    parts = sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("part-"))
    lines = [line for p in parts for line in open(f"{scratch}/out/{p}", encoding="utf-8").read().splitlines()]
    assert lines == SAMPLE_EXPECTED["dept_salary_avg"]


def test_cli_requires_output_and_lookup():
    with pytest.raises(SystemExit):
        parse_args(["salary_sort", "emp.txt"])
    with pytest.raises(SystemExit):
        parse_args(["dept_salary_sum", "--out", "o", "emp.txt"])


def test_cli_single_file(spark, scratch):
    emp = write(scratch, "emp.txt", SAMPLE_EMP)
    assert main(["salary_sort", "--single-file", "--out", f"{scratch}/out", emp]) == 0
    parts = [f for f in os.listdir(f"{scratch}/out") if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(f"{scratch}/out/{parts[0]}", encoding="utf-8").read().splitlines()
    assert lines == SAMPLE_EXPECTED["salary_sort"]

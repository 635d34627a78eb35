"""Readers for the Parquet tables of one data set.

A data set is a folder holding one ``<name>.parquet`` per table:

* ``emp_lines`` (file_name, line_no, line, file_time): the employee export
  files, one row per line.
* ``dept_lines`` (line_no, line): the department lookup file, one row per line.
* ``staff``: typed employee rows (empno, ename, job, mgr, hiredate, sal, comm, deptno).
* ``departments``: typed department rows (deptno, dname, loc).

Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def emp_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emp_lines")


def dept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dept_lines")


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")

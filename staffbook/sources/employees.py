"""Employee rows from export lines.

``raw_emp`` splits each line into text fields and never fails; the report
jobs then parse only the fields they use, at the point they use them, so a
bad value fails exactly the jobs that read it. ``typed_emp`` is the full,
strict parse into the typed employee schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffbook.functions import fields as fx
from staffbook.functions.dates import DEFAULT_START_YEAR, parse_hire_date

EMP_SCHEMA = T.StructType(
    [
        T.StructField("empno", T.StringType(), False),
        T.StructField("ename", T.StringType(), False),
        T.StructField("job", T.StringType(), True),
        T.StructField("mgr", T.StringType(), True),
        T.StructField("hiredate", T.DateType(), True),
        T.StructField("sal", T.LongType(), False),
        T.StructField("comm", T.LongType(), True),
        T.StructField("deptno", T.StringType(), False),
    ]
)

EMP_COLUMNS = [f.name for f in EMP_SCHEMA.fields]


def raw_emp(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """Split export lines into text fields; missing fields are NULL.

    Columns: ``keep``..., n_fields, empno, ename, job, mgr_text, hire_text,
    sal_text, comm_text, deptno.
    """
    parts = fx.split_fields(line_col)
    return lines.select(*keep, parts.alias("_f")).select(
        *keep,
        F.size("_f").alias("n_fields"),
        fx.field(F.col("_f"), fx.EMPNO).alias("empno"),
        fx.field(F.col("_f"), fx.ENAME).alias("ename"),
        fx.field(F.col("_f"), fx.JOB).alias("job"),
        fx.field(F.col("_f"), fx.MGR).alias("mgr_text"),
        fx.field(F.col("_f"), fx.HIREDATE).alias("hire_text"),
        fx.field(F.col("_f"), fx.SAL).alias("sal_text"),
        fx.field(F.col("_f"), fx.COMM).alias("comm_text"),
        fx.field(F.col("_f"), fx.DEPTNO).alias("deptno"),
    )


def require_full_line(value: Column, what: str) -> Column:
    """``value`` when the line has all eight fields; otherwise the job fails."""
    return F.when(F.col("n_fields") >= fx.EMP_FIELD_COUNT, value).otherwise(
        F.raise_error(F.lit(f"employee line has fewer than {fx.EMP_FIELD_COUNT} fields ({what})"))
    )


def salary(sal_text: str = "sal_text") -> Column:
    """The strict 64-bit salary of a raw row; a bad salary fails the job."""
    return fx.strict_long(F.col(sal_text), "salary")


def manager(mgr_text: str = "mgr_text") -> Column:
    """The manager id: NULL when the field is empty, whitespace kept."""
    return fx.empty_to_null(F.col(mgr_text))


def typed_emp(
    lines: DataFrame,
    keep: Sequence[str] = (),
    start_year: int = DEFAULT_START_YEAR,
    line_col: str = "line",
) -> DataFrame:
    """Parse export lines into the typed employee schema, one row per line.

    Fails on a line with fewer than eight fields or a salary that is not an
    optional sign and digits. Unreadable dates and commissions become NULL;
    fields after the eighth are ignored.
    """
    raw = raw_emp(lines, keep, line_col)
    return raw.select(
        *keep,
        require_full_line(F.col("empno"), "empno").alias("empno"),
        F.col("ename"),
        F.col("job"),
        manager().alias("mgr"),
        parse_hire_date(F.col("hire_text"), start_year).alias("hiredate"),
        require_full_line(salary(), "sal").alias("sal"),
        fx.lenient_long(F.col("comm_text")).alias("comm"),
        require_full_line(F.col("deptno"), "deptno").alias("deptno"),
    )


def with_source_file(emp: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Replace the file path column with the base name of the file."""
    return emp.withColumn("source_file", fx.base_name(file_col)).drop(file_col)

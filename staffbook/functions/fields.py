"""Column expressions for the comma-delimited export lines.

The export files have no header, quoting or escaping. A line is split on
every comma after its trailing empty fields are dropped, so ``a,b,,`` has
two fields and ``a,,b`` has three. Everything here is a plain Spark column
expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions of the employee fields in a line.
EMPNO, ENAME, JOB, MGR, HIREDATE, SAL, COMM, DEPTNO = range(8)
EMP_FIELD_COUNT = 8

# Positions of the department fields in a lookup line.
DEPT_DEPTNO, DEPT_DNAME, DEPT_LOC = range(3)

# A whole number as the report jobs accept it: an optional sign and ASCII digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# A character that is neither Java whitespace nor a Unicode space separator.
NON_BLANK_CHAR = r"[^\p{javaWhitespace}\p{Z}]"


def split_fields(line: Column | str) -> Column:
    """Split a line on commas after dropping its trailing empty fields.

    Trailing commas are trimmed as characters, not with a regular
    expression, which keeps the per-line cost of every parse low.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (0-based) or NULL when the line is shorter."""
    return F.get(fields, pos)


def required_field(fields: Column, pos: int, what: str) -> Column:
    """Field ``pos``, raising when the line has too few fields to hold it."""
    return F.when(F.size(fields) > pos, F.get(fields, pos)).otherwise(
        F.raise_error(F.lit(f"line has no field {pos} ({what})"))
    )


def is_whole_number(text: Column) -> Column:
    """True when the text is an optional sign followed by digits that fit 64 bits."""
    return F.coalesce(text.rlike(WHOLE_NUMBER) & text.try_cast("long").isNotNull(), F.lit(False))


def strict_long(text: Column, what: str) -> Column:
    """Parse a whole number; any other text (blank, padded, decimal, too long) raises."""
    return F.when(is_whole_number(text), text.try_cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a whole number in {what}: "), F.coalesce(text, F.lit("<missing>"))))
    )


def lenient_long(text: Column) -> Column:
    """Parse a whole number, or NULL for anything else. Never fails."""
    return F.when(is_whole_number(text), text.try_cast("long"))


def has_manager(mgr: Column | str) -> Column:
    """True when a manager id is non-null and holds a non-whitespace character."""
    mgr = F.col(mgr) if isinstance(mgr, str) else mgr
    return F.coalesce(mgr.rlike(NON_BLANK_CHAR), F.lit(False))


def empty_to_null(text: Column) -> Column:
    """NULL for an empty string; any other text, whitespace included, is kept."""
    return F.when(text != "", text)


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)$", 1)

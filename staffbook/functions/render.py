"""The text lines of the six reports.

Values are substituted verbatim: names pass unchanged, numbers are plain
decimals with a leading '-' when negative, dates are ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def _text(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def salary_sum_line(dname="dname", total_sal="total_sal") -> Column:
    """``dname<TAB>total_sal``"""
    return F.concat(_text(dname), F.lit(TAB), _text(total_sal))


def salary_avg_line(dname="dname", headcount="headcount", avg_sal="avg_sal") -> Column:
    """``dname<TAB>dept memberNum :headcount avg salary :avg_sal``"""
    return F.concat(
        _text(dname), F.lit(TAB), F.lit("dept memberNum :"), _text(headcount),
        F.lit(" avg salary :"), _text(avg_sal),
    )


def earliest_hire_line(dname="dname", ename="ename", hiredate="hiredate") -> Column:
    """``dname<TAB>the earliest emp :ename date =yyyy-MM-dd``"""
    date = F.col(hiredate) if isinstance(hiredate, str) else hiredate
    return F.concat(
        _text(dname), F.lit(TAB), F.lit("the earliest emp :"), _text(ename),
        F.lit(" date ="), F.date_format(date, "yyyy-MM-dd"),
    )


def name_salary_line(ename="ename", sal="sal") -> Column:
    """``ename<TAB>sal``"""
    return F.concat(_text(ename), F.lit(TAB), _text(sal))

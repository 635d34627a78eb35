"""Grouped aggregates shared by the reports.

All of them are algebraic (sum, count, min, max over structs), so Spark
computes them partially before the shuffle: a department holding a third of
all rows costs one partial row per task, not one task holding the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_sum(col: str | Column) -> Column:
    """A 64-bit sum that raises on overflow whatever the session's ANSI setting.

    ``try_sum`` gives NULL on overflow; the inputs here are never NULL, so a
    NULL total can only mean an overflow.
    """
    total = F.try_sum(col)
    return F.when(total.isNotNull(), total).otherwise(F.raise_error(F.lit("64-bit salary total overflows"))).cast("long")


def truncated_div(numerator: str, denominator: str) -> Column:
    """Integer division truncated toward zero (-7 / 2 is -3)."""
    return F.expr(f"`{numerator}` div `{denominator}`")


def salary_totals(emp: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: headcount (rows, repeats counted) and 64-bit total_sal.

    Sums are 64-bit and an overflow raises instead of wrapping.
    """
    return emp.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("headcount"),
        checked_sum("sal").alias("total_sal"),
    )


def with_truncated_avg(totals: DataFrame) -> DataFrame:
    """Add avg_sal = total_sal div headcount."""
    return totals.withColumn("avg_sal", truncated_div("total_sal", "headcount").cast("long"))


def earliest_per_group(emp: DataFrame, keys: Sequence[str], date: str = "hiredate", name: str = "ename") -> DataFrame:
    """Per group: the earliest date and the byte-smallest name with it.

    Also returns ``rows`` and ``dated_rows`` so callers can tell whether any
    date in the group was missing. The arg-min is ``min(struct(date, name))``,
    which Spark aggregates partially.
    """
    return emp.groupBy(*keys).agg(
        F.min(F.struct(F.col(date).alias("d"), F.col(name).alias("n"))).alias("_first"),
        F.count(F.lit(1)).alias("rows"),
        F.count(date).alias("dated_rows"),
    ).select(
        *keys,
        F.col("_first.n").alias(name),
        F.col("_first.d").alias(date),
        "rows",
        "dated_rows",
    )


def drop_bad_date_groups(groups: DataFrame) -> DataFrame:
    """Keep the groups in which every row had a readable date."""
    return groups.where(F.col("rows") == F.col("dated_rows"))

"""What each salary should be, given job, department and length of service."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.operators.joins import broadcast_if_small, join_dept
from staffbook.session import stored

# Directions in which the data say less than this, relative to the clearest one, are left alone.
LEAST_SIGNAL = 1e-11


def _products_within_jobs(names: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per task: the products of each job's totals divided by its rows, added up over the task's jobs."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((names + 2, names + 2))
        for jobs in batches:
            totals = np.zeros((len(jobs), names + 2))
            for row, (ids, counts) in enumerate(zip(jobs["ids"], jobs["counts"])):
                totals[row, ids] = counts
            totals[:, names:] = jobs[["days", "log_sal"]]
            total += totals.T @ (totals / jobs["n"].to_numpy()[:, None])
        at = np.nonzero(total)
        yield pd.DataFrame({"a": at[0], "b": at[1], "product": total[at]})

    return add_up


def expected_salary(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Each salary next to the one that job, department name and hire date lead one to expect.

    Columns: empno, job, dname, sal, expected_sal and ratio (sal / expected_sal), one row per staff row with a
    known department, a hire date and a salary above 0. The model is the least-squares fit of ln(sal) by a constant
    per job, a constant per department name and one rate per day of service.

    All rows are first added up per job and department name. The job constants are then eliminated, which leaves one
    equation per department name, solved on the driver: its memory grows with the square of the number of
    names in the lookup, and with nothing else.
    """
    kept = join_dept(staff.where("sal > 0 and hiredate is not null"), departments).select(
        "empno", "job", "dname", "sal", F.unix_date("hiredate").cast("double").alias("days"), F.log("sal").alias("log_sal")
    )
    # Figures near 0 keep the sums exact.
    middle = kept.agg(F.avg("days"), F.avg("log_sal"), F.stddev_pop("days")).first()
    if middle[0] is None:
        return kept.select("empno", "job", "dname", "sal", F.lit(0.0).alias("expected_sal"), F.lit(0.0).alias("ratio"))
    days = (F.col("days") - middle[0]) / (middle[2] or 1.0)
    near = kept.withColumns({"days": days, "log_sal": F.col("log_sal") - middle[1]})
    cells = stored(
        near.groupBy("job", "dname").agg(
            F.count(F.lit(1)).alias("n"), F.sum("days").alias("days"), F.sum("log_sal").alias("log_sal"),
            F.sum(F.col("days") * F.col("days")).alias("days_days"), F.sum(F.col("days") * F.col("log_sal")).alias("days_log_sal"),
        ),
        "pay-cells",
    )
    totals = ("n", "days", "log_sal", "days_days", "days_log_sal")
    by_name = cells.groupBy("dname").agg(*[F.sum(c).alias(c) for c in totals]).orderBy("dname").toPandas()
    names = len(by_name)
    numbered = staff.sparkSession.createDataFrame(list(zip(by_name["dname"], range(names))), "dname string, id int")
    jobs = cells.join(broadcast_if_small(numbered), "dname").groupBy("job").agg(
        F.collect_list(F.struct("id", "n")).alias("_c"), *[F.sum(c).alias(c) for c in totals[:3]]
    ).select("n", "days", "log_sal", F.col("_c.id").alias("ids"), F.col("_c.n").alias("counts"))
    within = (
        jobs.mapInPandas(_products_within_jobs(names), "a long, b long, product double")
        .groupBy("a", "b").agg(F.sum("product").alias("product")).toPandas()
    )
    # Products of all rows, less what the jobs' own constants explain.
    left = np.zeros((names + 2, names + 2))
    left[range(names), range(names)] = by_name["n"]
    left[names, :names] = left[:names, names] = by_name["days"]
    left[:names, names + 1] = by_name["log_sal"]
    left[names, names] = by_name["days_days"].sum()
    left[names, names + 1] = by_name["days_log_sal"].sum()
    left[within["a"], within["b"]] -= within["product"]
    size = np.sqrt(np.concatenate([by_name["n"], [by_name["n"].sum()]]))
    found = np.linalg.lstsq(left[:-1, :-1] / np.outer(size, size), left[:-1, -1] / size, rcond=LEAST_SIGNAL)[0] / size
    rate = float(found[-1])

    constants = staff.sparkSession.createDataFrame(list(zip(by_name["dname"], found[:-1].tolist())), "dname string, of_dname double")
    placed = cells.join(broadcast_if_small(constants), "dname")
    rest = F.sum(F.col("log_sal") - rate * F.col("days") - F.col("n") * F.col("of_dname")) / F.sum("n")
    of_job = placed.groupBy("job").agg(rest.alias("of_job"))
    level = placed.join(of_job, "job").select("job", "dname", (F.col("of_job") + F.col("of_dname") + middle[1]).alias("level"))
    expected = F.exp(F.col("level") + rate * days)
    return kept.join(broadcast_if_small(level), ["job", "dname"]).select(
        "empno", "job", "dname", "sal", expected.alias("expected_sal"), (F.col("sal") / expected).alias("ratio")
    )

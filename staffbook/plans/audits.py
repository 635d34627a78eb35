"""Questions that a payroll audit asks of the staff tables and the export files.

Who earned more than their manager's pay of that day, which manager ids are typing errors,
whose pay lags behind their service, which export looks wrong, and how many people the exports of a period hold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffbook.functions.fields import has_manager
from staffbook.operators.joins import broadcast_if_small, join_dept
from staffbook.plans.analytics import unknown_manager_refs
from staffbook.session import stored
from staffbook.sinks.reports import write_table
from staffbook.sources.employees import raw_emp, require_full_line, salary

# Smallest hashes kept per sketch: counts below that are exact, above it the standard error is 0.8 %.
SKETCH_BITS = 14
# Critical value of the two-sample Kolmogorov-Smirnov test at the 1 % level.
DRIFT_LEVEL = 1.63


def manager_pay_at_raise(lines: DataFrame) -> DataFrame:
    """Each salary change with the manager's salary at that moment.

    Columns: empno, change (1, 2, ... per id), changed_at, old_sal, new_sal, mgr, mgr_sal. Lines count in
    order of arrival. Each salary of a manager is turned into the period in which it held, so a change
    finds its one period by an ordinary join on the id. A manager without a line by then has 0, no manager gives null.
    """
    emp = raw_emp(lines, keep=["file_time", "file_name", "line_no"]).select(
        require_full_line(F.col("empno"), "empno").alias("empno"), F.col("mgr_text").alias("mgr"), salary().alias("sal"), "file_time", "file_name", "line_no"
    )
    arrival = Window.partitionBy("empno").orderBy("file_time", "file_name", "line_no")
    changed = (
        emp.withColumn("old_sal", F.lag("sal").over(arrival))
        .where("sal != old_sal")
        .select(
            "empno", F.row_number().over(arrival).alias("change"), F.col("file_time").alias("changed_at"), "old_sal",
            F.col("sal").alias("new_sal"), F.when(has_manager("mgr"), F.col("mgr")).alias("mgr"),
        )
    )
    # Of lines that landed together the last one counts.
    landed = emp.groupBy("empno", "file_time").agg(F.max_by("sal", F.struct("file_name", "line_no")).alias("_sal"))
    periods = landed.select(
        F.col("empno").alias("_id"), "_sal", F.col("file_time").alias("_from"),
        F.lead("file_time").over(Window.partitionBy("empno").orderBy("file_time")).alias("_until"),
    )
    held = (F.col("mgr") == F.col("_id")) & (F.col("changed_at") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("changed_at") < F.col("_until")))
    pay = F.when(F.col("mgr").isNotNull(), F.coalesce("_sal", F.lit(0).cast("long")))
    return changed.join(periods, held, "left").select("empno", "change", "changed_at", "old_sal", "new_sal", "mgr", pay.alias("mgr_sal"))


def misspelt_manager_refs(staff: DataFrame) -> DataFrame:
    """Unknown manager ids with the employee ids that are one edit away: (mgr, empno, report_rows).

    One edit inserts, deletes or replaces one character. Ids one edit apart have a common form: themselves or
    what is left without one character. They meet in an ordinary join on a hash of these forms, which keeps
    the joined rows short, and the edit distance decides.
    """

    def with_forms(ids: DataFrame, name: str) -> DataFrame:
        at = lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name)))
        places = F.filter(F.sequence(F.lit(0), F.length(name)), lambda k: k > 0)
        forms = F.concat(F.array(F.xxhash64(name)), F.transform(places, lambda k: F.xxhash64(at(k))))
        return ids.select("*", F.explode(F.array_distinct(forms)).alias(f"_{name}"))

    unknown = with_forms(unknown_manager_refs(staff), "mgr")
    known = with_forms(staff.select("empno").distinct(), "empno")
    near = (F.col("_mgr") == F.col("_empno")) & (F.levenshtein("mgr", "empno", 1) == 1)
    return unknown.join(known, near).select("mgr", "empno", "report_rows").distinct()


def pay_tenure_frontier(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Rows for which nobody of the same department name was hired earlier and is paid less.

    Per department name only the days on which a new lowest salary was hired matter. These
    few steps are found from one minimum per day and compared with each row where it lies.
    """
    dated = join_dept(staff.where("hiredate is not null"), departments).select("dname", "empno", "ename", "hiredate", "sal")
    by_day = dated.groupBy("dname", "hiredate").agg(F.min("sal").alias("sal"))
    earlier = Window.partitionBy("dname").orderBy("hiredate").rowsBetween(Window.unboundedPreceding, -1)
    lows = by_day.withColumn("_low", F.min("sal").over(earlier)).where("_low is null or sal < _low")
    steps = lows.groupBy("dname").agg(F.collect_list(F.struct("hiredate", "sal")).alias("_steps"))
    beaten = F.exists("_steps", lambda s: (s["hiredate"] < F.col("hiredate")) & (s["sal"] < F.col("sal")))
    return dated.join(broadcast_if_small(steps), "dname").where(~beaten).drop("_steps")


def export_salary_drift(lines: DataFrame, level: float = DRIFT_LEVEL) -> DataFrame:
    """How far each export file's salaries are from those of the file before: (file_name, prev_file, distance, drifted).

    ``distance`` is the largest gap between the two files' shares of lines up to any salary, and
    ``drifted`` whether a two-sample Kolmogorov-Smirnov test finds it too large for chance. Files are
    reduced to counts per salary before they are compared.
    """
    counts = raw_emp(lines, keep=["file_name", "file_time"]).groupBy("file_name", salary().alias("sal")).agg(
        F.count(F.lit(1)).alias("n"), F.max("file_time").alias("file_time")
    )
    # One row per file.
    files = counts.groupBy("file_name").agg(F.sum("n").alias("size"), F.max("file_time").alias("file_time"))
    order = Window.partitionBy(F.lit(0)).orderBy("file_time", "file_name")
    pairs = files.select(
        "file_name", "size", F.lag("file_name").over(order).alias("prev_file"), F.lag("size").over(order).alias("prev_size")
    ).where("prev_file is not null")
    side = lambda file, own, before: counts.withColumnRenamed("file_name", file).select(file, "sal", (own * F.col("n")).alias("own"), (before * F.col("n")).alias("before"))
    both = pairs.join(side("file_name", F.lit(1), F.lit(0)), "file_name").unionByName(pairs.join(side("prev_file", F.lit(0), F.lit(1)), "prev_file"))
    upto = Window.partitionBy("file_name").orderBy("sal")
    gap = F.abs(F.sum("own").over(upto) / F.col("size") - F.sum("before").over(upto) / F.col("prev_size"))
    found = both.withColumn("gap", gap).groupBy("file_name", "prev_file", "size", "prev_size").agg(F.max("gap").alias("distance"))
    n, m = F.col("size").cast("double"), F.col("prev_size").cast("double")
    return found.select("file_name", "prev_file", "distance", (F.col("distance") > level * F.sqrt((n + m) / (n * m))).alias("drifted"))


def store_file_sketches(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Add a summary of each export file that ``folder`` does not know yet; returns all summaries.

    A summary is (file_name, file_time, staff), staff being a theta sketch of the file's employee ids.
    """
    fields = spark.createDataFrame([], "file_name string, file_time timestamp_ntz, staff binary")
    # An empty part makes the folder readable before the first file has come.
    fields.write.mode("append").parquet(folder)
    known = spark.read.schema(fields.schema).parquet(folder).select("file_name")
    fresh = raw_emp(lines, keep=["file_name", "file_time"]).join(broadcast_if_small(known), "file_name", "left_anti")
    sketched = fresh.groupBy("file_name").agg(F.max("file_time").alias("file_time"), F.theta_sketch_agg("empno", SKETCH_BITS).alias("staff"))
    sketched.write.mode("append").parquet(folder)
    return spark.read.schema(fields.schema).parquet(folder)


def distinct_staff_by_file_range(sketches: DataFrame) -> DataFrame:
    """About how many different employees the files of any span of months hold, from stored summaries.

    One row per pair of months: first_month, last_month, files (exact) and approx_staff. Sketches may be united
    twice without harm, so spans of 1, 2, 4, ... months are united once, and every period is two such spans that overlap.
    """
    month = F.trunc(F.col("file_time").cast("date"), "month")
    found = sketches.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"), F.theta_union_agg("staff", SKETCH_BITS).alias("staff"))
    first, last = found.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return sketches.sparkSession.createDataFrame([], "first_month date, last_month date, files bigint, approx_staff bigint")
    size = 12 * (last.year - first.year) + last.month - first.month + 1
    number = F.months_between("month", F.lit(first)).cast("int").alias("k")
    months = sketches.sparkSession.range(size).select(F.col("id").cast("int").alias("k")).join(found.select(number, "n", "staff"), "k", "left")
    # The window runs over one row per month.
    counted = months.withColumn("upto", F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy(F.lit(0)).orderBy("k")))
    unite = lambda a, b: F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.theta_union(a, b, SKETCH_BITS))
    span = months.select("k", F.lit(0).alias("level"), "staff")
    spans, level = span, 0
    while 2 << level <= size:
        ahead = span.select((F.col("k") - (1 << level)).alias("k"), F.col("staff").alias("_next"))
        level += 1
        span = span.join(ahead, "k").select("k", F.lit(level).alias("level"), unite("staff", "_next").alias("staff"))
        spans = spans.unionByName(span)
    periods = counted.select(F.col("k").alias("low"), (F.col("upto") - F.coalesce("n", F.lit(0))).alias("before")).withColumn(
        "high", F.explode(F.sequence(F.col("low"), F.lit(size - 1)))
    ).withColumn("level", F.floor(F.log2(F.col("high") - F.col("low") + 1.5)).cast("int"))
    part = lambda at, name: spans.select(F.col("k").alias(at), "level", F.col("staff").alias(name))
    ends = counted.select(F.col("k").alias("high"), "upto")
    both = (
        periods.withColumn("late", F.expr("high + 1 - shiftleft(1, level)"))
        .join(ends, "high").join(part("low", "_a"), ["low", "level"]).join(part("late", "_b"), ["late", "level"])
    )
    day = lambda k: F.add_months(F.lit(first), F.col(k))
    staff = F.coalesce(F.theta_sketch_estimate(unite("_a", "_b")), F.lit(0).cast("long"))
    return both.select(day("low").alias("first_month"), day("high").alias("last_month"), (F.col("upto") - F.col("before")).alias("files"), staff.alias("approx_staff"))


# What a repaired employee record holds besides its id.
RECORD = ("ename", "job", "mgr", "sal", "deptno")


def late_export_repair(lines: DataFrame, out_dir: str, inputs: Iterable[str] = ()) -> DataFrame:
    """Find records that an older export, landing late, has overwritten, and store the repaired table.

    The record that stands is an employee's last line by landing time; the right one is the last by export date, the
    dated folder in the file's name (without one, the day it landed). ``out_dir`` gets the right record of every
    employee. Returns the employees whose two records differ: empno, landed_file, dated_file, landed_sal,
    dated_sal and differs, the names of the differing columns.
    """
    folder = F.regexp_extract("file_name", r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    arrival = (F.col("file_time"), F.col("file_name"), F.col("line_no"))
    emp = raw_emp(lines, keep=["file_time", "file_name", "line_no"]).select(
        require_full_line(F.col("empno"), "empno").alias("empno"),
        F.struct(F.col("ename"), F.col("job"), F.col("mgr_text").alias("mgr"), salary().alias("sal"), F.col("deptno"), F.col("file_name")).alias("record"),
        F.struct(*arrival).alias("landed"),
        F.struct(F.coalesce(folder, F.col("file_time").cast("date")).alias("day"), *arrival).alias("dated"),
    )
    # Both records come from one pass, pre-aggregated per task.
    both = stored(emp.groupBy("empno").agg(F.max_by("record", "landed").alias("landed"), F.max_by("record", "dated").alias("dated")), "records")
    write_table(both.select("empno", *[F.col("dated")[c].alias(c) for c in (*RECORD, "file_name")]), out_dir, inputs)
    changed = F.array(*[F.when(~F.col("landed")[c].eqNullSafe(F.col("dated")[c]), F.lit(c)) for c in RECORD])
    return both.select(
        "empno", F.col("landed.file_name").alias("landed_file"), F.col("dated.file_name").alias("dated_file"),
        F.col("landed.sal").alias("landed_sal"), F.col("dated.sal").alias("dated_sal"), F.array_compact(changed).alias("differs"),
    ).where(F.size("differs") > 0)

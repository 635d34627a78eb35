"""Stored tables kept up to date as employee export files arrive.

Files are merged in arrival order (landing time, then file name). A stored table is dealt
into buckets by its key, and a bucket is held as a few runs of rows, the newest ones small.
Each merge step takes the next ``files_per_merge`` unmerged files and stores their rows as a new
run of every bucket that they touch, together with the newest runs that are not larger. Only
then is the list of files merged in that step written, and a version counts as committed once
that list exists; Spark's output committer makes each folder appear whole or not at all. So:

* steps that wait together run as one job, up to ``JOB_LINES`` lines, since most of a small step's time is
  spent on starting it; each bucket goes to the version of the last step that touched it, as if they had run one by one;
* a row is written again only when its run doubles, so the work of a step follows the size of its
  files and hardly that of the table; the table as of a step is what its runs merge to;
* a stop at any point loses nothing: the next run starts from the last
  committed version and the first file not yet listed;
* a file already listed is never merged again, so a file delivered twice
  counts once;
* re-running a step overwrites its uncommitted version folder.

Runs that a step replaced stay until the next step is done, so a table read just before a step can
still be used; a job removes the older ones that it wrote itself.

Layout under the store folder: ``tables/v=<n>/bucket=<b>/`` (runs written by step n) and
``files/v=<n>/`` (names of the files merged by step n, and for each bucket it wrote the last step whose
run is still needed beside it, the lines in it and its version). Steps that ran as one job are listed
under the last of them.
One job at a time may merge into a store.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from staffbook.operators import aggregates as agg
from staffbook.operators.joins import broadcast_bounded
from staffbook.plans.quality import arrival_key
from staffbook.session import file_system, remove_folder, scratch_path, stored
from staffbook.sources.departments import dept_lookup
from staffbook.sources.employees import manager, raw_emp, require_full_line, salary

DEFAULT_FILES_PER_MERGE = 1
# Buckets of a new store; size them so that one is about as large as a task's input.
DEFAULT_BUCKETS = 16
# A run of fewer lines is always stored together with the next one, so that files do not become tiny.
SMALL_RUN = 50_000
# Waiting steps with no more lines than this run as one job; a stop loses at most that much work.
JOB_LINES = 2_000_000
COMMIT_SCHEMA = "file_name string, written array<int>, buckets int, since array<int>, lines array<bigint>, versions array<int>"


class Run(NamedTuple):
    """Rows of one bucket that the step ``version`` stored; runs of steps up to ``since`` are still needed."""

    version: int
    since: int
    lines: int


def merged_files(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """(file_name, v) and what was written, for every file merged by a committed step."""
    try:
        return spark.read.schema(f"{COMMIT_SCHEMA}, v int").parquet(f"{store_dir}/files")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def committed_version(spark: SparkSession, store_dir: str) -> int:
    """The last committed step, 0 when nothing is stored yet."""
    files = merged_files(spark, store_dir)
    if files is None:
        return 0
    top = files.agg(F.max("v")).first()[0]
    return int(top or 0)


def _current_runs(spark: SparkSession, store_dir: str) -> dict[int, list[Run]]:
    """The runs that make up each bucket, oldest first."""
    commits = merged_files(spark, store_dir)
    if commits is None:
        return {}
    runs: dict[int, list[Run]] = {}
    for row in commits.select("v", "written", "since", "lines", "versions").distinct().orderBy(F.desc("v")).collect():
        for k, bucket in enumerate(row.written):
            found = runs.setdefault(bucket, [])
            version = row.versions[k] if row.versions else row.v
            # A run stored without these figures holds its whole bucket.
            if not found or version <= found[0].since:
                found.insert(0, Run(version, row.since[k], row.lines[k]) if row.since else Run(version, 0, SMALL_RUN))
    return runs


def _read_runs(spark: SparkSession, store_dir: str, runs: dict[int, list[Run]]) -> DataFrame | None:
    folders = [f"{store_dir}/tables/v={run.version}/bucket={b}" for b, found in runs.items() for run in found]
    if not folders:
        return None
    return spark.read.option("basePath", f"{store_dir}/tables").parquet(*folders).drop("v", "bucket")


# File names listed per scan of the input; each scan lists the next pending
# files in arrival order, so the driver never holds more names than this.
LIST_AHEAD = 1000


def _pending_files(spark: SparkSession, lines: DataFrame, store_dir: str, limit: int) -> list[tuple[str, int]]:
    """The next unmerged files in arrival order, each with its number of lines."""
    files = lines.groupBy("file_name").agg(F.max("file_time").alias("file_time"), F.count(F.lit(1)).alias("n"))
    done = merged_files(spark, store_dir)
    if done is not None:
        files = files.join(done.select("file_name"), "file_name", "left_anti")
    return [(r.file_name, r.n) for r in files.orderBy("file_time", "file_name").limit(limit).collect()]


def _written_buckets(spark: SparkSession, folder: str) -> list[int]:
    path, system = file_system(spark, folder)
    names = [status.getPath().getName() for status in system.listStatus(path)]
    return [int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket=")]


def _jobs(pending: list[tuple[str, int]], files_per_merge: int) -> list[list[list[str]]]:
    """The steps of each job, a step being a list of file names.

    The last step is a job of its own, so that the table of the step before it stays readable.
    """
    jobs, size = [], 0
    for start in range(0, len(pending), files_per_merge):
        step = pending[start : start + files_per_merge]
        count = sum(n for _, n in step)
        if not jobs or size + count > JOB_LINES or start + files_per_merge >= len(pending):
            jobs.append([])
            size = 0
        jobs[-1].append([name for name, _ in step])
        size += count
    return jobs


def _by_job(spark: SparkSession, lines: DataFrame, jobs: list[list[list[str]]], folder: str) -> None:
    """Write the lines of the pending files to one folder for each job, so that no job searches all lines."""
    places = [(name, job, step) for job, steps in enumerate(jobs) for step, names in enumerate(steps) for name in names]
    placed = lines.join(F.broadcast(spark.createDataFrame(places, "file_name string, job int, merge_step int")), "file_name")
    # Rebalancing splits a very large export over several files.
    placed.hint("rebalance", "job").write.partitionBy("job").parquet(folder)


def merge_files(
    spark: SparkSession,
    lines: DataFrame,
    store_dir: str,
    parse: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    files_per_merge: int = DEFAULT_FILES_PER_MERGE,
    key: str = "empno",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame | None:
    """Merge every unmerged file of ``lines`` into the store; returns the stored table.

    ``parse(new_lines)`` makes rows of the lines of a step, and ``merge(rows)`` makes the table of rows of any
    neighbouring steps, parsed or merged before. Rows of the table must depend on rows of their own ``key``
    alone; a table with another key than the employee id needs ``buckets=1``. A store keeps the number of
    buckets that it began with.
    """
    if files_per_merge < 1:
        raise ValueError("files_per_merge must be >= 1")
    version = committed_version(spark, store_dir)
    if version:
        buckets = merged_files(spark, store_dir).agg(F.max("buckets")).first()[0]
    current = _current_runs(spark, store_dir)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    # Buckets that this job wrote, by version, and the runs that the last step replaced.
    written: dict[int, set[int]] = {}
    replaced: list[tuple[int, int]] = []
    limit = max(files_per_merge, LIST_AHEAD)
    placed = StructType([*lines.schema.fields, StructField("merge_step", IntegerType())])
    more = True
    while more:
        pending = _pending_files(spark, lines, store_dir, limit)
        more = len(pending) == limit
        jobs = _jobs(pending, files_per_merge)
        split = len(jobs) > 1
        waiting = scratch_path(spark, "pending-lines") if split else ""
        if split:
            _by_job(spark, lines, jobs, waiting)
        for job, steps in enumerate(jobs):
            names = [name for step in steps for name in step]
            if split:
                batch = spark.read.schema(placed).parquet(f"{waiting}/job={job}")
            else:
                batch = lines.where(F.col("file_name").isin(names)).withColumn("merge_step", F.lit(0))
            # Lines in each bucket, and the version of the last step that touches it.
            if buckets == 1:
                # Tables of another key are small and stay in one run.
                sizes, versions = {0: 0}, {0: version + len(steps)}
            else:
                touched = raw_emp(batch, keep=["merge_step"]).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.max("merge_step").alias("last")).collect()
                sizes, versions = {r.b: r.n for r in touched}, {r.b: version + 1 + r.last for r in touched}
            joined: dict[int, list[Run]] = {}
            for b in sizes:
                kept = current.get(b, [])
                while kept and kept[-1].lines <= max(SMALL_RUN, sizes[b]):
                    sizes[b] += kept[-1].lines
                    joined.setdefault(b, []).append(kept[-1])
                    kept = kept[:-1]
                current[b] = kept
            version += len(steps)
            rows = parse(batch)
            earlier = _read_runs(spark, store_dir, joined)
            dealt = merge(rows if earlier is None else earlier.select(*rows.columns).unionByName(rows)).withColumn("bucket", bucket)
            fresh: dict[int, Run] = {}
            # Exports of some size touch every bucket, so this is nearly always one version.
            for v in sorted(set(versions.values())):
                folder = f"{store_dir}/tables/v={v}"
                own = [b for b in versions if versions[b] == v]
                part = dealt if len(own) == len(versions) else dealt.where(F.col("bucket").isin(own))
                # One file per bucket, whatever number of tasks made its rows.
                part.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
                written[v] = set(_written_buckets(spark, folder))
                fresh |= {b: Run(v, current[b][-1].version if current[b] else 0, sizes[b]) for b in written[v]}
            for b, run in fresh.items():
                current[b] = [*current[b], run]
            stored_runs = [list(fresh), buckets, *([run[k] for run in fresh.values()] for k in (1, 2, 0))]
            commit = spark.createDataFrame([(n, *stored_runs) for n in names], COMMIT_SCHEMA)
            commit.coalesce(1).write.mode("overwrite").parquet(f"{store_dir}/files/v={version}")
            for v, b in replaced:
                written[v].discard(b)
                remove_folder(spark, f"{store_dir}/tables/v={v}/bucket={b}" if written[v] else f"{store_dir}/tables/v={v}")
            replaced = [(run.version, b) for b, runs in joined.items() for run in runs if run.version in written]
        if split:
            remove_folder(spark, waiting)
    table = _read_runs(spark, store_dir, current)
    return table if table is None else merge(table)


# --- current staff ---------------------------------------------------------------

CURRENT_COLUMNS = ["empno", "ename", "mgr", "sal", "deptno", "file_name", "line_no"]


def _latest_per_empno(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*[c for c in rows.columns if c != "empno"]), arrival_key())
    return rows.groupBy("empno").agg(latest.alias("_w")).select("empno", "_w.*")


def _current_rows(new_lines: DataFrame) -> DataFrame:
    return raw_emp(new_lines, keep=["file_name", "line_no", "file_time"]).select(
        "empno", "ename", manager().alias("mgr"), salary().alias("sal"), "deptno", "file_name", "line_no", "file_time"
    )


def current_staff_upsert(
    spark: SparkSession, lines: DataFrame, store_dir: str, files_per_merge: int = DEFAULT_FILES_PER_MERGE
) -> DataFrame:
    """Merge arriving files into the current-employee table; returns it.

    One row per employee id from its latest line (later file in arrival
    order, or a higher line_no within a file).
    """
    stored = merge_files(spark, lines, store_dir, _current_rows, _latest_per_empno, files_per_merge)
    if stored is None:
        return spark.createDataFrame([], "empno string, ename string, mgr string, sal bigint, deptno string, file_name string, line_no bigint")
    return stored.select(*CURRENT_COLUMNS)


# --- employee history ---------------------------------------------------------------

HISTORY_SCHEMA = (
    "empno string, version int, ename string, job string, mgr string, sal bigint, deptno string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def _history_rows(new_lines: DataFrame) -> DataFrame:
    return raw_emp(new_lines, keep=["file_name", "line_no", "file_time"]).select(
        require_full_line(F.col("empno"), "empno").alias("empno"),
        F.lit(0).alias("version"),
        "ename", "job", manager().alias("mgr"), salary().alias("sal"), "deptno",
        F.col("file_time").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), "file_name", "line_no",
    )


def _versions(rows: DataFrame) -> DataFrame:
    """The rows that differ from the one before, numbered per employee id and closed by the next.

    A row left out equals the one before it, so runs merged apart give the same versions as all lines at once.
    """
    arrival = Window.partitionBy("empno").orderBy("valid_from", "file_name", "line_no")
    record = F.struct("ename", "job", "mgr", "sal", "deptno")
    starts = rows.withColumn("_before", F.lag(record).over(arrival)).where(~record.eqNullSafe(F.col("_before"))).drop("_before")
    return starts.withColumns({"version": F.row_number().over(arrival), "valid_to": F.lead("valid_from").over(arrival)})


def _refuse_late_files(spark: SparkSession, lines: DataFrame, store_dir: str) -> None:
    done = merged_files(spark, store_dir)
    if done is None:
        return
    landed = lines.groupBy("file_name").agg(F.max("file_time").alias("file_time"))
    known = landed.join(done.select("file_name", F.lit(True).alias("merged")), "file_name", "left")
    place = F.struct("file_time", "file_name")
    last, first = known.agg(F.max(F.when(F.col("merged"), place)), F.min(F.when(F.col("merged").isNull(), place))).first()
    if last and first and first < last:
        raise ValueError(f"{first.file_name} landed before files that the history already holds; rebuild it in a new store")


def employee_history(
    spark: SparkSession, lines: DataFrame, store_dir: str, files_per_merge: int = DEFAULT_FILES_PER_MERGE
) -> DataFrame:
    """Merge arriving files into every employee's record history; returns it.

    A version starts wherever the record of an id (name, job, manager, salary,
    department) differs from its line before, and is valid until the next one starts.
    Fails on a line with fewer than eight fields or a bad salary, and on a file
    that landed before files already merged, since its place in the history is lost.
    """
    _refuse_late_files(spark, lines, store_dir)
    stored = merge_files(spark, lines, store_dir, _history_rows, _versions, files_per_merge)
    if stored is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return stored.drop("file_name", "line_no")


# --- department totals --------------------------------------------------------------


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dname").agg(
        F.sum("headcount").cast("long").alias("headcount"), agg.checked_sum("total_sal").alias("total_sal")
    )


def incremental_dept_totals(
    spark: SparkSession,
    lines: DataFrame,
    dept_lines: DataFrame,
    store_dir: str,
    files_per_merge: int = DEFAULT_FILES_PER_MERGE,
) -> DataFrame:
    """Add arriving files to stored per-name headcount and salary totals; returns them."""
    # Looked up once for all steps.
    lookup = broadcast_bounded(stored(dept_lookup(dept_lines).select("deptno", "dname"), "lookup"), dept_lines)

    def totals(new_lines: DataFrame) -> DataFrame:
        named = raw_emp(new_lines).select("deptno", "sal_text").join(lookup, "deptno")
        return agg.salary_totals(named.select("dname", salary().alias("sal")), ["dname"])

    table = merge_files(spark, lines, store_dir, totals, _added_up, files_per_merge, "dname", buckets=1)
    if table is None:
        return spark.createDataFrame([], "dname string, headcount bigint, total_sal bigint")
    return table.select("dname", "headcount", "total_sal")

"""Sinks, the ordered single file, and the incremental stores."""

import datetime
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staffbook import runs
from staffbook.plans import incremental, text_reports
from staffbook.sinks.reports import read_numbered_lines, write_single_file
from staffbook.operators.ordering import with_position
from tests.compare import assert_same_bag, duck
from staffbook.plans.sql import reference_sql


def _lines(spark, data_root, dataset="odd"):
    return spark.read.parquet(os.path.join(data_root, dataset, "emp_lines.parquet"))


def test_single_sorted_file(spark, data_root, scratch):
    lines = _lines(spark, data_root)
    line = F.concat_ws("\t", "ename", F.col("sal").cast("string"))
    write_single_file(text_reports.emp_with_salary(lines), line, [F.col("sal"), F.col("ename")], f"{scratch}/one")
    data = [f for f in os.listdir(f"{scratch}/one") if f.startswith("part-")]
    assert len(data) == 1
    numbered = read_numbered_lines(spark, f"{scratch}/one").orderBy("line_no").collect()
    with open(f"{scratch}/one/{data[0]}", encoding="utf-8") as handle:
        assert [r.line for r in numbered] == handle.read().splitlines()
    sal = [int(r.line.rsplit("\t", 1)[1]) for r in numbered]
    assert sal == sorted(sal) and [r.line_no for r in numbered] == list(range(1, len(sal) + 1))


def test_positions_survive_more_partitions(spark, data_root):
    emp = text_reports.emp_with_salary(_lines(spark, data_root)).select("ename", "sal")
    a = with_position(emp, [F.col("sal"), F.col("ename")], num_partitions=3).orderBy("position").collect()
    b = with_position(emp.repartition(17), [F.col("sal"), F.col("ename")], num_partitions=29).orderBy("position").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert [r.position for r in a] == list(range(1, len(a) + 1))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_ranks_and_medians_do_not_depend_on_exchange_reuse(spark, data_root, reuse):
    tables_dir = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        for name in ("salary_sort", "staff_salary_sort", "salary_sort_desc", "dept_salary_rank", "dept_salary_median"):
            assert_same_bag(getattr(runs, name)(spark, tables_dir), duck(tables_dir, reference_sql(name)))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def _files_in_order(lines):
    return [r.file_name for r in lines.groupBy("file_name").agg(F.max("file_time").alias("t")).orderBy("t", "file_name").collect()]


def test_current_staff_upsert_resumes_and_ignores_repeats(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = _lines(spark, data_root)
    files = _files_in_order(lines)
    store = f"{scratch}/store"
    # A first run sees only the first two files, as if the rest had not landed yet.
    first = incremental.current_staff_upsert(spark, lines.where(F.col("file_name").isin(files[:2])), store)
    assert incremental.committed_version(spark, store) == 2
    assert first.count() > 0
    result = incremental.current_staff_upsert(spark, lines, store, files_per_merge=2)
    steps = incremental.committed_version(spark, store)
    assert steps == 2 + (len(files) - 2 + 1) // 2
    assert_same_bag(result, duck(tables_dir, reference_sql("current_staff_upsert")))
    # Delivering every file again changes nothing.
    again = incremental.current_staff_upsert(spark, lines, store)
    assert incremental.committed_version(spark, store) == steps
    assert_same_bag(again, duck(tables_dir, reference_sql("current_staff_upsert")))


def test_unfinished_step_is_redone(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = _lines(spark, data_root)
    store = f"{scratch}/store"
    incremental.incremental_dept_totals(spark, lines.where(F.col("file_name") == _files_in_order(lines)[0]), spark.read.parquet(f"{tables_dir}/dept_lines.parquet"), store)
    # A stop after the table of step 2 was written but before its file list was.
    lines.limit(1).write.parquet(f"{store}/tables/v=2")
    dept_lines = spark.read.parquet(f"{tables_dir}/dept_lines.parquet")
    result = incremental.incremental_dept_totals(spark, lines, dept_lines, store, files_per_merge=100)
    assert incremental.committed_version(spark, store) == 2
    assert_same_bag(result, duck(tables_dir, reference_sql("incremental_dept_totals")))


def _export(name, day, *lines):
    """Rows of a made-up export file that landed on a day of January 2026."""
    landed = datetime.datetime(2026, 1, day)
    return [(name, k + 1, line, landed) for k, line in enumerate(lines)]


EXPORT_SCHEMA = "file_name string, line_no long, line string, file_time timestamp_ntz"


def test_employee_history_across_runs(spark, scratch):
    # Made-up exports: a raise, a return to the old salary, a repeat, and a change within one file.
    first = _export("a", 1, "1,ADA,DEV,,01-1月-90,10,,7", "2,BO,DEV,1,01-1月-90,5,,7")
    rest = _export("b", 2, "1,ADA,DEV,,01-1月-90,12,,7", "2,BO,DEV,1,02-2月-91,+5,9,7") + _export(
        "c", 3, "1,ADA,DEV,,01-1月-90,10,,7", "2,BO,DEV,,01-1月-90,5,,7", "2,BO,OPS,,01-1月-90,5,,7"
    )
    frame = lambda rows: spark.createDataFrame(rows, EXPORT_SCHEMA)
    incremental.employee_history(spark, frame(first), f"{scratch}/h")
    day = lambda d: datetime.datetime(2026, 1, d)
    expected = [
        ("1", 1, "ADA", "DEV", None, 10, "7", day(1), day(2)),
        ("1", 2, "ADA", "DEV", None, 12, "7", day(2), day(3)),
        ("1", 3, "ADA", "DEV", None, 10, "7", day(3), None),
        ("2", 1, "BO", "DEV", "1", 5, "7", day(1), day(3)),
        ("2", 2, "BO", "DEV", None, 5, "7", day(3), day(3)),
        ("2", 3, "BO", "OPS", None, 5, "7", day(3), None),
    ]
    for _ in range(2):  # the second time every file is merged already
        got = incremental.employee_history(spark, frame(first + rest), f"{scratch}/h")
        assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == expected
    with pytest.raises(ValueError, match="landed before"):
        incremental.employee_history(spark, frame(first + rest + _export("late", 2, "3,CY,DEV,,01-1月-90,1,,7")), f"{scratch}/h")
    for line, message in (("1,ADA,DEV,,01-1月-90,10", "fewer than 8 fields"), ("1,ADA,DEV,,01-1月-90,1.5,,7", "whole number")):
        with pytest.raises(PySparkException, match=message):
            incremental.employee_history(spark, frame(_export("bad", 1, line)), f"{scratch}/{message[:5]}")


def test_store_keeps_two_versions_of_a_run(spark, scratch):
    rows = [row for d in range(1, 6) for row in _export(f"f{d}", d, f"1,N,DEV,,01-1月-90,{d},,7")]
    result = incremental.current_staff_upsert(spark, spark.createDataFrame(rows, EXPORT_SCHEMA), f"{scratch}/s")
    assert [r.sal for r in result.collect()] == [5]
    assert sorted(os.listdir(f"{scratch}/s/tables")) == ["v=4", "v=5"]


def test_steps_rewrite_only_touched_buckets(spark, scratch):
    # Made-up exports: a large first file, then files of one person each.
    rows = _export("a", 1, *(f"{k},N,DEV,,01-1月-90,{k},,7" for k in range(500)))
    for day in (2, 3, 4):
        rows += _export(f"f{day}", day, f"{day},M,DEV,,01-1月-90,9{day},,7")
    for job, size in ((incremental.current_staff_upsert, 500), (incremental.employee_history, 503)):
        store = f"{scratch}/{job.__name__}"
        result = job(spark, spark.createDataFrame(rows, EXPORT_SCHEMA), store)
        assert result.count() == size
        buckets = lambda v: [name for name in os.listdir(f"{store}/tables/v={v}") if name.startswith("bucket=")]
        assert [len(buckets(v)) for v in (2, 3, 4)] == [1, 1, 1] and len(buckets(1)) >= 13
        # A later run finds the newest version of every bucket.
        assert job(spark, spark.createDataFrame(rows, EXPORT_SCHEMA), store).count() == size


@pytest.mark.parametrize("job", [incremental.current_staff_upsert, incremental.employee_history])
def test_steps_leave_large_runs_alone(spark, scratch, monkeypatch, job):
    """A step stores its own rows and smaller runs, not the table that all steps before it made."""
    monkeypatch.setattr(incremental, "SMALL_RUN", 0)
    rows = _export("a", 1, *(f"{k},N,DEV,,01-1月-90,{k},,7" for k in range(500)))
    for day in range(2, 8):
        rows += _export(f"f{day}", day, f"3,M,DEV,,01-1月-90,{90 + day % 2},,7")
    frame = spark.createDataFrame(rows, EXPORT_SCHEMA)
    for upto in (5, 8, 8):  # in two runs, and once more with nothing new
        result = job(spark, frame.where(F.dayofmonth("file_time") < upto), f"{scratch}/s")
    found = [r.sal for r in result.where("empno = '3'").orderBy("sal").collect()]
    whole = job is incremental.employee_history
    assert found == ([3, 90, 90, 90, 91, 91, 91] if whole else [91])
    assert result.count() == (506 if whole else 500)
    assert max(spark.read.parquet(f"{scratch}/s/tables/v={v}").count() for v in (6, 7)) <= 6


@pytest.mark.parametrize("job", [incremental.current_staff_upsert, incremental.employee_history])
def test_waiting_steps_run_as_one_job(spark, scratch, monkeypatch, job):
    """Small exports that wait together share a job, and the store is the same as after one job each."""
    rows = [row for d in range(1, 9) for row in _export(f"f{d}", d, f"1,N,DEV,,01-1月-90,{d // 2},,7", f"{d},M,DEV,,01-1月-90,5,,7")]
    frame = spark.createDataFrame(rows, EXPORT_SCHEMA)
    found = []
    for size, first, commits in ((incremental.JOB_LINES, 5, 4), (0, 9, 8)):
        monkeypatch.setattr(incremental, "JOB_LINES", size)
        store = f"{scratch}/{size}"
        job(spark, frame.where(F.dayofmonth("file_time") < first), store)
        found.append(sorted(map(str, job(spark, frame, store).collect())))
        assert incremental.committed_version(spark, store) == 8
        assert len([name for name in os.listdir(f"{store}/files") if name.startswith("v=")]) == commits
    assert found[0] == found[1]


def test_waiting_totals_run_as_one_job(spark, scratch):
    rows = [row for d in range(1, 9) for row in _export(f"f{d}", d, f"1,N,DEV,,01-1月-90,{d},,7")]
    dept_lines = spark.createDataFrame([(1, "7,LAB,OSLO")], "line_no long, line string")
    result = incremental.incremental_dept_totals(spark, spark.createDataFrame(rows, EXPORT_SCHEMA), dept_lines, f"{scratch}/s")
    assert [tuple(r) for r in result.collect()] == [("LAB", 8, 36)]
    assert sorted(name for name in os.listdir(f"{scratch}/s/files") if name.startswith("v=")) == ["v=7", "v=8"]


def test_steps_do_not_search_all_lines(spark, scratch):
    rows = [row for d in range(1, 11) for row in _export(f"f{d}", d, f"1,N,DEV,,01-1月-90,{d},,7")]
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    lines = spark.createDataFrame(rows, EXPORT_SCHEMA).mapInPandas(counted, EXPORT_SCHEMA)
    dept_lines = spark.createDataFrame([(1, "7,LAB,OSLO")], "line_no long, line string")
    result = incremental.incremental_dept_totals(spark, lines, dept_lines, f"{scratch}/s")
    assert [tuple(r) for r in result.collect()] == [("LAB", 10, 55)]
    assert seen.value <= 3 * len(rows)


def test_store_rejects_bad_step_size(spark, data_root, scratch):
    with pytest.raises(ValueError):
        incremental.current_staff_upsert(spark, _lines(spark, data_root), f"{scratch}/s", files_per_merge=0)


def test_running_counts_across_partitions(spark):
    from staffbook.operators.ordering import running_counts

    # One big made-up group of 300 values spread over 11 partitions, plus small ones.
    rows = [("big", v, (v % 5) + 1) for v in range(300)] + [("a", 1, 2), ("a", 5, 3), ("z", -4, 1)]
    counts = spark.createDataFrame(rows, "g string, v long, n long")
    got = {(r.g, r.v): (r.upto, r.group_total) for r in running_counts(counts, "g", "v", num_partitions=11).collect()}
    for g in {"big", "a", "z"}:
        values = sorted((v, n) for gg, v, n in rows if gg == g)
        total, running = sum(n for _, n in values), 0
        for v, n in values:
            running += n
            assert got[(g, v)] == (running, total)


# Made-up export files: (file name, landing order) with a few lines each.
FILE = st.tuples(st.sampled_from(["a.txt", "b.txt", "c.txt", "d.txt"]), st.integers(0, 3))
EMP_LINE = st.builds(
    lambda e, s, d: f"{e},N{e},JOB,,01-1月-90,{s},,{d}",
    st.sampled_from(["1", "2", "01", "3"]), st.integers(-5, 100), st.sampled_from(["1", "2", "7"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(FILE, st.lists(EMP_LINE, min_size=1, max_size=4)), min_size=1, max_size=4), st.integers(1, 3), st.integers(0, 4))
def test_stores_match_plain_python(spark, tmp_path_factory, files, per_step, first_run):
    rows, seen = [], set()
    for (name, day), lines in files:
        if name in seen:
            continue
        seen.add(name)
        landed = datetime.datetime(2026, 1, 1) + datetime.timedelta(days=day)
        rows += [(name, i + 1, line, landed) for i, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "file_name string, line_no long, line string, file_time timestamp_ntz")
    dept = spark.createDataFrame([(1, "1,CORE,X"), (2, "2,LAB,Y")], "line_no long, line string")
    store = str(tmp_path_factory.mktemp("store"))
    totals = str(tmp_path_factory.mktemp("totals"))
    # A first, partial run sees only the files that landed first.
    order = sorted({(r[3], r[0]) for r in rows})
    early = [n for _, n in order[:first_run]]
    incremental.current_staff_upsert(spark, lines_df.where(F.col("file_name").isin(early)), store, per_step)
    incremental.incremental_dept_totals(spark, lines_df.where(F.col("file_name").isin(early)), dept, totals, per_step)
    got = incremental.current_staff_upsert(spark, lines_df, store, per_step)
    got_totals = incremental.incremental_dept_totals(spark, lines_df, dept, totals, per_step)

    latest = {}
    for name, no, line, landed in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        f = line.split(",")
        latest[f[0]] = (f[0], f[1], None, int(f[5]), f[7], name, no)
    assert sorted(tuple(r) for r in got.collect()) == sorted(latest.values())
    sums = {}
    for _, _, line, _ in rows:
        f = line.split(",")
        if f[7] in ("1", "2"):
            name = {"1": "CORE", "2": "LAB"}[f[7]]
            h, t = sums.get(name, (0, 0))
            sums[name] = (h + 1, t + int(f[5]))
    assert sorted(tuple(r) for r in got_totals.collect()) == sorted((k, h, t) for k, (h, t) in sums.items())

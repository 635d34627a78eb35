"""Audit questions on hand-worked rows, and sketches against exact counts."""

import datetime
import os

import duckdb
import pytest

from staffbook import runs
from staffbook.plans import audits
from staffbook.sinks.reports import OverlappingPathError

DAY = datetime.datetime(2026, 1, 1)


def export(spark, rows):
    """Made-up export lines of (file, landing day, line number, empno, mgr, sal)."""
    lines = [(f, DAY + datetime.timedelta(days=d), n, f"{e},N{e},clerk,{m},1-1月-20,{s},,10") for f, d, n, e, m, s in rows]
    return spark.createDataFrame(lines, "file_name string, file_time timestamp_ntz, line_no long, line string")


def test_manager_pay_is_taken_at_the_moment_of_the_change(spark):
    lines = export(spark, [
        ("a", 0, 1, "1", "9", 100), ("b", 2, 1, "1", "9", 150), ("c", 4, 1, "1", " ", 120), ("d", 6, 1, "1", "8", 130),
        ("a", 0, 2, "9", "", 500), ("b", 2, 2, "9", "", 600), ("d", 6, 2, "9", "9", 700), ("e", 8, 1, "1", "9", 130), ("f", 9, 1, "8", "", 50),
    ])
    got = sorted((r.empno, r.change, r.changed_at.day, r.old_sal, r.new_sal, r.mgr, r.mgr_sal) for r in audits.manager_pay_at_raise(lines).collect())
    assert got == [
        ("1", 1, 3, 100, 150, "9", 600), ("1", 2, 5, 150, 120, None, None), ("1", 3, 7, 120, 130, "8", 0),
        ("9", 1, 3, 500, 600, None, None), ("9", 2, 7, 600, 700, "9", 700),
    ]


def test_short_lines_and_bad_salaries_fail(spark):
    short = spark.createDataFrame([("a", DAY, 1, "1,N,clerk,,x,100")], "file_name string, file_time timestamp_ntz, line_no long, line string")
    for lines in (short, export(spark, [("a", 0, 1, "1", "", "12.5")])):
        with pytest.raises(Exception):
            audits.manager_pay_at_raise(lines.unionByName(lines)).collect()


def test_typing_errors_are_one_edit_away(spark):
    rows = [("123", None), ("1é3", None), ("0123", None), ("213", None), ("a", None), ("worker1", "12"), ("worker2", "1234"), ("worker3", "1234"), ("worker4", "133"), ("worker5", "b"), ("worker6", " "), ("worker7", "123")]
    staff = spark.createDataFrame(rows, "empno string, mgr string")
    got = sorted(map(tuple, audits.misspelt_manager_refs(staff).collect()))
    assert got == [("12", "123", 1), ("1234", "123", 2), ("133", "123", 1), ("133", "1é3", 1), ("b", "a", 1)]


def test_frontier_keeps_equal_rows(spark):
    day = lambda n: datetime.date(2020, 1, n)
    staff = spark.createDataFrame(
        [("1", "a", day(1), 50, "d"), ("2", "b", day(2), 50, "d"), ("3", "c", day(3), 60, "d"), ("4", "d", day(3), 40, "d"), ("4", "d", day(3), 40, "d"), ("5", "e", None, 1, "d"), ("6", "f", day(9), 41, "e")],
        "empno string, ename string, hiredate date, sal long, deptno string",
    )
    depts = spark.createDataFrame([("d", "D"), ("e", "D"), ("f", "F")], "deptno string, dname string")
    assert sorted(r.empno for r in audits.pay_tenure_frontier(staff, depts).collect()) == ["1", "2", "4", "4"]


def test_drift_of_small_files(spark):
    same = [("a", 0, k, str(k), "", 10 * k) for k in range(50)] + [("b", 1, k, str(k), "", 10 * k) for k in range(50)]
    far = [("c", 2, k, str(k), "", 10 * k + 1000) for k in range(50)]
    got = sorted(map(tuple, audits.export_salary_drift(export(spark, same + far)).collect()))
    assert got == [("b", "a", 0.0, False), ("c", "b", 1.0, True)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_staff_of_all_periods(spark, data_root, dataset):
    path = os.path.join(data_root, dataset, "emp_lines.parquet")
    rows = duckdb.sql(f"SELECT DISTINCT file_name, file_time, string_split(line, ',')[1] FROM read_parquet('{path}')").fetchall()
    got = runs.distinct_staff_by_file_range(spark, os.path.join(data_root, dataset)).collect()
    months = sorted({t.year * 12 + t.month for _, t, _ in rows})
    size = months[-1] - months[0] + 1
    assert len(got) == size * (size + 1) // 2
    for r in got:
        low, high = (d.year * 12 + d.month for d in (r.first_month, r.last_month))
        inside = [(f, e) for f, t, e in rows if low <= t.year * 12 + t.month <= high]
        staff = len({e for _, e in inside})
        assert r.files == len({f for f, _ in inside}) and abs(r.approx_staff - staff) <= max(2, 0.05 * staff)


def test_known_files_are_not_read_again(spark, tmp_path):
    folder = str(tmp_path / "sketches")
    assert audits.distinct_staff_by_file_range(audits.store_file_sketches(spark, export(spark, []), folder)).collect() == []
    first = export(spark, [("a", 0, 1, "1", "", 1), ("b", 100, 1, "2", "", 1)])
    audits.store_file_sketches(spark, first, folder)
    # The second delivery of file a names other people; its stored summary stays.
    again = export(spark, [("a", 0, 1, "7", "", 1), ("a", 0, 2, "8", "", 1), ("c", 101, 1, "1", "", 1)])
    sketches = audits.store_file_sketches(spark, again, folder)
    got = {(r.first_month.month, r.last_month.month): (r.files, r.approx_staff) for r in audits.distinct_staff_by_file_range(sketches).collect()}
    assert got == {(1, 1): (1, 1), (1, 2): (1, 1), (1, 3): (1, 1), (1, 4): (3, 2), (2, 2): (0, 0), (2, 3): (0, 0), (2, 4): (2, 2), (3, 3): (0, 0), (3, 4): (2, 2), (4, 4): (2, 2)}


def test_late_exports_are_found_and_repaired(spark, tmp_path):
    """The export of 5 January lands after that of 6 January and must not win; undated files count by landing day."""
    lines = export(spark, [
        ("x/2026-01-06/a", 6, 1, "1", "", 200), ("x/2026-01-05/b", 8, 1, "1", "9", 100), ("x/2026-01-05/b", 8, 2, "2", "", 50),
        ("x/2026-01-06/a", 6, 2, "3", "", 70), ("undated", 7, 1, "3", "", 80), ("x/2026-01-05/b", 8, 3, "4", "", 1), ("x/2026-01-06/a", 6, 3, "4", "", 1),
    ])
    out = str(tmp_path / "repaired")
    got = [tuple(r) for r in audits.late_export_repair(lines, out).collect()]
    assert got == [("1", "x/2026-01-05/b", "x/2026-01-06/a", 100, 200, ["mgr", "sal"])]
    assert {r.empno: r.sal for r in spark.read.parquet(out).collect()} == {"1": 200, "2": 50, "3": 80, "4": 1}
    with pytest.raises(OverlappingPathError):
        audits.late_export_repair(lines, out, inputs=[str(tmp_path)])


def test_misspelt_refs_join_short_rows(spark):
    """Ids meet on a hash of what is left of them; a swap leaves the same rest but is two edits."""
    # Made-up ids: the manager "abd1" is one letter from "abc1"; "ba" is a swap of "ab".
    staff = spark.createDataFrame([("abc1", "abd1"), ("ab", "ba"), ("abc", "abd1")], "empno string, mgr string")
    found = audits.misspelt_manager_refs(staff)
    assert [tuple(r) for r in found.collect()] == [("abd1", "abc1", 2)]
    joined = found._jdf.queryExecution().optimizedPlan().toString()
    assert "levenshtein" in joined and "xxhash64" in joined

"""Exports with stand-ins: hashes against the standard library, files against rows, reports against the originals."""

import hashlib
import hmac
import os

import pytest

from staffbook.plans import jobs
from staffbook.plans.stand_ins import pseudonymised_lines, write_export_files
from staffbook.sinks.reports import OverlappingPathError

# Made up for these tests.
SECRET = b"not a real secret"
LINES = [
    ("hr/a.txt", 2, "7,Ann,clerk,9,1-1月-20,100,,10,,"),
    ("hr/a.txt", 1, "9,7,boss, ,x,200,5,10,more"),
    ("hr/b é.txt", 1, "07,,clerk,7,,100,,10"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_stand_ins_are_keyed_hashes(spark):
    result = pseudonymised_lines(frame(spark, LINES), SECRET)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in result.collect()}
    of = lambda text: hmac.new(SECRET, text.encode(), hashlib.sha256).hexdigest()
    assert got == {
        ("hr/a.txt", 2): (of("id:7"), of("name:Ann"), "clerk", of("id:9"), "1-1月-20", "100", "", "10"),
        ("hr/a.txt", 1): (of("id:9"), of("name:7"), "boss", " ", "x", "200", "5", "10"),
        ("hr/b é.txt", 1): (of("id:07"), "", "clerk", of("id:7"), "", "100", "", "10"),
    }
    long = b"k" * 100
    assert pseudonymised_lines(frame(spark, LINES[:1]), long).first().empno == hmac.new(long, b"id:7", hashlib.sha256).hexdigest()


def test_the_secret_stays_out_of_plans(spark):
    result = pseudonymised_lines(frame(spark, LINES), SECRET)
    result.collect()
    plan = result._jdf.queryExecution().toString()
    first_bytes = [bytes(b ^ pad for b in SECRET[:6]) for pad in (0, 0x36, 0x5C)]
    assert not any(form in plan for b in first_bytes for form in (b.hex(), b.hex().upper(), b.decode("latin-1")))


def test_files_keep_their_names_and_order(spark, scratch):
    result = pseudonymised_lines(frame(spark, LINES), SECRET)
    out = os.path.join(scratch, "copy")
    write_export_files(result, out)
    found = {os.path.relpath(os.path.join(d, f), out) for d, _, files in os.walk(out) for f in files if not f.startswith((".", "_"))}
    assert found == {"hr/a.txt", "hr/b é.txt"}
    rows = sorted(r for r in result.collect() if r.file_name == "hr/a.txt")
    with open(os.path.join(out, "hr/a.txt"), encoding="utf-8") as file:
        assert file.read() == "".join(",".join(r[2:]) + "\n" for r in rows)
    with pytest.raises(Exception):
        write_export_files(result, out)


def test_refused_input(spark, scratch):
    with pytest.raises(OverlappingPathError):
        write_export_files(pseudonymised_lines(frame(spark, LINES), SECRET), f"{scratch}/in/copy", inputs=[f"{scratch}/in"])
    with pytest.raises(ValueError):
        write_export_files(pseudonymised_lines(frame(spark, [("../a", 1, LINES[0][2])]), SECRET), f"{scratch}/out")
    with pytest.raises(ValueError):
        pseudonymised_lines(frame(spark, LINES), b"")
    with pytest.raises(Exception):
        pseudonymised_lines(frame(spark, [("a", 1, "1,N,clerk,,x,100")]), SECRET).collect()


def test_reports_over_the_copy_differ_only_in_names(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    lines, depts = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("emp_lines", "dept_lines"))
    out = os.path.join(scratch, "copy")
    write_export_files(pseudonymised_lines(lines, SECRET), out)
    copied = spark.read.option("recursiveFileLookup", "true").text(out).toDF("line")
    for report in ("dept_salary_sum", "dept_salary_avg"):
        found = [sorted(r.line for r in jobs.report_lines(part, depts).where(f"report = '{report}'").collect()) for part in (lines, copied)]
        assert found[0] == found[1] != []
    pays = [jobs.report_lines(part, depts).where("report in ('paid_above_manager', 'top_salaries', 'salary_sort')").groupBy("report").count().collect() for part in (lines, copied)]
    assert sorted(pays[0]) == sorted(pays[1])

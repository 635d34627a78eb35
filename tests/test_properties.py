"""Generated export files: Spark's reports equal a plain-Python version, and laws hold."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffbook.plans import jobs, text_reports
from tests.brute_reports import reports
from tests.compare import same_bag

# Made-up values chosen to collide: padded ids, shared names, blank managers.
IDS = ["1", "2", "3", "01", "10", "010", "7", "99"]
NAMES = ["ADA", "BO", "ada", "BO ", "Zoë", "A:B", '"Q', ""]
MANAGERS = ["", " ", "\t", "1", "2", "3", "01", "99", "7"]
DATES = ["01-1月-99", "31-2月-95", "0-3月-99", "15-13月-98", "7-8月-22", "08-8月-1998", "unknown", "", "5-3月-7"]
DEPTNOS = ["1", "2", "3", "01", "9", "1 "]
DEPT_LINES = ["1,CORE,OSLO", "2,LAB,LIMA", "3,LAB,ROME", "01,PADDED", "", "1,OLD,X", "2,LAB ,Y,Z"]

line = st.builds(
    lambda e, n, m, d, s, dep, extra: f"{e},{n},JOB,{m},{d},{s},,{dep}{extra}",
    st.sampled_from(IDS), st.sampled_from(NAMES), st.sampled_from(MANAGERS), st.sampled_from(DATES),
    st.integers(-50, 3000), st.sampled_from(DEPTNOS), st.sampled_from(["", ",,", ",REF-1"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, max_size=25), st.lists(st.sampled_from(DEPT_LINES), min_size=1, max_size=6))
def test_reports_match_plain_python(spark, lines, dept):
    emp = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    dept_lines = spark.createDataFrame(list(enumerate(dept, start=1)), "line_no long, line string")
    expected = reports(lines, list(enumerate(dept, start=1)))
    for report in jobs.REPORTS:
        got = jobs.compute(report, emp, dept_lines).collect()
        ok, a, b = same_bag(got, expected[report])
        assert ok, (report, a, b)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=30), st.integers(1, 7))
def test_laws(spark, lines, parts):
    emp = spark.createDataFrame([(x,) for x in lines], "line string").repartition(parts)
    dept_lines = spark.createDataFrame(list(enumerate(DEPT_LINES[:4], start=1)), "line_no long, line string")
    # Totals add up to the joined total.
    total = text_reports.dept_salary_sum(emp, dept_lines).agg(F.sum("total_sal")).first()[0] or 0
    avg = text_reports.dept_salary_avg(emp, dept_lines).agg(F.sum("headcount")).first()[0] or 0
    expected = reports(lines, list(enumerate(DEPT_LINES[:4], start=1)))
    assert total == sum(s for _, s in expected["dept_salary_sum"])
    assert avg == sum(h for _, h, _ in expected["dept_salary_avg"])
    # The top three are the first three rows of the descending order.
    ordered = sorted(((int(x.split(",")[5]), x.split(",")[1]) for x in lines), key=lambda r: (-r[0], r[1].encode()))
    top = [(r.ename, r.sal) for r in text_reports.top_salaries(emp).orderBy("rank").collect()]
    assert top == [(n, s) for s, n in ordered[:3]]
    # Positions are 1..n whatever the input partitioning.
    positions = sorted(r.position for r in text_reports.salary_sort(emp).collect())
    assert positions == list(range(1, len(lines) + 1))

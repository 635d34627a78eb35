"""Hand-worked results of staff reports on a small made-up table."""

from datetime import date, datetime

from staffbook.plans import analytics, hierarchy, text_reports
from tests.compare import assert_same_bag

STAFF = [
    ("1", "A", "boss", None, 100, "10"),
    ("2", "B", "dev", "1", -7, "10"),
    ("2", "B", "dev", "1", -7, "10"),
    ("3", "C", "dev", "2", 10, "010"),
    ("4", "D", "dev", "5", 11, "20"),
    ("5", "E", "dev", "4", 500, "20"),
    ("6", "F", "ops", "3", 1, "99"),
]
DEPARTMENTS = [("10", "LAB", "X"), ("010", "LAB", None), ("20", "SHOP", "X"), ("30", "EMPTY", "Y")]


def _tables(spark):
    staff = spark.createDataFrame(STAFF, "empno string, ename string, job string, mgr string, sal long, deptno string")
    return staff, spark.createDataFrame(DEPARTMENTS, "deptno string, dname string, loc string")


def test_payroll_rollup(spark):
    assert_same_bag(
        analytics.payroll_rollup(*_tables(spark)),
        [
            (3, "X", "LAB", "boss", 1, 100, 100), (3, "X", "LAB", "dev", 2, -14, -7), (3, None, "LAB", "dev", 1, 10, 10),
            (3, "X", "SHOP", "dev", 2, 511, 255),
            (2, "X", "LAB", None, 3, 86, 28), (2, None, "LAB", None, 1, 10, 10), (2, "X", "SHOP", None, 2, 511, 255),
            (1, "X", None, None, 5, 597, 119), (1, None, None, None, 1, 10, 10), (0, None, None, None, 6, 607, 101),
        ],
    )
    staff, departments = _tables(spark)
    assert analytics.payroll_rollup(staff.where("false"), departments).collect() == []


def test_salary_outliers(spark):
    # Salaries of dev: -7 -7 10 11 500, so the quartiles are -7 and 11 and the limits -61 and 65.
    staff, _ = _tables(spark)
    assert_same_bag(analytics.salary_outliers_by_job(staff), [("5", "E", "dev", 500, -7, 11)])


def test_depth_by_department(spark):
    # 4 and 5 manage each other; 6 has no known department but 3 stands between it and 2.
    assert_same_bag(
        hierarchy.management_chain_depth_by_dept(*_tables(spark)), [("LAB", 3, 0, 2, 1.0), ("SHOP", 2, 2, None, None)]
    )


def test_payroll_by_month_end(spark):
    jan, march = datetime(2026, 1, 31, 23), datetime(2026, 3, 1)
    lines = [
        ("b", 1, "1,A,X,,d,100,,10", jan), ("b", 2, "2,B,X,,d,-5,,20,,", jan), ("a", 9, "1,A,X,,d,90,,10", jan),
        ("c", 1, "1,A,X,,d,70,,20", march), ("c", 2, "2,B,X,,d,40,,77", march), ("c", 3, "3,C,X,,d,1,,10", march),
    ]
    emp = spark.createDataFrame(lines, "file_name string, line_no long, line string, file_time timestamp_ntz")
    dept = spark.createDataFrame([(1, "10,OLD,X"), (2, "10,LAB,X"), (3, ""), (4, "20,SHOP")], "line_no long, line string")
    before = [("LAB", 1, 100), ("SHOP", 1, -5)]
    assert_same_bag(
        text_reports.payroll_by_month_end(emp, dept),
        [(date(2026, m, 1), *row) for m in (1, 2) for row in before]
        + [(date(2026, 3, 1), "LAB", 1, 1), (date(2026, 3, 1), "SHOP", 1, 70)],
    )
    assert text_reports.payroll_by_month_end(emp.where("false"), dept).collect() == []


def test_payroll_change_bridge(spark):
    jan, march, april = datetime(2026, 1, 31, 23), datetime(2026, 3, 1), datetime(2026, 4, 9)
    lines = [
        ("a", 1, "1,A,X,,d,100,,10", jan), ("a", 2, "2,B,X,,d,-5,,20", jan), ("a", 3, "4,D,X,,d,no number,,77", jan),
        # 1 moves, 2 leaves for an unknown department, 3 is new, 4 comes from one.
        ("c", 1, "1,A,X,,d,70,,20", march), ("c", 2, "2,B,X,,d,40,,77", march), ("c", 3, "3,C,X,,d,1,,10", march), ("c", 4, "4,D,X,,d,8,,10", march),
        # 1 changes twice in one month; 3 moves between two ids of one name.
        ("d", 1, "1,A,X,,d,9999,,10", april), ("d", 2, "1,A,X,,d,75,,20", april), ("d", 3, "3,C,X,,d,4,,11", april),
    ]
    emp = spark.createDataFrame(lines, "file_name string, line_no long, line string, file_time timestamp_ntz")
    dept = spark.createDataFrame([(1, "10,LAB,X"), (2, "11,LAB"), (3, "20,SHOP")], "line_no long, line string")
    day = lambda month: date(2026, month, 1)
    assert_same_bag(
        text_reports.payroll_change_bridge(emp, dept),
        [
            (day(1), "LAB", 0, 100, 0, 0, 0, 100), (day(1), "SHOP", 0, -5, 0, 0, 0, -5),
            (day(2), "LAB", 100, 0, 0, 0, 0, 100), (day(2), "SHOP", -5, 0, 0, 0, 0, -5),
            (day(3), "LAB", 100, 1, 0, 8, 100, 9), (day(3), "SHOP", -5, 0, 0, 70, -5, 70),
            (day(4), "LAB", 9, 0, 3, 0, 0, 12), (day(4), "SHOP", 70, 0, 5, 0, 0, 75),
        ],
    )
    gone = emp.where("line like '2,%'")
    assert [r.month.month for r in text_reports.payroll_change_bridge(gone.unionByName(emp.where("line like '%9999%'")), dept).where("dname = 'SHOP'").orderBy("month").collect()] == [1, 2, 3]
    assert text_reports.payroll_change_bridge(emp.where("false"), dept).collect() == []

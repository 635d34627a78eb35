"""The management-graph queries against a plain-Python breadth-first search."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staffbook.plans import hierarchy
from tests.brute_graph import answers
from tests.compare import same_bag

QUERIES = ["management_chain_depth", "reporting_chain", "manager_cycles", "transitive_report_counts", "subtree_payroll", "management_knots", "approx_reports_below"]

# A made-up organisation: two tops, a two-person loop hanging below a chain,
# a self-managed id, a blank and a tab manager, an unknown and a padded id,
# and an id with two rows naming different managers.
MADE_UP = [
    ("1", None, 100), ("2", "", 90), ("3", "1", 50), ("4", "3", 40), ("5", "4", 60),
    ("6", "7", 10), ("7", "6", 20), ("8", "6", 30), ("9", "9", 5), ("10", "\t", 1),
    ("11", "999", 7), ("12", "01", 8), ("13", "3", 9), ("13", "2", 11), ("14", "13", 3),
    ("15", "7", 4), ("7", "4", 25),
]


def _near(got, expected):
    """Counts of up to 4096 people are exact, larger ones within 15 %."""
    found, want = dict(map(tuple, got)), dict(expected)
    return found.keys() == want.keys() and all(abs(found[k] - n) <= (0.15 * n if n > 4000 else 0) for k, n in want.items())


def _same(name, got, expected):
    if name == "approx_reports_below":
        return _near(got, expected), sorted(map(tuple, got)), sorted(expected)
    return same_bag(got, expected)


def _staff(spark, rows):
    return spark.createDataFrame(rows, "empno string, mgr string, sal bigint")


@pytest.mark.parametrize("name", QUERIES)
def test_made_up_graph(spark, name):
    got = getattr(hierarchy, name)(_staff(spark, MADE_UP)).collect()
    ok, a, b = _same(name, got, answers(MADE_UP)[name])
    assert ok, (a, b)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_tables(spark, data_root, dataset):
    path = os.path.join(data_root, dataset, "staff.parquet")
    table = pq.read_table(path, columns=["empno", "mgr", "sal"]).to_pylist()
    rows = [(r["empno"], r["mgr"], r["sal"]) for r in table]
    expected = answers(rows)
    staff = spark.read.parquet(path)
    for name in QUERIES:
        ok, a, b = _same(name, getattr(hierarchy, name)(staff).collect(), expected[name])
        assert ok, (name, [r for r in a if r not in b][:5], [r for r in b if r not in a][:5])


# Made-up ids drawn from a small pool so that loops, repeats and dead ends occur.
POOL = [str(i) for i in range(1, 9)] + ["01"]
row = st.tuples(
    st.sampled_from(POOL),
    st.one_of(st.none(), st.sampled_from(["", " ", "\t", "99"] + POOL)),
    st.integers(-5, 50),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=14))
def test_random_graphs(spark, rows):
    staff = _staff(spark, rows)
    expected = answers(rows)
    for name in QUERIES:
        ok, a, b = _same(name, getattr(hierarchy, name)(staff).collect(), expected[name])
        assert ok, (name, rows, a, b)


def _check(spark, rows, names=QUERIES):
    staff, expected = _staff(spark, rows), answers(rows)
    for name in names:
        ok, a, b = _same(name, getattr(hierarchy, name)(staff).collect(), expected[name])
        assert ok, (name, [r for r in a if r not in b][:5], [r for r in b if r not in a][:5])


def test_loops_with_trees_below(spark):
    # Made-up: a three-person loop with trees under two members, a self loop, a chain,
    # and an id with two managers that leads into the loop and the chain.
    _check(
        spark,
        [("1", "2", 10), ("2", "3", 30), ("3", "1", 30), ("4", "1", 5), ("5", "4", 7), ("6", "3", 40),
         ("7", "7", 1), ("8", "7", 2), ("9", None, 3), ("10", "9", 4), ("11", "10", 6),
         ("12", "2", 8), ("12", "11", 8), ("13", "12", 50)],
    )


def test_deep_chain_with_one_fork(spark):
    # Made-up: 200 managers above each other; one of them has a second manager far
    # above, and the last one hangs below a loop that has a long tail.
    rows = [("c0", None, 1)] + [(f"c{i}", f"c{i - 1}", i) for i in range(1, 200)] + [("c150", "c20", 150)]
    rows += [("l0", "l1", 5), ("l1", "l0", 6)] + [(f"t{i}", "l0" if i == 0 else f"t{i - 1}", i) for i in range(40)]
    _check(spark, rows)


def test_knots_of_forks(spark):
    # Made-up: two loops that share an id, a loop of forks entered from a chain, a self-managed fork and a fork on top of a knot.
    _check(
        spark,
        [("a", "b", 1), ("b", "a", 2), ("b", "c", 2), ("c", "b", 3), ("d", "e", 4), ("d", "f", 4), ("e", "g", 5), ("g", "d", 6),
         ("f", "h", 7), ("h", "d", 8), ("h", "top", 8), ("i", "i", 9), ("i", "top", 9), ("j", "i", 1), ("j", "a", 1), ("top", None, 2)],
    )


def test_many_ids_with_two_managers(spark, monkeypatch):
    """Depths and knots of an organisation where nearly everyone has two managers need no table of pairs."""
    rows = [(f"{k:03}", f"{m:03}", k) for k in range(2, 60) for m in (k - 1, k - 2)] + [("000", None, 1), ("001", "000", 1), ("020", "023", 5)]

    def refused(*args):
        raise AssertionError("lists pairs")

    expected = answers(rows)
    with monkeypatch.context() as patch:
        patch.setattr(hierarchy, "ids_above_forks", refused)
        for name in ("management_chain_depth", "management_knots"):
            ok, a, b = _same(name, getattr(hierarchy, name)(_staff(spark, rows)).collect(), expected[name])
            assert ok, (name, a[:5], b[:5])


def test_large_sets_are_estimated(spark):
    """20,000 people below one manager in two ways each: within 15 %, as are all smaller sets."""
    rows = spark.range(20_000).select(F.explode(F.array(F.lit("m1"), F.lit("m2"))).alias("mgr"), F.concat(F.lit("p"), "id").alias("empno"))
    tops = spark.createDataFrame([("m1", "top"), ("m2", "top"), ("top", None)], "empno string, mgr string")
    found = {r.empno: r.approx_reports for r in hierarchy.approx_reports_below(rows.unionByName(tops)).collect()}
    assert set(found) == {"m1", "m2", "top"}
    assert all(abs(n - 20_000) <= 0.15 * 20_000 for n in found.values())


def test_no_staff(spark):
    _check(spark, spark.createDataFrame([], "empno string, mgr string, sal bigint").collect())

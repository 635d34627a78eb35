"""Organisation-wide questions about the management graph of ``staff``.

See ``operators.graph`` for how links, forks, loops and ways up are defined. The
work is the same for flat and deep organisations: about log(depth) rounds
over the ids. "Everyone under X" adds up whole branches: the tree
below X along forced links, the trees below every fork that leads to X, and X's
loop if it is on one. These never overlap, so no table of employee and manager
pairs is needed beyond the ids above each fork.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.operators.aggregates import checked_sum
from staffbook.operators.graph import (
    Ways,
    climb,
    employee_ids,
    forced_above,
    fork_distances,
    fork_roads,
    ids_above_forks,
    returning_choices,
    sketched_below,
    top_ids,
    tree_sums,
    ways_up,
)
from staffbook.operators.joins import join_dept
from staffbook.session import stored


def _depths(staff: DataFrame, ways: Ways) -> DataFrame:
    """Fewest links to a top, for the ids that reach one: (empno, depth)."""
    tops = top_ids(staff).withColumnRenamed("empno", "end")
    forced = ways.ends.join(tops, "end", "left_semi").select("empno", F.col("steps").alias("depth"))
    if ways.choices is None:
        return forced
    forks = fork_distances(fork_roads(ways), tops).select(F.col("fork").alias("end"), F.col("hops").alias("_depth"))
    below = ways.ends.join(forks, "end").select("empno", (F.col("steps") + F.col("_depth")).alias("depth"))
    return stored(forced.unionByName(below), "depths")


def management_chain_depth(staff: DataFrame) -> DataFrame:
    """Fewest links from each employee id to a top: (empno, depth), NULL if none."""
    depths = _depths(staff, ways_up(staff)).select("empno", F.col("depth").cast("int").alias("depth"))
    return employee_ids(staff).join(depths, "empno", "left")


def management_chain_depth_by_dept(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Depth statistics over the different employee ids of each department name.

    no_top counts the ids that reach no top; max_depth and avg_depth are over the
    others. An id with rows under two names belongs to both.
    """
    members = join_dept(staff.select("deptno", "empno"), departments).select("dname", "empno").distinct()
    return members.join(management_chain_depth(staff), "empno").groupBy("dname").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("depth").isNull()).alias("no_top"),
        F.max("depth").alias("max_depth"),
        F.avg("depth").alias("avg_depth"),
    )


def reporting_chain(staff: DataFrame) -> DataFrame:
    """The shortest chain of managers up to a top: (empno, chain, top, levels).

    Among equally short chains it is the smallest element by element, which is the
    one through the smallest manager that is one level higher.
    """
    ways = ways_up(staff)
    depths = _depths(staff, ways)
    above = depths.select(F.col("empno").alias("dst"), F.col("depth").alias("_above"))
    managers = (
        ways.links.join(depths.withColumnRenamed("empno", "src"), "src")
        .join(above, "dst")
        .where("_above = depth - 1")
        .groupBy(F.col("src").alias("empno"))
        .agg(F.min("dst").alias("up"))
    )
    chains, _ = climb(depths.select("empno").join(managers, "empno", "left"), with_chain=True)
    return chains.where("steps > 0").select("empno", "chain", F.col("end").alias("top"), F.col("steps").cast("int").alias("levels"))


def manager_cycles(staff: DataFrame) -> DataFrame:
    """Employee ids that can return to themselves: (empno, cycle_len)."""
    ways = ways_up(staff)
    found = ways.loops.select("empno", F.col("loop_len").cast("int").alias("cycle_len"))
    if ways.choices is None:
        return found
    # A way back leads through the fork where the forced links from an id end, and through forks that reach each other.
    choices = returning_choices(ways).select("src", "dst")
    back = ways.ends.withColumnRenamed("end", "fork").join(ids_above_forks(ways, choices), ["fork", "empno"])
    return found.unionByName(back.select("empno", (F.col("steps") + F.col("hops")).cast("int").alias("cycle_len")))


def management_knots(staff: DataFrame) -> DataFrame:
    """Groups of ids that all manage each other, directly or through others: (empno, knot, members).

    ``knot`` is the smallest id of the group. Ids that merely manage themselves are not listed.
    """
    ways = ways_up(staff)
    members = ways.loops.where("loop_len > 1").select("empno", F.col("label").alias("component"))
    if ways.choices is not None:
        returning = returning_choices(ways)
        forks = returning.select(F.col("src").alias("end"), "component").distinct()
        # On the way from a fork to one of its own group lie only ids of that group.
        between = forced_above(returning.select(F.col("dst").alias("empno")), ways.strides)
        members = members.unionByName(between.join(ways.ends, "empno").join(forks, "end").select("empno", "component"))
    named = members.groupBy("component").agg(F.min("empno").alias("knot"), F.count(F.lit(1)).alias("members"))
    return members.join(named.where("members > 1"), "component").select("empno", "knot", "members")


def approx_reports_below(staff: DataFrame) -> DataFrame:
    """About how many people are below each id that is someone's manager: (empno, approx_reports).

    Sets of fewer than 4096 people are counted exactly; above that the standard error is 1.6 %.
    """
    ways = ways_up(staff)
    named = ways.links.select(F.col("dst").alias("empno")).distinct()
    others = F.theta_sketch_estimate(F.theta_difference("sketch", "own"))
    return sketched_below(ways).join(named, "empno", "left_semi").select("empno", others.alias("approx_reports"))


def _branches(pay: DataFrame, sums: DataFrame, ways: Ways) -> DataFrame:
    """Whole branches below ids on or above loops and forks, themselves included.

    Returns (empno, returns, _members, _total, _max): returns says whether empno itself is in
    one of the branches; _max leaves empno out.
    """
    # A branch is everyone whose forced way ends at the same fork or in the same loop.
    labels = ways.loops.select(F.col("empno").alias("end"), F.col("label").alias("branch"))
    under = ways.loops.select("empno", F.col("label").alias("branch"))
    if ways.choices is not None:
        forks = ways.choices.select(F.col("src").alias("end")).distinct()
        labels = labels.unionByName(forks.select("end", F.col("end").alias("branch")))
        above = stored(ids_above_forks(ways, ways.choices).select("empno", F.col("fork").alias("branch")), "above-forks")
        # Whoever leads into a loop is below all its members.
        entered = above.join(ways.loops, "empno").select("label", above["branch"]).distinct()
        around = entered.join(ways.loops, "label").select("empno", "branch")
        under = stored(under.unionByName(above).unionByName(around).distinct(), "under")
    members = stored(ways.ends.join(labels, "end").select("empno", "branch"), "branches")
    totals = (
        labels.join(sums.withColumnRenamed("empno", "end"), "end")
        .groupBy("branch")
        .agg(F.sum(F.col("members") + 1).alias("_n"), checked_sum(F.col("total_sal") + F.col("sal")).alias("_t"))
    )
    # The two best paid of a branch: one of them is not the id that asks.
    by_pay = Window.partitionBy("branch").orderBy(F.col("sal").desc(), "empno")
    best = members.join(pay, "empno").withColumn("_rank", F.row_number().over(by_pay)).where("_rank <= 2")
    best = best.groupBy("branch").agg(F.collect_list(F.struct("empno", "sal")).alias("_best"))
    own = members.withColumnRenamed("branch", "_own")
    others = F.array_max(F.transform(F.filter("_best", lambda b: b["empno"] != F.col("empno")), lambda b: b["sal"]))
    return (
        under.join(totals, "branch")
        .join(best, "branch")
        .join(own, "empno", "left")
        .groupBy("empno")
        .agg(
            F.coalesce(F.max(F.col("branch") == F.col("_own")), F.lit(False)).alias("returns"),
            F.sum("_n").alias("_members"),
            checked_sum("_t").alias("_total"),
            F.max(others).alias("_max"),
        )
    )


def _below(staff: DataFrame, ways: Ways) -> DataFrame:
    """Everyone below each linked-to id, itself excluded: (empno, members, total_sal, max_sal)."""
    pay = stored(staff.groupBy("empno").agg(F.max("sal").alias("sal")), "pay")
    sums = tree_sums(pay, ways.strides)
    below = ways.links.select(F.col("dst").alias("empno")).distinct().join(sums, "empno")
    if ways.choices is None and ways.loops.isEmpty():
        return below.drop("sal")
    # An id inside a branch is counted there with the tree below it.
    rest = lambda whole, own, tree: F.when(F.col("returns"), F.col(whole) - own).otherwise(F.col(tree) + F.coalesce(whole, F.lit(0)))
    return below.join(_branches(pay, sums, ways), "empno", "left").select(
        "empno",
        rest("_members", F.lit(1), "members").alias("members"),
        rest("_total", F.col("sal"), "total_sal").alias("total_sal"),
        F.greatest("max_sal", "_max").alias("max_sal"),
    )


def transitive_report_counts(staff: DataFrame) -> DataFrame:
    """Per id pointed to: distinct direct reports and everyone below, itself excluded."""
    ways = ways_up(staff)
    direct = ways.links.groupBy(F.col("dst").alias("empno")).agg(F.count_if(F.col("src") != F.col("dst")).alias("direct_reports"))
    return direct.join(_below(staff, ways), "empno").select("empno", "direct_reports", F.col("members").alias("reports_total"))


def subtree_payroll(staff: DataFrame) -> DataFrame:
    """Per id pointed to: members below it at any depth, their total and top salary.

    An employee's salary is the largest over their rows. An id pointed to
    only by itself has no members: total 0 and no top salary (NULL).
    """
    return _below(staff, ways_up(staff))

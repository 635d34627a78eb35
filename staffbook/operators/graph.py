"""The management graph as DataFrames, walked in doubling strides.

A link goes from an employee id to the manager id named on one of its rows,
when that manager id is itself an employee id (only such links can be
followed). Ids are compared byte-exact. An employee may have several rows
and therefore several links; every link counts.

Most ids have one link, so their way up is forced. Following forced links
only, every way ends: at an id without links, at an id with several managers
(a fork), or on a loop. Strides of 1, 2, 4, ... links cover these ways, so the
number of jobs is about the logarithm of the depth, and every table has
at most one row per id. Between forks, depths and loops are found by rounds over the
links that forks choose from. Only exact counts of everyone below an id list the ids above each fork.

Every round is stored under the session's checkpoint directory, which keeps
plans flat and lets a lost executor's work be redone from there.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.fields import has_manager
from staffbook.operators.aggregates import checked_sum
from staffbook.session import stored


def employee_ids(staff: DataFrame) -> DataFrame:
    """Distinct employee ids: (empno)."""
    return staff.select("empno").distinct()


def manager_links(staff: DataFrame) -> DataFrame:
    """Distinct followable links: (src, dst) with dst an existing employee id."""
    named = staff.where(has_manager("mgr")).select(F.col("empno").alias("src"), F.col("mgr").alias("dst")).distinct()
    return named.join(employee_ids(staff).withColumnRenamed("empno", "dst"), "dst", "left_semi").select("src", "dst")


def top_ids(staff: DataFrame) -> DataFrame:
    """Employee ids none of whose rows names a manager: (empno)."""
    flags = staff.groupBy("empno").agg(F.max(has_manager("mgr").cast("int")).alias("_named"))
    return flags.where(F.col("_named") == 0).select("empno")


def loop_members(forced: DataFrame) -> DataFrame:
    """Ids on loops of forced links: (empno, label, loop_len), label being the loop's smallest id.

    ``forced`` has one link per src. Each round keeps the ids that some stride
    arrives at and doubles the stride. Once no id drops out, the strides only
    permute those left, so all of them are on loops.
    """
    strides = forced.select("src", "dst")
    size = strides.count()
    while size:
        arrived = strides.select(F.col("dst").alias("src")).distinct()
        ahead = strides.select(F.col("src").alias("dst"), F.col("dst").alias("_far"))
        strides = stored(strides.join(arrived, "src", "left_semi").join(ahead, "dst").select("src", F.col("_far").alias("dst")), "strides")
        left = strides.count()
        if left == size:
            break
        size = left
    if not size:
        return strides.select(F.col("src").alias("empno"), F.col("dst").alias("label"), F.lit(0).cast("long").alias("loop_len"))
    # label = smallest id within the next 2^k links.
    state = stored(
        forced.join(strides.select("src"), "src", "left_semi").select("src", "dst", F.least("src", "dst").alias("label")), "loops"
    )
    settled = False
    while not settled:
        ahead = state.select(F.col("src").alias("dst"), F.col("dst").alias("_far"), F.col("label").alias("_label"))
        moved = stored(
            state.join(ahead, "dst").select(
                "src", F.col("_far").alias("dst"), F.least("label", "_label").alias("label"), F.col("label").alias("_was")
            ),
            "loops",
        )
        settled = moved.where("label != _was").isEmpty()
        state = moved.drop("_was")
    lengths = state.groupBy("label").agg(F.count(F.lit(1)).alias("loop_len"))
    return stored(state.join(lengths, "label").select(F.col("src").alias("empno"), "label", "loop_len"), "loops")


def climb(parents: DataFrame, with_chain: bool = False) -> tuple[DataFrame, list[DataFrame]]:
    """Follow every id's way up to its end.

    ``parents`` has one row per id: empno and up, its manager or null; it must
    hold no loops. Returns (empno, end, steps[, chain]), chain listing the ids
    passed after empno, and the strides: the k-th table has (empno, up)
    with up the id 2^k links above.
    """
    first = F.when(F.col("up").isNull(), F.array().cast("array<string>")).otherwise(F.array("up"))
    state = stored(
        parents.select(
            "empno", "up", F.coalesce("up", "empno").alias("end"), F.col("up").isNotNull().cast("long").alias("steps"),
            *([first.alias("chain")] if with_chain else []),
        ),
        "climb",
    )
    strides = []
    while True:
        moving = state.where("up is not null")
        if moving.isEmpty():
            return state.drop("up"), strides
        strides.append(moving.select("empno", "up"))
        ahead = state.select(F.col("empno").alias("up"), *[F.col(c).alias(f"_{c}") for c in state.columns if c != "empno"])
        state = stored(
            state.join(ahead, "up", "left").select(
                "empno", F.col("_up").alias("up"), F.coalesce("_end", "end").alias("end"),
                (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
                *([F.when(F.col("_chain").isNull(), F.col("chain")).otherwise(F.concat("chain", "_chain")).alias("chain")] if with_chain else []),
            ),
            "climb",
        )


def tree_sums(pay: DataFrame, strides: list[DataFrame]) -> DataFrame:
    """Sums over everyone below each id along forced links: (empno, sal, members, total_sal, max_sal).

    ``pay`` has empno and sal. After k rounds an id covers the ids fewer than 2^k
    links below it; the next round adds what those exactly 2^k below cover.
    """
    none = F.lit(None).cast("long")
    sums = pay.select("empno", "sal", F.lit(0).cast("long").alias("members"), F.lit(0).cast("long").alias("total_sal"), none.alias("max_sal"))
    for stride in strides:
        handed = sums.join(stride, "empno").groupBy(F.col("up").alias("empno")).agg(
            F.sum(F.col("members") + 1).alias("_members"),
            checked_sum(F.col("total_sal") + F.col("sal")).alias("_total"),
            F.max(F.greatest("max_sal", "sal")).alias("_max"),
        )
        sums = stored(
            sums.join(handed, "empno", "left").select(
                "empno", "sal",
                (F.col("members") + F.coalesce("_members", F.lit(0))).alias("members"),
                (F.col("total_sal") + F.coalesce("_total", F.lit(0))).alias("total_sal"),
                F.greatest("max_sal", "_max").alias("max_sal"),
            ),
            "tree-sums",
        )
    return sums


class Ways(NamedTuple):
    """Every way up in a management graph.

    links: (src, dst). loops: see ``loop_members``. ends: (empno, end, steps)
    along forced links, a loop ending the way where it is entered. choices: the links
    of the forks, ids with several managers; None if there are none.
    """

    links: DataFrame
    loops: DataFrame
    ends: DataFrame
    strides: list[DataFrame]
    choices: DataFrame | None


def fork_roads(ways: Ways) -> DataFrame:
    """Where each choice of a fork leads along forced links: (src, dst, hops), dst a fork, a top or on a loop."""
    roads = ways.choices.join(ways.ends.withColumnRenamed("empno", "dst"), "dst")
    return stored(roads.groupBy("src", F.col("end").alias("dst")).agg(F.min(F.col("steps") + 1).alias("hops")), "roads")


def fork_distances(roads: DataFrame, goals: DataFrame) -> DataFrame:
    """Fewest links from each fork to one of the ids in ``goals`` (end): (fork, hops).

    Each round goes one fork further and carries on only what became shorter, so the
    work grows with the number of roads.
    """
    known = stored(roads.join(goals.withColumnRenamed("end", "dst"), "dst", "left_semi").groupBy("src").agg(F.min("hops").alias("hops")), "distances")
    fresh = known
    while not fresh.isEmpty():
        onward = roads.join(fresh.select(F.col("src").alias("dst"), F.col("hops").alias("_more")), "dst")
        reached = onward.groupBy("src").agg(F.min(F.col("hops") + F.col("_more")).alias("_hops"))
        merged = stored(
            known.join(reached, "src", "full").select(
                "src", F.least("hops", "_hops").alias("hops"), (F.col("hops").isNull() | (F.col("_hops") < F.col("hops"))).alias("_shorter")
            ),
            "distances",
        )
        known, fresh = merged.drop("_shorter"), merged.where("_shorter").drop("_shorter")
    return known.withColumnRenamed("src", "fork")


def strong_components(edges: DataFrame) -> DataFrame:
    """Groups of nodes that all reach each other: (node, component), component being one of them.

    ``edges`` has src and dst. Lists only nodes that reach another node and are reached from it. Nodes without
    a way in or a way out drop out first. Then the smallest node that leads to each node is its
    label, and the nodes with a common label that lead back to it are a group. Every
    table has at most one row per edge.
    """
    edges = stored(edges.where("src != dst").select("src", "dst").distinct(), "edges")
    found = edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).limit(0)
    size = edges.count()
    while size:
        left = stored(
            edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"),
            "edges",
        )
        edges, before, size = left, size, left.count()
        if size < before:
            continue
        labels = stored(edges.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct(), "labels")
        fresh = labels
        while not fresh.isEmpty():
            handed = edges.join(fresh.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_label"))
            moved = stored(
                labels.join(handed, "node", "left").select("node", F.least("label", "_label").alias("label"), F.coalesce(F.col("_label") < F.col("label"), F.lit(False)).alias("_moved")),
                "labels",
            )
            labels, fresh = moved.drop("_moved"), moved.where("_moved").drop("_moved")
        inner = edges.join(labels.select(F.col("node").alias("src"), F.col("label").alias("_from")), "src").join(
            labels.withColumnRenamed("node", "dst"), "dst"
        )
        inner = stored(inner.where("label = _from").select("src", "dst", "label"), "inner-edges")
        group = fresh = labels.where("node = label")
        while not fresh.isEmpty():
            back = inner.join(fresh.select(F.col("node").alias("dst")), "dst").select(F.col("src").alias("node"), "label").distinct()
            fresh = stored(back.join(group, "node", "left_anti"), "groups")
            group = group.unionByName(fresh)
        group = stored(group, "groups")
        found = found.unionByName(group.select("node", F.col("label").alias("component")))
        edges = stored(
            edges.join(group.select(F.col("node").alias("src")), "src", "left_anti").join(group.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst"),
            "edges",
        )
        size = edges.count()
    return found


def returning_choices(ways: Ways) -> DataFrame:
    """The choices of forks that lead back to them: (src, dst, component), the last naming the forks that reach each other."""
    roads = fork_roads(ways)
    forks = roads.select(F.col("src").alias("dst")).distinct()
    roads = roads.join(forks, "dst", "left_semi")
    shared = strong_components(roads)
    # A fork that only leads back to itself is a group of its own.
    group = lambda name, as_: forks.join(shared, F.col("dst") == F.col("node"), "left").select(
        F.col("dst").alias(name), F.coalesce("component", "dst").alias(as_)
    )
    choices = ways.choices.join(ways.ends.select(F.col("empno").alias("dst"), "end"), "dst")
    inner = choices.join(group("src", "component"), "src").join(group("end", "_there"), "end").where("component = _there")
    return stored(inner.select("src", "dst", "component"), "returning")


def forced_above(gates: DataFrame, strides: list[DataFrame]) -> DataFrame:
    """``gates`` (empno) and every id above them along forced links, each once."""
    found = gates.select("empno").distinct()
    for stride in strides:
        found = stored(found.unionByName(found.join(stride, "empno").select(F.col("up").alias("empno"))).distinct(), "above")
    return found


def ids_above_forks(ways: Ways, choices: DataFrame) -> DataFrame:
    """Every id that a fork reaches through ``choices``: (fork, empno, hops), hops being the fewest links.

    This lists pairs, so give it only the choices whose pairs are needed.
    """
    gates = _gates(choices, ways.ends)
    on_way = gates.select(F.col("empno").alias("gate"), "empno", F.lit(0).cast("long").alias("more")).dropDuplicates(["gate"])
    for k, stride in enumerate(ways.strides):
        further = on_way.join(stride, "empno").select("gate", F.col("up").alias("empno"), F.col("more") + (1 << k))
        on_way = stored(on_way.union(further), "above-gates")
    return gates.withColumnRenamed("empno", "gate").join(on_way, "gate").groupBy("fork", "empno").agg(F.min(F.col("hops") + F.col("more")).alias("hops"))


def _gates(choices: DataFrame, ends: DataFrame) -> DataFrame:
    """The ids that follow a fork on any way up: (fork, empno, hops); distances between forks double in reach each round."""
    forks = choices.select(F.col("src").alias("end")).distinct()
    roads = choices.join(ends.withColumnRenamed("empno", "dst"), "dst").join(forks, "end", "left_semi")
    roads = stored(roads.groupBy("src", F.col("end").alias("dst")).agg(F.min(F.col("steps") + 1).alias("hops")), "roads")
    extent = lambda: roads.agg(F.count(F.lit(1)), F.sum("hops")).first()
    before, now = None, extent()
    while now != before:
        onward = roads.select(F.col("src").alias("dst"), F.col("dst").alias("_far"), F.col("hops").alias("_more"))
        longer = roads.join(onward, "dst").select("src", F.col("_far").alias("dst"), (F.col("hops") + F.col("_more")).alias("hops"))
        roads = stored(roads.unionByName(longer).groupBy("src", "dst").agg(F.min("hops").alias("hops")), "roads")
        before, now = now, extent()
    here = forks.select(F.col("end").alias("src"), F.col("end").alias("dst"), F.lit(0).cast("long").alias("hops"))
    reached = here.unionByName(roads).select(F.col("src").alias("fork"), F.col("dst").alias("src"), "hops")
    return stored(
        reached.join(choices, "src").groupBy("fork", F.col("dst").alias("empno")).agg(F.min(F.col("hops") + 1).alias("hops")), "gates"
    )


def ways_up(staff: DataFrame) -> Ways:
    """Find the ways up from every employee id."""
    # An id has no more links than rows, so counting them by window is safe.
    counted = manager_links(staff).withColumn("managers", F.count(F.lit(1)).over(Window.partitionBy("src")))
    links = stored(counted, "links")
    forced = links.where("managers = 1").select("src", "dst")
    loops = loop_members(forced)
    open_links = forced.join(loops.select(F.col("empno").alias("src")), "src", "left_anti")
    parents = employee_ids(staff).join(open_links.select(F.col("src").alias("empno"), F.col("dst").alias("up")), "empno", "left")
    ends, strides = climb(parents)
    choices = links.where("managers > 1").select("src", "dst")
    return Ways(links.select("src", "dst"), loops, ends, strides, None if choices.isEmpty() else choices)


def sketched_below(ways: Ways) -> DataFrame:
    """About everyone below each id: (empno, own, sketch).

    ``sketch`` is a theta sketch of the id and all below it, ``own`` one of the id alone. A sketch keeps the
    4096 smallest hashes of a set, so its size has a bound however many ids it stands for, and people
    who are below an id in several ways count once when sketches are united.
    """
    unite = lambda rows: rows.groupBy("empno").agg(F.theta_union_agg("sketch").alias("sketch"))

    def handed_up(sketches: DataFrame) -> DataFrame:
        for stride in ways.strides:
            above = sketches.join(stride, "empno").select(F.col("up").alias("empno"), "sketch")
            sketches = stored(unite(sketches.unionByName(above)), "sketches")
        return sketches

    own = stored(ways.ends.groupBy("empno").agg(F.theta_sketch_agg("empno").alias("sketch")), "own-sketches")
    found = handed_up(own)
    if ways.choices is not None:
        roads = fork_roads(ways)
        forks = roads.select(F.col("src").alias("empno")).distinct()
        roads = roads.select(F.col("src").alias("empno"), "dst").join(forks.withColumnRenamed("empno", "dst"), "dst", "left_semi")
        under = fresh = stored(found.join(forks, "empno", "left_semi"), "fork-sketches")
        while not fresh.isEmpty():
            # Only forks whose set has grown hand it on.
            sent = fresh.join(roads, "empno").select(F.col("dst").alias("empno"), "sketch")
            grown = unite(under.unionByName(sent)).join(under.withColumnRenamed("sketch", "_was"), "empno")
            grown = stored(grown.withColumn("_grown", F.col("sketch") != F.col("_was")).drop("_was"), "fork-sketches")
            under, fresh = grown.drop("_grown"), grown.where("_grown").drop("_grown")
        chosen = under.withColumnRenamed("empno", "src").join(ways.choices, "src").select(F.col("dst").alias("empno"), "sketch")
        found = handed_up(stored(unite(found.unionByName(chosen)), "sketches"))
    # Members of a loop have the same people below them.
    on_loop = found.join(ways.loops, "empno").select("empno", "label", "sketch")
    whole = on_loop.groupBy("label").agg(F.theta_union_agg("sketch").alias("_all"))
    around = on_loop.join(whole, "label").select("empno", "_all")
    both = found.join(around, "empno", "left").select("empno", F.coalesce("_all", "sketch").alias("sketch"))
    return both.join(own.withColumnRenamed("sketch", "own"), "empno").select("empno", "own", "sketch")

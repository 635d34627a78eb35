"""Global ordering without funnelling rows through one task.

``with_position`` numbers the rows of a total order 1, 2, 3, ... . The rows
are range-partitioned on the sort key, numbered within their partition and
stored once; a second, tiny aggregate over the stored rows counts each
partition, and the running sum of those counts (one row per partition) gives
every partition its offset. Storing fixes which partition a row is in, so the
result does not depend on the optimizer planning two reads alike. No step
gathers the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.operators.joins import broadcast_if_small
from staffbook.session import stored

# The unique row id that breaks ties in a splittable sort.
TIE = "_tie"


def shuffle_partitions(spark) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    return int(value) if value.isdigit() else spark.sparkContext.defaultParallelism


def _offsets(tagged: DataFrame) -> DataFrame:
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_key").alias("_key"))
    before = Window.orderBy("_key", "_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window is bounded by the partition count.
    return counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def _tagged(df: DataFrame, key: Column) -> DataFrame:
    """Add each row's partition, its place within it and the partition's sort key."""
    row = F.monotonically_increasing_id()
    part = F.spark_partition_id()
    return df.withColumns({"_part": part, "_place": row - F.shiftleft(part.cast("long"), 33), "_key": key})


def _numbered(tagged: DataFrame, name: str) -> DataFrame:
    return (
        tagged.join(F.broadcast(_offsets(tagged)), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_place") + 1).cast("long"))
        .drop("_part", "_place", "_offset", "_key")
    )


def number_in_partition_order(df: DataFrame, name: str = "position", partition_key: Column | None = None) -> DataFrame:
    """Number the rows of files 1.. partition by partition, row by row within a partition.

    Partitions are taken in id order, or in order of the smallest
    ``partition_key`` they hold (for example a file block's start offset).
    ``df`` must read its files without a shuffle.
    """
    return _numbered(_tagged(df, partition_key if partition_key is not None else F.lit(0)), name)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each row's 1-based position in the global ``order``.

    Rows equal on ``order`` share its positions in any way. The rows themselves
    come back in no particular order.
    """
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = splittable_sort(df, order, parts).drop(TIE)
    return _numbered(stored(_tagged(ranged, F.lit(0)), "ordered-rows"), name)


def splittable_sort(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``order``, splitting runs of equal keys.

    Rows equal on ``order`` are interchangeable, so a unique row id is added
    as the last sort key: the range partitioner can then cut a run of equal
    keys (a value shared by a third of all rows) across many partitions
    instead of sending it to one task. The id column ``_tie`` is kept.
    """
    tagged = df.withColumn(TIE, F.monotonically_increasing_id())
    full = [*order, F.col(TIE)]
    ranged = tagged.repartitionByRange(num_partitions, *full) if num_partitions else tagged.repartitionByRange(*full)
    return ranged.sortWithinPartitions(*full)


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order with a 1-based int rank.

    Spark plans the limit over the sort as a per-partition top-n followed by
    one merge of at most ``n`` rows per partition.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    best = df.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_counts(counts: DataFrame, group: str, order: str, count: str = "n", num_partitions: int | None = None) -> DataFrame:
    """Per (group, order) row: the running total of ``count`` within its group.

    ``counts`` has one row per (group, order) value. Adds ``upto`` (the sum
    of ``count`` over rows of the group with an order value at most this
    one) and ``group_total``. The rows are range-partitioned on
    (group, order), so a group larger than one task is split over several
    partitions: running sums are taken inside each (partition, group)
    segment and each segment is offset by the totals of the group's earlier
    segments, a table with one row per (partition, group).
    """
    parts = num_partitions or shuffle_partitions(counts.sparkSession)
    # Stored once, so that every later read finds a row in the same partition.
    ranged = stored(
        counts.repartitionByRange(parts, F.col(group), F.col(order)).withColumn("_part", F.spark_partition_id()),
        "ranged-counts",
    )
    segment = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(count).over(segment))
    # Counts are positive, so a segment's largest running sum is its total;
    # taking it from ``local`` reuses that partitioning instead of a new one.
    totals = local.groupBy("_part", group).agg(F.max("_local").alias("_seg"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        group,
        F.coalesce(F.sum("_seg").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_seg").over(Window.partitionBy(group)).alias("group_total"),
    )
    # About partitions + groups rows; groups may be many.
    return (
        local.join(broadcast_if_small(offsets), ["_part", group])
        .withColumn("upto", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )

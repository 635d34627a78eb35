"""Mix sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is first taken whole as often as it
fits; the rest of its target is filled by an Efraimidis-Spirakis sample: each
document draws an exponential key divided by its quality, and documents enter
in key order until the word budget is reached. Keys come from a hash of the id,
so reruns agree. The sample of a source is fully described by its largest key,
so the decision on each document needs only one small row per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.llm.shared import settle, whole_text, word_count

ROWS_PER_BUCKET = 5_000


def text_quality(text: Column) -> Column:
    """Share of letters and white space among the characters, 0.05 at least."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(plain / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def sampling_key(id_col: str, quality: Column, seed: int = 11) -> Column:
    """Exponential variate with rate `quality`, fixed by the id and the seed."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(draw) / quality


def key_range(key: Column, documents: Column) -> Column:
    """The number of a key's range, in key order; a range holds about ROWS_PER_BUCKET of the documents at most.

    Whatever its rate, an exponential variate falls between x and x * exp(w) with a chance of at most w / e.
    So ranges of equal width on a logarithmic scale stay small for texts of any quality.
    """
    return F.floor(F.log(key) * documents / (math.e * ROWS_PER_BUCKET))


def source_targets(sizes: DataFrame, weights: Sequence[float], ceiling: float, share: float = 1.0) -> DataFrame:
    """Share out the words of all sources by weight.

    `sizes` has one row per source: source, source_size, documents. Sources in
    code-point order, null last, take the weights in turn. A target stops at
    `ceiling` times the source's size; what is above goes to the other sources by
    weight. Adds `target`. Its windows run over one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select(
        "*",
        F.get(table, turn).alias("weight"),
        (F.col("source_size") * float(ceiling)).alias("limit"),
        (F.sum("source_size").over(everything) * float(share)).alias("total"),
    )
    # Words per unit of weight once the sources that reach their limit first are full.
    # The total granted is concave in that level, so the largest candidate is the right one.
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.col("total") - full) / open_weight)
    return levels.select(
        *sizes.columns,
        F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def plan_mix(sized: DataFrame, weights: Sequence[float], ceiling: float) -> DataFrame:
    """One row per source: source, source_size, target, epochs, last_key.

    `sized` has source, size and key per document. Each document is taken
    `epochs` times, and once more if its key is at most last_key (null: none).
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    plan = settle(
        source_targets(sizes, weights, ceiling).select(
            "*",
            F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).alias("epochs"),
        ),
        "mix-targets",
    ).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    # Running sums in key order: first over ranges of keys, then over the documents of the one range in which the
    # budget of a source runs out. Only those documents are sorted.
    budgets = plan.where("budget > 0").select(F.col("source").alias("_source"), "documents", "budget")
    placed = sized.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "size", "key", "budget", key_range(F.col("key"), F.col("documents")).alias("range")
    )
    so_far = Window.partitionBy("source").orderBy("range")
    ranges = settle(
        placed.groupBy("source", "budget", "range")
        .agg(F.sum("size").alias("range_size"), F.max("key").alias("last_key"))
        .withColumn("end", F.sum("range_size").over(so_far)),
        "mix-ranges",
    )
    last = ranges.where((F.col("end") - F.col("range_size") <= F.col("budget")) & (F.col("end") > F.col("budget"))).select(
        F.col("source").alias("_source"), F.col("range").alias("_range"), (F.col("end") - F.col("range_size")).alias("start")
    )
    within = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    # A document enters if more than half of it fits, which leaves each source within half a document of its target.
    middle = F.col("start") + F.col("running") - F.col("size") / 2
    partly = (
        placed.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .withColumn("running", F.sum("size").over(within))
        .where(middle <= F.col("budget"))
    )
    entered = ranges.where("end <= budget").select("source", "last_key").unionByName(partly.select("source", F.col("key").alias("last_key")))
    cuts = entered.groupBy(F.col("source").alias("_source")).agg(F.max("last_key").alias("last_key"))
    done = plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    return settle(done.select("source", "source_size", "target", "epochs", "last_key"), "mix-plan")


def copies() -> Column:
    """How often a document with its source's plan is taken."""
    return F.col("epochs") + F.coalesce((F.col("key") <= F.col("last_key")).cast("long"), F.lit(0))


def mix_shares(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    ceiling: float = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: id_col, source, size (words), source_size,
    target and taken (words, repeats counted). Null and empty texts have size 0
    and are never short of a budget. Null sources form one source, last in order.
    Rows that repeat an id are taken alike. An empty table gives an empty result.
    """
    text = whole_text(text_col)
    sized = settle(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(text).alias("size"),
            sampling_key(id_col, text_quality(text)).alias("key"),
        ),
        "mix-sizes",
    )
    plan = plan_mix(sized, weights, ceiling).withColumnRenamed("source", "_source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    ceiling: float = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed documents: each row of docs as often as the mix takes it.

    All columns of docs are kept. The texts never move: each task repeats or
    drops its own rows by the plan of their source.
    """
    text = whole_text(text_col)
    keyed = docs.select(
        F.struct("*").alias("_doc"),
        F.col(source_col).alias("source"),
        word_count(text).alias("size"),
        sampling_key(id_col, text_quality(text)).alias("key"),
    )
    sized = settle(keyed.select("source", "size", "key"), "mix-sizes")
    plan = plan_mix(sized, weights, ceiling).withColumnRenamed("source", "_source")
    taken = keyed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_doc", F.explode(F.array_repeat(F.lit(1), copies().cast("int")))
    )
    return taken.select("_doc.*")

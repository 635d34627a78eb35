"""Document fingerprints by winnowing.

Every run of `gram` words is hashed, and of every `window` neighbouring hashes
the smallest is chosen, the rightmost one on a tie. Any passage of
gram + window - 1 words that two texts share therefore gives both at least one
common hash; its position is kept. Texts are compared in lower case.

All steps are array expressions. The hash of a run and the minimum of a window
are built by doubling: from spans of 1, 2, 4, ... neighbours, then two
overlapping spans for the exact length, so the work per word grows with the
logarithm of the window only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.llm.shared import SPACE, whole_text
from staffbook.operators.ordering import shuffle_partitions

GRAM = 5
# Small, so that texts of few words choose several hashes and a shared half of them is found.
WINDOW = 4
# A chosen hash is one long: 40 bits of hash above 24 bits that count down from the text's start,
# so the smallest value is the smallest hash and, among equal ones, the rightmost.
PLACES = (1 << 24) - 1
ROWS_PER_BUCKET = 4_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _spans(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each `length` neighbours; an array shorter than that is combined as far as it goes."""

    def shifted_by(step: int) -> Callable[[Column], Column]:
        def combined(values: Column) -> Column:
            keep = F.size(values) - step
            both = F.zip_with(F.slice(values, F.lit(1), keep), F.slice(values, F.lit(1 + step), keep), combine)
            return F.when(keep > 0, both).otherwise(values)

        return combined

    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = _let(values, shifted_by(step))
        reach += step
    return values


def smallest_per_window(values: Column, window: int) -> Column:
    """The different minima of all runs of `window` values; of fewer values, their minimum."""
    minima = F.array_distinct(_spans(values, window, lambda a, b: F.least(a, b)))
    return F.when(F.size(values) > window, minima).when(F.size(values) > 0, F.array(F.array_min(values))).otherwise(values)


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The chosen hashes of a text, in order, each with its place packed in.

    A text of fewer words than a gram or window still gives at least one hash;
    a text without words gives none.
    """
    words = F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = _spans(hashes, gram, lambda a, b: F.xxhash64(a, b))
    placed = F.transform(
        grams, lambda h, i: h.bitwiseAND(F.lit(~PLACES)).bitwiseOR(F.lit(PLACES) - F.pmod(i, F.lit(PLACES + 1)).cast("long"))
    )
    return _let(placed, lambda p: smallest_per_window(p, window))


def chosen(picks: Column) -> Column:
    """The picks as an array of (position of the gram's first word, hash)."""
    return F.transform(
        picks,
        lambda p: F.struct((F.lit(PLACES) - p.bitwiseAND(F.lit(PLACES))).alias("position"), F.shiftright(p, 24).alias("hash")),
    )


def as_text(picks: Column) -> Column:
    """The chosen hashes in order, ten hexadecimal digits each; empty for a text without words."""
    return F.lower(F.array_join(F.transform(picks, lambda p: F.lpad(F.hex(F.shiftrightunsigned(p, 24)), 10, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints: 1 for equal ones, two empty ones included."""
    hashes = lambda picks: F.array_distinct(F.transform(picks, lambda p: F.shiftright(p, 24)))
    ratio = _let(
        F.struct(hashes(a).alias("a"), hashes(b).alias("b")),
        lambda s: _let(
            F.size(F.array_intersect(s["a"], s["b"])),
            lambda both: F.when(F.size(s["a"]) + F.size(s["b"]) == 0, F.lit(1.0)).otherwise(
                both / (F.size(s["a"]) + F.size(s["b"]) - both)
            ),
        ),
    )
    return ratio


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """One row per document: id_col and chosen, its array of (position, hash).

    Null texts count as empty and choose nothing.
    """
    return docs.select(id_col, chosen(winnow(whole_text(text_col), gram, window)).alias("chosen"))


def with_next(rows: DataFrame, order: str, carried: str) -> DataFrame:
    """Add `next`: the `carried` value of the row that follows in descending `order`, the first one's after the last.

    Rows are dealt into ranges of `order`, each range gets a copy of the row that
    opens the next one, and every range finds its neighbours by itself. So each
    row is shuffled once and no task sees more than a few ranges. Nulls come last.
    """
    place = F.coalesce(F.col(order).cast("double"), F.lit(float("-inf")))
    total = rows.count()
    if not total:
        return rows.withColumn("next", F.col(carried))
    # A few ranges for each shuffle partition: the work of finding them does not grow with the rows.
    ranges = max(1, min(total // ROWS_PER_BUCKET, 4 * shuffle_partitions(rows.sparkSession)))
    shares = [k / ranges for k in range(1, ranges)]
    values = rows.select(F.col(order).cast("double").alias("value"))
    cuts = sorted(set(values.approxQuantile("value", shares, 0.2 / ranges))) if shares else []
    dealt = rows.select(F.struct("*").alias("_row"), place.alias("_place"), F.col(order).alias("_order"))
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        dealt = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(dealt)
    else:
        dealt = dealt.withColumn("_range", F.lit(0.0))
    # One row per range: the row that opens it also closes the range above (for the highest: the lowest).
    heads = dealt.groupBy("_range").agg(F.max("_place").alias("_head"))
    upward = Window.partitionBy(F.lit(0)).orderBy("_range")
    everything = Window.partitionBy(F.lit(0))
    closes = heads.select(
        F.col("_head"), F.coalesce(F.lead("_range").over(upward), F.min("_range").over(everything)).alias("_closes")
    )
    doubled = dealt.join(F.broadcast(closes), F.col("_place") == F.col("_head"), "left").select(
        "_row", "_order",
        F.explode(
            F.when(F.col("_closes").isNull(), F.array(F.struct(F.col("_range"), F.lit(False).alias("_guest"))))
            .otherwise(F.array(F.struct(F.col("_range"), F.lit(False).alias("_guest")), F.struct(F.col("_closes").alias("_range"), F.lit(True).alias("_guest"))))
        ).alias("_at"),
    )
    down = Window.partitionBy("_at._range").orderBy("_at._guest", F.col("_order").desc_nulls_last())
    return doubled.select("_row", "_at", F.lead(F.col("_row")[carried]).over(down).alias("next")).where("not _at._guest").select("_row.*", "next")

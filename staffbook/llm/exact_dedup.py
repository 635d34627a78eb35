"""Exact duplicates: frequent texts settled map-side, all others by one shuffle.

Texts are compared by the SHA-256 of their normalised form. A Misra-Gries
count (``freqItems``) finds every digest that may cover more than a given share
of the rows; an exact count verifies them, and the few that remain are
broadcast, so a text that fills a third of the table never meets in one task.
All other digests are counted and joined back by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.llm.shared import SPACE, settle, whole_text


def equal_text_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_share: float = 0.001
) -> DataFrame:
    """Group rows whose texts are equal once each run of white space is one space.

    Returns one row per input row: id_col, keep_id (id of the row that stays:
    the smallest id of the group), group_size, kept, text_sha256. A null text
    counts as empty. Null ids come after all others; of rows that repeat an id
    one is kept. An empty table gives an empty result. Other columns are not read.
    """
    digests = settle(
        docs.select(
            F.col(id_col).alias("_id"),
            F.sha2(F.regexp_replace(whole_text(text_col), SPACE, " ").cast("binary"), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "text-digests",
    )
    place = F.struct(F.col("_id").isNull().alias("unknown"), F.col("_id").alias("id"), F.col("_row").alias("row"))

    # At most 1 / frequent_share digests come out, whatever the size of the table.
    candidates = digests.freqItems(["text_sha256"], frequent_share).select(
        F.explode(F.col("text_sha256_freqItems")).alias("text_sha256")
    )
    frequent = (
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(place).alias("_first"))
        .where("group_size > 1")
    )
    marked = digests.join(F.broadcast(frequent), "text_sha256", "left")
    rest = marked.where(F.col("group_size").isNull()).select("_id", "text_sha256", "_row")
    # One small row per text goes back to its copies, so no task needs to hold a whole group.
    groups = rest.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), F.min(place).alias("_first"))
    others = rest.join(groups, "text_sha256").select("_id", "text_sha256", "_row", "group_size", "_first")
    found = marked.where(F.col("group_size").isNotNull()).select(others.columns).unionByName(others)
    return found.select(
        F.col("_id").alias(id_col),
        F.col("_first.id").alias("keep_id"),
        "group_size",
        (F.col("_first.row") == F.col("_row")).alias("kept"),
        "text_sha256",
    )

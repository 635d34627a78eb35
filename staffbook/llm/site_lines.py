"""Remove lines that a site repeats on many of its pages.

A line is boilerplate on a site if the share of the site's pages that contain
it exceeds a ratio. Shares are relative to each site, so a line may go on one
site and stay on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.llm.shared import settle, whole_text


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\x0b\f\r"))


def _key(line: Column) -> Column:
    return F.struct(F.xxhash64(_bare(line)).alias("a"), F.xxhash64(_bare(line), F.lit(1)).alias("b"))


def boilerplate_lines(
    docs: DataFrame, text_col: str = "text", site_col: str = "source", ratio: float = 0.05, least_pages: int = 3
) -> DataFrame:
    """One row per boilerplate line: site, line_key, pages, site_pages.

    Lines are compared without surrounding white space, by a 128-bit key;
    blank lines never count. All copies of a text on a site are one page, so a copied article keeps its
    lines. `least_pages` keeps two versions of one article on a small site from
    losing their text; at the default ratio it matters below 40 pages only.
    """
    text = whole_text(text_col)
    lines = F.array_distinct(F.transform(F.split(text, "\n"), _bare))
    pages = docs.select(F.col(site_col).alias("site"), F.xxhash64(text).alias("page"), lines.alias("lines"))
    site_pages = pages.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
    counted = (
        pages.select("site", "page", F.explode("lines").alias("line"))
        .where("line != ''")
        .select("site", "page", F.xxhash64("line").alias("a"), F.xxhash64("line", F.lit(1)).alias("b"))
        .distinct()
        .groupBy("site", "a", "b")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= least_pages)
    )
    return counted.join(
        site_pages.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site"))
    ).where(F.col("pages") > F.col("site_pages") * ratio).select(
        "site", F.struct("a", "b").alias("line_key"), "pages", "site_pages"
    )


def drop_site_lines(
    docs: DataFrame, text_col: str = "text", site_col: str = "source", ratio: float = 0.05, least_pages: int = 3
) -> DataFrame:
    """The same rows and columns, boilerplate lines removed from text_col.

    Every row stays, with an empty text if all its lines go. Null texts stay
    null and null sites form one site. A site keeps at most (mean lines per page) /
    ratio boilerplate lines, so its list fits in one row whatever the site's size.
    """
    lines = settle(boilerplate_lines(docs, text_col, site_col, ratio, least_pages).select("site", "line_key"), "site-lines")
    found = _line_table(lines)
    # Each line looks into one slot of its site's table only.
    slot = lambda key: F.get(F.col("_drop"), F.pmod(key["a"], F.size("_drop")).cast("int"))
    kept = F.array_join(F.filter(F.split(F.col("_doc")[text_col], "\n"), lambda x: ~F.array_contains(slot(_key(x)), _key(x))), "\n")
    joined = docs.select(F.struct("*").alias("_doc"), F.col(site_col).alias("_key")).join(
        found, F.col("_key").eqNullSafe(F.col("_site")), "left"
    )
    text = F.when(F.col("_drop").isNull(), F.col("_doc")[text_col]).otherwise(kept)
    return joined.select(*[(text if c == text_col else F.col("_doc")[c]).alias(c) for c in docs.columns])


def _line_table(lines: DataFrame) -> DataFrame:
    """One row per site: _site and _drop, its line keys dealt into as many slots as there are keys."""
    sized = lines.withColumn("slots", F.count(F.lit(1)).over(Window.partitionBy("site")))
    dealt = sized.select("site", F.pmod(F.col("line_key.a"), F.col("slots")).alias("slot"), "line_key")
    every = sized.select("site", "slots").distinct().select(
        "site", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("slot"), F.lit(None).cast(lines.schema["line_key"].dataType).alias("line_key")
    )
    slots = dealt.unionByName(every).groupBy("site", "slot").agg(F.collect_set("line_key").alias("keys"))
    return slots.groupBy(F.col("site").alias("_site")).agg(F.sort_array(F.collect_list(F.struct("slot", "keys")))["keys"].alias("_drop"))

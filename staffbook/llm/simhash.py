"""Near duplicates by SimHash fingerprints at most two bits apart.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
the text's word shingles. To find all pairs within two bits without comparing
pairs, every distinct fingerprint is sent to itself and to its 64 one-bit
variants: two fingerprints are within two bits exactly if they meet at some
variant. Who met at a variant is a 64-bit mask, so a meeting point is one
fixed-size row however many fingerprints come.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from staffbook.llm.components import components
from staffbook.llm.shared import settle, whole_text

SEED = 42
MOST_BITS = 2
BLOCK = 1 << 16
PRINTS_PER_TASK = 20_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    # On bytes, lower() and split() act on ASCII letters and white space only.
    words = text.encode("utf-8", "replace").lower().split()
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
        total = len(words) - shingle_words + 1
    else:
        shingles, total = iter([b" ".join(words)] if words else []), min(len(words), 1)
    ones = np.zeros(64, np.int64)
    while block := b"".join([xxh64_digest(s, SEED) for s in islice(shingles, BLOCK)]):
        ones += np.unpackbits(np.frombuffer(block, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: id and fingerprint."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), hashed(whole_text(text_col)).alias("fingerprint"))


def close_pairs(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within two bits of each other.

    `distinct` has each fingerprint once. All that meet at a variant are within
    two bits of each other, so linking them to the smallest one is enough.
    """
    fp = F.col("fingerprint")
    # Bit 0..63 is the flipped one; 64 is the fingerprint itself.
    flips = distinct.select(fp, F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit"))
    mask = F.when(F.col("bit") < 64, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long"))
    met = (
        flips.select(fp.bitwiseXOR(mask).alias("variant"), mask.alias("mask"))
        .groupBy("variant")
        .agg(F.bit_or("mask").alias("mask"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    # The variant itself was one of them if more came than bits are flipped.
    own = F.when(F.col("n") > F.bit_count("mask"), F.array("variant")).otherwise(F.array().cast("array<long>"))
    flipped = F.filter(F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), k)),
                       lambda m: F.col("mask").bitwiseAND(m) != 0)
    members = met.select(F.concat(own, F.transform(flipped, lambda m: F.col("variant").bitwiseXOR(m))).alias("members"))
    pairs = members.select(F.array_min("members").alias("b"), F.explode("members").alias("a")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Group documents linked by fingerprints at most two bits apart.

    Returns one row per input row: id_col, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id of its group. Null and empty texts have
    fingerprint zero and are linked like any other. Null ids join groups but name
    one only if it has no other id. An empty table gives an empty result.
    """
    prints = settle(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Copies and equal fingerprints meet here once, pre-aggregated per task.
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("id").alias("low_id")), "distinct-fingerprints")
    # Each fingerprint becomes 65 rows, so the small table is dealt out before it grows.
    tasks = 1 + distinct.count() // PRINTS_PER_TASK
    groups = components(close_pairs(distinct.select("fingerprint").repartition(tasks)))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "low_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = named.groupBy(F.col("component").alias("_component")).agg(F.min("low_id").alias("component_id"))
    names = named.join(lowest, F.col("component") == F.col("_component")).select(
        F.col("fingerprint").alias("_fingerprint"), "component_id"
    )
    return prints.join(names, F.col("fingerprint") == F.col("_fingerprint")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The rows of docs that stay when one document of each group is kept.

    The smallest id of each group stays. Rows without an id always stay, since no
    decision can name them. Rows that repeat an id with the same text stay or go together.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(settle(gone, "near-copies"), F.col(id_col) == F.col("_gone"), "left_anti")

"""Connected components of a large graph by alternating star contractions.

Each pass links every node's larger neighbours to its smallest neighbour
(large star), then every node's smaller neighbours likewise (small star), until
every node points straight at the smallest node of its component. Passes
number about the logarithm of the longest path; each is two aggregations and
joins over the edges, stored under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.llm.shared import settle


def _state(edges: DataFrame) -> tuple:
    """Edge count and order-free checksum, equal only for equal edge sets."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def components(edges: DataFrame) -> DataFrame:
    """Map each node of an undirected graph to the smallest node it reaches.

    `edges` has two long columns, a and b. Returns node and component for each
    node except the components' smallest ones (no edges: no rows). Loops from a
    node to itself and repeated edges change nothing.
    """
    # An edge is held once, from its larger end a to its smaller end b.
    links = settle(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low")).select(
            "hub", F.least("hub", "low").alias("low")
        )
        large = both.where("b > a").join(lowest, F.col("a") == F.col("hub")).select(
            F.col("b").alias("a"), F.col("low").alias("b")
        )
        large = settle(large.distinct(), "links")
        parent = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(parent, F.col("a") == F.col("hub"))
        links = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            parent.select(F.col("hub").alias("a"), F.col("low").alias("b"))
        )
        links = settle(links.where("a != b").distinct(), "links")
        now = _state(links)
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

"""Ranked search for the documents that share the most telling terms with given texts.

A document's score adds up, over the terms that it shares with a query text, the term's
weight (rare terms weigh more) times a share that grows with its repeats and
shrinks with the document's length.

Documents are searched in blocks. In a block every term has a bitmap of the documents
that hold it. For each query text, bitmap operations split the block into groups
of documents with the same matched terms, always splitting or scoring the group that could
score highest. Once no group can reach the best scores found so far, the rest of the block is
safely left out. The best scores are kept from block to block of a task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.llm.shared import settle, whole_text

# On UTF-8 bytes in ASCII lower case: letters, digits and every character beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
ROWS_PER_BLOCK = 2_000
# Groups of so few documents are scored without splitting them further, and so many documents are scored together.
FEW, TOGETHER = 16, 64
ITEMS_PER_PASS = 1_000
NO_ID = (1 << 63) - 1

# The ranking stated in SQL over tables `documents` (doc_id, text) and `benchmark` (item_id, text).
RANKING_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
  FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), totals GROUP BY item_id, doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scores WHERE score > 0)
SELECT item_id, rank::INT AS rank, doc_id, score FROM ranked WHERE rank <= 50
"""


def terms(text: str) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return TERM.findall(text.encode("utf-8", "replace").lower())


class Query(NamedTuple):
    """An item to search for: its number, and the numbers and weights of its terms."""

    item: int
    terms: np.ndarray
    weights: np.ndarray


class Best:
    """The best documents of one query so far."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[order], ids[order]

    @property
    def least(self) -> int:
        """A score below this one changes nothing."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.most else 1


class Block:
    """Some documents: the shares and the bitmap of each term that they hold."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, held: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        """`held` and `counts` have the terms of all documents and their repeats, `sizes` how many terms each document has there."""
        self.ids = ids
        present, row = np.unique(held, return_inverse=True)
        doc = np.repeat(np.arange(len(ids)), sizes)
        self.shares = np.zeros((len(present), len(ids)), np.int64)
        self.shares[row, doc] = 1_000_000_000 * counts // (1000 * counts + 20 * lengths[doc])
        bits = np.packbits(self.shares > 0, axis=1, bitorder="little")
        self.bitmaps = [int.from_bytes(line.tobytes(), "little") for line in bits]
        self.highest = self.shares.max(axis=1, initial=0)
        self.rows = {int(t): k for k, t in enumerate(present)}

    def search(self, query: Query, best: Best) -> None:
        """Add the documents of this block that belong to the best of a query."""
        known = [(self.rows[t], w) for t, w in zip(query.terms.tolist(), query.weights.tolist()) if w and t in self.rows]
        if not known:
            return
        # The terms that can add most split first; left[k] is what the terms from k on can add together.
        gains = sorted(((int(self.highest[row]) * w, row, w) for row, w in known), reverse=True)
        rows, weights = np.array([g[1] for g in gains]), np.array([g[2] for g in gains])
        left = [0]
        for gain, _, _ in reversed(gains):
            left.append(left[-1] + gain)
        left.reverse()
        bitmaps = [self.bitmaps[row] for row in rows.tolist()]
        # Groups by their highest possible score: terms decided so far, documents.
        groups = [(-left[0], 0, (1 << len(self.ids)) - 1)]
        chosen = 0
        while groups:
            top, level, docs = heappop(groups)
            if -top < best.least:
                break
            if level < len(rows) and docs.bit_count() > FEW:
                holding = docs & bitmaps[level]
                if holding:
                    heappush(groups, (top, level + 1, holding))
                if others := docs ^ holding:
                    heappush(groups, (top + gains[level][0], level + 1, others))
                continue
            chosen |= docs
            if chosen.bit_count() >= TOGETHER:
                self.score(chosen, rows, weights, best)
                chosen = 0
        if chosen:
            self.score(chosen, rows, weights, best)

    def score(self, docs: int, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
        bits = np.frombuffer(docs.to_bytes(len(self.ids) // 8 + 1, "little"), np.uint8)
        at = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        scores = weights @ self.shares[np.ix_(rows, at)]
        good = scores >= best.least
        best.add(scores[good], self.ids[at[good]])


def _postings(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Stored: the number of terms of every document, and which terms of the vocabulary it holds how often."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch["text"]:
                found = terms(text)
                known = [(vocabulary[t], n) for t, n in Counter(found).items() if t in vocabulary]
                lengths.append(len(found))
                held.append([t for t, _ in known])
                counts.append([n for _, n in known])
            yield pd.DataFrame({"id": batch["id"], "length": lengths, "terms": held, "counts": counts})

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), whole_text(text_col).alias("text"))
    return settle(texts.mapInPandas(counted, "id long, length long, terms array<int>, counts array<int>"), "postings")


def _search(docs: DataFrame, items: list[tuple[int, str]], most: int, id_col: str, text_col: str) -> DataFrame:
    """Candidates for the best documents of some items: item (its place in `items`), id, score."""
    wanted = [list(dict.fromkeys(terms(text or ""))) for _, text in items]
    vocabulary = {t: k for k, t in enumerate(dict.fromkeys(t for row in wanted for t in row))}
    postings = _postings(docs, vocabulary, id_col, text_col)
    n_docs, n_terms = postings.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One number for each term of the items.
    holders = {r.term: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1)))
    rows = [[vocabulary[t] for t in row] for row in wanted]
    queries = [Query(k, np.array(row, np.int64), np.array([weight(t) for t in row], np.int64)) for k, row in enumerate(rows)]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(most) for _ in queries]
        for batch in batches:
            for low in range(0, len(batch), ROWS_PER_BLOCK):
                part = batch.iloc[low : low + ROWS_PER_BLOCK]
                lengths = 50 + 50 * part["length"].to_numpy(np.int64) * n_docs // max(n_terms, 1)
                sizes = part["terms"].map(len).to_numpy(np.int64)
                block = Block(part["id"].to_numpy(np.int64), sizes, *(np.concatenate(part[c].tolist()).astype(np.int64) for c in ("terms", "counts")), lengths)
                for query in queries:
                    block.search(query, best[query.item])
        for query in queries:
            found = best[query.item]
            yield pd.DataFrame({"item": query.item, "id": found.ids, "score": found.scores})

    return postings.mapInPandas(searched, "item int, id long, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    most: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The `most` best documents for every item: item_col, rank (from 1), id_col and score.

    All documents are ranked. Terms are compared with A-Z in lower case only. Equal
    scores rank by ascending id (an integer), rows without an id last; scores of 0 are left out. Null and empty
    texts hold no terms and match nothing. Documents that repeat an id are ranked each. Items are
    searched ITEMS_PER_PASS at a time, each pass over all documents.
    """
    numbered = settle(items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"), F.monotonically_increasing_id().alias("row")), "items")
    passes = -(-numbered.count() // ITEMS_PER_PASS)
    kind = items.schema[item_col].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"{item_col} {kind}, row long, id long, score long")
    for k in range(passes):
        some = numbered.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == k).collect() if passes > 1 else numbered.collect()
        names = docs.sparkSession.createDataFrame([(n, r.item, r.row) for n, r in enumerate(some)], f"place int, {item_col} {kind}, row long")
        hits = _search(docs, [(r.item, r.text) for r in some], most, id_col, text_col)
        found = found.unionByName(hits.join(F.broadcast(names), F.col("item") == F.col("place")).select(item_col, "row", "id", "score"))
    order = Window.partitionBy("row").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        item_col, "rank", F.nullif(F.col("id"), F.lit(NO_ID)).alias(id_col), "score"
    )

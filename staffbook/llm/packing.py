"""Pack documents into training sequences that each follow the sources' shares.

Every source is a queue of tokens and is served its share of every sequence; the
part of a token it is still owed carries over to the next one. The sources are
halved again and again: of the first n tokens of a group, the first half of its
sources has floor(n * its share), the other half the rest. Both only grow with n
and always add up, so how much of a queue lies before any point of the stream has a
closed form. Every task places its own documents without seeing the others, and
all sequences but the last ones are full.

The last, unfilled window is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.llm.shared import settle, whole_text
from staffbook.llm.tokens import WordTokenizer, read_added, read_ranks


def scaled(amount: np.ndarray, part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """floor(amount * part / whole), exact while the amount and the result stay below 2**50."""
    guess = (amount * (part / whole)).astype(np.int64)
    # The products may wrap around, but their small difference is right.
    return guess + (amount * part - guess * whole) // whole


class Schedule:
    """Where each token of each source's queue lies in the packed stream."""

    def __init__(self, totals: list[int], window: int):
        self.window = window
        self.full, rest = divmod(sum(totals), window)
        sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        self.tail = self.full * window + np.cumsum([0, *sizes])
        # For each halving and source: tokens of the first half and of the group, and whether the source is in the second half.
        self.halvings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        upto = np.cumsum([0, *totals])
        groups = [(0, len(totals))]
        while groups := [(low, high) for low, high in groups if high - low > 1]:
            first, whole, second = np.ones(len(totals), np.int64), np.ones(len(totals), np.int64), np.zeros(len(totals), bool)
            halves = []
            for low, high in groups:
                middle = (low + high) // 2
                first[low:high], whole[low:high], second[middle:high] = upto[middle] - upto[low], upto[high] - upto[low], True
                halves += [(low, middle), (middle, high)]
            self.halvings.append((first, whole, second))
            groups = halves

    def served(self, source: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the first `tokens` tokens of the stream, those of the source and those of all sources named before it."""
        before = np.zeros_like(tokens)
        for first, whole, second in self.halvings:
            part, later = scaled(tokens, first[source], whole[source]), second[source]
            before += np.where(later, part, 0)
            tokens = np.where(later, tokens - part, part)
        return tokens, before

    def sequence(self, source: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The sequence that holds the given token of a source's queue."""
        for first, whole, second in reversed(self.halvings):
            first, whole, later = first[source], whole[source], second[source]
            # The place in the group at which the half has been served one token more than `token`.
            # The first half rounds down, so its places are counted from the other side.
            place = scaled(np.where(later, token, -token - 1), whole, np.where(later, whole - first, first))
            token = np.where(later, place, -place - 1)
        return np.where(token < self.tail[0], token // self.window, self.full + np.searchsorted(self.tail, token, "right") - 1)

    def begin(self, sequence: np.ndarray) -> np.ndarray:
        """Tokens of the stream before a sequence."""
        return np.where(sequence < self.full, sequence * self.window, self.tail[np.clip(sequence - self.full, 0, len(self.tail) - 1)])

    def place(self, source: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of documents that begin at `first` in their source's queue.

        Gives arrays: the document's number, start, length, sequence and offset of each piece.
        """
        opens = self.sequence(source, first)
        spans = self.sequence(source, first + length - 1) - opens + 1
        # A rare source skips sequences: its documents are followed token by token.
        rare = spans > length
        counts = np.minimum(spans, length)
        doc = np.repeat(np.arange(len(first)), counts)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        sequence = opens[doc] + nth
        single = rare[doc]
        sequence[single] = self.sequence(source[doc[single]], (first[doc] + nth)[single])
        fresh = (nth == 0) | (sequence != np.roll(sequence, 1))
        doc, sequence = doc[fresh], sequence[fresh]
        low, low_before = self.served(source[doc], self.begin(sequence))
        high, high_before = self.served(source[doc], self.begin(sequence + 1))
        start, end = np.maximum(low, first[doc]), np.minimum(high, (first + length)[doc])
        some = end > start
        pieces = (doc, start - first[doc], end - start, sequence, high_before - low_before + start - low)
        return tuple(x[some] for x in pieces)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Stored token ids per document, with its place in its source's queue within the task that wrote it."""
    words = WordTokenizer(read_ranks(tokenizer_path), read_added(tokenizer_path))
    end = np.array([end_id], words.type).tobytes()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, queued = TaskContext.get().partitionId(), {}
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low : low + 500]
                ids = [words.encode(t) + end for t in part["text"]]
                sizes, before = [len(x) // words.type.itemsize for x in ids], []
                for source, size in zip(part["source"], sizes):
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + size
                yield pd.DataFrame({"id": part["id"], "source": part["source"], "task": task, "before": before, "tokens": sizes, "ids": ids})

    source = docs.select(
        F.col(id_col).cast("string").alias("id"),
        # A null source is a queue of its own, apart from the empty name.
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        whole_text(text_col).alias("text"),
    )
    return settle(source.mapInPandas(encoded, "id string, source string, task int, before long, tokens long, ids binary"), "tokens")


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack every token of every document, one row per piece.

    A document is the ids of its text and then end_id. Columns: id_col, start (its
    ids before the piece), length, doc_tokens, sequence_id, offset (place in the sequence)
    and ids (packed little-endian 32-bit numbers). Null and empty texts are one end_id. Rows
    that repeat an id are packed each. The tokenizer's added tokens, such as an end-of-text mark, get their own ids. The totals of the sources, one number each,
    are gathered; an empty table gives an empty result.
    """
    tokens = tokenized(docs, tokenizer_path, end_id, id_col, text_col, source_col)
    by_task = tokens.groupBy("source", "task").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    queues = settle(by_task.select("source", "task", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("queued")), "queues")
    totals = queues.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()
    schedule = Schedule([r.tokens for r in totals], window)
    place = {r.source: k for k, r in enumerate(totals)}
    stored = WordTokenizer(read_ranks(tokenizer_path), read_added(tokenizer_path)).type

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low : low + 500]
                ids = np.frombuffer(b"".join(part["ids"]), stored).astype("<u4").tobytes()
                sizes = part["tokens"].to_numpy(np.int64)
                doc, start, length, sequence, offset = schedule.place(part["source"].map(place).to_numpy(np.int64), part["first"].to_numpy(np.int64), sizes)
                at = 4 * ((np.cumsum(sizes) - sizes)[doc] + start)
                pieces = [ids[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(object)[doc], "start": start, "length": length, "doc_tokens": sizes[doc],
                    "sequence_id": sequence, "offset": offset, "ids": pieces,
                })

    kind = docs.schema[id_col].dataType.simpleString()
    known = tokens.join(queues.select("source", "task", "queued"), ["source", "task"])
    out = known.select("id", "source", (F.col("queued") + F.col("before")).alias("first"), "tokens", "ids").mapInPandas(
        placed, "id string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
    return out.select(F.col("id").cast(kind).alias(id_col), *out.columns[1:])

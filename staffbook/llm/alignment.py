"""Align the tokens of two tokenizers over the same bytes.

Byte places where tokens of both tokenizers end cut a text into groups. Any stretch
of a text gives a fragment: an open beginning, up to the first such place; closed
groups; and an open end after the last one. Neighbouring fragments join into the
fragment of both stretches, in any grouping, so a very long text is cut into parts
that are tokenized by different tasks and joined again as a tree.

Each tokenizer has its own safe places to cut at, so a part may hold a few more bytes
of one than of the other. The open ends make up for that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staffbook.llm.shared import settle, whole_text
from staffbook.llm.tokens import WordTokenizer, read_ranks
from staffbook.operators.joins import broadcast_if_small

# Longer texts are cut.
PART_CHARS = 1 << 16
FRAGMENTS_PER_JOIN = 8
ROWS_AT_ONCE = 500
# Rows of (pair, count) that may be sent to every task.
MOST_BROADCAST_PAIRS = 1_000_000
# Byte-level tokens never reach from a letter over white space, and pieces never over a space after another character.
A_CUT = re.compile(r"(?<=[^\W\d_])(?=\s)")
B_CUT = re.compile(r"(?<=[^ ])(?= )")

COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, repeats array<long>"
OPEN = "{0}_a array<long>, {0}_b array<long>, {0}_at array<long>"
FRAGMENT = f"{OPEN.format('first')}, sums array<long>, written string, links array<long>, {OPEN.format('last')}"


class Open(NamedTuple):
    """Neighbouring tokens of both tokenizers, and the byte at which each row begins."""

    a: np.ndarray
    b: np.ndarray
    a_start: int
    b_start: int


class Closed(NamedTuple):
    """Whole groups: their number, the tokens of both kinds, the groups as text, and linked pairs with repeats."""

    groups: int
    n_a: int
    n_b: int
    text: str
    links: np.ndarray


class Fragment(NamedTuple):
    """What a stretch of a text gives; without a common end all its tokens are in `first` and the rest is None."""

    first: Open
    closed: Closed | None
    last: Open | None


NOTHING = Closed(0, 0, 0, "", np.empty(0, np.int64))


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and the joining of fragments."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.ranks, self.pieces = ranks, pieces

    def __reduce__(self) -> tuple:
        return Tokenizers, (self.ranks, self.pieces)

    @cached_property
    def words(self) -> WordTokenizer:
        return WordTokenizer(self.ranks)

    @cached_property
    def model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def b_bytes(self) -> list[bytes]:
        model = self.model
        name = model.id_to_piece
        return [bytes([int(name(k)[3:5], 16)]) if model.is_byte(k) else name(k).replace("▁", " ").encode() for k in range(model.get_piece_size())]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        a = np.zeros(max(self.ranks.values()) + 1, np.int64)
        a[list(self.ranks.values())] = [len(token) for token in self.ranks]
        return a, np.array([len(token) for token in self.b_bytes], np.int64)

    @cached_property
    def names(self) -> np.ndarray:
        """Every id as text, followed by the sign that comes after it: one row for each sign."""
        return np.array([[f"{k}{sign}" for k in range(max(map(len, self.sizes)))] for sign in ",|;"], object)

    def encode_a(self, text: str) -> np.ndarray:
        """Byte-level tokens of a text that begins with its added space."""
        return np.frombuffer(self.words.encode(text), self.words.type).astype(np.int64)

    def encode_b(self, text: str) -> np.ndarray | None:
        """Tokens of the other tokenizer, which adds the space itself; None if their bytes aren't those of the text."""
        ids = self.model.encode(text[1:], num_threads=1)
        whole = b"".join(map(self.b_bytes.__getitem__, ids)) == text.encode()
        return np.array(ids, np.int64) if whole else None

    def ends(self, tokens: Open) -> tuple[np.ndarray, np.ndarray]:
        """The byte places where the tokens end."""
        a_sizes, b_sizes = self.sizes
        return tokens.a_start + np.cumsum(a_sizes[tokens.a]), tokens.b_start + np.cumsum(b_sizes[tokens.b])

    def written(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, common: np.ndarray) -> np.ndarray:
        """The tokens of whole groups as strings in the order of the groups, a before b, each with its sign."""
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        groups = np.arange(len(common))
        b_before, a_upto = np.searchsorted(b_group, groups), np.searchsorted(a_group, groups, "right")
        a_sign, b_sign = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_sign[a_upto - 1] = 1
        b_sign[np.searchsorted(b_group, groups, "right") - 1] = 2
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + b_before[a_group]] = self.names[a_sign, a]
        out[np.arange(len(b)) + a_upto[b_group]] = self.names[b_sign, b]
        return out

    @staticmethod
    def linked(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping tokens as pairs a << 32 | b, and the last byte that each two share.

        Two tokens overlap in one stretch of bytes, so every place where any token ends stands for one link.
        """
        places = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        places = places[np.diff(places, prepend=-1) > 0]
        return a[np.searchsorted(a_ends, places)] << 32 | b[np.searchsorted(b_ends, places)], places

    def close(self, tokens: Open) -> Closed:
        """Tokens of whole groups only."""
        if not len(tokens.a):
            return NOTHING
        a_ends, b_ends = self.ends(tokens)
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        text = "".join(self.written(tokens.a, tokens.b, a_ends, b_ends, common))
        return Closed(len(common), len(tokens.a), len(tokens.b), text, self.linked(tokens.a, tokens.b, a_ends, b_ends)[0])

    def fragment(self, tokens: Open) -> Fragment:
        """The fragment of a stretch from its tokens."""
        a_ends, b_ends = self.ends(tokens)
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        if not len(common):
            return Fragment(tokens, None, None)

        def between(low: int | None, high: int | None) -> Open:
            (a_low, b_low), (a_high, b_high) = (
                [side if place is None else np.searchsorted(ends, place, "right") for ends, side in zip((a_ends, b_ends), sides)]
                for place, sides in ((low, (0, 0)), (high, (len(a_ends), len(b_ends))))
            )
            starts = (tokens.a_start, tokens.b_start) if low is None else (low, low)
            return Open(tokens.a[a_low:a_high], tokens.b[b_low:b_high], *map(int, starts))

        return Fragment(between(None, common[0]), self.close(between(common[0], common[-1])), between(common[-1], None))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        opened = left.first if left.closed is None else left.last
        middle = self.fragment(Open(np.concatenate([opened.a, right.first.a]), np.concatenate([opened.b, right.first.b]), opened.a_start, opened.b_start))
        if left.closed is None and right.closed is None:
            return middle
        parts = []
        if left.closed is not None:
            parts.append(left.closed)
            if middle.closed is None:
                # Still no common end after the left side's last one.
                return Fragment(left.first, left.closed, middle.first)
            parts.append(self.close(middle.first))
        parts.append(middle.closed)
        if right.closed is not None:
            parts.append(right.closed)
        closed = Closed(*(sum(p[k] for p in parts) for k in range(3)), "".join(p.text for p in parts), np.concatenate([p.links for p in parts]))
        return Fragment(middle.first if left.closed is None else left.first, closed, middle.last if right.closed is None else right.last)

    def whole(self, fragment: Fragment | None) -> tuple:
        """The COLUMNS of a whole text; zeros and an empty text if there are no tokens."""
        if fragment is None:
            return 0, 0, 0, 0, "", [], []
        # A text begins with a common end at byte 0.
        start = Open(np.empty(0, np.int64), np.empty(0, np.int64), 0, 0)
        done = self.join(Fragment(start, NOTHING, start), fragment).closed
        return done.n_a, done.n_b, done.groups, len(done.links), done.text[:-1], *np.unique(done.links, return_counts=True)

    def align(self, texts: list[str]) -> list[tuple]:
        """The COLUMNS of whole texts, worked out for all of them together."""
        rows: list[tuple] = [self.whole(None)] * len(texts)
        found = []
        for k, text in enumerate(texts):
            if text and (b := self.encode_b(" " + text)) is not None:
                found.append((k, self.encode_a(" " + text), b))
        if not found:
            return rows
        at, a_ids, b_ids = zip(*found)
        # Every text ends at a common end, so the texts can follow one another like groups.
        tokens = Open(np.concatenate(a_ids), np.concatenate(b_ids), 0, 0)
        a_ends, b_ends = self.ends(tokens)
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        strings = self.written(tokens.a, tokens.b, a_ends, b_ends, common)
        links, places = self.linked(tokens.a, tokens.b, a_ends, b_ends)
        a_upto, b_upto = np.cumsum([len(x) for x in a_ids]), np.cumsum([len(x) for x in b_ids])
        last = a_ends[a_upto - 1]
        cuts = np.column_stack([a_upto, b_upto, np.searchsorted(common, last, "right"), np.searchsorted(places, last, "right")])
        before = np.zeros(4, np.int64)
        for k, upto in zip(at, cuts):
            text = "".join(strings[before[0] + before[1] : upto[0] + upto[1]])
            rows[k] = (*(upto - before).tolist(), text[:-1], *np.unique(links[before[3] : upto[3]], return_counts=True))
            before = upto
        return rows


def as_row(fragment: Fragment | None) -> list:
    """The FRAGMENT columns; all null for a text whose tokens don't give back its bytes."""
    if fragment is None:
        return [None] * 9
    first, closed, last = fragment
    opened = lambda side: [None] * 3 if side is None else [side.a, side.b, [side.a_start, side.b_start]]
    return [*opened(first), *([None] * 3 if closed is None else [closed[:3], closed.text, closed.links]), *opened(last)]


def from_row(row: tuple) -> Fragment | None:
    first_a, first_b, first_at, sums, text, links, last_a, last_b, last_at = row
    if first_a is None:
        return None
    opened = lambda a, b, at: None if a is None else Open(np.asarray(a, np.int64), np.asarray(b, np.int64), *map(int, at))
    closed = None if sums is None else Closed(*map(int, sums), text, np.asarray(links, np.int64))
    return Fragment(opened(first_a, first_b, first_at), closed, opened(last_a, last_b, last_at))


def cut(text: str, part_chars: int) -> Iterator[tuple[int, str, str, int, int]]:
    """Parts of a text with its added space: number, the part for each tokenizer and the byte where each begins."""
    text = " " + text
    a_low = b_low = a_byte = b_byte = number = 0
    for near in range(part_chars, len(text) + part_chars, part_chars):
        a_high, b_high = (
            found.start() if (found := place.search(text, max(near, low))) else len(text) for place, low in ((A_CUT, a_low), (B_CUT, b_low))
        )
        a_part, b_part = text[a_low:a_high], text[b_low:b_high]
        if a_part or b_part:
            yield number, a_part, b_part, a_byte, b_byte
            number += 1
        a_low, b_low = a_high, b_high
        a_byte, b_byte = a_byte + len(a_part.encode()), b_byte + len(b_part.encode())


def _align_long(texts: DataFrame, tokenizers: Tokenizers, part_chars: int) -> DataFrame:
    """Align texts of any length: their parts in different tasks, then eight neighbours at a time."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, key, text in zip(batch["row"], batch["id"], batch["text"]):
                for part in cut(text, part_chars):
                    yield pd.DataFrame([(row, key, *part)], columns=["row", "id", "part", "a", "b", "a_byte", "b_byte"])

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples(index=False):
                b = tokenizers.encode_b(part.b) if part.b else np.empty(0, np.int64)
                fragment = None if b is None else tokenizers.fragment(Open(tokenizers.encode_a(part.a), b, part.a_byte, part.b_byte))
                yield pd.DataFrame([[part.row, part.id, part.part, *as_row(fragment)]], columns=names)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        parts = [from_row(tuple(row)) for row in rows[names[3:]].itertuples(index=False)]
        fragment = parts[0]
        for part in parts[1:]:
            fragment = None if fragment is None or part is None else tokenizers.join(fragment, part)
        return pd.DataFrame([[rows["row"].iloc[0], rows["id"].iloc[0], rows["part"].iloc[0] // FRAGMENTS_PER_JOIN, *as_row(fragment)]], columns=names)

    def wholes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame([(row.id, *tokenizers.whole(from_row(tuple(row)[3:])))], columns=["id", *outputs])

    schema = f"row long, id string, part int, {FRAGMENT}"
    names = [c.split()[0] for c in schema.split(", ")]
    outputs = [c.split()[0] for c in COLUMNS.split(", ")]
    cuts = texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        parts, "row long, id string, part int, a string, b string, a_byte long, b_byte long"
    )
    found = settle(cuts.repartition("row", "part").mapInPandas(fragments, schema), "fragments")
    while found.agg(F.max("part")).first()[0]:
        found = settle(found.groupBy("row", F.floor(F.col("part") / FRAGMENTS_PER_JOIN)).applyInPandas(joined, schema), "fragments")
    return found.mapInPandas(wholes, f"id string, {COLUMNS}")


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", part_chars: int = PART_CHARS
) -> DataFrame:
    """Align a byte-level BPE tokenizer file (a) with a sentence-piece model (b) over every text.

    Both read the text with one space before it. Returns one row per input row: id_col, n_a, n_b (tokens),
    n_groups, n_links (overlapping tokens), groups (`a1,a2|b1;a3|b2,b3`: the ids of each group), and
    pairs with repeats: each linked pair of ids as a << 32 | b, and how often the text links it.
    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros, an empty
    text and empty arrays. Strings that look like special tokens are ordinary text.
    """
    with open(b_path, "rb") as file:
        tokenizers = Tokenizers(read_ranks(a_path), file.read())
    outputs = [c.split()[0] for c in COLUMNS.split(", ")]

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[low : low + ROWS_AT_ONCE]
                columns = zip(*tokenizers.align(list(part["text"])))
                yield pd.DataFrame({"id": part["id"].to_numpy(object), **{name: list(column) for name, column in zip(outputs, columns)}})

    texts = docs.select(F.col(id_col).cast("string").alias("id"), whole_text(text_col).alias("text"))
    short = texts.where(F.length("text") <= part_chars).mapInPandas(aligned, f"id string, {COLUMNS}")
    long = _align_long(texts.where(F.length("text") > part_chars), tokenizers, part_chars)
    kind = docs.schema[id_col].dataType.simpleString()
    return short.unionByName(long).select(F.col("id").cast(kind).alias(id_col), *outputs)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Judge the links of stored alignments by how often the whole corpus links the same two ids.

    Adds n_best, the links whose pair is the most frequent one of its b id (ties included), and
    count_sum, the frequencies of all links together; drops pairs and repeats. `aligned` must give the same rows
    in the same files each time it is read, so store it first.
    """
    numbered = aligned.withColumn("_row", F.monotonically_increasing_id())
    links = numbered.select("_row", F.explode(F.arrays_zip("pairs", "repeats")).alias("link")).select("_row", "link.*")
    totals = settle(links.groupBy("pairs").agg(F.sum("repeats").alias("total")).withColumn("b", F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))), "link-counts")
    # One row for each id of the second tokenizer at most.
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    rated = totals.join(F.broadcast(highest), "b").select("pairs", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    rated = broadcast_if_small(rated, MOST_BROADCAST_PAIRS)
    sums = links.join(rated, "pairs").groupBy("_row").agg(
        F.sum(F.col("repeats") * F.col("best")).alias("n_best"), F.sum(F.col("repeats") * F.col("total")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return numbered.drop("pairs", "repeats").join(sums, "_row", "left").drop("_row").withColumns(
        {"n_best": F.coalesce("n_best", none), "count_sum": F.coalesce("count_sum", none)}
    )

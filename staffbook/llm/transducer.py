"""Byte-level BPE as a finite-state transducer, and streaming decoding of its ids.

The merges of a rank file are compiled into rules on neighbouring tokens: a row
of tokens is the encoding of its bytes exactly if merging leaves every two
neighbours apart. A reader of bytes that guesses where tokens end can therefore
drop wrong guesses at once. The transducer follows all guesses that are still
possible together, as one state; states and their steps are built when a text first needs
them. A token goes out as soon as all guesses agree on it, which is after fewer
bytes than the longest token has. Encoding takes one step for each byte, also
within very long words.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from os.path import commonprefix

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that PATTERN never joins: a word with the space before it, or white space. The four
# separator controls count as white space in Python only.
PIECE = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]")
MOST_STATES = 150_000
MOST_WORDS = 300_000
LONG_WORD = 100
ROWS_AT_ONCE = 500
NEVER = 1 << 62
NONE = (1 << 31) - 1
PLACE = 24
# Bytes between two looks at which tokens are sure.
LOOKAHEAD = 1024


def read_rank_file(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Merges:
    """Which tokens may stand side by side when pairs of the lowest rank merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.parts = cache(self._parts)

    def _parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes a token; None for a single byte and for a token that no merge reaches."""
        for cut in range(1, len(token)):
            left, right = token[:cut], token[cut:]
            if left in self.ranks and right in self.ranks and self.reached(left) and self.reached(right):
                if self.apart(left, right, self.ranks[token]):
                    return left, right
        return None

    def reached(self, token: bytes) -> bool:
        """Whether merging the bytes of a token gives the token."""
        return len(token) == 1 or self.parts(token) is not None

    def apart(self, left: bytes, right: bytes, until: int = NEVER) -> bool:
        """Whether no merge of a rank below `until` joins the end of one token with the start of the other.

        Goes back in time: undoes the latest merge at the border and asks whether the
        two tokens that then met there would have merged before the undone merge.
        """
        left_end = right_end = until
        while True:
            joined = self.ranks.get(left + right, NEVER)
            # Of equal merges the leftmost comes first.
            if joined < left_end and (joined < right_end or joined == right_end != until):
                return False
            if len(left) == len(right) == 1:
                return True
            made = [self.ranks[t] if len(t) > 1 else -1 for t in (left, right)]
            if made[0] > made[1]:
                left, left_end = self.parts(left)[1], made[0]
            else:
                right, right_end = self.parts(right)[0], made[1]


class Transducer:
    """Reads the bytes of a word and writes its tokens.

    A guess is the last finished token and the place of the open one in the tree of all tokens'
    bytes (0: none is open). A state is the set of guesses that fit the bytes read so far. It always
    has one guess without an open token, whose last token is what the text so far ends with.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.tokens = {k: token for token, k in ranks.items()}
        self.sizes = {k: len(token) for token, k in ranks.items()}
        openings = sorted({token[:n] for token in ranks for n in range(len(token))} | {b""})
        # Places below `inner` have longer tokens behind them.
        self.inner = len(openings)
        places = {opening: k for k, opening in enumerate(openings)}
        for token in ranks:
            places.setdefault(token, len(places))
        self.tree = {places[o[:-1]] << 8 | o[-1]: place for o, place in places.items() if o}
        self.ends = [ranks.get(o, NONE) for o in places]
        self.depths = [len(o) for o in places]
        self.neighbours: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first; they come back when they are needed."""
        self.guesses, self.numbers, self.last = [(NONE << PLACE,)], {(NONE << PLACE,): 0}, [NONE]
        self.steps: dict[int, int] = {}

    def _fits(self, last: int, k: int) -> bool:
        """Whether token k may follow the token `last`."""
        left, right = self.tokens.get(last), self.tokens[k]
        fits = self.merges.reached(right) and (left is None or self.merges.apart(left, right))
        self.neighbours[last << 32 | k] = fits
        return fits

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        tree, neighbours, guesses, done = self.tree, self.neighbours, [], NONE
        for guess in self.guesses[state]:
            last = guess >> PLACE
            place = tree.get((guess ^ last << PLACE) << 8 | byte)
            if place is None:
                continue
            if place < self.inner:
                guesses.append(last << PLACE | place)
            # Every text has one encoding, so one guess at most is finished by this byte.
            if done == NONE and (k := self.ends[place]) != NONE:
                fits = neighbours.get(last << 32 | k)
                if fits or fits is None and self._fits(last, k):
                    done = k
        guesses.append(done << PLACE)
        following = tuple(guesses)
        number = self.numbers.get(following)
        if number is None:
            number = self.numbers[following] = len(self.guesses)
            self.guesses.append(following)
            self.last.append(done)
        self.steps[state << 8 | byte] = number
        return number

    def _back(self, ends: list[int], at: int) -> list[int]:
        """The tokens that lead to a place, first one first; `ends` has the token that ends at each place."""
        row = []
        while at:
            row.append(ends[at])
            at -= self.sizes[ends[at]]
        return row[::-1]

    def read(self, word: bytes) -> list[int]:
        """The tokens of a word. A token is written once all guesses lead back to it, so only a short stretch is held."""
        if len(self.guesses) > MOST_STATES:
            self.forget()
        steps, last, state, ends, out = self.steps, self.last, 0, [NONE], []
        for start in range(0, len(word), LOOKAHEAD):
            if start:
                open_bytes = [self.depths[guess & (1 << PLACE) - 1] for guess in self.guesses[state]]
                sure = commonprefix([self._back(ends, len(ends) - 1 - n) for n in open_bytes])
                out += sure
                del ends[1 : 1 + sum(self.sizes[k] for k in sure)]
            for byte in word[start : start + LOOKAHEAD]:
                state = steps.get(state << 8 | byte) or self._step(state, byte)
                ends.append(last[state])
        return out + self._back(ends, len(ends) - 1)


class Encoder:
    """Encodes texts by the ranks of a vocabulary; strings that look like special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __reduce__(self) -> tuple:
        return Encoder, (self.ranks,)

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self.ranks)

    @cached_property
    def words(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def split(self) -> regex.Pattern:
        # White space as Unicode defines it, without the four separator controls.
        return regex.compile(PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        known = self.ranks.get(word)
        return self.transducer.read(word) if known is None else [known]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as 32-bit numbers, every match of the split pattern encoded by itself."""
        words, out = self.words, []
        if len(words) > MOST_WORDS:
            words.clear()
        for word in self.split.findall(text):
            ids = words.get(word)
            if ids is None:
                ids = array("i", self.encode_word(word.encode())).tobytes()
                if len(word) < LONG_WORD:
                    words[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)


# What a first byte of a character asks for: the bytes that follow and the range of the next one.
FIRST_BYTES = (
    (0xC2, 0xDF, 1, 0x80, 0xBF),
    (0xE0, 0xE0, 2, 0xA0, 0xBF),
    (0xE1, 0xEC, 2, 0x80, 0xBF),
    (0xED, 0xED, 2, 0x80, 0x9F),
    (0xEE, 0xEF, 2, 0x80, 0xBF),
    (0xF0, 0xF0, 3, 0x90, 0xBF),
    (0xF1, 0xF3, 3, 0x80, 0xBF),
    (0xF4, 0xF4, 3, 0x80, 0x8F),
)
ASKS = {byte: (more, low, high) for first, last, more, low, high in FIRST_BYTES for byte in range(first, last + 1)}
READY = (b"", 0, 0x80, 0xBF)


def read_byte(state: tuple[bytes, int, int, int], byte: int) -> tuple[str, tuple[bytes, int, int, int]]:
    """One step of a UTF-8 reader: the characters that are now complete, and the next state.

    A state is the bytes of the open character, how many it still needs and the range of the next
    one. Bytes that can't belong to a character become U+FFFD, one for each longest possible start.
    """
    held, more, low, high = state
    broken = ""
    if more:
        if low <= byte <= high:
            held += bytes([byte])
            return (held.decode(), READY) if more == 1 else ("", (held, more - 1, 0x80, 0xBF))
        broken = "�"
    if byte < 0x80:
        return broken + chr(byte), READY
    if byte in ASKS:
        return broken, (bytes([byte]), *ASKS[byte])
    return broken + "�", READY


class Decoder:
    """Turns ids back into text, one token at a time.

    Characters may be spread over tokens. What a token adds in a given state of the UTF-8 reader is
    worked out once and then looked up.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {k: token for token, k in ranks.items()}
        # At most one entry for each token in each state of the reader that it meets.
        self.steps: dict[tuple, dict[int, tuple[str, tuple]]] = {}

    def _step(self, state: tuple, k: int) -> tuple[str, tuple]:
        text, after = "", state
        for byte in self.tokens[k]:
            more, after = read_byte(after, byte)
            text += more
        step = self.steps[state][k] = text, after
        return step

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of the ids, piece by piece; an id outside the vocabulary raises KeyError."""
        state, steps = READY, self.steps.setdefault(READY, {})
        for k in ids:
            text, after = steps.get(k) or self._step(state, k)
            if after is not state:
                state, steps = after, self.steps.setdefault(after, {})
            yield text
        if state[1]:
            yield "�"

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.stream(ids))


def token_ids(text: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a text as an array of integers; null counts as empty and has none."""
    encoder = Encoder(ranks)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype="object")

    return encoded(F.coalesce(text, F.lit("")))


def token_text(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The text of an array of ids; null and empty arrays give an empty text, an unknown id fails the job."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(ranks)
        for rows in batches:
            yield pd.Series([decoder.decode(row.tolist()) for row in rows], dtype="object")

    return decoded(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the ids again: id_col, ids and decoded.

    Null texts count as empty: no ids and an empty text.
    """
    # A Python process keeps a broadcast value, and with it the words and states found so far, for its later tasks.
    both = docs.sparkSession.sparkContext.broadcast((Encoder(ranks), Decoder(ranks)))

    def converted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, decoder = both.value
        for batch in batches:
            for low in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[low : low + ROWS_AT_ONCE]
                ids = [encoder.encode(t) for t in part["text"]]
                yield pd.DataFrame({"id": part["id"].to_numpy(object), "ids": ids, "decoded": [decoder.decode(row.tolist()) for row in ids]})

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    out = texts.mapInPandas(converted, "id string, ids array<int>, decoded string")
    return out.select(F.col("id").cast(kind).alias(id_col), "ids", "decoded")

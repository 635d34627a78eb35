"""Token ids of a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import tiktoken

from staffbook.llm.transducer import PATTERN, PIECE, Encoder

# The library's split pattern runs out of stack on very long runs of white space.
LONG_PIECE = 1_000
LONG_RUN = re.compile(rf"\S{{{LONG_PIECE}}}|\s{{{LONG_PIECE}}}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a tokenizer file, special tokens left out."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {t["content"] for t in tokenizer.get("added_tokens", []) if t.get("special")}
    letters = byte_letters()
    return {bytes(letters[c] for c in token): k for token, k in tokenizer["model"]["vocab"].items() if token not in special}


def read_added(path: str) -> dict[str, int]:
    """The strings that a tokenizer file adds to its vocabulary, and their ids."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file).get("added_tokens", [])}


class WordTokenizer:
    """Encodes whole texts at once, and those with very long words or runs of white space piece by piece.

    The ids are those that the tokenizer gives the whole text. Strings in `added` get their own
    ids wherever they stand; without it, strings that look like special tokens are ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int] | None = None):
        self.ranks, self.added = ranks, added or {}
        self.type = np.dtype("<u2" if max([*ranks.values(), *self.added.values()]) < 1 << 16 else "<u4")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def long_pieces(self) -> Encoder:
        return Encoder(self.ranks)

    @cached_property
    def marks(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed little-endian numbers of self.type."""
        if not self.added:
            return self._plain(text)
        # Added strings stand at the odd places.
        parts = enumerate(self.marks.split(text))
        return b"".join(np.array([self.added[part]], self.type).tobytes() if k % 2 else self._plain(part) for k, part in parts)

    def _plain(self, text: str) -> bytes:
        if not LONG_RUN.search(text):
            return self._packed(text)
        return b"".join(
            self.long_pieces.encode(piece).astype(self.type).tobytes() if len(piece) > LONG_PIECE else self._packed(piece) for piece in PIECE.findall(text)
        )

    def _packed(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text).astype(self.type).tobytes()

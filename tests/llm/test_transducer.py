"""Ids of the transducer against the plain merge loop and a public library, and texts back from ids."""

import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F
from staffbook.llm import queries
from staffbook.llm.tokens import PATTERN
from staffbook.llm.transducer import LOOKAHEAD, Decoder, Encoder, read_rank_file, token_ids, token_text
from tests.llm.frames import ODD_ROWS, documents

RANKS = read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODER, DECODER = Encoder(RANKS), Decoder(RANKS)


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The definition: merge the pair of the lowest rank, leftmost first, until none is left."""
    parts = [bytes([b]) for b in word]
    while pairs := [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        _, k = min(pairs)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return [ranks[p] for p in parts]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text("aeinrst", max_size=30), st.text("-=_. *", max_size=30), st.text("aé日\U0001f600'", max_size=12), st.text("ab", max_size=40)))
def test_words_equal_the_merge_loop(text):
    word = text.encode()
    assert ENCODER.encode_word(word) == ([RANKS[word]] if word in RANKS else merged(word, RANKS))


@pytest.mark.parametrize("rules", [["ab", "bc", "abc"], ["aa", "aaa", "aaaa"], ["bc", "ab", "abab", "cab"]])
def test_small_vocabularies(rules):
    ranks = {bytes([b]): b for b in range(256)} | {r.encode(): 256 + k for k, r in enumerate(rules)}
    encoder = Encoder(ranks)
    for number in range(3**7):
        word = bytes(97 + number // 3**k % 3 for k in range(7))
        assert encoder.encode_word(word) == merged(word, ranks)


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_texts_equal_the_library_and_come_back(text):
    ids = ENCODER.encode(text).tolist()
    assert ids == LIBRARY.encode_ordinary(text)
    assert DECODER.decode(ids) == text


def test_long_words_are_written_in_stretches():
    for unit in ("a", "ab", "straße", "=", "日本", "qzxj"):
        word = unit * (3 * LOOKAHEAD // len(unit))
        assert ENCODER.encode(word).tolist() == LIBRARY.encode_ordinary(word)


@given(st.binary(max_size=12))
def test_broken_bytes_decode_like_python(raw):
    assert DECODER.decode([RANKS[bytes([b])] for b in raw]) == raw.decode("utf-8", "replace")


def test_characters_wait_for_their_last_byte():
    pieces = list(DECODER.stream([RANKS[bytes([b])] for b in "é日!".encode()]))
    assert pieces == ["", "é", "", "", "日", "!"]


def test_columns_handle_odd_rows(spark):
    docs = documents(spark, [*ODD_ROWS, (10, "a <|endoftext|> b", "a")])
    ids = docs.select("doc_id", "text", token_ids(F.col("text"), RANKS).alias("ids"))
    for row in ids.withColumn("back", token_text(F.col("ids"), RANKS)).collect():
        assert row.ids == LIBRARY.encode_ordinary(row.text or "") and row.back == (row.text or "")
    assert ids.limit(0).count() == 0


def test_query_gives_digests_of_ids_and_texts(spark, tmp_path):
    documents(spark, ODD_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for key, text, _ in ODD_ROWS:
        ids = LIBRARY.encode_ordinary(text or "")
        want.append((key, len(ids), digest(" ".join(map(str, ids))), digest(text or "")))
    got = [tuple(r) for r in queries.encoded_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

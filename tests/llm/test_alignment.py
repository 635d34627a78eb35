"""Alignments against a plain search for common ends, fragments joined in any grouping, and the corpus-wide counts."""

import hashlib
import os
import random
from collections import Counter

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from staffbook.llm import alignment, queries
from staffbook.llm.alignment import Open, Tokenizers, align_tokens, cut, from_row, as_row
from staffbook.llm.tokens import PATTERN, read_ranks
from tests.llm.frames import ODD_ROWS, documents

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = read_ranks(PATHS[0])
BYTES = {k: token for token, k in RANKS.items()}
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
PIECES = SentencePieceProcessor(model_file=PATHS[1])

# Made up for the tests.
TEXTS = [
    "Plain words, and more: words.\n  Indented\tline; don't stop",
    "日本語のテキスト。Ünïcödé straße \U0001f600\U0001f600",
    "x",
    " leading and trailing  ",
    "a <|endoftext|> b </s> <s>",
    "1234567890 3.14 === ----\r\n\r\n}",
    "already ▁ marked",
]


def plain(text):
    """Groups as lists of ids, and every overlapping pair, by looking at each pair of tokens."""
    if not text or "▁" in text:
        return [], []
    spans = []
    for ids, piece in ((LIBRARY.encode_ordinary(" " + text), BYTES.get), (PIECES.encode(text), piece_bytes)):
        row, at = [], 0
        for k in ids:
            row.append((k, at, at := at + len(piece(k))))
        spans.append(row)
    ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = [[[k for k, s, e in row if low < e <= high] for row in spans] for low, high in zip([0, *ends], ends)]
    return groups, [(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e]


def piece_bytes(k):
    name = PIECES.id_to_piece(k)
    return bytes([int(name[3:5], 16)]) if PIECES.is_byte(k) else name.replace("▁", " ").encode()


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.fixture(scope="module")
def tokenizers():
    with open(PATHS[1], "rb") as file:
        return Tokenizers(RANKS, file.read())


def test_whole_texts_equal_the_plain_search(tokenizers):
    for text, row in zip(TEXTS, tokenizers.align(TEXTS)):
        groups, links = plain(text)
        assert row[4] == written(groups)
        assert row[:4] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links))
        assert dict(zip(row[5], row[6])) == Counter(a << 32 | b for a, b in links)


def test_fragments_join_in_any_grouping(tokenizers):
    """Both rows of tokens are cut anywhere, each at its own places, and joined in a random order."""
    rng = random.Random(5)
    for text in TEXTS[:6]:
        a, b = tokenizers.encode_a(" " + text), tokenizers.encode_b(" " + text)
        a_ends, b_ends = tokenizers.ends(Open(a, b, 0, 0))
        for _ in range(30):
            n = rng.randint(1, 5)
            a_cuts = [0, *sorted(rng.randint(0, len(a)) for _ in range(n)), len(a)]
            b_cuts = [0, *sorted(rng.randint(0, len(b)) for _ in range(n)), len(b)]
            byte = lambda ends, k: int(ends[k - 1]) if k else 0
            row = [
                tokenizers.fragment(Open(a[i:j], b[k:m], byte(a_ends, i), byte(b_ends, k)))
                for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])
            ]
            while len(row) > 1:
                k = rng.randrange(len(row) - 1)
                row[k : k + 2] = [from_row(tuple(as_row(tokenizers.join(row[k], row[k + 1]))))]
            assert tokenizers.whole(row[0])[4] == written(plain(text)[0])


def test_parts_hold_the_whole_text():
    text = "Some words, here. And\nmore of them;  " * 40
    parts = list(cut(text, 100))
    assert len(parts) > 5
    assert "".join(p[1] for p in parts) == "".join(p[2] for p in parts) == " " + text
    assert any(p[3] != p[4] for p in parts)


def test_long_texts_give_the_same_rows(spark):
    rows = [(k, text * 30, "a") for k, text in enumerate(TEXTS)] + [(99, "nospaces" * 500, "a")]
    docs = documents(spark, rows)
    found = [{r.doc_id: r.asDict(True) for r in align_tokens(docs, *PATHS, part_chars=n).collect()} for n in (60, 1 << 20)]
    assert found[0] == found[1] and found[0][0]["n_groups"] > 100


def test_query_counts_links_over_all_documents(spark, tmp_path):
    rows = [r for r in ODD_ROWS if len(r[1] or "") < 1000] + [(100 + k, text, "a") for k, text in enumerate(TEXTS)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    links = [plain(text)[1] for _, text, _ in rows]
    counts = Counter(pair for row in links for pair in row)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for (key, text, _), row in zip(rows, links):
        groups = plain(text)[0]
        digest = hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
        sizes = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(row)
        want.append((key, *sizes, digest, sum(counts[p] == best[p[1]] for p in row), sum(counts[p] for p in row)))
    got = queries.aligned_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert alignment.rate_links(align_tokens(documents(spark, []), *PATHS)).count() == 0

import os

import numpy as np
import pytest
import tokenizers

from staffbook.llm import packing
from staffbook.llm.tokens import WordTokenizer, read_added, read_ranks
from tests.llm.frames import ODD_ROWS, documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


@needs_tokenizer
@pytest.mark.parametrize("added", [True, False])
def test_ids_equal_the_tokenizer_on_whole_texts(added):
    plain = tokenizers.Tokenizer.from_file(PATH)
    plain.encode_special_tokens = not added
    words = WordTokenizer(read_ranks(PATH), read_added(PATH) if added else None)
    texts = [
        "Hello  world\n\n  it's   12,345 o'clock!! ", " \t x\u00a0y\u2003 z\x1c!\x1d a\x85b", "\n\n", " a", "a ", "don't\u3000stop 'll 's",
        *(f"a {mark} b{mark}{mark}  c" for mark in read_added(PATH)), " " * 3_000 + "x", "<|endoftext|> é日本語 \U0001f600\U0001f600 ", "\r\n a\r\n\r\n b", *(t or "" for _, t, _ in ODD_ROWS),
    ]
    for text in texts:
        assert np.frombuffer(words.encode(text), words.type).tolist() == plain.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_a_text_is_encoded_in_one_call():
    words, calls = WordTokenizer(read_ranks(PATH), read_added(PATH)), []
    encoding = words.encoding

    class Counted:
        def __getattr__(self, name):
            calls.append(name)
            return getattr(encoding, name)

    words.encoding = Counted()
    text = " ".join(f"word{k}" for k in range(200))
    assert np.frombuffer(words.encode(text), words.type).tolist() == encoding.encode_ordinary(text)
    assert len(calls) == 1


@pytest.mark.parametrize("totals", [[5], [1024], [3000, 17, 900], [40_000, 1, 1, 22_222, 256, 9_000]])
def test_schedule_places_every_token_once(totals):
    schedule = packing.Schedule(totals, window=256)
    taken, rng = {}, np.random.default_rng(1)
    for source, total in enumerate(totals):
        first = 0
        while first < total:
            length = min(int(rng.integers(1, 700)), total - first)
            pieces = list(zip(*(x.tolist() for x in schedule.place(*map(np.array, ([source], [first], [length]))))))
            assert [p[1] for p in pieces] == list(np.cumsum([0, *(p[2] for p in pieces)]))[:-1]
            for _, _, size, sequence, offset in pieces:
                for k in range(offset, offset + size):
                    assert taken.setdefault((sequence, k), source) is source and k < 256
            first += length
    lengths = {}
    for sequence, _ in taken:
        lengths[sequence] = lengths.get(sequence, 0) + 1
    assert len(taken) == sum(totals) and sorted(lengths) == list(range(len(lengths)))
    # Gapless, and no sequence needs padding.
    assert all((s, k) in taken for s, n in lengths.items() for k in range(n))
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths.values())
    # What each source is owed never exceeds a few tokens.
    full, served = sum(totals) // 256, np.zeros(len(totals))
    for sequence in range(full):
        for k in range(256):
            served[taken[sequence, k]] += 1
        owed = np.array(totals) / sum(totals) * (sequence + 1) * 256
        assert np.abs(served - owed).max() <= 3


def test_every_sequence_holds_the_mix_of_twenty_sources():
    totals = np.random.default_rng(2).integers(45_000, 55_000, 20)
    schedule = packing.Schedule(totals.tolist(), window=1024)
    source, _, length, sequence, _ = schedule.place(np.arange(20), np.zeros(20, np.int64), totals)
    held = np.zeros((sequence.max() + 1, 20))
    np.add.at(held, (sequence, source), length)
    full = held[: totals.sum() // 1024]
    assert (full.sum(axis=1) == 1024).all()
    assert np.abs(full - 1024 * totals / totals.sum()).max() <= 3


def test_shares_stay_exact_for_very_long_queues():
    totals = [3 * 10**14 + 7, 1, 5 * 10**14 + 1]
    schedule = packing.Schedule(totals, window=1024)
    ends = schedule.served(np.arange(3), np.full(3, sum(totals)))[0]
    assert ends.tolist() == totals
    for source, token in [(0, 0), (0, totals[0] - 1), (1, 0), (2, 10**14), (2, totals[2] - 1)]:
        sequence = schedule.sequence(np.array([source]), np.array([token]))
        low, high = (schedule.served(np.array([source]), schedule.begin(sequence + k))[0][0] for k in (0, 1))
        assert low <= token < high


@needs_tokenizer
def test_pieces_give_back_all_ids(spark):
    rows = [*ODD_ROWS, (20, "one <|endoftext|> two", "a")]
    got = packing.pack(documents(spark, rows).repartition(3), PATH, window=128).collect()
    plain = tokenizers.Tokenizer.from_file(PATH)
    texts = {}
    for r in got:
        assert len(r.ids) == 4 * r.length
        texts.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, bytes(r.ids)))
    for key, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(set(texts[key, len(ids)]))
        copies = sum(1 for k, t, _ in rows if (k, t) == (key, text))
        if copies == 1:
            assert np.frombuffer(b"".join(p for _, p in parts), "<u4").tolist() == ids
    assert sum(r.length for r in got) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    assert packing.pack(documents(spark, []), PATH).collect() == []

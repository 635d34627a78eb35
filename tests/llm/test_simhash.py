import random

import numpy as np
import xxhash

from staffbook.llm.components import components
from staffbook.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, near_duplicate_groups
from tests.llm.frames import ODD_ROWS, documents


def plain_fingerprint(text):
    """Bit by bit from the definition."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    grams = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_by_definition():
    for text in ["", " ", "A b", "a b c", "É É é a b c d", "x y z " * 50, *(t for _, t, _ in ODD_ROWS[:6] if t)]:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def brute_components(values, near):
    left, out = set(values), {}
    while left:
        group, todo = set(), [min(left)]
        while todo:
            x = todo.pop()
            if x not in group:
                group.add(x)
                todo += [y for y in left if near(x, y)]
        left -= group
        out |= dict.fromkeys(group, min(group))
    return out


def test_pairs_link_what_brute_force_links(spark):
    rng = random.Random(5)
    values = {0, -1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(20):
            base ^= 1 << rng.randrange(64)
            if rng.random() < 0.5:
                base ^= 1 << rng.randrange(64)
            values.add(int(np.uint64(base).astype(np.int64)))
    pairs = close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    near = lambda x, y: ((x ^ y) & (1 << 64) - 1).bit_count() <= 2
    assert all(near(r.a, r.b) for r in pairs.collect())
    got = dict.fromkeys(values) | {r.node: r.component for r in components(pairs).collect()}
    assert {v: v if c is None else c for v, c in got.items()} == brute_components(values, near)


def test_components_of_long_chain_and_loops(spark):
    chain = [(k, k + 1) for k in range(0, 60)] + [(5, 5), (100, 101), (101, 100), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 61)} | {101: 100}


def test_groups_of_documents(spark):
    got = near_duplicate_groups(documents(spark, ODD_ROWS)).collect()
    assert len(got) == len(ODD_ROWS)
    group = {}
    for r in got:
        group.setdefault(r.component_id, []).append(r.doc_id)
    # Texts without words share fingerprint zero; the words of 1, 5 and 6 are equal but for case.
    assert sorted(map(str, group[2])) == ["2", "3", "4", "None"]
    assert sorted(group[1]) == [1, 5, 6]
    assert sorted(group[7]) == [7, 8, 8]
    kept = drop_near_duplicates(documents(spark, ODD_ROWS))
    assert kept.columns == documents(spark, []).columns
    assert sorted(str(r.doc_id) for r in kept.select("doc_id").collect()) == ["1", "2", "7", "9", "None", "None"]
    assert near_duplicate_groups(documents(spark, [])).collect() == []

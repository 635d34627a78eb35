import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staffbook.llm import winnowing
from tests.llm.frames import ODD_ROWS, documents


def test_minimum_of_every_window_rightmost_on_ties(spark):
    rng = random.Random(3)
    for size, window in [(0, 4), (1, 4), (3, 4), (4, 4), (50, 5), (300, 24)]:
        values = [rng.randrange(6) for _ in range(size)]
        placed = [(v << 24) + (1 << 24) - 1 - k for k, v in enumerate(values)]
        frame = spark.createDataFrame([(placed,)], "v array<long>")
        got = frame.select(winnowing.smallest_per_window(F.col("v"), window)).first()[0]
        spans = [range(k, k + window) for k in range(size - window + 1)] or ([range(size)] if size else [])
        wanted = [min(span, key=lambda k: (values[k], -k)) for span in spans]
        assert [(1 << 24) - 1 - p % (1 << 24) for p in got] == list(dict.fromkeys(wanted))


def test_shared_passage_shares_a_hash(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**9)}"
    passage = " ".join(word() for _ in range(winnowing.GRAM + winnowing.WINDOW - 1))
    texts = [" ".join([*(word() for _ in range(rng.randrange(90))), passage, *(word() for _ in range(rng.randrange(90)))]) for _ in range(20)]
    rows = [(k, t, "a") for k, t in enumerate(texts)]
    found = winnowing.fingerprint_documents(documents(spark, rows)).collect()
    shared = set.intersection(*({c.hash for c in r.chosen} for r in found))
    assert shared
    # Positions point at the words the hashes came from.
    for r in found:
        words = texts[r.doc_id].split()
        spots = {" ".join(words[c.position : c.position + winnowing.GRAM]) for c in r.chosen if c.hash in shared}
        assert all(s in passage for s in spots)


def test_short_texts_that_share_half_are_alike(spark):
    rng = random.Random(5)
    words = lambda count: [f"w{rng.randrange(10**8, 10**9)}" for _ in range(count)]
    rows = []
    for size in range(20, 61):
        text = words(size)
        rows.append((size, " ".join(text), " ".join(text[: size // 2] + words(size - size // 2)), " ".join(words(size))))
    picks = lambda name: winnowing.winnow(F.col(name))
    got = spark.createDataFrame(rows, "size int, text string, edited string, other string").select(
        "size", winnowing.likeness(picks("text"), picks("edited")).alias("edited"), winnowing.likeness(picks("text"), picks("other")).alias("other")
    )
    for r in got.collect():
        assert r.edited > 0 and r.other == 0, r


def test_likeness_and_equal_texts(spark):
    rows = [(k, t, s) for k, (_, t, s) in enumerate(ODD_ROWS)]
    picks = documents(spark, rows).select("doc_id", winnowing.winnow(F.coalesce("text", F.lit(""))).alias("p"))
    both = picks.alias("x").crossJoin(picks.alias("y")).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), winnowing.likeness(F.col("x.p"), F.col("y.p")).alias("near"),
        winnowing.as_text(F.col("x.p")).alias("text"),
    )
    near = {(r.a, r.b): r.near for r in both.collect()}
    assert all(near[k, k] == 1 for k in range(len(rows)))
    assert near[6, 7] == 1 and near[1, 2] == 1 and near[0, 1] == 0
    assert all(0 <= v <= 1 for v in near.values())


def test_next_row_in_descending_order(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "ROWS_PER_BUCKET", 7)
    for count in (1, 2, 6, 60):
        rows = spark.range(count).select((F.col("id") * 3).alias("k"), F.concat(F.lit("v"), F.col("id")).alias("v"))
        got = {r.k: r.next for r in winnowing.with_next(rows.repartition(3), "k", "v").collect()}
        assert got == {3 * k: f"v{(k - 1) % count}" for k in range(count)}
    nulls = spark.createDataFrame([(None, "n"), (1, "a"), (2, "b")], "k long, v string")
    assert {r.v: r.next for r in winnowing.with_next(nulls, "k", "v").collect()} == {"b": "a", "a": "n", "n": "b"}
    assert winnowing.with_next(nulls.where("false"), "k", "v").collect() == []

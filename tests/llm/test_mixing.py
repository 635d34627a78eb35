import random
import re

from pyspark.sql import functions as F

from staffbook.llm import mixing
from tests.llm.frames import ODD_ROWS, documents


def shared_out(sizes, weights, ceiling):
    """Targets by repeatedly capping the sources that are above their limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: ceiling * sizes[s] for s in open_ if target[s] > ceiling * sizes[s]}
        if not over:
            return capped | target
        capped |= over


def test_targets_equal_repeated_capping(spark):
    rng = random.Random(8)
    for count in (1, 2, 3, 7, 12):
        sizes = {f"s{k}": rng.choice([0, 5, 50, 3000, 90_000]) for k in range(count - 1)} | {None: 700}
        rows = [(s, n, 1) for s, n in sizes.items()]
        got = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, documents long"), (5, 2, 1), 3)
        want = shared_out(sizes, (5, 2, 1), 3)
        assert {r.source: round(r.target, 3) for r in got.collect()} == {s: round(t, 3) for s, t in want.items()}


def rows(count):
    rng = random.Random(9)
    return [(k, " ".join(["word"] * rng.randrange(1, 60)), rng.choice("aaaab") if k % 9 else None) for k in range(count)]


def test_each_source_comes_within_half_a_document(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 50)
    docs = documents(spark, rows(900))
    got = mixing.mix_shares(docs).collect()
    assert len(got) == 900
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
        # Whole passes come first: counts of one source differ by one at most.
        assert len({r.taken // r.size for r in own}) <= 2
    again = mixing.mix_shares(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.taken // r.size for r in got if r.taken}


def test_ranges_of_keys_stay_small_at_any_quality(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 1000)
    for quality in (F.lit(1.0), F.lit(0.05), F.when(F.col("id") % 3 == 0, 0.9).otherwise(0.1)):
        key = mixing.sampling_key("id", quality)
        ranges = spark.range(50_000).select("id", mixing.key_range(key, F.lit(50_000)).alias("range")).groupBy("range").count()
        assert ranges.agg(F.max("count")).first()[0] < 1150


def test_better_texts_are_taken_more_often(spark):
    docs = [(k, "good words here" if k % 2 else "#### 1234 %%%%", "a" if k < 4000 else "b") for k in range(8000)]
    taken = mixing.mix_shares(documents(spark, docs), weights=(1, 3), ceiling=3).where("source = 'a' and taken > 0")
    share = taken.agg(F.avg(F.col("doc_id") % 2)).first()[0]
    assert share > 0.8


def test_odd_rows_and_empty_table(spark):
    got = mixing.mix_shares(documents(spark, ODD_ROWS)).collect()
    assert sorted(r.size for r in got) == sorted(len(re.findall(r"[^ \t-\r]+", t or "")) for _, t, _ in ODD_ROWS)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    assert mixing.mix_shares(documents(spark, [])).collect() == []
    assert mixing.mix(documents(spark, [])).collect() == []

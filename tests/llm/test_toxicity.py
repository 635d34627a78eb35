import random

from pyspark.sql import functions as F

from staffbook.llm import toxicity
from tests.llm.frames import ODD_ROWS, documents

INSULTS = ["zorgle", "zorgling", "zorgled", "blurfy", "blurfer"]  # made up for the test


def text(rng, toxic):
    words = ["w" + str(rng.randrange(400)) for _ in range(rng.randrange(5, 200))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labelled(spark, rng, count):
    rows = [(k, text(rng, k % 8 == 0), int(k % 8 == 0)) for k in range(count)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def every_maximal_passage(scores):
    """Maximal passages by their recursive definition: the best run, then the same left and right of it."""
    best = max(
        ((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0)
    )
    if best[0] <= 1e-9:
        return []
    start, end = -best[2], -best[2] - best[1]
    left, right = every_maximal_passage(scores[:start]), every_maximal_passage(scores[end:])
    return [*left, (start, end), *((a + end, b + end) for a, b in right)]


def test_passages_equal_definition():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([0.37, 0.71, 1.93, -0.83]) * rng.uniform(0.9, 1.1) if rng.random() < 0.4 else toxicity.CLEAN_WORD for _ in range(rng.randrange(18))]
        found = toxicity.passages([(k, s) for k, s in enumerate(scores) if s != toxicity.CLEAN_WORD])
        assert [(a, b) for a, b, _ in found] == every_maximal_passage(scores)
        assert all(abs(sum(scores[a:b]) - s) < 1e-9 for a, b, s in found)


def test_words_of_clean_text_keep_their_own_score(spark):
    rows = [(k, f"zorgle word{k}" if k % 2 else f"kindly word{k}", k % 2) for k in range(200)]
    scores, _, clean = toxicity.word_scores(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert clean == 100
    assert toxicity.word_score("zorgle", scores) > 3 and toxicity.word_score("kindly", scores) < -3
    # Openings stand in for toxic words only.
    assert toxicity.word_score("zorgled", scores) > 3 and toxicity.word_score("kindling", scores) == 0


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    known = labelled(spark, rng, 400)
    model = toxicity.train(known.drop("label"), known)
    fresh = labelled(spark, rng, 200)
    judged = toxicity.score_documents(fresh, model).join(fresh, "doc_id").collect()
    assert all((r.score >= 0.5) == (r.label == 1) for r in judged)
    for r in judged:
        inside = {w for p in r.passages for w in r.text.split()[p.start : p.end]}
        assert bool(inside & set(INSULTS)) == (r.label == 1)
    odd = documents(spark, ODD_ROWS)
    assert toxicity.score_documents(odd, model).where(F.col("score") < 0.5).count() == len(ODD_ROWS)
    assert sorted(map(str, toxicity.drop_toxic(odd, model).collect())) == sorted(map(str, odd.collect()))


def test_labels_of_one_kind_or_none(spark):
    rows = labelled(spark, random.Random(0), 16)
    for part, high in [("label = 0", False), ("label = 1", True), ("false", None)]:
        model = toxicity.train(rows.drop("label"), rows.where(part))
        scores = {r.score for r in toxicity.score_documents(rows, model).collect()}
        assert len(scores) == 1
        if high is not None:
            assert (scores.pop() > 0.5) == high

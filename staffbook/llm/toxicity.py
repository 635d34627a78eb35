"""Toxic passages by maximum-scoring segments.

Each word carries a log-odds score learnt from labelled documents, shrunk by a
Dirichlet prior: above zero for toxic words, below it for words that mark clean
text. Words without evidence either way score slightly below zero. A
linear-time scan then finds every maximal passage of positive total, and the
extreme-value law for the best passages of clean text turns their totals into
evidence that does not depend on the length of the document. A logistic curve
maps the evidence to the probability of the label.

Endings vary, so the openings of a word (its first four to six letters) are
learnt as well and stand in for words that training did not show often enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.llm.shared import settle, whole_text

WORD = re.compile(r"\w+")
OPENINGS = (6, 5, 4)
CLEAN_WORD = -0.3
PRIOR_DOCUMENTS = 2.0


class ToxicityModel(NamedTuple):
    """Scores of words and openings with evidence, and the calibration of documents."""

    scores: dict[str, float]
    decay: float
    intercept: float
    slope: float


def traits(word: str) -> list[str]:
    """The word and its openings, which end in a star."""
    return [word, *(word[:n] + "*" for n in OPENINGS if len(word) > n)]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that contain a trait, pre-aggregated per batch."""
    for batch in batches:
        seen = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"]):
            seen[label].update({t for word in set(WORD.findall(text.lower())) for t in traits(word)})
        every = list(seen[0] | seen[1])
        yield pd.DataFrame({"trait": every, "clean": [seen[0][t] for t in every], "toxic": [seen[1][t] for t in every]})


def word_scores(labelled: DataFrame) -> tuple[dict[str, float], dict[str, int], int]:
    """Scores of traits that mark toxic text or clean text, the clean documents with each, and the clean total.

    A trait counts as evidence if its association with the label is too strong to
    expect even one as strong by chance among all traits of its kind.
    """
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}, {}, clean
    rate = toxic / (toxic + clean)
    counts = labelled.select("text", "label").mapInPandas(_counted, "trait string, clean long, toxic long")
    counts = settle(
        counts.groupBy("trait").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxic-traits"
    ).withColumn("kind", F.when(F.col("trait").endswith("*"), F.length("trait")).otherwise(F.lit(0)))
    kinds = {r.kind: r["count"] for r in counts.groupBy("kind").count().collect()}

    seen = F.col("clean") + F.col("toxic")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (seen * expected))).otherwise(F.lit(0.0))
    strength = part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate)
    # exp(-strength) bounds the chance of such counts; times the number of traits it stays below one.
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(math.log(n + 1))) for k, n in kinds.items()])
    score = F.log((F.col("toxic") + PRIOR_DOCUMENTS * rate) / (F.col("clean") + PRIOR_DOCUMENTS * (1 - rate))) - math.log(rate / (1 - rate))
    # Openings only stand in for toxic words; clean evidence is that of whole words.
    told = (strength > least) & ((F.col("toxic") > seen * rate) | (F.col("kind") == 0))
    found = counts.where(told).select("trait", "clean", score.alias("score")).collect()
    return {r.trait: r.score for r in found}, {r.trait: r.clean for r in found}, clean


def word_score(word: str, scores: dict[str, float]) -> float:
    """The most toxic score of a word and its openings, else the word's own clean one, else 0 for no evidence."""
    return max((scores.get(t, 0.0) for t in traits(word)), default=0.0) or scores.get(word, 0.0)


def passages(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages, as (first word, word after the last, total).

    `hits` are the positions and scores of the words with evidence; every other word
    scores CLEAN_WORD. Each kept passage remembers the nearest earlier one that
    began at a lower running total, so the scan is linear.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, after = 0.0, 0
    for position, score in hits:
        total += CLEAN_WORD * (position - after)
        start, low = position, total
        total, after = total + score, position + 1
        if score <= 0:
            continue
        back = len(kept) - 1
        while True:
            while back >= 0 and kept[back][2] >= low:
                back = kept[back][4]
            if back < 0 or kept[back][3] >= total:
                break
            start, _, low, _, earlier = kept[back]
            del kept[back:]
            back = earlier
        kept.append((start, after, low, total, back))
    return [(start, end, high - low) for start, end, low, high, _ in kept]


def significant_passages(text: str, scores: dict[str, float], decay: float, known: dict[str, float]) -> tuple[list[tuple[int, int, float]], float]:
    """Passages that clean text of this length would hardly hold, and their evidence.

    By the extreme-value law the best passage of n clean words exceeds s with a chance of
    about n * exp(-decay * s); only passages where that is below one count.
    """
    words = WORD.findall(text.lower())
    hits = []
    for position, word in enumerate(words):
        score = known.get(word)
        if score is None:
            score = known[word] = word_score(word, scores)
        if score:
            hits.append((position, score))
    if len(known) > 500_000:
        known.clear()
    sure = [(a, b, decay * s - math.log(len(words))) for a, b, s in passages(hits)]
    sure = [p for p in sure if p[2] > 0]
    return sure, sum(p[2] for p in sure)


def _decay(scores: dict[str, float], clean_with: dict[str, int], clean: int, words: float) -> float:
    """The exponent of the extreme-value law: where the mean of exp(decay * score) over clean words is one."""
    whole = [(s, (clean_with[t] + 0.5) / (clean + 1) / max(words, 1.0)) for t, s in scores.items() if not t.endswith("*")]
    toxic = [hit for hit in whole if hit[0] > 0] or [(s, 0.5 / (clean + 1) / max(words, 1.0)) for s in scores.values() if s > 0]
    hits = toxic + [hit for hit in whole if hit[0] <= 0]
    rest = max(0.0, 1 - sum(p for _, p in hits))
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = rest * math.exp(middle * CLEAN_WORD) + sum(p * math.exp(middle * s) for s, p in hits)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic curve, by Newton's method."""
    rows, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (y - p) - 0.01 * w
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(max(w[1], 0.0))


def train(
    docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Learn from the documents that `labels` names (id_col and label: 1 toxic, 0 clean).

    Uses about most_documents labels at most, chosen by a hash of the id before any text is
    read, so only the texts of that sample move. Copies count once. Without labels
    of both kinds every document gets the same score.
    """
    known = labels.where("label in (0, 1)").select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    share = min(1.0, most_documents / max(known.count(), 1))
    # The bound on the sample is what allows this broadcast.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).join(chosen, "id")
    distinct = texts.groupBy(F.xxhash64("text")).agg(F.max("label").alias("label"), F.first("text").alias("text"))
    sample = settle(distinct.select("text", "label"), "toxic-sample")
    scores, clean_with, clean = word_scores(sample)
    if not scores:
        rate = sample.agg(F.avg("label")).first()[0] or 0.0
        return ToxicityModel({}, 1.0, math.log((rate + 1e-3) / (1 - rate + 1e-3)), 0.0)
    words = sample.agg(F.avg(F.length("text"))).first()[0] / 6
    decay = _decay(scores, clean_with, clean, words)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            found = [significant_passages(t, scores, decay, known)[1] for t in batch["text"]]
            yield pd.DataFrame({"evidence": found, "label": batch["label"]})

    pairs = np.array(sample.mapInPandas(evidence, "evidence double, label int").collect(), float)
    intercept, slope = _logistic(np.log1p(pairs[:, 0]), pairs[:, 1])
    return ToxicityModel(scores, decay, intercept, slope)


def _judged(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from texts to their score and toxic passages."""

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,strength:double>>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for texts in batches:
            found = [significant_passages(t, model.scores, model.decay, known) for t in texts]
            at = model.intercept + model.slope * np.log1p(np.array([e for _, e in found], float))
            spans = [[{"start": a, "end": b, "strength": s} for a, b, s in sure] for sure, _ in found]
            yield pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(at, -30, 30))), "passages": spans})

    return judged


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: id_col, score (0 to 1) and passages.

    `passages` lists the toxic passages as (first word, word after the last, strength),
    words counted from 0. Null and empty texts have none and get the score of a text
    without evidence. Rows may repeat; an empty table gives an empty result.
    """
    judged = docs.select(id_col, _judged(model)(whole_text(text_col)).alias("_judged"))
    return judged.select(id_col, "_judged.score", "_judged.passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of docs whose text scores below the threshold, columns unchanged.

    Null and empty texts stay unless the labels call most texts without evidence toxic.
    """
    return docs.where(_judged(model)(whole_text(text_col))["score"] < threshold)

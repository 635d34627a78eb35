"""Judge URLs by host rules and, where none fits, by boosted trees on their form.

The trees see only the lexical form of a URL: lengths, depth, digit ratio,
entropy of the host name, hyphens, parameters and how often URLs under the same
top-level domain are unwanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.llm.shared import settle
from staffbook.operators.joins import broadcast_if_small

# Words that mark a host as unwanted when training labels are made from host names.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "warez")

FEATURES = ("url_length", "host_length", "host_parts", "hyphens", "digit_ratio", "entropy", "depth", "path_length", "parameters", "suffix_rate")

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for URLs without ://."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule is (verdict, host, path); it fits its host, all subdomains, and paths
    that start with its path.
    """
    ordered = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in ordered]
    none = F.lit(None).cast("string")
    pick = lambda values: F.coalesce(*[F.when(f, F.lit(v)) for f, v in zip(fits, values)], none)
    return pick([h + p for _, h, p in ordered]), pick([v for v, _, _ in ordered])


def lexical_form(urls: DataFrame) -> DataFrame:
    """Add the lexical features (all but suffix_rate) and the suffix to url, host and path."""
    url, host, path = F.coalesce(F.col("url"), F.lit("")), F.col("host"), F.col("path")
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))
    letters = F.array_distinct(F.split(host, ""))
    share = lambda c: (F.length(host) - F.length(F.replace(host, c, F.lit("")))) / F.length(host)
    entropy = F.aggregate(letters, F.lit(0.0), lambda sum_, c: F.when(c == "", sum_).otherwise(sum_ - share(c) * F.log2(share(c))))
    return urls.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length(host).cast("double").alias("host_length"),
        (count(host, ".") + 1).cast("double").alias("host_parts"),
        count(host, "-").cast("double").alias("hyphens"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        F.coalesce(entropy, F.lit(0.0)).alias("entropy"),
        count(path, "/").cast("double").alias("depth"),
        F.length(path).cast("double").alias("path_length"),
        (count(url, "=")).cast("double").alias("parameters"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )


def labels_from_hosts(urls: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Label each URL 1 if a part of its host name is an unwanted word, else 0."""
    host, _ = host_and_path(F.col("url"))
    parts = F.split(host, "[.-]")
    return urls.select("url", F.arrays_overlap(parts, F.array(*map(F.lit, words))).cast("double").alias("label"))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    most_training_urls: int = 20_000,
    trees: int = 10,
) -> DataFrame:
    """Judge every URL: id_col, host, path, rule, verdict (allow or block) and score.

    `labelled` has url and label (1: unwanted, 0: wanted). How often each top-level domain is unwanted is
    counted over all of them; the trees learn from at most most_training_urls different URLs, chosen by a hash. Without any labels, or
    with one label only, the trees give that label (none: allow) to every URL.
    Null URLs have an empty host and path and are judged like others.
    """
    host, path = host_and_path(F.col("url"))
    split = lambda df: lexical_form(df.select("*", host.alias("host"), path.alias("path")))
    known = labelled.where("label is not null").select("url", F.col("label").cast("double").alias("label"))
    suffix = F.substring_index(host, ".", -1)
    by_suffix = settle(known.groupBy(suffix.alias("_suffix")).agg(F.sum("label").alias("unwanted"), F.count(F.lit(1)).alias("n")), "suffixes")
    totals = by_suffix.agg(F.sum("unwanted"), F.sum("n")).first()
    overall = totals[0] / totals[1] if totals[1] else 0.0
    rates = by_suffix.select("_suffix", ((F.col("unwanted") + 10 * overall) / (F.col("n") + 10)).alias("rate"))
    rates = broadcast_if_small(rates)
    rated = lambda df: df.join(rates, F.col("suffix") == F.col("_suffix"), "left").withColumn("suffix_rate", F.coalesce("rate", F.lit(overall)))
    # A URL that is stored many times is one example.
    chosen = known.groupBy("url").agg(F.max("label").alias("label")).orderBy(F.xxhash64("url"), "url").limit(most_training_urls)
    training = settle(rated(split(chosen)), "training-urls")
    share = training.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    urls = split(pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("url")))
    if 0 < share < 1:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = GBTClassifier(maxIter=trees, maxDepth=3, seed=7).fit(assembler.transform(training).select("features", "label"))
        scored = model.transform(assembler.transform(rated(urls))).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        scored = urls.withColumn("score", F.lit(float(share)))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.select(
        F.col("_id").alias(id_col), "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("score") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"), "score",
    )

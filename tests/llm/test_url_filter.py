import random

from pyspark.sql import functions as F

from staffbook.llm import url_filter

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

CASES = [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/de/#f", "example.net", "/de/", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("x://example.com/de/a://b", "example.com", "/de/a://b", "example.com/de/", "block"),
    ("http://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"),
    ("http://b.org/FR/", "b.org", "/FR/", None, None),
    ("http://c.net?q", "c.net", "", None, None),
    ("http://c.net#q/", "c.net", "", None, None),
    ("http://ÄB.com/\n", "Äb.com", "/\n", None, None),
    ("no scheme/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(CASES)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([], "url string, label double")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, labelled, RULES).collect()}
    for k, (_, host, path, rule, verdict) in enumerate(CASES):
        assert (got[k].host, got[k].path, got[k].rule, got[k].verdict) == (host, path, rule, verdict or "allow")


def urls(spark, seed, count):
    # Made-up hosts: unwanted ones are hyphenated, others single words.
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = [(f"http://{word()}{'-' + word() if k % 5 == 0 else ''}.example.com/{word()}/{k}", float(k % 5 == 0)) for k in range(count)]
    return spark.createDataFrame(rows, "url string, label double").withColumn("page_id", F.monotonically_increasing_id())


def test_held_out_accuracy(spark):
    fresh = urls(spark, 2, 200)
    got = url_filter.judge_urls(fresh, urls(spark, 1, 300), ()).join(fresh, "page_id")
    assert got.where((F.col("verdict") == "block") == (F.col("label") == 1)).count() == 200


def test_labels_from_hosts(spark):
    rows = [("http://casino.a.com/",), ("http://my-pills.com/x",), ("http://a.com/casino",), (None,)]
    got = url_filter.labels_from_hosts(spark.createDataFrame(rows, "url string")).collect()
    assert [r.label for r in got] == [1, 1, 0, 0]


def test_repeated_urls_are_one_example(spark):
    """A wanted URL stored 300 times does not crowd the others out of a small training set."""
    rows = [("http://a.org/x", 0.0)] * 300 + [(f"http://w{k}.org/page", 0.0) for k in range(30)] + [(f"http://9-9-{k}.biz/?a=1&b=2", 1.0) for k in range(30)]
    labelled = spark.createDataFrame(rows, "url string, label double")
    pages = spark.createDataFrame([(1, "http://w77.org/page"), (2, "http://9-9-77.biz/?a=1&b=2")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labelled, most_training_urls=61).collect()}
    assert got == {1: "allow", 2: "block"}
    empty = url_filter.judge_urls(pages.limit(0), labelled.limit(0))
    assert empty.collect() == []

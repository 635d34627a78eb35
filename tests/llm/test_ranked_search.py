"""Rankings against the same ranking in SQL, over the given tables and over small odd ones."""

import os
import random

import duckdb
import pytest

from staffbook.llm import queries, ranked_search
from staffbook.llm.ranked_search import RANKING_SQL, rank_documents
from tests.llm.frames import ODD_ROWS, documents


def by_sql(folder):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if os.path.isdir(path) else ''}')")
    return sorted(con.execute(RANKING_SQL).fetchall())


def ranked(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    assert ranked(queries.ranked_documents(spark, folder)) == by_sql(folder)


@pytest.mark.parametrize("few", [1, 16])
def test_ties_and_copies_equal_sql(spark, tmp_path, monkeypatch, few):
    """Few different words give many equal scores, copies and documents with the same matched terms."""
    monkeypatch.setattr(ranked_search, "FEW", few)
    monkeypatch.setattr(ranked_search, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", 5)
    rng = random.Random(3)
    words = ["Tea", "tea", "ÉTÉ", "été", "x1", "a", "b", "c", "d-e", "f"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(k, text(rng.randint(0, 9)), "a") for k in range(900)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    items = [(k, text(rng.randint(0, 6))) for k in range(11)] + [(20, ""), (21, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert ranked(queries.ranked_documents(spark, str(tmp_path))) == by_sql(str(tmp_path))


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "four no"), (1, "word"), (None, "\U0001f600É日本語"), (None, "\U0001f600é日本語")], "item_id long, text string")
    found = rank_documents(documents(spark, ODD_ROWS), items).select("item_id", "doc_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(1, 1), (1, 5), (1, 6), (1, None), (1, 9), (1, 7), (1, 8), (1, 8), (None, 9)], key=repr)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank_documents(documents(spark, []), items).count() == 0
    assert rank_documents(documents(spark, ODD_ROWS), items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]

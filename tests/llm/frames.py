"""Small tables that the tests of the training-data operators build."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, digest string, size long, id long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents of (doc_id, text, source), with extra columns whose names operators also use."""
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)


# Made up for the tests: nulls, empty texts, white space only, repeats and a very long text.
ODD_ROWS = [
    (1, "one two three four", "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\n", None),
    (5, "one  two three\nfour", ""),
    (6, "One Two Three Four", "b"),
    (7, "word " * 30_000, "b"),
    (8, "word " * 30_000, "b"),
    (8, "word " * 30_000, "b"),
    (None, "no id", "a"),
    (None, None, None),
    (9, "\U0001f600é日本語 no spaces", "c"),
]

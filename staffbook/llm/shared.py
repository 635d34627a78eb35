"""Text expressions and stored intermediate tables shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffbook.session import stored

# White space is the six ASCII characters space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(name: str) -> Column:
    """The text of a column, null counting as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space."""
    return F.length(F.regexp_replace(F.regexp_replace(text, WORD, "x"), SPACE, "")).cast("long")


# Write a table under the shared checkpoint folder and read it back: later steps start
# from it, so nothing is computed twice and a lost executor costs only its own tasks.
settle = stored

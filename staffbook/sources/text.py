"""Readers for the raw text files.

Employee exports are read with Spark's text source, so a path argument may be
a file, a folder or a glob, and several arguments form one bag of lines
(``UNION ALL``). Each line keeps the path of the file it came from.

The department lookup is one small file. It is read whole so that its lines
keep their positions, which decide which of two lines for one id wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_emp_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read employee export files as ``(file_name, line)``, one row per line.

    Lines are decoded as UTF-8; nothing is trimmed, quoted or split here.
    """
    return spark.read.text(_as_list(paths)).select(
        decoded_path(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("line"),
    )


def decoded_path(uri: Column) -> Column:
    """A file URI with its percent-escapes decoded (``a%20b`` is ``a b``).

    A '+' is literal in a path, so it is protected before decoding.
    """
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def read_dept_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the department lookup file as ``(line_no, line)``, numbered from 1.

    The final line break does not start another line. The file is small and
    does not grow with the employee data, so reading it whole is safe.
    """
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return whole.select(F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def glob_to_regex(pattern: str) -> str:
    """Translate a Hadoop-style path glob into an anchored Java regex.

    ``*`` and ``?`` never cross a '/', ``[...]`` is a character class and
    ``{a,b}`` an alternation, as in Spark's own path globbing.
    """
    out, i, depth = [], 0, 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(r"\[")
            else:
                body = pattern[i + 1 : j]
                if body.startswith("^") or body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            out.append("(?:")
            depth += 1
        elif c == "}" and depth:
            out.append(")")
            depth -= 1
        elif c == "," and depth:
            out.append("|")
        elif c == "\\" and i + 1 < len(pattern):
            i += 1
            out.append("\\" + pattern[i] if not pattern[i].isalnum() else pattern[i])
        else:
            out.append("\\" + c if not (c.isalnum() or c in "/_ -") else c)
        i += 1
    return "^" + "".join(out) + "$"


def select_files(lines: DataFrame, patterns: str | Sequence[str], column: str = "file_name") -> DataFrame:
    """The lines of every file whose name matches each pattern, as one bag.

    This is the table form of passing several path arguments: each pattern
    selects its files, and a line selected by two patterns appears twice.
    A pattern without '/' is matched against the base name of the file, one
    with '/' against the whole name. The filters are plain predicates, so
    each one reaches the scan.
    """
    def matches(pattern: str):
        target = F.col(column) if "/" in pattern else F.regexp_extract(F.col(column), r"([^/]*)$", 1)
        return target.rlike(glob_to_regex(pattern))

    parts = [lines.where(matches(p)) for p in _as_list(patterns)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""Report sinks: headerless, unquoted text lines in an output folder.

Writing a folder replaces it (Spark's overwrite mode), so a rerun after a
stop leaves the same lines. Before anything is replaced, ``guard_output``
refuses an output path that equals, contains or lies inside an input path:
overwriting such a path would delete the input itself.
"""

from __future__ import annotations

import getpass
import glob
import os
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.operators.ordering import number_in_partition_order
from staffbook.sources.text import glob_to_regex

_WILDCARD = re.compile(r"[*?\[{]")
_URI = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]+):)?(?://([^/]*))?(.*)", re.DOTALL)
# Names under which one store is reached.
_SAME_STORE = {"s3": "s3a", "s3n": "s3a", "wasbs": "wasb", "abfss": "abfs"}
# Ports that a name node listens on when its address gives none.
_DEFAULT_PORTS = {"hdfs": 8020}


class OverlappingPathError(ValueError):
    """The output path equals, contains or lies inside an input path."""


class _Place(NamedTuple):
    """A path, or a pattern of paths, in a file system."""

    store: str
    host: str
    path: str


def _default_fs() -> str:
    """The file system of paths without a scheme, from the running session."""
    session = SparkSession.getActiveSession()
    if session is None:
        return "file:///"
    return session.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"


def _place(path: str, default_fs: str) -> _Place:
    """Where a path lies, with defaults filled in and '.' and '..' resolved; links are resolved on local disks."""
    home_scheme, home_host, _ = _URI.fullmatch(default_fs).groups("")
    scheme, host, rest = _URI.fullmatch(path).groups("")
    if not scheme:
        scheme, host = home_scheme or "file", host or home_host
        if scheme != "file" and not rest.startswith("/"):
            rest = f"/user/{getpass.getuser()}/{rest}"
    elif scheme.lower() == home_scheme.lower() and not host:
        host = home_host
    scheme, host = scheme.lower(), host.lower()
    if scheme == "file":
        wild = _WILDCARD.search(rest)
        # The folders before the first wildcard exist as they are written.
        known = rest[: rest.rfind("/", 0, wild.start()) + 1] if wild else rest
        return _Place(scheme, "", posixpath.join(os.path.realpath(known), rest[len(known) :]) if wild else os.path.realpath(known))
    if scheme in _DEFAULT_PORTS and ":" not in host:
        host = f"{host}:{_DEFAULT_PORTS[scheme]}"
    return _Place(_SAME_STORE.get(scheme, scheme), host, posixpath.normpath("/" + rest.lstrip("/")))


def _alternatives(pattern: str) -> list[str]:
    """A path pattern without its braces: one pattern for each choice."""
    found = re.search(r"\{([^{}]*)\}", pattern)
    if not found:
        return [pattern]
    return [p for choice in found[1].split(",") for p in _alternatives(pattern[: found.start()] + choice + pattern[found.end() :])]


def _behind_links(place: _Place) -> Iterator[_Place]:
    """Where the local files and folders that a path or pattern names, and links below them, really lie."""
    if place.store != "file":
        return
    for path in glob.iglob(place.path) if _WILDCARD.search(place.path) else [place.path]:
        yield place._replace(path=os.path.realpath(path))
        for folder, folders, files in os.walk(path):
            for name in [*folders, *files]:
                if os.path.islink(entry := os.path.join(folder, name)):
                    yield place._replace(path=os.path.realpath(entry))


def _overlap(output: _Place, given: _Place) -> bool:
    """Whether the output is, holds or lies inside a path that the pattern `given` can match."""
    if output[:2] != given[:2]:
        return False
    folders = [[part for part in place.path.split("/") if part] for place in (output, given)]
    return all(re.match(glob_to_regex(pattern), name) if _WILDCARD.search(pattern) else pattern == name for name, pattern in zip(*folders))


def guard_output(output: str, inputs: Iterable[str], default_fs: str | None = None) -> None:
    """Raise ``OverlappingPathError`` if ``output`` overlaps any input path.

    Paths are compared as the session's file systems see them: one without a
    scheme or host lies in the default file system (``default_fs``), links on local disks are followed
    and different names of one object store are the same. A pattern counts for every path that it
    matches, also for one that does not exist yet.
    """
    home = default_fs or _default_fs()
    out = _place(output, home)
    for given in inputs:
        for pattern in _alternatives(given):
            place = _place(pattern, home)
            if any(_overlap(out, p) for p in (place, *_behind_links(place))):
                raise OverlappingPathError(f"output {output!r} overlaps input {given!r}")


def write_lines(lines: DataFrame | Column, out_dir: str, df: DataFrame | None = None, inputs: Iterable[str] = ()) -> None:
    """Write one text line per row to ``out_dir``, replacing the folder.

    ``lines`` is a one-column DataFrame, or a column of ``df``. Rows keep
    their order: part files are named in partition order.
    """
    guard_output(out_dir, inputs)
    frame = df.select(lines.alias("value")) if df is not None else lines.toDF("value")
    frame.write.mode("overwrite").option("lineSep", "\n").text(out_dir)


def write_table(result: DataFrame, out_dir: str, inputs: Iterable[str] = ()) -> None:
    """Write a result as a Parquet folder, replacing an earlier one."""
    guard_output(out_dir, inputs)
    result.write.mode("overwrite").parquet(out_dir)


def single_file_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """All rows in one partition, sorted after they have come together."""
    return df.repartition(1).sortWithinPartitions(*order)


def write_single_file(df: DataFrame, line: Column, order: Sequence[Column], out_dir: str, inputs: Iterable[str] = ()) -> None:
    """Write ``line`` of every row as exactly one text file, in the given order.

    One file has one writer. It sorts the rows itself after they have come
    together, since rows gathered from several hosts arrive in no certain order;
    the sort spills to disk. Use it only where one file is required.
    """
    guard_output(out_dir, inputs)
    single_file_rows(df, order).select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(out_dir)


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line of every data file in a report folder: (line)."""
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of one text file with 1-based ``line_no`` in file order.

    A large file is read as several splits; partitions are ordered by the
    byte offset of their split, and lines keep their order within a split.
    """
    text = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("_start")
    )
    return number_in_partition_order(text, "line_no", F.col("_start")).select("line_no", "line")

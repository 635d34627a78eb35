"""Copies of the employee exports in which stand-ins replace names and ids.

A stand-in is a keyed hash (HMAC-SHA-256) of the original. Equal values get equal stand-ins, so joins and groups
still work, and without the secret nobody can compute the stand-in of a guessed name.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.functions.fields import has_manager as is_filled
from staffbook.sinks.reports import guard_output
from staffbook.sources.employees import raw_emp, require_full_line

FIELDS = ("empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")
_BLOCK = 64


def _keyed_hash(spark: SparkSession, secret: bytes):
    """A function of (kind, column) giving the HMAC of both as 64 hex digits.

    The key reaches the tasks as the result of a subquery, since literals would show up in plans and event logs.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    pads = [bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    keys = spark.createDataFrame([tuple(pads)], "inner binary, outer binary")
    inner, outer = keys.select("inner").scalar(), keys.select("outer").scalar()
    return lambda kind, text: F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.concat(F.lit(f"{kind}:"), text).cast("binary")), 256))), 256)


def pseudonymised_lines(lines: DataFrame, secret: bytes) -> DataFrame:
    """The export lines as fields, with stand-ins for empno, ename and mgr.

    Columns: file_name, line_no and the eight fields as text. An id has one stand-in, whether it names the employee
    or the manager. Blank values stay, and so does everything else; fields after the eighth are left out. A line with
    fewer than eight fields fails the job.
    """
    if not secret:
        raise ValueError("stand-ins need a secret")
    hashed = _keyed_hash(lines.sparkSession, secret)
    stand_in = lambda kind, name: F.when(is_filled(name), hashed(kind, F.col(name))).otherwise(F.col(name))
    raw = raw_emp(lines, keep=["file_name", "line_no"])
    return raw.select(
        "file_name",
        "line_no",
        require_full_line(stand_in("id", "empno"), "empno").alias("empno"),
        stand_in("name", "ename").alias("ename"),
        "job",
        stand_in("id", "mgr_text").alias("mgr"),
        F.col("hire_text").alias("hiredate"),
        F.col("sal_text").alias("sal"),
        F.col("comm_text").alias("comm"),
        "deptno",
    )


def _place_below(folder: str, file_name: str) -> str:
    """Where a copy of a file goes: its own path, below the output folder."""
    path = posixpath.normpath(file_name.partition("://")[2] or file_name).lstrip("/")
    if path.split("/")[0] in ("..", ".", ""):
        raise ValueError(f"not a file name below a folder: {file_name!r}")
    return f"{folder.rstrip('/')}/{path}"


def write_export_files(fields: DataFrame, out_dir: str, inputs: Iterable[str] = ()) -> None:
    """Write fields as comma-separated text files under their original file names, below the new folder `out_dir`.

    One task writes each file, in line order. Spark chooses the names of the files it writes, so each is renamed
    afterwards; only the file names pass through the driver. An existing folder is refused.
    """
    guard_output(out_dir, inputs)
    spark = fields.sparkSession
    names = {row[0]: row[1] for row in fields.select(F.md5("file_name"), "file_name").distinct().toLocalIterator()}
    places = {part: _place_below(out_dir, name) for part, name in names.items()}
    if len(set(places.values())) < len(places):
        raise ValueError("two export files would get the same name")
    line = F.concat_ws(",", *[F.coalesce(F.col(name), F.lit("")) for name in FIELDS])
    rows = fields.select(F.md5("file_name").alias("part"), "line_no", line.alias("value"))
    in_order = rows.repartition("part").sortWithinPartitions("part", "line_no").select("part", "value")
    in_order.write.partitionBy("part").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(out_dir)

    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(out_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for part, place in places.items():
        folder = path(f"{out_dir.rstrip('/')}/part={part}")
        (written,) = [f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-")]
        store.mkdirs(path(place).getParent())
        if not store.rename(written, path(place)):
            raise OSError(f"cannot name a written file {place!r}")
        # The folder was made by the write above and is empty now.
        store.delete(folder, False)

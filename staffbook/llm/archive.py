"""A content-addressed WARC archive.

An archive is a folder with two tables. ``payloads`` holds every distinct
payload once under its SHA-256. ``heads`` holds the exact head of each record
(WARC header and HTTP header) with the digest of its payload. Joining the two
gives back every record byte for byte, and reading verifies each payload
against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.llm.shared import whole_text

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _head(kind: Column, record_id: Column, refers_to: Column, url: Column, digest: Column, size: Column, date: str) -> Column:
    """WARC header and HTTP header of one record, as text."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        size.cast("string"), F.lit(END * 2),
    )
    revisit = kind == "revisit"
    # A line break inside a URL would end its header line.
    safe_url = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.length(http) + F.when(revisit, F.lit(0)).otherwise(size)
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), record_id, F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), safe_url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to, F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    # concat_ws leaves out null lines.
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), http)


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per page into a new archive folder.

    Of pages with equal payloads of at least least_revisit_bytes, the one with
    the smallest id is a response and the others revisit it; shorter payloads
    are all responses. A null payload is empty, a null URL leaves its header line
    out, and pages with a null id are responses without a record number.
    """
    records = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), whole_text(payload_col).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    # One payload per digest and task leaves the map side, so copies are not shuffled.
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    light = records.select("id", "url", "digest", F.length("payload").cast("long").alias("size"))
    first = light.groupBy("digest").agg(F.min("id").alias("first_id"))
    again = (F.col("size") >= least_revisit_bytes) & (F.col("id") != F.col("first_id"))
    kind = F.when(again, F.lit("revisit")).otherwise(F.lit("response"))
    light.join(first, "digest").select(
        _head(
            kind, F.coalesce(F.col("id").cast("string"), F.lit("")), F.col("first_id").cast("string"),
            F.col("url"), F.col("digest"), F.col("size"), date,
        ).alias("head"),
        "digest",
    ).write.parquet(f"{folder}/heads")


def _field(name: str) -> Column:
    """A WARC header field of a record's head; null if it is missing."""
    found = F.regexp_extract(F.col("head"), rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.nullif(found, F.lit(""))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, rebuilt by joining heads and payloads.

    Columns: record_id, record_type, refers_to, url, payload_digest, payload
    (the full one, for revisits too) and record (the exact bytes of the WARC
    record). Fails if a payload does not match its digest.
    """
    intact = F.col("digest") == F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("payload does not match its digest")).cast("binary")).alias("payload")
    )
    joined = spark.read.parquet(f"{folder}/heads").join(payloads, "digest")
    page = lambda name: F.regexp_extract(_field(name), r"<urn:page:([^>]*)>", 1)
    block = F.when(_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return joined.select(
        F.nullif(page("WARC-Record-ID"), F.lit("")).alias("record_id"),
        _field("WARC-Type").alias("record_type"),
        F.nullif(page("WARC-Refers-To"), F.lit("")).alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        "payload",
        F.concat(F.col("head").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"),
    )

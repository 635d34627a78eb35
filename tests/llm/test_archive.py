import hashlib

import pytest
from pyspark.sql import functions as F

from staffbook.llm.archive import read_archive, write_archive

# Made-up pages: copies long and short, null and empty payloads, a URL with a line break.
PAGES = [
    (3, "http://a/3", "x" * 150),
    (1, "http://a/1", "x" * 150),
    (2, None, "x" * 150),
    (4, "http://a/4", "short"),
    (5, "http://a/5\r\nWARC-Type: fake", "short"),
    (6, "http://a/6", None),
    (7, "http://a/7", ""),
    (8, "http://a/8", "é" * 50),
    (9, "http://a/9", "é" * 50),
    (10, "http://a/10", "<html>\r\n\r\nWARC/1.1\r\n" + "long " * 50_000),
]


def parsed(record):
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    assert lines[0] == "WARC/1.1"
    fields = dict(line.split(": ", 1) for line in lines[1:])
    assert rest.endswith(b"\r\n\r\n") and int(fields["Content-Length"]) == len(rest) - 4
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    write_archive(pages, f"{scratch}/archive")
    got = {int(r.record_id): r for r in read_archive(spark, f"{scratch}/archive").collect()}
    assert len(got) == len(PAGES)
    for key, _, html in PAGES:
        payload, (fields, body) = (html or "").encode(), parsed(got[key].record)
        first = min(k for k, _, h in PAGES if (h or "") == (html or ""))
        revisit = len(payload) >= 100 and key != first
        assert bytes(got[key].payload) == payload
        assert got[key].payload_digest == hashlib.sha256(payload).hexdigest()
        assert fields["WARC-Type"] == got[key].record_type == ("revisit" if revisit else "response")
        assert got[key].refers_to == (str(first) if revisit else None)
        assert body == (b"" if revisit else payload)
    stored = spark.read.parquet(f"{scratch}/archive/payloads")
    assert stored.count() == len({h or "" for _, _, h in PAGES})


def test_damaged_payload_fails(spark, scratch):
    pages = spark.createDataFrame(PAGES[:1], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/good")
    spark.read.parquet(f"{scratch}/good/heads").write.parquet(f"{scratch}/bad/heads")
    broken = spark.read.parquet(f"{scratch}/good/payloads").withColumn("payload", F.lit(b"other"))
    broken.write.parquet(f"{scratch}/bad/payloads")
    with pytest.raises(Exception, match="does not match its digest"):
        read_archive(spark, f"{scratch}/bad").collect()


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").collect() == []

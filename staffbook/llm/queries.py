"""The operators over a folder of tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.llm import alignment, archive, exact_dedup, html_text, mixing, packing, ranked_search, simhash, site_lines, toxicity, transducer, url_filter, winnowing
from staffbook.llm.shared import settle, whole_text
from staffbook.session import scratch_path

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents by source weight takes of each document."""
    return mixing.mix_shares(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return site_lines.drop_site_lines(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then list the records read back."""
    pages = _table(spark, tables_dir, "pages")
    folder = scratch_path(spark, "archive")
    archive.write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType.simpleString()
    return archive.read_archive(spark, folder).select(
        F.col("record_id").cast(kind).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the URL of every page, by host rules and by the form of the URL."""
    pages = _table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.labels_from_hosts(pages), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece.

    Reads the tokenizer file byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited form of it.

    The edited form has the second half of the text replaced by the opening of the
    next document. Both likenesses show how a fingerprint reacts to a half
    shared and to an unrelated text.
    """
    texts = _table(spark, tables_dir, "documents").select("doc_id", whole_text("text").alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    # Only texts are shuffled: hashes hardly compress, so each is chosen where it is compared.
    both = winnowing.with_next(texts, "doc_id", "text").withColumn("edited", edited)
    done = both.withColumns({f"{name}_picks": winnowing.winnow(F.col(name)) for name in ("text", "next", "edited")})
    return done.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        winnowing.as_text(F.col("text_picks")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_picks")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("text_picks"), F.col("edited_picks")).alias("near_edited"),
        winnowing.likeness(F.col("text_picks"), F.col("next_picks")).alias("near_next"),
    )


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    return exact_dedup.equal_text_groups(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs, labels)
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids and back, with digests of both.

    Reads the rank file byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks = transducer.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return transducer.round_trip(_table(spark, tables_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document aligned between two tokenizers, with a digest of the groups.

    Reads byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = alignment.align_tokens(_table(spark, tables_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    # The groups are as long as the texts; only their digests are stored.
    return alignment.rate_links(settle(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best-matching documents for every benchmark item."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))

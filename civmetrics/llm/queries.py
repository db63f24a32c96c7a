"""Jobs that run each operator over its whole input table and return one digest row per record."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.llm import chunk_encoding, exact_dedup, language_id, license_scan, near_dedup, packing, quality_crf, secret_scan, sharding, vector_links, warc
from civmetrics.llm.storage import shared_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """JSON text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Shard, slot within the shard, and shard after growing by one, of every document."""
    text = F.col("text").cast("binary")
    rows = _table(spark, source_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return sharding.with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group, size and surviving row of every document by equality of whole texts."""
    return exact_dedup.deduplicate(_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1024 tokens."""
    definition = tokenizer_definition("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack(_table(spark, source_dir, "documents"), definition)


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    definition = tokenizer_definition("word_bpe_49k.json", tokenizer_dir)
    return chunk_encoding.round_trip_digests(_table(spark, source_dir, "documents"), definition)


def license_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan(_table(spark, source_dir, "documents"))


def secret_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, digest of the patterns' spans, and all spans."""
    found = secret_scan.scan(_table(spark, source_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in secret_scan.PATTERNS],
                        F.sha2(listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; every fourth document, by a checksum of its id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(*sample) if (sample := language_id.training_sample(docs.where("not held_out")))[0] else None
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies of every document, by five-word shingles and a similarity of 0.75."""
    return near_dedup.near_duplicates(_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list the records read back from them."""
    folder = shared_folder(spark, "archives")
    pages = _table(spark, source_dir, "pages")
    payload = F.col("html").cast("binary")
    samples = pages.select(payload.alias("payload"), F.sha1(payload).alias("digest"), F.lit(None).alias("refers_to"))
    warc.write_archives(warc.record_plan(pages), folder, dictionary=warc.train_dictionary(samples))
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.95."""
    return vector_links.link_vectors(_table(spark, source_dir, "embeddings"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; every fifth, by a checksum of its id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    tables, labels = quality_crf.training_sample(docs, _table(spark, source_dir, "labels").where(~held_out))
    scored = quality_crf.score_texts(docs, quality_crf.train(tables, labels) if tables else None)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

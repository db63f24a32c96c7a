"""Turns a table of documents into packed training sequences, stage by stage.

``run(spark, source_dir)`` applies ``STAGES`` to ``documents``. Each stage gets
what the one before kept, and its result is stored as Parquet in the session's
shared folder before the next one starts, so a restart or a lost executor
repeats one stage at most.

Document ids may be missing or repeated. The first stage therefore gives each
row a key of its own, ``ROW``, by which deduplication chooses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from civmetrics.llm.queries import tokenizer_definition
from civmetrics.llm.storage import stored

ROW = "_row_key"


def _plain(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with neutral column names, which no operator adds, and the new name of each column."""
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key for each row; a key that is there already stays."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "row-keys")


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents whose language the model tells; texts that are null or without letters go.

    Where no document has a label to learn from, all documents stay. Each row gets its key here.
    """
    texts, labels = language_id.training_sample(docs)
    if not texts:
        return docs.withColumn(ROW, F.monotonically_increasing_id())
    plain, names = _plain(docs)
    told = language_id.identify(plain, language_id.train(texts, labels), names["text"])
    return told.where("not rejected").select(*[F.col(new).alias(old) for old, new in names.items() if old != ROW],
                                             F.monotonically_increasing_id().alias(ROW))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep exactly one row of each group of equal texts: one with the largest id, or any if none has an id."""
    docs = _keyed(docs)
    kept = exact_dedup.deduplicate(docs, also=[ROW]).where("kept").groupBy("text_sha256").agg(F.min(ROW).alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def distinct_contents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near copies: one with the smallest id, or any if none has an id."""
    docs = _keyed(docs)
    groups = near_dedup.near_duplicates(docs, doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")
    kept = docs.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(first).select(f"first.{ROW}")
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    plain, names = _plain(docs)
    text = names["text"]
    found = secret_scan.scan(plain, doc_id=names["doc_id"], text=text)
    clean = found.withColumn(text, secret_scan.redacted(F.col(text), F.col("spans")))
    if "n_chars" in names:
        clean = clean.withColumn(names["n_chars"], F.length(text).cast(docs.schema["n_chars"].dataType))
    return clean.select(*[F.col(new).alias(old) for old, new in names.items()])


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, one row for each piece of a document."""
    return packing.pack(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("secret masking", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed pieces of ``documents`` after all stages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

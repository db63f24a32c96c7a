"""Cutting lineage of frames that several reports reuse.

A reliable checkpoint goes to the shared folder the session names in
``spark.checkpoint.dir``; the files survive the loss of any executor and the
plan below them is dropped. Without such a folder the frame is persisted
(memory, then local disk) and Spark recomputes lost blocks from lineage.

A stored frame needs nothing of what was shuffled for it, so ``store`` has
Spark delete those files at once; otherwise they stay until the session
happens to collect its garbage, and a job of many steps holds all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(df: DataFrame) -> str | None:
    sc = df.sparkSession.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or df.sparkSession.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a frame that reads the stored result."""
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df):
        # Persisting first lets the checkpoint write reuse the computed blocks
        # instead of running the plan a second time.
        saved = stored.checkpoint(eager=True)
        stored.unpersist()
        return saved
    stored.count()
    return stored


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """What is planned and run within leaves no shuffle files behind."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def store(df: DataFrame) -> DataFrame:
    """As ``materialize``, for large frames: one compressed copy by columns instead of cached blocks and whole rows."""
    folder = checkpoint_dir(df)
    if not folder:
        return materialize(df)
    path = f"{folder}/stored-{uuid.uuid4().hex}"
    with passing_shuffles(df.sparkSession):
        df.select("*").write.parquet(path)  # a new frame: the setting counts when a frame is made
    return df.sparkSession.read.schema(df.schema).parquet(path)

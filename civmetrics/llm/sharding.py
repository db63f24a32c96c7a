"""Weighted rendezvous hashing of record keys over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civmetrics.llm.storage import stored


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard 0..len(weights)-1 of each key; a shard's share follows its weight.

    Each shard draws a number from the key alone and the key goes to the
    highest draw (-weight / ln u, u uniform in (0, 1)), so adding a shard or
    changing one weight moves only the keys that this shard wins or loses.
    Null is a key like any other. A weight of 0 closes a shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must hold a positive number and no negative one")
    table = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                      for i, w in enumerate(weights) if w > 0])
    text = F.coalesce(key.cast("string"), F.lit("\0null"))

    def draw(entry: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit("shard"), entry["shard"], text), 11)
        uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((-entry["weight"] / F.log(uniform)).alias("score"), entry["shard"].alias("shard"))

    return F.array_max(F.transform(table, draw))["shard"]


def with_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    The rows are stored once with the number of the task that wrote them. Each
    (shard, task) piece is numbered by itself and starts where the earlier
    tasks' pieces end, so no shard is ever sorted as a whole and a key that
    fills a third of the table does no harm. ``df`` should hold only the columns
    that are needed; columns named ``_task`` or like ``slot`` are replaced.
    """
    rows = stored(df.withColumn("_task", F.spark_partition_id()), "shards")
    order = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy(shard, "_task").count()
              .select(F.col(shard).alias("_shard"), F.col("_task").alias("_piece"),
                      F.coalesce(F.sum("count").over(order), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(shard, "_task").orderBy(F.lit(0)))
    return (rows.withColumn(slot, within)
            .join(pieces, (F.col(shard) == F.col("_shard")) & (F.col("_task") == F.col("_piece")))
            .withColumn(slot, (F.col(slot) - 1 + F.col("_before")).cast("long"))
            .drop("_task", "_shard", "_piece", "_before"))

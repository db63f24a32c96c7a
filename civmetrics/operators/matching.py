"""Matching names of which some characters were lost."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What decoders write for a character they cannot read.
LOST = "�"
#: Lengths of the pieces by which names are found: long ones first, single characters for badly damaged names.
PIECES = (4, 1)


def _pieces(name: Column, size: int) -> Column:
    """The name cut into pieces of ``size`` characters, each with its place. An empty name has none."""
    count = F.ceil(F.char_length(name) / size).cast("int")
    places = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.substring(name, i * size + 1, F.lit(size)).alias("piece")))


def agrees(damaged: Column, name: Column) -> Column:
    """Whether both have equally many characters and differ only where ``damaged`` lost one."""
    pairs = F.arrays_zip(F.split(damaged, "").alias("a"), F.split(name, "").alias("b"))
    return (F.char_length(damaged) == F.char_length(name)) & F.forall(pairs, lambda p: (p["a"] == LOST) | (p["a"] == p["b"]))


def lost_character_matches(damaged: DataFrame, names: DataFrame, sources: Sequence[str]) -> DataFrame:
    """(damaged, source, name) for every row of ``names`` (source, name) that a row of ``damaged`` (damaged) may stand for.

    A damaged name looks names up by length and one intact piece in its place. Of
    its intact pieces it takes, for each source, the one that fewest names
    share; if a piece occurs in none, there is no match. So a damaged name meets
    few names, not all. One without an intact piece of four characters goes by
    single characters, and one that lost all of them by its length alone, which
    then is all it has to agree in. ``damaged`` should hold no name twice;
    ``sources`` lists the values of source.
    """
    left, found = damaged, []
    names = names.withColumn("size", F.char_length("name"))
    for size in PIECES:
        intact = F.filter(_pieces(F.col("damaged"), size), lambda p: ~F.contains(p["piece"], F.lit(LOST)))
        cut = left.withColumn("intact", intact)
        left = cut.where(F.size("intact") == 0).drop("intact")
        asked = cut.select("damaged", F.char_length("damaged").alias("size"), F.inline("intact"))
        filed = names.select("source", "name", "size", F.inline(_pieces(F.col("name"), size)))
        key = ["source", "size", "place", "piece"]
        counts = filed.join(asked.select(*key[1:]).distinct(), key[1:], "left_semi").groupBy(*key).count()
        rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "size", "place", "piece")).alias("rarest")
        chosen = (asked.withColumn("source", F.explode(F.array(*map(F.lit, sources)))).join(counts, key, "left")
                  .groupBy("damaged", "source").agg(rarest).select("damaged", "source", "rarest.*"))
        found.append(chosen.where("count > 0").drop("count").join(filed, key).where(agrees(F.col("damaged"), F.col("name")))
                     .select("damaged", "source", "name"))
    by_length = left.withColumn("size", F.char_length("damaged")).join(names, "size").select("damaged", "source", "name")
    return reduce(DataFrame.unionByName, found, by_length)

"""Projection, filtering, reshaping, joining and ranking operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civmetrics.functions.columns import normalize_key


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn each space into ``_``."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def melt_years(
    df: DataFrame,
    ids: Sequence[str],
    year_columns: Mapping[int, str],
    value_name: str,
    value_type: str,
) -> DataFrame:
    """Wide to long: one row per input row and listed year, NULL values kept.

    ``year_columns`` maps each wanted year to its column. Pass only the years
    you need: a filter on the melted year is not pushed below the unpivot.
    The result has the id columns, ``year`` (int) and ``value_name``, cast to
    ``value_type``. The cells are unfolded from an array, not by Spark's
    ``unpivot``: a plan that reads an unpivoted table twice computes and
    shuffles it twice, while equal parts of this one are shared.
    """
    cells = F.array(*[
        F.struct(F.lit(year).cast("int").alias("year"), F.col(col).cast(value_type).alias(value_name))
        for year, col in year_columns.items()])
    return df.select(*ids, F.inline(cells))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row aggregate to each row of ``df``.

    The aggregate becomes one scalar subquery (computed once, its value
    inlined into the projection), so no join of any kind is planned; with no
    row the added columns are NULL.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*names).alias("_scalars")).scalar()
    return df.withColumn("_scalars", packed).select(
        *df.columns, *[F.col("_scalars").getField(n).alias(n) for n in names])


def deal_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` into one task, in as many tasks as the session sets for shuffles.

    Adaptive execution merges partitions by their compressed size. Steps that
    hash or unfold their rows hold many times that, so here none are merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where every listed column equals its value."""
    cond = F.lit(True)
    for col, value in conditions.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond)


def snapshot(df: DataFrame, year: int, year_col: str = "year") -> DataFrame:
    return df.where(F.col(year_col) == F.lit(year))


def replicate(df: DataFrame, times: Column | str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``times`` times (a non-negative integer column).

    Rows repeated at most ``chunk`` times are expanded where they are. A row
    with a larger count (a hot group of copies) is first cut into chunks that
    are hash-spread over the shuffle partitions, so its copies are generated by
    many tasks instead of one.
    """
    n = (F.col(times) if isinstance(times, str) else times).cast("long")
    tagged = df.withColumn("_times", n)
    small = tagged.where((F.col("_times") > 0) & (F.col("_times") <= chunk))
    large = tagged.where(F.col("_times") > chunk)
    pieces = large.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_times") / chunk) - 1))
    ).withColumn(
        "_times", F.least(F.lit(chunk).cast("long"), F.col("_times") - F.col("_piece") * chunk)
    )
    pieces = pieces.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_piece"))).drop("_piece")
    both = small.unionByName(pieces)
    return both.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).drop(
        "_copy", "_times")


def pair_measures(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value_col: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """Put ``left`` measure rows beside matching ``right`` rows with bag semantics.

    Equivalent to ``left.join(right, keys, "left")``: every left row pairs with
    every right row of its key, a left row with no partner gets NULL, a right
    row with no partner is lost. Both sides are first collapsed to distinct
    (key, value) with a multiplicity, so exact repeats cross the shuffle once,
    and the product of multiplicities is expanded after the join.
    """
    lhs = left.groupBy(*keys, F.col(value_col).alias(left_name)).agg(F.count(F.lit(1)).alias("_nl"))
    rhs = right.groupBy(*keys, F.col(value_col).alias(right_name)).agg(F.count(F.lit(1)).alias("_nr"))
    joined = lhs.join(rhs, list(keys), "left")
    times = F.col("_nl") * F.coalesce(F.col("_nr"), F.lit(1))
    return replicate(joined, times).drop("_nl", "_nr")


def merge_normalized(
    base: DataFrame,
    others: Sequence[DataFrame],
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left-join ``others`` onto ``base`` on the normalised form of ``key``.

    Missing keys match each other (null-safe). A non-key column present on
    both sides gets the suffixes, as in a pandas merge.
    """
    out = base.withColumn("_k", normalize_key(key)).drop(key)
    for other in others:
        right = other.withColumn("_rk", normalize_key(key)).drop(key)
        clash = (set(out.columns) & set(right.columns)) - {"_k", "_rk"}
        out = out.withColumnsRenamed({c: c + suffixes[0] for c in clash})
        right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
        out = out.join(right, out["_k"].eqNullSafe(right["_rk"]), "left").drop("_rk")
    return out.withColumnRenamed("_k", key)


def ordered_rank(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (a limit that is the feature).

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps its own k best rows and only those reach the final merge, so
    the input is never sorted or gathered in one place.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(
        rank_col,
        F.row_number().over(Window.orderBy(*order)),
    )


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Largest ``k`` rows by ``by`` (NULLs last), ties by ``tiebreak`` ascending."""
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return ordered_rank(df, order, k, rank_col)


def bottom_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Smallest ``k`` rows by ``by`` (NULLs still last), ties by ``tiebreak``."""
    order = [F.col(by).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return ordered_rank(df, order, k, rank_col)


def extremes(top: DataFrame, bottom: DataFrame, side_col: str = "side") -> DataFrame:
    """Stack top and bottom lists with a side marker; a row in both appears twice."""
    return top.withColumn(side_col, F.lit("top")).unionByName(bottom.withColumn(side_col, F.lit("bottom")))


def order_categories(df: DataFrame, col: str, order: Sequence[str], ordinal_col: str = "ordinal") -> DataFrame:
    """Keep only the listed categories, with their 1-based position in ``order``."""
    labels = F.array(*[F.lit(v) for v in order])
    return df.where(F.col(col).isin(list(order))).withColumn(
        ordinal_col, F.array_position(labels, F.col(col)).cast("int")
    )


def drop_sentinel(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Keep rows where no listed column equals ``value``; missing values pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.col(c).eqNullSafe(F.lit(value))
    return df.where(cond)


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows of one entity (the equality filter reaches the Parquet scan)."""
    return df.where(F.col(key) == F.lit(value))

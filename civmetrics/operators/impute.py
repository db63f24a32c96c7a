"""Missing-value imputation: constants, zeros, exact medians and k nearest neighbours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civmetrics.operators.materialize import store
from civmetrics.operators.nearest import nearest_donors
from civmetrics.operators.ranking import exact_quantiles
from civmetrics.operators.reshape import replicate, with_scalars


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.fillna(0, subset=list(cols))


def fill_constants(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    return df.fillna(dict(mapping))


def fill_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each NULL of ``cols`` with the exact median of that column.

    The medians come from the distributed exact-quantile operator (no column
    is gathered in one task); the one-row result is attached as a scalar.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("cell")).select("cell.*").where(F.col("value").isNotNull())
    med = exact_quantiles(long, ["column_name"], "value", {"median": 0.5})
    wide = med.groupBy().pivot("column_name", list(cols)).agg(F.first("median"))
    wide = wide.select(*[F.col(c).alias(f"_median_{c}") for c in cols])
    out = with_scalars(df, wide)
    return out.select(*[
        F.coalesce(F.col(c).cast("double"), F.col(f"_median_{c}")).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def knn_impute(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 5,
    tiebreak: str = "country",
    block_rows: int = 512,
    partition_by: str | None = None,
) -> DataFrame:
    """Fill NULLs of ``cols`` with the mean of the ``k`` nearest rows that have the value.

    Distance between two rows is ``len(cols) / m * sum of squared differences``
    over the ``m`` columns both rows have (rows sharing none are not donors),
    always on original values. Ties at the k-th distance prefer the smaller
    ``tiebreak`` value, then the smaller donor value. Fewer than ``k`` donors:
    their mean; none: the column mean over all rows. Known values never change.

    The search is exact and skips what cannot matter: donors lie in boxes of about
    ``block_rows`` rows, and a row meets only the boxes that come as near as its
    k-th best donor so far (see ``operators.nearest``). Rows with equal measures
    are searched for once, and of equal donors only the first ``k`` take part.

    ``partition_by`` names a column (for example a region) to which the donor
    search is restricted, which gives a different (within-group) answer; the
    default searches all rows.
    """
    cols = list(cols)
    original = df.columns
    typed = df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in original])
    group = F.coalesce(F.col(partition_by).cast("string"), F.lit("")) if partition_by else F.lit("")
    distinct = store(
        typed.groupBy(*original).agg(F.count(F.lit(1)).alias("_mult")).withColumn("_grp", group)
        .withColumn("_rid", F.xxhash64("_grp", F.to_json(F.struct(*cols)))).withColumn("_rid2", F.hash(F.to_json(F.struct(*cols)), "_grp"))
    )
    missing_any = F.lit(False)
    present_any = F.lit(False)
    for c in cols:
        missing_any = missing_any | F.col(c).isNull()
        present_any = present_any | F.col(c).isNotNull()
    receivers = distinct.where(missing_any).select("_grp", "_rid", "_rid2", *cols).dropDuplicates(["_rid", "_rid2"])
    equal = Window.partitionBy("_rid", "_rid2").orderBy("_dkey")
    donors = (distinct.where(present_any).select("_grp", "_rid", "_rid2", F.coalesce(F.col(tiebreak).cast("string"), F.lit("")).alias("_dkey"), "_mult", *cols)
              .withColumn("_place", F.row_number().over(equal)).where(F.col("_place") <= k).drop("_place", "_rid", "_rid2"))

    def means_of_nearest(candidates: DataFrame) -> DataFrame:
        cell = Window.partitionBy("_rid", "_rid2", "_col").orderBy("_d2", "_dkey", "_dval")
        before = F.coalesce(F.sum("_dmult").over(cell.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        weighted = candidates.withColumn("_before", before).where(F.col("_before") < k).withColumn(
            "_w", F.least(F.col("_dmult"), F.lit(k) - F.col("_before")).cast("double"))
        fills = weighted.groupBy("_rid", "_rid2", "_col").agg(
            (F.sum(F.col("_w") * F.col("_dval")) / F.sum("_w")).alias("_fill"))
        return fills.groupBy("_rid", "_rid2").agg(*[
            F.max(F.when(F.col("_col") == j, F.col("_fill"))).alias(f"_fill_{j}") for j in range(len(cols))
        ])

    wide = nearest_donors(receivers, donors, cols, k, leaf_rows=block_rows, summary=means_of_nearest)
    means = distinct.agg(*[
        (F.sum(F.col(c) * F.col("_mult")) / F.sum(F.when(F.col(c).isNotNull(), F.col("_mult")))).alias(f"_mean_{j}")
        for j, c in enumerate(cols)
    ])
    filled = with_scalars(distinct.join(wide, ["_rid", "_rid2"], "left"), means)
    filled = filled.select(*[
        F.coalesce(F.col(c), F.col(f"_fill_{cols.index(c)}"), F.col(f"_mean_{cols.index(c)}")).alias(c)
        if c in cols else F.col(c)
        for c in original
    ], "_mult")
    return replicate(filled, "_mult").select(*original)

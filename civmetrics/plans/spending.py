"""What education spending buys: who did as well for less, and where more spending stops paying off.

Both studies read the yearly panel. Spending of 0 counts as not reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civmetrics.operators.ranking import log_range, value_counts, value_positions
from civmetrics.plans.star import with_star
from civmetrics.plans.yearly import OUTCOMES, PANEL_CTES_SQL, yearly_panel
from civmetrics.sources.tables import SourceTables


def least_spending(rows: DataFrame) -> DataFrame:
    """For each row the smallest spending of its year with results at least as good, and who spent it.

    Takes country, year, gdp, completion_rate and dropout_rate without NULLs.
    The rows of a year with at least a given completion are the first m of the
    year, best first. They are split into blocks whose sizes are the powers of two
    in m, so a row offers its spending to one block of each size and asks at
    most one. A running minimum along the dropout rate answers a block. That
    takes rows x log(rows) instead of all pairs, and the windows can spill.
    """
    places = value_positions(value_counts(rows, ["year"], "completion_rate"), ["year"], "completion_rate")
    better = F.col("n") - F.col("start") - F.col("c")
    placed = rows.join(places.select("year", "completion_rate", better.alias("better"), "n"), ["year", "completion_rate"])

    levels = F.explode(F.sequence(F.lit(0), F.floor(F.log2("n")).cast("int"))).alias("level")
    size = F.expr("shiftleft(1L, level)")
    spent = F.struct("gdp", F.col("country").alias("model_country"))
    offers = placed.select("year", "dropout_rate", "better", spent.alias("offer"), levels).select(
        "year", "dropout_rate", "level", F.floor(F.col("better") / size).alias("block"), "offer",
        F.lit(None).cast("string").alias("country"), F.lit(None).cast("double").alias("gdp"))
    reach = F.floor((F.col("better") + 1) / size)
    asks = placed.select("year", "dropout_rate", "better", "country", "gdp", levels).where(reach % 2 == 1).select(
        "year", "dropout_rate", "level", (reach - 1).alias("block"),
        F.lit(None).cast(offers.schema["offer"].dataType).alias("offer"), "country", "gdp")
    at_most = Window.partitionBy("year", "level", "block").orderBy("dropout_rate").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    answers = offers.where("block % 2 = 0").unionByName(asks).withColumn("least", F.min("offer").over(at_most))
    found = answers.where("country is not null").groupBy("country", "year", "gdp").agg(F.min("least").alias("least"))
    return found.select(
        "country", "year", "gdp", F.col("least.gdp").alias("least_gdp"), "least.model_country",
        (F.col("least.gdp") / F.col("gdp")).alias("efficiency"))


def spending_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show for every area and year how little another area spent to reach results at least as good."""
    panel = yearly_panel(SourceTables(spark, source_dir))
    return least_spending(panel.where("gdp > 0 and completion_rate is not null and dropout_rate is not null").select(
        "country", "year", "gdp", "completion_rate", "dropout_rate"))


def bent_line(points: DataFrame) -> DataFrame:
    """Least-squares line with one bend for each outcome, the bend at the best of all spending values.

    Takes outcome, x and y. Every x with a tenth of the rows below it and a
    tenth above is tried. A fit needs only sums over the rows on either side, so
    rows are added up per value, then per range of values, and running totals
    give the sums at each value; no outcome is gathered in one task. x and y are
    taken from their means, which keeps the sums exact enough.
    """
    means = points.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"))
    u, v = F.col("x") - F.col("mean_x"), F.col("y") - F.col("mean_y")
    sums = {"k": F.lit(1.0), "x": u, "y": v, "xx": u * u, "xy": u * v, "yy": v * v}
    values = (points.join(F.broadcast(means), "outcome").groupBy("outcome", "x")
              .agg(F.first("n").alias("n"), F.first("mean_x").alias("mean_x"), *[F.sum(s).alias(f"s_{c}") for c, s in sums.items()])
              .withColumn("range", log_range(F.col("x"))))
    earlier = Window.partitionBy("outcome").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("outcome")
    ranges = values.groupBy("outcome", "range").agg(*[F.sum(f"s_{c}").alias(f"s_{c}") for c in sums]).select(
        "outcome", "range", *[F.coalesce(F.sum(f"s_{c}").over(earlier), F.lit(0.0)).alias(f"before_{c}") for c in sums],
        *[F.sum(f"s_{c}").over(whole).alias(f"all_{c}") for c in sums])
    within = Window.partitionBy("outcome", "range").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    below = {c: F.col(f"before_{c}") + F.coalesce(F.sum(f"s_{c}").over(within), F.lit(0.0)) for c in sums}
    tried = values.join(ranges, ["outcome", "range"]).select(
        "outcome", "x", "n", "s_k", (F.col("x") - F.col("mean_x")).alias("at"),
        *[F.col(f"all_{c}") for c in sums], *[b.alias(f"low_{c}") for c, b in below.items()])

    # Sums over low = min(x, at) and high = max(x - at, 0), each around its mean.
    at, n = F.col("at"), F.col("all_k")
    low = lambda c: F.col(f"low_{c}")
    rest = {c: F.col(f"all_{c}") - low(c) for c in ("k", "x", "y", "xx", "xy")}
    sum_low, sum_high = low("x") + at * rest["k"], rest["x"] - at * rest["k"]
    high_y = rest["xy"] - at * rest["y"]
    parts = {
        "ll": low("xx") + at * at * rest["k"] - sum_low * sum_low / n,
        "hh": rest["xx"] - 2 * at * rest["x"] + at * at * rest["k"] - sum_high * sum_high / n,
        "lh": at * sum_high - sum_low * sum_high / n,
        "ly": low("xy") + at * rest["y"] - sum_low * F.col("all_y") / n,
        "hy": high_y - sum_high * F.col("all_y") / n,
        "yy": F.col("all_yy") - F.col("all_y") * F.col("all_y") / n,
    }
    enough = (10 * low("k") >= n) & (10 * (n - low("k") - F.col("s_k")) >= n)
    fits = tried.where(enough).select("outcome", F.col("x").alias("threshold"), *[p.alias(c) for c, p in parts.items()])
    spread = F.col("ll") * F.col("hh") - F.col("lh") * F.col("lh")
    slopes = fits.withColumn("slope_below", F.try_divide(F.expr("ly * hh - hy * lh"), spread)).withColumn(
        "slope_above", F.try_divide(F.expr("hy * ll - ly * lh"), spread))
    error = F.greatest(F.lit(0.0), F.expr("yy - slope_below * ly - slope_above * hy"))
    best = slopes.where("slope_below is not null").groupBy("outcome").agg(
        F.min(F.struct(error.alias("sse"), "threshold", "slope_below", "slope_above")).alias("best"))
    lines = points.groupBy("outcome").agg((F.regr_syy("y", "x") - F.coalesce(F.try_divide(
        F.regr_sxy("y", "x") * F.regr_sxy("y", "x"), F.regr_sxx("y", "x")), F.lit(0.0))).alias("line"))
    return means.join(best, "outcome", "left").join(lines, "outcome").select(
        "outcome", "n", "best.threshold", "best.slope_below", "best.slope_above", "best.sse",
        F.when(F.col("best").isNotNull(), F.greatest(F.lit(0.0), F.col("line"))).alias("line_sse"))


def spending_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the spending at which its relation to completion, dropout and homicide changes."""
    panel = yearly_panel(SourceTables(spark, source_dir)).where("gdp > 0")
    points = panel.select(F.col("gdp").alias("x"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("outcome"), F.col(m).alias("y")) for m in OUTCOMES]))).where("y is not null")
    outcomes = spark.createDataFrame([(m,) for m in OUTCOMES], "outcome string")
    return outcomes.join(bent_line(points), "outcome", "left").fillna(0, ["n"])


SPENDING_EFFICIENCY_SQL = with_star("""
SELECT r.country, r.year, any_value(r.gdp) AS gdp, min(m.gdp) AS least_gdp, min((m.gdp, m.country))[2] AS model_country,
       min(m.gdp) / any_value(r.gdp) AS efficiency
FROM spent r JOIN spent m ON r.year = m.year AND m.completion_rate >= r.completion_rate AND m.dropout_rate <= r.dropout_rate
GROUP BY r.country, r.year""", PANEL_CTES_SQL + """,
spent AS (SELECT * FROM yearly_panel WHERE gdp > 0 AND completion_rate IS NOT NULL AND dropout_rate IS NOT NULL)""")

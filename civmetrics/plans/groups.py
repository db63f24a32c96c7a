"""Groups of areas by their own figures, as a check on the fixed income tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.operators.materialize import materialize
from civmetrics.operators.reshape import with_scalars
from civmetrics.plans.yearly import yearly_panel
from civmetrics.sources.tables import SourceTables

PROFILE = ("gni", "gdp", "completion_rate", "dropout_rate", "rate_per_100k_population")
#: Where the search for groups starts on the scaled first measure; the other measures start at their mean.
STARTS = (-1.0, -0.25, 0.5, 1.5)

Centre = Sequence[float]


def _nearest(measures: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Squared distance and number (from 0) of the nearest centre; the first of equally near ones."""
    return F.array_min(F.array(*[
        F.struct(sum((F.col(m) - F.lit(c)) * (F.col(m) - F.lit(c)) for m, c in zip(measures, centre, strict=True)).alias("distance"),
                 F.lit(number).alias("number"))
        for number, centre in enumerate(centres)]))


def _round(rows: DataFrame, scaled: Sequence[str], centres: Sequence[Centre], before: Sequence[Centre]) -> DataFrame:
    """Per nearest centre its rows, how many of them were nearest to another one before, and their mean profile."""
    now, then = _nearest(scaled, centres)["number"], _nearest(scaled, before)["number"]
    return rows.select(*scaled, now.alias("number"), then.alias("then")).groupBy("number").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("number") != F.col("then")).alias("moved"), *[F.avg(s).alias(s) for s in scaled])


def grouped(profiles: DataFrame, name: str, measures: Sequence[str], most_rounds: int = 300) -> DataFrame:
    """Add ``group_no``: every row is in the group whose mean profile is nearest, but for 1 row in 1,000 at most.

    Measures are scaled to mean 0 and standard deviation 1; a constant one
    does not count. There are four groups, fewer only with fewer distinct profiles,
    numbered from 1 by the first measure's mean. Each round is one aggregation
    that brings one row per group to the session; an empty group starts anew at the row
    farthest from its centre. Rounds end when rows hardly move, or after ``most_rounds``.
    """
    scaled = [f"scaled_{m}" for m in measures]
    moments = profiles.agg(*[f(m).alias(f"{kind}_{m}") for m in measures for kind, f in (("mean", F.avg), ("spread", F.stddev_pop))])
    rows = materialize(with_scalars(profiles, moments).select("*", *[
        F.coalesce(F.try_divide(F.col(m) - F.col(f"mean_{m}"), F.col(f"spread_{m}")), F.lit(0.0)).alias(s)
        for m, s in zip(measures, scaled, strict=True)]).select(*profiles.columns, *scaled))

    wanted = rows.select(*scaled).distinct().limit(len(STARTS)).count()
    before = centres = [(start, *[0.0] * (len(measures) - 1)) for start in STARTS[:max(wanted, 1)]]
    settled = False
    for _ in range(most_rounds):
        found = {r.number: r for r in _round(rows, scaled, centres, before).collect()}
        empty = [k for k in range(len(centres)) if k not in found]
        if not found or settled and not empty and 1000 * sum(r.moved for r in found.values()) <= sum(r.n for r in found.values()):
            break
        before, settled = centres, not empty
        centres = [tuple(found[k][s] for s in scaled) if k in found else centres[k] for k in range(len(centres))]
        if empty:
            # Only then is the farthest row sought: it takes a sort of all rows.
            far = rows.agg(F.max(F.struct(_nearest(scaled, before)["distance"].alias("distance"), name, *scaled)).alias("row")).first().row
            centres[empty[0]] = tuple(far[s] for s in scaled)
    order = sorted(range(len(centres)), key=lambda k: centres[k])
    number = F.element_at(F.array(*[F.lit(order.index(k) + 1) for k in range(len(centres))]), _nearest(scaled, before)["number"] + 1)
    return rows.select(*profiles.columns, number.alias("group_no"))


def area_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group areas by their mean income, spending, completion, dropout and homicide rate over all years."""
    panel = yearly_panel(SourceTables(spark, source_dir)).withColumn("gdp", F.when(F.col("gdp") != 0, F.col("gdp")))
    profiles = panel.groupBy("country").agg(*[F.avg(m).alias(m) for m in PROFILE]).dropna(subset=list(PROFILE))
    return grouped(profiles, "country", PROFILE).select("country", "group_no", *PROFILE)

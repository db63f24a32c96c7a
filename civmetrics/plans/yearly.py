"""Studies over time: one row per area and year from every yearly source, and reports on it.

Names are matched lower-cased and without outer white space. Ordering windows
run within one area, whose rows are bounded by the years covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civmetrics.functions.columns import normalize_key, row_mean
from civmetrics.operators.materialize import store
from civmetrics.operators.ranking import value_counts, value_positions
from civmetrics.operators.reshape import deal_rows, melt_years, with_scalars
from civmetrics.operators.stats import pearson
from civmetrics.plans.star import (
    COMPLETION_PARTS, COUNT_UNIT, DROPOUT_PARTS, RATE_UNIT, conviction_rows, fact_gdp, with_star,
)
from civmetrics.sources.schemas import YEARS, year_column
from civmetrics.sources.tables import SourceTables
from civmetrics.sources.warehouse import Warehouse

MEASURES = ("completion_rate", "dropout_rate", "gdp", "gni", "number_convicted_for_intentional_homicide",
            "rate_per_100k_population")
SERIES = ("completion_rate", "dropout_rate", "gdp", "gni", "rate_per_100k_population")
OUTCOMES = ("completion_rate", "dropout_rate", "rate_per_100k_population")
TERMS = ("gdp", "gni", "year")
LONGEST_LAG = 10


def _cells(rows: DataFrame, **measures: Column) -> DataFrame:
    """One row (country, year, measure, value) for each non-NULL measure."""
    return rows.select("country", "year", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()
    ]))).where(F.col("value").isNotNull())


def _history(sources: SourceTables) -> DataFrame:
    """Completion and dropout of every row of the yearly school figures."""
    return sources.history.select(
        normalize_key("country_name").alias("country"), "year",
        row_mean(*COMPLETION_PARTS).alias("completion_rate"), row_mean(*DROPOUT_PARTS).alias("dropout_rate"))


def _spending(sources: SourceTables) -> DataFrame:
    return fact_gdp(sources.spending.withColumn("country_name", normalize_key("country_name"))).select(
        "country", "year", "gdp")


def yearly_panel(sources: SourceTables, together: bool = False) -> DataFrame:
    """One row per area and year with any figure; each measure is the mean of its distinct values.

    ``together`` first brings all figures of an area and year into one task, which
    saves a shuffle. The rows then come in another order, so reports that sum
    over them leave it out: their last digits would change.
    """
    income = melt_years(sources.income.withColumn("country", normalize_key("country_name")), ["country"],
                        {y: year_column(y) for y in YEARS}, "gni", "double")
    homicide = sources.homicide.withColumn("country", normalize_key("country"))
    cells = (_cells(_history(sources), completion_rate=F.col("completion_rate"), dropout_rate=F.col("dropout_rate"))
             .unionByName(_cells(_spending(sources), gdp=F.col("gdp")))
             .unionByName(_cells(income, gni=F.col("gni")))
             .unionByName(_cells(conviction_rows(homicide, COUNT_UNIT),
                                 number_convicted_for_intentional_homicide=F.col("value")))
             .unionByName(_cells(conviction_rows(homicide, RATE_UNIT), rate_per_100k_population=F.col("value"))))
    if together:
        cells = deal_rows(cells, "country", "year")
    return cells.distinct().groupBy("country", "year").agg(*[
        F.avg(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in MEASURES])


def build_yearly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the panel of all yearly figures, one row per area and year."""
    warehouse = Warehouse(spark)
    warehouse.replace("yearly_panel", yearly_panel(SourceTables(spark, source_dir)))
    return warehouse.table("yearly_panel")


def filled_series(panel: DataFrame) -> DataFrame:
    """Every year between the first and last reported one of each area and measure.

    Years without a figure lie on the straight line between their reported
    neighbours. Spending of 0 counts as not reported.
    """
    cells = _cells(deal_rows(panel, "country"), **{m: F.col(m) for m in SERIES}).where("measure != 'gdp' or value != 0")
    following = Window.partitionBy("country", "measure").orderBy("year")
    spans = cells.withColumn("to_year", F.lead("year").over(following)).withColumn("to_value", F.lead("value").over(following))
    last = F.coalesce(F.col("to_year") - 1, F.col("year"))
    years = spans.withColumn("at", F.explode(F.sequence("year", last)))
    filled = F.col("at") > F.col("year")
    share = (F.col("to_value") - F.col("value")) * (F.col("at") - F.col("year")) / (F.col("to_year") - F.col("year"))
    return years.select("country", "measure", F.col("at").alias("year"),
                        F.when(filled, F.col("value") + share).otherwise(F.col("value")).alias("value"),
                        filled.alias("filled"))


def fill_yearly_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return each area's yearly series with the gaps inside it filled and marked."""
    warehouse = Warehouse(spark)
    warehouse.replace("yearly_series", filled_series(yearly_panel(SourceTables(spark, source_dir), together=True)))
    return warehouse.table("yearly_series")


def completion_by_spending_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean completion and dropout per decile of yearly education spending over the whole panel.

    Edges are exact: the value at rank ceil(d * N / 10). Equal values share the
    lowest decile whose upper edge reaches them. Spending of 0 counts as not reported.
    The values are read from their text once and stored, as edges and deciles both need them.
    """
    sources = SourceTables(spark, source_dir)
    spending = store(_spending(sources).where(F.col("gdp") != 0))
    positions = value_positions(value_counts(spending, [], "gdp"), [], "gdp")
    rank = lambda d: F.greatest(F.lit(1), F.ceil(d * F.col("n") / F.lit(10)))
    held = F.filter(F.sequence(F.lit(0), F.lit(10)),
                    lambda d: (rank(d) > F.col("start")) & (rank(d) <= F.col("start") + F.col("c")))
    edges = positions.select(F.explode(held).alias("d"), "gdp").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("d", "gdp"))), lambda e: e["gdp"]).alias("edges"))

    schools = _history(sources).groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("pairs"), *[f(m).alias(f"{m}_{name}") for m in ("completion_rate", "dropout_rate")
                                            for name, f in (("sum", F.sum), ("n", F.count))])
    below = F.size(F.filter(F.slice("edges", 2, 9), lambda e: e < F.col("gdp")))
    placed = with_scalars(spending, edges).select("country", "year", (below + 1).alias("decile"))
    total = lambda c: F.sum(c).alias(c)
    found = placed.join(schools, ["country", "year"], "left").groupBy("decile").agg(
        F.count(F.lit(1)).alias("spending_values"), total("pairs"), total("completion_rate_sum"),
        total("completion_rate_n"), total("dropout_rate_sum"), total("dropout_rate_n"))
    deciles = edges.where(F.size("edges") > 0).select("edges", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("decile"))
    return deciles.join(found, "decile", "left").select(
        "decile", F.get("edges", F.col("decile") - 1).alias("lower_edge"), F.get("edges", "decile").alias("upper_edge"),
        F.coalesce("spending_values", F.lit(0)).cast("long").alias("spending_values"),
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.try_divide("completion_rate_sum", "completion_rate_n").alias("mean_completion_rate"),
        F.try_divide("dropout_rate_sum", "dropout_rate_n").alias("mean_dropout_rate"))


def spending_lag_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of spending with each outcome 0 to 10 years later, with its p-value."""
    panel = yearly_panel(SourceTables(spark, source_dir))
    area = Window.partitionBy("country").orderBy("year")
    later = {f"{m}_{lag}": F.max(m).over(area.rangeBetween(lag, lag)) for m in OUTCOMES for lag in range(LONGEST_LAG + 1)}
    rows = panel.select("gdp", *[value.alias(name) for name, value in later.items()]).where(F.col("gdp") != 0)
    return pearson(rows, [("gdp", name, None) for name in later]).select(
        F.regexp_replace("y", "_[0-9]+$", "").alias("outcome"),
        F.substring_index("y", "_", -1).cast("int").alias("lag"), "n", "r", "p")


def _within_area_fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Coefficients and standard errors from the sums of products within areas; one input row per outcome."""
    for batch in batches:
        out = []
        for row in batch.to_dict("records"):
            both = np.array([[row[f"{min(a, b)}_{max(a, b)}"] for b in (*TERMS, "value")] for a in (*TERMS, "value")], float)
            scale = np.sqrt(np.diag(both)[:3])
            coefficient = error = np.full(3, np.nan)
            if np.isfinite(both).all() and (scale > 0).all():
                inner = both[:3, :3] / np.outer(scale, scale)
                if np.linalg.matrix_rank(inner, tol=1e-10, hermitian=True) == 3:
                    inverse = np.linalg.inv(inner) / np.outer(scale, scale)
                    coefficient = inverse @ both[:3, 3]
                    free = row["n_rows"] - row["n_areas"] - 3
                    if free > 0:
                        rest = max(0.0, both[3, 3] - coefficient @ both[:3, 3])
                        error = np.sqrt(rest / free * np.diag(inverse))
            out += [(row["outcome"], term, None if np.isnan(c) else c, None if np.isnan(e) else e,
                     row["n_rows"], row["n_areas"]) for term, c, e in zip(TERMS, coefficient, error)]
        yield pd.DataFrame(out, columns=["outcome", "term", "coefficient", "std_error", "n_rows", "n_areas"])


def panel_fixed_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of each outcome on spending, income and year with an intercept per area.

    Sums of products around each area's means are aggregated by Spark; only
    one row per outcome reaches the solver. Coefficients that the data do not
    determine are NULL.
    """
    panel = yearly_panel(SourceTables(spark, source_dir)).where("gdp != 0 and gni is not null")
    rows = panel.select("country", "gdp", "gni", F.col("year").cast("double").alias("year"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("outcome"), F.col(m).alias("value")) for m in OUTCOMES]))).where(F.col("value").isNotNull())
    names = sorted((*TERMS, "value"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    areas = rows.groupBy("outcome", "country").agg(
        F.count(F.lit(1)).alias("n"), *[F.regr_sxy(a, b).alias(f"{a}_{b}") for a, b in pairs])
    sums = areas.groupBy("outcome").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_areas"), *[F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in pairs])
    outcomes = spark.createDataFrame([(m,) for m in OUTCOMES], "outcome string")
    return outcomes.join(sums, "outcome", "left").fillna(0, ["n_rows", "n_areas"]).mapInPandas(
        _within_area_fit, "outcome string, term string, coefficient double, std_error double, n_rows long, n_areas long")


# ----------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of the exact tables and reports.

PANEL_CTES_SQL = r"""school_years AS (
  SELECT lower(regexp_replace(country_name, '^\s+|\s+$', '', 'g')) AS country, year,
         (CAST(completion_rate_upper_secondary_male AS DOUBLE) + completion_rate_upper_secondary_female) / 2 AS completion_rate,
         (CAST(oosr_upper_secondary_age_male AS DOUBLE) + oosr_upper_secondary_age_female) / 2 AS dropout_rate
  FROM education_history),
named AS (
  SELECT country, year, 'gdp' AS measure, gdp AS value FROM fact_gdp
  UNION ALL SELECT country, year, 'gni', gni FROM income_status_panel
  UNION ALL SELECT country, year, 'convicted', value FROM conviction_counts
  UNION ALL SELECT country, year, 'rate', value FROM conviction_rates),
cells AS (
  SELECT country, year, 'completion' AS measure, completion_rate AS value FROM school_years
  UNION SELECT country, year, 'dropout', dropout_rate FROM school_years
  UNION SELECT lower(regexp_replace(country, '^\s+|\s+$', '', 'g')), year, measure, value FROM named),
yearly_panel AS (
  SELECT country, year, avg(value) FILTER (measure = 'completion') AS completion_rate,
         avg(value) FILTER (measure = 'dropout') AS dropout_rate, avg(value) FILTER (measure = 'gdp') AS gdp,
         avg(value) FILTER (measure = 'gni') AS gni,
         avg(value) FILTER (measure = 'convicted') AS number_convicted_for_intentional_homicide,
         avg(value) FILTER (measure = 'rate') AS rate_per_100k_population
  FROM cells WHERE value IS NOT NULL GROUP BY country, year)"""

YEARLY_PANEL_SQL = with_star("SELECT * FROM yearly_panel", PANEL_CTES_SQL)

YEARLY_SERIES_SQL = with_star("""
SELECT country, measure, CAST(spot AS INTEGER) AS year,
       CASE WHEN spot = year THEN value ELSE value + (to_value - value) * (spot - year) / (to_year - year) END AS value,
       spot > year AS filled
FROM (SELECT *, unnest(range(year, coalesce(to_year, year + 1))) AS spot
      FROM (SELECT country, measure, year, value, lead(year) OVER series AS to_year, lead(value) OVER series AS to_value
            FROM (SELECT * FROM yearly_panel UNPIVOT (value FOR measure IN
                    (completion_rate, dropout_rate, gdp, gni, rate_per_100k_population)))
            WHERE measure <> 'gdp' OR value <> 0
            WINDOW series AS (PARTITION BY country, measure ORDER BY year)))""", PANEL_CTES_SQL)

COMPLETION_BY_SPENDING_DECILE_SQL = with_star(r"""
SELECT CAST(e.decile AS INTEGER) AS decile, any_value(e.lower_edge) AS lower_edge, any_value(e.upper_edge) AS upper_edge,
       count(DISTINCT p.i) AS spending_values, count(s.country) AS pairs,
       avg(s.completion_rate) AS mean_completion_rate, avg(s.dropout_rate) AS mean_dropout_rate
FROM edges e LEFT JOIN placed p ON e.decile = p.decile LEFT JOIN school_years s ON p.country = s.country AND p.year = s.year
GROUP BY e.decile""", PANEL_CTES_SQL + r""",
spent AS (
  SELECT lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country, year, gdp,
         row_number() OVER (ORDER BY gdp) AS i, count(*) OVER () AS n
  FROM fact_gdp WHERE gdp <> 0),
uppers AS (
  SELECT d.decile, max(gdp) FILTER (i = (d.decile * n + 9) // 10) AS upper_edge, min(gdp) AS lowest
  FROM spent, range(1, 11) d(decile) GROUP BY d.decile),
edges AS (
  SELECT decile, coalesce(lag(upper_edge) OVER (ORDER BY decile), lowest) AS lower_edge, upper_edge FROM uppers),
placed AS (
  SELECT s.i, s.country, s.year, min(e.decile) AS decile FROM spent s JOIN edges e ON e.upper_edge >= s.gdp
  GROUP BY s.i, s.country, s.year)""")

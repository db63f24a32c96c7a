"""Why a figure is missing from the mart, so that its source can be mended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.functions.columns import normalize_key, parse_decimal_text
from civmetrics.plans.star import COUNT_UNIT, RATE_UNIT, SNAPSHOT_YEAR, conviction_rows, fact_homicide, with_star
from civmetrics.sources.schemas import year_column
from civmetrics.sources.tables import SourceTables

CONVICTED = "number_convicted_for_intentional_homicide"
RATE = "rate_per_100k_population"


def _evidence(sources: SourceTables, year: int) -> DataFrame:
    """What each source says in ``year``: one row per name as written and figure.

    ``joined``: the figure reaches the mart; ``known``: a readable value is
    there; ``text``: anything is there. Homicide rows are reduced to one row
    per name before they meet anything else.
    """
    cell = F.col(year_column(year))
    said = lambda figure, joined, known, text: F.struct(
        F.lit(figure).alias("figure"), joined.alias("joined"), known.alias("known"), text.alias("text"))
    readable = parse_decimal_text(cell).isNotNull()
    spending = sources.spending.select(F.col("country_name").alias("country"),
                                       F.array(said("gdp", readable, readable, cell.isNotNull())).alias("said"))
    income = sources.income.select(F.col("country_name").alias("country"),
                                   F.array(said("gni", *[cell.isNotNull()] * 3)).alias("said"))

    homicide = sources.homicide
    of_year = homicide.where(F.col("year") == year)
    no = F.lit(False)
    rows = (homicide.select("country", no.alias("counted"), no.alias("rated"), no.alias("paired"))
            .unionByName(conviction_rows(of_year, COUNT_UNIT).select(
                "country", F.col("value").isNotNull().alias("counted"), no.alias("rated"), no.alias("paired")))
            .unionByName(conviction_rows(of_year, RATE_UNIT).select(
                "country", no.alias("counted"), F.col("value").isNotNull().alias("rated"), no.alias("paired")))
            .unionByName(fact_homicide(of_year).select(
                "country", no.alias("counted"), no.alias("rated"), F.col(RATE).isNotNull().alias("paired"))))
    convicted = rows.groupBy("country").agg(*[F.max(c).alias(c) for c in ("counted", "rated", "paired")]).select(
        "country", F.array(said(CONVICTED, *[F.col("counted")] * 3),
                           said(RATE, F.col("paired"), F.col("rated"), F.col("rated"))).alias("said"))
    return spending.unionByName(income).unionByName(convicted).select("country", F.inline("said")).groupBy(
        "country", "figure").agg(*[F.max(c).alias(c) for c in ("joined", "known", "text")])


def gap_reasons(sources: SourceTables, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """One row per area name and figure that the mart of ``year`` lacks, with the first reason that holds.

    ``unpaired``: a rate without a matching count; ``other spelling``: a value
    under a name that differs in case or outer white space; ``unreadable``:
    text that is no number; ``not reported``: the source knows the name;
    ``unknown name``: it does not.
    """
    said = _evidence(sources, year)
    alike = said.groupBy(normalize_key("country").alias("alike"), "figure").agg(
        F.max("known").alias("known_alike"), F.max("text").alias("text_alike"))
    names = sources.education.select(F.col("countries_and_areas").alias("country")).distinct()
    figures = F.array(*[F.lit(figure) for figure in ("gdp", "gni", CONVICTED, RATE)])
    wanted = names.select("country", normalize_key("country").alias("alike"), F.explode(figures).alias("figure"))
    found = wanted.join(said, ["country", "figure"], "left").join(alike, ["alike", "figure"], "left")
    reason = (F.when(F.col("known"), "unpaired").when(F.col("known_alike"), "other spelling")
              .when(F.col("text_alike"), "unreadable").when(F.col("known_alike").isNotNull(), "not reported")
              .otherwise("unknown name"))
    return found.where(~F.coalesce("joined", F.lit(False))).select("country", "figure", reason.alias("reason"))


def explain_datamart_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Say for every area why a figure of the 2021 mart, or its income, is missing."""
    return gap_reasons(SourceTables(spark, source_dir))


EXPLAIN_DATAMART_GAPS_SQL = with_star(r"""
SELECT country, figure,
       CASE WHEN figure = 'rate_per_100k_population' AND (country, figure) IN (SELECT (country, figure) FROM known)
              THEN 'unpaired'
            WHEN (alike, figure) IN (SELECT (alike, figure) FROM known) THEN 'other spelling'
            WHEN (alike, figure) IN (SELECT (alike, figure) FROM written) THEN 'unreadable'
            WHEN (alike, figure) IN (SELECT (alike, figure) FROM listed) THEN 'not reported'
            ELSE 'unknown name' END AS reason
FROM (SELECT *, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS alike FROM missing)""", r"""
missing AS (
  SELECT country, 'gdp' AS figure FROM datamart GROUP BY country HAVING count(gdp) = 0
  UNION ALL SELECT country, 'number_convicted_for_intentional_homicide' FROM datamart
    GROUP BY country HAVING count(number_convicted_for_intentional_homicide) = 0
  UNION ALL SELECT country, 'rate_per_100k_population' FROM datamart
    GROUP BY country HAVING count(rate_per_100k_population) = 0
  UNION ALL SELECT DISTINCT country, 'gni' FROM datamart
    WHERE country NOT IN (SELECT country FROM income_status_panel WHERE year = 2021 AND gni IS NOT NULL)),
known AS (
  SELECT *, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS alike FROM (
    SELECT country, 'gdp' AS figure FROM fact_gdp WHERE year = 2021 AND gdp IS NOT NULL
    UNION SELECT country, 'gni' FROM income_status_panel WHERE year = 2021 AND gni IS NOT NULL
    UNION SELECT country, 'number_convicted_for_intentional_homicide' FROM conviction_counts
      WHERE year = 2021 AND value IS NOT NULL
    UNION SELECT country, 'rate_per_100k_population' FROM conviction_rates WHERE year = 2021 AND value IS NOT NULL)),
written AS (
  SELECT DISTINCT lower(regexp_replace(country_name, '^\s+|\s+$', '', 'g')) AS alike, 'gdp' AS figure
  FROM education_spending WHERE y2021 IS NOT NULL),
listed AS (
  SELECT DISTINCT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS alike, figure FROM (
    SELECT country_name AS name, 'gdp' AS figure FROM education_spending
    UNION SELECT country_name, 'gni' FROM income_per_head
    UNION SELECT country, unnest(['number_convicted_for_intentional_homicide', 'rate_per_100k_population'])
      FROM homicide_records))""")

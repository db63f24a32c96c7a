"""Star schema of the study: one country dimension and three yearly facts.

Builders take DataFrames and return DataFrames; nothing runs until a sink or
a report asks for rows. Names are joined exactly as written (case and outer
spaces matter) and every join keeps bag semantics, as the warehouse definition
of the study requires.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.functions.columns import composite_key, income_status, parse_decimal_text, row_mean, whole_number
from civmetrics.operators.reshape import filter_equals, melt_years, pair_measures
from civmetrics.sources.schemas import YEARS, year_column

SNAPSHOT_YEAR = 2021

# Rows of the homicide file that make up the conviction fact.
CONVICTED_INDICATOR = "Persons convicted for intentional homicide"
TOTAL = "Total"
COUNT_UNIT = "Counts"
RATE_UNIT = "Rate per 100,000 population"

# Education columns averaged over both sexes.
COMPLETION_PARTS = ("completion_rate_upper_secondary_male", "completion_rate_upper_secondary_female")
DROPOUT_PARTS = ("oosr_upper_secondary_age_male", "oosr_upper_secondary_age_female")

HOMICIDE_KEYS = ("country", "region", "subregion", "year")


def conviction_rows(homicide: DataFrame, unit: str) -> DataFrame:
    """Total-by-total conviction rows of one unit of measurement."""
    return filter_equals(homicide, {
        "indicator": CONVICTED_INDICATOR,
        "category": TOTAL,
        "sex": TOTAL,
        "unit_of_measurement": unit,
    })


def income_status_panel(income: DataFrame, overrides: DataFrame,
                        years: Iterable[int] = YEARS) -> DataFrame:
    """One row per income row and year with the year's income status.

    The override list is matched once per income row, before the melt, so the
    join touches rows and not rows x years.
    """
    flags = overrides.select(F.col("country").alias("country_name")).distinct().withColumn("_override", F.lit(True))
    flagged = income.join(flags, "country_name", "left")
    long = melt_years(
        flagged, ["country_name", "country_code", "_override"],
        {y: year_column(y) for y in years}, "gni", "double",
    )
    return long.select(
        F.col("country_name").alias("country"),
        "country_code",
        "year",
        "gni",
        income_status(F.col("gni"), F.coalesce(F.col("_override"), F.lit(False))).alias("country_status"),
    )


def dim_country(education: DataFrame, homicide: DataFrame, income: DataFrame,
                overrides: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Country dimension: coordinates, homicide region and the year's income code and status.

    Whole-row duplicates are removed at the end; the region lookup is made
    distinct first (same result, far fewer rows through the join).
    """
    base = education.select(F.col("countries_and_areas").alias("country"), "latitude", "longitude")
    regions = conviction_rows(homicide, COUNT_UNIT).select("country", "region", "subregion").distinct()
    status = income_status_panel(income, overrides, [year]).select("country", "country_code", "country_status")
    return (
        base.join(regions, "country", "left")
        .join(status, "country", "left")
        .select("country", "latitude", "longitude", "region", "subregion", "country_code", "country_status")
        .distinct()
    )


def fact_education(education: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Completion, dropout and unemployment per education row, stamped with ``year``."""
    country = F.col("countries_and_areas")
    return education.select(
        country.alias("country"),
        row_mean(*COMPLETION_PARTS).alias("completion_rate"),
        row_mean(*DROPOUT_PARTS).alias("dropout_rate"),
        F.col("unemployment_rate").cast("double").alias("unemployment_rate"),
        composite_key(country, F.lit(str(year))).alias("country_year"),
    )


def fact_gdp(spending: DataFrame, years: Iterable[int] = YEARS, keep: Sequence[str] = ()) -> DataFrame:
    """Education spending melted to one row per name and year, decimal commas repaired; columns in ``keep`` stay."""
    long = melt_years(
        spending, ["country_name", *keep], {y: year_column(y) for y in years}, "raw", "string",
    )
    return long.select(
        F.col("country_name").alias("country"),
        "year",
        parse_decimal_text(F.col("raw")).alias("gdp"),
        composite_key(F.col("country_name"), F.col("year")).alias("country_year"),
        *keep,
    )


def fact_homicide(homicide: DataFrame) -> DataFrame:
    """Yearly total conviction counts beside their rates per 100,000 (bag semantics)."""
    paired = pair_measures(
        conviction_rows(homicide, COUNT_UNIT),
        conviction_rows(homicide, RATE_UNIT),
        HOMICIDE_KEYS, "value", "_count", "_rate",
    )
    return paired.select(
        "country",
        "year",
        whole_number(F.col("_count")).alias("number_convicted_for_intentional_homicide"),
        F.col("_rate").alias("rate_per_100k_population"),
        composite_key(F.col("country"), F.col("year")).alias("country_year"),
    )


def datamart(fact_edu: DataFrame, dim: DataFrame, gdp: DataFrame, homicide: DataFrame,
             year: int = SNAPSHOT_YEAR) -> DataFrame:
    """One wide row per education row for ``year`` (bag semantics on every join).

    The yearly facts are cut to ``year`` before joining; give ``gdp`` already
    melted for that year only so the unpivot does not expand other years.
    """
    base = fact_edu.drop("country_year").withColumn("year", F.lit(year).cast("int"))
    gdp_y = gdp.where(F.col("year") == year).select("country", "year", "gdp")
    hom_y = homicide.where(F.col("year") == year).select(
        "country", "year", "number_convicted_for_intentional_homicide", "rate_per_100k_population")
    joined = (
        base.join(dim, "country", "left")
        .join(gdp_y, ["country", "year"], "left")
        .join(hom_y, ["country", "year"], "left")
    )
    return joined.select(
        "country", "completion_rate", "dropout_rate", "unemployment_rate", "year",
        "latitude", "longitude", "region", "subregion", "country_code", "country_status",
        "gdp", "number_convicted_for_intentional_homicide", "rate_per_100k_population",
    )


# ----------------------------------------------------------------------------
# SQL statements (DuckDB dialect) stating what each star table holds. The raw
# inputs are views named after the input tables. Used by the tests to check
# the Spark builders; ``STAR_CTES_SQL`` is shared by the reports' SQL.

STAR_CTES_SQL = r"""
income_status_panel AS (
  SELECT u.country_name AS country, u.country_code, CAST(substr(u.yname, 2) AS INTEGER) AS year,
         CAST(u.gni AS DOUBLE) AS gni,
         CASE WHEN o.country IS NOT NULL THEN 'Conflict Zone'
              WHEN u.gni > 13846 THEN 'High Income'
              WHEN u.gni > 1136 AND u.gni < 13845 THEN 'Middle Income'
              ELSE 'Low Income' END AS country_status
  FROM (SELECT * FROM income_per_head UNPIVOT INCLUDE NULLS (gni FOR yname IN (COLUMNS('^y[0-9]{4}$')))) u
  LEFT JOIN (SELECT DISTINCT country FROM status_overrides) o ON u.country_name = o.country
),
conviction_counts AS (
  SELECT * FROM homicide_records
  WHERE indicator = 'Persons convicted for intentional homicide' AND category = 'Total' AND sex = 'Total'
    AND unit_of_measurement = 'Counts'
),
conviction_rates AS (
  SELECT * FROM homicide_records
  WHERE indicator = 'Persons convicted for intentional homicide' AND category = 'Total' AND sex = 'Total'
    AND unit_of_measurement = 'Rate per 100,000 population'
),
dim_country AS (
  SELECT DISTINCT e.countries_and_areas AS country, e.latitude, e.longitude, h.region, h.subregion,
         p.country_code, p.country_status
  FROM education_indicators e
  LEFT JOIN (SELECT DISTINCT country, region, subregion FROM conviction_counts) h
    ON e.countries_and_areas = h.country
  LEFT JOIN (SELECT country, country_code, country_status FROM income_status_panel WHERE year = 2021) p
    ON e.countries_and_areas = p.country
),
fact_education AS (
  SELECT countries_and_areas AS country,
         (CAST(completion_rate_upper_secondary_male AS DOUBLE) + completion_rate_upper_secondary_female) / 2
           AS completion_rate,
         (CAST(oosr_upper_secondary_age_male AS DOUBLE) + oosr_upper_secondary_age_female) / 2 AS dropout_rate,
         CAST(unemployment_rate AS DOUBLE) AS unemployment_rate,
         countries_and_areas || '_2021' AS country_year
  FROM education_indicators
),
fact_gdp AS (
  SELECT country, year,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS gdp,
         country || '_' || CAST(year AS VARCHAR) AS country_year
  FROM (
    SELECT country_name AS country, CAST(substr(yname, 2) AS INTEGER) AS year,
           regexp_replace(replace(raw, ',', '.'), '^\s+|\s+$', '', 'g') AS t
    FROM (SELECT * FROM education_spending UNPIVOT INCLUDE NULLS (raw FOR yname IN (COLUMNS('^y[0-9]{4}$'))))
  )
),
fact_homicide AS (
  SELECT c.country, c.year, CAST(round(c.value) AS BIGINT) AS number_convicted_for_intentional_homicide,
         r.value AS rate_per_100k_population, c.country || '_' || CAST(c.year AS VARCHAR) AS country_year
  FROM conviction_counts c
  LEFT JOIN conviction_rates r
    ON c.country = r.country AND c.region = r.region AND c.subregion = r.subregion AND c.year = r.year
),
datamart AS (
  SELECT e.country, e.completion_rate, e.dropout_rate, e.unemployment_rate, CAST(2021 AS INTEGER) AS year,
         d.latitude, d.longitude, d.region, d.subregion, d.country_code, d.country_status, g.gdp,
         h.number_convicted_for_intentional_homicide, h.rate_per_100k_population
  FROM fact_education e
  LEFT JOIN dim_country d ON e.country = d.country
  LEFT JOIN (SELECT country, gdp FROM fact_gdp WHERE year = 2021) g ON e.country = g.country
  LEFT JOIN (SELECT country, number_convicted_for_intentional_homicide, rate_per_100k_population
             FROM fact_homicide WHERE year = 2021) h ON e.country = h.country
)
"""


def with_star(select_sql: str, extra_ctes: str = "") -> str:
    """Prefix a query with the star-table CTEs (and optional further CTEs)."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {STAR_CTES_SQL}{more}\n{select_sql}"


INCOME_STATUS_PANEL_SQL = with_star("SELECT * FROM income_status_panel")
DIM_COUNTRY_SQL = with_star("SELECT * FROM dim_country")
FACT_EDUCATION_SQL = with_star("SELECT * FROM fact_education")
FACT_GDP_SQL = with_star("SELECT * FROM fact_gdp")
FACT_HOMICIDE_SQL = with_star("SELECT * FROM fact_homicide")
DATAMART_SQL = with_star("SELECT * FROM datamart")

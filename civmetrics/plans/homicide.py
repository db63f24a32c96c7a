"""Reports over the long homicide statistics file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.plans.star import CONVICTED_INDICATOR, COUNT_UNIT, RATE_UNIT, TOTAL
from civmetrics.sources.tables import SourceTables

#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
BREAKDOWN = ("indicator", "dimension", "category", "unit_of_measurement")


def homicide_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly total convictions, reporting areas and mean rate per region and subregion."""
    hom = SourceTables(spark, source_dir).homicide.where(
        (F.col("indicator") == CONVICTED_INDICATOR) & (F.col("category") == TOTAL) & (F.col("sex") == TOTAL)
        & F.col("value").isNotNull())
    is_count = F.col("unit_of_measurement") == COUNT_UNIT
    is_rate = F.col("unit_of_measurement") == RATE_UNIT
    return hom.groupBy("region", "subregion", "year").agg(
        F.count_distinct(F.when(is_count, F.col("country"))).cast("long").alias("reporting_areas"),
        F.sum(F.when(is_count, F.col("value"))).alias("convicted"),
        F.avg(F.when(is_rate, F.col("value"))).alias("mean_rate"),
    )


def homicide_breakdown_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, areas, year span, missing values and busiest area per indicator breakdown.

    Rows are counted per (breakdown, area) first (partial aggregation, so the
    largest area never sits in one task); the busiest area is the smallest
    name among the areas holding the maximum count.
    """
    hom = SourceTables(spark, source_dir).homicide
    per_area = hom.groupBy(*BREAKDOWN, "country").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("year").alias("_first"), F.max("year").alias("_last"),
        F.count_if(F.col("value").isNull()).alias("_nulls"))
    busiest = F.min(F.struct((-F.col("_rows")).alias("less"), F.col("country").alias("area")))
    return per_area.groupBy(*BREAKDOWN).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count("country").cast("long").alias("areas"),
        F.min("_first").cast("int").alias("first_year"),
        F.max("_last").cast("int").alias("last_year"),
        F.sum("_nulls").cast("long").alias("null_values"),
        busiest["area"].alias("top_area"),
        (-busiest["less"]).cast("long").alias("top_area_rows"),
    )


def approx_reporting_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and indicator: exact rows and a sketch estimate of distinct reporting areas."""
    hom = SourceTables(spark, source_dir).homicide.where(F.col("value").isNotNull())
    return hom.groupBy("year", "indicator").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct("country", DISTINCT_RSD).cast("long").alias("areas"),
    )


# ----------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of the exact homicide reports.

HOMICIDE_BY_REGION_YEAR_SQL = f"""
SELECT region, subregion, year,
       CAST(count(DISTINCT CASE WHEN unit_of_measurement = '{COUNT_UNIT}' THEN country END) AS BIGINT) AS reporting_areas,
       sum(CASE WHEN unit_of_measurement = '{COUNT_UNIT}' THEN value END) AS convicted,
       avg(CASE WHEN unit_of_measurement = '{RATE_UNIT}' THEN value END) AS mean_rate
FROM homicide_records
WHERE indicator = '{CONVICTED_INDICATOR}' AND category = '{TOTAL}' AND sex = '{TOTAL}' AND value IS NOT NULL
GROUP BY region, subregion, year"""

HOMICIDE_BREAKDOWN_PROFILE_SQL = """
WITH per_area AS (
  SELECT indicator, dimension, category, unit_of_measurement, country, count(*) AS n
  FROM homicide_records GROUP BY ALL),
top AS (
  SELECT indicator, dimension, category, unit_of_measurement,
         arg_min(country, (-n, country)) AS top_area, max(n) AS top_area_rows
  FROM per_area GROUP BY ALL)
SELECT h.indicator, h.dimension, h.category, h.unit_of_measurement, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT h.country) AS BIGINT) AS areas, min(h.year) AS first_year, max(h.year) AS last_year,
       CAST(count(*) - count(h.value) AS BIGINT) AS null_values, t.top_area, CAST(t.top_area_rows AS BIGINT) AS top_area_rows
FROM homicide_records h
JOIN top t ON h.indicator IS NOT DISTINCT FROM t.indicator AND h.dimension IS NOT DISTINCT FROM t.dimension
  AND h.category IS NOT DISTINCT FROM t.category AND h.unit_of_measurement IS NOT DISTINCT FROM t.unit_of_measurement
GROUP BY h.indicator, h.dimension, h.category, h.unit_of_measurement, t.top_area, t.top_area_rows"""


def homicide_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area, the least-squares yearly slope of its total conviction rate.

    Uses the Total/Total conviction rate rows with a value; every row counts
    (repeats and revisions included). slope is NULL with fewer than two
    distinct years. One grouped aggregation: no per-area ordering is needed.
    """
    hom = SourceTables(spark, source_dir).homicide.where(
        (F.col("indicator") == CONVICTED_INDICATOR) & (F.col("category") == TOTAL) & (F.col("sex") == TOTAL)
        & (F.col("unit_of_measurement") == RATE_UNIT) & F.col("value").isNotNull())
    year = F.col("year").cast("double")
    agg = hom.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("year").cast("long").alias("n_years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.regr_slope("value", year).alias("_slope"), F.regr_sxx("value", year).alias("_sxx"),
        F.avg("value").alias("mean_rate"),
    )
    return agg.select("country", "n_rows", "n_years", "first_year", "last_year", "mean_rate",
                      F.when((F.col("n_years") >= 2) & (F.col("_sxx") > 0), F.col("_slope")).alias("slope_per_year"))


HOMICIDE_RATE_TREND_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT year) AS BIGINT) AS n_years,
       min(year) AS first_year, max(year) AS last_year, avg(value) AS mean_rate,
       CASE WHEN count(DISTINCT year) >= 2 AND regr_sxx(value, CAST(year AS DOUBLE)) > 0
            THEN regr_slope(value, CAST(year AS DOUBLE)) END AS slope_per_year
FROM homicide_records
WHERE indicator = '{CONVICTED_INDICATOR}' AND category = '{TOTAL}' AND sex = '{TOTAL}'
  AND unit_of_measurement = '{RATE_UNIT}' AND value IS NOT NULL
GROUP BY country"""

"""The 2021 analysis frame and its cohorts.

The frame joins the star tables on a cleaned name key (lower-cased, outer
white space removed), so case and padding variants of a name meet; repeated
matches multiply rows. Spending is rounded to two decimals (halves to even)
and gaps are filled either with zeros or from the nearest rows. Labels
missing after the joins become ``unknown`` (``none`` for the code). The
cohorts used by the reports drop rows whose spending or completion is
recorded as 0 (the sources' "not reported"), letting missing values pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.functions.columns import normalize_key, round_half_even
from civmetrics.operators.impute import fill_constants, fill_zero, knn_impute
from civmetrics.plans.star import with_star

#: The six measures that drive the nearest-row fill.
KNN_MEASURES = (
    "gdp", "completion_rate", "dropout_rate", "unemployment_rate",
    "number_convicted_for_intentional_homicide", "rate_per_100k_population",
)
LABEL_FILLS = {"region": "unknown", "subregion": "unknown", "country_status": "unknown", "country_code": "none"}
ZERO_FILLED = ("gdp", "number_convicted_for_intentional_homicide", "rate_per_100k_population")

FRAME_COLUMNS = (
    "country", "completion_rate", "dropout_rate", "unemployment_rate", "latitude", "longitude",
    "region", "subregion", "country_code", "country_status", "year", "gdp",
    "number_convicted_for_intentional_homicide", "rate_per_100k_population",
)


def merged_snapshot(study) -> DataFrame:
    """Education rows with dimension, spending and homicide joined on the cleaned key."""
    year = study.year
    edu = study.fact_education().select(
        normalize_key("country").alias("k"), "completion_rate", "dropout_rate", "unemployment_rate")
    dim = study.dim_country().select(
        normalize_key("country").alias("k"), "latitude", "longitude", "region", "subregion",
        "country_code", "country_status")
    gdp = study.fact_gdp([year]).where(F.col("year") == year).select(
        normalize_key("country").alias("k"), F.col("year").alias("_gdp_year"), "gdp")
    hom = study.snapshot_homicide().select(
        normalize_key("country").alias("k"),
        F.col("number_convicted_for_intentional_homicide").cast("double").alias(
            "number_convicted_for_intentional_homicide"),
        "rate_per_100k_population")
    joined = edu.join(dim, "k", "left").join(gdp, "k", "left").join(hom, "k", "left")
    return joined.select(
        F.col("k").alias("country"), "completion_rate", "dropout_rate", "unemployment_rate",
        "latitude", "longitude", "region", "subregion", "country_code", "country_status",
        F.coalesce(F.col("_gdp_year"), F.lit(year)).cast("int").alias("year"),
        round_half_even("gdp", 2).alias("gdp"),
        "number_convicted_for_intentional_homicide", "rate_per_100k_population",
    )


def build_analysis_frame(study, impute: str = "knn", k: int = 5) -> DataFrame:
    frame = merged_snapshot(study)
    if impute == "zero":
        frame = fill_zero(frame, ZERO_FILLED)
    elif impute == "knn":
        frame = knn_impute(frame, KNN_MEASURES, k=k, tiebreak="country")
    else:
        raise ValueError(f"unknown imputation {impute!r}")
    return fill_constants(frame, LABEL_FILLS).select(*FRAME_COLUMNS)


# ------------------------------------------------------------------ cohorts

COHORTS = ("all", "gdp_nonzero", "completion_nonzero", "both_nonzero")


def cohort_condition(name: str):
    """Row filter of a study cohort; a missing value passes a 'not 0' test."""
    gdp_ok = ~F.col("gdp").eqNullSafe(F.lit(0.0))
    completion_ok = ~F.col("completion_rate").eqNullSafe(F.lit(0.0))
    return {
        "all": F.lit(True),
        "gdp_nonzero": gdp_ok,
        "completion_nonzero": completion_ok,
        "both_nonzero": gdp_ok & completion_ok,
    }[name]


def cohort(frame: DataFrame, name: str) -> DataFrame:
    return frame.where(cohort_condition(name))


# ----------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of the analysis frames. The nearest-row fill is
# stated by brute force over all row pairs; fine for test-sized inputs only.

def _clean_key(expr: str) -> str:
    return rf"lower(regexp_replace({expr}, '^\s+|\s+$', '', 'g'))"


_LABELS_SQL = """COALESCE(region, 'unknown') AS region, COALESCE(subregion, 'unknown') AS subregion,
         COALESCE(country_code, 'none') AS country_code, COALESCE(country_status, 'unknown') AS country_status"""

SNAPSHOT_CTES_SQL = rf"""
merged_snapshot AS (
  SELECT {_clean_key('e.country')} AS country, e.completion_rate, e.dropout_rate, e.unemployment_rate,
         d.latitude, d.longitude, d.region, d.subregion, d.country_code, d.country_status,
         CAST(COALESCE(g.year, 2021) AS INTEGER) AS year, round_even(g.gdp * 100, 0) / 100 AS gdp,
         CAST(h.number_convicted_for_intentional_homicide AS DOUBLE) AS number_convicted_for_intentional_homicide,
         h.rate_per_100k_population
  FROM fact_education e
  LEFT JOIN (SELECT {_clean_key('country')} AS k, * FROM dim_country) d ON {_clean_key('e.country')} = d.k
  LEFT JOIN (SELECT {_clean_key('country')} AS k, year, gdp FROM fact_gdp WHERE year = 2021) g
    ON {_clean_key('e.country')} = g.k
  LEFT JOIN (SELECT {_clean_key('country')} AS k, number_convicted_for_intentional_homicide,
                    rate_per_100k_population FROM fact_homicide WHERE year = 2021) h
    ON {_clean_key('e.country')} = h.k
),
analysis_frame_zero AS (
  SELECT country, completion_rate, dropout_rate, unemployment_rate, latitude, longitude,
         {_LABELS_SQL},
         year, COALESCE(gdp, 0) AS gdp,
         COALESCE(number_convicted_for_intentional_homicide, 0) AS number_convicted_for_intentional_homicide,
         COALESCE(rate_per_100k_population, 0) AS rate_per_100k_population
  FROM merged_snapshot
)"""


def _both(c: str) -> str:
    return f"r.{c} IS NOT NULL AND d.{c} IS NOT NULL"


def _knn_ctes_sql(measures=KNN_MEASURES, k: int = 5) -> str:
    sq = " + ".join(f"CASE WHEN {_both(c)} THEN (r.{c} - d.{c}) * (r.{c} - d.{c}) ELSE 0.0 END" for c in measures)
    shared = " + ".join(f"CASE WHEN {_both(c)} THEN 1 ELSE 0 END" for c in measures)
    cand = "\n  UNION ALL\n".join(
        f"  SELECT rid, {j} AS j, dkey, d_{c} AS dval, d2 FROM pairs WHERE r_{c} IS NULL AND d_{c} IS NOT NULL"
        for j, c in enumerate(measures))
    fills = ",\n         ".join(
        f"COALESCE(b.{c}, f{j}.fill, (SELECT avg({c}) FROM base)) AS {c}" for j, c in enumerate(measures))
    joins = "\n  ".join(f"LEFT JOIN (SELECT rid, fill FROM fills WHERE j = {j}) f{j} ON b.rid = f{j}.rid"
                        for j in range(len(measures)))
    any_null = " OR ".join(f"{c} IS NULL" for c in measures)
    return rf""",
base AS (SELECT *, row_number() OVER () AS rid FROM merged_snapshot),
pairs AS (
  SELECT r.rid, d.country AS dkey,
         {", ".join(f"r.{c} AS r_{c}" for c in measures)},
         {", ".join(f"d.{c} AS d_{c}" for c in measures)},
         {len(measures)}.0 * ({sq}) / ({shared}) AS d2
  FROM (SELECT * FROM base WHERE {any_null}) r JOIN base d ON r.rid <> d.rid
  WHERE ({shared}) > 0
),
candidates AS (
{cand}
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rid, j ORDER BY d2, dkey, dval) AS pos FROM candidates),
fills AS (SELECT rid, j, avg(dval) AS fill FROM ranked WHERE pos <= {k} GROUP BY rid, j),
knn_filled AS (
  SELECT b.country, b.latitude, b.longitude, b.region, b.subregion, b.country_code, b.country_status, b.year,
         {fills}
  FROM base b
  {joins}
),
analysis_frame_knn AS (
  SELECT country, completion_rate, dropout_rate, unemployment_rate, latitude, longitude,
         {_LABELS_SQL},
         year, gdp, number_convicted_for_intentional_homicide, rate_per_100k_population
  FROM knn_filled
)"""


FRAME_CTES_SQL = SNAPSHOT_CTES_SQL + _knn_ctes_sql()


def with_frame(select_sql: str, extra_ctes: str = "") -> str:
    """Prefix a query with the star, snapshot and both analysis-frame CTEs."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return with_star(select_sql, FRAME_CTES_SQL + more)


ANALYSIS_FRAME_ZERO_SQL = with_star("SELECT * FROM analysis_frame_zero", SNAPSHOT_CTES_SQL)
ANALYSIS_FRAME_KNN_SQL = with_frame("SELECT * FROM analysis_frame_knn")

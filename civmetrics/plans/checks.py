"""Data-quality and profiling reports over the raw inputs, star tables and mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.functions.columns import STATUS_LABELS, is_unreadable_number, normalize_key
from civmetrics.operators.profiling import duplicate_count, missing_profile as profile_missing
from civmetrics.operators.profiling import schema_profile as profile_schema
from civmetrics.operators.quality import (
    column_exists,
    foreign_key_check,
    in_set,
    length_between,
    not_null,
    primary_key_check,
    unique,
    validate,
)
from civmetrics.operators.reshape import with_scalars
from civmetrics.plans.star import with_star
from civmetrics.plans.study import study_for
from civmetrics.sources.schemas import EDUCATION_MEASURES, YEARS, year_column
from civmetrics.sources.tables import SourceTables
from civmetrics.sources.warehouse import Warehouse

#: The fifteen checks of the star tables, per table in check order.
STAR_SUITES = {
    "dim_country": [
        column_exists("country_status"),
        length_between("country", 2),
        in_set("country_status", STATUS_LABELS),
    ],
    "fact_education": [
        column_exists("country_year"),
        not_null("country"), not_null("completion_rate"), not_null("dropout_rate"), not_null("unemployment_rate"),
    ],
    "fact_gdp": [
        column_exists("country_year"),
        not_null("country_year"), not_null("year"),
    ],
    "fact_homicide": [
        column_exists("country_year"),
        not_null("country_year"),
        unique("country_year"),
        length_between("number_convicted_for_intentional_homicide", 1),
    ],
}
STAR_KEYS = (("dim_country", "country"), ("fact_education", "country_year"),
             ("fact_gdp", "country_year"), ("fact_homicide", "country_year"))
RAW_TABLES = ("education_indicators", "income_per_head", "education_spending", "homicide_records")
QUARANTINE_TABLE = "spending_quarantine"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def validate_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen quality checks on the four star tables, one row per check."""
    return validate(study_for(spark, source_dir).star_tables(), STAR_SUITES)


def star_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Presence and uniqueness of each star table's intended key."""
    tables = study_for(spark, source_dir).star_tables()
    return _union([primary_key_check(name, tables[name], key) for name, key in STAR_KEYS])


def star_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose country has no row in the country dimension."""
    tables = study_for(spark, source_dir).star_tables()
    dim = tables["dim_country"]
    return _union([foreign_key_check(name, tables[name], "country", dim, "country")
                   for name in ("fact_education", "fact_gdp", "fact_homicide")])


def dim_country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries on two or more dimension rows, with how their rows differ."""
    dim = study_for(spark, source_dir).dim_country()
    return dim.groupBy("country").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.count_distinct("subregion").alias("distinct_subregions"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("distinct_coordinates"),
    ).where(F.col("dim_rows") >= 2).select(
        "country", F.col("dim_rows").cast("long"), F.col("distinct_subregions").cast("long"),
        F.col("distinct_coordinates").cast("long"))


HOMICIDE_DESCRIPTORS = ("iso3_code", "country", "region", "subregion", "indicator", "dimension", "category",
                        "sex", "age", "year", "unit_of_measurement", "source")


def homicide_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Figures reported again with a different value under the same descriptive columns.

    Few figures are revised, so a first pass looks at a hash of the descriptors
    and at the values alone. Only rows whose hash has several values are then
    grouped by the descriptors themselves: first to distinct (descriptors, value)
    with a count, then to descriptors.
    """
    hom = SourceTables(spark, source_dir).homicide.withColumn("_hash", F.xxhash64(*HOMICIDE_DESCRIPTORS))
    several = hom.groupBy("_hash").agg(F.min("value").alias("_min"), F.max("value").alias("_max")).where("_min != _max")
    hom = hom.join(several.select("_hash").hint("shuffle_hash"), "_hash", "left_semi")
    per_value = hom.groupBy(*HOMICIDE_DESCRIPTORS, "value").agg(F.count(F.lit(1)).alias("_c"))
    groups = per_value.groupBy(*HOMICIDE_DESCRIPTORS).agg(
        F.sum("_c").alias("copies"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return groups.where(F.col("distinct_values") >= 2).select(
        *HOMICIDE_DESCRIPTORS, F.col("copies").cast("long"), F.col("distinct_values").cast("long"),
        "min_value", "max_value")


def spending_bad_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending cells holding text but no readable number, written to a side table."""
    spending = SourceTables(spark, source_dir).spending
    cells = spending.select("country_name", "country_code", F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(year_column(y)).alias("raw_text")) for y in YEARS
    ])).alias("_c")).select("country_name", "country_code", "_c.*")
    bad = cells.where(is_unreadable_number(F.col("raw_text"))).select(
        F.col("country_name").alias("country"), "country_code", F.col("year").cast("int"), "raw_text")
    warehouse = Warehouse(spark)
    warehouse.replace(QUARANTINE_TABLE, bad)
    return warehouse.table(QUARANTINE_TABLE)


NAME_SOURCES = (("income_per_head", "country_name"), ("education_spending", "country_name"),
                ("homicide_records", "country"))


def name_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact versus normalised name matches of education names in each other source."""
    src = SourceTables(spark, source_dir)
    names = src.education.select(F.col("countries_and_areas").alias("name")).distinct().withColumn(
        "k", normalize_key("name"))
    parts = []
    for table, col in NAME_SOURCES:
        other = src.read(table).select(F.col(col).alias("name")).distinct()
        exact = other.select("name", F.lit(True).alias("_exact"))
        norm = other.select(normalize_key("name").alias("k")).distinct().withColumn("_norm", F.lit(True))
        flagged = names.join(exact, "name", "left").join(norm, "k", "left")
        parts.append(flagged.agg(
            F.count(F.lit(1)).cast("long").alias("education_names"),
            F.count_if(F.col("_exact").isNotNull()).cast("long").alias("exact_matches"),
            F.count_if(F.col("_norm").isNotNull()).cast("long").alias("normalized_matches"),
            F.count_if(F.col("_norm").isNull()).cast("long").alias("unmatched"),
        ).select(F.lit(table).alias("source_table"), "*"))
    return _union(parts)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and repeated first-column values in each raw source."""
    src = SourceTables(spark, source_dir)
    parts = []
    for table in RAW_TABLES:
        df = src.read(table)
        first = df.columns[0]
        dup = duplicate_count(df)
        rep = df.groupBy(first).agg(F.count(F.lit(1)).alias("_c")).agg(
            F.coalesce(F.sum(F.when(F.col("_c") >= 2, F.col("_c"))), F.lit(0)).cast("long")
            .alias("repeated_first_column"))
        parts.append(with_scalars(dup, rep).select(
            F.lit(table).alias("table_name"), "row_count", "distinct_rows", "duplicate_rows",
            "repeated_first_column"))
    return _union(parts)


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and percentage for each data-mart column."""
    return profile_missing(study_for(spark, source_dir).datamart())


def schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and non-NULL count of each data-mart column."""
    return profile_schema(study_for(spark, source_dir).datamart())


def sentinel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zeros standing for 'not reported' in each of the 28 education measures."""
    edu = SourceTables(spark, source_dir).education
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(EDUCATION_MEASURES):
        aggs += [F.count_if(F.col(c) == 0).alias(f"z{i}"), F.count_if(F.col(c).isNull()).alias(f"n{i}")]
    wide = edu.agg(*aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").alias("zero_count"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(EDUCATION_MEASURES)
    ])).alias("_c")).select("_rows", "_c.*")
    return long.select(
        "column_name", F.col("_rows").cast("long").alias("rows"), F.col("zero_count").cast("long"),
        F.col("null_count").cast("long"),
        F.when(F.col("_rows") > 0, 100.0 * F.col("zero_count") / F.col("_rows")).alias("zero_percent"))


# ----------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of the checks, over the raw input views.

def _check_sql(table: str, check: str, col: str, unexpected: str | None, missing_divisor: bool) -> str:
    if unexpected is None:
        return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{col}' AS column_name, "
                "CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count, "
                "CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent, "
                "TRUE AS success")
    divisor = "count(*)" if missing_divisor else f"count({col})"
    return f"""SELECT '{table}' AS table_name, '{check}' AS check_name, '{col}' AS column_name,
       CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) - count({col}) AS BIGINT) AS missing_count,
       CAST(({unexpected}) AS BIGINT) AS unexpected_count,
       CASE WHEN {divisor} > 0 THEN 100.0 * ({unexpected}) / {divisor} END AS unexpected_percent,
       ({unexpected}) = 0 AS success
FROM {table}"""


def _null_count_sql(col: str) -> str:
    return f"count(*) - count({col})"


def _validate_sql() -> str:
    nn = _null_count_sql
    rows = [
        _check_sql("dim_country", "column_exists", "country_status", None, False),
        _check_sql("dim_country", "length_at_least_2", "country", "count_if(length(country) < 2)", False),
        _check_sql("dim_country", "in_set", "country_status",
                   "count_if(country_status NOT IN ('Conflict Zone', 'High Income', 'Middle Income', 'Low Income'))",
                   False),
        _check_sql("fact_education", "column_exists", "country_year", None, False),
    ] + [_check_sql("fact_education", "not_null", c, nn(c), True)
         for c in ("country", "completion_rate", "dropout_rate", "unemployment_rate")] + [
        _check_sql("fact_gdp", "column_exists", "country_year", None, False),
        _check_sql("fact_gdp", "not_null", "country_year", nn("country_year"), True),
        _check_sql("fact_gdp", "not_null", "year", nn("year"), True),
        _check_sql("fact_homicide", "column_exists", "country_year", None, False),
        _check_sql("fact_homicide", "not_null", "country_year", nn("country_year"), True),
        _check_sql("fact_homicide", "unique", "country_year",
                   "(SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM fact_homicide "
                   "WHERE country_year IS NOT NULL GROUP BY country_year HAVING count(*) > 1))", False),
        _check_sql("fact_homicide", "length_at_least_1", "number_convicted_for_intentional_homicide",
                   "count_if(length(CAST(number_convicted_for_intentional_homicide AS VARCHAR)) < 1)", False),
    ]
    return with_star("\nUNION ALL\n".join(rows))


VALIDATE_STAR_TABLES_SQL = _validate_sql()

STAR_PRIMARY_KEYS_SQL = with_star("\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count({k}) AS BIGINT) AS null_keys,
       CAST((SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {t} WHERE {k} IS NOT NULL
             GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS duplicated_rows,
       count(*) - count({k}) = 0 AND (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {t}
             WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) = 0 AS success
FROM {t}""" for t, k in STAR_KEYS))

STAR_ORPHAN_KEYS_SQL = with_star("\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count_if(f.country IS NOT NULL AND f.country NOT IN (SELECT country FROM dim_country
            WHERE country IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT CASE WHEN f.country IS NOT NULL AND f.country NOT IN (SELECT country FROM dim_country
            WHERE country IS NOT NULL) THEN f.country END) AS BIGINT) AS orphan_countries,
       count_if(f.country IS NOT NULL AND f.country NOT IN (SELECT country FROM dim_country
            WHERE country IS NOT NULL)) = 0 AS success
FROM {t} f""" for t in ("fact_education", "fact_gdp", "fact_homicide")))

DIM_COUNTRY_CONFLICTS_SQL = with_star("""
SELECT country, CAST(count(*) AS BIGINT) AS dim_rows, CAST(count(DISTINCT subregion) AS BIGINT) AS distinct_subregions,
       CAST(count(DISTINCT (latitude, longitude)) AS BIGINT) AS distinct_coordinates
FROM dim_country GROUP BY country HAVING count(*) >= 2""")

HOMICIDE_REVISIONS_SQL = f"""
SELECT {", ".join(HOMICIDE_DESCRIPTORS)}, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM homicide_records GROUP BY {", ".join(HOMICIDE_DESCRIPTORS)} HAVING count(DISTINCT value) >= 2"""

SPENDING_BAD_CELLS_SQL = r"""
SELECT country_name AS country, country_code, CAST(substr(yname, 2) AS INTEGER) AS year, raw AS raw_text
FROM (SELECT * FROM education_spending UNPIVOT (raw FOR yname IN (COLUMNS('^y[0-9]{4}$'))))
WHERE NOT regexp_full_match(regexp_replace(replace(raw, ',', '.'), '^\s+|\s+$', '', 'g'),
                            '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"""

NAME_MATCH_REPORT_SQL = "\nUNION ALL\n".join(rf"""
SELECT '{t}' AS source_table, CAST(count(*) AS BIGINT) AS education_names,
       CAST(count_if(name IN (SELECT {c} FROM {t})) AS BIGINT) AS exact_matches,
       CAST(count_if(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) IN
            (SELECT lower(regexp_replace({c}, '^\s+|\s+$', '', 'g')) FROM {t})) AS BIGINT) AS normalized_matches,
       CAST(count_if(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) NOT IN
            (SELECT lower(regexp_replace({c}, '^\s+|\s+$', '', 'g')) FROM {t} WHERE {c} IS NOT NULL))
            AS BIGINT) AS unmatched
FROM (SELECT DISTINCT countries_and_areas AS name FROM education_indicators)""" for t, c in NAME_SOURCES)


def _duplicates_sql(table: str, first: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)
         AS duplicate_rows,
       CAST((SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {table} GROUP BY {first}
             HAVING count(*) >= 2)) AS BIGINT) AS repeated_first_column"""


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    _duplicates_sql(t, f) for t, f in (("education_indicators", "countries_and_areas"),
                                       ("income_per_head", "country_name"), ("education_spending", "country_name"),
                                       ("homicide_records", "iso3_code")))

_MART_TYPES = (("country", "string"), ("completion_rate", "double"), ("dropout_rate", "double"),
               ("unemployment_rate", "double"), ("year", "int"), ("latitude", "double"), ("longitude", "double"),
               ("region", "string"), ("subregion", "string"), ("country_code", "string"),
               ("country_status", "string"), ("gdp", "double"),
               ("number_convicted_for_intentional_homicide", "bigint"), ("rate_per_100k_population", "double"))

MISSING_PROFILE_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "") + ") AS BIGINT) AS missing_count, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count_if({c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "") + ") / count(*) END AS missing_percent FROM datamart"
    for c, t in _MART_TYPES))

SCHEMA_PROFILE_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null_count FROM datamart"
    for i, (c, t) in enumerate(_MART_TYPES)))

SENTINEL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({c} = 0) AS BIGINT) AS zero_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count_if({c} = 0) / count(*) END AS zero_percent FROM education_indicators"
    for c in EDUCATION_MEASURES)

"""Declared schemas of the raw inputs and of the curated tables.

Raw inputs are read with these schemas instead of inference, so every file hop
keeps the same types and no extra inference pass runs over large files.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Years carried by the wide yearly files (columns ``y1960`` ... ``y2023``).
FIRST_YEAR = 1960
LAST_YEAR = 2023
YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))


def year_column(year: int) -> str:
    """Name of the wide-file column holding ``year``."""
    return f"y{year}"


_EDU_INT_MEASURES = [
    "oosr_pre0primary_age_male", "oosr_pre0primary_age_female",
    "oosr_primary_age_male", "oosr_primary_age_female",
    "oosr_lower_secondary_age_male", "oosr_lower_secondary_age_female",
    "oosr_upper_secondary_age_male", "oosr_upper_secondary_age_female",
    "completion_rate_primary_male", "completion_rate_primary_female",
    "completion_rate_lower_secondary_male", "completion_rate_lower_secondary_female",
    "completion_rate_upper_secondary_male", "completion_rate_upper_secondary_female",
    "grade_2_3_proficiency_reading", "grade_2_3_proficiency_math",
    "primary_end_proficiency_reading", "primary_end_proficiency_math",
    "lower_secondary_end_proficiency_reading", "lower_secondary_end_proficiency_math",
    "youth_15_24_literacy_rate_male", "youth_15_24_literacy_rate_female",
]
_EDU_DOUBLE_MEASURES = [
    "birth_rate",
    "gross_primary_education_enrollment",
    "gross_tertiary_education_enrollment",
    "unemployment_rate",
]

EDUCATION_INDICATORS = T.StructType(
    [T.StructField("countries_and_areas", T.StringType()),
     T.StructField("latitude", T.DoubleType()),
     T.StructField("longitude", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in _EDU_INT_MEASURES]
    + [T.StructField(c, T.DoubleType()) for c in _EDU_DOUBLE_MEASURES]
)

#: The 28 numeric measures of the education export, in file order.
EDUCATION_MEASURES = tuple(f.name for f in EDUCATION_INDICATORS.fields[1:])

INCOME_PER_HEAD = T.StructType(
    [T.StructField("country_name", T.StringType()), T.StructField("country_code", T.StringType())]
    + [T.StructField(year_column(y), T.DoubleType()) for y in YEARS]
)

EDUCATION_SPENDING = T.StructType(
    [T.StructField("country_name", T.StringType()), T.StructField("country_code", T.StringType())]
    + [T.StructField(year_column(y), T.StringType()) for y in YEARS]
)

HOMICIDE_RECORDS = T.StructType([
    T.StructField("iso3_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("subregion", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("unit_of_measurement", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

EDUCATION_HISTORY = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("completion_rate_upper_secondary_male", T.IntegerType()),
    T.StructField("completion_rate_upper_secondary_female", T.IntegerType()),
    T.StructField("oosr_upper_secondary_age_male", T.IntegerType()),
    T.StructField("oosr_upper_secondary_age_female", T.IntegerType()),
])

STATUS_OVERRIDES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("status", T.StringType()),
])

RAW_SCHEMAS = {
    "education_indicators": EDUCATION_INDICATORS,
    "income_per_head": INCOME_PER_HEAD,
    "education_spending": EDUCATION_SPENDING,
    "homicide_records": HOMICIDE_RECORDS,
    "education_history": EDUCATION_HISTORY,
    "status_overrides": STATUS_OVERRIDES,
}

# ---------------------------------------------------------------- curated tables

DIM_COUNTRY = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("subregion", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_status", T.StringType()),
])

FACT_EDUCATION = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("completion_rate", T.DoubleType()),
    T.StructField("dropout_rate", T.DoubleType()),
    T.StructField("unemployment_rate", T.DoubleType()),
    T.StructField("country_year", T.StringType()),
])

FACT_GDP = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("country_year", T.StringType()),
])

FACT_HOMICIDE = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("number_convicted_for_intentional_homicide", T.LongType()),
    T.StructField("rate_per_100k_population", T.DoubleType()),
    T.StructField("country_year", T.StringType()),
])

DATAMART = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("completion_rate", T.DoubleType()),
    T.StructField("dropout_rate", T.DoubleType()),
    T.StructField("unemployment_rate", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("subregion", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_status", T.StringType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("number_convicted_for_intentional_homicide", T.LongType()),
    T.StructField("rate_per_100k_population", T.DoubleType()),
])

INCOME_STATUS_PANEL = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gni", T.DoubleType()),
    T.StructField("country_status", T.StringType()),
])

STAR_SCHEMAS = {
    "dim_country": DIM_COUNTRY,
    "fact_education": FACT_EDUCATION,
    "fact_gdp": FACT_GDP,
    "fact_homicide": FACT_HOMICIDE,
}

CURATED_SCHEMAS = {**STAR_SCHEMAS, "datamart": DATAMART}

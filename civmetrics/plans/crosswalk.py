"""Which spelling each source uses for an area, so that sources can be joined on it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.functions.columns import normalize_key
from civmetrics.operators.matching import LOST, lost_character_matches
from civmetrics.sources.tables import SourceTables
from civmetrics.sources.warehouse import Warehouse

TABLE = "area_crosswalk"
NAMES = {"education_history": "country_name", "education_spending": "country_name", "income_per_head": "country_name", "homicide_records": "country"}


def area_crosswalk(countries: DataFrame, names: DataFrame, sources: Sequence[str] = tuple(NAMES)) -> DataFrame:
    """The match of each distinct ``country`` in each of ``sources``, whose names are in ``names`` (source_table, name).

    The identical name decides; else names equal but for case and outer white
    space; else, for names with lost characters, those that agree in all others.
    One candidate makes the match ``exact``, ``normalized`` or ``repaired``, several
    make it ``ambiguous``. Names found by an earlier rule never reach the later ones.
    """
    countries = countries.select("country").where("country is not null").distinct().withColumn("key", normalize_key("country"))
    names = names.where("name is not null").distinct().withColumn("key", normalize_key("name"))
    by_key = names.groupBy("source_table", "key").agg(F.count("*").alias("alike"), F.min("name").alias("alike_name"))
    asked = countries.withColumn("source_table", F.explode(F.array(*map(F.lit, sources))))
    exact = names.select("source_table", F.col("name").alias("country"), F.lit(1).alias("same"))
    known = asked.join(exact, ["source_table", "country"], "left").join(by_key, ["source_table", "key"], "left")

    open_names = known.where(F.contains("key", F.lit(LOST)) & F.col("alike").isNull()).select(F.col("key").alias("damaged")).distinct()
    pairs = lost_character_matches(open_names, by_key.select(F.col("source_table").alias("source"), F.col("key").alias("name")), sources)
    repaired = (pairs.select(F.col("damaged"), F.col("source").alias("source_table"), F.col("name").alias("key"))
                .join(by_key, ["source_table", "key"]).groupBy("source_table", F.col("damaged").alias("key"))
                .agg(F.sum("alike").alias("repairs"), F.min("alike_name").alias("repair_name")))
    told = known.join(repaired, ["source_table", "key"], "left")
    candidates = F.coalesce("same", "alike", "repairs", F.lit(0)).cast("long")
    rule = F.when(F.col("same") == 1, "exact").when(F.col("alike") > 0, "normalized").otherwise("repaired")
    name = F.when(F.col("same") == 1, F.col("country")).otherwise(F.coalesce("alike_name", "repair_name"))
    return told.select("country", "source_table", F.when(candidates == 0, "none").when(candidates > 1, "ambiguous").otherwise(rule).alias("match"),
                       F.when(candidates == 1, name).alias("source_name"), candidates.alias("candidates"))


def build_area_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return each education name's spelling in every other source, lost characters repaired."""
    src = SourceTables(spark, source_dir)
    names = reduce(DataFrame.unionByName, [src.read(table).select(F.lit(table).alias("source_table"), F.col(column).alias("name")).distinct()
                                           for table, column in NAMES.items()])
    warehouse = Warehouse(spark)
    warehouse.replace(TABLE, area_crosswalk(src.education.select(F.col("countries_and_areas").alias("country")), names))
    return warehouse.table(TABLE)


# ----------------------------------------------------------------------------
# SQL statement (DuckDB dialect) of the crosswalk. It compares all damaged names with
# all names of their length; fine for test-sized inputs only.

AREA_CROSSWALK_SQL = r"""
WITH names AS (
  SELECT DISTINCT source_table, name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k FROM (
""" + " UNION ALL ".join(f"SELECT '{t}' AS source_table, {c} AS name FROM {t}" for t, c in NAMES.items()) + r""")
), asked AS (
  SELECT country, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS k, source_table
  FROM (SELECT DISTINCT countries_and_areas AS country FROM education_indicators), (SELECT DISTINCT source_table FROM names)
), candidates AS (
  SELECT a.country, a.source_table, n.name,
         CASE WHEN n.name = a.country THEN 1 WHEN n.k = a.k THEN 2 ELSE 3 END AS rule
  FROM asked a JOIN names n ON n.source_table = a.source_table AND (n.k = a.k OR (contains(a.country, chr(65533)) AND length(n.k) = length(a.k)
    AND n.k LIKE replace(replace(replace(a.k, '!', '!!'), '%', '!%'), chr(65533), '_') ESCAPE '!'))
), decided AS (
  SELECT country, source_table, rule, count(*) AS n, min(name) AS name FROM candidates GROUP BY country, source_table, rule
  QUALIFY row_number() OVER (PARTITION BY country, source_table ORDER BY rule) = 1
)
SELECT a.country, a.source_table,
       CASE WHEN d.n IS NULL THEN 'none' WHEN d.n > 1 THEN 'ambiguous' WHEN rule = 1 THEN 'exact' WHEN rule = 2 THEN 'normalized' ELSE 'repaired' END AS match,
       CASE WHEN d.n = 1 THEN d.name END AS source_name, CAST(coalesce(d.n, 0) AS BIGINT) AS candidates
FROM asked a LEFT JOIN decided d USING (country, source_table)
"""

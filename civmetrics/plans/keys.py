"""Loading the star tables with their declared keys enforced.

The warehouse's storage checks no keys, so a gate does it while loading: every
star row is either loaded or set aside with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civmetrics.operators.materialize import materialize, store
from civmetrics.operators.reshape import replicate, with_scalars
from civmetrics.plans.star import fact_gdp, with_star
from civmetrics.plans.study import Study
from civmetrics.sources.warehouse import Warehouse

KEYS = {"dim_country": "country", "fact_education": "country_year", "fact_gdp": "country_year", "fact_homicide": "country_year"}
LOADED, COPY, UNKNOWN, REPEATED = "loaded", "copy", "unknown country", "repeated key"


def gate(rows: DataFrame, key: str, countries: DataFrame | None = None) -> DataFrame:
    """Every row of a table with its ``outcome``: loaded, or the reason for setting it aside.

    Of identical rows one is judged and the others are copies. A judged row is set
    aside if its ``country`` is not in ``countries``, or else if another judged row
    has the same ``key``; none of such rows is preferred. NULL equals NULL. Rows
    with the same key have the same country, unless the key is NULL. Equal
    rows are counted before they move, so a row copied very often costs no more.
    Rows move once, to their country. Those with a column ``_copies`` are there already.
    """
    columns = [c for c in rows.columns if c != "_copies"]
    if "_copies" not in rows.columns:
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).repartition(parts, "country")
    judged = rows.groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    judged = judged.withColumn("_alike", F.count(F.lit(1)).over(Window.partitionBy(*dict.fromkeys(["country", key]))))
    if countries is None:
        judged = judged.withColumn("_known", F.lit(True))
    else:
        judged = judged.join(countries.select("country", F.lit(True).alias("_known")), "country", "left")
    judged = store(judged)  # read several times below
    repeated = F.col("_alike") > 1
    if key != "country":
        whole = F.struct(*columns)
        without = judged.where(F.col(key).isNull()).agg((F.min(whole) != F.max(whole)).alias("_several_without"))
        judged = with_scalars(judged, without)
        repeated = repeated | F.col(key).isNull() & F.col("_several_without")
    outcome = F.when(F.col("_known").isNull(), UNKNOWN).when(repeated, REPEATED).otherwise(LOADED)
    results = F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("_times")),
                      F.struct(F.lit(COPY).alias("outcome"), (F.col("_copies") - 1).alias("_times")))
    told = judged.select(*columns, F.inline(results)).where("_times > 0").withColumnRenamed("_times", "_n")
    return replicate(told, "_n").drop("_n")


def spending_facts(spending: DataFrame) -> DataFrame:
    """The spending facts with ``_copies``, each at its country: whole rows of years move there, which takes far less than their facts."""
    wide = [c for c in spending.columns if c != "country_code"]
    parts = int(spending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = spending.groupBy(*wide).agg(F.count(F.lit(1)).alias("_copies"))
    return fact_gdp(counted.repartition(parts, "country_name"), keep=["_copies"])


def load_with_keys(study: Study, warehouse: Warehouse) -> dict[str, dict[str, dict]]:
    """Write every star table through the gate, loaded and set aside rows as parts of ``keyed_<table>``, and publish them together."""
    tables, versions, countries = study.star_tables() | {"fact_gdp": spending_facts(study.src.spending)}, {}, None
    for name, key in KEYS.items():
        written = warehouse.write_outcomes(f"keyed_{name}", gate(tables[name], key, countries), balanced=False)
        versions[name] = written
        if countries is None:
            loaded = warehouse.parts(f"keyed_{name}", [LOADED], among=written)
            countries = materialize(loaded.select("country")) if loaded is not None else tables[name].select("country").limit(0)
    warehouse.publish({part: version for written in versions.values() for part, version in written.items()})
    return versions


def enforce_star_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star tables with keys enforced; rows set aside per table, key value and reason."""
    warehouse = Warehouse(spark)
    versions = load_with_keys(Study(spark, source_dir), warehouse)
    aside = []
    for name, key in KEYS.items():
        rows = warehouse.parts(f"keyed_{name}", [COPY, UNKNOWN, REPEATED], among=versions[name])
        if rows is not None:
            aside.append(rows.groupBy(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), F.col("part").alias("reason"))
                         .agg(F.count(F.lit(1)).alias("row_count")))
    empty = spark.createDataFrame([], "table_name string, key_value string, reason string, row_count long")
    return reduce(DataFrame.unionByName, aside, empty)


# ----------------------------------------------------------------------------
# SQL statement (DuckDB dialect) of the rows set aside.

def _judged_sql(name: str, key: str) -> str:
    known = "TRUE" if name == "dim_country" else "country IN (SELECT country FROM dim_country GROUP BY country HAVING count(DISTINCT dim_country) = 1)"
    return f"""SELECT '{name}' AS table_name, {key} AS key_value, n,
      CASE WHEN NOT coalesce({known}, FALSE) THEN 'unknown country' WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'repeated key' END AS reason
    FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL)"""


ENFORCE_STAR_KEYS_SQL = with_star("""
SELECT table_name, key_value, reason, CAST(sum(n) AS BIGINT) AS row_count FROM (
  SELECT table_name, key_value, reason, 1 AS n FROM judged WHERE reason IS NOT NULL
  UNION ALL SELECT table_name, key_value, 'copy', n - 1 FROM judged WHERE n > 1)
GROUP BY table_name, key_value, reason""", "judged AS (" + "\nUNION ALL\n".join(_judged_sql(n, k) for n, k in KEYS.items()) + ")")

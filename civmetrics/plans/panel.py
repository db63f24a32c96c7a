"""Reports over the full 1960-2023 yearly panels (income status and spending)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civmetrics.functions.columns import income_status, parse_decimal_text
from civmetrics.plans.star import fact_gdp, with_star
from civmetrics.plans.study import study_for
from civmetrics.sources.schemas import YEARS, year_column
from civmetrics.sources.tables import SourceTables

#: Rank error allowed for the approximate quartiles: 1/accuracy of the sketch.
QUANTILE_ACCURACY = 10000


def _income_rows(sources: SourceTables) -> DataFrame:
    """Income rows, one column per year, with a flag for names whose status is set by hand."""
    flags = sources.overrides.select(F.col("country").alias("country_name")).distinct().withColumn("_override", F.lit(True))
    return sources.income.join(flags, "country_name", "left").withColumn(
        "_override", F.coalesce("_override", F.lit(False)))


def _alone() -> Column:
    """Whether a name has a single row, to be seen before its years are unfolded."""
    return F.count(F.lit(1)).over(Window.partitionBy("country_name")) == 1


def _areas() -> Column:
    """Distinct countries. Only names on several rows are told apart, so no task holds every name of every year."""
    return (F.count_if(F.col("_alone") & F.col("country").isNotNull())
            + F.count_distinct(F.when(~F.col("_alone"), F.col("country")))).cast("long").alias("areas")


def _spending_with_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported spending with the name's income and status of the year; wide rows are joined, then melted once."""
    sources = SourceTables(spark, source_dir)
    names = {y: year_column(y) for y in YEARS}
    income = _income_rows(sources).select("country_name", "_override", F.array(*names.values()).alias("_gni"))
    spending = sources.spending.select("country_name", F.array(*names.values()).alias("_raw"))
    # A whole row of years counts as one value in size estimates, so either table could be taken for one to broadcast.
    rows = spending.join(income.hint("merge"), "country_name", "left").withColumn("_alone", _alone()).select(
        "country_name", "_override", "_gni", "_alone", F.posexplode("_raw").alias("_at", "_text"))
    gni = F.get("_gni", "_at")
    return rows.select(
        F.col("country_name").alias("country"), (F.col("_at") + YEARS[0]).alias("year"),
        parse_decimal_text("_text").alias("gdp"), gni.alias("gni"),
        F.when(F.col("_override").isNotNull(), income_status(gni, "_override")).alias("country_status"), "_alone",
    ).where(F.col("gdp").isNotNull())


def _status_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of each name in every pair of neighbouring years that both carry an income, read off the wide row."""
    steps = F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(year_column(y - 1)).alias("before"), F.col(year_column(y)).alias("now"))
        for y in YEARS[1:]])
    rows = _income_rows(SourceTables(spark, source_dir)).select(
        F.col("country_name").alias("country"), "_override", F.inline(steps))
    return rows.where("before is not null and now is not null").select(
        "country", "year", income_status("before", "_override").alias("from_status"),
        income_status("now", "_override").alias("to_status"))


def spending_by_status_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas reporting spending and their mean, min and max per year and income status."""
    return _spending_with_status(spark, source_dir).groupBy("year", "country_status").agg(
        _areas(),
        F.count(F.lit(1)).cast("long").alias("value_count"),
        F.avg("gdp").alias("mean_gdp"), F.min("gdp").alias("min_gdp"), F.max("gdp").alias("max_gdp"),
    )


def status_counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income rows per status and year, and how many of them carry an income."""
    return study_for(spark, source_dir).income_panel().groupBy("year", "country_status").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("gni").cast("long").alias("with_income"),
    )


def status_changes_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose income status changed from year y - 1 to y, by old and new status."""
    return _status_steps(spark, source_dir).where("from_status != to_status").groupBy(
        "year", "from_status", "to_status").agg(F.count_distinct("country").cast("long").alias("changes"))


def spending_income_correlation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, Pearson r between income per head and education spending."""
    pairs = _spending_with_status(spark, source_dir).where(F.col("gni").isNotNull())
    agg = pairs.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.regr_sxy("gdp", "gni").alias("_sxy"), F.regr_sxx("gdp", "gni").alias("_sxx"),
        F.regr_syy("gdp", "gni").alias("_syy"),
    )
    defined = (F.col("n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))))
    return agg.select("year", "n", F.when(defined, r).alias("r"))


def approx_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year of the spending panel: exact count, min, max and sketch quartiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so no
    year's values are gathered in one place; its rank error is at most
    count / QUANTILE_ACCURACY.
    """
    gdp = study_for(spark, source_dir).fact_gdp().where(F.col("gdp").isNotNull())
    q = F.percentile_approx("gdp", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = gdp.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.min("gdp").alias("min"), q.alias("_q"),
        F.max("gdp").alias("max"))
    return agg.select("year", "count", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


# ----------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of the exact panel reports.

_SPENDING_WITH_STATUS_SQL = """spending_with_status AS (
  SELECT g.country, g.year, g.gdp, p.gni, p.country_status
  FROM (SELECT * FROM fact_gdp WHERE gdp IS NOT NULL) g
  LEFT JOIN income_status_panel p ON g.country = p.country AND g.year = p.year)"""

SPENDING_BY_STATUS_YEAR_SQL = with_star("""
SELECT year, country_status, CAST(count(DISTINCT country) AS BIGINT) AS areas, CAST(count(*) AS BIGINT) AS value_count,
       avg(gdp) AS mean_gdp, min(gdp) AS min_gdp, max(gdp) AS max_gdp
FROM spending_with_status GROUP BY year, country_status""", _SPENDING_WITH_STATUS_SQL)

STATUS_COUNTS_BY_YEAR_SQL = with_star("""
SELECT year, country_status, CAST(count(*) AS BIGINT) AS rows, CAST(count(gni) AS BIGINT) AS with_income
FROM income_status_panel GROUP BY year, country_status""")

STATUS_CHANGES_BY_YEAR_SQL = with_star("""
SELECT cur.year, prev.country_status AS from_status, cur.country_status AS to_status,
       CAST(count(DISTINCT cur.country) AS BIGINT) AS changes
FROM (SELECT * FROM income_status_panel WHERE gni IS NOT NULL) cur
JOIN (SELECT * FROM income_status_panel WHERE gni IS NOT NULL) prev
  ON cur.country = prev.country AND cur.year = prev.year + 1
WHERE cur.country_status <> prev.country_status
GROUP BY cur.year, prev.country_status, cur.country_status""")

SPENDING_INCOME_CORRELATION_BY_YEAR_SQL = with_star("""
SELECT year, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(gdp, gni) > 0 AND regr_syy(gdp, gni) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(gdp, gni) / sqrt(regr_sxx(gdp, gni) * regr_syy(gdp, gni)))) END AS r
FROM spending_with_status WHERE gni IS NOT NULL GROUP BY year""", _SPENDING_WITH_STATUS_SQL)


def spending_gap_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per spending name with a gap, the longest run of consecutive years without a readable figure.

    Gaps and islands over the melted panel: within a name, years without a
    value are numbered in order and ``year - row_number`` is constant along
    each run. A window per name holds at most the 64 panel years, so no
    group grows with the data.
    """
    gdp = study_for(spark, source_dir).fact_gdp().where(F.col("gdp").isNull()).select("country", "year")
    order = Window.partitionBy("country").orderBy("year")
    runs = gdp.withColumn("_run", F.col("year") - F.row_number().over(order)).groupBy("country", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.min("year").alias("_from"), F.max("year").alias("_to"))
    best = runs.groupBy("country").agg(
        F.max_by(F.struct("_len", "_from", "_to"), F.struct("_len", -F.col("_from"))).alias("_b"),
        F.sum("_len").alias("missing_years"))
    return best.select("country", F.col("missing_years").cast("long"),
                       F.col("_b._len").cast("long").alias("longest_gap"),
                       F.col("_b._from").alias("gap_from"), F.col("_b._to").alias("gap_to"))


SPENDING_GAP_YEARS_SQL = with_star("""
SELECT country, CAST(total AS BIGINT) AS missing_years, CAST(len AS BIGINT) AS longest_gap, gap_from, gap_to
FROM (
  SELECT country, len, gap_from, gap_to,
         row_number() OVER (PARTITION BY country ORDER BY len DESC, gap_from ASC) AS pick,
         sum(len) OVER (PARTITION BY country) AS total
  FROM (SELECT country, count(*) AS len, min(year) AS gap_from, max(year) AS gap_to
        FROM (SELECT country, year, year - row_number() OVER (PARTITION BY country ORDER BY year) AS run
              FROM fact_gdp WHERE gdp IS NULL)
        GROUP BY country, run))
WHERE pick = 1""")


def income_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transition matrix of income status between consecutive reported years, over 1960-2023.

    Every (from_status, to_status) pair seen from year y - 1 to year y of the
    same name (both years with an income) is counted, staying in a status
    included: transitions (name-year pairs) and distinct names.
    """
    return _status_steps(spark, source_dir).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.count_distinct("country").cast("long").alias("countries"))


def region_spending_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region of the country dimension and year: areas reporting spending and their mean.

    Spending names are matched exactly to the dimension; names without a
    region fall under 'unknown'. A name listed under two regions counts in both.
    """
    study = study_for(spark, source_dir)
    regions = study.dim_country().select(
        F.col("country").alias("country_name"), F.coalesce("region", F.lit("unknown")).alias("region")).distinct()
    rows = study.src.spending.drop("country_code").join(regions.hint("merge"), "country_name", "left").withColumns(
        {"region": F.coalesce("region", F.lit("unknown")), "_alone": _alone()})
    return fact_gdp(rows, keep=["region", "_alone"]).where(F.col("gdp").isNotNull()).groupBy("region", "year").agg(
        _areas(),
        F.count(F.lit(1)).cast("long").alias("value_count"),
        F.avg("gdp").alias("mean_gdp"),
    )


INCOME_STATUS_TRANSITIONS_SQL = with_star("""
SELECT prev.country_status AS from_status, cur.country_status AS to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT cur.country) AS BIGINT) AS countries
FROM (SELECT * FROM income_status_panel WHERE gni IS NOT NULL) cur
JOIN (SELECT * FROM income_status_panel WHERE gni IS NOT NULL) prev
  ON cur.country = prev.country AND cur.year = prev.year + 1
GROUP BY prev.country_status, cur.country_status""")

REGION_SPENDING_TREND_SQL = with_star("""
SELECT COALESCE(r.region, 'unknown') AS region, g.year, CAST(count(DISTINCT g.country) AS BIGINT) AS areas,
       CAST(count(*) AS BIGINT) AS value_count, avg(g.gdp) AS mean_gdp
FROM (SELECT country, year, gdp FROM fact_gdp WHERE gdp IS NOT NULL) g
LEFT JOIN (SELECT DISTINCT country, COALESCE(region, 'unknown') AS region FROM dim_country) r ON g.country = r.country
GROUP BY COALESCE(r.region, 'unknown'), g.year""")

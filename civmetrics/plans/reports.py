"""Reports over the analysis frame and the data mart.

Each report is ``fn(spark, source_dir)`` and returns a small DataFrame. The
nearest-row analysis frame is built once per application and source folder
and shared by all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civmetrics.functions.columns import HIGH_INCOME, LOW_INCOME, MIDDLE_INCOME, cut, normalize_key
from civmetrics.operators.impute import fill_median
from civmetrics.operators.profiling import box_stats, describe, histogram
from civmetrics.operators.reshape import bottom_k, extremes, ordered_rank, top_k, with_scalars
from civmetrics.plans.analysis import COHORTS, cohort, cohort_condition, with_frame
from civmetrics.plans.star import with_star
from civmetrics.plans.study import study_for

#: Income tiers compared in the tier reports, in report order.
INCOME_TIERS = (LOW_INCOME, MIDDLE_INCOME, HIGH_INCOME)
#: Right-closed spending bands (% of GDP): (0, 3] Low, (3, 6] Medium, (6, 15] High.
SPENDING_BAND_EDGES = (0.0, 3.0, 6.0, 15.0)
SPENDING_BANDS = ("Low", "Medium", "High")

DESCRIBED_MEASURES = (
    "gdp", "completion_rate", "dropout_rate", "unemployment_rate",
    "number_convicted_for_intentional_homicide", "rate_per_100k_population", "latitude", "longitude",
)
MEDIAN_FILLED = (
    "completion_rate", "dropout_rate", "unemployment_rate", "gdp",
    "number_convicted_for_intentional_homicide", "rate_per_100k_population",
)
SPENDER_COLUMNS = ("country", "gdp", "completion_rate", "dropout_rate", "unemployment_rate",
                   "rate_per_100k_population")
COMPLETION_COLUMNS = ("country", "completion_rate", "dropout_rate", "gdp")

#: Area looked up when no name is given.
DEFAULT_LOOKUP_NAME = "Velmora Coast"


def _knn(spark: SparkSession, source_dir: str) -> DataFrame:
    return study_for(spark, source_dir).analysis_frame_knn


def analysis_frame_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """2021 analysis frame with gaps filled by zero and placeholder labels."""
    return study_for(spark, source_dir).analysis_frame_zero


def analysis_frame_knn(spark: SparkSession, source_dir: str) -> DataFrame:
    """2021 analysis frame with numeric gaps filled from the five nearest rows."""
    return _knn(spark, source_dir)


def median_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data mart with each numeric gap filled by its column's exact median."""
    mart = study_for(spark, source_dir).datamart().withColumn(
        "number_convicted_for_intentional_homicide",
        F.col("number_convicted_for_intentional_homicide").cast("double"))
    return fill_median(mart, MEDIAN_FILLED)


def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct countries in each analysis cohort, from one scan."""
    frame = _knn(spark, source_dir)
    aggs = []
    for i, name in enumerate(COHORTS):
        cond = cohort_condition(name)
        aggs += [F.count_if(cond).alias(f"r{i}"), F.count_distinct(F.when(cond, F.col("country"))).alias(f"d{i}")]
    wide = frame.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("cohort"), F.col(f"r{i}").cast("long").alias("rows"),
                 F.col(f"d{i}").cast("long").alias("distinct_countries"))
        for i, name in enumerate(COHORTS)
    ])).alias("_c")).select("_c.*")


def status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct countries per status of the analysis frame."""
    return _knn(spark, source_dir).groupBy("country_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("country").alias("distinct_countries"))


def zero_completion_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending-reporting rows whose completion rate is recorded as zero."""
    rows = cohort(_knn(spark, source_dir), "gdp_nonzero").where(F.col("completion_rate") == 0.0).select(
        "country", "gdp", "dropout_rate", "unemployment_rate", "country_status")
    total = rows.agg(F.count_distinct("country").alias("zero_countries"))
    return with_scalars(rows, total)


def area_lookup(spark: SparkSession, source_dir: str, name: str = DEFAULT_LOOKUP_NAME) -> DataFrame:
    """Analysis rows of one area; case and outer spaces of ``name`` do not matter."""
    key = spark.createDataFrame([(name,)], "name string").select(normalize_key("name").alias("country"))
    return _knn(spark, source_dir).join(F.broadcast(key), "country", "left_semi")


def datamart_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five mart rows by country, then every other column (NULLs first)."""
    mart = study_for(spark, source_dir).datamart()
    order = [F.col(c).asc_nulls_first() for c in mart.columns]
    top = ordered_rank(mart, order, 5, "row_number")
    return top.select(F.col("row_number").cast("int").alias("row_number"), *mart.columns)


def describe_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each analysis measure."""
    return describe(_knn(spark, source_dir), DESCRIBED_MEASURES)


def _ranked(df: DataFrame, cols) -> DataFrame:
    return df.select(F.col("rank").cast("int").alias("rank"), *cols)


def top_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five highest-spending rows of the both-non-zero cohort with companions."""
    rows = cohort(_knn(spark, source_dir), "both_nonzero").select(*SPENDER_COLUMNS)
    return _ranked(top_k(rows, "gdp", 5, [c for c in SPENDER_COLUMNS if c != "gdp"]), SPENDER_COLUMNS)


def bottom_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five lowest-spending rows of the both-non-zero cohort with companions."""
    rows = cohort(_knn(spark, source_dir), "both_nonzero").select(*SPENDER_COLUMNS)
    return _ranked(bottom_k(rows, "gdp", 5, [c for c in SPENDER_COLUMNS if c != "gdp"]), SPENDER_COLUMNS)


def spending_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top and bottom five spenders stacked, each with its side and rank."""
    both = extremes(top_spenders(spark, source_dir), bottom_spenders(spark, source_dir))
    return both.select("side", "rank", *SPENDER_COLUMNS)


def top_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rows with the highest completion rate in the both-non-zero cohort."""
    rows = cohort(_knn(spark, source_dir), "both_nonzero").select(*COMPLETION_COLUMNS)
    return _ranked(top_k(rows, "completion_rate", 5, ["country", "gdp", "dropout_rate"]), COMPLETION_COLUMNS)


def bottom_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rows with the lowest completion rate in the both-non-zero cohort."""
    rows = cohort(_knn(spark, source_dir), "both_nonzero").select(*COMPLETION_COLUMNS)
    return _ranked(bottom_k(rows, "completion_rate", 5, ["country", "gdp", "dropout_rate"]), COMPLETION_COLUMNS)


def spending_bin_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean completion and unemployment per spending band; all three bands listed."""
    rows = cohort(_knn(spark, source_dir), "gdp_nonzero").withColumn(
        "band", cut(F.col("gdp"), SPENDING_BAND_EDGES, SPENDING_BANDS)).where(F.col("band").isNotNull())
    means = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("completion_rate").alias("mean_completion_rate"),
        F.avg("unemployment_rate").alias("mean_unemployment_rate"),
    )
    bands = spark.createDataFrame([(i + 1, b) for i, b in enumerate(SPENDING_BANDS)], "band_order int, band string")
    return bands.join(F.broadcast(means), "band", "left").select(
        "band_order", "band", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "mean_completion_rate", "mean_unemployment_rate")


def spending_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending counts in fifteen equal-width bins (gdp-non-zero cohort)."""
    return histogram(cohort(_knn(spark, source_dir), "gdp_nonzero"), "gdp", 15)


def completion_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box statistics of non-zero completion for the three income tiers."""
    rows = cohort(_knn(spark, source_dir), "completion_nonzero")
    return box_stats(rows, "completion_rate", "country_status", INCOME_TIERS, "tier_order")


def income_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart status: areas, areas with spending, mean completion, r(spending, completion)."""
    mart = study_for(spark, source_dir).datamart()
    both = F.col("gdp").isNotNull() & F.col("completion_rate").isNotNull()
    agg = mart.groupBy("country_status").agg(
        F.count_distinct("country").alias("entities"),
        F.count_distinct(F.when(F.col("gdp").isNotNull(), F.col("country"))).alias("with_spending"),
        F.avg("completion_rate").alias("mean_completion"),
        F.regr_count(F.when(both, F.col("completion_rate")), F.when(both, F.col("gdp"))).alias("_n"),
        F.regr_sxy("completion_rate", "gdp").alias("_sxy"),
        F.regr_sxx("completion_rate", "gdp").alias("_sxx"),
        F.regr_syy("completion_rate", "gdp").alias("_syy"),
    )
    defined = (F.col("_n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))))
    return agg.select("country_status", F.col("entities").cast("long"), F.col("with_spending").cast("long"),
                      "mean_completion", F.when(defined, r).alias("r"))


def region_education_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean education measures, spending and conviction rate per region."""
    return _knn(spark, source_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("completion_rate").alias("mean_completion_rate"),
        F.avg("dropout_rate").alias("mean_dropout_rate"),
        F.avg("unemployment_rate").alias("mean_unemployment_rate"),
        F.avg("gdp").alias("mean_gdp"),
        F.avg("rate_per_100k_population").alias("mean_rate_per_100k"),
    )


#: Scatter series: (name, x, y, cohort).
SCATTER_SERIES = (
    ("gdp_vs_completion", "gdp", "completion_rate", "both_nonzero"),
    ("completion_vs_convictions", "completion_rate", "number_convicted_for_intentional_homicide",
     "completion_nonzero"),
    ("dropout_vs_convictions", "dropout_rate", "number_convicted_for_intentional_homicide", "all"),
)


def scatter_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long (series, country, x, y) table for scatter plots, one scan of the frame."""
    frame = _knn(spark, source_dir)
    points = frame.select(F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("series"), F.col("country").alias("country"),
            F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
            cohort_condition(c).alias("_keep"),
        )
        for name, x, y, c in SCATTER_SERIES
    ])).alias("_p")).select("_p.*")
    return points.where(F.col("_keep") & F.col("x").isNotNull() & F.col("y").isNotNull()).drop("_keep")


# ----------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of the reports, over the raw input views.

def _cohort_sql(name: str) -> str:
    gdp_ok = "gdp IS DISTINCT FROM 0"
    comp_ok = "completion_rate IS DISTINCT FROM 0"
    return {"all": "TRUE", "gdp_nonzero": gdp_ok, "completion_nonzero": comp_ok,
            "both_nonzero": f"{gdp_ok} AND {comp_ok}"}[name]


MEDIAN_FILL_SQL = with_star("SELECT country, " + ", ".join(
    f"COALESCE(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM datamart)) AS {c}"
    if c in MEDIAN_FILLED else c
    for c in ("completion_rate", "dropout_rate", "unemployment_rate", "year", "latitude", "longitude", "region",
              "subregion", "country_code", "country_status", "gdp", "number_convicted_for_intentional_homicide",
              "rate_per_100k_population")) + " FROM datamart")

COHORT_SIZES_SQL = with_frame(" UNION ALL ".join(
    f"SELECT '{c}' AS cohort, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT country) AS BIGINT) "
    f"AS distinct_countries FROM analysis_frame_knn WHERE {_cohort_sql(c)}" for c in COHORTS))

STATUS_COUNTS_SQL = with_frame(
    "SELECT country_status, count(*) AS rows, count(DISTINCT country) AS distinct_countries "
    "FROM analysis_frame_knn GROUP BY country_status")

ZERO_COMPLETION_AREAS_SQL = with_frame(f"""
SELECT country, gdp, dropout_rate, unemployment_rate, country_status,
       count(DISTINCT country) OVER () AS zero_countries
FROM analysis_frame_knn WHERE {_cohort_sql('gdp_nonzero')} AND completion_rate = 0""")

AREA_LOOKUP_SQL = with_frame(f"""
SELECT * FROM analysis_frame_knn
WHERE country = lower(regexp_replace('{DEFAULT_LOOKUP_NAME}', '^\\s+|\\s+$', '', 'g'))""")

_MART_COLUMNS = ("country", "completion_rate", "dropout_rate", "unemployment_rate", "year", "latitude", "longitude",
                 "region", "subregion", "country_code", "country_status", "gdp",
                 "number_convicted_for_intentional_homicide", "rate_per_100k_population")
DATAMART_PREVIEW_SQL = with_star(
    "SELECT CAST(row_number() OVER (ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in _MART_COLUMNS)
    + ") AS INTEGER) AS row_number, * FROM datamart ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _MART_COLUMNS) + " LIMIT 5")

DESCRIBE_FRAME_SQL = with_frame(" UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       max({c}) AS max
FROM analysis_frame_knn""" for c in DESCRIBED_MEASURES))


def _ranked_sql(cols, by: str, desc: bool, tiebreak) -> str:
    order = ", ".join([f"{by} {'DESC' if desc else 'ASC'} NULLS LAST"] + [f"{c} ASC NULLS FIRST" for c in tiebreak])
    return with_frame(f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {", ".join(cols)}
FROM analysis_frame_knn WHERE {_cohort_sql('both_nonzero')} ORDER BY {order} LIMIT 5""")


_SPENDER_TIES = [c for c in SPENDER_COLUMNS if c != "gdp"]
TOP_SPENDERS_SQL = _ranked_sql(SPENDER_COLUMNS, "gdp", True, _SPENDER_TIES)
BOTTOM_SPENDERS_SQL = _ranked_sql(SPENDER_COLUMNS, "gdp", False, _SPENDER_TIES)
TOP_COMPLETION_SQL = _ranked_sql(COMPLETION_COLUMNS, "completion_rate", True, ["country", "gdp", "dropout_rate"])
BOTTOM_COMPLETION_SQL = _ranked_sql(COMPLETION_COLUMNS, "completion_rate", False, ["country", "gdp", "dropout_rate"])


def _spending_extremes_sql() -> str:
    parts = []
    for side, desc in (("top", True), ("bottom", False)):
        order = ", ".join([f"gdp {'DESC' if desc else 'ASC'} NULLS LAST"]
                          + [f"{c} ASC NULLS FIRST" for c in _SPENDER_TIES])
        parts.append(f"""(SELECT '{side}' AS side, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank,
        {", ".join(SPENDER_COLUMNS)}
 FROM analysis_frame_knn WHERE {_cohort_sql('both_nonzero')} ORDER BY {order} LIMIT 5)""")
    return with_frame("\nUNION ALL\n".join(parts))


SPENDING_EXTREMES_SQL = _spending_extremes_sql()

SPENDING_BIN_MEANS_SQL = with_frame(f"""
SELECT b.band_order, b.band, CAST(count(f.country) AS BIGINT) AS rows,
       avg(f.completion_rate) AS mean_completion_rate, avg(f.unemployment_rate) AS mean_unemployment_rate
FROM (VALUES (1, 'Low', 0.0, 3.0), (2, 'Medium', 3.0, 6.0), (3, 'High', 6.0, 15.0)) b(band_order, band, lo, hi)
LEFT JOIN (SELECT * FROM analysis_frame_knn WHERE {_cohort_sql('gdp_nonzero')}) f
  ON f.gdp > b.lo AND f.gdp <= b.hi
GROUP BY b.band_order, b.band""")

SPENDING_HISTOGRAM_SQL = with_frame("""
SELECT b.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (b.bin - 1) * ((hi - lo) / 15.0) END AS lower,
       CASE WHEN hi = lo THEN lo WHEN b.bin = 15 THEN hi ELSE lo + b.bin * ((hi - lo) / 15.0) END AS upper,
       CAST((SELECT count(*) FROM placed p WHERE p.bin = b.bin) AS BIGINT) AS rows
FROM hist_bins b, hist_bounds""", f"""hist_values AS (
  SELECT gdp FROM analysis_frame_knn WHERE {_cohort_sql('gdp_nonzero')} AND gdp IS NOT NULL),
hist_bounds AS (SELECT min(gdp) AS lo, max(gdp) AS hi FROM hist_values HAVING count(*) > 0),
hist_bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 16) t(i)),
placed AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(CAST(floor((gdp - lo) / ((hi - lo) / 15.0)) AS INTEGER) + 1, 15) END AS bin
  FROM hist_values, hist_bounds)""")

COMPLETION_BOX_STATS_SQL = with_frame("""
SELECT t.tier_order, t.country_status, CAST(count(v.c) AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(CASE WHEN v.c >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.c END) AS whisker_low,
       max(CASE WHEN v.c <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.c END) AS whisker_high,
       CAST(count(CASE WHEN v.c < q.q1 - 1.5 * (q.q3 - q.q1) OR v.c > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END)
            AS BIGINT) AS outliers
FROM (VALUES (1, 'Low Income'), (2, 'Middle Income'), (3, 'High Income')) t(tier_order, country_status)
LEFT JOIN box_values v ON v.country_status = t.country_status
LEFT JOIN box_quartiles q ON q.country_status = t.country_status
GROUP BY t.tier_order, t.country_status, q.q1, q.median, q.q3""", f"""box_values AS (
  SELECT country_status, completion_rate AS c FROM analysis_frame_knn
  WHERE {_cohort_sql('completion_nonzero')} AND completion_rate IS NOT NULL),
box_quartiles AS (
  SELECT country_status, quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS median,
         quantile_cont(c, 0.75) AS q3 FROM box_values GROUP BY country_status)""")

INCOME_TIER_SUMMARY_SQL = with_star("""
SELECT country_status, CAST(count(DISTINCT country) AS BIGINT) AS entities,
       CAST(count(DISTINCT CASE WHEN gdp IS NOT NULL THEN country END) AS BIGINT) AS with_spending,
       avg(completion_rate) AS mean_completion,
       CASE WHEN regr_count(completion_rate, gdp) >= 2 AND regr_sxx(completion_rate, gdp) > 0
                 AND regr_syy(completion_rate, gdp) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(completion_rate, gdp)
                 / sqrt(regr_sxx(completion_rate, gdp) * regr_syy(completion_rate, gdp)))) END AS r
FROM datamart GROUP BY country_status""")

REGION_EDUCATION_SUMMARY_SQL = with_frame("""
SELECT region, count(*) AS rows, avg(completion_rate) AS mean_completion_rate, avg(dropout_rate) AS mean_dropout_rate,
       avg(unemployment_rate) AS mean_unemployment_rate, avg(gdp) AS mean_gdp,
       avg(rate_per_100k_population) AS mean_rate_per_100k
FROM analysis_frame_knn GROUP BY region""")

SCATTER_SERIES_SQL = with_frame("\nUNION ALL\n".join(
    f"SELECT '{name}' AS series, country, CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y "
    f"FROM analysis_frame_knn WHERE {_cohort_sql(c)} AND {x} IS NOT NULL AND {y} IS NOT NULL"
    for name, x, y, c in SCATTER_SERIES))

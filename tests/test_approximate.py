"""Approximate reports stay inside their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civmetrics.plans import homicide, panel, star
from civmetrics.sources.tables import read_source
from tests.conftest import sample_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_describe_rank_error_within_one_percent(spark, folder):
    src = sample_dir(folder)
    got = {r["year"]: r for r in panel.approx_describe(spark, src).collect()}
    gdp = star.fact_gdp(read_source(spark, src, "education_spending")).where(F.col("gdp").isNotNull())
    by_year = {}
    for r in gdp.select("year", "gdp").collect():
        by_year.setdefault(r["year"], []).append(r["gdp"])
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        vals = np.sort(np.array(values))
        n = len(vals)
        row = got[year]
        assert row["count"] == n and row["min"] == vals[0] and row["max"] == vals[-1]
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo = np.searchsorted(vals, row[name], side="left") + 1
            hi = np.searchsorted(vals, row[name], side="right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reporting_areas_within_five_percent(spark, folder):
    src = sample_dir(folder)
    got = {(r["year"], r["indicator"]): r for r in homicide.approx_reporting_areas(spark, src).collect()}
    exact = (read_source(spark, src, "homicide_records").where(F.col("value").isNotNull())
             .groupBy("year", "indicator").agg(F.count(F.lit(1)).alias("rows"),
                                               F.count_distinct("country").alias("areas")).collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r["year"], r["indicator"])]
        assert g["rows"] == r["rows"]
        assert abs(g["areas"] - r["areas"]) <= 0.05 * r["areas"]

"""Plan shape guards: pushed-down scans, no all-pairs joins, no row-at-a-time Python."""

import re

import pytest
from pyspark.sql import functions as F

from civmetrics.operators.reshape import melt_years
from civmetrics.plans import checks, panel
from civmetrics.plans.study import Study
from tests.conftest import sample_dir


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scans_only_needed_columns_and_year(spark):
    plan = executed_plan(Study(spark, sample_dir("sf0.001")).datamart())
    assert "ReadSchema: struct<country_name:string,y2021:string>" in plan
    assert re.search(r"\(year#\d+ = 2021\)", plan)  # the snapshot-year filter sits on the homicide scan


def test_wide_yearly_rows_are_not_broadcast(spark):
    plan = executed_plan(panel.spending_income_correlation_by_year(spark, sample_dir("sf0.001")))
    assert re.search(r"SortMergeJoin \[country_name#\d+\], \[country_name#\d+\], Inner", plan)
    assert "Inner, BuildLeft" not in plan and "Inner, BuildRight" not in plan


def test_a_melted_table_read_twice_is_shuffled_once(spark):
    wide = spark.createDataFrame([("a", 1.0, 2.0), ("b", None, 3.0)], "n string, y2020 double, y2021 double")
    sums = melt_years(wide, ["n"], {2020: "y2020", 2021: "y2021"}, "v", "double").groupBy("n").agg(F.sum("v").alias("v"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else shared parts show only while running
    try:
        plan = executed_plan(sums.where("v > 3").unionByName(sums.where("v <= 3")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "ReusedExchange" in plan


def test_only_revised_figures_are_grouped_by_all_descriptors(spark):
    plan = executed_plan(checks.homicide_revisions(spark, sample_dir("sf0.001")))
    assert re.search(r"ShuffledHashJoin \[_hash#\d+L\], \[_hash#\d+L\], LeftSemi, BuildRight", plan)


def test_areas_are_not_told_apart_for_every_year(spark):
    """Names on one row are counted as they are; grouping every name of every year takes memory without need."""
    for query, by in ((panel.spending_by_status_year, "country_status"), (panel.region_spending_trend, "region")):
        plan = re.sub(r"#\d+L?", "", query(spark, sample_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString())
        assert f"keys=[year, {by}, country]" not in plan and f"keys=[{by}, year, country]" not in plan

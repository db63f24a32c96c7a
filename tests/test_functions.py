"""Column functions and imputation on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from civmetrics.functions.columns import (
    composite_key,
    cut,
    income_status,
    normalize_key,
    parse_decimal_text,
    round_half_even,
)
from civmetrics.operators.impute import fill_median, knn_impute


def test_income_status_edges(spark):
    vals = [1136.0, 1137.0, 13844.0, 13845.0, 13846.0, 13847.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "gni double")
    got = [r[0] for r in df.select(income_status(F.col("gni"), F.lit(False))).collect()]
    assert got == ["Low Income", "Middle Income", "Middle Income", "Low Income", "Low Income", "High Income",
                   "Low Income"]
    assert df.select(income_status(F.col("gni"), F.lit(True))).distinct().collect()[0][0] == "Conflict Zone"


def test_cut_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 3.0, 3.01, 6.0, 15.0, 15.01)], "v double")
    got = [r[0] for r in df.select(cut(F.col("v"), (0, 3, 6, 15), ("Low", "Medium", "High"))).collect()]
    assert got == [None, "Low", "Medium", "Medium", "High", None]


def test_round_half_even_matches_pandas(spark):
    df = spark.createDataFrame([(v,) for v in (0.125, 1.015, 2.675, 8.345)], "v double")
    assert [r[0] for r in df.select(round_half_even("v")).collect()] == [0.12, 1.01, 2.68, 8.35]


def test_parse_decimal_text_and_keys(spark):
    texts = ["4,25", "4.25", "0", "..", "", " ", " 3,5 ", None, "1,2,3", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_text("t")).collect()]
    assert got == [4.25, 4.25, 0.0, None, None, None, 3.5, None, None, None]
    names = spark.createDataFrame([("  Élan Vale \t",), ("ARDEN",)], "n string")
    assert [r[0] for r in names.select(normalize_key("n")).collect()] == ["élan vale", "arden"]
    keys = spark.createDataFrame([("a", 2021), (None, 2021)], "c string, y int")
    assert [r[0] for r in keys.select(composite_key("c", "y")).collect()] == ["a_2021", None]


def test_knn_impute_small_example(spark):
    rows = [("r1", 1.0, 10.0, None), ("r2", 2.0, 12.0, 100.0), ("r3", None, 15.0, 130.0),
            ("r4", 9.0, 40.0, 400.0), ("r5", None, None, None)]
    df = spark.createDataFrame(rows, "country string, a double, b double, c double")
    out = {r["country"]: r for r in knn_impute(df, ["a", "b", "c"], k=2, block_rows=2).collect()}
    assert out["r1"]["c"] == pytest.approx(115.0)
    assert out["r3"]["a"] == pytest.approx(1.5)
    assert (out["r5"]["a"], out["r5"]["b"], out["r5"]["c"]) == pytest.approx((4.0, 19.25, 210.0))
    assert out["r2"]["a"] == 2.0 and out["r4"]["c"] == 400.0


def test_knn_impute_counts_copies_and_keeps_rows(spark):
    rows = [("a", 1.0, 1.0)] * 3 + [("b", 5.0, 50.0), ("c", 1.0, None), ("c", 1.0, None)]
    df = spark.createDataFrame(rows, "country string, x double, y double")
    out = knn_impute(df, ["x", "y"], k=3).collect()
    assert len(out) == 6
    filled = [r["y"] for r in out if r["country"] == "c"]
    assert filled == [1.0, 1.0]


def test_fill_median(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0), (3.0, 4.0), (10.0, None)], "a double, b double")
    got = fill_median(df, ["a", "b"]).collect()
    assert [r["a"] for r in got] == [1.0, 3.0, 3.0, 10.0]
    assert [r["b"] for r in got] == [3.0, 2.0, 4.0, 3.0]


def test_knn_impute_within_groups(spark):
    rows = [("a1", "north", 1.0, 10.0), ("a2", "north", 1.1, None),
            ("b1", "south", 1.05, 99.0), ("b2", "south", 5.0, None)]
    df = spark.createDataFrame(rows, "country string, region string, x double, y double")
    everywhere = {r["country"]: r["y"] for r in knn_impute(df, ["x", "y"], k=1).collect()}
    grouped = {r["country"]: r["y"] for r in knn_impute(df, ["x", "y"], k=1, partition_by="region").collect()}
    assert everywhere["a2"] == 99.0 and grouped["a2"] == 10.0
    assert grouped["b2"] == 99.0

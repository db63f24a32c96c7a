"""Reshaping, joining, profiling, quality rules and file round trips on small inputs."""

import tempfile

from pyspark.sql import functions as F
from civmetrics.operators.quality import (
    column_exists,
    foreign_key_check,
    in_set,
    length_between,
    not_null,
    primary_key_check,
    unique,
    validate_table,
)
from civmetrics.operators.reshape import (
    melt_years,
    merge_normalized,
    pair_measures,
    rename,
    snake_case_columns,
)
from civmetrics.sources.files import read_csv, write_csv


def test_melt_keeps_nulls_and_counts(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", None, None)], "n string, y2020 double, y2021 double")
    long = melt_years(df, ["n"], {2020: "y2020", 2021: "y2021"}, "v", "double")
    assert long.count() == 4
    assert long.where("n = 'a' AND year = 2020").collect()[0]["v"] == 1.0


def test_pair_measures_is_a_left_join_with_bag_semantics(spark):
    left = spark.createDataFrame([("k", 1.0), ("k", 1.0), ("z", 5.0)], "key string, value double")
    right = spark.createDataFrame([("k", 0.1), ("k", 0.2), ("q", 9.0)], "key string, value double")
    got = sorted(pair_measures(left, right, ["key"], "value", "l", "r").collect())
    want = sorted(left.withColumnRenamed("value", "l").join(right.withColumnRenamed("value", "r"), "key", "left")
                  .collect())
    assert got == want and len(got) == 5


def test_merge_normalized_matches_case_and_padding(spark):
    base = spark.createDataFrame([("  Arden ", 1), ("borea", 2), (None, 3)], "country string, a int")
    other = spark.createDataFrame([("ARDEN", 10, 7), (None, 30, 8)], "country string, b int, a int")
    out = {r["a_x"]: r for r in merge_normalized(base, [other], "country").collect()}
    assert out[1]["country"] == "arden" and out[1]["b"] == 10 and out[1]["a_y"] == 7
    assert out[2]["b"] is None
    assert out[3]["b"] == 30  # missing keys match each other, as in a pandas merge


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2)], "`Country Name` int, `Unit of measurement` int")
    snake = snake_case_columns(df)
    assert snake.columns == ["country_name", "unit_of_measurement"]
    assert rename(snake, {"country_name": "country", "absent": "x"}).columns == ["country", "unit_of_measurement"]


def test_quality_rules_fail_on_bad_rows(spark):
    # Made-up rows, each breaking one rule.
    dim = spark.createDataFrame([("X", "Rich"), ("Arden", "High Income"), ("Arden", None)],
                                "country string, country_status string")
    rules = [column_exists("country_status"), column_exists("missing"), length_between("country", 2),
             in_set("country_status", ["High Income", "Low Income"]), not_null("country_status"),
             unique("country")]
    got = {(r["check_name"], r["column_name"]): r for r in validate_table("dim", dim, rules).collect()}
    assert got[("column_exists", "country_status")]["success"] is True
    assert got[("column_exists", "missing")]["success"] is False
    assert got[("length_at_least_2", "country")]["unexpected_count"] == 1
    in_set_row = got[("in_set", "country_status")]
    assert (in_set_row["unexpected_count"], in_set_row["missing_count"]) == (1, 1)
    assert in_set_row["unexpected_percent"] == 50.0
    assert got[("not_null", "country_status")]["unexpected_percent"] == 100.0 / 3
    assert got[("unique", "country")]["unexpected_count"] == 2
    pk = primary_key_check("dim", dim, "country").collect()[0]
    assert (pk["duplicated_rows"], pk["null_keys"], pk["success"]) == (2, 0, False)
    fact = spark.createDataFrame([("Arden",), ("Nowhere",), ("Nowhere",), (None,)], "country string")
    fk = foreign_key_check("fact", fact, "country", dim, "country").collect()[0]
    assert (fk["fact_rows"], fk["orphan_rows"], fk["orphan_countries"], fk["success"]) == (4, 2, 1, False)


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up rows with separators, quotes, padding and a line break inside values.
    rows = [("World, total", 'say "hi"', 1.5), ("  padded  ", "line\nbreak", None), ("plain", "", 2.0)]
    df = spark.createDataFrame(rows, "name string, note string, v double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(df, f"{folder}/out", single_file=True, sep=";")
    back = read_csv(spark, f"{folder}/out", schema=df.schema, sep=";", multiline=True)
    got = sorted(back.collect(), key=lambda r: r["name"])
    want = sorted(df.collect(), key=lambda r: r["name"])
    assert [(r["name"], r["v"]) for r in got] == [(r["name"], r["v"]) for r in want]
    assert [r["note"] for r in got if r["name"] == "World, total"] == ['say "hi"']
    assert [r["note"] for r in got if r["name"] == "  padded  "] == ["line\nbreak"]


def test_replicate_spreads_large_counts(spark):
    from civmetrics.operators.reshape import replicate
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25)], "k string, n int")
    out = replicate(df, "n", chunk=4)
    got = {r["k"]: r["cnt"] for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("cnt")).collect()}
    assert got == {"a": 3, "c": 25}
    assert out.columns == ["k", "n"]

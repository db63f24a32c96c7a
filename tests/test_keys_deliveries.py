"""Enforced keys and delivery profiles against SQL and plain pandas."""

import math
import tempfile

import pandas as pd
import pytest

from civmetrics.plans import deliveries, keys
from civmetrics.plans.study import Study
from civmetrics.sources.tables import read_source
from civmetrics.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sample_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_set_aside_match_sql(spark, folder):
    src = sample_dir(folder)
    assert_same_rows(keys.enforce_star_keys(spark, src), duck_for(src).sql(keys.ENFORCE_STAR_KEYS_SQL))


def test_every_row_is_loaded_or_set_aside_once(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    study = Study(spark, sample_dir("odd"))
    keys.load_with_keys(study, warehouse)
    for name, rows in study.star_tables().items():
        both = warehouse.parts(f"keyed_{name}")
        assert both.drop("part").exceptAll(rows).count() == 0 and both.count() == rows.count()
        loaded = both.where("part = 'loaded'")
        assert loaded.count() == loaded.select(keys.KEYS[name]).distinct().count()


def test_gate_reasons(spark):
    rows = [("a", "k1", 1), ("a", "k1", 1), ("a", "k2", 1), ("a", "k2", 2), ("b", "k3", 1), (None, "k4", 1), ("a", None, 1)]
    facts = spark.createDataFrame(rows, "country string, k string, v int")
    found = sorted((r.k or "", r.v, r.outcome) for r in keys.gate(facts, "k", spark.createDataFrame([("a",)], "country string")).collect())
    assert found == [("", 1, "loaded"), ("k1", 1, "copy"), ("k1", 1, "loaded"), ("k2", 1, "repeated key"), ("k2", 2, "repeated key"),
                     ("k3", 1, "unknown country"), ("k4", 1, "unknown country")]


def check_profile(found, records):
    """Exact counts and extremes, areas within 5 % and quartiles within a hundredth of the ranks."""
    expected = {(y, u) for y in records.year.unique() for u in records[records.year <= y].unit_of_measurement.unique()}
    assert {(r.year, r.unit_of_measurement) for r in found} == expected and len(found) == len(expected)
    for r in found:
        rows = records[(records.year <= r.year) & (records.unit_of_measurement == r.unit_of_measurement)]
        values = rows.value.dropna().sort_values().to_numpy()
        assert (r.row_count, r.missing_values) == (len(rows), rows.value.isna().sum())
        assert (r.min_value, r.max_value) == ((values[0], values[-1]) if len(values) else (None, None))
        assert abs(r.areas - rows.country.nunique()) <= 0.05 * rows.country.nunique()
        for p, value in ((0.25, r.q25), (0.5, r["median"]), (0.75, r.q75)):
            if len(values):
                rank, slack = math.ceil(p * len(values)), 0.01 * len(values)
                assert values.searchsorted(value, "left") + 1 - slack <= rank <= values.searchsorted(value, "right") + slack
            else:
                assert value is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_of_all_deliveries(spark, folder):
    src = sample_dir(folder)
    check_profile(deliveries.profile_after_each_delivery(spark, src).collect(), pd.read_parquet(f"{src}/homicide_records.parquet"))


def test_a_new_delivery_leaves_stored_summaries_alone(spark):
    src = sample_dir("sf0.001")
    profile = deliveries.DeliveryProfile(Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    assert profile.profile() is None
    records = read_source(spark, src, "homicide_records")
    profile.add(records.where("year < 2020"))
    before = set(profile.warehouse.parts(profile.name).inputFiles())
    profile.add(records.where("year >= 2020"))
    assert before < set(profile.warehouse.parts(profile.name).inputFiles())
    check_profile(profile.profile().collect(), pd.read_parquet(f"{src}/homicide_records.parquet"))


def test_rows_without_a_key_are_alike_in_every_country(spark):
    facts = spark.createDataFrame([("a", None, 1), ("b", None, 1), ("b", "k", 1)], "country string, k string, v int")
    known = spark.createDataFrame([("a",), ("b",)], "country string")
    found = sorted((r.country, r.k or "", r.outcome) for r in keys.gate(facts, "k", known).collect())
    assert found == [("a", "", "repeated key"), ("b", "", "repeated key"), ("b", "k", "loaded")]


def test_spending_moves_as_whole_rows_not_as_facts(spark):
    facts = keys.spending_facts(read_source(spark, sample_dir("sf0.001"), "education_spending"))
    grouped = facts.groupBy("country", "year", "gdp", "country_year").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")]

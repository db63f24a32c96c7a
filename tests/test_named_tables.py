"""Tables read by name, the findings sheet, and what a database is asked for."""

import re

import duckdb
import pytest

from civmetrics.plans import loading, star
from civmetrics.sources.jdbc import jdbc_source, split_predicates, split_query
from civmetrics.sources.schemas import CURATED_SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sample_dir


def test_tables_are_read_by_name_and_replaced(spark):
    for folder in ("sf0.001", "odd"):
        src = sample_dir(folder)
        found = loading.publish_named_tables(spark, src).collect()
        assert [(r.table_name, r.column_name, r.data_type) for r in found] == [
            (name, f.name, f.dataType.simpleString()) for name, schema in CURATED_SCHEMAS.items() for f in schema.fields]
        assert_same_rows(spark.table("default.dim_country"), duck_for(src).sql(star.DIM_COUNTRY_SQL))
        counts = {r.column_name: r for r in found if r.table_name == "datamart"}
        mart = duck_for(src).sql(star.DATAMART_SQL).df()
        assert counts["gdp"].row_count == len(mart)
        assert counts["gdp"].non_null_count == mart.gdp.notna().sum()


def test_database_source_is_a_table_or_a_query():
    assert jdbc_source("selected_areas", None) == "selected_areas"
    assert jdbc_source(None, "WITH a AS (SELECT 1) SELECT * FROM a;") == "(WITH a AS (SELECT 1) SELECT * FROM a) AS q"
    with pytest.raises(ValueError):
        jdbc_source(None, None)


@pytest.mark.parametrize("keys", [
    "range(1000)", "(SELECT CASE WHEN range < 700 THEN 5 WHEN range <= 950 THEN range END AS range FROM range(1000))",
    "(SELECT chr(39) || range AS range FROM range(90))", "(SELECT 1 AS range WHERE false)"])
def test_parallel_reads_cover_every_row_once(keys):
    con = duckdb.connect()
    points = [r[0] for r in con.sql(split_query(f"{keys} AS t", "range", 6)).fetchall()]
    counts = [con.sql(f"SELECT count(*) FROM {keys} AS t WHERE {p}").fetchall()[0][0] for p in split_predicates("range", points)]
    assert sum(counts) == con.sql(f"SELECT count(*) FROM {keys} AS t").fetchall()[0][0]
    if keys == "range(1000)":
        assert len(counts) == 6 and max(counts) - min(counts) <= 1

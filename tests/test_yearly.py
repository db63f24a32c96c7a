"""Yearly panel and the reports on it, against SQL, pandas and small worked rows."""

import numpy as np
import pytest

from civmetrics.plans import yearly
from civmetrics.sources.schemas import RAW_SCHEMAS
from civmetrics.sources.tables import SourceTables
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sample_dir

CASES = [
    (yearly.build_yearly_panel, yearly.YEARLY_PANEL_SQL),
    (yearly.fill_yearly_gaps, yearly.YEARLY_SERIES_SQL),
    (yearly.completion_by_spending_decile, yearly.COMPLETION_BY_SPENDING_DECILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_yearly_job_matches_sql(spark, folder, job, sql):
    src = sample_dir(folder)
    assert_same_rows(job(spark, src), duck_for(src).sql(sql))


def test_gaps_lie_on_the_line_between_reported_years(spark):
    columns = "country string, year int, " + ", ".join(f"{m} double" for m in yearly.SERIES)
    rows = [("a", 2000, 10.0, None, 0.0, None, None), ("a", 2004, 20.0, None, 3.0, None, None)]
    found = yearly.filled_series(spark.createDataFrame(rows, columns)).orderBy("measure", "year").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("completion_rate", 2000, 10.0, False), ("completion_rate", 2001, 12.5, True), ("completion_rate", 2002, 15.0, True),
        ("completion_rate", 2003, 17.5, True), ("completion_rate", 2004, 20.0, False), ("gdp", 2004, 3.0, False)]


def test_lagged_correlations_match_pandas(spark):
    src = sample_dir("sf0.001")
    panel = duck_for(src).sql(yearly.YEARLY_PANEL_SQL).df()
    found = yearly.spending_lag_effect(spark, src).collect()
    assert len(found) == 33
    for row in found:
        later = panel[["country", "year", row.outcome]].assign(year=panel.year - row.lag)
        both = panel.loc[panel.gdp.fillna(0) != 0, ["country", "year", "gdp"]].merge(later, on=["country", "year"]).dropna()
        assert row.n == len(both)
        assert row.r == pytest.approx(both.gdp.corr(both[row.outcome]), abs=1e-9)
        assert 0 <= row.p <= 1


def test_fixed_effects_match_a_fit_with_one_intercept_per_area(spark):
    src = sample_dir("sf0.001")
    panel = duck_for(src).sql(yearly.YEARLY_PANEL_SQL).df()
    found = {(r.outcome, r.term): r for r in yearly.panel_fixed_effects(spark, src).collect()}
    assert len(found) == 9
    for outcome in yearly.OUTCOMES:
        rows = panel[panel.gdp.fillna(0) != 0].dropna(subset=["gni", outcome])
        areas = np.unique(rows.country, return_inverse=True)[1]
        design = np.column_stack([rows.gdp, rows.gni / 1e4, rows.year - 2000, np.eye(areas.max() + 1)[areas]])
        fit, *_ = np.linalg.lstsq(design, rows[outcome].to_numpy(), rcond=None)
        free = len(rows) - areas.max() - 4
        variance = np.sum((rows[outcome] - design @ fit) ** 2) / free
        errors = np.sqrt(variance * np.diag(np.linalg.pinv(design.T @ design)))
        for at, (term, scale) in enumerate(zip(yearly.TERMS, (1, 1e4, 1))):
            row = found[outcome, term]
            assert (row.n_rows, row.n_areas) == (len(rows), areas.max() + 1)
            assert row.coefficient * scale == pytest.approx(fit[at], rel=1e-6, abs=1e-9)
            assert row.std_error * scale == pytest.approx(errors[at], rel=1e-6)


@pytest.mark.parametrize("together", [False, True])
def test_panel_counts_repeated_and_nameless_rows_once(spark, together):
    tables = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    rows = [("A ", "X", 2000, 10, 20, None, 1), ("a", "X", 2000, 10, 20, 2, 4), ("a", "Y", 2000, 40, 50, 2, 4), (None, None, 2000, 7, 7, 1, 1),
            ("b", "Z", 2000, None, 5, None, None)]
    tables["education_history"] = spark.createDataFrame(rows * 2, RAW_SCHEMAS["education_history"])
    found = yearly.yearly_panel(SourceTables(spark, "", tables), together).select("country", "year", "completion_rate", "dropout_rate", "gdp")
    assert {tuple(r) for r in found.collect()} == {("a", 2000, 30.0, 3.0, None), (None, 2000, 7.0, 1.0, None)}
    assert found.count() == 2


def test_series_stay_in_as_many_tasks_as_set(spark):
    """Merged by their compressed size, unfolded series outgrow a task's memory."""
    columns = "country string, year int, " + ", ".join(f"{m} double" for m in yearly.SERIES)
    panel = spark.createDataFrame([(str(i), 2000, 1.0, None, None, None, None) for i in range(100)], columns)
    assert yearly.filled_series(panel).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_series_are_shuffled_as_whole_panel_rows(spark):
    """One row per area and year is moved, not one for each of its figures."""
    columns = "country string, year int, " + ", ".join(f"{m} double" for m in yearly.SERIES)
    plan = yearly.filled_series(spark.createDataFrame([], columns))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate inline") < plan.index("Exchange")


def test_deciles_read_the_spending_text_once(spark):
    plan = yearly.completion_by_spending_decile(spark, sample_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "y1960" not in plan and "regexp_replace(translate(" not in plan

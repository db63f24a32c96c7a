"""Missing figures, spending efficiency, spending thresholds and forecasts against SQL and plain versions."""

import numpy as np
import pytest

from civmetrics.plans import forecast, gaps, spending, yearly
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sample_dir

CASES = [
    (gaps.explain_datamart_gaps, gaps.EXPLAIN_DATAMART_GAPS_SQL),
    (spending.spending_efficiency, spending.SPENDING_EFFICIENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    src = sample_dir(folder)
    assert_same_rows(job(spark, src), duck_for(src).sql(sql))


def test_least_spending_with_ties(spark):
    random = np.random.default_rng(5)
    rows = [(f"a{i}", 2000 + i % 2, float(g), float(c), float(d))
            for i, (g, c, d) in enumerate(random.integers(1, 9, size=(150, 3)))]
    table = spark.createDataFrame(rows, "country string, year int, gdp double, completion_rate double, dropout_rate double")
    found = {r.country: (r.least_gdp, r.model_country) for r in spending.least_spending(table).collect()}
    assert found == {r[0]: min((m[2], m[0]) for m in rows if m[1] == r[1] and m[3] >= r[3] and m[4] <= r[4]) for r in rows}


def bend_errors(x, y):
    """Squared error of the fit with a bend at each allowed value of ``x``."""
    found = {}
    for c in np.unique(x):
        if 10 * min((x < c).sum(), (x > c).sum()) >= len(x):
            design = np.column_stack([np.ones(len(x)), np.minimum(x, c), np.maximum(x - c, 0)])
            fit = np.linalg.lstsq(design, y, rcond=None)[0]
            found[c] = ((y - design @ fit) ** 2).sum(), fit
    return found


def test_threshold_is_the_best_of_all_values(spark):
    src = sample_dir("sf0.001")
    panel = duck_for(src).sql(yearly.YEARLY_PANEL_SQL).df()
    found = {r.outcome: r for r in spending.spending_threshold(spark, src).collect()}
    assert set(found) == set(yearly.OUTCOMES)
    for outcome, row in found.items():
        rows = panel[panel.gdp > 0].dropna(subset=[outcome])
        x, y = rows.gdp.to_numpy(float), rows[outcome].to_numpy(float)
        tried = bend_errors(x, y)
        assert row.n == len(x)
        assert row.sse == pytest.approx(min(e for e, _ in tried.values()), rel=1e-6)
        error, fit = tried[row.threshold]
        assert (row.sse, row.slope_below, row.slope_above) == pytest.approx((error, fit[1], fit[2]), rel=1e-6)
        line = np.polyfit(x, y, 1)
        assert row.line_sse == pytest.approx(((y - np.polyval(line, x)) ** 2).sum(), rel=1e-6)


def test_threshold_needs_rows_on_both_sides(spark):
    points = [("flat", 2.0, float(i)) for i in range(5)] + [("bent", float(i), float(min(i, 6))) for i in range(1, 13)]
    found = {r.outcome: r for r in spending.bent_line(spark.createDataFrame(points, "outcome string, x double, y double")).collect()}
    assert tuple(found["flat"])[1:] == (5, None, None, None, None, None)
    assert found["bent"].threshold == 6
    assert (found["bent"].slope_below, found["bent"].slope_above, found["bent"].sse) == pytest.approx((1, 0, 0), abs=1e-9)


def plain_forecast(x):
    """Forecasts and error of one series, weights tried one pair after the other."""
    tried = []
    for a in range(1, 10):
        for b in range(1, 10):
            level, trend, total = x[1], x[1] - x[0], 0.0
            for now in x[2:]:
                expected = level + trend
                total += (now - expected) ** 2
                before, level = level, a / 10 * now + (1 - a / 10) * expected
                trend = b / 10 * (level - before) + (1 - b / 10) * trend
            tried.append((total, level, trend))
    least = min(t[0] for t in tried)
    total, level, trend = next(t for t in tried if t[0] <= least * (1 + 1e-9))
    return [level + h * trend for h in range(1, 6)], (total / (len(x) - 2)) ** 0.5


def test_forecasts_match_a_plain_version(spark):
    src = sample_dir("sf0.001")
    series = {}
    for row in duck_for(src).sql(yearly.YEARLY_SERIES_SQL).df().sort_values("year").itertuples():
        series.setdefault((row.country, row.measure), []).append((row.year, row.value))
    series = {key: cells for key, cells in series.items() if len(cells) >= 3}
    found = {(r.country, r.measure, r.year): (r.forecast, r.error) for r in forecast.forecast_yearly_series(spark, src).collect()}
    assert len(found) == 5 * len(series) > 0
    for (country, measure), cells in series.items():
        values, error = plain_forecast([v for _, v in cells])
        for ahead, value in enumerate(values, 1):
            assert found[country, measure, cells[-1][0] + ahead] == pytest.approx((value, error), rel=1e-9, abs=2e-6)


def test_forecast_of_short_and_straight_series(spark):
    rows = [("short", "gdp", 2000 + i, 1.0) for i in range(2)] + [("straight", "gdp", 2000 + i, 2.0 * i) for i in range(3)]
    found = forecast.forecasts(spark.createDataFrame(rows, "country string, measure string, year int, value double"))
    assert sorted(map(tuple, found.collect())) == [("straight", "gdp", 2002 + h, 4.0 + 2 * h, 0.0) for h in range(1, 6)]

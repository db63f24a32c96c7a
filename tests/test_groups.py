"""Groups of areas: profiles against SQL, and the rule that each area is nearest to its own group's mean."""

import numpy as np
import pytest

from civmetrics.plans import groups, yearly
from tests.conftest import duck_for, sample_dir


def assert_nearest(rows):
    """Every row is nearest to the mean of its own group, and groups rise with the first measure."""
    profiles = np.array([r[2:] for r in rows], float)
    spread = profiles.std(axis=0)
    scaled = (profiles - profiles.mean(axis=0)) / np.where(spread > 0, spread, 1)
    number = np.array([r.group_no for r in rows])
    centres = np.stack([scaled[number == k].mean(axis=0) for k in range(1, number.max() + 1)])
    distance = ((scaled[:, None] - centres) ** 2).sum(axis=2)
    own = distance[np.arange(len(rows)), number - 1]
    assert (own > distance.min(axis=1) + 1e-9).sum() <= len(rows) / 1000
    means = [profiles[number == k, 0].mean() for k in range(1, number.max() + 1)]
    assert means == sorted(means)
    return set(number)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_areas_are_nearest_to_their_group(spark, folder):
    src = sample_dir(folder)
    rows = groups.area_groups(spark, src).orderBy("country").collect()
    panel = duck_for(src).sql(yearly.YEARLY_PANEL_SQL).df()
    means = panel.assign(gdp=panel.gdp.where(panel.gdp != 0)).groupby("country")[list(groups.PROFILE)].mean().dropna()
    assert {r.country for r in rows} == set(means.index)
    assert np.allclose([r[2:] for r in rows], means.loc[[r.country for r in rows]])
    assert assert_nearest(rows) == {1, 2, 3, 4}


@pytest.mark.parametrize("values,expected", [
    ([1.0] * 5, {1}), ([1.0, 1.0, 9.0], {1, 2}), ([0.0, 0.0, 0.0, 1e9, 1.0, 2.0, 3.0], {1, 2, 3, 4}), ([], set())])
def test_few_profiles_and_outliers(spark, values, expected):
    profiles = spark.createDataFrame([(f"a{i}", v, 7.0) for i, v in enumerate(values)], "country string, x double, y double")
    rows = groups.grouped(profiles, "country", ("x", "y")).select("country", "group_no", "x", "y").collect()
    assert (assert_nearest(rows) if rows else set()) == expected


def test_a_round_does_not_sort(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "country string, x double")
    found = groups._round(rows, ["x"], [(1.0,), (2.0,)], [(0.0,), (9.0,)])
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 0, 1.0), (1, 1, 1, 2.0)]

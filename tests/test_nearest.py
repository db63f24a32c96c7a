"""The box index of the nearest-row fill against all pairs, on random measures made up for the tests."""

import time
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np

from civmetrics.operators import nearest
from civmetrics.operators.impute import knn_impute
from civmetrics.operators.materialize import materialize, store
from civmetrics.operators.nearest import Boxes, Splits, nearest_donors


def made_up(n, seed):
    """Measures of very different spread, some whole numbers with many ties, with gaps everywhere."""
    random = np.random.default_rng(seed)
    points = np.stack([random.integers(0, 9, n), random.integers(0, 101, n), random.exponential(5000, n).round(), random.normal(size=n)], axis=1).astype(float)
    points[random.random(points.shape) < 0.3] = np.nan
    return points


def test_fill_matches_all_pairs(spark):
    points = made_up(700, 3)
    names = [f"n{i % 300:03d}" for i in range(len(points))]
    rows = [(name, *[None if np.isnan(x) else float(x) for x in p]) for name, p in zip(names, points)]
    expected = {}
    for i, p in enumerate(points):
        filled = p.copy()
        for c in np.flatnonzero(np.isnan(p)):
            found = []
            for j, q in enumerate(points):
                shared = ~np.isnan(p) & ~np.isnan(q)
                if j != i and not np.isnan(q[c]) and shared.any():
                    found.append((float(sum((p - q)[shared]**2)) * 4 / shared.sum(), names[j], q[c]))
            known = points[:, c][~np.isnan(points[:, c])]
            filled[c] = np.mean([v for _, _, v in sorted(found)[:5]]) if found else known.mean()
        expected.setdefault(names[i], []).append(np.round(filled, 6).tolist())
    df = spark.createDataFrame(rows, "country string, a double, b double, c double, d double")
    got = {}
    for r in knn_impute(df, ["a", "b", "c", "d"], block_rows=20).collect():
        got.setdefault(r[0], []).append([round(x, 6) for x in r[1:]])
    assert {n: sorted(v) for n, v in got.items()} == {n: sorted(v) for n, v in expected.items()}


def test_most_boxes_are_skipped():
    points = made_up(40_000, 5)
    splits = Splits.fit(points[::4], 60)
    leaves, where = np.unique(splits.leaves(points), return_inverse=True)
    edges = [[f(points[where == i], axis=0) for i in range(len(leaves))] for f in (np.min, np.max)]
    boxes = Boxes(leaves, *map(np.array, edges), np.bincount(where))
    some = points[np.isnan(points).any(axis=1) & (np.isnan(points).sum(axis=1) < 3)][:300]
    bounds = np.full(some.shape, -1.0)
    for i, p in enumerate(some):
        gaps = points - p
        distance = np.nansum(gaps**2, axis=1) * 4 / np.maximum((~np.isnan(gaps)).sum(axis=1), 1)
        distance[np.isnan(gaps).all(axis=1)] = np.inf
        for c in np.flatnonzero(np.isnan(p)):
            bounds[i, c] = np.sort(distance[~np.isnan(points[:, c])])[4]
            needed = set(where[(distance <= bounds[i, c]) & ~np.isnan(points[:, c])])
            asked = set(np.searchsorted(leaves, boxes.other_leaves(p[None], bounds[i][None], -1)[1]))
            assert needed <= asked
    asks, _ = boxes.other_leaves(some, bounds, -1)
    assert len(asks) < 0.35 * len(some) * len(leaves)


def test_rows_lacking_a_wide_column_meet_few_leaves(spark):
    """Leaves cut along a column that the asking rows lack would each hold some of a row's neighbours."""
    random = np.random.default_rng(7)
    points = np.stack([random.uniform(0, 10, 12_000), random.uniform(0, 10, 12_000), random.exponential(5000, 12_000)], axis=1)
    donors = spark.createDataFrame([("", f"n{i}", 1, *map(float, p)) for i, p in enumerate(points)],
                                   "_grp string, _dkey string, _mult long, a double, b double, c double")
    asking = spark.createDataFrame([("", i, 0, float(p[0]), float(p[1]), None) for i, p in enumerate(random.uniform(0, 10, (500, 2)))],
                                   "_grp string, _rid long, _rid2 int, a double, b double, c double")
    found = nearest_donors(asking, donors, ["a", "b", "c"], 5, leaf_rows=100).count()
    assert 500 * 5 <= found < 500 * 10


def test_large_frames_are_stored_once_and_compressed(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 + 0.5d a", "if(id % 3 = 0, null, 1.5d) b", "concat('area ', id % 50) name")
    kept = store(rows)
    paths = [Path(unquote(urlparse(f).path)) for f in kept.inputFiles()]
    cached = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(cached.rglob("part-*"))
    assert materialize(rows).count() == 20_000
    whole = sum(p.stat().st_size for p in set(cached.rglob("part-*")) - before)
    assert 0 < sum(p.stat().st_size for p in paths) < whole / 2
    assert not kept.is_cached and kept.dtypes == rows.dtypes and kept.exceptAll(rows).isEmpty() and kept.count() == 20_000


def test_turns_do_not_change_the_fill(spark, monkeypatch):
    rows = [(f"n{i % 300:03d}", *[None if np.isnan(x) else float(x) for x in p]) for i, p in enumerate(made_up(900, 11))]
    df = spark.createDataFrame(rows, "country string, a double, b double, c double, d double")
    rounded = lambda: sorted((r[0], *[round(x, 6) for x in r[1:]]) for r in knn_impute(df, ["a", "b", "c", "d"], block_rows=20).collect())
    whole = rounded()
    monkeypatch.setattr(nearest, "AT_ONCE", 200)
    assert rounded() == whole


def test_storing_a_frame_leaves_no_shuffle_files(spark):
    folders = [Path(str(d)) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shuffled = lambda: {f.name for d in folders for f in d.rglob("shuffle_*.data")}
    before = shuffled()
    kept = store(spark.range(50_000).selectExpr("id % 1000 k").groupBy("k").count())
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before and kept.count() == 1000

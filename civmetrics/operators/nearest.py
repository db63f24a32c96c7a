"""Exact nearest rows among rows with missing values, by an index of boxes around the donors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.operators.materialize import store

# What runs in Python workers travels to them by value (no install needed there).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_LEAVES = 1 << 14
#: Receivers searched for in one turn; more of them take more turns, not more room for what is shuffled.
AT_ONCE = 300_000
CANDIDATES = {"_rid": "int64", "_rid2": "int32", "_col": "int32", "_d2": "float64", "_dkey": "object", "_dval": "float64", "_dmult": "int64"}
CANDIDATE_SCHEMA = "_rid long, _rid2 int, _col int, _d2 double, _dkey string, _dval double, _dmult long"


def patterns(points: np.ndarray) -> np.ndarray:
    """Which columns each row has, as the bits of one number."""
    return ~np.isnan(points) @ (1 << np.arange(points.shape[1]))


@dataclass
class Splits:
    """Cuts donors into leaves: below a threshold to the left, the rest to the right.

    Fitted to a sample; any row finds its leaf, and a set of columns that the
    sample lacks is one leaf. ``view`` (bits of one number; default: all) names the
    columns that the asking rows have. Only these are cut, since a cut along any
    other column spreads the same neighbours over more leaves. Donors of a leaf
    have the same columns of the view, and either all or none have others.
    """

    trees: dict[int, list[tuple[int, float, int, int]]] = field(default_factory=dict)
    view: int = -1

    def kinds(self, points: np.ndarray) -> np.ndarray:
        kinds = patterns(points)
        return np.where(kinds & ~self.view, kinds & self.view | 1 << points.shape[1], kinds)

    @classmethod
    def fit(cls, sample: np.ndarray, leaf: int, view: int = -1) -> Splits:
        splits = cls(view=view)
        kinds = splits.kinds(sample)
        for kind in np.unique(kinds):
            nodes = splits.trees[int(kind)] = []
            waiting = [(sample[kinds == kind], None, 0)]
            while waiting:
                rows, parent, side = waiting.pop()
                here = len(nodes)
                nodes.append((-1, 0.0, 0, 0))
                if parent is not None:
                    node = list(nodes[parent])
                    node[2 + side] = here
                    nodes[parent] = tuple(node)
                if len(rows) <= max(leaf, 1) or not kind & view & (1 << rows.shape[1]) - 1:
                    continue
                have = np.flatnonzero((kind & view) >> np.arange(rows.shape[1]) & 1)
                low, middle, high = np.quantile(rows[:, have], [0.1, 0.5, 0.9], axis=0, method="lower")
                spread = np.where(high > low, high - low, 0)
                if not spread.any():
                    middle, spread = rows[:, have].min(axis=0), np.ptp(rows[:, have], axis=0)
                    if not spread.any():
                        continue  # equal points cannot be told apart
                best = int(spread.argmax())
                column, at = int(have[best]), middle[best]
                if at == rows[:, column].max():
                    at = rows[rows[:, column] < at, column].max()
                nodes[here] = (column, float(at), 0, 0)
                left = rows[:, column] <= at
                waiting += [(rows[~left], here, 1), (rows[left], here, 0)]
        return splits

    def leaves(self, points: np.ndarray, kinds: np.ndarray | None = None) -> np.ndarray:
        """The leaf of each point; ``kinds`` seeks it among donors of another kind."""
        kinds = self.kinds(points) if kinds is None else kinds
        out = kinds.astype(np.int64) << 32
        for kind in np.unique(kinds):
            nodes = self.trees.get(int(kind))
            if nodes:
                column, at, left, right = (np.array(x) for x in zip(*nodes))
                rows = np.flatnonzero(kinds == kind)
                node = np.zeros(len(rows), np.int64)
                while (inner := np.flatnonzero(column[node] >= 0)).size:
                    here = node[inner]
                    node[inner] = np.where(points[rows[inner], column[here]] <= at[here], left[here], right[here])
                out[rows] += node
        return out


def nearest_view(kinds: np.ndarray, views: Sequence[int]) -> np.ndarray:
    """For each set of columns, the place of the view that differs from it in the fewest columns."""
    return np.array([min(range(len(views)), key=lambda v: (int(kind) ^ views[v]).bit_count()) for kind in kinds], np.int32)


@dataclass
class Boxes:
    """The smallest and largest value of every column in each leaf (NaN: its donors lack the column), and its number of donors.

    ``having`` counts the donors with a value of each column (default: all or none).
    """

    leaf: np.ndarray
    low: np.ndarray
    high: np.ndarray
    donors: np.ndarray
    having: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.having is None:
            self.having = np.where(np.isnan(self.low), 0, self.donors[:, None])

    def least_distances(self, points: np.ndarray, upto: np.ndarray | None = None) -> np.ndarray:
        """For each point and leaf, a squared distance that no donor in the leaf undercuts; infinite if they share no column.

        With ``upto``, for each box from a point to its ``upto``.
        """
        upto = points if upto is None else upto
        total, shared = np.zeros((len(points), len(self.leaf))), np.zeros((len(points), len(self.leaf)))
        for x, y, low, high, having in zip(points.T, upto.T, self.low.T, self.high.T, self.having.T, strict=True):
            gap = np.maximum(np.maximum(low[None] - y[:, None], x[:, None] - high[None]), 0)
            shared += ~np.isnan(gap)
            gap[:, having < self.donors] = 0  # a donor without the column is not kept away by it
            total += np.nan_to_num(gap, nan=0.0)**2
        return np.where(shared > 0, total * points.shape[1] / np.maximum(shared, 1) * (1 - 1e-9), np.inf)

    def full_leaves(self, k: int, view: int) -> np.ndarray:
        """Leaves with k donors or more for every column outside ``view``."""
        outside = (~view >> np.arange(self.low.shape[1]) & 1) > 0
        return self.leaf[(self.having[:, outside] >= k).all(axis=1)]

    def corner_distances(self, points: np.ndarray) -> np.ndarray:
        """For each point and leaf, the squared distance of the leaf's farthest corner; infinite if they share no column."""
        total, shared = np.zeros((len(points), len(self.leaf))), np.zeros((len(points), len(self.leaf)))
        for x, low, high in zip(points.T, self.low.T, self.high.T, strict=True):
            gap = np.maximum(x[:, None] - low[None], high[None] - x[:, None])
            shared += ~np.isnan(gap)
            total += np.nan_to_num(gap, nan=0.0)**2
        return np.where(shared > 0, total * points.shape[1] / np.maximum(shared, 1), np.inf)

    def first_leaf(self, points: np.ndarray, k: int) -> np.ndarray:
        """For each point the leaf with k donors or more for every column the point lacks whose farthest corner is nearest; -1 if there is none.

        A leaf of few, scattered donors surrounds almost every point, but its k-th donor is far and bounds nothing.
        """
        out = np.full(len(points), -1, np.int64)
        for rows in self._runs(len(points)):
            some = points[rows]
            lacking = np.isnan(some).astype(float) @ (self.having < k).T.astype(float)
            distance = np.where(lacking == 0, self.corner_distances(some), np.inf)
            best = distance.argmin(axis=1)
            known = np.isfinite(distance[np.arange(len(some)), best])
            out[rows[known]] = self.leaf[best[known]]
        return out

    def other_leaves(self, points: np.ndarray, bounds: np.ndarray, seen: int) -> tuple[np.ndarray, np.ndarray]:
        """(point, leaf) pairs that may hold a donor within the bound of a column that the point lacks; leaf ``seen`` is known."""
        found = [(np.zeros(0, int), np.zeros(0, np.int64))]
        order = np.lexsort((bounds.max(axis=1), kinds := patterns(points))) if len(points) else np.zeros(0, int)
        cuts = np.flatnonzero((np.diff(kinds[order]) != 0) | (np.arange(1, len(order)) % 64 == 0)) + 1 if len(order) else []
        for rows in np.split(order, cuts) if len(order) else []:
            some = points[rows]  # alike in columns and bound: most leaves are too far from all of them
            around = self.least_distances(some.min(axis=0)[None], some.max(axis=0)[None])[0]
            near = np.flatnonzero((around <= bounds[rows].max()) & np.isfinite(around) & (self.leaf != seen))
            boxes = Boxes(self.leaf[near], self.low[near], self.high[near], self.donors[near], self.having[near])
            distance = boxes.least_distances(some)
            ask = np.zeros(distance.shape, bool)
            for bound, high in zip(bounds[rows].T, boxes.high.T, strict=True):
                ask |= (distance <= bound[:, None]) & ~np.isnan(high)[None]
            i, leaf = np.nonzero(ask & np.isfinite(distance))
            found.append((rows[i], boxes.leaf[leaf]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _runs(self, n: int) -> list[np.ndarray]:
        step = max(1, 2_000_000 // max(len(self.leaf), 1))
        return [np.arange(at, min(at + step, n)) for at in range(0, n, step)]


def score(receivers: pd.DataFrame, donors: pd.DataFrame, cols: Sequence[str], k: int,
          within: np.ndarray | None = None) -> tuple[pd.DataFrame, np.ndarray]:
    """The k best donors for every missing cell, and the k-th distance found per receiver and column.

    That distance is infinite while fewer than k donors are known, and -1 where
    the receiver has a value. Donors further than ``within``, such a distance
    found before, are left out.
    """
    r = receivers[list(cols)].to_numpy("float64", na_value=np.nan)
    d = donors[list(cols)].to_numpy("float64", na_value=np.nan)
    bounds = np.where(np.isnan(r), np.inf, -1.0)
    present = ~np.isnan(d)
    has = np.flatnonzero(present.any(axis=0))
    names, multiples = donors["_dkey"].fillna("").astype(str).to_numpy(), donors["_mult"].to_numpy()
    name_rank = np.unique(names, return_inverse=True)[1] if len(d) else np.zeros(0, int)
    out = []
    for at in range(0, len(r) if len(d) else 0, step := max(1, 4_000_000 // max(len(d), 1))):
        some = r[at:at + step]
        known = ~np.isnan(some)
        shared = known.astype(np.float32) @ present.T.astype(np.float32)
        distance, gap = np.zeros((len(some), len(d))), np.empty((len(some), len(d)))
        for j in has:
            np.subtract(some[:, j, None], d[None, :, j], out=gap)
            gap[~known[:, j]] = 0
            if not present[:, j].all():
                gap[:, ~present[:, j]] = 0
            gap *= gap
            distance += gap
        distance *= (len(cols) / np.arange(len(cols) + 1).clip(1))[shared.astype(np.int8)]
        distance[shared == 0] = np.inf
        for j in range(len(cols)):
            need = np.flatnonzero(~known[:, j])
            if not len(need) or j not in has:
                continue
            near = distance[need]
            near[:, ~present[:, j]] = np.inf
            if within is not None:
                hopeful = near.min(axis=1) <= within[at + need, j]
                need, near = need[hopeful], near[hopeful]
                near[near > within[at + need, j, None]] = np.inf
                if not len(need):
                    continue
            last = np.partition(near, min(k, len(d)) - 1, axis=1)[:, min(k, len(d)) - 1]
            i, donor = np.nonzero((near <= last[:, None]) & np.isfinite(near))
            squared = near[i, donor]
            order = np.lexsort((d[donor, j], name_rank[donor], squared, i))
            i, squared, donor = i[order], squared[order], donor[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            i, squared, donor = (x[place < k] for x in (i, squared, donor))
            rows = at + need[i]
            full = np.bincount(rows, multiples[donor], len(r)) >= k
            furthest = np.full(len(r), -1.0)
            np.maximum.at(furthest, rows, squared)
            bounds[full, j] = furthest[full]
            out.append(pd.DataFrame({
                "_rid": receivers["_rid"].to_numpy()[rows], "_rid2": receivers["_rid2"].to_numpy()[rows], "_col": np.full(len(rows), j, "int32"),
                "_d2": squared, "_dkey": names[donor], "_dval": d[donor, j], "_dmult": multiples[donor]}))
    none = pd.DataFrame({c: pd.Series(dtype=t) for c, t in CANDIDATES.items()})
    return pd.concat(out, ignore_index=True) if out else none, bounds


def nearest_donors(receivers: DataFrame, donors: DataFrame, cols: Sequence[str], k: int, leaf_rows: int = 512, asks: int = 4096,
                   most_views: int = 8, at_once: int | None = None,
                   summary: Callable[[DataFrame], DataFrame] = lambda found: found) -> DataFrame:
    """Candidates for every missing cell of ``receivers``, the k nearest donors among them, or a ``summary`` of them.

    ``receivers`` has _grp, _rid, _rid2 and ``cols``; ``donors`` has _grp, _dkey,
    _mult and ``cols``. Donors are cut into leaves of about ``leaf_rows`` rows. Each receiver first meets its nearest leaf; the k-th
    distance found there bounds the search, and it meets only those other leaves
    whose box comes that near. A leaf that many receivers ask is copied, one copy
    for each ``asks`` of them, so it never makes one long task.

    Donors are filed once for each view, a set of columns that many receivers have
    (up to ``most_views``), and cut along these columns alone. So a receiver's
    neighbours lie in few leaves however many donors there are. Receivers with
    another set of columns use the view most like it.

    The other leaves are searched in turns of about ``at_once`` receivers (default:
    ``AT_ONCE``) whose nearest leaves lie side by side, so donors move about as often as in
    one turn. All candidates of a receiver come in one turn, whose ``summary`` is stored.

    The driver sees a sample of donors, which only shapes the leaves, and one box
    for each leaf: at most about ``MOST_LEAVES`` for each group, view and set of columns.
    """
    spark, cols = receivers.sparkSession, list(cols)
    donors = store(donors.select("_grp", "_dkey", "_mult", *cols))
    size = donors.count()
    leaf_rows = max(leaf_rows, size // MOST_LEAVES)
    most = max(20_000, 8 * (size // leaf_rows))
    sample = donors.select(*cols).orderBy(F.xxhash64(*cols)).limit(most).toPandas().to_numpy("float64", na_value=np.nan)
    kind = sum((F.col(c).isNotNull().cast("long") * (1 << j) for j, c in enumerate(cols)), F.lit(0))
    kinds = receivers.groupBy(kind.alias("kind")).count().where("kind > 0").orderBy(F.desc("count"), "kind").collect()
    asking = sum(r["count"] for r in kinds)
    turns = max(1, -(-asking // (at_once or AT_ONCE)))
    views = [r["kind"] for r in kinds[:most_views] if r["count"] * 100 >= asking] or [(1 << len(cols)) - 1]
    splits = [Splits.fit(sample, leaf_rows * len(sample) // max(size, 1), view) for view in views]

    def file(batches):
        for rows in batches:
            points = rows[cols].to_numpy("float64", na_value=np.nan)
            for view, cuts in enumerate(splits):
                yield rows.assign(view=np.int32(view), leaf=cuts.leaves(points))

    filed = store(donors.mapInPandas(
        file, "_grp string, _dkey string, _mult long, " + ", ".join(f"`{c}` double" for c in cols) + ", view int, leaf long"))
    edges = filed.groupBy("_grp", "view", "leaf").agg(
        F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max, F.count) for c in cols]).toPandas().sort_values("leaf")
    boxes = {g: Boxes(b["leaf"].to_numpy(), *(b[[f"{f}_{c}" for c in cols]].to_numpy("float64", na_value=np.nan) for f in ("min", "max")),
                      b["n"].to_numpy(), b[[f"count_{c}" for c in cols]].to_numpy()) for g, b in edges.groupby(["_grp", "view"])}
    ask_schema = "_grp string, _rid long, _rid2 int, " + ", ".join(f"`{c}` double" for c in cols) + ", view int, leaf long, turn int"
    ask_columns = ["_grp", "_rid", "_rid2", *cols, "view", "leaf", "turn"]

    def first(batches):
        for rows in batches:
            kinds, which = np.unique(patterns(rows[cols].to_numpy("float64", na_value=np.nan)), return_inverse=True)
            rows["view"], rows["leaf"] = nearest_view(kinds, views)[which], np.int64(-1)
            rows["turn"] = (rows["_rid"] % turns).astype("int32")
            for group, some in rows.groupby(["_grp", "view"]):
                if group in boxes:
                    view, points = group[1], some[cols].to_numpy("float64", na_value=np.nan)
                    # Rows with just the view's columns start in the leaf around them, others look for a close one.
                    leaf = splits[view].leaves(points, np.full(len(points), views[view] | 1 << len(cols)))
                    search = (patterns(points) != views[view]) | ~np.isin(leaf, boxes[group].full_leaves(k, views[view]))
                    leaf[search] = boxes[group].first_leaf(points[search], k)
                    rows.loc[some.index, "leaf"] = leaf
                    # Leaves side by side have numbers in a row, those of each set of columns from its own start.
                    start, at, end = (np.searchsorted(boxes[group].leaf, x) for x in (leaf >> 32 << 32, leaf, (leaf >> 32) + 1 << 32))
                    turn = (at - start) * turns // (end - start + 1)
                    rows.loc[some.index, "turn"] = np.where(leaf < 0, some["turn"], turn).astype("int32")
            yield rows[ask_columns]

    def meet(asked: DataFrame, scorer, schema: str) -> DataFrame:
        counts = asked.groupBy("_grp", "view", "leaf").count().select("_grp", "view", "leaf", F.ceil(F.col("count") / asks).cast("int").alias("copies"))
        copies = F.broadcast(spark.createDataFrame(counts.collect(), "_grp string, view int, leaf long, copies int"))  # one row for each leaf at most
        mine = asked.join(copies, ["_grp", "view", "leaf"]).withColumn("copy", F.pmod("_rid", "copies").cast("int")).drop("copies")
        theirs = filed.join(copies, ["_grp", "view", "leaf"]).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))  # scoring is CPU work: small inputs must not be merged into few tasks
        key = ["_grp", "view", "leaf", "copy"]
        return mine.repartition(parts, *key).groupBy(*key).cogroup(theirs.repartition(parts, *key).groupBy(*key)).applyInPandas(scorer, schema)

    def begin(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        best, found_bounds = score(asking, found, cols, k)
        group, seen = (tuple(asking[["_grp", "view"]].iloc[0]), asking["leaf"].iloc[0]) if len(asking) else (None, -1)
        more = asking.iloc[:0].assign(**dict.fromkeys(bounds, 0.0))
        if group in boxes:
            i, leaf = boxes[group].other_leaves(asking[cols].to_numpy("float64", na_value=np.nan), found_bounds, seen)
            more = asking.iloc[i].assign(leaf=leaf, **{b: found_bounds[i, j] for j, b in enumerate(bounds)})
        best["turn"] = asking["turn"].iloc[0] if len(asking) else 0  # rows that start in one leaf have one turn
        return pd.concat([best.reindex(columns=both), more.reindex(columns=both)], ignore_index=True)

    def finish(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return score(asking, found, cols, k, asking[bounds].to_numpy("float64"))[0]

    bounds = [f"_bound_{j}" for j in range(len(cols))]
    both = [*CANDIDATES, "_grp", *cols, "view", "leaf", "turn", *bounds]
    begun = store(meet(receivers.select("_grp", "_rid", "_rid2", *cols).mapInPandas(first, ask_schema), begin,
                             CANDIDATE_SCHEMA + ", _grp string, " + ", ".join(f"`{c}` double" for c in cols) + ", view int, leaf long, turn int, " + ", ".join(f"{b} double" for b in bounds)).sortWithinPartitions("turn"))
    found = []
    for turn in range(turns):
        now = begun.where(F.col("turn") == turn)
        rest = meet(now.where("leaf is not null").select(*ask_columns, *bounds), finish, CANDIDATE_SCHEMA)
        found.append(store(summary(now.where("leaf is null").select(*CANDIDATES).unionByName(rest))))
    return reduce(DataFrame.unionByName, found)

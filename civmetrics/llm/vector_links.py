"""Near-duplicate vectors: shards around centres, which a hierarchical navigable small-world graph finds for every vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.llm.components import components
from civmetrics.llm.storage import stored

DEGREE, SPARSER = 16, 16


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar nodes found for each query (-1: none) and their similarities.

    All queries move at once; each step expands the four best nodes of every beam
    that have not been expanded.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # where missing links (-1) point
    beam = max(beam, entries.shape[1])
    nodes = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -2.0, np.float32)
    done = np.ones((len(queries), beam), bool)
    start = entries.shape[1]
    nodes[:, :start] = entries
    near[:, :start] = np.where(entries < 0, -2, np.einsum("qkd,qd->qk", vectors[entries], queries))
    done[:, :start] = entries < 0
    seen[rows, entries] = True
    while True:
        open_near = np.where(done, -3, near)
        best = np.argpartition(-open_near, min(3, beam - 1), axis=1)[:, :4]
        going = ~done[rows, best]
        if not going.any():
            return nodes, near
        on = going.any(axis=1)
        here = np.arange(on.sum())[:, None]
        done[rows, best] = True
        found = np.where(going[on][:, :, None], links[nodes[on][here, best[on]]], -1).reshape(len(here), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        which = np.flatnonzero(on)[:, None]
        found[seen[which, found]] = -1
        seen[which, found] = True
        value = np.einsum("qkd,qd->qk", vectors[found], queries[on])
        value[found < 0] = -2
        all_nodes, all_near = np.concatenate([nodes[on], found], axis=1), np.concatenate([near[on], value], axis=1)
        all_done = np.concatenate([done[on], found < 0], axis=1)
        top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        nodes[on], near[on], done[on] = all_nodes[here, top], all_near[here, top], all_done[here, top]


def choose_links(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours from candidates, spread over directions.

    First come candidates nearer to the node than to any chosen one, then the
    nearest of the rest.
    """
    order = np.argsort(-near, axis=1, kind="stable")[:, :3 * most]
    rows = np.arange(len(nodes))[:, None]
    nodes, near = nodes[rows, order], near[rows, order]
    points = vectors[nodes]
    between = np.einsum("nad,nbd->nab", points, points)
    chosen = np.zeros(nodes.shape, bool)
    for k in range(nodes.shape[1]):
        rival = np.where(chosen, between[:, k], -2).max(axis=1)
        chosen[:, k] = (nodes[:, k] >= 0) & (near[:, k] > rival) & (chosen.sum(axis=1) < most)
    rank = np.where(nodes < 0, 2, ~chosen).astype(np.int8)
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    return nodes[rows, first]


class SmallWorld:
    """A graph of vectors. Layer k holds the first 1/16**k of the nodes; layer 0 holds all."""

    def __init__(self, vectors: np.ndarray, beam: int = 32, batch: int = 1024):
        self.vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * SPARSER:
            sizes.append(-(-sizes[-1] // SPARSER))
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.append(self._layer(size, beam, batch))

    def _layer(self, size: int, beam: int, batch: int) -> np.ndarray:
        links = np.full((size + 1, 2 * DEGREE), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(64, 2 * done), done + batch))
            points = self.vectors[new]
            near = points @ points.T
            near[np.arange(len(new)), np.arange(len(new))] = -2
            top = np.argpartition(-near, min(2 * DEGREE, len(new)) - 1, axis=1)[:, :2 * DEGREE]
            near = np.take_along_axis(near, top, axis=1)
            nodes = np.where(near > -2, new[top], -1)
            if done:
                old, old_near = beam_search(self.vectors[:-1], links, points, self._entries(points, done), beam)
                nodes, near = np.concatenate([nodes, old], axis=1), np.concatenate([near, old_near], axis=1)
            links[new, :DEGREE] = _padded(choose_links(self.vectors, nodes, near, DEGREE), DEGREE)
            self._link_back(links, new)
            done = int(new[-1]) + 1
        return links

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        source, target = np.repeat(new, DEGREE), links[new, :DEGREE].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("kd,kd->k", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        nodes, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        keep = rank < 2 * DEGREE
        offered = np.full((len(nodes), 2 * DEGREE), -1)
        offered[np.searchsorted(nodes, target[keep]), rank[keep]] = source[keep]
        offered[(offered[:, :, None] == links[nodes][:, None]).any(axis=2)] = -1
        for at in range(0, len(nodes), 512):
            own = nodes[at:at + 512]
            both = np.concatenate([links[own], offered[at:at + 512]], axis=1)
            value = np.einsum("nkd,nd->nk", self.vectors[both], self.vectors[own])
            value[both < 0] = -2
            links[own] = _padded(choose_links(self.vectors, both, value, 2 * DEGREE), 2 * DEGREE)

    def _entries(self, queries: np.ndarray, limit: int) -> np.ndarray:
        """Where to start in the next layer: the best nodes of the layers above."""
        entries = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            nodes, near = beam_search(self.vectors[:-1], links, queries, entries, 4)
            nodes[nodes >= limit] = -1
            entries = np.where((nodes < 0).all(axis=1, keepdims=True), 0, nodes)
        return entries

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        *above, ground = self.layers
        entries = np.zeros((len(queries), 1), np.int64)
        for links in above:
            entries, _ = beam_search(self.vectors[:-1], links, queries, entries, 4)
        return beam_search(self.vectors[:-1], ground, queries, entries, beam)


def _padded(nodes: np.ndarray, width: int) -> np.ndarray:
    return np.pad(nodes, ((0, 0), (0, width - nodes.shape[1])), constant_values=-1)


def audited_beam(queries: np.ndarray, selves: np.ndarray | None, graph: SmallWorld, exact: np.ndarray, least: float,
                 beam: int, recall: float, nearest: int = 4) -> int:
    """The beam, doubled from ``beam`` on, that finds the share ``recall`` of what a comparison with all nodes finds.

    This must hold for the queries' links and for their ``nearest`` neighbours,
    linked or not, so that a graph with few links or none tests the search too.
    ``selves`` are the queries' own nodes, which do not count.
    """
    truth = queries @ exact.T
    if selves is not None:
        truth[np.arange(len(queries)), selves] = -2
    nearest = min(nearest, len(exact) - (selves is not None))
    if not nearest:
        return beam
    bounds = np.partition(truth, -nearest, axis=1)[:, -nearest], np.full(len(queries), least)
    while beam < len(exact):
        nodes, near = graph.search(queries.astype(np.float32), beam)
        part = near.min(axis=1) < least - 1e-5  # the others have more links than the beam holds
        if selves is not None:
            near = np.where(nodes == selves[:, None], -2, near)
        wanted = [(truth >= bound[:, None]).sum(axis=1) for bound in bounds]
        found = [np.minimum((near >= bound[:, None] - 1e-5).sum(axis=1), n) for bound, n in zip(bounds, wanted, strict=True)]
        if all(f[part].sum() >= recall * n[part].sum() for f, n in zip(found, wanted, strict=True)):
            break
        beam *= 2
    return beam


def _spanning(links: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches over the links and those that gave ``label``."""
    a, b = (np.concatenate(side) for side in zip(*links, (np.arange(len(label)), label), strict=True))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def unit(vectors: pd.Series) -> np.ndarray:
    points = np.stack(vectors.to_numpy()).astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


class Centres:
    """Centres of shards. Every vector belongs to its ``width`` nearest ones, so that linked vectors meet in a shard.

    Centres are vectors of a sample, none near another: many centres within one
    group of near copies would part it. The width is the smallest at which the
    share ``recall`` of linked vectors meets, measured where it is hardest: each
    vector tried has a partner at a cosine of exactly ``least``, in the direction of
    another vector.
    """

    def __init__(self, sample: np.ndarray, count: int, least: float, beam: int, recall: float):
        tried, points = sample[-1024:], sample[:count]
        close = np.tril(points @ points.T, -1) >= 2 * least ** 2 - 1  # within twice the angle of a link
        points = points[~close.any(axis=1)]
        self.graph = SmallWorld(points)
        aside = np.roll(tried, 1, axis=0)
        aside = aside - np.einsum("kd,kd->k", aside, tried)[:, None] * tried
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        partners = least * tried + (1 - least ** 2) ** 0.5 * aside
        self.beam, self.width = audited_beam(tried[:200], None, self.graph, points, least, beam, recall), 1
        while self.width < len(points):
            a, b = self.nearest(tried), self.nearest(partners)
            if ((a[:, :, None] == b[:, None]) & (a >= 0)[:, :, None]).any(axis=(1, 2)).mean() >= recall:
                break
            self.width += 1
            self.beam = max(self.beam, self.width)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The centres of each vector (-1: none)."""
        found = []
        for at in range(0, len(points), 1024):
            nodes, near = self.graph.search(points[at:at + 1024].astype(np.float32), self.beam)
            found.append(np.take_along_axis(nodes, np.argsort(-near, axis=1, kind="stable")[:, :self.width], axis=1))
        return np.concatenate(found)


def links_within(points: np.ndarray, asks: np.ndarray, centres: np.ndarray, shard: int,
                 least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asking row, other row) of a shard with a cosine of ``least`` or more, in runs of bounded size.

    Rows that also meet in a shard of a smaller number are linked there.
    """
    earlier = np.where((centres >= 0) & (centres < shard), centres, -1)
    asking = np.flatnonzero(asks)
    step = max(1, 1_000_000 // len(points))
    for at in range(0, len(asking), step):
        a, b = np.nonzero(points[asking[at:at + step]] @ points.T >= least)
        a = asking[at:at + step][a]
        a, b = a[a != b], b[a != b]
        again = ((earlier[a][:, :, None] == earlier[b][:, None]) & (earlier[a] >= 0)[:, :, None]).any(axis=(1, 2))
        yield a[~again], b[~again]


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.95,
                 beam: int = 24, recall: float = 0.98, shards: int = 8, shard_rows: int = 64, most_shards: int = 4096,
                 asks: int = 4096) -> DataFrame:
    """Vectors linked by a cosine of ``least`` or more, and their groups.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest id reachable) and kept for every row. Vectors that are null, empty,
    zero or hold null or non-finite components have no links, as have rows
    without an id. Only vectors of one length are compared.

    Equal vectors are one class: its smallest id stands for all, and its copies
    only add to the counts. There is a shard for each ``shard_rows`` classes, at
    least ``shards`` and at most ``most_shards``, around centres from a sample of at
    most ``most_shards`` + 1,024 classes. A graph of the centres is searched for every
    class, which joins the shards of its nearest centres (see ``Centres``). Within a
    shard the cosine in double precision decides. A large shard is copied, one copy
    for each ``asks`` of its rows, so it never makes one long task. Rows that repeat
    an id count as one vector.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("v"))
    exact = F.col("v").cast("array<double>")
    fine = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(exact, lambda x: x != 0)
    usable = F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))
    keys = [F.when(usable, F.xxhash64(F.lit(seed), exact)).alias(seed) for seed in ("key_a", "key_b")]
    keyed = rows.select("vec_id", *keys)
    classes = stored(keyed.where("key_a is not null").groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies")), "classes")
    single = (rows.select("*", *keys).join(classes, ["key_a", "key_b"]).where("vec_id = first")
              .select("vec_id", "v", "copies", F.size("v").alias("length")))
    count = min(most_shards, max(shards, classes.count() // shard_rows))
    sample = single.orderBy(F.xxhash64(F.lit("sample"), "vec_id")).limit(count + 1024).select("length", "v").toPandas()
    centres = {length: Centres(unit(some["v"]), max(1, count * len(some) // len(sample)), least, beam, recall)
               for length, some in sample.groupby("length")}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, block in batch.groupby("length"):
                near = centres[length].nearest(unit(block["v"])) if length in centres else np.zeros((len(block), 1), np.int64)
                yield block.assign(centres=list(near))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("asks", ascending=False).drop_duplicates("vec_id")
        ids, copies, near = block["vec_id"].to_numpy(), block["copies"].to_numpy(), np.stack(block["centres"].to_numpy())
        n, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        waiting, size = [], 0
        for a, b in links_within(unit(block["v"]), block["asks"].to_numpy(), near, block["shard"].iloc[0], least):
            n += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            waiting.append((a, b))
            size += len(a)
            if size > 4_000_000:
                root, waiting, size = _spanning(waiting, root), [], 0
        root = _spanning(waiting, root)
        told = (n > 0) | (root != np.arange(len(ids)))
        return pd.DataFrame({"vec_id": ids[told], "n": n[told], "root": ids[root[told]]})

    kind = single.schema["v"].dataType.simpleString()
    dealt = stored(single.mapInPandas(deal, f"vec_id long, v {kind}, copies long, length int, centres array<int>"), "dealt")
    member = dealt.select("*", F.explode("centres").alias("shard")).where("shard >= 0")
    sizes = member.groupBy("length", "shard").agg(F.ceil(F.count("*") / asks).cast("int").alias("parts"))
    found = stored(
        member.join(F.broadcast(sizes), ["length", "shard"])
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .withColumn("asks", F.pmod(F.xxhash64("vec_id"), F.col("parts")) == F.col("part"))
        .groupBy("length", "shard", "part").applyInPandas(link, "vec_id long, n long, root long"), "links")
    groups = components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    told = (classes.join(counts, F.col("first") == counts["vec_id"], "left").drop("vec_id")
            .join(groups, F.col("first") == groups["vec_id"], "left")
            .select("key_a", "key_b", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("root", "first").alias("component")))
    component = F.coalesce("component", "vec_id")
    return keyed.join(told, ["key_a", "key_b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))

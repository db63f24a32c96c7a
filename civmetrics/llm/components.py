"""Connected components of a large link table by union-find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.llm.storage import stored


class UnionFind:
    """Disjoint sets of integers; each set is named by its smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent, root = self.parent, x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent.setdefault(max(a, b), max(a, b))
        self.parent[max(a, b)] = min(a, b)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every member that is not a root, and its root."""
        found = [(x, r) for x in list(self.parent) if (r := self.find(x)) != x]
        return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets = UnionFind()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sets.union(a, b)
    node, root = sets.links()
    for at in range(0, len(node), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(node[at:at + 100_000]), pa.array(root[at:at + 100_000])],
                                         ["node", "root"])


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, root) for every linked node; ``root`` is its component's smallest node.

    Each partition is first reduced to a forest by union-find. Then rounds of
    hooking and pointer jumping join the forests: every node takes its smallest
    root, and its other roots are linked to that one. The rounds end when no
    node has two roots and no root has a root of its own. Links with a null end
    are ignored. Nothing is collected but one count per round.
    """
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    state = stored(links.mapInArrow(_forest, "node long, root long"), "forest")
    while True:
        low = state.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        above = low.select(F.col("node").alias("low"), F.col("low").alias("next"))
        low = stored(low.join(above, "low", "left").select("node", "low", "high", "next"), "roots")
        if low.where("low <> high or next is not null").isEmpty():
            return low.select("node", F.col("low").alias("root"))
        others = (state.join(low.where("low <> high").select("node", "low"), "node").where("root <> low")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")))
        jumped = low.select("node", F.coalesce("next", "low").alias("root"))
        # a jump must not lose the link between a node's old root and its new one: the old root keeps it itself
        state = stored(jumped.unionByName(others).mapInArrow(_forest, "node long, root long"), "forest")

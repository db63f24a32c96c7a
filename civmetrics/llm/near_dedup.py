"""Near-duplicate texts: SuperMinHash signatures, banding, exact verification and union-find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civmetrics.llm.components import components
from civmetrics.llm.storage import stored
from civmetrics.llm.textbytes import GOLDEN, SpanHasher, mixed, text_slices

REGISTERS, ROWS = 128, 4


class Shingler:
    """Distinct hashed word shingles of many texts at once."""

    def __init__(self, words: int):
        self.words, self.hasher = words, SpanHasher()
        self.small = np.arange(256, dtype=np.uint8)
        self.small[65:91] += 32
        self.blank = np.isin(np.arange(256), [32, *range(9, 14)])
        self.weights = mixed(np.arange(1, words + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)

    def sets(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct shingle hashes of all texts, and where each text's begin.

        A text with fewer words than a shingle has one shingle of them all.
        """
        seen = ~self.blank[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = seen[:-1], seen[1:]
        starts = np.flatnonzero(seen & (~before | edge[:-1]))
        ends = np.flatnonzero(seen & (~after | edge[1:])) + 1
        words = self.hasher.spans(self.small[data], starts, ends)
        first = np.searchsorted(starts, offsets)
        count = np.diff(first)
        size = np.where(count >= self.words, count - self.words + 1, np.minimum(count, 1))
        bounds = np.concatenate([[0], np.cumsum(size)])
        owner = np.repeat(np.arange(len(count)), size)
        at = np.arange(bounds[-1]) - bounds[owner] + first[owner]
        padded = np.concatenate([words, np.zeros(self.words, np.uint64)])
        total = np.zeros(len(at), np.uint64)
        for j in range(self.words):
            total += np.where(j < count[owner], padded[at + j], np.uint64(0)) * self.weights[j]
        hashes = mixed(total + np.minimum(count, self.words).astype(np.uint64)[owner])
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            hashes[a:b].sort()
        keep = np.ones(len(hashes), bool)
        keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        return hashes[keep], np.searchsorted(owner[keep], np.arange(len(count) + 1))


def super_min_hash(elements: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Signatures of many sets: one row of ``registers`` values (a power of two) for each.

    Every element visits all registers in an order of its own and leaves in the
    j-th one a random value between j and j + 1; a register keeps its least
    value. Since later visits leave larger values, a set is finished as soon as
    all its registers hold less than the next step could bring.
    """
    bits = np.uint64(registers.bit_length() - 1)
    sets = len(bounds) - 1
    out = np.full(sets * registers, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for step in range(registers):
        order = mixed(elements ^ GOLDEN)
        place = ((order | np.uint64(1)) * np.uint64(step) + (order >> np.uint64(32))) & np.uint64(registers - 1)
        value = np.uint64(step) << np.uint64(64 - int(bits)) | mixed(elements + np.uint64((step + 1) * int(GOLDEN) % 2**64)) >> bits
        np.minimum.at(out, owner * registers + place.astype(np.int64), value)
        open_sets = out.reshape(sets, registers).max(axis=1) >> np.uint64(64 - int(bits)) > np.uint64(step)
        left = open_sets[owner]
        owner, elements = owner[left], elements[left]
        if not len(owner):
            break
    return out.reshape(sets, registers)


SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, sketch_a long, sketch_b long, bands array<long>"


def _signer(words: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        weights = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
        names = [c.split()[0] for c in SIGNED.split(", ")]
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingler.sets(data, offsets)
                signature = super_min_hash(hashes, bounds)
                totals = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)]) for h in (hashes, mixed(hashes + GOLDEN))]
                identity = [(t[bounds[1:]] - t[bounds[:-1]]).view(np.int64) for t in totals]
                bits = np.packbits((mixed(signature) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                keys = mixed((signature * weights).reshape(len(signature), -1, ROWS).sum(axis=2, dtype=np.uint64)
                             + np.arange(REGISTERS // ROWS, dtype=np.uint64)).view(np.int64)
                starts = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(bounds)), *map(pa.array, identity),
                     pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy()),
                     pa.ListArray.from_arrays(pa.array(starts), pa.array(keys.ravel()))], names)
    return sign


def linked(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links (as set numbers) that span the components of all pairs of similar enough sets.

    Walks each component from one member to the next. A member is compared with
    all sets not yet reached, by counting shared elements over postings; these
    shrink as sets are reached.
    """
    sizes, owner = np.diff(bounds), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, element = np.unique(hashes, return_inverse=True)
    waiting = sizes > 0
    posted = 0

    def post() -> tuple[np.ndarray, np.ndarray, int]:
        on = waiting[owner]
        order = np.argsort(element[on], kind="stable")
        first = np.searchsorted(element[on][order], np.arange(element.max(initial=-1) + 2))
        return owner[on][order], first, int(waiting.sum())

    for root in np.flatnonzero(waiting):
        if not waiting[root]:
            continue
        waiting[root], queue = False, [int(root)]
        while queue and waiting.any():
            if not posted or waiting.sum() < posted / 2:
                members, first, posted = post()
            x = queue.pop()
            own = element[bounds[x]:bounds[x + 1]]
            length = first[own + 1] - first[own]
            at = np.repeat(first[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
            shared = np.bincount(members[at], minlength=len(sizes))
            near = np.flatnonzero(waiting & (100 * shared >= percent * (sizes + sizes[x] - shared)) & (shared > 0))
            waiting[near] = False
            queue += near.tolist()
            yield from ((x, int(y)) for y in near)


def _verifier(words: int, percent: int):
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)

        def flush(group: pa.Table) -> list[tuple[int, int]]:
            group, found = group.combine_chunks(), []
            docs, key = group.column("doc_id").to_numpy(), group.column("task").to_numpy()
            hashes, sizes = [], []
            for _, _, data, offsets in text_slices(group.column("text").combine_chunks()):
                h, b = shingler.sets(data, offsets)
                hashes.append(h)
                sizes.append(np.diff(b))
            hashes, bounds = np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            edges = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                span = bounds[a:b + 1]
                found += [(docs[a + x], docs[a + y]) for x, y in linked(hashes[span[0]:span[-1]], span - span[0], percent)]
            return found

        def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], ["a", "b"])

        kept = None
        for batch in batches:  # sorted by task; the last one may go on in the next batch
            table = pa.Table.from_batches([batch])
            kept = table if kept is None else pa.concat_tables([kept, table])
            key = kept.column("task").to_numpy()
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if whole:
                yield out(flush(kept.slice(0, whole)))
                kept = kept.slice(whole)
        if kept is not None and len(kept):
            yield out(flush(kept))
    return verify


PAIRS = "a long, b long, part int, place string, band long, sketch_a long, sketch_b long"


def _pairer(most: int):
    """Candidate pairs in rows sorted by band and sketch: each row with the one before it and with its band's first.

    The ends of the partition come out as rows of their own, since a band may go on in the next partition.
    """
    names = [c.split()[0] for c in PAIRS.split(", ")]

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, top = TaskContext.get().partitionId(), None, None

        def edge(place: str, row: np.ndarray) -> pa.RecordBatch:
            band, sketch_a, sketch_b, doc = row.tolist()
            return pa.RecordBatch.from_pylist([dict(zip(names, (doc, None, part, place, band, sketch_a, sketch_b)))], schema)

        schema = pa.schema([(n, pa.string() if n == "place" else pa.int32() if n == "part" else pa.int64()) for n in names])
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if last is None:
                last = top = rows[:, 0]
                yield edge("first", last)
            rows = np.concatenate([last[:, None], rows], axis=1)
            new = np.append(False, rows[0, 1:] != rows[0, :-1])
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            tops = np.where(start > 0, rows[:, start], top[:, None])
            before = rows[:, np.maximum(np.arange(len(new)) - 1, 0)]
            found = []
            for other in (before, tops):
                apart = np.bitwise_count((rows[1:3] ^ other[1:3]).view(np.uint64)).sum(axis=0)
                near = (rows[0] == other[0]) & (rows[3] != other[3]) & (apart <= most)
                found.append(np.stack([rows[3][near], other[3][near]]))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            none = [pa.nulls(len(a), f.type) for f in schema][2:]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *none], schema=schema)
            last, top = rows[:, -1], tops[:, -1]
        if last is not None:
            yield edge("last", last)
            yield edge("top", top)
    return pair


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that share a band and may be similar, a few for each document and band.

    Bands are cut at partition borders, so one that holds a third of all
    documents is spread over many tasks. Only the ends of the partitions meet in one task.
    """
    # Sets of 75 % similarity differ in 16 of 128 sketch bits on average, unrelated ones in 64.
    most = round(REGISTERS * (1 - percent / 100) / 2 + 24)
    order = ["band", "sketch_a", "sketch_b", "doc_id"]
    found = stored(members.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_pairer(most), PAIRS), "candidates")
    row = F.struct("band", "sketch_a", "sketch_b", "a")
    at = lambda place: F.max(F.when(F.col("place") == place, row)).alias(place)
    ends = found.where("part is not null").groupBy("part").agg(at("first"), at("last"), at("top"))
    earlier = Window.orderBy("part")
    apart = lambda p: (F.bit_count(F.col("first.sketch_a").bitwiseXOR(p["sketch_a"]))
                       + F.bit_count(F.col("first.sketch_b").bitwiseXOR(p["sketch_b"])))
    borders = (ends.select("first", F.array(F.lag("last").over(earlier), F.lag("top").over(earlier)).alias("earlier"))
               .select("first", F.explode("earlier").alias("y"))
               .where((F.col("y.band") == F.col("first.band")) & (apart(F.col("y")) <= most))
               .select(F.col("first.a").alias("a"), F.col("y.a").alias("b")))
    return found.where("part is null").select("a", "b").union(borders).distinct()


def _rest_of_wide_families(family: DataFrame, linked_so_far: DataFrame, block: int) -> DataFrame:
    """Rows (doc_id, task) that compare what the first pass left open in families of several blocks.

    Members that are linked already need no comparison with each other. A linked
    group of over ``block`` characters has blocks of its own, which meet only
    those of other groups; all smaller groups share blocks, which meet all.
    """
    parts = (family.join(linked_so_far.withColumnRenamed("root", "linked"), "node", "left")
             .withColumn("linked", F.coalesce("linked", "node")))
    large = parts.groupBy("root", "linked").agg(F.sum("n").alias("size")).where(F.col("size") > block).drop("size")
    parts = stored(parts.join(large.withColumn("own", F.col("linked")), ["root", "linked"], "left")
                   .select("node", "root", "n", F.col("own").isNull().alias("small"), F.coalesce("own", F.lit(0)).alias("own")),
                   "parts")
    units = parts.groupBy("root", "small", "own").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    parts = parts.join(units, ["root", "small", "own"]).withColumn("mine", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    x, y = (units.select("root", F.struct("small", "own").alias(k), F.col("blocks").alias(f"{k}_blocks")) for k in "xy")
    every = lambda k: F.explode(F.sequence(F.lit(0), F.col(f"{k}_blocks") - 1)).alias(f"{k}_block")
    tasks = (x.join(y, "root").where("x < y or (x = y and x.small)").select("*", every("x")).select("*", every("y"))
             .where("x < y or x_block <= y_block")
             .withColumn("task", F.xxhash64("root", "x", "x_block", "y", "y_block")))
    sides = [tasks.select("root", f"{k}.small", f"{k}.own", F.col(f"{k}_block").alias("mine"), "task") for k in "xy"]
    return (parts.join(sides[0].union(sides[1]).distinct(), ["root", "small", "own", "mine"])
            .select(F.col("node").alias("doc_id"), "task"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75,
                    block: int = 4_000_000) -> DataFrame:
    """Groups of texts whose sets of word shingles are similar, directly or through others.

    Returns doc_id, n_shingles, component_id (smallest id of the group) and kept
    for every row. Texts are linked when 100 * intersection >= ``percent`` * union
    of their full sets. Texts without words, null among them, and rows without an
    id are linked with nothing; the latter have component_id null and are kept.
    Rows that repeat an id count as one document.

    1. Texts with equal sets are one class; only its smallest id goes on.
    2. Signatures are cut into bands. Within a band's bucket, sorted by a bit
       sketch of the signature, each member is paired with the one before it and
       with the first one if the sketches allow for similarity. These few pairs
       for each member join candidates into families.
    3. Each family's texts are compared on their full sets. A family of over
       ``block`` characters is split into blocks, and a few of its members visit
       all of them. That links a large group of copies in one pass; a second one
       compares only blocks whose members are not linked yet.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(_signer(words), SIGNED), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first")), "classes")
    members = (usable.join(classes, ["set_a", "set_b", "n_shingles"]).where("doc_id = first")
               .select("doc_id", "sketch_a", "sketch_b", F.explode("bands").alias("band")))
    roots = components(_candidates(members, percent))
    family = stored(roots.union(roots.select("root", "root").distinct())
                    .join(texts.select(F.col("doc_id").alias("node"), F.length("text").alias("n")), "node"), "families")

    def compared(placed: DataFrame) -> DataFrame:
        return stored(texts.join(placed, "doc_id").select("task", "doc_id", "text").repartition("task")
                      .sortWithinPartitions("task").mapInArrow(_verifier(words, percent), "a long, b long"), "links")

    blocks = stored(family.groupBy("root").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"),
                                               F.count(F.lit(1)).alias("members")), "blocks")
    visits = F.pmod(F.xxhash64(F.lit("visit"), "node"), F.greatest(F.lit(1), F.expr("members div 8"))) == 0
    mine = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    where = F.when(visits, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(mine))
    links = compared(family.join(blocks, "root").select("node", "root", F.explode(where).alias("block")).select(
        F.col("node").alias("doc_id"), F.xxhash64("root", "block").alias("task")))
    groups = components(links)
    wide = blocks.where("blocks > 1")
    if not wide.isEmpty():
        links = links.union(compared(_rest_of_wide_families(family.join(wide, "root", "left_semi"), groups, block)))
        groups = components(links)
    owned = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("root", "first").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(owned, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))

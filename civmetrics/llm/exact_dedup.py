"""Exact duplicates found with a cuckoo-filter index over content digests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civmetrics.llm.storage import stored

SLOTS = 4
KICKS = 200


class CuckooIndex:
    """Cuckoo filter of 16-bit marks whose slots also keep the digests themselves.

    A mark that matches is only a hint; the digest stored in the same slot
    decides, so there are no false hits. Each digest carries the largest id seen
    and the number of live copies. When an insertion finds no free slot after
    ``KICKS`` moves, the table doubles and is refilled from the stored digests.
    """

    def __init__(self, buckets: int = 64):
        self.mask = buckets - 1
        if buckets < 1 or buckets & self.mask:
            raise ValueError("the number of buckets must be a power of two")
        self.marks = [0] * (buckets * SLOTS)
        self.entries: list[list | None] = [None] * (buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") | 1
        first = int.from_bytes(digest[2:8], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, digest: bytes) -> int | None:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> tuple[int, int] | None:
        """(largest id, live copies) of a digest, or None."""
        slot = self._slot(digest)
        return None if slot is None else tuple(self.entries[slot][1:])

    def insert(self, digest: bytes, doc: int, copies: int = 1) -> None:
        slot = self._slot(digest)
        if slot is None:
            self._place([digest, doc, copies])
        else:
            entry = self.entries[slot]
            entry[1:] = max(entry[1], doc), entry[2] + copies

    def delete(self, digest: bytes, copies: int = 1) -> bool:
        """Take copies of a live digest away; its slot is freed with the last one."""
        slot = self._slot(digest)
        if slot is None:
            return False
        self.entries[slot][2] -= copies
        if self.entries[slot][2] <= 0:
            self.marks[slot], self.entries[slot] = 0, None
        return True

    def _place(self, entry: list) -> None:
        mark, bucket, second = self._places(entry[0])
        for kick in range(KICKS):
            for home in (bucket, second):
                for slot in range(home * SLOTS, home * SLOTS + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.entries[slot] = mark, entry
                        return
            slot = second * SLOTS + kick % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket, second = second, self._other(second, mark)
        self._grow(entry)

    def _grow(self, entry: list) -> None:
        kept = [*self.live(), entry]
        self.__init__(2 * (self.mask + 1))
        for one in kept:
            self._place(one)

    def live(self) -> Iterator[list]:
        return (x for x in self.entries if x is not None)


def _batches(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 50_000):
        columns = zip(*rows[at:at + 50_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


LOCAL = "part int, digest binary, id long, copies long"
VERDICT = "part int, digest binary, keep_id long, group_size long"
INDEX = "digest binary, keep_id long, group_size long"


def _combine(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The distinct digests of each part in the rows of this task, once in every run of about ``most`` rows."""
    def told() -> Iterator[pa.RecordBatch]:
        rows = [(part, *entry) for part, index in indexes.items() for entry in index.live()]
        return _batches(rows, ["part", "digest", "id", "copies"], [pa.int32(), pa.binary(), pa.int64(), pa.int64()])

    indexes: dict[int, CuckooIndex] = {}
    seen = 0
    for batch in batches:
        for part, digest, doc in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part not in indexes:
                indexes[part] = CuckooIndex()
            indexes[part].insert(digest, doc)
        seen += len(batch)
        if seen >= most:
            yield from told()
            indexes, seen = {}, 0
    yield from told()


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts' digests in one index and answer every (part, digest)."""
    index, asked = CuckooIndex(), set()
    for batch in batches:
        for part, digest, doc, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            index.insert(digest, doc, copies)
            asked.add((part, digest))
    yield from _batches([(part, digest, *index.find(digest)) for part, digest in asked],
                        ["part", "digest", "keep_id", "group_size"],
                        [pa.int32(), pa.binary(), pa.int64(), pa.int64()])


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert rows with positive copies, then take away the negative ones."""
    index, gone = CuckooIndex(), []
    for batch in batches:
        for digest, doc, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if copies > 0:
                index.insert(digest, doc, copies)
            else:
                gone.append((digest, -copies))
    for digest, copies in gone:
        index.delete(digest, copies)
    yield from _batches([tuple(x) for x in index.live()], ["digest", "keep_id", "group_size"],
                        [pa.binary(), pa.int64(), pa.int64()])


def digest_of(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


#: Stands for a missing id; smaller than any real one.
NO_ID = -(1 << 62)


def deduplicate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", also: Sequence[str] = (),
                index_rows: int = 500_000) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row, and
    the columns of ``docs`` named in ``also``. Null counts as empty text. A row
    without an id stays only if its whole group has none (keep_id is then null).
    Rows that repeat both id and text each get a row; all of them carry the same
    verdict.

    Texts never move. Each input partition is indexed by itself, its distinct
    digests meet in one index per shuffle partition, and the verdicts return to
    the (partition, digest) they came from. A text that fills a third of the
    table thus costs one row for each input partition. An index holds about
    ``index_rows`` digests: larger tables are dealt over more partitions.
    """
    rows = stored(docs.select(F.spark_partition_id().alias("part"), digest_of(F.col(text)).alias("digest"),
                              F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), *also), "digests")
    needed = -(-rows.count() // index_rows)
    usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = rows.select("part", "digest", "id").mapInArrow(lambda batches: _combine(batches, index_rows), LOCAL)
    spread = local.repartition(needed, "digest") if needed > usual else local.repartition("digest")
    verdicts = spread.mapInArrow(_judge, VERDICT)
    return rows.join(verdicts, ["part", "digest"]).select(
        F.expr(f"nullif(id, {NO_ID})").alias("doc_id"), F.expr(f"nullif(keep_id, {NO_ID})").alias("keep_id"), "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), *also)


def update_index(index: DataFrame | None, added: DataFrame | None, removed: DataFrame | None,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply arrivals and withdrawals of documents to a stored digest index.

    ``index`` has the columns this function returns: digest, keep_id (largest id
    ever inserted while the digest was live) and group_size (live copies).
    A digest leaves the index with its last copy; removing an unknown text does
    nothing.
    """
    def changes(docs: DataFrame, copies: int) -> DataFrame:
        ids = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
        return (docs.select(digest_of(F.col(text)).alias("digest"), ids.alias("keep_id"))
                .groupBy("digest").agg(F.max("keep_id").alias("keep_id"),
                                       (F.count(F.lit(1)) * copies).alias("group_size")))

    parts = [index] if index is not None else []
    parts += [changes(docs, sign) for docs, sign in ((added, 1), (removed, -1)) if docs is not None]
    if not parts:
        raise ValueError("give an index, added or removed documents")
    return reduce(DataFrame.unionByName, parts).repartition("digest").mapInArrow(_apply, INDEX)

"""Packing of tokenised documents into fixed windows by best-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from civmetrics.llm.chunk_encoding import worker_encoder
from civmetrics.llm.textbytes import text_slices


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, capacity: int, change: int) -> None:
        at = self.leaves + capacity
        while at:
            self.tree[at] += change
            at >>= 1

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity that still holds ``length``."""
        at = self.leaves + length
        while not self.tree[at]:
            while at & 1:  # a right child: nothing larger below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.tree[2 * at] else 2 * at + 1
        capacity = at - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window number and offset for pieces of 1..window tokens, and the number of windows."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.tightest(length)
        if found is None:
            found, used = (window, used), used + 1
        capacity, numbers[i] = found
        offsets[i] = window - capacity
        if capacity > length:
            opened.add(capacity - length, int(numbers[i]))
    return numbers, offsets, used


PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack(docs: DataFrame, definition: str, window: int = 1024, end_id: int = 0, group: int = 200_000,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every token of every document in windows of ``window`` tokens.

    ``definition`` is the JSON text of the tokenizer; ``end_id`` closes each
    document. Documents longer than a window are first cut into full windows; the
    rests are packed by best-fit decreasing among up to ``group`` pieces of the
    same input partition. One row for each piece: doc_id, start in its document,
    length, ids_crc32 (little-endian 32-bit ids), doc_tokens, sequence_id and
    offset in that sequence. Null counts as empty text, so such a document is
    one closing token. A task that runs again makes the same sequences.
    """
    if window < 1 or group < 1:
        raise ValueError("window and group must be positive")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = worker_encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 32
        pieces: list[tuple] = []
        for batch in batches:
            docs_in = iter(batch.column(0).to_pylist())
            for _, _, data, offsets in text_slices(batch.column(1)):
                for ids, doc in zip(chunks.encode(data, offsets), docs_in):
                    ids = np.append(ids, end_id).astype("<u4")
                    pieces += [(doc, start, min(window, len(ids) - start), zlib.crc32(ids[start:start + window]), len(ids))
                               for start in range(0, len(ids), window)]
                if len(pieces) >= group:
                    sequence = yield from placed(pieces, sequence)
                    pieces = []
        yield from placed(pieces, sequence)

    def placed(pieces: list[tuple], sequence: int) -> Iterator[pa.RecordBatch]:
        if not pieces:
            return sequence
        columns = [pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)]
        numbers, offsets, used = best_fit_decreasing(columns[2].to_numpy(), window)
        columns += [pa.array(numbers + sequence), pa.array(offsets)]
        whole = pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])
        for at in range(0, len(whole), 50_000):
            yield whole.slice(at, 50_000)
        return sequence + used

    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(packed, PIECES)

"""BPE encoding that encodes every distinct text chunk once and reuses its ids."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civmetrics.llm.bpe import Encode, encoder, load_tokenizer
from civmetrics.llm.textbytes import SpanHasher, mixed, text_slices


#: White space of two or three UTF-8 bytes, as numbers.
WIDE_BLANKS = np.array([int.from_bytes(c.encode(), "big") for c in map(chr, range(128, 1 << 16)) if c.isspace()])


class ChunkStore:
    """Ids of chunks by 64-bit key, with the chunks themselves: an open-addressing table over flat arrays."""

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.first = np.zeros(1 << bits, np.int32)
        self.count = np.zeros(1 << bits, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.text_first = np.zeros(1 << bits, np.int64)
        self.text_length = np.zeros(1 << bits, np.int64)
        self.text = np.zeros(1 << 20, np.uint8)
        self.size = self.used = self.text_used = 0

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where it is not stored. Keys are never 0."""
        found = np.full(len(keys), -1, np.int64)
        left, slot = np.arange(len(keys)), keys & self.mask
        while len(left):
            there = self.keys[slot]
            hit = there == keys[left]
            found[left[hit]] = slot[hit]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + np.uint64(1)) & self.mask
        return found

    def holds(self, places: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether each place stores exactly the bytes of its span; no span is empty."""
        lengths = ends - starts
        same = self.text_length[places] == lengths
        at = np.flatnonzero(same)
        if len(at):
            lengths = lengths[at]
            first = np.cumsum(lengths) - lengths
            step = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
            equal = data[np.repeat(starts[at], lengths) + step] == self.text[np.repeat(self.text_first[places[at]], lengths) + step]
            same[at] = np.logical_and.reduceat(equal, first)
        return same

    def add(self, keys: np.ndarray, chunks: list[bytes], ids: list[list[int]]) -> None:
        """Store chunks under new, distinct keys."""
        text = np.frombuffer(b"".join(chunks), np.uint8)
        if self.text_used + len(text) > len(self.text):
            self.text = np.concatenate([self.text, np.zeros(len(self.text) + len(text), np.uint8)])
        self.text[self.text_used:self.text_used + len(text)] = text
        lengths = np.array([len(c) for c in chunks], np.int64)
        text_first = self.text_used + np.cumsum(lengths) - lengths
        self.text_used += len(text)
        counts = np.array([len(x) for x in ids], np.int32)
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), np.uint32)])
        self.ids[self.used:self.used + len(flat)] = flat
        first = self.used + np.cumsum(counts) - counts
        self.used, self.size = self.used + len(flat), self.size + len(keys)
        left, slot = np.arange(len(keys)), keys & self.mask
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            won = self.keys[slot] == keys[left]
            self.first[slot[won]], self.count[slot[won]] = first[left[won]], counts[left[won]]
            self.text_first[slot[won]], self.text_length[slot[won]] = text_first[left[won]], lengths[left[won]]
            left, slot = left[~won], (slot[~won] + np.uint64(1)) & self.mask


class ChunkEncoder:
    """Encodes texts chunk by chunk, sharing the chunks of all texts it sees.

    The content alone defines the chunks: one starts at every space that follows
    a visible character. No run of white space is cut, whichever Unicode spaces
    it holds, since its split depends on what ends it. A chunk is found by a
    rolling hash of its bytes, compared with the stored ones, and goes to ``encode``
    the first time it is met.
    Joins are checked the same way: for every pair of bytes around a joining
    space, the first two neighbouring chunks met are encoded together, and if
    that differs from their separate ids, such places are no longer cut and the
    longer chunks are encoded instead.

    The store holds up to ``0.6 * 2**bits`` chunks and then starts anew, which
    bounds the memory.
    """

    def __init__(self, encode: Encode, bits: int = 21):
        self.encode_one, self.bits = encode, bits
        self.hasher = SpanHasher()
        self.blank = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
        self.tested = np.zeros(1 << 16, bool)
        self.joined = np.zeros(1 << 16, bool)
        self.store = ChunkStore(bits)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = data == 32
        cut[:1] = False
        cut[1:] &= ~self.blank[data[:-1]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = False
        cut[-1:] = False
        at = np.flatnonzero(cut)
        at = at[~self._after_wide_blank(data, at)]
        kind = data[at - 1].astype(np.int64) << 8 | data[at + 1]
        new = np.flatnonzero(~self.tested[kind])
        if len(new):
            edges = np.union1d(at, offsets)
            kinds, example = np.unique(kind[new], return_index=True)
            place = np.searchsorted(edges, at[new[example]])
            for k, low, p, high in zip(kinds, edges[place - 1], edges[place], edges[place + 1], strict=True):
                left, right = data[low:p].tobytes().decode(), data[p:high].tobytes().decode()
                self.joined[k] = [*self.encode_one(left), *self.encode_one(right)] != [*self.encode_one(left + right)]
                self.tested[k] = True
        starts = np.concatenate([at[~self.joined[kind]], offsets[:-1][np.diff(offsets) > 0]])
        starts.sort()
        return starts

    def _after_wide_blank(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether the character before each place is white space of several bytes."""
        after = data[at - 1] >= 128
        end = at[after]
        two = data[end - 2].astype(np.int64) << 8 | data[end - 1]
        three = data[np.maximum(end - 3, 0)].astype(np.int64) << 16 | two
        after[after] = np.isin(two, WIDE_BLANKS) | np.isin(three, WIDE_BLANKS)
        return after

    def _stored(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of every key; chunks whose key is new are encoded and stored."""
        place = self.store.places(keys)
        if (place < 0).any():
            missing = np.flatnonzero(place < 0)
            new, first = np.unique(keys[missing], return_index=True)
            while self.store.size + len(new) > 0.8 * (1 << self.bits):  # one run alone may need more room
                self.bits += 1
                self.store = ChunkStore(self.bits)
                new, missing = np.unique(keys, return_index=True)
                first = np.arange(len(new))
            which = missing[first]
            chunks = [data[a:b].tobytes() for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)]
            self.store.add(new, chunks, [self.encode_one(c.decode()) for c in chunks])
            place = self.store.places(keys)
        return place

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text."""
        starts = self._starts(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = self.hasher.spans(data, starts, ends) | np.uint64(1)
        if self.store.size > 0.6 * (1 << self.bits):
            self.store = ChunkStore(self.bits)
        while True:
            place = self._stored(keys, data, starts, ends)
            other = ~self.store.holds(place, data, starts, ends)
            if not other.any():
                break
            keys[other] = mixed(keys[other]) | np.uint64(1)  # another chunk has this key: take the next one
        counts = self.store.count[place].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.store.ids[np.repeat(self.store.first[place] - total[:-1], counts) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, offsets)]
        return (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def worker_encoder(definition: str) -> ChunkEncoder:
    """The encoder of this Python worker; it lives as long as the worker and serves all its tasks."""
    kept = sys.modules.setdefault("_civmetrics_worker", ModuleType("_civmetrics_worker"))
    key = hashlib.sha256(definition.encode()).hexdigest()
    if getattr(kept, "key", None) != key:
        kept.key, kept.encoder = key, ChunkEncoder(encoder(definition))
    return kept.encoder


def round_trip_digests(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode whole texts; one row for each: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``definition`` is the JSON text of a BPE tokenizer. Ids are digested as
    decimal numbers joined by one space, the decoded text in UTF-8. Null counts
    as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, library = worker_encoder(shared.value), load_tokenizer(shared.value)
        size = library.get_vocab_size(with_added_tokens=True)
        numbers = np.array([b"%d" % i for i in range(size)], object)
        tokens = np.array([(library.id_to_token(i) or "").encode() for i in range(size)], object)
        for batch in batches:
            rows = []
            for _, _, data, offsets in text_slices(batch.column(1)):
                for ids in chunks.encode(data, offsets):
                    if library.decoder is None:  # then the library joins the tokens by spaces
                        decoded = b" ".join(tokens[ids].tolist())
                    else:
                        decoded = library.decode(ids.tolist(), skip_special_tokens=False).encode()
                    rows.append((len(ids), hashlib.sha256(b" ".join(numbers[ids].tolist())).hexdigest(),
                                 hashlib.sha256(decoded).hexdigest()))
            counts, of_ids, of_text = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                              pa.array(of_text, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

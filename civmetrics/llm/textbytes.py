"""Texts of an Arrow column as flat byte arrays, for NumPy work on many texts at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, limit: int = 400_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first, end, data, offsets) for runs of texts of about ``limit`` bytes.

    ``data`` holds the UTF-8 bytes of texts first..end-1, text i from
    ``offsets[i - first]``. Null counts as empty. A longer text makes a run of
    its own, so working memory follows the longest text, not the batch.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, where, content = texts.buffers()
    bounds = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, content[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


PRIME = (1 << 61) - 1
P61, LOW31 = np.uint64(PRIME), np.uint64((1 << 31) - 1)


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo 2**61 - 1."""
    x = (x & P61) + (x >> np.uint64(61))
    return np.where(x >= P61, x - P61, x)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a * b modulo 2**61 - 1, from halves of 31 bits."""
    half, rest = np.uint64(31), np.uint64(30)
    a1, a0, b1, b0 = a >> half, a & LOW31, b >> half, b & LOW31
    middle = a0 * b1 + a1 * b0
    return _reduced((a1 * b1 << np.uint64(1)) + (middle >> rest) + ((middle & (LOW31 >> np.uint64(1))) << half) + a0 * b0)


class SpanHasher:
    """Hashes any spans of a byte array by differences of one running sum.

    The sum adds byte code times base**position modulo the prime 2**61 - 1;
    dividing a difference by base**start makes the hash independent of the
    position. The sum is kept in two halves that may overflow: differences stay
    right for spans of up to ``longest`` bytes. Longer ones get a digest instead.
    """

    longest = 1 << 23

    def __init__(self, base: int = 0x1342543DE82EF95):
        self.base = base
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        while len(self.powers) < n:
            size = len(self.powers)
            for name, factor in (("powers", self.base), ("inverses", pow(self.base, -1, PRIME))):
                known = getattr(self, name)
                setattr(self, name, np.concatenate([known, _product(known, np.uint64(pow(factor, size, PRIME)))]))

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        codes, powers = data.astype(np.uint64) + np.uint64(1), self.powers[:len(data)]
        halves = []
        for half in (powers >> np.uint64(31), powers & LOW31):
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(codes * half, out=total[1:])
            halves.append(_reduced(total[ends] - total[starts]))
        high, low = halves
        value = _product(_reduced(_product(high, np.uint64(1 << 31)) + low), self.inverses[starts])
        hashed = mixed(value + (ends - starts).astype(np.uint64) * GOLDEN)
        for i in np.flatnonzero(ends - starts > self.longest):
            hashed[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "big")
        return hashed

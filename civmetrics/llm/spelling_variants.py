"""Spelling variants: words one edit apart, each led back to the most frequent spelling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.llm.storage import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What is no letter of a Latin alphabet (ASCII, and the letters from U+00C0 to U+00FF).
NO_LETTERS = "[^A-Za-zÀ-ÿ]+"


def words_of(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the whole texts; A-Z become small. Null texts have no words."""
    small = F.translate(F.col(text), CAPITALS, CAPITALS.lower())
    # The outer form: for the inner one Spark infers a filter that would split each text twice.
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode_outer(F.split(small, NO_LETTERS)).alias("word")).where("word <> ''")


def _matrix(words: list[str]) -> np.ndarray:
    """Code points, one word a row, padded with 0."""
    rows = np.array(words)
    return rows.view(np.uint32).reshape(len(words), -1) if rows.dtype.itemsize else np.zeros((len(words), 1), np.uint32)


def _shared_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row pair; equal rows count as their whole width."""
    same = a == b
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def near_pairs(words: list[str], groups: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray, tile: int = 64,
               cells: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of different words of one group that differ by exactly one edit.

    ``groups`` numbers are ascending. The rows are cut into blocks of ``tile``;
    each block meets itself and the following blocks that its last group reaches.
    Of two words, the common prefix and suffix together must reach the longer
    length minus one. A pair counts only if the longer word has the group's
    ``size`` and the first difference lies in its stretch from ``low`` to
    ``high``, so no two groups tell it twice.
    """
    forward, backward = _matrix(words), _matrix([w[::-1] for w in words])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    last = np.searchsorted(groups, groups, side="right")
    step = max(1, cells // forward.shape[1])
    for at in range(0, len(words), tile):
        own = np.arange(at, min(at + tile, len(words)))
        for other in range(at, int(last[own[-1]]), tile):
            block = np.arange(other, min(other + tile, len(words)))
            i, j = np.nonzero((groups[own][:, None] == groups[block]) & (own[:, None] < block))
            i, j = own[i], block[j]
            for some in range(0, len(i), step):
                a, b = i[some:some + step], j[some:some + step]
                start = _shared_start(forward[a], forward[b])
                end = _shared_start(backward[a], backward[b])
                longer, shorter = np.maximum(lengths[a], lengths[b]), np.minimum(lengths[a], lengths[b])
                near = (start + end >= longer - 1) & (longer == size[a]) & (longer - shorter <= 1) & (start < longer)
                near &= (low[a] <= start) & (start < high[a])
                yield a[near], b[near]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group: for every word their number and the best of them. Groups stand together."""

    def judged(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        size, low, high, key, n = (rows.column(c).to_numpy() for c in ("size", "low", "high", "key", "n"))
        words = rows.column("word").to_pylist()
        groups = np.cumsum(np.concatenate([[0], (np.diff(key) != 0) | (np.diff(size) != 0)]))
        order = np.lexsort((np.array(words), -n))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        for a, b in near_pairs(words, groups, size, low, high):
            both = np.concatenate([a, b])
            count += np.bincount(both, minlength=len(words))
            np.minimum.at(best, both, rank[np.concatenate([b, a])])
        told = np.flatnonzero(count)
        form = order[best[told]]
        column = rows.column("word").combine_chunks()
        yield pa.RecordBatch.from_arrays([column.take(pa.array(told)), pa.array(count[told]), column.take(pa.array(form)), pa.array(n[form])],
                                         ["word", "n_near", "form", "form_n"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        rows = pa.Table.from_batches(waiting)
        key, size = rows.column("key").to_numpy(), rows.column("size").to_numpy()
        inner = np.flatnonzero((key != key[-1]) | (size != size[-1])) if len(rows) else []
        if len(inner):  # the last group may go on in the next batch
            end = int(inner[-1]) + 1
            yield from judged(rows.slice(0, end))
            waiting = rows.slice(end).to_batches()
    if waiting and sum(map(len, waiting)):
        yield from judged(pa.Table.from_batches(waiting))


def _keyed(rows: DataFrame) -> DataFrame:
    """The group of each (word, size, low, high): what lies outside the stretch from low to high of a word of ``size``."""
    before = F.substring("word", F.lit(1), F.col("low"))
    tail = F.col("size") - F.col("high")
    after = F.substring("word", F.char_length("word") - tail + 1, tail)
    return rows.withColumn("key", F.xxhash64("size", "low", before, after))


def _halves(low, high) -> F.Column:
    middle = F.floor((low + high) / 2).cast("int")
    return F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high")))


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3,
                      dominance: float = 2.0, group: int = 128) -> DataFrame:
    """Words that are one edit apart from a much more frequent one, and where that leads.

    ``words`` has a row for each occurrence. Words of at least ``least_length``
    characters and ``least_count`` occurrences are compared; two are near if exactly
    one inserted, deleted or replaced character tells them apart. A word's form is
    its most frequent near word (ties: the smallest) if that occurs at least
    ``dominance`` times as often.

    Returns for every compared word: word, form (or null), root (where following
    the forms ends; the word itself if it has none), n (occurrences), n_near and
    form_n (the form's occurrences or null). Null words are ignored; other columns
    do not matter; an empty table gives no rows.

    Near words agree in everything before and after the edit. Each word is
    therefore filed under what surrounds its first and its second half, once as
    the longer and once as the shorter word of a pair, and only words filed
    together are compared. A group of more than ``group`` words is filed again by
    halves of its stretch until it is small; one of a single position holds at
    most as many words as there are letters. No two words are compared because
    they share a common beginning alone, however common it is.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in circles")
    counts = stored(words.select(F.col(word).cast("string").alias("word")).where(F.char_length("word") >= least_length)
                    .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    length = F.char_length("word")
    size = F.explode(F.array(length, length + 1)).alias("size")
    filed = _keyed(counts.select("word", "n", size).select("word", "n", "size", F.inline(_halves(F.lit(0), F.col("size")))))
    small = []
    while True:
        large = stored(filed.groupBy("key", "size", "low", "high").count().where((F.col("count") > group) & (F.col("high") - F.col("low") > 1))
                       .select("key"), "large-groups")
        small.append(filed.join(large, "key", "left_anti"))
        if large.isEmpty():
            break
        rest = filed.join(large, "key", "left_semi").select("word", "n", "size", F.inline(_halves(F.col("low"), F.col("high"))))
        filed = stored(_keyed(rest), "filed-words")
    rows = small[0]
    for more in small[1:]:
        rows = rows.unionByName(more)
    told = (rows.select("size", "low", "high", "key", "word", "n").repartition("key").sortWithinPartitions("size", "key")
            .mapInArrow(_compare, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form"))).alias("best")
    near = (counts.join(told.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "word", "left")
            .withColumn("leads", -F.col("best.less") >= dominance * F.col("n")))
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("leads"), F.col("best.form")).alias("form"),
                              F.when(F.col("leads"), -F.col("best.less")).alias("form_n")), "near-words")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Text quality: a linear-chain conditional random field marks every line good or bad, and the lines decide."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.llm.textbytes import SpanHasher, text_slices

#: What is measured of every line.
FEATURES = ("length", "letters", "digits", "signs", "stops", "capitals", "word_length", "repeated_words", "stammered_words",
            "signed_words", "repeated_line")
STOPS = b".,;:!?'\"()-"


class LineMeter:
    """Measures the lines of many texts at once."""

    def __init__(self):
        self.hasher = SpanHasher()
        byte = np.arange(256)
        small, capital = (byte >= 97) & (byte <= 122), (byte >= 65) & (byte <= 90)
        self.blank = np.isin(byte, [*range(9, 14), 32])
        self.letter = small | capital | (byte >= 128)
        self.digit = (byte >= 48) & (byte <= 57)
        self.stop = np.isin(byte, list(STOPS))
        self.capital = capital
        self.sign = ~(self.blank | self.letter | self.digit | self.stop)

    def lines(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(one row of ``FEATURES`` for each line, number of lines of each text).

        A text has one line more than line feeds, so an empty text has one. Shares
        are of the line's bytes or words; a word is what white space surrounds.
        """
        feeds = np.flatnonzero(data == 10)
        starts, ends = np.sort(np.concatenate([offsets[:-1], feeds + 1])), np.sort(np.concatenate([feeds, offsets[1:]]))
        per_text = np.searchsorted(feeds, offsets[1:]) - np.searchsorted(feeds, offsets[:-1]) + 1
        owner = np.repeat(np.arange(len(per_text)), per_text)
        size = ends - starts

        def within(where: np.ndarray, a: np.ndarray = starts, b: np.ndarray = ends) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(where)])
            return total[b] - total[a]

        inked = ~self.blank[data]
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True  # a word ends with its text
        first = np.flatnonzero(inked & (border[:-1] | ~np.concatenate([[False], inked[:-1]])))
        last = np.flatnonzero(inked & (border[1:] | ~np.concatenate([inked[1:], [False]]))) + 1
        words = np.searchsorted(first, ends) - np.searchsorted(first, starts)
        line = np.repeat(np.arange(len(starts)), words)
        hashes = self.hasher.spans(data, first, last)
        again, stammered = _repeats(line, hashes), np.zeros(len(first), bool)
        stammered[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
        signed = within(self.sign[data], first, last) > 0
        many = np.maximum(words, 1)
        share = lambda where: within(where[data]) / np.maximum(size, 1)
        of_words = lambda which: np.bincount(line[which], minlength=len(starts)) / many
        table = np.stack([np.log2(size + 1), share(self.letter), share(self.digit), share(self.sign), share(self.stop), share(self.capital),
                          within(inked) / many, of_words(again), of_words(stammered), of_words(signed),
                          _repeats(owner, self.hasher.spans(data, starts, ends)) & (size > 0)], axis=1)
        return table.astype(np.float32), per_text


def _repeats(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether the same value came before in the same group."""
    order = np.lexsort((value, group))
    same = np.zeros(len(value), bool)
    same[1:] = (group[order][1:] == group[order][:-1]) & (value[order][1:] == value[order][:-1])
    out = np.zeros(len(value), bool)
    out[order] = same
    return out


def _running_products(steps: np.ndarray, longest: int) -> np.ndarray:
    """Products of each 2 x 2 matrix with those up to ``longest`` - 1 rows before it, by doubling; scaled to a largest entry of 1."""
    reach = 1
    a, b, c, d = (np.ascontiguousarray(steps[:, i, j]) for i in (0, 1) for j in (0, 1))
    while reach < longest:
        e, f, g, h = (x[:-reach] for x in (a, b, c, d))
        p, q, r, s = (x[reach:] for x in (a, b, c, d))
        after = e * p + f * r, e * q + f * s, g * p + h * r, g * q + h * s
        largest = np.maximum(np.maximum(after[0], after[1]), np.maximum(after[2], after[3]))
        a, b, c, d = (np.concatenate([x[:reach], y / largest]) for x, y in zip((a, b, c, d), after, strict=True))
        reach *= 2
    return np.stack([a, b, c, d], axis=1).reshape(-1, 2, 2)


@dataclass
class QualityModel:
    """A chain over lines with the states bad and good.

    ``weights[place, feature, bin]`` speaks for good; place 0 is the line itself, 1
    the line before and 2 the line after. ``moves`` are the scores of neighbouring
    states. ``slope`` and ``shift`` calibrate the log-odds of a whole text.
    """

    edges: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def bins(self, table: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, table[:, f], side="left") for f, e in enumerate(self.edges)], axis=1)

    def marginals(self, bins: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each line's chance of being good, and of each pair of states at it and the line before.

        All texts form one chain. The matrix of a text's first line has equal rows, so nothing passes from text to text.
        """
        features = np.arange(bins.shape[1])
        own, before, after = (self.weights[place][features, bins].sum(axis=1) for place in range(3))
        first = np.cumsum(per_text) - per_text
        opens = np.zeros(len(bins), bool)
        opens[first] = True
        good = own.copy()
        good[1:] += np.where(opens[1:], 0, before[:-1])
        good[:-1] += np.where(opens[1:], 0, after[1:])
        scores = np.where(opens[:, None, None], 0, self.moves) + np.stack([np.zeros(len(good)), good], axis=1)[:, None, :]
        steps = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
        longest = int(per_text.max(initial=1))
        forward = _running_products(steps, longest).sum(axis=1)
        # The product from a line to its text's end, as that of the transposed matrices in reverse.
        onward = _running_products(steps[::-1].transpose(0, 2, 1), longest)[::-1].transpose(0, 2, 1).sum(axis=2)
        backward = np.concatenate([onward[1:], np.ones((1, 2))])
        earlier = np.concatenate([np.ones((1, 2)), forward[:-1]])
        earlier[opens] = 1
        pair = earlier[:, :, None] * steps * backward[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        return pair[:, :, 1].sum(axis=1), np.where(opens[:, None, None], 0, pair)

    def text_odds(self, bins: np.ndarray, sizes: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Log-odds of each text's length-weighted share of good lines."""
        good, _ = self.marginals(bins, per_text)
        first, weight = np.cumsum(per_text) - per_text, sizes + 1.0
        share = np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def scores(self, table: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Chance of every text to be of good quality."""
        if not len(per_text):
            return np.zeros(0)
        odds = self.text_odds(self.bins(table), np.exp2(table[:, 0]) - 1, per_text)
        return 1 / (1 + np.exp(-(self.slope * odds + self.shift)))


def train(texts: list[np.ndarray], labels: list[int], bins: int = 24, steps: int = 120, rate: float = 0.1, decay: float = 1e-3) -> QualityModel:
    """Fit the chain to line tables of labelled texts; each line takes its text's label.

    Every text weighs the same, however many lines it has. The likelihood is
    climbed with Adam; a fifth of the texts is left out to calibrate the result.
    """
    order = np.random.default_rng(3).permutation(len(texts))
    held, fitted = order[:len(order) // 5], order[len(order) // 5:]
    every = np.concatenate([texts[i] for i in fitted])
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = np.stack([np.quantile(every[:, f], cuts) for f in range(every.shape[1])])
    model = QualityModel(edges, np.zeros((3, len(edges), bins)), np.zeros((2, 2)))

    def gathered(which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        table, per_text = np.concatenate([texts[i] for i in which]), np.array([len(texts[i]) for i in which])
        return model.bins(table), np.exp2(table[:, 0]) - 1, per_text, np.array([labels[i] for i in which], float)

    codes, _, per_text, target = gathered(fitted)
    line_target, weight = np.repeat(target, per_text), np.repeat(1 / per_text, per_text) / len(per_text)
    opens = np.zeros(len(codes), bool)
    opens[np.cumsum(per_text) - per_text] = True
    flat = codes + np.arange(codes.shape[1]) * bins
    true_pairs = np.where(opens[:, None, None], 0, np.stack([np.stack([1 - line_target, 0 * line_target], 1), np.stack([0 * line_target, line_target], 1)], 1))
    parameters = [model.weights, model.moves]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    for step in range(1, steps + 1):
        good, pairs = model.marginals(codes, per_text)
        error = (line_target - good) * weight
        inner = ~opens[1:]
        errors = (error, np.append(np.where(inner, error[1:], 0), 0), np.append(0, np.where(inner, error[:-1], 0)))
        slopes = [np.stack([np.bincount(flat.ravel(), np.repeat(e, codes.shape[1]), model.weights[0].size).reshape(model.weights[0].shape) for e in errors]),
                  ((true_pairs - pairs) * weight[:, None, None]).sum(axis=0)]
        for p, slope, (mean, square) in zip(parameters, slopes, moments, strict=True):
            slope = slope - decay * p / len(edges)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p += rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    codes, sizes, per_text, target = gathered(held if len(held) else fitted)
    odds = model.text_odds(codes, sizes, per_text)
    inputs, line = np.stack([odds, np.ones(len(odds))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):  # logistic regression by Newton's method, held near (1, 0)
        chance = 1 / (1 + np.exp(-(inputs @ line)))
        slope = inputs.T @ (target - chance) - (line - [1, 0])
        line = line + np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2), slope)
    model.slope, model.shift = max(float(line[0]), 1e-3), float(line[1])
    return model


def training_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                    documents: int = 5000, lines: int = 4000) -> tuple[list[np.ndarray], list[int]]:
    """Line tables and labels (0 or 1) of the texts of at most ``documents`` rows of ``labels``, picked by a hash of their ids.

    The labels are picked first, so the texts of the others are never moved.
    Texts of more than ``lines`` lines are not learned from, nor are rows with a
    null label or id. Only measurements reach the driver, no texts.
    """
    picked = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"), F.xxhash64(F.lit("quality"), doc_id).alias("draw"))
              .where("id is not null and label is not null").orderBy("draw", "label").limit(documents))
    some = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")
            .select("text", "label", "draw"))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = LineMeter()
        for batch in batches:
            tables = []
            for _, _, data, offsets in text_slices(batch.column(0)):
                table, per_text = meter.lines(data, offsets)
                tables += [t.tobytes() if len(t) <= lines else None for t in np.split(table, np.cumsum(per_text)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(tables, pa.binary()), batch.column(1), batch.column(2)], ["lines", "label", "draw"])

    rows = (some.mapInArrow(measured, "lines binary, label int, draw long")
            .where("lines is not null").orderBy("draw", "lines", "label").limit(documents).collect())
    return [np.frombuffer(r["lines"], np.float32).reshape(-1, len(FEATURES)) for r in rows], [int(r["label"] > 0) for r in rows]


def score_texts(docs: DataFrame, model: QualityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the whole text is of good quality.

    Null counts as empty; an empty text is judged as one empty line. Without a
    model every text gets 0.5. A column named like ``score`` is replaced.
    """
    docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model) if model else None)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields])
    place = docs.columns.index(text)

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, meter = QualityModel(**shared.value) if shared.value else None, LineMeter()
        for batch in batches:
            out = np.full(len(batch), 0.5)
            for first, end, data, offsets in text_slices(batch.column(place)) if known else ():
                out[first:end] = known.scores(*meter.lines(data, offsets))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, score])

    return docs.mapInArrow(judged, f"{schema}, `{score}` double")

"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.llm.textbytes import text_slices

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``table`` holds each subword's contribution to every language's logit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated probabilities, one row for each text."""
        subwords, bounds = subwords_of(data, offsets, len(self.table))
        mean = np.zeros((len(offsets) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            total = np.concatenate([[0.0], np.cumsum(self.table[:, k][subwords], dtype=np.float64)])
            mean[:, k] = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        return softmax((mean + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def subwords_of(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed four-byte subwords of all texts, and where each text's begin.

    Capital ASCII letters count as small; subwords without any letter are left out.
    """
    low = data | np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    if len(low) < 4:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    code = low[:-3].astype(np.uint32)
    for i in (1, 2, 3):
        code = code << np.uint32(8) | low[i:len(low) - 3 + i]
    letter = ((low >= 97) & (low <= 122)) | (low >= 128)
    keep = letter[:-3] | letter[1:-2] | letter[2:-1] | letter[3:]
    for i in (1, 2, 3):  # not across the border of two texts
        keep[np.maximum(offsets[1:-1] - i, 0)[offsets[1:-1] - i < len(keep)]] = False
    at = np.flatnonzero(keep)
    hashed = (code[at] * np.uint32(2654435761)) >> np.uint32(32 - (buckets.bit_length() - 1))
    return hashed.astype(np.int64), np.searchsorted(at, offsets)


def train(texts: list[str], labels: list[str], buckets: int = 1 << 16, size: int = 16, epochs: int = 12,
          rate: float = 0.5, reject: float = 0.002, seed: int = 7) -> LanguageModel:
    """Fit the model by stochastic gradient descent, one text a step.

    A fifth of the texts is held back to set the softmax temperature (least log
    loss) and the rejection threshold: the ``reject`` quantile of the best
    probability of rightly labelled texts, and at most 0.5. ``buckets`` must be a
    power of two.
    """
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    column = pa.array(texts, pa.string())
    features = []
    for _, _, data, offsets in text_slices(column):
        ids, bounds = subwords_of(data, offsets, buckets)
        features += [np.unique(ids[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    target = np.array([languages.index(x) for x in labels], np.int64)
    usable = np.array([i for i, f in enumerate(features) if len(f[0])], np.int64)
    order = random.permutation(usable)
    held, fitted = order[:len(order) // 5], order[len(order) // 5:]
    embedding = random.uniform(-1, 1, (buckets, size)) / size
    output, bias = np.zeros((size, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(fitted):
            ids, counts = features[i]
            share = counts / counts.sum()
            hidden = share @ embedding[ids]
            error = softmax((hidden @ output + bias)[None])[0]
            error[target[i]] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            embedding[ids] -= step * len(ids) ** 0.5 * share[:, None] * back
    table = embedding @ output
    audit = held if len(held) else fitted
    logits = np.array([(f[1] / f[1].sum()) @ table[f[0]] + bias for f in (features[i] for i in audit)]).reshape(-1, len(languages))
    truth, temperature, least = target[audit], 1.0, 0.0
    if len(audit):
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(audit)), truth] + 1e-12).mean()
        temperature = min((0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.5, 2.0, 3.0), key=loss)
        best = softmax(logits / temperature)
        right = best.argmax(axis=1) == truth
        least = min(0.5, float(np.quantile(best.max(axis=1)[right], reject))) if right.any() else 0.0
    return LanguageModel(languages, table.astype(np.float32), bias, float(temperature), least)


def training_sample(docs: DataFrame, label: str = "lang", text: str = "text", doc_id: str = "doc_id",
                    documents: int = 2400, each: int = 50, characters: int = 3000) -> tuple[list[str], list[str]]:
    """Texts and labels of labelled documents, every language about equally often.

    There are at most ``documents`` of them, or ``each`` for each language if that is more.

    A hash of the id, weighted by how frequent the document's language is, picks them;
    of a longer text the first ``characters`` are learned from.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = labelled.groupBy(label).count().orderBy(F.desc("count"), label).collect()
    if not counts:
        return [], []
    documents = max(documents, each * len(counts))
    weight = F.create_map(*[F.lit(x) for r in counts for x in (r[0], float(r[1]))])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("train"), doc_id), 11) * F.try_element_at(weight, F.col(label))
    drawn = labelled.select(F.substring(text, 1, characters).alias("text"), F.col(label).alias("label"), draw.alias("draw"))
    # The draw alone is sorted first, so that only the texts it picks reach the driver.
    last = drawn.select("draw").where("draw is not null").orderBy("draw").limit(documents).agg(F.max("draw")).first()[0]
    rows = drawn.where(F.col("draw") <= F.lit(last)).orderBy("draw").limit(documents).collect()
    return [r["text"] for r in rows], [r["label"] for r in rows]


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and rejected, from whole texts.

    Null texts and texts without a letter are ``und`` with score 0 and rejected,
    and so is every text when there is no model. Other texts get their most
    probable language; ``rejected`` marks those below the model's threshold.
    Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(vars(model) if model else None)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields])
    place = docs.columns.index(text)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        letter, known = regex.compile(r"\p{L}"), LanguageModel(**shared.value) if shared.value else None
        for batch in batches:
            names, best = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for first, end, data, offsets in text_slices(batch.column(place)) if known else ():
                scores = known.scores(data, offsets)
                top = scores.argmax(axis=1)
                names[first:end] = np.array(known.languages, object)[top]
                best[first:end] = scores.max(axis=1)
            for i, value in enumerate(batch.column(place)):
                if known and not letter.search(value.as_py() or ""):
                    names[i], best[i] = UNKNOWN, 0.0
            rejected = (names == UNKNOWN) | (best < (known.least if known else 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(best), pa.array(rejected)],
                                             [*batch.schema.names, "lang_pred", "score", "rejected"])

    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double, rejected boolean")

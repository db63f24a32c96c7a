"""The line model against enumeration of all state sequences, and its accuracy on texts made up for the tests."""

from itertools import product

import numpy as np
import pyarrow as pa

from civmetrics.llm import quality_crf as quality
from civmetrics.llm.textbytes import text_slices


def measured(texts):
    tables, meter = [], quality.LineMeter()
    for _, _, data, offsets in text_slices(pa.array(texts), limit=50):
        table, per_text = meter.lines(data, offsets)
        tables += np.split(table, np.cumsum(per_text)[:-1])
    return tables


def test_marginals_match_all_state_sequences():
    random = np.random.default_rng(6)
    per_text = np.array([1, 4, 1, 6, 3])
    bins = random.integers(0, 5, (per_text.sum(), 3))
    model = quality.QualityModel(np.zeros((3, 4)), random.normal(size=(3, 3, 5)), random.normal(size=(2, 2)) * 2)
    good, pairs = model.marginals(bins, per_text)
    at = 0
    for n in per_text:
        own, total, sure, both = bins[at:at + n], 0.0, np.zeros(n), np.zeros((n, 2, 2))
        look = lambda place, i: model.weights[place][np.arange(3), own[i]].sum() if 0 <= i < n else 0
        for states in product((0, 1), repeat=int(n)):
            score = sum(y * (look(0, i) + look(1, i - 1) + look(2, i + 1)) for i, y in enumerate(states))
            chance = np.exp(score + sum(model.moves[a, b] for a, b in zip(states, states[1:])))
            total += chance
            sure += chance * np.array(states)
            for i in range(1, n):
                both[i, states[i - 1], states[i]] += chance
        assert np.allclose(good[at:at + n], sure / total) and np.allclose(pairs[at:at + n], both / total)
        at += n


def test_lines_are_measured_alone():
    texts = ["One two two\n\nA1## b, b", "", None, "\n", "One two two", "é é\né é\n"]
    found = measured(texts)
    assert [len(t) for t in found] == [3, 1, 1, 2, 1, 3]
    name = {f: i for i, f in enumerate(quality.FEATURES)}
    first, _, third = found[0]
    assert np.allclose(first[[name[f] for f in ("letters", "repeated_words", "stammered_words", "signs")]], [9 / 11, 1 / 3, 1 / 3, 0])
    assert np.allclose(third[[name[f] for f in ("digits", "signs", "capitals", "signed_words", "repeated_words")]], [1 / 9, 2 / 9, 1 / 9, 1 / 3, 0])
    assert np.allclose(found[4][0], found[0][0])  # the neighbours do not matter
    assert [row[name["repeated_line"]] for row in found[5]] == [0, 1, 0]


def test_held_out_texts_are_told_apart(spark):
    random = np.random.default_rng(1)
    word = lambda: "".join(random.choice(list("abcdefghij"), random.integers(2, 9)))
    fine = lambda: " ".join(word() for _ in range(random.integers(4, 12))).capitalize() + "."
    junk = lambda: " ".join([word()] * 6) if random.random() < 0.5 else " ".join(word() + "###" for _ in range(6))
    rows = []
    for i in range(900):
        good = i % 4 > 0
        lines = [fine() for _ in range(random.integers(1, 8))]
        rows.append((i, "\n".join(lines if good else lines[:1] + [junk() for _ in lines]), int(good), "clash"))
    docs = spark.createDataFrame([*rows, (5000, None, 1, None), (5001, "", None, None), (None, "x", 1, None), (5002, "word " * 90_000, None, None)],
                                 "doc_id long, text string, quality int, score string").repartition(4)
    model = quality.train(*quality.training_sample(docs, docs.where("doc_id % 5 <> 0")))
    scored = {r.doc_id: r.score for r in quality.score_texts(docs, model).collect()}
    assert len(scored) == 904 and all(0 <= s <= 1 for s in scored.values())
    held = [(scored[i] >= 0.3) == bool(label) for i, _, label, _ in rows if i % 5 == 0]
    assert np.mean(held) >= 0.97
    assert scored[5000] == scored[5001]


def test_without_labels_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, quality int")
    assert quality.training_sample(docs, docs) == ([], [])
    assert [r.score for r in quality.score_texts(docs, None).collect()] == [0.5]
    assert quality.score_texts(docs.limit(0), None).collect() == []

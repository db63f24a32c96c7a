"""Spelling variants against all pairs, on words made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from civmetrics.llm.spelling_variants import spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(words):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}
    root = dict.fromkeys(n)
    for w in n:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_variants_match_all_pairs(spark):
    random = np.random.default_rng(8)
    words = []
    for _ in range(700):  # few letters, so that repeated ones make an edit's place ambiguous
        w = "".join(random.choice(list("abé"), random.integers(4, 9)))
        words += [w] * int(random.integers(1, 40))
    words += [f"commonbeginning{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(600) for _ in range(3)]  # one very large group
    words += ["x" * 3000] * 3 + ["x" * 2999] * 9 + ["x" * 2998] * 20 + [None, "", "short"]
    rows = spark.createDataFrame([(w, "other") for w in words], "word string, n string").repartition(6)
    expected = brute_force(words)
    for group in (4, 128):
        found = [tuple(r) for r in spelling_variants(rows, group=group).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-cÉ d'E\n2x ab", "z"), (2, None, "z"), (3, "", "z"), (4, "...", "z")], "doc_id long, text string, word string")
    assert Counter(tuple(r) for r in words_of(docs).collect()) == Counter(
        [(1, "ab"), (1, "cÉ"), (1, "d"), (1, "e"), (1, "x"), (1, "ab")])


def test_no_words_and_bad_dominance(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), dominance=1)

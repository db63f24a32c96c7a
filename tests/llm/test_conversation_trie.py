"""The trie of conversation beginnings against brute force, on small chats made up for the tests."""

import hashlib

import numpy as np

from civmetrics.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(talks):
    """Rows of the trie from {conv_id: [(role, text), ...]}, by comparing every beginning."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[:len(node)] == node] for node in members}
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  sum(not children[m] for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(trie):
    rows = [tuple(r) for r in trie.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_trie_matches_brute_force_over_many_blocks(spark):
    random = np.random.default_rng(4)
    talks = {int(c): [("user", f"t{int(x)}é") for x in random.integers(0, 3, random.integers(1, 8))] for c in range(-20, 140)}
    talks |= {c: [("user", "hello"), ("assistant", "")] for c in range(200, 260)}  # one conversation copied many times
    talks |= {300: [("user", "again")] * 70, 301: [("user", "again")] * 69, 302: []}  # deep, and one without turns
    rows = [(c, i, r, t, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    for bits in (3, 10):
        assert found(prefix_trie(turns, ids, block_bits=bits)) == brute_force(talks)


def test_nulls_count_as_empty_and_missing_ids_are_ignored(spark):
    rows = [(1, 1, "user", None, None), (1, None, None, "first", None), (2, 0, "", "first", None), (2, 5, "user", "", None),
            (None, 0, "user", "lost", None), (3, 0, "user", "first", None)]
    talks = {1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "first")]}
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(talks)


def test_role_and_text_do_not_run_into_each_other(spark):
    rows = [(1, 0, "ab", "c", None), (2, 0, "a", "bc", None)]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force({1: [("ab", "c")], 2: [("a", "bc")]})


def test_no_conversations_make_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []

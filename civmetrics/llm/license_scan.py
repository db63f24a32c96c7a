"""License phrases and notices in texts, found by votes of word pairs on diagonals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Everything that is neither an ASCII letter, a digit nor a character beyond ASCII.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words to look for. ``exact`` ones must stand there word by word; others may differ a little."""

    label: str
    words: str
    exact: bool = True

    def pairs(self) -> dict[int, tuple[str, str]]:
        """Neighbouring words by position; notices leave out pairs of short words, which are common everywhere."""
        words = self.words.split()
        return {i: p for i, p in enumerate(zip(words, words[1:], strict=False))
                if self.exact or max(map(len, p)) >= 5}


PHRASES = (Template("gpl", "gnu general public license"), Template("apache", "apache license"),
           Template("cc-by", "cc by"), Template("mit", "mit license"))

NOTICES = (
    Template("mpl", "mozilla public license"),
    Template("lgpl", "lesser general public license"),
    Template("bsd", "bsd license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files", exact=False),
    Template("apache", "you may not use this file except in compliance with the license", exact=False),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                    "gnu general public license as published by the free software foundation", exact=False),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", exact=False),
    Template("cc-by", "this work is licensed under a creative commons attribution", exact=False),
)


def _pair_table(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """One row for each template position; the row of template -1 matches once in every document."""
    rows = [(-1, 0, None, None)]
    for t, template in enumerate(templates):
        if not 2 <= len(template.words.split()) <= 64:
            raise ValueError(f"a template takes 2 to 64 words: {template.words}")
        rows += [(t, at, *pair) for at, pair in template.pairs().items()]
    table = docs.sparkSession.createDataFrame(rows, "template int, at int, first string, second string")
    return table.select("template", "at", F.xxhash64("first", "second").alias("hash"))


def scan(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
         doc_id: str = "doc_id", text: str = "text", least_share: float = 0.75, drift: int = 3) -> DataFrame:
    """License places of every document, from one pass over its whole text.

    All rolling pairs of words are joined to the positions of the same pairs in
    the templates. A match votes for its diagonal, the difference of the two
    positions: one diagonal with a vote for every pair is a literal copy, as a
    phrase needs it. For notices, neighbouring diagonals are merged, so that
    inserted or missing words do not split a match. A merged span is verified by
    place: only pairs that stand within ``drift`` words of where the notice has
    them count, and they must be ``least_share`` of all its pairs, so its words
    elsewhere in the text prove nothing. Pairs are compared by 64-bit hashes of
    their words.

    Returns doc_id, n_words, n_base (places of ``phrases``), first_word and
    last_word (smallest and largest start of those, from 0), base_labels, labels
    (with those of ``notices``; sorted, comma-joined) and score (best covered
    share of any template). Null counts as empty text; documents without a place
    have empty labels. Every row is returned, repeated ones too.
    """
    templates = [*phrases, *notices]
    words = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                        F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BREAKS), "").alias("words"))
    # The last word has no successor; its hash and that of the closing null belong to no template pair.
    pairs = F.transform("words", lambda w, i: F.xxhash64(F.lower(w), F.lower(F.get("words", i + 1))))
    rolled = words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"),
                          F.array_append(pairs, F.xxhash64(F.lit(None).cast("string"), F.lit(None).cast("string"))).alias("pairs"))
    # The outer form: for the inner one Spark infers a filter that would split each text again for every word.
    votes = (rolled.select("doc_id", "row", "n_words", F.posexplode_outer("pairs").alias("pos", "hash"))
             .join(F.broadcast(_pair_table(docs, templates)), "hash")
             .select("doc_id", "row", "n_words", "template", (F.col("pos") - F.col("at")).alias("diagonal"), "at")
             .groupBy("doc_id", "row", "n_words", "template", "diagonal")
             .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes")))

    facts = docs.sparkSession.createDataFrame(
        [(-1, "", True, False, 1)] + [(i, t.label, t.exact, i < len(phrases), len(t.pairs()))
                                      for i, t in enumerate(templates)],
        "template int, label string, exact boolean, base boolean, pairs int")
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, drift)
    covered = F.bit_count(F.when(F.col("exact"), F.col("votes")).otherwise(F.bit_or("votes").over(near)))
    spans = (votes.join(F.broadcast(facts), "template").withColumn("start", F.col("diagonal").cast("long"))
             .withColumn("share", covered / F.col("pairs")))
    found = (F.col("template") >= 0) & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(least_share))
    base = found & F.col("base")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("doc_id", "row", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template") >= 0, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")

"""The stages that turn documents into training sequences, on small rows made up for the tests."""

import corpus_pipeline


def test_deduplication_keeps_one_row_of_each_group(spark):
    """Missing and repeated ids, as when one source has no ids or a file is loaded twice."""
    words = [f"w{i}" for i in range(80)]
    base, near, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(words[::-1])
    rows = [(None, "only here"), (None, "also only here"), (None, "twice"), (None, "twice"), (1, "loaded again"), (1, "loaded again"),
            (2, "named"), (3, "named"), (None, "named"), (4, "same id"), (4, "another text"), (7, base), (6, near), (None, near + " x"),
            (None, other), (None, other + " y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    exact = corpus_pipeline.distinct_texts(spark, docs, "")
    pairs = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    once = {(i, t) for i, t in rows if t != "named"} | {(3, "named")}
    assert pairs(exact) == sorted(once, key=str)
    left = pairs(corpus_pipeline.distinct_contents(spark, exact, ""))
    assert [p for p in left if p[1].startswith("w0")] == [(6, near)]
    assert len([p for p in left if p[1].startswith("w79")]) == 1
    assert len(left) == len(once) - 3

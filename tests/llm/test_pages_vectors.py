"""Archives and vector links on small rows made up for the tests."""

import hashlib

import numpy as np

from civmetrics.llm import vector_links, warc
from civmetrics.llm.components import components
from civmetrics.llm.storage import shared_folder


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y", "<p>é</p>" * 300), (2, None, "<p>é</p>" * 300), (3, "http://b.example", None),
             (4, "http://b.example", "<p>é</p>" * 300), (5, "http://c.example", "short"), (6, "http://c.example", "short")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = shared_folder(spark, "archives")
    warc.write_archives(warc.record_plan(rows), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == 6
    for page, _, html in pages:
        payload, r = (html or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        again = page in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 4) if again else ("response", None))
        assert bytes(r.payload) == (b"" if again else payload)


def test_small_archives_each_carry_the_dictionary(spark):
    pages = spark.range(300).selectExpr("id page_id", "string(null) url", "repeat(concat('<p>', sha2(string(id), 512)), 20) html").coalesce(1)
    plan, folder = warc.record_plan(pages), shared_folder(spark, "archives")
    words = warc.train_dictionary(plan, size=2000)
    warc.write_archives(plan.coalesce(1), folder, dictionary=words, archive_bytes=10_000)
    files = spark.read.format("binaryFile").load(folder).collect()
    assert words and len(files) > 3 and all(f.length <= 10_100 and words in bytes(f.content) for f in files)
    found = warc.read_archives(spark, folder)
    assert {r.page_id: bytes(r.payload).decode() for r in found.collect()} == {r.page_id: r.html for r in pages.collect()}


def test_no_pages_make_no_records(spark):
    folder = shared_folder(spark, "archives")
    warc.write_archives(warc.record_plan(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(250, 16))
    vectors = np.concatenate([centres, centres[:60] + random.normal(size=(60, 16)) * 0.05, centres[:1] + random.normal(size=(80, 16)) * 0.02,
                              np.repeat(centres[1:2], 150, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] + [1.0] * 15), (904, [float("nan")] * 16)]
    found = {r.vec_id: r for r in vector_links.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), shards=2).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    counts = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.98 * counts.sum()
    assert all(found[i].n_links <= counts[i] for i in range(len(rows)))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_linked_vectors_meet_in_few_small_shards():
    random = np.random.default_rng(3)
    vectors = random.normal(size=(6000, 32))
    vectors[:600] = vectors[0] + random.normal(size=(600, 32)) * 0.1  # a group of near copies
    vectors[1000:2000] = vectors[2000:3000] + random.normal(size=(1000, 32)) * 0.2
    vectors = random.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    centres = vector_links.Centres(vectors[:1200], 100, 0.95, 24, 0.98)
    near = centres.nearest(vectors)
    member = np.zeros((6000, 101), np.float32)
    np.put_along_axis(member, near, 1, axis=1)
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= 0.95, 1))
    assert len(a) > 100_000 and ((member @ member.T)[a, b] > 0).mean() >= 0.98
    assert (member.sum(axis=0)**2).sum() < 0.2 * len(vectors)**2  # comparisons within shards, of all pairs


def test_beam_is_audited_without_links():
    random = np.random.default_rng(9)
    vectors = random.normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph, some = vector_links.SmallWorld(vectors[:2000]), np.arange(0, 1000, 5)
    for queries, selves in ((vectors[2000:][some], None), (vectors[some], some)):
        beam = vector_links.audited_beam(queries, selves, graph, vectors[:2000], 0.95, 2, 0.98)
        truth = queries @ vectors[:2000].T
        if selves is not None:
            truth[np.arange(len(some)), selves] = -2
        nodes, _ = graph.search(queries.astype(np.float32), beam)
        assert (nodes == truth.argmax(axis=1)[:, None]).any(axis=1).mean() >= 0.95


def test_components_of_a_long_chain(spark):
    links = spark.range(500).selectExpr("id + 1 a", "id b").repartition(7)
    assert {r.root for r in components(links).collect()} == {0}

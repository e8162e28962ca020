"""Vector searches against brute force, and web archives against what was written."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import nearest_vectors, top_scores, vector_units, web_archive

SCHEMA = "vec_id long, embedding array<float>, score double, unit string"


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(1)
    table = [(i, r.normal(size=8).astype(np.float32).tolist()) for i in range(600)]
    table += [(600 + i, table[i % 3][1]) for i in range(60)]  # ties
    return [*table, (700, None), (710, [None] * 8), (720, [float("nan")] * 8), (730, [float("inf")] * 8)]


def brute_force(vectors, every, k, change):
    rows = {i: change(np.array(v, np.float64)) for i, v in vectors if v and v[0] is not None and np.isfinite(v).all()}
    found = {}
    for q in (i for i in rows if i % every == 0):
        best = sorted((-float(np.einsum("i,i->", rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        found |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, start=1)}
    return found


@pytest.mark.parametrize("lane", [8192, 100])
def test_searches_equal_brute_force(spark, vectors, lane, monkeypatch):
    monkeypatch.setattr(vector_units, "LANE_CANDIDATES", lane)
    monkeypatch.setattr(vector_units, "GROUP_QUERIES", 20)
    table = spark.createDataFrame([(i, v, 1.0, "x") for i, v in vectors], SCHEMA)
    for search, change in ((top_scores.top_scores, lambda v: np.floor(v * 1024)), (nearest_vectors.nearest, lambda v: v)):
        got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search(table, F.col("vec_id") % 10 == 0, 5).collect()}
        want = brute_force(vectors, 10, 5, change)
        assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
        assert all(got[k][1] == pytest.approx(want[k][1], rel=1e-12) for k in want)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0.0, ""), (1, [1.0], 0.0, ""), (2, [0.0, 0.0], 0.0, "")], SCHEMA)
    for search, others in ((top_scores.top_scores, [1, 2]), (nearest_vectors.nearest, [1])):
        assert [r.vec_id for r in search(table, F.col("vec_id") == 0, 5).orderBy("rank").collect()] == others
        assert search(table.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_repeated_vectors_count_once(spark, vectors):
    once = spark.createDataFrame([(i, v, 1.0, "x") for i, v in vectors], SCHEMA)
    larger = spark.createDataFrame([(i, [v[0] + 1, *v[1:]], 1.0, "x") for i, v in vectors[:50]], SCHEMA)
    for search in (top_scores.top_scores, nearest_vectors.nearest):
        found = [sorted(map(tuple, search(table, F.col("vec_id") % 100 == 0, 5).collect())) for table in (once, once.union(once).union(larger))]
        assert found[0] == found[1] and len(found[0]) == 35


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 7)
    copied = "<p>copy é</p>" * 20
    pages = [(i, f"http://h{i % 5}.example.com/p{i}?q=1", copied if i % 3 == 0 else f"page {i}\r\n\r\nWARC/1.1\r\n") for i in range(50)]
    pages += [(60, None, "x" * 99), (61, "http://[bad\r\n url", "x" * 99), (62, "http://a/", None), (63, "http://a/", ""), (64, "http://b:80/", "y" * 3_000_000)]
    archive = web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    read = {r.page_id: r for r in web_archive.read_archive(spark, archive).collect()}
    assert len(read) == len(pages)
    for i, _, html in pages:
        revisit = i % 3 == 0 and 0 < i < 50
        assert (read[i].record_type, read[i].refers_to) == (("revisit", 0) if revisit else ("response", None))
        assert read[i].digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert read[i].payload == (None if revisit else (html or "").encode())
    wanted = [pages[7][1], pages[31][1], "http://a/", "http://nowhere.example/"]
    assert {r.page_id for r in web_archive.read_archive(spark, archive, wanted).collect()} == {7, 31, 62, 63}


def test_address_keys_reverse_the_host():
    assert web_archive.url_key("https://www.Example.org:8080/a?b=c#d") == "org,example,www:8080)/a?b=c"
    assert web_archive.url_key(None) == ")/"


def test_lookup_searches_the_directory():
    class Counted(list):
        reads = 0

        def __getitem__(self, i):
            Counted.reads += 1
            return super().__getitem__(i)

    # 4096 blocks of two keys each; one key fills three blocks.
    keys = sorted([f"org,site{i:05})/" for i in range(8187)] + ["org,site04000)/"] * 5)
    first, last = Counted(keys[::2]), Counted(keys[1::2])
    for key in ("org,site00000)/", "org,site04000)/", "org,site08186)/", "org,site00007)/x", "a", "z"):
        Counted.reads = 0
        found = web_archive.blocks_holding(first, last, key)
        assert Counted.reads <= 2 * 13
        assert list(found) == [i for i in range(4096) if keys[2 * i] <= key <= keys[2 * i + 1]]


def test_empty_archive(spark):
    archive = web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert web_archive.read_archive(spark, archive).collect() == []
    assert web_archive.read_archive(spark, archive, ["https://example.org/"]).collect() == []

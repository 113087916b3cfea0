from __future__ import annotations

import numpy as np
import pytest

from repoflux.llm.url_filter import judge_urls
from repoflux.llm.vector_search import search_top_k


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    dice = np.random.default_rng(3)
    vectors = {i: dice.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}  # many equal vectors
    odd = {400: None, 401: [], 402: [1.0] * 7 + [None], 403: [float("nan")] * 8, 404: [float("inf")] * 8, 405: [1.0, 2.0]}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 20 = 0")
    scaled = {i: np.floor(1024 * np.array(v, np.float64)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in (i for i in scaled if i % 20 == 0):
        best = sorted((-int(v @ scaled[q]), i) for i, v in scaled.items() if i != q)[:10]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, search_top_k(table, queries).collect())) == sorted(expected)
    assert search_top_k(table.limit(0), queries).count() == 0


def test_large_components_are_scored_exactly(spark):
    dice = np.random.default_rng(4)
    vectors = {i: (dice.normal(size=6) * 10.0 ** (i % 6)).tolist() for i in range(120)}
    vectors |= {200: [2.0**20] * 6, 201: [2.0**20] * 5 + [2.0**20 + 2.0**-10], 202: [5000.0] * 6}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    scaled = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items()}
    expected = []
    for q in (0, 5, 200, 202):
        scores = {i: sum(a * b for a, b in zip(v, scaled[q])) for i, v in scaled.items() if i != q}
        best = sorted((-score, i) for i, score in scores.items())[:10]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = search_top_k(table, table.where("vec_id IN (0, 5, 200, 202)")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    with pytest.raises(Exception, match="does not fit into 64 bits"):
        search_top_k(spark.createDataFrame([(1, [1e30]), (2, [1.0])], table.schema), table.limit(1)).collect()


def test_url_rules_and_mined_combinations(spark):
    urls = [
        "http://A.Example.org/es/1?q=/de/", "https://example.org/en/12", "https://example.org/en/2", "http://badexample.org/es/1",
        "http://x.com/fr/1#top", "http://x.com/de/1", None, "no url", "http://x.net", "://", "http://y.net/de/77",
    ]
    urls += [f"http://h{i}.com/de/{i}" for i in range(50)] + [f"http://h{i}.com/fr/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].rule, rows[i].verdict) for i in range(6)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("org/", "allow"),
        ("com/fr/", "allow"), ("com/de/", "block"),
    ]
    assert (rows[0].host, rows[0].path) == ("a.example.org", "/es/1")
    assert [(rows[i].host, rows[i].path, rows[i].verdict) for i in (6, 7, 8, 9)] == [
        ("", "", "allow"), ("", "", "allow"), ("x.net", "", "allow"), ("", "", "allow"),
    ]
    assert (rows[10].rule, rows[10].verdict) == (None, "block")  # like the blocked /de/ pages
    assert judge_urls(pages.limit(0)).count() == 0


def test_all_parts_of_long_urls_count(spark):
    shared = "/".join("abcdefghijklmnopqrstuvwxyz")
    urls = ["http://casino.z.blogspot.net/page", "http://z.net/1/2/3/4/bets", f"http://z.net/{shared}", "http://plain.z.blogspot.net/page"]
    for i in range(40):
        urls += [f"http://casino.b{i}.blogspot.com/de/{i}", f"http://plain.b{i}.blogspot.com/fr/{i}"]
        urls += [f"http://b{i}.com/de/u/v/w/bets", f"http://b{i}.com/fr/u/v/w/news", f"http://b{i}.com/de/{shared}"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages).where("page_id < 4").collect()}
    assert verdicts == {0: "block", 1: "block", 2: "block", 3: "allow"}

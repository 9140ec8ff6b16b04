"""Neighbour search and URL verdicts against plain Python, over invented rows."""

import numpy as np

from tillroll.llm import neighbours, urls


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    x = np.random.default_rng(5).normal(size=(200, 6)).round(1).astype(np.float32)
    x[50:90] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (300, None), (301, []), (302, [0.0] * 6), (303, [None] + [1.0] * 5), (304, [float("nan")] * 6), (305, [1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    found = neighbours.nearest(vectors.where("id % 10 = 0 or id > 299"), vectors, k=5).collect()
    x = x.astype(float)
    for q in range(0, 200, 10):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(200), distance)).tolist() if i != q][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == order
        assert np.allclose([r.score for r in own], distance[order], rtol=0, atol=1e-12)
    assert {r.query_id for r in found} == set(range(0, 200, 10))


def test_rows_that_repeat_an_id_count_as_one(spark):
    x = np.random.default_rng(6).normal(size=(60, 4)).astype(np.float32)
    ids = [*range(40), *[0] * 8, *[7] * 6, *range(20, 26)]
    x[40:48], x[48:54] = x[0], x[7]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "id long, vector array<float>")
    found = neighbours.nearest(vectors.where("id in (0, 20)"), vectors, k=5).collect()
    for q in (0, 20):
        least = {}
        for i, v in zip(ids, x.astype(float)):
            for j, w in zip(ids, x.astype(float)):
                if i == q != j:
                    least[j] = min(least.get(j, np.inf), np.sqrt(((v - w) ** 2).sum()))
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert own == list(enumerate(sorted(least, key=least.get)[:5], 1))


def test_rules_and_model(spark):
    addresses = ["http://A.Example.COM/x?q", "https://example.com/en/1", "http://m.www.example.com/en/",
                 "http://a.net/es/", "http://a.net/de/#f", None, "no scheme", "http://x.com", "://h.net/fr/?"]
    pages = spark.createDataFrame([(i, u, "<p>free bets</p>") for i, u in enumerate(addresses)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in urls.judge(pages).collect()}
    assert [found[i].rule for i in range(9)] == [
        "com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, "net/fr/"]
    assert [found[i].verdict for i in (0, 1, 2, 3, 8)] == ["allow", "block", "allow", "block", "block"]
    assert (found[0].host, found[0].path, found[5].host, found[7].path) == ("a.example.com", "/x", "", "")
    assert {r.verdict for r in found.values()} == {"allow", "block"}
    assert urls.judge(pages.where("false")).count() == 0


def test_rare_words_decide_among_many(spark):
    """A site name counts however small its share of all address words is."""
    many = "a/" * 200_000
    addresses = [f"http://x.com/{many}", f"http://y.net/{many}", *["http://x.com/"] * 9,
                 *["http://zebra.net/"] * 3, "http://zebra.org/", "http://x.org/"]
    pages = spark.createDataFrame([(i, u, "<p>text</p>") for i, u in enumerate(addresses)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in urls.judge(pages, {"com/": "allow", "net/": "block"}).collect()}
    assert (found[14], found[15]) == ("block", "allow")


def test_words_of_any_script_count(spark):
    addresses = [*["http://x.com/news"] * 5, *["http://x.net/%D0%BA%D0%B0%D0%B7%D0%B8%D0%BD%D0%BE"] * 3,
                 "http://x.org/Казино", "http://x.org/100%/café"]
    pages = spark.createDataFrame([(i, u, "<p>text</p>") for i, u in enumerate(addresses)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in urls.judge(pages, {"com/": "allow", "net/": "block"}).collect()}
    assert (found[8], found[9]) == ("block", "allow")


def test_names_are_split_into_likely_words():
    split = urls.segmenter({"free": 0.4, "bets": 0.3, "be": 0.2, "ts": 0.1})
    assert split("freebets") == ("free", "bets")
    assert "".join(split("freezzz")) == "freezzz"

"""URL rules, embeddings and the wavelet matrix on small input."""

import random

import numpy as np

from dealerlake.llm import near_vectors, url_filter
from dealerlake.llm.components import connected_components
from dealerlake.llm.wavelet import WaveletMatrix


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("b.example.org", "/", "block"), ("com", "/x", "block")]
    rng = random.Random(4)
    urls = [f"http://{'.'.join(rng.choices(['a', 'b', 'EXAMPLE', 'example'], k=rng.randint(0, 3)) + [rng.choice(['org', 'com', 'net'])])}/{rng.choice(['', 'es/1', 'x?q', 'y#z'])}" for _ in range(300)]
    urls += [None, "", "no url", "ftp://", "http://org", "x://example.org?/es/"] + ["http://a.example.org/es/1"] * 200
    got = {r.id: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        *_, rule, verdict = max(fits, default=(None, "allow"))
        assert tuple(got[i])[1:] == (host, path, rule, verdict), url


def test_no_pages_or_rules(spark):
    pages, rules = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string"), spark.createDataFrame([], "host string, path string, verdict string")
    assert tuple(url_filter.judge(pages, rules).first()) == (1, "a.b", "/c", None, "allow")
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 12))
    vectors = [centres[i % 60] + rng.normal(size=12) * (0.12 if i % 2 else 0.9) for i in range(600)]
    vectors = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 20
    odd = [None, [0.0] * 12, [float("nan")] * 12, [1.0] * 5, [None] + [1.0] * 11]
    got = {r.id: r for r in near_vectors.near_vectors(spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    np.fill_diagonal(close, False)
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= close.sum(1)).all()
    assert links.sum() >= 0.9 * close.sum()
    assert all(tuple(got[i]) == (i, 0, i) for i in range(len(x), len(got)))
    assert all(got[600 + i].component_id == got[0].component_id for i in range(20))


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000 + i, 1000) for i in range(50)] + [(5, 5), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in got}
    assert len(got) == len(roots) == 351
    assert len({roots[i] for i in range(301)}) == 1
    assert len(set(roots.values())) == 2


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 70000, 5000) ** 2 // 70000
    ids[100:140] = 7
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in (0, 100, 511, 512, 4999)] == [ids[i] for i in (0, 100, 511, 512, 4999)]
    for token in (7, int(ids[0]), 69999, 1 << 20):
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.count(token, 120) == (ids[:120] == token).sum()
        assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
    assert len(WaveletMatrix.build(np.zeros(0)).decode()) == 0

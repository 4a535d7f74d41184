"""Hard negatives, whitening and address rules against plain versions, on rows made up for these tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from valustream.llm import hard_negatives, whitening
from valustream.llm.quantised import quantised
from valustream.llm.url_rules import host_and_path, judge_urls

VECTORS = "vec_id long, embedding array<double>, label int, score string"
#: Vectors that no operator can use.
BROKEN = [(900, None, 1, "x"), (901, [1.0, None, 0.0], 1, "x"), (902, [math.nan, 0.0, 0.0], 1, "x"), (903, [math.inf, 0.0, 0.0], 1, "x")]


def test_quantised_vectors(spark):
    rows = [(1, [0.5, -0.001, 0.0], 1, "x"), (2, [], 1, "x"), *BROKEN]
    got = {r.vec_id: r.embedding for r in quantised(spark.createDataFrame(rows, VECTORS), "embedding", 256).collect()}
    assert got == {1: [128, -1, 0], 2: []}


def _hard(rows, every, positives=5, negatives=3):
    found = set()
    for i, v, own in rows:
        if i % every:
            continue
        scored = sorted((-int(np.dot(v, w)), j, label) for j, w, label in rows if j != i)
        for p, j, _ in [x for x in scored if x[2] == own][:positives]:
            fits = [x for x in scored if x[2] != own and 50 * -p <= 100 * -x[0] <= 95 * -p]
            found |= {(i, j, rank + 1, k, -p, -s) for rank, (s, k, _) in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("blocks", [(1024, 4096), (3, 7)])
def test_hard_negatives(spark, monkeypatch, blocks):
    """Many equal scores, negative ones, lone labels, a repeated row and columns named like those used inside."""
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", blocks[1])
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 9, 3).tolist(), int(rng.integers(0, 3))) for i in range(80)] + [(100, [5, 5, 5], 9)]
    table = [(i, v, label, "x") for i, v, label in rows]
    table += [table[4], (200, [1, 1, 1], None, "x"), (None, [1, 1, 1], 1, "x"), (201, None, 1, "x"), (202, [], 1, "x")]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<long>, label int, score string").repartition(3)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect()
    want = _hard(rows, 4)
    assert len(want) > 50
    assert Counter(map(tuple, got)) == Counter(want)


def test_scores_that_doubles_cannot_hold_fail():
    with pytest.raises(OverflowError):
        hard_negatives.inner_products(np.array([[2**30]]), np.array([[2**30]]))


@pytest.mark.parametrize("values", [[5.0, 3, 3, 3, 1, 0, 0], [2.0] * 5, [0.0] * 3, [1e9, 1, 1e-3], [4.0, 3, 2, 1], [7.0], []])
def test_components_of_known_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(len(values), len(values))))
    found, axes = whitening.components((turn * values) @ turn.T)
    scale = max([1e-300, *values])
    assert np.abs(found - values).max(initial=0) < 1e-14 * scale * max(len(values), 1)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max(initial=0) < 1e-14
    assert np.abs((axes * values) @ axes.T - (turn * values) @ turn.T).max(initial=0) < 1e-13 * scale


def test_whitened_components(spark):
    """Vectors far from zero; the last dimension never varies, and one row is repeated."""
    rng = np.random.default_rng(6)
    x = np.column_stack((rng.integers(-50, 50, (300, 5)) @ rng.integers(-2, 3, (5, 5)), np.full(300, 4))) + 1_000_000
    x[7] = x[6]
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(x)] + [(400, None, 1, "x"), (401, [3], 1, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, label int, whitened string").repartition(4)
    got = whitening.whitened_components(vectors, most=4).collect()
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = (centred @ axes)[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 300 * 4
    for r in got:
        assert (r.n, r.deviation) == (300, int(((300 * x[r.vec_id] - x.sum(0)) ** 2).sum()))
        assert abs(r.whitened) == pytest.approx(abs(want[r.vec_id, r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
        assert r.identity_error < 1e-10
    signs = {(r.component, np.sign(r.whitened * want[r.vec_id, r.component - 1])) for r in got if abs(r.whitened) > 1e-6}
    assert len(signs) == 4


def test_vectors_without_variance_and_empty_tables(spark):
    schema = "vec_id long, embedding array<long>, label int"
    none = spark.createDataFrame([], schema)
    assert whitening.whitened_components(none).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([(1, [3, 4], 1)] * 2, schema)).count() == 0
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
    pages, rules = spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([("org/", "block")], "rule string, verdict string")
    assert judge_urls(pages, rules).count() == 0


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("COM/fr/", "allow"), ("com/de/", "block"),
         ("a.net", "block"), ("same.net/", "allow"), ("same.net/", "block"), (None, "block"), ("x.net/", "perhaps")]
URLS = [
    None, "", "no scheme", "http://", "https://WWW.Example.ORG/es/1?q#f", "http://example.org/en/177", "http://example.org/en/2", "http://notexample.org/es/",
    "http://shop.com/fr/a", "http://com/de/", "http://shop.com/DE/", "http://a.net/x", "http://b.a.net", "http://same.net/", "http://x.net/", "http://x.org?a=/b",
    "see http://x.org/ and http://y.com/de/", "http://ünï.org/é/ö", "http://" + "a." * 3000 + "org/" + "b" * 3000, "http://example.org:80/es/", "http://example.org/en/1", "http://example.org/en/1",
]


def _plain(url):
    """Host, path, rule and verdict of one address, rule by rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    best = ("", None, "allow")
    for rule, verdict in RULES:
        if rule and verdict in ("allow", "block"):
            own, _, tail = rule.partition("/")
            own, tail = own.lower(), "/" + tail
            if (host == own or host.endswith("." + own)) and path.startswith(tail):
                best = max(best, (own + tail, own + tail, verdict), key=lambda x: (len(x[0]), x[2]))
    return host, path, *best[1:]


def test_address_rules(spark):
    pages = spark.createDataFrame([(i, u, "kept", "replaced") for i, u in enumerate(URLS)], "`page.id` long, url string, _page string, verdict string").repartition(3)
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    judged = judge_urls(pages, rules)
    assert judged.columns == ["page.id", "url", "_page", "host", "path", "rule", "verdict"]
    got = {r[0]: r for r in judged.collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        assert tuple(got[i])[1:] == (url, "kept", *_plain(url))


def test_without_rules_every_page_gets_the_verdict_asked_for(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [r.verdict for r in judge_urls(pages, none, otherwise="block").collect()] == ["block"]


def test_host_and_path_are_split_at_the_first_mark(spark):
    host, path = host_and_path(F.col("url"))
    row = spark.createDataFrame([("x://A.b/c?d/e",)], "url string").select(host, path).first()
    assert tuple(row) == ("a.b", "/c")

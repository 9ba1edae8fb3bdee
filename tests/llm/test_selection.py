"""Whitening, importance resampling and URL filtering of small made-up tables,
odd rows included, against brute-force versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from salesloom.llm import importance, url_filter, whitening

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("spread", [3, 2_000, 2 ** 40])
def test_cross_products_are_exact(spread):
    x = np.random.default_rng(1).integers(-spread, spread, (130, 5))
    sums, products = whitening.cross_products(x)
    exact = x.astype(object)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitening(spark):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    good = [(i, v, "x") for i, v in enumerate(mixed.tolist())] + [(3, mixed[3].tolist(), "x"), (None, mixed[4].tolist(), "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (903, [NAN] * 6, "x"),
           (904, [INF] * 6, "x"), (905, [1.0, 2.0], "x")]
    schema = "vec_id long, embedding array<double>, component string"
    rows = whitening.whiten(spark.createDataFrame(good + odd, schema).repartition(5), components=4).collect()
    x = np.floor(1024 * np.array([v for _, v, _ in good])).astype(np.int64) + 100_000
    n = len(x)
    centred = x - x.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 4 * n and {r["n"] for r in rows} == {n}
    assert Counter(r["vec_id"] for r in rows)[3] == 8
    deviation = Counter((i, int(((n * row - x.sum(axis=0)) ** 2).sum())) for (i, _, _), row in zip(good, x))
    for component in range(1, 5):
        own = [r for r in rows if r["component"] == component]
        assert Counter((r["vec_id"], int(r["deviation"])) for r in own) == deviation
        want = centred @ vectors[:, -component] / math.sqrt(variances[-component])
        got, expected = {r["vec_id"]: r["whitened"] for r in own}, {i: w for (i, _, _), w in zip(good, want)}
        sign = math.copysign(1, got[0] * expected[0])
        assert all(math.isclose(got[i], sign * w, abs_tol=1e-9) for i, w in expected.items())
        assert math.isclose(own[0]["explained"], variances[-component] / variances.sum(), rel_tol=1e-9)
    assert max(r["identity_error"] for r in rows) < 1e-9


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])] * 3])
def test_whitening_without_variance(spark, vectors):
    assert whitening.whiten(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect() == []


TEXTS = [
    None, "", " .,! ", "Plain words, and MORE words.", "Ünï-code été 中文 🙂 x", "a", "a " * 30, "tail word " * 20, "tail word " * 20,
    "long" * 50_000 + " end " * 30, *(" ".join(random.Random(i).choices("one two Three four-five six7".split(), k=40)) for i in range(40)),
]


def plain_runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_run_checksums(longest):
    crcs, owners, n_words = importance.run_crcs([(t or "").encode() for t in TEXTS], longest)
    got = Counter(zip(owners.tolist(), crcs.tolist()))
    runs = [plain_runs(t, longest) for t in TEXTS]
    assert n_words.tolist() == [len(words) for words, _ in runs]
    assert got == Counter((i, zlib.crc32(r.encode())) for i, (_, found) in enumerate(runs) for r in found)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling(spark, longest):
    target, buckets = ["one two two", None, "tail word"], 50
    schema = "doc_id long, text string, rank string, n string"
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], schema).repartition(4)
    rows = importance.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, buckets=buckets).collect()

    def places(text):
        return [zlib.crc32(r.encode()) % buckets for r in plain_runs(text, longest)[1]]

    s, t = (Counter(b for text in texts for b in places(text)) for texts in (TEXTS, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    want, order = {}, []
    for i, text in enumerate(TEXTS):
        found = places(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        want[i] = (len(found), weight, score)
        if len(plain_runs(text, 1)[0]) >= 20:
            order.append((-score, i))
    ranks = {i: k for k, (_, i) in enumerate(sorted(order)[:len(order) * 30 // 100], 1)}
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"]) for r in rows} == want
    assert {r["doc_id"]: r["rank"] for r in rows if r["rank"]} == ranks


def test_resampling_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(empty, empty).collect() == []


URLS = [
    "https://a.org/x", "http://ORG/", "https://org", "https://example.org/es/1?q=/en/", "http://m.example.org/en/17", "http://notexample.org/en/17",
    "https://b.com/de/x#top", "https://b.com/dex", "ftp://b.net/de/", None, "", "no scheme", "x://?q", "x:///de/", "https://a.b.com\n/de/\nx", "http://..com/de/",
    "https://u.com/a://v.org/",
]


def plain_verdict(url, rules):
    host, path = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url).groups() if "://" in (url or "") else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, verdict in rules.items():
        site, slash, rest = rule.partition("/")
        if site and (host == site or host.endswith("." + site)) and path.startswith(slash + rest):
            fitting.append((len(rule), len(site), rule, verdict))
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


@pytest.mark.parametrize("max_words", [1, 1 << 18])
def test_url_filter(spark, max_words):
    few = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block", "/de/": "block", "b.com": "allow"}
    many = {f"s{i}.net/{'p' * (i % 5)}": ("allow", "block")[i % 2] for i in range(500)}
    urls = URLS + [f"http://w{'w' * (i % 3)}.s{i}.net/pp/{i}" for i in range(0, 1000, 7)] * 2
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, word string")
    for rules in (few, few | many, {}):
        table = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
        got = {r["page_id"]: tuple(r)[1:] for r in url_filter.filter_urls(pages, table, max_words=max_words).collect()}
        assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}

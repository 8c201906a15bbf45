from math import log

import pytest
from pyspark.sql import functions as F

from tillstar.llm.url_filter import host_and_path, judge, likelihood_ratio, train


@pytest.mark.parametrize("url, host, path", [
    ("HTTPS://A.Example.ORG/En/1?q=/x#y", "a.example.org", "/En/1"), ("x://h?a/b", "h", ""), ("a://b://c/d", "b:", "//c/d"), ("a://h#/p", "h", ""),
    ("example.org/en", "", ""), (None, "", ""), ("", "", ""), ("s://", "", ""), ("s://É.com/\nx", "É.com", "/\nx"),
])
def test_host_and_path(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(*host_and_path(F.col("url"))).first()
    assert tuple(row) == (host, path)


def test_rules_and_models(spark):
    rules = [
        ("http://m.example.org/es/1", "example.org/es/", "block"), ("http://example.org/en/12", "example.org/en/1", "block"), ("http://example.org/en/2", "org/", "allow"),
        ("http://myexample.org/es/1", "org/", "allow"), ("http://org", None, None), ("http://a.com/fr/3", "com/fr/", "allow"), ("http://a.com/de/3", "com/de/", "block"), ("http://a.com/de", None, None),
    ]
    rows = [(i, u, "x") for i, (u, _, _) in enumerate(rules)] + [(100 + i, f"http://a{i}.com/{'de' if i % 2 else 'fr'}/{i}", "x") for i in range(200)]
    rows += [(500 + i, f"http://b{i}.net/{'de' if i % 2 else 'fr'}/{i}", "x") for i in range(40)] + [(None, None, None), (7, "", ""), (7, "", ""), (8, "http://" + "long/" * 5000, "")]
    got = judge(spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3)).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    for i, (_, rule, verdict) in enumerate(rules[:7]):
        assert by_id[i].rule == rule and (verdict is None or by_id[i].verdict == verdict)
    assert [by_id[500 + i].verdict for i in range(40)] == ["allow", "block"] * 20
    assert {r.verdict for r in judge(spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")).collect()} == {"allow"}
    assert judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_ratio_equals_a_dictionary_model(spark):
    texts = [("ab", True), ("abb", True), ("ba", False), ("ab", False)]
    models = train(spark.createDataFrame(texts, "address string, allowed boolean"))
    padded = [("\x02" * 4 + t + "\x03", y) for t, y in texts]
    grams = [(p[i - k + 1 : i + 1], y) for p, y in padded for i in range(4, len(p)) for k in range(1, 6)]

    def share(g, kind):
        if not g:
            return 1 / 256
        after = [x for x, y in grams if y == kind and len(x) == len(g) and x[:-1] == g[:-1]]
        kinds = len(set(after)) + 1
        return (after.count(g) + kinds * share(g[1:], kind)) / (len(after) + kinds)

    text = "\x02" * 4 + "abab" + "\x03"
    known = {x for x, _ in grams}
    total = 0.0
    for i in range(4, len(text)):
        g = next(text[i - k + 1 : i + 1] for k in range(5, 0, -1) if text[i - k + 1 : i + 1] in known)
        total += log(share(g, True)) - log(share(g, False))
    got = likelihood_ratio(spark.createDataFrame([(1, "abab")], "id int, address string"), models, "id").first().ratio
    assert got == pytest.approx(total / 5)

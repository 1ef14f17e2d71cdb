"""URL rules and host reputations; urls and outcomes are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.llm.url_reputation import host_reputation, judge_urls, page_outcomes, with_domains

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules(spark):
    urls = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/?q=/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/EN/#x": ("a.www.example.com", "/EN/", "com/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://x.net/es": ("x.net", "/es", None, "allow"),
        "https://x.net?u=http://y.net/es/": ("x.net", "", None, "allow"),
        "ftp://É.net/es/a\nb?c": ("É.net", "/es/a\nb", "net/es/", "block"),
        "x.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, pages.select("host", F.lit(None).cast("boolean").alias("bad")), RULES).collect()}
    assert got == dict(enumerate(urls.values()))


def test_reputation_is_shrunk_towards_the_domain(spark):
    counts = {"a.bad.org": (40, 38), "b.bad.org": (50, 45), "new.bad.org": (1, 0), "a.good.org": (60, 1), "new.good.org": (1, 1), "x.co.uk": (5, 0), "solo": (2, 0)}
    rows = [(host, k < bad) for host, (n, bad) in counts.items() for k in range(n)] + [(None, True), ("a.good.org", None)]
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    known = {r.host: r for r in host_reputation(outcomes).collect()}
    assert set(known) == set(counts)
    assert known["new.bad.org"].mean > 0.4 > known["new.good.org"].mean
    assert known["new.bad.org"].sd > known["a.bad.org"].sd
    pages = spark.createDataFrame([(1, "http://a.bad.org/"), (2, "http://a.good.org/"), (3, "http://unseen.org/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, outcomes, {}).orderBy("page_id").collect()] == ["block", "allow", "allow"]
    assert judge_urls(pages.where("false"), outcomes.where("false"), RULES).collect() == []


def test_domains_and_page_labels(spark):
    domains = {
        "a.b.co.uk": "b.co.uk", "a.b.com": "b.com", "b": "b", "": "", "a.b.gov.uk": "b.gov.uk", "a.b.com.cn": "b.com.cn", "a.b.co.kr": "b.co.kr", "com.mx": "com.mx",
        "10.1.0.1": "10.1.0.1", "99.8.0.1:80": "99.8.0.1", "[::1]:8": "[::1]", "a.example.com:8080": "example.com", "me:pw@a.example.com.": "example.com",
        "a.b.c.ck": "b.c.ck", "a.www.ck": "www.ck", "ck": "ck", "a.b.unlisted": "b.unlisted", "a.b.公司.cn": "b.公司.cn", "a.b.xn--55qx5d.cn": "b.xn--55qx5d.cn",
    }
    hosts = spark.createDataFrame([(h,) for h in domains], "host string")
    assert {r.host: r.domain for r in with_domains(hosts).collect()} == domains
    assert {r.host: r.suffix for r in with_domains(hosts, ["// made up", "b.com"]).collect()}["a.b.com"] == "b.com"


def test_outcomes_come_from_the_documents_that_pages_show(spark):
    urls = {"http://a/en/1?page=2": True, "http://a/en/01.html": True, "http://a/en/2/#top": False, "http://a/3": None, "http://a/4": None, "http://a/x": None, "a/1": None, None: None}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, bad string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (4, None), (None, 0)], "doc_id long, quality int")
    assert sorted(map(tuple, page_outcomes(pages, labels).collect())) == sorted(("a", bad) for bad in urls.values() if bad is not None)
    hosts = spark.createDataFrame([(k, f"http://{'bad' if k % 2 else 'good'}.org/en/{k}") for k in range(80)], "page_id long, url string")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(80)], "doc_id long, quality int")
    assert {(r.host, r.verdict) for r in judge_urls(hosts, page_outcomes(hosts, labels), {}).collect()} == {("bad.org", "block"), ("good.org", "allow")}


def test_posteriors_equal_a_plain_calculation(spark):
    """Hosts under two domains of one suffix and under another suffix, level by level in plain Python."""
    counts = {"a.x.org": (30, 12), "b.x.org": (4, 4), "c.y.org": (25, 1), "d.y.org": (3, 0), "e.z.com": (50, 20), "f.z.com": (2, 1)}

    def strength(groups):
        excess = sum((bad - n * p) ** 2 - n * p * (1 - p) for n, bad, p in groups)
        pairs = sum(n * (n - 1) * p * (1 - p) for n, _, p in groups)
        return 1 / min(max(excess / pairs, 1e-3), 0.9) - 1

    def level(cut, priors):
        groups = {}
        for host, (n, bad) in counts.items():
            n0, bad0, _ = groups.get(cut(host), (0, 0, 0))
            groups[cut(host)] = (n0 + n, bad0 + bad, priors(cut(host)))
        worth = strength(groups.values())
        return {name: (bad + worth * p) / (n + worth) for name, (n, bad, p) in groups.items()}, worth

    overall = (sum(b for _, b in counts.values()) + 1) / (sum(n for n, _ in counts.values()) + 2)
    suffixes, _ = level(lambda h: h[-3:], lambda _: overall)
    domains, _ = level(lambda h: h[-5:], lambda name: suffixes[name[-3:]])
    hosts, worth = level(lambda h: h, lambda name: domains[name[-5:]])
    rows = [(host, k < bad) for host, (n, bad) in counts.items() for k in range(n)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    for host, mean in hosts.items():
        assert abs(got[host].mean - mean) < 1e-12
        assert abs(got[host].sd ** 2 - mean * (1 - mean) / (counts[host][0] + worth + 1)) < 1e-12

"""Url parts, rules and shrunk host reputations on invented pages."""

import re

from repdesk.llm.url_reputation import RULES, judge_urls, page_outcomes

PAGES, LABELS = "page_id long, url string, host string, bad string", "page_id long, bad boolean, url string"
URLS = ["https://A.Example.NET/en/1?x#y", "http://example.net/fr/", "http://net", "http://net/", "http://notnet.com/de/", "http://example.com/de/2", "http://www.example.com/DE/2",
        "http://x.org/fr/", "http://org/fra", "no scheme", None, "", "://", "a://b?c://d/e", "http://é.NET#/x", "HTTP://U@H.net:80/p", "http://x.net?q=/", "http://q.com/a://b"]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def rule(host, path):
    fits = [(len(r), r, v) for v, r in RULES for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return max(fits)[1:] if fits else (None, None)


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)] * 2, PAGES)
    got = judge_urls(pages, spark.createDataFrame([], LABELS)).collect()
    assert len(got) == 2 * len(URLS)
    for r in got:
        host, path = parts(URLS[r.page_id])
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == (rule(host, path) if rule(host, path)[0] else (None, "allow"))


def test_reputation_needs_evidence(spark):
    # invented hosts: one bad throughout, one good, one with a single bad page, one without labels below the bad domain
    hosts = {"spam.bad.com": (60, True), "www.fine.com": (200, False), "new.other.com": (1, True)}
    pages, labels = [], []
    for host, (n, bad) in hosts.items():
        for _ in range(n):
            labels.append((len(pages), bad, ""))
            pages.append((len(pages), f"http://{host}/{n}", "", ""))
    pages.append((len(pages), "http://unseen.bad.com/", "", ""))
    labels += [(0, None, ""), (None, True, ""), (10**6, True, "")]
    got = {r.host: r for r in judge_urls(spark.createDataFrame(pages, PAGES), spark.createDataFrame(labels, LABELS)).collect()}
    assert {h: r.verdict for h, r in got.items()} == {"spam.bad.com": "block", "www.fine.com": "allow", "new.other.com": "allow", "unseen.bad.com": got["unseen.bad.com"].verdict}
    assert got["spam.bad.com"].bad_bound > got["unseen.bad.com"].bad_bound > got["www.fine.com"].bad_bound
    assert judge_urls(spark.createDataFrame([], PAGES), spark.createDataFrame(labels, LABELS)).collect() == []


def test_labels_reach_the_pages_of_their_documents(spark):
    # invented pages, numbered otherwise than the documents that they show
    urls = ["http://bad.com/en/{}?page=2", "http://bad.com/en/{}.html", "http://fine.com/en/{}#top", "http://fine.com/en/{}/"]
    pages = [(i, urls[i // 50].format(199 - i), "", "") for i in range(200)] + [(200, "http://fine.com/", "", ""), (201, None, "", "")]
    labels = spark.createDataFrame([(199 - i, int(i >= 100), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame(pages, PAGES)
    outcomes = page_outcomes(pages, labels)
    assert {(r.page_id, r.bad) for r in outcomes.collect()} == {(i, i < 100) for i in range(200)}
    assert {(r.host, r.verdict) for r in judge_urls(pages, outcomes).collect()} == {("bad.com", "block"), ("fine.com", "allow"), ("", "allow")}

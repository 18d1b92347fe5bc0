"""URL verdicts: rules against a plain version, the flow of trust on small link graphs."""

import re

import pytest

from staffscope.llm.url_filters import RULES, judge_urls

PAGES = "page_id long, url string, html string, host string, rule int"
LISTED = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("org", "/fr/", "block"), ("a.b.org", "/", "allow")]
URLS = ["http://x.example.net/en/1", "https://EXAMPLE.net/en/", "http://net/a", "http://net", "http://net?x=/", "http://anet/en/", "http://x.NET/en/?q=http://b.org/fr/", "HTTP://example.com/de/1#top",
        "http://example.com/DE/", "http://a.example.com/de", "http://b.org/fr/x", "http://a.b.org/fr/x", "http://É.org/fr/", "http:///fr/", "no url", "", None, "a://b://c.net/", "http://" + "a." * 3000 + "net/" + "x" * 90_000]


def by_rules(url):
    if "://" not in (url or ""):
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), len(h), v == "block", h.lower() + p) for h, p, v in LISTED if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return host, path, max(fit)[2:] if fit else None


def test_rules_equal_plain_version(spark):
    pages = spark.createDataFrame([(i, u, None, "x", 1) for i, u in enumerate([*URLS, URLS[0]])], PAGES)
    got = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(LISTED, RULES)).collect()}
    assert len(got) == len(URLS) + 1
    for i, url in enumerate(URLS):
        host, path, rule = by_rules(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule and rule[1]), url
        assert got[i].verdict == ("allow" if rule is None else "block" if rule[0] else "allow"), url


def page(i, host, *links):
    return i, f"http://{host}/", "".join(f"<a HREF = '{link}'>x</a>" for link in links), None, None


def masses(edges, seeds, damping=0.85):
    """Sum of what the seeds pass on along the links, by repeated passes over all of them."""
    mass = dict(seeds)
    for _ in range(200):
        new = dict(seeds)
        for a, b in edges:
            new[b] = new.get(b, 0) + damping * mass.get(a, 0) / sum(x == a for x, _ in edges)
        mass = new
    return mass


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    graph = {"bad.net": ["good.org"], "farm.com": ["bad.net", "farm2.com"], "farm2.com": ["farm.com"], "good.org": ["friend.com", "farm2.com"], "friend.com": ["bad2.net", "good.org"], "bad2.net": [], "alone.com": [], "x.com": ["bad2.net"]}
    rows = [page(i, h, *(f"//{t.upper()}/p" if i % 2 else f"https://{t}" for t in links), "/own", f"http://{h}/own") for i, (h, links) in enumerate(graph.items())]
    listed = [("net", "/", "block"), ("good.org", "/", "allow")]
    edges = [(a, b) for a, bs in graph.items() for b in bs]
    trust = masses(edges, {"good.org": 1})
    distrust = masses([(b, a) for a, b in edges], {"bad.net": 1, "bad2.net": 1})
    blocked = {h for h in graph if distrust.get(h, 0) - trust.get(h, 0) > 0.5}
    assert {"farm.com", "farm2.com"} < blocked and not {"alone.com", "good.org", "x.com"} & blocked
    got = {r.host: r.verdict for r in judge_urls(spark.createDataFrame(rows + rows[:3], PAGES), spark.createDataFrame(listed, RULES), tolerance=1e-3).collect()}
    assert got == {h: "block" if h in blocked else "allow" for h in graph}


@pytest.mark.parametrize("listed", [[], LISTED])
def test_empty_tables(spark, listed):
    rules = spark.createDataFrame(listed, RULES)
    assert judge_urls(spark.createDataFrame([], PAGES), rules).count() == 0
    assert judge_urls(spark.createDataFrame([page(1, "c.com")], PAGES), rules).first().verdict == "allow"

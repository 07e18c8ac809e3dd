"""Host rules and the spread of trust over a small graph of pages made up for the test."""

from __future__ import annotations

import random

import pytest

from stockroom.llm.link_filter import judge_pages

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def run(spark, rows):
    return {r.page_id: r for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}


def test_rules(spark):
    urls = {
        1: ("http://a.example.net/en/x?y#z", "a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("https://WWW.Example.NET/de/", "www.example.net", "/de/", "net/", "block"),
        3: ("x://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
        4: ("x://myexample.com/de/1", "myexample.com", "/de/1", None, "allow"),
        5: ("x://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"),
        6: ("x://b.org?a=/fr/", "b.org", "", None, "allow"),
        7: ("no scheme", "", "", None, "allow"), 8: (None, "", "", None, "allow"),
        9: ("x://quiet.net", "quiet.net", "", None, "block"),
    }
    found = run(spark, [(i, u[0], None) for i, u in urls.items()])
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in found.items()} == {i: u[1:] for i, u in urls.items()}


def test_links_decide_the_rest(spark):
    link = lambda *hosts: "".join(f'<a HREF="https://{h}/x">x</a>' for h in hosts)
    found = run(spark, [
        (1, "http://farm.com/", link("bad.net", "worse.net")), (2, "http://fine.com/", link("other.com", "farm.com")),
        (3, "http://mixed.com/", link("bad.net", "a.com", "b.com", "c.com")), (4, "http://good.org/fr/", link("fine.com")),
        (5, "http://ring.com/", link("farm.com")), (6, "http://alone.com/", "<a href='/home'>x</a>")])
    assert {i: r.verdict for i, r in found.items()} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "allow"}
    assert found[2].trust > 0


def test_empty_table(spark):
    assert run(spark, []) == {}


def link(*hosts):
    return "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)


def test_many_hosts_that_link_to_one_blocked_host(spark):
    found = run(spark, [(i, f"http://farm{i}.com/", link("bad.net")) for i in range(20)] + [(99, "http://fine.com/", link("farm1.com", "a.com", "b.com"))])
    assert {i for i, r in found.items() if r.verdict == "block"} == set(range(20))


def test_scores_equal_a_plain_pagerank(spark):
    rng = random.Random(4)
    hosts = [f"h{i}.com" for i in range(12)] + ["bad.net", "worse.net", "good.org"]
    out = {h: [rng.choice(hosts) for _ in range(rng.randrange(1, 6))] for h in hosts}
    pages = [(i, f"http://{h}/{'fr/' if h == 'good.org' else ''}", link(*out[h])) for i, h in enumerate(hosts)]
    share = {h: {t: to.count(t) / sum(x != h for x in to) for t in to if t != h} for h, to in out.items()}
    trust = distrust = dict.fromkeys(hosts, 0.0)
    for _ in range(200):
        trust = {h: (h == "good.org") + 0.85 * sum(trust[u] * share[u].get(h, 0) for u in hosts) for h in hosts}
        distrust = {h: h.endswith(".net") + 0.85 * sum(distrust[v] * s for v, s in share[h].items()) for h in hosts}
    found = run(spark, pages)
    for i, h in enumerate(hosts):
        assert found[i].trust == pytest.approx(trust[h], abs=0.01) and found[i].distrust == pytest.approx(distrust[h], abs=0.01)

"""Rules for hosts and paths, and standing in a small link graph."""

from __future__ import annotations

import pytest

from imagelake.llm.hosts import filter_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

# Addresses made up for the test, with host, path and rule.
URLS = [
    ("http://A.Example.ORG/en/2?x#y", "a.example.org", "/en/2", "org/"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("https://www.example.org/es/", "www.example.org", "/es/", "example.org/es/"),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
    ("https://example.org", "example.org", "", None),
    ("https://example.org?q=://b.com/fr/", "example.org", "", None),
    ("ftp://É.com/fr/é", "É.com", "/fr/é", "com/fr/"),
    ("x://com/de/", "com", "/de/", "com/de/"),
    ("/only/a/path", "", "", None), ("", "", "", None), (None, "", "", None), ("://", "", "", None),
    ("a://b.net\n/x", "b.net\n", "/x", None),
]


def links(*hosts: str) -> str:
    return "".join(f'<a class="x" HREF="https://{h}/p">x</a><img src=//{h}>' for h in hosts) + '<a href="/here">'


def test_rules(spark):
    rows = [(i, u, None, "x", "y") for i, (u, *_) in enumerate(URLS)] + [(None, "http://a.org/", "", "x", "y"), (3, URLS[3][0], "", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, rule string")
    found = filter_urls(pages, RULES).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    for i, (_, host, path, rule) in enumerate(URLS):
        r = by_id[i]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == RULES.get(rule, r.verdict) and r.verdict in ("allow", "block")
    assert by_id[None].verdict == "allow"


def test_standing_follows_links(spark):
    """Who links to blocked hosts is blocked, who is linked from allowed ones is not."""
    pages = [("good.org", links("shop.net", "news.net")), ("bad.com", links("news.net")), ("farm.net", links("bad.com", "bad.com")),
             ("ring.net", links("farm.net")), ("shop.net", links("news.net")), ("news.net", ""), ("alone.net", links("unknown.net")),
             ("www.farm.net", None)]
    rows = [(i, f"http://{h}/{'de' if h == 'bad.com' else 'en'}/", html) for i, (h, html) in enumerate(pages)]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    assert {r.host for r in found if r.verdict == "block"} == {"bad.com", "farm.net", "ring.net", "www.farm.net"}


@pytest.mark.parametrize("rules", [{}, RULES])
def test_no_pages(spark, rules):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert filter_urls(none, rules).collect() == []

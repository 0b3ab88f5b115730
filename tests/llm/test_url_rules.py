from __future__ import annotations

import itertools

from techpulse.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("b.example.net", "/en/x", "block"), ("b.example.net", "", "allow"), ("ample.net", "/", "allow")]


def expected(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host = next((rest[:i] for i, c in enumerate(rest) if c in "/?#"), rest)
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["a.NET", "example.net", "b.example.net", "c.b.example.net", "xample.net", "example.com", "q.org", "É.org", "net", ""]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, ["", "/", "/en/x?y=/de/", "/fr/a#b", "/de/", "?a/b", "#/en/"])]
    urls += [None, "", "no scheme", "http://a.net/?u=http://b.org/fr/"] + ["http://hot.example.net/en/same"] * 300
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {i: expected(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.where("false"), default="block").collect()} == {"block"}

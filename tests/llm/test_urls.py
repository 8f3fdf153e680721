"""URL verdicts against every rule tried on every URL."""

from __future__ import annotations

import random

from wattlake.llm.urls import judge_urls, pattern_rule, site_rule

SITES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if "/ads/" in url.lower() or ".track.net/" in f".{host}/".replace(":", "/") else "allow"


def test_indexed_rules_match_a_full_search(spark):
    rng = random.Random(1)
    parts = [["http", "FTP", "x/"], ["://", "://", ":/"], ["org", "a.example.org", "EXAMPLE.org", "xorg", "b.com", "track.net", "q.track.net", "", "é.org"],
             ["/", "/es/", "/en/12", "/EN/1", "/fr/x", "/ads/", "", "?u=http://a.org/", "#/es/"], ["", "1", "/", "?a", "://b.com/fr/"]]
    urls = ["".join(map(rng.choice, parts)) for _ in range(800)] + [None, "", "://", "http://"]
    rules = [site_rule(*s) for s in SITES] + [pattern_rule("*/ads/*"), pattern_rule("||track.net^")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0

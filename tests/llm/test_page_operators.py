"""Operators on pages and vectors against brute force and worked cases, with made-up input."""

from __future__ import annotations

import random

import numpy as np

from staychain.llm.main_text import extract_main_text
from staychain.llm.url_filter import SITE_RULES, judge_urls
from staychain.llm.vector_join import near_vectors, spanning_links

PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><script>var x = "<p>no</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="content"><h1>Title {n} &amp; more</h1><p>First   text
of page {n}.<p>Second <b>bold</b>&nbsp;part<br>goes on and on.</p><div class="ad">Buy</div></div>
<div class="comments"><p>Nice page, {n} times over!</p></div><aside>Other pages</aside><form>Search</form><footer>&copy; {n}</footer></body></html>"""


def test_article_without_what_is_around_it(spark):
    pages = [(n, f"https://site.example/{n}", PAGE.format(n=n), "x") for n in range(4)] + [(9, None, None, "x"), (10, "no address", "<p>Only &lt;text", "x"), (11, "http://b.example/", "", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, slots string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(df).collect()}
    for n in range(4):
        assert got[n][0] == f"Title {n} & more\nFirst text of page {n}.\nSecond bold part goes on and on."
    assert (got[9], got[10], got[11]) == (("", 0), ("Only <text", 10), ("", 0))
    assert extract_main_text(df.limit(0)).count() == 0


def test_longest_site_rule_wins(spark):
    urls = {
        "http://Example.COM/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/#top": ("a.net", "/fr/", "net/fr/", "block"),
        "http://a.net/FR/": ("a.net", "/FR/", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://spam-farm.org/x": ("spam-farm.org", "/x", None, "block"),
        "http://spammer.org/x": ("spammer.org", "/x", None, "allow"),
        "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "x") for u in [*urls, None]], "url string, rule string")
    got = judge_urls(df, SITE_RULES, ["spam"]).collect()
    assert len(got) == len(urls) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls


def test_spanning_links_connect_what_all_links_connect():
    chance = np.random.default_rng(2)
    for _ in range(200):
        linked = chance.random(chance.integers(1, 9, 2)) < chance.choice([0.1, 0.3])
        groups = []
        for pairs in (np.argwhere(linked), spanning_links(linked)):
            group = list(range(sum(linked.shape)))
            for a, b in pairs:
                old, new = group[a], group[linked.shape[0] + b]
                group = [new if g == old else g for g in group]
            groups.append({frozenset(i for i, g in enumerate(group) if g == h) for h in group})
        assert groups[0] == groups[1]


def test_near_vectors_match_brute_force(spark, monkeypatch):
    from staychain.llm import vector_join

    monkeypatch.setattr(vector_join, "CELL_ROWS", 20)
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 8)
    chance = np.random.default_rng(5)
    base = chance.normal(size=(12, 6))
    rows = [(i, (base[i % 12] * (1 + i) + chance.normal(size=6) * 0.1 * i / 9).tolist(), i % 2) for i in range(90)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 6, 0), (302, [float("nan")] + [1.0] * 5, 0), (303, [None] + [1.0] * 5, 0), (304, rows[0][1], None), (305, [], 0), (306, [1.0, 2.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels, ids = np.array([label for *_, label in rows]), np.array([i for i, *_ in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    least = ids.copy()
    for _ in rows:
        least = np.where(linked, least, 999).min(axis=1)
    expected = {int(i): (int(n) - 1, int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), least)}
    assert got == expected | {i: (0, i, True) for i, *_ in odd}

"""URL verdicts: rules against a plain search, and host reputations on planted hosts."""

from __future__ import annotations

import re

from paddock.llm.urls import RULES, judge_urls, judged_pages, page_verdicts, registered_domain, suffix


def expected(url):
    found = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in found[2]) if found else ""
    path = found[3] if found else ""
    fits = [r for r in RULES for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    urls = ["http://Example.ORG/es/1?x", "https://a.example.org/es", "http://example.org", "http://org/", "x", None, "", "http://é.com/fr/",
            "http://b.com/de/#y", "http://example.org/en/12/", "http://notexample.org/en/1", "a://b://c.com/fr/", "http://x.net?/a://", "http://h\n.com/fr/"]
    df = spark.createDataFrame([(i, u, None, "own") for i, u in enumerate(urls)], "page_id long, url string, good boolean, host string")
    rows = {r.page_id: r for r in judge_urls(df).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in rows.items()} == {i: expected(u) for i, u in enumerate(urls)}
    assert all(r.verdict == RULES.get(r.rule, "allow") for r in rows.values())
    assert judge_urls(df.where("page_id > 99")).count() == 0


def test_hosts_with_many_bad_pages_and_their_neighbours_are_blocked(spark):
    rows = [(f"http://bad.spam.net/{i}", i > 37) for i in range(40)] + [("http://new.spam.net/", None), ("http://once.fine.net/", False)]
    rows += [(f"http://h{i % 30}.fine{i % 30}.net/", i % 9 > 0) for i in range(900)]
    df = spark.createDataFrame(rows, "url string, good boolean")
    got = {r.host: r for r in judge_urls(df).collect()}
    assert {h for h, r in got.items() if r.verdict == "block"} == {"bad.spam.net", "new.spam.net"}
    assert got["bad.spam.net"].share < got["new.spam.net"].share < got["once.fine.net"].share < got["h1.fine1.net"].share


def test_domains(spark):
    df = spark.createDataFrame([("a.b.example.co.uk",), ("x.example.com",), ("co.uk",), ("localhost",), ("",)], "h string")
    got = [tuple(r) for r in df.select(suffix("h"), registered_domain("h")).collect()]
    assert got == [("co.uk", "example.co.uk"), ("com", "example.com"), ("uk", "co.uk"), ("localhost", "localhost"), ("", "")]


def test_stored_pages(spark, small):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    rows = page_verdicts(spark, small).collect()
    assert len(rows) == len(pages)
    assert {r.page_id: (r.host, r.path, r.rule) for r in rows} == {i: expected(u) for i, u in pages.items()}


def test_a_blank_document_labels_no_page(spark):
    html = "<html><article><h1>t</h1>{}</article></html>"
    pages = spark.createDataFrame([(1, "a", "<p>no article</p>"), (2, "b", html.format(" ")), (3, "c", html.format("<p>some text</p>")), (4, "d", None)],
                                  "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, " "), (2, None), (3, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 1), (2, 0, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")
    assert {r.page_id: r.good for r in judged_pages(pages, docs, labels).collect()} == {1: None, 2: None, 3: True, 4: None}

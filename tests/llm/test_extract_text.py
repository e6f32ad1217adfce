"""Main text of pages: markup rules, repeated template elements, and pages made from known documents."""

from __future__ import annotations

from paddock.llm.extract import Page, extract_text, main_text, main_texts


def text(html):
    return main_text(Page(html))


def test_furniture_goes_and_the_article_stays():
    html = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="<p>x</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">OK?</div>
    <main><article><header><h1>Caf&eacute; &amp; bar</h1></header><p>One <b>two</b>
      three<br>four<p>Five&nbsp;six<div class="ad-slot">Buy</div><ul><li>a<li>b</ul><form><input>Name</form>
    <aside>Aside</aside><section id="comments"><p>First!</p></section></article></main>
    <div id="sideBar">Side</div><footer>&copy; 1</footer></body></html>"""
    assert text(html) == "Café & bar\nOne two three four\nFive six\na\nb"


def test_odd_pages():
    assert text("") == "" and text("plain  text") == "plain text" and text("<p>a</b> b<p>c &lt; d") == "a b\nc < d"
    assert text("<body><p>cut he<") == "cut he" and text("<p>cut <a href='") == "cut" and text("a &amp b &am") == "a & b &am"
    assert text("<div>" * 3000 + "deep") == "deep" and text("<!-- x --><p>y<!-- z") == "y"
    assert text("<main><p>in</p></main><p>out</p>") == "in"


def test_elements_on_most_pages_of_a_host_are_left_out(spark):
    pages = [(i, f"http://a.example/{i}", f"<div><p>Made by us</p></div><div><p>Story {i}</p><p>Shared {i % 4}</p></div>", "x") for i in range(12)]
    pages += [(20, "http://b.example/", "<p>Made by us</p>", "x"), (21, None, None, None), (22, "none", "", "x"), (20, "http://b.example/", "<p>Made by us</p>", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = extract_text(df)
    assert got.columns == ["page_id", "url", "text"]
    rows = [(r.page_id, r.text) for r in got.collect()]
    want = [(i, f"Story {i}\nShared {i % 4}") for i in range(12)] + [(20, "Made by us")] * 2 + [(21, ""), (22, "")]
    assert sorted(rows) == sorted(want)
    assert extract_text(df.where("page_id > 99")).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    page = lambda story: f"<div><p>Made by us</p></div><div><p>{story}</p></div>"
    stories = ["Copied story"] * 30 + [f"Story {i}" for i in range(12)]
    df = spark.createDataFrame([(i, f"http://a.example/{i}", page(x)) for i, x in enumerate(stories)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(df).collect()} == dict(enumerate(stories))


def test_stored_pages_give_back_the_documents_they_show(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text").collect()
    known = {"\n".join(x for x in (" ".join(line.split()) for line in (d.text or "").split("\n")) if x) for d in docs}
    rows = main_texts(spark, small).collect()
    body = [r.text.split("\n", 1)[-1] for r in rows]
    whole = [b in known for b in body]
    assert sum(whole) >= 0.85 * len(rows)  # about a tenth of the stored pages is cut short
    assert all(any(k.startswith(b[:-1]) for k in known) for b, w in zip(body, whole) if not w)
    assert all(r.n_chars == len(r.text) for r in rows)


def test_paragraphs_stay_whole():
    text = lambda body: [block for _, block in Page(f"<html><body><article>{body}</article></body></html>").blocks]
    assert text("<p>foo <script>var x</script> bar <svg><path/></svg>baz <picture><img></picture>end</p>") == ["foo bar baz end"]
    assert text("<p>where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>") == ["where x=2 holds"]
    kept = "".join(f'<div class="{name}">{name}</div>' for name in ("market-share", "related-work", "notice-period"))
    gone = "".join(f'<div class="{name}">{name}</div>' for name in ("share-buttons", "related-posts", "notice", "x ad"))
    assert text(kept + gone) == ["market-share", "related-work", "notice-period"]

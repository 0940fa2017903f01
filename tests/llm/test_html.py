from sparkab.llm import html

# Pages made up for the tests.
ARTICLE = """<!DOCTYPE html><title>No &amp; title</title><style>p{}</style><script>var t="</p>";</script>
<div class="site-header">Site</div><nav><ul><li><a href=/a>Menu</a></ul></nav>
<div class="layout has-sidebar"><div class="post post-%d"><h1>Caf&eacute; &amp;
  bar</h1><p>One <b>two</b>th<i>ree</i>&nbsp;four<br>five<p title="a>b">Six it's<!-- no > -->.
<div class="cookie-notice">We use cookies</div><form><p>Mail<input></form><ul><li>seven<li>eight</ul>
<section id="comments"><p>First comment, much longer than all of the article above it, and then some more</section></div>
<aside>Also read</aside></div><footer>&copy; us</footer>"""
TEXT = "Café & bar\nOne twothree four five\nSix it's.\nseven\neight"


def test_page():
    page = html.parse(ARTICLE % 5)
    assert page.best_path() == "/div.has-sidebar.layout/div.post.post-"
    assert page.text_at(page.best_path()) == TEXT


def test_text_around_the_largest_container_stays():
    body = f"<div class=body><p>{'Most of the text. ' * 30}</div>"
    links = "<div><a href=/a>Another article</a> <a href=/b>One more</a></div>"
    for page in (f"<body>{links}<article><h1>Title</h1><p>Lead</p>{body}<p>End</article>",
                 f"<body>{links}<div class=post><div><h1>Title</h1><p>Lead</p></div>{body}<div>End</div></div>",
                 f"<body><h1>Title</h1><p>Lead</p>{body}<p>End"):
        page = html.parse(page)
        assert page.text_at(page.best_path()).split("\n") == ["Title", "Lead", ("Most of the text. " * 30).strip(), "End"]


def test_headers_and_layout_names_of_the_article_stay():
    text = "What the article says. " * 20
    around = "<div class=site-header>Site</div><header>Top</header><div class=sidebar>Side</div>{}<div class=post-comments>First!</div>"
    for page in (f"<div class=content-with-sidebar><h1>Title</h1><p>{text}</div>",
                 f"<div class=page><div class=article-header><h1>Title</h1></div><p>{text}</div>",
                 f"<article><header><h1>Title</h1></header><p>{text}</article>"):
        page = html.parse(around.format(page))
        assert page.text_at(page.best_path()) == f"Title\n{text.strip()}"


def test_very_deep_pages():
    page = html.parse("<div class=a>x" * 100_000 + "</section></b>" * 100_000 + "the end")
    assert page.text_at(page.best_path()).endswith("the end")


def test_broken_markup_is_text_or_ends():
    for text in ("a < b", "<", "<a", "</", "<!--", "<script>x", "<p class='", "&#x110000;&"):
        page = html.parse(text)
        page.text_at(page.best_path())
    assert html.parse("<td>" * 3000 + "deep").blocks[0][1] == "deep"


def test_pages_of_a_host_agree(spark):
    short = '<body><div class="note"><p>{0}</div><div class="text"><p>{1}</div></body>'
    rows = [(i, f"http://a.example.com/{i}", short.format("Hi", "A long enough text.")) for i in range(5)]
    rows += [(5, "http://A.example.com/5", short.format("Longer than the text", "Text.")), (6, "http://b.example.com", "<p>Only this"),
             (7, None, None), (8, None, ""), (None, "no address", "<div>x</div>"), (6, "http://b.example.com", "<p>Only this")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("page_id", "page_id")
    got = sorted((r.page_id if r.page_id is not None else -1, r.text) for r in html.extract(pages).collect())
    assert got == [(-1, "x"), *((i, "A long enough text.") for i in range(5)), (5, "Text."), (6, "Only this"), (6, "Only this"), (7, ""), (8, "")]
    assert html.extract(pages.limit(0)).count() == 0

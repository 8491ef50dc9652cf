"""Url verdicts and page texts. All pages are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadcast.llm import page_text, url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"), ("block", "com/de/")]


def test_rules_win_and_the_rest_is_learned(spark):
    urls = ["https://a.Example.ORG/es/1?x", "https://example.org", "http://notexample.org/es/", "ftp://x.com/fr/a#b", "x.com/fr/a", None, "a://b://c/d?e", "https://x.com?q=/de/"]
    urls += [f"https://redcar{k}.com/de/kaufen/{k}" for k in range(30)] + [f"https://bluesky{k}.org/read/{k}" for k in range(30)]
    urls += ["https://redcar.net/kaufen/7", "https://bluesky.net/read/7"]
    words = spark.createDataFrame([("the red car and the blue sky",)] * 20, "title string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("x"))
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, words, RULES).collect()}
    assert len(rows) == len(urls)
    got = [(rows[k].host, rows[k].path, rows[k].rule) for k in range(8)]
    assert got == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "", None), ("notexample.org", "/es/", "org/"), ("x.com", "/fr/a", "com/fr/"),
        ("", "", None), ("", "", None), ("b:", "//c/d", None), ("x.com", "", None),
    ]
    assert rows[0].verdict == "block" and rows[2].verdict == "allow"
    assert (rows[68].rule, rows[68].verdict, rows[69].verdict) == (None, "block", "allow")
    assert rows[68].tokens[:3] == ["host:red", "host:car", "top:net"]
    assert url_filter.judge_urls(pages.where("false"), words, RULES).count() == 0


def test_rare_words_count_among_very_many(spark):
    def letters(k):
        return "".join("abcdefghij"[int(d)] for d in f"{k:06}")

    # Every word occurs once in the texts, and every token once in the judged urls.
    words = spark.createDataFrame([(" ".join(letters(k) for k in range(n, n + 1000)),) for n in range(0, 210_000, 1000)] + [("zorky vlumpf",)], "title string")
    urls = [f"https://x.com/de/{' '.join(letters(k) for k in range(n, n + 1000))}" for n in range(0, 210_000, 1000)]
    urls += ["https://x.org/zorky"] + [f"https://x.org/{k}" for k in range(99)] + ["https://zorkyvlumpf.net/zorky", "https://x.net/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, words, RULES).where("page_id >= 310").collect()}
    assert rows[len(urls) - 2].tokens == ["host:zorky", "host:vlumpf", "top:net", "path:zorky"]
    assert rows[len(urls) - 2].verdict == "allow" and rows[len(urls) - 1].verdict == "block"


def test_words_of_any_length_split_hosts(spark):
    long = "donaudampfschifffahrtsgesellschaft"
    pages = [(0, f"https://{long}haus.net", f"<HTML><script>haus()</script><p class='x'>{long}</p><!-- no --> Haus&nbsp;a < b</HTML>"), (1, None, None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = pages.select("page_id", page_text.visible_text(F.col("html")).alias("text"))
    assert {r.page_id: r.text and r.text.split() for r in texts.collect()} == {0: [long, "Haus", "a", "<", "b"], 1: None}
    assert url_filter.judge_urls(pages, texts.select("text"), RULES).where("page_id = 0").first().tokens == [f"host:{long}", "host:haus", "top:net"]


def test_words_come_from_a_column_of_any_name(spark):
    pages = spark.createDataFrame([(0, "https://redcar.net", "<p>red</p><p>car</p>")], "page_id long, url string, html string")
    texts = pages.select(page_text.visible_text(F.col("html")))
    assert "." in texts.columns[0]
    assert url_filter.judge_urls(pages, texts, RULES).first().tokens == ["host:red", "host:car", "top:net"]


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
    <!-- <p>no</p> --><div class="ad">Buy</div><article class="post"><h1>A &amp; B</h1><p><b>One<br>two <a href="x>y">three</a>
    <p>Four<script>var x="<p>no</p>"</script> five</p><aside>side</aside><form>f</form><ul><li>x<li>y</ul>
    <section id="comments"><p>Nice!</p></section><div class="addendum">last&nbsp;&lt;b&gt;</div></article><footer>&copy;</footer></body>"""
    assert page_text.main_text(page) == "A & B\nOne two three\nFour five\nx\ny\nlast <b>"
    assert page_text.main_text("") == "" and page_text.main_text("a < b\n\n c") == "a < b c"
    assert page_text.main_text("<article><p>cut sho") == "cut sho" == page_text.main_text("<article><p>cut sho<a hre")


def test_recurring_elements_go_and_article_text_stays(spark, monkeypatch):
    rows = []
    for k in range(30):
        rows.append((k, "https://A.example/x", f"<body><div>Welcome to us</div><div><p>Text {k}</p></div><div>Call now</div></body>"))
        rows.append((100 + k, "https://b.example", f"<article><div>Print</div><p>Motto</p><p>Body {k}</p></article>"))
        rows.append((200 + k, "https://c.example", "<div>A copied page</div>"))
    rows += [(300, None, None), (301, "https://a.example", ""), (302, "https://d.example", "<div>Welcome to us</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("old"))
    for sent in (page_text.MOST_SENT, 1):
        monkeypatch.setattr(page_text, "MOST_SENT", sent)
        got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
        assert got == {**{k: f"Text {k}" for k in range(30)}, **{100 + k: f"Motto\nBody {k}" for k in range(30)}, **{200 + k: "A copied page" for k in range(30)}, 300: "", 301: "", 302: "Welcome to us"}


def test_common_cells_and_lines_of_articles_stay_on_large_hosts(spark):
    rows = []
    for k in range(100):
        line = "<div>Sold out</div>" if k % 8 == 0 else ""
        table = "<div><table><tr><td>Total</td><td><div>Yes</div></td></tr></table></div>"
        rows.append((k, "https://a.example/x", f"<article><div>Print</div><p>Body {k}</p>{line}{table}<blockquote><div>Quote</div></blockquote></article>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert got == {k: f"Body {k}\n" + "Sold out\n" * (k % 8 == 0) + "Total\nYes\nQuote" for k in range(100)}


def test_marked_wrappers_keep_the_article():
    article = "<article><h1>A</h1><p>Text</p></article>"
    wrappers = ["<body class='no-sidebar'>{}</body>", "<body class='sidebar'>{}</body>", "<div class='content with-sidebar'>{}</div>", "<form id='page'>{}</form>"]
    wrappers += ["<main class='search'>{}</main>", "<main><div class='banner'><div id='share'>{}</div></div></main>", "<form><div class='modal'>{}</div></form>"]
    for wrapper in wrappers:
        assert page_text.main_text(wrapper.format(article)) == "A\nText", wrapper
    assert page_text.main_text("<article class='post share'><p>Text</p></article>") == "Text"
    assert page_text.main_text("<form><header>Site</header><h1>A</h1><p>Text</p></form>") == "A\nText"
    comments = "<div id='comments' class='comments-area'><article class='comment'><p>Nice!</p></article></div>"
    for page in (f"<main>{article}{comments}</main>", f"<div class='no-menu'>{article}</div>{comments}", f"{article}<form><h2>Find</h2></form><aside><article>Ad</article></aside>"):
        assert page_text.main_text(page) == "A\nText", page


def test_valid_but_unusual_html_keeps_its_article():
    # Made-up pages, each of which once lost text.
    article = "<article><h1>Title</h1><p>One.</p></article>"
    assert page_text.main_text(f"<html><head><title>x</title><body>{article}</body></html>") == "Title\nOne."
    assert page_text.main_text(f"<head><title>x</title>{article}") == "Title\nOne."
    for element in ('h2 id="search"', 'h2 id="comments"', 'p class="related"', 'ul id="menu"', 'section id="search"', 'div data-id="menu"', "p title=it's"):
        name = element.split()[0]
        page = f"<article><h1>Title</h1><{element}>Kept</{name}><p>It's all.</p></article>"
        assert page_text.main_text(page) == "Title\nKept\nIt's all.", element
    for element in ('section id="comments"', 'div class="share-buttons"', 'p class="advert"', 'ol class="comments"'):
        name = element.split()[0]
        assert page_text.main_text(f"<article><p>Text</p><{element}>Gone</{name}></article>") == "Text", element
    deep = "<div>" * 300 + "deep<nav>menu</nav>" + "</div>" * 300
    assert page_text.main_text(f"<article>{deep}</article>") == "deep"
    assert page_text.main_text("<p " + 'a="b" ' * 20_000) == ""

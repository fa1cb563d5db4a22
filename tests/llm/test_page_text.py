"""All pages are made up for the tests."""

from chronodim.llm.page_text import blocks, extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a></li></ul></nav><header><h2>Site</h2></header><!-- <p>no</p> -->
<div class="ad">Buy {n}</div><article><h1>Title {n}</h1><p><b>First &amp; <i>best</i>{n}.<br><p>Second
  line</p><div class="comments"><p>Nice!</p></div><form><input value="x > y"><button>Go</button></form></article>
<aside>More</aside><footer>&copy; Site</footer></body></html>"""
PLAIN = """<html><body><div id="top">Welcome to our place</div><ul><li><a href=/a>About</a><li><a href=/b>Other {n}</a></ul>
<div id="c{n}"><p>Story {n} is told here.</p><p>It ends.</p></div><div>All rights kept</div></body></html>"""


def _texts(spark, pages):
    df = spark.createDataFrame(pages, "url string, html string, text string, host string")
    return [r.text for r in extract_main_text(df.coalesce(1)).orderBy("url").collect()]


def test_article_without_its_surroundings(spark):
    pages = [(f"http://h.example/{n}", PAGE.format(n=n), "old", "x") for n in range(6)]
    assert _texts(spark, pages) == [f"Title {n}\n\nFirst & best{n}.\n\nSecond line" for n in range(6)]


def test_template_shows_where_no_article_is_marked(spark):
    pages = [(f"http://p.example/{n}", PLAIN.format(n=n), None, None) for n in range(6)]
    assert _texts(spark, pages) == [f"Story {n} is told here.\n\nIt ends." for n in range(6)]


def test_copies_of_one_page_have_no_template(spark):
    pages = [(f"http://q.example/{n}", PLAIN.format(n=1), None, None) for n in range(6)]
    assert all("Story 1" in text for text in _texts(spark, pages))


def test_pages_stored_twice_keep_what_one_page_alone_has(spark):
    quoted = PLAIN.replace("<p>It ends.</p>", "<blockquote>Only {n} says so.</blockquote>")
    pages = [(f"http://t.example/{n}", (quoted if n == 3 else PLAIN).format(n=n), None, None) for n in range(6)]
    told = [f"Story {n} is told here.\n\n" + ("Only 3 says so." if n == 3 else "It ends.") for n in range(6)]
    assert _texts(spark, pages * 2) == [text for text in told for _ in range(2)]


def test_names_around_an_article_or_in_part_do_not_drop_it():
    told = "<h1>Mills</h1><p>They turn.</p>"
    for above in ('<div class="content-sidebar-wrap">', '<div class="has-sidebar">', '<div class="sidebar">', "<form>",
                  "<aside>", '<div class="w-1/2 social">'):
        closing = above[1:].split(" ")[0].rstrip(">")
        page = f"<body><p>Hello</p>{above}<article>{told}</article></{closing}><div class=related-posts><p>More</div>"
        assert main_text(page, frozenset()) == "Mills\n\nThey turn.", above
    page = f"<body><p>Hi</p><form id=all><div class=has-sidebar>{told}</div><div class=ad>Buy</div></form>"
    assert main_text(page, frozenset()) == "Hi\n\nMills\n\nThey turn."
    page = """<article><h2 id="related-work">Related work</h2><section id="social-history"><p>Guilds.</p></section>
    <div class="related-posts">More</div><div id="comments"><article><p>Nice, and much longer than it.</p></article></div>
    <form>Your name</form></article>"""
    assert main_text(page, frozenset()) == "Related work\n\nGuilds."
    assert main_text('<div class="ad">Buy</div><article></article><footer>End</footer>', frozenset()) == ""


def test_template_decides_and_article_elements_only_confirm(spark):
    teasers = "".join("<article class=card><h3>Card {n}%d</h3></article>" % k for k in range(3))
    told = "<div class=text><p>Story {n} is told here, at some length, and in one place.</p></div>"
    pages = [(f"http://c.example/{n}", f"<body>{told}{teasers}</body>".format(n=n), None, None) for n in range(6)]
    assert _texts(spark, pages) == [f"Story {n} is told here, at some length, and in one place." for n in range(6)]


def test_an_article_keeps_what_all_pages_of_its_site_say(spark):
    def page(n):
        steps = "".join(f"<div class=step><h3>Step</h3><p>Do {n} {k}.</p></div>" for k in range(n % 3 + 1))
        return f"<div>All our dishes</div><article><h1>Dish {n}</h1><h2>Ingredients</h2>{steps}<p>Serve hot.</p></article>"

    texts = _texts(spark, [(f"http://r.example/{n}", page(n), None, None) for n in range(8)])
    for n, text in enumerate(texts):
        steps = [part for k in range(n % 3 + 1) for part in ("Step", f"Do {n} {k}.")]
        assert text == "\n\n".join([f"Dish {n}", "Ingredients", *steps, "Serve hot."])


def test_odd_pages(spark):
    odd = [None, "", "   ", "just text", "a < b & c &lt; d", "<p>open", "</p></div>x", "<script>never closed",
           "<p title='a>b'>q", "<p title=\"broken>r", "<" * 3_000, "<div>" * 3_000 + "deep"]
    texts = _texts(spark, [(f"{n:02}", page, None, None) for n, page in enumerate(odd)] + [(None, "<p>x", "", "")])
    assert texts[0] == "x"
    assert texts[1:11] == ["", "", "", "just text", "a < b & c < d", "open", "x", "", "q", "<p title=\"broken>r"]
    assert texts[12] == "deep"
    assert list(blocks("")) == []
    assert _texts(spark, []) == []

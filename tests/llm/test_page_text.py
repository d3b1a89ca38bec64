import time

import pytest

from tillhouse.llm.page_text import extract_pages, main_text

LONG = "A sentence of running text that goes on for a while, as articles do. " * 3


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain &lt;b&gt; &amp;amp; text", "plain <b> &amp; text"),
    ("<nav>menu</nav><header>top</header><article><header><h1>T</h1></header><p>a<b>b</b>\n c<br>d&nbsp;e<aside>x</aside><p>f"
     "<div class='user-comments'>no</div></article><footer>end</footer>", "T\nab c d e\nf"),
    ("<script>var a = '<article>';</script><div>short</div>", "short"),
    (f"<ul id=menu><li>one<li>two</ul><p>{LONG}<p>end.<p><a href=x>l</a><p><a>m</a><p><a>n</a><p><a>o</a><p>copyright",
     f"{LONG.strip()}\nend."),
    ("<nav>never closed<article><p>text</article>", "text"),
    ("<article><p title='a > b'>x</p><!-- > no --><style>p{}</style><form>q</form>y</article>", "x\ny"),
    # Containers of the whole text that are named like furniture.
    (f"<main><div class='content no-sidebar'><p>{LONG}<p>Short.</div></main>", f"{LONG.strip()}\nShort."),
    (f"<main><article class='post category-social'><p>{LONG}<p>Short.</article></main>", f"{LONG.strip()}\nShort."),
    (f"<form id=page><div>{LONG}</div></form>", LONG.strip()),
    # The story stands outside the article tags.
    (f"<div><p>{LONG}<p>Short.<p>{LONG}</div><aside><article>teaser</article></aside>", f"{LONG.strip()}\nShort.\n{LONG.strip()}"),
    (f"<div><p>{LONG}<p>{LONG}</div><ul><li><a>1</a><li><a>2</a><li><a>3</a></ul><article>teaser</article>",
     f"{LONG.strip()}\n{LONG.strip()}"),
    # Names of headings and paragraphs come from their own text.
    (f"<article><p>{LONG}<h2 id='related-work'>Related work</h2><p class=notice>x<h2 id=search>Search</h2><p>y</article>",
     f"{LONG.strip()}\nRelated work\nx\nSearch\ny"),
    (f"<article><p>{LONG}<div class=section id=related-work><h2>Related work</h2><p>y</div></article>", f"{LONG.strip()}\nRelated work\ny"),
    # Long comments and notices, and an advert that is longer than the article.
    (f"<div class=cookie-notice><p>{LONG}</div><article><p>{LONG * 3}</article><div class=comments><p>{LONG}</div>", (LONG * 3).strip()),
    ("<div class=ad>Buy many of these now.</div><article><p>Short.</article>", "Short."),
    # Links inside a text without article tags.
    (f"<p>{LONG}<ul><li><a>1</a><li><a>2</a><li><a>3</a><li><a>4</a></ul><p>The end.<p><a>5</a><p><a>6</a><p><a>7</a><p>© A shop.",
     f"{LONG.strip()}\n1\n2\n3\n4\nThe end."),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_broken_markup_takes_no_longer():
    start = time.time()
    for part in ("<", "<a ", "<div class=\"", "<!--", "<script", "&#", "<p>"):
        main_text(part * 20_000)
    assert time.time() - start < 60


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x</p>", "clash"), (1, "u", None, None)], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_pages(pages, ["page_id", "url"]).collect()) == ["", "x"]

"""Main text of web pages, on pages made up here."""

import random

import pytest

from strata.llm.pages import main_text, with_main_text

LONG = "A sentence of the article that goes on for quite a while. " * 5


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain words", "plain words"), ("<p>breaks off<a href='x", "breaks off"),
    ("<p>a</p><!-- never closed <p>b</p>", "a"), ("<script>var a = '<p>no</p>';</script><p>yes", "yes"),
    ("<p>one\n two&nbsp;three<br>four</p><p>fi<b>v</b>e &amp; 6 &lt; 7</p>", "one two three four\nfive & 6 < 7"),
    ("<nav>menu</nav><div class='cookie-notice'>c</div><article>a</article><footer>f</footer>", "a"),
    ("<div class='ad'>" + LONG + "</div><article><h1>T</h1><p>Short.</p></article>", "T\nShort."),
    ("<main class='with-sidebar'><header><h1>T</h1></header><p>x</p><aside>s</aside><form>f<input></form>"
     "<section id='comments'><article>c</article></section><article class='comment'>c</article></main>", "T\nx"),
    ("<form><nav>n</nav><div><h1>T</h1><p>whole page in a form</p></div></form>", "T\nwhole page in a form"),
    ("<p>seen <span hidden>unseen</span><span style='display: none'>unseen</span>too</p>", "seen too"),
    ("<nav>menu only</nav>", ""),
    ("<body class='page-with-menu'><div class='site-header'>Site</div><h1 class='header-title'>T</h1><div class='post-content'><p>a<p>b</div>"
     "<div class='reader-comments'><p>c</p></div>", "T\na\nb"),
    ("<article><header><h1>T</h1><p>By A</p></header><ul><li>one<li>two</ul><blockquote>q</blockquote><div class='share-buttons'>s</div>"
     "<figure><img><figcaption>f</figcaption></figure><footer>tags</footer></article>", "T\nBy A\none\ntwo\nq\nf"),
])
def test_small_pages(html, text):
    assert main_text(html) == text


def test_density_finds_content_without_marks():
    """Nothing names itself here: the dense region is content, lists of links are not."""
    links = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(12))
    html = (f"<body><div><ul>{links}</ul></div><div><h1>Title</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div>"
            f"<div><p><a href='/a'>About</a></p><p><a href='/b'>Terms</a></p></div></body>")
    assert main_text(html) == f"Title\n{LONG.strip()}\nShort.\n{LONG.strip()}"


def test_articles_come_back_from_built_pages():
    """Pages built from known blocks give these blocks back, whatever surrounds the article."""
    rng = random.Random(5)
    around = ["<nav><a href='/'>Home</a></nav>", "<header>Site</header>", "<aside>" + LONG + "</aside>", "<footer>&copy;</footer>",
              "<div class='advert'>" + LONG + "</div>", "<div id='comments'><p>" + LONG + "</p></div>", "<form><label>Name</label></form>"]
    for _ in range(50):
        blocks = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([1, 3, 40, 200]))) for _ in range(rng.randrange(1, 9))]
        before, after = rng.sample(around, 3), rng.sample(around, 3)
        html = "".join(before) + "<article>" + "".join(f"<p>{b}" for b in blocks) + "</article>" + "".join(after)
        assert main_text(html) == "\n".join(blocks)


@pytest.mark.parametrize("part", ["<div>", "<p>", "<b>", "</i>", "<!--", "<a", "<", "&amp", "<div><p>"])
def test_long_damaged_pages_end_soon(part):
    assert isinstance(main_text("<div><b>" + part * 30_000 + "</b><p>end"), str)


def test_column_is_added_or_replaced(spark):
    rows = [(1, "<p>a</p>", "old"), (1, "<p>a</p>", "old"), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = with_main_text(pages)
    assert got.columns == ["page_id", "html", "text"]
    assert sorted((r.page_id, r.text) for r in got.collect()) == [(1, "a"), (1, "a"), (2, "")]
    assert with_main_text(pages.limit(0)).count() == 0

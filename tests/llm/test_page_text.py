"""Main text of made-up pages with frames that say what they are, and frames that only repeat."""

from __future__ import annotations

import time

from playmart.llm.page_text import extract_main_text, main_text

NONE = frozenset()


def test_frame_is_removed_and_text_is_decoded():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-menu"><header><h1>Site</h1></header>
    <nav><ul><li><a href="/x">x</a></ul></nav><!-- <p>no</p> --><div class='ad'>Buy &gt; now</div><form><p>Mail</p></form>
    <article><header><h1>Title  &amp;amp; more</h1></header><script>var t="</p><p>no";</script><p>One <b>bold</b>\n text<br>here <p>Two
    <ul><li>a<li>b</ul><div class="reader-comments"><p>First!</p></div></article><aside>side</aside><footer>&copy; me"""
    assert main_text(html, NONE) == "Title &amp; more\nOne bold text here\nTwo\na\nb"
    assert main_text(None, NONE) == main_text("", NONE) == main_text("<p hidden>x</p>", NONE) == ""
    assert main_text("bare &lt;text&gt; <i>of</i> a 1 < 2 page", NONE) == "bare <text> of a 1 < 2 page"


def test_frame_words_do_not_remove_the_article():
    article = """<article class="post tag-social"><header class="entry-header"><h1>Title</h1></header><p title="The hidden city">One
    <h2 id="related-work">Related work</h2><p data-id="menu">Two<div class="post-header"><p>By Ann</div><div class="share">Share</div></article>"""
    text = "Title\nOne\nRelated work\nTwo\nBy Ann"
    sidebar = '<div class="sidebar"><p>Side</p></div>'
    assert main_text(article, NONE) == text
    assert main_text(f'<body><div class="has-sidebar">{article}{sidebar}</div>', NONE) == text
    comments = '<div id="comments"><ol><li class="comment"><article class="comment-body"><p>First!</p></article></ol></div>'
    assert main_text(f"<body><main>{article}{comments}</main>", NONE) == text
    plain = f'<body><div class="has-sidebar"><h1 class="header">Title</h1><p>A story without an article element</p>{sidebar}</div>'
    assert main_text(plain, NONE) == "Title\nA story without an article element"
    assert main_text("<p>a</p><p class=x HIDDEN>b</p><p hidden=''>c</p>", NONE) == "a"


def test_adverts_and_hidden_parts_of_a_line():
    html = '<article><p>One <span class="ad">BUY <b>now</b></span> two <span hidden>HID</span> three<p class="search">How search works<p class="ad">Buy</article>'
    assert main_text(html, NONE) == "One two three\nHow search works"


def test_broken_pages_take_no_longer():
    began = time.process_time()
    for broken in ("<a ", "<a '", '<a x="', "<aaaa", "<!x", "<? ", "<script ", "<p class=x"):
        main_text(broken * (1_000_000 // len(broken)), NONE)
    assert time.process_time() - began < 8


def test_repeated_branches_are_learned_from_the_site(spark):
    frame = "<div class=x1><p>Free shipping this week</p></div>"
    page = lambda i: f"<body>{frame}<div class=x2><p>Story {i}<p>It ends the same way.</div></body>"
    rows = [(i, f"https://User@Shop.example:80/p{i}", page(i), "s") for i in range(30)]
    # Copies of one page must not make its story look like a frame.
    rows += [(100 + i, f"http://copies.example/{i}", page(7), "s") for i in range(30)]
    rows += [(200, None, page(8), "s"), (201, "nonsense", None, "s"), (202, "", "", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, found string")
    got = {r[0]: r[1] for r in extract_main_text(pages).select("row.page_id", "found").collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"Story {i}\nIt ends the same way." for i in range(30))
    assert got[100] == got[129] == "Free shipping this week\nStory 7\nIt ends the same way."
    assert got[201] == got[202] == ""
    assert extract_main_text(pages.limit(0)).count() == 0

"""Main text of small invented pages."""

import pytest

from tillcast.llm.html_text import blocks, extract_pages, main_text, path_scores

STORY = "The council met on Monday, and it agreed on the new bridge. Work starts in May, it said."
PAGE = f"""<html><head><title>News</title><style>p{{}}</style></head><body>
<header><p>Daily news, all day, every day.</p></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everyone does. Do you agree?</p></div>
<article><h1>A new   bridge</h1><p>{STORY}</p><div class="advert"><p>Buy now, pay later!</p></div>
<p>Fish &amp; chips<br>for all</p><p></p><p>Soon.</p></article>
<aside>Most read, this week, by all.</aside>
<form><p>Your name, your address, please.</p></form>
<section id="comments"><p>{STORY} I agree, and so does my neighbour, by the way.</p></section>
<script>if (a < b) document.write("<p>no</p>");</script><footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == f"A new bridge\n{STORY}\nFish & chips for all\nSoon."


def test_page_without_an_article_element():
    menu = "<ul>" + "<li><a href=/x>More</a></li>" * 5 + "</ul>"
    page = f"<body><div>{menu}</div><div><h2>Bridge</h2><p>{STORY}<p>{STORY}</div></body>"
    assert main_text(page) == f"Bridge\n{STORY}\n{STORY}"


@pytest.mark.parametrize("around", [
    '<div class="content has-sidebar">{}</div>', '<div id="page" class="no-comments">{}</div>',
    '<form action="/page.aspx">{}</form>', '<div class="widget">{}</div>',
    '<form><div class="social">{}</div></form>',
])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_the_article_counts_whatever_is_around_it(around, article):
    text = article.format(f"<h1>Bridge</h1><p>{STORY}</p><p>{STORY}</p>")
    page = f"<body>{around.format(text)}<footer>All rights reserved.</footer></body>"
    assert main_text(page) == f"Bridge\n{STORY}\n{STORY}"


def test_unlabelled_menu_and_advert_inside_the_main_element():
    menu = "<ul>" + "<li><a href=/x>More news</a></li>" * 5 + "</ul>"
    page = (f"<main>{menu}<h1>Bridge</h1><p>{STORY}</p><div><div>Buy now, pay later!</div></div>"
            f"<h2>Plans</h2><p>{STORY}</p><p>Soon.</p><ul><li>one arch<li>two lanes</ul><p>{STORY}</p>"
            f"<div><h3>Related</h3><a href=/y>Another bridge, another story</a></div></main>")
    assert main_text(page) == "\n".join(
        ["Bridge", STORY, "Plans", STORY, "Soon.", "one arch", "two lanes", STORY])


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<p></p>", ""), ("<script>x", ""), ("plain", "plain"),
    ("<article><p>One, two. <b>Thr", "One, two. Thr"), ("<article><p>One, two.</p><p", "One, two."),
    ("<article><p title='a>b'>One, two.</p>", "One, two."), ("a < b", "a < b"),
])
def test_broken_and_empty_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("extra", [
    '<svg class="i"/>', "<svg><svg><text>no</text></svg><title>no</title><path d='m'/></svg>", "<select><option>no",
    "<select><option>no</option></select>", "<object data='x'>", "<object><object>no</object><p>no</p></object>",
    "<noscript><p>no</p></noscript>", "<math><mi>n</mi></math>", "<SVG>no</SVG >", "<canvas>", "</svg>",
])
def test_hidden_elements_take_no_article_text_with_them(extra):
    page = f"<article><h1>Bridge</h1>{extra}<p>{STORY} {extra}</p><title-bar>{STORY}</title-bar><p>{STORY}</p></article>"
    assert main_text(page).split("\n") == ["Bridge", STORY, STORY, STORY]


def test_an_icon_inside_a_sentence_does_not_split_it():
    icon = "<svg viewBox='0 0 1 1'><path d='m'/></svg>"
    assert main_text(f"<article><p>{STORY} Follow {icon} the river, then turn.</p></article>") == (
        f"{STORY} Follow the river, then turn.")


def test_long_and_hostile_markup_ends():
    for name in ("svg", "object", "select"):
        assert main_text("<p>One, two.</p>" + f"<{name}>" * 20_000 + f"</{name}>") == "One, two."
    assert main_text("<p>" + "<div " * 20_000) == ""
    assert len(main_text("<article>" + "<p>Word, word.</p>" * 20_000).split("\n")) == 20_000
    assert len(main_text("<article>" + "<div>Word, word." * 20_000).split("\n")) == 20_000


def test_paragraph_paths_score_above_menus():
    nodes = [(("nav", "li"), "Home", 1.0)] * 3 + [(("div", "p"), STORY, 0.0)] * 3
    scores = path_scores(nodes)
    assert scores["div", "p"] > 10 * scores["nav", "li"]
    assert blocks("<div>a<p>b</div>c") == [(("div",), "a", 0), (("div", "p"), "b", 0), ((), "c", 0)]


def test_every_row_is_kept(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_pages(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((row.page_id, row.n_chars) for row in found.collect()) == [
        (1, len(main_text(PAGE)))] * 2 + [(2, 0)]
    assert extract_pages(pages.limit(0)).count() == 0

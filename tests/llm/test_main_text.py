import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillwatch.llm.main_text import extract_main_text, main_text

PROSE = "The committee said on Monday that it was not going to change the plan, and that most of the members agree with it."
MORE = "Il a dit que la maison de la ville est dans un bon état et que les travaux sur la route ne sont pas pour demain."


def test_article_with_everything_around_it():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="cookie-notice"><p>{PROSE} cookies</p></div>
    <article><header><h1>A &amp; B</h1></header><!-- <p>no</p> --><p>{PROSE}<br>Next&nbsp;line <b>bo</b>ld
    <p>Yes.<script>var a = "<p>no</p>";</script></p><div class="share"><p>Share this</p></div>
    <p><a href="/x">Read another story about the plan</a></p><p>{MORE}</p>
    <section id="comments"><article><p>{PROSE} I disagree</p></article></section></article>
    <aside><p>{PROSE} aside</p></aside><form><p>{PROSE} form</p></form><footer>{PROSE}</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["A & B", PROSE + " Next line bold", "Yes.", MORE])


def test_page_without_an_article_element():
    page = f"""<body><div><a href=1>News</a> <a href=2>Sport</a></div><div><h2>Council votes</h2><p>{PROSE}</p><p>So it is.</p>
    <p>{MORE}</p></div><div><p>{'Price 12.99 EUR SKU-4711 ' * 12}</p><p>Buy now</p></div><div id=footer>{PROSE}</div>"""
    assert main_text(page) == "\n\n".join(["Council votes", PROSE, "So it is.", MORE])


def test_teasers_in_article_elements_do_not_replace_the_text():
    cards = "<article><h3>Bridge closed</h3><p>Two lanes shut</p></article>" * 2
    related = f"<div class=related><article><p>{PROSE} related</p></article></div><aside><article>{PROSE} aside</article></aside>"
    page = f"<body><div><h1>Council votes</h1><p>{PROSE}</p><p>{MORE}</p></div><div>{cards}</div>{related}"
    assert main_text(page) == "\n\n".join(["Council votes", PROSE, MORE])
    assert main_text(f"<div class='page has-sidebar'><article><p>{PROSE}</p></article></div>") == PROSE


@pytest.mark.parametrize("text", [
    "В понедельник комитет сообщил, что он не будет менять план и что большинство его членов с этим согласны. ",
    "Η επιτροπή είπε τη Δευτέρα ότι δεν θα αλλάξει το σχέδιο και ότι τα περισσότερα μέλη της συμφωνούν με αυτό. ",
    "قالت اللجنة يوم الاثنين إنها لن تغير الخطة في هذا العام وإن معظم الأعضاء في المدينة اتفقوا على ذلك من قبل. ",
    "委员会星期一表示，不会改变这项计划，大多数成员都同意这一决定，并将在明年春天之前完成所有道路工程。",
    "Valiokunta sanoi maanantaina, ettei se aio muuttaa suunnitelmaa ja että useimmat jäsenet hyväksyvät sen. ",
])
@pytest.mark.parametrize("times", [1, 4])
def test_languages_without_an_article_element(text, times):
    text = (text * times).strip()
    page = f"<body><div><a href=1>{text}</a></div><div><h1>1</h1><p>{text}</p></div><footer>{text}</footer>"
    assert main_text(page) == f"1\n\n{text}"


@pytest.mark.parametrize("page", [
    "<article class='hentry comments-closed'>{}</article>", "<div class='post comments-open'><article>{}</article></div>",
    "<div class='content ad-free'>{}</div>", "<div id='search-page'>{}</div>", "<p><a name='top'>{}", "<a href='/x'>Back{}",
    "<div class='widget'><h1>Title</h1>{}</div>", "<section class=notice><div class=promo>{}</div></section>",
])
def test_names_and_open_anchors_do_not_hide_the_text(page):
    assert main_text(page.format(f"<p>{PROSE}</p>")).endswith(PROSE)
    around = f"<nav>{PROSE}</nav><p>Short</p><div class='comments'><article>{PROSE * 9}</article></div><div class=ad>{MORE}</div>"
    assert main_text(page.format(f"<p>{PROSE}</p><p>{MORE}</p>") + "</p></div></section>" + around).endswith(f"{PROSE}\n\n{MORE}")


def test_links_around_blocks_are_links():
    cards = f"<a href='/x'><div><h3>Title</h3><p>{MORE}</p></div></a>" * 2
    assert main_text(f"<div><p>{PROSE}</p></div>{cards}") == PROSE


def test_deep_nesting_takes_no_longer_than_flat_markup():
    page = "<div class=ad><section>" * 20_000 + f"<p>{PROSE}</p>" + "</section></b></div>" * 20_000
    begin = time.perf_counter()
    assert main_text(page) == PROSE
    assert time.perf_counter() - begin < 2


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav>a</nav>", ""), ("<article>One word", "One word"), ("<article><p>x</article><p>y", "x"),
    ("<article><p>a < b &lt;p&gt; &#233;&#x1F600;</p></article>", "a < b <p> é😀"),
    ("<article><script>never closed <p>x</p></article>", ""),
    ('<article><p title="a>b">x</p><p title="open>y</p></article>', "x\n\ny"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


@given(st.lists(st.sampled_from(["<p>", "</p>", "<div class='ad'>", "</div>", "<a href=x>", "</a>", "<", ">", '"', "'", "&", "<!--", "-->",
                                 "<article>", "</article>", "word ", "\n", "<br/>", "<script>", "</script>", "<li"]), max_size=60))
def test_any_markup_gives_clean_blocks(parts):
    text = main_text("".join(parts))
    assert text == text.strip() and "  " not in text
    assert not re.search(r"\n{3}|[^\n]\n[^\n]", text)


def test_whole_tables(table):
    long = "<article>" + f"<p>{PROSE}</p>" * 20_000 + "</article>"
    rows = [(1, "u", long, "clash", 3), (2, None, None, None, None), (2, None, None, None, None)]
    df = table(rows, "page_id long, url string, html string, text string, n_chars int")
    got = extract_main_text(df)
    assert got.columns == df.columns
    assert sorted((r["page_id"], len(r["text"])) for r in got.collect()) == [(1, 20_000 * (len(PROSE) + 2) - 2), (2, 0), (2, 0)]
    assert extract_main_text(df.limit(0)).collect() == []

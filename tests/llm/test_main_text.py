"""Test main text extraction across HTML page layouts. All pages are synthetic."""

import html
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from protkin.llm.main_text import extract_main_text, with_main_text
from protkin.llm.queries import page_main_text
from tests.llm.corpora import prose
from tests.support import read_table_rows, tuples

HTML_FRAGMENTS = "< > </ p h1 div td tr li a b <p> </p> <h1> <div> x. =' &".split()
PAGE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1>
        <p>By someone</p></header>{body}<section id="comments">{comments}</section></article>
        <aside><p>{teaser}</p></aside></main><form><p>{notice}</form><footer>{notice}</footer>""",
    "named boxes": """<div class="page has-sidebar"><div id="topNav">{menu}</div>
        <div class="cookie-bar">{notice}</div><div class="post"><h1>{title}</h1>
        <div class="entry">{body}</div></div><div class="comments">{comments}</div>
        <div class="sidebar"><p>{teaser}</p></div></div>""",
    "meaningless classes": """<div class="x1">{menu}</div><div class="x2"><p>{notice}</p></div>
        <div class="x3"><h1>{title}</h1>{body}</div><div class="x4">{comments}</div>
        <div class="x5"><h3>More</h3><p>{teaser}</p></div>""",
    "bare divs": """<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{body}</div>
        <div><p>{teaser}</p><p>{notice}</p></div>""",
    "table": """<form><table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <td><p>{teaser}</p>{menu}<tr><td>{notice}</table></form>""",
    "nested headline": """<header><h1>Site</h1>{menu}</header><article><header><hgroup>
        <h1>{title}</h1></hgroup><div class="share"><h1>Share</h1></div></header>
        <div class="entry">{body}</div></article>""",
    "second-rank headline": """<header><h1>Site</h1>{menu}</header><article><header>
        <h2>{title}</h2><p>By someone</p></header>{body}</article>""",
    "inline adverts": """<article><h1>{title}</h1> <ins class="advert"><b>{teaser}</b></ins>
        <span class="cookie-notice"><span>{notice}</span> OK</span>{body}</article>""",
    "inline wrapper": """<x-app class="sidebar-open"><h1>{title}</h1>{body}</x-app>{menu}""",
    "no headline": """<div class="a">{menu}</div><div class="b"><h2>{title}</h2>{body}</div>
        <div class="c">{teaser}</div><p>{notice}</p>""",
}


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
@pytest.mark.parametrize("seed", range(5))
def test_extracts_article_without_boilerplate(layout, seed):
    rng = Random(seed)

    def make_text(num_words):
        return " ".join(prose(rng, num_words).split())

    templates = [
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<p class=lead>{}",
        "<ul><li>{}</ul>",
        "<p>{}</p>",
    ] * 2
    blocks = [
        make_text(rng.randint(30, 90) if "<p" in template else 3)
        for template in templates
    ]
    page = PAGE_TEMPLATES[layout].format(
        title=(title := make_text(5)),
        body="".join(map(str.format, templates, blocks)) + "<p>Ko.</p>",
        menu="<ul>"
        + "".join(f"<li><a href='/{n}'>{make_text(3)}</a>" for n in range(30))
        + "</ul>",
        comments="".join(
            f"<div><b>{make_text(1)}</b><p>{make_text(25)}</p></div>" for _ in range(4)
        ),
        teaser=make_text(25),
        notice=make_text(18),
    )
    assert extract_main_text(page).split("\n") == [title, *blocks, "Ko."]


def test_keeps_inline_elements_with_boilerplate_classes_in_body_text():
    page = (
        "<p><a class=related>Ka</a> ri.<div>To <span class=comment>mu</span> ne.</div>"
    )
    assert extract_main_text(f"<article>{page}</article>") == "Ka ri.\nTo mu ne."


def test_prefers_short_article_over_longer_sibling_div():
    sibling = f"<div class=x1>{prose(Random(0), 40)}</div>"
    assert (
        extract_main_text(f"{sibling}<article><h1>Ka ri</h1><p>To mu</p></article>")
        == "Ka ri\nTo mu"
    )


def test_keeps_content_between_div_wrapped_paragraphs():
    first, second, third = (
        " ".join(prose(Random(seed), 50).split()) for seed in range(3)
    )
    page = f"""<div class=a>Kari to mu.</div><div class=b><div>{first}</div><h3>Sane</h3>
        <div>{second}</div><ol><li>Ko<li>Hi</ol><div class=c>Buy now!</div><div>{third}</div>
        <table><tr><td>Ya<td>Tsu</table></div>"""
    assert extract_main_text(page).split("\n") == [
        first,
        "Sane",
        second,
        "Ko",
        "Hi",
        third,
        "Ya",
        "Tsu",
    ]


def test_prefers_article_over_long_unmarked_comment_thread():
    article = [" ".join(prose(Random(seed), 50).split()) for seed in range(4)]
    thread = "".join(
        f"<div class=c><p>{prose(Random(n), 40)}</p></div>" for n in range(40)
    )
    page = f"<div class=a><h1>Kari</h1><p>{'<p>'.join(article)}</div><div class=b>{thread}</div>"
    assert extract_main_text(page).split("\n") == ["Kari", *article]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        ("<nav>Home</nav><div><a href=/>only a link</a></div>", ""),
        (
            "<p>a &amp;lt; &eacute;&#x41;\n\tb<B>c</b> <a href='>'>d</a>.",
            "a &lt; éA bc d.",
        ),
        ("<div>one.<br>two.<hr>three.</div>", "one.\ntwo.\nthree."),
        ("<title>t</title><script>'</p>'</script><p>a<!-- <p>b -->c<style>p{}", "ac"),
        (
            "<p>a<span hidden>b</span><svg/><button>c</button>d</i></div><p title='",
            "ad",
        ),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_main_text(page) == text


def test_parses_large_and_deeply_nested_pages_without_truncation():
    assert extract_main_text("<div>" * 30_000 + "<b>x</i>" * 30_000) == "x" * 30_000
    assert extract_main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A�"
    assert extract_main_text("<p>Kari, to." * 50_000).count("\n") == 49_999


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(parts):
    text = extract_main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_query_returns_article_text_for_each_page(spark, corpus):
    expected = []
    for page in read_table_rows(corpus, "pages"):
        article = re.search(
            "<article>.*</article>|<p>.*|$", page["html"] or "", re.DOTALL
        )[0]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert Counter(tuples(page_main_text(spark, corpus))) == Counter(expected)


def test_overwrites_existing_text_column_and_handles_invalid_utf8(spark):
    pages_df = spark.sql("SELECT 7 AS text, string(X'3C703E61FF') AS html, 8 AS other")
    assert tuples(with_main_text(pages_df), "text", "other") == [("a�", 8)]

"""Test that extraction returns a page's full article text without boilerplate."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.extraction import extract_main_text, main_text
from martwright.llm.queries import page_texts
from martwright.operators.frames import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import prose
from tests.support import assert_same_rows

# All pages are synthetic, and some are deliberately malformed.
FIRST = prose(1, 60)
SECOND = prose(2, 45)
CHATTER = prose(3, 200)
MENU = "".join(f'<li><a href="/{index}">Section {index}</a>' for index in range(8))
PAGES = {
    "marked_up": (
        f"""<html><head><title>Tab</title><style>p{{}}</style><script>var a = "</p>";</script>
        <body class="has-sidebar"><header>Site</header><nav><ul>{MENU}</ul></nav>
        <div id="cookieNotice">{CHATTER}</div><main><article><header><h1>Head&shy;line</h1></header>
        <p>{FIRST}<div class="ad-slot">Buy</div><p>No.<aside>{CHATTER}</aside>
        <p><a href="/">Source</a><form>Name <input></form><footer>Share</footer></article>
        <section class="comments"><article><p>{CHATTER}</p></article></section></main>
        <div>{CHATTER}</div><footer>&copy; Site</footer>""",
        f"Head\N{SOFT HYPHEN}line {FIRST} No. Source",
    ),
    "bare_divs": (
        f"""<div><span><b>Site</b></span></div><div><ul>{MENU}</ul></div>
        <div><h1>Title</h1><p>{FIRST}</p><p>Yes.</p><div>A caption</div><p>{SECOND}</p></div>
        <div><h3>More</h3><ul>{MENU}</ul></div><div><i>Terms</i> <i>Help</i></div>""",
        f"Title {FIRST} Yes. A caption {SECOND}",
    ),
    "layout_table": (
        f"<table><tr><td><ul>{MENU}</ul><td>{FIRST}<br>{SECOND}<tr><td><ul>{MENU}</ul></table>",
        f"{FIRST} {SECOND}",
    ),
    "inline_and_references": (
        "<article><p>un<b>broken</b> &lt;p&gt;\n\t&amp;amp; &#x1F642;<!-- no --><p hidden>x<p>end",
        "unbroken <p> &amp; 🙂 end",
    ),
    "one_word_article": (f"<div>{CHATTER}</div><article>Hi</article>", "Hi"),
    "plain_text": ("just  text", "just text"),
    "only_furniture": (f"<nav>{MENU}</nav><footer>{CHATTER}</footer>", ""),
    "hostile": (
        f"<![odd]></b></div>{'<div><b>' * 20_000}deep &#{'9' * 5000};",
        "deep �",
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & &# ; p a nav article script = ' x".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(seed, 5) for seed in range(20_000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", "<p>x", "x"),
        (None, "u", "<p>x", "x"),
        (3, "u", "<article><p>" + "<p>".join(paragraphs), " ".join(paragraphs)),
    ]
    pages_df = create_small_dataframe(
        spark, cases, "page_id long, url string, html string, text string"
    )
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df).collect(), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_extracts_articles_from_generated_pages(spark):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return text, len(text)

    pages = corpus.read_generated_rows(
        "pages", "page_id", "url", "html", scale="sf0.01"
    )
    expected = [(page_id, url, *extract_article(page)) for page_id, url, page in pages]
    assert_same_rows(
        page_texts(spark, corpus.get_generated_dir("sf0.01")).collect(), expected
    )

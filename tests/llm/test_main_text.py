"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest

from tallyforge.llm import queries
from tallyforge.llm.main_text import extract_main_text
from tallyforge.runtime import create_df_from_rows
from tests.llm.corpus import (
    generate_text,
    read_rows,
    add_conflicting_columns,
    write_table,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

ENGLISH_PARAGRAPH = " ".join(
    [
        "The river rose in the night and the town woke to find a lake where the market had been."
    ]
    * 3
)
FRENCH_PARAGRAPH = " ".join(
    [
        "Le maire a dit que la ville est en sécurité et que les écoles ouvrent dans la semaine."
    ]
    * 3
)
MEDIUM_PARAGRAPH = (
    "It was the first time in a century that the water had come so far up the hill."
)
NAV_LINKS_HTML = (
    "<div><a href='/'>Home</a> <a href='/news'>News</a> <a href='/shop'>Shop</a></div>"
)

PAGE_CASES = {
    "short blocks between good ones stay": (
        f"<p>{ENGLISH_PARAGRAPH}<p>Oh.<p>{FRENCH_PARAGRAPH}",
        [ENGLISH_PARAGRAPH, "Oh.", FRENCH_PARAGRAPH],
    ),
    "short blocks between bad ones go": (
        f"{NAV_LINKS_HTML}<p>Sign in</p>{NAV_LINKS_HTML}<p>{ENGLISH_PARAGRAPH}",
        [ENGLISH_PARAGRAPH],
    ),
    "middling blocks need a good neighbour": (
        f"<p>{MEDIUM_PARAGRAPH}{NAV_LINKS_HTML}<p>{ENGLISH_PARAGRAPH}<div><p>{MEDIUM_PARAGRAPH}",
        [ENGLISH_PARAGRAPH, MEDIUM_PARAGRAPH],
    ),
    "long blocks without stop words go": (
        f"<p>{ENGLISH_PARAGRAPH}<p>{generate_text(1, 50)}",
        [ENGLISH_PARAGRAPH],
    ),
    "headings and siblings side with the text": (
        f"{NAV_LINKS_HTML}<div>Today</div><h2>Flood</h2><div><p>{ENGLISH_PARAGRAPH}<p>The end.</div><div>Imprint</div><p>&copy; Us",
        ["Flood", ENGLISH_PARAGRAPH, "The end."],
    ),
    "furniture goes even if it reads like prose": (
        f"<header>{FRENCH_PARAGRAPH}</header><div class='cookieNotice'>{FRENCH_PARAGRAPH}</div><div><p>{ENGLISH_PARAGRAPH}</div>"
        f"<aside>{FRENCH_PARAGRAPH}</aside><form><p>{FRENCH_PARAGRAPH}</form>"
        f"<section id=comments><article><p>{FRENCH_PARAGRAPH}</article></section><footer>{FRENCH_PARAGRAPH}",
        [ENGLISH_PARAGRAPH],
    ),
    "an article keeps its short blocks but not its adverts and links": (
        f"<body class='has-sidebar'><p>{FRENCH_PARAGRAPH}<article><header><h1>Flood</h1></header><p>Wet.<div class=ad>Buy</div>"
        f"<p>Very <span hidden>not </span>wet, <a href=x>they</a> say.{NAV_LINKS_HTML}</article>",
        ["Flood", "Wet.", "Very wet, they say."],
    ),
    "a layout box around the article is no sidebar": (
        f"<div class='page sidebar-right'><article class='post comments-open'><h1>Flood</h1><p>{ENGLISH_PARAGRAPH}"
        f"<div class=comments><p>{FRENCH_PARAGRAPH}</div></article><div class=sidebar><p>{FRENCH_PARAGRAPH}</div></div>",
        ["Flood", ENGLISH_PARAGRAPH],
    ),
    "a page that is one form has an article": (
        f"<form>{NAV_LINKS_HTML}<div><h1>Flood</h1><p>{ENGLISH_PARAGRAPH}</div><footer>{FRENCH_PARAGRAPH}</footer></form>",
        ["Flood", ENGLISH_PARAGRAPH],
    ),
    "a title does not make an article of a header, a notice, an aside or an advert": (
        f"<div class=site-header><h1>Us</h1><p>{ENGLISH_PARAGRAPH}</div><div class=cookie-notice><h1>Note</h1><p>{ENGLISH_PARAGRAPH}</div>"
        f"<aside><h1>More</h1><p>{FRENCH_PARAGRAPH}</aside><div class=ad><h1>Buy</h1><p>{FRENCH_PARAGRAPH}</div>",
        [],
    ),
    "a teaser is not the article": (
        f"<div><p>{ENGLISH_PARAGRAPH}<p>{FRENCH_PARAGRAPH}</div>{NAV_LINKS_HTML}<article>More</article>",
        [ENGLISH_PARAGRAPH, FRENCH_PARAGRAPH],
    ),
    "scripts, styles and comments are no text": (
        "<title>T</title><article><script>x = '</p><p>no'</script><STYLE>p {}</style >a<!-- <p>no -->b</article>",
        ["ab"],
    ),
    "references and white space": (
        "<article><p title='a > b'> 1 &lt; 2\n\t&amp;amp; 3 < 4&nbsp;&#x1F642; <b>bo</b>ld<br>line<br> <br>next",
        ["1 < 2 &amp; 3 < 4 🙂 bold line", "next"],
    ),
    "broken markup": (
        "</div></p><article><p>a<![if x]></b>b<svg/>c<p>d<a href='",
        ["abc", "d"],
    ),
    "an endless number is no reference": (f"<article>&#{'1' * 5000};", ["\ufffd"]),
    "very deep pages": ("<article>" + "<div><b>" * 50_000 + "deep", ["deep"]),
    "very long pages": (
        f"<p>{ENGLISH_PARAGRAPH}" * 20_000,
        [ENGLISH_PARAGRAPH] * 20_000,
    ),
    "pages without an article": (f"<nav>Home</nav>{NAV_LINKS_HTML}<p>Not found", []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = create_df_from_rows(
        spark,
        [(name, page_html) for name, (page_html, _) in PAGE_CASES.items()],
        "name string, html string",
    )
    return dict(collect_tuples(extract_main_text(pages_df).select("name", "text")))


@pytest.mark.parametrize("name", PAGE_CASES)
def test_block_classification_rules(extracted, name):
    assert extracted[name] == "\n".join(PAGE_CASES[name][1])


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    def extract_article(page_html):
        parts = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n".join(filter(None, blocks))

    pages = read_rows(sample_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page_html), len(extract_article(page_html)))
        for page_id, url, page_html in pages
    ]
    assert_rows_equal(queries.page_texts(spark, sample_data), expected)


def test_null_empty_and_duplicate_pages(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<article>🙂"),
        (None, "u", "<article>🙂"),
    ]
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "🙂", 1),
        (None, "u", "🙂", 1),
    ]
    assert_rows_equal(
        queries.page_texts(spark, write_table(tmp_path, "pages", rows)), expected
    )


def test_output_columns_overwrite_existing_columns_without_a_shuffle(spark):
    pages_df = add_conflicting_columns(
        create_df_from_rows(spark, [("<main>new", "old")], "html string, TEXT string")
    )
    result_df = extract_main_text(pages_df)
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_tuples(result_df.select("text", "n_chars", "row")) == [
        ("new", 3, "extra")
    ]

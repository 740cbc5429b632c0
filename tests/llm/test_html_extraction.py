"""Test main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebook.llm import queries
from minutebook.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from tests.llm.support import get_executed_plan, random_text, read_table_rows, create_df
from tests.support.compare import assert_rows

PARAGRAPHS = [random_text(seed, size) for seed, size in enumerate([60, 3, 80, 40])]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
TITLED_BODY = f"<h1>Title</h1>{BODY}"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
COMMENTS = "".join(
    f"<article><p>{random_text(seed, 150)}</p></article>" for seed in range(10, 15)
)
THREAD = "".join(
    f"<div><b>Reader {n}</b><p>{random_text(n, 120)}</p></div>" for n in range(5, 9)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{TITLED_BODY}</article>"
    f"</main><aside><p>{random_text(9, 300)}</p></aside><footer>Small print</footer>",
    "unnamed": f"<div>{MENU}</div><div><div>{TITLED_BODY}</div><div>{MENU}<p>A teaser.</p></div></div>"
    "<div>Small print <a href='/'>Imprint</a></div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLED_BODY}<tr><td>Small print</table>",
    "long comments": f"<div class=post>{TITLED_BODY}</div><div id=userComments>{COMMENTS}</div>",
    "furniture inside": f"<article><header><h1>Title</h1></header><div class=ad>Buy</div>{BODY}"
    f"{MENU}<form><label>Mail</label><input><button>Send</button></form></article>",
    "headline outside": f"<div>{MENU}</div><div><h1>Title</h1><div>{BODY}</div></div>",
    "unmarked comments": f"{MENU}<div>{TITLED_BODY}<div>{THREAD}</div></div>",
    "longer text beside": f"<article>{TITLED_BODY}</article><div>{BODY * 3}</div>",
    "teasers beside": f"<div>{TITLED_BODY}</div><aside>{COMMENTS}</aside>",
    "unmarked notice": f"<div>{random_text(9, 70)}</div>{MENU}<div>{TITLED_BODY}<div><a href=x>Buy</a></div>",
    "lead outside": f"<h1>Site</h1>{MENU}<div><div class=post-header><h1>Title</h1></div>"
    f"<p>{PARAGRAPHS[0]}<div><p>{'<p>'.join(PARAGRAPHS[1:])}</div></div>",
    "sections": "<div><h1>Title</h1>"
    + "".join(
        f"<section><div><p>{paragraph}</div></section>" for paragraph in PARAGRAPHS
    ),
    "wrapped": f"<form><div class='page with-sidebar'>{MENU}<div>{TITLED_BODY}</div></div></form>",
    "in two parts": f"{MENU}<div><h1>Title</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>"
    f"<div class=promo>Buy</div><div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>",
    "unseen": "<title>Tab</title><style>p{}</style><script>a = '</p><p>no'</script><!-- <p>no -->"
    f"<div>{TITLED_BODY}<p hidden>no</p><span style='display: none'>no</span><noscript>no</noscript>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == "\n".join(["Title", *PARAGRAPHS])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp; b\n\t&lt;c&gt; &#233;&#x1F600; &amp;lt; </p>",
            "a & b <c> é😀 &lt;",
        ),
        (
            "<p><b>un<i>closed<br>next<p>third <a href=x>link</a>.",
            "unclosed\nnext\nthird link.",
        ),
        (
            "<div>before<p>in</p>after<ul><li>one<li>two</ul></div>",
            "before\nin\nafter\none\ntwo",
        ),
        (
            "<div class=ad>A much longer advert.</div><article><p>Hi.</p></article>",
            "Hi.",
        ),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        ("<![if old]><p>text</p></span></div>", "text"),
        (f"<nav>{MENU}</nav><footer>Only furniture</footer>", ""),
    ],
)
def test_text_is_decoded_and_split_into_blocks(page, text):
    assert main_text(page) == text


def test_links_and_tags_reduce_text_density():
    baseline = composite_density(1000, 5, 0, 0, 0.2)
    assert baseline > composite_density(1000, 50, 0, 0, 0.2) > 0
    assert baseline > composite_density(1000, 5, 500, 3, 0.2) > 0
    assert composite_density(1000, 5, 1000, 3, 0.2) == 0


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p><b>line" * 20_000) == "\n".join(["line"] * 20_000)


HTML_FRAGMENTS = (
    "< > </ <! <![ <? <!-- --> & &# ; ' = p div li td a svg script main text".split()
)
TAGS = [
    f"<{slash}{name}>"
    for name in HTML_FRAGMENTS
    if name.isalpha()
    for slash in ("", "/")
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([" ", *HTML_FRAGMENTS, *TAGS])))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_duplicates_nulls_and_empty_input(spark):
    page = (1, "u", "<p>é😀</p>", 7)
    df = create_df(
        spark,
        [page, page, (None, None, None, None), (3, "u", "", 7)],
        "page_id long, url string, html string, text int",
    )
    assert_rows(
        extract_main_text(df).select("page_id", "text", "n_chars"),
        [(1, "é😀", 2), (1, "é😀", 2), (None, "", 0), (3, "", 0)],
    )
    assert extract_main_text(df.limit(0)).count() == 0


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = queries.html_extraction(spark, sample_dir)
    assert_rows(result, expected)
    assert get_executed_plan(result).count(
        "extracted("
    ) == 1 and "Exchange" not in get_executed_plan(result)

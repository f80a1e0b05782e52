"""Tests for main text extraction. All pages and reader comments built here are synthetic."""

import html
import re
import statistics
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_CONFIG, assert_rows
from tripmill.llm import queries
from tripmill.llm.html_dom import parse
from tripmill.llm.page_pruning import main_text
from tripmill.llm.style_tree import extract_main_text

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def extract_single_page_text(page):
    return main_text(parse(page, site=0), {}, site_variety=1.0).text


def get_article_text(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def extract_page_texts(spark, pages_by_host):
    pages = [
        (f"https://{host}/{n}", page)
        for host, host_pages in pages_by_host.items()
        for n, page in enumerate(host_pages)
    ]
    pages_df = documents(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], schema=PAGES
    )
    return [row.text for row in extract_main_text(pages_df).sort("page_id").collect()]


def make_non_semantic_page(article, visitor_count=0):
    """Build a page with no semantic markup and with boilerplate longer than most articles."""
    template = f"<div><div>{random_text(80, seed=-1)}</div><div>Visitor {visitor_count}</div></div>"
    return f"<body>{template}<div>{article}</div><div><p>All rights reserved</div>Served with care</body>"


def test_query_extracts_all_sample_articles(spark, sample_dir):
    pages = stored_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := get_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert_rows(
        queries.page_texts(spark, sample_dir).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


def test_style_tree_removes_rotating_menus_and_ads_on_large_non_semantic_site(
    spark, sample_dir
):
    pages = stored_rows(
        Path(sample_dir).with_name("sf0.1"), "pages", "page_id", "url", "html"
    )
    largest_site = statistics.mode(url.split("/")[2] for _, url, _ in pages)
    pages = [page for page in pages if page[1].split("/")[2] == largest_site]
    semantic_tag_pattern = re.compile(r"<(/?)(?:nav|article|footer|div|a)\b[^>]*>")
    non_semantic_pages = [
        (page_id, url, semantic_tag_pattern.sub(r"<\1div>", page))
        for page_id, url, page in pages
    ]
    result = extract_main_text(
        documents(spark, non_semantic_pages, schema=PAGES)
    ).select("page_id", "text", "furniture_chars")

    assert_rows(
        result, [(page_id, get_article_text(page), 0) for page_id, _, page in pages]
    )


def test_removes_only_site_boilerplate_outside_articles(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    articles = [
        f"<h2>Recipe</h2><p>{random_text(30, seed)}</p><ul><li>Salt</li></ul>"
        for seed in range(300)
    ]
    sites = {
        "big.example": [
            *(make_non_semantic_page(article, n) for n, article in enumerate(articles)),
            make_non_semantic_page(""),
        ],
        "other.example": [f"<div>{random_text(80, seed=-1)}</div>"],
    }
    expected = [
        *(f"Recipe {random_text(30, seed)} Salt" for seed in range(300)),
        "",
        random_text(80, seed=-1),
    ]
    assert extract_page_texts(spark, sites) == expected


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    sites = {
        "copies.example": [f"<div>{random_text(40)}</div>"] * 3,
        "mixed.example": [
            make_non_semantic_page(random_text(40, max(seed, 15))) for seed in range(20)
        ],
    }
    assert extract_page_texts(spark, sites) == [random_text(40)] * 3 + [
        random_text(40, max(seed, 15)) for seed in range(20)
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "plain &lt;b&gt; &amp;amp; &#x1F600;&eacute &bogus; 1 < 2",
            "plain <b> &amp; 😀é &bogus; 1 < 2",
        ),
        (
            "<P>un<B>bro</B>ken\n\t word<BR>next<p>last</p>tail",
            "unbroken word next last tail",
        ),
        (
            "<script>x = '</p><p>'</script><style>p{}</style>a<!-- <p>no</p> -->b<title>no</title>",
            "ab",
        ),
        (
            '<p title="a > b">kept<img alt=\'>\'></p><p hidden>no</p><div style="display: none">no</div>',
            "kept",
        ),
        (
            "<p>one<svg><text>no</text></svg> two<svg/> three<button>no</button>",
            "one two three",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></span>d<p class='cut",
            "a b c d",
        ),
        (
            "<header>no</header><article><header><h1>Title</h1></header>Body<footer>no</footer></article>",
            "Title Body",
        ),
        (
            "<main>Story<div class='ad-slot'>no</div><form>no</form><aside>no</aside>end</main><p>no</p>",
            "Story end",
        ),
        (
            "<div>Story</div><div id='userComments'><article>a far longer reader comment</article></div>",
            "Story",
        ),
        (
            "<div class='has-sidebar'><article><h1>Hi</h1></article><div class='sidebar'>not this</div></div>",
            "Hi",
        ),
        (
            "<form><h1>Title</h1><p>A page that is a form</p></form><nav>no</nav>",
            "Title A page that is a form",
        ),
        (
            "<div><a>Home</a> <a>About</a></div><div>Text with <a>a link</a> in it</div>",
            "Text with a link in it",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_single_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& !-x",
                "<div",
                "</div>",
                "<p>",
                "<li>",
                "<svg>",
                "<td>",
                "<a>",
                "<main>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_single_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_edge_case_page(spark):
    rows = [
        (1, None, "<p>same</p>", "same"),
        (None, "no host", "<p>same</p>", "same"),
        (2, "http://a.example", None, ""),
        (2, "HTTP://user@A.example:80/", "", ""),
        *[(3, "http://a.example/3", "<p>twice</p>", "twice")] * 2,
        (4, "http://[::1]/", f"<p>{LONG_TEXT}", LONG_TEXT),
        (5, "http://b.example", "&#" + "9" * 5_000 + "; &#xD800;", "\ufffd \ufffd"),
    ]
    pages = with_conflicting_columns(
        documents(spark, [row[:3] for row in rows], schema=PAGES)
    )
    assert_rows(
        extract_main_text(pages).select("page_id", "url", "text"),
        [(*row[:2], row[3]) for row in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], schema=PAGES)).collect() == []

"""Test main text extraction on synthetic pages in several markup styles and on the sample pages."""

import html
import re

import pytest

from offerlens.llm import queries
from offerlens.llm.main_text import extract_main_text
from tests.llm.corpus import generate_prose, table

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
ONE = generate_prose(1, 60)
TWO = generate_prose(2, 60)
OTHER = generate_prose(3, 70)
MEDIUM_PARAGRAPH = "The council met on Monday and agreed that the old bridge is to be closed for repairs."
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
KEYWORDS = "cheap shoes boots sandals sneakers discount sale outlet brand fashion deals online store shipping"

CASES = {
    "marked article": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><p>{OTHER}</p><main><article><header><h1>Title</h1></header>"
        f"<p>{ONE}<aside>{OTHER}</aside><div class='inline-ad'>{OTHER}</div><p>{KEYWORDS}<p>Short.{LINKS}"
        f"<section id=comments><article>{OTHER}</article></section></article><form>{OTHER}</form></main>",
        ["Title", ONE, KEYWORDS, "Short."],
    ),
    "no hints at all": (
        f"<div>Welcome</div><div>{LINKS}</div><div>{KEYWORDS}</div><div><h2>Title</h2></div>"
        f"<div><p>{ONE}</p><p>Short.</p><pre>{KEYWORDS}</pre><p>{TWO}</p><p>The end.</p></div>"
        f"<div>Top stories</div><div>{LINKS}</div><div>© {OTHER}</div>",
        ["Title", ONE, "Short.", KEYWORDS, TWO, "The end."],
    ),
    "named boxes": (
        f"<div class=cookieNotice>{OTHER}</div><div class='story has-sidebar'><h1>Title</h1><div>{ONE}</div></div>"
        f"<div role=complementary>{OTHER}</div><div id=reader-comments><p>{OTHER}<p>{OTHER}</div>",
        ["Title", ONE],
    ),
    "unnamed notice and comments": (
        f"<div class=x1><p>{OTHER}</div><div><div><div><h1>Title</h1></div><div><p>{ONE}<p>Short.<p>{TWO}</div></div>"
        f"<div class=x2><div><p>{OTHER}</div><div><p>{OTHER}</div></div></div>",
        ["Title", ONE, "Short.", TWO],
    ),
    "logo as first heading": (
        f"<div><h1><a href=/>Site</a></h1><p>{OTHER}</div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div>{OTHER}</div>",
        ["Title", ONE, TWO],
    ),
    "lower heading in the title": (
        f"<title>Bridge to close | Site</title><div><h1>Site</h1></div><div>{OTHER}</div>"
        f"<div><h2>Bridge to close</h2><p>{ONE}<p>{TWO}</div><div><p>{OTHER}</div>",
        ["Bridge to close", ONE, TWO],
    ),
    "notice longer than the article": (
        f"<div><p>{OTHER}</div><div><h1>Title</h1><p>Short.</div>{LINKS}",
        ["Title", "Short."],
    ),
    "comments longer than the article": (
        f"<div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div>{f'<p>{OTHER}' * 4}</div>",
        ["Title", ONE, TWO],
    ),
    "summary beside the headline": (
        f"<div><div><h1>Title</h1><p>{MEDIUM_PARAGRAPH}</div><div>{ONE}</div><div>{TWO}</div></div>",
        ["Title", MEDIUM_PARAGRAPH, ONE, TWO],
    ),
    "boxes named by their headings": (
        f"<article><h1>Title</h1><p>{ONE}<div><h4>Publicité</h4>{OTHER}</div><h2>Comments</h2><p>{TWO}"
        f"<section><h2><b>Comments (2)</b></h2><div><p>{OTHER}</div><p>{OTHER}</section></article>",
        ["Title", ONE, "Comments", TWO],
    ),
    "no known stop words": (
        f"{LINKS}<div><h1>Title</h1><p>{KEYWORDS}<p>{KEYWORDS}</div><div>Imprint</div>",
        ["Title", KEYWORDS, KEYWORDS],
    ),
    "heading over menus": (f"<div><h1>Site</h1>{LINKS}</div>", []),
    "only medium paragraphs": (
        f"<table><tr><td>{LINKS}<td><p>{MEDIUM_PARAGRAPH}<p>Yes.<p>{MEDIUM_PARAGRAPH}<td>{MEDIUM_PARAGRAPH}</table>",
        [MEDIUM_PARAGRAPH, "Yes.", MEDIUM_PARAGRAPH],
    ),
    "form around the page": (
        f"<form><div class=menu>Home</div><h1>Title</h1><p>{ONE}</p></form>",
        ["Title", ONE],
    ),
    "article is only a teaser": (
        f"<div><p>{ONE}</p></div>{LINKS}<article>Read this too</article>",
        [ONE],
    ),
    "references and white space": (
        "<article><p>  caf&eacute; &amp;amp;\n\t&#x1F600;&nbsp;&lt;b&gt; <b>bo</b>ld"
        "<br>on <a href=x>a link</a><br> <br>next",
        ["café &amp; 😀 <b> bold on a link", "next"],
    ),
    "unseen text": (
        "<title>T</title><article><style>p{}</style><p>a<script>x='</p>'</script>b<!-- c --><![odd]>"
        "<span hidden>d</span><button>e</button></p><p style='display: none'>f</p></i></div>",
        ["ab"],
    ),
    "long and deep": (
        "<article>" + "<div><b>" * 5000 + f"<p>{ONE}<p>Short." * 3000,
        [ONE, "Short."] * 3000,
    ),
    # Synthetic pages with deliberately malformed HTML.
    "endless references": (
        f"<article><p>a&#{'9' * 5000};b&#{'0' * 5000}67;",
        ["a\ufffdbC"],
    ),
    "cut in a start tag": ("<article><p>Text<div class='adv", ["Text"]),
    "cut in an end tag": ("<article><p>Text</art", ["Text"]),
    "cut in a comment": ("<article><p>Te<!-->xt" + "<!-- a > b" * 50_000, ["Text"]),
    "cut after an ampersand": ("<article><p>1 < 2 in R&D", ["1 < 2 in R&D"]),
    "unclosed quote": (
        '<article><p>One <i class="x>two</i><p>Three',
        ["One two", "Three"],
    ),
    "line breaks in all spellings": (
        "<article><p>a</br>b<br/>c<br></br>d",
        ["a b c d"],
    ),
    "menus only": (LINKS, []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (page_id, name, page) for page_id, (name, (page, _)) in enumerate(CASES.items())
    ]
    return extract_main_text(
        table(spark, PAGE_SCHEMA, [*rows, *[(None, None, ONE)] * 2])
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_expected_text(extracted, name):
    [row] = [row for row in extracted if row.url == name]
    assert row.text.splitlines() == CASES[name][1] and row.n_chars == len(row.text)


def test_preserves_duplicate_rows_with_null_id_and_url(extracted):
    assert [row for row in extracted if row.url is None] == [
        (None, None, ONE, len(ONE))
    ] * 2


def test_extracts_articles_from_sample_pages(spark, sample_data):
    expected = {}
    for row in queries.table(spark, sample_data, "pages").collect():
        article = re.sub(
            "</?b>", "", row.html.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected[row.page_id] = "\n".join(filter(None, blocks))
    assert (
        dict(queries.main_text(spark, sample_data).select("page_id", "text").collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).isEmpty()

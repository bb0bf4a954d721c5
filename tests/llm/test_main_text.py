"""Tests for main-text extraction on synthetic pages with different layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightmill.common.sizing import create_small_df
from sightmill.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import make_text, with_conflicting_columns

ONE, TWO, THREE, ASIDE, COMMENT, LONG_COMMENT = (
    " ".join(make_text(seed, size).split())
    for seed, size in enumerate([70, 50, 60, 14, 45, 400])
)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BODY = (
    f"<p>{ONE}<h2>Part two</h2><p>{TWO}</p><ul><li>first<li>second</ul>"
    f"<blockquote><p>So.</p></blockquote><table><tr><td>1<td>2</table><p>{THREE}</p>"
)
BLOCKS = ["Title", ONE, "Part two", TWO, "first", "second", "So.", "1", "2", THREE]

PAGE_LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1><p>{ASIDE}</p></header><nav>{MENU}</nav>
        <main><article><header><h1>Title</h1></header><div class="ad">{ASIDE}</div>{BODY}
        <script>document.write("<p>{ASIDE}</p>")</script><footer>{ASIDE}</footer></article>
        <section id="comments"><article><p>{LONG_COMMENT}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><form><p>{ASIDE}</p><button>Send</button></form>""",
    "named_regions": f"""<div class="page has-sidebar"><div id="cookieNotice"><p>{ASIDE}</p></div>
        <div class="post"><h1>Title</h1><div class="post-body">{BODY}{MENU.replace("ul", "ol")}
        <p style="display: none">{ASIDE}</p></div></div>
        <div class="sidebar"><p>{ASIDE}</div></div>""",
    "meaningless_names": f"""<div class="qa">{MENU}</div><div class="qb">{ASIDE}</div>
        <div class="qc"><div class="qd"><h1>Title</h1>{BODY}</div><div class="qe"><p>{ASIDE}</div>
        </div><div class="qf">{f'<div class="qg"><p>{ASIDE}</p></div>' * 4}</div>""",
    "numbered_names": f"""<div class="c1"><p>{ASIDE}</p></div><div class="c2"><h1>Title</h1>
        <div class="c3">{BODY}</div></div><div class="c4"><h3>Replies</h3>
        {f'<div class="c5"><b>Someone</b><p>{COMMENT}</p></div>' * 9}</div>""",
    "no_names": f"""<div><p>{ASIDE}</p></div><div><h1>Title</h1>{BODY}</div>
        <div><h3>More</h3><p>{ASIDE}</p><p>{ASIDE}</p></div><div><p>{ASIDE}</p></div>""",
    "wrapped_paragraphs": f"""<div>{MENU}</div><div><h1>Title</h1>
        {"".join(f"<div class=w><p>{block}</p></div>" for block in BLOCKS[1:-1])}
        <p>{THREE}</div><p>{ASIDE}""",
    "layout_table": f"""<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td><p>{ASIDE}
        <tr><td colspan=3>{ASIDE}</table>""",
    "all_in_a_form": f"<form><div>{MENU}</div><div id=a><h1>Title</h1>{BODY}</div></form>",
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_only_article_content(design):
    assert extract_page_text(PAGE_LAYOUTS[design]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a &amp;amp; b&#33; &lt;i&gt; caf&eacute;</p>", "a &amp; b! <i> café"),
        ("<p> one \n\t two<br>three <b>fo</b>ur </p>", "one two three four"),
        ("<div>One line.<br><br>Another.</div>", "One line.\n\nAnother."),
        (
            "<article><p><b>Never closed.<br><p>Still read.",
            "Never closed.\n\nStill read.",
        ),
        (
            '<p>See <a href="x">this</a> for more.<!-- not this --></p>',
            "See this for more.",
        ),
        ("<p>Shown<span hidden> not</span>.</p><![odd]>", "Shown."),
        ("Just text.", "Just text."),
        (f'<nav>{MENU}</nav><div class="ad">{ASIDE}</div><article></article>', ""),
    ],
)
def test_splits_blocks_and_normalizes_whitespace(html, expected):
    assert extract_page_text(html) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <td> <tr> <li> <br> <svg> </svg> <h1> <nav> <script> </> <!["
            " <!-- < > & &#x110000; <a <p/> word. hidden".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract_page_text(" ".join(fragments))
    assert text == text.strip()


def test_handles_edge_cases_and_empty_input(spark):
    long_page = "<div>" * 5000 + f"<p>{ONE}</p>" * 3000
    pages = [None, "", "<html></html>", long_page, "<p>Twice.</p>", "<p>Twice.</p>"]
    pages_df = with_conflicting_columns(
        create_small_df(spark, enumerate(pages), "page_id int, html string"), "text"
    )
    texts = [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]
    assert texts == ["", "", "", "\n\n".join([ONE] * 3000), "Twice.", "Twice."]
    assert extract_main_text(pages_df.limit(0)).collect() == []

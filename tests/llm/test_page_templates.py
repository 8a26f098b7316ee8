"""Tests for article extraction on pages rendered from known templates."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import generate_prose, table, with_clashing_columns
from tillflow.llm import queries
from tillflow.llm.html_tokens import Page
from tillflow.llm.page_slots import extract_article_text
from tillflow.llm.page_templates import extract_main_text

LAYOUTS = {
    "marked": """<header><h1>Site</h1></header><nav>{menu}</nav>
        <div class="cookie-notice">Cookies!</div><div class="page has-sidebar"><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad">{advert}</div></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside></div>
        <form><p>Your name</p></form><footer>Imprint</footer>""",
    "meaningless": """<div class="qa">{menu}</div><div class="qb"><div class="qc"><h1>{title}</h1>
        <div class="qd">{body}<p class="qe">Follow us for more stories like this one.</p></div>
        <div class="qf"><h3>Readers say</h3>{comments}</div></div><div class="qg">{advert}</div>
        </div><div class="qh">{legal}</div>""",
    "nameless": """<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}
        <p>Thanks for reading.</p></div><div><p>{legal}</p></div>""",
    "tabular": """<table><tr><td colspan=2>Welcome<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td>{legal}</table>""",
}


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def generate_page(rng, layout):
    """Return the HTML of a page with synthetic ads and comments, and its expected article text."""
    blocks = [
        generate_prose(rng, 5),
        *(generate_prose(rng, rng.randint(3, 80)) for _ in range(rng.randint(1, 6))),
    ]
    if rng.random() < 0.5:
        blocks.insert(
            rng.randint(1, len(blocks)), "A saying that half of all articles quote."
        )
    format_comment = '<div class="qx"><div class="qy">{}</div><p>{}</p></div>'.format
    markup = LAYOUTS[layout].format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        menu="<ul>"
        + "".join(f'<li><a href="/">{generate_prose(rng, 2)}</a>' for _ in range(9))
        + "</ul>",
        advert=generate_prose(rng, 15),
        comments="".join(
            format_comment(generate_prose(rng, 2), generate_prose(rng, 40))
            for _ in range(rng.randrange(8))
        ),
        legal=generate_prose(random.Random(0), 300),
    )
    return (
        f"<html><head><title>Site</title></head><body>{markup}</body></html>",
        "\n".join(blocks),
    )


def test_extracts_articles_from_every_layout(spark):
    rng = random.Random(1)
    rendered = [
        (layout, *generate_page(rng, layout)) for layout in LAYOUTS for _ in range(30)
    ]
    host, page, article = rendered[30]
    page_with_quote = page.replace(
        '<p class="qe">', '<blockquote>A quote.</blockquote><p class="qe">'
    )
    rendered += [
        (host, f"{page_with_quote}<!-- {n} -->", f"{article}\nA quote.")
        for n in range(15)
    ]
    rows = [
        (n, f"https://{host}.example/{n}", page)
        for n, (host, page, _) in enumerate(rendered)
    ]
    extracted_df = extract_main_text(with_clashing_columns(pages(spark, rows))).select(
        "page_id", "text"
    )
    assert_same_rows(
        extracted_df, [(n, article) for n, (*_, article) in enumerate(rendered)]
    )


def test_small_section_of_large_host_gets_separate_template(spark):
    rng = random.Random(2)
    rendered = [generate_page(rng, "meaningless") for _ in range(400)]
    rendered += [generate_page(rng, "nameless") for _ in range(15)]
    # Pages with a unique layout, even when duplicated, fall back to the host template.
    story = generate_prose(rng, 200)
    parts = {"title": "Title", "body": f"<p>{story}</p>"}
    page = LAYOUTS["meaningless"].format(
        menu="", advert="", comments="", legal="", **parts
    )
    for n, css_class in enumerate(["lone", "copied", "copied", "copied"]):
        rendered.append(
            (f'{page}<div class="{css_class}"></div><!-- {n} -->', f"Title\n{story}")
        )
    rows = [
        (n, f"https://large.example/{n}", page) for n, (page, _) in enumerate(rendered)
    ]
    extracted_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert_same_rows(
        extracted_df, [(n, article) for n, (_, article) in enumerate(rendered)]
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;amp; b &lt;i&gt; &#233;&#xE9;\n\t c </p><P>d<br>e",
            "a &amp; b <i> éé c\nd\ne",
        ),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- <p>no --><p>y<b>e</b>s',
            "yes",
        ),
        ('<p title="a > b">1 < 2 <a href=x>and</a> 3 > 2</div></p>', "1 < 2 and 3 > 2"),
        (
            '<p>in<span class="ad">advert</span><button>Buy</button> text<p hidden>no',
            "in text",
        ),
        (
            "<article><h2>h</h2><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "h\na\nb\nc\nd",
        ),
        (
            "<form><h1>Title</h1><p>All is in a form.</p></form>",
            "Title\nAll is in a form.",
        ),
        ("plain <i>text", "plain text"),
        ("<nav>only a menu</nav><script>unclosed", ""),
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_article_text(Page(markup), {}) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('< > </ p div li td a h1 header article = " & # x <!--'.split())
    )
)
def test_malformed_html_yields_trimmed_lines(parts):
    text = extract_article_text(Page("".join(parts)), {})
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_long_pages_and_duplicate_only_hosts(spark):
    lines = [f"line {number}" for number in range(30_000)]
    cases = [
        (1, None, "<p>no address", "no address"),
        (2, "https://a.example/", None, ""),
        (None, "not an address", "", ""),
        (4, "https://a.example/long", "<p>".join(["", *lines]), "\n".join(lines)),
        (
            5,
            "https://a.example/deep",
            "<div>" * 5000 + "deep &#" + "9" * 5000,
            "deep �",
        ),
        *[(6, "https://b.example/", "<p>same", "same")] * 4,
        *[
            (7, "https://c.example/", f"<!-- {n} --><p>copied", "copied")
            for n in range(4)
        ],
    ]
    story = "One long story that all pages of this host tell."
    cases += [
        (8, "//d.example/", f"<p>{story}<p>v{n}", f"{story}\nv{n}") for n in range(4)
    ]
    extracted_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(
        extracted_df.select("page_id", "text"), [(case[0], case[3]) for case in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(extract_main_text(pages(spark, []))) == []


def test_query_extracts_article_elements_from_sample_data(spark, sample_data):
    data_dir, expected = sample_data / "sf0.1", []
    for page in pq.read_table(data_dir / "pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_articles(spark, str(data_dir)), expected)

"""Test article extraction on synthetic sites with known templates."""

from __future__ import annotations

import html
import re

import pytest

from paysieve.llm.page_templates import deduce_templates, extract_articles
from paysieve.llm.page_tokens import PageParser
from paysieve.llm.queries import page_articles
from paysieve.session import create_local_dataframe
from paysieve.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import collect_by_id, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Only the first layout uses semantic tags and descriptive class names.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-notice">Cookies!</div><main>
        <article><header><h1>{title}</h1></header>{paragraphs}<div class="ad">{advert}</div></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside><form>Name</form><footer>x</footer>""",
    "classes": """<div class="k1">{menu}</div><div class="k2"><div class="k3"><h1>{title}</h1>{paragraphs}
        <div class="k4">Please support our work by becoming a member.</div></div><div class="k5">{advert}</div>
        <div class="k6">{comments}</div></div><div class="k7">{legal}</div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1><div>{paragraphs}</div><div>{comments}</div></div>
        <div><p>{advert}</p><p>{legal}</p></div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{advert}<td><h1>{title}</h1>{paragraphs}
        <tr><td>{legal}</table>""",
}


def build_page(layout: str, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text.

    Every fifth article is shorter than the advert, and odd-numbered articles share a line.
    """
    blocks = (
        [generate_text(page_number * 10 + n, 60) for n in range(1 + page_number % 3)]
        if page_number % 5
        else [f"Brief {page_number}."]
    )
    blocks += ["A line that many articles share."] * (page_number % 2)
    body = LAYOUTS[layout].format(
        menu="".join(
            f'<li><a href="/{n}">{generate_text(page_number + n, 1)}</a>'
            for n in range(3 + page_number % 2)
        ),
        title=f"Title {page_number}",
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        advert=generate_text(500 + page_number, 20),
        comments="".join(
            f"<div><b>r{n}</b><p>{generate_text(900 + page_number + n, 25)}</p></div>"
            for n in range(page_number % 4)
        ),
        legal=generate_text(7, 300),
    )
    return f"<html><head><title>t</title></head><body>{body}</body></html>", "\n".join(
        [f"Title {page_number}", *blocks]
    )


def extract_article_texts(spark, pages: list[tuple]) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        text
        for _, text in collect_sorted_rows(
            extract_articles(create_local_dataframe(spark, rows, PAGES_SCHEMA)),
            "page_id",
            "text",
        )
    ]


def extract_text_blocks(page: str) -> list[str]:
    return [node.text for node in PageParser().read(page) if node.text]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    rows = collect_by_id(page_articles(spark, medium_dir))
    for page_id, url, page in read_table(spark, medium_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        expected_text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in re.split("<.*?>", article_html)
                ),
            )
        )
        assert tuple(rows.pop(page_id)) == (
            page_id,
            url,
            expected_text,
            len(expected_text),
        )
    assert not rows


@pytest.mark.parametrize("broadcast_tokens", [0, 1_000_000])
def test_templates_are_inferred_per_host(
    spark, as_if_large, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(
        "paysieve.llm.page_templates._BROADCAST_TOKENS", broadcast_tokens
    )
    cases = [
        (f"https://{layout}.example.org/{n}", *build_page(layout, n))
        for layout in LAYOUTS
        for n in range(20)
    ]
    cases += [
        (
            f"https://mixed.example.org/{n}",
            *build_page(["classes", "table"][n // 20], n),
        )
        for n in range(40)
    ]
    assert extract_article_texts(spark, [case[:2] for case in cases]) == [
        article for _, _, article in cases
    ]


def test_equivalence_classes_require_equal_occurrence_vectors_and_consistent_order_and_nesting(
    spark,
):
    def build_review_page(n: int) -> str:
        headings = ["<h2>Left</h2>", "<h3>Right</h3>"][:: 1 if n % 2 else -1]
        reviews = "".join(
            f'<div class="r"><h4>Rating</h4><p>{n} {k}</p></div>'
            for k in range(1 + n % 3)
        )
        return (
            f"<body><h1>Books</h1>{''.join(headings)}{reviews}{'Sale' * (n % 2)}</body>"
        )

    pages_df = create_local_dataframe(
        spark,
        [(n, "http://books.example.org", build_review_page(n)) for n in range(12)],
        PAGES_SCHEMA,
    )
    rows_by_token = {row.token: row for row in deduce_templates(pages_df).collect()}
    actual = {
        node.tag or node.text: rows_by_token.get(node.token)
        for node in PageParser().read(build_review_page(1))
    }
    assert (
        actual["body"]["class"]
        == actual["h1"]["class"]
        == actual["Books"]["class"]
        == actual["div"].parent_class
    )
    assert (
        actual["div"]["class"]
        == actual["Rating"]["class"]
        == actual["p"]["class"]
        != actual["body"]["class"]
    )
    assert actual["body"].parent_class is None
    assert (actual["h2"], actual["h3"], actual["Sale"], actual["1 0"]) == (None,) * 4


def test_handles_pages_without_templates_and_duplicate_pages(spark):
    page, article = build_page("semantic", 2)
    long_text = generate_text(1, 250_000)
    cases = [
        ((None, page), article),
        (("http://lone.example.org", page), article),
        (("?", "just text"), "just text"),
    ]
    for page_html, text in [(page, article)] * 6 + [
        build_page("table", n) for n in range(1, 5)
    ]:
        cases.append((("http://copies.example.org", page_html), text))
    cases += [
        (("http://near.example.org", page.replace("Cookies!", str(n))), article)
        for n in range(6)
    ]
    cases += [
        (("http://a.example.org", empty_page), "")
        for empty_page in (None, "", "<nav>menu</nav><script>x</script>")
    ]
    cases += [(("http://b.example.org", f"<p>{long_text}"), long_text)]
    assert extract_article_texts(spark, [input_row for input_row, _ in cases]) == [
        text for _, text in cases
    ]


def test_handles_wrappers_sections_and_punctuation_only_blocks(spark):
    cases = {
        '<form><div class="sidebar-right"><h1>Title</h1><p>Text</p><div id="userComments">No</div>': "Title\nText",
        '<div class="p">One, at length</div><h2>Next</h2><div class="x">No</div><div class="p">Two</div>': (
            "One, at length\nNext\nTwo"
        ),
        "<section><p>One<p>Two</section><section><p>Three</section>": "One\nTwo\nThree",
        "<div>Text<br>* * *<br><a>Back</a> | <a>On</a><p><a>A linked line</a></div>": "Text\n* * *\nA linked line",
    }
    assert extract_article_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "layout",
    [
        """<main><div class=lead><p>{}</p></div><div class=ad>{other}</div><div class=body><p>{}<p>{}</div>
        <div class=more><h3><a>{other}</a></h3></div><section><div class=end>{}</div></section></main><p>{other}""",
        "<main><div class=lead><p>{}</div><article><p>{}<p>{}<p>{}</article><aside>{other}</aside></main>",
        "<div><p>{}<p>{}</div><div><p>{}<p>{}</div><div class=x><p>{other}<p>{other}</div>",
    ],
    ids=["main", "lead_beside_article", "unnamed_siblings"],
)
def test_extracts_full_article_split_across_containers(spark, layout):
    articles = [
        [generate_text(n * 10 + part, 20 + 10 * part) for part in range(4)]
        for n in range(9)
    ]
    pages = [
        layout.format(*parts, other=generate_text(500 + n, 5))
        for n, parts in enumerate(articles)
    ]
    same_host_pages = [
        ("http://split.example.org", page.replace("</div>", "<p>Support us.</div>"))
        for page in pages[1:]
    ]
    assert extract_article_texts(spark, [(None, pages[0]), *same_host_pages]) == [
        "\n".join(parts) for parts in articles
    ]


def test_parser_handles_markup_like_a_browser():
    page = """<!DOCTYPE html><!-- <p>no --><SCRIPT>a="</p><p>no"</SCRIPT><P title="a>b">one <b>t</b>wo&nbsp;
        &amp;lt; 1 < 2<span hidden>no</span><p>caf&eacute; &#x1F642;<br>next</div></p><ul><li>a<li>b</ul>end<!-- open"""
    assert extract_text_blocks(page) == [
        "one two &lt; 1 < 2",
        "café 🙂",
        "next",
        "a",
        "b",
        "end",
    ]


@pytest.mark.parametrize(
    "filler",
    ["<div>", "</div>", "<", "<a ", '<a b="', "<!--", "<script>", "&", "&#1", "1"],
)
def test_parser_does_not_hang_on_malformed_html(filler):
    assert extract_text_blocks(f"<p>first</p>&#{filler * 50_000}")[0] == "first"

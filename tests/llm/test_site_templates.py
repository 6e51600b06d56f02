"""Tests for article extraction from web pages. All sites and pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.rows import values
from txlake.llm import queries
from txlake.llm.article import Article
from txlake.llm.html_tree import Page
from txlake.llm.site_templates import extract_main_text
from txlake.llm.tables import SCHEMAS

HTML_FRAGMENTS = '<p> </p> <div> </div> <a> </a> <nav> <article> </article> <li> <br> <h1> x & < "'.split()


def extract_article_text(source: str) -> str:
    return Article(Page(source)).text()


def extract_page_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMAS["pages"]
    )
    return [
        text
        for _, text in values(
            extract_main_text(with_conflicting_columns(pages_df)), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("plain &amp;lt; text &#233;&#x1F642;", "plain &lt; text é🙂"),
        (
            "<P>one\n  <B>t</b>wo<p>three<br>four<br> <br>five<ul><li>a<li>b</ul>",
            "one two\nthree four\nfive\na\nb",
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2</p><p>cut <a hr',
            "1 < 2\ncut",
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p>Body<footer>Tags</footer>",
            "Title\nBody",
        ),
        (
            "<main><p>Body<form><label>Mail</label><p>Join us</form><aside>More</aside></main><p>Outside",
            "Body",
        ),
        (
            '<div class="has-sidebar"><p>Body</p><div id="userComments"><article>A long, long rant</article></div>',
            "Body",
        ),
        (
            '<p>Body<span class="ad">Buy</span><p hidden>x<p style="display: none">y<div role=dialog>Cookies',
            "Body",
        ),
        (
            "<form><div><h1>Title</h1><p>A page that is one big form</div></form>",
            "Title\nA page that is one big form",
        ),
        (
            "<div><a>Home</a> <a>News</a></div><div><p>The story.<p>It <a>goes</a> on.</div><div>Hi</div>",
            "The story.\nIt goes on.",
        ),
        (
            "<section><p>A much longer first part.<p>More.</section><section><p>End.</section>",
            "A much longer first part.\nMore.\nEnd.",
        ),
        (
            "<div>Site</div><div><h1>Title</h1><p>A short story.</div><div>"
            + "<div><p>Kim<p>I disagree!</div>" * 9,
            "Title\nA short story.",
        ),
        (
            "<table><tr><td>Site<tr><td>Side<td><h1>Title</h1><p>The story.<tr><td>Foot</table>",
            "Title\nThe story.",
        ),
        (
            "<main><div><h1>Title</h1></div><div><p>The story.<p>More.</div></main>",
            "Title\nThe story.\nMore.",
        ),
        ("<nav>Only a menu</nav>", ""),
        (
            '<pre><code>x = 1 <span class="code-comment"># start here</span></code></pre>',
            "x = 1 # start here",
        ),
        (
            '<h2 id="related-work">Related work</h2><p>Body<h2 id="comments">Comments</h2>',
            "Related work\nBody",
        ),
        (
            '<h2><span id="Social_life">Social life</span></h2><p>They meet.',
            "Social life\nThey meet.",
        ),
        (
            '<p>See the <a class="related-link">report</a> too. <a class="share">Share</a>',
            "See the report too.",
        ),
        (
            "<p>One<button><p>Share</button><p>Two<object><p>No plug-in</object><p>Three",
            "One\nTwo\nThree",
        ),
        (
            "<p>One</p><button><p>Share</button><p>Two</p><video><p>No player</video><p>Three",
            "One\nTwo\nThree",
        ),
        ("<p>One<label>Never closed<p>Two", "One\nTwo"),
        (
            '<h1>Site</h1><article class="post comments-open"><p>The story.</article>',
            "The story.",
        ),
        ("<p>One<!--> two<!---> three<!-- no --!> four", "One two three four"),
        (
            '<p><a hidden href="#">Skip</a>Shown</p><noframes>No frames</noframes><noembed>None</noembed>',
            "Shown",
        ),
    ],
)
def test_extracts_article_from_markup_alone(source, expected):
    assert extract_article_text(source) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_article_text(" ".join(fragments)).splitlines()
    )


def test_parses_pathological_pages_in_linear_time():
    assert extract_article_text("<div>" * 50_000 + "deep" + "</b>" * 50_000) == "deep"
    assert extract_article_text("<p>a" + '<a b="' * 50_000) == "a"
    assert extract_article_text("&#" + "9" * 5000 + ";") == "�"


@pytest.mark.parametrize("large", [False, True])
def test_removes_unmarked_boilerplate_and_keeps_shared_or_duplicated_content(
    spark, request, large
):
    if large:
        request.getfixturevalue("nothing_fits_in_memory")
    rng = random.Random(10)
    header, footer, shared_text, *stories = (
        " ".join(prose(rng, 60).split()) for _ in range(33)
    )
    articles = [
        [story, shared_text] if i < 8 else [story] for i, story in enumerate(stories)
    ]
    articles += [articles[-1]] * 200

    def render_page(paragraphs: list[str]) -> str:
        body = "".join(f"<p>{paragraph}</p>" for paragraph in [*paragraphs, footer])
        return f'<div id="x{rng.random()}"><p>{header}<p>{header}<p>{header}</div><div>{body}</div>'

    urls = [
        "https://news.example/a",
        "http://WWW.News.Example:80?b",
        "//someone@news.example",
    ]
    pages = [(rng.choice(urls), render_page(paragraphs)) for paragraphs in articles]
    other_site_page = ("https://other.example/", f"<p>{footer}")
    assert extract_page_texts(spark, [*pages, other_site_page]) == [
        *("\n".join(paragraphs) for paragraphs in articles),
        footer,
    ]


def test_handles_edge_case_pages(spark):
    long_text = " ".join(EDGE_CASE_TEXTS[-1].split())
    pages = [
        (None, None),
        ("", ""),
        *[(None, f"<p>same<p>{n}") for n in range(4)],
        ("no url", f"<p>{long_text}"),
    ]
    assert extract_page_texts(spark, pages) == [
        "",
        "",
        *(f"same\n{n}" for n in range(4)),
        long_text,
    ]
    assert extract_page_texts(spark, []) == []
    duplicates_df = spark.createDataFrame(
        [(None, "https://a.example", "<p>🙂")] * 2, SCHEMAS["pages"]
    )
    assert (
        values(extract_main_text(duplicates_df), "page_id", "n_chars")
        == [(None, 1)] * 2
    )


def test_page_main_texts_returns_article_element_text(spark, large_snapshot):
    def extract_expected_text(source: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = (
        pq.read_table(f"{large_snapshot}/pages.parquet").sort_by("page_id").to_pylist()
    )
    expected = [
        (page["page_id"], page["url"], extract_expected_text(page["html"]))
        for page in pages
    ]
    assert (
        values(queries.page_main_texts(spark, large_snapshot), "page_id", "url", "text")
        == expected
    )

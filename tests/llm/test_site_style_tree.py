"""Test HTML parsing and the separation of site boilerplate from article content."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.page_tree import Page
from starwright.llm.site_style_tree import (
    extract_main_text,
    extract_page_outlines,
    build_style_tree,
)
from tests.llm.corpus import (
    row_multiset,
    pages,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d<p>\n e&nbsp;&amp;lt;&#x41;&#00000000066;",
            ["a bc d", "e &lt;AB"],
        ),
        (
            '<title>t</title><script>x="</p>"</script >a<!-- <p>b --><style>c</style>',
            ["a"],
        ),
        ("<div title='a > b'>1 < 2<hr>3</div>4</p>5", ["1 < 2", "3", "4", "5"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul><td>e<td>f", [*"abcdef"]),
        (
            "<p>a<button><div>x</button><svg/>b<span hidden><span>y</span>z</span>c",
            ["abc"],
        ),
        (
            '<p>a <span class="ad">x</span><a class="sponsored">b</a> <i class=comment>c',
            ["a b c"],
        ),
        ("<b><p>a</b>b</p>c<!-- never closed <p>d", ["ab", "c"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in Page("site", markup).blocks] == blocks


FRAGMENTS = "< > / = \" ' <!-- --> & &# <p </p> <div> </div> <a> <li> <script> <svg> <td> x".split()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([*FRAGMENTS, " "]), max_size=30).map("".join))
def test_parses_arbitrary_markup_into_valid_tree(markup):
    page = Page("site", markup)
    assert all(node.parent < index for index, node in enumerate(page.nodes))


def generate_article(seed: int) -> list[str]:
    return [generate_text(seed * 10 + i, 40) for i in range(2 + seed % 3)]


def render_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def render_non_semantic_template(seed: int) -> str:
    """Render a page with no semantic tags or classes; its notice is longer than any article."""
    notice = f'<div class="c1">{render_paragraphs([generate_text(1, 300)])}</div>' * (
        seed % 4 > 0
    )
    return f"""{notice}<div><a href="/">{generate_text(seed + 500, 8)}</a></div>
        <div><div class="c2">{render_paragraphs(generate_article(seed))}<div class="c3">Tell a friend</div></div>
             <div class="c4">{generate_text(seed + 900, 6)}</div></div><div>All rights reserved</div>"""


def render_semantic_template(blocks: list[str]) -> str:
    return f"""<body class="has-sidebar"><form><header><h1>Site</h1></header><nav>Home</nav>
        <div class="cookieNotice">Cookies</div><main><article><header><h1>{blocks[0]}</h1></header>
        {render_paragraphs(blocks[1:])}<div class="ad-slot">Buy</div><form>Mail</form></article>
        <section id="comments"><article>{render_paragraphs(generate_article(77) * 5)}</article></section></main>
        <aside>More</aside><footer>End</footer></form>"""


def test_extracts_full_articles_without_boilerplate(spark):
    long_article = [generate_text(seed, 30) for seed in range(3000)]
    cases = [
        (f"http://a.example/{n}", render_non_semantic_template(n), generate_article(n))
        for n in range(1, 40)
    ]
    cases += [cases[0]] * 40
    cases += [
        (
            "http://lone.example/",
            render_semantic_template(generate_article(1)),
            generate_article(1),
        ),
        *[
            (
                "http://same.example/",
                render_semantic_template(generate_article(2)),
                generate_article(2),
            )
        ]
        * 3,
        ("http://long.example/", render_semantic_template(long_article), long_article),
        (None, render_semantic_template(generate_article(3)), generate_article(3)),
        ("http://paper.example/", '<h2 id="related-work">a</h2><p>b', ["a", "b"]),
        ("no host", "just text", ["just text"]),
        (
            "http://tie.example/",
            "<div><p>one</p></div><div><p>two</p></div>",
            ["one", "two"],
        ),
        ("http://deep.example/", "<div>" * 3000 + "down", ["down"]),
        (
            "http://bare.example/",
            '<nav>a</nav><div class="ad">b</div><article></article>',
            [],
        ),
        ("http://a.example/", None, []),
        ("http://a.example/", "", []),
    ]
    pages_df = pages(spark, [(None, url, markup) for url, markup, _ in cases])
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "layout", "keep")
    )
    expected = Counter((url, "\n\n".join(blocks), "mine") for url, _, blocks in cases)
    assert row_multiset(extracted_df, "url", "text", "layout") == expected


# Boilerplate adjacent to or inside the article body. `other` varies from page to page.
CLOSE_TEMPLATES = {
    "flat": '<p><a href="/">Home</a> | About</p>{text}<p>All rights reserved</p>',
    "notice": "<article>{text}<p>Get more stories like this one by mail</p></article>",
    "teasers": '<article>{text}<ul><li><a href="/1">{teaser}</a><li><a>Next</a></ul></article>',
    "advert": '<article>{text}<ins class="adsbygoogle">{other}</ins></article>',
    "inside": "<article><section>{text}</section><section><h3>2 Comments</h3>{other}</section>",
    "beside": "<main><div>{text}</div><div><h2>Kommentare (2)</h2>{other}{other}</div></main>",
}


def test_removes_boilerplate_adjacent_to_article(spark):
    rows, expected = [], Counter()
    for site, template in CLOSE_TEMPLATES.items():
        for seed in range(10):
            article_html = render_paragraphs(generate_article(seed))
            other_html = render_paragraphs(generate_article(seed + 50))
            markup = template.format(
                text=article_html, other=other_html, teaser=generate_text(seed + 900, 6)
            )
            rows.append((seed, f"http://{site}.example/", markup))
            expected[
                f"http://{site}.example/", "\n\n".join(generate_article(seed))
            ] += 1
    assert (
        row_multiset(extract_main_text(pages(spark, rows)), "url", "text") == expected
    )


def test_preserves_content_shared_across_articles(spark):
    cases = [
        ("quoted", generate_article(n) + [generate_text(999, 20)] * (n % 4 > 0))
        for n in range(20)
    ]
    cases += [("reprinted", [*generate_article(1), f"Edition {n}"]) for n in range(20)]
    cases += [
        ("small", [*generate_article(n), "Translated by the author"]) for n in range(3)
    ]
    rows = [
        (1, f"http://{site}/", f"<article>{render_paragraphs(blocks)}")
        for site, blocks in cases
    ]
    expected = Counter(
        (f"http://{site}/", "\n\n".join(blocks)) for site, blocks in cases
    )
    assert (
        row_multiset(extract_main_text(pages(spark, rows)), "url", "text") == expected
    )


def test_importance_scores_match_entropy(spark):
    markups = [
        f"<h2>fixed</h2><p>own {n}</p>" + "<hr><ul></ul>" * (n % 2) for n in range(4)
    ]
    tree_df = build_style_tree(
        extract_page_outlines(
            pages(spark, [(1, "http://a/", markup) for markup in markups])
        )
    )
    root_key, heading_key, paragraph_key = (
        node.key for node in Page("a", markups[0]).nodes
    )
    nodes = {node.key: node for node in tree_df.collect()}
    assert (
        nodes[root_key].pages,
        nodes[root_key].styles,
        nodes[root_key].style_importance,
    ) == (4, 2, 0.5)
    assert nodes[heading_key].content_importance == pytest.approx(
        1 - math.log(4, 6), abs=1e-6
    )
    assert nodes[paragraph_key].content_importance == 1


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []

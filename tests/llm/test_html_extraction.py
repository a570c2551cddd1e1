from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm.dom import Node, parse_page
from coachyard.llm.html_extraction import extract_main_text, induce_templates
from coachyard.llm.tree_matching import align_blocks, match_trees, prune_tree
from tests.llm.support import make_corpus, make_numbered_text
from tests.support import sort_nulls_first, rows, collect_sorted_rows

COLUMNS = "page_id bigint, url string, html string"


def make_article(number: int) -> list[str]:
    return [
        f"Headline {number}",
        *(
            make_numbered_text(f"story{number}part{part}word", 9)
            for part in range(1 + number % 4)
        ),
    ]


def unmarked_page(number: int) -> str:
    """Build a page with no semantic markup to identify boilerplate, and with static text inside the article."""
    headline, *paragraphs = make_article(number)
    return (
        f"<html><body><div>Welcome to the Gazette</div>{'<div>Storm warning</div>' * (number % 4 > 0)}"
        f"<div><h2>{headline}</h2><p>By our own reporters</p>{''.join(f'<p>{text}' for text in paragraphs)}"
        f"<p>Tell a friend about us</p></div><div><a href='/{number + 1}'>Story {number + 1}</a></div>"
        f"<div>{make_numbered_text('smallprint', 80)}</div></body></html>"
    )


def make_marked_page(number: int, paragraphs: list[str]) -> str:
    """Build a page with semantic markup and boilerplate text that varies from page to page."""
    return (
        f'<!DOCTYPE html><head><title>Tab {number}</title><style>p{{}}</style><script>a="</p>{number}"</script></head>'
        f"<body><header><h1>Site {number}</h1></header><nav><ul><li>Menu {number}</ul></nav><!-- <p>note</p> -->"
        f'<div class="wrap sidebar-left"><div class="ad">Buy {number}</div><article>'
        f"{''.join(f'<p><b>{text}<br>' for text in paragraphs)}<div id='userComments'>First {number}</div></article>"
        f"<aside>Also {number}</aside></div><form>Search {number}</form><footer>&copy; {number}</footer>"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;&#x41;&lt;p&gt; &amp;amp;<p>d<br>e",
            ["a bc &A<p> &amp;", "d", "e"],
        ),
        (
            "1 < 2 and 3 > 2<div title='a>b' data-x=\"<p>\">x</DIV>y",
            ["1 < 2 and 3 > 2", "x", "y"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></p></div>d", ["a", "b", "c", "d"]),
        ("a<script>never closed <p>b", ["a"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (
            "<p>a <svg><text>icon</text></svg><span class=ad><span>buy</span> now</span>b<svg/> c",
            ["a b c"],
        ),
        (
            "<p>a<span hidden>never closed<p>b &#" + "9" * 5000 + ";",
            ["a", "b \N{REPLACEMENT CHARACTER}"],
        ),
        (None, []),
    ],
    ids=range(8),
)
def test_parses_text_blocks(markup, blocks):
    assert [block.label for block in parse_page(markup).blocks()] == blocks


@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <li> <h1> <article> < > " = a b'.split())
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_markup_parses_and_fully_aligns_with_itself(fragments):
    left = parse_page("".join(fragments))
    right = parse_page("".join(fragments))
    assert len(align_blocks(left, right)) == len(list(left.blocks()))


def test_alignment_preserves_order_and_ancestry():
    left = parse_page("<div><p>a<p>b<p>c</div><ul><li>d</ul>")
    right = parse_page("<div><p>c<p>a<p>x<p>b</div><ol><li>d</ol>")
    assert sorted(block.label for block, _ in align_blocks(left, right)) == ["a", "b"]
    assert len(match_trees(left, right)) == 6


def matching_size_by_full_table(left: Node, right: Node) -> int:
    shared_labels = {block.label for block in left.blocks()} & {
        block.label for block in right.blocks()
    }
    if (left.tag, left.label) != (right.tag, right.label) or not shared_labels:
        return 0
    prev_row = [0] * (len(right.children) + 1)
    for left_child in left.children:
        row = [0]
        for j, right_child in enumerate(right.children):
            row.append(
                max(
                    row[-1],
                    prev_row[j + 1],
                    prev_row[j] + matching_size_by_full_table(left_child, right_child),
                )
            )
        prev_row = row
    return 1 + prev_row[-1]


@given(
    *[
        st.lists(
            st.sampled_from("<div> </div> <p>x <p>y <p>z x<br> y<br>".split()),
            min_size=8,
            max_size=40,
        )
    ]
    * 2
)
@settings(deadline=None, database=None, max_examples=300)
def test_alignment_size_matches_full_dp_table(left_fragments, right_fragments):
    left, right = (
        prune_tree(parse_page("".join([*fragments, "<p>x"])), bool)
        for fragments in (left_fragments, right_fragments)
    )
    assert len(match_trees(left, right)) == matching_size_by_full_table(left, right)


def test_long_shifted_lists_fully_align():
    menu = "<p>" + make_numbered_text("link", 500, "<p>")
    left = parse_page("<p>gap" * 300 + menu)
    right = parse_page(menu + "<p>gap" * 300)
    assert {block.label for block, _ in align_blocks(left, right)} == set(
        make_numbered_text("link", 500).split()
    )


def test_end_tags_beyond_max_depth_do_not_close_outer_elements():
    tree = parse_page(
        f"<div class=comments>{'<div>' * 300}deep{'</div>' * 300}last comment</div>story"
    )
    blocks = [[block.label for block in child.blocks()] for child in tree.children]
    assert blocks == [["deep", "last comment"], ["story"]]


def test_induced_template_applies_to_new_pages_from_same_host(spark):
    pages = [
        (i, f"https://Gazette.example:80/{i}", unmarked_page(i)) for i in range(12)
    ]
    pages = make_corpus(spark, pages, COLUMNS)
    templates_df = induce_templates(pages)
    assert rows(templates_df, "host") == [("gazette.example",)]
    new_pages = [
        (13, "http://gazette.example", unmarked_page(13)),
        (14, "http://other.example", unmarked_page(14)),
    ]
    new_pages = make_corpus(spark, new_pages, COLUMNS)
    *known_host_rows, (_, unknown_host_text) = collect_sorted_rows(
        extract_main_text(pages.union(new_pages), templates_df), "page_id", "text"
    )
    assert known_host_rows == [
        (i, "\n".join(make_article(i))) for i in (*range(12), 13)
    ]
    assert "smallprint" in unknown_host_text


def make_wrapped_page(number: int, layout: str, note: str = "") -> str:
    """Build a page without semantic markup. Layouts differ only inside their shared wrapper elements."""
    headline, *paragraphs = make_article(number)
    return (
        f"<div class=page><div class=inner><div class={layout}><h2>{headline}</h2>"
        f"{''.join(f'<p>{text}' for text in paragraphs)}<p>{note or make_numbered_text(layout, 30)}</div></div></div>"
    )


def test_induces_one_template_per_host_layout(spark):
    html_docs = [unmarked_page(i) for i in range(11)]
    html_docs += [unmarked_page(11) + "<section></section>"]
    html_docs += [
        make_wrapped_page(i, "blog" if i < 15 else "shop") for i in range(12, 18)
    ]
    pages = [
        (i, f"http://gazette.example/{i}", markup) for i, markup in enumerate(html_docs)
    ]
    templates_df = induce_templates(make_corpus(spark, pages[:-1], COLUMNS))
    actual = collect_sorted_rows(
        extract_main_text(make_corpus(spark, pages, COLUMNS), templates_df),
        "page_id",
        "text",
    )
    assert actual == [(i, "\n".join(make_article(i))) for i in range(18)]


def test_preserves_article_when_only_its_revisions_share_a_layout(spark):
    notes = ["Updated at noon", "Updated at night"]
    html_docs = [
        *(make_wrapped_page(23, "feature", note) for note in notes),
        *map(unmarked_page, range(12)),
    ]
    pages = [
        (i, "http://gazette.example/", markup) for i, markup in enumerate(html_docs)
    ]
    actual = collect_sorted_rows(
        extract_main_text(make_corpus(spark, pages, COLUMNS)), "page_id", "text"
    )
    assert actual[:2] == [
        (i, "\n".join([*make_article(23), note])) for i, note in enumerate(notes)
    ]


def test_removes_varying_boilerplate_and_preserves_duplicate_articles(spark):
    long_article = [f"paragraph {i}" for i in range(20_000)]
    articles = [
        ("http://a.example/", [*make_article(i), *["A common line"] * (i % 3 > 0)])
        for i in range(9)
    ]
    articles += [("http://copies.example/", make_article(3))] * 7 + [
        ("http://copies.example/", make_article(2))
    ]
    articles += [
        ("http://long.example/", long_article),
        ("http://long.example/", long_article[::-1]),
    ]
    articles += [(None, make_article(1)), ("no url", [])]
    pages = [
        (i, url, make_marked_page(i, paragraphs))
        for i, (url, paragraphs) in enumerate(articles)
    ]
    edge_cases = [
        (None, None, None),
        (50, "http://a.example/", ""),
        (51, "http://a.example/", "bare text"),
        pages[0],
    ]
    expected = [
        (i, "\n".join(paragraphs)) for i, (_, paragraphs) in enumerate(articles)
    ]
    expected += [(None, ""), (50, ""), (51, "bare text"), expected[0]]
    actual = collect_sorted_rows(
        extract_main_text(make_corpus(spark, pages + edge_cases, COLUMNS)),
        "page_id",
        "text",
        "host",
        "template",
    )
    assert actual == sort_nulls_first((*row, "host", "template") for row in expected)


def test_empty_input(spark):
    assert extract_main_text(make_corpus(spark, [], COLUMNS)).isEmpty()

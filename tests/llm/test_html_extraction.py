import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendwatch.llm.alignment import longest_common_subsequence
from lendwatch.llm.html_extraction import extract_main_text
from lendwatch.llm.html_lines import LineRole, read_page
from lendwatch.llm.queries import page_main_text
from lendwatch.sources.scratch import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    sorted_rows,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def collect_extracted_text(spark, rows) -> list:
    pages = with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )
    return extract_main_text(pages.repartition(3)).select("page_id", "text").collect()


def make_article(article_id: int) -> list[str]:
    return [
        f"Story {article_id}",
        generate_text(article_id),
        generate_text(-article_id - 5000, 20),
    ]


def make_non_semantic_page(section: str, lines: list[str]) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from article content."""
    heading, first, *rest = lines
    blocks = [
        f"Welcome to {section}",
        "Sign in or register",
        heading,
        first,
        "Follow us",
        *rest,
        f"© {section} desk",
    ]
    return f"<title>{heading}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1)]
    for left_item in left:
        prev_row, row = lengths[-1], [0]
        for column, right_item in enumerate(right):
            row.append(
                prev_row[column] + 1
                if left_item == right_item
                else max(prev_row[column + 1], row[-1])
            )
        lengths.append(row)
    pairs = longest_common_subsequence(left, right)
    assert len(pairs) == lengths[-1][-1] and all(
        left[row] == right[column] for row, column in pairs
    )
    assert all(list(indices) == sorted(set(indices)) for indices in zip(*pairs))


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </div> <a href=x> <![x[ <!-- <script> <br> &#0; & < > x".split()
        )
    )
)
def test_parses_malformed_markup(fragments):
    page = read_page("".join(fragments))
    assert len(page.lines) == len(page.roles) and all(
        line == " ".join(line.split()) != "" for line in page.lines
    )


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a &amp;\n <b>b</b>c&#233;&nbsp;<br>d<br> <br>e", ["a & bcé d", "e"]),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- x --><p hidden>y<p>z',
            ["z"],
        ),
        (
            '<p class="ad">buy<p>kept<form><label>name</label></form><ul><li><a href="/">home</a></ul>',
            ["kept"],
        ),
        (
            '<div id="cookieNotice">ok?</div><div class="has-sidebar"><aside>s</aside><p>kept</p></div>',
            ["kept"],
        ),
        (
            '<p>teaser<article><header><h1>T</h1>by</header><p>x<div id="comments"><p>hi</div></article>',
            ["T", "x"],
        ),
        (
            "<form><nav>menu</nav><main><p>kept <button>share</button></p></main></form>",
            ["kept"],
        ),
        (
            '<div class="sidebar-left"><nav>menu</nav><h1>T</h1><p>the story</div>',
            ["T", "the story"],
        ),
        ('<div class="header"><h1>Site</h1></div><p>the story', ["the story"]),
    ],
)
def test_removes_boilerplate_identified_by_markup(markup, lines):
    page = read_page(markup)
    assert [
        line for line, role in zip(page.lines, page.roles) if role != LineRole.FURNITURE
    ] == lines


def test_job_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, lines))
        return page["page_id"], page["url"], text, len(text)

    pages = read_rows(sample_dir, "pages")
    assert sorted(page_main_text(spark, sample_dir).collect()) == sorted(
        map(build_expected_row, pages)
    )


def test_removes_section_templates_across_range_partitions_of_a_large_host(
    spark, settings, no_broadcasts
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (
            n,
            f"https://big.test/s{n // 2:03}/{n}",
            make_non_semantic_page(f"s{n // 2}", make_article(n)),
        )
        for n in range(150)
    ]
    assert dict(collect_extracted_text(spark, rows)) == {
        n: "\n\n".join(make_article(n)) for n in range(150)
    }


def test_template_detection_ignores_duplicate_pages_and_other_hosts(spark):
    first_page, second_page = (
        make_non_semantic_page("news", make_article(n)) for n in (1, 2)
    )
    revised_page = make_non_semantic_page("news", [*make_article(2), "Updated today"])
    rows = [(n, f"http://a.test/1?from={n}", first_page) for n in (1, 2, 3)]
    rows += [
        (4, "http://a.test/2", second_page),
        (5, "http://a.test/2b", revised_page),
        (7, "http://b.test/1", first_page),
    ]
    texts = dict(
        collect_extracted_text(
            spark,
            [
                *rows,
                (6, "http://A.test/3", make_non_semantic_page("news", make_article(3))),
            ],
        )
    )
    assert texts[1] == texts[2] == texts[3] == "\n\n".join(make_article(1))
    assert texts[5] == f"{texts[4]}\n\nUpdated today" and texts[4] == "\n\n".join(
        make_article(2)
    )
    assert texts[7].startswith("Welcome to news")


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "http://a.test/1", None),
        (2, "http://a.test/1", ""),
        (3, None, "<p>x"),
        (None, "not a url", "y"),
    ]
    rows += [(5, "http://a.test/5", f"<div>{LONG_TEXT}</div>" + "<b>" * 5000)] * 2
    expected = [(1, ""), (2, ""), (3, "x"), (None, "y"), (5, LONG_TEXT), (5, LONG_TEXT)]
    assert sorted_rows(collect_extracted_text(spark, rows)) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_extracted_text(spark, []) == []

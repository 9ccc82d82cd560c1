"""Test min-cut optimality and main text extraction across page layouts. All pages are synthetic."""

import html
import re
import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outturn.llm import queries
from outturn.llm.html_blocks import parse
from outturn.llm.main_text import DEFAULT_WEIGHTS, extract_main_text, train_weights
from outturn.llm.min_cut import source_side
from tests.llm.corpus import assert_preserves_columns, documents, make_random_text
from tests.support import collect_tuples


def make_line(seed: int, n_words: int = 30) -> str:
    return " ".join(make_random_text(seed, n_words).split())


LINES = [make_line(1), "Yes.", make_line(2), make_line(3)]
ARTICLE = "\n".join(["Title", *LINES])
BODY = "".join(f"<p>{line}</p>" for line in LINES)
MENU = "<ul>" + "<li><a href='/'>Section</a>" * 6 + "</ul>"
FOOTER = "<footer>Imprint</footer>"
COMMENT_HTML = f"<div><b>reader</b><p>{make_line(4, 60)}</p></div>"

LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1></header>{BODY}"
    f"<footer>{make_line(5)}</footer></article><aside><article>{make_line(6)}</article></aside></main>",
    f"<div id=wrap class=has-sidebar><div class=post><h1>Title</h1><div>{BODY}</div>"
    f"<div id=readerComments>{COMMENT_HTML * 5}</div></div><div class=sidebar>{make_line(5)}</div></div>",
    f"<form><div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div>We use cookies. {make_line(5, 9)}",
    f"<table><tr><td>{MENU}<td><h1>Title</h1>{'<br><br>'.join(LINES)}<td>{MENU}</table><p>© Us",
    f"<article><h1><a href=/>Title</a></h1><p>{LINES[0]}<p class=ad>{make_line(7)}<p>{LINES[1]}"
    f"<script>var p = '<p>no</p>'</script><p>{LINES[2]}<form><p>{make_line(8)}</p></form><p>{LINES[3]}"
    f"<p hidden>{make_line(9)}<div style='display: none'>{make_line(9)}</div></article>",
    f"<div>{MENU}</div><div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><div>{make_line(5, 8)}",
    f"<div><div><h1>Title</h1>{BODY}</div><div><h3>5 answers</h3>{COMMENT_HTML * 5}</div></div>",
    f"<main><article><h1>Title</h1>{BODY}</article><section>{COMMENT_HTML * 5}</section></main>",
    f"<div class=sidebar-layout><div><h1>Title</h1>{BODY}</div></div><ol id=comments>{COMMENT_HTML * 9}",
    f"<div class='page with-sidebar'><article><h2>Title</h2>{BODY}</article><aside>{make_line(5)}",
    f"<body><div><h1>Title</h1>{BODY}</div><div><p>{make_line(5, 70)}</div><div><p>{make_line(6, 70)}</div>",
    "<article><h1>Title</h1>"
    + "".join(f"<section><div><p>{line}</p></div></section>" for line in LINES)
    + "</article>",
    f"{MENU}<article class='post tag-social category-ads'><h2>Title</h2>{BODY}</article>",
    f"<article><h1>Title</h1><p>{LINES[0]} <span class=advert>{make_line(7, 5)}</span></p>"
    f"<ins class=ad-slot>{make_line(8)}</ins><p>{LINES[1]}<p>{LINES[2]}<p>{LINES[3]}</article>",
    f"<article><h1>Title</h1>{BODY}<comment-list><p>{make_line(4)}</p></comment-list></article>",
    f"<sidebar-layout><h1>Title</h1>{BODY}</sidebar-layout>{FOOTER}",
    f"<main><h1>Title</h1>{BODY}<div itemprop=comment><p>{make_line(4)}</p></div></main>",
    f"<main><h1>Title</h1>{BODY}<section><h2>1 Comment</h2><p>{make_line(4, 200)}</section></main>",
]


def run_extraction(spark, pages: list, **options) -> list[str]:
    pages_df = documents(
        spark, [(None, "replaced", page) for page in pages], ", html string"
    )
    return [
        text
        for (text,) in collect_tuples(
            extract_main_text(pages_df, **options).select("text")
        )
    ]


@given(st.data(), st.lists(st.integers(-9, 9), min_size=2, max_size=7))
def test_min_cut_cost_matches_brute_force(data, node_scores):
    node = st.integers(0, len(node_scores) - 1)
    edges = data.draw(st.lists(st.tuples(node, node, st.integers(0, 9))))

    def compute_cost(labels) -> int:
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    source_nodes = source_side(node_scores, edges)
    min_cost = min(map(compute_cost, product((False, True), repeat=len(node_scores))))
    assert (
        compute_cost([i in source_nodes for i in range(len(node_scores))]) == min_cost
    )


def test_extracts_article_from_every_layout(spark):
    assert run_extraction(spark, LAYOUTS) == [ARTICLE] * len(LAYOUTS)


def test_weights_trained_on_one_site_generalize_to_other_layouts(spark, sample_tables):
    weights = train_weights(queries.read(spark, str(sample_tables), "pages"))
    assert weights != DEFAULT_WEIGHTS
    assert run_extraction(spark, LAYOUTS, weights=weights) == [ARTICLE] * len(LAYOUTS)


def test_training_learns_main_content_from_labelled_pages(spark):
    def make_link_list_page(seed: int) -> tuple[str, str]:
        titles = [make_line(seed + n, 6) for n in range(8)]
        return (
            "\n".join(titles),
            "".join(f"<p><a href=/>{title}</a>" for title in titles) + FOOTER,
        )

    rows = [(seed, *make_link_list_page(seed)) for seed in range(20)] + [
        (None, None, None)
    ]
    weights = train_weights(documents(spark, rows, ", html string"), article="text")
    expected, page = make_link_list_page(99)
    assert run_extraction(spark, [page]) == [""]
    assert run_extraction(spark, [page], weights=weights) == [expected]
    assert train_weights(documents(spark, [], ", html string")) == DEFAULT_WEIGHTS


def test_smoothing_keeps_link_between_content_blocks(spark):
    page = f"<article><p>{LINES[0]}<p><a href=/>Source</a><p>{LINES[2]}</article>"
    assert "Source" in run_extraction(spark, [page])[0]
    assert "Source" not in run_extraction(spark, [page], smoothness=0)[0]


def test_comment_count_above_headline_does_not_drop_article(spark):
    page = f"{MENU}<div><h4>3 comments</h4><h1>Title</h1>{BODY}</div>"
    assert run_extraction(spark, [page])[0].endswith(ARTICLE)


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "<p> a&amp;b\n\t&lt;c&gt; <b>&eacute;</b>&#x1F642;<br>d </p>": "a&b <c> é🙂 d",
        "</div></p><![odd]><p>stray<!-- not shown -->": "stray",
        "<div>" * 20_000 + "deep": "deep",
        "<p>again" * 20_000: "\n".join(["again"] * 20_000),
    }
    assert (
        run_extraction(spark, [*expected_by_page, *expected_by_page])
        == [*expected_by_page.values()] * 2
    )
    assert run_extraction(spark, []) == []
    extra_columns_df = documents(spark, [(1, "", "")], ", html string")
    assert_preserves_columns(extract_main_text(extra_columns_df))


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<a b='", "</a ", "<!--", "<![", "<?", "<script>"]
)
def test_parses_unclosed_markup_in_linear_time(unclosed):
    start_time = time.process_time()
    _, blocks = parse("<p>before" + unclosed * 200_000)
    assert [block.text for block in blocks] == ["before"]
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "page, text",
    [
        ("<P TITLE='a>b' data-x=\"<p>\">1 < 2</P >", "1 < 2"),
        ("<SCRIPT>a</scripts><p>b</Script\n>c", "c"),
        ("a<!-->b<!-- <p> -- > -->c<svg/>d<?php e ?>", "abcd"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=["attributes", "script", "comments", "huge reference"],
)
def test_markup_boundaries_match_browser_parsing(page, text):
    assert [block.text for block in parse(page)[1]] == [text]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/![-&#;= 'a", "<p>", "</p>", "<li>", "<b>", "</b>", "<svg>"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text and block.distance >= 0 for block in parse("".join(fragments))[1]
    )


def test_query_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = {}
    for page_id, _, page in collect_tuples(
        queries.read(spark, str(sample_tables), "pages")
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = [" ".join(html.unescape(part).split()) for part in parts]
        expected[page_id] = "\n".join(filter(None, blocks))
    result_df = queries.page_texts(spark, str(sample_tables))
    assert dict(collect_tuples(result_df.select("page_id", "text"))) == expected

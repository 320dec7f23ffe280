"""All HTML pages defined in this file are synthetic."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm.jobs import page_texts
from rosterflow.llm.main_text import (
    TokenWeights,
    find_max_sum_region,
    extract_main_text,
    fit_token_weights,
)
from tests.llm.corpus import (
    collect_by_key,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    words,
)

PAGE_SCHEMA = "page_id long, html string, truth string"
STORY = generate_text(1, 40)

CASES = {
    None: "",
    "": "",
    "<html><body> <p></p></body></html>": "",
    "no markup, 1 < 2 &amp; 3 > 2": "no markup, 1 < 2 & 3 > 2",
    "<p>caf&eacute; &#8364;5 &lt;b&gt;\n\t wo<b>r</b>d<p>next<br>line": "café €5 <b> word\nnext\nline",
    f'<script>if (a<b) x="</p>"</script><STYLE>p{{}}</STYLE><!-- <p>no</p> --><p title="a>b">{STORY}': STORY,
    f"<p>{STORY}<script>never closed": STORY,
    f"<p>{STORY} &#{'9' * 5000};<a href='cut off": f"{STORY} �",
    f'<article><h1>Hi</h1><p>{STORY}</p><div class="ad-slot">{generate_text(2, 90)}</div><p>End.</article>': (
        f"Hi\n{STORY}\nEnd."
    ),
    f'<div id="cookie-notice">{generate_text(3, 60)}</div><div><p>{STORY}</div><ol class="comments"><li>{generate_text(4, 99)}': STORY,
    f'<header>{generate_text(5, 30)}</header><div class="has-sidebar"><p>{STORY}</p><aside>{generate_text(6, 50)}</aside></div>': STORY,
    f'<p class="site-header">{generate_text(5, 30)}</p><h1 class="post-header">Hi</h1><p>{STORY}': f"Hi\n{STORY}",
    f"<form><input><main><p>{STORY}</main><button>Send</button></form>": STORY,
    f"<form><nav>Home</nav><article><p>{STORY}</article><button>Send</button></form>": STORY,
    f'<FORM id="page"><div class="menu">Home</div><div><H1>Hi</H1><p>{STORY}</div>': f"Hi\n{STORY}",
    f"<form><h1>Sign up</h1>{generate_text(8, 60)}</form><div><h1>Hi</h1><p>{STORY}</div>": f"Hi\n{STORY}",
    f'<form class="newsletter"><h1>Sign up</h1>{generate_text(8, 60)}</form><p>{STORY}': STORY,
    f"<form>{generate_text(8, 60)}</form>": "",
    f'<p class="advert">Buy<p>{STORY}<p hidden>unseen': STORY,
    f"<article><p>Short.</p></article><div><div>{generate_text(7, 80)}</div></div>": "Short.",
    f"<div><a href=/>Home</a></div><div><p>{STORY}</p><ul><li>one<li>two</ul></div><div>Imprint</div>": (
        f"{STORY}\none\ntwo"
    ),
}


def table_page(number: int) -> tuple:
    """Build a labelled table-layout page with no semantic tags or class names marking the menu and footer."""
    lines = [generate_text(10 * number + i, 3 + 20 * i) for i in range(3)]
    menu = "".join(f"<td>{word}</td>" for word in words(-number - 1000, 5))
    body = f"<h2>{lines[0]}</h2><p>{lines[1]}</p><p>{lines[2]}</p>"
    source = f"<table><tr>{menu}</tr><tr><td>{body}</td></tr><tr><td>All rights reserved</td></tr>"
    return number, source, "\n".join(lines)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_region_matches_brute_force(scores):
    max_sum = max(
        (
            sum(scores[start:end])
            for start, end in combinations(range(len(scores) + 1), 2)
        ),
        default=0,
    )
    assert sum(scores[i] for i in find_max_sum_region(scores)) == max(max_sum, 0)


def test_max_sum_region_returns_first_on_tie():
    assert find_max_sum_region([-1, 2, 1, -9, 3]) == range(1, 3)


def test_extracts_exact_article_text_from_every_page(spark, sample_data):
    actual = collect_by_key(page_texts(spark, sample_data), "page_id")
    for page in read_table_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_fitted_weights_generalize_to_held_out_pages_with_same_layout(spark):
    pages_df = make_df(
        spark, [*map(table_page, range(60)), (-1, "<td>unlabelled", None)], PAGE_SCHEMA
    )
    held_out_df = pages_df.filter("page_id >= 40")
    fitted_weights = fit_token_weights(pages_df.filter("page_id < 40"), label="truth")
    assert all(
        row.text == row.truth
        for row in extract_main_text(held_out_df, fitted_weights).collect()
    )
    assert not any(
        row.text == row.truth
        for row in extract_main_text(held_out_df, TokenWeights()).collect()
    )


@pytest.mark.parametrize("is_fitted", [False, True])
def test_handles_malformed_html_and_removes_boilerplate(spark, is_fitted):
    pages_df = with_clashing_columns(
        make_df(spark, [(None, *case) for case in CASES.items()] * 2, PAGE_SCHEMA)
    )
    result_df = extract_main_text(
        pages_df, fit_token_weights(pages_df) if is_fitted else TokenWeights()
    )
    assert result_df.columns == [*pages_df.columns, "text"]
    assert [row.text for row in result_df.collect()] == [*CASES.values()] * 2


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    lines = [generate_text(seed, 10) for seed in range(20_000)]
    sources = [
        "<p>" + "<p>".join(lines),
        "<div>" * 50_000 + STORY + "</i>" * 50_000,
        STORY + "<a b='" * 50_000,
    ]
    pages_df = make_df(
        spark,
        [(page_id, source, None) for page_id, source in enumerate(sources)],
        PAGE_SCHEMA,
    )
    assert [
        row.text for row in extract_main_text(pages_df, TokenWeights()).collect()
    ] == ["\n".join(lines), STORY, STORY]


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, [], PAGE_SCHEMA)
    assert extract_main_text(pages_df, fit_token_weights(pages_df)).collect() == []

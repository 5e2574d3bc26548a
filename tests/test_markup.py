"""Test HTML entry extraction against the standard library parser. All markup is synthetic and some is malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollbook.sources.markup import extract_page_entries
from tests.brute_force import parse_raw_entries
from tests.building import article

PIECES = [
    '<article class="Box-row">',
    "<ARTICLE id=x\n CLASS='wide Box-row'>",
    "<article class=Box-row>",
    '<article class="Box-row-ad">',
    '<article data-class="Box-row">',
    "<h2>",
    '<a href="//acme/a&amp;b">',
    "<a href=/acme/bare/>",
    "<a>",
    '<a class="Link Link--muted" href="/stars">',
    "<a class='Link--muted  Link gap'>",
    '<a class="btn Link--muted">',
    '<span itemprop="programmingLanguage">',
    '<span class="gap float-sm-right">',
    '<span class="float-sm-right"/>',
    "<span>",
    "<div>",
    "<p>",
    "<br>",
    '<img alt="a > <h2>">',
    '<path d="M1 2"/>',
    '<!-- <article class="Box-row"> -->',
    "<script>if (a < b) write('<article class=\"Box-row\"></a>')</script>",
    "<style>a > b {}</style>",
    "<!DOCTYPE html>",
    *(f"</{tag}>" for tag in ("article", "ARTICLE", "h2", "a", "span", "div", "p")),
    "1,024",
    " C&#43;&#x2b;&nbsp;",
    "a < b ",
    "星\n",
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(PIECES), min_size=8, max_size=40))
def test_extraction_matches_reference_parser_on_arbitrary_markup(fragments):
    html = PIECES[0] + "".join(fragments)
    assert extract_page_entries([html]) == [parse_raw_entries(html)]


def test_extracts_fields_from_well_formed_entry():
    assert extract_page_entries([article("acme/widget", "1,200", 7), "", None]) == [
        [("/acme/widget", "Go", "1,200", "7", "3 stars today")],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "piece", ["<div>", "<b></i>", "<a ", '<a x="', "<!--", "<script>", "<", PIECES[0]]
)
def test_malformed_markup_is_parsed_in_linear_time(piece):
    start = time.process_time()
    extract_page_entries([PIECES[0] + piece * 100_000])
    assert time.process_time() - start < 5

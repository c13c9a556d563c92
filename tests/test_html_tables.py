"""Unit tests for the HTML table parser, using generated edge-case and malformed markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogflow.functions.html_tables import (
    make_attribute_extractor,
    find_table,
    extract_ranking_texts,
)
from tests.support import naive_pages

TEXTS = [
    "License",
    "a",
    " ",
    "  ",
    "\n",
    "&nbsp;",
    "&amp;",
    "&#x41;",
    "1 < 2",
    "<br>",
    "<!-- <td> -->",
    "<span/>",
]
WRAPPERS = [
    "<span>{}</span>",
    "<SPAN class='a > b'>{}</SPAN>",
    "<b>{}</b>",
    "<table><tr><td>{}</td></tr></table>",
]
FRAGMENTS = [
    *TEXTS,
    "<table class=t>",
    "</table>",
    "<tr>",
    "</tr>",
    "<td class=value>",
    "<th",
    "</td>",
    "<span>",
    '="',
]

content = st.recursive(
    st.sampled_from(TEXTS),
    lambda inner: st.lists(inner, max_size=3).map("".join)
    | st.builds(str.format, st.sampled_from(WRAPPERS), inner),
    max_leaves=8,
)
cell = st.builds(
    '<td class="{}">{}</td>'.format,
    st.sampled_from(["attribute", "value", "header", "other"]),
    content,
)
row = st.builds(
    '<tr><td class="attribute">{}</td>{}</tr>'.format,
    st.just("License") | content,
    st.lists(cell).map("".join),
)


@settings(max_examples=300, derandomize=True, deadline=None)
@given(st.lists(row, max_size=3))
def test_extracted_attributes_match_reference_parser(rows):
    html = f'<table class="tools">{"".join(rows)}</table>'
    expected = list(naive_pages.parse_attributes(html).items())
    assert make_attribute_extractor(["license"])(find_table(html, "tools")) == (
        expected,
        None,
    )


@settings(max_examples=300, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10))
def test_parser_handles_malformed_markup(fragments):
    table = find_table("<table class=t>" + "".join(fragments), "t")
    assert (extract_ranking_texts(table) is None) == (len(table.rows) < 3)
    assert make_attribute_extractor([])(table) == ([], table.damage)


def test_span_text_is_extracted_for_configured_attributes():
    table = find_table(
        "<table class=t><tr><td class=attribute>Chart<td class=value>up<span>since May</span>",
        "t",
    )
    assert make_attribute_extractor(["CHART"])(table) == ([], "cut_off")
    table = find_table(
        "<table class=t><td class=attribute>Chart<td class=value>up<span>since May</table>",
        "t",
    )
    assert make_attribute_extractor(["CHART"])(table) == (
        [("Chart", "up"), ("Chart_info", "since May")],
        "unclosed_tags",
    )


def test_link_preserves_query_parameters_resembling_entities():
    table = find_table(
        '<table class=t><tr><th><a href="/x?a=1&region=2&amp;b=&#39;">x</a></th></tr></table>',
        "t",
    )
    assert table.rows[0][0].link == "/x?a=1&region=2&b='"


@pytest.mark.parametrize(
    "junk",
    ["<", "<a ", '<a b="', "<a b='x\" ", "<!--", "<script>", "<span>", "<table>"],
)
def test_long_malformed_markup_is_parsed_in_one_pass(junk):
    assert (
        find_table('<table class="tools"><tr><td>' + junk * 200_000, "tools").damage
        == "cut_off"
    )


@pytest.mark.parametrize(
    ("digits", "expected"),
    [("9" * 5000, "\ufffd"), ("0" * 5000 + "65", "A"), ("0" * 5000, "\ufffd")],
    ids=["too great", "leading zeros", "zero"],
)
def test_character_reference_of_any_length_is_decoded(digits, expected):
    (parsed_cell,) = find_table(
        f'<table class=t><tr><td><a href="&#{digits};">&#{digits};!</a></td></tr></table>',
        "t",
    ).rows[0]
    assert (parsed_cell.pieces, parsed_cell.link) == ([f"{expected}!"], expected)


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        (("table", {}), "1"),
        (("TABLE", {"ID": "x", "class": "b a"}), "3"),
        (("div", {"class": "main"}), "2"),
        (("table", {"id": "y"}), None),
    ],
)
def test_selector_matches_table_or_ancestor_by_tag_and_attributes(selector, expected):
    html = """<div class=main></div><table class=a><td>1</table>
        <div class="wide main"><div></div><table id=x><td>2</table></div><table id=x class="a b c"><td>3</table>"""
    table = find_table(html, selector)
    assert (table and table.rows[0][0].pieces[0]) == expected

from collections import Counter

import pytest

from catalogflow.columns import KNOWN_ATTRIBUTES
from catalogflow.plans import pages
from tests.support import naive_pages, naive_salvage
from tests.support.awkward_tables import PADDING
from tests.support.compare import assert_rows
from tests.support.tables import write_tables


def test_ranking_page_checks(spark, data_dir):
    columns = ["fetch_id", "verdict", "header", "body_rows", "ragged_rows", "count_ok"]
    fetches = naive_pages.ranking_fetches(data_dir)
    assert {fetch["verdict"] for fetch in fetches} == {
        "ok",
        "unusable",
        "no_table",
        "header_mismatch",
    }
    assert_rows(
        pages.ranking_page_checks(spark, data_dir),
        [map(fetch.get, columns) for fetch in fetches],
    )


def test_ranking_cells(spark, data_dir):
    expected = [
        (fetch["fetch_id"], row_no, col_no, *cell)
        for fetch in naive_pages.ranking_fetches(data_dir)
        for row_no, row in fetch.get("lines", {}).items()
        for col_no, cell in enumerate(row, start=1)
    ]
    assert_rows(pages.ranking_cells(spark, data_dir), expected)


def test_ranking_rejects(spark, data_dir):
    fetches = naive_pages.ranking_fetches(data_dir)
    valid_keys = {
        (fetch["snapshot_month"], fetch["url"])
        for fetch in fetches
        if fetch["verdict"] == "ok"
    }
    expected = []
    for fetch in fetches:
        month, url, issues = (
            fetch["snapshot_month"],
            fetch["url"],
            [(None, fetch["verdict"], True)],
        )
        if fetch["verdict"] == "ok":
            issues = [
                (row_no, "ragged_row", True)
                for row_no in range(1, fetch["body_rows"] + 1)
                if row_no not in fetch["lines"]
            ]
            issues += [] if fetch["count_ok"] else [(None, "row_count_mismatch", False)]
        expected += [
            (month, fetch["fetch_id"], url, *issue, (month, url) in valid_keys)
            for issue in issues
        ]
    assert_rows(pages.ranking_rejects(spark, data_dir), expected)


def test_info_attributes(spark, data_dir):
    expected = [
        (f["fetch_id"], *pair)
        for f in naive_pages.info_fetches(data_dir)
        for pair in f["attributes"].items()
    ]
    assert_rows(pages.info_attributes(spark, data_dir), expected)


def test_broken_page_salvage_matches_reference_parser(spark, data_dir):
    expected = list(naive_salvage.broken_page_salvage(data_dir))
    assert expected
    assert_rows(pages.broken_page_salvage(spark, data_dir), expected)


def test_attribute_discovery(spark, data_dir):
    fetch_ids_by_attribute = {name: [] for name in KNOWN_ATTRIBUTES}
    for fetch in naive_pages.info_fetches(data_dir):
        for name in fetch["attributes"]:
            fetch_ids_by_attribute.setdefault(name, []).append(fetch["fetch_id"])
    expected = [
        (name, name in KNOWN_ATTRIBUTES, position, len(ids), next(iter(ids), None))
        for position, (name, ids) in enumerate(fetch_ids_by_attribute.items(), start=1)
    ]
    assert_rows(pages.attribute_discovery(spark, data_dir), expected)


def test_info_rejects(spark, data_dir):
    accepted = naive_pages.accepted_per_system(data_dir)
    expected = [
        (
            *map(
                fetch.get,
                ["fetch_id", "snapshot_month", "db_name", "url", "reason", "name"],
            ),
            (fetch["snapshot_month"], fetch["db_name"]) in accepted,
        )
        for fetch in naive_pages.info_fetches(data_dir)
        if fetch["reason"]
    ]
    assert_rows(pages.info_rejects(spark, data_dir), expected)


def test_page_changes(spark, data_dir):
    expected, last_fetch_by_url = [], {}
    for fetch in (
        fetch for fetch in naive_pages.info_fetches(data_dir) if fetch["attributes"]
    ):
        previous = last_fetch_by_url.get(fetch["url"], fetch)
        old = previous["attributes"]
        new = fetch["attributes"]
        for name in {*old, *new} - {"Ranking Trend Chart"}:
            if old.get(name) != new.get(name):
                values = old.get(name), new.get(name)
                expected.append(
                    (
                        fetch["fetch_id"],
                        name,
                        fetch["url"],
                        previous["fetch_id"],
                        *values,
                    )
                )
        last_fetch_by_url[fetch["url"]] = fetch
    assert_rows(pages.page_changes(spark, data_dir), expected)


# A synthetic system page that the tests below deliberately truncate and corrupt.
WHOLE_PAGE = (
    '<html><table class="tools"><tr><td class="attribute">Name</td><td class="header">Alpha DB</td></tr>'
    '<tr><td class="attribute">Chart</td><td class="value"><table><tr><td>Score</td><td>12</td></tr></table></td></tr>'
    '<tr><td class="attribute">License</td><td class="value">free <span title="a>b">Tern &amp; Co</span></td></tr>'
    '<tr><td class="attribute">Initial release</td><td class="value">2004</td></tr></table></html>'
)
WHOLE_ATTRIBUTES = naive_pages.parse_attributes(WHOLE_PAGE)


def run_salvage(spark, data_dir, responses):
    fetch = {"snapshot_month": "202606", "db_name": "Alpha DB", "url": "u"}
    rows = [
        fetch | {"fetch_id": n, "http_status": status, "html": html}
        for n, (status, html) in enumerate(responses)
    ]
    return pages.broken_page_salvage(
        spark, write_tables(data_dir, info_pages=rows + rows)
    ).collect()


def test_salvage_recovers_exactly_the_complete_values_at_any_truncation_offset(
    spark, tmp_path
):
    offsets = range(WHOLE_PAGE.rindex("</table>") + 1)
    recovered = run_salvage(
        spark, tmp_path, [(None, WHOLE_PAGE[:offset]) for offset in offsets]
    )
    assert all(
        row.attribute_value == WHOLE_ATTRIBUTES[row.attribute_name] for row in recovered
    )
    assert all(row.damage == "cut_off" for row in recovered)
    counts = Counter(row.fetch_id for row in recovered)
    assert [counts[offset] for offset in offsets] == sorted(
        counts[offset] for offset in offsets
    )
    assert counts[WHOLE_PAGE.index("2004") + 2] == 4
    assert counts[offsets[-1]] == 5


@pytest.mark.parametrize("missing", ["</td>", "</tr>", "</span>"])
def test_salvage_tolerates_unclosed_tags(spark, tmp_path, missing):
    recovered = run_salvage(spark, tmp_path, [(200, WHOLE_PAGE.replace(missing, ""))])
    assert {
        row.attribute_name: row.attribute_value for row in recovered
    } == WHOLE_ATTRIBUTES
    assert {row.damage for row in recovered} == {"unclosed"}


def test_salvage_skips_valid_pages_http_errors_and_bot_challenges(spark, tmp_path):
    truncated = WHOLE_PAGE[:200]
    assert (
        run_salvage(
            spark,
            tmp_path,
            [
                (200, WHOLE_PAGE + PADDING),
                (503, truncated),
                (200, "challenge.js" + truncated),
            ],
        )
        == []
    )


def test_selector_chooses_table_by_css_class(spark, tmp_path):
    page = {
        "fetch_id": 1,
        "http_status": 200,
        "html": WHOLE_PAGE.replace("tools", "facts") + PADDING,
    }
    data_dir = write_tables(tmp_path, info_pages=[page])
    assert pages.info_attributes(spark, data_dir).isEmpty()
    assert pages.info_attributes(spark, data_dir, selector="facts").count() == len(
        WHOLE_ATTRIBUTES
    )


def test_damaged_page_salvage_recovers_pages_from_faulty_mirror(spark, tmp_path):
    page = {
        "fetch_id": 1,
        "db_name": "Alpha DB",
        "http_status": 200,
        "html": WHOLE_PAGE.replace("</td>", ""),
    }
    recovered_df = pages.damaged_page_salvage(
        spark, write_tables(tmp_path, damaged_pages=[page, page])
    )
    assert_rows(
        recovered_df.select("attribute_name", "attribute_value"),
        WHOLE_ATTRIBUTES.items(),
    )
    assert_rows(
        recovered_df.select("damage", "name_matches").distinct(),
        [("unclosed_tags", True)],
    )


def test_salvage_reports_source_table_and_damage_type(spark, tmp_path):
    prefix = "<TABLE class=tools><TR><TD class=attribute>Name</TD><TD class=value>A"
    damage_by_suffix = {
        "</td></tr></table></body>": "cut_off",
        "<b></td></tr></table></html>": "unclosed",
        "<table><tr><td></tr></table></td></tr></table></html>": "unclosed",
        "</td></tr></html>": "unclosed",
        "<th>x</table></html>": "unclosed",
        "</td><!-- <td class=value>B</td>": "cut_off",
        "</td": None,
        "<td class=": None,
        "</html>": None,
        "<i></td></tr></table><table><tr><td></html>": None,
    }
    fetches = [
        {"fetch_id": n, "html": prefix + suffix}
        for n, suffix in enumerate(damage_by_suffix)
    ]
    recovered_df = pages.broken_page_salvage(
        spark, write_tables(tmp_path, info_pages=fetches[:1], damaged_pages=fetches)
    )
    expected = [
        ("damaged_pages", n, "Name", "A", damage)
        for n, damage in enumerate(damage_by_suffix.values())
        if damage
    ]
    assert_rows(recovered_df, [("info_pages", 0, "Name", "A", "cut_off"), *expected])

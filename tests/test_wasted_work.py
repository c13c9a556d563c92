"""Guard against redundant work that is too expensive at scale. All pages and rows are synthetic."""

import re
from datetime import datetime

import pytest

from catalogflow.functions import html_tables
from catalogflow.operators import ordering
from catalogflow.operators.changes import diff_rows
from catalogflow.plans.cycles import history_extension
from catalogflow.sources.inputs import read_table
from catalogflow.workspace import materialize
from tests.support.compare import assert_rows
from tests.support.tables import write_tables


@pytest.fixture
def sorted_columns(monkeypatch):
    """Record the columns that are shuffled and materialized to assign row numbers."""
    column_names = set()

    def materialize_spy(df):
        column_names.update(df.columns)
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    return column_names


def info_page(**attributes):
    row_template = '<tr><td class="attribute">{}</td><td class="value">{}</td></tr>'
    return (
        f'<table class="tools">{"".join(row_template.format(*pair) for pair in attributes.items())}</table>'
        + " " * 1000
    )


def test_closing_cell_tags_are_not_parsed_separately():
    parsed_tags = []

    def parse_tag_spy(markup):
        parsed_tags.append(markup)
        return html_tables._parse_tag(markup)

    table = html_tables.find_table(info_page(Name="Alpha"), "tools", parse_tag_spy)
    assert html_tables.make_attribute_extractor([])(table) == (
        [("Name", "Alpha")],
        None,
    )
    assert len(parsed_tags) == 6
    assert (
        html_tables.find_table("<td id=x></td><td><table></table>", ("td", {"id": "x"}))
        is None
    )


def test_numbering_new_history_rows_shuffles_only_key_columns(
    spark, tmp_path, out_dir, sorted_columns
):
    fetch_fields = dict(
        snapshot_month="202607", fetched_at=datetime(2026, 7, 1), http_status=200
    )
    pages = [
        dict(
            fetch_fields,
            fetch_id=i,
            db_name=name,
            url=name,
            html=info_page(Name=name, Developer=f"{name} Ltd"),
        )
        for i, name in enumerate(["Gamma", "Alpha", "Beta"])
    ]
    existing_records = [dict(record_id=7, snapshot_month="202607", system_name="Alpha")]
    history_extension(
        spark,
        write_tables(
            tmp_path / "data", info_pages=pages, info_records=existing_records
        ),
        out_dir,
    )
    records_df = read_table(spark, out_dir, "info_records").select(
        "record_id", "system_name", "developer"
    )
    assert_rows(
        records_df,
        [(7, "Alpha", None), (8, "Gamma", "Gamma Ltd"), (9, "Beta", "Beta Ltd")],
    )
    assert not sorted_columns & {"developer", "score"}


def test_diff_sorts_by_numeric_key_and_avoids_repeated_struct_comparisons(
    spark, as_if_large, capsys
):
    column_exprs = [f"id + {i} AS cell_{i}" for i in range(10)]
    old_df = spark.range(3).selectExpr(
        "nullif(id, 1) AS id", "0L AS score", *column_exprs
    )
    new_df = spark.range(1, 4).selectExpr(
        "nullif(id, 1) AS id", "id % 2 AS score", *column_exprs
    )
    changes_df = diff_rows(old_df, new_df, ["id"]).select(
        "id", "change_kind", "changed_columns"
    )
    changes_df.explain()
    plan = capsys.readouterr().out
    assert_rows(
        changes_df, [(0, "removed", []), (None, "changed", ["score"]), (3, "added", [])]
    )
    assert len(re.findall(r"old#\d+ = new#", plan)) <= 2
    assert re.search(r"Sort \[\w+#\d+L ASC", plan)

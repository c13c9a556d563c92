"""Tests for exporting pages as flat CSV and importing standalone files as input tables."""

import shutil
from urllib.parse import quote

from catalogflow.columns import KNOWN_ATTRIBUTES
from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER
from catalogflow.operators import info_pages, sheets
from catalogflow.plans.exports import info_csv_export, ranking_csv_export
from catalogflow.plans.refresh import refresh_catalogue
from catalogflow.plans.sheets import catalogue_csv_export
from catalogflow.plans.taxonomy import taxonomy_update
from catalogflow.sources import imports
from catalogflow.sources.taxonomies import COMMON_MODELS
from tests.support import naive_pages
from tests.support.awkward_tables import PADDING
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import load, write_tables


def test_ranking_export_includes_every_source_cell(spark, data_dir):
    fetches = naive_pages.ranking_fetches(data_dir)
    latest_by_url = {
        f["url"]: f
        for f in fetches
        if f["verdict"] == "ok" and f["snapshot_month"] == "202607"
    }
    export_df = ranking_csv_export(spark, data_dir)
    headers = export_df.columns[2:]
    assert set(headers[:-2]) == {
        header.strip() for fetch in latest_by_url.values() for header in fetch["header"]
    }
    expected = [
        (
            url,
            row_no,
            *map(
                {header.strip(): text for header, text in reversed(cells)}.get, headers
            ),
        )
        for url, fetch in latest_by_url.items()
        for row_no, cells in fetch["lines"].items()
    ]
    assert_rows(export_df, expected)


def test_info_export_has_one_column_per_attribute_in_discovery_order(spark, data_dir):
    accepted = [
        f
        for (month, _), f in naive_pages.accepted_per_system(data_dir).items()
        if month == "202607"
    ]
    records = [
        f["attributes"]
        for f in sorted(
            accepted, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        )
    ]
    attribute_names = list(
        dict.fromkeys(
            [*KNOWN_ATTRIBUTES, *(name for record in records for name in record)]
        )
    )
    export_df = info_csv_export(spark, data_dir)
    assert [
        header.removesuffix("_2") for header in export_df.columns
    ] == attribute_names
    assert_rows(export_df, [map(record.get, attribute_names) for record in records])


def test_refresh_from_csv_matches_refresh_from_table_with_blanks_as_null(
    spark, awkward_dir, tmp_path, out_dir
):
    tables = {
        name: load(awkward_dir, name)
        for name in ("ranking_rows", "info_records", "category_labels")
    }
    stored_rows = load(awkward_dir, "labelled_catalogue")
    labelled_rows = [
        {name: value for name, value in row.items() if value != ""}
        for row in stored_rows
    ]
    expected_df = refresh_catalogue(
        spark,
        write_tables(tmp_path / "data", **tables, labelled_catalogue=labelled_rows),
    )
    catalogue_csv_export(spark, awkward_dir, out_dir, month="202605")
    actual_df = refresh_catalogue(
        spark, awkward_dir, edited_csv=f"{out_dir}/catalogue_csv/202605"
    )
    assert_rows(actual_df.drop("entry_id"), collect_rows(expected_df.drop("entry_id")))


def test_manual_edits_persist_across_months_via_csv(spark, tmp_path, out_dir):
    base_row = {"dbms": "Uni,Verse", "database_model": "Mesh", "score": 1.5}
    data_dir = write_tables(
        tmp_path / "data",
        ranking_rows=[
            base_row | {"row_id": n, "snapshot_month": month}
            for n, month in enumerate(["202612", "202701"])
        ],
        category_labels=[
            {"category_label": "Mesh", "category_name": "Mesh DBMS", "line_no": 1}
        ],
    )
    edited_path = tmp_path / "edited.csv"
    edited_path.write_text(
        "DBMS,category_label,has_github_repo,has_company,github_repo_link,org_name,repo_name,Developer,"
        'Score_Nov-2026,Mesh,note\n"Uni,Verse",Grid,Y,,a/b,a,b,Acme,9.9,0,ask again\n'
    )
    refresh_catalogue(
        spark, data_dir, out_dir, month="202612", edited_csv=str(edited_path)
    )
    december_path = f"{out_dir}/labelled_csv/snapshot_month=202612"
    refresh_catalogue(
        spark, data_dir, out_dir, month="202701", edited_csv=december_path
    )
    january_df = imports.catalogue_from_csv(
        spark, f"{out_dir}/labelled_csv/snapshot_month=202701", "202701"
    )
    assert_rows(
        january_df.select(
            "category_label", "flag_mesh", "github_repo_link", "score", "note"
        ),
        [
            (
                CATALOGUE_CONFLICT_MARKER.join(["Mesh", "Mesh", "Grid"]),
                CATALOGUE_CONFLICT_MARKER.join("110"),
                "a/b",
                "1.5",
                "ask again",
            )
        ],
    )


def test_system_in_multiple_rankings_does_not_fan_out_across_months(
    spark, tmp_path, out_dir
):
    rankings = [
        {"row_id": n, "snapshot_month": f"20260{n % 2 + 1}", "dbms": "Hot", "score": n}
        for n in range(20)
    ]
    data_dir = write_tables(tmp_path / "data", ranking_rows=rankings)
    refresh_catalogue(spark, data_dir, out_dir, month="202601", first_run=True)
    january_path = f"{out_dir}/labelled_csv/snapshot_month=202601"
    assert (
        refresh_catalogue(
            spark, data_dir, out_dir, month="202602", edited_csv=january_path
        ).count()
        == 10
    )


def test_lines_are_numbered_by_file_name_and_position(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("category_name\tcategory_label\nMesh DBMS\tMesh\n")
    (tmp_path / "b.tsv").write_text(
        "category_name\tcategory_label\nReel store\tReel\n\tGrid\n"
    )
    taxonomy_df = imports.taxonomy_from_csv(spark, str(tmp_path), separator="\t")
    assert_rows(
        taxonomy_df,
        [("Mesh", "Mesh DBMS", 1), ("Reel", "Reel store", 2), ("Grid", None, 3)],
    )


def test_csv_directory_is_imported_as_sheets(spark, tmp_path):
    (tmp_path / "june edits.csv").write_text(
        "DBMS,has_company\nÉtagère,Y\n", encoding="utf-8-sig"
    )
    records_df = sheets.sheet_records(imports.sheets_from_files(spark, str(tmp_path)))
    assert_rows(
        records_df.select("file_name", "dbms", "has_company"),
        [("june edits.csv", "Étagère", "Y")],
    )


def test_saved_pages_are_matched_to_requested_names(spark, tmp_path):
    for name in ["A+B", "C", "D"]:
        html = f'<table class="tools"><tr><td class="attribute">Name</td><td class="value">{name}</td></tr></table>'
        (
            tmp_path / (quote(f"https://site.example/{name}", safe="") + ".html")
        ).write_text(html + PADDING)
    urls_by_name = {
        "A+B": "https://site.example/A+B",
        "X": "https://site.example/C",
        "Y": "https://site.example/Y",
    }
    pages_df = info_pages.filter_requested_pages(
        imports.pages_from_files(spark, str(tmp_path), "202606"), urls_by_name
    )
    assert_rows(
        info_pages.parse_info_pages(pages_df).select("db_name", "reason"),
        [("A+B", None), ("X", "name_mismatch")],
    )


def test_taxonomy_defaults_to_common_models_when_table_is_missing(spark, tmp_path):
    empty_tables_dir = write_tables(tmp_path / "all")
    shutil.copytree(
        f"{empty_tables_dir}/ranking_rows.parquet",
        tmp_path / "bare" / "ranking_rows.parquet",
    )
    assert_rows(
        taxonomy_update(spark, str(tmp_path / "bare")).drop("label_no"),
        COMMON_MODELS.items(),
    )

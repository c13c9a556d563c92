"""Tests for ingesting curated files and raw archives. The files are synthetic and include deliberate errors."""

import pytest

from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER as MARK
from catalogflow.plans import refresh
from catalogflow.plans.monthly import STAGES, monthly_run
from catalogflow.plans.reclassification import reclassify_history
from catalogflow.plans.reclassification_sql import reclassification_changes
from catalogflow.plans.sheets import catalogue_csv_export, import_legacy_csv
from catalogflow.sources.imports import taxonomy_from_csv
from catalogflow.sources.inputs import read_table
from catalogflow.sources.manifests import read_output
from tests.support.compare import assert_matches_sql, assert_rows, csv_files, csv_lines
from tests.support.tables import load, write_tables
from tests.test_cycles import ranking_row, ranking_page

MESH = {"category_label": "Mesh", "category_name": "Mesh DBMS", "line_no": 1}
MANUAL = "has_github_repo,has_company,github_repo_link,org_name,repo_name,developer"


def save(directory, name, *lines):
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text("\n".join(lines))
    return str(directory / name)


def test_refresh_quarantines_record_with_too_many_fields(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data",
        ranking_rows=[ranking_row(n, "202606", name) for n, name in enumerate("AB")],
    )
    edited_path = save(
        tmp_path,
        "edited.csv",
        f"DBMS,category_label,{MANUAL}",
        "A,Mesh,Y,N,,,,",
        "B,Mesh,Folio,Y,N,,,,",
    )
    result_df = refresh.refresh_catalogue(
        spark, data_dir, out_dir, edited_csv=edited_path
    )
    assert_rows(
        result_df.select("dbms", "has_github_repo", "has_company"),
        [("A", "Y", "N"), ("B", None, None)],
    )
    quarantine_df = read_output(
        spark, f"{out_dir}/file_quarantine/edited_csv/snapshot_month=202606"
    )
    assert_rows(
        quarantine_df.select("text", "reason"),
        [("B,Mesh,Folio,Y,N,,,,", "too_many_fields")],
    )


def test_label_spelling_variants_keep_separate_headers_and_values(
    spark, tmp_path, out_dir
):
    def make_rankings(month, *models):
        fields = (
            {"database_model": model, "multi_model_info": f"{model} store"}
            for model in models
        )
        return [
            ranking_row(int(month) * 10 + n, month, name, **extra)
            for n, (name, extra) in enumerate(zip("ABC", fields))
        ]

    rankings = make_rankings("202606", "mesh", "Pair-map", "score") + make_rankings(
        "202607", "Mesh", "Pair map", "score"
    )
    data_dir = write_tables(tmp_path / "data", ranking_rows=rankings)
    refresh.refresh_catalogue(
        spark, data_dir, out_dir, first_run=True, label_headings=True
    )
    june_path = f"{out_dir}/labelled_csv/snapshot_month=202606"
    assert list(csv_lines(june_path)[0])[-3:] == ["Pair-map", "mesh", "score"]
    july_df = refresh.refresh_catalogue(
        spark, data_dir, out_dir, month="202607", edited_csv=june_path
    )
    expected = [
        ("A", [*"1000", f"0{MARK}1"]),
        ("B", [*"010", f"0{MARK}1", "0"]),
        ("C", [*"00100"]),
    ]
    assert_rows(july_df.select("dbms", "flags"), expected)


def test_legacy_import_parses_numbers_leniently_and_quarantines_invalid_data(
    spark, tmp_path, out_dir
):
    path = save(
        tmp_path,
        "first.csv",
        "id,system,overall_rank,Mesh",
        "1.0,A,7.0,1.0",
        ",B,n/a,yes",
        "3,C,D,1,0",
    )
    assert_rows(
        import_legacy_csv(spark, path, out_dir),
        [(1, "A", 7, ["Mesh"], []), (2, "B", None, [], ["Mesh"])],
    )
    assert_rows(
        read_output(spark, f"{out_dir}/legacy_quarantine").select(
            "record_no", "heading", "text"
        ),
        [(2, "overall_rank", "n/a"), (2, "Mesh", "yes"), (3, None, "3,C,D,1,0")],
    )


@pytest.fixture
def archive(tmp_path):
    archive_dir = tmp_path / "archive"
    save(
        archive_dir,
        "ranking/ranking_202601_raw.csv",
        "Rank_Jan-2026,Rank_Dec-2025,Rank_Jan-2025,DBMS,Database Model,Score_Jan-2026,Score_Dec-2025,Score_Jan-2025",
        '1.,2.,,"Uni,Verse",Mesh,9.50,±0,-1.25',
        "2.,1.,3., B ,,1.00,+0.50,",
    )
    save(
        archive_dir,
        "ranking/december.csv",
        "DBMS,row_id,Score_Nov-2025,Score_Dec-2025,Trend",
        "B,5,+1.00,0.50,up",
    )
    records = 'old,"Uni,Verse",', '" two\r\nlines","Uni,Verse",Open Source'
    save(archive_dir, "info/202601.csv", "Description,Name,License", *records)
    return str(archive_dir)


def test_duplicate_label_keeps_first_position_and_last_name(spark, tmp_path):
    path = save(
        tmp_path,
        "labels.csv",
        "category_label,category_name",
        "Z,old",
        ",orphan",
        " A ,a ",
        "Z,",
        "M,m",
    )
    assert_rows(
        taxonomy_from_csv(spark, path),
        [("Z", None, 1), (" A ", "a ", 2), ("M", "m", 3)],
    )
    with pytest.raises(ValueError, match="needs the headings"):
        taxonomy_from_csv(spark, save(tmp_path, "other.csv", "label,name", "M,m"))


def test_published_taxonomy_can_be_edited_and_reimported(spark, tmp_path, out_dir):
    pages = [ranking_page("202607", 1, ("A", "a", "Spool"))]
    data_dir = write_tables(
        tmp_path / "data", ranking_pages=pages, category_labels=[MESH]
    )
    assert (
        monthly_run(spark, data_dir, out_dir, first_run=True, taxonomy_as_csv=True)
        .first()
        .category_label
        is None
    )
    (published_path,) = csv_files(f"{out_dir}/taxonomy_csv")
    edited_path = save(
        tmp_path, "edited.csv", published_path.read_text(), "Spool,Queue keeper"
    )
    df = monthly_run(
        spark,
        data_dir,
        out_dir,
        first_run=True,
        taxonomy_csv=edited_path,
        taxonomy_as_csv=True,
    )
    assert_rows(
        df.select("category_label", "multi_model_info", "flags"),
        [("Spool", "Queue keeper", ["1", "0"])],
    )
    taxonomy_rows = [
        tuple(row.values()) for row in csv_lines(f"{out_dir}/taxonomy_csv")
    ]
    assert taxonomy_rows == [("Spool", "Queue keeper"), ("Mesh", "Mesh DBMS")]


def test_reclassification_returns_changes_and_exports_all_rows(
    spark, awkward_dir, tmp_path, out_dir, as_if_large
):
    taxonomy = [
        ("Spool", "Spool store", 1),
        ("Queue/log", "Queue keeper", 2),
        ("files", "plain files", 3),
    ]
    edited_path = save(
        tmp_path,
        "edited.csv",
        "category_label,category_name",
        *(",".join(row[:2]) for row in taxonomy),
    )
    taxonomy_sql = f"(FROM (VALUES {', '.join(map(str, taxonomy))}) t (category_label, category_name, line_no))"
    changes_df = reclassify_history(
        spark, awkward_dir, out_dir, taxonomy_csv=edited_path
    )
    assert_matches_sql(changes_df, reclassification_changes(taxonomy_sql), awkward_dir)

    june_rows = csv_lines(f"{out_dir}/reclassified_csv/snapshot_month=202606")
    expected_ids = [
        row["row_id"]
        for row in load(awkward_dir, "ranking_rows")
        if row["snapshot_month"] == "202606"
    ]
    assert [int(row["row_id"]) for row in june_rows] == sorted(expected_ids)
    label_names = {
        row["category_label"]: row["category_name"]
        for row in csv_lines(f"{out_dir}/taxonomy_csv")
    }
    assert list(june_rows[0])[4:] == list(label_names) and {
        "Mesh",
        "mesh",
        "Queue/log",
        "v1.`x`",
    } < set(label_names)
    for row in june_rows:
        model_names = set(row["multi_model_info"].split(",")) - {""}
        assert [row[label] for label in label_names] == [
            str(int(name in model_names)) for name in label_names.values()
        ]

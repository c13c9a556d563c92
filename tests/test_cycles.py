"""Tests that labels, edits and ingested months persist across runs. The small tables are synthetic."""

from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER as MARK
from catalogflow.plans import cycles, refresh, sheets
from catalogflow.plans.history import listing_spells
from catalogflow.plans.monthly import monthly_run
from catalogflow.sources.inputs import read_table
from catalogflow.sources.manifests import read_output
from tests.support import naive_pages
from tests.support.awkward_tables import PADDING
from tests.support.compare import assert_rows, csv_files, csv_lines, collect_rows
from tests.support.tables import append_rows, load, write_tables

NOON = datetime(2026, 7, 1, 12, tzinfo=UTC)


def ranking_page(month, ranking_id, *systems, table="class=dbi"):
    month_abbr = {"202607": "Jul", "202608": "Aug"}[month]
    rows_html = "".join(
        f'<tr><th class="pad-l"><a href="{link}">{name}</a></th><th>{models}</th><td>1.50</td></tr>'
        for name, link, models in systems
    )
    html = f"""<table {table}><tr><td>{len(systems)} systems</td></tr>
        <tr><th>DBMS</th><th>Database Model</th><td colspan=1>Score</td></tr><tr><td>{month_abbr}<br>2026</td></tr>
        {rows_html}</table>{PADDING}"""
    fetch = {
        "fetch_id": int(month) * 10 + ranking_id,
        "fetched_at": NOON,
        "http_status": 200,
        "html": html,
    }
    return fetch | {
        "snapshot_month": month,
        "ranking_id": ranking_id,
        "url": f"list{ranking_id}",
    }


def info_page(name, table="class=tools", **attributes):
    cells = {"Name": name, **attributes}.items()
    rows_html = "".join(
        f"<tr><td class=attribute>{key}</td><td class=value>{value}</td></tr>"
        for key, value in cells
    )
    fetch = {
        "fetch_id": len(name),
        "fetched_at": NOON,
        "http_status": 200,
        "html": f"<table {table}>{rows_html}</table>{PADDING}",
    }
    return fetch | {"snapshot_month": "202607", "db_name": name, "url": name}


def ranking_row(row_id, month, name, **fields):
    return {
        "row_id": row_id,
        "snapshot_month": month,
        "ranking_id": 1,
        "dbms": name,
        **fields,
    }


def labelled(entry_id, name, month="202605", **fields):
    return {"entry_id": entry_id, "snapshot_month": month, "dbms": name, **fields}


def sheet(sheet_id, hour, csv_text):
    return {
        "sheet_id": sheet_id,
        "file_name": "edits.csv",
        "saved_at": NOON.replace(hour=hour),
        "csv_text": csv_text,
    }


def test_monthly_run_chain_carries_labels_and_flags_forward_and_is_idempotent(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        ranking_rows=[
            ranking_row(
                1, "202606", "Hot", dbms_insitelink="a", database_model="Pair-map"
            ),
            ranking_row(
                2, "202606", "Hot", dbms_insitelink="b", database_model="Pair-map"
            ),
            ranking_row(3, "202606", "Pausing"),
        ],
        ranking_pages=[
            ranking_page("202607", 1, ("Hot", "c", "Pair-map")),
            ranking_page(
                "202607", 2, ("Hot", "b", "Pair-map"), ("New", "n", "Pair map")
            ),
            ranking_page("202608", 1, ("Hot", "d", ""), ("Pausing", "p", "Late")),
        ],
        labelled_catalogue=[
            labelled(1, "Hot", has_company="Y", org_name=""),
            labelled(2, "Pausing", has_company="N"),
        ],
        category_labels=[
            {
                "category_label": "Pair-map",
                "category_name": "Pair-map store",
                "line_no": 1,
            }
        ],
    )
    # In July, 'Pair map' sorts first and takes the flag column of 'Pair-map'; in August, 'Late' sorts before both.
    expected = [
        ("202607", "list1", 1, True, "Hot", f"c{MARK}b", "Y", None, ["0", "1"]),
        ("202607", "list2", 1, True, "Hot", "b", "Y", None, ["0", "1"]),
        ("202607", "list2", 2, False, "New", "n", None, None, ["0", "0"]),
        (
            "202608",
            "list1",
            1,
            True,
            "Hot",
            f"d{MARK}b",
            "Y",
            None,
            ["0", "0", f"0{MARK}1"],
        ),
        ("202608", "list1", 2, False, "Pausing", "p", None, None, ["0", "0", "0"]),
    ]
    for _ in range(2):
        df = cycles.monthly_run_chain(spark, data_dir, out_dir)
        assert_rows(
            df.select(
                *df.columns[:5], "dbms_insitelink", "has_company", "org_name", "flags"
            ),
            expected,
        )
    assert [
        row["DBMS"]
        for row in csv_lines(f"{out_dir}/labelled_csv/snapshot_month=202608")
    ] == ["Hot", "Pausing"]


def test_monthly_run_passes_settings_to_every_stage(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data",
        ranking_pages=[ranking_page("202607", 1, ("A", "a", "Mesh"), table="id=list")],
        info_pages=[
            info_page(
                "A",
                "class=facts",
                Website="a.example",
                License="free",
                Developer="Acme",
            )
        ],
    )
    result_df = monthly_run(
        spark,
        data_dir,
        out_dir,
        first_run=True,
        ranking_selector=("table", {"id": "list"}),
        info_selector="facts",
        info_columns=["website", "license"],
        recalc_columns=["license"],
        recalc_rules={"license_recalc": F.upper},
        add_flags=False,
    )
    assert_rows(
        result_df.select("dbms", "open_source_license", "developer", "flags"),
        [("A", "FREE", None, [])],
    )
    assert read_output(spark, f"{out_dir}/joined").first().website == "a.example"


def test_upserted_export_edits_apply_to_next_month(spark, tmp_path, out_dir):
    rankings = [
        ranking_row(1, "202606", "Uni,Verse"),
        ranking_row(2, "202607", "Uni,Verse"),
    ]
    existing_entries = [
        labelled(1, "Uni,Verse", has_company="Y", repo_name="first-name")
    ]
    data_dir = write_tables(
        tmp_path / "data", ranking_rows=rankings, labelled_catalogue=existing_entries
    )
    refresh.refresh_catalogue(spark, data_dir, out_dir)
    (export_path,) = csv_files(f"{out_dir}/labelled_csv/snapshot_month=202606")
    append_rows(
        data_dir,
        "label_sheets",
        [sheet(1, 9, export_path.read_text().replace("first-name", "second-name"))],
    )
    sheets.sheet_upsert(spark, data_dir, out_dir)
    july_df = refresh.refresh_catalogue(spark, data_dir, out_dir, month="202607")
    assert_rows(july_df.select("has_company", "repo_name"), [("Y", "second-name")])


def test_curation_cycle_refreshes_from_edited_table(spark, tmp_path):
    names = ["A  B", "Same", "Added", "Unknown", None]
    data_dir = write_tables(
        tmp_path,
        ranking_rows=[
            ranking_row(n, "202606", name, dbms_insitelink="now")
            for n, name in enumerate(names)
        ],
        labelled_catalogue=[
            labelled(10, " A B", has_company="N", dbms_insitelink='"then",\n'),
            labelled(9, "A B", org_name="shadowed"),
            labelled(11, "Same", has_company="Y", org_name=""),
        ],
        label_sheets=[
            sheet(1, 9, "DBMS,has_company\nA B,Y\nSame,Y\nAdded,N\nUnranked,Y\n")
        ],
    )
    assert_rows(
        cycles.curation_cycle(spark, data_dir).select(
            "edit_outcome", "dbms", "has_company", "org_name", "dbms_insitelink"
        ),
        [
            ("updated", "A B", "Y", None, f'now{MARK}"then",\n'),
            ("unchanged", "Same", "Y", None, "now"),
            ("inserted", "Added", "N", None, "now"),
            (None, "Unknown", None, None, "now"),
            (None, None, None, None, "now"),
        ],
    )


def test_history_extension_assigns_sequential_ids_to_ingested_rows(
    spark, sample_dir, out_dir
):
    stored_rows = load(sample_dir, "ranking_rows")
    records = load(sample_dir, "info_records")
    latest_ids = defaultdict(lambda: None)
    for record in sorted(records, key=lambda record: record["record_id"]):
        latest_ids[record["snapshot_month"], record["system_name"]] = record[
            "record_id"
        ]
    new_keys = sorted(
        (month, fetch_id, name)
        for month, name, fetch_id, *_ in naive_pages.info_ingest(sample_dir)
    )
    new_keys = [
        (month, name) for month, _, name in new_keys if (month, name) not in latest_ids
    ]
    latest_ids |= {
        key: record_id
        for record_id, key in enumerate(new_keys, max(latest_ids.values()) + 1)
    }
    new_rows = enumerate(
        sorted(naive_pages.ranking_ingest(sample_dir)),
        max(row["row_id"] for row in stored_rows) + 1,
    )
    expected = [
        (row["row_id"], "stored", row["snapshot_month"], row["dbms"], row["score"])
        for row in stored_rows
    ]
    expected += [
        (row_id, "ingested", row[0], row[5], row[-1]) for row_id, row in new_rows
    ]
    for _ in range(2):
        history_df = cycles.history_extension(spark, sample_dir, out_dir)
        actual_df = history_df.select(
            "row_id", "origin", "snapshot_month", "dbms", "score", "record_id"
        )
        assert_rows(actual_df, [(*row, latest_ids[row[2:4]]) for row in expected])


def test_in_place_history_extension_is_visible_to_other_jobs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ranking_rows=[ranking_row(7, "202607", "A")],
        ranking_pages=[
            ranking_page("202607", 1, ("Not added", "", "")),
            ranking_page("202608", 1, ("A", "a", "")),
        ],
        info_pages=[info_page("A", Developer="Acme")],
    )
    history_df = cycles.history_extension(spark, data_dir, data_dir)
    assert_rows(
        history_df.select("row_id", "origin", "record_id"),
        [(7, "stored", 1), (8, "ingested", None)],
    )
    assert_rows(
        listing_spells(spark, data_dir).select("dbms", "first_month", "last_month"),
        [("A", "202607", "202608")],
    )
    assert_rows(
        read_table(spark, data_dir, "info_records").select("developer", "crawled_at"),
        [("Acme", NOON)],
    )


def test_three_way_merge_marks_conflicts_only_when_both_sides_changed(spark, tmp_path):
    # System name -> (December link, curated link, January link, expected link, expected merge outcome).
    cases = {
        "Site": ("x", "x", "y", "y", "updated"),
        "Hand": ("x", "z", "x", "z", "kept"),
        "Both": ("x", "z", "y", f"y{MARK}z", "conflict"),
        "Alike": ("x", "y", "y", "y", None),
        "No base": (None, "z", "y", f"y{MARK}z", "conflict"),
        "Gone": ("x", "z", None, "z", None),
        "Blank": ("x", None, "y", "y", None),
    }
    rankings = [
        ranking_row(n, "202512", name, dbms_insitelink=case[0])
        for n, (name, case) in enumerate(cases.items())
    ]
    rankings += [
        ranking_row(n, "202601", f" {name}", dbms_insitelink=case[2])
        for n, (name, case) in enumerate(cases.items(), 20)
    ]
    rankings += [
        ranking_row(10, "202601", "Site"),
        ranking_row(30, "202601", "Year"),
        ranking_row(31, "202602", "Site"),
    ]
    edits = [
        labelled(n, name, "202512", dbms_insitelink=case[1])
        for n, (name, case) in enumerate(cases.items())
    ]
    info_records = [
        {
            "record_id": n,
            "snapshot_month": "202601",
            "system_name": "Year",
            "initial_release": year,
        }
        for n, year in enumerate(["1999", "2004.0"])
    ]
    edits.append(labelled(9, "Year", "202512", initial_release_recalc="2004"))
    merged_df = refresh.three_way_merge(
        spark,
        write_tables(
            tmp_path,
            ranking_rows=rankings,
            info_records=info_records,
            labelled_catalogue=edits,
        ),
    )
    expected = [
        (
            "202601",
            name,
            expected_link,
            None,
            *(
                ["dbms_insitelink"] * (outcome == candidate)
                for candidate in ("updated", "kept", "conflict")
            ),
        )
        for name, (*_, expected_link, outcome) in cases.items()
    ]
    actual_df = merged_df.select(
        *merged_df.columns[:3], "initial_release_recalc", *merged_df.columns[-3:]
    )
    assert_rows(actual_df, [*expected, ("202601", "Year", None, "2004", [], [], [])])


def test_sheet_disagreements_counts_each_sheet_once_and_breaks_ties_by_recency(
    spark, tmp_path
):
    csv_bodies = {
        (1, 9): "A,N,x\nA,Y,\nAgreed,Y,",
        (2, 10): "A ,Y,y\nAgreed,Y,\n,N,",
        (4, 11): "A,y,\nA,N,z,too long",
        (3, 11): "A,-,\n,Y,",
    }
    sheet_rows = [
        sheet(*key, f"DBMS,has_company,org_name\n{body}")
        for key, body in csv_bodies.items()
    ]
    assert_rows(
        sheets.sheet_disagreements(
            spark, write_tables(tmp_path, label_sheets=sheet_rows + sheet_rows[-1:] * 3)
        ),
        [
            ("A", "has_company", 4, 3, "Y", 2, "y", 4),
            ("A", "org_name", 2, 2, "y", 1, "y", 2),
        ],
    )


@pytest.fixture
def legacy_csv(tmp_path):
    path = tmp_path / "first table.csv"
    path.write_text(
        "id,category,system,is_open_source,has_company,github_repo_link,score,overall_rank,"
        "Pair-map,v1.x,org_name,repo_name\n"
        '7,"Pair-map,Multi-model"," Uni,""Verse""",Y,,-,1.50,3,1,,a\\b,\n'
    )
    return str(path)


def test_legacy_import_reads_labels_from_csv_header(spark, legacy_csv, out_dir):
    expected = (
        7,
        "Pair-map,Multi-model",
        ' Uni,"Verse"',
        "Y",
        None,
        "-",
        1.5,
        3,
        "a\\b",
        None,
        ["Pair-map"],
        ["v1.x"],
    )
    assert collect_rows(sheets.import_legacy_csv(spark, legacy_csv, out_dir)) == [
        expected
    ]
    assert read_table(spark, out_dir, "legacy_catalogue").dtypes[8:10] == [
        ("flag_pair_map", "int"),
        ("flag_v1.x", "int"),
    ]


def test_legacy_migration_accepts_csv_input(spark, legacy_csv, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ranking_rows=[ranking_row(1, "202501", 'Uni,"Verse"')]
    )
    assert (
        refresh.legacy_migration(spark, data_dir, legacy_csv=legacy_csv)
        .first()
        .has_github_repo
        == "Y"
    )

"""Small synthetic test cases for each job that has a SQL equivalent.

Expected rows are derived by hand from the job's requirements, so these tests catch logic errors
shared by a job and its SQL, which comparing the two would miss.
"""

from datetime import UTC, datetime

import pytest

from catalogflow.cli import discover_jobs
from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER as MARK
from catalogflow.functions.conflicts import DEFAULT_CONFLICT_MARKER
from tests.support.compare import assert_rows
from tests.support.tables import write_tables
from tests.test_sql_statements import jobs_with_sql

DEC = "202512"
JAN = "202601"
FEB = "202602"
MAR = "202603"
APR = "202604"
MAY = "202605"
JUN = "202606"
PAGE = "é" * 1001
ID_COLUMNS = {
    "ranking_rows": "row_id",
    "info_records": "record_id",
    "labelled_catalogue": "entry_id",
    "legacy_catalogue": "legacy_id",
    "category_labels": "line_no",
    "starter_labels": "line_no",
}
EXAMPLES = {}


def example(job_name, rows, expected, columns="*", where="true"):
    """Register a test case. `rows` are (table, fields) pairs; IDs default to 1, 2, ... per table in input order."""
    tables = {}
    for table, fields in rows:
        table_rows = tables.setdefault(table, [])
        table_rows.append(
            {ID_COLUMNS.get(table, "fetch_id"): len(table_rows) + 1} | fields
        )
    EXAMPLES[job_name] = tables, expected, columns.split(), where


def at(hour, minute=0):
    return datetime(2026, 6, 1, hour, minute, tzinfo=UTC)


def rank(month, name, score=None, **fields):
    return (
        "ranking_rows",
        {"snapshot_month": month, "ranking_id": 1, "dbms": name, "score": score}
        | fields,
    )


def link(month, name, url, score=None):
    return rank(month, name, score, dbms_insitelink=url)


def models(labels, model_names=None, month=JUN, name=None, score=None):
    return rank(month, name, score, database_model=labels, multi_model_info=model_names)


def info(month, name, **fields):
    return "info_records", {"snapshot_month": month, "system_name": name} | fields


def catalogue_entry(month, name, repo_flag=None, **fields):
    return (
        "labelled_catalogue",
        {"snapshot_month": month, "dbms": name, "has_github_repo": repo_flag} | fields,
    )


def legacy(name, repo_flag=None, **fields):
    return (
        "legacy_catalogue",
        {"system_name": name, "is_open_source": repo_flag} | fields,
    )


def category(label, name, table="category_labels"):
    return table, {"category_label": label, "category_name": name}


def fetch(
    fetch_id, status, html=PAGE, url="u", month=JUN, time=at(9), table="info_pages"
):
    fields = {
        "snapshot_month": month,
        "url": url,
        "fetched_at": time,
        "http_status": status,
        "html": html,
    }
    return table, {"fetch_id": fetch_id} | fields


FETCHES = [
    fetch(1, None),
    fetch(2, 503, "CHALLENGE.js"),
    fetch(3, 404),
    fetch(4, 200, PAGE[1:]),
    *[fetch(5, 200)] * 2,
]
example(
    "page_validity",
    [*FETCHES, fetch(5, 202, None, table="ranking_pages")],
    [
        ("info", 1, 1001, "no_response"),
        ("info", 2, 12, "challenge"),
        ("info", 3, 1001, "bad_status"),
        ("info", 4, 1000, "too_short"),
        ("info", 5, 1001, "usable"),
        ("ranking", 5, None, "challenge"),
    ],
    "page_kind fetch_id html_length verdict",
)
example(
    "stream_fetch_health",
    [*FETCHES, fetch(6, 200, time=at(9, 59)), fetch(7, 200, time=at(10))],
    [(at(9), 6, 1, 1, 2, 2), (at(10), 1, 0, 0, 1, 0)],
)
example(
    "fetch_retry_runs",
    [
        fetch(9, None, time=at(8)),
        fetch(2, 200),
        fetch(2, 200),
        fetch(3, 500),
        fetch(4, 200, None, time=at(11)),
    ],
    [(JUN, "u", 1, 2, at(8), at(9), True), (JUN, "u", 2, 2, at(9), at(11), False)],
)
CRAWL_ROWS = [
    *(
        link(JUN, name, url, score)
        for name, url, score in [("B", "u", 1.0), ("A", "v", 2.0), ("B", "u", 3.0)]
    ),
    *(
        link(JUN, "Stored", "u"),
        link(JUN, "Unlinked", None),
        link(JUN, None, "u"),
        link(MAY, "Stored", "u", 4.0),
    ),
    *(info(JUN, "Stored"), info(JUN, "a"), *FETCHES, fetch(6, 500, url="v")),
]
example(
    "pending_fetch_batches",
    CRAWL_ROWS,
    [(JUN, "B", "u", 1, 1, 5), (JUN, "A", "v", 2, 1, 1), (MAY, "Stored", "u", 1, 1, 0)],
)
example(
    "crawl_coverage",
    CRAWL_ROWS,
    [
        (JUN, "usable", 1, 3.0),
        (JUN, "failing", 1, 2.0),
        (JUN, "stored", 1, 0.0),
        (MAY, "not_fetched", 1, 4.0),
    ],
)
example(
    "month_readiness",
    [
        catalogue_entry(DEC, None),
        rank(JAN, "A"),
        rank(JAN, "A"),
        info(JAN, "B"),
        *[fetch(1, 200, month=MAR)] * 2,
    ],
    [
        (DEC, "202511", JAN, "Dec-2025", 0, 0, 0, 0, 1, False),
        (JAN, DEC, FEB, "Jan-2026", 0, 0, 2, 1, 0, True),
        (FEB, JAN, MAR, "Feb-2026", 0, 0, 0, 0, 0, False),
        (MAR, FEB, APR, "Mar-2026", 0, 1, 0, 0, 0, False),
    ],
)

JOIN_ROWS = [
    *(rank(JUN, "A"), rank(JUN, "A "), rank(MAY, "A"), rank(JUN, None)),
    info(
        JUN,
        "A",
        initial_release="2004.5",
        current_release="123456789",
        license="Open Source",
        cloud_based_only="NO",
    ),
    info(
        JUN, "A", initial_release="1990s", current_release="v7", license=" commercial"
    ),
    info(JUN, "Unranked"),
]
example(
    "ranking_info_join",
    JOIN_ROWS,
    [(1, 1), (1, 2), (2, None), (3, None), (4, None)],
    "row_id record_id",
)
example(
    "enrich_snapshot",
    JOIN_ROWS,
    [
        (1, 2004, 5678, "Y", "N"),
        (1, None, None, " commercial", None),
        *((row_id, None, None, None, None) for row_id in (2, 3, 4)),
    ],
    "row_id initial_release_recalc current_release_recalc license_recalc cloud_based_only_recalc",
)
example(
    "recalc_user_rules",
    [
        info(
            JUN,
            "A",
            developer=" x",
            license="Not OPEN source",
            supported_programming_languages="C, c,,C ",
        ),
        info(JUN, "B"),
    ],
    [(1, " x", "Y", 2), (2, None, None, None)],
)
example(
    "ranking_info_as_of",
    [
        rank("202511", "A"),
        rank(FEB, " A"),
        rank(MAR, "A"),
        info(MAR, "A"),
        info(DEC, "A"),
        info(DEC, "A ", developer="x"),
    ],
    [(1, None, None, None), (2, 3, 2, "x"), (3, 1, 0, None)],
    "row_id record_id age_months developer",
)

MODEL_ROWS = [
    models("Grid, Multi-model", "Grid DBMS,Grid tile store"),
    models("Grid tile,Reel,Reel,Odd", "prose,Reel store,prose"),
    models("Multi-model", "Odd"),
    models(None, "like a Reel or a Grid,an Odd one,Multi-model with Reel"),
    models("Multi-model", "nothing known"),
]
STORED_LABELS = [
    ("Reel", "Reel store"),
    ("Old", "Reel store"),
    ("Blank", ""),
    ("Kept", "Kept DBMS"),
    ("Twin", "Kept DBMS"),
]
CATEGORY_ROWS = [category(*entry) for entry in STORED_LABELS]
example(
    "taxonomy_update",
    MODEL_ROWS + CATEGORY_ROWS,
    [
        ("Grid", "Grid tile store", 1),
        ("Grid tile", "Grid tile store", 2),
        ("Odd", "Odd", 3),
        ("Reel", "Reel store", 4),
        ("Blank", None, 5),
        ("Kept", "Kept DBMS", 6),
    ],
)
example(
    "taxonomy_bootstrap",
    [
        models("b,Z,A", "A one"),
        *(
            category(*entry, "starter_labels")
            for entry in [("Z", "Zed"), ("Y", "Zed"), ("X", "Ex")]
        ),
    ],
    [
        ("A", "A one", "matched", 1),
        ("Z", "Zed", "default", 2),
        ("b", None, "unnamed", 3),
        ("X", "Ex", "kept", 4),
    ],
)
example(
    "label_mapping_options",
    [models("Mesh,tile", "Mesh DBMS,big MESH,Grid Tile")],
    [
        ("Mesh", "Mesh DBMS", "Mesh DBMS", "Mesh DBMS", "big mesh"),
        ("tile", "tile", "unmapped", "", "grid tile"),
    ],
)
example(
    "model_list_completion",
    MODEL_ROWS + CATEGORY_ROWS,
    [
        ("Grid", "Grid tile store,Grid DBMS"),
        (
            "Grid tile,Reel,Reel,Odd",
            "Grid tile store,Reel store,Reel store,Odd,prose,prose",
        ),
        (None, "Odd"),
    ],
    "model_labels multi_model_info",
    "row_id < 4",
)
example(
    "primary_label",
    [*MODEL_ROWS, models(None, "Blank"), *CATEGORY_ROWS],
    [
        (1, "Grid tile", "name"),
        (2, "Grid tile", "name"),
        (3, "Odd", "name"),
        (4, "Odd", "substring"),
        (5, None, "none"),
        (6, "Blank", "label"),
    ],
)
example(
    "model_flags",
    MODEL_ROWS + CATEGORY_ROWS,
    [
        (1, ["Grid", "Grid tile"]),
        (2, ["Grid", "Grid tile", "Odd", "Reel"]),
        (3, ["Odd"]),
        (4, []),
        (5, []),
    ],
)
example(
    "model_vocabulary",
    [models("A, A,", "A", JAN), models("A", None, DEC)],
    [
        ("database_model", "A", 3, 2, DEC, JAN),
        ("database_model", "", 1, 1, JAN, JAN),
        ("multi_model_info", "A", 1, 1, JAN, JAN),
    ],
)
example(
    "unmapped_model_items",
    [
        models("bold reels,Reel", "bold reels", JAN, "A"),
        models("Multi-model", "bold reels,Kept DBMS,x", DEC),
        *CATEGORY_ROWS,
    ],
    [("bold reels", 1, DEC, ["Reel", "Old"]), ("x", 0, DEC, [])],
)

example(
    "category_share_trend",
    [
        models("M", "M1", DEC, "A", 3.0),
        models(None, None, DEC, "B", 1.0),
        models("M", None, JAN, "A"),
        models("M", None, MAR, "A", 2.0),
    ],
    [
        (DEC, "M", 1, 3.0, 0.75, None),
        (DEC, "(none)", 1, 1.0, 0.25, None),
        (JAN, "M", 1, 0.0, None, 0.75),
        (MAR, "M", 1, 2.0, 1.0, None),
    ],
)
example(
    "model_pairs",
    [
        models("b,Z", "b1,Z1", name="A"),
        models("Z", "b1", name="B"),
        models("b,Z", name="C"),
        models("b", name="C "),
    ],
    [(JUN, "Z", "b", 2, 2, 3, 2 / 3)],
)
example(
    "top_half_per_category",
    [
        models("M", "M1", JUN, name, score)
        for name, score in [("b", 2.0), ("Z", 2.0), ("C", 1.0), ("D", 9.0), ("D", None)]
    ],
    [(JUN, "Z", "M", 2.0, 1, 3), (JUN, "b", "M", 2.0, 2, 3)],
)
MARKET_ROWS = [
    *(
        rank(JAN, name, score)
        for name, score in [("A", 9.0), ("A", 3.0), ("B", 1.0), ("C", None), ("D", 3.0)]
    ),
    info(
        JAN,
        "A",
        license="Open Source",
        primary_database_model="M",
        developer="Acme  Inc",
    ),
    info(JAN, "B", license="commercial", primary_database_model="M", developer=" "),
    info(JAN, "C", license="open source", developer="acme inc "),
    info(JAN, "D", license="open source ", developer="ACME INC"),
    info(JAN, "Unranked", license="commercial", developer="Other"),
]
example(
    "open_source_share",
    MARKET_ROWS,
    [
        (JAN, False, "M", 2, 1, 1, 0.75),
        (JAN, False, "(none)", 2, 1, 0, None),
        (JAN, True, "(all)", 4, 2, 1, 0.75),
    ],
)
example("developer_portfolio", MARKET_ROWS, [(JAN, "acme inc", 3, 6.0, 1, "A")])
example(
    "release_cohorts",
    [
        info(JAN, "A", initial_release="1999"),
        info(
            JAN,
            "A",
            initial_release="2004",
            current_release="2025",
            license="open source",
        ),
        info(
            JAN,
            "B",
            initial_release="2004.0",
            current_release="2027",
            cloud_based_only="Yes",
        ),
        info(JAN, "C", initial_release="2004"),
        info(JAN, "D", current_release="2026"),
    ],
    [(JAN, 2004, 3, 1, 1, 2, 1)],
)
example(
    "top_movers",
    [
        *(rank(DEC, name, 1.1) for name in "abcdefg"),
        *(
            rank(JAN, name, score)
            for name, score in zip("abcdef", [1.3, 1.3, 1.3, 2.1, 1.1, 0.1])
        ),
        rank(FEB, "g", 9.0),
    ],
    [
        (JAN, 1, "up", 1, "d", 1.0),
        (JAN, 1, "up", 2, "a", 0.2),
        (JAN, 1, "up", 3, "b", 0.2),
        (JAN, 1, "down", 1, "f", -1.0),
    ],
)
example(
    "technology_support",
    [
        info(JAN, name, implementation_language=value)
        for name, value in zip("AABC", ["Go", "C, C,c", "C", " ,"])
    ],
    [
        (JAN, "implementation_language", "C", 2, 1.0),
        (JAN, "implementation_language", "c", 1, 0.5),
    ],
)
example(
    "score_forecast",
    [
        rank(DEC, "A", 7.0),
        rank(JAN, "A", 5.0),
        rank(FEB, "A", 1.0),
        rank(FEB, "A"),
        rank(MAR, "A", 1.0),
        rank(APR, "B", 1.0),
    ],
    [("A", 3, -2.0, -3.0)],
)

example(
    "join_chosen_columns",
    [
        rank(JUN, "A"),
        rank(JUN, None),
        rank(JUN, "a"),
        legacy("A"),
        legacy("A"),
        legacy(None),
    ],
    [("A", 1, 1), ("A", 1, 2), (None, 2, 3), ("a", 3, None)],
    "system_key row_id legacy_id",
)
example(
    "merge_by_rules",
    [
        link(JUN, "A ", "u", 1.5),
        rank(JUN, None, overall_rank=2),
        legacy("A", "N"),
        legacy(" A", "Y", overall_rank=7),
        legacy(None, "?"),
    ],
    [
        (JUN, "A ", 1, 1.5, None, 7, "Y", None, "u"),
        (JUN, None, 2, None, None, 2, "?", None, None),
    ],
)
example(
    "fuse_info_months",
    [
        info(DEC, "A", developer="x", license="l", typing="t"),
        info(JAN, "A", developer="X", typing="t"),
        info(MAR, "A"),
    ],
    [
        (1, None, "x", "l", 0, 0),
        (2, 1, f"X{DEFAULT_CONFLICT_MARKER}x", "l", 1, 1),
        (3, None, None, None, 0, 0),
    ],
    "record_id old_record_id developer license conflict_count filled_count",
)
example(
    "fuse_two_keys",
    [
        catalogue_entry(MAY, None, org_name="-"),
        catalogue_entry(MAY, "A"),
        legacy(None, "Y", org_name="o", repo_name="r"),
        legacy("a", "N"),
    ],
    [
        (None, 1, 1, None, None, None, f"-{DEFAULT_CONFLICT_MARKER}o", "r", "Y"),
        ("A", 2, *[None] * 7),
    ],
)
REFRESH_ROWS = [
    *(
        link(JUN, " A", "new", 2.0),
        rank(JUN, None),
        info(JUN, " A", initial_release="2004"),
    ),
    catalogue_entry(
        MAY,
        "A",
        "N",
        developer="x",
        dbms_insitelink="old",
        initial_release_recalc="2004.0",
        license_info="kept",
    ),
    *(
        catalogue_entry(MAY, "A ", "Y", developer="x"),
        catalogue_entry(MAY, None, "Y"),
        catalogue_entry(APR, "A", "older"),
    ),
]
REFRESH_COLUMNS = (
    "dbms has_github_repo developer dbms_insitelink initial_release_recalc license_info"
)
example(
    "automerge",
    REFRESH_ROWS,
    [("A", "Y", "x", "new", 2004, None), (None,) * 6],
    REFRESH_COLUMNS,
)
example(
    "refresh_catalogue",
    REFRESH_ROWS,
    [
        ("A", f"Y{MARK}N", "x", f"new{MARK}old", f"2004{MARK}2004.0", "kept"),
        (None,) * 6,
    ],
    REFRESH_COLUMNS,
)
example(
    "refresh_conflict_summary",
    REFRESH_ROWS,
    [
        ("developer", 1, 0, 0, 0, 0),
        ("has_github_repo", 0, 1, 0, 0, 0),
        ("license_info", 0, 0, 0, 1, 0),
        ("org_name", 0, 0, 0, 0, 1),
    ],
    where="column_name IN ('developer', 'has_github_repo', 'license_info', 'org_name')",
)
example(
    "legacy_migration",
    [
        models("M", "M1", DEC, "A  B"),
        rank(JAN, "Later"),
        legacy("A B", "N"),
        legacy("A B ", "Y", score=9.0, category="Old"),
    ],
    [("A B", "M", "Y", None, ["M"])],
    "dbms category_label has_github_repo score flagged",
)
example(
    "catalogue_backfill",
    [
        link(DEC, "A", "1"),
        link(JAN, "A", "2"),
        link(APR, "A", "2"),
        link(DEC, "B", "b"),
        link(APR, "B", None),
        legacy("A", "Y"),
        legacy("B", "N"),
    ],
    [
        (DEC, "A", "1", "Y"),
        (JAN, "A", f"2{MARK}1", "Y"),
        (APR, "A", f"2{MARK}2{MARK}1", "Y"),
        (DEC, "B", "b", "N"),
        (APR, "B", None, None),
    ],
    "snapshot_month dbms dbms_insitelink has_github_repo",
)
example(
    "catalogue_csv_export",
    [catalogue_entry(DEC, ' "A",\n\\', score="07", developer="")],
    [("Score_Dec-2025", ' "A",\n\\', "07", None)],
    "score_heading dbms score developer",
)

CONFLICT_ROWS = [
    catalogue_entry(
        MAY,
        "A",
        developer=f"x{MARK}X{MARK}x",
        license_info=f"{MARK}old",
        category_label=f"new{MARK}old",
    ),
    catalogue_entry(MAY, "B"),
]
example(
    "conflict_worklist",
    CONFLICT_ROWS,
    [
        ("developer", ["x", "X", "x"], 2),
        ("license_info", ["", "old"], 2),
        ("category_label", ["new", "old"], 2),
    ],
    "column_name candidates distinct_candidates",
)
example(
    "conflict_resolution",
    CONFLICT_ROWS,
    [(1, "A", "old", "x", None, None, None, 3), (2, "B", *[None] * 5, 0)],
)
example(
    "labelled_version_diff",
    [
        catalogue_entry(DEC, "A", "Y", org_name="o"),
        catalogue_entry(JAN, "A", "N"),
        catalogue_entry(JAN, "A ", "y", repo_name="r"),
        catalogue_entry(MAR, "A", "N"),
    ],
    [
        (JAN, "A", "has_github_repo", "Y", "y", "changed"),
        (JAN, "A", "org_name", "o", None, "cleared"),
        (JAN, "A", "repo_name", None, "r", "set"),
    ],
)
RENAME_ROWS = [
    link(MAY, "Old", "u"),
    link(JUN, "b", "u"),
    link(JUN, "Z", "u"),
    link(JUN, "Stays", "s"),
    catalogue_entry(MAY, "Stays", "N"),
]
example(
    "lost_labels",
    [
        *RENAME_ROWS,
        catalogue_entry(MAY, "Old", "Y", dbms_insitelink="u"),
        catalogue_entry(MAY, "Unlabelled"),
        catalogue_entry(JUN, "No next month", "Y"),
    ],
    [(MAY, "Old", "Y", None, "Z")],
)
example(
    "label_transfer",
    [*RENAME_ROWS, catalogue_entry(APR, "Z", "N"), catalogue_entry(MAY, "Old", "Y")],
    [("b", "Old", MAY, "Y", *[None] * 4)],
)
example(
    "label_recovery",
    [
        *(rank(JUN, name) for name in "ABCD"),
        *(
            catalogue_entry(APR, "A", "Y"),
            catalogue_entry(MAR, "A", "N", org_name="o"),
            catalogue_entry(MAY, "A"),
            catalogue_entry(MAY, "C", "N"),
        ),
        *(legacy("A", "N"), legacy("B", "Y"), legacy("B"), legacy("C", "Y")),
    ],
    [("A", APR, "Y", *[None] * 4), ("B", "legacy", "Y", *[None] * 4)],
)
example(
    "labelling_queue",
    [
        *(
            rank(JUN, "b", 1.0),
            rank(JUN, "Z", 1.0),
            rank(JUN, "A"),
            rank(JUN, "Done", 9.0),
            rank(MAY, "Gone", 9.0),
        ),
        *(
            catalogue_entry(APR, "A", "Y"),
            catalogue_entry(MAY, "b", "Y"),
            catalogue_entry(MAY, "Z"),
            catalogue_entry(MAY, "Done", "Y", has_company="N"),
        ),
    ],
    [("Z", "unlabelled", 1.0, 1), ("b", "no_company", 1.0, 2), ("A", "new", None, 3)],
)
example(
    "open_source_repo_list",
    [
        catalogue_entry(
            APR, "b", "y", github_repo_link=" O/R", has_company="Y, bought"
        ),
        catalogue_entry(MAY, "Z", "Y", github_repo_link="o/r"),
        catalogue_entry(APR, "C", "Y", github_repo_link="o/s"),
        catalogue_entry(MAY, "D", "Y", github_repo_link="o/t/u"),
        catalogue_entry(MAY, "E", "N", github_repo_link="o/v"),
    ],
    [("o", "r", ["Z", "b"], True, MAY, 2), ("o", "s", ["C"], False, APR, 2)],
)

example(
    "labelled_integer_cast",
    [
        catalogue_entry(
            MAY,
            "A",
            overall_rank=" 07.",
            initial_release_recalc="2004.5",
            current_release_recalc=" ",
        ),
        catalogue_entry(
            MAY,
            "B",
            overall_rank="9" * 20,
            initial_release_recalc="-7.00",
            current_release_recalc="1e3",
        ),
    ],
    [
        (1, 7, None, None, ["initial_release_recalc"]),
        (2, None, -7, None, ["overall_rank", "current_release_recalc"]),
    ],
)
example(
    "legacy_flag_check",
    [
        legacy(
            "A",
            category="Tabular DBMS, Pair-map,Multi-model",
            flag_tabular_dbms=1,
            flag_pair_map=0,
        )
    ],
    [(1, "flag_pair_map", "A", 0, 1), (1, "flag_mesh", "A", None, 0)],
)
example(
    "duplicate_key_report",
    [
        rank(JUN, "A"),
        rank(JUN, "A", ranking_id=2),
        rank(JUN, " A"),
        rank(JUN, "a"),
        rank(MAY, "A"),
        *[catalogue_entry(MAY, " ")] * 2,
    ],
    [("ranking_rows", JUN, "A", 3, 2, 3)],
)
example(
    "rank_order_check",
    [
        rank(JUN, None, score, overall_rank=overall_rank)
        for score, overall_rank in [(9.0, 3), (5.0, 4), (5.0, 3), (1.0, 8), (None, 1)]
    ],
    [(1, JUN, 1, 9.0, 3, 3)],
)
example(
    "printed_history_check",
    [
        *(rank(DEC, name, 1.0, overall_rank=5) for name in "ABCD"),
        rank(JAN, "A", 1.1, rank_last_month=5, score_change_month=0.1),
        rank(JAN, "B", 1.1, score_change_month=0.11),
        rank(JAN, "C", rank_last_month=6, score_change_month=3.0),
        rank(FEB, "D", 1.0, rank_last_month=6),
    ],
    [(6, 2, 5, 1.0, False, True), (7, 3, 5, 1.0, True, False)],
)
example(
    "repo_link_check",
    [
        catalogue_entry(
            MAY, "A", repo_flag, github_repo_link=url, org_name="o", repo_name="r"
        )
        for repo_flag, url in [
            ("Y", " - "),
            ("y", None),
            ("N", "o /r"),
            ("N", "o/r"),
            ("Y", "O/r"),
            ("Y", " o/r"),
        ]
    ],
    [
        (1, "missing_link", None, None),
        (3, "malformed_link", None, None),
        (4, "unexpected_link", "o", "r"),
        (5, "names_differ", "O", "r"),
    ],
)
example(
    "attribute_fill_rates",
    [
        info(DEC, "A", typing="é"),
        info(DEC, "A", typing=" \t "),
        info(JAN, "A"),
        info(MAR, "A", typing="no"),
    ],
    [
        (DEC, "typing", 2, 1, 0.5, None, 3),
        (JAN, "typing", 1, 0, 0.0, 0.5, None),
        (MAR, "typing", 1, 1, 1.0, None, 2),
    ],
    where="column_name = 'typing'",
)

example(
    "month_stamped_history",
    [
        rank(JUN, "A", 9.0),
        rank(JUN, "A ", overall_rank=1),
        rank("202506", "A", 2.0),
        rank(MAY, "B", 3.0),
        rank(APR, "C", 1.0),
    ],
    [("A", None, 1, None, None, 2.0, None), ("B", None, None, 3.0, None, None, None)],
)
example(
    "latest_info",
    [
        info(JUN, "A", developer="x"),
        info(JUN, "A ", license="l"),
        info(MAY, "A", developer="late"),
    ],
    [("A", 2, JUN, None, None, "l", None, 3)],
)
example(
    "info_history",
    [
        info(month, "A", developer=name)
        for month, name in [(DEC, "x"), (FEB, "y"), (FEB, "x"), (MAR, None), (MAY, "x")]
    ],
    [(1, DEC, MAR, "x"), (2, MAR, MAY, None), (3, MAY, None, "x")],
    "version_no valid_from valid_to developer",
)
example(
    "snapshot_changes",
    [
        link(DEC, "A", "u"),
        link(DEC, "B", "v"),
        rank(DEC, "C"),
        rank(JAN, "A"),
        rank(JAN, "C "),
        rank(JAN, "D"),
        rank(MAR, "E"),
    ],
    [
        (JAN, "A", "changed", "u"),
        (JAN, "B", "dropped", "v"),
        (JAN, "D", "entered", None),
    ],
    "snapshot_month dbms change_kind old_link",
)
example(
    "listing_spells",
    [
        rank(DEC, "A", 5.0),
        rank(DEC, "A", 1.0),
        rank(JAN, "A ", ranking_id=2),
        rank(MAR, "A"),
    ],
    [("A", DEC, JAN, 2, 5.0, False), ("A", MAR, MAR, 1, None, True)],
)
example(
    "rename_candidates",
    [
        *(rank(DEC, name) for name in ["Alpha", "Alphb"]),
        *(rank(JAN, name) for name in ["ALPHA", "lphax", "Alphb", "Al"]),
        rank(JAN, "Alpho", ranking_id=2),
    ],
    [(JAN, 1, "Alpha", "ALPHA", 0), (JAN, 1, "Alpha", "lphax", 2)],
)
example(
    "system_identities",
    [
        link(MAR, "c", "v"),
        link(JAN, "b", "u"),
        link(FEB, "b", "v"),
        link(DEC, "Z", "u"),
        rank(JAN, "X"),
        rank(JAN, "Y"),
    ],
    [
        ("Z", "Z", 3, "c"),
        ("b", "Z", 3, "c"),
        ("c", "Z", 3, "c"),
        ("X", "X", 1, "X"),
        ("Y", "Y", 1, "Y"),
    ],
)
example(
    "system_editions",
    [
        *(
            rank(JUN, name)
            for name in ("Alpha  DB Cloud", "Alpha DB", "Alphabet", "Hosted DB")
        ),
        *(
            catalogue_entry(MAY, name, has_company=flag)
            for name, flag in [("Alpha DB", "Y"), ("Alpha", "N"), ("Host", "N")]
        ),
    ],
    [("Alpha DB Cloud", "Alpha DB", "Y", None, 2), ("Alpha DB", "Alpha", "N", None, 1)],
)
example(
    "refresh_flag_conflicts",
    [
        *[rank(JUN, "A", database_model="Mesh, Grid", multi_model_info="Mesh DBMS")]
        * 2,
        rank(JUN, "B", database_model="Mesh"),
        catalogue_entry(MAY, "A", flag_mesh="0", flag_grid=f"1{MARK}0"),
        catalogue_entry(MAY, "B", flag_grid="0"),
    ],
    [("A", "Mesh", 1, "0", 2), ("A", "Grid", 0, f"1{MARK}0", 2)],
)
example(
    "stream_current_catalogue",
    [
        rank(JUN, "A", 1.0),
        rank(JUN, "A "),
        rank(DEC, "A", 9.0),
        catalogue_entry(MAY, "A", "Y"),
        catalogue_entry(APR, "A", "N"),
    ],
    [("A", DEC, JUN, None, None, "Y", None, None)],
)
example(
    "stream_ranking_info_join",
    [
        rank(JUN, "A", crawled_at=at(9)),
        rank(JUN, "a"),
        info(JUN, "A", crawled_at=at(8)),
        info(JUN, "A", crawled_at=at(10)),
    ],
    [(1, 1, at(9)), (1, 2, at(10))],
    "row_id record_id ready_at",
)
example(
    "stream_license_changes",
    [
        info(JUN, "A", crawled_at=at(hour), license=text)
        for hour, text in [
            (11, "Free"),
            (8, "Open Source"),
            (9, None),
            (10, "open source"),
            (10, "commercial"),
        ]
    ],
    [(5, "A", at(10), "Y", "N"), (1, "A", at(11), "N", "free")],
)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    tables, expected, columns, where = EXAMPLES[name]
    assert_rows(
        discover_jobs()[name](spark, write_tables(tmp_path, **tables))
        .filter(where)
        .select(columns),
        expected,
    )


def test_every_job_with_sql_has_an_example():
    assert EXAMPLES.keys() == {case.id for case in jobs_with_sql()}

import json

import pytest
from pyspark.sql import functions as F

from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER
from catalogflow.operators.taxonomy import Matcher
from catalogflow.plans import (
    curation,
    refresh,
    refresh_sql,
    taxonomy,
    taxonomy_sql,
    trends,
)
from catalogflow.plans.reclassification import reclassify_history
from catalogflow.sources.manifests import read_output
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    csv_lines,
    collect_rows,
)
from tests.support.tables import append_rows, load, write_tables


def items(rows, column):
    return {item.strip() for row in rows for item in (row[column] or "").split(",")} - {
        ""
    }


def test_taxonomy_replay_matches_sequential_monthly_updates(spark, data_dir, out_dir):
    rankings = load(data_dir, "ranking_rows")
    stored_entries = sorted(
        load(data_dir, "category_labels"), key=lambda entry: entry["line_no"]
    )
    previous = {
        entry["category_label"]: entry["category_name"] or None
        for entry in stored_entries
    }
    expected = []
    for month in sorted({row["snapshot_month"] for row in rankings}):
        month_rows = [row for row in rankings if row["snapshot_month"] == month]
        names, current = items(month_rows, "multi_model_info"), {}
        for label in sorted(items(month_rows, "database_model") - {"Multi-model"}):
            current[label] = max(
                (name for name in names if name.startswith(label)),
                default=previous.get(label),
            )
        for label, name in previous.items():
            if label not in current and (name is None or name not in current.values()):
                current[label] = name
        expected += [
            (month, *entry, line_no)
            for line_no, entry in enumerate(current.items(), start=1)
        ]
        previous = current
    assert_rows(taxonomy.taxonomy_replay(spark, data_dir, out_dir), expected)


def ranking(row_id, labels, names=None):
    return {
        "row_id": row_id,
        "snapshot_month": "202606",
        "database_model": labels,
        "multi_model_info": names,
    }


@pytest.fixture
def small_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        ranking_rows=[ranking(1, "Mesh, Multi-model", "Mesh DBMS")],
        category_labels=[
            {"category_label": "Reel", "category_name": "Reel store", "line_no": 1}
        ],
        starter_labels=[
            {"category_label": "Abacus", "category_name": "Frames", "line_no": 1}
        ],
    )


def test_failed_publish_leaves_previous_taxonomy_readable(spark, small_dir, out_dir):
    expected = [("Mesh", "Mesh DBMS", 1), ("Reel", "Reel store", 2)]
    assert_rows(taxonomy.taxonomy_update(spark, small_dir, out_dir), expected)
    taxonomy_table = taxonomy.published_taxonomy(spark, out_dir)
    original_rows = collect_rows(taxonomy_table.read())
    with pytest.raises(Exception, match="disk full"):
        taxonomy_table.publish(
            taxonomy_table.read().withColumn(
                "category_name", F.raise_error("disk full").cast("string")
            )
        )
    assert_rows(taxonomy_table.read(), original_rows)
    assert_rows(taxonomy.taxonomy_update(spark, small_dir, out_dir), expected)


def test_unused_labels_can_be_dropped(spark, small_dir):
    assert_rows(
        taxonomy.taxonomy_update(spark, small_dir, keep_unused=False),
        [("Mesh", "Mesh DBMS", 1)],
    )


def test_bootstrap_uses_starter_labels_only_before_first_publish(
    spark, small_dir, out_dir
):
    expected = [("Mesh", "Mesh DBMS", "matched", 1), ("Abacus", "Frames", "kept", 2)]
    assert_rows(taxonomy.taxonomy_bootstrap(spark, small_dir, out_dir), expected)
    append_rows(
        small_dir,
        "starter_labels",
        [{"category_label": "Late", "category_name": "Too late", "line_no": 2}],
    )
    assert_rows(taxonomy.taxonomy_bootstrap(spark, small_dir, out_dir), expected)


def test_new_label_adds_flag_column(spark, small_dir, out_dir):
    append_rows(small_dir, "ranking_rows", [ranking(2, "Pair-map", "Pair-map store")])
    taxonomy.model_flags(spark, small_dir, out_dir)
    flags_df = read_output(spark, f"{out_dir}/model_flags")
    assert flags_df.columns == [
        "row_id",
        "sparse_flags",
        "flag_mesh",
        "flag_pair_map",
        "flag_reel",
    ]
    assert_rows(
        flags_df, [(1, [("Mesh", "1")], 1, 0, 0), (2, [("Pair-map", "1")], 0, 1, 0)]
    )


def test_ignored_labels_and_matchers_are_configurable(spark, small_dir):
    matchers = {
        "by_initial": Matcher(
            convert_label=lambda label: F.left(label, F.lit(1)), convert_name=F.upper
        )
    }
    mapped_df = taxonomy.label_mapping_options(
        spark, small_dir, matchers=matchers, ignored=["Mesh"]
    )
    assert_rows(mapped_df, [("Multi-model", "MESH DBMS")])


@pytest.mark.parametrize("few_labels", [100, 0])
def test_custom_matcher_respects_blocking_keys(
    spark, tmp_path, monkeypatch, as_if_large, few_labels
):
    def is_longer(name, label):
        return F.length(name) > F.length(label)

    monkeypatch.setattr("catalogflow.operators.taxonomy.FEW_LABELS", few_labels)
    data_dir = write_tables(
        tmp_path,
        ranking_rows=[ranking(1, "Grid tile, Mesh, Reel", "tile, a tile Grid, zMesh")],
    )
    matchers = {
        "blocked": Matcher(is_longer, blocks=lambda text: F.split(text, " ")),
        "all": Matcher(is_longer),
    }
    assert_rows(
        taxonomy.label_mapping_options(spark, data_dir, matchers=matchers),
        [
            ("Grid tile", "a tile Grid", "a tile Grid"),
            ("Mesh", None, "zMesh"),
            ("Reel", None, "zMesh"),
        ],
    )


def test_matcher_rejects_unknown_default_mode():
    with pytest.raises(ValueError, match="unknown default mode 'guess'"):
        Matcher(default="guess")


def test_flags_stay_sparse_when_labels_exceed_pivot_limit(
    spark, awkward_dir, out_dir, configure, caplog
):
    configure({"spark.sql.pivotMaxValues": "3"})
    assert_matches_sql(
        taxonomy.model_flags(spark, awkward_dir, out_dir),
        taxonomy_sql.MODEL_FLAGS,
        awkward_dir,
    )
    assert read_output(spark, f"{out_dir}/model_flags").columns == [
        "row_id",
        "sparse_flags",
    ]
    assert "more than 3 labels cannot have a column each" in caplog.text


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (taxonomy.taxonomy_update, taxonomy_sql.TAXONOMY_UPDATE),
        (taxonomy.taxonomy_bootstrap, taxonomy_sql.TAXONOMY_BOOTSTRAP),
        (taxonomy.label_mapping_options, taxonomy_sql.LABEL_MAPPING_OPTIONS),
        (taxonomy.model_list_completion, taxonomy_sql.MODEL_LIST_COMPLETION),
        (taxonomy.primary_label, taxonomy_sql.PRIMARY_LABEL),
        (taxonomy.model_flags, taxonomy_sql.MODEL_FLAGS),
        (taxonomy.unmapped_model_items, taxonomy_sql.UNMAPPED_MODEL_ITEMS),
        (refresh.refresh_catalogue, refresh_sql.REFRESH_CATALOGUE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_join_based_label_lookup_matches_sql(spark, awkward_dir, monkeypatch, job, sql):
    monkeypatch.setattr("catalogflow.operators.taxonomy.FEW_LABELS", 0)
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


# Synthetic labels. Each has its own system, and the first two share one additional system.
MANY_LABELS = [f"L{i:05d}" for i in range(20_000)]
MANY_LABELS_CASES = {
    taxonomy.taxonomy_update: [
        (label, f"{label} store", i) for i, label in enumerate(MANY_LABELS, 1)
    ],
    taxonomy.taxonomy_bootstrap: [
        (label, f"{label} store", "matched", i)
        for i, label in enumerate(MANY_LABELS, 1)
    ],
    taxonomy.taxonomy_replay: [
        ("202606", label, f"{label} store", i) for i, label in enumerate(MANY_LABELS, 1)
    ],
    taxonomy.label_mapping_options: [
        (label, *[f"{label} store"] * 3, f"{label.lower()} store")
        for label in MANY_LABELS
    ],
    taxonomy.model_list_completion: [
        (-1, "L00001", "L00001 store", "L00001 store,L00000 store"),
        *(
            (i, label, f"{label} store", f"{label} store")
            for i, label in enumerate(MANY_LABELS)
        ),
    ],
    taxonomy.primary_label: [
        (-1, "L00001", "name"),
        *((i, label, "name") for i, label in enumerate(MANY_LABELS)),
    ],
    trends.category_share_trend: [
        ("202606", label, 1 + (label == "L00001"), 1.0, 1 / 20_000, None)
        for label in MANY_LABELS
    ],
    trends.model_pairs: [("202606", "L00000", "L00001", 1, 2, 2, 1 / 3)],
    curation.top_half_per_category: [
        ("202606", label, label, 1.0, 1, 1) for label in MANY_LABELS
    ],
}


@pytest.fixture(scope="module")
def many_labels_dir(tmp_path_factory):
    rows = [
        ranking(i, label, f"{label} store") | {"dbms": label, "score": 1.0}
        for i, label in enumerate(MANY_LABELS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        ranking_rows=[*rows, ranking(-1, "L00001", "L00000 store") | {"dbms": "Both"}],
        labelled_catalogue=[
            {
                "entry_id": 1,
                "snapshot_month": "202605",
                "dbms": "L19999",
                "category_label": "L19999",
            }
        ],
    )


@pytest.mark.parametrize("job", MANY_LABELS_CASES, ids=lambda job: job.__name__)
def test_job_without_flag_columns_handles_high_cardinality_labels(
    spark, many_labels_dir, job
):
    assert_rows(job(spark, many_labels_dir), MANY_LABELS_CASES[job])


def test_conflict_summary_handles_high_cardinality_labels(spark, many_labels_dir):
    summary_df = refresh.refresh_conflict_summary(spark, many_labels_dir).filter(
        "column_name = 'category_label'"
    )
    assert_rows(summary_df, [("category_label", 1, 0, 0, 0, 0)])


def test_catalogue_refresh_round_trips_high_cardinality_labels(
    spark, many_labels_dir, tmp_path, out_dir
):
    relabelled_row = ranking(-2, "L00002") | {
        "snapshot_month": "202607",
        "dbms": "Both",
    }
    data_dir = write_tables(
        tmp_path / "data",
        ranking_rows=[*load(many_labels_dir, "ranking_rows"), relabelled_row],
    )
    refresh.refresh_catalogue(spark, data_dir, out_dir, first_run=True)
    june_csv_dir = f"{out_dir}/labelled_csv/snapshot_month=202606"
    flags = [json.loads(row["sparse_flags"]) for row in csv_lines(june_csv_dir)]
    assert flags == [
        {"L00000": "1", "L00001": "1"},
        *({label: "1"} for label in MANY_LABELS),
    ]
    assert taxonomy.published_taxonomy(spark, out_dir).read().count() == len(
        MANY_LABELS
    )
    expected = (
        [f"1{CATALOGUE_CONFLICT_MARKER}0"]
        + [f"0{CATALOGUE_CONFLICT_MARKER}1"] * 2
        + ["0"] * (len(MANY_LABELS) - 3)
    )
    for edited_csv in (None, june_csv_dir):
        july_df = refresh.refresh_catalogue(
            spark, data_dir, out_dir, month="202607", edited_csv=edited_csv
        )
        assert july_df.first().flags == expected


def test_reclassification_handles_high_cardinality_labels(
    spark, many_labels_dir, tmp_path
):
    rankings = [
        *load(many_labels_dir, "ranking_rows"),
        ranking(-2, None, "Spool store, L00007 store"),
    ]
    data_dir = write_tables(tmp_path / "data", ranking_rows=rankings)
    (tmp_path / "edited.csv").write_text(
        "category_label,category_name\nQueue,Spool store\n"
    )
    changes_df = reclassify_history(
        spark, data_dir, taxonomy_csv=str(tmp_path / "edited.csv")
    )
    assert_rows(
        changes_df.select("old_label", "new_label", "flags_gained"),
        [("L00007", "Queue", ["Queue"])],
    )

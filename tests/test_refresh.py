"""Outputs of the refresh and monthly jobs, including reruns, stage-by-stage runs and failure recovery."""

from pathlib import Path

import pytest

from catalogflow.columns import PROFILE_COLUMNS
from catalogflow.operators.balance import KeyCounts
from catalogflow.plans import refresh, refresh_sql
from catalogflow.plans.monthly import STAGES, monthly_run, monthly_run_restart
from catalogflow.sources.manifests import (
    MissingOutputError,
    current_folders,
    read_output,
)
from catalogflow.sources.tables import MonthlyTable
from catalogflow.sources.taxonomies import published_taxonomy
from tests.support import naive_pages
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    connect,
    csv_lines,
    collect_rows,
)
from tests.support.tables import load, write_tables


def fail(*_, **__):
    raise OSError("stopped on purpose")


def test_rerun_writes_csv_in_snapshot_order_with_key_column_first(
    spark, awkward_dir, out_dir, as_if_large
):
    refresh.refresh_catalogue(spark, awkward_dir, out_dir)
    result_df = refresh.refresh_catalogue(spark, awkward_dir, out_dir)
    assert_matches_sql(result_df, refresh_sql.REFRESH_CATALOGUE, awkward_dir)

    rows = result_df.orderBy("row_id", "record_id", "entry_id").collect()
    lines = csv_lines(f"{out_dir}/labelled_csv/snapshot_month=202606")
    header = list(lines[0])
    assert header[0] == "DBMS"
    assert [name for name in header if name.startswith(("Score", "Rank"))] == [
        "Score_Jun-2026",
        "Rank_Jun-2026",
    ]
    *flags, retired_flag = [name for name in header if name.startswith("flag_")]
    assert retired_flag == "flag_retired"
    assert [
        (line["DBMS"], line["developer"], [line[flag] for flag in flags])
        for line in lines
    ] == [(row.dbms or "", row.developer or "", row.flags) for row in rows]
    assert {"Score_Jun-2026", "Rank_Jun-2026", *flags} < set(
        read_output(spark, f"{out_dir}/automerged").columns
    )


def test_taxonomy_is_not_published_when_catalogue_write_fails(
    spark, tiny_dir, out_dir, monkeypatch
):
    monkeypatch.setattr("catalogflow.plans.month.write_catalogue", fail)
    with pytest.raises(OSError, match="stopped on purpose"):
        refresh.refresh_catalogue(spark, tiny_dir, out_dir)
    assert published_taxonomy(spark, out_dir).versions() == []


def test_missing_previous_catalogue_raises_unless_first_run(spark, tiny_dir):
    with pytest.raises(MissingOutputError, match="there is no catalogue of 202312"):
        refresh.refresh_catalogue(spark, tiny_dir, interval=30)
    first_run_df = refresh.automerge(
        spark, tiny_dir, interval=30, first_run=True, add_flags=False
    )
    assert_rows(first_run_df.select("has_company", "flagged").distinct(), [(None, [])])


def test_without_broadcast_snapshot_is_joined_once_and_not_for_key_counts(
    spark, tiny_dir, as_if_large, monkeypatch
):
    counted_dfs = []
    original_pieces = KeyCounts.pieces.func
    monkeypatch.setattr(
        KeyCounts.pieces,
        "func",
        lambda counts: counted_dfs.append(counts._rows) or original_pieces(counts),
    )
    summary_df = refresh.refresh_conflict_summary(spark, tiny_dir)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in [*counted_dfs, summary_df]
    ]
    assert len(counted_dfs) == 4 and not any("Join" in plan for plan in plans[:-1])
    assert (
        plans[-1].count("Relation [record_id")
        == plans[-1].count("Relation [row_id")
        == 1
    )


def test_interrupted_backfill_resumes_after_last_committed_month(
    spark, awkward_dir, tmp_path, out_dir
):
    early_rows = [
        row
        for row in load(awkward_dir, "ranking_rows")
        if row["snapshot_month"] <= "202412"
    ]
    legacy_rows = load(awkward_dir, "legacy_catalogue")
    early_dir = write_tables(
        tmp_path / "early", ranking_rows=early_rows, legacy_catalogue=legacy_rows
    )
    refresh.catalogue_backfill(spark, early_dir, out_dir)
    backfill_table = MonthlyTable(spark, f"{out_dir}/backfill")
    committed_version = backfill_table.newest("202412")
    partial_write_dir = Path(
        backfill_table.path, "_writes", "_write=crashed", "snapshot_month=202501"
    )
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text(
        "made-up remains of a crashed write"
    )

    result_df = refresh.catalogue_backfill(
        spark, awkward_dir, out_dir, months_per_pass=5
    )
    assert_matches_sql(result_df, refresh_sql.CATALOGUE_BACKFILL, awkward_dir)
    assert backfill_table.newest("202412") == committed_version


def refresh_with_duckdb(work_dir, data_dir, rankings, info_records):
    """Run the reference refresh in DuckDB on the given rankings and info records and the stored labels."""
    month = {"snapshot_month": "202606"}
    write_tables(
        work_dir,
        ranking_rows=[row | month for row in rankings],
        info_records=[row | month for row in info_records],
    )
    with connect(
        work_dir, labelled_catalogue=data_dir, category_labels=data_dir
    ) as connection:
        return connection.sql(refresh_sql.REFRESH_CATALOGUE).fetchall()


def test_restart_matches_refresh_of_resumed_info_ingest(spark, data_dir, tmp_path):
    rankings = {
        row["row_id"]: row
        for row in load(data_dir, "ranking_rows")
        if row["snapshot_month"] == "202606"
    }
    columns = ["system_name", "origin", *PROFILE_COLUMNS]
    info_records = [
        dict(zip(columns, row)) for row in naive_pages.info_ingest_resume(data_dir)
    ]
    origins = {record["system_name"]: record["origin"] for record in info_records}
    expected = [
        (row_id, entry_id, origins.get(rankings[row_id]["dbms"]), *rest)
        for row_id, _, entry_id, *rest in refresh_with_duckdb(
            tmp_path, data_dir, rankings.values(), info_records
        )
    ]
    assert_rows(monthly_run_restart(spark, data_dir), expected)


def test_running_stages_separately_matches_full_run(spark, tiny_dir, out_dir):
    for stage in STAGES:
        result_df = monthly_run(
            spark, tiny_dir, out_dir, stages=[stage], publish_taxonomy=False
        )
    full_run_df = monthly_run(spark, tiny_dir)
    assert result_df.dtypes == full_run_df.dtypes
    assert_rows(result_df, collect_rows(full_run_df))
    assert published_taxonomy(spark, out_dir).versions() == []


def test_skipped_stage_without_output_or_unknown_stage_raises(spark, tiny_dir, out_dir):
    with pytest.raises(MissingOutputError, match="stage ranking is skipped"):
        monthly_run_restart(spark, tiny_dir, out_dir, month="202607")
    with pytest.raises(MissingOutputError, match="stage join is skipped"):
        monthly_run(spark, tiny_dir, out_dir, stages=["recalc"])
    with pytest.raises(ValueError, match="stages must be some of"):
        monthly_run(spark, tiny_dir, out_dir, stages=["crawl"])


def test_restart_reruns_only_incomplete_or_stale_stages(
    spark, tiny_dir, out_dir, monkeypatch
):
    def get_output_dirs():
        outputs = [
            "info",
            "joined",
            "enriched",
            "automerged",
            "labelled_csv/snapshot_month=202606",
        ]
        return [current_folders(spark, f"{out_dir}/{name}") for name in outputs]

    def restart_and_detect_rewrites():
        dirs_before = get_output_dirs()
        assert_rows(monthly_run_restart(spark, tiny_dir, out_dir), expected)
        return [old != new for old, new in zip(dirs_before, get_output_dirs())]

    expected = collect_rows(monthly_run_restart(spark, tiny_dir))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr("catalogflow.plans.month.write_catalogue", fail)
        monthly_run_restart(spark, tiny_dir, out_dir)
    assert restart_and_detect_rewrites() == [False, False, False, False, True]
    assert restart_and_detect_rewrites() == [False] * 5

    enriched_table = MonthlyTable(spark, f"{out_dir}/enriched")
    with pytest.raises(Exception, match="executor lost"):
        enriched_table.replace(
            spark.range(1).selectExpr("CAST(raise_error('executor lost') AS INT) AS x"),
            ["202606"],
        )
    assert restart_and_detect_rewrites() == [False] * 5

    Path(enriched_table.path, "_manifests", "00000001.json").unlink()
    assert restart_and_detect_rewrites() == [False, False, True, True, True]

    monthly_run(spark, tiny_dir, out_dir, month="202606", stages=["recalc"], force=True)
    assert restart_and_detect_rewrites() == [False, False, False, True, True]

"""Tests for behaviour shared by all jobs and for the CLI that runs them."""

import inspect
from pathlib import Path

import pytest

from catalogflow import cli
from catalogflow.sources.csv_files import write_csv
from catalogflow.sources.manifests import MissingOutputError
from tests.support.tables import write_tables

JOBS = cli.discover_jobs()
TABLE_JOBS = [
    name
    for name, job in JOBS.items()
    if "data_dir" in inspect.signature(job).parameters
]

# These jobs return one row per known attribute or compared column, regardless of the input data.
FIXED_ROWS = {"attribute_discovery": 35, "refresh_conflict_summary": 14}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    if name == "monthly_run_restart":
        with pytest.raises(MissingOutputError, match="stage ranking is skipped"):
            JOBS[name](spark, empty_dir)
    else:
        assert len(JOBS[name](spark, empty_dir).collect()) == FIXED_ROWS.get(name, 0)


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_cli_passes_settings_and_saves_result(spark, tiny_dir, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "run",
            "month_stamped_history",
            tiny_dir,
            "month=202601",
            "steps_back=[1]",
            "--save",
            out_dir,
        ]
    )
    assert spark.read.parquet(out_dir).columns[1::2] == [
        "score_jan_2026",
        "score_dec_2025",
    ]


def test_cli_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_movers", "somewhere", "colour=red"])
    assert "no setting 'colour'; it has places" in capsys.readouterr().err


def test_cli_where_prints_latest_output_path(spark, out_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    *_, latest_path = (
        write_csv(spark.range(count), out_dir, order=["id"]) for count in (1, 2)
    )
    cli.main(["where", out_dir])
    assert capsys.readouterr().out.splitlines() == [latest_path]

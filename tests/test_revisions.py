"""A month that is run again redoes exactly what is outdated. The pages are made up."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from catalogflow.plans.monthly import STAGES, monthly_run
from catalogflow.plans.revisions import Revisions
from catalogflow.sources.fingerprints import fingerprint
from catalogflow.sources.taxonomies import published_taxonomy
from tests.support.compare import csv_lines, collect_rows
from tests.support.stops import stop_at
from tests.support.tables import append_rows, write_tables
from tests.test_cycles import info_page, labelled, ranking_page


@pytest.fixture
def site(tmp_path):
    return write_tables(
        tmp_path / "data",
        ranking_pages=[
            ranking_page(
                "202607", 1, ("A", "a", "Mesh"), ("BB", "b", ""), ("Gone", "g", "Reel")
            )
        ],
        info_pages=[info_page("A", License="commercial")],
        labelled_catalogue=[labelled(5, "A", has_company="Y")],
    )


def test_a_revision_that_is_stopped_at_every_step_is_never_seen_in_part(
    spark, site, out_dir
):
    revisions = Revisions(spark, out_dir, "202607")
    old = collect_rows(monthly_run(spark, site, out_dir).orderBy("row_no"))
    append_rows(site, "info_pages", [info_page("BB", Developer="Acme")])
    new = collect_rows(monthly_run(spark, site).orderBy("row_no"))
    # A stage has at most two manifests, so each run that stops after its second gets at least one stage further.
    for step in [0, 1, 2, 3] * 5:
        with stop_at(step) as reached:
            monthly_run(spark, site, out_dir)
        assert collect_rows(revisions.read().orderBy("row_no")) in (old, new)
        lines = csv_lines(f"{out_dir}/labelled_csv/snapshot_month=202607")
        assert [line["developer"] for line in lines] in (["", "", ""], ["", "Acme", ""])
        if not reached:
            break
    assert not reached
    assert [
        collect_rows(revisions.read(number).orderBy("row_no"))
        for number in revisions.all()
    ] == [old, new]
    assert published_taxonomy(spark, out_dir).versions() == [1, 2]


def test_a_rule_is_known_by_what_it_does(spark):
    def items_without(word):
        return lambda cell: F.filter(F.split(cell, ","), lambda item: item != word)

    def udf(method):
        def shout(values: pd.Series) -> pd.Series:
            return values.str.upper()

        def whisper(values: pd.Series) -> pd.Series:
            return values.str.lower()

        whisper.__name__ = "shout"
        return F.pandas_udf({"upper": shout, "lower": whisper}[method], "string")

    assert (
        fingerprint(items_without("a"))
        == fingerprint(items_without("a"))
        != fingerprint(items_without("b"))
    )
    assert (
        fingerprint(udf("upper"))
        == fingerprint(udf("upper"))
        != fingerprint(udf("lower"))
    )

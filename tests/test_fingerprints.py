"""Tests that fingerprints detect any change affecting a stage's result. The rules and files are synthetic."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from catalogflow.sources.csv_tables import csv_fingerprint
from catalogflow.sources.fingerprints import fingerprint

CODES = {"free": "Y"}


def enclosed(word):
    words = {word, "gratis", "libre"}
    return F.udf(lambda value: str(value in words))


def as_default(word):
    return F.udf(lambda value, pattern=re.compile(word): pattern.sub("Y", value))


def in_a_recursive_helper(word):
    def strip_prefix(value):
        return (
            strip_prefix(value.removeprefix(word)) if value.startswith(word) else value
        )

    return F.udf(lambda value: strip_prefix(value).upper())


def as_argument(word):
    return F.udf(partial(lambda old, value: value.replace(old, "Y"), word))


def inside_an_expression(word):
    udf, empty_string = enclosed(word), F.lit("")
    return lambda column: udf(F.coalesce(column, empty_string))


@pytest.mark.parametrize(
    "rule",
    [enclosed, as_default, in_a_recursive_helper, as_argument, inside_an_expression],
)
def test_udf_fingerprint_changes_with_captured_values(spark, rule):
    assert (
        fingerprint(rule("free"))
        == fingerprint(rule("free"))
        != fingerprint(rule("open"))
    )


def test_udf_fingerprint_changes_with_referenced_globals(spark, monkeypatch):
    rule = F.udf(
        lambda value: ",".join(CODES.get(item, item) for item in value.split(","))
    )
    original_fingerprint = fingerprint(rule)
    monkeypatch.setitem(CODES, "open", "Y")
    assert fingerprint(rule) != original_fingerprint


def test_csv_fingerprint_ignores_directory_except_for_month(spark, tmp_path):
    (tmp_path / "saved.csv").write_text("DBMS\nA\n")
    directories = [
        tmp_path / name for name in ("here/202605", "there/202605", "here/202606")
    ]
    for directory in directories:
        directory.mkdir(parents=True)
        (directory / "ranking.csv").hardlink_to(tmp_path / "saved.csv")
    original, relocated, next_month = (
        csv_fingerprint(spark, str(directory)) for directory in directories
    )
    assert original == relocated != next_month

"""Repair proposals for CSV records with too many fields. The files are synthetic and deliberately corrupted."""

import csv
import io
import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from catalogflow.operators.repairs import N_BIGRAMS, SMOOTHING, propose_repairs
from catalogflow.plans.sheets import sheet_repairs
from tests.support.compare import assert_rows
from tests.support.tables import load


def reference_bigrams(cell):
    def classify_char(char):
        category = unicodedata.category(char)
        if category[0] in "LMN" or char.isspace():
            return (
                "A"
                if category == "Lu"
                else {"L": "a", "M": "a", "N": "9"}.get(category[0], " ")
            )
        return None if " " < char <= "~" else "?"

    return list(
        pairwise(
            "\n"
            + "".join(
                char_class or "".join(run)
                for char_class, run in groupby(cell, classify_char)
            )
            + "\n"
        )
    )


def reference_repairs(records):
    """Yield the best repair for each record with too many fields, scoring every candidate by brute force."""
    bigram_counts = defaultdict(Counter)
    columns = {
        key: [re.sub(r"_\w{3}-\d{4}$", "", name) for name in header]
        for key, (header, _) in records.items()
    }
    for key, (header, fields) in records.items():
        for column, cell in (
            zip(columns[key], fields) if len(fields) == len(header) else ()
        ):
            bigram_counts[column].update(reference_bigrams(cell))
            bigram_counts[None].update(reference_bigrams(cell))

    def neg_log_likelihood(column, cell):
        total = bigram_counts[column].total() + SMOOTHING * N_BIGRAMS
        return -sum(
            math.log((bigram_counts[column][bigram] + SMOOTHING) / total)
            for bigram in reference_bigrams(cell)
        )

    for key, (header, fields) in records.items():
        if (span := len(fields) - len(header) + 1) > 1:
            positions = range(len(header) + 1)
            candidates = [
                [
                    *fields[:pos],
                    ",".join(fields[pos : pos + span]),
                    *fields[pos + span :],
                ]
                for pos in positions
            ]
            costs = [
                sum(map(neg_log_likelihood, [*columns[key], None], candidate))
                for candidate in candidates
            ]
            pos = costs.index(min(costs))
            confidence = pytest.approx(
                1 / sum(math.exp(costs[pos] - cost) for cost in costs), abs=1e-4
            )
            yield key, (
                [*header, None][pos],
                candidates[pos][pos],
                candidates[pos][: len(header)],
                confidence,
            )


def test_sheet_repairs_match_brute_force_scoring(spark, sample_dir):
    records = {}
    for sheet in load(sample_dir, "label_sheets"):
        text = (sheet["csv_text"] or "").removeprefix("\ufeff")
        header, *rows = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        records |= {
            (sheet["sheet_id"], record_no): (header, row)
            for record_no, row in enumerate(rows, 1)
            if "DBMS" in header
        }
    actual = {
        (row.sheet_id, row.record_no): (
            row.heading,
            row.cell,
            next(csv.reader([row.repaired])),
            row.confidence,
        )
        for row in sheet_repairs(spark, sample_dir).collect()
    }
    assert actual and actual == dict(reference_repairs(records))


def test_all_candidates_tie_without_valid_records(spark):
    schema = "place long, headings array<string>, fields array<string>, surplus string"
    records_df = spark.createDataFrame(
        [(None, ["a", "b"], ["x", None, "y"], "clash"), (1, None, None, None)], schema
    )
    assert_rows(
        propose_repairs(records_df, ["place"]), [(None, "a", "x,", '"x,",y', 0.333333)]
    )

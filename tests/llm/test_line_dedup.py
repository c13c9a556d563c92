"""Test line deduplication on synthetic documents against a dictionary-based reference implementation."""

import hashlib
import random
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from catalogflow.llm import seen_twice
from catalogflow.llm.jobs import deduplicated_lines
from catalogflow.llm.line_dedup import dedup_lines
from catalogflow.operators.small import create_local_df
from catalogflow.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import load

NOTICE = "All rights are reserved by the authors of this page."
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_dedup(rows, min_length, min_documents, select_canonical):
    def normalize_line(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for key in map(normalize_line, (text or "").split("\n")):
            if len(key) >= min_length and doc_id is not None:
                doc_ids_by_line[key].add(doc_id)
    canonical_ids = {
        key: select_canonical(ids)
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            canonical_ids.get(normalize_line(line), doc_id) != doc_id for line in lines
        ]
        kept_text = "\n".join(
            line for line, is_dropped in zip(lines, drop_mask) if not is_dropped
        )
        yield doc_id, kept_text, [
            line_no for line_no, is_dropped in enumerate(drop_mask) if is_dropped
        ], len(lines)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_path(request, monkeypatch):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(seen_twice, "BROADCAST_WORDS", 0)
        monkeypatch.setattr(seen_twice, "SHARD_WORDS", 64)


def run_dedup(docs, *args):
    return dedup_lines(docs, *args).select(
        "doc_id", "kept_text", "dropped_lines", "n_lines"
    )


def test_filter_finds_all_duplicates_with_few_false_positives(
    spark, either_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    numbers = [*range(30_000), *range(0, 30_000, 15), *[7] * 15_000]
    random.Random(1).shuffle(numbers)
    df = materialize(
        create_local_df(spark, zip(numbers), "n long")
        .repartition(5)
        .withColumn("hash", F.xxhash64("n"))
    )
    candidates = {
        n for n, _ in collect_rows(seen_twice.build_twice_seen_filter(df).suspects(df))
    }
    duplicates = {n for n, count in Counter(numbers).items() if count > 1}
    assert duplicates <= candidates and len(candidates - duplicates) < 0.03 * 28_000


def test_handles_edge_cases_hot_keys_and_threshold_boundaries(spark, either_path):
    rng = random.Random(2)
    variants = [
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        f"\N{NO-BREAK SPACE}{NOTICE}",
        "É" * 40,
        "é" * 40,
        "A" + "é" * 39,
    ]
    pool = [
        *variants,
        "a" + "é" * 39,
        "\N{ROCKET}" * 39,
        "",
        *(f"{NOTICE} {number}" for number in range(150)),
    ]
    rows = [
        (i, "\n".join([NOTICE] * (i % 2) + rng.choices(pool, k=i % 6)))
        for i in range(100, 400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, NOTICE),
        (101, f"other\n{NOTICE}\n"),
        rows[1],
        (50, f"{NOTICE}\nx\n" * 30_000),
    ]
    expected = list(reference_dedup(rows, 40, 5, max))
    assert_rows(run_dedup(documents(spark, rows), 40, 5, "last"), expected)


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(seen_twice, "HASHES_PER_WORD", 10_000)
    rows = [(i, f"line {i}\nLINE {i // 2}\n") for i in range(200)]
    assert_rows(
        run_dedup(documents(spark, rows), 0, 3), reference_dedup(rows, 0, 3, min)
    )


def test_first_document_keeps_all_lines_and_duplicate_ids_count_once(spark):
    rows = [
        (3, "Menu\nown"),
        (2, "menu\nMENU \nrare"),
        (9, " menu\nrare"),
        (9, " menu\nrare"),
    ]
    expected = [
        (3, "own", [0], 2),
        (2, "menu\nMENU \nrare", [], 3),
        *[(9, "rare", [0], 2)] * 2,
    ]
    assert_rows(run_dedup(documents(spark, rows), 4, 3), expected)


def test_preserves_extra_columns_handles_empty_input_and_validates_keep(
    odd_docs, no_docs
):
    internal_columns = [
        "text_hash",
        "line",
        "lines",
        "line_nos",
        "hash",
        "keeper",
        "_block",
    ]
    docs = odd_docs.withColumns(
        dict.fromkeys([*internal_columns, "n_lines", "kept_text"], F.lit("extra"))
    )
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "dropped_lines"]
    assert_rows(
        result.drop("n_lines", "kept_text", "dropped_lines"),
        collect_rows(docs.drop("n_lines", "kept_text")),
    )
    assert dedup_lines(no_docs).isEmpty()
    with pytest.raises(ValueError, match="keep must be"):
        dedup_lines(no_docs, keep="middle")


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in load(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            n_lines,
            len(dropped_lines),
            hashlib.sha256(kept_text.encode()).hexdigest(),
        )
        for doc_id, kept_text, dropped_lines, n_lines in reference_dedup(
            rows, 40, 5, max
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(deduplicated_lines(spark, sample_dir), expected)

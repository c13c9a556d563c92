"""Tests for reading large and malformed CSV files. The data is synthetic and deliberately corrupted."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from catalogflow.sources import csv_splits
from catalogflow.sources.csv_files import read_csv
from catalogflow.sources.csv_tables import BadRecordError, scan_csv
from catalogflow.sources.manifests import read_output
from tests.support.compare import assert_rows, collect_rows

CELLS = ["plain", "", " é ", '5" nail', 'a""', '""', '"a,b"']
CELLS += ['"x\ny"', '"\r\n\r\n"', '"""\n"""', '",\n"",""\n,"', '"\n1,2,3\n"']


def rejects(spark, path):
    return read_output(spark, path).withColumn(
        "file", F.substring_index("file", "/", -1)
    )


@pytest.mark.parametrize(
    ("split_bytes", "word_lines"), [(97, 7), (1000, 7), (6000, 64)]
)
def test_parallel_read_matches_sequential_csv_reader(
    spark, tmp_path, configure, monkeypatch, split_bytes, word_lines
):
    rng = random.Random(split_bytes)
    records = [",".join(rng.choices(CELLS, k=3)) for _ in range(split_bytes)]
    records[20] = f'long,"{"no quotes here\n" * split_bytes}",cell'
    text = (
        "\n" * 150
        + '"first\nheading",b,c\r\n'
        + "".join(r + rng.choice(["\n", "\r\n", "\n\n"]) for r in records)
    )
    (tmp_path / "large.csv").write_text(text + 'no,line,"end\n"', newline="")
    header, *expected = [
        row
        for row in csv.reader(io.StringIO(text + 'no,line,"end\n"', newline=""))
        if row
    ]

    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    monkeypatch.setattr(csv_splits, "WORD_LINES", word_lines)
    monkeypatch.setattr(csv_splits, "BLOCK_WORDS", 3)
    scan = scan_csv(spark, str(tmp_path / "large.csv"))
    assert spark.read.text(str(tmp_path / "large.csv")).rdd.getNumPartitions() > 25
    assert scan.headers[0].headings == header
    actual = collect_rows(
        scan.records.orderBy("record_no").select("record_no", "fields", "fault")
    )
    assert actual == [
        (record_no, [cell or None for cell in row], None)
        for record_no, row in enumerate(expected, start=1)
    ]


def test_quarantines_bad_records_and_cells_without_misaligning_data(
    spark, tmp_path, out_dir, as_if_large
):
    lines = [
        b"name,rank,score",
        b'"Big" Data, 7.0 ,1e-2',
        b"Acme, Inc.,1,2",
        b"trailing,1,2,",
        b"short,3",
        b"typos,#7,NaN",
        b'"runaway,1\nnext "x,4,5',
        b"caf\xe9,1,2",
        b"," * 30_000,
        b'last,"never closed,1\nswallowed,2,3',
    ]
    (tmp_path / "edits.csv").write_bytes(b"\n".join(lines))
    types = {"rank": "int", "score": "double"}
    df = read_csv(
        spark, str(tmp_path / "edits.csv"), types=types, quarantine_path=out_dir
    )
    assert_rows(
        df, [('"Big" Data', 7, 0.01), ("short", 3, None), ("typos", None, None)]
    )
    expected = [
        (2, None, "Acme, Inc.,1,2", "too_many_fields"),
        (3, None, "trailing,1,2,", "too_many_fields"),
        (4, None, "short,3", "too_few_fields"),
        (5, "rank", "#7", "not_an_integer"),
        (5, "score", "NaN", "not_a_number"),
        (6, None, '"runaway,1\nnext "x,4,5', "unclosed_quote"),
        (7, None, "caf�,1,2", "not_utf8"),
        (8, None, "," * 30_000, "too_many_fields"),
        (9, None, 'last,"never closed,1', "unclosed_quote"),
        (9, None, "swallowed,2,3", "unclosed_quote"),
    ]
    assert_rows(
        rejects(spark, out_dir), [("edits.csv", *reject) for reject in expected]
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("a,b\n1,2\n1,2,3\n", r"too_many_fields in record 2 of .*bad\.csv"),
        ("a,b\n1.5,2\n", "not_an_integer in record 1"),
        ('a,"b\n1,2\n', "the header of .* has an unclosed quote"),
        ("a,b\r1,2\r", "its lines end in neither"),
    ],
)
def test_malformed_input_raises_without_quarantine_path(
    spark, tmp_path, text, complaint
):
    (tmp_path / "bad.csv").write_text(text, newline="")
    with pytest.raises(BadRecordError, match=complaint):
        read_csv(spark, str(tmp_path / "bad.csv"), types={"a": "int"})


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b,b\n1,2,3\n")
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(b"c,a\n4,5\n"))
    (tmp_path / "header only.csv").write_text("a\n")
    (tmp_path / "empty.csv").touch()
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["a", "b", "b_2", "c"]
    assert_rows(df, [("1", "2", "3", None), ("5", None, None, "4")])


def test_avoids_sort_merge_join_and_scans_only_first_splits_for_headers(
    spark, tmp_path, as_if_large, capsys
):
    (tmp_path / "one.csv").write_text('a,b\n1,2\n"3\n4",5\n')
    headers_df, records_df = csv_splits.split_records(spark, [str(tmp_path)], ",")
    records_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    headers_df.explain("formatted")
    assert "LessThanOrEqual(split,0)" in capsys.readouterr().out
    assert_rows(
        headers_df.union(records_df).select("record_no", "text"),
        [(0, "a,b"), (1, "1,2"), (2, '"3\n4",5')],
    )
